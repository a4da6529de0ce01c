"""Mix sources to target weights by repeating each document a Poisson number of times.

A source that should fill the share ``w`` of a mix as large as the corpus, but
holds the share ``s`` of it now, needs each of its documents ``w / s`` times on
average.  Each document's count is the quantile of the Poisson distribution
with that mean at a number hashed from its key, so that fractional means hold
in expectation, a rerun repeats the same documents, and no document's count
depends on the partition it is read from.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import join_small, stored, uniform


def poisson_quantiles(mean: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The smallest k whose Poisson cumulative probability exceeds ``u``, per element."""
    out = np.zeros(len(mean), np.int64)
    for m in np.unique(mean[mean > 0]):
        here = mean == m
        spread = 12 * np.sqrt(m) + 40
        low = max(0, int(m - spread))
        k = np.arange(low, int(m + spread) + 1)
        steps = np.log(m) - np.log(np.maximum(k, 1))
        steps[0] = 0.0
        logs = np.cumsum(steps)
        mass = np.exp(logs - logs.max())
        cumulative = np.cumsum(mass) / mass.sum()
        out[here] = low + np.minimum(np.searchsorted(cumulative, u[here], side="right"), len(k) - 1)
    return out


def source_rates(docs: DataFrame, weights: dict | None = None, *, key: str = "source", text: str = "text",
                 flatten: float = 0.5) -> DataFrame:
    """Per source: bytes, target share and mean repetition rate.

    ``weights`` maps sources to target weights; a source it does not name gets
    0.  Without it, each source's weight is its bytes to the power ``flatten``:
    1 keeps today's shares, 0 makes all sources equal.  Sources without any
    text cannot fill a share, so their documents stay once each.
    """
    sizes = docs.groupBy(F.col(key).alias("source_key")).agg(
        F.sum(F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("double")).alias("source_bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("source_bytes", F.lit(float(flatten))))
        weighted = weighted.withColumn("weight", F.when(F.col("source_bytes") > 0, F.col("weight")).otherwise(0.0))
    else:
        if any(w < 0 for w in weights.values()):
            raise ValueError("target weights must not be negative")
        given = docs.sparkSession.createDataFrame(
            [(k, float(w)) for k, w in weights.items()] or [(None, 0.0)], f"k {docs.schema[key].dataType.simpleString()}, w double")
        weighted = sizes.join(given, F.col("source_key").eqNullSafe(F.col("k")), "left").select(
            "source_key", "source_bytes",
            F.when(F.col("source_bytes") > 0, F.coalesce("w", F.lit(0.0))).otherwise(0.0).alias("weight"))
    weighted = stored(weighted)
    total = weighted.agg(F.sum("source_bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    share = F.col("weight") / F.nullif(F.col("all_weight"), F.lit(0.0))
    return stored(weighted.crossJoin(F.broadcast(total)).select(
        "source_key", "source_bytes", F.coalesce(share, F.lit(0.0)).alias("target_share"),
        F.when(F.col("source_bytes") == 0, 1.0)
        .otherwise(F.coalesce(share * F.col("all_bytes") / F.nullif(F.col("source_bytes"), F.lit(0.0)), F.lit(0.0)))
        .alias("rate")))


def mix_sources(docs: DataFrame, weights: dict | None = None, *, id_col: str = "doc_id", key: str = "source",
                text: str = "text", flatten: float = 0.5, seed: int = 11, copy_no: str | None = None) -> DataFrame:
    """The documents, each as often as its source's target weight asks, in a global random order.

    All input columns are returned unchanged; ``copy_no`` names an extra column
    that numbers a document's copies from 0, in place of one of that name.  A null source is a source of its
    own.  Null or empty texts are repeated like others of their source.  Rows
    equal in ``id_col`` and text draw the same count.  An empty table stays empty.
    """
    @F.pandas_udf("long")
    def repeats(rate: pd.Series, u: pd.Series) -> pd.Series:
        return pd.Series(poisson_quantiles(rate.to_numpy(float), u.to_numpy(float)))

    # Spark would draw a deterministic count twice, for the filter and for the copies, each with a Python worker of its own.
    repeats = repeats.asNondeterministic()
    rates = source_rates(docs, weights, key=key, text=text, flatten=flatten).select("source_key", "rate")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    rows = join_small(rows, rates, F.col(f"doc.{key}").eqNullSafe(F.col("source_key")))
    counted = rows.withColumn("n", repeats("rate", uniform(F.col(f"doc.{id_col}"), seed=seed))).where("n > 0")
    copies = counted.select("doc", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("copy"))
    # A hashed key both deals the copies to partitions and orders them there: a random order over all files.
    order = F.xxhash64(F.lit(seed + 1), F.col(f"doc.{id_col}"), F.col("copy"))
    shuffled = copies.withColumn("place", order).repartition("place").sortWithinPartitions("place")
    return shuffled.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != copy_no], *([F.col("copy").alias(copy_no)] if copy_no else []))
