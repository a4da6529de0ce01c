"""Ordered scans within keys that do not put a whole key into one task.

A window ``PARTITION BY key ORDER BY ...`` moves every row of a key to one
task; a key holding a large share of the rows then becomes one huge task.
Here each key is cut into chunks by a deterministic function of its ordering
column (the calendar day, by default), so chunks follow the row order.  The
windows run per (key, chunk), and a summary of one row per (key, chunk)
carries what crosses a chunk boundary: the last value of the chunk before,
and the running total of the chunks before.  The summaries are windowed per
key over its chunks, which number the days the key spans, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_chunk(ts: str) -> Column:
    """The calendar day of a timestamp column: a chunk key that follows time order."""
    return F.to_date(F.col(ts))


def _local(key: str, chunk: str, order: list[str]) -> Window:
    return Window.partitionBy(key, chunk).orderBy(*order)


def with_previous(df: DataFrame, key: str, chunk: str, order: list[str], value: str, name: str = "_prev") -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key in (key, order) order; NULL for the first.

    ``chunk`` must not decrease along ``order`` within a key.
    """
    local = df.withColumn("_local_rn", F.row_number().over(_local(key, chunk, order))).withColumn(
        "_local_prev", F.lag(value).over(_local(key, chunk, order))
    )
    ordering = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    last = df.groupBy(key, chunk).agg(F.max(F.struct(*ordering, F.col(value).alias("_value"))).alias("_last"))
    before = last.select(
        key, chunk,
        F.lag(F.col("_last").getField("_value")).over(Window.partitionBy(key).orderBy(chunk)).alias("_before"),
    )
    joined = local.join(before, on=[key, chunk], how="inner")
    prev = F.when(F.col("_local_rn") == 1, F.col("_before")).otherwise(F.col("_local_prev"))
    return joined.withColumn(name, prev).drop("_local_rn", "_local_prev", "_before")


def with_running_sum(df: DataFrame, key: str, chunk: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the running sum of ``value`` within the key, in (key, order) order, up to this row."""
    local = df.withColumn(
        "_local_sum", F.sum(value).over(_local(key, chunk, order).rowsBetween(Window.unboundedPreceding, 0))
    )
    totals = df.groupBy(key, chunk).agg(F.sum(value).alias("_part"))
    offsets = totals.select(
        key, chunk,
        F.coalesce(
            F.sum("_part").over(Window.partitionBy(key).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = local.join(offsets, on=[key, chunk], how="inner")
    return joined.withColumn(name, F.col("_offset") + F.col("_local_sum")).drop("_local_sum", "_offset")


def with_rows_before(df: DataFrame, key: str, chunk: str, order: list[str], n: int, flag: str) -> DataFrame:
    """Give every chunk copies of the ``n`` rows that precede it within its key, marked true in ``flag``.

    A window over (key, chunk) then sees up to ``n`` rows back across the chunk's
    start.  ``chunk`` must not decrease along ``order`` within a key.
    """
    columns = [c for c in df.columns if c not in (key, chunk)]
    newest = Window.partitionBy(key, chunk).orderBy(*[F.desc(c) for c in order])
    last = df.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") <= n)
    row = F.struct(*order, *[c for c in columns if c not in order])
    # No chunk is empty, so the n rows lie in the n chunks before.
    tails = last.groupBy(key, chunk).agg(F.collect_list(row).alias("_tail"))
    earlier = Window.partitionBy(key).orderBy(chunk).rowsBetween(-n, -1)
    carried = tails.withColumn("_rows", F.sort_array(F.flatten(F.collect_list("_tail").over(earlier)), asc=False))
    copies = carried.select(key, chunk, F.explode(F.slice("_rows", 1, n)).alias("_row")).select(key, chunk, "_row.*", F.lit(True).alias(flag))
    return df.withColumn(flag, F.lit(False)).unionByName(copies)


def changed(prev: Column, current: Column) -> Column:
    """1 when the row starts a new run of equal values (NULLs equal), else 0."""
    return F.when(prev.isNull() | ~prev.eqNullSafe(current), 1).otherwise(0)
