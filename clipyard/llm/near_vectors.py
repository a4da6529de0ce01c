"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

A small angle between two vectors bounds how far apart they fall on any line.
Vectors are first dealt to cells: per table, the strips in which they fall on a
few random lines.  In each cell, they are sorted along one line, and each vector
in turn is the centre of a window on each of many other lines.  Pairs that share
nearly all windows are verified by their cosine.  Widths and the least count are
set from the threshold, so that a pair right at it is rarely missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import join_small, stored
from clipyard.llm.components import connected

TABLES, STRIPS, LINES = 16, 10, 48
BLOCK = 2_000  # vectors of a cell on either side of one comparison
STRIP = 6.4   # width of a strip in deviations of a pair at the threshold
WINDOW = 2.0  # half width of a window in the same unit: such a pair shares 95 % of windows
LEAST = 40    # shared windows of 48 that a pair needs: four deviations below what such a pair has on average


def _lines(dim: int, count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng([seed, dim])
    lines = rng.standard_normal((dim, count))
    return lines / np.linalg.norm(lines, axis=0)


def _spread(dim: int, cosine: float) -> float:
    """Standard deviation, over lines, of the gap between two unit vectors with this cosine."""
    return float(np.sqrt(2 * (1 - cosine) / dim))


def cells(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """One hash per vector and table of the strips it falls in."""
    dim = vectors.shape[1]
    width = STRIP * _spread(dim, cosine)
    shift = np.random.default_rng(17).uniform(0, 1, TABLES * STRIPS)
    strips = np.floor(vectors @ _lines(dim, TABLES * STRIPS, 1) / width + shift).astype(np.int64).reshape(-1, TABLES, STRIPS)
    keys = np.arange(TABLES, dtype=np.uint64) + np.zeros((len(vectors), 1), np.uint64)
    for k in range(STRIPS):
        keys = (keys ^ strips[:, :, k].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def links(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of unit vectors from ``x`` and ``y`` with at least this cosine."""
    dim = x.shape[1]
    half = WINDOW * _spread(dim, cosine)
    lines = _lines(dim, LINES, 2)
    px, py = (x @ lines).astype(np.float32), (y @ lines).astype(np.float32)
    order = np.argsort(py[:, 0], kind="stable")
    along = py[order, 0]
    reach = np.sqrt(2 * (1 - cosine)) * 1.0001  # no pair at the threshold is further apart on any line
    left, right = [], []
    for start in range(0, len(x), 128):
        centres = px[start:start + 128]
        near = order[np.searchsorted(along, centres[:, 0].min() - reach):np.searchsorted(along, centres[:, 0].max() + reach, side="right")]
        shared = np.zeros((len(centres), len(near)), np.uint8)
        for k in range(LINES):
            shared += np.abs(centres[:, k, None] - py[near, k]) <= half
        i, j = np.nonzero(shared >= LEAST)
        left.append(i + start)
        right.append(near[j])
    i, j = np.concatenate([np.zeros(0, np.int64), *left]), np.concatenate([np.zeros(0, np.int64), *right])
    ok = np.zeros(len(i), bool)
    for start in range(0, len(i), 100_000):
        part = slice(start, start + 100_000)
        ok[part] = np.einsum("ij,ij->i", x[i[part]], y[j[part]]) >= cosine
    return i[ok], j[ok]


def _groups(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The least row number that each of ``n`` rows reaches over the links."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _linked(rows: DataFrame, cosine: float) -> DataFrame:
    """Per vector and task: how many vectors it newly links with, and one of its component there."""
    def compare(ids, weight, side, table, keys, vectors):
        one, other = np.flatnonzero(side < 2), np.flatnonzero(side != 1)
        i, j = links(vectors[one], vectors[other], cosine)
        i, j = one[i], other[j]
        fresh = i != j
        if side[0] == 0:  # a block with itself: count each pair once
            fresh &= i < j
        i, j = i[fresh], j[fresh]
        label = ids[_groups(len(ids), i, j)]
        new = ~(keys[i, :table] == keys[j, :table]).any(1)  # else counted in an earlier table
        count = np.bincount(i[new], weight[j[new]], len(ids)) + np.bincount(j[new], weight[i[new]], len(ids))
        use = np.flatnonzero((count > 0) | (label != ids))
        return ids[use], count[use].astype(np.int64), label[use]

    def tasks(batches):
        held, last = [], None
        for batch in batches:
            key = np.stack([batch.column(c).to_numpy() for c in (0, 1)], 1)
            cut = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            for start, end in zip([0, *cut], [*cut, len(key)], strict=True):
                if last is not None and tuple(key[start]) != last:
                    yield pa.Table.from_batches(held)
                    held = []
                held.append(batch.slice(start, end - start))
                last = tuple(key[start])
        if held:
            yield pa.Table.from_batches(held)

    def run(batches):
        found = []
        for t in tasks(batches):
            if t.num_rows > 1:
                found.append(compare(
                    t["vec_id"].to_numpy(), t["weight"].to_numpy(), t["side"].to_numpy(), t["table"][0].as_py(),
                    np.stack(t["cells"].to_numpy()), np.stack([np.frombuffer(v) for v in t["unit"].to_pylist()])))
            if len(found) >= 1000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    def batch_of(found):
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["vec_id", "n", "other"])

    key = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"vec_id {key}, n bigint, other {key}")


def near_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93) -> DataFrame:
    """Per vector: links, the smallest id its links reach, and whether that is itself.

    Two vectors are linked if their labels are equal and their cosine, in double
    precision, is at least ``cosine``.  Vectors that are null or zero or have
    null or non-finite components, and those without a label, are linked with
    nothing.  Equal vectors are compared once and counted each.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    usable = (F.col("label").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    rows = rows.withColumn("usable", F.coalesce(usable, F.lit(False)))
    same = stored(rows.where("usable").groupBy("label", "v").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight")))

    def dealt(batches):
        for batch in batches:
            raw = batch.column(2).to_pylist()
            unit, keys = [None] * len(raw), [None] * len(raw)
            sizes = np.array([len(v) for v in raw])
            for dim in np.unique(sizes):
                at = np.flatnonzero(sizes == dim)
                x = np.array([raw[i] for i in at])
                x /= np.abs(x).max(1, keepdims=True)  # so that squares neither vanish nor overflow
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for i, u, k in zip(at, x, cells(x, cosine), strict=True):
                    unit[i], keys[i] = u.tobytes(), k
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(unit, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                                             names=["vec_id", "weight", "label", "unit", "cells"])

    id_type, label_type = (vectors.schema[c].dataType.simpleString() for c in (id_col, label))
    nodes = stored(same.select(F.col("first").alias("vec_id"), "weight", "v", "label").mapInArrow(
        dealt, f"vec_id {id_type}, weight bigint, label {label_type}, unit binary, cells array<bigint>"))
    placed = nodes.select("*", F.posexplode("cells").alias("table", "cell")).withColumn(
        "key", F.xxhash64("label", "table", "cell", F.length("unit")))
    sizes = placed.groupBy("key").agg(F.count(F.lit(1)).alias("of")).where("of > 1").select(
        "key", F.ceil(F.col("of") / BLOCK).alias("blocks"))
    # A large cell is dealt in blocks: each pair of blocks meets in one task, either side marked.
    b, n = F.col("own"), F.col("blocks")
    meets = F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda k: F.struct(
        (F.least(b, k) * n + F.greatest(b, k)).alias("pair"),
        F.when(b == k, 0).when(b < k, 1).otherwise(2).alias("side")))
    tasks = join_small(placed, stored(sizes).withColumnRenamed("key", "shared"), F.col("key") == F.col("shared"), "inner").withColumn(
        "own", F.pmod(F.xxhash64("vec_id"), n)).withColumn("meet", F.explode(meets)).select(
        "key", "meet.pair", "meet.side", "table", "vec_id", "weight", "cells", "unit")
    found = stored(_linked(tasks.repartition("key", "pair").sortWithinPartitions("key", "pair"), cosine))

    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    groups = connected(found, "vec_id", "other")
    firsts = same.select("label", "v", "first", "weight").join(counts.withColumnRenamed("vec_id", "first"), "first", "left").join(
        groups.withColumnRenamed("id", "first"), "first", "left")
    of = firsts.select(F.col("label").alias("of_label"), F.col("v").alias("of_v"), "first", "weight", "n", "component")
    result = rows.join(of, F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("v") == F.col("of_v")), "left").select(
        "vec_id", F.coalesce(F.coalesce("n", F.lit(0)) + F.col("weight") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "first", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.col("vec_id") == F.col("component_id"))
