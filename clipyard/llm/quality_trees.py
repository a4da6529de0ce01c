"""Quality scores from gradient-boosted trees over document statistics.

The trees are grown on histograms of binned statistics and stored as flat
arrays, one complete binary tree after another, so that a batch of documents
walks down all trees with a few array operations.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import stored, text_batches, uniform, utf8

# Byte groups whose shares describe a text.
GROUPS = {
    "capitals": range(65, 91), "small": range(97, 123), "digits": range(48, 58), "other_bytes": range(128, 256),
    "blanks": [32, 9], "lines": [10, 13], "stops": b".,;:", "calls": b"!?", "bars": b"|", "marks": b"#*$%&<>~^_=+\\/@", "brackets": b"()[]{}\"'`",
}
STATISTICS = ["log_bytes", "log_words", "word_length", "packed", "packed_start", *GROUPS]


def statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text, over the whole text; null and empty texts are all zeros."""
    data, offsets = utf8(column)
    groups = np.zeros((256, len(GROUPS)), np.float32)
    for k, members in enumerate(GROUPS.values()):
        groups[list(members), k] = 1
    out = np.zeros((len(column), len(STATISTICS)), np.float32)
    for i in range(len(column)):
        raw = data[offsets[i]:offsets[i + 1]]
        n = len(raw)
        if not n:
            continue
        words = int(np.count_nonzero((raw[1:] > 32) & (raw[:-1] <= 32))) + int(raw[0] > 32)
        packer, packed = zlib.compressobj(1), 0
        for start in range(0, n, 1 << 20):
            packed += len(packer.compress(raw[start:start + (1 << 20)]))
        packed += len(packer.flush())
        # Short texts pack worse for no fault of their own, so their length is among the statistics too.
        out[i, :5] = np.log1p(n), np.log1p(words), n / max(1, words), packed / n, np.log1p(packed)
        out[i, 5:] = np.bincount(raw, minlength=256) @ groups / n
    return out


@dataclass
class Trees:
    """``depth`` splits from each root to its leaves; node i has the children 2i+1 and 2i+2."""

    depth: int
    feature: np.ndarray    # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes
    leaf: np.ndarray       # trees x leaves
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(threshold)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def grow(x: np.ndarray, y: np.ndarray, *, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64, least: float = 1.0) -> Trees:
    """Boosted trees for 0/1 labels by Newton steps on binned columns."""
    n, d = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(d)]
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(d)], 1)
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    leaf = np.zeros((trees, inner + 1))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f in range(d):
                if not len(edges[f]):
                    continue
                cell = (node - first) * bins + binned[:, f]
                g = np.bincount(cell, slope, width * bins).reshape(width, bins)
                h = np.bincount(cell, bend, width * bins).reshape(width, bins)
                gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                ga, ha = g.sum(1)[:, None], h.sum(1)[:, None]
                gain = gl ** 2 / (hl + 1) + (ga - gl) ** 2 / (ha - hl + 1) - ga ** 2 / (ha + 1)
                gain[(hl < least) | (ha - hl < least)] = 0
                gain = gain[:, :len(edges[f])]
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(width), at] > best)
                best[better] = gain[better, at[better]]
                feature[t, first + better], threshold[t, first + better] = f, edges[f][at[better]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        node -= inner
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, bend, inner + 1)
        leaf[t] = rate * g / (h + 1)
        total += leaf[t, node]
    return Trees(depth, feature, threshold, leaf, start)


def describe(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its statistics as packed 32-bit floats."""
    def rows(batches):
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in statistics(batch.column(1))], pa.binary())], names=["doc_id", "statistics"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text)).mapInArrow(rows, f"doc_id {key}, statistics binary")


def score_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text: str = "text", label: str = "quality",
                  sample: int = 20_000, threshold: float = 0.3, seed: int = 7) -> DataFrame:
    """Per document: the chance that its label would be 1, and 1 if that reaches ``threshold``.

    ``labels`` holds the ids and 0/1 labels to learn from.  About ``sample`` of
    them, chosen by a hash of the id, are used.  Null and empty texts are scored
    by their length of 0.  Without any label all scores are 0.5.  Rows labelled
    twice teach twice.
    """
    described = stored(describe(docs, id_col=id_col, text=text))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).alias("labelled"), F.col(label).cast("int").alias("y"))
    share = sample / max(1, known.count())
    learn = known.where(uniform("labelled", seed=seed) < share).join(described, F.col("labelled") == F.col("doc_id")).select("y", "statistics").toArrow()
    trees = None
    if learn.num_rows:
        # In a fixed order, so that sums of floats and thus the trees don't depend on the order of partitions.
        pairs = sorted(zip(learn["statistics"].to_pylist(), learn["y"].to_pylist(), strict=True))
        trees = grow(np.stack([np.frombuffer(s, np.float32) for s, _ in pairs]), np.array([y for _, y in pairs], float))

    def scored(batches):
        for batch in batches:
            x = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.float32).reshape(batch.num_rows, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.score(x) if trees else np.full(len(x), 0.5))], names=["doc_id", "score"])

    key = described.schema["doc_id"].dataType.simpleString()
    return described.mapInArrow(scored, f"doc_id {key}, score double").withColumn("predicted", (F.col("score") >= threshold).cast("int"))
