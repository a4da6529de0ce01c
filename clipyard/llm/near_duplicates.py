"""Near-duplicate documents: banded minima, b-bit signatures, confirmation on full shingle sets.

1. Documents with equal shingle sets become one.
2. Sets that agree in all minima of a band share a bucket.  In each bucket, all
   are compared with the one that shares most buckets: the original of a group
   of edited copies.  That joins nearly all of a group with few comparisons.
3. Sets that share a bucket with such a component but are not in it are compared
   with its members by their signatures: the low bits of each minimum, packed.
   Equal lanes are counted by bit operations and corrected for chance.  Where the
   threshold may be reached, the full sets decide, in the same task.  A task only
   passes on links that join two groups, so never more than it has sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import join_small, stored, text_batches, utf8, written
from clipyard.llm.components import connected

MINIMA, BANDS, ROWS = 256, 32, 5
BITS = 4
BLOCK = 2_000  # sets on either side of one comparison
BLOCK_SHINGLES = 1_000_000  # and their shingles together, but for a single larger set
MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingles(column: pa.Array, words: int = 2) -> list[np.ndarray]:
    """Per text: sorted distinct 64-bit hashes of its runs of ``words`` words, A-Z in lower case.

    A text with fewer words has all of them as its one shingle; one without any has none.
    """
    data, offsets = utf8(column)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(column)
    inside = (data != 32) & ((data < 9) | (data > 13))
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    starts[begins] = inside[begins]
    at = np.flatnonzero(starts)
    if not len(at):
        return [np.zeros(0, np.uint64)] * len(column)
    small = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    word = np.cumsum(starts) - 1
    place = np.arange(len(data)) - at[np.maximum(word, 0)]
    powers = np.cumprod(np.full(int(place[inside].max()) + 1, MIX))
    small = np.where(inside, (small + np.uint64(1)) * powers[np.where(inside, place, 0)], np.uint64(0))
    hashes = _mixed(np.add.reduceat(small, at))
    first = np.searchsorted(at, offsets)
    out = []
    for lo, hi in zip(first[:-1], first[1:], strict=True):
        h = hashes[lo:hi]
        n = max(1, len(h) - words + 1)
        run = np.zeros(n, np.uint64) + np.uint64(min(len(h), words))
        for k in range(min(words, len(h))):
            run = run * MIX + h[k:k + n]
        out.append(np.unique(_mixed(run)) if len(h) else h)
    return out


def _factors(seed: int = 1) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)


def minima(shingle: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least value of each hash function over one set."""
    low = (shingle >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for start in range(0, len(low), 1024):
        np.minimum(out, np.multiply.outer(factors, low[start:start + 1024]).min(1), out=out)
    return out


def packed(least: np.ndarray) -> np.ndarray:
    """Low bits of the minima, BITS to a lane."""
    # The low bits of a multiple by an odd factor follow the set's own low bits, so mix first.
    lanes = (_mixed(least.astype(np.uint64)) & np.uint64(2 ** BITS - 1)).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(lanes << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), 1)


def similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Estimated share of equal minima between one packed signature and many, corrected for lanes equal by chance."""
    x = one ^ many
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    differ = np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(-1, dtype=np.int64)
    chance = 2.0 ** -BITS
    return (1 - differ / MINIMA - chance) / (1 - chance)


def signatures(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", words: int = 2) -> DataFrame:
    """Per document: set size, a fingerprint of the set, one hash per band and the packed signature."""
    def rows(batches):
        factors = _factors()
        for batch in text_batches(batches):
            size, print_, bands, sigs = [], [], [], []
            for s in shingles(batch.column(1), words):
                least = minima(s, factors)
                keys = np.zeros(BANDS, np.uint64)
                for r in range(ROWS):
                    keys = _mixed(keys * MIX + least[r:BANDS * ROWS:ROWS])
                keys = _mixed(keys + np.arange(BANDS, dtype=np.uint64))
                size.append(len(s))
                print_.append(np.array([s.sum(), np.bitwise_xor.reduce(s * MIX ^ (s >> np.uint64(7)))] if len(s) else [0, 0], np.uint64).tobytes())
                bands.append(keys.view(np.int64))
                sigs.append(packed(least).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size, pa.int64()), pa.array(print_, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64())), pa.array(sigs, pa.binary())],
                                             names=["doc_id", "n_shingles", "fingerprint", "bands", "signature"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text)).mapInArrow(
        rows, f"doc_id {key}, n_shingles bigint, fingerprint binary, bands array<bigint>, signature binary")


def confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have the wanted similarity."""
    def check(batches):
        for batch in text_batches(batches, 256):
            keep = []
            for i, (x, y) in enumerate(zip(shingles(batch.column(2), words), shingles(batch.column(3), words), strict=True)):
                common = len(x) + len(y) - len(np.union1d(x, y))
                if len(x) and len(y) and 100 * common >= percent * (len(x) + len(y) - common):
                    keep.append(i)
            yield batch.select([0, 1]).take(pa.array(keep, pa.int64()))

    key = pairs.schema["a"].dataType.simpleString()
    one, other = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), texts.select(F.col("doc_id").alias("b"), F.col("text").alias("tb"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "ta", "tb").mapInArrow(check, f"a {key}, b {key}")


def _dealt(open_: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets that share buckets with each ``main`` component, dealt to comparisons.

    Sets in the component and sets outside it are dealt to blocks.  Each block of
    outer sets meets each other block in one task, named by ``one`` and ``other``;
    ``second`` marks the sets of the latter.
    """
    placed = open_.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").join(
        groups.select(F.col("id").alias("main"), F.col("component").alias("core")), "main", "left").select(
        "main", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component"),
        (F.coalesce("component", "doc_id") != F.coalesce("core", "main")).alias("outside"))

    def needed(side):
        return F.greatest(F.ceil(F.count_if(side) / BLOCK), F.ceil(F.sum(F.when(side, F.col("n_shingles")).otherwise(0)) / BLOCK_SHINGLES))

    blocks = placed.groupBy("main").agg(needed(F.col("outside")).alias("outer"), needed(~F.col("outside")).alias("inner"))
    own, outer, inner = (F.col(c) for c in ("own", "outer", "inner"))

    def each(n, task):
        return F.transform(F.filter(F.sequence(F.lit(0).cast("long"), n), lambda k: k < n), lambda k: F.struct(
            *(c.alias(name) for c, name in zip(task(k), ("one", "other", "second"), strict=True))))

    meets = F.when(F.col("outside"), F.concat(
        each(outer, lambda k: (F.least(own, k), F.greatest(own, k), own > k)),
        each(inner, lambda k: (own, -1 - k, F.lit(False))))).otherwise(each(outer, lambda k: (k, -1 - own, F.lit(True))))
    return placed.join(blocks.where("outer > 0"), "main").withColumn(
        "own", F.pmod(F.xxhash64("doc_id"), F.when(F.col("outside"), outer).otherwise(inner))).withColumn(
        "meet", F.explode(meets)).select("main", "meet.*", "doc_id", "component")


def _shared(one: np.ndarray, many: list[np.ndarray]) -> np.ndarray:
    """How many members of one sorted set each of the others has; none is empty."""
    together = np.concatenate(many)
    found = one[np.minimum(np.searchsorted(one, together), len(one) - 1)] == together
    return np.add.reduceat(found, np.cumsum([0, *map(len, many[:-1])]), dtype=np.int64)


def _joining(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different groups among the sets of each comparison, only as many as join them."""
    least = percent / 100 - 3.5 * np.sqrt(0.16 / MINIMA) / (1 - 2.0 ** -BITS)

    def compare(table: pa.Table) -> pa.Table:
        ids, second = table["doc_id"].to_numpy(), table["second"].to_numpy()
        _, group = np.unique(table["component"].to_numpy(), return_inverse=True)
        sigs = np.stack([np.frombuffer(x, np.uint64) for x in table["signature"].to_pylist()])
        full = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
        size = np.array(list(map(len, full)))
        alone = table["one"][0] == table["other"][0]  # a block with itself
        other = np.flatnonzero(second | alone)
        links = []
        for i in np.flatnonzero(~second):
            near = other[group[other] != group[i]]
            alike = similarity(sigs[i], sigs[near])
            near = near[alike >= least][np.argsort(-alike[alike >= least], kind="stable")]
            for start in range(0, len(near), 64):
                some = near[start:start + 64]
                some = some[group[some] != group[i]]  # what was joined meanwhile needs no further link
                if not len(some):
                    continue
                common = _shared(full[i], [full[j] for j in some])
                for j in some[100 * common >= percent * (size[i] + size[some] - common)]:
                    if group[j] != group[i]:
                        links.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        return pa.table({"a": [a for a, _ in links], "b": [b for _, b in links]}, schema=pa.schema([("a", table["doc_id"].type), ("b", table["doc_id"].type)]))

    key = dealt.schema["doc_id"].dataType.simpleString()
    return dealt.join(sets, "doc_id").groupBy("main", "one", "other").applyInArrow(compare, f"a {key}, b {key}")


def _full_sets(texts: DataFrame, words: int) -> DataFrame:
    def rows(batches):
        for batch in text_batches(batches):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s.tobytes() for s in shingles(batch.column(1), words)], pa.binary())], names=["doc_id", "shingles"])

    return texts.select("doc_id", "text").mapInArrow(rows, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, shingles binary")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: shingle count, the smallest id of its group, and whether it is the one to keep.

    Documents are linked if 100 times the shingles they share reach ``percent``
    times those that either has; groups are what links connect.  Null texts and
    texts without words are linked with nothing, and so are documents without an
    id, which are groups of their own and kept.  Ids must be whole numbers;
    rows that repeat an id and text are in one group.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    everything = written(signatures(docs, words=words), "signatures")
    found = everything.where("doc_id is not null")
    sets = stored(found.where("n_shingles > 0").groupBy("n_shingles", "fingerprint").agg(F.min("doc_id").alias("first")))
    member = found.select("doc_id", "n_shingles", "fingerprint").join(sets, ["n_shingles", "fingerprint"], "left")
    nodes = found.join(sets.select(F.col("first").alias("doc_id")), "doc_id").dropDuplicates(["doc_id"])
    rows = nodes.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("of")).where("of > 1")
    rows = written(rows.join(shared, "key"), "buckets")

    # The set that shares most buckets leads each bucket.
    known = rows.groupBy("doc_id").agg(F.sum("of").alias("known"))
    leaders = rows.join(known, "doc_id").groupBy("key").agg(
        F.max(F.struct("known", -F.col("doc_id"), "n_shingles")).alias("top")).select(
        "key", (-F.col("top.col2")).alias("leader"), F.col("top.n_shingles").alias("size"))
    close = 100 * F.least("n_shingles", "size") >= percent * F.greatest("n_shingles", "size")
    stars = stored(rows.join(leaders, "key").where(close & (F.col("leader") != F.col("doc_id"))).select(
        F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct())
    ids = stored(rows.select("doc_id").distinct())
    texts = written(join_small(docs.select(F.struct("doc_id", "text").alias("d")), ids, F.col("d.doc_id") == F.col("doc_id"), "left_semi")
                    .select("d.*"), "texts")
    links = stored(confirmed(stars, texts, words, percent))
    groups = connected(links)

    # Sets that share a bucket but no component yet.
    of = groups.withColumnRenamed("id", "doc_id")
    placed = rows.join(of, "doc_id", "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mains = leaders.join(of.withColumnRenamed("doc_id", "leader"), "leader", "left").select(
        "key", F.coalesce("component", "leader").alias("main"))
    placed = placed.join(mains, "key")
    mixed = placed.groupBy("key").agg(F.bool_or(F.col("component") != F.col("main")).alias("mixed")).where("mixed").select("key")
    open_ = stored(placed.join(mixed, "key").select("main", "doc_id").distinct().join(nodes.select("doc_id", "n_shingles"), "doc_id"))
    full = _full_sets(texts.join(open_.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), words)
    sets = written(full.join(nodes.select("doc_id", "signature"), "doc_id"), "open-sets")
    groups = connected(links.unionByName(stored(_joining(_dealt(open_, groups), sets, percent))))
    result = member.join(groups, F.col("first") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))
    nameless = everything.where("doc_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return result.unionByName(nameless).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
