"""Phrases whose words stand together far more often than chance, per language.

Most phrases of a text are rare, and only frequent ones matter.  So the corpus is
read twice.  The first time all phrases are counted in counting quotient filters:
a phrase's fingerprint says by its leading bits (the quotient) where it is counted,
and by its other bits (the remainder) in which cell.  Each portion of text fills a
sorted filter of its own, and the parts of all filters with one quotient are merged
in one task.  Phrases that share a cell can only raise its count, so no frequent
phrase is missed.  The second time, phrases in frequent cells are counted exactly:
there the whole phrase is the remainder, and each task packs the phrases of one
quotient together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import repeat
from zlib import compress, crc32, decompress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipyard.llm.common import text_batches, written

# Phrases in one filter, give or take a batch of text.
PORTION = 8 << 20
# Counted phrases that one task merges, at most about.
MERGED = 2_000_000
# Bits of a fingerprint.  More text needs more cells; each task holds one bit per cell, 128 MB at most.
FEWEST_BITS, MOST_BITS = 26, 30
# Bits of a remainder, at most.
REMAINDER = 18
# Different phrases that one task counts before it sends them.
COUNTED = 300_000
BREAK = b"\xff"  # stands in no UTF-8 text
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * BREAK)
U64 = np.uint64


def to_bytes(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, with all first bytes first, then all second ones: small numbers take little room so."""
    return pa.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), "zstd", asbytes=True)


def from_bytes(data: bytes, kind, length: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    data = pa.decompress(data, size * length, "zstd")
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _unmix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U64(31)) ^ (x >> U64(62))) * U64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> U64(27)) ^ (x >> U64(54))) * U64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> U64(30)) ^ (x >> U64(60))


def permute(packed: list[np.ndarray]) -> list[np.ndarray]:
    """Spread phrases, given as one number per word, evenly over the first number of each; ``restore`` takes it back."""
    first = packed[0]
    for i, other in enumerate(packed[1:], 1):
        first = first ^ _mix(other + U64(i))
    return [_mix(first), *packed[1:]]


def restore(permuted: list[np.ndarray]) -> list[np.ndarray]:
    first = _unmix(permuted[0])
    for i, other in enumerate(permuted[1:], 1):
        first = first ^ _mix(other + U64(i))
    return [first, *permuted[1:]]


def _texts(batches):
    """Per few texts of one language: its name and all words in order, with a break wherever a phrase ends."""
    for batch in text_batches(batches):
        bodies: dict[str, list[bytes]] = defaultdict(list)
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if text:
                bodies[lang].append(text.encode().translate(LETTERS))
        for lang, body in bodies.items():
            yield lang, BREAK.join(body).replace(BREAK, b" \xff ").split()


def _phrases(lang: str, words: list[bytes], longest: int, bits: int, often: np.ndarray | None = None):
    """Per length: the places where phrases start, and their fingerprints; only those in frequent cells if these are given."""
    hashes = np.fromiter(map(crc32, words, repeat(crc32(lang.encode()))), U64, len(words))
    good = np.fromiter(map(BREAK.__ne__, words), bool, len(words))
    for n in range(1, longest + 1):
        if n > 1:
            good = good[:-1] & good[1:]
        at = np.flatnonzero(good)
        cells = (permute([hashes[at + i] for i in range(n)])[0] >> U64(64 - bits)).astype(np.uint32)
        if often is not None:
            found = (often[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
            good[at[~found]] = False
            at, cells = at[found], cells[found]
        if not len(at):
            break
        yield n, at, cells


def _filter(cells: np.ndarray, remainder: int):
    """Fingerprints as a sorted counting quotient filter, one row per quotient in use."""
    cells.sort()
    starts = np.flatnonzero(np.diff(cells, prepend=cells[0] ^ 1))
    counts = np.diff(starts, append=len(cells)).astype(np.uint32)
    cells = cells[starts]
    quotients = cells >> remainder
    edges = np.flatnonzero(np.diff(quotients, prepend=quotients[0] ^ 1))
    ends = np.append(edges[1:], len(cells))
    cells &= (1 << remainder) - 1
    return pa.RecordBatch.from_arrays([
        pa.array(quotients[edges].astype(np.int64)), pa.array(ends - edges),
        pa.array([to_bytes(np.diff(cells[a:b], prepend=np.uint32(0))) for a, b in zip(edges, ends)], pa.binary()),
        pa.array([to_bytes(counts[a:b]) for a, b in zip(edges, ends)], pa.binary())], names=["quotient", "length", "steps", "counts"])


def _frequent_cells(docs: DataFrame, longest: int, least: int, bits: int, remainder: int) -> dict[int, bytes]:
    """Cells in which phrases were counted at least ``least`` times: per quotient one bit for each remainder, compressed."""
    def count(batches):
        waiting, size = [], 0
        for lang, words in _texts(batches):
            for _, _, cells in _phrases(lang, words, longest, bits):
                waiting.append(cells)
                size += len(cells)
            if size >= PORTION:
                yield _filter(np.concatenate(waiting), remainder)
                waiting, size = [], 0
        if size:
            yield _filter(np.concatenate(waiting), remainder)

    def merge(table: pa.Table) -> pa.Table:
        totals = np.zeros(1 << remainder, np.int64)
        for length, steps, counts in zip(*(table[name].to_pylist() for name in ("length", "steps", "counts")), strict=True):
            totals[np.cumsum(from_bytes(steps, np.uint32, length))] += from_bytes(counts, np.uint32, length)
        often = totals >= least
        rows = [(table["quotient"][0].as_py(), to_bytes(np.packbits(often, bitorder="little")))] if often.any() else []
        return pa.table([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], names=["quotient", "often"])

    filters = docs.mapInArrow(count, "quotient bigint, length bigint, steps binary, counts binary")
    return {row.quotient: bytes(row.often) for row in filters.groupBy("quotient").applyInArrow(merge, "quotient bigint, often binary").collect()}


def frequent_phrases(docs: DataFrame, *, lang: str = "lang", text: str = "text", longest: int = 5, least: int = 100) -> DataFrame:
    """All phrases of up to ``longest`` words found at least ``least`` times in a language: lang, phrase, f.

    Words are joined by spaces.  The empty phrase stands for all words of the language.
    ``docs`` is read more than once and has to give the same rows each time.
    """
    docs = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // least).bit_length(), FEWEST_BITS), MOST_BITS)
    remainder = min(REMAINDER, bits - (size // MERGED).bit_length())
    cells = docs.sparkSession.sparkContext.broadcast(_frequent_cells(docs, longest, least, bits, remainder))

    quotients = max(64, size >> 26)

    def count(batches):
        often = np.zeros((1 << bits - remainder, 1 << remainder - 3), np.uint8)
        for quotient, part in cells.value.items():
            often[quotient] = from_bytes(part, np.uint8, often.shape[1])
        often = often.ravel()
        found: dict[str, Counter] = defaultdict(Counter)

        def rows():
            for name, counts in found.items():
                parts = defaultdict(list)
                for phrase in sorted(counts):
                    parts[crc32(phrase) % quotients].append(phrase)
                yield pa.RecordBatch.from_arrays([
                    pa.array([name] * len(parts), pa.string()), pa.array(parts, pa.int64()), pa.array(map(len, parts.values()), pa.int64()),
                    pa.array([compress(b"\n".join(part)) for part in parts.values()], pa.binary()),
                    pa.array([to_bytes(np.array([counts[p] for p in part])) for part in parts.values()], pa.binary())],
                    names=["lang", "quotient", "length", "phrases", "counts"])
            found.clear()

        for name, words in _texts(batches):
            counts = found[name]
            counts[b""] += len(words) - words.count(BREAK)
            for n, at, _ in _phrases(name, words, longest, bits, often):
                counts.update(map(words.__getitem__, at.tolist()) if n == 1 else (b" ".join(words[i:i + n]) for i in at.tolist()))
            if sum(map(len, found.values())) >= COUNTED:
                yield from rows()
        yield from rows()

    def merge(table: pa.Table) -> pa.Table:
        phrases = [phrase for part in table["phrases"].to_pylist() for phrase in decompress(part).decode().split("\n")]
        counts = [from_bytes(part, np.int64, length) for part, length in zip(table["counts"].to_pylist(), table["length"].to_pylist(), strict=True)]
        totals = pa.table({"phrase": phrases, "f": np.concatenate(counts)}).group_by("phrase").aggregate([("f", "sum")])
        totals = totals.filter(pc.greater_equal(totals["f_sum"], least))
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(totals), pa.string()), "phrase": totals["phrase"], "f": totals["f_sum"]})

    counted = docs.mapInArrow(count, "lang string, quotient bigint, length bigint, phrases binary, counts binary")
    return written(counted.groupBy("lang", "quotient").applyInArrow(merge, "lang string, phrase string, f bigint"), "phrases")


def mine_collocations(docs: DataFrame, *, lang: str = "lang", text: str = "text", longest: int = 5, least: int = 100,
                      top: int = 2000, share: int = 100) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words per language by how far they exceed chance.

    Letters A-Z are lower-cased; phrases end at ``. , ; : ! ?`` and line ends.
    Null languages count as ``und``, null texts as empty.  A phrase found ``a``
    times is cut in two where floor(1000 * a * n / (l * r)) is lowest, ``l`` and
    ``r`` being the counts of both parts and ``n`` all words of the language.
    Phrases that stand inside a longer frequent one in at least ``share`` per cent
    of their places are left out.  Equal scores are ordered by ``a``, then by the
    phrase's bytes.
    """
    found = frequent_phrases(docs, lang=lang, text=text, longest=longest, least=least)
    sizes = found.where("phrase = ''").select("lang", F.col("f").alias("n"))
    phrases = found.where("phrase <> ''")
    several = phrases.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    inner = several.where("size > 2").select("lang", "f", F.explode(F.flatten(F.transform(
        F.sequence(F.lit(2), F.col("size") - 1), lambda n: F.transform(
            F.sequence(F.lit(1), F.col("size") - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("f").alias("outer"))
    free = several.join(covered, ["lang", "phrase"], "left").where(F.col("outer").isNull() | (100 * F.col("outer") < share * F.col("f")))

    cuts = free.select("lang", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ").alias("right"))
    both = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"]).join(
        phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    wide = "decimal(38,0)"
    score = F.call_function("div", F.col("a").cast(wide) * F.col("n").cast(wide) * F.lit(1000).cast(wide), F.col("l").cast(wide) * F.col("r").cast(wide))
    named = both.join(sizes, "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    scored = named.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task ranks all phrases of a language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
