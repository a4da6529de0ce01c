"""Exact token counts of whole texts, huge ones included.

A subword merge never joins two characters that stand side by side in no
vocabulary piece.  Between such characters a text can be cut without changing
any token: the cut is a proven boundary.

- Ordinary texts are cut before blanks.  Each distinct part is encoded once and
  its count remembered.
- Huge texts are encoded in overlapping chunks with token offsets.  Neighbouring
  chunks are spliced at a proven boundary inside their overlap at which both
  have a token start.  An overlap without one is widened until it has one.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import text_batches

BLANK = "▁"
PARTS = re.compile(f"(?<=[^ {BLANK}])[ {BLANK}]")
REMEMBERED = 300_000


class Counter:
    """Counts tokens with one SentencePiece model of type BPE that leaves texts as they are."""

    def __init__(self, model_file: str, chunk: int = 50_000, overlap: int = 200):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.chunk, self.overlap = chunk, overlap
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.inner = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        if any(pair[1] == BLANK and pair[0] != BLANK for pair in self.inner):
            raise ValueError("the model has pieces that span words")
        probe = "Aé ﬁ　 x"
        if self.model.decode(self.model.encode(probe)) != probe:
            raise ValueError("the model rewrites texts before it encodes them")
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        parts = [None if len(t) > self.chunk else PARTS.split(t) for t in texts]
        known = self.known
        new = list({p for ps in parts if ps for p in ps if p not in known})
        known.update(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True)) if new else None
        # A blank that ends a text is a token of its own; the part after it is empty and counts none.
        return [self.spliced(t) if ps is None else sum(map(known.__getitem__, ps)) + (len(ps) > 1 and not ps[-1])
                for t, ps in zip(texts, parts, strict=True)]

    def boundary(self, text: str, low: int, high: int) -> int | None:
        """The last proven boundary between two characters of ``text`` within (low, high)."""
        for x in range(high - 1, low, -1):
            if text[x - 1:x + 1].replace(" ", BLANK) not in self.inner:
                return x
        return None

    def starts(self, text: str) -> list[int]:
        return [p.begin for p in self.model.encode(text, return_type="proto").pieces]

    def spliced(self, text: str) -> int:
        """Tokens of a huge text.  ``begin`` is where the current chunk starts, ``done`` where its counting starts."""
        total, begin, done, end = 0, 0, 0, min(len(text), self.chunk)
        at = self.starts(text[:end])
        while end < len(text):
            width = self.overlap
            while (cut := self.boundary(text, max(done, end - width), end)) is None and end - width > done:
                width *= 2
            if cut is None:  # no boundary since the last splice: this chunk must grow
                end = min(len(text), end + (end - begin))
                at = self.starts(text[begin:end])
                continue
            after = max(done, end - width)
            following = min(len(text), after + self.chunk + width)
            then = self.starts(text[after:following])
            left, right = self.offset(text, begin, cut), self.offset(text, after, cut)
            i, j = bisect_left(at, left), bisect_left(then, right)
            if i == len(at) or at[i] != left or j == len(then) or then[j] != right:
                raise AssertionError("chunks disagree at a proven boundary")
            total += i - bisect_left(at, self.offset(text, begin, done)) if done else i
            begin, done, end, at = after, cut, following, then
        return total + len(at) - (bisect_left(at, self.offset(text, begin, done)) if done else 0)

    @staticmethod
    def offset(text: str, begin: int, at: int) -> int:
        return len(text[begin:at].encode())


def count_tokens(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text: str = "text",
                 limit: int = 4096, chunk: int = 50_000, overlap: int = 200) -> DataFrame:
    """Per document: bytes, tokens as the model's library counts them, and whether they exceed ``limit``.

    ``model_file`` must be readable on every executor.  Null and empty texts
    have 0 bytes and 0 tokens.  Repeated rows are counted each.  No begin, end
    or other special tokens are added, and their strings are ordinary text.
    """
    def counted(batches):
        counter = Counter(model_file, chunk, overlap)
        for batch in text_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counter.count(texts), pa.int64())], names=["doc_id", "n_tokens"])

    key = docs.schema[id_col].dataType.simpleString()
    # The length in bytes travels beside the key, so that texts go to Python once and never come back.
    rows = docs.select(F.struct(F.col(id_col).alias("k"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("b")).alias("doc_id"), F.col(text))
    counts = rows.mapInArrow(counted, f"doc_id struct<k: {key}, b: bigint>, n_tokens bigint")
    return counts.select(F.col("doc_id.k").alias("doc_id"), F.col("doc_id.b").alias("n_bytes"), "n_tokens",
                         (F.col("n_tokens") > limit).alias("over_limit"))
