"""Packing documents into training sequences of one length, by minimum bin slack.

Whole windows are cut off a long document; what remains of it waits with the ends
of the others.  Each sequence then takes the longest end that waits and the set
of other ends whose lengths come closest to filling the rest.  That set is found
by subset sums: a bit set of the sums that the waiting lengths can reach, and a
walk back through it for the number taken of each length.

Only where no set fills a sequence, one more document is cut.  So sequences are
full, and few documents are cut that could stay whole.  What is left at the end
of a task fills sequences with lengths of powers of two, which need no padding.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from clipyard.llm.common import text_batches

# How byte-level tokenizers split a text before they merge.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tokens that wait for a sequence at once: four bytes each.
WAITING = 4_000_000


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(tokenizer_file: str):
    """A function from a text to its token ids, as the tokenizers library gives them without added special tokens.

    A plain byte-level vocabulary whose merges are ordered by id is a table of
    ranks, which tiktoken applies several times faster with the same result.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(tokenizer_file, encoding="utf-8") as file:
        form = json.load(file)
    vocabulary, merges = form["model"]["vocab"], form["model"].get("merges", [])
    split = form.get("pre_tokenizer") or {}
    made = [vocabulary.get("".join(m) if isinstance(m, list) else m.replace(" ", "")) for m in merges]
    special = {t["content"]: t["id"] for t in form["added_tokens"]}
    plain = (form["normalizer"] is None and split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split["use_regex"]
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in form["added_tokens"])
             and None not in made and made == sorted(made))
    model = Tokenizer.from_file(tokenizer_file)

    def by_library(text: str) -> np.ndarray:
        return np.array(model.encode(text, add_special_tokens=False).ids, "<u4")

    if not plain:
        return by_library

    byte = byte_characters()
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def by_ranks(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")
        except ValueError:  # a run of blanks too long for its splitting
            return by_library(text)

    return by_ranks


def fullest(counts: dict[int, int], capacity: int) -> tuple[Counter, int]:
    """How many to take of each length to fill ``capacity`` best, the longest included, and the room that stays."""
    longest = max(counts)
    room = capacity - longest
    reached, steps = 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, many = counts[length] - (length == longest), 1
        while left and not reached >> room & 1:
            take = min(many, left, room // length)
            if not take:
                break
            steps.append((length, take, reached))
            reached |= (reached << take * length) & ((1 << room + 1) - 1)
            left, many = left - take, 2 * many
        if reached >> room & 1:
            break
    total = at = reached.bit_length() - 1
    taken = Counter({longest: 1})
    for length, take, before in reversed(steps):
        if not before >> at & 1:
            taken[length] += take
            at -= take * length
    return taken, room - total


def arrange(ends: list[tuple[int, int, int]], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) that hold every end of a document once."""
    waiting = defaultdict(list)
    for document, start, length in ends:
        waiting[length].append((document, start))
    sequences = []

    def take(length, part=None):
        document, start = waiting[length].pop()
        if not waiting[length]:
            del waiting[length]
        if part is not None and part < length:
            waiting[length - part].append((document, start + part))
        return document, start, length if part is None else part

    total = sum(length for _, _, length in ends)
    while total >= capacity:
        taken, room = fullest({length: len(items) for length, items in waiting.items()}, capacity)
        # The same set serves as long as there is enough of each length, with one more to cut where room stays.
        times = min(len(waiting[length]) // many for length, many in taken.items()) if not room else 1
        for _ in range(times):
            sequence = [take(length) for length, many in taken.items() for _ in range(many)]
            if room:
                sequence.append(take(max(waiting), room))
            sequences.append(sequence)
        total -= capacity * times
    size = capacity
    while total:
        while size > total:
            size = 1 << size.bit_length() - 1 - (size & size - 1 == 0)
        sequence, room = [], size
        while room:
            length = max((x for x in waiting if x <= room), default=max(waiting))
            sequence.append(take(length, min(length, room)))
            room -= sequence[-1][2]
        sequences.append(sequence)
        total -= size
    return sequences


def pack_documents(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its token ids, and its sequence and offset there.

    Every document is its ids and ``end_id``; null and empty texts are that id
    alone.  Sequences have ``length`` ids, or a smaller power of two for the last
    few of a task, and are never padded.  Each task packs the documents that it
    reads, so nothing is shuffled; repeated rows are packed each.
    ``tokenizer_file`` must be readable on every executor.  ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    key = docs.schema[id_col].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(batches):
        encode = load_encoder(tokenizer_file)
        end = np.array([end_id], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 40

        def rows(keys, ids, sequences):
            nonlocal number
            pieces = [(document, start, size, number + i, offset) for i, sequence in enumerate(sequences)
                      for (document, start, size), offset in zip(sequence, np.cumsum([0] + [p[2] for p in sequence]).tolist())]
            number += len(sequences)
            keys = pa.concat_arrays(keys)
            for at in range(0, len(pieces), 2000):
                document, start, size, sequence, offset = zip(*pieces[at:at + 2000])
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array(document)), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                    pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(document, start, size)], pa.binary()),
                    pa.array([len(ids[d]) // 4 for d in document], pa.int64()), pa.array(sequence, pa.int64()), pa.array(offset, pa.int64())], names=names)

        keys, ids, ends, tokens = [], [], [], 0
        for batch in text_batches(batches):
            found = [encode(t or "").tobytes() + end for t in batch.column(1).to_pylist()]
            whole = []
            for document, i in enumerate(found, len(ids)):
                n = len(i) // 4
                whole += [[(document, start, length)] for start in range(0, n - length + 1, length)]
                if n % length:
                    ends.append((document, n - n % length, n % length))
            keys.append(batch.column(0))
            ids += found
            tokens += sum(map(len, found)) // 4
            yield from rows(keys, ids, whole) if whole else ()
            if tokens >= WAITING:
                yield from rows(keys, ids, arrange(ends, length))
                keys, ids, ends, tokens = [], [], [], 0
        yield from rows(keys, ids, arrange(ends, length)) if ends else ()

    return docs.select(id_col, text).mapInArrow(
        packed, f"doc_id {key}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
