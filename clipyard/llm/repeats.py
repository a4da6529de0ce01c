"""Remove passages that occur more than once anywhere in the corpus, byte by byte.

A passage is a string of ``length`` bytes.  Its anchor is the run of GRAM bytes
in it that hashes lowest, so equal passages have equal anchors wherever they
start.

1. Each text is cut into stretches of starts that share an anchor.  Stretches
   whose anchor occurs nowhere else hold no repeated passage.
2. The other stretches are dealt by anchor, equal ones only once.  In each task
   their suffixes are sorted to ``length`` bytes by deep-shallow sorting: large
   groups by multikey quicksort, eight bytes at a time; groups that have become
   small are ordered by blind tries, which look at branching bytes only and
   compare each suffix in full once.  Where too many different stretches share an
   anchor for one task, they are split into bands of starts that lie about equally
   far before it.  All passages of a band have a long core in common, which includes
   the anchor; equal passages have equal cores.  So the pieces are dealt by their
   cores and sorted there, and what still meets too often is split into narrower
   bands.  The narrowest hold one passage each.
3. Starts of equal suffixes go back to their documents, where the bytes that they
   cover are cut out.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import join_small, small_order, stored, utf8, written

GRAM = 32
SMALL = 8       # suffixes that a blind trie orders
SHALLOW = 24    # bytes that quicksort sorts before tries may take over
BLOCK = 1 << 18  # small, to stay in the processor's caches
MANY = 1_000    # stretches or pieces with one core that are sorted together
NARROWER = 4    # by how much the next bands are narrower


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def blocks(column: pa.Array, length: int, size: int = BLOCK):
    """Texts in portions of about ``size`` bytes: rows, offsets within their texts, bytes, portion bounds.

    A text longer than that is cut into portions that overlap, so that each
    start of a passage lies in exactly one of them, with the whole passage.
    """
    data, offsets = utf8(column)
    rows, begins, parts, held = [], [], [], 0
    for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        for begin in range(0, max(0, end - start - length + 1), size):
            part = data[start + begin:min(end, start + begin + size + length - 1)]
            rows.append(i)
            begins.append(begin)
            parts.append(part)
            held += len(part)
            if held >= size:
                yield np.array(rows), np.array(begins), np.concatenate(parts), np.cumsum([0, *map(len, parts)])
                rows, begins, parts, held = [], [], [], 0
    if rows:
        yield np.array(rows), np.array(begins), np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def first_lowest(h: np.ndarray, window: int) -> np.ndarray:
    """The place of the lowest number in each window, the first of those that agree in all bits but the last few.

    A window starts in one row of ``window`` numbers and ends in the next, so its lowest
    is the lower one of what is lowest from its start on and up to its end.
    """
    bits = np.uint64(len(h).bit_length())
    keys = np.full(-(-len(h) // window) * window, ~np.uint64(0))
    keys[:len(h)] = h >> bits << bits | np.arange(len(h), dtype=np.uint64)
    rows = keys.reshape(-1, window)
    ahead = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    before = np.minimum.accumulate(rows, 1).ravel()
    low = np.minimum(ahead[:len(h) - window + 1], before[window - 1:len(h)])
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor place and anchor hash of each stretch in the portions."""
    h = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[data]
    step = 1
    while step < GRAM:
        h = h[:-step] * np.uint64(0x2545F4914F6CDD1D + 2 * step) + h[step:]
        step *= 2
    h = _mix(h)
    at = first_lowest(h, length - GRAM + 1)
    # Windows that cross from one portion into the next hold no passage.
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    place = at[starts]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(starts) != 1)]))
    count = np.diff(np.append(new, len(starts)))
    return starts[new], count, place[new], h[place[new]]


def _found(column: pa.Array, length: int):
    """Stretches of the texts, portion by portion: row, first start in the text, and what ``stretches`` returns."""
    for rows, begins, data, bounds in blocks(column, length):
        first, count, place, h = stretches(data, bounds, length)
        part = np.searchsorted(bounds, first, side="right") - 1
        yield rows[part], begins[part] + first - bounds[part], data, first, count, place - first, h


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row per stretch: document, first start, and the hash of its anchor."""
    def find(batches):
        for batch in batches:
            for row, start, _, _, _, _, h in _found(batch.column(1), length):
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(h.view(np.int64))],
                                                 names=["doc_id", "first", "anchor"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {key}, first int, anchor bigint")


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to ``length``."""
    out = np.full(len(a), length)
    live = np.arange(len(a))
    for depth in range(0, length, 8):
        depth = min(depth, length - 8)
        x = words[a[live] + depth] ^ words[b[live] + depth]
        differ = x != 0
        if differ.any():
            x = x[differ]
            out[live[differ]] = depth + np.bitwise_count((x & (~x + np.uint64(1))) - np.uint64(1)) // 8
            live = live[~differ]
            if not len(live):
                break
    return out


def _tries(data: np.ndarray, words: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes equal another of their group, by one blind trie per group, all grown side by side.

    A trie is kept as the suffixes it holds, each with the one it branches off
    from, the depth of that branch, and its byte there.
    """
    first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    size = np.diff(np.append(first, len(group)))
    twin = np.zeros(len(starts), bool)
    parent = np.full((len(first), SMALL), -1, np.int8)
    depth = np.full((len(first), SMALL), length, np.int16)
    byte = np.zeros((len(first), SMALL), np.uint8)
    for t in range(1, int(size.max(initial=0))):
        g = np.flatnonzero(size > t)
        here = first[g]
        new = starts[here + t]
        now, deep = np.zeros(len(g), np.int64), np.full(len(g), -1)
        live = np.arange(len(g)) if t > 1 else np.zeros(0, np.int64)
        while len(live):  # follow matching branches, the shallowest first, without reading what lies between
            branch = depth[g[live], 1:t]
            fits = (parent[g[live], 1:t] == now[live, None]) & (branch > deep[live, None]) & (branch < length)
            fits &= data[new[live, None] + np.minimum(branch, length - 1)] == byte[g[live], 1:t]
            branch = np.where(fits, branch, length)
            to = branch.argmin(1)
            moved = branch[np.arange(len(live)), to] < length
            live, to, branch = live[moved], to[moved], branch[moved]
            now[live], deep[live] = to + 1, branch[np.arange(len(live)), to]
        same = _common(words, new, starts[here + now], length)
        equal = same >= length
        twin[here[equal] + t] = twin[here[equal] + now[equal]] = True
        # The branch leaves from the ancestor that the new suffix still agrees with at that depth.
        up = np.flatnonzero((now > 0) & (depth[g, now] > same))
        while len(up):
            now[up] = parent[g[up], now[up]]
            up = up[(now[up] > 0) & (depth[g[up], now[up]] > same[up])]
        g, now, same, new = g[~equal], now[~equal], same[~equal], new[~equal]
        parent[g, t], depth[g, t], byte[g, t] = now, same, data[new + same]
    return twin


def repeated(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes agree with another of the same group for ``length`` bytes, by deep-shallow sorting."""
    data = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    found = np.zeros(len(starts), bool)
    order = np.argsort(group, kind="stable")
    group = group[order]
    # The last bytes first: with the first ones they lie farthest from the anchor, which all of a group have in common.
    for done, depth in enumerate([length - 8, *range(0, length - 8, 8), length]):
        new = np.concatenate([[True], group[1:] != group[:-1]])
        group = np.cumsum(new) - 1
        size = np.bincount(group)[group]
        if depth == length:
            found[order[size > 1]] = True
            break
        small = (size <= SMALL) & (size > 1) if 8 * done >= SHALLOW else size < 0
        if small.any():
            found[order[small]] = _tries(data, words, starts[order[small]], group[small], length)
        keep = (size > 1) & ~small
        order, group = order[keep], group[keep]
        if not len(order):
            break
        word = words[starts[order] + depth]
        head = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        count = np.diff(np.append(head, len(group)))
        uneven = np.repeat(np.bitwise_or.reduceat(word ^ np.repeat(word[head], count), head) != 0, count)
        if uneven.any():  # groups that agree in these eight bytes stay as they are
            part = np.flatnonzero(uneven)
            way = np.argsort(word[part])
            way = way[small_order(group[part[way]])]
            order[part], word[part] = order[part[way]], word[part[way]]
            split = np.concatenate([[True], (group[1:] != group[:-1]) | (uneven[1:] & (word[1:] != word[:-1]))])
            group = np.cumsum(split)
    return found


def _sorted(rows: DataFrame, length: int) -> DataFrame:
    """Per stretch with repeated passages: its two hashes and the runs of repeated starts, as pairs of 16-bit numbers."""
    def handle(held):
        t = pa.Table.from_batches(held)
        data, offsets = utf8_bytes(t["bytes"])
        count = np.diff(offsets) - length + 1
        stretch = np.repeat(np.arange(len(count)), count)
        within = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
        starts = offsets[:-1][stretch] + within
        # Equal passages lie equally far before their anchor.
        _, anchor = np.unique(t["anchor"].to_numpy(), return_inverse=True)
        group = anchor[stretch] * (length + 1) + (t["anchor_at"].to_numpy()[stretch] - within)
        hit = repeated(data, starts, group, length) | t["twice"].to_numpy()[stretch]
        edge = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        # A run ends at the end of its stretch.
        ends = np.cumsum(count)
        use = np.flatnonzero(np.add.reduceat(hit, ends - count) > 0)
        cuts = np.unique(np.concatenate([edge, (ends - count)[use]]))
        runs = cuts[hit[np.minimum(cuts, len(hit) - 1)] & (cuts < len(hit))]
        stop = np.append(cuts, len(hit))[np.searchsorted(cuts, runs) + 1]
        owner = stretch[runs]
        stop = np.minimum(stop, ends[owner])
        pairs = np.stack([runs - (ends - count)[owner], stop - (ends - count)[owner]], 1).astype(np.uint16)
        bounds = np.searchsorted(owner, use), np.searchsorted(owner, use, side="right")
        packed = [pairs[a:b].tobytes() for a, b in zip(*bounds, strict=True)]
        take = pa.array(use)
        return pa.RecordBatch.from_arrays([t["c1"].take(take).combine_chunks(), t["c2"].take(take).combine_chunks(), pa.array(packed, pa.binary())], names=["c1", "c2", "runs"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            anchor = batch.column(0).to_numpy()
            start = 0
            while start < len(anchor):
                # Whole anchors only: a portion ends where the anchor changes.
                if held and size >= 8 << 20 and anchor[start] != held[-1].column(0)[-1].as_py():
                    yield handle(held)
                    held, size = [], 0
                stop = min(len(anchor), start + 4096)
                stop = int(np.searchsorted(anchor, anchor[stop - 1], side="right"))
                held.append(batch.slice(start, stop - start))
                size += held[-1].nbytes
                start = stop
        if held:
            yield handle(held)

    return rows.select("anchor", "anchor_at", "c1", "c2", "bytes", "twice").mapInArrow(run, "c1 bigint, c2 bigint, runs binary")


def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame, bool]:
    """The stretches whose anchors have up to MANY of them, the others, and whether there are others."""
    many = stored(rows.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > MANY).select(F.col("anchor").alias("frequent")))
    same = F.col("anchor") == F.col("frequent")
    return join_small(rows, many, same, "left_anti"), join_small(rows, many, same, "left_semi"), not many.isEmpty()


def _distinct(rows: DataFrame) -> DataFrame:
    """Equal stretches once, with ``twice`` set where there were more."""
    return stored(rows.groupBy("anchor", "anchor_at", "c1", "c2").agg(
        F.first("bytes").alias("bytes"), (F.bool_or("twice") | (F.count(F.lit(1)) > 1)).alias("twice")))


def bands(value: bytes, anchor_at: int, width: int, length: int):
    """A stretch's pieces: first start, core's hash, and bytes of each band of ``width`` distances before the anchor."""
    last = len(value) - length
    for band in range((anchor_at - last) // width, anchor_at // width + 1):
        near, far = anchor_at - band * width, anchor_at - band * width - width + 1
        low = max(0, far)
        core = hashlib.blake2b(value[near:far + length], digest_size=8, salt=f"{width} {band}".encode()).digest()
        yield low, int.from_bytes(core, "little", signed=True), value[low:min(last, near) + length]


def _banded(rows: DataFrame, width: int, length: int) -> DataFrame:
    """The stretches' pieces, each like a stretch of its own, with the stretch (s1, s2) and the place it comes from."""
    def split(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                out = [(s1, s2, low, core, anchor_at - low, piece, twice) for s1, s2, anchor_at, value, twice in zip(*(c.to_pylist() for c in part.columns), strict=True)
                       for low, core, piece in bands(value, anchor_at, width, length)]
                s1, s2, low, core, anchor_at, pieces, twice = zip(*out, strict=True)
                pair = np.frombuffer(b"".join(map(_digest, pieces)), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s1), pa.array(s2), pa.array(low, pa.int32()), pa.array(core, pa.int64()), pa.array(anchor_at, pa.int32()),
                     pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(pieces, pa.binary()), pa.array(twice)],
                    names=["s1", "s2", "low", "anchor", "anchor_at", "c1", "c2", "bytes", "twice"])

    return written(rows.select("c1", "c2", "anchor_at", "bytes", "twice").mapInArrow(
        split, "s1 bigint, s2 bigint, low int, anchor bigint, anchor_at int, c1 bigint, c2 bigint, bytes binary, twice boolean"), "bands")


def _moved(batches):
    """Runs of starts in a piece as runs in the stretch that it comes from."""
    for batch in batches:
        runs = [(np.frombuffer(r, np.uint16) + np.uint16(low)).tobytes() for r, low in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(runs, pa.binary())], names=["c1", "c2", "runs"])


def _repeated_starts(rows: DataFrame, length: int) -> DataFrame:
    """Per stretch the runs of starts of repeated passages, in one or more rows."""
    width, found, sources = length - GRAM + 1, [], []
    while True:
        few, many, more = _split(rows)
        found.append(_sorted(few.repartition("anchor").sortWithinPartitions("anchor"), length))
        if not more or width == 1:
            break
        width = max(1, width // NARROWER)
        pieces = _banded(_distinct(many), width, length)
        sources.append(pieces.select("s1", "s2", "low", "c1", "c2"))
        rows = _distinct(pieces)
    runs = found.pop()
    while sources:
        back = sources.pop().join(stored(runs), ["c1", "c2"]).select("s1", "s2", "runs", "low")
        runs = found.pop().unionByName(back.mapInArrow(_moved, "c1 bigint, c2 bigint, runs binary"))
    return runs


def utf8_bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and where each value starts."""
    column = pa.concat_arrays([c.cast(pa.large_binary()) for c in column.chunks])
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def _cut(text: bytes, runs: list[tuple[int, int]], length: int) -> tuple[int, int, bytes]:
    """Bytes removed, spans removed and what is left, for sorted runs of starts."""
    kept, spans, done, gone = [], 0, 0, 0
    for start, stop in runs:
        end = stop - 1 + length
        if start > done or not spans:
            kept.append(text[done:start])
            spans += 1
            gone += end - start
        else:
            gone += max(0, end - done)
        done = max(done, end)
    return gone, spans, b"".join([*kept, text[done:]])


def _digest(value: bytes) -> bytes:
    return hashlib.blake2b(value, digest_size=16).digest()


def _packed(batches):
    """Lists of starts as 32-bit numbers."""
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.array(p, np.int32).tobytes() for p in batch.column(1).to_pylist()], pa.binary())],
                                         names=["doc_id", "places"])


def _joined(batches):
    """Each document's runs of repeated starts, in order and joined where they touch, as pairs of 32-bit numbers."""
    for batch in batches:
        first, runs = batch.column(1).flatten().flatten()
        parts = runs.flatten()
        data, offsets = utf8_bytes(pa.chunked_array([parts]))
        # Which stretch each pair belongs to, and which document that is in.
        stretch = np.repeat(np.repeat(np.arange(len(runs)), np.asarray(runs.value_lengths())), np.diff(offsets) // 4)
        document = np.repeat(np.arange(batch.num_rows), np.asarray(batch.column(1).value_lengths()))[stretch]
        pairs = np.frombuffer(data.tobytes(), np.uint16).reshape(-1, 2).astype(np.int32) + np.asarray(first)[stretch, None]
        order = np.lexsort((pairs[:, 0], document))
        pairs, document = pairs[order], document[order]
        new = np.flatnonzero(np.concatenate([[True], (document[1:] != document[:-1]) | (pairs[1:, 0] > pairs[:-1, 1])]))
        joined = np.stack([pairs[new, 0], pairs[np.append(new[1:], len(pairs)) - 1, 1]], 1)
        bounds = np.searchsorted(document[new], np.arange(batch.num_rows + 1))
        out = [joined[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["doc_id", "runs"])


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Per document: its bytes, how many in how many spans were removed, and what is left, as bytes and as SHA-256.

    Every byte covered by a string of ``length`` bytes that also starts anywhere
    else goes, its first occurrence included; overlapping occurrences count, and
    matches never cross documents.  Null texts count as empty.  Cuts may split a
    character, so the rest is returned as binary.  Ids must be unique: rows that
    repeat an id are treated as one text each but share what is found.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    found = written(anchors(docs, length), "anchors")
    often = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    often = stored(often)  # joined as a table of its own, a frequent anchor's rows can be split over tasks
    places = stored(found.join(often, "anchor").groupBy("doc_id").agg(F.collect_list("first").alias("places")).mapInArrow(
        _packed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, places binary"))
    placed = docs.join(places, "doc_id")

    def contexts(batches):
        for batch in batches:
            wanted = [np.frombuffer(p, np.int32).astype(np.int64) for p in batch.column(2).to_pylist()]
            wanted = np.sort(np.concatenate([p + (i << 32) for i, p in enumerate(wanted)]))
            seen: dict[bytes, int] = {}
            for row, start, data, first, count, at, h in _found(batch.column(1), length):
                place = (row << 32) + start
                use = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, place), len(wanted) - 1)] == place)
                raw = data.tobytes()
                cut = [raw[a:b] for a, b in zip(first[use], (first + count)[use] + length - 1, strict=True)]
                # Only the first two of equal stretches carry their bytes; the second shows the sort that there are more.
                times, digests = [], [_digest(c) for c in cut]
                for key_ in digests:
                    times.append(seen.get(key_, 0))
                    seen[key_] = times[-1] + 1
                pair = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row[use])), pa.array(start[use].astype(np.int32)), pa.array(at[use].astype(np.int32)),
                     pa.array(h[use].view(np.int64)), pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(np.array(times, np.int32)),
                     pa.array([c if t < 2 else None for c, t in zip(cut, times, strict=True)], pa.binary())],
                    names=["doc_id", "first", "anchor_at", "anchor", "c1", "c2", "time", "bytes"])

    key = docs.schema["doc_id"].dataType.simpleString()
    cut = written(placed.select("doc_id", "text", "places").mapInArrow(
        contexts, f"doc_id {key}, first int, anchor_at int, anchor bigint, c1 bigint, c2 bigint, time int, bytes binary"), "stretches")
    runs = _repeated_starts(cut.where("time < 2").withColumn("twice", F.lit(False)), length)
    runs = stored(runs.groupBy("c1", "c2").agg(F.collect_set("runs").alias("runs")))
    back = stored(cut.select("doc_id", "first", "c1", "c2").join(runs, ["c1", "c2"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "runs")).alias("runs")).mapInArrow(_joined, f"doc_id {key}, runs binary"))

    def finish(batches):
        for batch in batches:
            out = []
            for text_, runs_ in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                at = np.frombuffer(runs_ or b"", np.int32).reshape(-1, 2).tolist()
                raw = (text_ or "").encode()
                out.append((len(raw), *_cut(raw, at, length)))
            size, gone, spans, kept = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(gone, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"])

    joined = join_small(docs.withColumnRenamed("doc_id", "d"), back, F.col("d") == F.col("doc_id"), "left", 1 + F.length("runs") / 64)
    return joined.select("d", "text", "runs").mapInArrow(
        finish, f"doc_id {key}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept_bytes binary")
