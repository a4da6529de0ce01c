"""Sample distinct segmentations of texts into vocabulary pieces, and join pieces back to texts.

All segmentations of a text are the paths of a lattice.  Their probabilities,
perturbed by Gumbel noise, rank them so that the first k are a sample without
replacement.  The search never lists them: it knows the highest perturbed value
of a whole region of paths from the region's total probability.  It takes the
best region's path, splits what is left of the region where other paths branch
off, and goes on with the best region of all: an A* search with exact bounds.

Pieces never span words, so each distinct word's lattice is built once per batch.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import small_order, text_batches, utf8
from clipyard.llm.token_counts import BLANK

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """The pieces as a byte trie.  BPE models keep ranks, not probabilities: a piece's follows Zipf's law over its rank."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ids.sort(key=lambda i: -model.get_score(i))
        weight = 1 / np.arange(2, len(ids) + 2)
        self.log = np.full(model.get_piece_size(), np.log(weight[-1] / weight.sum()))
        self.log[ids] = np.log(weight / weight.sum())
        self.byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        nodes: dict[tuple[int, int], int] = {}
        piece = {}
        for i in ids:
            node = 0
            for b in model.id_to_piece(i).replace(BLANK, " ").encode():
                node = nodes.setdefault((node, b), len(nodes) + 1)
            piece[node] = i
        self.next = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))  # small, to stay in the processor's caches
        for (node, b), to in nodes.items():
            self.next[node, b] = to
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        self.piece[list(piece)] = list(piece.values())


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _chance(seed: np.ndarray, step: int) -> np.ndarray:
    """Numbers in (0, 1), the same for the same seed and step."""
    return ((_mix(seed + np.uint64((step + 1) * int(GOLDEN) % (1 << 64))) >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers from each begin on, ``size`` of them, one range after another."""
    return np.arange(int(size.sum())) + np.repeat(begin - (np.cumsum(size) - size), size)


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of the texts and how each text is made of them.

    Every text gets a leading blank, and a word is a run of blanks with what
    follows them.  Returns the distinct words' bytes and sizes, the word number
    of each word in the texts, and each text's number of words.
    """
    full = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[:-1][full], 32)
    heads = offsets[:-1][full] + np.arange(len(full))
    blank = data == 32
    start = blank.copy()
    start[1:] &= ~blank[:-1]
    start[heads] = True
    at = np.flatnonzero(start)
    size = np.diff(np.append(at, len(data)))
    powers = np.cumprod(np.full(int(size.max(initial=0)) + 1, GOLDEN))
    value = (data.astype(np.uint64) + np.uint64(1)) * powers[_ranges(np.zeros(len(at), np.int64), size)]
    hashes = _mix(np.add.reduceat(value, at) + size.astype(np.uint64)) if len(at) else np.zeros(0, np.uint64)
    _, first, words = np.unique(hashes, return_index=True, return_inverse=True)
    count = np.zeros(len(offsets) - 1, np.int64)
    count[full] = np.diff(np.append(np.searchsorted(at, heads), len(at)))
    return data[_ranges(at[first], size[first])], size[first], words, count


class Lattice:
    """Pieces that fit from each place in some words on, with the chance of taking each from there.

    What may follow depends only on what is left of the word.  So all places with the same
    bytes left are one node: the ends that words share are worked out once.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, size: np.ndarray):
        n = len(data)
        end = np.cumsum(size)
        left = np.repeat(end, size) - np.arange(n)
        powers = np.cumprod(np.full(int(size.max(initial=0)) + 1, GOLDEN))
        value = (data.astype(np.uint64) + np.uint64(1)) * powers[left]
        run = np.cumsum(value)
        hashes = _mix(np.repeat(run[end - 1], size) - run + value + left.astype(np.uint64))
        order = np.argsort(hashes)
        hashes = hashes[order]
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        place = order[new]
        by = small_order(left[place])  # nodes by what is left, the shortest first
        number = np.zeros(len(by), np.int64)
        number[by] = np.arange(len(by))
        nodes = np.zeros(n, np.int64)
        nodes[order] = number[np.cumsum(new) - 1]
        place = place[by]
        left = left[place]
        self.begin = nodes[end - size]
        n = len(place)

        at, node, place_ = np.arange(n), np.zeros(n, np.int32), place
        found, length = [], 0
        byte = data[place]
        # A character that is no piece of its own is spelt out byte by byte.
        lone = np.ones(n, bool)
        character = np.where(byte < 0xC0, 1, np.where(byte < 0xE0, 2, np.where(byte < 0xF0, 3, 4)))
        while len(at):
            node = vocabulary.next[node, data[place_ + length]]
            length += 1
            piece = vocabulary.piece[node]
            fits = np.flatnonzero(piece >= 0)
            start = at[fits]
            ends = left[start] == length
            found.append((start, np.where(ends, n, nodes[np.where(ends, 0, place_[fits] + length)]), piece[fits]))
            if length <= 4:
                lone[start[character[start] == length]] = False
            go = np.flatnonzero((node > 0) & (left[at] > length))
            at, node, place_ = at[go], node[go], place_[go]
        lone = np.flatnonzero(lone)
        ends = left[lone] == 1
        found.append((lone, np.where(ends, n, nodes[np.where(ends, 0, place[lone] + 1)]), vocabulary.byte[byte[lone]]))

        # The arcs by node, short ones first.
        arcs = np.zeros(n, np.int64)
        for at, _, _ in found:
            arcs[at] += 1
        self.first = np.concatenate([[0], np.cumsum(arcs)])
        self.most = int(arcs.max(initial=0))
        free, to, piece = self.first[:-1].copy(), np.zeros(self.first[-1], np.int64), np.zeros(self.first[-1], np.int32)
        for at, follows, pieces in found:
            index = free[at]
            to[index], piece[index] = follows, pieces
            free[at] += 1
        del found

        # Total probability from each node to its word's end, from the ends on.
        value = vocabulary.log[piece]
        total = np.zeros(n + 1)  # the last one stands for all words' ends
        steps = np.flatnonzero(np.diff(left, prepend=-1))
        for a, b in zip(steps, np.append(steps[1:], n), strict=True):
            low, high = self.first[a], self.first[b]
            here = value[low:high]
            here += total[to[low:high]]
            heads, many = self.first[a:b] - low, arcs[a:b]
            top = np.maximum.reduceat(here, heads)
            total[a:b] = top + np.log(np.add.reduceat(np.exp(here - np.repeat(top, many)), heads))
            here -= np.repeat(total[a:b], many)
        last = to == n

        # Likely pieces first among those of one node.
        likely = value >= np.log(0.3)
        before = np.concatenate([[0], np.cumsum(likely)])
        ahead = before[:-1] - np.repeat(before[self.first[:-1]], arcs)
        place = np.where(likely, np.repeat(self.first[:-1], arcs) + ahead, np.arange(len(to)) + np.repeat(before[self.first[1:]], arcs) - before[:-1])
        back = np.zeros(len(to), np.int64)
        back[place] = np.arange(len(to))
        self.to, self.piece, self.log, self.last = to[back], piece[back], value[back], last[back]
        chance = np.exp(self.log)
        heads, size = self.first[:-1], arcs
        # What the other pieces at an arc's node have together.  One minus its own chance would lose the small ones beside a sure piece.
        others = np.repeat(np.add.reduceat(np.where(chance > 0.5, 0, chance), heads), size)
        with np.errstate(divide="ignore"):
            self.beside = np.log(np.where(chance > 0.5, others, 1 - chance))
        chance = np.cumsum(chance)
        self.reach = chance - np.repeat(np.concatenate([[0.0], chance])[heads], size)
        self.reach[heads + size - 1] = 1.0

    def walk(self, at: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One sampled path from each given node to its word's end: arcs in order, and arcs per path."""
        count, live, steps = np.zeros(len(at), np.int64), np.arange(len(at)), []
        while len(live):
            arc, u = self.first[at], _chance(seed, len(steps))
            on = np.flatnonzero(u >= self.reach[arc])
            while len(on):
                arc[on] += 1
                on = on[u[on] >= self.reach[arc[on]]]
            steps.append((live, arc))
            count[live] += 1
            go = np.flatnonzero(~self.last[arc])
            live, at, seed = live[go], self.to[arc[go]], seed[go]
        place = np.cumsum(count) - count
        out = np.zeros(int(count.sum()), np.int64)
        for k, (who, arc) in enumerate(steps):
            out[place[who] + k] = arc
        return out, count


def _lower(total: np.ndarray, u: np.ndarray, top: np.ndarray) -> np.ndarray:
    """Highest perturbed values of regions with these log-probabilities, given that none exceeds ``top``."""
    return -np.logaddexp(-top, np.log(-np.log(u)) - total)


class Sampler:
    """The best perturbed segmentations of many texts, one more per text with each ``step``.

    For each round it keeps the texts' paths, the words their arcs belong to,
    and the highest perturbed value of each region that branches off at an arc.
    """

    def __init__(self, lattice: Lattice, words: np.ndarray, count: np.ndarray, seed: np.ndarray):
        self.lattice, self.words, self.seed = lattice, words, seed
        self.stop = np.cumsum(count)
        self.start = self.stop - count
        self.rounds: list[dict] = []
        everyone = np.arange(len(count))
        word_seed = self._word_seeds(everyone, np.zeros(len(count), np.int64), count, 0)
        path, arcs = lattice.walk(lattice.begin[words], word_seed)
        owner = np.repeat(np.arange(len(words)), arcs)
        bounds = np.searchsorted(owner, np.concatenate([[0], self.stop]))
        top = -np.log(-np.log(_chance(seed, 0)))
        self._add(everyone, path, owner, bounds, top, np.zeros(len(count), np.int64), None, np.zeros((len(count), 0), np.int64))

    def _word_seeds(self, who: np.ndarray, skip: np.ndarray, size: np.ndarray, round_: int) -> np.ndarray:
        return _mix(np.repeat(self.seed[who] + np.uint64((round_ + 1) * 0xA0761D6478BD642F % (1 << 64)), size) + _ranges(skip, size).astype(np.uint64) * GOLDEN)

    def _add(self, who, path, owner, bounds, top, branch, left, barred):
        """A round's paths; regions branch off at the ``branch``-th arc or later, where the first has only ``left``."""
        size = np.diff(bounds)
        log = self.lattice.log[path]
        run = np.concatenate([[0.0], np.cumsum(log)])
        total = run[bounds[1:]] - run[bounds[:-1]]
        rest = self.lattice.beside[path]
        if left is not None:
            rest[bounds[:-1] + branch] = left
        place = _ranges(np.zeros(len(who), np.int64), size)
        rest[place < np.repeat(branch, size)] = -np.inf
        u = _chance(_mix(np.repeat(self.seed[who] + np.uint64(len(self.rounds) + 7), size) ^ _mix(place.astype(np.uint64))), 0)
        value = _lower(run[:-1] - np.repeat(run[bounds[:-1]], size) + rest, u, np.repeat(top, size))
        row = np.full(len(self.stop), -1)
        row[who] = np.arange(len(who))
        self.rounds.append({"who": who, "path": path, "owner": owner, "bounds": bounds, "total": total, "branch": branch, "barred": barred,
                            "value": value, "row": row, "best": np.maximum.reduceat(value, bounds[:-1])})

    def next_values(self) -> np.ndarray:
        """Per round and text, the highest perturbed value that is left."""
        out = np.full((len(self.rounds), len(self.stop)), -np.inf)
        for r, x in enumerate(self.rounds):
            out[r, x["who"]] = x["best"]
        return out

    def step(self) -> bool:
        """Find the next segmentation of every text that has one."""
        best, la, n = self.next_values(), self.lattice, len(self.rounds)
        source, top = best.argmax(0), best.max(0)
        who = np.flatnonzero(top > -np.inf)
        if not len(who):
            return False
        source, top = source[who], top[who]
        # Where each text's best region branches off, the path before it, and the arcs it may not take.
        at, begin, barred = np.zeros(len(who), np.int64), np.zeros(len(who), np.int64), np.full((len(who), n), -1)
        for r, x in enumerate(self.rounds):
            use = np.flatnonzero(source == r)
            if not len(use):
                continue
            row = x["row"][who[use]]
            low, size = x["bounds"][row], np.diff(x["bounds"])[row]
            index = _ranges(low, size)
            hit = index[x["value"][index] == np.repeat(top[use], size)]
            hit = hit[np.unique(np.searchsorted(np.cumsum(size), np.searchsorted(index, hit), side="right"), return_index=True)[1]]
            x["value"][hit] = -np.inf
            x["best"][row] = np.maximum.reduceat(x["value"][index], np.cumsum(size) - size)
            at[use], begin[use] = hit, low
            barred[use, 0] = x["path"][hit]
            again = hit - low == x["branch"][row]
            if x["barred"].shape[1]:
                barred[use[again], 1:1 + x["barred"].shape[1]] = x["barred"][row[again]]
        pick = lambda name: np.concatenate([x[name] for x in self.rounds])
        shift = np.cumsum([0, *[len(x["path"]) for x in self.rounds]])[source]
        paths, owners = pick("path"), pick("owner")
        old, word = paths[at + shift], owners[at + shift]
        node = np.searchsorted(la.first, old, side="right") - 1
        arcs = la.first[node][:, None] + np.arange(la.most)
        free = (arcs < la.first[node + 1][:, None]) & ~(arcs[:, :, None] == barred[:, None, :]).any(2)
        chance = np.where(free, np.exp(la.log[np.minimum(arcs, len(la.log) - 1)]), 0.0)
        sums = np.cumsum(chance, 1)
        u = _chance(self.seed[who] + np.uint64(n), 1)
        chosen = np.minimum((sums <= (u * sums[:, -1])[:, None]).sum(1), la.most - 1)
        rows = np.arange(len(who))
        arc = arcs[rows, chosen]
        chance[rows, chosen] = 0.0
        with np.errstate(divide="ignore"):
            left = np.log(chance.sum(1))
        # The rest of the word from the new arc on, then all later words anew.
        later = self.stop[who] - word
        index = _ranges(word, later)
        start = la.begin[self.words[index]]
        heads = np.cumsum(later) - later
        ended = la.last[arc]
        start[heads] = np.where(ended, 0, la.to[arc])
        keep = np.ones(len(index), bool)
        keep[heads[ended]] = False
        tail, count = la.walk(start[keep], self._word_seeds(who, word - self.start[who], later, n)[keep])
        spread = np.zeros(len(index), np.int64)
        spread[keep] = count
        after = np.add.reduceat(spread, heads)
        before = at - begin
        size = before + 1 + after
        bounds = np.concatenate([[0], np.cumsum(size)])
        path, owner = np.zeros(int(bounds[-1]), np.int64), np.zeros(int(bounds[-1]), np.int64)
        to, of = _ranges(bounds[:-1], before), _ranges(begin + shift, before)
        path[to], owner[to] = paths[of], owners[of]
        path[bounds[:-1] + before], owner[bounds[:-1] + before] = arc, word
        to = _ranges(bounds[:-1] + before + 1, after)
        path[to], owner[to] = tail, np.repeat(index, spread)
        self._add(who, path, owner, bounds, top, before, left, barred)
        return True


# Bytes of text whose lattice and paths a task holds at once, but for a single longer text.
TOGETHER = 1 << 18


def sample_segmentations(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text: str = "text", k: int = 2,
                         copies: str | None = None, seed: int = 41) -> DataFrame:
    """Up to ``k`` distinct segmentations per whole text, best perturbed value first.

    ``copies`` names a column that says how often a document occurs; it then gets
    that many times ``k`` segmentations, all distinct.

    Columns: id, sample number from 0, piece ids, their number, log-probability,
    and the log of the inclusion chance.  The same id and text always give the
    same samples.  Null and empty texts have one segmentation, without pieces.
    Characters outside the vocabulary are spelt as bytes.
    """
    def alike(batches):
        """Batches whose documents all want the same number of segmentations, and that number."""
        for batch in text_batches(batches, 1024, TOGETHER):
            for times in pc.unique(batch.column(2)).to_pylist():
                yield k * times, batch.filter(pc.equal(batch.column(2), times))

    def run(batches):
        vocabulary = Vocabulary(model_file)
        for wanted, batch in alike(batches):
            yield from sampled(vocabulary, wanted, batch)  # a function of its own, so that a batch's lattice is gone before the next one's is built

    def sampled(vocabulary, wanted, batch):
        keys = batch.column(0)
        texts = pc.replace_substring(batch.column(1).fill_null(""), BLANK, " ")
        data, size, words, count = split_words(*utf8(texts))
        full = np.flatnonzero(count)
        if len(full) < len(count):
            none = np.zeros(len(count) - len(full))
            yield rows(keys.take(pa.array(np.flatnonzero(count == 0))), 0, np.zeros(0, np.int32), np.zeros(len(none) + 1, np.int64), none, none)
        if not len(full):
            return
        seeds = np.array([int.from_bytes(hashlib.blake2b(f"{seed} {x}".encode(), digest_size=8).digest()) for x in keys.take(pa.array(full)).to_pylist()], np.uint64)
        lattice = Lattice(vocabulary, data, size)
        sampler = Sampler(lattice, words, count[full], seeds)
        while len(sampler.rounds) < wanted and sampler.step():
            pass
        following = sampler.next_values().max(0)
        for n, x in enumerate(sampler.rounds):
            gap = x["total"] - following[x["who"]]
            # log(1 - exp(-exp(gap))), which is gap itself where that is far below 0
            chance = np.where(gap > -30, np.log(-np.expm1(-np.exp(np.clip(gap, -30, 700)))), gap)
            yield rows(keys.take(pa.array(full[x["who"]])), n, lattice.piece[x["path"]].astype(np.int32), x["bounds"], x["total"], chance)

    def rows(key, n, pieces, bounds, log, chance):
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pieces))
        return pa.RecordBatch.from_arrays([key, pa.array(np.full(len(key), n, np.int32)), lists, pa.array(np.diff(bounds), pa.int64()), pa.array(log), pa.array(chance)],
                                          names=["doc_id", "sample_no", "pieces", "n_pieces", "log_prob", "log_inclusion"])

    key = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text), (F.col(copies) if copies else F.lit(1)).cast("int")).mapInArrow(
        run, f"doc_id {key}, sample_no int, pieces array<int>, n_pieces bigint, log_prob double, log_inclusion double")


class Speller:
    """Texts of piece ids, a whole batch at once: the pieces' bytes are looked up and joined."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.n = model.get_piece_size()
        pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace(BLANK, " ").encode() for i in range(self.n)]
        # A second set for the start of a text, where a piece loses the blank that every text is given.
        heads = [piece if model.is_byte(i) else piece.removeprefix(b" ") for i, piece in enumerate(pieces)]
        self.bytes = pa.array(pieces + heads, pa.binary())
        self.plain = np.array([not (model.is_control(i) or model.is_unknown(i)) for i in range(self.n)])

    def spell(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; null for null."""
        flat = ids.flatten()
        numbers = flat.to_numpy(zero_copy_only=False)
        if not flat.null_count and (not len(numbers) or numbers.min() >= 0 and numbers.max() < self.n and self.plain[numbers].all()):
            size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
            bounds = np.concatenate([[0], np.cumsum(size)])
            numbers = numbers.astype(np.int64)
            numbers[bounds[:-1][size > 0]] += self.n
            joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.bytes.take(pa.array(numbers))), b"")
            try:
                return pc.if_else(ids.is_valid(), joined.cast(pa.string()), pa.scalar(None, pa.string()))
            except pa.ArrowInvalid:  # bytes that spell no character
                pass
        return pa.array([None if x is None else self.model.decode(x) for x in ids.to_pylist()], pa.string())


def decode_pieces(samples: DataFrame, model_file: str, *, pieces: str = "pieces", text: str = "text") -> DataFrame:
    """The given rows with the text that their piece ids spell, in column ``text``; null ids give null.

    A column of that name that the rows already have is replaced.
    """
    samples = samples.drop(text)

    def run(batches):
        speller = Speller(model_file)
        for batch in text_batches(batches):
            ids = batch.column(batch.schema.get_field_index(pieces))
            yield pa.RecordBatch.from_arrays([*batch.columns, speller.spell(ids)], names=[*batch.schema.names, text])

    return samples.mapInArrow(run, samples.withColumn(text, F.lit(None).cast("string")).schema)
