"""Whitening against numpy's eigenvectors, and packing against the tokenizer's own ids; every row is made up for the tests."""

import collections
import os
import random

import numpy as np
import pytest

from clipyard.llm import packing, whitening

FORM = "vec_id long, embedding array<float>, component string, n int"  # two names that the result has too


def vectors(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "c", 1) for i, v in enumerate(rows)], FORM)


def test_whitening_matches_eigenvectors(spark):
    rng = np.random.default_rng(3)
    clean = (rng.normal(size=(400, 6)) * [5, 3, 1, 1, 0.2, 0.1]) @ rng.normal(size=(6, 6)) + 2
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [float("inf")] * 6]
    rows = [*clean.astype(np.float32).tolist(), *odd, *clean[:9].astype(np.float32).tolist()]
    df = vectors(spark, rows).repartition(5)
    got = collections.defaultdict(dict)
    for r in whitening.whiten_vectors(df, whitening.fit_whitening(df, components=4)).collect():
        got[r.vec_id][r.component] = r
    used = [i for i in range(len(rows)) if not 400 <= i < 406]
    assert sorted(got) == used and all(sorted(v) == [1, 2, 3, 4] for v in got.values())

    x = np.floor(64 * np.array([rows[i] for i in used], float)).astype(int) + 1_000_000
    y = x - x.sum(axis=0) / len(x)
    values, directions = np.linalg.eigh(y.T @ y / len(x))
    for c in (1, 2, 3, 4):
        want = y @ directions[:, -c] / np.sqrt(values[-c])
        have = np.array([got[i][c].whitened for i in used])
        assert np.abs(have * np.sign(have @ want) - want).max() < 1e-8
        assert got[0][c].explained == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    for i, row in zip(used, x.tolist(), strict=True):
        assert got[i][1].deviation == sum((len(x) * a - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0)))
    assert got[0][1].n == len(x) and got[0][1].identity_error < 1e-10


def test_whitening_leaves_out_directions_without_variance(spark):
    rng = np.random.default_rng(4)
    flat = np.round(rng.normal(size=(50, 2)) * 8) @ [[1, 2, 0, 1], [0, 1, 3, 0]]
    df = vectors(spark, (flat + 1).tolist())
    model = whitening.fit_whitening(df)
    assert len(model.components) == 2 and model.identity_error < 1e-6
    for rows in ([], [None], [[1, 2]] * 4, [[3, 4]]):
        df = vectors(spark, rows)
        assert whitening.whiten_vectors(df, whitening.fit_whitening(df)).collect() == []


def test_sequences_are_full_and_hold_every_piece_once():
    rng = random.Random(1)
    for lengths in [[5], [64], [63] * 50, [40] * 333 + [3] * 7, [rng.randrange(1, 64) for _ in range(300)], [1] * 500, [33] * 9, []]:
        sequences = packing.arrange([(i, 0, n) for i, n in enumerate(lengths)], 64)
        pieces = collections.defaultdict(list)
        for sequence in sequences:
            for document, start, length in sequence:
                pieces[document].append((start, length))
        for document, n in enumerate(lengths):
            at = 0
            for start, length in sorted(pieces[document]):
                assert start == at and length > 0
                at += length
            assert at == n
        sizes = [sum(p[2] for p in s) for s in sequences]
        assert sum(sizes) == sum(lengths) and all(size == 64 for size in sizes[:sum(lengths) // 64]) and all(size & size - 1 == 0 for size in sizes)


def test_fullest_set_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        items = [rng.randrange(1, 30) for _ in range(rng.randrange(1, 9))]
        taken, room = packing.fullest(dict(collections.Counter(items)), 30)
        assert not taken - collections.Counter(items) and sum(k * v for k, v in taken.items()) == 30 - room
        others = sorted(items)[:-1]
        sums = {sum(x for i, x in enumerate(others) if pick >> i & 1) for pick in range(1 << len(others))}
        assert 30 - room == max(max(items) + s for s in sums if max(items) + s <= 30)


def test_packed_pieces_spell_the_documents(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = Tokenizer.from_file(file)
    rng = random.Random(3)
    texts = [None, "", " ", "a   b", "\n x\x1c y  ", "<|endoftext|> and it's", "日本 é", "word " * 900, " " * 300_000,
             *[" ".join(rng.choice(["stone", "river", "Über", "12,5"]) for _ in range(rng.randrange(1, 400))) for _ in range(60)]]
    docs = spark.createDataFrame([(i % 60, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string").repartition(3)
    rows = packing.pack_documents(docs, file, length=256).collect()
    got, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        got[r.doc_id].append((r.doc_tokens, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    want = [[*model.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    for i in range(9, 60):  # ids that occur once
        pieces = sorted(got[i], key=lambda p: p[1])
        assert [x for p in pieces for x in p[2]] == want[i] and {p[0] for p in pieces} == {len(want[i])}
    assert sorted(x for ps in got.values() for p in ps for x in p[2]) == sorted(x for w in want for x in w)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & at - 1 == 0
    assert packing.pack_documents(docs.limit(0), file).collect() == []
