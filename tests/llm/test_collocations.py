"""Phrase mining against counting every phrase, on sentences made up for the tests."""

import collections
import random
import re

import numpy as np
from pyspark.sql import functions as F

from clipyard.llm import collocations


def brute_force(docs, longest, least, top, share):
    f, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in docs:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        scored = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, l, r = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_collocations_match_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    words = ["Stone", "river", "the", "of", "ÄPFEL", "a\x1cb", "日本", "x" * 300, *[f"rare{i}" for i in range(300)]]
    fixed = ["as a matter of course", "New York City", "the THE the the the the", "river\tof  stone"]

    def text():
        parts = [rng.choice(fixed) if rng.random() < 0.3 else " ".join(rng.choices(words[:8], k=rng.randrange(1, 6))) + " " + rng.choice(words) for _ in range(rng.randrange(1, 12))]
        return "".join(p + rng.choice([" ", ". ", "\n", ";", "\x0c", "\t"]) for p in parts)

    docs = [(text(), rng.choice(["en", "en", "en", "de", None])) for _ in range(400)] + [(None, "en"), ("", None), (" \t.", "fr")] + [("New York City at night", "en")] * 40
    df = spark.createDataFrame([(t, lang, "x", 1) for t, lang in docs], "text string, lang string, word string, block int").repartition(4)
    monkeypatch.setattr(collocations, "MERGED", 500)   # several quotients
    for least, top, share in [(12, 2000, 100), (5, 20, 60)]:
        got = collocations.mine_collocations(df, least=least, top=top, share=share).collect()
        assert sorted(tuple(r) for r in got) == brute_force(docs, 5, least, top, share)
    assert collocations.mine_collocations(df).where("lang = 'fr'").collect() == []
    assert collocations.mine_collocations(df.limit(0)).collect() == []


def test_phrases_that_share_cells_are_counted_apart(spark, monkeypatch):
    rng = random.Random(3)
    docs = [(" ".join(rng.choices(["up", "down", "left", "right", *map(str, range(200))], k=60)), rng.choice(["en", "de"])) for _ in range(300)]
    for name, value in {"FEWEST_BITS": 12, "MOST_BITS": 12, "REMAINDER": 6, "PORTION": 5000, "COUNTED": 300}.items():
        monkeypatch.setattr(collocations, name, value)
    got = collocations.mine_collocations(spark.createDataFrame(docs, "text string, lang string").repartition(3), least=5).collect()
    assert sorted(tuple(r) for r in got) == brute_force(docs, 5, 5, 2000, 100)


def test_no_stored_value_holds_much_of_the_text(spark, monkeypatch):
    largest, written = [], collocations.written

    def measured(df, name):
        df = written(df, name)
        sizes = [F.max(F.octet_length(field.name)) for field in df.schema if field.dataType.simpleString() in ("string", "binary")]
        largest.extend(size or 0 for size in df.agg(F.lit(0), *sizes).first())
        return df

    monkeypatch.setattr(collocations, "written", measured)
    df = spark.range(0, 3000, 1, 1).select(F.lit("en").alias("lang"), F.expr("array_join(transform(sequence(1, 200), i -> hash(id, i) % 5000), ' ')").alias("text"))
    assert collocations.mine_collocations(df).count() == 0
    assert 0 < max(largest) < 100_000


def test_permutation_can_be_taken_back():
    rng = np.random.default_rng(1)
    for size in (1, 2, 3):
        packed = [rng.integers(0, 1 << 64, 1000, np.uint64) for _ in range(size)]
        permuted = collocations.permute(packed)
        assert all((a == b).all() for a, b in zip(packed, collocations.restore(permuted), strict=True))
        assert np.bincount((permuted[0] >> np.uint64(60)).astype(int), minlength=16).min() > 20
