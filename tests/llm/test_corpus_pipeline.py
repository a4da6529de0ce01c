"""Each stage of the corpus pipeline on small made-up documents, odd rows included."""

import collections
import random

import pytest

import corpus_pipeline

FORM = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the river and a stone house were never walking with them", "de": "der Fluss und ein Haus wurden niemals mit ihnen über das Feld"}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(120):
        lang = "en" if i % 2 else "de"
        rows.append((i, " ".join(rng.choice(WORDS[lang].split()) for _ in range(60)), lang, f"s{i % 7 == 0}", 1))
    rows += [(200, rows[3][1], "en", "s", 1), (201, rows[3][1] + " end", "en", "s", 1), rows[5]]  # an exact copy, a near copy, a repeated row
    rows += [(None, rows[7][1], "en", "s", 1), (300, None, None, None, None), (301, "", "en", "s", 0), (302, "12 34 ..", "en", None, 8)]
    return spark.createDataFrame(rows, FORM).repartition(3).cache()


def ids(df):
    return collections.Counter(r.doc_id for r in df.collect())


def test_language_stage_judges_every_row(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == ids(docs) - collections.Counter([300, 301, 302])


def test_one_document_of_each_group_stays(spark, docs):
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert ids(kept) == collections.Counter([*range(120), None, 300, 301, 302])


def test_secrets_are_blanked_and_no_document_lost(spark, docs):
    # A made-up credential among ordinary documents.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"
    marked = docs.unionByName(spark.createDataFrame([(400 + i, f'the house token = "{key[i:]}{key[:i]}" and the river', "en", "s", 1) for i in range(20)], FORM))
    kept = corpus_pipeline.without_secrets(spark, marked, "")
    assert kept.columns == docs.columns and ids(kept) == ids(marked)
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert not any(key[i:] + key[:i] in texts[400 + i] for i in range(20))


def test_copies_get_further_distinct_segmentations(spark, docs):
    thrice = docs.where("doc_id < 3 or doc_id is null").unionByName(docs.where("doc_id = 1")).unionByName(docs.where("doc_id = 1"))
    found = collections.defaultdict(list)
    for r in corpus_pipeline.segmented(spark, thrice, "").collect():
        found[r.doc_id].append((r.sample_no, tuple(r.pieces)))
    assert {i: len({p for _, p in s}) for i, s in found.items()} == {0: 2, 1: 6, 2: 2, None: 2}
    assert sorted(n for n, _ in found[1]) == list(range(6))


def test_stages_take_an_empty_table(spark, docs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").collect() == []


def test_copies_are_counted_once(spark, docs, capsys):
    corpus_pipeline.mixed(spark, docs, "").explain("extended")
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert plan.count("ArrowEvalPython") == 1
