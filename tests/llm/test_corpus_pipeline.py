"""Stages of the corpus pipeline, on rows made up here."""

import random

from corpus_pipeline import known_language, one_of_each, without_repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], SCHEMA)


def test_documents_stay_when_there_is_no_language_to_learn_from(spark):
    long = "many words " * 2000
    for langs in ((None, None), (None, "en")):
        docs = documents(spark, [(1, "some words", langs[0]), (2, long, langs[1]), (3, "123 !?", None), (4, None, None), (5, "", "en")])
        got = {r.doc_id: r.lang for r in known_language(spark, docs, "").collect()}
        assert got == {1: langs[0], 2: langs[1]}


def test_repeated_and_missing_ids_lose_and_multiply_no_text(spark):
    draw = random.Random(5)
    a, b, c, d = (" ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(40)) for _ in range(4))
    rows = [(1, a, "en"), (1, a, "en"), (2, b, "en"), (2, c, "en"), (None, d, "en"), (None, d, "en"), (None, a, "en")]
    left = without_repeats(spark, one_of_each(spark, documents(spark, rows), ""), "").collect()
    assert sorted(r.text for r in left) == sorted([a, b, c, d])
    ids = {r.text: r.doc_id for r in left}
    assert len(set(ids.values())) == 4 and ids[a] == 1 and 2 in (ids[b], ids[c]) and ids[d] >= 1 << 62
