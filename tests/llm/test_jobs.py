"""Jobs over whole tables: their columns, and rows with repeated or missing ids.  All rows are made up here."""

import random
from collections import Counter

import pytest

from placestat.llm import jobs

WORDS = "the cat and this dog were with that man from there while she thought about other things".split()
DOCUMENTS = {
    jobs.document_toxicity: ["held_out", "score", "predicted"],
    jobs.document_languages: ["held_out", "lang_pred", "score"],
    jobs.document_duplicates: ["fingerprint", "component_id"],
    jobs.document_licences: ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
    jobs.document_tokens: ["n_tokens", "ids_sha256", "decoded_sha256"],
    jobs.repeated_passages: ["n_bytes", "n_removed", "n_spans", "kept_sha256"],
    jobs.document_token_counts: ["n_bytes", "n_tokens", "over_limit"],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd-documents"))
    draw = random.Random(14)
    texts = [" ".join(draw.choices(WORDS, k=30)) for _ in range(40)]
    rows = [(i, t, "en" if i % 2 else "de", "web", len(t)) for i, t in enumerate(texts)]
    long = " ".join(draw.choices(WORDS, k=300_000))  # over 1 MB
    rows += [rows[3], rows[3], (5, "other text, same id", "en", "web", 19), (None, texts[7], None, None, None),
             (None, None, None, None, None), (90, None, "en", "web", 0), (91, "", "en", "web", 0),
             (92, long + " under the MIT license", "en", "web", len(long)), (93, long, "en", "web", len(long))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, i % 5 == 0) for i in range(40)], "doc_id long, flag boolean").selectExpr(
        "doc_id", "int(flag) as toxic").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, texts[0]), (2, long[-500:]), (None, texts[1]), (3, None)], "item_id long, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("job", DOCUMENTS, ids=lambda job: job.__name__)
def test_every_row_has_one_result(spark, folder, job):
    got = job(spark, folder)
    assert got.columns[:1 + len(DOCUMENTS[job])] == ["doc_id", *DOCUMENTS[job]]
    want = Counter(r.doc_id for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect())
    assert Counter(r.doc_id for r in got.collect()) == want


def test_ends_of_long_texts_count(spark, folder):
    licences = {r.doc_id: r for r in jobs.document_licences(spark, folder).filter("doc_id >= 90").collect()}
    assert (licences[92].first_word, licences[92].base_labels, licences[93].base_labels) == (300_002, "mit", "")
    cut = {r.doc_id: r for r in jobs.repeated_passages(spark, folder).filter("doc_id >= 90").collect()}
    assert cut[93].n_removed == cut[93].n_bytes > 1 << 20
    found = {(r.doc_id, r.item_id) for r in jobs.contaminated_documents(spark, folder).collect()}
    assert found == {(0, 1), (1, None), (92, 2), (93, 2)}


def test_pages_and_vectors_with_odd_rows(spark, tmp_path):
    urls = ["http://a.org/x", "http://a.org/x", None, "", "no host", "https://b.com/de/1?q", "http://A.org"]
    html = ["<p>Some words of a page, and more.</p>", None, "", "<", "<p", "</div></p><p>text", "<!-- open <p>text</p>"]
    ids = [1, 1, None, None, 2, 3, 4]
    spark.createDataFrame(list(zip(ids, urls, html)), "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert Counter(r.page_id for r in jobs.page_texts(spark, str(tmp_path)).collect()) == Counter(ids)
    verdicts = jobs.page_verdicts(spark, str(tmp_path)).collect()
    assert Counter(r.page_id for r in verdicts) == Counter(ids)
    assert {(r.page_id, r.host, r.rule, r.verdict) for r in verdicts if r.page_id in (1, 3)} == {
        (1, "a.org", "org/", "allow"), (3, "b.com", "com/de/", "block")}

    vectors = [[1.0, 0.0, 0.5], [1.0, 0.0, 0.5], [0.0, 1.0, 0.2], None, [0.0, 0.0, 0.0], [float("nan"), 1.0, 1.0], [None, 1.0, 1.0], [0.9, 0.1, 0.5]]
    ids = [1, 1, 2, 3, 4, 5, 6, 7]
    spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.embedding_duplicates(spark, str(tmp_path)).collect()
    assert Counter(r.vec_id for r in found) == Counter(ids)
    assert {r.vec_id: r.component_id for r in found} == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 1}
    whitened = jobs.embedding_components(spark, str(tmp_path)).collect()
    assert {r.vec_id for r in whitened} == {1, 2, 4, 7} and {r.n for r in whitened} == {5}
