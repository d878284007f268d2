"""Text operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import time
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from placestat.llm import bpe
from placestat.llm.bpe import encode_texts, read_vocabulary
from placestat.llm.columns import prefix_sums
from placestat.llm.decontaminate import find_benchmark, greedy_tiles
from placestat.llm.language import identify_languages
from placestat.llm.licences import scan_licences
from placestat.llm.repeats import COMMON, remove_repeats, suffix_sort
from placestat.llm.simhash import fingerprint, near_duplicates
from placestat.llm.toxicity import pooled, score_toxicity

SCHEMA = "doc_id long, text string, lang string, score double, key string"  # the last two clash with inner names
ENGLISH = "the cat and this dog were with that man from there while she thought about those other things".split()
GERMAN = "der hund und die katze waren nicht mit einem mann von dort während sie über andere sachen dachte".split()
FRENCH = "le chien et les chats étaient avec un homme de là pendant que elle pensait aux autres choses".split()
INSULTS = "blorgface snarkwit grubhead".split()  # made up for the test


def frame(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, 0.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def sentences(seed, n, words, size=25):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=size)) for _ in range(n)]


ODD = [None, "", "   \n", "a", "123 !?", "é", "x" * 30000, "same text twice", "same text twice"]


def test_languages_are_told_apart_and_odd_texts_are_defined(spark):
    texts, langs = [], []
    for lang, words in (("en", ENGLISH), ("de", GERMAN), ("fr", FRENCH)):
        texts += sentences(lang, 40, words)
        langs += [lang] * 40
    docs = frame(spark, texts + ODD, langs + [None] * len(ODD))
    got = {r.doc_id: r for r in identify_languages(docs, docs.filter("doc_id % 2 = 0"), keep=["key", "score"]).drop("score").collect()}
    assert len(got) == len(texts) + len(ODD)
    assert all(got[i].lang_pred == lang for i, lang in enumerate(langs))
    assert [got[len(texts) + i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4
    assert {r.lang_pred for r in identify_languages(docs, docs.limit(0)).collect()} == {"und"}
    assert identify_languages(docs.limit(0), docs).count() == 0


def test_largest_window_of_texts_of_any_length():
    draw = np.random.default_rng(15)
    for _ in range(300):
        width, lengths = int(draw.integers(1, 4)), draw.integers(0, 5, draw.integers(1, 6))
        bounds = np.append(0, np.cumsum(lengths))
        scores = draw.normal(size=(max(0, bounds[-1] - width + 1), 2))
        want = [[max([0, *scores[a:max(a, b - width + 1), f]]) for f in (0, 1)] for a, b in pairwise(bounds)]
        assert np.array_equal(pooled(scores, bounds, width), want)


def test_toxicity_on_held_out_texts(spark):
    clean = sentences(1, 150, ENGLISH)
    draw = random.Random(2)
    toxic = [" ".join(draw.sample(s.split() + [draw.choice(INSULTS)] * 2, 27)) for s in sentences(3, 150, ENGLISH)]
    docs = frame(spark, clean + toxic + ODD, ["en"] * (300 + len(ODD))).withColumn("toxic", F.expr("int(doc_id >= 150)"))
    train = docs.filter("doc_id < 300 and doc_id % 3 != 1")
    got = {r.doc_id: r for r in score_toxicity(docs, train).collect()}
    assert len(got) == 300 + len(ODD) and all(0 <= r.score <= 1 for r in got.values())
    held = [i for i in range(300) if i % 3 == 1]
    assert sum(got[i].predicted == (i >= 150) for i in held) >= 0.95 * len(held)
    assert score_toxicity(docs, train.limit(0)).agg(F.max("score")).first()[0] == 0


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(4)
    texts = sentences(5, 40, ENGLISH + GERMAN, 80)
    for base in texts[:10]:
        words = base.split()
        for _ in range(6):
            words[draw.randrange(80)] = draw.choice(FRENCH)
            texts.append(" ".join(words))
    texts += ODD
    prints = [fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(texts))]
    got = {r.doc_id: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert [got[i].component for i in range(len(texts))] == root
    assert [got[i].bits % (1 << 64) for i in range(len(texts))] == prints
    assert near_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_parts_of_a_large_block_lose_no_link(spark):
    from placestat.llm.simhash import link_fingerprints
    from placestat.operators.graph import connected_components

    prints = spark.range(300).selectExpr("id as bits")
    whole = connected_components(link_fingerprints(prints)).select("label").distinct().count()
    split = connected_components(link_fingerprints(prints, part=20))
    assert whole == 1 and split.count() == 300 and split.select("label").distinct().count() == 1


def test_benchmark_items_are_found_whole_and_rearranged(spark):
    words = [f"w{i}" for i in range(60)]
    item = words[:24]
    rearranged = words[40:50] + item[16:24] + words[50:55] + item[:8] + item[8:16]
    texts = [" ".join(words), " ".join(rearranged).upper(), " ".join(words[12:]), " ".join(item[:18]), *ODD]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (7, " ".join(item)), (8, None), (9, "w45 W46"), (10, ""), (11, "w45 w47")], "item_id long, text string")
    got = find_benchmark(frame(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage) for r in got) == [(0, 7, 1.0), (0, 9, 1.0), (1, 7, 1.0), (1, 9, 1.0), (2, 9, 1.0)]
    assert find_benchmark(frame(spark, texts), benchmark.limit(0)).count() == 0
    assert greedy_tiles([1, 2, 3, 4, 5, 6], [4, 5, 6, 9, 1, 2, 3], 3) == [(3, 0, 3), (0, 4, 3)]


def test_licence_places_and_edits(spark):
    texts = ["Under the MIT License, or the mit-license.", "Licensed undr the Apache Licence, Version 2.0!", "limit license", *ODD]
    got = {r.doc_id: r for r in scan_licences(frame(spark, texts)).collect()}
    assert [(p.first_word, p.last_word) for p in got[0].found if p.exact] == [(2, 3), (6, 7)]
    assert [(p.label, p.edits, p.exact) for p in got[1].found] == [("apache", 2, False)]
    assert got[2].found == [] and got[3].n_words == 0 and len(got) == len(texts)


def test_the_words_that_name_a_licence_have_no_edits(spark):
    want = {"Released under the MPL license.": "mpl", "relased under the MIT licence": "mit", "Licensed under CC BY-ND 4.0": "cc-by-nd",
            "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "licenced under CC BY 4.0": "cc-by",
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa", "All rights reserved.": "proprietary",
            "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd"}
    got = {r.doc_id: {p.label for p in r.found} for r in scan_licences(frame(spark, list(want))).collect()}
    assert got == {i: {label} for i, label in enumerate(want.values())}


def test_tiles_of_one_repeated_word_are_found_fast():
    start = time.perf_counter()
    assert greedy_tiles([1] * 60, [1] * 20_000, 5) == [(0, 0, 60)]
    assert time.perf_counter() - start < 5


def test_tiles_are_greedy_and_complete():
    draw = random.Random(12)
    for _ in range(300):
        item, text = draw.choices(range(3), k=draw.randint(3, 25)), draw.choices(range(3), k=draw.randint(3, 40))
        used, taken = set(), set()
        lengths = []
        while True:  # the longest common run of free words, again and again
            runs = [(n, i, j) for i in range(len(item)) for j in range(len(text)) for n in [next(
                (k for k in range(len(item) + 1) if i + k >= len(item) or j + k >= len(text) or item[i + k] != text[j + k]
                 or i + k in used or j + k in taken))] if n >= 3]
            if not runs:
                break
            n, i, j = max(runs, key=lambda r: (r[0], -r[2], -r[1]))
            used |= set(range(i, i + n))
            taken |= set(range(j, j + n))
            lengths.append(n)
        tiles = greedy_tiles(item, text, 3)
        assert all(item[i:i + n] == text[j:j + n] for i, j, n in tiles)
        assert max((n for *_, n in tiles), default=0) == max(lengths, default=0)
        free = [i for i in range(len(item)) if not any(a <= i < a + n for a, _, n in tiles)]
        left = [j for j in range(len(text)) if not any(b <= j < b + n for _, b, n in tiles)]
        whole = lambda at, k, free: all(at + x in free for x in range(k))
        assert not any(whole(i, 3, free) and whole(j, 3, left) and item[i:i + 3] == text[j:j + 3] for i in free for j in left)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files")
def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*sentences(8, 20, ENGLISH + FRENCH), "a<|endoftext|> b", "½ ² 三 日本語\u3000x \x1c y", "don't  stop \n\n now ", *ODD]
    want = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = {r.doc_id: r for r in encode_texts(frame(spark, texts), read_vocabulary(spark, path)).collect()}
    for i, text in enumerate(texts):
        assert got[i].ids == want[i].ids and got[i].decoded == (text or "") and got[i].n_tokens == len(want[i].ids)


def test_known_words_take_bounded_memory(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_BYTES", 2000)
    cache = bpe.Cache(str.encode)
    for word in ["a", "b" * 3000, *map(str, range(500)), "a"]:
        assert cache[word] == word.encode()
        assert sum(map(len, cache)) < 2000 and cache.held <= 2000


def without_repeats(texts):
    """What removal of 50-byte strings of earlier texts leaves, string by string."""
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[p:p + 50] for p in range(len(data) - 49)]
        gone = {p + j for p, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        left = bytes(b for p, b in enumerate(data) if p not in gone)
        want[i] = (len(data), len(gone), sum(p - 1 not in gone for p in gone), hashlib.sha256(left).hexdigest())
    return want


def removed(docs):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeats(docs).collect()}


def test_repeated_strings_equal_brute_force(spark):
    draw = random.Random(9)
    shared = "".join(draw.choices("abcdé ", k=120))
    texts = ["".join(draw.choices("abcdef ", k=90)) + shared[:draw.randrange(40, 120)] + "".join(draw.choices("uvw ", k=30)) for _ in range(30)]
    texts += [texts[3], "aaaa" * 60, "b" + "aaaa" * 40, *ODD]
    assert removed(frame(spark, texts)) == without_repeats(texts)
    assert remove_repeats(frame(spark, texts).limit(0)).count() == 0


def test_rows_with_equal_or_missing_keys_cut_nothing_from_one_another(spark):
    draw = random.Random(13)
    a, b, c = ("".join(draw.choices("abcdefgh ", k=80)) for _ in range(3))
    rows = [(None, a), (None, a), (1, a + b), (1, a + b), (2, a + c), (2, c + a), (2, None), (3, b + c)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(None, a), (None, a), (1, a + b), (1, a + b), (2, c), (2, c), (2, ""), (3, "")]
    assert sorted((r.doc_id or 0, r.kept_text) for r in got) == sorted((i or 0, t) for i, t in want)


def test_a_passage_of_very_many_texts_is_removed_to_the_byte(spark):
    draw = random.Random(10)
    passage = "".join(draw.choices("abcdefgh ", k=90))
    texts = ["".join(draw.choices("xy", k=5)) + passage + "".join(draw.choices("xy", k=5)) for _ in range(COMMON + 200)]
    assert removed(frame(spark, texts)) == without_repeats(texts)


def test_suffixes_sort_like_their_bytes():
    draw = np.random.default_rng(11)
    for letters, size in ((1, 50), (2, 50), (3, 9), (2, 3)):
        data = np.tile(draw.integers(97, 97 + letters, 170), 12).astype(np.uint8)
        data[draw.integers(0, len(data), 9)] = 120
        starts = draw.permutation(len(data) - size)[:1500]
        mark = draw.integers(0, 3, len(starts)).astype(np.uint64)
        order = suffix_sort(data, prefix_sums(data), starts, mark, size)
        found = [(mark[i], data[starts[i]:starts[i] + size].tobytes()) for i in order]
        assert sorted(order) == list(range(len(starts))) and found == sorted(found)
