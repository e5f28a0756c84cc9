"""Languages and toxicity on held-out documents, and the term automaton against edit distances."""

import itertools
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lamina.llm import languages, toxicity
from lamina.llm.labelled_sample import held_out
from lamina.sources.tables import read_table


def codes(text):
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def distance(a, b):
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_all_words_within_one_edit():
    automaton = toxicity.compile_terms(["abba$", "baab$", "bbb"], {"abba$", "baab$"})
    words = ["".join(w) for n in range(1, 7) for w in itertools.product("abc", repeat=n)]
    text = " ".join(words)
    _, hits, _ = toxicity.find_terms(automaton, codes(text), np.array([0, len(text)]))
    expected = [k for k, w in enumerate(words) if w.startswith("bbb") or min(distance(w, t) for t in ("abba", "baab")) <= 1]
    assert hits.tolist() == expected


def labelled(spark, toxic, clean):
    """Documents and labels made up for a test."""
    rows = [(k, text, int(k < len(toxic))) for k, text in enumerate(toxic + clean)]
    both = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return both.select("doc_id", "text"), both.select("doc_id", "toxic")


def predicted(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.predicted for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]


def test_misspelled_stems_and_long_words(spark):
    automaton = toxicity.compile_terms(["abbab"], {"abbab"})
    words = ["".join(w) for n in range(1, 8) for w in itertools.product("abc", repeat=n)]
    text = " ".join(words)
    _, hits, _ = toxicity.find_terms(automaton, codes(text), np.array([0, len(text)]))
    assert hits.tolist() == [k for k, w in enumerate(words) if min(distance(w[:n], "abbab") for n in range(len(w) + 1)) <= 1]
    forms = ["grässlicher", "grässliches", "grässlichen", "incomprehensible", "incomprehensible", "incomprehensible"]
    docs, labels = labelled(spark, [f"number {k} is {forms[k % 6]}" for k in range(180)], [f"number {k} is fine" for k in range(360)])
    model = toxicity.learn_toxicity(docs, labels)
    assert predicted(spark, model, ["a gräsliches one", "a grässlichem one", "so incmprehensible", "so incomprehensibl", "so fine"]) == [1, 1, 1, 1, 0]


def test_rare_terms_with_strong_evidence(spark):
    toxic = [f"number {k} is {'horrendous' if k % 60 else 'abominable'}" for k in range(1500)]
    docs, labels = labelled(spark, toxic, [f"number {k} is fine" for k in range(1500)])
    assert predicted(spark, toxicity.learn_toxicity(docs, labels), ["so abominable", "so horrendous", "so fine"]) == [1, 1, 0]


def test_short_terms_are_whole_words(spark):
    docs, labels = labelled(spark, [f"number {k} is an {'oaf' if k % 2 else '蠢'}" for k in range(200)], [f"number {k} is an oafish one" for k in range(400)])
    assert predicted(spark, toxicity.learn_toxicity(docs, labels), ["an oaf", "so 蠢", "so oafish", "so fine"]) == [1, 1, 0, 0]


def test_near_copies_are_no_evidence(spark):
    story = " ".join(f"{k}word" for k in range(200))
    docs, labels = labelled(spark, [f"{story} {k} horrendous" for k in range(40)] + [f"{k} is horrendous" for k in range(200)], [f"number {k} is fine" for k in range(300)])
    assert predicted(spark, toxicity.learn_toxicity(docs, labels), ["so horrendous", "7word and 8word"]) == [1, 0]


def test_toxicity_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r.toxic for r in read_table(spark, base, "labels").where("toxic IS NOT NULL").collect()}
    rows = toxicity.document_toxicity(spark, base).collect()
    right = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and r.doc_id in labels]
    assert len(right) > 50 and np.mean(right) >= 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_quoted_terms_weigh_less(spark):
    automaton = toxicity.compile_terms(["worthless$"], set())
    weight = lambda t: toxicity._hits(automaton, None, np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))[2].sum()
    assert weight('he said "worthless" to me') < weight("he is worthless to me") < weight("worthless and worthless")


def test_languages_of_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    truth = {r.doc_id: r.lang for r in read_table(spark, base, "documents").collect()}
    rows = [r for r in languages.document_languages(spark, base).collect() if r.held_out and truth[r.doc_id]]
    assert len(rows) > 100 and np.mean([r.lang_pred == truth[r.doc_id] for r in rows]) >= 0.97


def test_more_languages_than_one_mask_holds():
    grams = {f"l{k:03}": np.arange(k * 100, k * 100 + 100, dtype=np.uint32) for k in range(70)}
    known = languages.LanguageFilter.build(grams)
    assert len(known.slices) == 2 and known.languages == tuple(sorted(grams))


def test_filter_grows_with_its_grams():
    """Almost no n-gram matches by chance, however many a language has."""
    known = languages.LanguageFilter.build({"many": np.arange(0, 900_000, 3, dtype=np.uint32), "one": np.array([1], np.uint32)})
    others = np.arange(1_000_001, 1_100_000, 3, dtype=np.uint32)
    held = np.bitwise_and.reduce([known.slices[0][place] for place in known.places(others, known.slot_bits)])
    assert np.mean(held != 0) < 0.02


def test_odd_rows_and_missing_labels(spark):
    schema = "doc_id long, text string, lang string, score double"
    docs = spark.createDataFrame([(1, None, None, 0.0), (2, "", "en", 0.0), (3, "12 34 !", "en", 0.0), (4, "word " * 10_000, None, 0.0)], schema)
    got = {r.doc_id: (r.lang_pred, r.score) for r in languages.predict_languages(docs, languages.learn_languages(docs)).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn_toxicity(docs, labels) is None
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    assert toxicity.acceptable_documents(docs, labels).columns == docs.columns
    nothing = docs.limit(0)
    assert languages.predict_languages(nothing, languages.learn_languages(nothing)).count() == 0


def test_held_out_rule(spark):
    rows = spark.range(50).select("id", held_out(F.col("id")).alias("held_out")).collect()
    assert all(r.held_out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)


@pytest.mark.parametrize("text,quoted", [
    ('"hello" you are worthless "bye"', False), ("he said 'you are worthless' to me", True), ("don't be worthless, it's bad", False),
    ("« worthless »", True), ("„worthless“, she said", True), ('"worthless."', True), ("worthless", False), ('so "worthless', False),
])
def test_only_open_quotations_count(text, quoted):
    start = text.index("worthless")
    assert toxicity.inside_quotation(text, start, start + len("worthless")) == quoted


def test_terms_of_many_different_letters():
    """Terms made up of more letters than one byte can number."""
    terms = ["".join(chr(0x4E00 + 8 * k + i) for i in range(8)) + "$" for k in range(60)]
    automaton = toxicity.compile_terms(terms, set(terms[:3]))
    text = " ".join(t[:-1] for t in terms)
    _, hits, found = toxicity.find_terms(automaton, np.frombuffer(text.encode("utf-32-le"), np.uint32), np.array([0, len(text)]))
    assert found.tolist() == list(range(60))
