"""Exact duplicates, source mix and benchmark leaks against plain Python over small tables."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from lamina.llm import benchmark_leaks, exact_duplicates, source_mix

SCHEMA = "doc_id long, text string, source string, digest string, position long"


def table(spark, rows):
    """Documents, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, text, source, "mine", 7) for k, text, source in rows], SCHEMA)


TEXTS = [
    (1, "a b", "x"), (2, "ab ", "x"), (3, "a\tb  ", "x"), (4, None, "x"), (5, "", None), (6, " \n", "y"), (7, "A b", "y"),
    (8, "a b", "y"), (9, "é", "z"), (9, "é", "z"), (10, "word " * 5000, "z"),
]


def test_duplicates_keep_the_longest_then_the_first(spark):
    groups = defaultdict(list)
    plain = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    for k, text, _ in TEXTS:
        groups[plain(text)].append((-len(text or ""), k))
    expected = sorted(
        (k, min(g)[1], len(g), k == min(g)[1], hashlib.sha256(plain(text).encode()).hexdigest())
        for k, text, _ in TEXTS for g in [groups[plain(text)]]
    )
    rows = exact_duplicates.decide(table(spark, TEXTS), exact_duplicates.new_index(spark))
    assert sorted(tuple(r) for r in rows.collect()) == expected


def test_index_remembers_earlier_batches(spark):
    index = exact_duplicates.new_index(spark)
    assert exact_duplicates.unique_documents(table(spark, TEXTS[:3]), index).count() == 1
    later = exact_duplicates.unique_documents(table(spark, [(20, "ab", "x"), (21, "new", "x"), (22, "n e w", "x")]), index)
    assert later.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert [r.doc_id for r in later.collect()] == [22]
    assert index.table().count() == 2


def test_mix_reaches_its_targets(spark):
    rng = random.Random(5)
    rows = [(k, "w " * rng.randint(0, 40), rng.choice("aaaaaabbc")) for k in range(3000)] + [(4000, None, None), (4001, "one", None)]
    got = source_mix.mix(table(spark, rows)).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    of = {k: source for k, _, source in rows}
    targets, taken = {}, defaultdict(int)
    for r in got:
        assert r.source_size == sizes[of[r.doc_id]] and r.taken % max(r.size, 1) == 0 and r.taken <= 2 * r.size
        targets[of[r.doc_id]] = r.target
        taken[of[r.doc_id]] += r.taken
    # Fill up by weight until no source is above twice its size.
    names, weights = ["a", "b", "c", None], {"a": 5, "b": 2, "c": 1, None: 5}
    left, open_, want = 1.5 * sum(sizes.values()), set(names), {}
    while full := [s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]]:
        for s in full:
            want[s] = 2 * sizes[s]
        open_ -= set(full)
        left -= sum(want[s] for s in full)
    want |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    assert targets == pytest.approx(want)
    for s in names:
        assert abs(taken[s] - want[s]) <= 5
    again = source_mix.mix(table(spark, rows[::-1]))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in got)


def test_mixed_documents_repeat_rows(spark):
    docs = table(spark, [(k, "one two", "s") for k in range(10)])
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == 15 and mixed.distinct().count() == 10


def leak_words(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def test_leaks_equal_a_search_of_all_windows(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choice("abcdeé") for _ in range(n))
    items = [(f"i{k}", text(rng.choice([0, 2, 5, 12, 30]))) for k in range(25)] + [("i3", "A b"), ("null", None)]
    docs = [(k, text(rng.randint(0, 60)) + rng.choice([" ", ", "]) + (rng.choice(items)[1] or ""), "s") for k in range(150)]
    docs += [(900, None, "s"), (901, "", "s"), (902, "A-B", "s")]
    windows = defaultdict(set)
    for item, t in items:
        w = leak_words(t)
        for k in range(max(len(w) - 9, 1) if w else 0):
            windows[tuple(w[k : k + 10])].add(item)
    expected = {}
    for k, t, _ in docs:
        w, hit, found = leak_words(t), set(), set()
        for size in {len(x) for x in windows}:
            for a in range(len(w) - size + 1):
                if names := windows.get(tuple(w[a : a + size])):
                    hit |= set(range(a, a + size))
                    found |= names
        if hit:
            expected[k] = (len(hit), sorted(found))
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in benchmark_leaks.leaks(benchmark_leaks.tokenized(table(spark, docs)), bench).collect()}
    assert got == expected and len(got) > 20
    clean = benchmark_leaks.clean_documents(table(spark, docs), bench)
    assert clean.columns == table(spark, docs).columns
    assert {r.doc_id for r in clean.collect()} == {k for k, _, _ in docs} - set(expected)


def test_proximity_needs_all_words_near_each_other(spark):
    docs = table(spark, [(1, "the red old fox ran", "s"), (2, "fox " + "and " * 20 + "red", "s")])
    index = benchmark_leaks.build_index(benchmark_leaks.tokenized(docs), spark.createDataFrame([("fox",)], "term string"), reach=4)
    searched = spark.createDataFrame([("i", ["red", "fox"], "fox", 1)], "item_id string, terms array<string>, term string, offset int")
    assert [r.doc_id for r in benchmark_leaks.proximity_matches(index, searched).collect()] == [1]
    assert benchmark_leaks.phrase_matches(index, searched).count() == 0


def test_empty_tables(spark):
    none = table(spark, [])
    assert exact_duplicates.decide(none, exact_duplicates.new_index(spark)).count() == 0
    assert source_mix.mix(none).count() == 0
    bench = spark.createDataFrame([], "item_id string, text string")
    assert benchmark_leaks.leaks(benchmark_leaks.tokenized(none), bench).count() == 0
    assert benchmark_leaks.clean_documents(table(spark, TEXTS), bench).count() == len(TEXTS)
