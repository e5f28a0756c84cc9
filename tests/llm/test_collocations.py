"""Collocations against a plain count of all phrases."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lamina.llm.collocations import _phrase_counts, bucket_totals, collocations, document_collocations, ranked, tile_counts
from lamina.llm.text_arrays import split_words, word_hashes


def plain(rows, most=3, least=10, top=2000):
    """All counts by the definition, phrase by phrase."""
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, most + 1) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    longer = Counter()
    for (lang, *words), a in candidates.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                longer[lang, *words[i : i + k]] = max(a, longer[lang, *words[i : i + k]])
    found = {}
    for (lang, *words), a in candidates.items():
        if 100 * longer[lang, *words] >= 50 * a:
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, phrases in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(phrases)[:top], 1)
    )


@pytest.mark.parametrize("most,least,top", [(3, 3, 2000), (4, 3, 20), (2, 2, 5)])
def test_small_rows(spark, most, least, top):
    rng = np.random.default_rng(most)
    words = ["a", "B", "ç", "the", "Of", "x" * 300, "日本", "é", "\x00", "—"]
    rows = [
        ("".join(rng.choice(words, p=[0.25, 0.2, 0.1, 0.1, 0.1, 0.05, 0.05, 0.05, 0.05, 0.05]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(40)), lang)
        for lang in ["en", "de", None, "und", ""] for _ in range(6)
    ]
    rows += [(None, "en"), ("", None), (" .", "fr"), ("one two one two one two", "en")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    assert sorted(tuple(r) for r in collocations(docs, most, least, top).collect()) == plain(rows, most, least, top)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("text", "lang").collect()]
    assert sorted(tuple(r) for r in document_collocations(spark, f"{data_root}/{folder}").collect()) == plain(rows)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_tiles_count_all_pairs():
    rng = np.random.default_rng(3)
    left, first = ranked(rng.zipf(1.3, 40_000))
    right, _ = ranked(rng.zipf(1.3, 40_000))
    assert len(first) == left.max() + 1
    for dense in (1, 500, 1 << 40):
        a, b, n = tile_counts(left, right, dense)
        assert Counter(dict(zip(zip(a.tolist(), b.tolist()), n.tolist()))) == Counter(zip(left.tolist(), right.tolist()))


def test_buckets_add_up_equal_phrases():
    rng = np.random.default_rng(5)
    codes, n = rng.integers(0, 12, (5000, 3)).astype(np.uint64), rng.integers(1, 4, 5000)
    expected = Counter()
    for row, k in zip(map(tuple, codes.tolist()), n.tolist(), strict=True):
        expected[row] += k
    found, total = bucket_totals(codes, n, 8)
    assert dict(zip(map(tuple, found.tolist()), total.tolist(), strict=True)) == {p: a for p, a in expected.items() if a >= 8}


def test_a_block_sends_few_rows_however_many_phrases_it_has():
    text = " ".join(f"w{k}" for k in np.random.default_rng(1).integers(0, 5000, 50_000))
    every = np.full(1 << 20, 2**64 - 1, np.uint64)
    rows = [b for b in _phrase_counts(2, every, 0, 6)(iter([pa.record_batch([[text], ["en"]], names=["text", "lang"])]))]
    assert sum(len(b) for b in rows) <= 64
    assert sum(np.frombuffer(x, np.int64).sum() for b in rows for x in b.column("n").to_pylist()) == 49_999


def test_long_periodic_words_differ():
    """Two words of a pattern for which polynomials modulo a power of two are equal."""
    flips = [bin(i).count("1") % 2 for i in range(4096)]
    one, other = bytes(97 + f for f in flips), bytes(98 - f for f in flips)
    data = np.frombuffer(one + b" " + other + b" " + one, np.uint8)
    a, b, c = word_hashes(data, split_words(data, np.array([0, len(data)])))
    assert a == c != b
