"""Groups of similar documents against all pairs of sets."""

import random
import re

import pytest

from lamina.llm.similar_documents import agreement, one_of_each_group, similar_groups

SCHEMA = "doc_id long, text string, size string"


def texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefé") for _ in range(rng.randint(1, 5)))
    base = [[word() for _ in range(rng.randint(3, 120))] for _ in range(10)]
    out = []
    for _ in range(150):
        b = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            b[rng.randrange(len(b))] = word()
        out.append(" ".join(b))
    rng.shuffle(out)
    return [*out, None, "", " \n", "One two", "one  TWO", "one", "É", "é", "a " * 30, "a " * 31]


def expected(docs):
    sets = []
    for t in docs:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("seed,tile", [(1, 1_000_000), (2, 300)])
def test_groups_equal_all_pairs(spark, seed, tile):
    docs = texts(seed)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], SCHEMA)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(table, tile_shingles=tile).collect()}
    assert got == expected(docs)


def test_one_document_of_each_group_stays(spark):
    table = spark.createDataFrame([(3, "a b c d e", "x"), (1, "a b  c d e", "y"), (2, None, None), (4, "", "")], SCHEMA)
    kept = one_of_each_group(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("percent", [50, 85, 100])
def test_similar_sets_agree_in_their_first_members(percent):
    rng = random.Random(percent)
    found = 0
    for _ in range(4000):
        a = set(rng.sample(range(400), rng.randint(1, 60)))
        b = (a - set(rng.sample(sorted(a), rng.randint(0, len(a) // 6)))) | set(rng.sample(range(400), rng.randint(0, len(a) // 8)))
        if b and 100 * len(a & b) >= percent * len(a | b):
            found += 1
            first = [set(sorted(s)[: agreement(len(s), percent)[0]]) for s in (a, b)]
            assert len(first[0] - first[1]) <= agreement(len(a), percent)[1]
            assert len(first[1] - first[0]) <= agreement(len(b), percent)[1]
    assert found > 100


def test_repeated_rows_keep_their_links(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text + " end", "x"), (7, text + " end", "y"), (9, text, "x"), (9, text, "x"), (5, None, "x")]
    got = {(r.doc_id, r.component_id) for r in similar_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(7, 7), (9, 7), (5, 5)}
