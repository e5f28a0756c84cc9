"""Repeated bytes and phrases against a brute-force count of all windows."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from lamina.llm.repeated_bytes import examine, remove_repeated_bytes
from lamina.llm.repeated_phrases import remove_repeated_phrases

SCHEMA = "doc_id long, text string, gone string"


def texts(seed: int) -> list[str | None]:
    """Random texts with copied passages, edited copies, periodic text and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 4)))
    base = [[word() for _ in range(rng.randint(0, 60))] for _ in range(12)]
    out = [" ".join(b) for b in base]
    for _ in range(40):
        b = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            if b:
                b[rng.randrange(len(b))] = word()
        cut = rng.randint(0, len(b))
        out.append(("\n" if rng.random() < 0.3 else " ").join(b[cut // 2 :] + rng.choice(base)[: rng.randint(0, 30)]))
    return [*out, None, "", " ", "a " * 50, "a " * 50, "ab" * 60, "x"]


def runs(flags):
    return sum(f and not p for f, p in zip(flags, [False, *flags], strict=False))


@pytest.mark.parametrize("seed,crowd", [(1, 2_000), (2, 2_000), (3, 2), (4, 1)])
def test_repeated_bytes(spark, seed, crowd):
    docs = texts(seed)
    window = 24
    data = [(t or "").encode() for t in docs]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    rows = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], SCHEMA), window, 6, crowd).collect()}
    assert len(rows) == len(docs)
    for k, d in enumerate(data):
        gone = [False] * len(d)
        for i in range(len(d) - window + 1):
            if seen[d[i : i + window]] > 1:
                gone[i : i + window] = [True] * window
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        r = rows[k]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(d), sum(gone), runs(gone), hashlib.sha256(kept).hexdigest())


@pytest.mark.parametrize("seed,crowd", [(1, 2_000), (2, 2_000), (3, 2), (4, 1)])
def test_repeated_phrases(spark, seed, crowd):
    docs = texts(seed)
    window = 6
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in docs]
    seen, gone = set(), []
    for w in words:
        g = [False] * len(w)
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            if key in seen:
                g[i : i + window] = [True] * window
            seen.add(key)
        gone.append(g)
    rows = {r.doc_id: r for r in remove_repeated_phrases(spark.createDataFrame([(i, t, "x") for i, t in enumerate(docs)], SCHEMA), window, 2, crowd).collect()}
    assert len(rows) == len(docs)
    for k, (w, g) in enumerate(zip(words, gone, strict=True)):
        kept = " ".join(x for x, y in zip(w, g, strict=True) if not y)
        r = rows[k]
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(w), sum(g), hashlib.sha256(kept.encode()).hexdigest())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_phrases(empty).count() == 0


def test_edited_copies_of_one_passage_need_bounded_memory():
    """The suffix sort of many edited copies, which share one anchor."""
    import tracemalloc

    rng = random.Random(9)
    passage = bytes(rng.choice(b"abcdefghij ") for _ in range(700))
    copies = []
    for _ in range(800):
        text = bytearray(passage)
        for _ in range(rng.randint(0, 4)):
            at = rng.choice([rng.randrange(300), rng.randrange(400, 700)])
            text[at] = rng.randrange(97, 123)
        copies.append(bytes(text))
    samples = pa.table({
        "gram": pa.array([1] * 800), "doc_id": pa.array(range(800)), "anchor": pa.array([300] * 800, pa.int32()),
        "before": pa.array([300] * 800, pa.int32()), "text": pa.array(copies, pa.binary()),
    })
    tracemalloc.start()
    found = [r for batch in examine(samples, 400, 300) for r in batch.to_pylist()]
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()
    seen = Counter(t[i : i + 400] + b"%d" % i for t in copies for i in range(301))
    expected = {(d, i) for d, t in enumerate(copies) for i in range(301) if seen[t[i : i + 400] + b"%d" % i] > 1}
    assert {(r["doc_id"], r["first"] + k) for r in found for k in range(r["windows"])} == expected
