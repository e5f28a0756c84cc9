"""Packed sequences: tokens equal to those of whole texts, gapless places, and few sequences."""

import os
import random
import zlib

import numpy as np
import pytest

from lamina.llm.sequence_packing import CAPACITY, TOKENIZER_FILE, Packing, packed_documents, packed_pieces, training_sequences
from lamina.llm.shared_tables import written
from lamina.llm.token_pieces import token_pieces


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def fewest(sizes, capacity):
    """The fewest sequences for a handful of pieces, by trying all ways."""
    best = len(sizes)

    def place(k, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if k == len(sizes):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + sizes[k] <= capacity:
                place(k + 1, [*bins[:i], bins[i] + sizes[k], *bins[i + 1 :]])
        place(k + 1, [*bins, sizes[k]])

    sizes = sorted(sizes, reverse=True)
    place(0, [])
    return best


class Reduced(Packing):
    """Only the reduction."""

    def best_fit(self):
        pass


def test_reduction_keeps_the_fewest_sequences():
    rng = random.Random(5)
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        sizes = [rng.randint(max(1, capacity // rng.choice([3, 5, 12])), capacity) for _ in range(rng.randint(1, 9))]
        packing = Reduced(np.bincount(sizes, minlength=capacity + 1), capacity)
        rest = [size for size, n in enumerate(packing.left) for _ in range(n)]
        assert packing.sequences + (fewest(rest, capacity) if rest else 0) == fewest(sizes, capacity), (capacity, sizes)


def test_plan_fills_sequences():
    rng = np.random.default_rng(1)
    for sizes in (rng.integers(1, 4097, 50_000), np.minimum(rng.lognormal(5, 1.5, 200_000).astype(int) + 1, 4096), np.full(7, 1500)):
        packing = Packing(np.bincount(sizes, minlength=CAPACITY + 1), CAPACITY)
        assert not packing.left.any()
        assert packing.sequences <= max(sizes.sum() / CAPACITY * 1.01 + 1, -(-len(sizes) // 2) if sizes.min() == 1500 else 0)


ODD = [
    None, "", " \t\n", "a", "don't stop'stuff it's.", "x≠y, é.́ ́z", "3.14,15 A.B.C!?", "naïve café x\u0085y", "日本語。テスト 한국어",
    "<|endoftext|> a <|startoftext|>. <|ENDOFTEXT|> ÉTÉ Été ǅ", "word " * 9000, "ﬁ ǅ İstanbul Σίσυφος ΟΔΟΣ.", "a\x00b\x1cc\x1fd", "😀😀 :) ...!!!x",
]


def test_tokens_and_places(spark, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(ODD + ["a b c"] * 20)], "doc_id long, text string, length int").repartition(3)
    pieces = written(token_pieces(docs, tokenizer, CAPACITY, 1), "test_pieces")
    placed = written(packed_pieces(pieces), "test_places")
    sequences = {r.sequence_id: np.frombuffer(bytes(r.ids), "<u4") for r in training_sequences(pieces, placed).collect()}
    found, used = {}, dict.fromkeys(sequences, 0)
    for r in placed.orderBy("sequence_id", "offset").collect():
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
        ids = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert zlib.crc32(ids.tobytes()) == r.ids_crc32
        found[r.doc_id, r.start] = ids.tolist()
    assert all(n <= CAPACITY for n in used.values())
    for i, text in enumerate(ODD + ["a b c"] * 20):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert sum((found[key] for key in sorted(k for k in found if k[0] == i)), []) == ids, text


def test_whole_table(spark, data_root, tokenizer):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    rows = packed_documents(spark, f"{data_root}/odd").collect()
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for d in docs:
        ids = np.array([*whole.encode(d.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(d.doc_id, p, s, len(ids[s : s + CAPACITY]), zlib.crc32(ids[s : s + CAPACITY].tobytes())) for p, s in enumerate(range(0, len(ids), CAPACITY))]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(expected)
    tokens = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) <= tokens / CAPACITY * 1.01 + 1


def test_no_documents(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packed_pieces(written(token_pieces(docs, tokenizer, CAPACITY, 1), "test_pieces")).count() == 0
