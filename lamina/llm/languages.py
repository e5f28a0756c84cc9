"""Identify the language of texts with one Bloom filter that answers for all languages at once.

Every slot of the filter is a bit mask with one bit per language, so looking up an
n-gram is a few reads and an AND, and returns all languages that contain it. A
text goes to the language that contains the largest share of its n-grams, after
subtracting the matches that the filter's known false-positive rate explains.

Defined results: a null text, or one without letters, is ``und`` with score 0. An
empty table gives an empty result; without any labelled text every language is
``und``. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .labelled_sample import bounded_sample, held_out
from .text_arrays import text_slices

#: Labelled documents per language that the filter is built from.
SAMPLE = 3_000
#: Least rate of an n-gram in a language, as a share of its highest rate in any language.
LEAST_SHARE = 0.2
#: Slots for each n-gram of the language with the most of them, at least; few n-grams then match by chance.
SPARE_SLOTS = 16
HASHES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
UNKNOWN = "und"

#: Bytes that n-grams keep; ASCII characters other than letters count as a space.
LETTERS = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint32)


def _lowered(batches):
    """The batches with texts in lower case, each between two spaces."""
    for batch in batches:
        text = pc.binary_join_element_wise("", pc.utf8_lower(pc.fill_null(batch.column("text"), "")), "", " ")
        yield batch.set_column(batch.schema.get_field_index("text"), "text", text)


def _grams(data: np.ndarray) -> np.ndarray:
    """The four letters or spaces from each byte on, as one number."""
    x = LETTERS[data]
    return x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24


@dataclass(frozen=True)
class LanguageFilter:
    """``slices[s][slot]`` has a bit for each of up to 64 languages; there are ``2 ** slot_bits`` slots."""

    languages: tuple[str, ...]
    slices: tuple[np.ndarray, ...]
    slot_bits: int

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = tuple(sorted(grams))
        slot_bits = int(SPARE_SLOTS * max(map(len, grams.values()), default=1)).bit_length()
        slices = []
        for start in range(0, len(languages), 64):
            part = languages[start : start + 64]
            kind = next(k for k, bits in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, 64)) if len(part) <= bits)
            slots = np.zeros(1 << slot_bits, kind)
            for bit, language in enumerate(part):
                for place in cls.places(grams[language], slot_bits):
                    slots[place] |= kind(1 << bit)
            slices.append(slots)
        return cls(languages, tuple(slices), slot_bits)

    @staticmethod
    def places(grams: np.ndarray, slot_bits: int):
        return [(grams * np.uint32(h)) >> np.uint32(32 - slot_bits) for h in HASHES]

    def shares(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each text and language, the corrected share of n-grams that the language contains."""
        grams = _grams(data) if len(data) > 3 else np.zeros(0, np.uint32)
        places = self.places(grams, self.slot_bits)
        first, last = np.minimum(ends[:-1], len(grams)), np.minimum(np.maximum(ends[1:] - 3, ends[:-1]), len(grams))
        count = np.maximum(last - first, 1)
        out = np.zeros((len(first), len(self.languages)))
        for number, slots in enumerate(self.slices):
            held = slots[places[0]] & slots[places[1]] & slots[places[2]]
            for bit in range(min(64, len(self.languages) - 64 * number)):
                mask = slots.dtype.type(1 << bit)
                total = np.r_[0, np.cumsum((held & mask) != 0, dtype=np.int64)]
                false = np.mean((slots & mask) != 0) ** len(HASHES)
                out[:, 64 * number + bit] = ((total[last] - total[first]) / count - false) / (1 - false)
        return np.clip(out, 0, 1)


def _gram_counts(batches):
    for texts in text_slices(_lowered(batches)):
        languages = texts.rows.column("lang").dictionary_encode()
        of = np.repeat(languages.indices.to_numpy(), np.diff(texts.ends))[: len(texts.data) - 3].astype(np.uint64)
        found, counts = np.unique(of << np.uint64(32) | _grams(texts.data), return_counts=True)
        yield pa.record_batch([
            languages.dictionary.take(pa.array((found >> np.uint64(32)).astype(np.int64))),
            pa.array((found & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(counts),
        ], names=["lang", "gram", "count"])


def learn_languages(labelled: DataFrame, sample: int = SAMPLE) -> LanguageFilter:
    """A filter from a bounded sample of ``doc_id, text, lang``.

    An n-gram belongs to each language in which it is about as common as
    anywhere, so a few foreign passages in a language do not count.
    """
    rows = bounded_sample(labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang"), "lang", sample)
    counts = rows.mapInArrow(_gram_counts, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rate = F.col("count") / F.sum("count").over(Window.partitionBy("lang"))
    common = counts.withColumn("rate", rate).withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
    kept = common.where(F.col("rate") >= LEAST_SHARE * F.col("highest"))
    found = kept.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilter.build({r.lang: np.array(r.grams, np.uint32) for r in found})


def _predictions(languages):
    def run(batches):
        known = languages.value
        names = np.array([*known.languages, UNKNOWN], object)
        for texts in text_slices(_lowered(batches)):
            shares = known.shares(texts.data, texts.ends)
            lettered = pc.match_substring_regex(texts.rows.column("text"), r"\p{L}").to_numpy(zero_copy_only=False)
            if not known.languages:
                lettered[:] = False
                shares = np.zeros((len(shares), 1))
            best, total = shares.argmax(axis=1), shares.sum(axis=1)
            score = np.where(lettered, shares.max(axis=1) / np.where(total > 0, total, 1), 0.0)
            yield pa.record_batch([
                texts.rows.column("doc_id"), pa.array(names[np.where(lettered, best, -1)], pa.string()), pa.array(score),
            ], names=["doc_id", "lang_pred", "score"])

    return run


def predict_languages(documents: DataFrame, known: LanguageFilter) -> DataFrame:
    """``doc_id, lang_pred, score`` for every text."""
    shared = documents.sparkSession.sparkContext.broadcast(known)
    return documents.select("doc_id", "text").mapInArrow(_predictions(shared), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every row of ``documents``, learned from the rows that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    known = learn_languages(documents.where(~held_out(F.col("doc_id"))))
    return predict_languages(documents, known).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
