"""Find benchmark text inside training documents with a positional inverted index.

Benchmark items are cut into windows of consecutive words. Frequencies over the
whole corpus name the rarest term of each window, and the index stores postings
for those terms only: document, position and the words around it. A lookup
shifts each posting by the term's offset in the window and intersects the other
terms with the words found there. Lists of common terms, which would hold most of
the corpus, are never stored or moved.

Defined results: a null text has no words; a benchmark item without words has no
windows, and one shorter than a window is a window itself. Items that share an
``item_id`` count once. Rows that repeat a ``doc_id`` each get the findings of
that id. Empty tables give no findings; other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .shared_tables import lookup, whole_row, written

#: Words in a window.
WINDOW = 10
#: A word is a run of digits, letters and characters beyond ASCII; letters A-Z are lower-cased first.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; empty for null."""
    # lower() changes only A-Z in a text without characters beyond ASCII, and is much faster.
    ascii_lower = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.coalesce(F.regexp_extract_all(ascii_lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def tokenized(documents: DataFrame) -> DataFrame:
    """``doc_id, words`` of each document, written once because the search reads them several times."""
    return written(documents.select("doc_id", words(F.col("text")).alias("words")), "document_words")


def windows(benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct ``item_id, terms`` with every run of ``size`` words of each item."""
    parts = F.expr(
        f"CASE WHEN size(w) > {size} THEN transform(sequence(1, size(w) - {size} + 1), i -> slice(w, i, {size})) "
        "WHEN size(w) > 0 THEN array(w) ELSE array() END"
    )
    return benchmark.select("item_id", words(F.col("text")).alias("w")).select("item_id", F.explode(parts).alias("terms")).distinct()


def rarest_terms(tokens: DataFrame, searched: DataFrame) -> DataFrame:
    """Add ``term`` and its ``offset`` to each window: the term with the fewest postings.

    Windows with a term that no document holds cannot occur and are left out.
    """
    terms = searched.select("terms").distinct().select("terms", F.posexplode("terms").alias("offset", "term"))
    vocabulary = written(terms.select("term").distinct(), "benchmark_terms")
    used = tokens.select(F.explode("words").alias("term")).join(lookup(vocabulary), "term")
    counts = written(used.groupBy("term").count(), "benchmark_term_counts")
    best = terms.join(counts, "term").groupBy("terms").agg(
        F.min(F.struct("count", "term", "offset")).alias("rarest"), F.count(F.lit(1)).alias("present")
    ).where(F.col("present") == F.size("terms"))
    return searched.join(best.select("terms", "rarest.term", "rarest.offset"), "terms")


def build_index(tokens: DataFrame, terms: DataFrame, reach: int = WINDOW - 1) -> DataFrame:
    """Postings ``term, doc_id, position, near, near_start`` of the given terms.

    ``near`` holds the words up to ``reach`` before and after the position, the
    first of them at ``near_start``. The table is written to the shared folder.
    """
    all_terms = tokens.select("doc_id", "words", F.posexplode("words").alias("position", "term"))
    postings = all_terms.join(lookup(terms), "term")
    start = F.greatest(F.col("position") - reach, F.lit(0))
    return written(
        postings.select("term", "doc_id", "position", F.slice("words", start + 1, F.col("position") + reach + 1 - start).alias("near"), start.alias("near_start")),
        "postings",
    )


def phrase_matches(index: DataFrame, searched: DataFrame) -> DataFrame:
    """``item_id, doc_id, start, length`` of every exact occurrence of a window.

    ``searched`` has ``item_id, terms, term, offset`` as from ``rarest_terms``.
    """
    start = F.col("position") - F.col("offset")
    there = F.slice("near", F.greatest(start - F.col("near_start") + 1, F.lit(1)), F.size("terms"))
    return index.join(searched, "term").where((start >= F.col("near_start")) & (there == F.col("terms"))).select(
        "item_id", "doc_id", start.alias("start"), F.size("terms").alias("length")
    )


def proximity_matches(index: DataFrame, searched: DataFrame) -> DataFrame:
    """``item_id, doc_id, position`` where all terms of a window lie near its rarest one, in any order."""
    missing = F.size(F.array_except("terms", "near"))
    return index.join(searched, "term").where(missing == 0).select("item_id", "doc_id", "position").distinct()


def leaks(tokens: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """``doc_id, n_hit, items`` for documents that hold a window: words covered and sorted item ids."""
    searched = written(rarest_terms(tokens, written(windows(benchmark, size), "benchmark_windows")), "searched_windows")
    index = build_index(tokens, written(searched.select("term").distinct(), "searched_terms"), size - 1)
    found = written(phrase_matches(index, searched), "phrase_matches")
    covered = found.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("position")).distinct()
    hits = covered.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    items = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    # Ids of documents may be null.
    items = items.withColumnRenamed("doc_id", "id")
    return hits.join(items, F.col("doc_id").eqNullSafe(F.col("id"))).drop("id")


def clean_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark window, with their columns."""
    found = leaks(tokenized(documents), benchmark).select(F.col("doc_id").alias("leaked_id"))
    rows = documents.select(whole_row(), F.col("doc_id").alias("id"))
    return rows.join(found, F.col("id").eqNullSafe(F.col("leaked_id")), "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark text found in each row of ``documents``."""
    tokens = tokenized(read_table(spark, base_dir, "documents"))
    found = written(leaks(tokens, read_table(spark, base_dir, "benchmark")), "leaks").withColumnRenamed("doc_id", "leaked_id")
    rows = tokens.select("doc_id", F.size("words").cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
    )
