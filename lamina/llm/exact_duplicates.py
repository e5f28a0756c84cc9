"""Exact duplicates through a persistent digest index.

The index is a table bucketed and sorted by the SHA-256 digest of the text
without white space. A new batch is reduced to one row per digest, compared with
the index by a sort-merge anti-join that shuffles only the batch, and what is
new is appended. Texts themselves never enter the index.

Defined results: a null text counts as empty, and all empty texts are equal.
Rows that repeat a ``doc_id`` and its text are one document, so they share its
decision. An empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from .shared_tables import whole_row, written


def text_digest(text: Column) -> Column:
    """Hex SHA-256 of the text without the characters space and U+0009 to U+000D."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", ""), 256)


class DigestIndex:
    """Digests seen so far, each with the document that stands for it.

    ``name`` is the catalog name of the table and ``path`` its folder. An index
    written by an earlier session is opened again from its folder; it must be
    opened with the number of ``buckets`` it was made with.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int):
        self.spark, self.name, self.path, self.buckets = spark, name, path, buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{name}` (keep_id BIGINT, digest STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def append_new(self, groups: DataFrame) -> None:
        """Append the ``(keep_id, digest)`` rows whose digest is not in the index yet."""
        new = groups.select("keep_id", "digest").join(self.table(), "digest", "left_anti")
        (
            new.select("keep_id", "digest").repartition(self.buckets, "digest")
            .write.format("parquet").mode("append")
            .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path)
            .saveAsTable(self.name)
        )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder of the workspace."""
    path = run_folder(spark, "digest_index")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return DigestIndex(spark, "digest_index_" + path.rsplit("/", 1)[1], path, buckets)


def decide(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """Add a batch to ``index`` and return one decision per document.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts
    in the batch the one with the most code points stays, then the smallest
    ``doc_id``; a text that the index already held is dropped in favour of the
    document that brought it. ``group_size`` counts the rows of the batch.
    """
    prints = written(
        documents.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("length"), text_digest(F.col("text")).alias("digest")),
        "text_digests",
    )
    groups = written(
        prints.groupBy("digest").agg(
            F.min(F.struct((-F.col("length")).alias("shorter"), "doc_id")).alias("best"),
            F.count(F.lit(1)).alias("group_size"),
        ).select("digest", F.col("best.doc_id").alias("keep_id"), "group_size"),
        "digest_groups",
    )
    index.append_new(groups)
    # Written first, so that the join below can split the rows of a text with very many copies.
    standing = written(groups.select("digest", "group_size").join(index.table(), "digest"), "digest_decisions")
    return prints.join(standing, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def unique_documents(documents: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``documents`` that stay, with their columns; one row per text."""
    kept = decide(documents, index).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("digest"))
    rows = documents.select(whole_row(), F.col("doc_id").alias("id"), text_digest(F.col("text")).alias("text_digest"))
    found = rows.join(kept, (F.col("text_digest") == F.col("digest")) & F.col("id").eqNullSafe(F.col("kept_id")), "left_semi")
    return found.dropDuplicates(["text_digest", "id"]).select("row.*")


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decisions for every row of ``documents`` against a new index."""
    return decide(read_table(spark, base_dir, "documents"), new_index(spark))
