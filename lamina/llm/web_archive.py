"""Content-addressed web archive.

An archive is a folder. ``warc`` holds the archive proper: gzip-compressed WARC files,
from which the records are read back. Records that repeat an earlier payload are
``revisit`` records, which refer to the record that holds it.

The files are put together from two tables beside them. ``payloads`` holds the bytes of
each distinct payload once, under its SHA-256 digest. ``records`` holds the exact header
bytes of every WARC record and the digest of its payload.

Defined results: null html is an empty payload, and a null url leaves the target
URI out. Pages that repeat a ``page_id`` and its html share one record type. An
empty table gives an empty archive; other columns are ignored.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from .shared_tables import written

#: Payloads below this many bytes are stored as responses each time: a revisit would save nothing.
REVISIT_BYTES = 100
#: Bytes of payload in a WARC file, about. A task reads its files whole.
FILE_BYTES = 32 << 20
#: Records that are handed to Spark at once.
BATCH_RECORDS = 1000
CRLF = "\r\n"
LINE_BREAKS = "\n\x0b\x0c\r\x85\u2028\u2029"


def _record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _one_line(url: Column) -> Column:
    """The url with line breaks percent-encoded, as any of them could end the field."""
    return reduce(lambda done, mark: F.replace(done, F.lit(mark), F.lit(quote(mark))), LINE_BREAKS, url)


def _header(date: str) -> Column:
    """WARC fields and HTTP head of a record, from ``page_id, url, bytes, digest, first_id, revisit``."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes").cast("string"), F.lit(CRLF * 2)
    )
    block = F.octet_length(http) + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    optional = lambda name, value, shown: F.when(shown, line(name, value)).otherwise("")
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        line("WARC-Record-ID", _record_uri(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        optional("WARC-Target-URI", _one_line(F.col("url")), F.col("url").isNotNull()),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        optional("WARC-Refers-To", _record_uri(F.col("first_id")), F.col("revisit")),
        optional("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), F.col("revisit")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", block.cast("string")),
        F.lit(CRLF), http,
    )


def write_archive(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new archive at ``path``."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    prints = written(pages.select("page_id", "url", F.octet_length(payload).cast("long").alias("bytes"), digest.alias("digest")), "payload_digests")
    first = written(prints.groupBy("digest").agg(F.min("page_id").alias("first_id")), "first_records")
    revisit = (F.col("bytes") >= REVISIT_BYTES) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = prints.join(first, "digest").withColumn("revisit", revisit)
    records.select("digest", _header(date).cast("binary").alias("header")).write.parquet(f"{path}/records")
    # Copies of a payload collapse inside each task first, so a page with very many copies is no hot group.
    stored = pages.select(digest.alias("digest"), payload.alias("payload")).dropDuplicates(["digest"])
    stored.write.option("compression", "zstd").parquet(f"{path}/payloads")
    mean = prints.agg(F.avg("bytes")).first()[0] or 0
    write_warc(pages.sparkSession, path, f"{path}/warc", max(1, int(FILE_BYTES / (mean + 1))))


def _field(name: str) -> Column:
    # Only the header's own lines count: the HTTP head follows the first empty line.
    fields = F.substring_index(F.col("header").cast("string"), CRLF * 2, 1)
    return F.regexp_extract(fields, rf"\r\n{name}: ([^\r]*)", 1)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The records of a gzip-compressed WARC file: fields, header with HTTP head, and payload."""
    with gzip.open(io.BytesIO(data)) as file:
        while line := file.readline():
            lines = [line]
            while (line := file.readline()) != b"\r\n":
                if not line:
                    raise ValueError("a WARC file ends within a header")
                lines.append(line)
            fields = dict(x.decode().rstrip(CRLF).split(": ", 1) for x in lines[1:])
            size = int(fields["Content-Length"])
            block = file.read(size)
            if len(block) != size or file.read(4) != b"\r\n\r\n":
                raise ValueError("a WARC record is not as long as its header says")
            head, _, payload = block.partition(b"\r\n\r\n")
            yield fields, b"".join([*lines, b"\r\n", head, b"\r\n\r\n"]), payload


def _page_number(uri: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
    return int(found[1]) if found else None


RECORD_SCHEMA = "record_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, header binary"


def _parsed_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function from the ``content`` of WARC files to ``RECORD_SCHEMA``; a revisit has no size of its own."""
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
    batch_of = lambda rows: pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
    rows = []
    for batch in batches:
        for content in batch.column("content"):
            for fields, header, payload in warc_records(content.as_py()):
                digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
                if fields["WARC-Type"] == "response":
                    size = len(payload)
                    if hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"archive payload does not match its digest {digest}")
                rows.append((_page_number(fields["WARC-Record-ID"]), fields["WARC-Type"], _page_number(fields.get("WARC-Refers-To")), size, digest, header))
                if len(rows) == BATCH_RECORDS:
                    yield batch_of(rows)
                    rows = []
    if rows:
        yield batch_of(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records in the WARC files of an archive, with sizes and digests recomputed from the payloads.

    Returns ``record_id, record_type, refers_to, payload_bytes, payload_digest,
    header``. A revisit has the payload of the response it refers to. A payload that
    does not match its digest, or that is missing, fails the job.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(f"{path}/warc").select("content")
    records = written(files.mapInArrow(_parsed_files, RECORD_SCHEMA), "archive_records")
    revisit = F.col("record_type") == "revisit"
    held = records.where(~revisit & (F.col("payload_bytes") >= REVISIT_BYTES)).groupBy("payload_digest").agg(F.max("payload_bytes").alias("held"))
    missing = F.raise_error(F.concat(F.lit("the archive lacks the payload "), "payload_digest")).cast("long")
    revisits = records.where(revisit).join(held, "payload_digest", "left").withColumn("payload_bytes", F.coalesce("held", missing))
    return records.where(~revisit).unionByName(revisits.select(records.columns))


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the bytes of each WARC record, header and block, ready to be joined into a WARC file."""
    records = spark.read.parquet(f"{path}/records").withColumn("revisit", _field("WARC-Type") == "revisit")
    payloads = spark.read.parquet(f"{path}/payloads")
    empty = F.lit(b"")
    plain = records.where("revisit").select("header", empty.alias("payload"))
    full = records.where(~F.col("revisit")).join(payloads, "digest").select("header", "payload")
    return plain.union(full).select(F.concat("header", "payload", F.lit((CRLF * 2).encode())).alias("record"))


def write_warc(spark: SparkSession, path: str, target: str, file_records: int = 0) -> None:
    """Write the records as gzip-compressed WARC files in the new folder ``target``, at most ``file_records`` in each (0: any number)."""
    lines = original_records(spark, path).select(F.expr("cast(substring(record, 1, octet_length(record) - 4) as string)").alias("record"))
    lines.write.option("maxRecordsPerFile", file_records).option("lineSep", CRLF * 2).option("compression", "gzip").text(target)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every row of ``pages``, then read the archive back."""
    path = run_folder(spark, "web_archive")
    write_archive(read_table(spark, base_dir, "pages"), path)
    return read_records(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
