"""Score predict requests as they arrive, with Structured Streaming.

Source: a table of requests (one file or a folder of part files) read with a
declared schema. Deliveries that share a request_id are one request, answered from
the one with the earliest received_at, in whatever order they arrive. The stream's
state keeps that delivery for each request_id, in a keyed store on disk, so a batch costs
the same however many requests were answered before. A later delivery is skipped; an
earlier one that arrives late replaces the answer. Scoring is the same as in the batch
job (:func:`lamina.plans.serving.score_request_table`).

Sink: answers are written per micro-batch to ``<sink>/batch_id=<n>`` with
overwrite, and progress is checkpointed, so a batch retried after a failure
replaces its own output and a stopped query restarts without losing or
repeating answers. The few requests whose answer replaces an earlier one are listed
beside the sink, where :func:`read_answers` finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.serving import score_request_table, serving_models
from ..session import run_folder, table_path

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Keeps the state of a stream in files of the executors, backed up in the checkpoint folder.
STATE_STORE = ("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
REPLACED_SCHEMA = "request_id bigint, batch_id long"


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Streaming DataFrame of the requests in the file or folder ``path``, and of files that arrive there later."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def earliest_deliveries(requests: DataFrame) -> DataFrame:
    """The earliest delivery of each request, in the batch that brings it.

    ``again`` marks a request of which an earlier batch had a later delivery. Spark's own
    aggregation keeps the state, so no Python code runs per request.
    """
    # Within a stream this is the time of the batch, which a retry of the batch keeps.
    batch_time = F.current_timestamp()
    arrived = requests.select("request_id", "model_name", "body", "received_at", batch_time.alias("batch"))
    # Of deliveries received at the same time, the one that was answered first stands.
    earliest = F.min(F.struct("received_at", "batch", "request_id", "model_name", "body")).alias("first")
    known = arrived.groupBy("request_id").agg(earliest, F.min("batch").alias("since"), F.max("batch").alias("until"))
    # The id is taken from the delivery: a batch sorted by its grouping key cannot be persisted.
    return known.where(F.col("first.batch") == batch_time).select(
        "first.request_id", "first.model_name", "first.body", (F.col("since") != F.col("until")).alias("again")
    )


def answer_batch(batch: DataFrame, batch_id: int, models: DataFrame, sink: str) -> None:
    """Answer the requests of one micro-batch.

    Answers, and the ids whose answer replaces an earlier one, go to folders named by
    the batch id, so a batch that is retried after a failure replaces its own output.
    """
    batch.persist()
    score_request_table(batch, models).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    batch.where("again").select("request_id").write.mode("overwrite").parquet(f"{replaced_path(sink)}/batch_id={batch_id}")
    batch.unpersist()


def replaced_path(sink: str) -> str:
    return f"{sink.rstrip('/')}_replaced"


def run_stream(
    spark: SparkSession,
    requests: DataFrame,
    models: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the scoring stream; with ``available_now`` it processes what has arrived and stops.

    Answers go to ``<sink>/batch_id=<n>``.
    """
    writer = (
        earliest_deliveries(requests).writeStream.foreachBatch(lambda batch, batch_id: answer_batch(batch, batch_id, models, sink))
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    before = spark.conf.get(STATE_STORE[0], None)
    spark.conf.set(*STATE_STORE)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE[0], before) if before else spark.conf.unset(STATE_STORE[0])


def read_answers(spark: SparkSession, sink: str) -> DataFrame:
    """The standing answer to every request so far, as (request_id, pos, predicted, error)."""
    answers = spark.read.parquet(sink)
    replaced = spark.read.schema(REPLACED_SCHEMA).parquet(replaced_path(sink)).groupBy("request_id").agg(F.max("batch_id").alias("standing"))
    standing = answers.join(replaced, "request_id", "left").where(F.col("standing").isNull() | (F.col("batch_id") >= F.col("standing")))
    return standing.select("request_id", "pos", "predicted", "error")


def score_request_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the predict_requests table as a stream, stop, restart from the checkpoint, and
    return everything the sink holds (the restart must add nothing)."""
    models = serving_models(spark, base_dir)
    out = run_folder(spark, "score_request_stream")
    # As a pattern, the path may name a single file as well as a folder of part files.
    table = table_path(base_dir, "predict_requests")
    pattern = f"{table[:-1]}[{table[-1]}]"
    for _ in range(2):
        requests = request_stream(spark, pattern)
        run_stream(spark, requests, models, f"{out}/answers", f"{out}/checkpoint").awaitTermination()
    return read_answers(spark, f"{out}/answers")
