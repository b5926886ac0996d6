"""A mail queue on a shared folder: publish, receive incrementally, listen per batch.

A message is three text fields (mailID, country, weight), kept exactly as
published: '2.50' keeps its zero, ' FR' its space, null stays null. The queue is
a folder of parquet files that publishing only ever appends to. Consumers read
it with Structured Streaming; each consumer's checkpoint records which files it
has taken, so a restarted consumer neither loses nor repeats messages, and a run
with nothing new ends at once with no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quizlens.functions.days import utc_day
from quizlens.sources import files

MAIL_SCHEMA = StructType([
    StructField("mailID", StringType()),
    StructField("country", StringType()),
    StructField("weight", StringType()),
])

MAIL_FIELDS = MAIL_SCHEMA.fieldNames()


def publish_mail(mail: DataFrame, queue: str, order_by: str | None = None) -> None:
    """Append each row as one message to the queue; the queue is never overwritten.

    With `order_by`, messages are written in that order. Nothing is
    de-duplicated: a record published twice is two messages.
    """
    messages = mail.orderBy(order_by) if order_by else mail
    messages.select(*[F.col(c).cast("string") for c in MAIL_FIELDS]).write.mode("append").parquet(queue)


def publish_mail_stream(mail: DataFrame, queue: str, checkpoint: str):
    """Publish a streaming DataFrame of mail records; returns the running query.

    Each micro-batch is appended like a batch publish, so the queue keeps one
    layout whoever writes it. A micro-batch replayed after a failure may be
    published twice (at least once), as with any message broker.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_mail(batch, queue)

    return (mail.select(*[F.col(c).cast("string") for c in MAIL_FIELDS])
            .writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).start())


def read_queue(spark: SparkSession, queue: str) -> DataFrame:
    """Everything ever published to the queue."""
    if not files.exists(spark, queue):
        return spark.createDataFrame([], MAIL_SCHEMA)
    return spark.read.schema(MAIL_SCHEMA).parquet(queue)


def _queue_stream(spark: SparkSession, queue: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(MAIL_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(queue)


def receive_mail(spark: SparkSession, queue: str, sink: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every message not yet received on `checkpoint` to the sink table.

    Runs until the queue is drained and then stops (it never waits for new
    messages). The file sink commits each batch once, so the sink holds every
    message exactly once per checkpoint. Returns the sink table.
    """
    if files.exists(spark, queue):
        query = (_queue_stream(spark, queue, max_files_per_trigger)
                 .writeStream.format("parquet").option("checkpointLocation", checkpoint)
                 .outputMode("append").trigger(availableNow=True).start(sink))
        query.awaitTermination()
    if not files.exists(spark, sink):
        return spark.createDataFrame([], MAIL_SCHEMA)
    return spark.read.schema(MAIL_SCHEMA).parquet(sink)


def listen_mail(spark: SparkSession, queue: str, handler: Callable[[DataFrame, int], None], checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Hand each new batch of messages to handler(batch, batch_id) until the queue is drained.

    Delivery is at least once: after a failure a batch may be handed over
    again with the same batch_id, so the handler must be idempotent.
    """
    if not files.exists(spark, queue):
        return
    query = (_queue_stream(spark, queue, max_files_per_trigger)
             .writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def mail_id_recorder(seen: str) -> Callable[[DataFrame, int], None]:
    """A handler that records the distinct mail ids of each batch under `seen`.

    Each batch writes its own `batch_id=N` partition, replacing it when the
    batch is handed over again, so repeats change nothing.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        (batch.select("mailID").distinct().withColumn("batch_id", F.lit(int(batch_id)))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(seen))
    return record


def seen_mail_ids(spark: SparkSession, seen: str) -> DataFrame:
    """(mailID): every distinct mail id a recorder has stored."""
    if not files.exists(spark, seen):
        return spark.createDataFrame([], StructType([StructField("mailID", StringType())]))
    return spark.read.parquet(seen).select("mailID").distinct()


def daily_volume(mail: DataFrame, time_col: str = "sent_at") -> DataFrame:
    """(day, country, messages): messages per UTC day of sending and destination country.

    Country codes are trimmed and upper-cased, so ' fr' and 'FR' count together;
    a message without a country counts under a null country, and one without a
    time under a null day. Counts combine map-side, so a country holding a
    large share of the mail costs one partial row per task.
    """
    day = utc_day(mail, time_col)
    country = F.upper(F.trim(F.col("country")))
    return mail.groupBy(day.alias("day"), country.alias("country")).agg(F.count(F.lit(1)).alias("messages"))
