"""Queue and incremental jobs: each message or line once per checkpoint, across restarts."""

from pyspark.sql import functions as F
from quizlens.operators.text import word_count
from quizlens.sources import text
from quizlens.streaming import mail
from tests.helpers import rows_of


def test_publish_receive_on_one_checkpoint(spark, scratch):
    queue, sink, cp = f"{scratch}/queue", f"{scratch}/sink", f"{scratch}/cp"
    assert rows_of(mail.receive_mail(spark, queue, sink, cp)) == []
    # Mail records made up for the test.
    first = spark.createDataFrame([("1", "FR", "2.50"), ("2", "JP", "0.3")], "mailID string, country string, weight string")
    mail.publish_mail(first, queue)
    assert rows_of(mail.receive_mail(spark, queue, sink, cp)) == [("1", "FR", "2.50"), ("2", "JP", "0.3")]
    assert len(rows_of(mail.receive_mail(spark, queue, sink, cp))) == 2
    mail.publish_mail(first.limit(1), queue)
    got = rows_of(mail.receive_mail(spark, queue, sink, cp))
    assert got == [("1", "FR", "2.50"), ("1", "FR", "2.50"), ("2", "JP", "0.3")]
    # Another consumer checkpoint sees every message.
    assert len(rows_of(mail.receive_mail(spark, queue, f"{scratch}/sink2", f"{scratch}/cp2"))) == 3


def test_listener_records_each_mail_id(spark, scratch):
    queue = f"{scratch}/queue"
    rows = spark.createDataFrame([("1", None, None), (" 1", "fr", ""), ("1", "FR", "3")],
                                 "mailID string, country string, weight string")
    mail.publish_mail(rows, queue)
    recorder = mail.mail_id_recorder(f"{scratch}/seen")
    mail.listen_mail(spark, queue, recorder, f"{scratch}/cp")
    mail.listen_mail(spark, queue, recorder, f"{scratch}/cp")
    assert rows_of(mail.seen_mail_ids(spark, f"{scratch}/seen")) == [(" 1",), ("1",)]


def _land(df, folder, parts):
    """Write df as `parts` files by log position, as lines arriving over time would."""
    for i in range(parts):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_publishing_a_stream_appends_to_the_queue(spark, scratch):
    source = f"{scratch}/incoming"
    rows = spark.createDataFrame([("7", " FR", "1,25"), ("8", None, "")], "mailID string, country string, weight string")
    rows.write.parquet(source)
    stream = spark.readStream.schema(rows.schema).parquet(source)
    query = mail.publish_mail_stream(stream, f"{scratch}/queue", f"{scratch}/cp_pub")
    query.processAllAvailable()
    query.stop()
    mail.publish_mail(rows.limit(1), f"{scratch}/queue")
    assert rows_of(mail.read_queue(spark, f"{scratch}/queue")) == sorted(
        [("7", " FR", "1,25"), ("7", " FR", "1,25"), ("8", None, "")], key=repr)
