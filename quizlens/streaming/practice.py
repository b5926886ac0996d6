"""Streams over the answer log that part lines by the time they were answered.

Lines arrive in the order of log_id, but some were answered days before their
neighbours. Both jobs keep only what such late lines can still change, and store
their results by batch, so that a batch that is run again replaces its own part.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlens.functions.days import utc_day
from quizlens.operators.exam import question_ids
from quizlens.operators.practice import with_account
from quizlens.sources import files
from quizlens.streaming.incremental import run_batches

LATE_DAYS = 7
# A third miss within so many days raises an alert; lines answered so long before the latest one may be left out.
ALERT_DAYS = 7
FORGET_DAYS = 30
# Every so many batches, the misses that still count are written anew.
STATE_PARTS = 10


def _write_part(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")


class DailyMistakes:
    """Mistakes per UTC day of answering, kept in a folder while log lines arrive.

    `days` holds, for each batch, the totals of all days that can still change;
    a day's last total is final. `aside` holds the lines that came more than
    late_days after later ones, or have no time, each once.
    """

    def __init__(self, spark: SparkSession, path: str, late_days: int = LATE_DAYS):
        self.spark, self.path, self.late_days = spark, path.rstrip("/"), late_days

    def _part(self, name: str, batch_id: int) -> DataFrame | None:
        path = f"{self.path}/{name}/batch_id={batch_id}"
        return self.spark.read.parquet(path) if files.is_complete(self.spark, path) else None

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Count a batch of lines (log_id, line, answered_at)."""
        latest = self._part("latest", batch_id - 1)
        latest = latest.first()["answered_at"] if latest else None
        limit = latest - timedelta(days=self.late_days) if latest else None
        late = F.col("answered_at").isNull() if limit is None else F.col("answered_at").isNull() | (F.col("answered_at") < F.lit(limit))
        lines = lines.select("log_id", "line", "answered_at", utc_day(lines, "answered_at").alias("day"),
                             F.size(question_ids(F.col("line"))).cast("long").alias("mistakes"), late.alias("late")).persist()
        try:
            _write_part(lines.where("late").drop("late"), f"{self.path}/aside", batch_id)
            counts = lines.where("not late").groupBy("day").agg(F.sum("mistakes").alias("counted"))
            before = self._part("days", batch_id - 1)
            if before is not None:
                # Days before the limit can't change any more and aren't carried on.
                counts = counts.unionByName(before if limit is None else before.where(F.col("day") >= F.lit(limit.date())))
            _write_part(counts.groupBy("day").agg(F.sum("counted").alias("counted")), f"{self.path}/days", batch_id)
            newest = lines.agg(F.max("answered_at").alias("answered_at")).select(
                F.greatest("answered_at", F.lit(latest).cast(lines.schema["answered_at"].dataType)).alias("answered_at"))
            _write_part(newest, f"{self.path}/latest", batch_id)
        finally:
            lines.unpersist()

    def read(self) -> DataFrame:
        """(day, counted, set_aside, total) of all days with a mistake, a null day for lines without a time."""
        days = self.spark.read.schema("day date, counted long, batch_id long").parquet(f"{self.path}/days")
        aside = self.spark.read.schema("day date, mistakes long").parquet(f"{self.path}/aside")
        counted = days.groupBy("day").agg(F.max_by("counted", "batch_id").alias("counted"))
        both = counted.select("day", "counted", F.lit(0).cast("long").alias("set_aside")).unionByName(
            aside.select("day", F.lit(0).cast("long").alias("counted"), F.col("mistakes").alias("set_aside")))
        totals = both.groupBy("day").agg(F.sum("counted").alias("counted"), F.sum("set_aside").alias("set_aside"))
        return totals.withColumn("total", F.col("counted") + F.col("set_aside")).where("total > 0")


def stream_daily_mistakes(log: DataFrame, table: DailyMistakes, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep mistakes per day current in `table` as log lines arrive."""
    return run_batches(log, table.write_batch, checkpoint, "append", trigger_once)


def _third_misses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set `alert` on the misses that raise one; it is null on new misses.

    Rows come in order of account, question and line. An alert takes the time of the
    latest miss it uses up, so it is kept as long as any of them. Misses used up in
    the same record batch are left out.
    """
    week = ALERT_DAYS * 86_400_000_000
    last, open_misses = None, []  # (time, row in this record batch, or -1) for the question at hand
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        times, alerts = batch["at"].to_numpy().copy(), batch["alert"].fill_null(False).to_numpy(zero_copy_only=False).copy()
        new = batch["alert"].is_null().to_numpy(zero_copy_only=False)
        accounts, qids = batch["account"], batch["qid"]
        changed = pc.or_(pc.not_equal(accounts[1:], accounts[:-1]), pc.not_equal(qids[1:], qids[:-1]))
        first = np.append((accounts[0].as_py(), qids[0].as_py()) != last, changed.to_numpy(zero_copy_only=False))
        last = accounts[n - 1].as_py(), qids[n - 1].as_py()
        live = np.ones(n, dtype=bool)
        open_misses = [(at, -1) for at, _ in open_misses]
        starts = np.union1d(np.flatnonzero(first), [0])
        sizes = np.diff(np.append(starts, n))
        # One or two misses raise nothing, but the first and the last question may go on in other record batches.
        rows = np.repeat((sizes > 2) | (starts == 0) | (starts == starts[-1]), sizes)
        for i in np.flatnonzero(rows).tolist():
            at = int(times[i])
            if first[i]:
                open_misses = []
            near = sorted(t for t, _ in open_misses if abs(t - at) <= week) if new[i] else ()
            if alerts[i] or any(max(b, at) - min(a, at) <= week for a, b in zip(near, near[1:])):
                alerts[i], times[i] = True, max([at, *(t for t, _ in open_misses)])
                live[[row for _, row in open_misses if row >= 0]] = False
                open_misses = []
            else:
                open_misses.append((at, i))
        columns = [accounts, qids, batch["log_id"], pa.array(times), pa.array(alerts), pa.array(new)]
        yield pa.RecordBatch.from_arrays(columns, ["account", "qid", "log_id", "at", "alert", "new"]).filter(pa.array(live))


class RepeatedMistakes:
    """Alerts for accounts that miss a question for the third time within 7 days, kept in a folder while log lines arrive.

    `alerts` gets a part for each batch. `state` holds the misses that may still
    lead to an alert, and the alerts that used up earlier ones. A batch adds its own
    there, and every tenth one writes all that still count, so later batches read
    no more than ten parts.
    """

    def __init__(self, spark: SparkSession, alerts: str, state: str):
        self.spark, self.alerts, self.state = spark, alerts.rstrip("/"), state.rstrip("/")

    def write_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Raise the alerts of a batch of lines (log_id, line, answered_at)."""
        # Times without a zone are read in the session's, which only shifts all of them alike.
        at = F.unix_micros(F.col("answered_at").cast("timestamp"))
        day = 86_400_000_000
        before = self.spark.read.parquet(f"{self.state}/latest/batch_id={batch_id - 1}").first()["at"] if batch_id else None
        latest = max((t for t in (before, lines.agg(F.max(at)).first()[0]) if t is not None), default=None)
        timed = with_account(lines).withColumn("at", at).where("at is not null")
        if before is not None:
            timed = timed.where(F.col("at") >= before - FORGET_DAYS * day)
        rows = timed.select("account", F.explode(F.array_distinct(question_ids(F.col("line")))).alias("qid"), "log_id", "at",
                            F.lit(None).cast("boolean").alias("alert"))
        if batch_id:
            parts = [f"{self.state}/misses/batch_id={i}" for i in range((batch_id - 1) // STATE_PARTS * STATE_PARTS, batch_id)]
            old = self.spark.read.schema(rows.schema).parquet(*parts)
            if batch_id % STATE_PARTS:
                old = old.join(rows.select("account", "qid").distinct(), ["account", "qid"], "left_semi")
            rows = rows.unionByName(old)
        found = rows.repartition("account", "qid").sortWithinPartitions("account", "qid", "log_id", "at").mapInArrow(
            _third_misses, "account string, qid string, log_id long, at long, alert boolean, new boolean")
        found = found.persist(StorageLevel.DISK_ONLY)
        try:
            _write_part(found.where("new and alert").select("account", "qid", "log_id"), self.alerts, batch_id)
            counts = F.lit(True) if latest is None else F.col("at") >= latest - (FORGET_DAYS + ALERT_DAYS) * day
            kept = found.where(counts) if batch_id % STATE_PARTS == 0 else found.where(counts & F.col("new"))
            _write_part(kept.drop("new"), f"{self.state}/misses", batch_id)
            _write_part(self.spark.range(1).select(F.lit(latest).cast("long").alias("at")), f"{self.state}/latest", batch_id)
        finally:
            found.unpersist()


def stream_repeated_mistakes(log: DataFrame, alerts: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append (account, qid, log_id) to the folder `alerts` when an account misses a question for the third time within 7 days.

    After an alert, counting begins anew. A line counts once for each question.
    Lines without a time are left out, and so are those answered more than 30
    days before the latest of earlier batches.
    """
    table = RepeatedMistakes(log.sparkSession, alerts, f"{checkpoint.rstrip('/')}/repeated_mistakes")
    return run_batches(log, table.write_batch, checkpoint, "append", trigger_once)
