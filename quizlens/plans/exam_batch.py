"""All exam jobs over folders of text files, in one run that can be stopped and started again."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizlens.operators import exam
from quizlens.sources import files, text

OUTPUTS = ("count_mistakes", "question_topics", "associate", "topic_index", "question_content")


def stored_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept under `folder`, made and stored first unless an earlier run has completed it.

    Every attempt writes to a new sub-folder, which counts once its write has
    committed. So a stopped attempt neither hides nor adds to a complete one.
    """
    for name in sorted(files.child_folders(spark, folder)):
        if files.is_complete(spark, f"{folder}/{name}"):
            return spark.read.parquet(f"{folder}/{name}")
    return text.save_table(make(), f"{folder}/attempt-{uuid.uuid4().hex[:16]}")


def run_exam_batch(spark: SparkSession, log_dir: str, bank_dir: str, out: str) -> DataFrame:
    """(output, rows): mistakes, topics, association, topic index and content, stored under `out`.

    log_dir and bank_dir hold text files of answer-log lines and of question-bank
    export lines. Started again with the same `out`, the run keeps what is
    complete and goes on with the rest, so use one folder for each input.
    Rejected question records are stored beside the outputs with their reason and file.
    """
    bank = text.read_lines(spark, bank_dir).select(F.col("_metadata.file_path").alias("file"), "value")
    pieces = exam.split_question_records(bank, "value", "file")

    def stored(name: str, make: Callable[[], DataFrame]) -> DataFrame:
        return stored_once(spark, f"{out.rstrip('/')}/{name}", make)

    stored("rejected_topics", lambda: exam.reject_questions(pieces, ("id", "topic")))
    stored("rejected_content", lambda: exam.reject_questions(pieces, ("id", "content")))
    counts = stored("count_mistakes", lambda: exam.count_mistakes(text.read_lines(spark, log_dir)))
    topics = stored("question_topics", lambda: exam.question_topics(exam.extract_topics(pieces)))
    tables = {
        "count_mistakes": counts,
        "question_topics": topics,
        "associate": stored("associate", lambda: exam.associate(exam.count_pairs(counts), exam.topic_pairs(topics))),
        "topic_index": stored("topic_index", lambda: exam.topic_index(topics)),
        "question_content": stored("question_content", lambda: exam.extract_content(pieces)),
    }
    return spark.createDataFrame([(name, tables[name].count()) for name in OUTPUTS], "output string, rows bigint")
