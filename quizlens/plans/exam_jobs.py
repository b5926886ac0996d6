"""Exam jobs over a folder of tables (answer_log, question_bank).

Each job reads the raw tables, runs its operators as one lazy plan, writes its
outputs into a fresh folder under the session's shared checkpoint folder and
returns the result. Where a job writes a result it returns the stored table
read back, so returning it does not recompute the plan. Rows that can't be a
text line, such as those of a topic with a TAB, are in the table, and beside
the lines in the folder not_written.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from quizlens.config import run_folder
from quizlens.operators import exam
from quizlens.operators.text import tf_idf
from quizlens.sources import text
from quizlens.sources.keyed import SnapshotTable

CELL_SCHEMA = StructType([
    StructField("row_key", StringType()),
    StructField("family", StringType()),
    StructField("qualifier", StringType()),
    StructField("value", StringType()),
])


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer log as text lines (column value)."""
    return text.read_table(spark, data_dir, "answer_log").select(F.col("line").alias("value"))


def bank_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The question bank export split into record pieces."""
    return exam.split_question_records(text.read_table(spark, data_dir, "question_bank"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam.count_mistakes(log_lines(spark, data_dir))


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam.question_topics(exam.extract_topics(bank_pieces(spark, data_dir)))


def _stored_counts(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    return text.save_table(_counts(spark, data_dir), f"{out}/count_mistakes.parquet")


def _checked_pieces(spark: SparkSession, data_dir: str, required: tuple[str, ...]) -> DataFrame:
    """Checked bank pieces kept for two uses (rejects and results); the raw
    record text is kept only on rejected pieces, so the copy stays small."""
    checked = exam.check_questions(bank_pieces(spark, data_dir), required)
    slim = checked.withColumn("record", F.when(F.col("reason").isNotNull(), F.col("record")))
    return slim.persist(StorageLevel.MEMORY_AND_DISK)


def _write_rejects(checked: DataFrame, path: str) -> None:
    checked.where(F.col("reason").isNotNull()).select("line_no", "piece_no", "record", "reason").write.parquet(path)


def _stored_topics(spark: SparkSession, data_dir: str, out: str, latest_by: tuple[str, ...] = ()) -> DataFrame:
    checked = _checked_pieces(spark, data_dir, ("id", "topic"))
    _write_rejects(checked, f"{out}/rejected_questions.parquet")
    accepted = checked.where(F.col("reason").isNull()).select("id", "topic", *latest_by)
    topics = text.save_table(exam.question_topics(accepted, latest_by), f"{out}/question_topics.parquet")
    checked.unpersist()
    return topics


# ---------------------------------------------------------------- jobs


def read_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every answer-log line unchanged, as column value."""
    return log_lines(spark, data_dir)


def extract_question_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(log_id, qid) for every question id occurrence in the answer log."""
    return exam.extract_question_ids(text.read_table(spark, data_dir, "answer_log"))


def count_mistakes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mistakes per question id; writes 'qid TAB mistakes' lines."""
    out = run_folder(spark, "count_mistakes")
    counts = _stored_counts(spark, data_dir, out)
    text.write_pairs(counts, f"{out}/mistakes", "qid", "mistakes")
    return counts


def split_question_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_no, piece_no, record) for every record piece of the question bank."""
    return bank_pieces(spark, data_dir)


def parse_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed question columns for every piece that parses as one JSON object."""
    return exam.parse_questions(bank_pieces(spark, data_dir))


def reject_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces the topic job skips, with reason malformed, missing_field or wrong_type."""
    return exam.reject_questions(bank_pieces(spark, data_dir), ("id", "topic"))


def extract_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, topic) of every accepted question record."""
    return exam.extract_topics(bank_pieces(spark, data_dir))


def question_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One topic per banked question; writes rejects and 'id TAB topic' lines."""
    out = run_folder(spark, "question_topics")
    topics = _stored_topics(spark, data_dir, out)
    text.write_pairs(topics, f"{out}/topics", "id", "topic", aside=f"{out}/not_written")
    return topics


def question_content_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, content) of every record with an integer id and string content.

    Content may hold TAB and newlines, so it is stored as a table, not as text
    lines; rejected records are stored beside it with their reason.
    """
    out = run_folder(spark, "question_content")
    checked = _checked_pieces(spark, data_dir, ("id", "content"))
    _write_rejects(checked, f"{out}/rejected_questions.parquet")
    content = text.save_table(checked.where(F.col("reason").isNull()).select("id", "content"),
                              f"{out}/question_content.parquet")
    checked.unpersist()
    return content


def mistake_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per question id, its mistake count and its topic.

    Runs the whole report in one plan: the log scan and count, the bank parse
    and topic choice, and a full outer join. Writes 'qid TAB joined' lines as
    the association job renders them.
    """
    out = run_folder(spark, "mistake_report")
    accepted = exam.extract_topics(bank_pieces(spark, data_dir))
    report = exam.mistake_report(_counts(spark, data_dir), exam.topics_by_qid(accepted))
    stored = text.save_table(report, f"{out}/mistake_report.parquet")
    text.write_pairs(exam.report_joined(stored), f"{out}/associated", "qid", "joined", aside=f"{out}/not_written")
    return stored


def union_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mistake counts and question topics as one set of text pairs."""
    return exam.union_pairs(exam.count_pairs(_counts(spark, data_dir)), exam.topic_pairs(_topics(spark, data_dir)))


def associate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Co-group the mistake-count and topic pairs by key; writes 'key TAB joined' lines."""
    out = run_folder(spark, "associate")
    assoc = exam.associate(exam.count_pairs(_counts(spark, data_dir)), exam.topic_pairs(_topics(spark, data_dir)))
    stored = text.save_table(assoc, f"{out}/associate.parquet")
    text.write_pairs(stored, f"{out}/associated", "key", "joined", aside=f"{out}/not_written")
    return stored


def upsert_mistake_cells_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Upsert each question's joined mistake-and-topic string into the cell table 'types'.

    The table lies in state_dir, where later runs find its cells, or else in a fresh folder.
    """
    out = run_folder(spark, "upsert_mistake_cells")
    assoc = exam.associate(exam.count_pairs(_counts(spark, data_dir)), exam.topic_pairs(_topics(spark, data_dir)))
    cells = text.save_table(exam.mistake_cells(assoc), f"{out}/cells.parquet")
    table = SnapshotTable(spark, f"{state_dir or out}/types", ["row_key"], CELL_SCHEMA)
    return table.upsert(cells)


def topic_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question ids per topic; writes 'topic TAB q1@q2@' lines."""
    out = run_folder(spark, "topic_index")
    index = text.save_table(exam.topic_index(_topics(spark, data_dir)), f"{out}/topic_index.parquet")
    text.write_pairs(index, f"{out}/index", "topic", "joined", aside=f"{out}/not_written")
    return index


def topic_mistake_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, the number of missed questions and their total mistakes."""
    accepted = exam.extract_topics(bank_pieces(spark, data_dir))
    report = exam.mistake_report(_counts(spark, data_dir), exam.topics_by_qid(accepted))
    return exam.topic_mistake_totals(report)


def sort_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mistake counts ordered by question id as text, as a text export is ordered."""
    return exam.sort_by_key(_counts(spark, data_dir), "qid")


def write_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mistake counts as 'qid TAB n' lines and return the lines read back."""
    out = run_folder(spark, "write_pairs")
    text.write_pairs(_counts(spark, data_dir), f"{out}/pairs", "qid", "mistakes")
    return text.read_lines(spark, f"{out}/pairs")


def topic_members_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(topic, qid): the topic index in long form, one row per banked question."""
    return exam.topic_members(_topics(spark, data_dir))


def daily_mistakes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer sheets and mistakes per day of submission."""
    return exam.daily_mistakes(text.read_table(spark, data_dir, "answer_log"))


def top_missed_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most missed questions with their topics."""
    accepted = exam.extract_topics(bank_pieces(spark, data_dir))
    report = exam.mistake_report(_counts(spark, data_dir), exam.topics_by_qid(accepted))
    return exam.top_missed_questions(report, 20)


def rejected_content_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the content job sets aside: not one JSON object, or id or content absent or mistyped."""
    return exam.reject_questions(bank_pieces(spark, data_dir), ("id", "content"))


def _current_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return exam.current_questions(exam.parse_questions(bank_pieces(spark, data_dir)))


def current_questions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest record of each banked question; records without a readable id are stored aside."""
    out = run_folder(spark, "current_questions")
    exam.reject_questions(bank_pieces(spark, data_dir), ("id",)).write.parquet(f"{out}/rejected_questions.parquet")
    return _current_questions(spark, data_dir)


def topic_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic a question has had, in export order."""
    return exam.topic_history(exam.extract_topics(bank_pieces(spark, data_dir), ("line_no", "piece_no")))


def latest_question_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's topic as last exported; rejected records are stored aside."""
    return _stored_topics(spark, data_dir, run_folder(spark, "latest_question_topics"), ("line_no", "piece_no"))


def account_weak_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topics that each practice account's mistakes fall on."""
    topics = exam.topics_by_qid(exam.extract_topics(bank_pieces(spark, data_dir)))
    return exam.account_weak_topics(text.read_table(spark, data_dir, "answer_log"), topics)


def answer_choice_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each answer of a question was chosen, and whether it is the right one."""
    chosen = exam.chosen_answers(text.read_table(spark, data_dir, "answer_log"))
    return exam.answer_choice_report(chosen, _current_questions(spark, data_dir))


def question_term_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, terms) of every banked question's latest content."""
    questions = exam.parse_questions(bank_pieces(spark, data_dir)).select("id", "content", "line_no", "piece_no")
    return exam.question_term_lists(exam.current_questions(questions))


def question_term_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF weights of the terms of each question's text."""
    return tf_idf(question_term_lists(spark, data_dir), "terms", "id", whole=True)
