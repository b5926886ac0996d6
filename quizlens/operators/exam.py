"""Exam-mistake analytics: answer-log ids, question bank records, topics and reports.

The answer log holds one line per submitted sheet, 'record_id TAB {json map}',
where every answer lists its question id. The log is a log of mistakes, so each
listed question id counts once per occurrence, whatever its is_right field says.
The question bank is an export where JSON question records follow the marker
'{%QUES%}', any number per line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.functions.days import utc_day
from quizlens.functions import json as J
from quizlens.functions.strings import control_trim

# Text pattern of one question id entry in an answer map: the literal '"qid":"'
# and then everything up to the next comma.
QID_PATTERN = '"qid":"[^,]*'

# Marker that precedes each JSON record in a question bank export line.
RECORD_MARKER = "{%QUES%}"

# Fields of a question record: column name, JSON path, column type.
QUESTION_FIELDS = (
    ("id", "$.id", "int"),
    ("content", "$.content", "string"),
    ("choices", "$.choices", "array<string>"),
    ("answer", "$.answer", "string"),
    ("answerNum", "$.answerNum", "int"),
    ("score", "$.score", "double"),
    ("tombstone", "$.tombstone", "int"),
    ("updateTime", "$.updateTime", "bigint"),
    ("topic", "$.attrs.knowledge_point_name", "string"),
)
_FIELD = {name: (path, kind) for name, path, kind in QUESTION_FIELDS}


# ---------------------------------------------------------------- answer log


def question_ids(line: Column) -> Column:
    """Array of the question ids found in one answer-log line, left to right.

    Each match of QID_PATTERN loses its double quotes and surrounding control
    characters; the id is the text between the first and the next ':', with
    trailing '}' removed (a qid that closes its object). Empty ids are dropped.
    Ids written with a space after the colon or without quotes do not match.
    """
    matches = F.regexp_extract_all(line, F.lit(QID_PATTERN), 0)
    ids = F.transform(
        matches,
        lambda m: F.regexp_replace(
            F.regexp_extract(control_trim(F.replace(m, F.lit('"'), F.lit(""))), "^[^:]*:([^:]*)", 1),
            "}+$",
            "",
        ),
    )
    return F.filter(ids, lambda q: q != "")


def extract_question_ids(log: DataFrame, line_col: str = "line", keep: Sequence[str] = ("log_id",)) -> DataFrame:
    """One row per question id occurrence: the `keep` columns and qid."""
    return log.select(*keep, F.explode(question_ids(F.col(line_col))).alias("qid"))


def count_mistakes(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """(qid, mistakes): occurrences of each question id over all lines.

    A line sent twice counts twice and an id listed twice in one map counts
    twice. The count is combined map-side before the shuffle, so a hot question
    or a bulk account costs one partial row per task, not one row per answer.
    """
    ids = lines.select(F.explode(question_ids(F.col(line_col))).alias("qid"))
    return ids.groupBy("qid").agg(F.count(F.lit(1)).alias("mistakes"))


# ---------------------------------------------------------------- question bank


def split_question_records(bank: DataFrame, line_col: str = "line", key_col: str = "line_no") -> DataFrame:
    """(key, piece_no, record): the pieces of each line between record markers.

    Text before the first marker is a piece too. Pieces that are empty or hold
    only characters at or below U+0020 are dropped; piece_no counts kept pieces
    from 0.
    """
    pieces = F.split(F.col(line_col), re.escape(RECORD_MARKER), -1)
    kept = F.filter(pieces, lambda p: p.rlike(r"[^\x00-\x20]"))
    return bank.select(key_col, F.posexplode(kept).alias("piece_no", "record"))


def _with_variant(pieces: DataFrame, record_col: str) -> DataFrame:
    # As an exploded array, the parsed record is made once. Conditions on its fields would else parse the text again for each use.
    return pieces.select("*", F.explode(F.array(J.parse_object(F.col(record_col)))).alias("_v"))


def parse_questions(pieces: DataFrame, record_col: str = "record", keep: Sequence[str] = ("line_no", "piece_no")) -> DataFrame:
    """Typed question columns for every piece that is one standard JSON object.

    A field absent, JSON null or of another JSON type than its column is null.
    """
    parsed = _with_variant(pieces, record_col).where(F.col("_v").isNotNull())
    cols = [J.typed_field(F.col("_v"), path, kind).alias(name) for name, path, kind in QUESTION_FIELDS]
    return parsed.select(*keep, *cols)


def check_questions(pieces: DataFrame, required: Sequence[str], record_col: str = "record") -> DataFrame:
    """Pieces with the required fields typed and a `reason` column.

    reason is null for an accepted piece, 'malformed' when the piece is not one
    standard JSON object, else 'missing_field' or 'wrong_type' for the first
    required field (in the given order) that fails.
    """
    parsed = _with_variant(pieces, record_col)
    v = F.col("_v")
    states = [J.field_state(v, *_FIELD[name]) for name in required]
    reason = F.when(v.isNull(), F.lit("malformed"))
    for state in states:
        reason = reason.when(state != J.OK, state)
    typed = [F.when(v.isNotNull(), J.typed_field(v, *_FIELD[name])).alias(name) for name in required]
    return parsed.select(*pieces.columns, *typed, reason.alias("reason"))


def reject_questions(pieces: DataFrame, required: Sequence[str] = ("id", "topic"), record_col: str = "record") -> DataFrame:
    """Pieces a job must skip, with the reason (see check_questions)."""
    checked = check_questions(pieces, required, record_col)
    return checked.where(F.col("reason").isNotNull()).select(*pieces.columns, "reason")


def extract_topics(pieces: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(id, topic) and the `keep` columns of every accepted piece; repeated ids give several rows."""
    checked = check_questions(pieces, ("id", "topic"))
    return checked.where(F.col("reason").isNull()).select("id", "topic", *keep)


def question_topics(topics: DataFrame, latest_by: Sequence[str] = ()) -> DataFrame:
    """(id, topic): one topic per question, the greatest in binary order.

    With latest_by, it is the topic of the row that comes last by these columns
    (nulls first), such as the line and piece number of an export; of rows that
    tie, the greatest topic.
    """
    last = F.max(F.struct(*latest_by, "topic"))["topic"]
    return topics.groupBy("id").agg(last.alias("topic"))


def current_questions(questions: DataFrame, order: Sequence[str] = ("line_no", "piece_no")) -> DataFrame:
    """The last record of each question id by the `order` columns, and how many records the id has.

    `questions` are parse_questions rows, or just some of their fields; those without
    an id are left out. The record is taken whole: a field it lacks isn't filled from
    an earlier one.
    """
    names = [name for name, _, _ in QUESTION_FIELDS if name in questions.columns]
    grouped = questions.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max(F.struct(*order, *names[1:])).alias("_last"), F.count(F.lit(1)).alias("records"))
    return grouped.select("id", *[F.col(f"_last.{name}") for name in names[1:]], "records")


def topic_history(topics: DataFrame) -> DataFrame:
    """(id, edit_no, line_no, piece_no, topic, previous_topic): each question's topics in export order.

    `topics` are extract_topics rows with line_no and piece_no. previous_topic is
    null for the first record of a question.
    """
    edits = Window.partitionBy("id").orderBy("line_no", "piece_no", "topic")
    return topics.select(
        "id", (F.row_number().over(edits) - 1).alias("edit_no"), "line_no", "piece_no", "topic",
        F.lag("topic").over(edits).alias("previous_topic"))


def question_term_lists(questions: DataFrame) -> DataFrame:
    """(id, terms): each question's Chinese characters and runs of ASCII letters and digits, in order.

    Markup tags and character entities count as spaces. Questions without
    content are left out.
    """
    plain = F.regexp_replace(F.regexp_replace("content", "<[^>]*>", " "), "&[A-Za-z0-9#]+;", " ")
    terms = F.regexp_extract_all(plain, F.lit("[\u4E00-\u9FFF]|[A-Za-z0-9]+"), 0)
    return questions.where(F.col("content").isNotNull()).select("id", terms.alias("terms"))


def extract_content(pieces: DataFrame) -> DataFrame:
    """(id, content) of every piece whose id is an integer and content a string."""
    checked = check_questions(pieces, ("id", "content"))
    return checked.where(F.col("reason").isNull()).select("id", "content")


# ---------------------------------------------------------------- reports


def topics_by_qid(topics: DataFrame) -> DataFrame:
    """(qid, topic): one topic per question keyed by the id in plain decimal text.

    Grouping by the text key (the decimal form of an int is unique) leaves the
    result hash-partitioned like the mistake counts, so the report join needs
    no further exchange.
    """
    return topics.groupBy(F.col("id").cast("string").alias("qid")).agg(F.max("topic").alias("topic"))


def mistake_report(counts: DataFrame, topics: DataFrame) -> DataFrame:
    """(qid, mistakes, topic): full outer join of mistake counts and topics.

    `topics` is either question_topics (id, topic) or topics_by_qid (qid,
    topic). The question id is matched as text against the banked id written
    in plain decimal, so '01' or ' 1' never match question 1. Both inputs hold
    one row per key, so the join never multiplies rows.
    """
    banked = topics if "qid" in topics.columns else topics.select(F.col("id").cast("string").alias("qid"), "topic")
    return counts.join(banked, "qid", "full").select("qid", "mistakes", "topic")


def report_joined(report: DataFrame) -> DataFrame:
    """(qid, joined): each report row as the association job renders it.

    The count and the topic, whichever exist, sorted as text and each followed
    by ':', e.g. '2:logic:'. It equals associate over the two pair sets,
    without a second shuffle.
    """
    values = F.array_sort(
        F.filter(F.array(F.col("mistakes").cast("string"), F.col("topic")), lambda x: x.isNotNull())
    )
    return report.select("qid", F.concat(F.array_join(values, ":"), F.lit(":")).alias("joined"))


def sort_by_key(df: DataFrame, key: str) -> DataFrame:
    """Rows ordered by `key` (text keys in binary order, so '10' before '2').

    The sort is range-partitioned, so no task holds more than its range.
    """
    return df.orderBy(key)


def count_pairs(counts: DataFrame) -> DataFrame:
    """Mistake counts as text pairs (qid, decimal count)."""
    return counts.select(F.col("qid").alias("key"), F.col("mistakes").cast("string").alias("value"))


def topic_pairs(topics: DataFrame) -> DataFrame:
    """Question topics as text pairs (decimal id, topic)."""
    return topics.select(F.col("id").cast("string").alias("key"), F.col("topic").alias("value"))


def union_pairs(*pair_sets: DataFrame) -> DataFrame:
    """All rows of all pair sets as text (key, value); nothing is merged."""
    if not pair_sets:
        raise ValueError("union_pairs needs at least one pair set")
    cast = [p.select(F.col("key").cast("string"), F.col("value").cast("string")) for p in pair_sets]
    out = cast[0]
    for p in cast[1:]:
        out = out.unionByName(p)
    return out


def associate(*pair_sets: DataFrame) -> DataFrame:
    """(key, values, joined): co-group pair sets by key.

    values lists every value of the key from all inputs, sorted as text with
    duplicates kept; joined puts ':' after each value. A key's values are held
    in one row, so this suits inputs with few values per key (such as keyed job
    outputs); for unbounded groups keep the pair table itself.
    """
    pairs = union_pairs(*pair_sets)
    grouped = pairs.groupBy("key").agg(F.array_sort(F.collect_list("value")).alias("values"))
    return grouped.select("key", "values", F.concat(F.array_join("values", ":"), F.lit(":")).alias("joined"))


def topic_index(topics: DataFrame) -> DataFrame:
    """(topic, qids, joined): question ids per topic.

    qids are the decimal ids sorted as text ('10' before '2'); joined puts '@'
    after each. One topic may carry a large share of all questions and its
    whole list is one output row, so use topic_members for unbounded banks.
    """
    members = topic_members(topics)
    grouped = members.groupBy("topic").agg(F.array_sort(F.collect_list("qid")).alias("qids"))
    return grouped.select("topic", "qids", F.concat(F.array_join("qids", "@"), F.lit("@")).alias("joined"))


def topic_members(topics: DataFrame) -> DataFrame:
    """(topic, qid): the topic index in long form, one row per question."""
    return topics.select("topic", F.col("id").cast("string").alias("qid"))


def topic_mistake_totals(report: DataFrame) -> DataFrame:
    """(topic, questions, mistakes): missed questions and their mistakes per topic."""
    both = report.where(F.col("mistakes").isNotNull() & F.col("topic").isNotNull())
    return both.groupBy("topic").agg(
        F.count(F.lit(1)).alias("questions"), F.sum("mistakes").cast("bigint").alias("mistakes")
    )


def account_weak_topics(log: DataFrame, topics: DataFrame, line_col: str = "line") -> DataFrame:
    """(account, topic, mistakes, questions): the topics that each account's mistakes fall on.

    The account is the text before a line's first TAB; lines without one are
    left out. `topics` are topics_by_qid rows; ids without a topic count under a
    null one. Mistakes are summed by account and question before the join.
    """
    lines = log.where(F.contains(F.col(line_col), F.lit("\t"))).withColumn("account", F.substring_index(line_col, "\t", 1))
    missed = extract_question_ids(lines, line_col, ("account",)).groupBy("account", "qid").agg(F.count(F.lit(1)).alias("n"))
    return missed.join(topics, "qid", "left").groupBy("account", "topic").agg(
        F.sum("n").alias("mistakes"), F.count(F.lit(1)).alias("questions"))


def answer_entries(log: DataFrame, line_col: str = "line") -> DataFrame:
    """(log_id, entry_no, account, qid, kid, answer, is_right, answered_at): one row per answer in the log.

    An entry is read as in chosen_answers, but needs no answer; a cut-off line
    keeps its complete entries. kid and answer are null unless they are texts,
    is_right unless it is '1' or '-1', account if the line has no TAB. entry_no
    counts a line's entries from 0.
    """
    def typed(v: Column) -> Column:
        qid = F.coalesce(J.typed_field(v, "$.qid", "string"), J.typed_field(v, "$.qid", "bigint").cast("string"))
        right = J.typed_field(v, "$.is_right", "string")
        return F.struct(qid.alias("qid"), J.typed_field(v, "$.kid", "string").alias("kid"), J.typed_field(v, "$.answer", "string").alias("answer"),
                        F.when(right == "1", True).when(right == "-1", False).alias("is_right"))

    account = F.when(F.contains(F.col(line_col), F.lit("\t")), F.substring_index(line_col, "\t", 1))
    objects = F.transform(F.regexp_extract_all(F.col(line_col), F.lit(r"\{[^{}]*\}"), 0), F.try_parse_json)
    entries = F.filter(F.transform(objects, typed), lambda e: e["qid"] != "")
    return log.select("log_id", account.alias("account"), "answered_at", F.posexplode(entries).alias("entry_no", "_e")).select(
        "log_id", "entry_no", "account", "_e.*", "answered_at")


def broken_log_lines(log: DataFrame, line_col: str = "line") -> DataFrame:
    """(log_id, line, reason) of the lines that aren't an account, a TAB and one complete JSON object.

    A sheet that lists a question twice repeats a name in its object, which is sound.
    """
    after = F.expr(f"substring(`{line_col}`, instr(`{line_col}`, '\t') + 1)")
    reason = (F.when(F.coalesce(F.instr(line_col, "\t"), F.lit(0)) < 2, "no_account")
              .when(~J.is_object(after), "not_one_object"))
    return log.select("log_id", F.col(line_col).alias("line"), reason.alias("reason")).where("reason is not null")


def chosen_answers(log: DataFrame, line_col: str = "line") -> DataFrame:
    """(qid, answer, chosen): how often each answer was given, over all complete entries of the log.

    An entry is a brace-free stretch in braces that reads as a JSON object with a
    text or 64-bit integer qid and a text answer. All else is skipped.
    """
    entries = log.select(F.explode(F.regexp_extract_all(F.col(line_col), F.lit(r"\{[^{}]*\}"), 0)).alias("entry"))
    parsed = entries.select(F.try_parse_json("entry").alias("_v"))
    qid = F.coalesce(J.typed_field(F.col("_v"), "$.qid", "string"),
                     J.typed_field(F.col("_v"), "$.qid", "bigint").cast("string"))
    answers = parsed.select(qid.alias("qid"), J.typed_field(F.col("_v"), "$.answer", "string").alias("answer"))
    return answers.where("qid != '' and answer is not null").groupBy("qid", "answer").agg(F.count(F.lit(1)).alias("chosen"))


def answer_choice_report(chosen: DataFrame, questions: DataFrame) -> DataFrame:
    """(qid, answer, chosen, share, correct): each answer's share of its question's entries, and whether it is right.

    `questions` are current_questions rows. correct is null for an unknown
    question or one without an answer.
    """
    right = questions.select(F.col("id").cast("string").alias("qid"), F.col("answer").alias("_right"))
    share = F.col("chosen") / F.sum("chosen").over(Window.partitionBy("qid"))
    return chosen.withColumn("share", share).join(right, "qid", "left").select(
        "qid", "answer", "chosen", "share", (F.col("answer") == F.col("_right")).alias("correct"))


def mistake_cells(joined: DataFrame, key_col: str = "key", value_col: str = "joined",
                  family: str = "mistakes", qualifier: str = "count") -> DataFrame:
    """Wide-column cells (row_key, family, qualifier, value) from joined strings."""
    return joined.select(
        F.col(key_col).alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.col(value_col).alias("value"),
    )


def daily_mistakes(log: DataFrame, line_col: str = "line", time_col: str = "answered_at") -> DataFrame:
    """(day, sheets, mistakes): answer sheets and question ids per UTC day of submission.

    Every line counts on the day it was submitted, however late it arrived; a
    line without a time counts under a null day. Both sums combine map-side.
    """
    per_line = log.select(
        utc_day(log, time_col).alias("day"),
        F.size(question_ids(F.col(line_col))).alias("ids"),
    )
    return per_line.groupBy("day").agg(
        F.count(F.lit(1)).alias("sheets"), F.sum("ids").cast("bigint").alias("mistakes")
    )


def top_missed_questions(report: DataFrame, k: int = 20) -> DataFrame:
    """(rank, qid, mistakes, topic): the k most missed questions, ties by qid as text.

    Each task keeps only its own k best rows before the final merge.
    """
    missed = report.where(F.col("mistakes").isNotNull())
    best = missed.orderBy(F.col("mistakes").desc(), F.col("qid")).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("mistakes").desc(), F.col("qid"))))
    return ranked.select(F.col("rank").cast("int"), "qid", "mistakes", "topic")
