"""Practice accounts: when they practise, and what they miss.

An account is the text before the first TAB of an answer log line. Lines without
one belong to no account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quizlens.functions.days import micros, utc_day
from quizlens.operators.as_of import last_version
from quizlens.operators.exam import extract_question_ids, question_ids
from quizlens.operators.numbering import number_rows

IDLE_MINUTES = 30
PLAN_SIZE = 10


def with_account(log: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that have an account, with it."""
    return log.where(F.contains(F.col(line_col), F.lit("\t"))).withColumn("account", F.substring_index(line_col, "\t", 1))


def topic_when_answered(log: DataFrame, topics: DataFrame) -> DataFrame:
    """(log_id, qid, topic): every mistake with the topic that its question had when it was answered.

    `topics` has id, topic, update_time in seconds since 1970 (UTC), line_no and
    piece_no. Topics without a time are ignored.
    """
    seconds = F.floor(micros(log, "answered_at") / 1_000_000)
    mistakes = extract_question_ids(log.withColumn("update_time", seconds), keep=("log_id", "update_time"))
    versions = topics.select(F.col("id").cast("string").alias("qid"), "topic", "update_time", "line_no", "piece_no")
    return last_version(mistakes, versions, "qid", "update_time", "topic", ("line_no", "piece_no")).select("log_id", "qid", "topic")


def practice_sessions(log: DataFrame, idle_minutes: int = IDLE_MINUTES, line_col: str = "line", time_col: str = "answered_at") -> DataFrame:
    """(account, started_at, ended_at, sheets, mistakes): each account's answer sheets, parted where it paused longer.

    Sheets within one stretch of idle_minutes always share a session. They are
    summed up by such stretches before the shuffle, so that an account with most of
    the log costs no more rows than it has stretches with sheets.
    """
    gap = idle_minutes * 60 * 1_000_000
    sheets = with_account(log, line_col).where(F.col(time_col).isNotNull())
    stretches = sheets.groupBy("account", F.floor(micros(log, time_col) / gap).alias("_stretch")).agg(
        F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at"), F.min(micros(log, time_col)).alias("_from"),
        F.max(micros(log, time_col)).alias("_to"), F.count(F.lit(1)).alias("sheets"), F.sum(F.size(question_ids(F.col(line_col)))).alias("mistakes"))
    by_time = Window.partitionBy("account").orderBy("_stretch")
    begins = F.coalesce(F.col("_from") - F.lag("_to").over(by_time) > gap, F.lit(True))
    numbered = stretches.withColumn("_begins", begins.cast("int")).withColumn("_session", F.sum("_begins").over(by_time))
    return numbered.groupBy("account", "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("sheets").alias("sheets"),
        F.sum("mistakes").alias("mistakes")).drop("_session")


def missed_questions(log: DataFrame, keep: tuple[str, ...] = (), line_col: str = "line") -> DataFrame:
    """(account, keep..., qid) for every mistake that belongs to an account."""
    return extract_question_ids(with_account(log, line_col), line_col, ("account", *keep))


def co_missed_questions(missed: DataFrame, accounts: int, support: int) -> DataFrame:
    """(qid_1, qid_2, qid_3, accounts, share): pairs and triples of questions that at least `support` accounts have missed.

    `missed` holds each account's questions once, and `accounts` is their number.
    A set can only be frequent if all its parts are. So accounts keep just their
    frequent questions before these are paired, and only triples whose three pairs
    are frequent are counted.
    """
    frequent = missed.groupBy("qid").agg(F.count("*").alias("n")).where(F.col("n") >= support).select("qid")
    baskets = missed.join(frequent, "qid").groupBy("account").agg(F.sort_array(F.collect_list("qid")).alias("basket"))
    firsts = baskets.select("basket", F.posexplode("basket").alias("i", "qid_1"))
    later = F.slice("basket", F.col("i") + 2, F.size("basket"))
    in_pairs = firsts.select("basket", "qid_1", F.explode(later).alias("qid_2"))
    counted = F.count("*").alias("accounts")
    pairs = in_pairs.groupBy("qid_1", "qid_2").agg(counted).where(F.col("accounts") >= support)
    pair = lambda a, b: pairs.select(F.col("qid_1").alias(a), F.col("qid_2").alias(b))
    # For each pair, the third questions that are frequent with both.
    thirds = pair("qid_1", "qid_2").join(pair("qid_1", "qid_3"), "qid_1").where("qid_2 < qid_3").join(
        pair("qid_2", "qid_3"), ["qid_2", "qid_3"]).groupBy("qid_1", "qid_2").agg(F.collect_list("qid_3").alias("thirds"))
    triples = in_pairs.join(thirds, ["qid_1", "qid_2"]).select(
        "qid_1", "qid_2", F.explode(F.array_intersect("basket", "thirds")).alias("qid_3")).groupBy(
        "qid_1", "qid_2", "qid_3").agg(counted).where(F.col("accounts") >= support)
    sets = pairs.select("qid_1", "qid_2", F.lit(None).cast("string").alias("qid_3"), "accounts").unionByName(triples)
    return sets.withColumn("share", F.col("accounts") / F.lit(accounts))


# Registers of an account sketch, as a power of 2: a standard error of 0.3%. Sketches of few accounts are much smaller.
SKETCH_SIZE = 17


def daily_account_sketches(log: DataFrame, line_col: str = "line", time_col: str = "answered_at") -> DataFrame:
    """(day, qid, accounts): a sketch of the accounts that missed each question on each UTC day.

    Sketches can be merged over any days and questions, and merging one twice
    changes nothing. So summaries of new or repeated log lines are just appended.
    """
    missed = missed_questions(log.withColumn("day", utc_day(log, time_col)), ("day",), line_col)
    return missed.groupBy("day", "qid").agg(F.hll_sketch_agg("account", F.lit(SKETCH_SIZE)).alias("accounts"))


def accounts_by_question(sketches: DataFrame, period: Column) -> DataFrame:
    """(period, qid, accounts): about how many accounts missed each question in each period.

    `period` names the period of a day, or is an array if it falls into several.
    """
    named = sketches.withColumn("period", F.explode(period) if "array" in sketches.select(period).dtypes[0][1] else period)
    merged = named.where("period is not null").groupBy("period", "qid").agg(F.hll_union_agg("accounts").alias("accounts"))
    return merged.select("period", "qid", F.hll_sketch_estimate("accounts").cast("double").alias("accounts"))


def practice_plan(missed: DataFrame, counts: DataFrame, topics: DataFrame, size: int = PLAN_SIZE) -> DataFrame:
    """(account, rank, id, topic): up to `size` questions for each account, from the topic on which it makes most mistakes.

    `missed` has a row (account, qid) per mistake, `counts` (qid, mistakes) over all
    accounts and `topics` (id, topic). Questions that most others miss come first,
    then those with the smaller id; what the account has missed itself is left out.
    Ties between topics go to the first in binary order. Accounts without a mistake
    on a known topic, or with nothing left to offer, get no row.

    The bank is numbered by topic and rank. An account that has missed m questions
    of its topic needs the first m + size numbers of it at most, so it looks up just these.
    """
    banked = topics.select("id", "topic", F.col("id").cast("string").alias("qid"))
    own = missed.groupBy("account", "qid").agg(F.count(F.lit(1)).alias("n"))
    by_topic = own.join(banked, "qid").groupBy("account", "topic").agg(F.sum("n").alias("mistakes"), F.count(F.lit(1)).alias("m"))
    weakest = by_topic.groupBy("account").agg(F.min(F.struct(-F.col("mistakes"), "topic", "m")).alias("w")).select("account", "w.topic", "w.m")

    ranked = number_rows(banked.join(counts, "qid", "left").select("id", "qid", "topic", F.coalesce("mistakes", F.lit(0)).alias("mistakes")),
                         ["topic", F.col("mistakes").desc(), "id"], "place")
    spans = ranked.groupBy("topic").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    last = F.least("last", F.col("first") + F.col("m") + (size - 1))
    wanted = weakest.join(spans, "topic").select("account", F.explode(F.sequence("first", last)).alias("place"))
    offered = wanted.join(ranked, "place").join(own, ["account", "qid"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("account").orderBy("place"))
    return offered.withColumn("rank", rank).where(F.col("rank") <= size).select("account", "rank", "id", "topic")
