"""Physical plan checks: no row-at-a-time Python UDFs, no cartesian products, no needless shuffles."""

import re

from pyspark.sql import functions as F

from quizlens.operators import cosine, dense, exam
from quizlens.plans import cosine_kmeans, text_jobs
from quizlens.sources import text


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def final_part(plan):
    return plan.split("== Initial Plan ==")[0]


def shuffles(plan):
    return len(re.findall(r"Exchange hashpartitioning|Exchange rangepartitioning|Exchange SinglePartition|Exchange RoundRobin", plan))


def assert_clean(plan):
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_mistake_report_shuffles_only_for_its_two_aggregations(spark, data_root):
    sf = f"{data_root}/sf0.001"
    bank = text.read_table(spark, sf, "question_bank", spread=False)
    log = text.read_table(spark, sf, "answer_log", spread=False).select(F.col("line").alias("value"))
    accepted = exam.extract_topics(exam.split_question_records(bank))
    report = exam.mistake_report(exam.count_mistakes(log), exam.topics_by_qid(accepted))
    plan = final_part(executed(report))
    assert_clean(plan)
    assert shuffles(plan) == 2
    assert "partial_count" in plan


def test_euclidean_assignment_is_a_projection(spark, data_root):
    sf = f"{data_root}/sf0.001"
    centres = dense.collect_centres(dense.read_dense_centroids(text.read_table(spark, sf, "point_centroids")))
    lines = text.read_table(spark, sf, "point_lines", spread=False)
    labels = dense.assign_euclidean(dense.read_dense_points(lines, 8), centres)
    plan = final_part(executed(labels))
    assert_clean(plan)
    assert "Exchange" not in plan and "Join" not in plan


def test_cosine_pass_keeps_vectors_in_place(spark, data_root, scratch):
    sf = f"{data_root}/sf0.01"
    vectors = cosine_kmeans.prepare_vectors(text_jobs.encoded_vectors(spark, sf))
    numbered = spark.createDataFrame([(0, 1), (1, 5)], "cluster_id int, doc_id bigint")
    seeds = text.save_table(cosine.seed_centroids(vectors.long, numbered), f"{scratch}/seeds")
    plan = final_part(executed(cosine_kmeans.assign(vectors, seeds)))
    assert_clean(plan)
    above_cache = plan.split("TableCacheQueryStage")[0]
    assert "Exchange hashpartitioning(doc_id" not in above_cache
    vectors.release()


def test_scans_prune_columns_and_push_filters(spark, data_root):
    sf = f"{data_root}/sf0.01"
    parsed = text.read_table(spark, sf, "term_weights", spread=False).where(F.col("entry").startswith("a")).select("entry")
    plan = executed(parsed)
    assert "PushedFilters: [IsNotNull(entry), StringStartsWith(entry,a)]" in plan
    assert "ReadSchema: struct<entry:string>" in plan
