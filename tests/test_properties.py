"""Properties that must hold whatever the input: sums, inverses, invariances."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quizlens.operators import cosine, dense, exam, text as textops
from quizlens.plans import dense_jobs, exam_jobs, text_jobs
from quizlens.plans.cosine_kmeans import prepare_vectors
from quizlens.sources import text
from tests.helpers import rows_of

# Question ids and answers made up for the test, including awkward characters.
ids = st.text(alphabet=st.sampled_from(list("0123456789ab}: \t\"{")), min_size=0, max_size=6)
answers = st.lists(st.tuples(ids, st.sampled_from(['"1"', '"-1"'])), max_size=6)


def _line(entries):
    body = ",".join('"%d":{"qid":%s,"is_right":%s}' % (i, json.dumps(q), r) for i, (q, r) in enumerate(entries))
    return "7\t{" + body + "}"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(answers, min_size=1, max_size=5))
def test_counts_sum_to_id_occurrences(spark, logs):
    lines = spark.createDataFrame([(i, _line(e)) for i, e in enumerate(logs)], "log_id bigint, line string")
    total = sum(n for _, n in rows_of(exam.count_mistakes(lines.select(F.col("line").alias("value")))))
    assert total == exam.extract_question_ids(lines).count()


def test_topic_index_explodes_back_to_topics(spark, data_root):
    sf = f"{data_root}/sf0.01"
    topics = exam.question_topics(exam.extract_topics(exam_jobs.bank_pieces(spark, sf)))
    index = exam.topic_index(topics)
    exploded = index.select("topic", F.explode("qids").alias("qid"))
    assert rows_of(exploded) == rows_of(exam.topic_members(topics))


def test_scaling_a_document_keeps_its_cluster(spark, data_root):
    sf = f"{data_root}/sf0.01"
    long = text_jobs.encoded_vectors(spark, sf)
    numbered = spark.createDataFrame([(0, 1), (1, 5), (2, 9)], "cluster_id int, doc_id bigint")
    plain = prepare_vectors(long)
    seeds = cosine.seed_centroids(plain.long, numbered).checkpoint()
    scaled = prepare_vectors(long.withColumn("weight", F.col("weight") * (F.col("doc_id") % 7 + 1)))
    a = rows_of(cosine.assign_cosine(plain.long, plain.norms, seeds))
    b = rows_of(cosine.assign_cosine(scaled.long, scaled.norms, seeds))
    assert a == b
    plain.release()
    scaled.release()


def test_dense_cost_never_rises_between_passes(spark, data_root, scratch):
    sf = f"{data_root}/sf0.01"
    lines, start, _ = dense_jobs._inputs(spark, sf)
    points = dense.read_dense_points(lines, 8)
    costs = []
    for passes in range(1, 6):
        fit = dense_jobs.fit_dense_kmeans(points, start, f"{scratch}/p{passes}", 0.0, passes)
        costs.append(dense.cluster_cost(points, fit.center).first()["cost"])
    assert all(b <= a * (1 + 1e-12) for a, b in zip(costs, costs[1:]))


def test_results_survive_repartitioning(spark, data_root):
    sf = f"{data_root}/sf0.01"
    lines = text.read_table(spark, sf, "text_lines", spread=False)
    assert rows_of(textops.word_count(lines)) == rows_of(textops.word_count(lines.repartition(5, "line_id")))
    log = text.read_table(spark, sf, "answer_log", spread=False).select(F.col("line").alias("value"))
    assert rows_of(exam.count_mistakes(log)) == rows_of(exam.count_mistakes(log.repartition(7)))
