"""Text, sparse vector and cosine operators on small hand-made inputs."""

import math

import pytest
from pyspark.sql import functions as F

from quizlens.operators import cosine, sparse, term_vectors, text as textops
from quizlens.plans.cosine_kmeans import fit_cosine_kmeans, prepare_vectors, assign
from quizlens.sources.history import IterationHistory
from tests.helpers import rows_of


def test_word_count_keeps_case_and_punctuation(spark):
    lines = spark.createDataFrame([("to be  To\tbe,",), ("be",), ("",), ("a\x0bb c\r\x0cd",)], "value string")
    got = dict(rows_of(textops.word_count(lines)))
    assert got == {"To": 1, "be": 2, "be,": 1, "to": 1, "a\x0bb c": 1, "d": 1}


def test_tokenize_positions(spark):
    lines = spark.createDataFrame([(1, 7, "  x  y\tz "), (2, 7, " \t ")], "line_id bigint, doc_id bigint, value string")
    assert rows_of(textops.tokenize(lines)) == [(1, 7, 0, "x"), (1, 7, 1, "y"), (1, 7, 2, "z")]


def test_tf_idf_and_dictionary(spark):
    lines = spark.createDataFrame(
        [(1, 1, "a b a"), (2, 2, "b c"), (3, 2, "Law law"), (4, 3, "b"), (5, 4, "")],
        "line_id bigint, doc_id bigint, value string")
    got = {(d, t): w for d, t, w in rows_of(textops.tf_idf(lines))}
    assert got[(1, "a")] == pytest.approx(2 / 3 * math.log(3 / 1))
    assert got[(1, "b")] == 0.0 and got[(3, "b")] == 0.0
    assert got[(2, "Law")] == pytest.approx(1 / 4 * math.log(3))
    dictionary = rows_of(textops.build_dictionary(lines.select(F.explode(F.split("value", " ")).alias("term"))
                                                 .where("term <> ''"), partitions=3))
    assert dictionary == [("Law", 0), ("a", 1), ("b", 2), ("c", 3), ("law", 4)]


def test_dictionary_ids_have_no_gaps_across_partitions(spark):
    words = spark.range(0, 5000).select(F.concat(F.lit("w"), (F.col("id") * 7919 % 5000).cast("string")).alias("term"))
    got = rows_of(textops.build_dictionary(words, partitions=7))
    assert [i for _, i in got] == list(range(5000))
    terms = [t for t, _ in got]
    assert terms == sorted(terms, key=lambda s: s.encode("utf-8"))


def test_approx_vocabulary_size(spark):
    words = spark.range(0, 20000).select(F.concat(F.lit("t"), F.col("id").cast("string"), F.lit(" x")).alias("value"))
    est = textops.approx_vocabulary_size(words).first()["distinct_words"]
    assert abs(est - 20001) / 20001 < 0.02


# Stored weight rows made up for the test, some deliberately unusable.
WEIGHTS = [("a@1", "1.0"), ("a@2", "3.0"), ("b@2", "1.0"), ("b@3", "2.0"), ("b@4", "4.0"), ("c@4", "2.0"),
           ("a@5", "1.0"), ("b@5", "1.0"), ("x@y@6", "5.0"), ("zzz@1", "9.0"),
           ("bad@7", "NaN"), ("bad@8", "n/a"), ("bad@9", ""), ("e@10", " 3.125E-02"), ("@11", "1"), ("noat", "1")]
DICTIONARY = [("a", 0), ("b", 1), ("c", 2), ("x@y", 3), ("e", 4)]


@pytest.fixture
def parsed(spark):
    return sparse.parse_term_weights(spark.createDataFrame(WEIGHTS, "entry string, weight string"))


@pytest.fixture
def dictionary(spark):
    return spark.createDataFrame(DICTIONARY, "term string, term_id bigint")


def test_parse_and_encode_terms(spark, parsed, dictionary):
    rows = rows_of(parsed)
    assert (6, "x@y", 5.0) in rows and (10, "e", 0.03125) in rows
    assert not any(r[0] in (7, 8, 9, 11) for r in rows) and len(rows) == 11
    rejected = rows_of(sparse.rejected_term_weights(spark.createDataFrame(WEIGHTS, "entry string, weight string")),
                       ["entry", "reason"])
    assert ("@11", "empty_term") in rejected and ("noat", "no_doc_id") in rejected and ("bad@7", "bad_weight") in rejected
    assert rows_of(sparse.unknown_terms(parsed, dictionary)) == [("zzz", 1, 1)]
    encoded = sparse.encode_terms(parsed, dictionary)
    vectors = {d: v for d, v in rows_of(sparse.build_doc_vectors(encoded))}
    assert vectors[2] == ((0, 3.0), (1, 1.0)) and vectors[6] == ((3, 5.0),) and 1 in vectors


def test_repeated_dictionary_term_fails(spark):
    bad = spark.createDataFrame([("a", 0), ("a", 1)], "term string, term_id bigint")
    with pytest.raises(ValueError, match="repeats term"):
        sparse.validate_dictionary(bad)


def test_vector_text_round_trip(spark):
    vectors = spark.createDataFrame(
        [(1, {0: 0.1 + 0.2, 5: 1e-7}), (2, {3: 123456789.125, 1: -2.5}), (3, {})],
        "doc_id bigint, vector map<bigint,double>")
    exported = sparse.export_vectors(vectors)
    assert dict(rows_of(exported))["2"] == "1:-2.5/3:123456789.125/"
    assert rows_of(sparse.import_sparse_vectors(exported)) == rows_of(vectors)
    bad = spark.createDataFrame([("4", "1:x/"), ("5", "2:1.0/2:2.0//")], "key string, value string")
    assert rows_of(sparse.import_sparse_vectors(bad)) == [(5, ((2, 3.0),))]
    assert rows_of(sparse.rejected_vector_text(bad), ["key", "reason"]) == [("4", "bad_piece")]


def test_vector_text_is_read_row_by_row(spark):
    rows = [("7", "5:1.5/2:1/5:2/2:1/9:-1/5:0.25/"), ("8", ""), ("9", "1:1/x:2/"), ("7", "3:1/")]
    got = sparse.import_sparse_vectors(spark.createDataFrame(rows, "key string, value string"))
    assert sorted((r.doc_id, sorted(r.vector.items())) for r in got.collect()) == [
        (7, [(2, 2.0), (5, 3.75), (9, -1.0)]), (7, [(3, 1.0)]), (8, [])]
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()


def _long(spark, vectors):
    rows = [(d, k, w) for d, v in vectors.items() for k, w in v.items()]
    return spark.createDataFrame(rows, "doc_id bigint, term_id bigint, weight double")


F6 = {1: {0: 1.0}, 2: {0: 3.0, 1: 1.0}, 3: {1: 2.0}, 4: {1: 4.0, 2: 2.0}, 5: {0: 1.0, 1: 1.0}, 6: {3: 5.0}}


def test_cosine_kmeans_on_six_documents(spark, scratch):
    vectors = prepare_vectors(_long(spark, F6))
    numbered = spark.createDataFrame([(0, 1), (1, 3)], "cluster_id int, doc_id bigint")
    seeds = cosine.seed_centroids(vectors.long, numbered)
    first = rows_of(cosine.assign_cosine(vectors.long, vectors.norms, seeds))
    assert first == [(1, 0), (2, 0), (3, 1), (4, 1), (5, 0), (6, 0)]
    fit = fit_cosine_kmeans(vectors, seeds, IterationHistory(spark, f"{scratch}/history"), 6)
    assert fit.passes == 2
    assert rows_of(fit.centroids) == [(0, 0, 1.25), (0, 1, 0.5), (0, 3, 1.25), (1, 1, 3.0), (1, 2, 1.0)]
    assert rows_of(assign(vectors, fit.centroids)) == first
    # A second start on the same history resumes and finds the run finished.
    again = fit_cosine_kmeans(vectors, seeds, IterationHistory(spark, f"{scratch}/history"), 6)
    assert again.passes == 2 and rows_of(again.centroids) == rows_of(fit.centroids)


def test_centroid_pruning_and_rounding(spark):
    long = _long(spark, {1: {0: 0.00001, 1: 0.00002, 2: -1.0, 3: 0.001953125}})
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, cluster_id int")
    got = rows_of(cosine.update_sparse_centroids(long, labels))
    assert got == [(0, 1, 0.00002), (0, 3, 0.00195312)]


def test_changed_centroids(spark):
    old = spark.createDataFrame([(0, 1, 1.0), (0, 2, 2.0)], "cluster_id int, term_id bigint, weight double")
    new = spark.createDataFrame([(0, 1, 1.0), (0, 2, 2.5)], "cluster_id int, term_id bigint, weight double")
    assert rows_of(cosine.changed_centroids(old, new)) == [("new", 0, 2, 2.5), ("old", 0, 2, 2.0)]
    assert cosine.centroids_equal(old, old)


def test_seed_sampling_is_reproducible_and_checks_k(spark):
    ids = spark.range(1, 50).withColumnRenamed("id", "doc_id")
    a = [r.doc_id for r in cosine.sample_seed_ids(ids, 5, 42).collect()]
    b = [r.doc_id for r in cosine.sample_seed_ids(ids, 5, 42).collect()]
    import hashlib
    want = sorted(range(1, 50), key=lambda d: (hashlib.md5(f"42:{d}".encode()).hexdigest(), d))[:5]
    assert a == b == want
    with pytest.raises(ValueError, match="exceeds"):
        cosine.sample_seed_ids(ids, 60, 42)


def test_term_keyed_vectors(spark):
    # Question vector lines in the stored layout, made up for the test.
    lines = spark.createDataFrame(
        [(1, '1\t"sum":0.9,"law":0.1'), (2, '2\t{"law":"0.7","court":0.2}'), (3, '3\t"other":1.0'),
         (4, '4\t{}'), (5, 'x\t"a":1'), (6, 'no tab'), (7, '7\t"law":0.5,"law":"0.25"')],
        "line_id bigint, line string")
    centroids = spark.createDataFrame([(0, "sum:1.0/"), (1, "law:1.0/court:1.0/bad/")], "cluster_id int, vector string")
    long = term_vectors.import_term_vectors(lines)
    assert (7, 7, "law", 0.75) in rows_of(long)
    cents = term_vectors.read_term_centroids(centroids)
    assert rows_of(term_vectors.rejected_term_centroid_pieces(centroids), ["cluster_id", "reason"]) == [(1, "no_colon")]
    accepted = term_vectors.accepted_term_vector_lines(lines)
    by_line = long.select(F.col("line_id").alias("doc_id"), "term", "weight")
    norms = accepted.select(F.col("line_id").alias("doc_id")).join(sparse.vector_norms(by_line), "doc_id", "left") \
        .select("doc_id", F.coalesce("norm", F.lit(0.0)).alias("norm"))
    labels = rows_of(cosine.assign_cosine(by_line, norms, cents, key_col="term"))
    assert labels == [(1, 0), (2, 1), (3, 0), (4, 0), (7, 1)]


def test_stopped_cosine_run_resumes_with_the_same_result(spark, scratch, data_root):
    from quizlens.plans import text_jobs
    vectors = prepare_vectors(text_jobs.encoded_vectors(spark, f"{data_root}/sf0.01"))
    numbered = spark.createDataFrame([(0, 1), (1, 5), (2, 9)], "cluster_id int, doc_id bigint")
    seeds = cosine.seed_centroids(vectors.long, numbered)
    straight = fit_cosine_kmeans(vectors, seeds, IterationHistory(spark, f"{scratch}/a"), 6)
    fit_cosine_kmeans(vectors, seeds, IterationHistory(spark, f"{scratch}/b"), 2)
    resumed = fit_cosine_kmeans(vectors, seeds, IterationHistory(spark, f"{scratch}/b"), 6)
    assert resumed.passes == straight.passes
    assert rows_of(resumed.centroids) == rows_of(straight.centroids)
    vectors.release()


def test_centroid_text_imports_by_cluster(spark):
    from quizlens.plans.text_jobs import export_centroids
    cents = spark.createDataFrame([(0, 1, 0.5), (0, 3, 0.25), (2, 0, 1.0)], "cluster_id int, term_id bigint, weight double")
    back = sparse.import_sparse_vectors(export_centroids(cents), "cluster_id", "int")
    assert back.schema["cluster_id"].dataType.simpleString() == "int"
    assert rows_of(back) == [(0, ((1, 0.5), (3, 0.25))), (2, ((0, 1.0),))]
