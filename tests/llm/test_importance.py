import math
import random

from pyspark.sql.functions import avg, col

from legwork.llm.importance import fit_log_ratios, gumbel_top_k, with_log_weights
from legwork.llm.queries import quality_selection
from legwork.llm.tables import read_table
from legwork.session import with_settings
from legwork.sources.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_words,
)


def test_documents_similar_to_target_get_higher_weights(spark):
    rng = random.Random(0)
    clean_texts = [" ".join(random_words(rng, 300, 200)) for _ in range(200)]
    # Deliberately corrupted synthetic text.
    corrupted_texts = [" | ".join(random_words(rng, 300, 200)) for _ in range(50)]
    corrupted_texts += [
        " ".join(sorted(random_words(rng, 30, 200) * 10)) for _ in range(50)
    ]
    docs = make_documents_df(spark, clean_texts + corrupted_texts)
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id < 100"), buckets=1000)
    weights = [
        row.log_weight
        for row in collect_sorted_by_id(with_log_weights(docs, log_ratios))
    ]
    assert min(weights[100:200]) > max(weights[200:])


def test_sampling_follows_weights_and_is_independent_of_partitioning(spark):
    no_coalesce_session = with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )

    def run_sampling(session, num_partitions, seed=0):
        df = session.range(30_000, numPartitions=num_partitions).toDF("doc_id")
        weighted_df = df.withColumn("log_weight", col("doc_id") % 2 * math.log(3))
        return collect_sorted_by_id(gumbel_top_k(weighted_df, 1000, seed))

    rows = run_sampling(no_coalesce_session, 5)
    assert sorted(row.rank for row in rows) == list(range(1, 30_001))
    assert sum(row.selected for row in rows) == 1000
    assert 700 < sum(row.selected for row in rows[1::2]) < 795
    assert rows == run_sampling(spark, 2) != run_sampling(spark, 2, seed=1)


def test_edge_case_rows_and_empty_tables(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "'x' AS log_weight"
    )
    weights = [
        row.log_weight
        for row in collect_sorted_by_id(
            with_log_weights(docs, fit_log_ratios(docs, docs))
        )
    ]
    assert weights[0] == weights[1] and all(map(math.isfinite, weights))
    assert not fit_log_ratios(docs, docs.limit(0)).any()
    edge_case_rows = [(1, 0.0), (1, 0.0), (None, 0.0), (2, None)]
    df = create_literal_df(spark, edge_case_rows, "doc_id long, log_weight double")
    ranked = gumbel_top_k(df, 3).orderBy("rank").collect()
    assert [row.selected for row in ranked] == [True] * 3 + [False] and ranked[
        -1
    ].doc_id == 2
    assert gumbel_top_k(df.limit(0), 3).count() == 0


def test_holdout_accuracy(spark, medium_dir):
    labels = read_table(spark, medium_dir, "labels")
    holdout_df = (
        quality_selection(spark, medium_dir).filter("held_out").join(labels, "doc_id")
    )
    selection_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("selected").cast("int"))).collect()
    )
    assert selection_rates[1] >= 0.95 and selection_rates[0] <= 0.15
