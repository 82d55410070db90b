"""The insults and groups in these tests are made-up words."""

import os
import random

import pytest
from pyspark.sql.functions import avg

from legwork.llm.queries import toxicity_scores
from legwork.llm.tables import read_table
from legwork.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from legwork.sources.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    random_words,
)


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def crossed(spark):
    """Build an XOR dataset that a linear model cannot fit: each insult is toxic for one group only."""
    rng = random.Random(0)
    cases = [
        ("blarg zorks", 1),
        ("snerd quibs", 1),
        ("blarg quibs", 0),
        ("snerd zorks", 0),
    ]
    rows = (cases + [("", 0)] * 8) * 40
    texts = [" ".join([*random_words(rng, 20), words]) for words, _ in rows]
    labels = make_labels_df(
        spark, [(doc_id, label) for doc_id, (_, label) in enumerate(rows)]
    )
    holdout_df = make_documents_df(
        spark, [" ".join([*random_words(rng, 20), words]) for words, _ in cases]
    )
    return make_documents_df(spark, texts), labels, holdout_df


def test_learns_feature_interactions_that_linear_model_misses(crossed):
    docs, labels, holdout_df = crossed

    def train_and_predict(rank):
        scored_df = score_toxicity(holdout_df, train_toxicity(docs, labels, rank=rank))
        return [row.toxicity >= 0.7 for row in collect_sorted_by_id(scored_df)]

    assert train_and_predict(rank=4) == [True, True, False, False]
    assert train_and_predict(rank=0) != [True, True, False, False]


def test_scores_edge_cases_and_detects_toxicity_at_end_of_long_text(spark, crossed):
    model = train_toxicity(*crossed[:2], max_examples=400)
    texts = [*EDGE_CASE_TEXTS, "fine " * 2000 + "BLARG, zorks!"]
    docs = make_documents_df(spark, texts).selectExpr("*", "'x' AS toxicity")
    scores = [row.toxicity for row in collect_sorted_by_id(score_toxicity(docs, model))]
    assert scores[0] == scores[1] and 0 <= max(scores[:-1]) < 0.7 <= scores[-1] <= 1
    non_toxic_df = drop_toxic(docs.union(docs), model)
    assert (non_toxic_df.dtypes, non_toxic_df.count()) == (
        docs.dtypes,
        2 * len(EDGE_CASE_TEXTS),
    )


def test_training_without_usable_labels(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    untrained_model = train_toxicity(
        docs, make_labels_df(spark, [(0, None), (None, 1), (99, 1)])
    )
    assert {
        row.toxicity for row in score_toxicity(docs, untrained_model).collect()
    } == {0.5}
    negative_only_model = train_toxicity(
        docs, make_labels_df(spark, [(0, 0), (0, 0), (3, 0), (9, 0)])
    )
    assert drop_toxic(docs, negative_only_model).count() == len(EDGE_CASE_TEXTS)
    assert score_toxicity(docs.limit(0), negative_only_model).count() == 0


def test_holdout_accuracy(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labeled_scores_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        labeled_scores_df.filter("held_out")
        .groupBy("toxic")
        .agg(avg("predicted"))
        .collect()
    )
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.01
