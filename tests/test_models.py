"""Evaluate the models on a holdout set of later months."""

import math

import pytest
from pyspark.ml import PipelineModel

from legwork.models import airport_profiles, forecasts
from legwork.plans import gold, tables
from legwork.queries import models, models_sql
from legwork.sources.frames import create_literal_df
from tests.builders import make_df, make_leg, collect_sorted_rows, write_tables
from tests.oracle import assert_matches_sql


def _roc_auc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def _read_model_metrics(warehouse):
    return dict(
        collect_sorted_rows(warehouse.read(tables.MODEL_METRICS), "metric", "value")
    )


@pytest.mark.parametrize(
    ("query", "outcomes", "least_area", "calibration"),
    [
        (models.late_departure_model, models_sql.LATE_DEPARTURE_OUTCOMES, 0.57, 0.04),
        (models.cancellation_risk_model, models_sql.CANCELLATION_OUTCOMES, 0.56, 0.012),
    ],
    ids=["late_departure", "cancellation"],
)
def test_risk_models_meet_auc_and_calibration_thresholds(
    spark, medium_dir, warehouse, query, outcomes, least_area, calibration
):
    scored_df = query(spark, medium_dir, warehouse.root)
    assert_matches_sql(scored_df.drop(scored_df.columns[-1]), outcomes, medium_dir)
    labels, probabilities = (
        column.to_pandas() for column in scored_df.toArrow().columns[-2:]
    )
    auc = _roc_auc(labels, probabilities)
    assert probabilities.between(0, 1).all()
    assert auc >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= calibration
    assert _read_model_metrics(warehouse)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_arrival_delay_model_beats_departure_delay_baseline(
    spark, medium_dir, warehouse
):
    scored_df = models.arrival_delay_model(spark, medium_dir, warehouse.root)
    outcomes_df = scored_df.drop("predicted_arr_delay")
    assert_matches_sql(outcomes_df, models_sql.ARRIVAL_DELAY_OUTCOMES, medium_dir)
    dep_delay, arr_delay, predicted = (
        column.to_pandas() for column in scored_df.toArrow().columns[-3:]
    )
    mae = (predicted - arr_delay).abs().mean()
    baseline_mae = (dep_delay - arr_delay).abs().mean()
    assert mae <= 0.97 * baseline_mae
    assert _read_model_metrics(warehouse) == pytest.approx(
        {"mean_absolute_error": mae, "baseline_absolute_error": baseline_mae}
    )


def test_models_meet_stricter_thresholds_on_large_dataset(spark, large_dir):
    def collect_last_columns(query, count):
        return [
            column.to_pandas()
            for column in query(spark, large_dir).toArrow().columns[-count:]
        ]

    assert _roc_auc(*collect_last_columns(models.late_departure_model, 2)) >= 0.62
    assert _roc_auc(*collect_last_columns(models.cancellation_risk_model, 2)) >= 0.63
    dep_delay, arr_delay, predicted = collect_last_columns(
        models.arrival_delay_model, 3
    )
    assert (predicted - arr_delay).abs().mean() <= 0.92 * (
        dep_delay - arr_delay
    ).abs().mean()


@pytest.mark.parametrize(
    ("query", "other_outcome"),
    [
        (models.late_departure_model, {"dep": 90, "arr": 90}),
        (
            models.cancellation_risk_model,
            {"dep": None, "arr": None, "situacao_voo": "CANCELADO"},
        ),
        (models.arrival_delay_model, {"arr": 90}),
    ],
    ids=["late_departure", "cancellation", "arrival_delay"],
)
@pytest.mark.parametrize("history", [0, 30])
def test_models_avoid_target_leakage_and_handle_unseen_codes(
    spark, tmp_path, query, other_outcome, history
):
    holdout_time = "2026-06-01 10:00:00"
    legs = [make_leg(dep=minutes, arr=minutes // 2) for minutes in range(history)]
    legs += [make_leg(holdout_time), make_leg(holdout_time, **other_outcome)]
    legs += [
        make_leg(
            holdout_time,
            numero_voo="odd",
            icao_empresa=None,
            icao_origem="NEW",
            icao_destino="",
        )
    ]
    scored_df = query(spark, write_tables(tmp_path, flight_legs=legs))
    (_, first_score), (_, second_score), (_, unseen_score) = collect_sorted_rows(
        scored_df, "numero_voo", scored_df.columns[-1]
    )
    assert first_score == second_score
    assert math.isfinite(unseen_score)


def test_saved_model_scores_legs_from_schedule_only(spark, odd_dir, warehouse):
    models.late_departure_model(spark, odd_dir, warehouse.root)
    model = PipelineModel.load(warehouse.read(tables.MODEL_METRICS).first().model_path)
    planned_df = gold.distinct_legs(
        make_df(spark, "flight_legs", [make_leg(dep=None, arr=None)])
    )
    schedule_df = planned_df.drop("partida_real", "chegada_real", "situacao_voo")
    assert (
        0
        < forecasts.score_risk(model, schedule_df, forecasts.LATE_DEPARTURE).first()[-1]
        < 1
    )


def test_clusters_explain_delay_profile_variance(spark, medium_dir):
    clustered_df = models.airport_delay_profile_clusters(spark, medium_dir)
    assert_matches_sql(
        clustered_df.drop("cluster_id"), models_sql.AIRPORT_DELAY_PROFILES, medium_dir
    )
    airports = clustered_df.toArrow().to_pandas()
    rates = airports[list(airport_profiles.HOUR_BANDS)]
    by_cluster = rates.groupby(airports.cluster_id)
    within_cluster_sse = ((rates - by_cluster.transform("mean")) ** 2).to_numpy().sum()
    assert set(airports.cluster_id) == {0, 1, 2, 3}
    assert within_cluster_sse <= 0.65 * ((rates - rates.mean()) ** 2).to_numpy().sum()
    assert by_cluster.mean().sum(axis=1).is_monotonic_increasing


@pytest.mark.parametrize(
    ("rates", "expected"),
    [
        ([], []),
        ([0.1], [0]),
        ([0.1] * 3, [0] * 3),
        ([0.1, 0.1, 0.5, 0.9], [0, 0, 1, 2]),
    ],
)
def test_identical_profiles_share_cluster_on_small_inputs(spark, rates, expected):
    schema = ", ".join(f"{band} double" for band in airport_profiles.HOUR_BANDS)
    profiles_df = create_literal_df(
        spark, [(rate, 0.2, 0.3, 0.4) for rate in rates], schema
    )
    assert [
        row[-1]
        for row in collect_sorted_rows(airport_profiles.cluster_profiles(profiles_df))
    ] == expected
