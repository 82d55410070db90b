"""Tests that compare approximate counts with exact counts."""

import pytest

from legwork.queries import punctuality, punctuality_sql, quality, quality_sql
from tests.oracle import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _estimation_errors(approx_df, exact_sql, data_dir):
    """Return (absolute error, exact value) pairs for the last column; other columns must match."""
    estimated = {tuple(row[:-1]): row[-1] for row in approx_df.collect()}
    exact_rows = [
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    ]
    exact = {row[:-1]: row[-1] for row in exact_rows}
    assert estimated.keys() == exact.keys()
    return [
        (abs(estimated[key] - exact_count), exact_count)
        for key, exact_count in exact.items()
    ]


def test_approx_column_profile_is_within_tolerance(spark, data_dir):
    profile_df = quality.approx_column_profile(spark, data_dir)
    errors = _estimation_errors(profile_df, quality_sql.EXACT_COLUMN_PROFILE, data_dir)
    assert all(error <= max(2, 0.06 * exact_count) for error, exact_count in errors)


def test_approx_distinct_flights_is_within_tolerance(spark, data_dir):
    flights_df = punctuality.approx_distinct_flights(spark, data_dir)
    errors = _estimation_errors(
        flights_df, punctuality_sql.EXACT_DISTINCT_FLIGHTS, data_dir
    )
    assert all(error <= max(2, 0.05 * exact_count) for error, exact_count in errors)
