from datetime import datetime

import pytest
from pyspark.sql.functions import col

from legwork.functions import delays, text, times
from legwork.plans.gold import WEEKDAYS
from legwork.sources.frames import create_literal_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that evaluates a column function on a single row of values."""

    def run(function, *values, dtype="string"):
        schema = ", ".join(f"c{index} {dtype}" for index in range(len(values)))
        df = create_literal_df(spark, [values], schema)
        return df.select(function(*map(col, df.columns))).first()[0]

    return run


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("2026-03-04 05:06:07", datetime(2026, 3, 4, 5, 6, 7)),
        ("2026-03-04 05:06:07.999999999", datetime(2026, 3, 4, 5, 6, 7, 999999)),
        ("2026-03-08 02:30:00", datetime(2026, 3, 8, 2, 30)),
        ("2026-02-30 10:15:00", None),
        ("2025-12-07 27:40:00", None),
        ("0000-00-00 00:00:00", None),
        ("04/03/2026 05:06", None),
        ("1430", None),
        ("null", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_timestamp(evaluate, written, expected):
    assert evaluate(times.lenient_timestamp, written) == expected


@pytest.mark.parametrize(
    ("scheduled", "actual", "expected"),
    [
        ("2026-01-01 10:00:50", "2026-01-01 10:01:10", 0),
        ("2026-01-01 10:01:30", "2026-01-01 10:00:00", -1),
        ("2026-01-01 10:00:00.1", "2026-01-01 10:16:00", 15),
        ("2026-03-08 02:30:00", "2026-03-08 03:10:00", 40),
        ("2026-01-01 10:00:00", "9999-12-31 00:00:00", 2**31 - 1),
        ("2026-01-01 10:00:00", None, None),
    ],
)
def test_delay_is_truncated_to_wall_clock_minutes(
    evaluate, scheduled, actual, expected
):
    def compute_delay(*raw_timestamps):
        return delays.delay_minutes(*map(times.lenient_timestamp, raw_timestamps))

    assert evaluate(compute_delay, scheduled, actual) == expected


def test_minutes_recovered(evaluate):
    assert evaluate(delays.minutes_recovered, 40, 20, dtype="int") == 20
    assert evaluate(delays.minutes_recovered, 40, None, dtype="int") is None
    assert evaluate(delays.minutes_recovered, 2**31 - 1, -5, dtype="int") == 2**31 - 1


@pytest.mark.parametrize(
    ("pair", "expected"),
    [
        ((-120, 1440), False),
        ((-121, 0), True),
        ((None, 1441), True),
        ((None, None), False),
    ],
)
def test_out_of_range_is_never_null(evaluate, pair, expected):
    assert (
        evaluate(
            lambda *delay_cols: delays.out_of_range(delay_cols), *pair, dtype="int"
        )
        is expected
    )


@pytest.mark.parametrize(("delay", "expected"), [(15, True), (16, False), (None, None)])
def test_on_time(evaluate, delay, expected):
    assert evaluate(delays.on_time, delay, dtype="int") is expected


def test_calendar_functions_ignore_session_time_zone(evaluate):
    dst_gap_timestamp = datetime(2026, 3, 8, 2, 5)

    def get_weekday_name(timestamp):
        return times.weekday_name(timestamp, WEEKDAYS)

    expected = {
        times.clock_time: "02:05",
        times.month_start: datetime(2026, 3, 1),
        times.month_label: "2026-03",
        get_weekday_name: "domingo",
    }
    for function, value in expected.items():
        assert evaluate(function, dst_gap_timestamp, dtype="timestamp_ntz") == value
        assert evaluate(function, None, dtype="timestamp_ntz") is None


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("193,5", 193.5),
        ("-2,0", -2),
        ("77.5", 77.5),
        ("1.234,5", None),
        ("NaN", None),
        ("", None),
    ],
)
def test_decimal_comma(evaluate, written, expected):
    assert evaluate(text.decimal_comma, written) == expected


def test_fallback_and_route_labels(evaluate):
    def build_label(name, code):
        return text.fallback_label(name, code, "Unknown")

    assert evaluate(build_label, "", "X") == ""
    assert evaluate(build_label, None, "X") == "Unknown (X)"
    assert evaluate(build_label, None, None) is None
    assert evaluate(text.route_label, "A", "") == "A - "
    assert evaluate(text.route_label, "A", None) is None


def test_classification_requires_exact_code_or_prefix_match(evaluate):
    def classify_scope(code):
        return text.classify_codes(code, {"home": ["N", "C"]}, "other")

    def classify_country(code):
        return text.classify_prefix(code, "SB|SD", "yes", "no")

    assert [evaluate(classify_scope, code) for code in ("C", "n", None)] == [
        "home",
        "other",
        "other",
    ]
    assert [evaluate(classify_country, code) for code in ("SDAA", "XSDA", "sbaa")] == [
        "yes",
        "no",
        "no",
    ]
