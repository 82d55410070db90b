"""Reports on delay, punctuality and cancellations, computed directly from the raw legs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from legwork.analytics import carriers, network, recovery, timeline
from legwork.queries.inputs import Inputs


def delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay and punctuality by hour of day."""
    return timeline.delay_by_hour(Inputs(spark, data_dir).legs())


def delay_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delay metrics with seven-day rolling departure punctuality."""
    return timeline.delay_trend_daily(Inputs(spark, data_dir).legs())


def delay_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly delay metrics."""
    return timeline.delay_trend_monthly(Inputs(spark, data_dir).legs())


def punctuality_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance by scope, weekday and hour with all subtotals, for dashboards."""
    return timeline.punctuality_cube(Inputs(spark, data_dir).legs())


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare carriers by punctuality, mean delay and cancellation rate."""
    inputs = Inputs(spark, data_dir)
    return carriers.carrier_performance(inputs.legs(), inputs.carriers())


def scope_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare domestic and international flights."""
    return carriers.scope_comparison(Inputs(spark, data_dir).legs())


def operation_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regular, extra, charter and other legs across passenger and cargo services."""
    inputs = Inputs(spark, data_dir)
    return carriers.operation_type_performance(inputs.legs(), inputs.codes())


def punctuality_by_threshold(
    spark: SparkSession, data_dir: str, thresholds: Sequence[int] = (15, 30)
) -> DataFrame:
    """Compute each carrier's punctuality at each of the given on-time thresholds."""
    return carriers.punctuality_by_threshold(Inputs(spark, data_dir).legs(), thresholds)


def carrier_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by punctuality each month and include their previous month's rank."""
    return carriers.carrier_monthly_ranking(Inputs(spark, data_dir).legs())


def carrier_adjusted_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's observed and expected lateness, given its airport and hour mix."""
    return carriers.carrier_adjusted_lateness(Inputs(spark, data_dir).legs())


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper-percentile arrival delay per carrier, since means hide the tail."""
    return carriers.delay_percentiles(Inputs(spark, data_dir).legs())


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance by directed route."""
    inputs = Inputs(spark, data_dir)
    return network.route_performance(inputs.legs(), inputs.airports())


def state_flow_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and punctuality for state-to-state and international flows."""
    inputs = Inputs(spark, data_dir)
    return network.state_flow_performance(inputs.legs(), inputs.airports())


def airport_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's traffic and punctuality, as origin and as destination."""
    inputs = Inputs(spark, data_dir)
    return network.airport_performance(inputs.legs(), inputs.airports())


def critical_hours_by_airport(
    spark: SparkSession, data_dir: str, hours: int = 3
) -> DataFrame:
    """Return the hours of the day with the most late departures at each airport."""
    return network.critical_hours_by_airport(Inputs(spark, data_dir).legs(), hours)


def approx_top_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.2% of all late departures."""
    routes = network.top_late_routes(Inputs(spark, data_dir).legs())
    return routes.withColumnRenamed("late", "approx_late")


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct flights departing each airport, by month and overall."""
    return network.estimate_distinct_flights(Inputs(spark, data_dir).timed_flights())


def recovery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether legs that recover time in flight arrive on time."""
    return recovery.recovery_outcomes(Inputs(spark, data_dir).legs())


def recovery_by_flight_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the time recovered after late departures by scheduled flight duration."""
    return recovery.recovery_by_flight_length(Inputs(spark, data_dir).legs())


def delay_cascade_between_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how arrival delay propagates to the next leg of the same flight over the day."""
    return recovery.delay_cascade(Inputs(spark, data_dir).legs())
