"""Models that train on the legs scheduled before `cutoff` and score the rest as a holdout set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from legwork.models import airport_profiles, forecasts
from legwork.queries.inputs import Inputs
from legwork.sources.warehouse import Warehouse

CUTOFF = datetime(2026, 5, 1)


def late_departure_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict each holdout leg's risk of a late departure from schedule features only."""
    legs = Inputs(spark, data_dir).legs()
    warehouse = Warehouse(spark, output_dir)
    return forecasts.publish_risk(warehouse, legs, forecasts.LATE_DEPARTURE, cutoff)


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict each holdout leg's cancellation risk from schedule features only."""
    legs = Inputs(spark, data_dir).legs()
    warehouse = Warehouse(spark, output_dir)
    return forecasts.publish_risk(warehouse, legs, forecasts.CANCELLATION, cutoff)


def arrival_delay_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict each holdout leg's arrival delay from the features known at departure."""
    legs = Inputs(spark, data_dir).legs()
    warehouse = Warehouse(spark, output_dir)
    return forecasts.publish_arrival_delay(warehouse, legs, cutoff)


def airport_delay_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters based on their late-departure rates by time of day."""
    profiles = airport_profiles.build_delay_profiles(Inputs(spark, data_dir).legs())
    return airport_profiles.cluster_profiles(profiles)
