"""Row-preserving projections and key filters."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from legwork.functions.text import is_filled, quoted
from legwork.functions.times import (
    clock_time,
    lenient_timestamp,
    utc_now,
    timestamp_literal,
)


class MissingColumnsError(ValueError):
    """Raised when the input lacks required columns; `missing` lists all of them."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Missing columns: {', '.join(missing)}")
        self.missing = list(missing)


def rename_checked(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename only the mapped columns, in mapping order. Raise if any is missing."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*map(quoted, mapping)).toDF(*mapping.values())


def with_audit_timestamp(
    df: DataFrame, timestamp_col: str, timestamp: datetime | None = None
) -> DataFrame:
    """Add `timestamp_col` with the same UTC `timestamp` on every row, defaulting to now."""
    return df.withColumn(timestamp_col, timestamp_literal(timestamp or utc_now()))


def replace_sentinels_with_null(
    df: DataFrame, sentinels: Mapping[str, str]
) -> DataFrame:
    """Replace each column's missing-value sentinel with NULL. Matching is case-sensitive."""
    return df.withColumns(
        {name: nullif(name, lit(value)) for name, value in sentinels.items()}
    )


def try_parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as wall-clock timestamps; unparseable values become NULL."""
    return df.withColumns({name: lenient_timestamp(col(name)) for name in columns})


def split_date_time(
    df: DataFrame, columns: Collection[str], date_suffix: str, time_suffix: str
) -> DataFrame:
    """Insert a date column and an 'HH:mm' column directly after each given timestamp column."""
    projection: list[Column | str] = []
    for name in df.columns:
        projection.append(name)
        if name in columns:
            timestamp = col(name)
            projection.append(timestamp.cast("date").alias(name + date_suffix))
            projection.append(clock_time(timestamp).alias(name + time_suffix))
    return df.select(*projection)


def mask_metrics(df: DataFrame, flag_col: str, metrics: Sequence[str]) -> DataFrame:
    """Set the metrics to NULL on flagged rows. The rows are kept, so row counts are unaffected."""
    is_valid = ~col(flag_col)
    return df.withColumns({name: when(is_valid, col(name)) for name in metrics})


def filter_nonblank_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the rows in which no key is NULL or empty."""
    for key in keys:
        df = df.filter(is_filled(key))
    return df


def filter_by_key_values(df: DataFrame, key: str, values: Collection[str]) -> DataFrame:
    """Return the rows whose key is in `values`."""
    return df.filter(col(key).isin(*values))
