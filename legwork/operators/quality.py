"""Warn-only data quality rules.

A rule is a named predicate. A row passes only if it evaluates to true, so NULL counts as a failure.
Metrics, failure reasons and the quarantine filter share the same rules to stay consistent.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit

from legwork.functions.text import concat_matching_names

Rules = Mapping[str, Column]


def expect_present(*columns: str) -> Column:
    """Check that none of the columns is NULL."""
    return ~reduce(or_, [isnull(name) for name in columns])


def expect_one_of(column: str, allowed_values: Sequence[str]) -> Column:
    """Check that the column is one of the allowed values. NULL fails."""
    return col(column).isin(*allowed_values)


def expect_order(start_col: str, end_col: str) -> Column:
    """Check that `end_col` is strictly after `start_col`. NULLs pass; another rule covers them."""
    return coalesce(col(end_col) > col(start_col), lit(True))


def expect_between(column: str, lower_bound: int, upper_bound: int) -> Column:
    """Check that the column is within the inclusive bounds. NULL passes."""
    return coalesce(col(column).between(lower_bound, upper_bound), lit(True))


def expect_flag(column: str) -> Column:
    """Check that the boolean column is true."""
    return col(column)


def fails(rule: Column) -> Column:
    """Return whether a row fails the rule. The result is never NULL."""
    return ~rule.eqNullSafe(True)


def fails_any(rules: Iterable[Column]) -> Column:
    """Return whether a row fails at least one rule. The result is never NULL."""
    return reduce(or_, map(fails, rules))


def failure_reasons(rules: Rules) -> Column:
    """Concatenate the names of a row's failed rules in rule order; empty string if all pass."""
    return concat_matching_names({name: fails(rule) for name, rule in rules.items()})


def failure_counts(rules: Rules) -> dict[str, Column]:
    """Map each rule name to an aggregate expression that counts its failing rows."""
    return {name: count_if(fails(rule)) for name, rule in rules.items()}


def compute_rule_metrics(
    df: DataFrame, rules: Rules, by: Sequence[str] = ()
) -> DataFrame:
    """Count `passed` and `failed` rows per group and `rule` in a single pass."""
    failure_aggs = [count.alias(name) for name, count in failure_counts(rules).items()]
    return (
        df.groupBy(*by)
        .agg(F.count("*").alias("_rows"), *failure_aggs)
        .unpivot([*by, "_rows"], list(rules), "rule", "failed")
        .select(*by, "rule", (col("_rows") - col("failed")).alias("passed"), "failed")
    )


def quarantine(df: DataFrame, rules: Rules, reasons_col: str) -> DataFrame:
    """Return each failing row once, with the names of all its failed rules in `reasons_col`."""
    return df.filter(fails_any(rules.values())).withColumn(
        reasons_col, failure_reasons(rules)
    )
