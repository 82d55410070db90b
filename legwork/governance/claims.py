"""Validate column descriptions and reported metrics against the underlying flight legs."""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from legwork.functions.delays import ON_TIME_MINUTES
from legwork.functions.text import is_filled
from legwork.functions.times import month_start
from legwork.operators.columns import try_parse_timestamps
from legwork.operators.dedupe import dedupe_exact
from legwork.operators.sets import explode_variants
from legwork.plans.gold import apply_business_rules
from legwork.plans.schema import (
    DELAY_METRICS,
    SOURCE_FILE,
    INGESTED_AT,
    LEG_KEY,
    MONTH,
    TIME_COLUMNS,
)


class DataQualityRule(NamedTuple):
    """A row-level rule: every row matching `covers` must satisfy `requires`."""

    covers: Column
    requires: Column


def get_wide_table_rules() -> dict[str, DataQualityRule]:
    """Return the data quality rules implied by the wide table's column descriptions."""
    all_rows = lit(True)
    endpoints = ("origem", "destino")
    name_cols = ["nome_companhia", "descricao_di", "descricao_tipo_linha"]
    name_cols += [f"nome_aeroporto_{endpoint}" for endpoint in endpoints]
    is_cancelled = col("voo_cancelado")
    is_out_of_range = col("atraso_fora_de_faixa")
    origin_in_brazil, dest_in_brazil = (
        col(f"pais_{endpoint}").eqNullSafe("Brasil") for endpoint in endpoints
    )
    has_origin_city, has_dest_city = (
        is_filled(f"municipio_{endpoint}") for endpoint in endpoints
    )
    scope = col("escopo_voo")
    has_countries = isnotnull("pais_origem") & isnotnull("pais_destino")
    return {
        "every_leg_has_month": DataQualityRule(all_rows, isnotnull(MONTH)),
        "every_code_has_name": DataQualityRule(
            all_rows, reduce(and_, map(is_filled, name_cols))
        ),
        "cancelled_has_no_actual_times": DataQualityRule(
            is_cancelled, isnull("partida_real") & isnull("chegada_real")
        ),
        "out_of_range_has_no_metrics": DataQualityRule(
            is_out_of_range, reduce(and_, map(isnull, DELAY_METRICS))
        ),
        "null_delay_is_explained": DataQualityRule(
            isnull("atraso_partida_min"),
            is_cancelled | is_out_of_range | isnull("partida_prevista"),
        ),
        "only_foreign_airports_lack_town": DataQualityRule(
            origin_in_brazil | dest_in_brazil,
            (~origin_in_brazil | has_origin_city) & (~dest_in_brazil | has_dest_city),
        ),
        "scope_matches_countries": DataQualityRule(
            scope.isin("Domestico", "Internacional") & has_countries,
            (scope == "Domestico") == (origin_in_brazil & dest_in_brazil),
        ),
    }


def evaluate_rules(df: DataFrame, rules: Mapping[str, DataQualityRule]) -> DataFrame:
    """Evaluate all rules in a single scan.

    Return one row per rule (`claim`) with the number of rows checked (`covered`), the number of
    violations (`counterexamples`) and whether it passed (`holds`).
    """

    def build_result_columns(name: str, rule: DataQualityRule) -> dict[str, Column]:
        violation_count = count_if(rule.covers & ~rule.requires.eqNullSafe(True))
        return {
            "claim": lit(name),
            "covered": count_if(rule.covers),
            "counterexamples": violation_count,
            "holds": violation_count == 0,
        }

    return df.agg(
        explode_variants(
            build_result_columns(name, rule) for name, rule in rules.items()
        )
    )


def metric_provenance(raw_df: DataFrame, threshold: int = ON_TIME_MINUTES) -> DataFrame:
    """Compute each source file's contribution to each carrier's monthly metrics.

    A leg is attributed to the first file it was ingested from, so totals reconcile with the fact
    table. Duplicates count only toward their own files' `raw_rows` and `duplicates_removed`.
    """
    group_keys = (MONTH, "icao_empresa", SOURCE_FILE)
    parsed_df = try_parse_timestamps(
        raw_df.select(*LEG_KEY, INGESTED_AT, SOURCE_FILE), TIME_COLUMNS
    )
    raw_counts_df = (
        parsed_df.withColumn(MONTH, month_start(col("partida_prevista")))
        .groupBy(*group_keys)
        .agg(F.max(INGESTED_AT).alias("ingerido_em"), count("*").alias("raw_rows"))
    )
    delay = when(col("voo_realizado"), col("atraso_partida_min"))
    metrics = {
        "legs": count("*"),
        "cancelled": count_if("voo_cancelado"),
        "masked": count_if("atraso_fora_de_faixa"),
        "rated": count(delay),
        "on_time": count_if(col("voo_realizado") & col("partida_pontual")),
        "delay_minutes": F.sum(delay),
    }
    metrics_df = (
        apply_business_rules(
            dedupe_exact(parsed_df, LEG_KEY, [INGESTED_AT, SOURCE_FILE]), threshold
        )
        .groupBy(*group_keys)
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    totals = {name: zeroifnull(F.sum(name)) for name in ("raw_rows", *metrics)}
    return (
        raw_counts_df.unionByName(metrics_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.max("ingerido_em").alias("ingerido_em"),
            totals["raw_rows"].alias("raw_rows"),
            (totals["raw_rows"] - totals["legs"]).alias("duplicates_removed"),
            *[totals[name].alias(name) for name in metrics],
        )
    )
