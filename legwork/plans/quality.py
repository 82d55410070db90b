"""The nine data quality rules for legs. They report failures and reasons without dropping rows."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame

from legwork.functions.delays import PLAUSIBLE_DELAY_RANGE
from legwork.operators.columns import with_audit_timestamp
from legwork.operators.joins import add_reference_flags
from legwork.operators.quality import (
    expect_between,
    expect_flag,
    expect_one_of,
    expect_order,
    expect_present,
    failure_counts,
    quarantine,
)
from legwork.plans import tables
from legwork.plans.schema import CANCELLED, PERFORMED, QUARANTINED_AT
from legwork.session import run_concurrently
from legwork.sources.frames import create_literal_df
from legwork.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

REASONS = "motivos_quarentena"
QUALITY_SOURCES = (
    tables.SILVER_FLIGHTS,
    tables.SILVER_AIRPORTS,
    tables.SILVER_CARRIERS,
)


def add_registry_flags(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Flag whether each leg's origin, destination and carrier exist in the registries."""
    flags = {
        "origem_no_cadastro": ("icao_origem", airports),
        "destino_no_cadastro": ("icao_destino", airports),
        "empresa_no_cadastro": ("icao_empresa", carriers),
    }
    return add_reference_flags(flights, flags, registry_key="icao")


def rules_by_category() -> dict[str, dict[str, Column]]:
    """Return the rules for legs with registry flags, grouped by failure category."""
    return {
        "incomplete": {
            "horarios_previstos_presentes": expect_present(
                "partida_prevista", "chegada_prevista"
            ),
            "situacao_voo_conhecida": expect_one_of(
                "situacao_voo", [PERFORMED, CANCELLED]
            ),
        },
        "misordered": {
            "chegada_prevista_depois_da_partida_prevista": expect_order(
                "partida_prevista", "chegada_prevista"
            ),
            "chegada_real_depois_da_partida_real": expect_order(
                "partida_real", "chegada_real"
            ),
        },
        "implausible": {
            "atraso_partida_plausivel": expect_between(
                "atraso_partida_min", *PLAUSIBLE_DELAY_RANGE
            ),
            "atraso_chegada_plausivel": expect_between(
                "atraso_chegada_min", *PLAUSIBLE_DELAY_RANGE
            ),
        },
        "unregistered": {
            "empresa_no_cadastro_anac": expect_flag("empresa_no_cadastro"),
            "aeroporto_origem_no_cadastro_anac": expect_flag("origem_no_cadastro"),
            "aeroporto_destino_no_cadastro_anac": expect_flag("destino_no_cadastro"),
        },
    }


def leg_rules() -> dict[str, Column]:
    """Return all nine rules in the order that failure reasons are listed."""
    return {
        name: rule
        for rules in rules_by_category().values()
        for name, rule in rules.items()
    }


def quarantined_flights(flagged_legs: DataFrame) -> DataFrame:
    """Return each failing leg with all its failure reasons and a quarantine timestamp."""
    return with_audit_timestamp(
        quarantine(flagged_legs, leg_rules(), REASONS), QUARANTINED_AT
    )


def record_metrics(
    warehouse: Warehouse, metrics: Iterable[tuple[str, int, int]]
) -> DataFrame:
    """Append one run's (`rule`, `passed`, `failed`) rows to the metrics table and return them."""
    rows = create_literal_df(
        warehouse.spark, metrics, "rule string, passed bigint, failed bigint"
    )
    timestamped = with_audit_timestamp(rows.coalesce(1), "measured_at")
    warehouse.append(warehouse.write(tables.RULE_METRICS, timestamped), QUALITY_SOURCES)
    return rows


def publish_quarantine(
    warehouse: Warehouse, flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> None:
    """Validate the typed legs, replace the quarantine table and record per-rule metrics.

    Every failing row goes to the quarantine table, so failures are counted during that write.
    """
    failed_legs = quarantined_flights(add_registry_flags(flights, airports, carriers))
    write = partial(
        warehouse.write, tables.QUARANTINE, failed_legs, **failure_counts(leg_rules())
    )
    staged, row_count = run_concurrently(warehouse.spark, [write, flights.count])
    logger.info(
        "%d of %d legs fail a quality rule: %s", staged.rows, row_count, staged.metrics
    )
    record_metrics(
        warehouse, [(rule, row_count - n, n) for rule, n in staged.metrics.items()]
    )
    warehouse.replace(staged, QUALITY_SOURCES)
