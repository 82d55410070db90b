"""Diagnostic reports that locate missing values, duplicates and unregistered codes."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    month,
    regexp_replace,
    struct,
    when,
    xxhash64,
    year,
)

from legwork.functions.delays import out_of_range
from legwork.functions.text import concat_matching_names
from legwork.functions.times import lenient_timestamp
from legwork.operators.changes import compare_by_key
from legwork.operators.columns import filter_by_key_values, replace_sentinels_with_null
from legwork.operators.dedupe import (
    count_rows_per_key,
    distinct_keys,
    preferred_per_key,
)
from legwork.operators.joins import join_lookup
from legwork.operators.profiling import cast_success, earliest_k, raw_profile
from legwork.operators.quality import fails, fails_any
from legwork.operators.sets import explode_variants, union_summaries
from legwork.plans import tables
from legwork.plans.quality import (
    REASONS,
    add_registry_flags,
    leg_rules,
    rules_by_category,
)
from legwork.plans.schema import (
    ACTIVE,
    AIRPORTS,
    COPIES,
    DELAY_METRICS,
    DELAY_COLUMNS,
    SOURCE_FILE,
    INGESTED_AT,
    LEG_KEY,
    TIME_COLUMNS,
)
from legwork.plans.silver import TypedTables, with_delays
from legwork.sources.frames import materialize

# Sentinel values the source uses for a missing timestamp and a missing justification.
PLACEHOLDERS = ("null", "N/A")


def profile_raw_timestamps(raw_df: DataFrame) -> DataFrame:
    """Count NULLs, "null" strings and fractional seconds in raw departure times before casting."""
    scheduled = col("partida_prevista")
    actual = col("partida_real")
    conditions = {
        "partida_real_null_de_verdade": actual.isNull(),
        "partida_real_string_null": actual == "null",
        "partida_prevista_string_null": scheduled == "null",
        "com_fracao_de_segundo": scheduled.contains("."),
    }
    return raw_profile(raw_df, conditions)


def cast_success_counts(flights: DataFrame) -> DataFrame:
    """Count the timestamps and delay metrics that are non-NULL after casting."""
    aliases = {name: f"{name}_ok" for name in TIME_COLUMNS}
    aliases["atraso_partida_min"] = "atraso_partida_ok"
    aliases["minutos_recuperados"] = "minutos_recuperados_ok"
    return cast_success(flights, aliases)


def find_unparseable_timestamps(raw_df: DataFrame) -> DataFrame:
    """Count raw timestamps that parse to NULL, per column and `shape` (digits replaced with 9).

    A new source format appears as a new shape, with an `example` and the first file containing it.
    """
    raw_value = col("text")
    return (
        raw_df.unpivot([SOURCE_FILE], list(TIME_COLUMNS), "time_column", "text")
        .filter(lenient_timestamp(raw_value).isNull())
        .groupBy("time_column", regexp_replace(raw_value, "[0-9]", "9").alias("shape"))
        .agg(
            F.count("*").alias("leg_rows"),
            F.min(raw_value).alias("example"),
            F.min(SOURCE_FILE).alias("first_file"),
        )
    )


def reporting_lag(flights: DataFrame) -> DataFrame:
    """Count each file's scheduled rows by calendar months from scheduled departure to ingestion.

    Shows how long late-arriving data affects a month's figures and how far back a new file goes.
    """
    ingest_month, scheduled_month = (
        year(c) * 12 + month(c) for c in (INGESTED_AT, "partida_prevista")
    )
    count = col("leg_rows")
    return (
        flights.groupBy(
            SOURCE_FILE, (ingest_month - scheduled_month).alias("months_later")
        )
        .agg(F.count("partida_prevista").alias("leg_rows"))
        .filter(count > 0)
        .withColumn(
            "share_of_file", count / F.sum(count).over(Window.partitionBy(SOURCE_FILE))
        )
    )


def earliest_scheduled_legs(flights: DataFrame, k: int = 5) -> DataFrame:
    """Preview the first `k` silver rows ordered by scheduled departure, NULLs first."""
    schedule_cols = (
        "partida_prevista",
        "partida_prevista_data",
        "partida_prevista_hora",
    )
    preview_cols = (
        "icao_empresa",
        "numero_voo",
        *AIRPORTS,
        *schedule_cols,
        *DELAY_METRICS,
        "situacao_voo",
    )
    return earliest_k(flights.select(*preview_cols), "partida_prevista", k)


def find_duplicate_legs(flights: DataFrame) -> DataFrame:
    """Find duplicate legs in silver, with the earliest record's source file and ingestion time.

    Duplicates are rare, so the first pass shuffles only a hash of each key. Rows with a repeated
    hash are then grouped by the full key, so hash collisions do not affect the result.
    """
    hashed_df = flights.withColumn("_hash", xxhash64(*LEG_KEY))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df = join_lookup(hashed_df, duplicate_hashes.rows, ["_hash"], "inner")
    file_counts_df = candidates_df.groupBy(*LEG_KEY, SOURCE_FILE).agg(
        F.count("*").alias("copies"), F.min(INGESTED_AT).alias(INGESTED_AT)
    )
    earliest_record = F.min(struct(INGESTED_AT, SOURCE_FILE))
    return (
        file_counts_df.groupBy(*LEG_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("files"),
            earliest_record[SOURCE_FILE].alias("kept_file"),
            earliest_record[INGESTED_AT].alias("kept_ingested_at"),
        )
        .filter("copies > 1")
    )


def count_failure_combinations(flagged_df: DataFrame) -> DataFrame:
    """Count rows per combination of failed rules, with each one's share of all failing rows."""
    rules = leg_rules()
    failure_flags = {name: col(name) for name in rules}
    failed_rule_count = sum(flag.cast("int") for flag in failure_flags.values())
    combinations_df = (
        flagged_df.select(*[fails(rule).alias(name) for name, rule in rules.items()])
        .groupBy(*rules)
        .agg(count_if(failed_rule_count > 0).alias("leg_rows"))
        .filter("leg_rows > 0")
    )
    return combinations_df.select(
        concat_matching_names(failure_flags).alias(REASONS),
        failed_rule_count.alias("rules_failed"),
        "leg_rows",
        (col("leg_rows") / combinations_df.agg(F.sum("leg_rows")).scalar()).alias(
            "share"
        ),
    )


def carrier_scorecard(flagged_df: DataFrame) -> DataFrame:
    """Count failing rows per file and carrier, by rule category and overall."""
    category_failures = {
        name: fails_any(rules.values()) for name, rules in rules_by_category().items()
    }
    failure_conditions = {
        **category_failures,
        "quarantined": fails_any(leg_rules().values()),
    }
    return (
        flagged_df.groupBy(SOURCE_FILE, "icao_empresa")
        .agg(
            F.count("*").alias("leg_rows"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .withColumn("quarantine_rate", col("quarantined") / col("leg_rows"))
    )


def decision_summary(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Summarize how gold handles each type of quality issue, with silver and fact row counts."""
    legs = add_registry_flags(
        with_delays(count_rows_per_key(flights, LEG_KEY, COPIES)), airports, carriers
    )
    has_registered_airports = col("origem_no_cadastro") & col("destino_no_cadastro")
    issues = [
        ("unregistered_airport", "kept", ~has_registered_airports),
        (
            "no_schedule",
            "kept",
            isnull("partida_prevista") | isnull("chegada_prevista"),
        ),
        (
            "implausible_delay",
            "masked",
            out_of_range([col(name) for name in DELAY_COLUMNS]),
        ),
        ("unregistered_carrier", "kept", ~col("empresa_no_cadastro")),
    ]
    rows_per_leg = col(COPIES)
    counts = [
        (category, decision, F.sum(when(condition, rows_per_leg)), count_if(condition))
        for category, decision, condition in issues
    ]
    counts.append(
        ("exact_duplicate", "removed", F.sum(rows_per_leg - 1), lit(0).cast("bigint"))
    )
    return legs.agg(
        explode_variants(
            {
                "category": lit(category),
                "decision": lit(decision),
                "silver_rows": coalesce(silver_count, lit(0)),
                "fact_rows": fact_count,
            }
            for category, decision, silver_count, fact_count in counts
        )
    )


def find_unregistered_codes(silver_tables: TypedTables) -> DataFrame:
    """Find leg codes missing from the reference tables, with row count and first and last file."""
    registries = _registries_by_column(silver_tables.airports, silver_tables.carriers)
    known_codes = {
        name: distinct_keys(df, "icao").toDF("code") for name, df in registries.items()
    }
    for domain in ("codigo_di", "codigo_tipo_linha"):
        domain_codes_df = filter_by_key_values(silver_tables.codes, "dominio", [domain])
        known_codes[domain] = distinct_keys(domain_codes_df, "codigo").toDF("code")
    return (
        _count_code_usage(silver_tables.flights, known_codes, SOURCE_FILE)
        .join(
            union_summaries(known_codes, "leg_column"), ["leg_column", "code"], "anti"
        )
        .groupBy("leg_column", "code")
        .agg(
            F.sum("leg_rows").alias("leg_rows"),
            F.min(SOURCE_FILE).alias("first_file"),
            F.max(SOURCE_FILE).alias("last_file"),
        )
    )


def fanout_risk(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Find duplicate registry codes and count the extra rows they would add in a join to legs."""
    codes = {
        name: df.select("icao")
        for name, df in _registries_by_column(airports, carriers).items()
    }
    join_keys = ["leg_column", "icao"]
    registry_counts_df = count_rows_per_key(
        union_summaries(codes, "leg_column"), join_keys, "registry_rows"
    )
    leg_counts_df = _count_code_usage(flights, codes).withColumnRenamed("code", "icao")
    return (
        registry_counts_df.filter("icao != '' AND registry_rows > 1")
        .join(leg_counts_df, join_keys, "left")
        .fillna({"leg_rows": 0})
        .withColumn("extra_rows", col("leg_rows") * (col("registry_rows") - 1))
    )


def carrier_changes(
    old_df: DataFrame, new_df: DataFrame, flights: DataFrame
) -> DataFrame:
    """Find carriers whose preferred record differs between snapshots, with their leg row counts."""
    attributes = ["razao_social", "situacao"]

    def deduplicate_carriers(snapshot_df: DataFrame) -> DataFrame:
        cleaned_df = replace_sentinels_with_null(
            snapshot_df.select("icao", *attributes), dict.fromkeys(attributes, "")
        )
        return preferred_per_key(
            cleaned_df, "icao", col("situacao") == ACTIVE, attributes
        )

    leg_counts_df = count_rows_per_key(flights, ["icao_empresa"], "leg_rows").toDF(
        "icao", "leg_rows"
    )
    return (
        compare_by_key(
            deduplicate_carriers(old_df),
            deduplicate_carriers(new_df),
            "icao",
            attributes,
        )
        .filter("change_type != 'unchanged'")
        .join(leg_counts_df, "icao", "left")
        .selectExpr(
            "icao",
            "change_type",
            "old.razao_social AS old_name",
            "new.razao_social AS new_name",
            "old.situacao AS old_status",
            "new.situacao AS new_status",
            "coalesce(leg_rows, 0) AS leg_rows",
        )
    )


def registry_lookup(
    airports: DataFrame,
    carrier_tables: Mapping[str, DataFrame],
    airport_codes: Collection[str],
    carrier_codes: Collection[str],
) -> DataFrame:
    """Return raw registry rows matching the codes, including duplicates, labelled by table."""
    matches = {
        tables.BRONZE_AIRPORTS.name: filter_by_key_values(
            airports, "icao", airport_codes
        ).selectExpr("icao", "nome", "municipio AS cidade", "uf", "situacao")
    }
    for name, carriers in carrier_tables.items():
        matches[name] = filter_by_key_values(
            carriers, "icao", carrier_codes
        ).selectExpr("icao", "razao_social AS nome", "cidade", "uf", "situacao")
    return union_summaries(matches, "tabela")


def _registries_by_column(
    airports: DataFrame, carriers: DataFrame
) -> dict[str, DataFrame]:
    """Map each ICAO code column of a leg to the registry it references."""
    return {"icao_empresa": carriers, **dict.fromkeys(AIRPORTS, airports)}


def _count_code_usage(
    flights: DataFrame, columns: Collection[str], *by: str
) -> DataFrame:
    """Count rows per `leg_column`, `code` and `by`, covering several columns in a single scan."""
    unpivoted_df = flights.unpivot(list(by), list(columns), "leg_column", "code")
    return count_rows_per_key(unpivoted_df, ["leg_column", "code", *by], "leg_rows")
