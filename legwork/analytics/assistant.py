"""Answer batches of natural-language questions from the wide table.

Questions are parsed by `readings`, then answered together from pre-aggregated leg metrics. Every
answer includes its parsed query. Questions that cannot be fully parsed are left unanswered.
"""

from datetime import date
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    bit_get,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
    month,
    row_number,
    size,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from legwork.analytics.readings import (
    COLUMN_FILTERS,
    INTENT_FIELDS,
    QUERY_FIELDS,
    parse_questions,
)
from legwork.operators.joins import join_lookup
from legwork.operators.sets import explode_variants, union_all
from legwork.plans.gold import WEEKDAYS
from legwork.plans.schema import MONTH
from legwork.plans.tables import WIDE_TABLE
from legwork.sources.frames import materialize

_DIMENSIONS = (
    *COLUMN_FILTERS,
    "rota_icao",
    "uf_origem",
    "hora_partida_prevista",
    MONTH,
    "partida_prevista_data",
)
_NAME_COLUMNS = {
    "icao_empresa": "nome_companhia",
    "icao_origem": "nome_aeroporto_origem",
    "icao_destino": "nome_aeroporto_destino",
    "rota_icao": "rota_municipios",
}
# Per-leg value of each measure, or NULL if the leg is excluded. Counts are summed, rates averaged.
_COUNT_MEASURES = {
    "legs": "1",
    "performed": "int(voo_realizado IS TRUE)",
    "cancelled": "int(voo_cancelado IS TRUE)",
    "late": "if(voo_realizado, int(NOT partida_pontual), NULL)",
}
_RATE_MEASURES = {
    "cancel_rate": _COUNT_MEASURES["cancelled"],
    "avg_dep_delay": "if(voo_realizado, atraso_partida_min, NULL)",
    "avg_arr_delay": "if(voo_realizado, atraso_chegada_min, NULL)",
    "dep_on_time_rate": "if(voo_realizado, int(partida_pontual), NULL)",
    "arr_on_time_rate": "if(voo_realizado, int(chegada_pontual), NULL)",
    "avg_recovered": "if(voo_realizado, minutos_recuperados, NULL)",
}
_MEASURES = _COUNT_MEASURES | _RATE_MEASURES

# Code filters are high-cardinality and used as join keys; category filters are low-cardinality.
_CODE_FILTERS = ("icao_empresa", "icao_origem", "icao_destino")
_CATEGORY_FILTERS = tuple(name for name in COLUMN_FILTERS if name not in _CODE_FILTERS)
_DAY = "partida_prevista_data"
# Pre-aggregation grains. A request uses the first that covers its columns, or else leg-level rows.
_GRAINS = (
    (*_CATEGORY_FILTERS, MONTH, _DAY, "hora_partida_prevista"),
    (*_CATEGORY_FILTERS, MONTH, _DAY, "icao_empresa"),
    (*_CATEGORY_FILTERS, MONTH, _DAY, "icao_origem", "uf_origem"),
    (*_CATEGORY_FILTERS, MONTH, _DAY, "icao_destino"),
    (*_CATEGORY_FILTERS, *_CODE_FILTERS, "uf_origem", "rota_icao"),
)


def answer_questions(
    questions: DataFrame,
    wide_df: DataFrame,
    examples: DataFrame | None = None,
    name_lookup: DataFrame | None = None,
    min_legs: int = 20,
) -> DataFrame:
    """Return each question with its parsed query and full ranking or series, one row per `place`.

    Each row has an `answer` (NULL for an overall aggregate), its `answer_name`, the measure's
    `value` and the number of contributing legs. Rates based on fewer than `min_legs` legs are
    flagged as `thin`. Ties are broken by `answer`. A question that cannot be parsed or matches no
    legs returns one row with a NULL `place`. `name_lookup` supplies the `kind`, `code` and `name`
    of registered carriers and airports, which may have no legs.
    """
    names_df, first_month = _get_names_and_year_start(wide_df)
    if name_lookup is not None:
        names_df = names_df.unionByName(name_lookup.withColumn("preference", lit(0)))
    parsed_df = parse_questions(questions, names_df, first_month, examples)
    queries_df = materialize(
        parsed_df.withColumn("_request", _hash_columns(*QUERY_FIELDS))
    ).rows
    requests_df = (
        queries_df.filter("understood").select("_request", *QUERY_FIELDS).distinct()
    )
    descriptions = _build_lookup_map(
        {name: lit(WIDE_TABLE.column_comments[name]) for name in _DIMENSIONS}
    )
    return (
        queries_df.withColumn("subject_meaning", descriptions[col("subject")])
        .join(
            _rank_answers(_compute_request_metrics(requests_df, wide_df), min_legs),
            "_request",
            "left",
        )
        .drop("_request")
    )


def build_name_lookup(carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Combine the carrier and airport registries into a name lookup for `answer_questions`."""
    return union_all(
        [
            carriers.selectExpr(
                "'carrier' AS kind", "icao AS code", "razao_social AS name"
            ),
            airports.selectExpr("'airport' AS kind", "icao AS code", "nome AS name"),
        ]
    )


def _get_names_and_year_start(wide_df: DataFrame) -> tuple[DataFrame, date]:
    """Return distinct codes and names, and the start of the 12-month window with the most legs."""
    kind_by_column = {
        "icao_empresa": "carrier",
        "icao_origem": "airport",
        "icao_destino": "airport",
    }
    entries = explode_variants(
        {"kind": lit(kind), "code": col(code_col), "name": col(_NAME_COLUMNS[code_col])}
        for code_col, kind in kind_by_column.items()
    )
    month_index = year(MONTH) * 12 + month(MONTH) - 1
    leg_counts = dict(
        wide_df.filter(month_index.isNotNull()).groupBy(month_index).count().collect()
    )
    start_index = max(
        sorted(leg_counts),
        key=lambda start: sum(leg_counts.get(start + n, 0) for n in range(12)),
        default=12,
    )
    names_df = wide_df.select(entries).distinct().withColumn("preference", lit(1))
    return names_df, date(start_index // 12, start_index % 12 + 1, 1)


def _compute_request_metrics(requests_df: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Compute the measure's `total` and the number of contributing legs per request and `answer`.

    Pre-aggregated rows are equi-joined to requests, once for each combination of code filters used
    at their grain. The remaining filters are applied before the final aggregation and its shuffle.
    """
    filter_bits = [
        isnotnull(name).cast("int") * 2**i for i, name in enumerate(_CODE_FILTERS)
    ]
    date_bounds = {name: col(name).cast("date") for name in ("date_from", "date_to")}
    planned_requests = materialize(
        requests_df.withColumns(
            {"used": sum(filter_bits), "grain": _select_grain(), **date_bounds}
        ),
        combinations=collect_set(col("grain") * 2 ** len(_CODE_FILTERS) + col("used")),
    )
    join_keys = {
        f"wanted_{i}": when(bit_get("used", lit(i)) == 1, col(name)).otherwise("")
        for i, name in enumerate(_CODE_FILTERS)
    }
    filter_aliases = {name: f"only_{name}" for name in _CATEGORY_FILTERS}
    lookup_df = (
        planned_requests.rows.withColumns(join_keys)
        .withColumnsRenamed(filter_aliases)
        .drop(*_CODE_FILTERS)
    )
    combinations = [
        divmod(packed, 2 ** len(_CODE_FILTERS))
        for packed in planned_requests.metrics["combinations"]
    ]
    totals_df = _aggregate_by_grain(wide_df, combinations or [(0, 0)]).withColumns(
        join_keys
    )

    def sum_requested_measure(suffix: str) -> Column:
        cases = [
            when(col("measure") == name, col(f"{name}_{suffix}")) for name in _MEASURES
        ]
        return F.sum(coalesce(*cases))

    metrics_df = (
        join_lookup(totals_df, lookup_df, ["grain", "used", *join_keys], "inner")
        .filter(
            " AND ".join(
                f"({alias} IS NULL OR {alias} = {name})"
                for name, alias in filter_aliases.items()
            )
        )
        .filter(f"date_from IS NULL OR {_DAY} >= date_from")
        .filter(f"date_to IS NULL OR {_DAY} <= date_to")
        .groupBy(
            "_request",
            _select_by_subject({name: name for name in _DIMENSIONS}).alias("answer"),
            _select_by_subject(_NAME_COLUMNS).alias("answer_name"),
        )
        .agg(
            sum_requested_measure("total").alias("total"),
            sum_requested_measure("legs").alias("based_on_legs"),
        )
    )
    enriched_df = join_lookup(
        metrics_df,
        planned_requests.rows.select("_request", *INTENT_FIELDS),
        ["_request"],
        "inner",
    )
    return enriched_df.filter("subject IS NULL OR answer != ''")


def _select_grain() -> Column:
    """Return the index of the first grain that covers a request, or `len(_GRAINS)` if none does."""
    date_col = when(coalesce("date_from", "date_to").isNotNull(), _DAY)
    filter_cols = [when(isnotnull(name), name) for name in COLUMN_FILTERS]
    required_cols = array_compact(array("subject", date_col, *filter_cols))
    matches = [
        size(array_except(required_cols, lit(list(columns)))) == 0
        for columns in _GRAINS
    ]
    return coalesce(
        *[when(is_match, i) for i, is_match in enumerate(matches)], lit(len(_GRAINS))
    )


def _measure_contributions() -> dict[str, Column]:
    """Build expressions for a leg's contribution to each measure's total and leg count."""
    return {
        f"{name}_{suffix}": expr(f"bigint({value})")
        for name, expression in _MEASURES.items()
        for suffix, value in {
            "total": expression,
            "legs": f"isnotnull({expression})",
        }.items()
    }


def _aggregate_by_grain(
    wide_df: DataFrame, combinations: list[tuple[int, int]]
) -> DataFrame:
    """Sum leg contributions at each requested `grain`, repeating rows per `used` filter bitmask."""
    contributions = _measure_contributions()
    legs = wide_df.withColumns(contributions).select(
        *_DIMENSIONS, *_NAME_COLUMNS.values(), *contributions
    )
    grain_dfs, masks_by_grain = [legs.limit(0)], {}
    for grain in sorted({grain for grain, _ in combinations}):
        grain_df = legs
        if grain < len(_GRAINS):
            name_cols = [
                _NAME_COLUMNS[column]
                for column in _GRAINS[grain]
                if column in _NAME_COLUMNS
            ]
            sums = [F.sum(name).alias(name) for name in contributions]
            grain_df = legs.groupBy(*_GRAINS[grain], *name_cols).agg(*sums)
        grain_dfs.append(grain_df.withColumn("grain", lit(grain)))
        masks_by_grain[grain] = lit(
            [mask for index, mask in combinations if index == grain]
        )
    filter_masks = coalesce(
        *[when(col("grain") == index, masks) for index, masks in masks_by_grain.items()]
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), grain_dfs
    )
    return combined_df.withColumn("used", explode(filter_masks))


def _rank_answers(metrics_df: DataFrame, min_legs: int) -> DataFrame:
    is_rate = col("measure").isin(*_RATE_MEASURES)
    subject = col("subject")
    value = when(is_rate, try_divide("total", "based_on_legs")).otherwise(
        zeroifnull("total")
    )
    rank_window = Window.partitionBy("_request").orderBy(
        _build_lookup_map({"highest": -value, "lowest": value})[
            col("direction")
        ].asc_nulls_last(),
        when(subject == "hora_partida_prevista", col("answer").try_cast("int")),
        when(
            subject == "dia_semana", array_position(lit(list(WEEKDAYS)), col("answer"))
        ),
        "answer",
    )
    return metrics_df.select(
        "_request",
        row_number().over(rank_window).alias("place"),
        "answer",
        "answer_name",
        value.alias("value"),
        "based_on_legs",
        (is_rate & (col("based_on_legs") < min_legs)).alias("thin"),
    )


def _select_by_subject(columns: dict[str, str]) -> Column:
    subject = col("subject")
    return coalesce(
        *[when(subject == k, col(v).cast("string")) for k, v in columns.items()]
    )


def _build_lookup_map(values: dict[str, Column]) -> Column:
    return create_map(*chain(*((lit(key), value) for key, value in values.items())))


def _hash_columns(*columns: str) -> Column:
    return xxhash64(to_json(struct(*columns)))
