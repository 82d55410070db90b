"""Audit comments and tags using catalog exports with one row per column or per tag."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from legwork.functions.text import is_filled
from legwork.governance.lineage import get_last_write_times
from legwork.operators.columns import filter_by_key_values
from legwork.operators.dedupe import count_rows_per_key
from legwork.operators.joins import join_lookup
from legwork.sources.catalog import Table

TABLE_KEY = ("table_catalog", "table_schema", "table_name")
GOVERNED_LAYERS = ("silver", "gold")

LAYER_TAG = "camada"
REQUIRED_TAGS = {
    "silver": (LAYER_TAG, "dominio", "fonte", "grao"),
    "gold": (LAYER_TAG, "dominio", "consumo", "grao", "padrao"),
}


def catalog_inventory(
    columns_df: DataFrame, tags_df: DataFrame, lineage_df: DataFrame
) -> DataFrame:
    """Return the column count, tag count and last write time of each table."""
    tag_counts_df = count_rows_per_key(
        _normalize_tag_keys(tags_df), TABLE_KEY, "n_tags"
    )
    return (
        count_rows_per_key(columns_df, TABLE_KEY, "n_columns")
        .join(tag_counts_df, list(TABLE_KEY), "left")
        .join(
            get_last_write_times(lineage_df),
            _full_table_name() == col("table_full_name"),
            "left",
        )
        .select(*TABLE_KEY, "n_columns", "n_tags", "last_written")
        .fillna({"n_tags": 0})
    )


def documentation_coverage(
    columns_df: DataFrame, layers: Sequence[str] = GOVERNED_LAYERS
) -> DataFrame:
    """Return total and undocumented column counts and percent documented per table in `layers`."""
    total_count = count("*")
    documented_count = count_if(is_filled("comment"))
    # Use decimal arithmetic so that exact ties round half up without floating-point error.
    percentage = F.round(documented_count.cast("decimal(12,0)") * 100 / total_count, 1)
    return (
        filter_by_key_values(columns_df, "table_schema", layers)
        .groupBy(*TABLE_KEY)
        .agg(
            total_count.alias("colunas"),
            (total_count - documented_count).alias("sem_comentario"),
            percentage.cast("double").alias("pct_documentado"),
        )
        .orderBy(*TABLE_KEY)
    )


def require_documented(
    columns_df: DataFrame, layers: Sequence[str] = GOVERNED_LAYERS
) -> DataFrame:
    """Return the input unchanged, or raise ValueError if a column in `layers` has no comment."""
    violation = (
        filter_by_key_values(columns_df, "table_schema", layers)
        .filter(~is_filled("comment"))
        .first()
    )
    if violation:
        raise ValueError(
            f"{violation.table_schema}.{violation.table_name}.{violation.column_name} has no comment."
        )
    return columns_df


def tag_report(
    tags_df: DataFrame, catalog: str, layers: Sequence[str] = GOVERNED_LAYERS
) -> DataFrame:
    """List the table tags in the given catalog and layers, sorted by schema, table and tag."""
    sort_cols = ("schema_name", "table_name", "tag_name")
    filtered_df = filter_by_key_values(
        tags_df.filter(col("catalog_name") == catalog), "schema_name", layers
    )
    return filtered_df.select(*sort_cols, "tag_value").orderBy(*sort_cols)


def find_tag_violations(
    columns_df: DataFrame,
    tags_df: DataFrame,
    required_tags: Mapping[str, Sequence[str]] = REQUIRED_TAGS,
) -> DataFrame:
    """Return each table's required tag violations: 'missing', 'empty' or 'wrong_layer'."""
    layer = col("table_schema")
    tag_value = col("tag_value")
    tags_for_layer = coalesce(
        *[when(layer == name, lit(list(tags))) for name, tags in required_tags.items()]
    )
    expected_df = (
        filter_by_key_values(
            columns_df.select(*TABLE_KEY), "table_schema", required_tags
        )
        .distinct()
        .withColumn("tag_name", explode(tags_for_layer))
    )
    actual_df = filter_by_key_values(
        _normalize_tag_keys(tags_df), "table_schema", required_tags
    )
    violation_type = (
        when(isnull("stored"), "missing")
        .when(~is_filled(tag_value), "empty")
        .when((col("tag_name") == LAYER_TAG) & (tag_value != layer), "wrong_layer")
    )
    return (
        expected_df.join(
            actual_df.withColumn("stored", lit(True)), [*TABLE_KEY, "tag_name"], "left"
        )
        .select(*TABLE_KEY, "tag_name", violation_type.alias("problem"), "tag_value")
        .filter(isnotnull("problem"))
    )


def propose_comments(columns_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Suggest comments for undocumented columns from same-named columns directly upstream.

    `donors` counts the candidate tables. If there are several, use the one whose name sorts first.
    """
    comments_df = columns_df.select(
        _full_table_name().alias("table"), "column_name", "comment"
    )
    has_comment = is_filled("comment")
    undocumented_df = comments_df.filter(~has_comment).selectExpr(
        "table AS target", "column_name"
    )
    documented_df = comments_df.filter(has_comment).withColumnRenamed("table", "source")
    # Avoid broadcast joins: names and comments compress too well for reliable size estimates, and
    # every input grows with the catalog. Pick source tables by name and join the long comments last.
    candidates_df = join_lookup(
        undocumented_df.hint("merge"), edges_df, ["target"], "inner"
    )
    join_keys = ["source", "column_name"]
    selected_df = (
        join_lookup(
            candidates_df.hint("merge"),
            documented_df.select(*join_keys),
            join_keys,
            "inner",
        )
        .groupBy("target", "column_name")
        .agg(count("*").alias("donors"), F.min("source").alias("source"))
    )
    return selected_df.join(documented_df.hint("merge"), join_keys).selectExpr(
        "target AS table_full_name",
        "column_name",
        "donors",
        "source AS donor_table",
        "comment AS proposed_comment",
    )


def mark_inherited(columns_df: DataFrame, heir: Table, donor: Table) -> DataFrame:
    """Flag `heir` columns as `inherited` if their comment matches the same column in `donor`."""

    def belongs_to(table: Table) -> Column:
        return (col("table_schema") == table.layer) & (col("table_name") == table.name)

    source_comments_df = columns_df.filter(belongs_to(donor)).selectExpr(
        "column_name", "comment AS donor_comment"
    )
    comments_match = (col("comment") == col("donor_comment")).eqNullSafe(True)
    return join_lookup(columns_df, source_comments_df, ["column_name"]).select(
        *columns_df.columns, (belongs_to(heir) & comments_match).alias("inherited")
    )


def _full_table_name() -> Column:
    return concat_ws(".", *TABLE_KEY)


def _normalize_tag_keys(tags_df: DataFrame) -> DataFrame:
    return tags_df.withColumnsRenamed(
        {"catalog_name": "table_catalog", "schema_name": "table_schema"}
    )
