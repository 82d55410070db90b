"""Read CSV files with a two-line preamble: a banner followed by the header.

Spark's CSV source can neither skip a banner nor map columns by each file's own header, so files are
scanned as text, in parallel splits. Each file's header is read first. The remaining lines are then
parsed with Spark's CSV parser, and fields are selected by their position in that header.

A source file too large to write whole may arrive as a `file_name=<name>` folder with one file in
each of `part=0`, `part=1` and so on, each with the preamble. Its rows are attributed to `<name>`.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    bool_or,
    char_length,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    decode,
    element_at,
    from_csv,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
)

from legwork.functions.text import concat_matching_names
from legwork.operators.joins import join_lookup
from legwork.session import with_settings
from legwork.sources.catalog import NULL_PARTITION
from legwork.sources.frames import materialize, observe, create_literal_df

BANNER_LINE = 1
HEADER_LINE = 2

# `monotonically_increasing_id` stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = 2**33 - 1
_WHOLE_FILE_SPLIT_SIZE = "1t"
_SHORT_LINE_BYTES = 2**13
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@dataclass(frozen=True)
class FileFormat:
    """A CSV dialect and its required `header: column` mapping. An empty `quote` disables quoting."""

    headers: Mapping[str, str]
    encoding: str = "UTF-8"
    separator: str = ";"
    quote: str = '"'
    escape: str = '"'
    banner: str = "Atualizado em: "


@dataclass(frozen=True)
class ParsedFiles:
    """Rows parsed from accepted files (string columns plus `file_name`), and the rejected files."""

    rows: DataFrame
    refused: DataFrame
    refused_count: int


def read_lines(
    spark: SparkSession,
    paths: str | list[str],
    encoding: str = "UTF-8",
    block: str | None = None,
) -> DataFrame:
    """Read files, globs or folders as `file_path`, `line_no` and `line_text`, without a shuffle.

    Lines end in LF or CRLF. `block` is the split size. `line_no` is exact in a file's first split,
    which contains the banner and header. In later splits it continues from the split's byte offset,
    so it is monotonically increasing but not consecutive.
    """
    block = block or spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Force one split per task, so a row's position in the task is its line index in the split.
    split_conf = {
        "spark.sql.files.maxPartitionBytes": block,
        "spark.sql.files.openCostInBytes": block,
        "spark.sql.files.maxPartitionNum": None,
    }
    reader = with_settings(spark, split_conf).read
    position = monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    text = col("value")
    if encoding.upper() != "UTF-8":
        text = decode(text.cast("binary"), encoding)
    text_without_cr = left(text, length(text) - 1)
    return reader.text(paths, lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        (col("_metadata.file_block_start") + position + 1).alias("line_no"),
        when(text.endswith("\r"), text_without_cr).otherwise(text).alias("line_text"),
    )


def read_heads(
    spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8"
) -> DataFrame:
    """Read only each file's banner and header, with the same schema as `read_lines`."""
    lines_df = read_lines(spark, paths, encoding, _WHOLE_FILE_SPLIT_SIZE)
    is_preamble = col("line_no") <= HEADER_LINE
    is_short = octet_length("line_text") <= _SHORT_LINE_BYTES
    # A filter would still scan every line. A limit stops each task early but returns rows from only
    # one, so collect the first two lines of every file as an observed metric.
    observed_df, observation = observe(
        lines_df,
        heads=collect_set(when(is_preamble & is_short, struct(*lines_df.columns))),
        long_lines=count_if(is_preamble & ~is_short),
    )
    if not observed_df.limit(HEADER_LINE).count():
        return lines_df
    metrics = observation.get
    if not metrics["long_lines"]:
        return create_literal_df(spark, metrics["heads"], lines_df.schema)
    # A file without line feeds is one long line, which must not be collected to the driver.
    # This fallback may scan past the header.
    preamble_rdd = lines_df.rdd.mapPartitions(lambda rows: islice(rows, HEADER_LINE))
    return spark.createDataFrame(preamble_rdd, lines_df.schema, verifySchema=False)


def source_file_name(file_path: Column) -> Column:
    """Extract the original source file name from a scanned file's path."""

    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = percent_decode(file_path)
    partition_value = regexp_extract(path, "/file_name=([^/]+)/", 1)
    return (
        when(partition_value == "", substring_index(path, "/", -1))
        .when(partition_value == NULL_PARTITION, "")
        .otherwise(percent_decode(partition_value))
    )


def read_csv_with_preamble(
    spark: SparkSession, paths: str | list[str], file_format: FileFormat
) -> ParsedFiles:
    """Read CSV files with a banner and header into string columns; see `parse_lines`."""
    preamble_df, lines_df = (
        read(spark, paths, file_format.encoding) for read in (read_heads, read_lines)
    )
    return parse_lines(preamble_df, lines_df, file_format)


def parse_lines(
    preamble_df: DataFrame, lines_df: DataFrame, file_format: FileFormat
) -> ParsedFiles:
    """Parse numbered lines into rows, mapping columns by each file's header in `preamble_df`.

    A file missing a required header is rejected and yields no rows. Otherwise, each non-blank line
    after the header yields one row. Empty and missing fields become NULL, extra fields are dropped,
    and values are not trimmed.
    """
    positions = array(*[array_position("header", name) for name in file_format.headers])
    layouts = materialize(
        _parse_preambles(preamble_df, "file_path", file_format).select(
            "file_path",
            source_file_name(col("file_path")).alias("file_name"),
            positions.cast("array<int>").alias("positions"),
            _missing_headers(file_format).alias("missing_headers"),
        ),
        width=F.max(array_max("positions")),
        refused=count_if(col("missing_headers") != ""),
    )
    accepted_df = layouts.rows.filter("missing_headers = ''").drop("missing_headers")
    data_lines_df = lines_df.filter(
        (col("line_no") > HEADER_LINE) & ~_is_blank("line_text")
    )
    joined_df = join_lookup(data_lines_df, accepted_df, ["file_path"], "inner")

    field_names = [f"_{index}" for index in range(layouts.metrics["width"] or 1)]
    options = {"sep": file_format.separator, "quote": file_format.quote}
    if file_format.quote:
        options["escape"] = file_format.escape
    record = from_csv(
        "line_text", ", ".join(f"{field} string" for field in field_names), options
    )
    fields = array(*[f"record.{field}" for field in field_names])
    columns = [
        element_at("fields", col("positions")[index]).alias(name)
        for index, name in enumerate(file_format.headers.values())
    ]
    parsed_df = joined_df.withColumn("record", record).withColumn("fields", fields)
    result_df = parsed_df.select(*columns, "file_name")
    rejected_df = layouts.rows.filter("missing_headers != ''").select(
        "file_name", "missing_headers"
    )
    return ParsedFiles(result_df, rejected_df.distinct(), layouts.metrics["refused"])


def audit_layout(lines_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Check each file's banner and headers before loading, and count blank, short and long lines.

    `lines_df` has `file_name`, `line_no` and `line_text`. Lines are pre-aggregated by field count,
    so only a few rows per file are shuffled, regardless of file size.
    """
    field_count = when(
        ~_is_blank("line_text"), _field_count(col("line_text"), file_format)
    )
    field_counts_df = (
        lines_df.filter(col("line_no") > HEADER_LINE)
        .groupBy("file_name", field_count.alias("width"))
        .agg(count("*").alias("lines"))
    )
    files_df = (
        _parse_preambles(lines_df, "file_name", file_format)
        .join(field_counts_df, "file_name", "full")
        .withColumn("header", coalesce("header", array()))
    )

    def count_lines_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("lines"))), lit(0))

    missing_headers = _missing_headers(file_format)
    extra_headers = F.filter("header", lambda name: ~name.isin(*file_format.headers))
    return (
        files_df.groupBy("file_name", "header")
        .agg(
            bool_or(col("has_banner").eqNullSafe(True)).alias("has_banner"),
            (missing_headers == "").alias("accepted"),
            missing_headers.alias("missing_headers"),
            size(extra_headers).alias("extra_headers"),
            count_lines_where(col("width").isNotNull()).alias("data_lines"),
            count_lines_where(col("width").isNull()).alias("blank_lines"),
            count_lines_where(col("width") < size("header")).alias("short_lines"),
            count_lines_where(col("width") > size("header")).alias("long_lines"),
        )
        .drop("header")
    )


def _parse_preambles(
    lines_df: DataFrame, file_col: str, file_format: FileFormat
) -> DataFrame:
    """Return one row per file with a `has_banner` flag and the column names in its `header`."""
    line_no = col("line_no")
    text = col("line_text")
    banner = file_format.banner
    is_banner = text.startswith(banner) | text.startswith(_BYTE_ORDER_MARK + banner)
    header = F.max(when((line_no == HEADER_LINE) & ~_is_blank(text), text))
    return (
        lines_df.filter(line_no <= HEADER_LINE)
        .groupBy(file_col)
        .agg(
            bool_or((line_no == BANNER_LINE) & is_banner).alias("has_banner"),
            coalesce(_parse_header(header, file_format), array()).alias("header"),
        )
    )


def _missing_headers(file_format: FileFormat) -> Column:
    return concat_matching_names(
        {name: ~array_contains("header", name) for name in file_format.headers}
    )


def _is_blank(line: Column | str) -> Column:
    return trim(line) == ""


def _quoted_field_pattern(file_format: FileFormat) -> str:
    """Build a regex for a quoted field. The opening quote must be at the start of the field."""
    if not file_format.quote:
        return "(?!)"
    quote = re.escape(file_format.quote)
    escape = re.escape(file_format.escape)
    escape_sequence = f"{quote}{quote}" if escape == quote else f"{escape}.?"
    at_field_start = f"(?<![^{re.escape(file_format.separator)}])"
    return (
        f"{at_field_start}{quote}(?:[^{quote}{escape}]++|{escape_sequence})*+{quote}?"
    )


def _parse_header(line: Column, file_format: FileFormat) -> Column:
    """Split a header with a regex, since `from_csv` needs a schema and the field count is unknown."""
    separator = re.escape(file_format.separator)
    quote = re.escape(file_format.quote)
    pattern = f"((?:{_quoted_field_pattern(file_format)})?[^{separator}]*+){separator}"
    names = regexp_extract_all(concat(line, lit(file_format.separator)), lit(pattern))
    return transform(
        names, lambda name: regexp_replace(name, f"^{quote}(.*){quote}$", "$1")
    )


def _field_count(line: Column, file_format: FileFormat) -> Column:
    """Count a line's fields as the number of unquoted separators plus one."""
    content_pattern = (
        f"{_quoted_field_pattern(file_format)}|[^{re.escape(file_format.separator)}]++"
    )
    return char_length(regexp_replace(line, content_pattern, "")) + 1
