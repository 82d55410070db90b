"""Restore source files from an archive table that stores one row per line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, greatest, lit

from legwork.sources.delimited import HEADER_LINE

# Roughly the number of flight records that fit in one file block.
LINES_PER_PART = 750_000


def restore_files(
    lines_df: DataFrame,
    content_col: str,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> str:
    """Write each archived file, byte for byte, to `<folder>/file_name=<name>`; return the folder.

    `lines_df` has `file_name`, `line_no` and the string or binary column named by `content_col`.
    Large files are split into parts that each repeat the banner and header, so that no single task
    has to write the whole file.
    """
    line_no = col("line_no")
    part = floor(greatest(line_no - HEADER_LINE - 1, lit(0)) / lines_per_part)
    text = col(content_col).cast("string")
    parts_df = lines_df.select(
        "file_name", part.alias("part"), line_no, text.alias("value")
    )
    extra_parts_df = parts_df.filter(line_no > HEADER_LINE + lines_per_part).select(
        "file_name", "part"
    )
    preamble_df = parts_df.filter(line_no <= HEADER_LINE).drop("part")
    (
        parts_df.unionByName(extra_parts_df.distinct().join(preamble_df, "file_name"))
        .repartition("file_name", "part")
        .sortWithinPartitions("file_name", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "part")
        .option("maxRecordsPerFile", 0)
        .text(folder)
    )
    return folder
