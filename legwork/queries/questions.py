"""Natural-language question answering over the wide table."""

from pyspark.sql import DataFrame, SparkSession

from legwork.analytics.assistant import answer_questions, build_name_lookup
from legwork.queries.inputs import Inputs


def assistant_question_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each assistant question in full, or mark it as not understood."""
    inputs = Inputs(spark, data_dir)
    return answer_questions(
        inputs.table("assistant_questions"),
        inputs.published_wide_table(output_dir),
        inputs.table("assistant_examples"),
        build_name_lookup(inputs.carriers(), inputs.airports()),
    )
