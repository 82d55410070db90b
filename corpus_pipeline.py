"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains `labels` and `benchmark`. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, zeroifnull

from legwork.llm.byte_bpe import encode
from legwork.llm.decontamination import decontaminate
from legwork.llm.frames import text_or_empty
from legwork.llm.jaccard_join import drop_near_duplicates
from legwork.llm.secret_examples import generate_training_findings
from legwork.llm.secret_scan import redact_secrets, train_secret_model
from legwork.llm.tables import read_table, read_training_labels
from legwork.llm.toxicity import drop_toxic, train_toxicity
from legwork.llm.vocabulary import load_vocabulary
from legwork.sources.folders import (
    escape_glob,
    write_folder_if_absent,
    scratch_folder,
    scratch_scope,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher. Keep all if there are no labels."""
    return drop_toxic(
        docs, train_toxicity(docs, read_training_labels(spark, sf_dir)), threshold=0.7
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    The first document in each group is kept, as are documents with no words.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ten-word span of a benchmark item, or an entire shorter item."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and adjust `n_chars` by the change in text length.

    No documents are dropped, and those without credentials are unchanged.
    """
    model = train_secret_model(generate_training_findings(spark))
    text_length = zeroifnull(length("text"))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length), model, "source"
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as `token_ids` and flag whether they decode to the original text.

    NULL text is treated as an empty string.
    """
    vocabulary = load_vocabulary("byte_bpe_50k.tiktoken")
    digest = sha2(text_or_empty(), 256).alias("digest")
    texts_df = docs.select("doc_id", "lang", "source", "text", digest)
    round_trips = sha2("decoded", 256) == col("digest")
    return encode(texts_df, vocabulary, round_trip=True).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet under the stage's name.

    Results go to `output_dir`, which defaults to a scratch directory. Each stage's output is
    written atomically and never overwritten: rerunning with the same `output_dir` resumes an
    interrupted run, so use a new directory for different input. A stage's temporary tables are
    removed when it ends.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        with scratch_scope(spark):
            write_folder_if_absent(
                spark,
                stage_dir,
                lambda tmp_dir: stage(spark, docs, sf_dir).write.parquet(tmp_dir),
            )
        docs = spark.read.parquet(escape_glob(stage_dir))
    return docs
