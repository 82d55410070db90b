"""Queries that run each operator on the full tables of a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from legwork.llm import byte_bpe
from legwork.llm.decontamination import contamination_report
from legwork.llm.frames import filter_by_ids, text_or_empty
from legwork.llm.importance import fit_log_ratios, gumbel_top_k, with_log_weights
from legwork.llm.jaccard_join import near_duplicate_groups
from legwork.llm.license_notices import (
    UNKNOWN,
    generate_training_paragraphs,
    notice_templates,
)
from legwork.llm.license_scan import licenses_by_document, train_license_model
from legwork.llm.phrase_index import build_index
from legwork.llm.secret_examples import generate_training_findings
from legwork.llm.secret_scan import scan_secrets, train_secret_model
from legwork.llm.tables import held_out, read_table, read_training_labels
from legwork.llm.token_counts import count_tokens
from legwork.llm.top_k import is_finite_vector, top_k_search
from legwork.llm.toxicity import score_toxicity, train_toxicity
from legwork.llm.vocabulary import load_vocabulary


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return near_duplicate_groups(_read_texts(spark, data_dir), width=3, threshold=0.9)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate secret with its prediction, replacing the value with its SHA-256."""
    model = train_secret_model(generate_training_findings(spark))
    findings = scan_secrets(
        read_table(spark, data_dir, "documents"), model, path="source"
    )
    digest = sha2("value", 256).alias("value_sha256")
    return findings.select("doc_id", "start", "end", digest, "score", "is_secret")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    vocabulary = load_vocabulary("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode(
        _read_texts(spark, data_dir), vocabulary, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled high quality.

    The sample fraction equals the fraction of training labels that are high quality.
    """
    docs = _read_texts(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    log_ratios = fit_log_ratios(
        docs, filter_by_ids(docs, labels.filter("quality = 1"), "semi")
    )
    fraction = labels.agg(coalesce(avg("quality"), lit(1.0))).first()[0]
    sampled = gumbel_top_k(
        with_log_weights(docs, log_ratios), k=round(fraction * docs.count())
    )
    return sampled.withColumn("held_out", held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on two thirds of the labels."""
    docs = _read_texts(spark, data_dir)
    scored = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, data_dir)), "score"
    )
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families in each document's notices, comma-separated, or `unknown`."""
    model = train_license_model(
        generate_training_paragraphs(spark), notice_templates(spark)
    )
    names = when(size("families") > 0, array_join("families", ",")).otherwise(UNKNOWN)
    return licenses_by_document(_read_texts(spark, data_dir), model).select(
        "doc_id",
        names.alias("licenses"),
        size("families").alias("n_licenses"),
        "unconfirmed",
    )


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th `vec_id`, return the top five other vectors by quantized inner product."""
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = (
        read_table(spark, data_dir, "embeddings")
        .filter(is_finite_vector("embedding"))
        .select("vec_id", quantized.alias("embedding"))
    )
    return top_k_search(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5, exclude_own_id=True
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    index = build_index(_read_texts(spark, data_dir))
    report = contamination_report(
        index, read_table(spark, data_dir, "benchmark"), window=10
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def token_budget(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds 512, and how many characters fit."""
    vocabulary = load_vocabulary("byte_bpe_50k.json", tokenizer_dir)
    return count_tokens(_read_texts(spark, data_dir), vocabulary, limit=512).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        "over_limit",
        "chars_within_limit",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", "doc_id", "text")
