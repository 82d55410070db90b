"""Toxicity classification using a factorization machine over hashed terms.

Terms are words and their stems, so an unseen inflection of a known insult still matches. Pairwise
interactions let the model learn that an insult and a group mention are toxic together but harmless
separately, which a linear model cannot express. Text length is also a feature, because a single
word carries less signal in a long text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, greatest, least, lit, log, xxhash64

from legwork.llm.arrays import distinct, lengths_to_offsets, lengths_to_sequence_ids
from legwork.llm.factorization import FactorizationMachine, SparseRows, fit
from legwork.llm.frames import (
    Batches,
    filter_by_ids,
    select_texts_with_ids,
    slice_text_batches,
    with_computed_columns,
)
from legwork.llm.words import NOT_ALPHANUMERIC, hash_spans, shingle_sets, split_words
from legwork.sources.frames import materialize

_STEM_BYTES = (3, 5, 7)
# A term is selected only if its G statistic against the label reaches this value (p about 0.002)...
_MIN_EVIDENCE = 10.0
# ...and it is at least this many times more frequent in one class than in the other.
_MIN_RATIO = 2.0
_FILTER_SLOTS = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model. Feature i of `machine` is the hash `terms[i]`; the last is text length."""

    terms: np.ndarray
    machine: FactorizationMachine


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    max_terms: int = 2048,
    rank: int = 4,
) -> ToxicityModel:
    """Train a model on only the documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

    Samples at most `max_examples` labelled documents by id hash and removes near-duplicates. Spark
    counts their terms and selects the `max_terms` most informative; only the counts of those terms
    are collected for fitting. NULL labels are ignored, and an id with conflicting labels is treated
    as toxic. With no training examples, every text scores 0.5.
    """
    examples = _sample_training_examples(docs, labels, max_examples)
    terms = _select_informative_terms(examples, max_terms)

    def compute_features(texts: pa.Array):
        features = _extract_features(texts, terms)
        offsets = lengths_to_offsets(np.bincount(features.rows))
        return [
            pa.ListArray.from_arrays(offsets, arr)
            for arr in (features.columns, features.values)
        ]

    schema = "columns array<long>, values array<double>"
    features_df = with_computed_columns(
        examples, [col("text")], lambda: compute_features, schema, drop=["text"]
    )
    table = features_df.toArrow().sort_by("doc_id")
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    features = SparseRows(
        table.num_rows,
        lengths_to_sequence_ids(columns.value_lengths().to_numpy()),
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return ToxicityModel(
        terms, fit(features, table["toxic"].to_numpy(), len(terms) + 1, rank)
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add the probability that each full `text` is toxic. NULL is scored as an empty text."""

    def compute_scores(texts: pa.Array):
        return [
            pa.array(model.machine.probabilities(_extract_features(texts, model.terms)))
        ]

    return with_computed_columns(
        docs, [col("text")], lambda: compute_scores, f"`{output_col}` double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving the input schema."""
    temp_col = "_" * (max(map(len, docs.columns)) + 1)
    return (
        score_toxicity(docs, model, temp_col)
        .filter(col(temp_col) < threshold)
        .drop(temp_col)
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample (`doc_id`, `text`, `toxic`) rows, deduplicated by minimum shingle hash and label."""
    texts = select_texts_with_ids(docs)
    sampled_labels = (
        labels.filter("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean").cast("int")).alias("toxic"))
        .join(texts, "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )

    def compute_min_hashes(column: pa.Array):
        min_hashes = np.array(
            [shingles[:1].sum() for shingles in shingle_sets(column, 5)]
        )
        return [pa.array(min_hashes.view(np.int64))]

    labelled_df = texts.join(broadcast(sampled_labels), "doc_id")
    hashed_df = with_computed_columns(
        labelled_df, [col("text")], lambda: compute_min_hashes, "least_shingle long"
    )
    materialized_df = materialize(hashed_df).rows
    ids_to_keep = materialized_df.groupBy("least_shingle", "toxic").agg(
        F.min("doc_id").alias("doc_id")
    )
    return filter_by_ids(materialized_df, ids_to_keep, "semi").drop("least_shingle")


def _select_informative_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Return the sorted hashes of the terms most associated with the label, by G-test."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            rows, hashes, _ = _extract_terms(batch["text"])
            terms, columns = np.unique(hashes, return_inverse=True)
            columns, rows = np.divmod(distinct(columns * len(batch) + rows), len(batch))
            toxic = np.bincount(columns, batch["toxic"].to_numpy()[rows]).astype(
                np.int64
            )
            counts = [terms.view(np.int64), toxic, np.bincount(columns) - toxic]
            yield pa.record_batch(counts, ["term", "toxic", "clean"])

    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return np.empty(0, np.uint64)

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        parts = [n * log(greatest(n, lit(1))) for n in (toxic, clean, toxic + clean)]
        return parts[0] + parts[1] - parts[2]

    toxic, clean = col("toxic"), col("clean")
    g_statistic = 2 * (
        log_likelihood(toxic, clean)
        + log_likelihood(class_counts[1] - toxic, class_counts[0] - clean)
        - log_likelihood(lit(class_counts[1]), lit(class_counts[0]))
    )
    rates = toxic / class_counts[1], clean / class_counts[0]
    selected_terms = (
        examples.mapInArrow(count_doc_frequencies, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(g_statistic >= _MIN_EVIDENCE)
        .filter(greatest(*rates) >= _MIN_RATIO * least(*rates))
        .orderBy(g_statistic.desc(), "term")
        .limit(limit)
    )
    return np.sort(selected_terms.toArrow()["term"].to_numpy().view(np.uint64))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of every term, and the word count of each text."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    rows = [lengths_to_sequence_ids(words.counts)]
    hashes = [words.hashes()]
    for stem_size in _STEM_BYTES:
        long_indices = np.flatnonzero(words.lengths > stem_size)
        rows.append(rows[0][long_indices])
        hashes.append(
            hash_spans(
                words.data,
                words.starts[long_indices],
                np.full(len(long_indices), stem_size),
            )
        )
    return np.concatenate(rows), np.concatenate(hashes), words.counts


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Return log-scaled counts of the model's terms and log text length, ordered by row."""
    rows, hashes, word_counts = _extract_terms(texts)
    # Nearly all terms are out of vocabulary, so prefilter them with a single table lookup.
    prefilter = np.zeros(_FILTER_SLOTS, bool)
    prefilter[terms % _FILTER_SLOTS] = True
    candidates = np.flatnonzero(prefilter[hashes.view(np.int64) & (_FILTER_SLOTS - 1)])
    columns = np.searchsorted(terms, hashes[candidates], "right") - 1
    in_vocabulary = terms[columns] == hashes[candidates]
    num_features = len(terms) + 1
    length_indices = np.arange(len(texts)) * num_features + len(terms)
    flat_indices = np.append(
        (rows[candidates] * num_features + columns)[in_vocabulary], length_indices
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, num_features)
    values = np.log2(1 + counts)
    values[columns == len(terms)] = np.log10((1 + word_counts) / 300)
    return SparseRows(len(texts), rows, columns, values)
