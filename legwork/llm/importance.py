"""Quality-based data selection by importance resampling (Xie et al., NeurIPS 2023).

Two bag-of-n-grams models are fitted, one on the target text and one on the full raw corpus. A
document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel noise to the log
weights and taking the top k gives a weighted sample of k documents without replacement.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    get,
    lit,
    log,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from legwork.llm.arrays import mix64, lengths_to_sequence_ids
from legwork.llm.frames import Batches, slice_text_batches, with_computed_columns
from legwork.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from legwork.sources.frames import materialize

_NON_SYMBOL_BYTES = bytes(set(range(256)) - set(NOT_ALPHANUMERIC)) + WHITE_SPACE
# Average pseudocount per bucket, following the raw model, to smooth rare target n-grams.
_PRIOR_PER_BUCKET = 20
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def fit_log_ratios(
    raw: DataFrame, target: DataFrame, buckets: int = 10_000
) -> np.ndarray:
    """Return the log ratio of `target` probability to `raw` probability for each hash bucket.

    All texts in both tables are counted, but only `buckets` totals are collected to the driver.
    Features are case-sensitive word unigrams and bigrams, symbol runs, and log-scaled text length.
    If either table is empty, all log ratios are 0 and sampling is uniform.
    """
    raw_counts, target_counts = (
        _count_buckets(docs, buckets) for docs in (raw, target)
    )
    if not (raw_counts.any() and target_counts.any()):
        return np.zeros(buckets)
    raw_model = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_model = target_counts + _PRIOR_PER_BUCKET * buckets * raw_model
    return np.log(target_model / target_model.sum() / raw_model)


def with_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add `log_weight`, the sum of log ratios over all n-grams in `text`. NULL counts as empty."""

    def compute_log_weights(texts: pa.Array):
        row_ids, bucket_ids = _hash_ngrams(texts, len(log_ratios))
        return [pa.array(np.bincount(row_ids, log_ratios[bucket_ids]))]

    return with_computed_columns(
        docs, [col("text")], lambda: compute_log_weights, "log_weight double"
    )


def gumbel_top_k(weighted_docs: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Sample by weight, returning `doc_id`, `log_weight`, 1-based `rank` and `selected` per row.

    Exactly `k` rows are selected, or all rows if there are fewer. The noise is a hash of the id and
    seed, so the sample is independent of partitioning and task retries. Duplicate rows get
    consecutive ranks, and NULL weights rank last. Ranking uses a distributed sort, so `k` can be
    arbitrarily large.
    """
    random_bits = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12)
    sort_key = col("log_weight") - log(-log((random_bits + 0.5) / 2.0**52))
    # Materialize first because a global sort reads its input twice.
    keyed_df = materialize(
        weighted_docs.select("doc_id", "log_weight", sort_key.alias("key"))
    ).rows
    sorted_df = keyed_df.orderBy(desc("key"), "doc_id")
    indexed_df = materialize(
        sorted_df.withColumn("place", monotonically_increasing_id())
    ).rows
    partition_id = shiftright("place", _ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    start_ranks = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    start_rank = get(lit(np.fromiter(start_ranks, np.int64)), partition_id)
    rank = start_rank + col("place") % (1 << _ROW_BITS)
    return indexed_df.select(
        "doc_id", "log_weight", rank.alias("rank"), (rank <= k).alias("selected")
    )


def _count_buckets(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_ngrams(batches: Batches) -> Batches:
        counts = np.zeros(buckets, np.int64)
        for batch in slice_text_batches(batches):
            counts += np.bincount(
                _hash_ngrams(batch["text"], buckets)[1], minlength=buckets
            )
        yield pa.record_batch([np.arange(buckets), counts], ["bucket", "n"])

    partial_counts_df = docs.select("text").mapInArrow(
        count_ngrams, "bucket long, n long"
    )
    totals = partial_counts_df.groupBy("bucket").sum("n").toArrow()
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), buckets)


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and bucket of each n-gram. Every text has at least a length feature."""
    words = split_words(texts, NOT_ALPHANUMERIC, lower=False)
    symbols = split_words(texts, _NON_SYMBOL_BYTES, lower=False)
    row_ids = lengths_to_sequence_ids(words.counts)
    unigrams = words.hashes()
    same_row = row_ids[1:] == row_ids[:-1]
    # Hashing the difference puts all immediate word repeats in one bucket that measures repetition.
    bigrams = mix64(np.diff(unigrams)[same_row])
    length_hashes = mix64(np.log2(2 + words.counts).astype(np.uint64))
    row_ids = [
        row_ids,
        row_ids[1:][same_row],
        lengths_to_sequence_ids(symbols.counts),
        np.arange(len(texts)),
    ]
    hashes = np.concatenate([unigrams, bigrams, symbols.hashes(), length_hashes])
    return np.concatenate(row_ids), ((hashes >> 32) * buckets >> 32).view(np.int64)
