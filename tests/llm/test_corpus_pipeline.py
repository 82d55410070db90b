"""Tests for the corpus pipeline. All text, including the toxic term and credential, is synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from legwork.llm.byte_bpe import decode
from legwork.llm.tables import read_table
from legwork.llm.vocabulary import load_vocabulary
from legwork.sources.folders import count_matching_paths, get_shared_folder
from legwork.sources.frames import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words


def write_corpus(data_dir, texts, toxic_labels, benchmark_texts):
    ids = pa.array(range(len(texts)), pa.int64())
    text_array = pa.array(texts, pa.string())
    nulls = pa.nulls(len(texts), pa.string())
    extra_columns = [
        "lang",
        "source",
        "toxicity",
        "component_id",
        "row",
        "digest",
        "token_ids",
    ]
    tables = {
        "documents": dict(doc_id=ids, text=text_array, n_chars=ids)
        | dict.fromkeys(extra_columns, nulls),
        "labels": {
            "doc_id": ids[: len(toxic_labels)],
            "toxic": pa.array(toxic_labels, pa.int32()),
        },
        "benchmark": {
            "item_id": ids[: len(benchmark_texts)],
            "text": pa.array(benchmark_texts, pa.string()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, 200)) + " blargish" * (i % 5 == 0)
        for i in range(101)
    ]
    benchmark_text = " ".join(random_words(rng, 30))
    secret = "9f1c2ab47d30e85c6b1f4a9d02c7e3581b6d4f0a"
    texts += [
        texts[1].upper(),
        texts[2] + " more",
        f"Quote: {benchmark_text[:80]}",
        f'token = "{secret}"',
    ]
    data_dir = write_corpus(
        tmp_path, texts + EDGE_CASE_TEXTS, [1, 0, 0, 0, 0] * 20, [benchmark_text]
    )

    docs = read_table(spark, data_dir, "documents")
    remaining_ids = set(range(docs.count()))
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES:
        result = materialize(stage(spark, docs, data_dir)).rows
        if name != "byte_bpe":
            assert result.dtypes == docs.dtypes
            assert result.subtract(docs).count() == (name == "secrets")
        docs, previous_ids, remaining_ids = (
            result,
            remaining_ids,
            {row.doc_id for row in result.select("doc_id").collect()},
        )
        dropped_ids.append(sorted(previous_ids - remaining_ids))
    assert dropped_ids == [list(range(0, 101, 5)), [101, 102], [103], [], []]
    rows = {
        row.doc_id: row
        for row in decode(docs, load_vocabulary("byte_bpe_50k.json")).collect()
    }
    assert rows[104].decoded == b'token = "[SECRET]"'
    assert all(row.round_trips for row in rows.values())


def test_failed_run_resumes_and_cleans_up_scratch_tables(spark, tmp_path, monkeypatch):
    texts = ["one text", "ONE  text", "a quoted item", "another text", None]
    data_dir = write_corpus(tmp_path, texts, [], ["quoted item"])
    output_dir = str(tmp_path / "out[1]")
    stages = corpus_pipeline.STAGES
    initial_scratch_count = count_matching_paths(spark, get_shared_folder(spark), "*/*")

    def fail_stage(spark, docs, data_dir):
        return docs.select(raise_error("stopped on purpose").cast("string"))

    failing_stages = [(name, fail_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    rows = corpus_pipeline.run(spark, data_dir, output_dir).collect()
    assert sorted(row.doc_id for row in rows) == [0, 3, 4]
    assert (
        count_matching_paths(spark, get_shared_folder(spark), "*/*")
        == initial_scratch_count
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).count() == 0
