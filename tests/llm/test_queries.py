import duckdb
import pytest

from legwork.llm import queries, queries_sql
from legwork.llm.__main__ import main


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.largest_inner_products, queries_sql.LARGEST_INNER_PRODUCTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_dir, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()
    sort_keys = [(name, "ascending") for name in actual.column_names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_cli_writes_full_result(spark, small_dir, tmp_path, capsys):
    main(["token_budget", small_dir, str(tmp_path / "counts")])
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 200
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_components" in capsys.readouterr().out


def test_secret_and_license_scans_flag_exactly_the_expected_documents(
    spark, medium_dir
):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")

    def collect_doc_ids(df):
        return {row.doc_id for row in df.select("doc_id").collect()}

    secret_doc_ids = collect_doc_ids(
        queries.secret_findings(spark, medium_dir).filter("is_secret")
    )
    assert secret_doc_ids and secret_doc_ids == collect_doc_ids(
        docs.filter("""text ILIKE '%token = "%'""")
    )
    licensed_doc_ids = collect_doc_ids(
        queries.document_licenses(spark, medium_dir).filter("n_licenses > 0")
    )
    assert licensed_doc_ids and licensed_doc_ids == collect_doc_ids(
        docs.filter("text RLIKE 'Licens|rights reserved'")
    )
