"""End-to-end pipeline tests, from synthetic source files to the gold layer."""

import pytest

from legwork.cli import main
from legwork.governance.lineage import LineageGraph
from legwork.plans import bronze, gold, tables
from legwork.plans.full_run import run_all, run_lineage, run_summary
from legwork.plans.registries import audit_registries, reload_registry
from legwork.plans.sql_access import register_sql_tables
from legwork.queries import layers, punctuality, quality
from legwork.sources.frames import create_literal_df
from legwork.sources.warehouse import PublishError, Warehouse
from tests.builders import (
    BANNER,
    FLIGHT_HEADER,
    make_leg,
    collect_sorted_rows,
    write_file,
    write_flight_file,
)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    flights_dir = tmp_path_factory.mktemp("flights")
    registries_dir = tmp_path_factory.mktemp("registries")
    write_flight_file(
        flights_dir / "january.csv",
        make_leg(dep=20),
        make_leg(numero_voo="2", icao_origem="KXYZ"),
    )
    write_flight_file(flights_dir / "february.csv", make_leg(dep=20))
    write_file(
        flights_dir / "refused.csv", BANNER, FLIGHT_HEADER.partition(";")[2], "x"
    )
    airport_lines = [
        "banner",
        ";".join(bronze.AIRPORT_FILE_FORMAT.headers),
        "SBAA;;Campo;São João",
        "SBBB",
    ]
    write_file(registries_dir / "aerodromos.csv", *airport_lines, encoding="latin-1")
    header = ";".join(bronze.CARRIER_FILE_FORMAT.headers)
    write_file(registries_dir / "empresas_nacionais.csv", BANNER, header, "AAA;;Aérea")
    return str(flights_dir), str(registries_dir)


@pytest.fixture(scope="module")
def finished(spark, delivery, tmp_path_factory):
    return run_all(
        spark, *delivery, str(tmp_path_factory.mktemp("output")), threshold=30
    )


def test_wide_table_uses_official_codes_and_configured_threshold(finished):
    wide_df = finished.read(tables.WIDE_TABLE)
    assert collect_sorted_rows(
        wide_df, "rota_municipios", "descricao_di", "partida_pontual"
    ) == [
        ("KXYZ - SBBB", "Etapa Regular", True),
        ("São João - SBBB", "Etapa Regular", True),
    ]


def test_rejected_missing_and_loaded_files_are_reported(finished):
    assert collect_sorted_rows(
        finished.read(tables.REJECTED_FILES), "file_name", "missing_headers"
    ) == [
        ("empresas_estrangeiras.csv", " | ".join(bronze.CARRIER_FILE_FORMAT.headers)),
        ("refused.csv", "ICAO Empresa Aérea"),
    ]
    loaded_files = collect_sorted_rows(
        finished.read(tables.LOADED_FILES), "_arquivo_origem", "linhas"
    )
    assert loaded_files == [("february.csv", 1), ("january.csv", 2)]


def test_rule_metrics_match_quarantine_table(finished):
    metrics = collect_sorted_rows(
        finished.read(tables.RULE_METRICS), "rule", "passed", "failed"
    )
    assert len(metrics) == 9
    assert [row for row in metrics if row[2]] == [
        ("aeroporto_origem_no_cadastro_anac", 2, 1)
    ]
    reasons = collect_sorted_rows(
        finished.read(tables.QUARANTINE), "motivos_quarentena"
    )
    assert reasons == [("aeroporto_origem_no_cadastro_anac",)]


def test_lineage_traces_wide_table_to_source_files(finished):
    graph = LineageGraph(finished.lineage_log(*tables.FULL_RUN_TABLES))
    silver_table = "spark_catalog.silver.vra"
    bronze_table = "spark_catalog.bronze.vra"
    assert collect_sorted_rows(graph.upstream_of(silver_table)) == [
        (bronze_table, 1, silver_table)
    ]
    roots_df = graph.upstream_provenance().filter(
        "gold_table LIKE '%obt_voos' AND from_file"
    )
    expected = sorted((f"spark_catalog.{table}",) for table in tables.BRONZE_TABLES)
    assert collect_sorted_rows(roots_df, "ancestor") == expected


def test_reports_on_completed_run_read_persisted_fact_table(spark, finished):
    report_df = punctuality.carrier_performance(spark, finished.root)
    assert collect_sorted_rows(
        report_df, "nome_companhia", "legs", "avg_dep_delay"
    ) == [("Aérea", 2, 10)]
    assert any("fato_voos" in path for path in report_df.inputFiles())
    assert collect_sorted_rows(
        quality.duplicate_legs_report(spark, finished.root), "files"
    ) == [(2,)]


def test_tables_metadata_and_history_are_queryable_with_sql(spark, finished):
    assert set(tables.FULL_RUN_TABLES) < set(register_sql_tables(finished))
    expected = {
        "gold.obt_voos": 2,
        "catalog_columns WHERE table_name = 'obt_voos' AND comment != ''": 39,
        "catalog_tags WHERE schema_name = 'gold'": 15,
        "table_history WHERE `table` = 'bronze.vra' AND rows_written = 3": 1,
        "lineage_log WHERE target_table_full_name LIKE '%obt_voos'": 2,
    }
    assert {
        clause: spark.sql(f"SELECT * FROM {clause}").count() for clause in expected
    } == expected


def test_run_lineage_lists_sources_of_each_table(spark, odd_dir):
    edges = collect_sorted_rows(
        layers.files_to_gold_lineage(spark, odd_dir), "origem", "destino"
    )
    assert {target for _, target in edges} == set(map(str, tables.FULL_RUN_TABLES))
    fact_sources = [source for source, target in edges if target == "gold.fato_voos"]
    assert fact_sources == ["silver.codigos_operacao", "silver.empresas", "silver.vra"]


def test_run_lineage_includes_source_and_target_row_counts(finished):
    assert set(collect_sorted_rows(run_lineage(finished))) >= {
        (None, "bronze.vra", None, 3),
        ("silver.vra", "gold.fato_voos", 3, 2),
        ("silver.vra", "silver.vra_quarentena", 3, 1),
    }


@pytest.mark.parametrize("published", [False, True])
def test_file_reports_survive_crash_before_or_after_publishing_bronze_flights(
    spark, delivery, tmp_path, monkeypatch, published
):
    original_replace = Warehouse.replace

    def failing_replace(warehouse, draft, *args):
        if published or draft.table != tables.BRONZE_FLIGHTS:
            original_replace(warehouse, draft, *args)
        if draft.table == tables.BRONZE_FLIGHTS:
            raise RuntimeError("stopped midway")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="midway"):
        patch.setattr(Warehouse, "replace", failing_replace)
        run_all(spark, *delivery, str(tmp_path))
    resumed = run_all(spark, *delivery, str(tmp_path), stop_after="bronze")
    assert ("refused.csv",) in collect_sorted_rows(
        resumed.read(tables.REJECTED_FILES), "file_name"
    )
    assert resumed.read(tables.LOADED_FILES).count() == 2


def test_missing_registry_dir_fails_before_replacing_any_table(
    spark, delivery, finished, tmp_path
):
    missing_dir = str(tmp_path / "mistyped")
    with pytest.raises(FileNotFoundError, match="mistyped"):
        run_all(spark, delivery[0], missing_dir, finished.root)
    with pytest.raises(FileNotFoundError, match="mistyped"):
        reload_registry(finished, missing_dir, bronze.AIRPORT_REGISTRY)
    assert {finished.edition(table) for table in tables.FULL_RUN_TABLES} == {0}


def test_registry_with_custom_file_name_is_audited_and_reloaded_independently(
    spark, delivery, tmp_path
):
    registries_dir = tmp_path / "new"
    header = ";".join(bronze.CARRIER_FILE_FORMAT.headers)
    write_file(
        registries_dir / "b [2].csv",
        "no banner",
        header,
        *["AAA;;Nova"] * 300,
        "AAA;;Outra",
        "",
    )
    missing, national, _ = registries = bronze.registries_with_file_names(
        ["a.csv", "b [2].csv", "c.csv"]
    )
    audit_rows = collect_sorted_rows(
        audit_registries(spark, str(registries_dir), registries).drop("missing_headers")
    )
    assert audit_rows[0] == ("a.csv", False, False, 0, 0, 0, 0, 0, 0, 0)
    assert audit_rows[1] == ("b [2].csv", False, True, 301, 1, 301, 0, 2, 300, 1)

    warehouse = run_all(spark, *delivery, str(tmp_path / "output"))
    assert not reload_registry(warehouse, str(registries_dir), missing)
    assert reload_registry(warehouse, str(registries_dir), national)
    wide_rows = collect_sorted_rows(
        spark.table("gold.obt_voos"), "nome_companhia", "municipio_origem"
    )
    assert wide_rows == [("Nova", None), ("Nova", "São João")]
    replaced_tables = [
        table.name for table in tables.FULL_RUN_TABLES if warehouse.edition(table)
    ]
    assert replaced_tables == ["empresas_nacionais", "empresas", "vra_quarentena"]


def test_rerun_resumes_after_crash_and_rebuilds_after_success(
    spark, delivery, finished, tmp_path, monkeypatch
):
    def failing_publish_fact(warehouse, *_):
        warehouse.write(tables.FLIGHT_FACT, finished.read(tables.FLIGHT_FACT))
        raise RuntimeError("stopped midway")

    def run_pipeline():
        return run_all(spark, *delivery, str(tmp_path), threshold=30)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="midway"):
        patch.setattr(gold, "publish_fact", failing_publish_fact)
        run_pipeline()
    assert Warehouse(spark, str(tmp_path)).edition(tables.FLIGHT_FACT) is None

    resumed = run_pipeline()
    rebuilt_tables = collect_sorted_rows(
        run_summary(resumed).filter("built_in_run = 2"), "tabela"
    )
    assert rebuilt_tables == [("gold.fato_voos",), ("gold.obt_voos",)]
    for table in tables.FULL_RUN_TABLES:
        columns = [
            name for name in resumed.read(table).columns if not name.endswith("_em")
        ]
        assert collect_sorted_rows(
            resumed.read(table), *columns
        ) == collect_sorted_rows(finished.read(table), *columns)

    assert (
        collect_sorted_rows(run_summary(run_pipeline()), "built_in_run") == [(3,)] * 13
    )


def test_command_line(spark, delivery, small_dir, tmp_path, capsys):
    flights_dir, registries_dir = delivery
    output_dir = str(tmp_path / "output")
    save_path = str(tmp_path / "saved")
    assert main(["audit", flights_dir]) == 1
    assert main(["audit", f"{flights_dir}/january.csv"]) == 0
    assert main(["run", flights_dir, registries_dir, output_dir]) == 0
    assert "gold.obt_voos" in capsys.readouterr().out
    assert main(["ask", output_dir, "Which airport has the most delays?"]) == 0
    assert "SBAA" in capsys.readouterr().out
    assert main(["sql", output_dir, "SELECT rota_icao FROM gold.obt_voos"]) == 0
    assert "KXYZ - SBBB" in capsys.readouterr().out
    assert (
        main(
            ["sql", output_dir, "SELECT * FROM range(70)", "--save", f"{save_path}-sql"]
        )
        == 0
    )
    assert spark.read.parquet(f"{save_path}-sql").count() == 70
    assert main(["watch", flights_dir, str(tmp_path / "streamed")]) == 0
    assert spark.table("silver.vra").count() == 3
    assert main(["query", "delay_by_hour", small_dir, "--save", save_path]) == 0
    assert spark.read.parquet(save_path).count() == 25


def test_reloading_one_registry_does_not_affect_the_other(spark, warehouse, delivery):
    national, foreign = bronze.CARRIER_REGISTRIES
    for registry in (national, foreign, national):
        bronze.load_registry(warehouse, delivery[1], registry)
    assert [warehouse.edition(spec.table) for spec in (national, foreign)] == [1, 0]


def test_missing_flights_dir_leaves_bronze_flights_unchanged(finished, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        bronze.load_flights(finished, str(tmp_path / "mistyped"))
    assert finished.read(tables.BRONZE_FLIGHTS).count() == 3


def test_load_codes_rejects_duplicate_codes(spark, warehouse):
    rows = [("codigo_di", "0", "One"), ("codigo_di", "0", "Another")]
    with pytest.raises(PublishError):
        bronze.load_codes(
            warehouse,
            create_literal_df(spark, rows, bronze.build_default_codes(spark).schema),
        )
    assert not warehouse.has(tables.BRONZE_CODES)


def test_all_columns_have_comments_and_all_tables_have_tags(spark, small_dir, tmp_path):
    comments_df = layers.publish_column_comments(spark, small_dir, str(tmp_path))
    assert dict(comments_df.groupBy("table_name").count().collect()) == {
        "vra": 26,
        "empresas": 11,
        "aerodromos": 13,
        "codigos_operacao": 4,
        "dim_aeroporto": 7,
        "fato_voos": 31,
        "obt_voos": 39,
    }
    assert all(row.comment for row in comments_df.collect())
    assert collect_sorted_rows(
        comments_df.filter("inherited != (table_name = 'fato_voos')"), "column_name"
    ) == [
        ("cadastro_companhia",),
        ("icao_destino",),
        ("icao_origem",),
        ("rota",),
    ]

    tags = layers.publish_table_tags(spark, small_dir, str(tmp_path)).collect()
    assert len(tags) == 31
    assert all(row.has_comment for row in tags)
    assert all(
        row.tag_value == row.schema_name for row in tags if row.tag_name == "camada"
    )
    assert all(row.tag_value == "aviacao" for row in tags if row.tag_name == "dominio")
    tag_names = {"silver": ("fonte", "grao"), "gold": ("consumo", "grao", "padrao")}
    tag_values = {(row.table_name, row.tag_name): row.tag_value for row in tags}
    tags_by_table = {
        r.table_name: [tag_values[r.table_name, n] for n in tag_names[r.schema_name]]
        for r in tags
    }
    assert tags_by_table == {
        "vra": ["ANAC-VRA", "etapa_de_voo"],
        "empresas": ["ANAC-Operador-Aereo", "empresa"],
        "aerodromos": ["ANAC-Aerodromos", "aerodromo"],
        "codigos_operacao": ["ANAC-seed", "codigo"],
        "obt_voos": ["genie", "etapa_de_voo", "obt"],
        "fato_voos": ["bi", "etapa_de_voo", "fato"],
        "dim_aeroporto": ["bi", "aeroporto", "dimensao"],
    }
