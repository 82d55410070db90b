"""The Parquet input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

_RAW_LEG_SCHEMA = """
    icao_empresa string, numero_voo string, codigo_di string, codigo_tipo_linha string,
    icao_origem string, icao_destino string, partida_prevista string, partida_real string,
    chegada_prevista string, chegada_real string, situacao_voo string, codigo_justificativa string,
    _arquivo_origem string, _ingerido_em timestamp_ntz"""

_RAW_CARRIER_SCHEMA = """
    icao string, sigla_iata string, razao_social string, servico string, cidade string, uf string,
    situacao string, _arquivo_origem string, _ingerido_em timestamp_ntz"""

SCHEMAS = {
    "flight_legs": _RAW_LEG_SCHEMA,
    "leg_reloads": f"{_RAW_LEG_SCHEMA}, versao int",
    "leg_file_lines": "file_name string, line_no bigint, line_text string",
    "registry_file_lines": "file_name string, line_no bigint, line_bytes binary",
    "airports": """
        icao string, ciad string, nome string, municipio string, uf string,
        municipio_servido string, uf_servido string, latitude string, longitude string,
        altitude string, situacao string, _ingerido_em timestamp_ntz""",
    "carriers_national": _RAW_CARRIER_SCHEMA,
    "carriers_foreign": _RAW_CARRIER_SCHEMA,
    "operation_codes": "dominio string, codigo string, descricao string",
    "catalog_columns": """
        table_catalog string, table_schema string, table_name string, column_name string,
        ordinal_position int, data_type string, comment string""",
    "catalog_tags": """
        catalog_name string, schema_name string, table_name string, tag_name string,
        tag_value string""",
    "lineage_log": """
        event_id bigint, source_table_full_name string, target_table_full_name string,
        event_time timestamp_ntz, event_date date""",
    "assistant_questions": "question_id bigint, question string",
    "assistant_examples": """
        example_id bigint, question string, understood boolean, subject string, measure string,
        direction string, icao_empresa string, icao_origem string, icao_destino string,
        escopo_voo string, dia_semana string, date_from string, date_to string""",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))
