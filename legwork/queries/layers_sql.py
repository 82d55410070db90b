"""DuckDB SQL equivalents of the queries in `layers`."""

from legwork.queries.inputs_sql import (
    CARRIERS,
    DELIVERED_AIRPORTS,
    DELIVERED_CARRIERS,
    DELIVERED_FLIGHTS,
    DIMENSION,
    FLIGHTS,
    LEGS,
    airport_dimension,
    flight_fact,
    leg_metrics,
    wide_table,
)
from legwork.queries.quality_sql import flights_with_failed_rules

BRONZE_FLIGHTS_LOAD = DELIVERED_FLIGHTS

BRONZE_AIRPORTS_LOAD = f"SELECT * EXCLUDE (_arquivo_origem) FROM ({DELIVERED_AIRPORTS})"

BRONZE_CARRIERS_LOAD = DELIVERED_CARRIERS

BRONZE_REFERENCES_LOAD = f"""
    WITH carriers AS ({DELIVERED_CARRIERS})
    SELECT 'aerodromos' AS tabela, count(*) AS linhas, count(icao) AS com_icao
    FROM ({DELIVERED_AIRPORTS})
    UNION ALL SELECT 'empresas_nacionais', count(*), count(icao)
    FROM carriers WHERE _arquivo_origem = 'empresas_nacionais.csv'
    UNION ALL SELECT 'empresas_estrangeiras', count(*), count(icao)
    FROM carriers WHERE _arquivo_origem = 'empresas_estrangeiras.csv'
    UNION ALL SELECT 'codigos_operacao', count(*), NULL FROM operation_codes"""

SILVER_FLIGHTS_MIRROR = FLIGHTS

SILVER_CARRIERS_UNION = CARRIERS

CARRIER_UNION_RECONCILIATION = """
    SELECT *, national_rows + foreign_rows AS source_rows, source_rows AS target_rows,
        0::bigint AS difference
    FROM (
        SELECT (SELECT count(*) FROM carriers_national) AS national_rows,
            (SELECT count(*) FROM carriers_foreign) AS foreign_rows)"""

SILVER_AIRPORTS_MIRROR = """
    SELECT icao, ciad, nome, municipio, uf AS uf_nome, municipio_servido,
        uf_servido AS uf_servido_nome, latitude AS latitude_dms, longitude AS longitude_dms,
        CASE WHEN isfinite(metres) THEN metres END AS altitude_m, situacao, _ingerido_em
    FROM (SELECT *, try_cast(replace(altitude, ',', '.') AS double) AS metres FROM airports)"""

SILVER_CODES_MIRROR = "SELECT dominio, codigo, descricao FROM operation_codes"

SILVER_LAYER_BUILD = f"""
    SELECT tabela, n AS bronze, n AS silver, 0::bigint AS diferenca, width::bigint AS colunas,
        0::bigint AS sem_comentario
    FROM (
        SELECT 'vra' AS tabela, count(*) AS n, 26 AS width FROM flight_legs
        UNION ALL SELECT 'empresas', count(*), 11 FROM ({CARRIERS})
        UNION ALL SELECT 'aerodromos', count(*), 13 FROM airports
        UNION ALL SELECT 'codigos_operacao', count(*), 4 FROM operation_codes)"""

GOLD_AIRPORT_DIMENSION = DIMENSION

GOLD_FLIGHT_FACT = flight_fact("flight_legs", CARRIERS)

GOLD_FLIGHT_WIDE_TABLE = wide_table("flight_legs", "airports", CARRIERS)

GOLD_GRAIN_RECONCILIATION = f"""
    WITH dimension AS ({DIMENSION})
    SELECT (SELECT count(*) FROM flight_legs) AS silver_rows,
        (SELECT count(*) FROM flight_legs) - count(*) AS duplicate_rows,
        count(*) AS fact_rows, count(*) AS wide_rows,
        (SELECT count(*) FROM dimension) AS dimension_rows,
        (SELECT count(*) FROM dimension WHERE NOT no_cadastro_anac) AS unregistered_airports,
        0::bigint AS orphan_legs,
        count(*) FILTER (coalesce(icao_origem, '') = '' OR coalesce(icao_destino, '') = '')
            AS keyless_legs
    FROM ({LEGS})"""

_DELIVERED_TABLES = f"""
    raw_flights AS MATERIALIZED ({DELIVERED_FLIGHTS}),
    raw_airports AS MATERIALIZED ({DELIVERED_AIRPORTS}),
    raw_carriers AS MATERIALIZED (
        SELECT *, if(_arquivo_origem = 'empresas_nacionais.csv', 'nacional', 'estrangeira')
            AS origem_cadastro
        FROM ({DELIVERED_CARRIERS}))"""

FILES_TO_GOLD_RUN = f"""
    WITH {_DELIVERED_TABLES}
    SELECT * FROM ({wide_table("raw_flights", "raw_airports", "FROM raw_carriers")})"""

FILES_TO_GOLD_RESUME = f"""
    WITH {_DELIVERED_TABLES}
    SELECT unnest(names) AS tabela, linhas, built_in_run
    FROM (
        SELECT ['bronze.vra', 'silver.vra'] AS names, count(*) AS linhas, 1 AS built_in_run
        FROM raw_flights
        UNION ALL SELECT ['bronze.aerodromos', 'silver.aerodromos'], count(*), 1 FROM raw_airports
        UNION ALL SELECT ['bronze.empresas_nacionais'], count(*), 1
        FROM raw_carriers WHERE origem_cadastro = 'nacional'
        UNION ALL SELECT ['bronze.empresas_estrangeiras'], count(*), 1
        FROM raw_carriers WHERE origem_cadastro = 'estrangeira'
        UNION ALL SELECT ['silver.empresas'], count(*), 1 FROM raw_carriers
        UNION ALL SELECT ['bronze.codigos_operacao', 'silver.codigos_operacao'], count(*), 1
        FROM operation_codes
        UNION ALL SELECT ['silver.vra_quarentena'], count(*), 2
        FROM ({flights_with_failed_rules("raw_flights", "raw_airports", "FROM raw_carriers")})
        WHERE len(failed_rules) > 0
        UNION ALL SELECT ['gold.dim_aeroporto'], count(*), 2
        FROM ({airport_dimension("raw_flights", "raw_airports")})
        UNION ALL SELECT ['gold.fato_voos', 'gold.obt_voos'], count(*), 2
        FROM ({leg_metrics("raw_flights")}))"""
