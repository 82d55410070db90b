"""DuckDB SQL equivalents of the queries in `loads`."""

from legwork.queries.inputs_sql import (
    CARRIERS,
    DELIVERED_AIRPORTS,
    DELIVERED_CARRIERS,
    DELIVERED_FLIGHTS,
    DELIVERIES,
    DIMENSION,
    LEG_KEY,
    REGISTRY_LINES,
    airport_dimension,
    flight_fact,
    legs_as_of,
    typed_flights,
    wide_table,
)

REPUBLISHED_FILE_REPLACE = legs_as_of()

LOAD_SNAPSHOT_AS_OF = legs_as_of(2)

LOAD_HISTORY = f"""
    WITH files AS (
        SELECT _arquivo_origem, versao, count(*) AS n, min(_ingerido_em) AS loaded,
            n - lag(n, 1, 0) OVER (PARTITION BY _arquivo_origem ORDER BY versao) AS growth
        FROM ({DELIVERIES}) GROUP BY 1, 2)
    SELECT versao, min(loaded) AS carregado_em, 'REPLACE FILES' AS operacao,
        count(*) AS arquivos_recebidos, sum(n)::bigint AS linhas_recebidas,
        (sum(sum(growth)) OVER (ORDER BY versao))::bigint AS linhas_na_tabela
    FROM files GROUP BY versao"""

LOAD_ROLLBACK = f"""
    SELECT _arquivo_origem, versao, count(*) AS linhas, max(_ingerido_em) AS ingerido_em
    FROM ({legs_as_of(1)}) GROUP BY 1, 2"""

LOAD_ROW_DIFF = f"""
    SELECT _arquivo_origem, {LEG_KEY}, codigo_justificativa,
        count(*) FILTER (NOT is_latest) AS linhas_antes,
        count(*) FILTER (is_latest) AS linhas_depois
    FROM (
        SELECT *, false AS is_latest FROM ({legs_as_of(0)})
        UNION ALL SELECT *, true FROM ({legs_as_of()}))
    GROUP BY ALL HAVING linhas_antes <> linhas_depois"""

GOLD_FACT_INCREMENTAL_MERGE = flight_fact(f"({legs_as_of()})", CARRIERS)

GOLD_WIDE_INCREMENTAL_REFRESH = f"""
    WITH spans AS (
        SELECT _arquivo_origem, versao, versao AS _from,
            lead(versao) OVER (PARTITION BY _arquivo_origem ORDER BY versao) AS _until
        FROM ({DELIVERIES}) GROUP BY 1, 2),
    loads AS (SELECT DISTINCT versao FROM spans),
    turned AS (
        SELECT versao, {LEG_KEY}
        FROM ({typed_flights(f"(FROM ({DELIVERIES}) JOIN spans USING (_arquivo_origem, versao))")})
        JOIN loads ON versao BETWEEN _from AND coalesce(_until, versao)
        GROUP BY ALL HAVING bool_or(_from < versao) <> bool_or(_until IS DISTINCT FROM versao))
    SELECT wide.*, refreshed_in
    FROM ({wide_table(f"({legs_as_of()})", "airports", CARRIERS)}) wide
    JOIN (
        SELECT date_trunc('month', partida_prevista) AS month, max(versao) AS refreshed_in
        FROM turned GROUP BY 1
    ) ON month IS NOT DISTINCT FROM mes_referencia"""


def _reloaded_registry(
    file_name: str, table: str, incoming_sql: str, columns: str
) -> str:
    has_valid_header = f"""EXISTS (FROM ({REGISTRY_LINES})
        WHERE file_name = '{file_name}' AND line_no = 2 AND list_has_all(fields, wanted))"""
    return f"""
    SELECT {columns} FROM ({incoming_sql}) WHERE _arquivo_origem = '{file_name}'
    UNION ALL SELECT {columns} FROM {table} WHERE NOT {has_valid_header}"""


_RELOADED_AIRPORTS = _reloaded_registry(
    "aerodromos.csv", "airports", DELIVERED_AIRPORTS, "icao, nome, municipio, uf"
)
_RELOADED_CARRIERS = " UNION ALL ".join(
    _reloaded_registry(
        file_name,
        table,
        DELIVERED_CARRIERS,
        f"icao, razao_social, situacao, '{registry_type}' AS origem_cadastro",
    )
    for file_name, table, registry_type in [
        ("empresas_nacionais.csv", "carriers_national", "nacional"),
        ("empresas_estrangeiras.csv", "carriers_foreign", "estrangeira"),
    ]
)

REGISTRY_RELOAD_TO_GOLD = f"""
    WITH earlier AS ({wide_table("flight_legs", "airports", CARRIERS)}),
    later AS ({wide_table("flight_legs", f"({_RELOADED_AIRPORTS})", _RELOADED_CARRIERS)})
    SELECT *, true AS relabelled FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, false FROM (FROM later INTERSECT FROM earlier)"""

_OLD_AND_NEW_ROUTES = f"""(
    SELECT icao_origem, icao_destino FROM flight_legs
    UNION ALL SELECT icao_origem, icao_destino FROM ({DELIVERED_FLIGHTS}))"""

AIRPORT_DIMENSION_UPSERT = f"""
    SELECT fresh.*,
        CASE WHEN stored.icao_aeroporto IS NULL THEN 'inserted'
            WHEN fresh IS DISTINCT FROM stored THEN 'updated' ELSE 'unchanged' END AS change_type
    FROM ({airport_dimension(_OLD_AND_NEW_ROUTES, f"({DELIVERED_AIRPORTS})")}) fresh
    LEFT JOIN ({DIMENSION}) stored ON stored.icao_aeroporto = fresh.icao_aeroporto"""


def _dedupe_carrier_snapshot(snapshot_sql: str) -> str:
    return f"""
    SELECT DISTINCT ON (icao) icao, nullif(razao_social, '') AS name, nullif(situacao, '') AS status
    FROM ({snapshot_sql}) WHERE icao <> ''
    ORDER BY icao, status IS DISTINCT FROM 'ATIVA', name NULLS FIRST, status NULLS FIRST"""


CARRIER_REGISTRY_CHANGES = f"""
    SELECT coalesce(o.icao, n.icao) AS icao,
        CASE WHEN o.icao IS NULL THEN 'added' WHEN n.icao IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        o.name AS old_name, n.name AS new_name, o.status AS old_status, n.status AS new_status,
        (SELECT count(*) FROM flight_legs WHERE icao_empresa = coalesce(o.icao, n.icao)) AS leg_rows
    FROM ({_dedupe_carrier_snapshot(CARRIERS)}) o
    FULL JOIN ({_dedupe_carrier_snapshot(DELIVERED_CARRIERS)}) n ON o.icao = n.icao
    WHERE o IS DISTINCT FROM n"""
