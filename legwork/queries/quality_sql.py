"""DuckDB reference SQL for the queries in `quality`."""

from legwork.queries.inputs_sql import (
    CARRIERS,
    DELIVERED_AIRPORTS,
    DELIVERED_CARRIERS,
    FLIGHT_HEADERS,
    FLIGHTS,
    LEG_KEY,
    LEGS,
    REGISTRY_LINES,
    parse_timestamp,
    split_quoted_fields,
    typed_flights,
    wide_table,
)

_FAILURE_CONDITIONS = {
    "horarios_previstos_presentes": "partida_prevista IS NULL OR chegada_prevista IS NULL",
    "situacao_voo_conhecida": "coalesce(situacao_voo, '') NOT IN ('REALIZADO', 'CANCELADO')",
    "chegada_prevista_depois_da_partida_prevista": "chegada_prevista <= partida_prevista",
    "chegada_real_depois_da_partida_real": "chegada_real <= partida_real",
    "atraso_partida_plausivel": "atraso_partida_min NOT BETWEEN -120 AND 1440",
    "atraso_chegada_plausivel": "atraso_chegada_min NOT BETWEEN -120 AND 1440",
    "empresa_no_cadastro_anac": "NOT empresa_no_cadastro",
    "aeroporto_origem_no_cadastro_anac": "NOT origem_no_cadastro",
    "aeroporto_destino_no_cadastro_anac": "NOT destino_no_cadastro",
}


def flights_with_failed_rules(raw_flights: str, airports: str, carriers: str) -> str:
    """Return SQL for the typed flights with their registry flags and a `failed_rules` list."""
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in _FAILURE_CONDITIONS.items()
    )
    return f"""
    SELECT *, list_filter([{rule_exprs}], lambda name: name IS NOT NULL) AS failed_rules
    FROM (
        SELECT *,
            EXISTS (FROM {airports} WHERE icao = icao_origem AND icao <> '') AS origem_no_cadastro,
            EXISTS (FROM {airports} WHERE icao = icao_destino AND icao <> '')
                AS destino_no_cadastro,
            EXISTS (FROM ({carriers}) WHERE icao = icao_empresa AND icao <> '')
                AS empresa_no_cadastro
        FROM ({typed_flights(raw_flights)}))"""


_CHECKED_FLIGHTS = flights_with_failed_rules("flight_legs", "airports", CARRIERS)


def rule_metrics(by: str = "") -> str:
    """Return SQL for pass/fail counts per rule. `by` is a grouping column followed by a comma."""
    metrics_sql = " UNION ALL ".join(
        f"""SELECT {by} '{rule}' AS rule, count(*) FILTER ('{rule}' NOT IN failed_rules) AS passed,
            count(*) FILTER ('{rule}' IN failed_rules) AS failed
        FROM judged {"GROUP BY 1" if by else ""}"""
        for rule in _FAILURE_CONDITIONS
    )
    return f"WITH judged AS MATERIALIZED ({_CHECKED_FLIGHTS}) {metrics_sql}"


QUALITY_REFERENCE_FLAGS = f"SELECT * EXCLUDE (failed_rules) FROM ({_CHECKED_FLIGHTS})"

QUALITY_CONTRACT_METRICS = rule_metrics()

QUALITY_QUARANTINE = f"""
    SELECT * EXCLUDE (failed_rules), array_to_string(failed_rules, ' | ') AS motivos_quarentena
    FROM ({_CHECKED_FLIGHTS}) WHERE len(failed_rules) > 0"""

QUARANTINE_DECISION_SUMMARY = f"""
    WITH judged AS MATERIALIZED (SELECT *, ({LEG_KEY}) AS leg FROM ({_CHECKED_FLIGHTS}))
    SELECT 'unregistered_airport' AS category, 'kept' AS decision, count(*) AS silver_rows,
        count(DISTINCT leg) AS fact_rows
    FROM judged WHERE NOT origem_no_cadastro OR NOT destino_no_cadastro
    UNION ALL SELECT 'no_schedule', 'kept', count(*), count(DISTINCT leg)
    FROM judged WHERE 'horarios_previstos_presentes' IN failed_rules
    UNION ALL SELECT 'implausible_delay', 'masked', count(*), count(DISTINCT leg)
    FROM judged WHERE failed_rules && ['atraso_partida_plausivel', 'atraso_chegada_plausivel']
    UNION ALL SELECT 'unregistered_carrier', 'kept', count(*), count(DISTINCT leg)
    FROM judged WHERE NOT empresa_no_cadastro
    UNION ALL SELECT 'exact_duplicate', 'removed', count(*) - count(DISTINCT leg), 0 FROM judged"""

QUARANTINE_REASON_COMBINATIONS = f"""
    SELECT array_to_string(failed_rules, ' | ') AS motivos_quarentena,
        len(failed_rules)::int AS rules_failed, count(*) AS leg_rows,
        count(*) / sum(count(*)) OVER () AS share
    FROM ({_CHECKED_FLIGHTS}) WHERE len(failed_rules) > 0 GROUP BY failed_rules"""

_RULE_NAMES = list(_FAILURE_CONDITIONS)

CARRIER_QUALITY_SCORECARD = f"""
    SELECT _arquivo_origem, icao_empresa, count(*) AS leg_rows,
        count(*) FILTER (failed_rules && {_RULE_NAMES[0:2]}) AS incomplete,
        count(*) FILTER (failed_rules && {_RULE_NAMES[2:4]}) AS misordered,
        count(*) FILTER (failed_rules && {_RULE_NAMES[4:6]}) AS implausible,
        count(*) FILTER (failed_rules && {_RULE_NAMES[6:9]}) AS unregistered,
        count(*) FILTER (len(failed_rules) > 0) AS quarantined,
        quarantined / leg_rows AS quarantine_rate
    FROM ({_CHECKED_FLIGHTS}) GROUP BY 1, 2"""

UNREGISTERED_CODES_REPORT = f"""
    WITH known AS (
        SELECT 'icao_empresa' AS leg_column, icao AS code FROM ({CARRIERS})
        UNION ALL SELECT unnest(['icao_origem', 'icao_destino']), icao FROM airports
        UNION ALL SELECT dominio, codigo FROM operation_codes),
    used AS (
        FROM flight_legs UNPIVOT INCLUDE NULLS (code FOR leg_column IN (
            icao_empresa, icao_origem, icao_destino, codigo_di, codigo_tipo_linha)))
    SELECT leg_column, code, count(*) AS leg_rows, min(_arquivo_origem) AS first_file,
        max(_arquivo_origem) AS last_file
    FROM used ANTI JOIN (FROM known WHERE code <> '') USING (leg_column, code) GROUP BY 1, 2"""

DUPLICATE_LEGS_REPORT = f"""
    SELECT {LEG_KEY}, count(*) AS copies, count(DISTINCT _arquivo_origem) AS files,
        first(_arquivo_origem ORDER BY _ingerido_em, _arquivo_origem) AS kept_file,
        min(_ingerido_em) AS kept_ingested_at
    FROM ({FLIGHTS}) GROUP BY {LEG_KEY} HAVING copies > 1"""

PUNCTUALITY_NULLS_BY_STATUS = f"""
    SELECT situacao_voo, count(*) AS voos, count(*) - count(dep) AS partida_pontual_null
    FROM ({LEGS}) GROUP BY 1"""

_EXPECTED_HEADERS = list(FLIGHT_HEADERS.values())
_LINE_FIELDS = split_quoted_fields("line_text", '""')

FILE_LAYOUT_AUDIT = f"""
    WITH split AS (
        SELECT *, if(trim(line_text, ' ') = '', [], {_LINE_FIELDS}) AS fields FROM leg_file_lines),
    headed AS (
        SELECT split.*, coalesce(head.fields, []) AS header
        FROM split LEFT JOIN (FROM split WHERE line_no = 2) head USING (file_name))
    SELECT file_name,
        bool_or(line_no = 1 AND regexp_matches(line_text, '^\\x{{FEFF}}?Atualizado em: '))
            AS has_banner,
        list_has_all(header, {_EXPECTED_HEADERS}) AS accepted,
        coalesce(array_to_string(
            list_filter({_EXPECTED_HEADERS}, lambda name: name NOT IN header), ' | '), '')
            AS missing_headers,
        len(list_filter(header, lambda name: name NOT IN {_EXPECTED_HEADERS}))::int AS extra_headers,
        count(*) FILTER (line_no > 2 AND len(fields) > 0) AS data_lines,
        count(*) FILTER (line_no > 2 AND len(fields) = 0) AS blank_lines,
        count(*) FILTER (line_no > 2 AND len(fields) BETWEEN 1 AND len(header) - 1) AS short_lines,
        count(*) FILTER (line_no > 2 AND len(fields) > len(header)) AS long_lines
    FROM headed GROUP BY file_name, header"""

REGISTRY_FILE_AUDIT = f"""
    WITH lines AS (
        SELECT *, line_no > 2 AND trim(line, ' ') <> '' AS is_data,
            coalesce(any_value(fields) FILTER (line_no = 2 AND trim(line, ' ') <> '')
                OVER (PARTITION BY file_name), []) AS header
        FROM ({REGISTRY_LINES})),
    codes AS (
        SELECT _arquivo_origem AS file_name, icao, count(*) AS n, max(copies) AS most
        FROM (
            SELECT *, count(*) AS copies FROM ({DELIVERED_AIRPORTS}) GROUP BY ALL
            UNION ALL BY NAME SELECT *, count(*) AS copies FROM ({DELIVERED_CARRIERS}) GROUP BY ALL)
        GROUP BY 1, 2)
    SELECT layout.*, coalesce(sum(n), 0)::bigint AS distinct_rows,
        coalesce(max(most), 0) AS max_copies, count(icao) FILTER (n > 1) AS conflicting_codes
    FROM (
        SELECT file_name,
            count(*) FILTER (line_no = 1 AND regexp_matches(line, '^\\x{{FEFF}}?Atualizado em: '))
                > 0 AS has_banner,
            list_has_all(header, wanted) AS accepted,
            coalesce(array_to_string(
                list_filter(wanted, lambda name: name NOT IN header), ' | '), '')
                AS missing_headers,
            count(*) FILTER (is_data) AS data_lines,
            count(*) FILTER (line_no > 2 AND NOT is_data) AS blank_lines,
            count(*) FILTER (is_data AND len(fields) < len(header)) AS short_lines,
            count(*) FILTER (is_data AND len(fields) > len(header)) AS long_lines
        FROM lines GROUP BY file_name, header, wanted
    ) layout LEFT JOIN codes USING (file_name) GROUP BY ALL"""

_CLAIMS = {
    "every_leg_has_month": ("true", "mes_referencia IS NOT NULL"),
    "every_code_has_name": (
        "true",
        "'' NOT IN (nome_companhia, descricao_di, descricao_tipo_linha, nome_aeroporto_origem,"
        " nome_aeroporto_destino)",
    ),
    "cancelled_has_no_actual_times": (
        "voo_cancelado",
        "coalesce(partida_real, chegada_real) IS NULL",
    ),
    "out_of_range_has_no_metrics": (
        "atraso_fora_de_faixa",
        "coalesce(atraso_partida_min, atraso_chegada_min, minutos_recuperados) IS NULL",
    ),
    "null_delay_is_explained": (
        "atraso_partida_min IS NULL",
        "voo_cancelado OR atraso_fora_de_faixa OR partida_prevista IS NULL",
    ),
    "only_foreign_airports_lack_town": (
        "'Brasil' IN (pais_origem, pais_destino)",
        "if(pais_origem = 'Brasil', municipio_origem <> '', true)"
        " AND if(pais_destino = 'Brasil', municipio_destino <> '', true)",
    ),
    "scope_matches_countries": (
        "escopo_voo IN ('Domestico', 'Internacional') AND pais_origem || pais_destino IS NOT NULL",
        "(escopo_voo = 'Domestico') = (pais_origem = 'Brasil' AND pais_destino = 'Brasil')",
    ),
}

DESCRIPTION_CLAIM_AUDIT = f"WITH wide AS ({wide_table('flight_legs', 'airports', CARRIERS)})" + (
    " UNION ALL ".join(
        f"""SELECT '{name}' AS claim, count(*) AS covered,
            count(*) FILTER (({expectation}) IS NOT TRUE) AS counterexamples,
            counterexamples = 0 AS holds
        FROM wide WHERE {row_filter}"""
        for name, (row_filter, expectation) in _CLAIMS.items()
    )
)

REPORTED_FIGURE_PROVENANCE = f"""
    SELECT date_trunc('month', partida_prevista)::timestamp AS mes_referencia, icao_empresa,
        _arquivo_origem, max(_ingerido_em) AS ingerido_em, count(*) AS raw_rows,
        count(*) FILTER (NOT credited) AS duplicates_removed, count(*) FILTER (credited) AS legs,
        count(*) FILTER (credited AND situacao_voo = 'CANCELADO') AS cancelled,
        count(*) FILTER (credited AND implausible) AS masked, count(delay) AS rated,
        count(*) FILTER (delay <= 15) AS on_time, coalesce(sum(delay), 0)::bigint AS delay_minutes
    FROM (
        SELECT *,
            row_number() OVER (PARTITION BY {LEG_KEY} ORDER BY _ingerido_em, _arquivo_origem) = 1
                AS credited,
            (atraso_partida_min NOT BETWEEN -120 AND 1440
                OR atraso_chegada_min NOT BETWEEN -120 AND 1440) IS TRUE AS implausible,
            if(credited AND situacao_voo = 'REALIZADO' AND NOT implausible,
                atraso_partida_min, NULL) AS delay
        FROM ({FLIGHTS}))
    GROUP BY 1, 2, 3"""

ROWS_PER_SOURCE_FILE = """
    SELECT _arquivo_origem, count(*) AS linhas, max(_ingerido_em) AS ingerido_em
    FROM flight_legs GROUP BY 1"""

RAW_TIME_PROFILE = """
    SELECT count(*) AS linhas, count(*) - count(partida_real) AS partida_real_null_de_verdade,
        count(*) FILTER (partida_real = 'null') AS partida_real_string_null,
        count(*) FILTER (partida_prevista = 'null') AS partida_prevista_string_null,
        count(*) FILTER (contains(partida_prevista, '.')) AS com_fracao_de_segundo
    FROM flight_legs"""

EXACT_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) - count({column}) AS null_rows,
        count(*) FILTER ({column} = '') AS empty_rows,
        count(*) FILTER ({column} IN ('null', 'N/A')) AS placeholder_rows,
        max(length({column}))::int AS max_length, count(DISTINCT {column}) AS distinct_values
    FROM flight_legs""" for column in FLIGHT_HEADERS
)

CAST_SUCCESS_COUNTS = f"""
    SELECT count(COLUMNS('^(partida|chegada)_(prevista|real)$')) AS '\\0_ok',
        count(partida_real - partida_prevista) AS atraso_partida_ok,
        count(minutos_recuperados) AS minutos_recuperados_ok
    FROM ({FLIGHTS})"""

UNREADABLE_TIME_SHAPES = f"""
    SELECT time_column, regexp_replace(written, '[0-9]', '9', 'g') AS shape, count(*) AS leg_rows,
        min(written) AS example, min(_arquivo_origem) AS first_file
    FROM flight_legs UNPIVOT INCLUDE NULLS (written FOR time_column IN (
        partida_prevista, partida_real, chegada_prevista, chegada_real))
    WHERE {parse_timestamp("written")} IS NULL GROUP BY 1, 2"""

REPORTING_LAG_BY_FILE = f"""
    SELECT _arquivo_origem, date_diff('month', partida_prevista, _ingerido_em)::int AS months_later,
        count(*) AS leg_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY _arquivo_origem) AS share_of_file
    FROM ({FLIGHTS}) WHERE partida_prevista IS NOT NULL GROUP BY 1, 2"""

EARLIEST_SCHEDULED_LEGS = f"""
    SELECT icao_empresa, numero_voo, icao_origem, icao_destino, partida_prevista,
        partida_prevista_data, partida_prevista_hora, atraso_partida_min, atraso_chegada_min,
        minutos_recuperados, situacao_voo
    FROM ({FLIGHTS})
    ORDER BY {", ".join(f"{position} NULLS FIRST" for position in (5, 1, 2, 3, 4, 8, 9, 10, 11))}
    LIMIT 5"""

REGISTRY_KEY_COVERAGE = """
    SELECT 'nacional' AS origem_cadastro, count(*) AS linhas, count(nullif(icao, '')) AS com_icao
    FROM carriers_national
    UNION ALL SELECT 'estrangeira', count(*), count(nullif(icao, '')) FROM carriers_foreign"""

REGISTRY_LOOKUP = f"""
    SELECT 'aerodromos' AS tabela, icao, nome, municipio AS cidade, uf, situacao
    FROM airports WHERE icao IN ('SB5T', 'SB8K', 'SB9R', 'SB7Y')
    UNION ALL
    SELECT if(origem_cadastro = 'nacional', 'empresas_nacionais', 'empresas_estrangeiras'),
        icao, razao_social, cidade, uf, situacao
    FROM ({CARRIERS}) WHERE icao IN ('QGL', 'YIE', 'XKB', 'QHQ')"""

REGISTRY_FANOUT_RISK = " UNION ALL ".join(
    f"""SELECT *, leg_rows * (registry_rows - 1) AS extra_rows
    FROM (
        SELECT '{column}' AS leg_column, icao, count(*) AS registry_rows,
            (SELECT count(*) FROM flight_legs WHERE {column} = icao) AS leg_rows
        FROM ({registry}) WHERE icao <> '' GROUP BY icao HAVING count(*) > 1)"""
    for column, registry in [
        ("icao_origem", "FROM airports"),
        ("icao_destino", "FROM airports"),
        ("icao_empresa", CARRIERS),
    ]
)
