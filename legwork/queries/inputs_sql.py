"""DuckDB SQL for the intermediate results that the other `*_sql` modules build on."""

LEG_KEY = """icao_empresa, numero_voo, codigo_di, codigo_tipo_linha, icao_origem, icao_destino,
    partida_prevista, partida_real, chegada_prevista, chegada_real, situacao_voo"""


def parse_timestamp(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?"
    return (
        f"CASE WHEN regexp_full_match({expr}, '{pattern}')"
        f" THEN try_cast(left({expr}, 26) AS timestamp) END"
    )


def _timestamp_column(column: str) -> str:
    return f"{parse_timestamp(column)} AS {column}"


def _with_date_and_time(column: str) -> str:
    time_expr = f"strftime({column}, '%H:%M')"
    return f"{column}, {column}::date AS {column}_data, {time_expr} AS {column}_hora"


def typed_flights(raw_flights: str) -> str:
    """Return SQL that derives the silver columns from a raw table or parenthesised query."""
    return f"""
    SELECT icao_empresa, numero_voo, codigo_di, codigo_tipo_linha, icao_origem, icao_destino,
        {_with_date_and_time("partida_prevista")}, {_with_date_and_time("partida_real")},
        {_with_date_and_time("chegada_prevista")}, {_with_date_and_time("chegada_real")},
        situacao_voo, nullif(codigo_justificativa, 'N/A') AS codigo_justificativa,
        date_sub('minute', partida_prevista, partida_real)::int AS atraso_partida_min,
        date_sub('minute', chegada_prevista, chegada_real)::int AS atraso_chegada_min,
        atraso_partida_min - atraso_chegada_min AS minutos_recuperados,
        COLUMNS('^_')
    FROM (
        SELECT * REPLACE ({_timestamp_column("partida_prevista")}, {_timestamp_column("partida_real")},
            {_timestamp_column("chegada_prevista")}, {_timestamp_column("chegada_real")})
        FROM {raw_flights})"""


def leg_metrics(raw_flights: str) -> str:
    """Return SQL for deduplicated legs with delay, scope and calendar columns.

    The delays `dep` and `arr` are both NULL if either is out of range.
    """
    return f"""
    SELECT {LEG_KEY},
        coalesce(atraso_partida_min NOT BETWEEN -120 AND 1440, false)
            OR coalesce(atraso_chegada_min NOT BETWEEN -120 AND 1440, false) AS implausible,
        CASE WHEN NOT implausible THEN atraso_partida_min END AS dep,
        CASE WHEN NOT implausible THEN atraso_chegada_min END AS arr,
        situacao_voo = 'REALIZADO' AS flown,
        CASE WHEN codigo_tipo_linha IN ('N', 'C') THEN 'Domestico'
            WHEN codigo_tipo_linha IN ('I', 'G') THEN 'Internacional'
            ELSE 'Nao classificado' END AS escopo_voo,
        partida_prevista::date AS partida_prevista_data,
        hour(partida_prevista)::int AS hora_partida_prevista,
        ['domingo', 'segunda', 'terca', 'quarta', 'quinta', 'sexta', 'sabado']
            [dayofweek(partida_prevista) + 1] AS dia_semana,
        date_trunc('month', partida_prevista)::timestamp AS mes_referencia
    FROM (
        SELECT DISTINCT {LEG_KEY}, atraso_partida_min, atraso_chegada_min
        FROM ({typed_flights(raw_flights)}))"""


def dedupe_carriers(carriers: str) -> str:
    return f"""
    SELECT DISTINCT ON (icao) icao, razao_social, origem_cadastro
    FROM ({carriers}) WHERE icao <> ''
    ORDER BY icao, situacao IS DISTINCT FROM 'ATIVA', razao_social NULLS FIRST, origem_cadastro"""


def code_description(column: str) -> str:
    return f"""coalesce(
        (SELECT descricao FROM operation_codes WHERE dominio = '{column}' AND codigo = {column}),
        'Codigo nao catalogado (' || {column} || ')')"""


def airport_dimension(raw_flights: str, airports: str) -> str:
    return f"""
    SELECT code AS icao_aeroporto,
        coalesce(nome, 'AEROPORTO FORA DO CADASTRO ANAC (' || code || ')') AS nome_aeroporto,
        municipio AS municipio_aeroporto, uf AS uf_aeroporto,
        if(left(code, 2) IN ('SB', 'SD', 'SI', 'SJ', 'SN', 'SS', 'SW'), 'Brasil', 'Exterior')
            AS pais_aeroporto,
        icao IS NOT NULL AS no_cadastro_anac
    FROM (SELECT DISTINCT unnest([icao_origem, icao_destino]) AS code FROM {raw_flights})
    LEFT JOIN (
        SELECT DISTINCT ON (icao) icao, nome, municipio, uf FROM {airports}
        ORDER BY icao, nome NULLS FIRST, municipio NULLS FIRST, uf NULLS FIRST
    ) ON icao = code
    WHERE code <> ''"""


def flight_fact(raw_flights: str, carriers: str) -> str:
    return f"""
    SELECT icao_empresa,
        coalesce(razao_social, 'COMPANHIA NAO CADASTRADA (' || icao_empresa || ')')
            AS nome_companhia,
        origem_cadastro AS cadastro_companhia, numero_voo,
        codigo_di, {code_description("codigo_di")} AS descricao_di,
        codigo_tipo_linha, {code_description("codigo_tipo_linha")} AS descricao_tipo_linha,
        escopo_voo, icao_origem, icao_destino, icao_origem || ' - ' || icao_destino AS rota,
        partida_prevista, partida_prevista_data,
        strftime(partida_prevista, '%H:%M') AS partida_prevista_hora,
        hora_partida_prevista, dia_semana, mes_referencia,
        partida_real, chegada_prevista, chegada_real,
        dep AS atraso_partida_min, arr AS atraso_chegada_min, dep - arr AS minutos_recuperados,
        implausible AS atraso_fora_de_faixa,
        dep <= 15 AS partida_pontual, arr <= 15 AS chegada_pontual,
        situacao_voo, situacao_voo = 'CANCELADO' AS voo_cancelado, flown AS voo_realizado
    FROM ({leg_metrics(raw_flights)}) LEFT JOIN ({dedupe_carriers(carriers)}) ON icao = icao_empresa"""


def wide_table(raw_flights: str, airports: str, carriers: str) -> str:
    return f"""
    WITH dimension AS ({airport_dimension(raw_flights, airports)})
    SELECT icao_empresa, nome_companhia, numero_voo, codigo_di, descricao_di, codigo_tipo_linha,
        descricao_tipo_linha, escopo_voo,
        icao_origem, o.nome_aeroporto AS nome_aeroporto_origem,
        o.municipio_aeroporto AS municipio_origem, o.uf_aeroporto AS uf_origem,
        o.pais_aeroporto AS pais_origem,
        icao_destino, d.nome_aeroporto AS nome_aeroporto_destino,
        d.municipio_aeroporto AS municipio_destino, d.uf_aeroporto AS uf_destino,
        d.pais_aeroporto AS pais_destino,
        rota AS rota_icao,
        coalesce(municipio_origem, icao_origem) || ' - '
            || coalesce(municipio_destino, icao_destino) AS rota_municipios,
        partida_prevista, partida_prevista_data, partida_prevista_hora, hora_partida_prevista,
        dia_semana, mes_referencia, partida_real, chegada_prevista, chegada_real,
        atraso_partida_min, atraso_chegada_min, minutos_recuperados, atraso_fora_de_faixa,
        partida_pontual, chegada_pontual, situacao_voo, voo_realizado, voo_cancelado
    FROM ({flight_fact(raw_flights, carriers)})
    LEFT JOIN dimension o ON o.icao_aeroporto = icao_origem
    LEFT JOIN dimension d ON d.icao_aeroporto = icao_destino"""


def split_quoted_fields(line: str, escaped_quote: str) -> str:
    """Return SQL that splits a line into a list of fields and strips their enclosing quotes."""
    escape_pattern = escaped_quote.replace("\\", "\\\\")
    return f"""list_transform(
        regexp_extract_all({line} || ';', '("(?:{escape_pattern}|[^"])*"|[^;]*);', 1),
        lambda field: if(field LIKE '"%"', replace(field[2:-2], '{escaped_quote}', '"'), field))"""


def parse_file_rows(lines_sql: str, fields_expr: str, headers: dict[str, str]) -> str:
    """Return SQL that parses the data rows of every file that has the required headers.

    `lines_sql` must provide the columns `file_name`, `line_no` and `line`.
    """
    columns = ", ".join(
        f"nullif(body.fields[list_position(head.fields, '{header}')], '') AS {column}"
        for column, header in headers.items()
    )
    return f"""
    WITH split AS (SELECT *, {fields_expr} AS fields FROM ({lines_sql}))
    SELECT {columns}, file_name AS _arquivo_origem
    FROM split body JOIN split head USING (file_name)
    WHERE head.line_no = 2 AND list_has_all(head.fields, {list(headers.values())})
        AND body.line_no > 2 AND trim(body.line, ' ') <> ''"""


FLIGHT_HEADERS = {
    "icao_empresa": "ICAO Empresa Aérea",
    "numero_voo": "Número Voo",
    "codigo_di": "Código Autorização (DI)",
    "codigo_tipo_linha": "Código Tipo Linha",
    "icao_origem": "ICAO Aeródromo Origem",
    "icao_destino": "ICAO Aeródromo Destino",
    "partida_prevista": "Partida Prevista",
    "partida_real": "Partida Real",
    "chegada_prevista": "Chegada Prevista",
    "chegada_real": "Chegada Real",
    "situacao_voo": "Situação Voo",
    "codigo_justificativa": "Código Justificativa",
}

DELIVERED_FLIGHTS = parse_file_rows(
    "SELECT file_name, line_no, line_text AS line FROM leg_file_lines",
    split_quoted_fields("line", '""'),
    FLIGHT_HEADERS,
)

_AIRPORT_HEADERS = {
    "icao": "Código OACI",
    "ciad": "CIAD",
    "nome": "Nome",
    "municipio": "Município",
    "uf": "UF",
    "municipio_servido": "Município Servido",
    "uf_servido": "UF Servido",
    "latitude": "Latitude",
    "longitude": "Longitude",
    "altitude": "Altitude",
    "situacao": "Situação",
}
# In ISO-8859-1 each byte is the code point of its character.
_AIRPORT_LINES = """
    SELECT file_name, line_no, coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(line_bytes), '..'),
        lambda byte: chr(('0x' || byte)::int)), ''), '') AS line
    FROM registry_file_lines WHERE file_name = 'aerodromos.csv'"""
_AIRPORT_FIELDS = "string_split(line, ';')"
DELIVERED_AIRPORTS = parse_file_rows(_AIRPORT_LINES, _AIRPORT_FIELDS, _AIRPORT_HEADERS)

_CARRIER_HEADERS = {
    "icao": "ICAO",
    "sigla_iata": "Estrangeira",
    "razao_social": "Razao",
    "servico": "Servico",
    "cidade": "Cidade",
    "uf": "UF",
    "situacao": "Ativa",
}
_CARRIER_LINES = """
    SELECT file_name, line_no, decode(line_bytes) AS line FROM registry_file_lines
    WHERE file_name IN ('empresas_nacionais.csv', 'empresas_estrangeiras.csv')"""
_CARRIER_FIELDS = split_quoted_fields("line", '\\"')
DELIVERED_CARRIERS = parse_file_rows(_CARRIER_LINES, _CARRIER_FIELDS, _CARRIER_HEADERS)

# Join each registry's required headers (`wanted`) to its parsed lines.
# A missing file yields one row with NULL line columns.
REGISTRY_LINES = f"""
    FROM (VALUES
        ('aerodromos.csv', {list(_AIRPORT_HEADERS.values())}),
        ('empresas_nacionais.csv', {list(_CARRIER_HEADERS.values())}),
        ('empresas_estrangeiras.csv', {list(_CARRIER_HEADERS.values())})
    ) AS registries(file_name, wanted)
    LEFT JOIN (
        SELECT *, {_AIRPORT_FIELDS} AS fields FROM ({_AIRPORT_LINES})
        UNION ALL SELECT *, {_CARRIER_FIELDS} FROM ({_CARRIER_LINES})
    ) USING (file_name)"""

FLIGHTS = typed_flights("flight_legs")
LEGS = leg_metrics("flight_legs")
DIMENSION = airport_dimension("flight_legs", "airports")

CARRIERS = """
    SELECT icao, sigla_iata, razao_social, servico, cidade, uf, situacao, origem_cadastro,
        _arquivo_origem, _ingerido_em
    FROM (
        SELECT *, 'nacional' AS origem_cadastro FROM carriers_national
        UNION ALL SELECT *, 'estrangeira' FROM carriers_foreign)"""

DELIVERIES = (
    "SELECT *, 0 AS versao FROM flight_legs UNION ALL SELECT * FROM leg_reloads"
)


def legs_as_of(version: int | None = None) -> str:
    """Return SQL for the snapshot of raw legs as of load `version` (the latest by default)."""
    return f"""
    SELECT * FROM ({DELIVERIES}) {"" if version is None else f"WHERE versao <= {version}"}
    QUALIFY versao = max(versao) OVER (PARTITION BY _arquivo_origem)"""
