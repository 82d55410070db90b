"""DuckDB reference SQL for the queries in `punctuality`."""

from legwork.queries.inputs_sql import (
    CARRIERS,
    DIMENSION,
    FLIGHTS,
    LEGS,
    dedupe_carriers,
    code_description,
)

_MEASURES = """
    count(*) AS legs, count(*) FILTER (flown) AS performed,
    count(*) FILTER (situacao_voo = 'CANCELADO') AS cancelled, cancelled / legs AS cancel_rate,
    avg(dep) FILTER (flown) AS avg_dep_delay, avg(arr) FILTER (flown) AS avg_arr_delay,
    avg((dep <= 15)::int) FILTER (flown) AS dep_on_time_rate,
    avg((arr <= 15)::int) FILTER (flown) AS arr_on_time_rate"""

_LEGS_WITH_AIRPORTS = f"""({LEGS})
    LEFT JOIN ({DIMENSION}) o ON o.icao_aeroporto = icao_origem
    LEFT JOIN ({DIMENSION}) d ON d.icao_aeroporto = icao_destino"""

DELAY_BY_HOUR = f"SELECT hora_partida_prevista, {_MEASURES} FROM ({LEGS}) GROUP BY 1"

DELAY_TREND_DAILY = f"""
    WITH all_legs AS MATERIALIZED ({LEGS})
    SELECT *, (
        SELECT avg((dep <= 15)::int) FROM all_legs pooled
        WHERE flown AND days.partida_prevista_data - pooled.partida_prevista_data BETWEEN 0 AND 6
    ) AS dep_on_time_rate_7d
    FROM (SELECT partida_prevista_data, {_MEASURES} FROM all_legs GROUP BY 1) days"""

DELAY_TREND_MONTHLY = f"SELECT mes_referencia, {_MEASURES} FROM ({LEGS}) GROUP BY 1"

PUNCTUALITY_CUBE = f"""
    SELECT grouping(escopo_voo, dia_semana, hora_partida_prevista)::int AS totalled,
        escopo_voo, dia_semana, hora_partida_prevista, {_MEASURES}
    FROM ({LEGS}) GROUP BY CUBE (escopo_voo, dia_semana, hora_partida_prevista)
    HAVING count(*) > 0"""

CARRIER_PERFORMANCE = f"""
    SELECT icao_empresa,
        coalesce(razao_social, 'COMPANHIA NAO CADASTRADA (' || icao_empresa || ')')
            AS nome_companhia, {_MEASURES}
    FROM ({LEGS}) LEFT JOIN ({dedupe_carriers(CARRIERS)}) ON icao = icao_empresa GROUP BY 1, 2"""

SCOPE_COMPARISON = f"SELECT escopo_voo, {_MEASURES} FROM ({LEGS}) GROUP BY 1"

OPERATION_TYPE_PERFORMANCE = f"""
    SELECT codigo_di, {code_description("codigo_di")} AS descricao_di,
        codigo_tipo_linha, {code_description("codigo_tipo_linha")} AS descricao_tipo_linha,
        {_MEASURES}
    FROM ({LEGS}) GROUP BY codigo_di, codigo_tipo_linha"""

PUNCTUALITY_BY_THRESHOLD = f"""
    SELECT icao_empresa, threshold_min,
        count(dep) FILTER (flown) AS dep_rated, count(arr) FILTER (flown) AS arr_rated,
        avg((dep <= threshold_min)::int) FILTER (flown) AS dep_on_time_rate,
        avg((arr <= threshold_min)::int) FILTER (flown) AS arr_on_time_rate
    FROM (SELECT *, unnest([15, 30]) AS threshold_min FROM ({LEGS})) GROUP BY 1, 2"""

CARRIER_MONTHLY_RANKING = f"""
    WITH ranked AS (
        SELECT mes_referencia, icao_empresa, count(*) AS rated,
            count(*) FILTER (dep <= 15) / rated AS dep_on_time_rate,
            (rank() OVER (PARTITION BY mes_referencia ORDER BY dep_on_time_rate DESC))::int
                AS month_rank
        FROM ({LEGS}) WHERE flown AND dep IS NOT NULL AND icao_empresa <> '' GROUP BY 1, 2)
    SELECT ranked.*, earlier.dep_on_time_rate AS previous_rate, earlier.month_rank AS previous_rank
    FROM ranked LEFT JOIN ranked earlier ON earlier.icao_empresa = ranked.icao_empresa
        AND earlier.mes_referencia = ranked.mes_referencia - INTERVAL 1 MONTH"""

CARRIER_ADJUSTED_LATENESS = f"""
    SELECT icao_empresa, count(*) AS rated, count(*) FILTER (dep > 15) AS late,
        sum(slot_rate) AS expected_late, late / nullif(expected_late, 0) AS late_ratio
    FROM (
        SELECT *, avg((dep > 15)::int) OVER (PARTITION BY icao_origem, hora_partida_prevista)
            AS slot_rate
        FROM ({LEGS}) WHERE flown AND dep IS NOT NULL AND icao_empresa <> '' AND icao_origem <> '')
    GROUP BY 1"""

APPROX_DELAY_PERCENTILES = f"""
    SELECT icao_empresa, rated, delays[(rated * 50 + 99) // 100] AS p50,
        delays[(rated * 90 + 99) // 100] AS p90, delays[(rated * 99 + 99) // 100] AS p99
    FROM (
        SELECT icao_empresa, count(*) AS rated, list(arr ORDER BY arr) AS delays
        FROM ({LEGS}) WHERE flown AND arr IS NOT NULL GROUP BY 1)"""

ROUTE_PERFORMANCE = f"""
    SELECT icao_origem, icao_destino, icao_origem || ' - ' || icao_destino AS rota_icao,
        coalesce(o.municipio_aeroporto, icao_origem) || ' - '
            || coalesce(d.municipio_aeroporto, icao_destino) AS rota_municipios, {_MEASURES}
    FROM {_LEGS_WITH_AIRPORTS} GROUP BY 1, 2, 3, 4"""

STATE_FLOW_PERFORMANCE = f"""
    SELECT o.pais_aeroporto AS pais_origem, o.uf_aeroporto AS uf_origem,
        d.pais_aeroporto AS pais_destino, d.uf_aeroporto AS uf_destino, {_MEASURES}
    FROM {_LEGS_WITH_AIRPORTS} GROUP BY 1, 2, 3, 4"""

AIRPORT_PERFORMANCE = f"""
    WITH all_legs AS MATERIALIZED ({LEGS})
    SELECT icao_aeroporto, movement, nome_aeroporto, pais_aeroporto, count(*) AS legs,
        count(*) FILTER (situacao_voo = 'CANCELADO') AS cancelled,
        count(delay) FILTER (flown) AS rated, avg(delay) FILTER (flown) AS avg_delay,
        avg((delay <= 15)::int) FILTER (flown) AS on_time_rate
    FROM (
        SELECT *, icao_origem AS icao_aeroporto, 'departure' AS movement, dep AS delay FROM all_legs
        UNION ALL SELECT *, icao_destino, 'arrival', arr FROM all_legs)
    JOIN ({DIMENSION}) USING (icao_aeroporto) GROUP BY 1, 2, 3, 4"""

CRITICAL_HOURS_BY_AIRPORT = f"""
    SELECT icao_origem,
        (row_number() OVER (
            PARTITION BY icao_origem ORDER BY late DESC, hora_partida_prevista))::int AS hour_rank,
        hora_partida_prevista, rated, late, late / rated AS late_rate, avg_dep_delay
    FROM (
        SELECT icao_origem, hora_partida_prevista, count(*) AS rated,
            count(*) FILTER (dep > 15) AS late, avg(dep) AS avg_dep_delay
        FROM ({LEGS}) WHERE flown AND dep IS NOT NULL AND icao_origem <> '' GROUP BY 1, 2)
    WHERE late > 0 QUALIFY hour_rank <= 3"""

APPROX_TOP_LATE_ROUTES = f"""
    SELECT icao_origem, icao_destino, count(*) AS approx_late,
        (sum(count(*)) OVER ())::bigint AS total_late
    FROM ({LEGS}) WHERE flown AND dep > 15 AND icao_origem <> '' AND icao_destino <> ''
    GROUP BY 1, 2 QUALIFY approx_late * 500 >= total_late"""

EXACT_DISTINCT_FLIGHTS = f"""
    SELECT icao_origem, period, count(*) AS leg_rows,
        count(DISTINCT (icao_empresa, numero_voo)) AS flights
    FROM (
        SELECT *, unnest([strftime(partida_prevista, '%Y-%m'), 'all']) AS period FROM ({FLIGHTS})
        WHERE partida_prevista IS NOT NULL
            AND icao_origem <> '' AND icao_empresa <> '' AND numero_voo <> '')
    GROUP BY 1, 2"""

RECOVERY_OUTCOMES = f"""
    SELECT count(*) AS recuperou_algum_minuto,
        count(*) FILTER (arr <= 0) AS chegou_adiantado_ou_no_horario,
        count(*) FILTER (arr > 0) AS chegou_atrasado_mesmo_assim,
        count(*) FILTER (arr > 15) AS chegou_atrasado_mais_de_15
    FROM ({LEGS}) WHERE dep > arr"""

RECOVERY_BY_FLIGHT_LENGTH = f"""
    SELECT date_sub('hour', partida_prevista, chegada_prevista)::int AS scheduled_hours,
        count(*) AS late_departures, avg(dep - arr) AS avg_recovered,
        count(*) FILTER (dep > arr) AS recovered_some,
        count(*) FILTER (arr <= 15) AS arrived_on_time
    FROM ({LEGS})
    WHERE flown AND dep > 15 AND arr IS NOT NULL AND chegada_prevista > partida_prevista
    GROUP BY 1"""

DELAY_CASCADE_BETWEEN_LEGS = f"""
    WITH usable AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id FROM ({LEGS})
        WHERE flown AND dep IS NOT NULL AND arr IS NOT NULL AND icao_empresa <> ''
            AND numero_voo <> '' AND icao_origem <> '' AND icao_destino <> ''),
    connected AS (
        SELECT DISTINCT ON (leg.id) leg.hora_partida_prevista, leg.dep, inbound.arr
        FROM usable leg JOIN usable inbound USING (icao_empresa, numero_voo)
        WHERE inbound.id <> leg.id AND inbound.icao_destino = leg.icao_origem
            AND inbound.chegada_prevista
                BETWEEN leg.partida_prevista - INTERVAL 6 HOUR AND leg.partida_prevista
        ORDER BY leg.id, inbound.chegada_prevista DESC, inbound.arr DESC)
    SELECT hora_partida_prevista, arr > 15 AS inbound_late, count(*) AS legs,
        avg(arr) AS avg_inbound_delay, avg(dep) AS avg_dep_delay, avg((dep > 15)::int) AS late_rate
    FROM connected GROUP BY 1, 2"""
