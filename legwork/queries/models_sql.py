"""DuckDB SQL for the rows that the queries in `models` score, without the predictions."""

from legwork.queries.inputs_sql import LEG_KEY, LEGS

_HOLDOUT_LEGS = f"({LEGS}) WHERE partida_prevista >= '2026-05-01'"

LATE_DEPARTURE_OUTCOMES = f"""
    SELECT {LEG_KEY}, dep > 15 AS late FROM {_HOLDOUT_LEGS} AND flown AND dep IS NOT NULL"""

CANCELLATION_OUTCOMES = f"""
    SELECT {LEG_KEY}, NOT flown AS cancelled
    FROM {_HOLDOUT_LEGS} AND situacao_voo IN ('REALIZADO', 'CANCELADO')"""

ARRIVAL_DELAY_OUTCOMES = f"""
    SELECT {LEG_KEY}, dep AS atraso_partida_min, arr AS atraso_chegada_min
    FROM {_HOLDOUT_LEGS} AND flown AND dep IS NOT NULL AND arr IS NOT NULL"""

AIRPORT_DELAY_PROFILES = f"""
    SELECT icao_origem, count(*) AS rated,
        coalesce(avg(late) FILTER (band = 0), avg(late)) AS rate_night,
        coalesce(avg(late) FILTER (band = 1), avg(late)) AS rate_morning,
        coalesce(avg(late) FILTER (band = 2), avg(late)) AS rate_afternoon,
        coalesce(avg(late) FILTER (band = 3), avg(late)) AS rate_evening
    FROM (
        SELECT icao_origem, hora_partida_prevista // 6 AS band, (dep > 15)::int AS late
        FROM ({LEGS}) WHERE flown AND dep IS NOT NULL AND icao_origem <> '')
    GROUP BY 1 HAVING rated >= 30"""
