"""DuckDB reference SQL for the output tables of the queries in `streams`."""

from legwork.queries.inputs_sql import (
    CARRIERS,
    DELIVERED_FLIGHTS,
    LEGS,
    flight_fact,
    legs_as_of,
    typed_flights,
)
from legwork.queries.quality_sql import rule_metrics

STREAM_FILES_TO_SILVER = typed_flights(f"({DELIVERED_FLIGHTS})")

STREAM_QUALITY_QUARANTINE = rule_metrics(by="_arquivo_origem,")

STREAM_GOLD_FACT = flight_fact("flight_legs", CARRIERS)

STREAM_AIRPORT_DAILY_PUNCTUALITY = f"""
    SELECT icao_origem, partida_prevista_data, count(*) AS legs,
        count(*) FILTER (situacao_voo = 'CANCELADO') AS cancelled,
        count(dep) FILTER (flown) AS rated, count(*) FILTER (flown AND dep > 15) AS late,
        avg(dep) FILTER (flown) AS avg_dep_delay
    FROM ({LEGS}) WHERE icao_origem <> '' AND partida_prevista IS NOT NULL GROUP BY 1, 2"""

STREAM_REPUBLISHED_FILES = f"""
    SELECT _arquivo_origem, icao_empresa, versao, count(*) AS leg_rows,
        count(*) FILTER (situacao_voo = 'REALIZADO') AS performed,
        count(*) FILTER (situacao_voo = 'CANCELADO') AS cancelled
    FROM ({legs_as_of()}) GROUP BY 1, 2, 3"""

STREAM_LINEAGE_EDGES = """
    SELECT if(source_table_full_name <> '', source_table_full_name, '(arquivo no volume)')
        AS origem, target_table_full_name AS destino,
        count(*) AS n_events, min(event_time) AS first_seen, max(event_time) AS last_seen
    FROM lineage_log WHERE destino <> '' GROUP BY 1, 2"""
