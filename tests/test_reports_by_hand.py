"""Check reports on small synthetic datasets against manually calculated results."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest

from legwork.governance.documentation import TABLE_KEY
from legwork.queries import governance, punctuality
from tests.builders import make_airport, make_leg, collect_sorted_rows, write_tables

CANCELLED = {"dep": None, "arr": None, "situacao_voo": "CANCELADO"}
UNSCHEDULED = {"partida_prevista": "null"}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, *columns, **tables):
        flight_numbers = map(str, count())
        legs = [
            {**row, "numero_voo": next(flight_numbers)}
            for row in tables.pop("legs", [])
        ]
        return collect_sorted_rows(
            query(spark, write_tables(tmp_path, flight_legs=legs, **tables)), *columns
        )

    return run_report


def _make_leg_on_day(month_day: str, hour: int = 10, **overrides) -> dict:
    return make_leg(f"2026-{month_day} {hour:02d}:00:00", **overrides)


def _make_lineage_event(source, target, days_ago=0) -> dict:
    event_time = datetime(2026, 8, 20) - timedelta(days=days_ago)
    edge = {"source_table_full_name": source, "target_table_full_name": target}
    return {**edge, "event_time": event_time, "event_date": event_time.date()}


def _make_catalog_column(table: str, column="id", comment=None) -> dict:
    table_key = dict(zip(TABLE_KEY, table.split("."), strict=True))
    return {**table_key, "column_name": column, "comment": comment}


def test_scope_comparison_metrics(report):
    legs = [
        make_leg(dep=15, arr=16),
        make_leg(dep=16, arr=-4, codigo_tipo_linha="C"),
        make_leg(dep=1441),
    ]
    legs += [
        make_leg(**CANCELLED),
        make_leg(**CANCELLED, codigo_tipo_linha="G"),
        make_leg(codigo_tipo_linha="n"),
    ]
    assert report(punctuality.scope_comparison, legs=legs) == [
        ("Domestico", 4, 3, 1, 0.25, 15.5, 6, 0.5, 0.5),
        ("Internacional", 1, 0, 1, 1, None, None, None, None),
        ("Nao classificado", 1, 1, 0, 0, 0, 0, 1, 1),
    ]


@pytest.fixture
def network():
    return_route = {"icao_origem": "SBBB", "icao_destino": "SBAA"}
    legs = [
        make_leg(dep=10),
        make_leg(dep=30),
        make_leg(**return_route),
        make_leg(icao_destino="KXYZ"),
        make_leg(icao_origem=None),
    ]
    return {
        "legs": legs,
        "airports": [make_airport("SBAA", municipio="Vila", uf="Acre")] * 2,
    }


def test_routes_are_directional_and_fall_back_to_icao_codes(report, network):
    columns = ("rota_icao", "rota_municipios", "legs", "avg_dep_delay")
    assert report(punctuality.route_performance, *columns, **network) == [
        (None, None, 1, 0),
        ("SBAA - KXYZ", "Vila - KXYZ", 1, 0),
        ("SBAA - SBBB", "Vila - SBBB", 2, 20),
        ("SBBB - SBAA", "SBBB - Vila", 1, 0),
    ]


def test_state_flows_group_by_origin_and_destination(report, network):
    columns = ("pais_origem", "uf_origem", "pais_destino", "uf_destino", "legs")
    assert report(punctuality.state_flow_performance, *columns, **network) == [
        (None, None, "Brasil", None, 1),
        ("Brasil", None, "Brasil", "Acre", 1),
        ("Brasil", "Acre", "Brasil", None, 2),
        ("Brasil", "Acre", "Exterior", None, 1),
    ]


def test_rolling_seven_day_rate_uses_calendar_days_across_gaps(report):
    legs = [_make_leg_on_day("01-01", dep=20)] * 3 + [
        _make_leg_on_day("01-07"),
        _make_leg_on_day("01-08"),
        _make_leg_on_day("01-20", dep=20),
    ]
    columns = ("partida_prevista_data", "dep_on_time_rate", "dep_on_time_rate_7d")
    assert report(
        punctuality.delay_trend_daily, *columns, legs=[*legs, make_leg(**UNSCHEDULED)]
    ) == [
        (None, None, None),
        (date(2026, 1, 1), 0, 0),
        (date(2026, 1, 7), 1, 0.25),
        (date(2026, 1, 8), 1, 1),
        (date(2026, 1, 20), 0, 0),
    ]


def test_monthly_trend_groups_by_scheduled_departure_month(report):
    legs = [
        _make_leg_on_day("01-31", 23, dep=90),
        _make_leg_on_day("01-01", 0, dep=10),
        _make_leg_on_day("03-01"),
        make_leg(**UNSCHEDULED),
    ]
    rows = report(
        punctuality.delay_trend_monthly, "mes_referencia", "avg_dep_delay", legs=legs
    )
    assert rows == [
        (None, None),
        (datetime(2026, 1, 1), 50),
        (datetime(2026, 3, 1), 0),
    ]


def test_cube_distinguishes_null_hour_from_subtotal(report):
    legs = [
        _make_leg_on_day("01-05", 6),
        _make_leg_on_day("01-05", 7),
        make_leg(**UNSCHEDULED),
    ]
    columns = ("totalled", "dia_semana", "hora_partida_prevista", "legs")
    rows = report(punctuality.punctuality_cube, *columns, legs=legs)
    assert [row for row in rows if row[0] > 4] == [
        (5, None, None, 1),
        (5, "segunda", None, 2),
        (6, None, None, 1),
        (6, None, 6, 1),
        (6, None, 7, 1),
        (7, None, None, 3),
    ]


def test_monthly_ranking_handles_ties_and_missing_previous_month(report):
    departures = [("01", "A", 0), ("01", "B", 0), ("01", "C", 20), ("02", "C", 0)]
    departures += [("03", "A", 20), ("03", "C", 0), ("03", "", 0)]
    legs = [
        _make_leg_on_day(f"{month}-10", icao_empresa=carrier, dep=delay)
        for month, carrier, delay in departures
    ]
    rows = report(punctuality.carrier_monthly_ranking, legs=legs)
    assert [(row[0].month, row[1], *row[4:]) for row in rows] == [
        (1, "A", 1, None, None),
        (1, "B", 1, None, None),
        (1, "C", 3, None, None),
        (2, "C", 1, 0, 3),
        (3, "A", 2, None, None),
        (3, "C", 1, 1, 1),
    ]


def test_carrier_lateness_is_adjusted_for_departure_slots(report):
    departures = [
        ("A", 18, 20),
        ("A", 18, 20),
        ("B", 18, 20),
        ("B", 18, 0),
        ("B", 6, 0),
        ("C", 6, 0),
    ]
    legs = [
        _make_leg_on_day("01-05", hour, icao_empresa=carrier, dep=delay)
        for carrier, hour, delay in departures
    ]
    assert report(punctuality.carrier_adjusted_lateness, legs=legs) == [
        ("A", 2, 2, 1.5, 2 / 1.5),
        ("B", 3, 1, 1.5, 1 / 1.5),
        ("C", 1, 0, 0, None),
    ]


def test_reports_tag_policy_violations(report):
    table = {"catalog_name": "c", "schema_name": "silver", "table_name": "t"}
    tag_values = {
        "camada": "gold",
        "Dominio": "x",
        "fonte": "",
        "grao": "leg",
        "other": None,
    }
    tags = [
        {**table, "tag_name": name, "tag_value": value}
        for name, value in tag_values.items()
    ]
    columns = [
        _make_catalog_column("c.silver.t"),
        _make_catalog_column("c.silver.t", "more"),
        _make_catalog_column("c.bronze.t"),
    ]
    violations = report(
        governance.tag_policy_gaps, catalog_columns=columns, catalog_tags=tags
    )
    assert [row[3:] for row in violations] == [
        ("camada", "wrong_layer", "gold"),
        ("dominio", "missing", None),
        ("fonte", "empty", ""),
    ]


def test_comments_are_inherited_only_from_first_direct_source_by_name(report):
    comments = {"a": "", "b": "from b", "c": "from c", "d": None, "e": None, "f": " "}
    columns = [
        _make_catalog_column(f"x.y.{name}", comment=text)
        for name, text in comments.items()
    ]
    events = [
        _make_lineage_event(f"x.y.{s}", f"x.y.{t}")
        for s, t in ("ad", "bd", "bd", "cd", "de", "bf")
    ]
    rows = report(
        governance.column_comment_inheritance,
        catalog_columns=columns,
        lineage_log=events,
    )
    assert rows == [("x.y.d", "id", 2, "x.y.b", "from b")]


def test_recent_lineage_uses_inclusive_seven_day_lookback(report):
    events = [
        _make_lineage_event("seven", "aviacao.a.b", 7),
        _make_lineage_event("eight", "aviacao.a.b", 8),
    ]
    events += [
        _make_lineage_event("", "aviacao.a.b", 1),
        _make_lineage_event("latest", "aviacao_dev.a.b"),
    ]
    edges = report(governance.lineage_recent_edges, "origem", lineage_log=events)
    assert edges == [("(arquivo no volume)",), ("seven",)]
