"""Business rule tests. Each case varies one aspect of an otherwise valid flight leg."""

import pytest

from legwork.analytics import recovery
from legwork.operators.quality import failure_reasons
from legwork.plans import bronze, gold, quality, silver
from tests.builders import (
    make_airport,
    make_carrier,
    make_df,
    make_leg,
    collect_sorted_rows,
)

CASES = {
    "valid": (
        make_leg(dep=15, arr=16),
        "",
        {"partida_pontual": True, "chegada_pontual": False},
    ),
    "bounds": (make_leg(dep=-120, arr=1440), "", {"atraso_fora_de_faixa": False}),
    "recovered_but_late": (
        make_leg(dep=40, arr=20),
        "",
        {"minutos_recuperados": 20, "chegada_pontual": False},
    ),
    "one_implausible_delay_masks_all": (
        make_leg(dep=-121),
        "atraso_partida_plausivel",
        {
            "atraso_fora_de_faixa": True,
            "atraso_chegada_min": None,
            "chegada_pontual": None,
        },
    ),
    "arrives_as_it_departs": (
        make_leg(minutes=0, arr=5),
        "chegada_prevista_depois_da_partida_prevista",
        {"atraso_chegada_min": 5},
    ),
    "cancelled": (
        make_leg(dep=None, arr=None, situacao_voo="CANCELADO"),
        "",
        {"voo_cancelado": True, "voo_realizado": False, "partida_pontual": None},
    ),
    "cancelled_with_times": (
        make_leg(dep=20, situacao_voo="CANCELADO"),
        "",
        {"atraso_partida_min": 20},
    ),
    "unscheduled": (
        make_leg(partida_prevista="null", chegada_prevista="null"),
        "horarios_previstos_presentes",
        {"dia_semana": None, "mes_referencia": None, "atraso_fora_de_faixa": False},
    ),
    "null_status": (
        make_leg(situacao_voo=None),
        "situacao_voo_conhecida",
        {"voo_cancelado": None},
    ),
    "null_carrier": (
        make_leg(icao_empresa=None),
        "empresa_no_cadastro_anac",
        {"nome_companhia": None},
    ),
    "unknown_carrier_and_origin": (
        make_leg(icao_empresa="aaa", icao_origem="KXYZ"),
        "empresa_no_cadastro_anac | aeroporto_origem_no_cadastro_anac",
        {"nome_companhia": "COMPANHIA NAO CADASTRADA (aaa)", "rota": "KXYZ - SBBB"},
    ),
    "uncatalogued_code": (
        make_leg(codigo_di="1"),
        "",
        {"descricao_di": "Codigo nao catalogado (1)", "nome_companhia": "Nova"},
    ),
}


@pytest.fixture(scope="module")
def typed(spark):
    raw_legs = [{**row, "numero_voo": name} for name, (row, _, _) in CASES.items()]
    national_carriers = make_df(
        spark, "carriers_national", [make_carrier("AAA", "Antiga", "INATIVA")]
    )
    foreign_carriers = make_df(spark, "carriers_foreign", [make_carrier("AAA", "Nova")])
    airports = [
        make_airport("SBAA", "B"),
        make_airport("SBAA", "A"),
        make_airport("SBBB", None),
        make_airport("SBZZ"),
    ]
    return silver.TypedTables(
        silver.silver_flights(make_df(spark, "flight_legs", raw_legs)),
        silver.silver_carriers(national_carriers, foreign_carriers),
        silver.silver_airports(make_df(spark, "airports", airports)),
        bronze.build_default_codes(spark),
    )


@pytest.fixture(scope="module")
def fact(typed):
    rows = gold.flight_fact(typed.flights, typed.carriers, typed.codes).collect()
    assert len(rows) == len(CASES)
    return {row.numero_voo: row.asDict() for row in rows}


@pytest.fixture(scope="module")
def reasons(typed):
    flagged_df = quality.add_registry_flags(
        typed.flights, typed.airports, typed.carriers
    )
    return dict(
        flagged_df.select("numero_voo", failure_reasons(quality.leg_rules())).collect()
    )


@pytest.mark.parametrize("case", CASES)
def test_failed_rules_and_fact_columns_match_expected(case, reasons, fact):
    _, failed_rules, expected_values = CASES[case]
    assert reasons[case] == failed_rules
    assert {name: fact[case][name] for name in expected_values} == expected_values


def test_airport_dimension_contains_only_referenced_codes(typed):
    dimension_df = gold.airport_dimension(typed.flights, typed.airports)
    assert collect_sorted_rows(
        dimension_df, "nome_aeroporto", "pais_aeroporto", "no_cadastro_anac"
    ) == [
        ("A", "Brasil", True),
        ("AEROPORTO FORA DO CADASTRO ANAC (KXYZ)", "Exterior", False),
        ("AEROPORTO FORA DO CADASTRO ANAC (SBBB)", "Brasil", True),
    ]


def test_deduplication_ignores_source_file_justification_and_timestamp_format(spark):
    duplicate_legs = [
        make_leg(),
        make_leg(_arquivo_origem="later.csv", codigo_justificativa="chuva"),
        make_leg(partida_prevista="2026-01-05 10:00:00.000000400"),
    ]
    unique_legs = [
        make_leg(numero_voo="1"),
        make_leg(numero_voo=""),
        make_leg(numero_voo=None),
    ]
    assert (
        gold.distinct_legs(
            make_df(spark, "flight_legs", duplicate_legs + unique_legs)
        ).count()
        == 4
    )


def _make_inbound_leg(
    time: str, arrival_delay: int, day: str = "2026-01-05", **overrides
) -> dict:
    """Build a leg scheduled to arrive at SBAA at the given time."""
    route = {"icao_origem": "SBXX", "icao_destino": "SBAA"}
    return make_leg(f"{day} {time}", minutes=0, arr=arrival_delay, **route, **overrides)


_OUTBOUND_LEG = make_leg("2026-01-05 02:00:00", dep=20)
_SAME_AIRPORT_LEG = make_leg(
    "2026-01-05 02:00:00", minutes=0, dep=20, arr=9, icao_destino="SBAA"
)
_NIGHTLY_LEGS = [
    leg
    for day in range(10, 18)
    for leg in (
        _make_inbound_leg("23:00", 5, f"2026-01-{day}"),
        make_leg(f"2026-01-{day + 1} 02:00"),
    )
]


@pytest.mark.parametrize(
    ("legs", "expected"),
    [
        (_NIGHTLY_LEGS, [(8, 5)]),
        ([_OUTBOUND_LEG, _make_inbound_leg("20:00", 7, "2026-01-04")], [(1, 7)]),
        ([_OUTBOUND_LEG, _make_inbound_leg("19:59:59", 7, "2026-01-04")], []),
        (
            [
                _OUTBOUND_LEG,
                _make_inbound_leg("02:00", 7),
                _make_inbound_leg("02:00:01", 8),
            ],
            [(1, 7)],
        ),
        (
            [
                _OUTBOUND_LEG,
                _make_inbound_leg("01:00", 3),
                _make_inbound_leg("01:00", 4),
            ],
            [(1, 4)],
        ),
        ([_OUTBOUND_LEG, _make_inbound_leg("01:00", 3, numero_voo="1")], []),
        ([_SAME_AIRPORT_LEG], []),
        ([_SAME_AIRPORT_LEG, _make_inbound_leg("01:00", 3)], [(1, 3)]),
        ([_SAME_AIRPORT_LEG, {**_SAME_AIRPORT_LEG, "codigo_di": "2"}], [(2, 9)]),
    ],
    ids=[
        "across_weeks",
        "six_hours_over_midnight",
        "too_early",
        "same_moment",
        "greatest_delay",
        "other_flight",
        "not_itself",
        "next_best",
        "twins",
    ],
)
def test_delay_cascade_matches_inbound_leg(spark, legs, expected):
    cascade_df = recovery.delay_cascade(
        gold.build_leg_metrics(make_df(spark, "flight_legs", legs))
    )
    assert collect_sorted_rows(cascade_df, "legs", "avg_inbound_delay") == expected
