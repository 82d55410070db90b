"""The questions and flights in these tests are synthetic."""

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from legwork.analytics.assistant import answer_questions, build_name_lookup
from legwork.analytics.readings import QUERY_FIELDS, parse_questions
from legwork.plans import bronze, gold, silver, tables
from legwork.queries.inputs import Inputs
from legwork.queries.questions import assistant_question_answers
from legwork.sources.frames import create_literal_df
from legwork.sources.warehouse import Warehouse
from tests.builders import (
    make_airport,
    make_carrier,
    make_df,
    make_leg,
    collect_sorted_rows,
)

# Maps each question to its complete list of expected (answer, value) rows.
EXPECTED_ANSWERS = {
    "Which hours are critical?": [("18", 1), ("20", 1), ("6", 0)],
    "Quais os HORÁRIOS mais críticos em Campo Sao Joao?": [("18", 1), ("6", 0)],
    "At airport sbaa, which hours should I avoid?": [("18", 1), ("6", 0)],
    "Which is the most punctual airline?": [("AAA", 0.75), ("THE", 0.5)],
    "Which airlines are not punctual?": [("THE", 0.5), ("AAA", 0.75)],
    "Which carrier is least often late?": [("AAA", 0.75), ("THE", 0.5)],
    "Which carrier has the worst punctuality?": [("THE", 0.5), ("AAA", 0.75)],
    "Which airline is the most punctual in February?": [("THE", 1), ("AAA", 0)],
    "Which airline has the worst arrival delay?": [("AAA", 25), ("THE", 0)],
    "Which airline has the worst delays?": [("THE", 30), ("AAA", 10)],
    "Which airline is most late flying to SBAA?": [("THE", 0.5)],
    "Which airline is the most punctual on international flights?": [("THE", 0.5)],
    "Who cancels most?": [("THE", 1 / 3), ("AAA", 0)],
    "How does the average delay vary by hour?": [("6", 0), ("18", 20), ("20", 30)],
    "Show the number of legs per weekday for THE": [
        ("segunda", 1),
        ("terca", 1),
        ("sexta", 1),
    ],
    "What is the busiest airport for Aérea Azulada?": [("SBAA", 4)],
    "How many flights left late between 2026-01-05 and 2026-02-06?": [(None, 2)],
    "How many flights after 2026-01-05 before 2026-02-06 on Tuesdays?": [(None, 2)],
    "What is the number of legs in the first quarter of 2026? Thanks!": [(None, 7)],
    "What is the number of legs?": [(None, 8)],
    "Who dawdles into SBBB?": [("AAA", -15)],
    "Which hours are critical for THE at SBAA?": [(None, None)],
}
UNSUPPORTED_QUESTIONS = [
    "Which airlines are never late?",
    "Which hours are critical at Heathrow?",
    "Which hours are critical not from SBAA?",
    "Which hours are critical at SBAA from SBCC?",
    "Which hours are critical on 2026-02-30?",
    "Show the average delay by airline by hour",
    "What is the average number of flights?",
    "How much is a ticket?",
    "Which hours?",
    "blah " * 2000,
    "???",
    "",
    None,
]


@pytest.fixture(scope="module")
def wide(spark):
    overrides = {"icao_empresa": "THE", "icao_origem": "SBCC", "icao_destino": "SBAA"}
    overrides["codigo_tipo_linha"] = "I"
    legs = [
        make_leg("2026-01-05 06:00:00"),
        make_leg("2026-01-06 06:00:00", arr=100),
        make_leg("2026-01-05 18:00:00"),
        make_leg("2026-02-06 18:00:00", dep=40),
        make_leg("2026-01-05 20:00:00", dep=60, **overrides),
        make_leg("2026-02-06 20:00:00", **overrides),
        make_leg(
            "2026-01-06 20:00:00",
            dep=None,
            arr=None,
            situacao_voo="CANCELADO",
            **overrides
        ),
        make_leg(partida_prevista="null", icao_empresa=None, icao_origem=""),
    ]
    carriers = make_df(
        spark, "carriers_national", [make_carrier("AAA", "AÉREA AZULADA")]
    )
    silver_tables = silver.TypedTables(
        silver.silver_flights(make_df(spark, "flight_legs", legs)),
        silver.silver_carriers(carriers, carriers),
        silver.silver_airports(
            make_df(spark, "airports", [make_airport("SBAA", "Campo São João")])
        ),
        bronze.build_default_codes(spark),
    )
    return gold.build_gold(Warehouse(spark), silver_tables)


@pytest.fixture(scope="module")
def answers(spark, wide):
    questions_df = create_literal_df(
        spark,
        [(text,) for text in [*EXPECTED_ANSWERS, *UNSUPPORTED_QUESTIONS]],
        "question string",
    )
    example = {
        "question": "Who dawdles in May?",
        "understood": True,
        "subject": "icao_empresa",
    }
    example |= {"measure": "avg_recovered", "direction": "lowest"}
    examples_df = make_df(spark, "assistant_examples", [example])
    rows_by_question = defaultdict(list)
    for row in (
        answer_questions(questions_df, wide, examples_df, min_legs=3)
        .orderBy("place")
        .collect()
    ):
        rows_by_question[row.question].append(row)
    return rows_by_question


@pytest.mark.parametrize("question", EXPECTED_ANSWERS)
def test_returns_expected_answer(answers, question):
    rows = answers[question]
    assert rows[0].understood
    assert [(row.answer, row.value) for row in rows] == EXPECTED_ANSWERS[question]
    assert rows[0].subject_meaning == tables.WIDE_TABLE.column_comments.get(
        rows[0].subject
    )


@pytest.mark.parametrize(
    "question", UNSUPPORTED_QUESTIONS, ids=lambda text: str(text)[:50]
)
def test_unsupported_question_returns_no_answer(answers, question):
    assert [(row.understood, row.measure, row.place) for row in answers[question]] == [
        (False, None, None)
    ]


def test_small_sample_rates_are_ranked_and_flagged(answers):
    rows = answers["Which airlines are not punctual?"]
    assert [(row.based_on_legs, row.thin) for row in rows] == [(2, True), (4, False)]


def test_parser_reproduces_curated_labels_without_examples(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    examples_df = inputs.table("assistant_examples")
    example_codes_df = examples_df.selectExpr(
        "stack(3, 'carrier', icao_empresa, 'airport', icao_origem, 'airport', icao_destino)",
        "NULL",
    )
    name_lookup_df = build_name_lookup(inputs.carriers(), inputs.airports()).union(
        example_codes_df
    )
    name_lookup_df = name_lookup_df.withColumn("preference", lit(0))
    parsed_df = parse_questions(
        examples_df.select("question"), name_lookup_df, date(2025, 8, 1)
    ).fillna("")
    columns = ("question", "understood", *QUERY_FIELDS)
    assert set(collect_sorted_rows(parsed_df, *columns)) == set(
        collect_sorted_rows(examples_df, *columns)
    )


def test_every_logged_question_has_a_result_and_series_are_not_truncated(
    spark, small_dir
):
    answers_df = assistant_question_answers(spark, small_dir)
    max_ranks = (
        answers_df.groupBy("question_id", "understood", "subject")
        .agg(F.max("place"))
        .collect()
    )
    assert (
        len(max_ranks) == Inputs(spark, small_dir).table("assistant_questions").count()
    )
    assert 0.75 < sum(row.understood for row in max_ranks) / len(max_ranks) < 0.9
    assert (
        max(row[3] or 0 for row in max_ranks if row.subject == "hora_partida_prevista")
        == 24
    )
