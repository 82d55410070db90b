"""Tests for reading delimited files. All contents, including malformed lines, are synthetic."""

import csv
import gzip
import io
import random
from dataclasses import replace
from itertools import product

import pytest

from legwork.session import with_settings
from legwork.sources.delimited import (
    FileFormat,
    audit_layout,
    read_csv_with_preamble,
    read_heads,
)
from legwork.sources.frames import create_literal_df
from legwork.sources.line_archive import restore_files
from tests.builders import BANNER, get_physical_plan, collect_sorted_rows, write_file

FORMAT = FileFormat({"Código": "code", "Nome": "name"})
HEADER = "Código;Nome"
ARCHIVE_SCHEMA = "file_name string, line_no bigint, line_text string"


def _make_archive_df(spark, file_name, lines):
    return create_literal_df(
        spark,
        [(file_name, *line) for line in enumerate(lines, start=1)],
        ARCHIVE_SCHEMA,
    )


def test_fields_are_not_trimmed_or_cast(spark, tmp_path):
    lines = [
        '"01";"a;""b"""',
        " 2 ;null",
        '3;""',
        "4",
        "5;x;surplus",
        "",
        "   ",
        ";",
        "#6;C:\\x",
    ]
    path = write_file(tmp_path / "f.csv", BANNER, HEADER, *lines, line_end="\r\n")
    assert collect_sorted_rows(
        read_csv_with_preamble(spark, path, FORMAT).rows, "code", "name"
    ) == [
        (None, None),
        (" 2 ", "null"),
        ("#6", "C:\\x"),
        ("01", 'a;"b"'),
        ("3", None),
        ("4", None),
        ("5", "x"),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_csv_writer_output_round_trips(spark, tmp_path, quoting):
    alphabet = ["a", " ", ";", '"', "\\", "é", "\t", "#"]
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    records = list(zip(values, reversed(values), strict=True))
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quoting=quoting).writerows(records)
    path = write_file(
        tmp_path / "f.csv", BANNER, HEADER, *buffer.getvalue().splitlines()
    )
    df = read_csv_with_preamble(spark, path, FORMAT).rows.fillna("")
    assert collect_sorted_rows(df, "code", "name") == sorted(records)


def test_malformed_quoting_does_not_drop_rows(spark, tmp_path):
    path = write_file(
        tmp_path / "f.csv", BANNER, HEADER, '"open;x', '1;"a"b"', "2;fine"
    )
    rows = collect_sorted_rows(
        read_csv_with_preamble(spark, path, FORMAT).rows, "code", "name"
    )
    assert len(rows) == 3
    assert ("2", "fine") in rows


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_columns_are_mapped_by_each_file_header(spark, tmp_path, broadcast_limit):
    spark = with_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    )
    write_file(tmp_path / "a b+c%.csv", BANNER, HEADER, "1;one")
    write_file(
        tmp_path / "deeper" / "swapped.csv", BANNER, '"x;y";"Nome";"Código"', "0;two;2"
    )
    write_file(tmp_path / "narrow.csv", BANNER, "código;Nome", "3;three")
    write_file(tmp_path / "bannerless.csv", HEADER, "4;four", "5;five")
    parsed = read_csv_with_preamble(spark, str(tmp_path), FORMAT)
    assert collect_sorted_rows(parsed.rows) == [
        ("1", "one", "a b+c%.csv"),
        ("2", "two", "swapped.csv"),
    ]
    assert collect_sorted_rows(parsed.refused) == [
        ("bannerless.csv", "Código | Nome"),
        ("narrow.csv", "Código"),
    ]


def test_bare_carriage_return_is_not_a_line_terminator(spark, tmp_path):
    path = write_file(
        tmp_path / "f.csv", BANNER, HEADER, '1;"a\rb"', "2;c\rd", line_end="\r\n"
    )
    df = read_csv_with_preamble(spark, path, FORMAT).rows
    assert collect_sorted_rows(df, "code", "name") == [("1", "a\rb"), ("2", "c\rd")]


def test_read_heads_does_not_scan_entire_file(spark, tmp_path):
    # The gzip file is deliberately truncated, so reading to the end would fail.
    body = "\n".join(random.Random(n).randbytes(500).hex() for n in range(40_000))
    compressed = gzip.compress(f"banner\n{HEADER}\n{body}".encode(), compresslevel=1)
    (tmp_path / "f.csv.gz").write_bytes(compressed[:-1000])
    assert collect_sorted_rows(
        read_heads(spark, str(tmp_path)), "line_no", "line_text"
    )[1:] == [(2, HEADER)]


@pytest.mark.parametrize("length", [1, 20_000])
def test_read_heads_returns_full_banner_and_header_for_each_file(
    spark, tmp_path, length
):
    banners = [str(number) * length for number in range(10)]
    for number, banner in enumerate(banners):
        write_file(tmp_path / f"{number}.csv", banner, HEADER, "1;one")
    head_lines = collect_sorted_rows(
        read_heads(spark, str(tmp_path)), "line_no", "line_text"
    )
    assert head_lines == [(1, banner) for banner in banners] + [(2, HEADER)] * len(
        banners
    )


def test_read_heads_returns_no_rows_for_empty_file(spark, tmp_path):
    (tmp_path / "f.csv").touch()
    assert collect_sorted_rows(read_heads(spark, str(tmp_path))) == []


def test_data_lines_matching_banner_or_header_are_preserved(spark, tmp_path):
    path = write_file(tmp_path / "f.csv", "1;one", HEADER, HEADER, "1;one")
    df = read_csv_with_preamble(spark, path, FORMAT).rows
    assert collect_sorted_rows(df, "code", "name") == [("1", "one"), ("Código", "Nome")]


def test_multi_partition_read_returns_all_rows_without_shuffle(spark, tmp_path):
    session = with_settings(spark, {"spark.sql.files.maxPartitionBytes": "512"})
    file_names = ("a.csv", "b.csv")
    for name in file_names:
        write_file(
            tmp_path / name, BANNER, HEADER, *[f"{n:04d};ação" for n in range(400)]
        )
    df = read_csv_with_preamble(session, str(tmp_path), FORMAT).rows
    assert df.rdd.getNumPartitions() >= 16
    assert "hashpartitioning" not in get_physical_plan(df)
    assert collect_sorted_rows(df) == [
        (f"{n:04d}", "ação", name) for n in range(400) for name in file_names
    ]


def test_latin_1_without_quoting(spark, tmp_path):
    lines = ["banner", HEADER, '"open;São João', '12°51\'00"S;"x"']
    path = write_file(tmp_path / "f.csv", *lines, encoding="latin-1")
    df = read_csv_with_preamble(
        spark, path, replace(FORMAT, encoding="ISO-8859-1", quote="")
    ).rows
    assert collect_sorted_rows(df, "code", "name") == [
        ('"open', "São João"),
        ("12°51'00\"S", '"x"'),
    ]


def test_backslash_escapes(spark, tmp_path):
    path = write_file(tmp_path / "f.csv", BANNER, HEADER, '"1";"A \\"B\\"; C"')
    df = read_csv_with_preamble(spark, path, replace(FORMAT, escape="\\")).rows
    assert collect_sorted_rows(df, "name") == [('A "B"; C',)]


@pytest.mark.parametrize(("data_lines", "parts"), [(0, 1), (10, 1), (11, 2), (35, 4)])
def test_restore_splits_large_archived_file_into_parts(
    spark, tmp_path, data_lines, parts
):
    body = [f"{n:02d};x" for n in range(data_lines)]
    archive_df = _make_archive_df(spark, "f.csv", [BANNER, HEADER, *body])
    output_dir = restore_files(
        archive_df, "line_text", str(tmp_path / "out"), lines_per_part=10
    )
    part_contents = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("out/*/*/part-*"))
    ]
    assert [lines[:2] for lines in part_contents] == [[BANNER, HEADER]] * parts
    assert [line for lines in part_contents for line in lines[2:]] == body
    restored_rows = collect_sorted_rows(
        read_csv_with_preamble(spark, output_dir, FORMAT).rows
    )
    assert restored_rows == [(f"{n:02d}", "x", "f.csv") for n in range(data_lines)]


def test_audit_field_count_ignores_quoted_delimiters(spark):
    long_text = '"' + 'a;""' * 5000 + '"'
    lines = [
        BANNER,
        "Nome;Extra;",
        f"1;{long_text};3",
        '1"a;2"b;3',
        "1;2",
        "1;2;3;4",
        " ",
        "",
    ]
    assert collect_sorted_rows(
        audit_layout(_make_archive_df(spark, "f.csv", lines), FORMAT)
    ) == [("f.csv", True, False, "Código", 2, 4, 2, 1, 1)]
