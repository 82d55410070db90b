"""Generate synthetic tables with deliberately many NULLs, ties, duplicates and boundary values."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from legwork.plans.bronze import (
    AIRPORT_FILE_FORMAT,
    CARRIER_FILE_FORMAT,
    FLIGHT_FILE_FORMAT,
)
from tests.builders import (
    BANNER,
    FLIGHT_HEADER,
    INGESTED_AT,
    make_airport,
    make_carrier,
    csv_line,
    make_leg,
    write_tables,
)

# The first date is the start of DST in New York; the others leave some months without data.
_DAYS = [
    "2026-03-08",
    "2026-03-07",
    "2026-02-28",
    "2026-03-01",
    "2025-12-31",
    "2026-05-01",
]
_DELAYS = [0, 0, 3, 15, 15.99, 16, 30, 31, 45, -5, -120, -121, 1440, 1441, None]
_UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "null",
    "NULL",
    "2026-02-30 10:00:00",
    "05/01/2026 10:00",
    "s.d.",
]
_AIRPORTS = ["SB5T"] * 8 + ["SBBB"] * 5 + ["SNXX", "KXYZ", "sbbb", " SBBB", "", None]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    initial_load = _make_legs(rng, 900, ["a.csv", "A.csv", "b.csv", ""])
    unchanged_rows = [row for row in initial_load if row["_arquivo_origem"] == "A.csv"]
    reloads_by_version = {
        1: [{**row, "_arquivo_origem": "a.csv"} for row in initial_load[::5]],
        3: unchanged_rows + _make_legs(rng, 40, ["new.csv", ""]),
        7: _make_legs(rng, 10, ["a.csv"]),
    }
    return write_tables(
        data_dir,
        flight_legs=initial_load,
        leg_reloads=[
            {
                **row,
                "versao": version,
                "_ingerido_em": INGESTED_AT + timedelta(days=version),
            }
            for version, rows in reloads_by_version.items()
            for row in rows
        ],
        leg_file_lines=_make_archive_lines(_make_flight_files(rng), "line_text"),
        registry_file_lines=_make_archive_lines(_make_registry_files(), "line_bytes"),
        airports=[
            make_airport("SB5T", "Área", "Longe", altitude="1.087,5"),
            make_airport("SB5T", "Zona", None, altitude="NaN"),
            make_airport("SB5T", "Zona", "Perto", altitude="-2,0"),
            make_airport("SBBB", None, "", altitude="77.5"),
            make_airport("SBBB", "Com nome"),
            make_airport("SBZZ"),
            make_airport(""),
            make_airport(""),
            make_airport(None),
        ],
        carriers_national=[
            make_carrier("QGL", "Antiga", "INATIVA"),
            make_carrier("QGL", "Mesma"),
            make_carrier("BBB", None, None),
            make_carrier("OLD", ""),
            make_carrier("", "Sem código"),
            make_carrier(None),
        ],
        carriers_foreign=[
            make_carrier("QGL", "Mesma"),
            make_carrier("BBB", "Outra", "Ativa"),
            make_carrier(" "),
        ],
        operation_codes=[
            {"dominio": "codigo_di", "codigo": "0", "descricao": "Regular"},
            {"dominio": "codigo_di", "codigo": "N", "descricao": "Só neste domínio"},
            {"dominio": "codigo_tipo_linha", "codigo": "N", "descricao": "Interna"},
        ],
        **_make_catalog_tables(rng),
    )


def _make_legs(rng: random.Random, count: int, source_files: list[str]) -> list[dict]:
    choice = rng.choice
    rows = []
    for _ in range(count):
        row = make_leg(
            f"{choice(_DAYS)} {choice([0, 2, 2, 8, 14, 20, 23]):02d}:30:00",
            minutes=choice([-360, -60, 0, 0, 59, 60, 360]),
            dep=choice(_DELAYS),
            arr=choice(_DELAYS),
            icao_empresa=choice(["QGL"] * 9 + ["BBB", "BBB", "ZZZ", "qgl", "", None]),
            numero_voo=choice(["01"] * 8 + ["1", "", None]),
            codigo_di=choice(["0", "0", "1", "N", "", None]),
            codigo_tipo_linha=choice(["N", "C", "I", "G", "X", None]),
            icao_origem=choice(_AIRPORTS),
            icao_destino=choice(_AIRPORTS),
            situacao_voo=choice(
                ["REALIZADO"] * 14 + ["CANCELADO"] * 2 + ["realizado", "", None]
            ),
            codigo_justificativa=choice(["N/A", "n/a", "", None]),
            _arquivo_origem=choice(source_files),
            _ingerido_em=INGESTED_AT + timedelta(hours=choice([0, 0, 1])),
        )
        if rng.random() < 0.1:
            row[choice(["partida_prevista", "partida_real", "chegada_prevista"])] = (
                choice(_UNPARSEABLE_TIMESTAMPS)
            )
        rows.append(row)
    reformatted_duplicates = [
        row
        | {
            "_arquivo_origem": choice(source_files),
            "chegada_prevista": f"{row['chegada_prevista']}.000",
        }
        for row in rows[::9]
    ]
    return rows + rows[::11] + reformatted_duplicates


def _make_flight_files(rng: random.Random) -> dict[str, list[str]]:
    def make_csv_lines(count: int) -> list[str]:
        return [csv_line(row) for row in _make_legs(rng, count, [""])]

    def format_quoted_line(values: list[str | None]) -> str:
        return ";".join(
            '"' + (value or "").replace('"', '""') + '"' for value in values
        )

    reversed_headers = list(FLIGHT_FILE_FORMAT.headers.items())[::-1]
    legs_to_quote = [
        make_leg(codigo_justificativa=' a;"b" \\ ✈ ', icao_origem="SWNW"),
        *_make_legs(rng, 30, [""]),
    ]
    malformed_lines = ["", "  ", "QGL;7", ";", FLIGHT_HEADER, BANNER]
    return {
        "plain.csv": [BANNER, FLIGHT_HEADER, *make_csv_lines(60), *malformed_lines],
        "_odd name+%41=é/x:.csv": [
            BANNER,
            format_quoted_line(
                ["Extra;1", *[header for header, _ in reversed_headers]]
            ),
            *[
                format_quoted_line(
                    ["x", *[row[column] for _, column in reversed_headers]]
                )
                for row in legs_to_quote
            ],
        ],
        "": [
            "no banner",
            FLIGHT_HEADER,
            *[f"{line};surplus;" for line in make_csv_lines(5)],
        ],
        "headless.csv": [FLIGHT_HEADER, *make_csv_lines(3)],
        "narrow.csv": [
            BANNER,
            FLIGHT_HEADER.replace(";Partida Real", ""),
            *make_csv_lines(3),
        ],
        "blank_header.csv": [BANNER, " ", FLIGHT_HEADER, *make_csv_lines(3)],
        "no_rows.csv": [BANNER, FLIGHT_HEADER],
        "banner_only.csv": [BANNER],
    }


def _make_registry_files() -> dict[str, list[bytes]]:
    carrier_header_lines = [
        BANNER,
        ";".join(f'"{header}"' for header in CARRIER_FILE_FORMAT.headers),
    ]
    airport_lines = [
        "Atualizado em: 2026-02-01",
        ";".join(AIRPORT_FILE_FORMAT.headers),
        "SB5T;1;Zona;;Estado;;;12°51'00\"S;1°;193,0;Cadastrado;surplus",
        'SWNW;2;"Aberto;São João',
        "",
        ";3;Sem código",
    ]
    national_lines = [
        *carrier_header_lines,
        '"QGL";"";"Mesma";"";"";"";"ATIVA"',
        '"NEW";"";"A \\"B\\"; C"',
        "",
    ]
    foreign_lines = [
        *carrier_header_lines,
        '"BBB";"";"Outra";"";"";"";"ATIVA"',
        '"";"";"Sem código"',
    ]
    return {
        "aerodromos.csv": [line.encode("latin-1") for line in airport_lines],
        "empresas_nacionais.csv": [line.encode() for line in national_lines],
        "empresas_estrangeiras.csv": [line.encode() for line in foreign_lines],
    }


def _make_archive_lines(files: dict[str, list], content_column: str) -> list[dict]:
    """Return one archive row per line, reversed so that readers cannot rely on storage order."""
    return [
        {"file_name": name, "line_no": line_no, content_column: line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ][::-1]


def _make_catalog_tables(rng: random.Random) -> dict[str, list[dict]]:
    choice = rng.choice
    table_ids = [("aviacao", "bronze", "etapas")] + [
        (catalog, layer, f"t{i}")
        for layer in ("bronze", "silver", "gold", "Gold")
        for catalog in ("aviacao", "aviacao_dev")
        for i in range(3)
    ]
    full_names = [".".join(table_id) for table_id in table_ids]
    edges = [
        (choice(full_names[:i][-9:]), full_names[i])
        for i in range(1, len(full_names))
        for _ in range(2)
    ]
    edges += [
        (full_names[16], full_names[15]),
        (full_names[15], full_names[16]),
        (full_names[3], full_names[3]),
        (full_names[2], None),
    ]
    edges += [
        (None, full_names[0]),
        ("", full_names[1]),
        (full_names[1], ""),
        ("only.read", None),
        (None, None),
    ]
    events = []
    for event_id, (source, target) in enumerate(edges * 2):
        event_time = datetime(2026, 3, 8, 2, 30) + timedelta(
            days=choice([0, -1, -7, -8, -30])
        )
        endpoints = {"source_table_full_name": source, "target_table_full_name": target}
        events.append(
            {
                "event_id": event_id,
                **endpoints,
                "event_time": event_time,
                "event_date": event_time.date(),
            }
        )
    return {
        "catalog_columns": [
            {
                **dict(
                    zip(
                        ("table_catalog", "table_schema", "table_name"),
                        table_id,
                        strict=True,
                    )
                ),
                "column_name": f"c{position}",
                "ordinal_position": position,
                "data_type": "string",
                "comment": choice(
                    [None, "", " ", f"About {table_id[1]}\n{table_id[2]}"]
                ),
            }
            for table_id in table_ids
            for position in range(choice([1, 3, 16]))
        ],
        "catalog_tags": [
            {
                **dict(
                    zip(
                        ("catalog_name", "schema_name", "table_name"),
                        table_id,
                        strict=True,
                    )
                ),
                "tag_name": tag,
                "tag_value": choice([None, "", "gold", "silver", "GOLD"]),
            }
            for table_id in [*table_ids[::2], ("aviacao", "gold", "only_tagged")]
            for tag in rng.sample(["camada", "Camada", "dominio", "grao", "fonte"], 3)
        ],
        "lineage_log": events,
    }
