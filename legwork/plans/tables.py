"""The data dictionary: every published table with its comments and tags."""

from legwork.plans.schema import MONTH, VERSION
from legwork.sources.catalog import Table


def _tags(layer: str, **extra_tags: str) -> dict[str, str]:
    return {"camada": layer, "dominio": "aviacao", **extra_tags}


_LEG_COMMENTS = {
    "icao_empresa": "Operating carrier's ICAO code, as the carrier reported it.",
    "numero_voo": (
        "Flight number as text, so '0123' differs from '123'. It recurs across days, carriers and"
        " the legs of one journey, and identifies nothing by itself."
    ),
    "codigo_di": "Authorisation code that tells a regular leg from an extra, charter or ferry one.",
    "codigo_tipo_linha": "Kind of line: N and C are domestic, I and G international.",
    "icao_origem": "ICAO code of the airport that the leg leaves from.",
    "icao_destino": "ICAO code of the airport that the leg flies to.",
    "partida_prevista": "Scheduled departure on the origin's clock; null if none was readable.",
    "partida_prevista_data": "Day of the scheduled departure, for daily series and date filters.",
    "partida_prevista_hora": "Scheduled departure as 'HH:mm', for display.",
    "partida_real": "Actual departure on the origin's clock; normally null for a cancelled leg.",
    "chegada_prevista": "Scheduled arrival on the destination's clock; null if none was readable.",
    "chegada_real": "Actual arrival on the destination's clock; normally null for a cancelled leg.",
    "situacao_voo": "REALIZADO if the leg was flown, CANCELADO if not. Other text is a fault.",
}

_PROVENANCE_COMMENTS = {
    "_arquivo_origem": "Name of the delivered file that held the row.",
    "_ingerido_em": "When the row was loaded into the bronze layer, in UTC.",
    "_transformado_em": "When the row was written to the silver layer, in UTC.",
}

_PROCESSED_AT_COMMENTS = {
    "_processado_em": "When the row was built for the gold layer, in UTC."
}

BRONZE_FLIGHTS = Table(
    "bronze",
    "vra",
    "Flight legs exactly as delivered: all text, no row dropped, with file name and load time.",
)
BRONZE_AIRPORTS = Table(
    "bronze",
    "aerodromos",
    "Registry of domestic airports as delivered. It lists no foreign ones.",
)
BRONZE_NATIONAL_CARRIERS = Table(
    "bronze", "empresas_nacionais", "Registry of national carriers as delivered."
)
BRONZE_FOREIGN_CARRIERS = Table(
    "bronze", "empresas_estrangeiras", "Registry of foreign carriers as delivered."
)
BRONZE_CODES = Table(
    "bronze",
    "codigos_operacao",
    "Hand-kept list that explains authorisation and line codes.",
)

DELIVERED_LEGS = Table(
    "bronze",
    "vra_cargas",
    "Every raw leg of every load, including those replaced since.",
    partitioned_by=VERSION,
)
CURRENT_FILE_VERSIONS = Table(
    "bronze",
    "vra_arquivos",
    "For each flight file, the load whose copy of it is in force.",
)
CURRENT_LEGS = Table(
    "bronze",
    "vra_atual",
    "The raw legs in force: each file as its latest load delivered it.",
)

SILVER_FLIGHTS = Table(
    "silver",
    "vra",
    "Typed mirror of the raw legs, row for row. It adds arithmetic, but no filter or threshold.",
    {
        **_LEG_COMMENTS,
        **_PROVENANCE_COMMENTS,
        "partida_real_data": "Day of the actual departure.",
        "partida_real_hora": "Actual departure as 'HH:mm'.",
        "chegada_prevista_data": "Day of the scheduled arrival.",
        "chegada_prevista_hora": "Scheduled arrival as 'HH:mm'.",
        "chegada_real_data": "Day of the actual arrival.",
        "chegada_real_hora": "Actual arrival as 'HH:mm'.",
        "codigo_justificativa": "Carrier's explanation of a delay or cancellation; 'N/A' is null.",
        "atraso_partida_min": "Whole minutes from scheduled to actual departure, however unlikely.",
        "atraso_chegada_min": "Whole minutes from scheduled to actual arrival, however unlikely.",
        "minutos_recuperados": "Departure delay less arrival delay: time made up on the way.",
    },
    _tags("silver", fonte="ANAC-VRA", grao="etapa_de_voo"),
)

SILVER_CARRIERS = Table(
    "silver",
    "empresas",
    "Both carrier registries in one table, with inactive, keyless and repeated rows kept.",
    {
        **_PROVENANCE_COMMENTS,
        "icao": "Carrier's ICAO code. Often blank, and not unique: pick one row before joining.",
        "sigla_iata": "Two-character code that passengers see on tickets.",
        "razao_social": "Carrier's legal name.",
        "servico": "Kind of air service that the carrier is licensed for.",
        "cidade": "Town of the carrier's registered office.",
        "uf": "State of that office, abbreviated; the airport registry spells states out.",
        "situacao": "Standing in the registry. Only ATIVA means active.",
        "origem_cadastro": "Registry that the row came from: 'nacional' or 'estrangeira'.",
    },
    _tags("silver", fonte="ANAC-Operador-Aereo", grao="empresa"),
)

SILVER_AIRPORTS = Table(
    "silver",
    "aerodromos",
    "Mirror of the domestic airport registry, with explicit column names and a numeric altitude.",
    {
        **_PROVENANCE_COMMENTS,
        "icao": "Airport's ICAO code. It can be blank or repeated: pick one row before joining.",
        "ciad": "Number under which the airport is registered.",
        "nome": "Airport's official name.",
        "municipio": "Town (município) on whose land the airport lies.",
        "uf_nome": "State of that town, spelled out, such as 'São Paulo'.",
        "municipio_servido": "Town that the airport mainly serves, which may be another one.",
        "uf_servido_nome": "State of the town served, spelled out.",
        "latitude_dms": "Latitude as text in degrees, minutes and seconds, such as 12°51'00\"S.",
        "longitude_dms": "Longitude as text in degrees, minutes and seconds.",
        "altitude_m": "Metres above sea level; null where the registry's text is no number.",
        "situacao": "Standing of the airport in the registry.",
    },
    _tags("silver", fonte="ANAC-Aerodromos", grao="aerodromo"),
)

SILVER_CODES = Table(
    "silver",
    "codigos_operacao",
    "Mirror of the hand-kept code list: one row per domain and code.",
    {
        **_PROVENANCE_COMMENTS,
        "dominio": "Name of the leg column whose code this row explains.",
        "codigo": "The code as legs carry it. It is unique only within its domain.",
        "descricao": "What the code means, in words.",
    },
    _tags("silver", fonte="ANAC-seed", grao="codigo"),
)

QUARANTINE = Table(
    "silver",
    "vra_quarentena",
    "Diagnostic copy of each leg that fails a quality rule. The typed legs still hold these rows.",
    {
        **SILVER_FLIGHTS.column_comments,
        "origem_no_cadastro": "True if the origin is in the airport registry.",
        "destino_no_cadastro": "True if the destination is in the airport registry.",
        "empresa_no_cadastro": "True if the carrier is in either registry, active or not.",
        "motivos_quarentena": "Names of all the rules that the row fails, joined by ' | '.",
        "_quarentenado_em": "When the row was copied here, in UTC.",
    },
    SILVER_FLIGHTS.tags,
)

AIRPORT_DIMENSION = Table(
    "gold",
    "dim_aeroporto",
    "One row per airport that legs use, registered or not. It serves origins and destinations.",
    {
        **_PROCESSED_AT_COMMENTS,
        "icao_aeroporto": "Airport's ICAO code and the key of this table.",
        "nome_aeroporto": "Registered name, or a label with the code if there is none. Never null.",
        "municipio_aeroporto": "Town of the airport; null outside the registry.",
        "uf_aeroporto": "State of the airport, spelled out; null outside the registry.",
        "pais_aeroporto": "'Brasil' or 'Exterior', judged by the code's prefix alone.",
        "no_cadastro_anac": "True if the registry lists the code. False is normal abroad.",
    },
    _tags("gold", consumo="bi", grao="aeroporto", padrao="dimensao"),
)

WIDE_TABLE = Table(
    "gold",
    "obt_voos",
    "One row per leg with every name resolved and every measure ready: no question needs a join.",
    {
        **_LEG_COMMENTS,
        **_PROCESSED_AT_COMMENTS,
        "nome_companhia": "Carrier's legal name, or a label with its code if it is unregistered.",
        "descricao_di": "Kind of leg in words, or a label with the code if it is not catalogued.",
        "descricao_tipo_linha": "Kind of line in words, or a label with the uncatalogued code.",
        "escopo_voo": "'Domestico', 'Internacional' or 'Nao classificado', from the kind of line.",
        "nome_aeroporto_origem": "Name of the origin, or a label with its code if unregistered.",
        "municipio_origem": "Town of the origin; null outside the registry.",
        "uf_origem": "State of the origin, spelled out, such as 'Paraná'.",
        "pais_origem": "'Brasil' or 'Exterior', by the prefix of the origin's code.",
        "nome_aeroporto_destino": "Name of the destination, or a label with its code.",
        "municipio_destino": "Town of the destination; null outside the registry.",
        "uf_destino": "State of the destination, spelled out.",
        "pais_destino": "'Brasil' or 'Exterior', by the prefix of the destination's code.",
        "rota_icao": "Directed route by codes, 'origin - destination'. Group routes by this.",
        "rota_municipios": "The route by towns, for display; a code stands in for a missing town.",
        "hora_partida_prevista": "Hour of the scheduled departure, 0 to 23.",
        "dia_semana": "Weekday of the scheduled departure, 'domingo' to 'sabado'.",
        "mes_referencia": "Start of the scheduled departure's month; null for an unscheduled leg.",
        "atraso_partida_min": (
            "Minutes late at departure; negative is early. Null if a time is missing or either"
            " delay is implausible."
        ),
        "atraso_chegada_min": (
            "Minutes late at arrival; negative is early. Null if a time is missing or either"
            " delay is implausible."
        ),
        "minutos_recuperados": (
            "Departure delay less arrival delay. A positive value says that the leg made up time,"
            " not that it arrived on time: chegada_pontual answers that."
        ),
        "atraso_fora_de_faixa": (
            "True if a delay was over two hours early or a day late, which points to a wrong date."
            " The leg still counts, but its three minute metrics are null."
        ),
        "partida_pontual": (
            "Whether the departure delay is within the punctuality threshold, normally 15 minutes."
            " Null means that it can't be judged, and must never be counted as late."
        ),
        "chegada_pontual": "Whether the arrival delay is within that threshold; null if unknown.",
        "voo_realizado": "True for a flown leg. Delay and punctuality are measured over these.",
        "voo_cancelado": "True for a cancelled leg. The cancellation rate is these over all legs.",
    },
    _tags("gold", consumo="genie", grao="etapa_de_voo", padrao="obt"),
    partitioned_by=MONTH,
)

FLIGHT_FACT = Table(
    "gold",
    "fato_voos",
    "One row per distinct leg with the business rules applied. Only exact copies are removed.",
    {
        **WIDE_TABLE.column_comments,
        "icao_origem": "Origin's ICAO code; joins to dim_aeroporto.icao_aeroporto.",
        "icao_destino": "Destination's ICAO code; joins to dim_aeroporto.icao_aeroporto.",
        "rota": "The two airport codes as 'origin - destination'.",
        "cadastro_companhia": "Registry that names the carrier; null if neither does.",
    },
    _tags("gold", consumo="bi", grao="etapa_de_voo", padrao="fato"),
    partitioned_by=MONTH,
)
LEG_COPIES = Table(
    "gold",
    "copias_etapa",
    "The raw rows that each load added to or withdrew from a leg, known by the hash of its key.",
    partitioned_by=MONTH,
)

AIRPORT_BOARD = Table(
    "gold",
    "painel_aeroporto_dia",
    "Departures, cancellations and delay per airport and day.",
    partitioned_by=MONTH,
)
AIRPORT_BOARD_LEGS = Table(
    "gold",
    "painel_etapas",
    "Keys of the legs that the board has counted.",
    partitioned_by=MONTH,
)
LATE_DEPARTURE_SCORES = Table(
    "gold",
    "risco_atraso",
    "Each scored leg's risk of a late departure, and the outcome.",
)
CANCELLATION_SCORES = Table(
    "gold",
    "risco_cancelamento",
    "Each scored leg's risk of cancellation, and the outcome.",
)
ARRIVAL_DELAY_SCORES = Table(
    "gold",
    "previsao_chegada",
    "Each scored leg's arrival delay, as predicted and as it was.",
)

REJECTED_FILES = Table(
    "audit",
    "refused_files",
    "Delivered files that were not loaded, with the headers they lack.",
)
LOADED_FILES = Table(
    "audit", "loaded_files", "Rows per flight file in the latest full load."
)
LOAD_HISTORY = Table(
    "audit", "load_history", "Every load and rollback of the raw legs."
)
MERGED_LOADS = Table(
    "audit", "merged_loads", "Legs that each load added to or took from a month."
)
RULE_METRICS = Table(
    "audit", "rule_metrics", "Rows passing and failing each rule, in every run."
)
MODEL_METRICS = Table(
    "audit", "model_metrics", "How each saved model did on the legs it scored."
)
FILE_RULE_METRICS = Table(
    "audit",
    "file_rule_metrics",
    "Rows passing and failing each rule so far, per streamed file.",
)
FILE_CARRIER_TOTALS = Table(
    "audit",
    "file_carrier_totals",
    "Rows per carrier in the latest version of each flight file.",
)
LINEAGE_EDGES = Table(
    "audit",
    "lineage_edges",
    "Which table or file fed which table, how often, first and last.",
    partitioned_by="bucket",
)

REGISTRY_TABLES = (
    BRONZE_AIRPORTS,
    BRONZE_NATIONAL_CARRIERS,
    BRONZE_FOREIGN_CARRIERS,
    BRONZE_CODES,
)
BRONZE_TABLES = (BRONZE_FLIGHTS, *REGISTRY_TABLES)
SILVER_TABLES = (SILVER_FLIGHTS, SILVER_CARRIERS, SILVER_AIRPORTS, SILVER_CODES)
GOLD_TABLES = (AIRPORT_DIMENSION, FLIGHT_FACT, WIDE_TABLE)
FULL_RUN_TABLES = (*BRONZE_TABLES, *SILVER_TABLES, QUARANTINE, *GOLD_TABLES)
ALL_TABLES = tuple(
    value for value in list(globals().values()) if isinstance(value, Table)
)
