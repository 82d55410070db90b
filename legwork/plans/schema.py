"""Column names and code values shared by all layers."""

CODE_COLUMNS = ("icao_empresa", "numero_voo", "codigo_di", "codigo_tipo_linha")
AIRPORTS = ("icao_origem", "icao_destino")
TIME_COLUMNS = ("partida_prevista", "partida_real", "chegada_prevista", "chegada_real")

# Legs have no ID, so they are deduplicated on this composite key after timestamp parsing.
LEG_KEY = (*CODE_COLUMNS, *AIRPORTS, *TIME_COLUMNS, "situacao_voo")
SOURCE_COLUMNS = (*LEG_KEY, "codigo_justificativa")

MONTH = "mes_referencia"
DELAY_COLUMNS = ("atraso_partida_min", "atraso_chegada_min")
DELAY_METRICS = (*DELAY_COLUMNS, "minutos_recuperados")

# Audit columns. All audit timestamps are in UTC.
SOURCE_FILE = "_arquivo_origem"
INGESTED_AT = "_ingerido_em"
TRANSFORMED_AT = "_transformado_em"
QUARANTINED_AT = "_quarentenado_em"
PROCESSED_AT = "_processado_em"
COPIES = "_copias"
VERSION = "versao"

# Status values for flight legs and active carriers.
PERFORMED = "REALIZADO"
CANCELLED = "CANCELADO"
ACTIVE = "ATIVA"
