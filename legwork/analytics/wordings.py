"""English and Portuguese phrases for parsing flight questions, and the slots they fill.

Matching ignores case, accents and punctuation. A question with a word outside every known phrase
is rejected, which is why "not", "never", "except" and "and" are not listed as standalone phrases.
"""

from collections.abc import Iterator

# Wide table columns that a question can group by.
_SUBJECTS = {
    "icao_empresa": "airline, airlines, carrier, carriers, company, companies, operator, operators,"
    " who, companhia, companhias, empresa, empresas",
    "icao_origem": "origin, origins, origin airport, origin airports, airport, airports, aeroporto,"
    " aeroportos, origem",
    "icao_destino": "destination, destinations, destination airport, destination airports, destino",
    "rota_icao": "route, routes, rota, rotas",
    "uf_origem": "state of origin, states of origin, state, states, estado, estados",
    "escopo_voo": "scope, scopes, domestic and international, domestic with international",
    "hora_partida_prevista": "hour, hours, hour of the day, hours of the day, time of day,"
    " times of day, over the day, what time, hora, horas, horário, horários",
    "dia_semana": "day of the week, days of the week, weekday, weekdays, dia da semana",
    "mes_referencia": "month, months, monthly trend, monthly series, mês, meses",
    "partida_prevista_data": "date, dates, daily series, daily trend, data, datas",
}
_MEASURES = {
    "legs": "number of flights, number of legs, how many flights, how many legs, traffic",
    "performed": "number of performed flights, performed flights, how many flights were performed",
    "cancelled": "number of cancellations, cancellations, how many flights were cancelled,"
    " cancelamentos",
    "cancel_rate": "cancellation rate, share of cancelled flights, likely to cancel, cancels",
    "late": "number of late departures, late departures, how many flights left late, atrasos",
    "avg_dep_delay": "delay, delays, departure delay, departure delays, atraso médio",
    "avg_arr_delay": "arrival delay, arrival delays, delay on arrival, atraso na chegada",
    "dep_on_time_rate": "on-time rate, punctuality, departure punctuality, pontualidade",
    "arr_on_time_rate": "share of on-time arrivals, arrival punctuality",
    "avg_recovered": "time recovered in the air, time recovered",
}
# Sort order depends on the measure for `best` and `worst`, and on the `quality` slot, if set, for
# `most` and `least`.
_DIRECTIONS = {
    "highest": "highest, highest first, longest, in descending order",
    "lowest": "lowest, lowest first, fewest, shortest, in ascending order",
    "best": "best, melhor, melhores",
    "worst": "worst, pior, piores",
    "most": "most, most often, often, mais",
    "least": "least, least often, rarely, seldom, menos",
}
# Phrases that imply both a measure and a sort direction.
_RANKING_PHRASES = {
    ("legs", "highest"): "busiest, busy, most flights",
    ("legs", "lowest"): "quietest, fewest flights",
    ("late", "highest"): "critical, should I avoid, most delays, crítico, críticos",
    ("late", "lowest"): "fewest delays",
    ("dep_on_time_rate", "highest"): "punctual, on time, pontual, pontuais",
    ("dep_on_time_rate", "lowest"): "late, delayed, not punctual, not on time",
    ("arr_on_time_rate", "highest"): "arrive on time, arrives on time",
    ("arr_on_time_rate", "lowest"): "arrive late, arrives late, do not arrive on time",
}
_SCOPES = {"Domestico": "domestic", "Internacional": "international"}
_WEEKDAYS = {
    "domingo": "Sunday",
    "segunda": "Monday",
    "terca": "Tuesday",
    "quarta": "Wednesday",
    "quinta": "Thursday",
    "sexta": "Friday",
    "sabado": "Saturday",
}
_FILLER_WORDS = (
    "which, what, is, are, was, the, has, have, had, how, does, vary, change, by, per, for each,"
    " of, show, give me, overall, list, rank, compare, flights,"
    " qual, quais, o, a, os, as, é, tem, por"
)
_COURTESY_PHRASES = (
    "hello, hi, please, please help, quick question, thanks, thank you, obrigado"
)

# Phrases that mark the following code or name as a filter value, by column.
FILTER_CUES = {
    "icao_empresa": (
        "for",
        "of",
        "when flying with",
        "flying with",
        "on flights operated by",
    ),
    "icao_origem": (
        "at",
        "at airport",
        "from",
        "out of",
        "leaving",
        "on flights leaving",
        "em",
    ),
    "icao_destino": (
        "to",
        "into",
        "flying to",
        "bound for",
        "on flights bound for",
        "para",
    ),
}
MONTHS = "january february march april may june july august september october november december".split()
QUARTERS = "first second third fourth".split()
HIGHER_IS_BETTER = (
    "dep_on_time_rate",
    "arr_on_time_rate",
    "avg_recovered",
    "legs",
    "performed",
)


def iter_phrase_slots() -> Iterator[tuple[str, dict[str, str]]]:
    """Yield each fixed phrase with the slot values it sets."""
    groups = [({}, _FILLER_WORDS), ({"courtesy": ""}, _COURTESY_PHRASES)]
    for slot, mapping in {
        "subject": _SUBJECTS,
        "measure": _MEASURES,
        "order": _DIRECTIONS,
    }.items():
        groups += [({slot: value}, phrases) for value, phrases in mapping.items()]
    groups += [
        ({"measure": m, "quality": direction}, phrases)
        for (m, direction), phrases in _RANKING_PHRASES.items()
    ]
    for scope, word in _SCOPES.items():
        phrases = f"on {word} flights, for {word} flights, of {word} flights, for {word} lines only"
        groups.append(({"escopo_voo": scope}, phrases))
    groups += [
        ({"dia_semana": day}, f"on {word}s, on {word}")
        for day, word in _WEEKDAYS.items()
    ]
    for slots, phrases in groups:
        for phrase in phrases.split(", "):
            yield phrase, slots
            if slots.get("measure", "").startswith("avg_"):
                yield from ((f"{word} {phrase}", slots) for word in ("average", "mean"))
