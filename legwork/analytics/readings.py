"""Parse questions into structured queries: subject, measure, sort direction and filters.

A single join matches each question's word n-grams against known phrases, codes and names. The
longest matches are then selected greedily from left to right. Parsing is strict: a question with an
unmatched word or conflicting values for a slot is marked as not understood.
"""

from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    expr,
    lit,
    lower,
    make_date,
    map_filter,
    max_by,
    md5,
    nullif,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    translate,
    trim,
    when,
)

from legwork.analytics import wordings
from legwork.operators.joins import join_lookup
from legwork.sources.frames import materialize, create_literal_df

COLUMN_FILTERS = (
    "icao_empresa",
    "icao_origem",
    "icao_destino",
    "escopo_voo",
    "dia_semana",
)
FILTERS = (*COLUMN_FILTERS, "date_from", "date_to")
INTENT_FIELDS = ("subject", "measure", "direction")
QUERY_FIELDS = (*INTENT_FIELDS, *FILTERS)

_ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_PLAIN = "aaaaaeeeeiiiiooooouuuucn"
_DATE_PATTERN = r"(\d{4} \d\d \d\d)"


def parse_questions(
    questions: DataFrame,
    names_df: DataFrame,
    first_month: date,
    examples: DataFrame | None = None,
) -> DataFrame:
    """Parse each `question`, adding `understood` and the `QUERY_FIELDS` columns (NULL if unset).

    `names_df` has the columns `kind` ('carrier' or 'airport'), `code`, `name` and `preference`. A
    name shared by several codes resolves only if exactly one has the highest preference. A month
    without a year resolves within the 12 months starting at `first_month`.

    Curated `examples` (`question`, `understood` and the `INTENT_FIELDS`, empty if unset) override
    the intent of any question with the same wording, ignoring filters and courtesy phrases.
    """
    normalized_df = questions.withColumn(
        "_text", _normalize_text(coalesce("question", lit("")))
    )
    texts_df = normalized_df.select("_text")
    if examples is not None:
        examples = examples.withColumn("_text", _normalize_text(col("question")))
        texts_df = texts_df.union(examples.select("_text"))
    parsed_df = materialize(
        _parse(texts_df.distinct(), _build_lexicon(names_df), first_month)
    ).rows
    if examples is not None:
        intent = struct(
            "understood", *[nullif(name, lit("")).alias(name) for name in INTENT_FIELDS]
        )
        overrides_df = (
            examples.select("_text", intent.alias("taught"))
            .join(parsed_df.filter("consistent"), "_text")
            .groupBy("wording")
            .agg(F.min("taught").alias("taught"))
        )
        parsed_df = parsed_df.join(overrides_df, "wording", "left")
        parsed_df = parsed_df.withColumn("intent", coalesce("taught", "intent"))
    is_understood = col("consistent") & col("intent.understood")
    fields = {
        name: col("intent" if name in INTENT_FIELDS else "slots")[name]
        for name in QUERY_FIELDS
    }
    queries_df = parsed_df.select(
        "_text",
        is_understood.alias("understood"),
        *[when(is_understood, value).alias(name) for name, value in fields.items()],
    )
    return join_lookup(normalized_df, queries_df, ["_text"]).drop("_text")


def _normalize_text(text: Column) -> Column:
    unaccented = translate(lower(text), _ACCENTED, _PLAIN)
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def _build_lexicon(names_df: DataFrame) -> DataFrame:
    """Build a lookup table mapping each unique `phrase` to the `slots` it fills."""
    spark = names_df.sparkSession
    static_phrases_df = create_literal_df(
        spark, wordings.iter_phrase_slots(), "phrase string, slots map<string, string>"
    )
    cues = [
        ("carrier" if slot == "icao_empresa" else "airport", slot, cue)
        for slot, slot_cues in wordings.FILTER_CUES.items()
        for cue in slot_cues
    ]
    entity_phrases_df = (
        names_df.filter(col("code").rlike(r"\A[A-Z0-9]+\z"))
        .withColumn("name", explode(array("code", "name")))
        .groupBy("kind", _normalize_text(col("name")).alias("name"), "preference")
        .agg(when(F.min("code") == F.max("code"), F.min("code")).alias("code"))
        .groupBy("kind", "name")
        .agg(max_by("code", "preference").alias("code"))
        .filter("name != '' AND code IS NOT NULL")
        .join(
            create_literal_df(spark, cues, "kind string, slot string, cue string"),
            "kind",
        )
        .selectExpr("concat(cue, ' ', name) AS phrase", "map(slot, code) AS slots")
    )
    static_phrases_df = static_phrases_df.withColumn(
        "phrase", _normalize_text(col("phrase"))
    )
    return static_phrases_df.union(
        entity_phrases_df.join(static_phrases_df, "phrase", "anti")
    )


def _parse(texts_df: DataFrame, lexicon_df: DataFrame, first_month: date) -> DataFrame:
    """Parse each text into `slots`, a `consistent` flag, an `intent` and a `wording`.

    `wording` is the text with filters and courtesy phrases removed.
    """
    materialized_lexicon = materialize(
        lexicon_df, sizes=collect_set(size(split("phrase", " ")))
    )
    ngram_sizes = sorted({*materialized_lexicon.metrics["sizes"], *range(1, 9)})
    ngrams = expr(
        "transform(words, (_, at) -> array_join(slice(words, at + 1, size), ' '))"
    )
    ngrams_df = (
        texts_df.withColumns(
            {"words": split("_text", " "), "size": explode(lit(ngram_sizes))}
        )
        .select(
            md5("_text").alias("id"), "size", posexplode(ngrams).alias("at", "phrase")
        )
        .filter(size(split("phrase", " ")) == col("size"))
    )
    matches_df = (
        join_lookup(ngrams_df, materialized_lexicon.rows, ["phrase"])
        .withColumn(
            "slots", coalesce("slots", _parse_date_range(col("phrase"), first_month))
        )
        .filter("slots IS NOT NULL OR size = 1")
        .selectExpr(
            "id",
            "struct(at, -size AS back, phrase, map_entries(slots) AS slots) AS match",
        )
        .groupBy("id")
        .agg(sort_array(collect_list("match")).alias("matches"))
    )
    longest_matches_sql = """aggregate(matches, slice(matches, 1, 1), (taken, next) -> if(
        next.at = element_at(taken, -1).at - element_at(taken, -1).back,
        array_append(taken, next), taken))"""
    in_filters_sql = f"IN {(*FILTERS, 'courtesy')}"
    return (
        matches_df.selectExpr("id", f"explode(array({longest_matches_sql})) AS chosen")
        .withColumn(
            "entries", expr("array_distinct(flatten(array_compact(chosen.slots)))")
        )
        .selectExpr(
            "id",
            """map_from_entries(filter(entries,
                (one, at) -> array_position(entries.key, one.key) = at + 1)) AS slots""",
            f"forall(entries, one -> one.key NOT {in_filters_sql} OR slots[one.key] = one.value)"
            " AS consistent",
            "size(entries) = size(slots) AND forall(chosen, one -> one.slots IS NOT NULL) AS whole",
            f"""array_join(filter(chosen,
                one -> (get(one.slots, 0).key {in_filters_sql}) IS NOT TRUE).phrase, ' ') AS wording""",
        )
        .withColumn("intent", _resolve_intent(col("slots"), col("whole")))
        .join(texts_df.withColumn("id", md5("_text")), "id")
    )


def _resolve_intent(slots: Column, is_fully_parsed: Column) -> Column:
    subject = slots.subject
    measure = slots.measure
    order = slots.order
    quality = slots.quality
    quality_is_high = ~quality.eqNullSafe("lowest")
    higher_is_better = measure.isin(*wordings.HIGHER_IS_BETTER)
    is_descending = (
        when(order.isin("best", "worst"), (order == "best") == higher_is_better)
        .when(order.isNotNull(), order.isin("most", "highest") == quality_is_high)
        .when(quality.isNotNull(), quality_is_high)
    )
    direction = when(is_descending, "highest").when(~is_descending, "lowest")
    is_understood = (
        is_fully_parsed
        & measure.isNotNull()
        & (subject.isNotNull() | direction.isNull())
    )
    fields = zip(
        ("understood", *INTENT_FIELDS),
        (is_understood, subject, measure, direction),
        strict=True,
    )
    return struct(*[value.alias(name) for name, value in fields])


def _parse_date_range(phrase: Column, first_month: date) -> Column:
    """Parse a phrase into a map of inclusive `date_from`/`date_to` bounds, or NULL if invalid."""

    def extract_group(pattern: str, group: int = 1) -> Column:
        return nullif(regexp_extract(phrase, f"^{pattern}$", group), lit(""))

    def extract_date(pattern: str, group: int = 1) -> Column:
        return translate(extract_group(pattern, group), " ", "-").try_cast("date")

    def to_ordinal(name: Column, names: list[str]) -> Column:
        return nullifzero(array_position(lit(names), name)).cast("int")

    month_pattern = r"in ([a-z]+)(?: (\d{4}))?"
    quarter_pattern = r"in the ([a-z]+) quarter of (\d{4})"
    month = to_ordinal(extract_group(month_pattern), wordings.MONTHS)
    default_year = first_month.year + (month < first_month.month).cast("int")
    quarter = to_ordinal(extract_group(quarter_pattern), wordings.QUARTERS)
    period_starts = {
        1: make_date(
            coalesce(extract_group(month_pattern, 2).cast("int"), default_year),
            month,
            lit(1),
        ),
        3: make_date(
            extract_group(quarter_pattern, 2).cast("int"), 3 * quarter - 2, lit(1)
        ),
        12: extract_group(r"in (\d{4})").try_cast("date"),
    }
    start_date, end_date = (
        extract_date(f"between {_DATE_PATTERN} and {_DATE_PATTERN}", group)
        for group in (1, 2)
    )
    bounds = {
        "date_from": [
            extract_date(f"(?:on|since) {_DATE_PATTERN}"),
            extract_date(f"after {_DATE_PATTERN}") + 1,
            when(end_date.isNotNull(), start_date),
            *period_starts.values(),
        ],
        "date_to": [
            extract_date(f"(?:on|until) {_DATE_PATTERN}"),
            extract_date(f"before {_DATE_PATTERN}") - 1,
            when(start_date.isNotNull(), end_date),
            *[add_months(start, months) - 1 for months, start in period_starts.items()],
        ],
    }
    entries = [
        (lit(name), coalesce(*candidates).cast("string"))
        for name, candidates in bounds.items()
    ]
    date_slots = map_filter(
        create_map(*chain(*entries)), lambda _, value: value.isNotNull()
    )
    has_date_prefix = phrase.rlike("^(in|on|since|until|after|before|between) ")
    return when(has_date_prefix & (size(date_slots) > 0), date_slots)
