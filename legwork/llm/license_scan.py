"""Detect licence notices by classifying paragraphs and confirming predictions against templates.

The classifier is a sparse multinomial logistic regression on unigrams and bigrams, with a class for
paragraphs that match no known notice. It is trained with Spark ML and its weights are embedded in
the plan as a literal, so scanning uses only built-in functions and shuffles only predicted notices.
"""

from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    desc,
    element_at,
    exists,
    exp,
    explode,
    expr,
    get,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from legwork.llm.frames import literal_lookup, evaluate_once
from legwork.llm.license_notices import UNKNOWN
from legwork.sources.frames import materialize

# Split on blank lines or a newline after the end of a sentence. Other newlines are line wraps.
_PARAGRAPH_BREAK = r"\n(?:(?:[ \t\r]*+\n)++|(?<=[.!?]\r?\n))"
# N-grams made up only of these words carry no signal.
_STOP_WORDS = (
    "a an and are as at be by for from in is it no of on or that the this to was with"
)
_PROPRIETARY = "proprietary"
_TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
_UNKNOWN_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """Class 0 is `unknown`. `weights` is keyed by n-gram; `templates` has one row per `family`."""

    families: list[str]
    intercepts: list[float]
    temperature: float
    words: list[str]
    weights: dict[str, list[float]]
    templates: DataFrame


def train_license_model(
    paragraphs: DataFrame,
    templates: DataFrame,
    max_examples: int = 100_000,
    max_features: int = 20_000,
) -> LicenseModel:
    """Train a classifier on `paragraphs` (`family`, `text`), which must include `unknown` examples.

    Uses at most `max_examples` rows, sampled by hash, and the `max_features` most frequent n-grams,
    which bounds the weight table. A 20% holdout set is used to calibrate the temperature and the
    unknown class's intercept. `templates` has the same columns. Rows with a NULL are ignored.
    """
    spark = paragraphs.sparkSession
    sample_hash = xxhash64("family", "text")
    sampled = (
        paragraphs.dropna(subset=["family", "text"])
        .orderBy(sample_hash)
        .limit(max_examples)
    )
    materialized = materialize(
        _with_ngrams(
            sampled.select("family", "text", sample_hash.alias("draw")).distinct()
        ).coalesce(1),
        families=collect_set("family"),
    )
    families = [UNKNOWN, *sorted(set(materialized.metrics["families"]) - {UNKNOWN})]
    if len(families) < 2 or UNKNOWN not in materialized.metrics["families"]:
        raise ValueError(
            "Training needs paragraphs of a licence family and unknown ones."
        )
    label = array_position(lit(families), col("family")) - 1
    examples = materialized.rows.withColumn("label", label)
    template_ngrams = _with_ngrams(templates.select("family", "text").dropna())

    top_ngrams = (
        examples.unionByName(template_ngrams, allowMissingColumns=True)
        .select(explode("grams").alias("gram"), "family")
        .groupBy("gram")
        .agg(
            count("*").alias("n"), bool_or(col("family") != UNKNOWN).alias("in_notice")
        )
        .filter("in_notice OR n > 3")
        .orderBy(desc("n"), "gram")
        .limit(max_features)
    )
    vocabulary = [row.gram for row in top_ngrams.collect()]
    vectorizer = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    is_holdout = pmod("draw", lit(5)) == 0
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        elasticNetParam=0.3,
        standardization=False,
        maxIter=50,
    )
    # Add one featureless example per class so that every class is fitted regardless of the split.
    placeholders = spark.range(len(families), numPartitions=1).selectExpr(
        "id AS label", "array_repeat('', 0) AS grams"
    )
    train_df = (
        examples.filter(~is_holdout).select("label", "grams").unionByName(placeholders)
    )
    lr_model = estimator.fit(vectorizer.transform(train_df.coalesce(1)))

    ngram_weights = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.round(4).tolist()
    )
    model = LicenseModel(
        families,
        lr_model.interceptVector.toArray().tolist(),
        1.0,
        sorted(
            {word for ngram in vocabulary for word in ngram.split()}
            - set(_STOP_WORDS.split())
        ),
        {ngram: weights for ngram, weights in ngram_weights if any(weights)},
        materialize(_group_templates_by_family(template_ngrams)).rows,
    )
    return _calibrate_model(model, examples.filter(is_holdout))


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_match: float = 0.7
) -> DataFrame:
    """Return one row per paragraph classified as a licence family. NULL text yields no rows.

    Columns: `doc_id`, `paragraph` (0-based), `family`, its `probability`, `unknown_probability`,
    `template_match` and `confirmed` (the match is at least `min_match`). A template's match is the
    fraction of its bigrams found in the paragraph, or of its family-specific bigrams if that is
    lower, so "distributed under the terms of" confirms nothing by itself. Each paragraph gets one
    family, with ties broken by name. Output rows are deduplicated.
    """
    paragraphs = docs.select(
        "doc_id", posexplode(split("text", _PARAGRAPH_BREAK)).alias("paragraph", "text")
    )
    scored = _with_logits(_with_ngrams(paragraphs, model.words), model)
    probabilities = _softmax(col("logits"), lit(model.temperature))
    top_class = array_position("logits", array_max("logits")).cast("int")

    def containment(bigrams: Column) -> Column:
        return try_divide(size(array_intersect(bigrams, "grams")), size(bigrams))

    match_scores = transform(
        "wordings", lambda x: least(containment(x.pairs), containment(x.own))
    )
    best_match = coalesce(array_max(match_scores), lit(0.0))
    return (
        scored.filter(top_class > 1)
        .withColumns(
            {
                "family": element_at(lit(model.families), top_class),
                "chances": probabilities,
            }
        )
        .join(model.templates, "family", "left")
        .select(
            "doc_id",
            "paragraph",
            "family",
            array_max("chances").alias("probability"),
            col("chances")[0].alias("unknown_probability"),
            best_match.alias("template_match"),
        )
        .distinct()
        .withColumn("confirmed", col("template_match") >= min_match)
    )


def licenses_by_document(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return `doc_id`, sorted confirmed `families` and the `unconfirmed` count for each input row.

    Open licences often begin with "All rights reserved", so a `proprietary` paragraph is ignored
    when it is immediately followed by a confirmed licence grant.
    """
    grant_paragraph = when(
        col("confirmed") & (col("family") != _PROPRIETARY), col("paragraph")
    )
    next_paragraph = (
        Window.partitionBy("doc_id").orderBy("paragraph").rangeBetween(1, 1)
    )
    doc_licenses = (
        scan_licenses(docs, model)
        .withColumn("opens_grant", count(grant_paragraph).over(next_paragraph) > 0)
        .filter((col("family") != _PROPRIETARY) | ~col("opens_grant"))
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(expr("if(confirmed, family, NULL)"))).alias(
                "families"
            ),
            count_if(~col("confirmed")).alias("unconfirmed"),
        )
    )
    return (
        docs.select("doc_id")
        .join(doc_licenses, "doc_id", "left")
        .withColumn("families", coalesce("families", array()))
        .fillna(0, "unconfirmed")
    )


def _group_templates_by_family(template_ngrams: DataFrame) -> DataFrame:
    """Collect `wordings` per `family`: template bigrams (`pairs`) and family-specific ones (`own`)."""
    bigrams = F.filter("grams", lambda ngram: ngram.contains(" "))
    family_count = size(collect_set("family").over(Window.partitionBy("pair")))
    return (
        template_ngrams.select(
            "family", bigrams.alias("pairs"), explode(bigrams).alias("pair")
        )
        .withColumn("own", when(family_count == 1, col("pair")))
        .groupBy("family", "pairs")
        .agg(collect_set("own").alias("own"))
        .groupBy("family")
        .agg(collect_list(struct("pairs", "own")).alias("wordings"))
    )


def _with_ngrams(df: DataFrame, vocab_words: list[str] | None = None) -> DataFrame:
    """Replace `text` with its distinct unigrams and bigrams (`grams`).

    If `vocab_words` is given, drop rows containing none of them, as their n-grams have no weights.
    """
    normalized = F.replace(lower("text"), lit("licenc"), lit("licens"))
    # Wrap in a generator so that tokenization runs once, not in every step that uses the words.
    words = explode(array(regexp_extract_all(normalized, lit(r"[\p{L}\d]++"), 0)))
    df = df.withColumn("words", words).drop("text")
    if vocab_words:
        df = df.filter(exists("words", lambda word: word.isin(vocab_words)))

    def is_content_word(word: Column) -> Column:
        return ~word.isin(_STOP_WORDS.split())

    bigrams = zip_with(
        "words",
        F.slice("words", 2, size("words")),
        lambda a, b: when(
            is_content_word(a) | is_content_word(b), concat(a, lit(" "), b)
        ),
    )
    ngrams = array_union(F.filter("words", is_content_word), array_compact(bigrams))
    return df.withColumn("grams", ngrams).drop("words")


def _with_logits(df: DataFrame, model: LicenseModel) -> DataFrame:
    """Add each row's `logits`: the intercepts plus the weights of its `grams`."""
    lookup_weights = literal_lookup(model.weights, "array<double>")
    logits = aggregate(
        array_compact(transform("grams", lookup_weights)),
        lit(model.intercepts),
        lambda acc, weights: zip_with(acc, weights, lambda a, b: a + b),
    )
    # Wrap in a generator so that the downstream filter does not recompute the logits.
    return df.withColumn("logits", explode(array(logits)))


def _softmax(logits: Column, temperature: Column) -> Column:
    def stable_exp(arr: Column) -> Column:
        return evaluate_once(
            array_max(arr), lambda x_max: transform(arr, lambda x: exp(x - x_max))
        )

    def normalize(arr: Column) -> Column:
        total = aggregate(arr, lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            total, lambda denominator: transform(arr, lambda x: x / denominator)
        )

    return evaluate_once(
        evaluate_once(transform(logits, lambda x: x / temperature), stable_exp),
        normalize,
    )


def _calibrate_model(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class offset to minimize holdout log loss."""
    adjusted_logits = transform(
        "logits", lambda logit, i: logit + (i == 0).cast("int") * col("offset")
    )
    label_prob = get(
        _softmax(adjusted_logits, col("temperature")), col("label").cast("int")
    )
    best_params = (
        _with_logits(holdout_df, model)
        .withColumn("temperature", explode(lit(list(_TEMPERATURES))))
        .withColumn("offset", explode(lit(list(_UNKNOWN_OFFSETS))))
        .groupBy("temperature", "offset")
        .agg(F.round(avg(-log(label_prob + 1e-12)), 9).alias("loss"))
        .orderBy("loss", "temperature", "offset")
        .first()
    )
    if best_params is None:
        return model
    intercepts = [model.intercepts[0] + best_params.offset, *model.intercepts[1:]]
    return replace(model, intercepts=intercepts, temperature=best_params.temperature)
