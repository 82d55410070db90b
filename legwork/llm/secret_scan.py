"""Secret detection: a high-recall regex extracts candidates and a random forest classifies them.

The forest is trained with Spark ML and then compiled to a single SQL expression, so scanning and
redaction use only built-in functions and need no Python on the executors.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    arrays_zip,
    col,
    concat,
    explode,
    expr,
    left,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from legwork.llm.frames import evaluate_once, text_or_empty
from legwork.sources.frames import materialize

# Words commonly found in identifiers and placeholders.
DICTIONARY = tuple("""
    access account admin api app auth base build cache change class client code config connection
    content context create data database default delete demo dev dummy enter env environ error event
    example factory fake file format from get handler here host http index info input insert item
    key list load local login main manager message model name none null object options output page
    param password path placeholder private process project property provider public read redacted
    replace request resource response result sample secret server service session set settings
    source store string system test text this todo token type update user util value version with
    write your
    """.split())

_ASSIGNMENT_PATTERN = r"""[=:][ \t]*+["']?+"""
_PEM_LABEL_PATTERN = r"[A-Z\d ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_CANDIDATE_PATTERN = "|".join(
    [
        # A complete private key, including headers and escaped newlines, or a truncated key.
        rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:(?:[\w+/=\s\\:,.()]++|-(?!----))++-----END {_PEM_LABEL_PATTERN}"
        r"|(?:(?:\s|\\[nr])++[\w+/=]{16,}+)++)",
        # An optionally quoted value of 8+ characters after `=` or `:`, excluding URL hosts.
        rf"""{_ASSIGNMENT_PATTERN}(?!\w*+:?//|-----BEGIN )(?:(?<=["'])[^\s"']{{8,}}+|[^\s"'@,;&]{{8,}}+)""",
        r"eyJ[\w-]++\.[\w-]++\.[\w-]++",
        # A standalone token of 16+ characters with a digit or a camelCase boundary.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++={0,2}",
    ]
)
_CONTEXT_CHARS = 48
_KEYWORD_SUFFIX_PATTERN = r"""[\w-]{0,12}["']?[\s=:>]*(?:is )?["']?$"""
# Patterns matched against a candidate's lowercased context. Each produces one feature.
_FEATURE_PATTERNS = (
    (
        "before",
        rf"(?:token|secret|passw|passphrase|pwd|key|auth\b|bearer|credential){_KEYWORD_SUFFIX_PATTERN}",
    ),
    (
        "before",
        rf"(?:commit|sha\d*\b|md5|hash|checksum|digest|etag|revision|id\b){_KEYWORD_SUFFIX_PATTERN}",
    ),
    ("before", r"://[^\s/]+:$"),
    ("before", r"(?:://|www\.)\S*[^\s:]$|[?&]\w+=$"),
    ("before", r"hooks?\b\S*$"),
    ("before", rf"base64,$|integrity{_KEYWORD_SUFFIX_PATTERN}"),
    ("before", r"example|sample|dummy|fake"),
    ("after", r"""^["']"""),
    ("after", r"example|sample|dummy|fake"),
    ("path", r"test|example|sample|fixture|docs?/|readme"),
    ("path", r"\.env|config|settings|secret|credential|deploy"),
)


@dataclass(frozen=True)
class SecretModel:
    """A random forest compiled to SQL.

    `votes` computes the fraction of trees that classify the feature array `f` as a secret.
    """

    votes: str
    dictionary: tuple[str, ...]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    trees: int = 21,
    max_depth: int = 9,
    max_examples: int = 100_000,
) -> SecretModel:
    """Train on findings with columns `before`, `value`, `after`, `path` and `label` (1 = secret).

    At most `max_examples` rows are used, sampled by hash. Rows without a value or label are
    ignored, and other NULLs are treated as empty strings. With no examples, the model classifies
    every candidate as a secret.
    """
    input_cols = {
        name: text_or_empty(name) for name in ("before", "value", "after", "path")
    }
    examples = materialize(
        findings.filter("label IS NOT NULL AND value != ''")
        .orderBy(xxhash64(*input_cols, "label"))
        .limit(max_examples)
        .select(
            _extract_features(dictionary, **input_cols).alias("f"),
            col("label").cast("double"),
        )
    )
    if not examples.count:
        return SecretModel("1D", tuple(dictionary))
    classifier = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=0,
    )
    forest = classifier.fit(
        examples.rows.select(array_to_vector("f").alias("features"), "label")
    )
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return SecretModel(f"({' + '.join(tree_exprs)}) / {trees}D", tuple(dictionary))


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str | None = None, threshold: float = 0.5
) -> DataFrame:
    """Scan each `text` in full and return one row per candidate secret.

    Output columns are `doc_id`, the character offsets `start` (zero-based) and `end` (exclusive),
    `before`, `value`, `after`, `path`, `score` and `is_secret`. The output can be labelled and used
    as training data. The `path` argument names the column holding each document's source path.
    NULL or empty text produces no rows. Duplicate input rows are each reported.
    """
    text_hash = xxhash64("text").alias("version")
    candidates = (
        docs.select("doc_id", "text", _path_or_empty(path).alias("path"), text_hash)
        .select(
            "*", posexplode(_extract_candidates(col("text"))).alias("nth", "candidate")
        )
        .select("*", "candidate.*")
    )
    # Deduplicate before computing offsets as a running sum, then restore the duplicates.
    span_length = (F.length("gap") + F.length("value")).alias("step")
    grouped = candidates.groupBy(
        "doc_id", "path", "version", "nth", "before", "value", "after", span_length
    )
    end_offset = F.sum("step").over(
        Window.partitionBy("doc_id", "path", "version").orderBy("nth")
    )
    input_cols = {name: col(name) for name in ("before", "value", "after", "path")}
    return (
        grouped.count()
        .withColumns(
            {
                "end": end_offset,
                "features": array(_extract_features(model.dictionary, **input_cols)),
            }
        )
        .withColumn("score", _score_candidates(model)[0])
        .withColumn("copy", explode(sequence(lit(1), "count")))
        .select(
            "doc_id",
            (col("end") - F.length("value")).alias("start"),
            "end",
            *input_cols,
            "score",
            (col("score") >= threshold).alias("is_secret"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace every detected secret in `text` with `mask`, without a shuffle.

    All rows, other columns and remaining text are preserved. NULL text stays NULL.
    """
    with_candidates = docs.select(
        struct("*").alias("row"),
        _extract_candidates(col("text")).alias("candidates"),
        _path_or_empty(path).alias("path"),
    )
    features = transform(
        "candidates",
        lambda c: _extract_features(
            model.dictionary, c.before, c.value, c.after, col("path")
        ),
    )
    segments = zip_with(
        "candidates",
        _score_candidates(model),
        lambda c, score: concat(
            c.gap, when(score >= threshold, mask).otherwise(c.value)
        ),
    )
    last_candidate_end = aggregate(
        "candidates", lit(0), lambda acc, c: acc + F.length(c.gap) + F.length(c.value)
    )
    text = col("row.text")
    redacted = concat(array_join(segments, ""), substr(text, last_candidate_end + 1))
    text = when(size("candidates") > 0, redacted).otherwise(text)
    return (
        with_candidates.withColumn("features", features)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _path_or_empty(column: str | None) -> Column:
    return text_or_empty(column) if column else lit("")


def _extract_candidates(text: Column) -> Column:
    """Extract each candidate's `value`, context and `gap` (text since the previous candidate)."""

    def build_candidate(match: Column, gap_pair: Column) -> Column:
        assignment_prefix = regexp_extract(match, f"^{_ASSIGNMENT_PATTERN}", 0)
        gap = concat(gap_pair["0"], assignment_prefix)
        return struct(
            gap.alias("gap"),
            right(gap, lit(_CONTEXT_CHARS)).alias("before"),
            substr(match, F.length(assignment_prefix) + 1).alias("value"),
            left(gap_pair["1"], lit(_CONTEXT_CHARS)).alias("after"),
        )

    def pair_adjacent_gaps(gaps: Column) -> Column:
        return arrays_zip(*(F.slice(gaps, start, size(gaps) - 1) for start in (1, 2)))

    def build_candidates(matches: Column) -> Column:
        # Run the second regex pass, which extracts the gaps, only on texts that have a match.
        gap_pairs = evaluate_once(F.split(text, _CANDIDATE_PATTERN), pair_adjacent_gaps)
        return when(size(matches) > 0, zip_with(matches, gap_pairs, build_candidate))

    return evaluate_once(
        regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0), build_candidates
    )


def _extract_features(
    dictionary: Sequence[str],
    before: Column,
    value: Column,
    after: Column,
    path: Column,
) -> Column:
    length = F.length(value)
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )
    context = {"before": before, "after": after, "path": path}

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    return array(
        length,
        match_ratio(r"[a-z]++|[A-Z]++|\d++|[^a-zA-Z\d]++"),
        match_ratio(r"[a-zA-Z](?=\d)|\d(?=[a-zA-Z])"),
        match_ratio(r"[a-z](?=[A-Z])"),
        match_ratio(r"(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        match_ratio(r"[a-z](?=[a-z]{2})"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio(r"\d"),
        match_ratio(r"[\da-fA-F:-]"),
        match_ratio(r"[._/-]"),
        match_ratio(r"[()\[\]{}<>\\:]"),
        array_max(transform(F.split(value, r"[^a-zA-Z\d]"), F.length)),
        1 - F.length(regexp_replace(lower(value), dictionary_pattern, "")) / length,
        *(
            lower(context[name]).rlike(pattern).cast("int")
            for name, pattern in _FEATURE_PATTERNS
        ),
    )


def _score_candidates(model: SecretModel) -> Column:
    return expr(f"transform(features, f -> {model.votes})")


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert a Spark ML tree's debug string, read in preorder, to nested SQL `if` calls."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left_sql = _tree_to_sql(lines)
        next(lines)
        return f"if(f[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"
    return str(round(float(line.removeprefix("Predict: "))))
