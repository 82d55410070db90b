"""Column expressions for codes and labels. Comparisons are exact: no trimming or case folding."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, translate, when

# Spark's cast alone would also accept strings such as 'NaN' and 'inf' as numbers.
_DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def quoted(name: str) -> str:
    """Quote a column or table identifier that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_filled(text: Column | str) -> Column:
    """Return whether the text is neither NULL nor empty. Never returns NULL."""
    text = col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def decimal_comma(text: Column) -> Column:
    """Parse a decimal-comma number such as '193,5'. Invalid input such as '1.087,5' gives NULL."""
    normalized = translate(text, ",", ".")
    return when(normalized.rlike(_DECIMAL_PATTERN), normalized.try_cast("double"))


def classify_codes(
    code: Column, groups: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first matching group's label, or `default` for an unmatched or NULL code."""
    labels = [when(code.isin(*codes), label) for label, codes in groups.items()]
    return coalesce(*labels, lit(default))


def classify_prefix(
    code: Column, pattern: str, match_label: str, default: str
) -> Column:
    """Return `match_label` if the code starts with the regex `pattern`, otherwise `default`."""
    return when(code.rlike(f"^(?:{pattern})"), match_label).otherwise(default)


def fallback_label(name: Column | str, code: Column | str, prefix: str) -> Column:
    """Return the name, falling back to 'prefix (code)', or NULL if both name and code are NULL."""
    return coalesce(name, concat(lit(f"{prefix} ("), code, lit(")")))


def route_label(origin: Column | str, destination: Column | str) -> Column:
    """Return the directional label 'origin - destination', or NULL if either input is NULL."""
    return concat(origin, lit(" - "), destination)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names of the true conditions with ' | ', in order. Return '' if none is true."""
    return concat_ws(
        " | ", *[when(condition, name) for name, condition in conditions.items()]
    )
