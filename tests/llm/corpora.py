"""Small test corpora. All texts are synthetic."""

import random
import re

from legwork.sources.frames import create_literal_df

# An ideograph added in Unicode 17 and unassigned in earlier versions.
NEW_UNICODE_LETTER = "\U000323b0"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's they're I'll 'S ''ve we'd",
    "a  b\n\n\nc  d  e\x1c\x85f  ",
    "ÉCOLE naïve 東京タワー 🙂👍🏽 ½ ٣4",
    "nul\x00byte <|endoftext|> <|endoftext|><|endoftext|",
    "x" * 3000,
    "long text goes on, " * 20_000,
]


def make_documents_df(spark, texts, num_partitions=3):
    """Create a DataFrame with one document per text, using its index as `doc_id`."""
    df = create_literal_df(spark, enumerate(texts), "doc_id long, text string")
    return df.coalesce(num_partitions)


def random_words(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def collect_sorted_by_id(df, id_column="doc_id"):
    return sorted(df.collect(), key=lambda row: row[id_column])


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
