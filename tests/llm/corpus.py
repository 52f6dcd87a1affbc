"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = ["ba", "ke", "lo", "mi", "nu", "ra", "so", "té", "vi", "zu", "an", "ör"]
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(count: int, seed: int) -> list[str]:
    """Generate `count` random words. Lists from different seeds are very unlikely to share a trigram."""
    return random.Random(seed).choices(_VOCABULARY, k=count)


def prose(count: int, seed: int) -> str:
    """Generate a text of `count` words, with ten words per sentence and three sentences per line."""
    tokens = words(count, seed)
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


# Covers nulls, blank, unusual and very long texts, a duplicate row, and an ID with two different texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \n\t\r\n "),
    (903, "one"),
    (904, "ÄÖ Straße naïve 日本語 🙂\x00\x0b\x1c x\r\ny  z   <|endoftext|> it's"),
    (905, prose(30_000, 905)),
    (906, "x" * 5000),
    (907, prose(90, 907)),
    (907, prose(90, 907)),
    (908, prose(70, 908)),
    (908, prose(75, 909)),
    (None, prose(80, 910)),
    (None, None),
    (-5, prose(60, 911)),
]


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows` with at most three partitions."""
    return spark.createDataFrame(rows, schema).coalesce(3)


def with_placeholder_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, each set to the literal "mine"."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def to_sorted_tuples(rows: DataFrame | list, *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order, optionally selecting `columns` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return sorted(map(tuple, rows), key=repr)


def spaced_words(text: str | None) -> list[str]:
    """Lowercase A-Z and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def plain_words(text: str | None) -> list[str]:
    """Lowercase A-Z and tokenize into runs of ASCII letters, digits and non-ASCII characters."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )
