"""Line-level quality rules: remove non-prose lines, then decide whether to keep each document.

All rules are row-level Spark SQL expressions, so they need neither Python UDFs nor a shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.llm.runtime import alias_passthrough_columns
from gridtide.llm.texts import WORD_PATTERN

# Lowercase phrases typical of legal footers, cookie banners and other site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our",
    "click here",
    "lorem ipsum",
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINE_COUNT_COLUMNS = (
    "n_boilerplate_lines",
    "n_navigation_lines",
    "n_punctuation_lines",
)

_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*+\s*+$"""
_MENU_SEPARATOR = r"\s[|>»›·•/]+(?=\s|$)"
_PUNCTUATION_RUN = r"[!?#*$%&|<>=~^_]{2,}"


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the line-level rules and the document-level filter."""

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    min_chars_per_separator: int = 25
    min_chars_per_punctuation_run: int = 40
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_line_rules(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add ``clean_text``, quality metrics and a ``kept`` flag to each document.

    A line containing a word is removed by the first rule it fails and counted in ``n_<rule>_lines``:

    - *boilerplate*: it is short and contains one of the ``boilerplate_phrases``;
    - *navigation*: it has two or more menu separators, such as ``|`` or ``»``, close together;
    - *punctuation*: it lacks terminal punctuation, or has a high density of runs such as ``!!`` or ``###``.

    ``lost_share`` is the fraction of characters removed from lines containing a word. These metrics
    describe the original text: ``n_words``, ``word_chars``, ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines containing a word that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated trigram). ``base_failed`` flags texts that are too short or too
    repetitive; a document is ``kept`` unless it is flagged or ``lost_share`` exceeds ``max_lost_share``.

    A null or empty text gets zero metrics and an empty ``clean_text``, and fails the length check. Long
    texts are not truncated. Rows are evaluated independently, so duplicates and null ids have no effect.
    """
    df, restore_columns = alias_passthrough_columns(documents, "text")
    text = F.coalesce("text", F.lit(""))
    # Each array is a separate column referenced more than once, so Spark computes it once per row.
    df = (
        df.withColumn("words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
        .withColumn("windows", _sorted_trigrams(F.col("words")))
        .withColumn(
            "lines",
            F.transform(F.split(text, "\n"), lambda line: _classify_line(line, rules)),
        )
        .withColumn("worded", F.filter("lines", lambda line: line.has_word))
    )
    line_texts = F.col("worded.text")
    removed_lines = F.filter("worded", lambda line: line.failure.isNotNull())
    metrics = {
        "n_words": F.size("words"),
        "word_chars": _count_characters(F.col("words")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(line_texts) - F.size(F.array_distinct(line_texts)),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_boilerplate_lines": _count_failures(F.col("worded"), "boilerplate"),
        "n_navigation_lines": _count_failures(F.col("worded"), "navigation"),
        "n_punctuation_lines": _count_failures(F.col("worded"), "punctuation"),
    }
    result_struct = F.struct(
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        (
            _count_characters(removed_lines.text)
            / F.greatest(_count_characters(line_texts), F.lit(1))
        ).alias("lost_share"),
        F.array_join(
            F.filter("lines", lambda line: line.failure.isNull()).text, "\n"
        ).alias("clean_text"),
    )
    # This single-row generator blocks predicate pushdown, which would inline the arrays into every lambda.
    df = df.select("*", F.inline(F.array(result_struct)))
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    df = df.withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
    df = df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share)
    )
    return restore_columns(
        df,
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        *LINE_COUNT_COLUMNS,
        "lost_share",
        "clean_text",
    )


def clean_documents(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the documents that pass ``apply_line_rules``, with their original columns and cleaned ``text``."""
    df, restore_columns = alias_passthrough_columns(documents, "text")
    return restore_columns(
        apply_line_rules(df, rules)
        .filter("kept")
        .withColumn("text", F.col("clean_text"))
    )


def _classify_line(line: Column, rules: LineRules) -> Column:
    def is_dense(pattern: str, min_chars_per_match: int) -> Column:
        return F.regexp_count(line, F.lit(pattern)) > F.greatest(
            F.length(line) / min_chars_per_match, F.lit(1)
        )

    phrases = "|".join(map(re.escape, rules.boilerplate_phrases)) or "(?!)"
    has_word = line.rlike(WORD_PATTERN)
    is_boilerplate = (F.length(line) <= rules.max_boilerplate_chars) & line.rlike(
        rf"(?iu)(?<!\w)(?:{phrases})"
    )
    failed_rule = (
        F.when(~has_word, None)
        .when(is_boilerplate, "boilerplate")
        .when(is_dense(_MENU_SEPARATOR, rules.min_chars_per_separator), "navigation")
        .when(
            ~line.rlike(_SENTENCE_END)
            | is_dense(_PUNCTUATION_RUN, rules.min_chars_per_punctuation_run),
            "punctuation",
        )
    )
    return F.struct(
        line.alias("text"), has_word.alias("has_word"), failed_rule.alias("failure")
    )


def _count_failures(lines: Column, rule: str) -> Column:
    return F.size(F.filter(lines, lambda line: line.failure == rule))


def _count_characters(strings: Column) -> Column:
    return F.length(F.array_join(strings, ""))


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their start positions, sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, i: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", word, words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        )

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def is_duplicate(trigram: Column, i: Column) -> Column:
        return (trigram.words == F.get(trigrams, i - 1).words) | (
            trigram.words == F.get(trigrams, i + 1).words
        )

    positions = F.transform(
        F.filter(trigrams, is_duplicate), lambda t: F.array(t.at, t.at + 1, t.at + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))
