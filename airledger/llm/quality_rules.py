"""Heuristic quality rules, compiled into a single projection that runs entirely in the JVM."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.frames import let, select_texts


class Rule(NamedTuple):
    """Inclusive bounds on the ``measure`` column, or on its ratio to the ``per`` column."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", at_most=0.5),
)
WEB_TEXT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    Rule("symbols", "n_symbols", "n_words", at_most=0.1),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=0.02),
    Rule("repeated_lines", "dup_line_chars", "n_chars", at_most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple(
    "the of and to in is that it for with as was on be have "
    "der die das und ist von zu mit den nicht ein für "
    "le la les de des et un une du que pour dans "
    "el los las y en del se por con para".split()
)

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_BULLET = r"^\s*+[-*•‣◦]\s"


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = WEB_TEXT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate ``rules`` per row, returning ``doc_id``, text counts, ``failed_rules`` and ``kept``.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Rules can reference:

    - ``n_chars``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    - ``n_stop_words`` (case-insensitive)
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text
    - ``n_lines``, ``n_bullet_lines``, ``n_ellipsis_lines``
    - ``n_dup_lines`` and ``dup_line_chars``: lines that duplicate an earlier line

    Null text is treated as empty, so its counts are 0. Ratios with a zero denominator always pass,
    and bounds are inclusive. Rows are evaluated independently, so duplicate rows and null ids are
    preserved.
    """
    counts = let(
        F.regexp_extract_all("text", F.lit(_WORD), 0),
        lambda words: let(
            F.filter(F.split("text", "\n"), lambda line: line.rlike(_WORD)),
            lambda lines: _compute_text_counts(F.col("text"), words, lines, stop_words),
        ),
    )
    failed_rules = F.array(
        *(F.when(_violates_rule(rule), rule.name) for rule in rules)
    ).cast("array<string>")
    return (
        select_texts(docs)
        # Use a generator so the counts are evaluated once, regardless of downstream filters.
        .select("doc_id", F.inline(F.array(counts)))
        .withColumn("failed_rules", F.array_compact(failed_rules))
        .withColumn("kept", F.size("failed_rules") == 0)
    )


def _violates_rule(rule: Rule) -> Column:
    value = F.try_divide(rule.measure, rule.per) if rule.per else F.col(rule.measure)
    return (value < F.lit(rule.at_least)) | (value > F.lit(rule.at_most))


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Sequence[str]
) -> Column:
    def count_chars(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    counts = {
        "n_chars": F.length(text),
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": F.size(F.regexp_extract_all(text, F.lit(_SYMBOL), 0)),
        "n_stop_words": F.size(
            F.filter(words, lambda word: F.lower(word).isin(*stop_words))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "dup_line_chars": count_chars(lines) - count_chars(F.array_distinct(lines)),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated trigrams, sorting to find duplicates in O(n log n)."""
    starts = F.sequence(F.lit(0), F.size(words) - 3)
    trigrams = F.transform(
        starts,
        lambda i: F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("phrase"),
            i.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_trigrams) - 1),
            lambda k: sorted_trigrams[k]["phrase"] == sorted_trigrams[k - 1]["phrase"],
        )
        positions = F.transform(
            duplicate_indices,
            lambda k: F.array(
                *(
                    sorted_trigrams[k - lag]["at"] + offset
                    for lag in range(2)
                    for offset in range(3)
                )
            ),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return F.when(
        F.size(words) > 3, let(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)
