"""Threshold-based text quality rules, compiled into a single projection of built-in functions.

A rule bounds a text measure or the ratio of two measures. The defaults follow Rae et al., "Scaling
Language Models" (2021), appendix A, relaxed so that non-English prose passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    inline,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from eventweir.functions.control import let

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was with as be on by this are from have
    der die und das ist zu den von mit nicht ein eine sich auf für dem als
    le la les de des et un une du est que qui dans pour pas sur au par avec
    el los las y en del se por con una para es al lo su no
""".split()

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"


class Rule(NamedTuple):
    """Passes if ``at_least <= measure / per <= at_most``. Without ``per``, bounds ``measure``."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.5),
    Rule("word_length", "word_chars", per="n_words", at_least=2, at_most=15),
    Rule("symbols", "n_symbols", per="n_words", at_most=0.2),
    Rule("exclamations", "n_exclamations", per="n_words", at_most=0.5),
    Rule("few_stop_words", "n_stop_words", per="n_words", at_least=0.02),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)


class _TokenizedText(NamedTuple):
    """A text with its words and non-blank lines."""

    whole: Column
    words: Column
    lines: Column
    stop_words: Sequence[str]


MEASURES: dict[str, Callable[[_TokenizedText], Column]] = {
    "n_words": lambda text: size(text.words),
    "word_chars": lambda text: length(array_join(text.words, "")),
    "n_symbols": lambda text: regexp_count(text.whole, lit("[#*$%&|<>]")),
    "n_exclamations": lambda text: regexp_count(text.whole, lit("!")),
    "n_stop_words": lambda text: _count_matching(
        text.words, lambda w: lower(w).isin(*text.stop_words)
    ),
    "n_repeat_words": lambda text: _count_repeated_trigram_words(text.words),
    "n_lines": lambda text: size(text.lines),
    "n_dup_lines": lambda text: size(text.lines) - size(array_distinct(text.lines)),
    "n_bullet_lines": lambda text: _count_matching(
        text.lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]")
    ),
    "n_ellipsis_lines": lambda text: _count_matching(text.lines, _ends_with_ellipsis),
}


def build_quality_report(
    text: Column, rules: Sequence[Rule] = RULES, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Build a struct of the measures used by ``rules``, plus ``failed``, the violated rule names.

    The text is tokenized once and each measure is computed once, even if several rules use it. Null
    text is treated as empty. Thresholds are inclusive, and a 0/0 ratio passes.
    """
    measure_names = dict.fromkeys(
        name for rule in rules for name in (rule.measure, rule.per) if name
    )
    if unknown := measure_names.keys() - MEASURES.keys():
        raise ValueError(f"no such measures: {sorted(unknown)}")
    full_text = coalesce(text.cast("string"), lit(""))
    words_and_lines = struct(
        regexp_extract_all(full_text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(
            split(full_text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
        ).alias("lines"),
    )

    def compute_measures(parts: Column) -> Column:
        tokenized = _TokenizedText(
            full_text, parts["words"], parts["lines"], stop_words
        )
        return struct(
            *(
                MEASURES[name](tokenized).cast("long").alias(name)
                for name in measure_names
            )
        )

    def evaluate_rules(measures: Column) -> Column:
        violations = array(
            *(when(_violates_rule(rule, measures), rule.name) for rule in rules)
        )
        return measures.withField(
            "failed", array_compact(violations.cast("array<string>"))
        )

    return let(let(words_and_lines, compute_measures), evaluate_rules)


def assess_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the :func:`build_quality_report` fields per row, without a shuffle.

    Texts are not truncated. Rows are evaluated independently, so duplicates and null ids are
    preserved, and empty input gives an empty result. Other columns are ignored.
    """
    report = build_quality_report(col("text"), rules, stop_words)
    return documents.select("doc_id", inline(array(report)))


def filter_by_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Keep rows whose ``text`` passes every rule, preserving all columns."""
    return documents.where(
        size(build_quality_report(col("text"), rules, stop_words)["failed"]) == 0
    )


def _violates_rule(rule: Rule, measures: Column) -> Column:
    value = measures[rule.measure]
    denominator = measures[rule.per] if rule.per else lit(1)
    below_min = (
        lit(False)
        if rule.at_least is None
        else value < denominator * _decimal_literal(rule.at_least)
    )
    above_max = (
        lit(False)
        if rule.at_most is None
        else value > denominator * _decimal_literal(rule.at_most)
    )
    return below_min | above_max


def _decimal_literal(threshold: float) -> Column:
    """Cast the threshold to a decimal to avoid floating-point rounding errors at the boundary."""
    return lit(threshold).cast("decimal(18, 6)")


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is cheap, so each trigram is first packed into a long: a 32-bit hash followed
    by its position. Only trigrams with a duplicate hash are then sorted and compared as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(3)]

    def encode_trigram(start: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start

    def decode_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    packed = transform(sequence(lit(0), size(words) - 3), encode_trigram)
    candidates = transform(
        _find_duplicates_by_key(packed, lambda value: shiftright(value, 32)),
        decode_trigram,
    )
    duplicates = _find_duplicates_by_key(
        candidates, lambda candidate: candidate["words"]
    )
    covered_positions = transform(
        duplicates, lambda trigram: sequence(trigram["start"], trigram["start"] + 2)
    )
    return when(
        size(words) > 3, size(array_distinct(flatten(covered_positions)))
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all elements with a duplicate ``key``, which must be a prefix of their sort order."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_value = get(sorted_values, index - 1)
            next_value = get(sorted_values, index + 1)
            return (key(value) == key(prev_value)) | (key(value) == key(next_value))

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), keep_duplicates)
