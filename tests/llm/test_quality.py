"""Test that quality metrics match a Python reference and rules run as a single JVM projection."""

import random
import re
from collections import Counter

import pytest

from eventweir.llm import jobs, sql
from eventweir.llm.quality import Rule, assess_quality, filter_by_quality
from tests.compare import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.statements import run_duckdb_query

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_quality_metrics(doc_id, text):
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text or "")), len(
        lines
    ) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases_and_random_texts(spark):
    rng = random.Random(1)
    alphabet = [*"aA#é\U0001f600 \x0b\r\t", *"  \n\n"]
    rows = EDGE_CASE_ROWS + [
        (10 + size, "".join(rng.choices(alphabet, k=size))) for size in range(300)
    ]
    actual = collect_sorted(assess_quality(documents(spark, rows)), *METRIC_COLUMNS)
    assert actual == sort_rows(reference_quality_metrics(*row) for row in rows)
    assert assess_quality(documents(spark, [])).isEmpty()


def test_each_rule_flags_only_its_violation(spark):
    lines = [generate_text(seed, 10) for seed in range(10)]
    text_by_rule = {
        "too_short": generate_text(1, 49),
        "repeated_phrases": f"{generate_text(1, 30)} " * 2,
        "word_length": generate_text(1, 60) + " " + "x" * 2000,
        "symbols": generate_text(1, 60) + " " + "#" * 13,
        "exclamations": generate_text(1, 60) + "!" * 31,
        "few_stop_words": generate_text(1, 90).replace(" the", ""),
        "repeated_lines": "".join(f"{line}\nmenu\nmenu\n" for line in lines),
        "bullet_lines": "".join(f"- {line}\n" for line in lines),
        "ellipsis_lines": "".join(f"{line}...\n" for line in lines),
    }
    rows = list(enumerate([*text_by_rule.values(), generate_text(1, 50)]))
    assert collect_sorted(
        assess_quality(documents(spark, rows)), "doc_id", "failed"
    ) == list(enumerate([*([name] for name in text_by_rule), []]))


def test_threshold_is_inclusive_and_passing_rows_are_unchanged(spark):
    rules = [Rule("symbols", "n_symbols", per="n_words", at_most=0.29)]
    at_limit, over_limit = ("a " * 99 + "#" * count for count in (29, 30))
    filtered_df = filter_by_quality(
        documents(spark, [(1, at_limit), (1, at_limit), (2, over_limit), (3, None)]),
        rules,
    )
    assert collect_sorted(filtered_df) == collect_sorted(
        documents(spark, [(1, at_limit), (1, at_limit), (3, None)])
    )


def test_unknown_metric_raises(spark):
    with pytest.raises(ValueError, match="n_verses"):
        assess_quality(documents(spark, []), [Rule("verses", "n_verses", at_least=1)])


def test_job_matches_sql_without_python_udfs_or_shuffle(spark, typical_dir, capsys):
    result_df = jobs.quality_verdicts(spark, typical_dir)
    expected = run_duckdb_query(sql.load_query("quality_measures"), typical_dir)
    assert collect_sorted(result_df, *expected.column_names) == collect_sorted(expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_verdicts_match_labels_for_documents_meeting_min_length(spark, typical_dir):
    verdicts_df = jobs.quality_verdicts(spark, typical_dir)
    labelled_rows = verdicts_df.join(
        jobs.read_table(spark, typical_dir, "labels"), "doc_id"
    ).collect()
    assert not any(row.kept for row in labelled_rows if row.base_failed)
    matches = [row.kept == row.quality for row in labelled_rows if row.n_words >= 50]
    assert sum(matches) > 0.98 * len(matches)
