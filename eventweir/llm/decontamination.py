"""Detect and remove training documents that overlap with benchmark text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from eventweir.llm.phrase_index import PhraseIndex
from eventweir.operators.skew import lookup_join

_DOCUMENT_KEY = ["segment", "ordinal"]


def measure_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    ngram_size: int = 13,
    threshold_pct: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's n-gram overlap with a benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``. ``n_hit`` counts
    the words covered by a match of ``ngram_size`` consecutive words of a benchmark item, or of an
    entire shorter item. ``item_ids`` lists the matched items, sorted as strings. A document is
    contaminated if it has a match and at least ``threshold_pct`` percent of its words are covered.

    Null or empty text has no words, in either input. Items with a null ID count toward ``n_hit``
    but are not listed. Duplicate documents are each reported, and duplicate items count once. With
    an empty benchmark all documents are clean, and an empty index yields an empty result.
    """
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY)
        .orderBy("start", "stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = col("stop") - greatest(
        "start", F.max("stop").over(preceding_window)
    )
    hits = (
        index.find(benchmark, ngram_size, slop)
        .withColumn("new_words", greatest(newly_covered, lit(0)))
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        index.documents()
        .join(hits, _DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= threshold_pct * col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    threshold_pct: int = 5,
) -> DataFrame:
    """Drop the rows flagged by :func:`measure_contamination`, preserving all columns.

    Each row is evaluated on its own text, even if its ID is null or duplicated.
    """
    row_hash = xxhash64("doc_id", "text")
    keyed_rows = documents.select(row_hash.alias("doc_id"), struct("*").alias("row"))
    index = PhraseIndex.build(keyed_rows.select("doc_id", "row.text"))
    report = measure_contamination(index, benchmark, ngram_size, threshold_pct)
    contaminated_ids = report.where("contaminated").select("doc_id").distinct()
    return lookup_join(keyed_rows, contaminated_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )
