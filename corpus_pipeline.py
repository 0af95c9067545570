"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the full output of the
previous stage. ``sf_dir`` is the directory containing the ``documents`` and ``benchmark`` tables.
Every stage except the last filters ``docs`` and preserves all columns, regardless of their names.
All stages process texts of any length without truncation and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventweir.llm.decontamination import drop_contaminated
from eventweir.llm.frames import checkpoint_table
from eventweir.llm.jobs import (
    END_OF_DOCUMENT,
    TOKENIZER,
    train_language_id_model,
    read_table,
    repartition_if_small,
)
from eventweir.llm.near_duplicates import drop_near_duplicates
from eventweir.llm.packing import pack_sequences
from eventweir.llm.quality import filter_by_quality
from eventweir.llm.tokens import get_tokenizer_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including null or empty texts. Does not deduplicate."""
    return filter_by_quality(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain no letters or cannot be confidently assigned one corpus language.

    The input ``lang`` column is ignored and may be null. Does not deduplicate.
    """
    return train_language_id_model(spark, sf_dir).keep_identified(
        repartition_if_small(docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group.

    Texts without words are never treated as duplicates. Rows without an id are identified by text.
    """
    return drop_near_duplicates(repartition_if_small(docs))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Keeps clean duplicates and empty texts."""
    return drop_contaminated(
        repartition_if_small(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences, each listing its source ``doc_ids``.

    A null or empty text produces only the end-of-document token.
    """
    sequences = pack_sequences(
        repartition_if_small(docs), get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT
    )
    return sequences.withColumn("doc_ids", sequences.pieces.doc_id)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
