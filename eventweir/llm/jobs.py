"""Jobs ``(spark, data_dir) -> DataFrame`` that run the corpus operators with production parameters.

``data_dir`` contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Jobs treat it as read-only and write to the session's shared scratch directory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    crc32,
    current_timestamp,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from eventweir.llm.capture_index import index_captures
from eventweir.llm.decontamination import measure_contamination
from eventweir.llm.language import LanguageModel, fit_languages
from eventweir.llm.lattice import Vocabulary
from eventweir.llm.near_duplicates import find_near_duplicates
from eventweir.llm.packing import pack_sequences, explode_pieces
from eventweir.llm.phrase_index import PhraseIndex
from eventweir.llm.quality import assess_quality
from eventweir.llm.sharding import build_directory
from eventweir.llm.suffix_tree import fit_suffix_tree
from eventweir.llm.tokens import count_tokens, get_tokenizer_path
from eventweir.llm.toxicity import fit_toxicity
from eventweir.llm.warc import write_archives
from eventweir.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3
TOKEN_LIMIT = 512
SHARD_BYTES = 64 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to one partition per core if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def held_out(num_folds: int) -> Column:
    """Hash documents into ``num_folds`` folds and flag those in the fold held out from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(2).alias("held_out")


def train_language_id_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language identification model on 75% of the documents."""
    train_df = read_table(spark, data_dir, "documents").where(~held_out(4))
    return fit_languages(
        train_df, Vocabulary.from_rank_file(get_tokenizer_path(LANGUAGE_VOCABULARY))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 75% of the labels."""
    documents = _read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels").where(~held_out(4))
    return (
        fit_toxicity(documents, labels)
        .score(documents)
        .select(
            "doc_id",
            held_out(4),
            "score",
            (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
            "toxic_log_likelihood",
            "ordinary_log_likelihood",
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with 5-word shingle similarity >= 75% and flag each group's first as kept."""
    groups = find_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on 6/7 of the documents."""
    documents = _read_documents(spark, data_dir)
    model = fit_suffix_tree(documents, learn_from=~held_out(7))
    return model.score(documents).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("root_score").alias("base_score"),
        "score",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    documents = _read_documents(spark, data_dir)
    return explode_pieces(
        pack_sequences(documents, get_tokenizer_path(TOKENIZER), END_OF_DOCUMENT)
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with the current timestamp and build a sorted capture index."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(pages, scratch_path(spark, "warc"), current_timestamp())
    return index_captures(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word-level 13-gram overlap with the benchmark items."""
    index = PhraseIndex.build(_read_documents(spark, data_dir))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    predictions = train_language_id_model(spark, data_dir).identify(
        _read_documents(spark, data_dir)
    )
    return predictions.select("doc_id", held_out(4), "lang_pred", "score")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over 512 tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir), get_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document and list the rules it fails."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed", lit(["too_short", "repeated_phrases"])).alias(
            "base_failed"
        ),
        (size("failed") == 0).alias("kept"),
        array_join("failed", ",").alias("failed_rules"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text and return the shard assignments."""
    documents = read_table(spark, data_dir, "documents")
    shards = build_directory(documents, SHARD_BYTES).write(
        documents, scratch_path(spark, "shards")
    )
    return shards.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "shard",
        (length("shard") - 1).alias("depth"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
