"""Count tokens in texts with a tokenizer compiled to a finite-state transducer."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, octet_length

from eventweir.llm.bpe_machine import validate_tokenizer
from eventweir.llm.frames import make_text_udf, select_text_columns
from eventweir.llm.transducer import TokenizerSource, Transducer


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], Transducer]:
    """Broadcast a tokenizer's JSON file and return a getter that tasks call for its transducer."""
    tokenizer_broadcast = _get_cached_broadcast(
        spark.sparkContext, Path(path).read_text(encoding="utf-8")
    )
    return lambda: tokenizer_broadcast.value.transducer


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, without a shuffle.

    ``tokenizer_path`` is the JSON file of a byte-level BPE tokenizer. The counts match those of
    the ``tokenizers`` library without added special tokens; a special token that appears in the
    text counts as one token.

    Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
    Rows are processed independently, so duplicate rows and null ids are preserved, and empty input
    gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    get_transducer = broadcast_tokenizer(spark, tokenizer_path)
    count_udf = make_text_udf(
        spark,
        lambda texts: {"n_tokens": get_transducer().count(texts)},
        "n_tokens long",
    )
    return select_text_columns(documents).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        count_udf(make_valid_utf8("text"))["n_tokens"].alias("n_tokens"),
    )


@lru_cache(maxsize=1)
def _get_cached_broadcast(context: SparkContext, definition: str) -> Broadcast:
    """Validate and broadcast a tokenizer. Cached so consecutive jobs reuse its compiled table."""
    validate_tokenizer(definition)
    return context.broadcast(TokenizerSource(definition))
