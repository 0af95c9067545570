"""Helpers for building small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from eventweir.llm.jobs import TOKENIZER
from eventweir.llm.tokens import get_tokenizer_path
from tests.tables import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
LABELS_SCHEMA = "doc_id long, toxic int"

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = """
    score scores found shard hash node component group weight row document count key term segment
    ordinal n_words n_bytes n_tokens ids pieces payload digest date original toxic failed language
    rank slot file _share _salt a.b c`d
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: int, n_words: int, vocab_size: int = 5000, letters: str = "abcdefghik"
) -> str:
    """Generate random words from ``letters``, replacing every fifth with a stop word."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans(string.digits, letters)
    words = (
        str(10 + rng.randrange(vocab_size)).translate(digit_to_letter)
        for _ in range(n_words)
    )
    return " ".join("the" if i % 5 == 2 else word for i, word in enumerate(words))


LONG_TEXT = generate_text(0, 300_000, 1_000_000)

# Null, empty, blank, short and very long texts, a duplicate row, and a row with a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (-5, "É É 数 \U0001f600\x00!"),
    (6, LONG_TEXT),
    (7, generate_text(7, 60)),
    (7, generate_text(7, 60)),
    (None, generate_text(8, 60)),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    return with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (name for name in CLASHING_NAMES if name not in df.columns)
    return df.select("*", *(lit("extra").alias(name) for name in extra_columns))


def read_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def encode_text(text: str | None) -> list[int]:
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
