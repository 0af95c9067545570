"""Near-duplicate detection using a multi-index Hamming join of b-bit MinHash signatures.

Two signatures differ in each position with probability one minus the similarity of their texts
(Li and König, "b-Bit Minwise Hashing", 2010). Split into ``m`` chunks, signatures that differ in
fewer than ``m * (e + 1)`` positions have a chunk with at most ``e`` errors. Indexing every chunk
with every combination of ``e`` positions omitted therefore finds all such pairs (Norouzi et al.,
"Fast Search in Hamming Space with Multi-Index Hashing", 2012). Signatures only generate candidate
pairs: each link is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from eventweir.llm.arrays import (
    to_arrow_binary,
    arrow_to_bytes,
    chain,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
    slice_by_weight,
)
from eventweir.llm.frames import (
    Columns,
    map_batches,
    map_blocks,
    checkpoint_table,
    select_text_columns,
    with_group_totals,
)
from eventweir.llm.linking import LinkPredicate, find_linked_components
from eventweir.llm.words import NON_WHITESPACE_PATTERN, split_words
from eventweir.operators.skew import lookup_join

# Small enough for a block's arrays to fit in the CPU cache.
_BLOCK_BYTES = 1 << 20
_SHINGLES_PER_BATCH = 1 << 16

# Fixed per-document overhead, added to the shingle count when sizing tiles.
_DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Options for linking texts by Jaccard ``similarity`` of their ``shingle_words``-word shingles.

    A signature has ``chunks * chunk_length`` values of ``bits`` bits. With the defaults, a pair
    exactly at the threshold exceeds :attr:`max_distance` with probability 0.0002, and a pair with
    similarity 0.8 with probability 0.0000004. A task compares blocks of ``block_signatures``
    signatures or ``block_shingles`` shingles.
    """

    similarity: float = 0.75
    shingle_words: int = 5
    bits: int = 16
    chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1
    block_signatures: int = 2048
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if not (1 <= self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_length):
            raise ValueError(f"not a usable signature: {self}")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """Maximum Hamming distance at which the join is guaranteed to find a pair."""
        return self.chunks * (self.chunk_errors + 1) - 1


def find_near_duplicates(
    documents: DataFrame, rule: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum linked id) for each row.

    Texts are split on whitespace and ASCII-lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle size produces one shingle. A null or blank text produces none
    and is never linked. Texts are not truncated, and the similarity threshold is inclusive.

    Duplicate rows get identical results. Different texts that share an id each get a component
    containing that id. A row with a null id gets the component of an exact duplicate that has an
    id, or null if there is none. Empty input gives an empty result, and other columns are ignored.
    """
    texts = select_text_columns(documents)
    sketches = checkpoint_table(
        map_blocks(
            texts,
            partial(_sketch_documents, rule),
            "doc_id long, n_shingles long, fingerprint binary, signature binary",
            _BLOCK_BYTES,
        ),
        "signatures",
    )
    # Deduplicate identical shingle sets before the search, keeping the minimum id.
    representatives = (
        sketches.where((col("n_shingles") > 0) & col("doc_id").isNotNull())
        .groupBy("fingerprint", "signature")
        .agg(F.min("doc_id").alias("node"), F.max("n_shingles").alias("n_shingles"))
    )
    representatives = checkpoint_table(
        representatives.drop("fingerprint"), "signatures"
    )
    clusters = find_hamming_components(
        representatives.select("node", "signature"), rule
    )
    components = _verify_candidate_clusters(texts, representatives, clusters, rule)

    labeled = sketches.join(
        components, sketches.doc_id == components.node, "left"
    ).select(
        "doc_id",
        "n_shingles",
        "fingerprint",
        coalesce("component", "doc_id").alias("reached"),
    )
    propagated = with_group_totals(
        labeled, ["fingerprint"], "doc_id", least=(F.min, "reached")
    )
    component = when(col("n_shingles") > 0, col("least")).otherwise(col("doc_id"))
    return propagated.select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, rule: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns.

    A row with a null id is keyed by a hash of its text. Rows are also deduplicated by id and text.
    """
    doc_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    keyed_rows = documents.select(doc_key.alias("doc_id"), struct("*").alias("row"))
    components = find_near_duplicates(keyed_rows.select("doc_id", "row.text"), rule)
    canonical_ids = (
        components.where(col("doc_id") == col("component_id")).groupBy("doc_id").count()
    )
    canonical_rows = keyed_rows.join(
        checkpoint_table(canonical_ids, "kept-ids"), "doc_id"
    )
    # The join has already partitioned the rows by id, so this needs no further shuffle.
    deduplicated = canonical_rows.withColumn(
        "text", xxhash64("row.text")
    ).dropDuplicates(["doc_id", "text"])
    return deduplicated.select("row.*")


def find_hamming_components(
    signatures: DataFrame, rule: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Find connected components, linking nodes whose signatures are within ``max_distance``.

    Returns each connected ``node`` and its ``component``, omitting each component's minimum node.
    """
    index = map_batches(
        signatures, partial(_build_lsh_index, rule), "key long, spread int, node long"
    )
    sorted_index = index.repartition("key", "spread").sortWithinPartitions("key")
    collisions = map_batches(sorted_index, _filter_shared_keys, "key long, node long")
    # Near duplicates share dozens of keys, so collapse buckets with the same members into a group.
    buckets = with_group_totals(
        checkpoint_table(collisions, "buckets"),
        ["key"],
        "node",
        group=(bit_xor, xxhash64("node")),
        group_weight=(F.sum, lit(1)),
    )
    members = (
        buckets.drop("key")
        .distinct()
        .join(signatures, "node")
        .withColumn("weight", lit(1))
    )
    return find_linked_components(
        members, partial(_make_hamming_predicate, rule), rule.block_signatures
    )


def _verify_candidate_clusters(
    texts: DataFrame,
    representatives: DataFrame,
    clusters: DataFrame,
    rule: NearDuplicateOptions,
) -> DataFrame:
    """Split candidate clusters into components verified by shingle-set Jaccard similarity."""
    nodes = clusters.select(
        explode(array("node", "component")).alias("node"),
        col("component").alias("group"),
    )
    weights = representatives.select(
        "node", (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    candidates = with_group_totals(
        nodes.distinct().join(weights, "node"),
        ["group"],
        "node",
        group_weight=(F.sum, "weight"),
    )
    candidate_texts = lookup_join(
        texts.withColumnRenamed("doc_id", "node"), candidates, ["node"]
    )

    def add_shingle_sets(block: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(block["text"], rule.shingle_words)
        return {
            **{
                name: block[name]
                for name in ("group", "node", "weight", "group_weight")
            },
            "signature": _signatures_to_binary(
                compute_minhash_signatures(shingles, offsets, rule)
            ),
            "shingles": to_arrow_binary(shingles, offsets),
        }

    members = map_blocks(
        candidate_texts.distinct(),
        add_shingle_sets,
        "group long, node long, weight long, group_weight long, signature binary, shingles binary",
        _BLOCK_BYTES,
    )
    return find_linked_components(
        members, partial(_make_jaccard_predicate, rule), rule.block_shingles
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts, NON_WHITESPACE_PATTERN)
    # Zero-pad short texts so that they produce one shingle.
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = lengths_to_offsets(padded_lengths)
    word_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    shingles = word_hashes[:-width]
    for step in range(1, width):
        shingles = chain(shingles, word_hashes[step : step - width])

    counts = np.maximum(padded_lengths - width + 1, 0)
    shingles = shingles[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets, offsets[1:]):
        shingles[start:stop].sort()
    distinct_mask = np.ones(len(shingles) + 1, bool)
    distinct_mask[1:-1] = shingles[1:] != shingles[:-1]
    distinct_mask[offsets] = True
    return shingles[distinct_mask[:-1]], lengths_to_offsets(distinct_mask)[offsets]


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, rule: NearDuplicateOptions
) -> np.ndarray:
    """Compute one b-bit MinHash signature per set. Empty sets get an all-zero row."""
    multipliers = _generate_hash_constants(rule.length).astype(np.uint32) | 1
    values = shingles.astype(np.uint32) | 1
    nonempty_ids = np.flatnonzero(np.diff(offsets))
    minima = np.zeros((len(offsets) - 1, rule.length), np.uint64)
    for batch_slice in slice_by_weight(
        np.diff(offsets)[nonempty_ids], _SHINGLES_PER_BATCH
    ):
        set_ids = nonempty_ids[batch_slice]
        batch = values[offsets[set_ids[0]] : offsets[set_ids[-1] + 1]]
        starts = offsets[set_ids] - offsets[set_ids[0]]
        minima[set_ids] = np.transpose(
            [np.minimum.reduceat(batch * m, starts) for m in multipliers]
        )
    return (mix_hash64(minima) >> np.uint64(64 - rule.bits)).astype("<u2")


def _sketch_documents(rule: NearDuplicateOptions, block: pa.RecordBatch) -> Columns:
    shingles, offsets = build_shingle_sets(block["text"], rule.shingle_words)
    return {
        "doc_id": block["doc_id"],
        "n_shingles": np.diff(offsets),
        "fingerprint": [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ],
        "signature": _signatures_to_binary(
            compute_minhash_signatures(shingles, offsets, rule)
        ),
    }


def _build_lsh_index(
    rule: NearDuplicateOptions, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Emit an LSH key for each signature chunk and each combination of omitted positions.

    Two rows are enough to show that a key is shared. Its remaining rows in a batch are salted via
    ``spread``, so that no single task receives all the rows of a hot key.
    """
    positions = range(rule.chunk_length)
    subsets = list(combinations(positions, rule.chunk_length - rule.chunk_errors))
    for batch in batches:
        terms = (
            _signatures_to_matrix(batch["signature"]) + np.uint64(1)
        ) * _generate_hash_constants(rule.length)
        terms = terms.reshape(len(terms), rule.chunks, rule.chunk_length)
        keys = np.stack(
            [sum(terms[:, :, pos] for pos in subset) for subset in subsets], axis=2
        ).ravel()
        order = np.argsort(keys)
        keys = keys[order]
        rows = order // (rule.chunks * len(subsets))
        salt = np.zeros(len(keys), np.int32)
        salt[2:] = np.where(keys[2:] == keys[:-2], rows[2:] + 1, 0)
        yield {
            "key": keys.view(np.int64),
            "spread": salt,
            "node": batch["node"].take(rows),
        }


def _filter_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Keep index rows whose key occurs more than once. The input must be sorted by key."""
    prev_row, prev_emitted = [], False
    for batch in batches:
        table = pa.Table.from_batches([*prev_row, batch])
        keys = table["key"].to_numpy()
        is_shared = table["spread"].to_numpy() > 0
        is_shared[1:] |= keys[1:] == keys[:-1]
        is_shared[:-1] |= keys[1:] == keys[:-1]
        is_shared[0] &= not prev_emitted
        prev_row = [batch[-1:]]
        prev_emitted = is_shared[-1]
        yield {"key": keys[is_shared], "node": table["node"].to_numpy()[is_shared]}


def _make_hamming_predicate(
    rule: NearDuplicateOptions, members: pa.Table
) -> LinkPredicate:
    signatures = _signatures_to_matrix(members["signature"])

    def is_within_distance(row: int, others: np.ndarray) -> np.ndarray:
        mismatches = signatures.take(others, axis=0) != signatures[row]
        return (
            mismatches.view(np.uint8).sum(axis=1, dtype=np.uint16) <= rule.max_distance
        )

    return is_within_distance


def _make_jaccard_predicate(
    rule: NearDuplicateOptions, members: pa.Table
) -> LinkPredicate:
    is_within_distance = _make_hamming_predicate(rule, members)
    data, offsets = arrow_to_bytes(members["shingles"])
    shingles = data.view(np.uint64)
    starts = offsets // 8
    sizes = np.diff(offsets) // 8
    numerator, denominator = Fraction(str(rule.similarity)).as_integer_ratio()

    def is_similar(row: int, others: np.ndarray) -> np.ndarray:
        is_linked = is_within_distance(row, others)
        if is_linked.any():
            candidates = others[is_linked]
            row_shingles = shingles[starts[row] : starts[row + 1]]
            other_shingles = shingles[
                concat_ranges(starts[candidates], sizes[candidates])
            ]
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, other_shingles), mode="clip"
                )
                == other_shingles
            )
            overlap = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            is_linked[is_linked.copy()] = denominator * overlap >= numerator * (
                len(row_shingles) + sizes[candidates] - overlap
            )
        return is_linked

    return is_similar


def _generate_hash_constants(count: int) -> np.ndarray:
    """Generate deterministic pseudo-random 64-bit constants."""
    return mix_hash64(np.arange(1, count + 1, dtype=np.uint64))


def _signatures_to_binary(signatures: np.ndarray) -> pa.Array:
    num_rows, length = signatures.shape
    return to_arrow_binary(signatures, np.arange(num_rows + 1) * length)


def _signatures_to_matrix(signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return arrow_to_bytes(signatures)[0].view("<u2").reshape(len(signatures), -1)
