"""Score texts with a word-level probabilistic suffix tree.

The method is from Ron, Singer and Tishby, "The Power of Amnesia" (1996). A context is a candidate
if it occurs at least twice, and is retained if its next-word distribution diverges from that of
its suffix. Each token is scored using the longest retained suffix of its history.

Only the frequent contexts, the *states*, are broadcast. The vocabulary, the next-word counts and
all other contexts, the *branches*, grow with the corpus, so they are stored in sharded tables and
tokens are shuffled to the matching shard. A token's log probability is its log probability in its
state plus a delta from its branch.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby, islice
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    sequence,
    try_element_at,
)

from eventweir.filesystem import Location
from eventweir.llm.arrays import lengths_to_offsets, find_run_offsets
from eventweir.llm.frames import (
    Columns,
    map_batches,
    map_blocks,
    checkpoint_table,
    select_text_columns,
    write_table,
)
from eventweir.llm.packets import (
    get_packet_length,
    pack,
    pack_by_route,
    unpack,
    unpack_all,
)
from eventweir.llm.suffix_branches import (
    Branches,
    GrownBranches,
    Histories,
    assign_branch_shards,
    grow_branches,
    factorize_pairs,
)
from eventweir.llm.suffix_states import (
    EMPTY_COUNTS,
    ROOT,
    Contexts,
    Counts,
    LocatedTokens,
    States,
    compute_discounted_probs,
    tokenize_texts,
)
from eventweir.operators.merging import add_up, union_by_name
from eventweir.session import parallelism, setting, shared_folder

_PACKETS_SCHEMA = "shard long, packet binary"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Batch small request packets together to amortize the fixed cost of each lookup.
_TOKENS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class TreeOptions:
    """Options for fitting a suffix tree.

    A context has at most ``max_depth`` tokens and occurs at least ``min_count`` times. The default
    excludes nothing, as a context that occurs once cannot diverge. Contexts that precede at least
    ``broadcast_share`` of all tokens are broadcast, which does not affect the scores.
    ``min_divergence`` is in nats per token. ``discount`` is subtracted from every count and
    reassigned to the shorter context. Counts are stored in one shard per ``shard_tokens`` training
    tokens, with at least ``min_shards`` shards; a task loads one shard at a time. Branches are
    built and looked up in ``waves`` passes, each of which scans all tokens: more waves take more
    time but use less disk.
    """

    max_depth: int = 3
    broadcast_share: float = 2e-5
    min_divergence: float = 0.02
    discount: float = 0.9
    shard_tokens: int = 4_000_000
    min_shards: int = 32
    min_count: int = 2
    waves: int = 3


@dataclass(frozen=True)
class Tree:
    """The broadcast part of a model.

    ``scoring_state`` maps each state to its longest retained suffix, and ``branching`` flags the
    states that a retained branch extends.
    """

    states: States
    discount: float
    max_depth: int
    waves: int
    scoring_state: np.ndarray | None = None
    branching: np.ndarray | None = None

    @property
    def branch_depth(self) -> int:
        """The number of preceding symbols sent with each token for its branch lookup."""
        return max(self.max_depth, 1)

    def histories(
        self, tokens: LocatedTokens, wave: int
    ) -> tuple[np.ndarray, Histories]:
        """Return the shard ids and histories of the tokens that may match a branch in ``wave``."""
        symbols = tokens.symbols
        state_ids = tokens.states
        offsets = lengths_to_offsets(tokens.lengths)
        prev_positions = np.arange(-1, len(symbols) - 1)
        prev_positions -= self.states.depths.take(state_ids)
        shard_ids = assign_branch_shards(
            self.states, state_ids, symbols.take(prev_positions, mode="wrap")
        )
        in_wave = np.arange(shard_ids.max(initial=0) + 1) % self.waves == wave
        is_candidate = in_wave.take(shard_ids)
        if self.branching is not None:
            is_candidate &= self.branching.take(state_ids)
        positions = np.flatnonzero(is_candidate)
        depths = positions - prev_positions[positions] - 1
        text_starts = np.repeat(
            offsets[:-1], np.diff(np.searchsorted(positions, offsets))
        )
        remaining_depth = (
            np.minimum(positions - text_starts + 1, self.max_depth) - depths
        )
        positions, remaining_depth = (
            positions[remaining_depth > 0],
            remaining_depth[remaining_depth > 0],
        )
        prev_positions, tokens_per_text = prev_positions[positions], np.diff(
            np.searchsorted(positions, offsets)
        )
        prev_symbols = [
            symbols.take(prev_positions - lag, mode="wrap") * (lag < remaining_depth)
            for lag in range(self.branch_depth)
        ]
        tags = [np.repeat(column, tokens_per_text) for column in tokens.tags]
        return shard_ids[positions], Histories(
            symbols[positions], state_ids[positions], prev_symbols, tags
        )

    def word_counts(self, shard: Counts, symbols: np.ndarray) -> np.ndarray:
        rare_indices = np.flatnonzero(symbols >= len(self.states.keys))
        counts = self.states.totals.take(symbols.astype(np.intp), mode="clip")
        counts[rare_indices] = shard.of(
            symbols[rare_indices], np.full(len(rare_indices), ROOT)
        )
        return counts

    def root_probabilities(
        self, word_counts: np.ndarray, left_out: int = 0
    ) -> np.ndarray:
        """Apply add-one smoothing over the known words and one unknown word."""
        total_tokens = self.states.totals[ROOT]
        vocab_size = self.states.followers[ROOT]
        return (word_counts - left_out + 1) / (total_tokens - left_out + vocab_size + 1)

    def probabilities(
        self,
        shard: Counts,
        symbols: np.ndarray,
        states: np.ndarray,
        root_probs: np.ndarray,
        left_out: int = 0,
    ) -> np.ndarray:
        """Apply interpolated absolute discounting, from ``root_probs`` down to ``states``.

        ``left_out = 1`` gives leave-one-out estimates, as if each pair had one fewer occurrence.
        """
        non_root = np.flatnonzero(states != ROOT)
        probs = root_probs.copy()
        if len(non_root):
            symbols = symbols[non_root]
            states = states[non_root]
            nodes = self.states
            backoff_probs = self.probabilities(
                shard, symbols, nodes.parents[states], root_probs[non_root], left_out
            )
            counts = (
                shard.of(symbols, states),
                nodes.totals[states],
                nodes.followers[states],
            )
            probs[non_root] = compute_discounted_probs(
                *counts, backoff_probs, self.discount, left_out
            )
        return probs


@dataclass(frozen=True)
class ScoredCorpus:
    """The ``scores`` computed for ``documents`` during fitting, and a callable to fit branches."""

    documents: DataFrame
    scores: DataFrame
    with_branches: Callable[[], SuffixTreeModel]


@dataclass(frozen=True)
class SuffixTreeModel:
    """A tree with its count table and per-wave branch tables, each one ``packet`` per ``shard``.

    A model that scored its ``corpus`` during fitting stores no branches until it needs them to
    score other texts.
    """

    tree: Tree
    shards: DataFrame
    branches: tuple[DataFrame, ...]
    corpus: ScoredCorpus | None = None

    @property
    def train_tokens(self) -> int:
        return int(self.tree.states.totals[ROOT])

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``root_score`` and ``score`` for each ``doc_id``.

        ``score`` is the text's log10 probability, and ``root_score`` is its unigram equivalent.
        Texts are never truncated; a null or empty text consists of just the end token. Rows with
        the same id, including null, are treated as one document and their metrics are summed.
        Empty input gives an empty result, and other columns are ignored. ``documents`` is read
        twice, and the branch lookups run eagerly.
        """
        if self.corpus and documents is self.corpus.documents:
            return self.corpus.scores
        if self.corpus:
            return self.corpus.with_branches().score(documents)
        tree = documents.sparkSession.sparkContext.broadcast(self.tree)
        located_tokens = _locate_tokens(
            select_text_columns(documents), self.tree.states
        )
        with _temporary_checkpoint(located_tokens) as tokens:
            score_deltas = [
                self._changes(tokens, tree, wave) for wave in range(self.tree.waves)
            ]
        return self._scores(located_tokens, score_deltas)

    def _scores(
        self, tokens: DataFrame, score_deltas: Iterable[DataFrame]
    ) -> DataFrame:
        """Score ``tokens`` in their states, and add the ``score_deltas`` from their branches."""
        spark = tokens.sparkSession
        copies = self._copies(parallelism(spark))
        tree = spark.sparkContext.broadcast(self.tree)
        requests = _route_to_shards(
            tokens,
            partial(_build_score_requests, tree, copies),
            f"copy int, {_PACKETS_SCHEMA}",
        )
        max_replica_id = coalesce(
            try_element_at(
                map_from_arrays(
                    lit(list(copies)).cast("array<long>"),
                    lit([count - 1 for count in copies.values()]).cast("array<int>"),
                ),
                col("shard"),
            ),
            lit(0),
        )
        replicated_counts = self.shards.select(
            explode(sequence(lit(0), max_replica_id)).alias("copy"), "shard", "packet"
        )
        metric_types = {
            "n_tokens": "long",
            "n_known": "long",
            "root_score": "double",
            "score": "double",
        }
        schema = ", ".join(
            [
                "doc_id long",
                *(f"{name} {dtype}" for name, dtype in metric_types.items()),
            ]
        )
        state_scores = map_batches(
            _colocate_shard_requests(replicated_counts, requests, "copy"),
            partial(_score_requests, tree),
            schema,
        )
        partial_sums = union_by_name([state_scores, *score_deltas])
        return partial_sums.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in metric_types)
        )

    def _changes(self, tokens: DataFrame, tree: Broadcast, wave: int) -> DataFrame:
        """Compute the ``score`` delta for each ``doc_id`` from the branches of one wave."""
        requests = _route_to_shards(tokens, partial(_route_histories, tree, wave))
        score_deltas = map_batches(
            _colocate_shard_requests(self.branches[wave], requests),
            partial(_score_branch_requests, self.tree.discount, self.tree.branch_depth),
            "doc_id long, score double",
        )
        return _checkpoint_step(add_up(score_deltas, ["doc_id"]), "suffix-scores")

    def _copies(self, num_tasks: int) -> dict[int, int]:
        """Return replica counts for skewed shards, which exceed one task's share of the tokens.

        There are fewer than ``num_tasks`` such shards.
        """
        num_replicas = F.round(
            col("tokens") * num_tasks / max(self.train_tokens, 1)
        ).cast("int")
        return dict(
            self.shards.where(num_replicas > 1).select("shard", num_replicas).collect()
        )


def fit_suffix_tree(
    documents: DataFrame,
    options: TreeOptions = TreeOptions(),
    learn_from: Column | None = None,
) -> SuffixTreeModel:
    """Fit a suffix tree on every token in the ``text`` column of ``documents``.

    Tokens are whitespace-separated words with A to Z lower-cased, plus one end token per row; null
    text is treated as empty. Words are identified by 64-bit hashes. Rows are not deduplicated.
    With no training rows, every token is the single unknown word and has probability 1. The model
    does not depend on how the rows are partitioned.

    To score a corpus with a model trained on its own rows, select the training rows with the
    predicate ``learn_from``. Only those rows are counted, but all rows are scored during fitting,
    so that no token is shuffled to its branch twice. ``score`` returns the precomputed result when
    called with the same ``documents`` object.
    """
    if learn_from is None:
        texts = documents.select(col("text").cast("string"), lit(True).alias("learned"))
    else:
        doc_id = col("doc_id").cast("long")
        is_training = coalesce(learn_from, lit(False))
        texts = documents.select(
            doc_id, col("text").cast("string"), is_training.alias("learned")
        )
    states = _find_candidate_states(texts.where("learned").select("text"), options)
    with _temporary_checkpoint(_locate_tokens(texts, states)) as tokens:
        tree, shards, wave_tables = _fit_tree_tables(
            tokens, states, options, scoring=learn_from is not None
        )
        if learn_from is None:
            return SuffixTreeModel(tree, shards, wave_tables)
        model = SuffixTreeModel(tree, shards, ())
        score_deltas = [table.where(col("score").isNotNull()) for table in wave_tables]
        scores = _checkpoint_step(model._scores(tokens, score_deltas), "suffix-scores")
    with_branches = cache(lambda: fit_suffix_tree(documents.where(learn_from), options))
    return replace(model, corpus=ScoredCorpus(documents, scores, with_branches))


def _fit_tree_tables(
    tokens: DataFrame, states: States, options: TreeOptions, scoring: bool
) -> tuple[Tree, DataFrame, tuple[DataFrame, ...]]:
    """Build the tree, its sharded counts, and one :func:`_branches` table per wave."""
    sc = tokens.sparkSession.sparkContext
    states_broadcast = sc.broadcast(states)
    packets = _route_to_shards(tokens, partial(_count_transitions, states_broadcast))
    shards = _checkpoint_step(
        map_batches(
            packets.repartition("shard").sortWithinPartitions("shard"),
            partial(_merge_shard_counts, states_broadcast),
            f"{_PACKETS_SCHEMA}, tokens long",
        ),
        "suffix-tree",
    )
    num_states = len(states.keys)
    totals, followers = _sum_by_state(
        shards, partial(_compute_state_sizes, num_states), num_states, 2
    )
    followers[ROOT] += np.count_nonzero(states.depths == 1)
    states = replace(states, totals=totals, followers=followers)
    tree = Tree(states, options.discount, options.max_depth, options.waves)
    tree_broadcast = sc.broadcast(tree)
    (gains,) = _sum_by_state(
        shards, partial(_compute_divergence_gains, tree_broadcast), num_states, 1
    )
    is_retained = (totals >= options.min_count) & (
        gains > options.min_divergence * totals
    )

    wave_tables = []
    has_branches = np.zeros(num_states, bool)
    for wave in range(options.waves):
        wave_table = _branches(tokens, tree_broadcast, shards, options, wave, scoring)
        (extended_states,) = wave_table.select(explode("states")).distinct().toArrow()
        has_branches[extended_states.to_numpy()] = True
        wave_tables.append(wave_table.drop("states"))
    scoring_state = _find_longest_retained_suffixes(states, is_retained | has_branches)
    tree = replace(tree, scoring_state=scoring_state, branching=has_branches)
    return tree, shards, tuple(wave_tables)


def _find_candidate_states(texts: DataFrame, options: TreeOptions) -> States:
    """Find at most ``2 * max_depth / broadcast_share`` states that include all frequent contexts.

    Each block emits the contexts whose local frequency is at least half of ``broadcast_share``.
    The counts omitted for any context sum to less than half that share overall, so the emitted
    counts of a frequent context still reach the other half.
    """
    min_share = options.broadcast_share / 2

    def count_frequent_contexts(block: pa.RecordBatch) -> Columns:
        tokens, lengths = tokenize_texts(block["text"])
        contexts = Contexts(tokens, lengths)
        root_key = np.zeros(1, np.uint64)
        levels = [(root_key, root_key, [0], [len(tokens)])]
        for depth in range(1, options.max_depth + 1):
            suffix_keys = contexts.extend()
            codes, keys = pd.factorize(contexts.keys)
            parents = np.empty_like(keys)
            counts = np.bincount(codes)
            parents[codes] = suffix_keys
            is_frequent = counts >= min_share * len(tokens)
            depths = np.full(is_frequent.sum(), depth)
            levels.append(
                (keys[is_frequent], parents[is_frequent], depths, counts[is_frequent])
            )
            contexts.keep(is_frequent[codes])
        key, parent, depth, count = map(np.concatenate, zip(*levels))
        return {
            "key": key.view(int),
            "parent": parent.view(int),
            "depth": depth,
            "count": count,
        }

    block_counts = map_blocks(
        texts, count_frequent_contexts, "key long, parent long, depth int, count long"
    )
    context_counts = _checkpoint_step(
        add_up(block_counts, ["key", "parent", "depth"]), "contexts"
    )
    total_tokens = (
        context_counts.where(col("depth") == 0).agg(F.sum("count")).first()[0] or 0
    )
    candidates = context_counts.where(
        (col("depth") > 0) & (col("count") >= min_share * total_tokens)
    ).toArrow()
    candidates = candidates.sort_by([("count", "descending"), ("key", "ascending")])
    key, parent, depth = (
        np.insert(candidates[name].to_numpy(), ROOT, 0)
        for name in context_counts.columns[:3]
    )
    keys = pd.Index(key.view(np.uint64))
    num_shards = max(options.min_shards, math.ceil(total_tokens / options.shard_tokens))
    return States(keys, keys.get_indexer(parent.view(np.uint64)), depth, num_shards)


def _locate_tokens(texts: DataFrame, states: States) -> DataFrame:
    """Tokenize ``texts`` and match each token to its state, returning one ``packet`` per block.

    Tokens are tagged with ``learned`` and ``doc_id`` when those columns are present.
    """
    states_broadcast = texts.sparkSession.sparkContext.broadcast(states)

    def locate_block(block: pa.RecordBatch) -> Columns:
        tokens = states_broadcast.value.locate(*tokenize_texts(block["text"]))
        tags = []
        if "learned" in block.schema.names:
            tags.append(block["learned"].cast(pa.uint8()).to_numpy())
        if "doc_id" in block.schema.names:
            tags.append(block["doc_id"].fill_null(0).to_numpy().view(np.uint64))
            tags.append(block["doc_id"].is_null().cast(pa.uint8()).to_numpy())
        return {"packet": [states_broadcast.value.packed(tokens._replace(tags=tags))]}

    return map_blocks(texts, locate_block, "packet binary")


def _route_to_shards(
    tokens: DataFrame,
    route_fn: Callable[[bytes], Columns],
    schema: str = _PACKETS_SCHEMA,
) -> DataFrame:
    """Apply ``route_fn`` to each packet from :func:`_locate_tokens` to build per-shard packets."""
    return map_batches(
        tokens,
        lambda batches: (route_fn(row["packet"]) for row in _rows(batches)),
        schema,
    )


def _count_transitions(states: Broadcast, block: bytes) -> Columns:
    """Count the (longest state, next symbol) training pairs in a block, and route them by shard."""
    symbols, state_ids, lengths, (is_training, *_) = states.value.unpacked(block)
    positions = np.flatnonzero(np.repeat(is_training > 0, lengths))
    counts = Counts.total(
        [Counts(symbols[positions], state_ids[positions], np.ones(len(positions), int))]
    )
    routes = states.value.shards_of(counts.symbols, counts.states)
    shard_ids, packets = pack_by_route(routes, counts.columns())
    return {"shard": shard_ids, "packet": packets}


def _merge_shard_counts(
    states: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard_id, rows in groupby(_rows(batches), lambda row: row["shard"]):
        partial_counts, num_pending = [], 0
        for row in rows:
            partial_counts.append(Counts(*unpack(row["packet"])))
            num_pending += len(partial_counts[-1].counts)
            if num_pending > max(1 << 20, len(partial_counts[0].counts)):
                partial_counts = [Counts.total(partial_counts)]
                num_pending = 0
        merged = Counts.total(partial_counts)
        packet = pack(Counts.total(list(states.value.with_suffixes(merged))).columns())
        yield {"shard": [shard_id], "packet": [packet], "tokens": [merged.counts.sum()]}


def _sum_by_state(
    shards: DataFrame, metrics_fn, size: int, num_metrics: int
) -> np.ndarray:
    """Sum the ``num_metrics`` per-entry values from ``metrics_fn`` for each of ``size`` states."""
    value_columns = [f"value{i}" for i in range(num_metrics)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = np.zeros((num_metrics, size))
        for row in _rows(batches):
            shard = Counts(*unpack(row["packet"]))
            values += [
                np.bincount(shard.states, column, size) for column in metrics_fn(shard)
            ]
        nonzero_states = np.flatnonzero(values.any(axis=0))
        yield {
            "state": nonzero_states,
            **dict(zip(value_columns, values[:, nonzero_states])),
        }

    schema = ", ".join(["state int", *(f"{name} double" for name in value_columns)])
    state_ids, *values = (
        map_batches(shards, sum_partition, schema)
        .groupBy("state")
        .sum(*value_columns)
        .toArrow()
    )
    result = np.zeros((num_metrics, size))
    result[:, state_ids.to_numpy()] = values
    return result


def _compute_state_sizes(size: int, shard: Counts) -> list[np.ndarray]:
    """Return each entry's contribution to its state's token count and distinct follower count.

    Frequent words are not counted as followers of the root here, as they appear in many shards.
    """
    return [shard.counts, (shard.states != ROOT) | (shard.symbols >= size)]


def _compute_divergence_gains(tree: Broadcast, shard: Counts) -> list[np.ndarray]:
    """Return each entry's contribution to its state's divergence from the parent state.

    Values are scaled by the state's total count. Leave-one-out estimates are used because raw
    relative frequencies would make any sparse context look divergent.
    """
    model = tree.value
    gains = np.empty(len(shard.counts))
    for start in range(0, len(gains), 1 << 16):
        chunk = slice(start, start + (1 << 16))
        symbols = shard.symbols[chunk]
        states = shard.states[chunk].astype(np.intp)
        root_probs = model.root_probabilities(
            model.word_counts(shard, symbols), left_out=1
        )
        state_probs = model.probabilities(
            shard, symbols, states, root_probs, left_out=1
        )
        parent_probs = model.probabilities(
            shard, symbols, model.states.parents[states], root_probs, 1
        )
        gains[chunk] = shard.counts[chunk] * np.log(state_probs / parent_probs)
    return [gains]


def _branches(
    tokens: DataFrame,
    tree: Broadcast,
    shards: DataFrame,
    options: TreeOptions,
    wave: int,
    scoring: bool,
) -> DataFrame:
    """Group candidate branches by shard, fetch their backoff counts, and test their divergence.

    The result holds the retained branches or, if ``scoring`` is set, their ``score`` delta for
    each ``doc_id``. The ``states`` column lists the states that those branches extend.
    """
    packets = _route_to_shards(tokens, partial(_route_histories, tree, wave))
    frequent_histories = map_batches(
        packets.repartition("shard").sortWithinPartitions("shard"),
        partial(_filter_frequent_histories, options.min_count, tree.value.branch_depth),
        _PACKETS_SCHEMA,
    )

    def fit_shard(history_table: pa.Table, count_table: pa.Table) -> pa.Table:
        shard_branches = _grow_shard_branches(
            tree.value, options.min_divergence, history_table, count_table
        )
        states = {"states": [shard_branches.states()]}
        if not scoring:
            return pa.table(
                {
                    "shard": history_table["shard"],
                    "packet": [shard_branches.packet()],
                    **states,
                }
            )
        doc_deltas = pa.table(
            _sum_scores_by_document(shard_branches.seen, shard_branches.changes())
        )
        return pa.concat_tables(
            [doc_deltas, pa.table(states)], promote_options="default"
        )

    with _temporary_checkpoint(frequent_histories) as candidates:
        requests = map_batches(
            candidates,
            partial(_request_pair_counts, tree),
            f"{_PACKETS_SCHEMA}, sender long",
        )
        counts = map_batches(
            _colocate_shard_requests(shards.drop("tokens"), requests),
            partial(_lookup_pair_counts, tree),
            _PACKETS_SCHEMA,
        )
        cogrouped = candidates.groupBy("shard").cogroup(counts.groupBy("shard"))
        if not scoring:
            branches = cogrouped.applyInArrow(
                fit_shard, f"{_PACKETS_SCHEMA}, states array<int>"
            )
            return _checkpoint_step(branches, "suffix-branches")
        score_deltas = cogrouped.applyInArrow(
            fit_shard, "doc_id long, score double, states array<int>"
        )
        return _checkpoint_step(
            add_up(score_deltas, ["doc_id", "states"]), "suffix-scores"
        )


def _route_histories(tree: Broadcast, wave: int, block: bytes) -> Columns:
    """Route the tokens whose history is longer than their state to their branch shards."""
    routes, histories = tree.value.histories(tree.value.states.unpacked(block), wave)
    shard_ids, packets = pack_by_route(routes, histories.columns())
    return {"shard": shard_ids, "packet": packets}


def _filter_frequent_histories(
    min_count: int, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard_id, rows in groupby(_rows(batches), lambda row: row["shard"]):
        histories = Histories.of(
            unpack_all(row["packet"] for row in rows), depth
        ).admitted(min_count)
        if len(histories.symbols):
            yield {"shard": [shard_id], "packet": [pack(histories.columns())]}


def _request_pair_counts(
    tree: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Build count lookup requests for the distinct (state, symbol) pairs in each branch shard."""
    for row in _rows(batches):
        symbols, states = islice(unpack(row["packet"]), 2)
        _, unique_indices = factorize_pairs(states, symbols)
        pairs = symbols[unique_indices].astype(np.uint64), states[unique_indices]
        shard_ids, packets = pack_by_route(tree.value.states.shards_of(*pairs), pairs)
        yield {
            "shard": shard_ids,
            "packet": packets,
            "sender": [row["shard"]] * len(shard_ids),
        }


def _lookup_pair_counts(
    tree: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Answer each request with its pairs' counts, in their own states and in all suffix states."""
    shard = EMPTY_COUNTS
    for row in _rows(batches):
        if not row["is_request"]:
            shard = Counts(*unpack(row["packet"]))
            continue
        symbols, states = unpack(row["packet"])
        requested_pairs = Counts(symbols, states, np.zeros(len(symbols), int))
        symbols, states, _ = Counts.total(
            list(tree.value.states.with_suffixes(requested_pairs))
        ).columns()
        packet = pack([symbols, states, shard.of(symbols, states).astype(np.int64)])
        yield {"shard": [row["sender"]], "packet": [packet]}


def _grow_shard_branches(
    model: Tree, min_divergence: float, history_table: pa.Table, count_table: pa.Table
) -> GrownBranches:
    """Build one shard's branches, testing them against the backoff counts in ``count_table``."""
    counts = Counts.total(
        [Counts(*unpack(packet)) for packet in count_table["packet"].to_pylist()]
    )
    histories = Histories.of(
        unpack_all(history_table["packet"].to_pylist()), model.branch_depth
    )
    pair_codes, unique_indices = factorize_pairs(histories.states, histories.symbols)
    symbols = histories.symbols[unique_indices]
    states = histories.states[unique_indices].astype(np.intp)
    word_counts = model.word_counts(counts, symbols)
    state_probs = []
    for left_out in (0, 1):
        root_probs = model.root_probabilities(word_counts, left_out)
        state_probs.append(
            model.probabilities(counts, symbols, states, root_probs, left_out)
        )
    return grow_branches(
        histories, pair_codes, state_probs, model.discount, min_divergence
    )


def _find_longest_retained_suffixes(
    states: States, is_retained: np.ndarray
) -> np.ndarray:
    """Keep the retained states and their suffixes; map the rest to their longest kept suffix."""
    keep_mask = is_retained.copy()
    longest_suffixes = np.arange(len(is_retained))
    for _ in range(states.depths.max()):
        keep_mask[states.parents[keep_mask]] = True
    for _ in range(states.depths.max()):
        longest_suffixes = np.where(
            keep_mask[longest_suffixes],
            longest_suffixes,
            states.parents[longest_suffixes],
        )
    return longest_suffixes


def _build_score_requests(
    tree: Broadcast, copies: dict[int, int], block: bytes
) -> Columns:
    """Route each token in a block to its shard, along with its scoring state and document id."""
    model = tree.value
    symbols, state_ids, lengths, (*_, doc_ids, is_null_id) = model.states.unpacked(
        block
    )
    id_columns = np.repeat(doc_ids, lengths), np.repeat(is_null_id, lengths)
    shard_ids, packets = pack_by_route(
        model.states.shards_of(symbols, state_ids),
        [symbols, model.scoring_state[state_ids], *id_columns],
    )
    partition_id = TaskContext.get().partitionId()
    return {
        "copy": [
            partition_id % copies.get(shard_id, 1) for shard_id in shard_ids.tolist()
        ],
        "shard": shard_ids,
        "packet": packets,
    }


def _score_requests(
    tree: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Load each shard, score its requests in batches, and aggregate the results by document."""
    model = tree.value
    for shard, request_columns in _iter_request_batches(
        batches, lambda packet: Counts(*unpack(packet)), EMPTY_COUNTS
    ):
        symbols, states, doc_ids, is_null_id = request_columns
        word_counts = model.word_counts(shard, symbols)
        root_probs = model.root_probabilities(word_counts)
        state_probs = model.probabilities(
            shard, symbols, states.astype(np.intp), root_probs
        )
        offsets = find_run_offsets(doc_ids, is_null_id)
        starts = offsets[:-1]
        yield {
            "doc_id": pa.array(
                doc_ids[starts].astype(np.int64), mask=is_null_id[starts] > 0
            ),
            "n_tokens": np.diff(offsets),
            "n_known": np.add.reduceat(word_counts > 0, starts, dtype=np.int64),
            "root_score": np.add.reduceat(np.log10(root_probs), starts),
            "score": np.add.reduceat(np.log10(state_probs), starts),
        }


def _score_branch_requests(
    discount: float, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Load each branch shard, and sum the score deltas of its requests by document."""
    for branches, request_columns in _iter_request_batches(
        batches, partial(Branches, discount=discount)
    ):
        if branches is not None:
            histories = Histories.of(request_columns, depth)
            yield _sum_scores_by_document(histories, branches.changes(histories))


def _sum_scores_by_document(histories: Histories, score_deltas: np.ndarray) -> Columns:
    """Sum per-token ``score_deltas`` into a ``score`` per ``doc_id``, omitting zero totals."""
    *_, token_doc_ids, is_null_id = histories.tags
    codes, unique_ids = pd.factorize(token_doc_ids)
    sums = np.bincount(2 * codes + is_null_id, score_deltas).astype(float, copy=False)
    nonzero_bins = np.flatnonzero(sums != 0)
    doc_ids = pa.array(
        unique_ids[nonzero_bins >> 1].astype(np.int64), mask=nonzero_bins & 1 > 0
    )
    return {"doc_id": doc_ids, "score": sums[nonzero_bins]}


def _iter_request_batches(
    batches: Iterator[pa.RecordBatch],
    load_shard: Callable[[bytes], Any],
    default: Any = None,
) -> Iterator[tuple[Any, list[np.ndarray]]]:
    """Yield (loaded shard, request batch) pairs from :func:`_colocate_shard_requests` output.

    ``default`` is used in place of a shard that has no stored packet.
    """
    for _, rows in groupby(_rows(batches), lambda row: row["shard"]):
        shard = default
        pending_packets = []
        pending_tokens = 0
        for row in rows:
            if not row["is_request"]:
                shard = load_shard(row["packet"])
                continue
            pending_packets.append(row["packet"])
            pending_tokens += get_packet_length(row["packet"])
            if pending_tokens >= _TOKENS_PER_BATCH:
                yield shard, unpack_all(pending_packets)
                pending_packets, pending_tokens = [], 0
        if pending_packets:
            yield shard, unpack_all(pending_packets)


def _colocate_shard_requests(
    shards: DataFrame, requests: DataFrame, *salt_columns: str
) -> DataFrame:
    """Co-partition ``shards`` and ``requests``, sorting each shard's data before its requests."""
    return (
        shards.withColumn("is_request", lit(False))
        .unionByName(
            requests.withColumn("is_request", lit(True)), allowMissingColumns=True
        )
        .repartition("shard", *salt_columns)
        .sortWithinPartitions("shard", "is_request")
    )


def _checkpoint_step(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint ``rows`` with shuffle file cleanup enabled, to free disk for the next step."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpoint_table(rows, label)


@contextmanager
def _temporary_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`_checkpoint_step`, but delete the table when the ``with`` block exits."""
    spark = rows.sparkSession
    with Location(spark, shared_folder(spark)).temporary() as temp_dir:
        with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
            table = write_table(rows, (temp_dir / "rows").path)
        yield table


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows lazily, so that only one large packet at a time becomes a Python object."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield {
                name: value.as_py() for name, value in zip(batch.schema.names, values)
            }
