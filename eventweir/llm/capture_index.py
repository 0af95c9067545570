"""Build a globally sorted index of captures across archives with an external k-way merge.

Tasks read the archives and write the captures in sorted runs. Spark samples the runs and splits
the key space into range partitions of bounded size, and each task merges its slices of all runs
with a loser tree (Knuth, "The Art of Computer Programming", 5.4.1). The sort key ends with the
record's archive and offset, so even the history of a single URL can span multiple partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventweir.llm.frames import Columns, map_batches, checkpoint_table, write_table
from eventweir.llm.warc import CAPTURES_SCHEMA, iter_captures, repartition_archives
from eventweir.llm.warc_records import url_key
from eventweir.session import parallelism, scratch_path

KEY = ("url_key", "date", "archive", "offset")

_CAPTURE_COLUMNS = [column.split()[0] for column in CAPTURES_SCHEMA.split(", ")]


def index_captures(
    archives: DataFrame, path: str | None = None, captures_per_task: int = 200_000
) -> DataFrame:
    """Write and return an index of the captures in all ``archives``.

    Rows have the ``CAPTURES_SCHEMA`` columns and are numbered by ``part`` and ``position``. The
    numbering matches file and row order: by URL key and then by time, so each URL's history is
    contiguous. Ties are broken by archive and offset. ``path`` must not exist and defaults to a
    path in the shared scratch directory. ``captures_per_task`` limits the size of each sorted run
    and, approximately, of each merged partition. Empty input yields an empty index.
    """
    spark = archives.sparkSession
    runs = map_batches(
        repartition_archives(archives),
        partial(_iter_sorted_runs, captures_per_task),
        CAPTURES_SCHEMA,
    )
    runs = checkpoint_table(runs, "capture-runs")
    num_partitions = max(
        parallelism(spark), math.ceil(runs.count() / captures_per_task)
    )
    merged = map_batches(
        runs.repartitionByRange(num_partitions, *KEY),
        _merge,
        f"part int, position long, {CAPTURES_SCHEMA}",
    )
    return write_table(merged, path or scratch_path(spark, "capture-index"))


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return a URL's captures, oldest first. Reads only partitions whose key range contains it."""
    return index.where(col("url_key") == url_key(url)).orderBy("part", "position")


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each element.

    Run ``i`` is leaf ``k + i`` in a binary heap layout. Each internal node stores the loser of its
    comparison, so advancing the winning run replays only the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    size = len(iterators)

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if size else None
    while size and heads[winner] is not None:
        yield heads[winner]
        heads[winner], node = next(iterators[winner], None), size + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def _iter_sorted_runs(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    captures = map(itemgetter(*_CAPTURE_COLUMNS), iter_captures(batches))
    while run := sorted(islice(captures, size), key=itemgetter(slice(len(KEY)))):
        yield dict(zip(_CAPTURE_COLUMNS, zip(*run)))


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge the sorted runs in one range partition.

    A new run starts wherever the key decreases, so rows may arrive in any order.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    keys = list(zip(*(table[name].to_pylist() for name in KEY), range(len(table))))
    run_offsets = [
        0,
        *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]),
        len(keys),
    ]
    merged = loser_tree_merge(
        [keys[start:stop] for start, stop in zip(run_offsets, run_offsets[1:])]
    )
    table = table.take([key[-1] for key in merged])
    yield {
        "part": np.full(len(table), TaskContext.get().partitionId()),
        "position": np.arange(len(table)),
        **{name: table[name].combine_chunks() for name in _CAPTURE_COLUMNS},
    }
