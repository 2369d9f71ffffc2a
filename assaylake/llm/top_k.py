"""Exact top-k search by integer inner product, using Three-Phase Uniform Threshold (TPUT).

A score is the sum of local scores, one for each slice of the dimensions (Cao and Wang, 2004).

1. Tasks report the top entries of their local score lists. The k-th highest total among them is
   the cutoff, a lower bound on the true k-th highest score.
2. The cutoff is broadcast. A row can reach it only if a local score is at least ``cutoff / lists``,
   so tasks select those entries and prune any whose upper bound is below the cutoff.
3. The missing local scores of the remaining candidates are looked up in the task holding the row.

Rows are never shuffled. Queries are broadcast in blocks of bounded size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assaylake.operators.ordered import rank_all
from assaylake.sources.scratch import Staged, stage

_BLOCK_BYTES = 32 << 20
_TILE_QUERIES = 256
_TILE_ROWS = 4096
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
# Integers up to this limit are exact as doubles, with headroom for summing upper bounds.
_DOUBLE_PRECISION_LIMIT = 1 << 50


class _Tile(NamedTuple):
    """Local ``scores`` for a subset of queries and rows, indexed by [list, query, row]."""

    scores: np.ndarray
    is_candidate: np.ndarray
    cutoffs: np.ndarray


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    is_finite = F.forall(
        scaled, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    # Spark's floor returns a long, and doubles too large for that are already integral.
    floored = F.transform(
        scaled, lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x)).otherwise(x)
    )
    valid_df = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    return valid_df.select(F.col("vec_id").cast("bigint"), floored.alias("vector"))


def top_k(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    lists: int = 2,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` rows per query as (query_id, rank, vec_id, score), excluding its own id.

    Both inputs must come from ``quantize``. Ties go to the smaller ``vec_id``, and a query with
    fewer than ``k`` candidates returns them all. Shorter vectors are zero-padded. Duplicate rows
    are separate candidates, but queries are deduplicated by id, keeping the greatest vector. Scores
    are clamped to the int64 range. If either input is empty, the result is empty.
    """
    deduplicated = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    numbered = stage(rank_all(deduplicated, [F.col("vec_id")], "number"))
    dim = numbered.frame.agg(F.max(F.size("vector"))).first()[0] or 0
    queries_per_block = max(block_bytes // (8 * (dim + 1)), 1)

    results = []
    for start in range(1, max(numbered.rows, 1) + 1, queries_per_block):
        in_block = F.col("number").between(start, start + queries_per_block - 1)
        results.append(
            _search_block(numbered.frame.where(in_block), rows, dim, k, lists)
        )
    return Staged.union(*results).frame


def _search_block(
    queries: DataFrame, rows: DataFrame, dim: int, k: int, lists: int
) -> Staged:
    """Run all phases for one broadcast block of queries and stage the results."""
    sc = rows.sparkSession.sparkContext
    query_table = queries.toArrow().sort_by("vec_id")
    query_ids = query_table["vec_id"].to_numpy()
    block = sc.broadcast(
        (query_ids, _to_matrix(query_table["vector"].combine_chunks(), dim))
    )

    def search(choose: Callable[[_Tile], tuple], cutoffs: np.ndarray) -> DataFrame:
        scan = partial(_scan_partition, block, sc.broadcast(cutoffs), choose, lists, k)
        return _rank_top_k(
            rows.select("vec_id", "vector").mapInArrow(scan, _SCORE_SCHEMA), k
        )

    cutoffs = np.full(len(query_ids), _LOWEST)
    kth = (
        search(partial(_select_local_top_k, k), cutoffs)
        .where(F.col("rank") == k)
        .toArrow()
    )
    cutoffs[query_ids.searchsorted(kth["query_id"].to_numpy())] = kth[
        "score"
    ].to_numpy()
    results = stage(search(_select_threshold_candidates, cutoffs))
    block.destroy()
    return results


def _rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = scores.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def _select_local_top_k(k: int, tile: _Tile) -> tuple[np.ndarray, np.ndarray]:
    """Phase 1: select the top (query, row) entries of each local list, excluding self-matches."""
    depth = min(k + 1, tile.scores.shape[2])
    is_top = np.zeros_like(tile.is_candidate)
    for local_scores in tile.scores:
        np.put_along_axis(
            is_top, np.argpartition(local_scores, -depth)[:, -depth:], True, axis=1
        )
    return np.nonzero(is_top & tile.is_candidate)


def _select_threshold_candidates(tile: _Tile) -> tuple[np.ndarray, np.ndarray]:
    """Phase 2: select entries that meet the threshold and whose upper bound reaches the cutoff."""
    has_cutoff = tile.cutoffs > _LOWEST
    thresholds = -(-np.where(has_cutoff, tile.cutoffs, 0) // len(tile.scores))
    is_reported = tile.scores >= thresholds[:, None]
    queries, rows = np.nonzero(
        (is_reported.any(axis=0) | ~has_cutoff[:, None]) & tile.is_candidate
    )
    # An unreported local score is at most threshold - 1.
    upper_bounds = np.maximum(
        tile.scores[:, queries, rows], thresholds[queries] - 1
    ).sum(axis=0)
    can_reach_cutoff = (upper_bounds >= tile.cutoffs[queries]) | ~has_cutoff[queries]
    return queries[can_reach_cutoff], rows[can_reach_cutoff]


def _scan_partition(
    block: Broadcast,
    cutoffs: Broadcast,
    choose: Callable[[_Tile], tuple],
    lists: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Score the candidates selected by ``choose`` and yield the partition's top k per query."""
    query_ids, query_vectors = block.value
    best = {
        start: np.zeros((3, 0), np.int64)
        for start in range(0, len(query_ids), _TILE_QUERIES)
    }
    chunks = (
        b.slice(i, _TILE_ROWS) for b in batches for i in range(0, len(b), _TILE_ROWS)
    )
    for chunk in chunks:
        row_ids = chunk["vec_id"].to_numpy()
        vectors = _to_matrix(chunk["vector"], query_vectors.shape[1])
        for start in best:
            query_slice = slice(start, start + _TILE_QUERIES)
            scores = _local_scores(query_vectors[query_slice], vectors, lists)
            tile = _Tile(
                scores,
                query_ids[query_slice, None] != row_ids,
                cutoffs.value[query_slice],
            )
            queries, rows = choose(tile)
            totals = (
                scores[:, queries, rows]
                .sum(axis=0)
                .clip(_LOWEST, _HIGHEST)
                .astype(np.int64)
            )
            entries = np.stack([query_ids[query_slice][queries], row_ids[rows], totals])
            candidates = entries[:, totals >= tile.cutoffs[queries]]
            best[start] = _top_k_per_query(np.hstack([best[start], candidates]), k)
    for entries in best.values():
        yield pa.record_batch(list(entries), ["query_id", "vec_id", "score"])


def _top_k_per_query(entries: np.ndarray, k: int) -> np.ndarray:
    """Return the top k entries per query. Each array column is (query_id, vec_id, score)."""
    entries = entries[:, np.lexsort([entries[1], ~entries[2], entries[0]])]
    return entries[
        :, np.arange(entries.shape[1]) - entries[0].searchsorted(entries[0]) < k
    ]


def _to_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors, padded or truncated to ``dim``. Queries are zero beyond that dimension."""
    lengths = vectors.value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(vectors)), lengths)
    col_idx = np.arange(len(row_idx)) - row_idx.searchsorted(row_idx)
    matrix = np.zeros((len(vectors), dim))
    in_bounds = col_idx < dim
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = vectors.flatten().to_numpy()[
        in_bounds
    ]
    return matrix


def _local_scores(queries: np.ndarray, rows: np.ndarray, lists: int) -> np.ndarray:
    """Compute exact inner products per slice, using Python ints if doubles could lose precision."""
    bound = (
        math.prod(int(np.abs(matrix).max(initial=0)) for matrix in (queries, rows))
        * rows.shape[1]
    )
    if bound > _DOUBLE_PRECISION_LIMIT:
        queries, rows = map(np.frompyfunc(int, 1, 1), (queries, rows))
    slices = zip(
        np.array_split(queries, lists, axis=1), np.array_split(rows, lists, axis=1)
    )
    return np.stack([query_slice @ row_slice.T for query_slice, row_slice in slices])
