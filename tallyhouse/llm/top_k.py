"""Exact top-k inner product search using the three-phase uniform threshold algorithm (TPUT; Cao and Wang, 2004).

The dimensions are split into ``lists`` slices, so a score is the sum of one partial score from each list. Queries
and candidates are grouped into blocks, and each pair of blocks forms a tile that holds its part of every list.

1. Take the top k entries of each list. The k-th highest exact score among those candidates is a safe cutoff: it
   is a lower bound on the true k-th score.
2. Send the cutoffs to all tiles. A candidate that reaches its query's cutoff must reach ``cutoff / lists`` in at
   least one list, so the entries above one uniform threshold are sufficient. A candidate that meets the threshold
   in every list has an exact score. Any other has an upper bound, and is pruned if k exact scores exceed it.
3. Look up the remaining candidates and rank all of them by exact score.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, desc, expr, lit, pmod, struct, xxhash64

from tallyhouse.llm.kernels.arrays import from_lists, row_indices, concat_ranges
from tallyhouse.llm.tasks import Columns, map_partitions, step
from tallyhouse.operators.dedup import top_n_per_key
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

_QUERY_KEYS = ["query_id", "query_hash"]
_CANDIDATE_KEYS = ["vec_id", "vec_hash"]
_PAIR_SCHEMA = "query_id long, query_hash long, vec_id long, vec_hash long"
_INT64_MAX = 2**63 - 1

# Number of queries whose partial scores are computed at once. This bounds a tile's memory usage.
_STRIP_SIZE = 256


def quantise(vector_col: str, levels: int) -> Column:
    """Quantise each component to ``floor(levels * x)``, or null if it is null, non-finite or overflows 64 bits."""
    scaled = f"{levels} * double(x)"
    return expr(
        f"transform({vector_col}, x -> if(abs({scaled}) < 9e18, floor({scaled}), NULL))"
    )


@step
def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    lists: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates, or all if there are fewer.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. A candidate with the same
    id as the query is excluded, and ties are broken by ascending id.

    A row is dropped if its id, its vector or a component is null, or if the vector's norm is so large that a score
    could overflow 64 bits. Shorter vectors, including empty ones, are zero-padded. Duplicate rows count once, and
    different vectors with the same id count separately. If either input is empty, the result is empty.
    """
    queries, candidates = _filter_valid_vectors(queries).toDF(
        *_QUERY_KEYS, "vector"
    ), _filter_valid_vectors(candidates).toDF(*_CANDIDATE_KEYS, "vector")
    num_query_blocks, num_candidate_blocks = (
        df.count() // block_rows + 1 for df in (queries, candidates)
    )
    candidate_blocks = _replicate_blocks(
        candidates, "candidates", num_candidate_blocks, "queries", num_query_blocks
    )

    def map_tiles(query_df: DataFrame, selector: Callable, schema: str) -> DataFrame:
        def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for query_block, candidate_block in zip(
                    batch["queries"], batch["candidates"]
                ):
                    yield _Tile(
                        query_block.values, candidate_block.values, lists, k
                    ).report(selector)

        query_blocks = _replicate_blocks(
            query_df, "queries", num_query_blocks, "candidates", num_candidate_blocks
        )
        return map_partitions(
            query_blocks.join(candidate_blocks, ["queries_block", "candidates_block"]),
            process_partition,
            f"{_PAIR_SCHEMA}, {schema}",
        )

    local_top_k = map_tiles(queries, _Tile.list_leaders, "list int, partial long")
    global_top_k = top_n_per_key(
        local_top_k, [*_QUERY_KEYS, "list"], [desc("partial"), *_CANDIDATE_KEYS], k
    )
    cutoffs = _get_kth_scores(
        _compute_exact_scores(global_top_k, queries, candidates), k
    )

    queries_with_cutoffs = queries.join(cutoffs, _QUERY_KEYS, "left")
    entries = stage(
        map_tiles(
            queries_with_cutoffs,
            _Tile.sufficient_entries,
            "score long, is_exact boolean",
        )
    )
    refined_cutoffs = _get_kth_scores(entries.filter("is_exact"), k)
    remaining = entries.join(refined_cutoffs, _QUERY_KEYS, "left").filter(
        "cutoff IS NULL OR score >= cutoff"
    )

    rescored = _compute_exact_scores(
        remaining.filter("NOT is_exact"), queries, candidates
    )
    scores = rescored.union(remaining.filter("is_exact").select(rescored.columns))
    rank_expr = "row_number() OVER (PARTITION BY query_id, query_hash ORDER BY score DESC, vec_id) AS rank"
    return scores.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.selectExpr(
        "bigint(vec_id) AS id", "CAST(vector AS array<bigint>) AS vector"
    )
    valid_df = typed_df.filter(
        "id IS NOT NULL AND aggregate(vector, 0D, (norm, x) -> norm + double(x) * x) < 9e18"
    )
    return valid_df.select("id", xxhash64("vector"), "vector")


def _replicate_blocks(
    df: DataFrame, side: str, num_blocks: int, other_side: str, num_other_blocks: int
) -> DataFrame:
    """Hash one side's rows into ``num_blocks`` blocks and replicate each once per block of the other side."""
    block_id = (
        pmod(xxhash64(*df.columns), lit(num_blocks)).cast("int").alias(f"{side}_block")
    )
    blocks = df.groupBy(block_id).agg(collect_set(struct(*df.columns)).alias(side))
    replicated = blocks.withColumn(
        f"{other_side}_block", expr(f"explode(sequence(0, {num_other_blocks - 1}))")
    )
    return replicated.hint("merge")


def _compute_exact_scores(
    pairs: DataFrame, queries: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute each pair's exact score. The join may be skewed, as one candidate can pair with most queries."""
    pair_keys = stage(pairs.select(*_QUERY_KEYS, *_CANDIDATE_KEYS))
    with_vectors = lookup(
        pair_keys,
        candidates.withColumnRenamed("vector", "held"),
        _CANDIDATE_KEYS,
        "inner",
        _QUERY_KEYS,
    )
    score_expr = "aggregate(zip_with(vector, held, (x, y) -> coalesce(x * y, 0)), 0L, (total, term) -> total + term)"
    return (
        with_vectors.join(queries, _QUERY_KEYS)
        .selectExpr(*pair_keys.columns, f"{score_expr} AS score")
        .distinct()
    )


def _get_kth_scores(scores: DataFrame, k: int) -> DataFrame:
    """Return each query's k-th highest score as ``cutoff``, or null if it has fewer than k scores."""
    top_scores = top_n_per_key(scores, _QUERY_KEYS, [desc("score")], k).groupBy(
        *_QUERY_KEYS
    )
    return stage(
        top_scores.agg(expr(f"if(count(*) = {k}, min(score), NULL) AS cutoff"))
    )


class _Tile:
    """Scores one block of queries against one block of candidates."""

    def __init__(
        self, queries: pa.StructArray, candidates: pa.StructArray, lists: int, k: int
    ):
        self._queries = queries
        self._candidates = candidates
        self._k = k
        self._ids = candidates.field("vec_id").to_numpy()
        sides = [from_lists(side.field("vector")) for side in (queries, candidates)]
        num_dims = max(int(np.diff(offsets).max()) for _, offsets in sides)
        # float64 multiplication is faster, and is exact as long as no sum can reach 2**53.
        max_abs = max(int(np.abs(values).max(initial=0)) for values, _ in sides)
        dtype, self._sum_type = (
            (np.float64, np.int64)
            if num_dims * max_abs**2 < 2**53
            else (np.int64, object)
        )
        self._query_parts, self._candidate_parts = (
            np.array_split(self._matrix(*side, num_dims, dtype), lists, axis=1)
            for side in sides
        )

    @staticmethod
    def _matrix(
        values: np.ndarray, offsets: np.ndarray, num_dims: int, dtype
    ) -> np.ndarray:
        lengths = np.diff(offsets)
        matrix = np.zeros((len(lengths), num_dims), dtype)
        matrix[row_indices(lengths), concat_ranges(0, lengths)] = values
        return matrix

    def report(self, selector: Callable) -> Columns:
        """Apply ``selector`` to each query's lists and return the selected pairs' keys plus its extra columns."""
        query_ids = self._queries.field("query_id").to_numpy()
        results = [
            selector(self, i, lists, self._ids != query_ids[i])
            for i, lists in enumerate(self._lists())
        ]
        query_indices = row_indices([len(selected) for selected, *_ in results])
        selected, *extra_cols = map(np.concatenate, zip(*results))
        query_cols = (
            self._queries.field(name).take(query_indices) for name in _QUERY_KEYS
        )
        return (
            *query_cols,
            *(self._candidates.field(name).take(selected) for name in _CANDIDATE_KEYS),
            *extra_cols,
        )

    def _lists(self) -> Iterator[np.ndarray]:
        """Yield a matrix of partial scores for each query, with one row per list."""
        for start in range(0, len(self._queries), _STRIP_SIZE):
            parts = zip(self._query_parts, self._candidate_parts)
            yield from np.stack(
                [
                    query_part[start : start + _STRIP_SIZE] @ candidate_part.T
                    for query_part, candidate_part in parts
                ],
                axis=1,
            )

    def list_leaders(
        self, query_index: int, lists: np.ndarray, eligible: np.ndarray
    ) -> Columns:
        """Return the candidate index, list index and partial score of each list's top k entries."""
        eligible = np.flatnonzero(eligible)
        scores = lists[:, eligible]
        top_k = (
            np.argpartition(scores, -self._k)[:, -self._k :]
            if len(eligible) > self._k
            else np.argsort(scores)
        )
        list_indices = row_indices([top_k.shape[1]] * len(lists))
        return (
            eligible[top_k.ravel()],
            list_indices,
            scores[list_indices, top_k.ravel()].astype(np.int64),
        )

    def sufficient_entries(
        self, query_index: int, lists: np.ndarray, eligible: np.ndarray
    ) -> Columns:
        """Return the candidates that may be in the top k, each with its score or upper bound and ``is_exact`` flag."""
        cutoff = self._queries.field("cutoff")[query_index].as_py()
        if cutoff is None:
            cutoff = threshold = -_INT64_MAX
        else:
            # Halving the uniform threshold collects more entries than necessary but tightens the upper bounds.
            threshold = cutoff // len(lists) // (2 if cutoff > 0 else 1)
        matched = np.flatnonzero((lists >= threshold).any(axis=0) & eligible)
        partial_scores = lists[:, matched].astype(self._sum_type)
        is_exact = (partial_scores >= threshold).all(axis=0)
        upper_bounds = np.minimum(
            np.maximum(partial_scores, threshold - 1).sum(axis=0), _INT64_MAX
        ).astype(np.int64)

        top_k = np.flatnonzero(is_exact)[
            np.lexsort((self._ids[matched[is_exact]], -upper_bounds[is_exact]))[
                : self._k
            ]
        ]
        if len(top_k) == self._k:
            cutoff = max(cutoff, upper_bounds[top_k[-1]])
        selected = np.concatenate((top_k, np.flatnonzero(~is_exact)))
        selected = selected[upper_bounds[selected] >= cutoff]
        return matched[selected], upper_bounds[selected], is_exact[selected]
