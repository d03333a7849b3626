import math
import random

import pytest

from tallyhouse.llm.tasks import create_small_dataframe
from tallyhouse.llm.top_k import quantise, top_k_by_inner_product
from tests.llm import plain
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_rows, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def search_top_k(spark, queries, candidates, **options) -> list[tuple]:
    input_dfs = (
        with_conflicting_columns(create_small_dataframe(spark, rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    )
    return collect_sorted_tuples(
        top_k_by_inner_product(*input_dfs, **options),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )


@pytest.mark.parametrize("largest, lists", [(1, 2), (100, 3), (10**9, 9)])
def test_matches_brute_force_across_tiles(spark, largest, lists):
    rng = random.Random(largest)
    rows = [(n, [rng.randint(-largest, largest) for _ in range(7)]) for n in range(200)]
    rows += [(n, rows[0][1]) for n in range(200, 300)] + [(300, [0] * 7)]
    assert search_top_k(
        spark, rows[::4], rows, lists=lists, block_rows=32
    ) == plain.top_k(rows[::4], rows, 5)


def test_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [-3]), (3, []), (4, [-1, -1, 5])]
    rows = [
        *valid_rows,
        valid_rows[1],
        (5, None),
        (6, [1, None]),
        (None, [9, 9]),
        (7, [2**62, 1]),
    ]
    assert search_top_k(spark, rows, rows) == plain.top_k(valid_rows, valid_rows, 5)


def test_empty_inputs_and_self_matches_return_no_rows(spark):
    assert (
        search_top_k(spark, [], [(1, [1])])
        == search_top_k(spark, [(1, [1])], [])
        == search_top_k(spark, [(1, [1])], [(1, [1])])
        == []
    )


def test_quantise_floors_components_and_nulls_non_finite_values(spark):
    vectors = create_small_dataframe(
        spark, [([0.5, -0.001, None, math.nan, -math.inf],)], "vector array<float>"
    )
    assert collect_rows(vectors.select(quantise("vector", 256).alias("v"))) == [
        {"v": [128, -1, None, None, None]}
    ]
