"""Tests for the generic operators against brute-force results on skewed data."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise, product
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyhouse.operators.dedup import keep_first, keep_last
from tallyhouse.operators.graph import connected_components, earliest_arrivals
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.operators.similarity import MAX_SHORT_TEXT_LENGTH, find_similar_texts
from tallyhouse.operators.timeline import Burst, Timeline, count_bursts
from tallyhouse.sources.scratch import stage
from tests.support import edit_distance, collect_sorted_tuples


def test_dedup_keeps_entire_row(spark):
    df = spark.createDataFrame(
        [(3, "a", None), (1, "a", 5), (2, "", 7)], "row_no bigint, id string, value int"
    )
    assert collect_sorted_tuples(keep_first(df, ["id"]), "id", "value") == [
        ("", 7),
        ("a", 5),
    ]
    assert collect_sorted_tuples(keep_last(df, ["id"]), "id", "value") == [
        ("", 7),
        ("a", None),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("hot_key", ["7", "5000", "NULL"])
def test_lookup_distributes_hot_key_and_preserves_rows(spark, hot_key):
    skewed_df = spark.range(40_000).selectExpr(
        "id AS row_no", f"if(id % 2 = 0, {hot_key}, id % 1999) AS key"
    )
    lookup_df = spark.range(1500).selectExpr("id AS key", "id * 10 AS value")
    joined = (
        lookup(skewed_df, lookup_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.row_no for row in joined) == list(range(40_000))
    assert all(
        row.value == (row.key * 10 if row.key in range(1500) else None)
        for row in joined
    )
    assert max(Counter(row.task for row in joined).values()) < len(joined) / 3


@pytest.mark.parametrize(
    "offsets, expected",
    [
        ([0, 60, 120, 180, 600], [1, 1, 1, 1, 1]),
        ([0, 60, 120, 180, 601], [0, 0, 0, 0, 0]),
        ([0, 60, 120, 180, 240, 300], [1, 2, 2, 2, 2, 2]),
        ([0] * 5, [1] * 5),
        ([0] * 6, [2] * 6),
        ([0, 1, 2, 3, 4, 700], [1, 1, 1, 1, 1, 0]),
    ],
)
def test_burst_counts_are_independent_of_time_slice_boundaries(
    spark, offsets, expected
):
    starts = range(-700, 101, 50)
    events = spark.createDataFrame(
        [(start, start + t, 1) for start in starts for t in offsets],
        "key int, t bigint, n bigint",
    )
    burst_counts = collect_sorted_tuples(
        count_bursts(events, ["key"], {"bursts": Burst(5, 600)}), "key", "t", "bursts"
    )
    assert [bursts for _, _, bursts in burst_counts] == expected * len(starts)


def test_range_join_matches_brute_force(spark):
    rng = random.Random(1)
    events = {
        (rng.choice("aaab"), rng.randint(-900, 900)): rng.randint(1, 9)
        for _ in range(300)
    }
    probes = [
        (probe_id, rng.choice("aabc"), rng.randint(-900, 900))
        for probe_id in range(600)
    ]
    timeline = Timeline(["key"], before=10, after=4)
    aggregations = {
        "total": timeline.total("n", -10, 4),
        "last": timeline.latest("n", -10, 0),
        "first": timeline.earliest("n", -3, 4),
    }
    result = timeline.answer(
        spark.createDataFrame(probes, "id int, key string, t bigint"),
        "id",
        spark.createDataFrame(
            [(*key_and_time, n) for key_and_time, n in events.items()],
            "key string, t bigint, n bigint",
        ),
        aggregations,
    )

    def get_event_times(key, start, end):
        return [t for t in range(start, end + 1) if (key, t) in events]

    expected = [
        (
            probe_id,
            sum(
                events[key, event_time]
                for event_time in get_event_times(key, t - 10, t + 4)
            ),
            max(get_event_times(key, t - 10, t), default=None),
            min(get_event_times(key, t - 3, t + 4), default=None),
        )
        for probe_id, key, t in probes
    ]
    assert (
        sorted(map(tuple, result.select("id", "total", "last.t", "first.t").collect()))
        == expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_blocked_window_matches_single_window_per_key(spark):
    rng = random.Random(2)
    rows = sorted(
        (rng.choice("aaaaaabcde"), position, rng.randint(0, 5))
        for position in range(500)
    )
    window = BlockedWindow(["key"], ["place"])
    blocked_df = window.split(
        spark.createDataFrame(rows, "key string, place int, weight int")
    )
    assert blocked_df.filter("key = 'a'").select("_block").distinct().count() > 3

    # Filtering out a wide range empties whole blocks, which the lag and lead lookups must skip.
    filtered_df = blocked_df.filter("place NOT BETWEEN 100 AND 350")
    result = window.with_running_total(filtered_df, col("weight"), "running", "overall")
    result = window.with_next(
        window.with_previous(result, "place", "before"), "place", "after"
    )
    expected = []
    for key, group in groupby(
        (row for row in rows if not 100 <= row[1] <= 350), key=lambda row: row[0]
    ):
        _, positions, weights = zip(*group)
        window_values = zip(
            positions, accumulate(weights), (None, *positions), (*positions[1:], None)
        )
        expected += [(key, *values, sum(weights)) for values in window_values]
    assert (
        collect_sorted_tuples(
            result, "key", "place", "running", "before", "after", "overall"
        )
        == expected
    )


def test_similar_texts_of_any_length(spark):
    rng = random.Random(3)
    alphabet = "abcdefghijklmnop é😀\n"

    def apply_random_edit(text: str) -> str:
        position = rng.randint(0, len(text))
        return (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )

    texts = set()
    for length in (
        0,
        1,
        3,
        12,
        *range(MAX_SHORT_TEXT_LENGTH - 1, MAX_SHORT_TEXT_LENGTH + 4),
        90,
    ):
        variants = ["".join(rng.choices(alphabet, k=length))]
        for _ in range(14):
            variants.append(apply_random_edit(rng.choice(variants)))
        texts.update(variants)
    candidate_pairs = (
        (a, b) for a, b in product(texts, repeat=2) if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (a, b, distance)
        for a, b in candidate_pairs
        if (distance := edit_distance(a, b)) <= 2
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert sorted(map(tuple, find_similar_texts(df, df).collect())) == sorted(expected)


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = random.Random(4).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 700)),
        (800, 801),
        (801, 800),
    ]
    labelled_nodes = collect_sorted_tuples(
        connected_components(spark.createDataFrame(edges, "source int, target int")),
        "component",
        "node",
    )
    components = sorted(
        [node for _, node in group]
        for _, group in groupby(labelled_nodes, key=lambda row: row[0])
    )
    assert components == [list(range(400)), list(range(500, 700)), [800, 801]]


@pytest.mark.usefixtures("as_if_large")
def test_earliest_arrivals_follows_only_time_respecting_paths(spark):
    late_direct_edges = [("a", "d", 50), ("d", "e", 20)]
    early_indirect_edges = [("a", "b", 10), ("b", "c", 10), ("c", "d", 15)]
    unreachable_edges = [("a", "early", 9), ("x", "y", 30), ("y", "x", 30)]
    edges_df = spark.createDataFrame(
        late_direct_edges + early_indirect_edges + unreachable_edges,
        "source string, target string, t bigint",
    )
    arrivals = earliest_arrivals(
        stage(edges_df),
        spark.createDataFrame([("a", 10), ("a", 40)], "node string, reached bigint"),
    )
    assert collect_sorted_tuples(arrivals, "node", "reached") == [
        ("a", 10),
        ("b", 10),
        ("c", 10),
        ("d", 15),
        ("e", 20),
    ]


@pytest.mark.parametrize("gap", [60, 31 * 86_400])
def test_earliest_arrivals_uses_shortcut_edges_on_long_chain(spark, monkeypatch, gap):
    rng = random.Random(5)
    chain_edges = [
        (node, node + 1, node // 2 * gap) for node in range(600) if node != 550
    ]
    branch_edges = [
        (rng.randrange(700), rng.randrange(601, 700), rng.randrange(300 * gap))
        for _ in range(200)
    ]
    unreachable_edges = [(999, node, node // 2 * gap) for node in (200, 400)]
    edges = chain_edges + branch_edges + unreachable_edges
    expected = {0: 0}
    for source, target, t in sorted(edges, key=lambda edge: (edge[2], edge[0])):
        if source in expected:
            expected.setdefault(target, t)

    stage_spy = Mock(wraps=stage)
    monkeypatch.setattr("tallyhouse.operators.graph.stage", stage_spy)
    edges_df = stage(spark.createDataFrame(edges, "source int, target int, t bigint"))
    arrivals = earliest_arrivals(
        edges_df,
        spark.createDataFrame([(0, 0)], "node int, reached bigint"),
        plain_steps=0,
    )
    assert dict(arrivals.collect()) == expected
    assert 550 in expected and stage_spy.call_count < 100


@pytest.mark.usefixtures("as_if_large")
def test_earliest_arrivals_writes_only_updated_nodes_per_iteration(spark, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        "tallyhouse.operators.graph.stage",
        lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1],
    )
    edges_df = stage(
        spark.range(999, 1003).selectExpr("id AS source", "id + 1 AS target", "id AS t")
    )
    assert (
        earliest_arrivals(
            edges_df, spark.range(1000).selectExpr("id AS node", "0L AS reached")
        ).count()
        == 1004
    )
    assert sum(df.count() > 10 for df in staged_dfs) <= 2
