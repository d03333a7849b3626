import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

from tallyhouse.llm.resharding import Shards, plan_transfers, stored_size
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize("seed", range(20))
def test_transfer_plan_minimises_bytes_moved(seed):
    rng = random.Random(seed)
    sizes = Counter({shard: rng.randint(1, 100) for shard in range(rng.randint(1, 12))})
    capacities = [rng.randint(0, 100) for _ in range(rng.randint(1, 12))]
    capacities[-1] += max(sizes.total() - sum(capacities), 0)
    zones = {shard: rng.choice("xyz") for shard in range(12)}

    transfers = plan_transfers(sizes, capacities, zones)
    sent = Counter()
    received = Counter()
    surplus = Counter()
    for src, dst, size in transfers:
        sent[src] += size
        received[dst] += size
    capacity_by_shard = Counter(dict(enumerate(capacities)))
    for shard, zone in zones.items():
        surplus[zone] += sizes[shard] - capacity_by_shard[shard]
    assert sent == sizes and received <= capacity_by_shard
    assert (
        sum(size for src, dst, size in transfers if src != dst)
        == (sizes - capacity_by_shard).total()
    )
    assert (
        sum(size for src, dst, size in transfers if zones[src] != zones[dst])
        == (+surplus).total()
    )


def test_insufficient_capacity_raises():
    with pytest.raises(ValueError):
        plan_transfers({0: 10}, [4, 5])


def shard_sizes(shards: Shards) -> list[int]:
    totals = collect_rows(
        shards.read()
        .groupBy("shard")
        .agg(F.sum(stored_size()), collect_list("slot"))
        .orderBy("shard")
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, _, slots in map(dict.values, totals)
    )
    return [size for _, size, _ in map(dict.values, totals)]


def test_resharding_rewrites_only_files_that_lose_rows(spark, as_if_large, tmp_path):
    rng = random.Random(1)
    docs = documents(
        spark,
        [
            (n, generate_text(rng, rng.randint(0, 30)) if n % 3 else "a copy")
            for n in range(3000)
        ],
    )
    docs.write.parquet(str(tmp_path / "old table"))
    five_shards, _ = Shards.of_table(spark, str(tmp_path / "old table")).reshard(
        5, str(tmp_path / "five")
    )
    sizes = shard_sizes(five_shards)
    assert len(sizes) == 5 and max(sizes) < 1.02 * min(sizes)

    four_shards, transfers = five_shards.reshard(4, str(tmp_path / "four"))
    assert sum(size for src, dst, size in transfers if src != dst) == sizes[4]
    assert {file for file in five_shards.files if file.shard < 4} < set(
        four_shards.files
    )
    sizes = shard_sizes(four_shards)
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)
    assert_same_rows(four_shards.read().drop("shard", "slot"), docs)
    assert four_shards.reshard(sizes, str(tmp_path / "unused"))[0] == four_shards


def test_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(
            spark, [(None, None), (1, ""), (2, "é"), (2, "é"), (3, "x" * 2_000_000)]
        )
    )
    docs.withColumns({"Shard": lit("theirs"), "size": lit(-1)}).write.parquet(
        str(tmp_path / "old")
    )
    resharded, _ = Shards.of_table(spark, str(tmp_path / "old")).reshard(
        8, str(tmp_path / "new")
    )
    assert sum(shard_sizes(resharded)) == 2_000_004 + 5 * 16
    assert_same_rows(resharded.read().drop("shard", "slot", "size"), docs)
    assert spark.read.parquet(resharded.files[-1].uri).first()["Shard"] == "theirs"


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "old"))
    resharded, transfers = Shards.of_table(spark, str(tmp_path / "old")).reshard(
        3, str(tmp_path / "new")
    )
    assert resharded.read().isEmpty() and not transfers
