"""Test the table store and scratch storage."""

import os
from urllib.parse import urlparse

import pytest

from tallyhouse.session import run_in_parallel
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import DELETED_COLUMN, MAX_CHANGE_SETS, TableStore
from tests.support import collect_sorted_tuples


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    store = TableStore(spark, tmp_path)
    store.replace("items", spark.range(3).selectExpr("id", "'old' AS value"))
    return store


def items(store: TableStore) -> dict:
    return dict(collect_sorted_tuples(store.snapshot()["items"], "id", "value"))


def test_failed_transaction_rolls_back(spark, store):
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace("items", spark.range(1).selectExpr("id", "'new' AS value"))
        transaction.replace("others", spark.range(1))
        raise ZeroDivisionError
    assert list(store.snapshot()) == ["items"]
    assert items(store) == {0: "old", 1: "old", 2: "old"}


def test_snapshot_is_isolated_from_later_commits(spark, store):
    old_snapshot = store.snapshot()
    with store.transaction(start_empty=True) as transaction:
        transaction.replace("others", spark.range(1))
    assert list(store.snapshot()) == ["others"]
    assert old_snapshot["items"].count() == 3


def test_concurrent_write_conflict_fails_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        store.replace("winner", spark.range(1))
        stale_transaction.replace("loser", spark.range(1))
    assert list(store.snapshot()) == ["items", "winner"]


def test_change_set_merging_and_compaction_preserve_upserts(spark, store):
    expected = items(store)
    for step in range(MAX_CHANGE_SETS + 2):
        key, is_deleted = step % 4 + 1, step % 3 == 0
        change_df = spark.range(key, key + 1).selectExpr(
            "id", f"'step {step}' AS value", f"{is_deleted} AS {DELETED_COLUMN}"
        )
        with store.transaction() as transaction:
            transaction.upsert("items", change_df, ["id"])
        expected[key] = f"step {step}"
        if is_deleted:
            del expected[key]
    assert items(store) == expected
    with store.transaction() as transaction:
        transaction.compact("items")
    assert items(store) == expected
    assert (
        len({os.path.dirname(path) for path in store.snapshot()["items"].inputFiles()})
        == 1
    )


def test_repeated_appends_are_compacted_without_rewriting_initial_data(spark, store):
    def get_data_dirs() -> set[str]:
        return {
            os.path.dirname(path) for path in store.snapshot()["items"].inputFiles()
        }

    initial_dirs = get_data_dirs()
    for key in range(3, 36):
        with store.transaction() as transaction:
            appended_df = transaction.append(
                "items",
                spark.range(key, key + 1, 1, 1).selectExpr("id", "'new' AS value"),
            )
        assert [row.id for row in appended_df.collect()] == [key]
    assert collect_sorted_tuples(store.snapshot()["items"], "id") == [
        (key,) for key in range(36)
    ]
    assert initial_dirs < get_data_dirs() and len(get_data_dirs()) == 4


def test_commits_from_other_writers_are_visible_without_relisting(
    spark, store, monkeypatch
):
    assert store.version() == 1
    for name in ("second", "third"):
        TableStore(spark, store.folder).replace(name, spark.range(1))
    monkeypatch.setattr(
        Location, "names", lambda _: pytest.fail("The commits were listed again.")
    )
    assert list(store.snapshot()) == ["items", "second", "third"]


def test_partitions_are_overwritten_independently(spark, store):
    for partition, start in (("a", 0), ("b", 10), ("a", 20)):
        with store.transaction() as transaction:
            transaction.replace_part("log", partition, spark.range(start, start + 1))
    assert collect_sorted_tuples(store.snapshot()["log"], "id") == [(10,), (20,)]


def test_scratch_scope_deletes_only_its_own_staged_files(spark):
    def create_staged_file() -> str:
        return urlparse(stage(spark.range(1)).inputFiles()[0]).path

    unscoped_path = create_staged_file()
    with scratch_scope(spark):
        (scoped_path,) = run_in_parallel(spark, [create_staged_file])
        assert os.path.exists(scoped_path)
    assert os.path.exists(unscoped_path) and not os.path.exists(scoped_path)
