"""Test that streaming results are independent of micro-batch boundaries and restarts."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.plans.schema import QUARANTINE
from tallyhouse.queries import streams, warehouse
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.store import TableStore
from tallyhouse.streaming.feeds import Feed, run_stream
from tests.support import collect_sorted_tuples, write_extracts

FEEDS_BY_QUERY = {
    "stream_ledger_load": ["ledger_entries"],
    "stream_velocity_alerts": ["ledger_entries"],
    "stream_channel_volume": ["ledger_entries"],
    "stream_app_failure_windows": ["app_events"],
    "stream_app_sessions": ["app_events"],
    "stream_takeover_alerts": ["app_events", "ledger_entries"],
    "stream_crm_updates": ["crm_records"],
}


def create_shuffled_feed(bank_dir: str, table: str, output_dir: Path) -> Feed:
    """Randomly split an extract into two files and return a feed that reads them as two micro-batches."""
    rows = pq.read_table(f"{bank_dir}/{table}.parquet")
    shuffled_indices = random.Random(table).sample(range(len(rows)), len(rows))
    (output_dir / table).mkdir()
    for file_index in (0, 1):
        pq.write_table(
            rows.take(shuffled_indices[file_index::2]),
            output_dir / table / f"{file_index}.parquet",
        )
    return Feed(str(output_dir / table), files_per_batch=1)


def inject_first_batch_failure(patch: pytest.MonkeyPatch, after_commit: bool) -> None:
    """Fail the job just before or just after a batch is committed to the store, before Spark checkpoints it."""
    original_create_text = Location.create_text

    def failing_create_text(location: Location, text: str) -> None:
        is_batch_commit = '"feeds": {"' in text
        if after_commit or not is_batch_commit:
            original_create_text(location, text)
        if is_batch_commit:
            raise InterruptedError

    patch.setattr(Location, "create_text", failing_create_text)


@pytest.mark.parametrize("after_commit", [False, True])
def test_each_batch_is_applied_exactly_once(spark, tmp_path, monkeypatch, after_commit):
    store = TableStore(spark, tmp_path / "store")
    (tmp_path / "feed").mkdir()

    def write_batch_and_run_stream(record_id: int) -> None:
        pq.write_table(
            pa.table({"id": [record_id]}), tmp_path / "feed" / f"{record_id}.parquet"
        )
        stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "feed"))
        run_stream(
            "copy",
            stream_df,
            store,
            lambda transaction, batch_df: transaction.append("copied", batch_df),
        )

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_first_batch_failure(patch, after_commit)
        write_batch_and_run_stream(1)
    write_batch_and_run_stream(2)
    write_batch_and_run_stream(3)
    assert collect_sorted_tuples(store.snapshot()["copied"], "id") == [(1,), (2,), (3,)]


def test_stream_reprocesses_feed_after_table_rebuild(spark, tmp_path):
    upload = {"payload": '[{"event_id": "E1", "customer_id": "C1"}]'}
    extracts_dir = write_extracts(
        tmp_path / "in",
        core_customers=[{"cust_id": "C1", "pais": "AR"}],
        app_uploads=[upload],
    )
    feed = Feed(f"{extracts_dir}/app_uploads*")
    for _ in range(2):
        assert warehouse.build_app_events(
            spark, extracts_dir, tmp_path / "store"
        ).isEmpty()
        assert (
            streams.stream_app_uploads(
                spark, extracts_dir, tmp_path / "store", feed
            ).count()
            == 1
        )
