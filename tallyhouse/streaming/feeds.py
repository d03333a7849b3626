"""Read a folder of incoming files as a stream, and apply each micro-batch to a store exactly once."""

import json
import math
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.frames import estimate_input_bytes
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.extracts import Extracts
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.scratch import scratch_scope
from tallyhouse.sources.store import TableStore, Transaction

# A replay uses the fewest batches that keep its files within these size limits.
MIN_REPLAY_BATCHES = 3
MAX_REPLAY_BATCHES = 100
MIN_REPLAY_FILE_BYTES = 256 << 10
MAX_REPLAY_FILE_BYTES = 256 << 20


@dataclass(frozen=True)
class Feed:
    """A landing folder for Parquet files that share one schema.

    Without ``poll_interval`` a job processes the available files and returns; with one, such as
    '1 minute', it keeps polling for new files.
    """

    folder: str
    files_per_batch: int = 1000
    poll_interval: str | None = None

    def read(self, spark: SparkSession, layout: Layout) -> DataFrame:
        reader = spark.readStream.schema(layout.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.folder)

    def arrived(self, spark: SparkSession, layout: Layout) -> DataFrame:
        """Read the folder's current contents as a static DataFrame."""
        return spark.read.schema(layout.schema).parquet(self.folder)


def create_replay_feed(extracts: Extracts, layout: Layout, store: TableStore) -> Feed:
    """Split an extract into a feed of several batches in arrival order, to backfill a streaming job.

    The feed is stored with the store's checkpoints and created only once, so a restarted job resumes it.
    """
    replay_root = Location(
        store.spark, store.checkpoint_folder(f"replay_of_{layout.name}")
    )
    metadata_file = replay_root / "feed.json"
    if not metadata_file.exists():
        feed = _write_batches(
            extracts[layout], f"{replay_root.path}/{uuid.uuid4().hex}"
        )
        metadata_file.create_text(json.dumps(asdict(feed)))
    return Feed(**json.loads(metadata_file.read_text()))


def _write_batches(df: DataFrame, folder: str) -> Feed:
    input_bytes = estimate_input_bytes(df)
    target_files = math.ceil(input_bytes / MIN_REPLAY_BATCHES / MIN_REPLAY_FILE_BYTES)
    files_per_batch = max(1, min(target_files, shuffle_partitions(df.sparkSession)))
    num_batches = max(
        MIN_REPLAY_BATCHES,
        min(
            math.ceil(input_bytes / files_per_batch / MAX_REPLAY_FILE_BYTES),
            MAX_REPLAY_BATCHES,
        ),
    )
    boundaries = df.approxQuantile(
        "row_no", [i / num_batches for i in range(1, num_batches)], 0.1 / num_batches
    )
    cumulative_filters = [
        "false",
        *(f"row_no <= {int(boundary)}" for boundary in boundaries),
        "true",
    ]
    for previous_filter, current_filter in pairwise(cumulative_filters):
        batch = df.filter(f"{current_filter} AND NOT {previous_filter}")
        batch.repartition(files_per_batch, "row_no").write.mode("append").parquet(
            folder
        )
    return Feed(folder, files_per_batch)


def run_stream(
    job_name: str,
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Transaction, DataFrame], object],
    poll_interval: str | None = None,
    aggregated: bool = False,
) -> None:
    """Write a stream to a store, resuming from the checkpoint for ``job_name``.

    A batch's writes and its ID are committed atomically. After a restart Spark may replay the last
    batch; its ID is already recorded, so it is not applied twice.

    An ``aggregated`` stream runs in update mode and emits only changed groups. Its state keeps the
    shuffle partition count that the session had when the job first started.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as transaction:
            if batch_id > transaction.last_batch(job_name):
                apply_batch(transaction, batch)
                transaction.mark_batch(job_name, batch_id)
            else:
                # Stateful operators commit their state only when the batch is fully consumed.
                batch.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": poll_interval} if poll_interval else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update" if aggregated else "append")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", store.checkpoint_folder(job_name)
    ).start().awaitTermination()
