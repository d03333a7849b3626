"""Change the number or size of a corpus's shards with minimal data movement.

Spark measures the existing shards in blocks of consecutive rows. A minimum-cost flow from the current sizes to the
target capacities determines how many bytes move between shards, and whole blocks are assigned to match. Spark then
rewrites only the files that have a reassigned block. Existing files are never modified or deleted, so a job that
fails partway leaves them intact.

Only file, shard and transfer metadata is collected to the driver.
"""

import heapq
import json
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, octet_length, struct, zeroifnull
from pyspark.sql.types import StructType

from tallyhouse.llm.flow import SINK, SOURCE, FlowNetwork
from tallyhouse.llm.kernels.arrays import run_bounds
from tallyhouse.llm.tasks import Columns, map_groups, create_small_dataframe, workspace
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.scratch import stage

# Each file is split into this many blocks, plus this many for every target shard it could fill.
BLOCKS_PER_SHARD = 64

# Storage overhead per row in bytes, excluding the text.
ROW_OVERHEAD = 16


def stored_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus the per-row overhead."""
    return zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD


class ShardFile(NamedTuple):
    uri: str
    shard: int
    rows: int


class Transfer(NamedTuple):
    """Bytes assigned from a source shard to a target shard. No data moves if the shard ids are equal."""

    old: int
    new: int
    size: int


@dataclass(frozen=True)
class Shards:
    """Parquet files and their shard assignments. A shard consists of its files' rows, in order."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Shards":
        """Create one shard per file of a plain Parquet table."""
        df = spark.read.parquet(path)
        files = _list_shard_files(df, lit(0))
        return cls(
            spark,
            df.schema,
            [file._replace(shard=shard_id) for shard_id, file in enumerate(files)],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Shards":
        """Load shards from a manifest written by :meth:`save`."""
        manifest = json.loads(Location(spark, path).read_text())
        return cls(
            spark,
            StructType.fromJson(manifest["schema"]),
            [ShardFile(**file) for file in manifest["files"]],
        )

    def save(self, path: str) -> None:
        """Write a new JSON manifest. After resharding, it is the only record of which old files are still in use."""
        manifest = {
            "schema": self.schema.jsonValue(),
            "files": [file._asdict() for file in self.files],
        }
        Location(self.spark, path).create_text(json.dumps(manifest))

    def read(self) -> DataFrame:
        """Read all rows, adding or overwriting ``shard`` and ``slot`` (the zero-based position within the shard)."""
        shard_row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.rows
        rows_df = self._scan(file_offsets, "shard int, first_slot long")
        row = (
            col("row")
            .withField("shard", col("shard"))
            .withField("slot", expr("first_slot + place"))
        )
        return rows_df.select(row.alias("row")).select("row.*")

    def reshard(
        self,
        capacities: int | Sequence[int],
        folder: str,
        row_size: Column | None = None,
        zones: Mapping[int, Hashable] | None = None,
    ) -> tuple["Shards", list[Transfer]]:
        """Rewrite the affected files to the new ``folder`` and return the new shards and the transfers performed.

        ``capacities`` is either the byte capacity of each target shard or a number of equal-sized shards. Blocks
        are never split, so a shard may be off by about one block (one row in a small table). ``row_size`` defaults
        to :func:`stored_size`. ``zones`` maps shards to zones; see :func:`plan_transfers`.

        Rows are identified by file and row index and copied unchanged, so nulls, duplicate ids or rows and extra
        columns are all supported. Identical texts may end up in different shards, and a text larger than a shard
        overfills one. Ties between blocks are broken by file and position. An empty table produces shards with
        no files.
        """
        num_shards = capacities if isinstance(capacities, int) else len(capacities)
        with workspace(self.spark):
            sized_df = self._in_blocks(
                self.files,
                num_shards,
                (stored_size() if row_size is None else row_size).alias("size"),
            )
            blocks_df = stage(
                sized_df.groupBy("old", "file", "block").agg(
                    expr("bigint(zeroifnull(sum(size))) AS size")
                )
            )
            old_sizes = dict(sorted(blocks_df.groupBy("old").sum("size").collect()))
            if isinstance(capacities, int):
                capacities = [-(-sum(old_sizes.values()) // num_shards)] * num_shards

            assignments_df = stage(
                _assign_blocks_to_shards(
                    blocks_df, plan_transfers(old_sizes, capacities, zones)
                )
            )
            transfers = sorted(
                Transfer(*transfer)
                for transfer in assignments_df.groupBy("old", "new")
                .sum("size")
                .collect()
            )
            return self._rewrite(assignments_df, num_shards, folder), transfers

    def _scan(
        self, file_records: Sequence[tuple], metadata_schema: str, *columns: Column
    ) -> DataFrame:
        """Read files as ``row``, its row index ``place`` and ``columns``. Each record is a file URI plus metadata."""
        uris = [unquote(uri) for uri, *_ in file_records]
        df = self.spark.read.schema(self.schema).parquet(*uris)
        metadata = df.metadataColumn("_metadata")
        location_columns = metadata.file_path.alias("uri"), metadata.row_index.alias(
            "place"
        )
        rows_df = df.select(struct("*").alias("row"), *location_columns, *columns)
        return lookup(
            rows_df,
            create_small_dataframe(
                self.spark, file_records, f"uri string, {metadata_schema}"
            ),
            ["uri"],
            "inner",
            ["place"],
        )

    def _in_blocks(
        self, files: Iterable[ShardFile], num_shards: int, *columns: Column
    ) -> DataFrame:
        """Read rows with ``file`` and ``block`` ids. Block sizes grow within a file; small ones help balance shards."""
        total_rows = sum(file.rows for file in self.files)
        selected_files = set(files)
        file_records = [
            (
                file.uri,
                file.shard,
                file_index,
                file.rows,
                BLOCKS_PER_SHARD * (1 + num_shards * file.rows // total_rows),
            )
            for file_index, file in enumerate(self.files)
            if file in selected_files
        ]
        rows_df = self._scan(
            file_records, "old int, file int, rows long, blocks long", *columns
        )
        return rows_df.withColumn("block", expr("floor(blocks * sqrt(place / rows))"))

    def _rewrite(
        self, assignments_df: DataFrame, num_shards: int, folder: str
    ) -> "Shards":
        affected_files = {
            self.files[file_index]
            for (file_index,) in assignments_df.filter("old != new")
            .select("file")
            .distinct()
            .collect()
        }
        if not affected_files:
            return self
        partition_column = "shard"
        while partition_column in map(str.lower, self.schema.names):
            partition_column += "_"
        rows_df = lookup(
            self._in_blocks(affected_files, num_shards),
            assignments_df.drop("old"),
            ["file", "block"],
            "inner",
            ["place"],
        )
        # Range partitioning lets multiple tasks write a large shard in parallel, one file per task.
        sort_keys = ["new", "file", "place"]
        sorted_df = (
            rows_df.select("row", *sort_keys)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        sorted_df.select("row.*", col("new").alias(partition_column)).write.partitionBy(
            partition_column
        ).parquet(folder)
        written_files = _list_shard_files(
            self.spark.read.parquet(folder), col(partition_column)
        )
        return replace(
            self,
            files=[
                *(file for file in self.files if file not in affected_files),
                *written_files,
            ],
        )


def plan_transfers(
    sizes: Mapping[int, int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Plan transfers that fit the target capacities, minimizing total bytes moved and then cross-zone bytes.

    A byte costs 0 to stay in its shard, 1 to move through its zone's hub, and 1 more to cross zones. Hubs keep the
    edge count linear in the number of shards. A source shard with no target of the same id is fully drained.
    """
    total_bytes = sum(sizes.values())
    zones = zones or {}
    if total_bytes > sum(capacities):
        raise ValueError(
            f"The new shards hold {sum(capacities)} bytes, but there are {total_bytes}."
        )
    network = FlowNetwork()
    for shard, size in sizes.items():
        network.add(SOURCE, ("old", shard), size)
        network.add(("old", shard), ("new", shard), size)
        network.add(("old", shard), ("hub", zones.get(shard)), size, cost=1)
    for shard, capacity in enumerate(capacities):
        network.add(("hub", zones.get(shard)), ("new", shard), capacity)
        network.add(("new", shard), SINK, capacity)
    for zone in dict.fromkeys([None, *zones.values()]):
        network.add(("hub", zone), "backbone", total_bytes, cost=1)
        network.add("backbone", ("hub", zone), total_bytes)
    return [
        Transfer(route[0][1], route[-1][1], size)
        for route, size in network.cheapest_routes()
    ]


def _assign_blocks_to_shards(
    blocks_df: DataFrame, transfers: Sequence[Transfer]
) -> DataFrame:
    """Assign each block, largest first, to the ``new`` shard with the most remaining quota from its source shard."""
    quotas_by_source = {}
    for source, target, size in transfers:
        quotas_by_source.setdefault(source, []).append((-size, target))

    def assign_targets(batch: pa.RecordBatch) -> Columns:
        sources = batch["old"].to_numpy()
        sizes = batch["size"].to_pylist()
        targets = []
        for start, end in pairwise(run_bounds(sources)):
            quota_heap = sorted(quotas_by_source.get(sources[start], [(0, 0)]))
            for size in sizes[start:end]:
                negated_quota, target = quota_heap[0]
                heapq.heapreplace(quota_heap, (negated_quota + size, target))
                targets.append(target)
        return batch["old"], batch["file"], batch["block"], sizes, targets

    keyed_df = blocks_df.withColumn("largest_first", -col("size"))
    output_schema = "old int, file int, block long, size long, new int"
    return map_groups(
        keyed_df,
        "old",
        ["largest_first", "file", "block"],
        assign_targets,
        output_schema,
    )


def _list_shard_files(df: DataFrame, shard: Column) -> list[ShardFile]:
    locations_df = df.select(
        df.metadataColumn("_metadata").file_path.alias("uri"), shard.alias("shard")
    )
    return sorted(
        ShardFile(*file)
        for file in locations_df.groupBy("uri", "shard").count().collect()
    )
