"""Read input extracts from a folder, in Parquet or the source systems' export formats."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    count,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)
from pyspark.sql.types import DataType, StructType

from tallyhouse.operators.frames import compute_once, repartition_if_small
from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.session import run_in_parallel, max_partition_bytes
from tallyhouse.sources.csv_files import read_records, split_fields
from tallyhouse.sources.filesystem import Location
from tallyhouse.sources.json_files import read_objects
from tallyhouse.sources.layouts import (
    LEDGER_DELIVERIES,
    ExtractError,
    Layout,
    text_schema,
)
from tallyhouse.sources.scratch import stage, stage_result

FORMATS = ("parquet", "csv", "json", "jsonl")


class Extracts:
    """The input extracts in a folder, exposed as DataFrames keyed by layout.

    An input is a file, or a folder of files, named after the layout or its export name, with the extension
    ``.parquet``, ``.csv``, ``.json`` (one array per file) or ``.jsonl`` (one object per line).
    Parquet inputs already contain ``row_no``; text records are numbered by file name and position.

    Large files are read in parallel in every format. ``ledger_deliveries.csv`` contains the raw
    ledger delivery files.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._present = set(Location(spark, folder).names())
        self._frames: dict[Layout, DataFrame] = {}
        self._supplied: set[Layout] = set()

    def __getitem__(self, layout: Layout) -> DataFrame:
        if layout not in self._frames:
            self._frames[layout] = self._read(layout)
        return self._frames[layout]

    def __setitem__(self, layout: Layout, df: DataFrame) -> None:
        """Override an input with a DataFrame, such as a catalog table, instead of reading it from the folder."""
        self._frames[layout] = df.select(layout.schema.names)
        self._supplied.add(layout)

    def __contains__(self, layout: Layout) -> bool:
        return layout in self._frames or self._find(layout) is not None

    def replacing(self, overrides: Mapping[Layout, DataFrame]) -> "Extracts":
        """Return a copy with the given inputs overridden."""
        extracts = Extracts(self.spark, self.folder)
        for layout, df in {**self._frames, **overrides}.items():
            extracts[layout] = df
        return extracts

    def check(self, layouts: Iterable[Layout]) -> None:
        """Raise :class:`ExtractError` if an input or a required column is missing. Text inputs are read eagerly."""
        run_in_parallel(
            self.spark,
            [
                partial(self._check, layout)
                for layout in layouts
                if layout not in self._supplied
            ],
        )

    def _check(self, layout: Layout) -> None:
        path, file_format = self._locate(layout)
        if file_format == "parquet":
            _require_columns(
                path, layout.schema.names, self.spark.read.parquet(path).columns
            )
        elif layout not in self._frames:
            self._frames[layout] = self._read(layout)

    def _find(self, layout: Layout) -> tuple[str, str] | None:
        for stem in filter(None, (layout.name, layout.export_name)):
            for file_format in FORMATS:
                if f"{stem}.{file_format}" in self._present:
                    return f"{self.folder}/{stem}.{file_format}", file_format
        return None

    def _locate(self, layout: Layout) -> tuple[str, str]:
        if found := self._find(layout):
            return found
        raise ExtractError(f"{self.folder} has no {layout.name} extract")

    def _read(self, layout: Layout) -> DataFrame:
        path, file_format = self._locate(layout)
        if file_format == "parquet":
            return repartition_if_small(
                self.spark.read.schema(layout.schema).parquet(path), "row_no"
            )
        reader = (
            self._read_csv
            if file_format == "csv"
            else partial(self._read_json, is_array=file_format == "json")
        )
        return stage_result(self.spark, partial(reader, path, layout))

    def _read_csv(self, path: str, layout: Layout) -> DataFrame:
        records_df = read_records(self.spark, path)
        if layout is LEDGER_DELIVERIES:
            return records_df.selectExpr(
                "row_no",
                "substring_index(file_name, '/', -1) AS file_name",
                "record_text",
            )
        return _parse_csv_by_header(records_df, path, layout)

    def _read_json(self, path: str, layout: Layout, is_array: bool) -> DataFrame:
        """Read JSON values as strings before casting, so that a type mismatch cannot invalidate a record or file.

        A malformed array raises an error, as the whole file would be lost. A malformed line yields an all-null record.
        """
        schema = text_schema(layout.headers)
        mode = "FAILFAST" if is_array else "PERMISSIVE"
        # Spark's built-in reader is cheaper, but reads each array in a single task.
        if is_array and _has_large_file(self.spark, path):
            record = from_json("record_text", schema, {"mode": mode})
            records_df = read_objects(self.spark, path).select(
                "file_name", "place", inline(array(record))
            )
        else:
            split_key = struct("_metadata.file_path", "_metadata.file_block_start")
            parsed_df = self.spark.read.schema(schema).json(
                path, multiLine=is_array, mode=mode
            )
            records_df = parsed_df.select(
                split_key, monotonically_increasing_id(), *layout.headers
            )
        return _number_in_file_order(
            records_df.toDF("split", "counter", *layout.columns), layout
        )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > max_partition_bytes(spark))
        .isEmpty()
    )


def _require_columns(path: str, required: Sequence[str], actual: Sequence[str]) -> None:
    missing = [name for name in required if name not in actual]
    if missing:
        raise ExtractError(f"{path} lacks the columns {', '.join(missing)}")


def _parse_csv_by_header(records_df: DataFrame, path: str, layout: Layout) -> DataFrame:
    """Parse CSV records into typed columns, resolved against each file's header. Empty fields become null."""
    headers_df = stage(
        records_df.filter("is_header").select(
            "file_name", split_fields("record_text").alias("names")
        )
    )
    missing_count = size(array_except(lit(list(layout.headers)), "names"))
    worst_header = headers_df.orderBy(missing_count.desc(), "file_name").first()
    _require_columns(
        worst_header.file_name if worst_header else path,
        layout.headers,
        worst_header.names if worst_header else (),
    )

    field_indices = array(
        *(array_position("names", header).cast("int") - 1 for header in layout.headers)
    )
    joined_df = lookup(
        records_df.filter("NOT is_header"),
        headers_df.select("file_name", field_indices.alias("places")),
        ["file_name"],
    )
    field_exprs = (
        f"nullif(get(fields, places[{index}]), '') AS {name}"
        for index, name in enumerate(layout.columns)
    )
    return _cast_columns(
        compute_once(joined_df, {"fields": split_fields("record_text")}).selectExpr(
            "row_no", *field_exprs
        ),
        layout,
    )


def _cast_columns(df: DataFrame, layout: Layout) -> DataFrame:
    def cast_column(column: str, dtype: DataType) -> Column:
        return (
            from_json(column, dtype)
            if isinstance(dtype, StructType)
            else col(column).try_cast(dtype)
        )

    return df.withColumns(
        {column: cast_column(column, dtype) for column, dtype in layout.types.items()}
    )


def _number_in_file_order(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Stage text records as Parquet, cast their columns and number them from 1, by file name and position.

    Spark reads splits in arbitrary order, but IDs are consecutive within each split. Offsets can therefore
    be derived from a running total of split sizes, without sorting the records.
    """
    staged_df = stage(records_df)
    splits_df = staged_df.groupBy(lit(layout.name).alias("input"), "split").agg(
        count("*").alias("records"), F.max("counter").alias("last_counter")
    )
    global_window = BlockedWindow(["input"], ["split"])
    totals_df = global_window.with_running_total(
        global_window.split(splits_df), col("records"), "last_row_no", "all_records"
    )
    offsets_df = totals_df.selectExpr("split", "last_row_no - last_counter AS offset")
    joined_df = lookup(staged_df, offsets_df, ["split"], "inner", row_id=["counter"])
    return _cast_columns(
        joined_df.selectExpr("counter + offset AS row_no", *layout.columns), layout
    )
