"""Helpers for building small extracts and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.queries import plain_sql
from tallyhouse.sources import layouts

ALL_LAYOUTS = (
    *layouts.EXTRACTS,
    layouts.LEDGER_DELIVERIES,
    layouts.APP_UPLOADS,
    layouts.FRAUD_REVIEWS,
)

# Disable automatic broadcast joins and partition coalescing so that small inputs use the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_extracts(directory: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input as Parquet with sequential row numbers. Omitted columns are null; omitted tables are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for layout in ALL_LAYOUTS:
        rows = [
            {**row, "row_no": row_no}
            for row_no, row in enumerate(tables.get(layout.name, ()), start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(layout.schema)),
            directory / f"{layout.name}.parquet",
        )
    return str(directory)


def read_extracts(directory: str) -> dict[str, list[dict]]:
    """Read every input table in a directory as a list of dicts in arrival order."""
    return {
        layout.name: pq.read_table(f"{directory}/{layout.name}.parquet")
        .sort_by("row_no")
        .to_pylist()
        for layout in ALL_LAYOUTS
    }


def run_named_sql(directory: str, name: str) -> list[dict]:
    """Run the named reference SQL statement against a directory of extracts and return its rows."""
    return run_sql(directory, plain_sql.statement(name))


def run_sql(directory: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for file in Path(directory).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns in order."""
    return [
        tuple(row.values())
        for row in collect_rows(df.select(*columns).orderBy(*columns))
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[Mapping], expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that columns match in order and rows match in any order, with a tolerance for floating-point error."""

    def sort_rows(rows) -> list[Mapping]:
        rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
        return sorted(
            rows,
            key=lambda row: [
                f"{v + 0:.5e}" if isinstance(v, float) else str(v) for v in row.values()
            ],
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
                math.isnan(left) and math.isnan(right)
            )
        return left == right

    actual_rows = sort_rows(actual)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} != {list(expected_row)}"
        differences = {
            name: expected_row[name]
            for name, value in actual_row.items()
            if not values_match(value, expected_row[name])
        }
        assert not differences, f"expected {differences} in {actual_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)} rows"


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the standard dynamic programming algorithm."""
    previous = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        current = [i]
        for j, b in enumerate(right, start=1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (a != b))
            )
        previous = current
    return previous[-1]
