"""Screening steps shared by all keyed extracts: clean, deduplicate by key, then check referential integrity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, min_by, to_json

from tallyhouse.functions.text import null_to_empty, trim_whitespace
from tallyhouse.operators.lookup import (
    HotKeySalter,
    lookup,
    prefilter_by_keys,
    materialize_for_size_check,
)
from tallyhouse.session import thread_safe_cached_property
from tallyhouse.sources.layouts import Layout

OWNER_COLUMNS = ("owner_country", "owner_segment")


def select_rejects(
    df: DataFrame, source: str, key: str, *extra_cols: Column
) -> DataFrame:
    """Select rows with a ``reject_reason`` as ``(source, row_no, record_key, reason)``, plus ``extra_cols``."""
    id_cols = (
        lit(source).alias("source"),
        "row_no",
        trim_whitespace(key).alias("record_key"),
    )
    return df.filter("reject_reason IS NOT NULL").select(
        *id_cols, expr("reject_reason AS reason"), *extra_cols
    )


def select_unparseable_records(
    parsed_df: DataFrame, source: str, key: str, raw_text_col: str
) -> DataFrame:
    """Select delivered records whose ``outcome`` is not 'ok' as rejects, preserving their raw text."""
    flagged_df = parsed_df.withColumn("reject_reason", expr("nullif(outcome, 'ok')"))
    return select_rejects(
        flagged_df, source, key, col(raw_text_col).alias("raw_record")
    )


def raw_record(raw_struct: Column | str) -> Column:
    """Serialize a struct of raw values to JSON, the quarantine table's common format for all sources."""
    return to_json(raw_struct, {"ignoreNullFields": "false"}).alias("raw_record")


def with_owner(
    df: DataFrame, customers: DataFrame, hot_keys: HotKeySalter | None = None
) -> DataFrame:
    """Add the owner's country and segment, and mark rows with no matching customer as orphans."""
    owners_df = customers.selectExpr(
        "customer_id", "country AS owner_country", "segment AS owner_segment"
    )
    return mark_orphans(lookup(df, owners_df, ["customer_id"], hot_keys=hot_keys))


def mark_orphans(df: DataFrame) -> DataFrame:
    """Mark rows with a null ``owner_country`` as orphans, preserving any existing ``reject_reason``."""
    return df.withColumn(
        "reject_reason",
        expr("coalesce(reject_reason, if(owner_country IS NULL, 'orphan', NULL))"),
    )


@dataclass(frozen=True)
class ScreeningResult:
    """An extract before and after deduplication. Each raw row is accepted, rejected or superseded.

    ``cleaned`` holds all raw rows with typed columns. ``winners`` holds its valid rows, deduplicated
    by ``key``. In both, ``reject_reason`` records why a row is excluded from the warehouse.
    """

    layout: Layout
    key: str
    cleaned: DataFrame
    winners: DataFrame
    first_wins: bool = False

    @property
    def contenders(self) -> DataFrame:
        """Valid rows before deduplication."""
        return self.cleaned.filter("reject_reason IS NULL")

    @property
    def accepted(self) -> DataFrame:
        """Rows to load into the warehouse, including intermediate columns."""
        return self.winners.filter("reject_reason IS NULL")

    @property
    def rejects(self) -> DataFrame:
        """Rows that fail validation before or after deduplication."""
        return select_rejects(self.cleaned, self.layout.name, self.key).union(
            select_rejects(self.winners, self.layout.name, self.key)
        )

    @thread_safe_cached_property
    def losers(self) -> DataFrame:
        """Dropped duplicates, with their ``record_key`` and the retained row's number in ``kept_row_no``."""
        return self._losing(self.contenders)

    def superseded(self) -> DataFrame:
        """Return dropped duplicates, flagged as ``identical`` if their raw values match the retained row."""
        kept_content = (min_by if self.first_wins else max_by)(
            "content", "row_no"
        ).alias("kept_content")
        duplicates_df = self._losing(
            self.contenders.withColumn("content", self._comparable_content()),
            kept_content,
        )
        id_cols = (
            f"'{self.layout.name}' AS source",
            "row_no",
            "record_key",
            "kept_row_no",
        )
        return duplicates_df.selectExpr(
            *id_cols, "content <=> kept_content AS identical"
        )

    def _losing(self, df: DataFrame, *kept_row_aggs: Column) -> DataFrame:
        df = df.withColumn("record_key", col(self.key))
        kept_row_no = (F.min if self.first_wins else F.max)("row_no").alias(
            "kept_row_no"
        )
        duplicate_keys_df = (
            df.groupBy("record_key")
            .agg(count("*").alias("copies"), kept_row_no, *kept_row_aggs)
            .filter("copies > 1")
        )
        duplicate_keys_df = materialize_for_size_check(duplicate_keys_df)
        candidates_df = prefilter_by_keys(df, duplicate_keys_df, ["record_key"])
        hot_keys = HotKeySalter(duplicate_keys_df, ["record_key"], counts="copies")
        return lookup(
            candidates_df, duplicate_keys_df, ["record_key"], "inner", hot_keys=hot_keys
        ).filter("row_no != kept_row_no")

    def _comparable_content(self) -> Column:
        text_cols = [
            null_to_empty(f"raw.{name}").alias(name)
            for name in self.layout.text_columns
        ]
        nested_cols = [
            f"raw.{name}.{field}"
            for name, struct in self.layout.types.items()
            for field in struct.names
        ]
        return F.struct(*text_cols, *nested_cols)
