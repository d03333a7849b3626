"""Classify incremental records, and keep the quarantine, audit trail and counts consistent with a full load."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.text import trim_whitespace
from tallyhouse.jobs import increments
from tallyhouse.operators.frames import create_empty_dataframe, union_all
from tallyhouse.operators.lookup import broadcast_if_small, lookup, prefilter_by_keys
from tallyhouse.plans import quality, schema
from tallyhouse.plans.schema import Table
from tallyhouse.session import run_in_parallel
from tallyhouse.sources import layouts
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import Snapshot, Transaction

ARRIVAL_ORDER = ["revision", "row_no", "event_pos"]

IS_LATEST_FOR_ID = "decision IN ('orphan', 'replaced', 'inserted')"

_LOG_LEVEL = "if(decision IN ('duplicate_removed', 'replaced', 'inserted'), 'INFO', 'WARN') AS level"
_DECISIONS_SCHEMA = "source string, row_no bigint, event_pos int, record_key string, decision string, level string"


@dataclass(frozen=True)
class UpdateSource:
    """An incremental ``source`` for a ``table`` first loaded from ``extract``, with its ``decisions`` table name."""

    source: Layout
    extract: Layout
    table: Table
    decisions: str

    def judge(
        self, transaction: Transaction, records: DataFrame, history: DataFrame
    ) -> DataFrame:
        """Add each record's ``decision`` and ``was_held`` (whether its key is in the table). Call before the upsert.

        ``records`` must have the ``ARRIVAL_ORDER`` columns, ``record_key``, a nullable ``fault``, ``is_orphan`` and,
        for invalid or orphan rows, a ``raw_record``. ``history`` has the arrival order and key of every earlier row
        without a fault; it is scanned, but only rows whose key is in this update are shuffled.
        """
        arrival_sql = f"struct({', '.join(ARRIVAL_ORDER)})"
        incoming_keys = stage(
            records.filter("fault IS NULL")
            .groupBy("record_key")
            .agg(expr(f"max({arrival_sql}) AS newest"))
        )
        existing_key_dfs = [
            history.selectExpr("record_key", f"{arrival_sql} AS holder"),
            transaction[self.table.name].selectExpr(
                f"{self.table.key[0]} AS record_key", "true AS was_held"
            ),
        ]
        if self.decisions in transaction:
            existing_key_dfs.append(
                transaction[self.decisions]
                .filter(IS_LATEST_FOR_ID)
                .select("record_key", "was_loaded")
            )
        matched_keys = prefilter_by_keys(
            union_all(existing_key_dfs), incoming_keys, ["record_key"]
        )
        matched_keys = matched_keys.join(
            broadcast_if_small(incoming_keys), "record_key", "left_semi"
        )
        candidates = union_all(
            [
                incoming_keys.withColumn("was_loaded", lit(None).cast("boolean")),
                matched_keys,
            ]
        )
        key_state = candidates.groupBy("record_key").agg(
            expr("greatest(max(newest), max(holder)) AS winner"),
            expr("max(holder) AS holder"),
            expr("count(was_held) > 0 AS was_held"),
            expr("coalesce(bool_or(was_loaded), count(was_held) > 0) AS was_loaded"),
        )
        decision_sql = f"""
            CASE WHEN fault IS NOT NULL THEN fault WHEN {arrival_sql} < winner THEN 'duplicate_removed'
                 WHEN is_orphan THEN 'orphan' WHEN was_loaded THEN 'replaced' ELSE 'inserted' END AS decision
        """
        return stage(
            lookup(
                records, stage(key_state), ["record_key"], row_id=ARRIVAL_ORDER
            ).selectExpr("*", decision_sql)
        )

    def record(
        self,
        transaction: Transaction,
        classified: DataFrame,
        counts: DataFrame,
        *audit_entries: DataFrame,
    ) -> None:
        """Store the decisions, update those of superseded rows, and add ``counts`` and ``audit_entries``."""
        superseded = classified.filter(
            f"{IS_LATEST_FOR_ID} AND holder IS NOT NULL"
        ).selectExpr(
            "holder.*",
            "record_key",
            "'duplicate_removed' AS decision",
            "winner",
            "was_held",
            "was_loaded",
        )
        superseded_initial = superseded.filter("revision = 0")
        superseded_incremental = superseded.filter("revision > 0")
        decisions = union_all([classified, superseded_incremental]).selectExpr(
            "*", _LOG_LEVEL, f"'{self.source.name}' AS source"
        )
        rejects = decisions.filter("level = 'WARN'").select(
            "source",
            "row_no",
            trim_whitespace("record_key").alias("record_key"),
            expr("decision AS reason"),
            "raw_record",
        )

        def update_initial_quality_records() -> None:
            increments.release_from_quarantine(
                transaction, self.extract, superseded_initial.filter("NOT was_held")
            )
            increments.audit(
                transaction,
                self.extract.name,
                _superseded_decisions(superseded_initial, self.extract),
            )

        def update_incremental_quality_records() -> None:
            increments.release_from_quarantine(
                transaction, self.source, superseded_incremental.filter("NOT was_held")
            )
            increments.quarantine(transaction, self.source.name, rejects)
            audit_trail = union_all(
                [
                    quality.audit_rejects(rejects, self.source),
                    _superseded_decisions(decisions, self.source),
                    *audit_entries,
                ]
            )
            increments.audit(
                transaction,
                self.source.name,
                audit_trail.withColumn("source", lit(self.source.name)),
            )

        row_delta_sql = f"count_if({IS_LATEST_FOR_ID} AND NOT is_orphan) - count_if({IS_LATEST_FOR_ID} AND was_held)"
        stamped_decisions = transaction.stamped(
            decisions.select(
                "source",
                *ARRIVAL_ORDER,
                "record_key",
                "decision",
                "level",
                "was_loaded",
            )
        )
        count_deltas = counts, quality.compute_metrics(
            classified, {f"load.{self.table.name}": row_delta_sql}
        )
        writes = [
            partial(
                transaction.upsert, self.decisions, stamped_decisions, ARRIVAL_ORDER
            ),
            partial(increments.adjust_counts, transaction, self.extract, *count_deltas),
        ]
        run_in_parallel(
            transaction.spark,
            [
                update_initial_quality_records,
                update_incremental_quality_records,
                *writes,
            ],
        )

    def admit(self, transaction: Transaction, loaded_rows: DataFrame) -> None:
        """Change the decision to 'inserted' or 'replaced' for former orphans that appear in ``loaded_rows``."""
        loaded_keys = broadcast_if_small(
            loaded_rows.selectExpr(f"{self.table.key[0]} AS record_key")
        )
        orphans = (
            transaction[self.decisions]
            .filter("decision = 'orphan'")
            .join(loaded_keys, "record_key", "left_semi")
        )
        updated_columns = {
            "decision": expr("if(was_loaded, 'replaced', 'inserted')"),
            "level": lit("INFO"),
        }
        transaction.upsert(
            self.decisions,
            transaction.stamped(orphans.withColumns(updated_columns)),
            ARRIVAL_ORDER,
        )


DELIVERIES = UpdateSource(
    layouts.LEDGER_DELIVERIES,
    layouts.LEDGER,
    schema.FACT_TRANSACTIONS,
    schema.DELIVERY_DECISIONS,
)
UPLOADS = UpdateSource(
    layouts.APP_UPLOADS,
    layouts.APP_EVENTS,
    schema.FACT_APP_EVENTS,
    schema.UPLOAD_DECISIONS,
)


def read_decisions(tables: Snapshot) -> DataFrame:
    """Return the decision for every delivered record and uploaded event, as of the latest update."""
    empty_df = create_empty_dataframe(
        tables.spark, StructType.fromDDL(_DECISIONS_SCHEMA)
    )
    decision_dfs = (
        tables[source.decisions]
        for source in (DELIVERIES, UPLOADS)
        if source.decisions in tables
    )
    return union_all([empty_df, *decision_dfs]).select(empty_df.columns)


def _superseded_decisions(decisions: DataFrame, layout: Layout) -> DataFrame:
    superseded = decisions.filter("decision = 'duplicate_removed'").withColumn(
        "kept_row_no", col("winner.row_no")
    )
    return quality.audit_duplicates(superseded, layout)
