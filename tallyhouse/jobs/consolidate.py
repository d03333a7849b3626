"""Merge duplicate customers in a copy of the warehouse."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tallyhouse.analytics.identity import with_person_id
from tallyhouse.jobs.load import require_key_integrity
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import broadcast_if_small, lookup
from tallyhouse.plans import schema
from tallyhouse.plans.schema import DIM_CUSTOMER, Table
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.store import Snapshot, TableStore

SURVIVORS = "customer_survivors"

_SURVIVORSHIP_ORDER = "struct(registered_at IS NULL, registered_at, customer_id)"
_CONTACTS = ("email", "phone")


def consolidate_customers(tables: Snapshot, target: TableStore) -> DataFrame:
    """Write the star schema with deduplicated customers to ``target``, and return the customer-to-survivor mapping.

    The earliest registered customer survives and takes the group's first non-null email and phone. The duplicates'
    accounts and facts are reassigned to it. The mapping is also stored, and key integrity is checked before the commit.
    """
    child_tables = dict.fromkeys(key.child for key in schema.FOREIGN_KEYS)
    with scratch_scope(tables.spark), target.transaction(
        start_empty=True
    ) as transaction:
        customers = stage(_with_survivors(tables[DIM_CUSTOMER.name]))
        duplicates = stage(
            customers.filter("customer_id != survivor_id").select(
                "customer_id", "survivor_id"
            )
        )

        def copy_table(table: Table) -> None:
            df = (
                customers.filter("customer_id = survivor_id")
                if table == DIM_CUSTOMER
                else tables[table.name]
            )
            if table in child_tables:
                df = lookup(df, duplicates, ["customer_id"], row_id=table.key)
                df = df.withColumn(
                    "customer_id", coalesce("survivor_id", "customer_id")
                )
            transaction.replace(table.name, df.select(*table.columns))

        run_in_parallel(
            tables.spark, [partial(copy_table, table) for table in schema.STAR_TABLES]
        )
        require_key_integrity(transaction)

        child_rows = union_all(
            tables[table.name].selectExpr("customer_id", f"{table.key[0]} AS id")
            for table in child_tables
        )
        reassigned_counts = (
            lookup(child_rows, duplicates, ["customer_id"], "left_semi", ["id"])
            .groupBy("customer_id")
            .count()
        )
        output_columns = (
            "customer_id",
            "survivor_id",
            "group_size",
            *_CONTACTS,
            "coalesce(count, 0) AS moved_rows",
        )
        return transaction.replace(
            SURVIVORS,
            customers.join(
                broadcast_if_small(reassigned_counts), "customer_id", "left"
            ).selectExpr(*output_columns),
        )


def _with_survivors(customers: DataFrame) -> DataFrame:
    """Add ``survivor_id`` and ``group_size``, and set email and phone to each group's first non-null values."""
    resolved_customers = with_person_id(customers)
    groups = resolved_customers.groupBy("person").agg(
        expr(f"min_by(customer_id, {_SURVIVORSHIP_ORDER}) AS survivor_id"),
        expr("count(*) AS group_size"),
        *(
            expr(
                f"min_by({col_name}, {_SURVIVORSHIP_ORDER}) FILTER (WHERE {col_name} IS NOT NULL) AS {col_name}"
            )
            for col_name in _CONTACTS
        ),
    )
    return lookup(
        resolved_customers.drop(*_CONTACTS), groups, ["person"], row_id=["customer_id"]
    )
