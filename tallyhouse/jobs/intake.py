"""Identify the rows of an update that have not been ingested yet, and assign their arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from tallyhouse.operators.lookup import lookup
from tallyhouse.plans.schema import RECEIVED_INPUTS
from tallyhouse.sources.layouts import Layout
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import Transaction


class UpdateBatch:
    """The input of one update, read from ``origin``. Its ingestion state is committed atomically with its changes.

    ``rows`` holds the rows not seen in earlier updates. If ``file``, the file name column, is given, whole files
    are fingerprinted by name and content, so a file that is resent with any change counts as new. Otherwise each
    row is fingerprinted by its row number and values.
    """

    def __init__(
        self,
        transaction: Transaction,
        layout: Layout,
        raw: DataFrame,
        origin: str = "",
        file: str | None = None,
    ):
        self._transaction = transaction
        self._layout = layout
        self._origin = origin
        self._received = transaction.part(RECEIVED_INPUTS, layout.name)
        if file:
            checksum = F.sum(xxhash64(*layout.columns).cast("decimal(19,0)"))
            rows = lookup(
                raw,
                raw.groupBy(file).agg(xxhash64(checksum).alias("fingerprint")),
                [file],
            )
        else:
            rows = raw.withColumn("fingerprint", xxhash64(*layout.schema.names))
        if self._received is not None:
            rows = lookup(
                rows,
                self._received.select("fingerprint").distinct(),
                ["fingerprint"],
                "left_anti",
            )
        self.rows = stage(rows)

    def register(self, accepted: DataFrame | None = None) -> int:
        """Record the rows as received and return their revision. Rows are ordered by revision, then row number.

        Rows join the latest revision, so parts of one numbered table can arrive in any order. They start a new
        revision if they are numbered independently: they reuse a row number, or restart from 1 in another origin.
        Only the row numbers of the ``accepted`` rows (all rows by default) count as used.
        """
        row_numbers = (self.rows if accepted is None else accepted).select("row_no")
        revision = 1
        if self._received is not None:
            revision = self._received.agg(F.max("revision")).first()[0]
            current_inputs = self._received.filter(col("revision") == revision)
            is_new_origin = current_inputs.filter(
                col("origin") == self._origin
            ).isEmpty()
            restarts_numbering = (
                is_new_origin and not self.rows.filter("row_no <= 1").isEmpty()
            )
            revision += (
                restarts_numbering
                or not row_numbers.join(current_inputs, "row_no", "left_semi").isEmpty()
            )
        entries = (
            self.rows.select("fingerprint")
            .distinct()
            .unionByName(row_numbers, allowMissingColumns=True)
        )
        tagged_entries = entries.withColumns(
            {"revision": lit(revision), "origin": lit(self._origin)}
        )
        self._transaction.append(
            RECEIVED_INPUTS, tagged_entries, part=self._layout.name
        )
        return revision
