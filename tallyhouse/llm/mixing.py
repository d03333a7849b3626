"""Mix sources to target weights on a low-discrepancy schedule.

Each source's documents are shuffled and concatenated once per epoch, then split into blocks with a fixed word
count. The schedule is a sequence of slots. Slot ``i`` maps to the fractional part of ``i`` times the golden ratio
and is assigned to the source whose range of the unit interval contains that point, so any contiguous part of the
schedule approximates the target proportions. A source's n-th slot is joined to its n-th block.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tallyhouse.llm.counting import label_totals, with_label_values
from tallyhouse.llm.documents import unwrap_rows, wrap_rows
from tallyhouse.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    lengths_to_bounds,
    row_indices,
    concat_ranges,
    to_binary,
)
from tallyhouse.llm.kernels.text import Words
from tallyhouse.llm.tasks import Columns, map_partitions, map_slices, step
from tallyhouse.operators.ordered import BlockedWindow

Source = str | None

_PIECES_SCHEMA = "slot long, offset long, epoch int, start long, length long, doc_id long, source string, text string"


@dataclass(frozen=True)
class Mixture:
    """A weighted mixture of documents and its training schedule.

    ``entries`` holds the input rows, each with a unique ``entry`` id and its ``size`` in words. Each ``schedule``
    row places ``length`` words of an ``entry``, beginning at word ``start``, at ``offset`` in ``slot`` for a given
    ``epoch``. Sorting by slot and offset gives the training order.
    """

    entries: DataFrame
    schedule: DataFrame
    sizes: Mapping[Source, int]
    targets: Mapping[Source, Fraction]
    has_text: bool

    def usage(self) -> DataFrame:
        """Return each input row with ``size``, ``source_size``, its source's ``target`` and its words ``taken``."""
        source_stats = [
            (source, size, float(self.targets[source]))
            for source, size in self.sizes.items()
        ]
        usage_df = with_label_values(
            self._with_taken(),
            "source",
            source_stats,
            "source_size long, target double",
        )
        return unwrap_rows(usage_df, "size", "source_size", "target", "taken")

    def documents(self) -> DataFrame:
        """Return each input row once per time it is sampled. The last text sampled from a source may be truncated."""
        sampled = self._with_taken().filter("taken > 0")
        copies = sampled.withColumn("words", expr("explode(sequence(taken, 1, -size))"))
        # Possessive quantifiers make the regex engine iterate instead of recursing once per word.
        prefix_expr = r"regexp_extract(text, concat(r'^(?:\s*+\S++){', words, '}+'), 0)"
        return unwrap_rows(
            copies.withColumn("text", expr(f"if(words < size, {prefix_expr}, text)"))
        )

    def pieces(self) -> DataFrame:
        """Return the schedule with each piece's ``entry`` replaced by its ``doc_id``, ``source`` and ``text``.

        A piece spans its first to its last word and preserves the whitespace in between. Each text is
        shuffled only once, regardless of how many blocks it spans. Other columns are dropped.
        """
        if not self.has_text:
            raise ValueError("This mixture was made without keep_text.")
        span = struct("slot", "offset", "epoch", "start", "length")
        spans = self.schedule.groupBy("entry").agg(collect_list(span).alias("cuts"))
        texts = self.entries.selectExpr(
            "entry", "bigint(row.doc_id) AS doc_id", "source", "text"
        )
        return map_slices(texts.join(spans, "entry"), _slice_pieces, _PIECES_SCHEMA)

    def _with_taken(self) -> DataFrame:
        sampled_words = self.schedule.groupBy("entry").agg(
            F.sum("length").alias("taken")
        )
        return self.entries.join(sampled_words, "entry", "left").withColumn(
            "taken", zeroifnull("taken")
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Callable[[list[Source]], Iterable[float]],
    scale: float = 1,
    max_epochs: float = 2,
    block_words: int = 1024,
    seed: int = 0,
    keep_text: bool = True,
) -> Mixture:
    """Build a mixture with ``scale`` times the word count of ``docs``, sampling sources according to ``weights``.

    ``weights`` is either a mapping from source to weight (0 if absent) or a callable that returns weights for the
    list of sources, sorted by code point with null last. No source is read more than ``max_epochs`` times. Each
    target is met to the nearest word, and the same seed gives the same mixture on any cluster. If ``keep_text`` is
    false, only word counts are computed and texts are returned as null.

    A null source is treated as a separate source. A null or empty text has size 0 and is never sampled, and a very
    long one spans several blocks. Every row is a separate document, even if its id is null or duplicated. Empty
    input gives an empty mixture. Other columns are passed through unless an output column has the same name.
    """
    entries = _measure(docs, keep_text)
    sizes = label_totals(entries, "source", "size")
    weights = dict(zip(sizes, weights(list(sizes)))) if callable(weights) else weights
    targets = capped_targets(
        sizes, weights, Fraction(scale) * sum(sizes.values()), Fraction(max_epochs)
    )
    quotas = {source: round(target) for source, target in targets.items()}
    return Mixture(
        entries,
        _build_schedule(entries, sizes, quotas, block_words, seed),
        sizes,
        targets,
        keep_text,
    )


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction,
    max_epochs: Fraction,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            budget * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        budget -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


@step
def _measure(docs: DataFrame, keep_text: bool) -> DataFrame:
    df = wrap_rows(
        docs,
        col("source").cast("string").alias("source"),
        xxhash64("doc_id", "text").alias("draw"),
    )

    def count_words(batch: pa.RecordBatch) -> Columns:
        return batch["text"] if keep_text else pa.nulls(len(batch)), Words(
            batch["text"]
        ).counts

    with_sizes = map_slices(
        df, count_words, "text string, size long", keep=["row", "source", "draw"]
    )
    return with_sizes.withColumn("entry", monotonically_increasing_id())


@step
def _build_schedule(
    entries: DataFrame,
    sizes: Mapping[Source, int],
    wanted: Mapping[Source, int],
    block_words: int,
    seed: int,
) -> DataFrame:
    sources = [source for source, quota in wanted.items() if quota]
    epochs = {source: -(-wanted[source] // sizes[source]) for source in sources}
    plans = [
        (source, queue, wanted[source], epochs[source])
        for queue, source in enumerate(sources)
    ]
    planned = with_label_values(
        entries.filter("size > 0"),
        "source",
        plans,
        "queue int, wanted long, epochs int",
    )
    slots = _ranked_slots(
        entries.sparkSession, [-(-wanted[source] // block_words) for source in sources]
    )
    pieces = _build_blocks(planned, block_words, seed).join(slots, ["queue", "block"])
    return pieces.select("slot", "offset", "entry", "epoch", "start", "length")


def _build_blocks(entries: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each queue's documents at block boundaries, up to its word quota. Each epoch is shuffled independently."""
    copies = entries.selectExpr(
        "entry",
        "queue",
        "size",
        "wanted",
        "draw",
        "explode(sequence(0, epochs - 1)) AS epoch",
    )
    shuffled = copies.withColumn("draw", xxhash64("draw", "epoch", lit(seed)))
    queue_window = BlockedWindow(["queue"], ["epoch", "draw", "entry"])
    totals = queue_window.with_running_total(
        queue_window.split(shuffled), col("size"), "reached", "queue_words"
    )
    spans = totals.selectExpr(
        "*", "reached - size AS first", "least(reached, wanted) AS stop"
    ).filter("first < stop")
    pieces = spans.selectExpr(
        "*",
        f"explode(sequence(first DIV {block_words}, (stop - 1) DIV {block_words})) AS block",
    )
    block_start = col("block") * block_words
    start = greatest("first", block_start)
    stop = least("stop", block_start + block_words)
    return pieces.withColumns(
        {
            "offset": start - block_start,
            "start": start - col("first"),
            "length": stop - start,
        }
    )


def _slice_pieces(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    spans = batch["cuts"].flatten()
    doc_idx = row_indices(batch["cuts"].value_lengths().to_numpy())
    first_word = words.bounds[doc_idx] + spans.field("start").to_numpy()
    num_bytes = (
        words.ends[first_word + spans.field("length").to_numpy() - 1]
        - words.starts[first_word]
    )
    texts = to_binary(
        words.texts.bytes[concat_ranges(words.starts[first_word], num_bytes)],
        lengths_to_bounds(num_bytes),
    )
    return (
        *spans.flatten(),
        batch["doc_id"].take(doc_idx),
        batch["source"].take(doc_idx),
        texts,
    )


def _ranked_slots(spark: SparkSession, block_counts: list[int]) -> DataFrame:
    """Return ``(slot, queue, block)``, assigning each slot to a queue and ranking it within that queue.

    Every gap between n golden-ratio points is smaller than 2/n, so generating twice as many slots as blocks gives
    every queue enough. Slots beyond a queue's last block are unused.
    """
    total_blocks = sum(block_counts)
    boundaries = np.array(
        [
            (cumulative << 64) // total_blocks
            for cumulative in accumulate(block_counts[:-1])
        ],
        np.uint64,
    )

    def assign_queues(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            points = (batch["id"].to_numpy() + 1).astype(np.uint64) * GOLDEN_GAMMA
            yield batch["id"], np.searchsorted(boundaries, points, side="right")

    slots = map_partitions(
        spark.range(2 * total_blocks), assign_queues, "slot long, queue int"
    )
    queue_window = BlockedWindow(["queue"], ["slot"])
    ranked = queue_window.with_running_total(
        queue_window.split(slots), lit(1), "rank", "queue_slots"
    )
    return ranked.selectExpr("slot", "queue", "rank - 1 AS block")
