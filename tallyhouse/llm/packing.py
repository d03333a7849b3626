"""Pack documents into training sequences that each contain the sources in target proportions.

Each source is a queue of tokens, scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In each cycle a
queue is credited with its quantum, its share of a window, and emits as many whole tokens as its credit covers. The
fractional remainder, its deficit, carries over to the next cycle. The output stream is split into windows, so only
the final window needs padding.

After n cycles a queue has emitted ``floor(n * quantum)`` tokens. Any task can therefore compute the deficits from
a token's position in its queue, and the result matches a single sequential pass regardless of partitioning.
"""

import os
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, rpad
from tokenizers import Tokenizer

from tallyhouse.llm.counting import label_totals, with_label_values
from tallyhouse.llm.documents import wrap_rows_with_key
from tallyhouse.llm.kernels.arrays import (
    lengths_to_bounds,
    from_binary,
    row_indices,
    concat_ranges,
    to_binary,
)
from tallyhouse.llm.kernels.tokens import CachingEncoder, token_id_dtype
from tallyhouse.llm.tasks import SLICE_BYTES, Columns, map_slices, step
from tallyhouse.operators.ordered import BlockedWindow

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_SCHEMA = """
    doc_id long, copy long, source string, doc_tokens long, start long, length long,
    sequence_id long, offset long, ids binary
"""


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    weights: Mapping[str | None, float] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequence pieces. Every token, including each document's ``end_id``, is in exactly one piece.

    A piece is ``length`` tokens beginning at ``start`` in a document of ``doc_tokens`` tokens, placed at ``offset``
    in ``sequence_id``; ``ids`` holds them as little-endian 32-bit integers. ``tokenizer_file`` defaults to
    ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``. Without ``weights``, sources are weighted by token count and are
    exhausted together. With ``weights``, the remaining sources fill the capacity left by an exhausted source.

    A null text is treated as empty and yields only the end id, and a null source is treated as a separate source.
    Every row is packed: rows with a duplicate or null ``doc_id`` are distinguished by ``copy``, and later copies
    are queued after all earlier ones. A very long text spans multiple sequences. Empty input gives no pieces.
    Other columns are ignored.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokens = _tokenize(docs, tokenizer, end_id)
    totals = label_totals(tokens, "source", "doc_tokens")
    shares = np.array(
        [(totals if weights is None else weights).get(source, 0) for source in totals],
        float,
    )
    if (shares <= 0).any():
        raise ValueError(
            "Every source needs a positive weight, since all documents are packed."
        )
    scheduler = DeficitRoundRobin(
        np.array(list(totals.values()), float), window * shares / shares.sum()
    )
    queued = tokens.drop("id", "variant").join(
        _assign_queue_offsets(tokens, list(totals), seed), "entry"
    )
    id_dtype = token_id_dtype(tokenizer)
    return map_slices(
        queued,
        lambda batch: _split_into_pieces(batch, scheduler, window, id_dtype),
        _PIECES_SCHEMA,
        by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to the window, the unpadded ``length`` and piece ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        expr("array_sort(collect_list(struct(offset, ids))) AS parts"),
        expr("sum(length) AS length"),
    )
    concatenated = expr(
        "aggregate(parts, X'', (joined, part) -> concat(joined, part.ids))"
    )
    padded = rpad(concatenated, 4 * window, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "length",
        col("parts.offset").alias("offsets"),
    )


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Scheduler that maps tokens to output positions, for queues of ``totals`` tokens credited ``quanta`` per cycle."""

    totals: np.ndarray
    quanta: np.ndarray

    def sent(self, queue, cycles: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of cycles."""
        return np.minimum(cycles * self.quanta[queue], self.totals[queue]).astype(
            np.int64
        )

    def cycle_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        estimate = np.ceil((position + 1) / self.quanta[queue]).astype(np.int64) - 1
        return (
            estimate
            + (self.sent(queue, estimate + 1) <= position)
            - (self.sent(queue, estimate) > position)
        )

    def turns(
        self, queue: np.ndarray, offset: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split runs of queued tokens by cycle.

        Returns each segment's run index, start within the run, length and output position.
        """
        # No turn is shorter than the stride, so probing at that interval finds every turn.
        stride = np.maximum(self.quanta[queue], 1).astype(np.int64)
        probes = (size - 1) // stride + 2
        run = row_indices(probes)
        cycle = self.cycle_of(
            queue[run],
            offset[run]
            + np.minimum(concat_ranges(0, probes) * stride[run], size[run] - 1),
        )
        is_new_turn = (np.diff(cycle, prepend=-1) != 0) | (
            np.diff(run, prepend=-1) != 0
        )
        run, cycle = run[is_new_turn], cycle[is_new_turn]
        queue, offset, size = queue[run], offset[run], size[run]

        start = np.maximum(self.sent(queue, cycle), offset)
        stop = np.minimum(self.sent(queue, cycle + 1), offset + size)
        total_sent = sum(
            self.sent(other, cycle + (other < queue))
            for other in range(len(self.totals))
        )
        return (
            run,
            start - offset,
            stop - start,
            total_sent + start - self.sent(queue, cycle),
        )


@step
def _tokenize(docs: DataFrame, tokenizer: Tokenizer, end_id: int) -> DataFrame:
    # Workers reuse broadcast values across tasks, so storing the encoder here preserves its cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        state = worker_state.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(state["tokenizer"])
        ids, bounds = state["encoder"].encode(batch["text"])
        lengths = np.diff(bounds) + 1
        return lengths, to_binary(
            np.insert(ids, bounds[1:], end_id), lengths_to_bounds(lengths)
        )

    keep_columns = ["id", "variant", "doc_id", "source"]
    metadata_exprs = "bigint(row.doc_id) AS doc_id", "string(row.source) AS source"
    texts = wrap_rows_with_key(docs).selectExpr(
        "id", "variant", *metadata_exprs, "text"
    )
    tokens = map_slices(
        texts,
        tokenize_batch,
        "doc_tokens long, ids binary",
        keep=keep_columns,
        size=2 * SLICE_BYTES,
    )
    return tokens.withColumn("entry", monotonically_increasing_id())


@step
def _assign_queue_offsets(
    tokens: DataFrame, sources: list[str | None], seed: int
) -> DataFrame:
    """Assign each entry a ``copy`` number, a ``queue`` and ``first``, the queue offset of its first token."""
    entries = with_label_values(
        tokens.drop("ids"), "source", zip(sources, range(len(sources))), "queue int"
    )
    id_window = BlockedWindow(["id"], ["variant", "queue", "entry"])
    copies = id_window.with_running_total(
        id_window.split(entries), lit(1), "copy", "copies"
    )
    shuffled = copies.selectExpr(
        "entry",
        "id",
        "queue",
        "doc_tokens",
        "copy",
        f"xxhash64(id, copy, {seed}) AS draw",
    )
    queue_window = BlockedWindow(["queue"], ["copy", "draw", "id"])
    totals = queue_window.with_running_total(
        queue_window.split(shuffled), col("doc_tokens"), "reached", "queue_tokens"
    )
    return totals.selectExpr(
        "entry", "copy - 1 AS copy", "queue", "reached - doc_tokens AS first"
    )


def _split_into_pieces(
    batch: pa.RecordBatch, scheduler: DeficitRoundRobin, window: int, id_dtype: np.dtype
) -> Columns:
    doc_idx, start, length, position = scheduler.turns(
        *(batch[name].to_numpy() for name in ("queue", "first", "doc_tokens"))
    )
    # A segment that crosses a window boundary continues in the next window.
    num_windows = (position + length - 1) // window - position // window + 1
    segment_idx = row_indices(num_windows)
    sequence_id = concat_ranges(position // window, num_windows)
    out_start = np.maximum(position[segment_idx], sequence_id * window)
    out_stop = np.minimum((position + length)[segment_idx], (sequence_id + 1) * window)
    doc_idx, start, length = (
        doc_idx[segment_idx],
        start[segment_idx] + out_start - position[segment_idx],
        out_stop - out_start,
    )

    ids, bounds = from_binary(batch["ids"], id_dtype)
    piece_tokens = to_binary(
        ids.astype("<u4"), np.append(bounds[doc_idx] + start, len(ids))
    )
    doc_columns = (
        batch[name].take(doc_idx) for name in ("doc_id", "copy", "source", "doc_tokens")
    )
    return *doc_columns, start, length, sequence_id, out_start % window, piece_tokens
