"""Deduplicate substrings using seed-and-extend matching.

Each window of ``min_words`` words selects its short n-gram with the minimum hash as its anchor (winnowing:
Schleimer, Wilkerson and Aiken, 2003). The selection depends only on the window's contents, so two occurrences of a
span that long share an anchor and no duplicate is missed, although only about one word in seven is a seed.

Seeds are joined on their anchor. Those that share an anchor fetch their left and right context, and all matches
for an anchor are extended together, so the cost scales with the number of seeds rather than pairs. Matches of at
least ``min_words`` words are merged into maximal duplicate spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr

from tallyhouse.llm.documents import KEY, wrap_rows_with_key, unwrap_rows
from tallyhouse.llm.kernels.arrays import (
    lengths_to_bounds,
    chained,
    distinct,
    from_lists,
    is_first_occurrence,
    row_indices,
    concat_ranges,
    row_sums,
    run_bounds,
    sliding_reduce,
    to_binary,
    to_lists,
)
from tallyhouse.llm.kernels.text import Words
from tallyhouse.llm.tasks import (
    Columns,
    map_groups,
    map_partitions,
    map_slices,
    slice_batch,
    step,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

# An anchor with more seeds than this is a hot key and is not extended in a single task. Its seeds are expanded to
# full windows, which are matched by aggregation. Both paths produce the same result.
MAX_SEEDS_PER_ANCHOR = 512


def remove_repeats(
    docs: DataFrame, min_words: int = 20, max_together: int = MAX_SEEDS_PER_ANCHOR
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add the ``n_words``, ``n_removed`` and ``repeats`` columns.

    A word is removed if it is in a window of ``min_words`` words that also occurs earlier, either in a document
    with a smaller id or in the same document. ``repeats`` lists the removed spans as maximal ``[start, end)`` ranges
    of word indices. All other text, including whitespace, is preserved. Texts are compared without truncation.

    Null text has no words and stays null. Null ids sort last. Different texts with the same id are ordered by
    hash, and rows with the same id and text are treated as one document and get the same result.
    Empty input produces empty output. Other columns pass through unless an output column has the same name.
    """
    return unwrap_rows(
        _remove_repeated_spans(docs, min_words, max_together),
        "n_words",
        "n_removed",
        "repeats",
    )


def without_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Like :func:`remove_repeats`, but add no columns and drop documents whose words were all removed."""
    return unwrap_rows(
        _remove_repeated_spans(docs, min_words, MAX_SEEDS_PER_ANCHOR).filter(
            "n_removed < n_words OR n_words = 0"
        )
    )


@dataclass(frozen=True)
class Winnower:
    """Selects seeds by winnowing over windows of ``window`` words."""

    window: int

    @property
    def anchor_words(self) -> int:
        return max(2 * self.window // 5, 1)

    @property
    def slack(self) -> int:
        """The number of words in a window outside its anchor."""
        return self.window - self.anchor_words

    def seeds(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each seed's anchor hash and word position, and the starts of the first and last windows to select it."""
        anchors = words.window_hashes(self.anchor_words)
        window_starts = words.window_starts(self.window)
        # Pack the position into the low bits so the minimum also gives the argmin and ties go to the leftmost n-gram.
        packed = anchors >> 32 << 32 | np.arange(len(anchors), dtype=np.uint64)
        min_positions = (
            sliding_reduce(packed, self.slack + 1, np.minimum)[window_starts]
            & 0xFFFFFFFF
        ).astype(np.int64)
        runs = run_bounds(min_positions)
        positions = min_positions[runs[:-1]]
        return (
            anchors[positions],
            positions,
            window_starts[runs[:-1]],
            window_starts[runs[1:] - 1],
        )


def _remove_repeated_spans(
    docs: DataFrame, min_words: int, max_together: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("A repeat must have at least one word.")
    keyed_df = wrap_rows_with_key(docs)
    annotated_df = keyed_df.join(
        _maximal_repeats(keyed_df.drop("row"), Winnower(min_words), max_together),
        KEY,
        "left",
    )
    annotated_df = annotated_df.withColumn("repeats", coalesce("repeats", array()))
    return map_slices(
        annotated_df,
        _remove_duplicate_spans,
        "text string, n_words long, n_removed long",
        keep=["row", "repeats"],
    )


@step
def _maximal_repeats(
    texts: DataFrame, winnower: Winnower, max_together: int
) -> DataFrame:
    seeds_df = _with_seed_context(
        texts, _shared_seeds(texts, winnower, max_together), winnower
    )
    extended_df = map_groups(
        seeds_df.filter("end IS NULL").drop("end"),
        "anchor",
        [*KEY, "place"],
        lambda batch: _extend_seed_matches(batch, winnower),
        "id long, variant long, start int, end int",
    )
    windows_df = seeds_df.filter("end IS NOT NULL").selectExpr(
        "anchor", *KEY, "place AS start", "end"
    )
    match_dfs = [
        extended_df,
        windows_df.filter("anchor IS NULL"),
        _find_duplicate_windows(windows_df.filter("anchor IS NOT NULL")),
    ]
    matches_df = union_all(df.select(extended_df.columns) for df in match_dfs)
    window_spec_prefix = "PARTITION BY id, variant ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged_df = matches_df.selectExpr(
        "*", f"start > max(end) OVER ({window_spec_prefix} 1 PRECEDING) AS opens"
    )
    numbered_df = flagged_df.selectExpr(
        "*", f"count_if(opens) OVER ({window_spec_prefix} CURRENT ROW) AS repeat"
    )
    merged_df = numbered_df.groupBy(*KEY, "repeat").agg(
        expr("struct(min(start) AS start, max(end) AS end) AS words")
    )
    return merged_df.groupBy(*KEY).agg(
        expr("array_sort(collect_list(words)) AS repeats")
    )


@step
def _shared_seeds(texts: DataFrame, winnower: Winnower, max_together: int) -> DataFrame:
    """Return each document's seed positions for recurring anchors (``shared``) and hot anchors (``crowded``)."""

    def extract_seeds(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        anchors, positions, _, _ = winnower.seeds(words)
        doc_indices = words.text_of[positions]
        return (
            anchors,
            batch["id"].take(doc_indices),
            batch["variant"].take(doc_indices),
            positions - words.bounds[doc_indices],
        )

    seeds_df = stage(
        map_slices(
            texts, extract_seeds, "anchor long, id long, variant long, place int"
        )
    )
    counts_df = seeds_df.groupBy("anchor").count()
    recurring_df = counts_df.filter("count > 1").selectExpr(
        "anchor", f"count > {max_together} AS many"
    )
    shared = lookup(seeds_df, stage(recurring_df), ["anchor"], "inner", ["id", "place"])
    return shared.groupBy(*KEY).agg(
        expr("collect_set(place) AS shared"),
        expr("collect_set(if(many, place, NULL)) AS crowded"),
    )


@step
def _with_seed_context(
    texts: DataFrame, shared: DataFrame, winnower: Winnower
) -> DataFrame:
    """Return each shared seed with the word hashes its windows cover ``before`` and ``after`` it, nearest first.

    Seeds of hot anchors are instead expanded to windows from ``place`` to ``end`` and matched map-side within each
    batch slice. Only the first occurrence of a window keeps an ``anchor`` (its fingerprint); the rest are known
    duplicates.
    """

    def extract_context(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
            _, doc_codes = distinct(
                chained(*(chunk[name].to_numpy().view(np.uint64) for name in KEY))
            )
            chunk = chunk.filter(is_first_occurrence(doc_codes))
            words, keys = Words(chunk["text"]), np.stack(
                [chunk[name].to_numpy() for name in KEY]
            )
            anchors, *positions = winnower.seeds(words)
            is_shared, is_hot = (
                _word_position_mask(words, chunk[name])[positions[0]]
                for name in ("shared", "crowded")
            )
            yield _seed_context_columns(
                words,
                keys,
                winnower,
                *(values[is_shared & ~is_hot] for values in (anchors, *positions)),
            )
            if is_hot.any():
                _, first_starts, last_starts = (values[is_hot] for values in positions)
                yield from _combined_windows(
                    words,
                    keys,
                    concat_ranges(first_starts, last_starts - first_starts + 1),
                    winnower.window,
                )

    output_schema = "anchor long, id long, variant long, place int, end int, before array<long>, after array<long>"
    return map_partitions(texts.join(shared, KEY), extract_context, output_schema)


def _seed_context_columns(
    words: Words, keys: np.ndarray, winnower: Winnower, *seeds: np.ndarray
) -> Columns:
    anchors, positions, first_starts, last_starts = seeds
    left_lengths = positions - first_starts
    right_lengths = last_starts + winnower.slack - positions
    doc_indices = words.text_of[positions]
    hashes = words.hashes.view(np.int64)
    left_context = to_lists(
        hashes[np.repeat(positions - 1, left_lengths) - concat_ranges(0, left_lengths)],
        lengths_to_bounds(left_lengths),
    )
    right_context = to_lists(
        hashes[concat_ranges(positions + winnower.anchor_words, right_lengths)],
        lengths_to_bounds(right_lengths),
    )
    return (
        anchors,
        *keys[:, doc_indices],
        positions - words.bounds[doc_indices],
        pa.nulls(len(doc_indices)),
        left_context,
        right_context,
    )


def _combined_windows(
    words: Words, keys: np.ndarray, starts: np.ndarray, window_size: int
) -> Iterator[Columns]:
    """Yield the first occurrence of each distinct window, then the duplicates merged into consecutive runs."""
    fingerprints = words.window_hashes(window_size)[starts]
    sort_order = np.lexsort(keys[::-1, words.text_of[starts]])
    is_earliest = np.empty(len(starts), bool)
    is_earliest[sort_order] = is_first_occurrence(distinct(fingerprints[sort_order])[1])

    def build_spans(anchors, span_starts: np.ndarray, window_counts) -> Columns:
        doc_indices = words.text_of[span_starts]
        null_context = pa.nulls(len(span_starts))
        positions = span_starts - words.bounds[doc_indices]
        return (
            anchors,
            *keys[:, doc_indices],
            positions,
            positions + window_counts - 1 + window_size,
            null_context,
            null_context,
        )

    yield build_spans(fingerprints[is_earliest], starts[is_earliest], 1)
    duplicate_starts = starts[~is_earliest]
    # This sum increases at every gap between windows and at every document boundary.
    runs = run_bounds(
        duplicate_starts
        - np.arange(len(duplicate_starts))
        + words.text_of[duplicate_starts]
    )
    yield build_spans(
        pa.nulls(len(runs) - 1), duplicate_starts[runs[:-1]], np.diff(runs)
    )


def _word_position_mask(words: Words, position_lists: pa.Array) -> np.ndarray:
    """Return a boolean mask of the words that appear in their document's position list."""
    positions, bounds = from_lists(position_lists)
    mask = np.zeros(len(words.starts), bool)
    mask[positions + np.repeat(words.bounds[:-1], np.diff(bounds))] = True
    return mask


def _extend_seed_matches(seeds: pa.RecordBatch, winnower: Winnower) -> Columns:
    """Extend each seed's matches with earlier seeds and return spans of at least one window. Seeds must be sorted."""
    (left_lengths, left_hashes), (right_lengths, right_hashes) = (
        _expand_seed_context(seeds, side, winnower.slack)
        for side in ("before", "after")
    )
    ids, variants, positions = (seeds[name].to_numpy() for name in (*KEY, "place"))
    # Skip seeds from duplicate rows so a document does not match itself.
    is_distinct = np.ones(len(seeds), bool)
    is_distinct[1:] = (
        (ids[1:] != ids[:-1])
        | (variants[1:] != variants[:-1])
        | (positions[1:] != positions[:-1])
    )

    left_extension, right_extension = np.full((2, len(seeds)), -1)
    for left in range(winnower.slack + 1):
        right = winnower.slack - left
        candidates = np.flatnonzero(
            is_distinct & (left_lengths >= left) & (right_lengths >= right)
        )
        _, window_codes = distinct(
            chained(left_hashes[left][candidates], right_hashes[right][candidates])
        )
        matched = candidates[~is_first_occurrence(window_codes)]
        left_extension[matched] = left
        right_extension[matched] = np.maximum(right_extension[matched], right)
    has_match = left_extension >= 0
    start = positions - left_extension
    end = positions + winnower.anchor_words + right_extension
    return ids[has_match], variants[has_match], start[has_match], end[has_match]


def _expand_seed_context(
    seeds: pa.RecordBatch, side: str, max_length: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each seed's context length and prefix hashes on one side. The hashes stay equal while seeds match."""
    context, bounds = from_lists(seeds[side])
    lengths = np.diff(bounds)
    prefix_hashes = [seeds["anchor"].to_numpy().view(np.uint64)]
    for distance in range(max_length):
        active = np.flatnonzero(lengths > distance)
        next_hashes = prefix_hashes[-1].copy()
        next_hashes[active] = chained(
            next_hashes[active], context[bounds[active] + distance].view(np.uint64)
        )
        prefix_hashes.append(next_hashes)
    return lengths, prefix_hashes


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    """Return all windows except the first occurrence of each fingerprint."""
    position_expr = "struct(id, variant, start)"
    earliest_df = windows_df.groupBy("anchor").agg(
        expr(f"min({position_expr}) AS earliest"), expr("count(*) AS count")
    )
    repeated_df = lookup(
        windows_df,
        stage(earliest_df.filter("count > 1")),
        ["anchor"],
        "inner",
        ["id", "start"],
    )
    return repeated_df.filter(f"{position_expr} > earliest")


def _remove_duplicate_spans(batch: pa.RecordBatch) -> Columns:
    """Remove each duplicate span and its trailing whitespace."""
    words = Words(batch["text"])
    span_counts = batch["repeats"].value_lengths().to_numpy()
    doc_indices = row_indices(span_counts)
    bounds = lengths_to_bounds(span_counts)
    spans = batch["repeats"].flatten()
    start, end = (
        spans.field(name).to_numpy() + words.bounds[doc_indices]
        for name in ("start", "end")
    )
    next_word_starts = np.append(words.starts, len(words.texts.bytes))[end]
    byte_lengths = (
        np.minimum(next_word_starts, words.texts.bounds[doc_indices + 1])
        - words.starts[start]
    )
    remaining_bytes = np.delete(
        words.texts.bytes, concat_ranges(words.starts[start], byte_lengths)
    )
    texts = to_binary(
        remaining_bytes, words.texts.bounds - lengths_to_bounds(byte_lengths)[bounds]
    )
    return (
        pc.if_else(batch["text"].is_valid(), texts, None),
        words.counts,
        row_sums(end - start, bounds),
    )
