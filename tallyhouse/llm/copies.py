"""Downweight duplicates so that a group of any size has about the same total weight as one text.

Exact duplicates within a language count once. Each distinct text gets a MinHash signature over its word shingles,
and has weight 1/n if most of its MinHash values each occur in n distinct texts. Edits and boilerplate that affect
fewer than half of the values therefore have no effect. The group size n is an estimate, but it only determines a
weight, and weights are never zero.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, explode, expr

from tallyhouse.llm.kernels.arrays import lengths_to_bounds, mix64, to_lists
from tallyhouse.llm.kernels.text import Words
from tallyhouse.llm.tasks import Columns, map_slices, step
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

# The weight of a text with no duplicates. Weights are integers, so their sums do not depend on summation order.
FULL_WEIGHT = 1 << 20

SHINGLE_WORDS = 5
NUM_MINHASHES = 15

_MULTIPLIERS = mix64(np.arange(1, NUM_MINHASHES + 1)) | np.uint64(1)

# A digest's position in a Bloom filter of at most 2**19 words: a word index and two bits within that word.
_BLOOM_WORD_INDEX = "shiftrightunsigned(digest, 45)"
_BLOOM_BIT_MASK = (
    "(shiftleft(1L, int(digest & 63)) | shiftleft(1L, int(shiftright(digest, 6) & 63)))"
)


def text_digest() -> Column:
    """Return ``digest``, a hash of ``lang`` and ``text``. Null text is treated as empty."""
    return expr("xxhash64(lang, coalesce(text, '')) AS digest")


@step
def copy_weights(texts: DataFrame) -> DataFrame:
    """Return ``(digest, weight)`` for each distinct ``(lang, text)`` that has exact or near duplicates."""
    signatures = map_slices(
        texts.select("lang", "text", text_digest()),
        _minhash_signatures,
        "marks array<long>",
        ["digest", "lang"],
    )
    by_text = signatures.groupBy("digest", "lang")
    distinct_texts = stage(
        by_text.agg(expr("first(marks) AS marks"), expr("count(*) AS copies"))
    )
    minhashes = distinct_texts.withColumn("mark", explode("marks")).selectExpr(
        "digest", "xxhash64(lang, mark) AS mark"
    )
    shared_hashes = stage(minhashes.groupBy("mark").count().filter("count > 1"))
    median_count = expr(
        f"get(sort_array(collect_list(count), false), {NUM_MINHASHES // 2}) AS alike"
    )
    group_sizes = (
        lookup(minhashes, shared_hashes, ["mark"], "inner", ["digest"])
        .groupBy("digest")
        .agg(median_count)
    )
    duplicates = distinct_texts.join(group_sizes, "digest", "left").filter(
        "copies > 1 OR alike > 1"
    )
    return duplicates.selectExpr(
        "digest", f"greatest({FULL_WEIGHT} DIV coalesce(alike, 1), 1) AS weight"
    )


def deduplicate_with_weights(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Deduplicate rows by ``digest`` and add their ``weight``.

    Only rows that match a Bloom filter built from ``weights`` are shuffled. False positives keep their full weight.
    """
    bloom_filter = weights.groupBy(expr(f"{_BLOOM_WORD_INDEX} AS _word")).agg(
        expr(f"bit_or({_BLOOM_BIT_MASK}) AS _set")
    )
    probed = df.withColumn("_word", expr(_BLOOM_WORD_INDEX)).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = expr(f"(_set & {_BLOOM_BIT_MASK}) <=> {_BLOOM_BIT_MASK}")
    deduplicated = (
        probed.filter(is_candidate)
        .select(df.columns)
        .dropDuplicates(["digest"])
        .join(weights, "digest", "left")
    )
    unique_rows = probed.filter(~is_candidate).select(df.columns)
    return deduplicated.unionByName(unique_rows, allowMissingColumns=True).fillna(
        FULL_WEIGHT, "weight"
    )


def _minhash_signatures(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"], fold_case=True)
    shingles = words.window_hashes(SHINGLE_WORDS)[words.window_starts(SHINGLE_WORDS)]
    counts = np.maximum(words.counts - SHINGLE_WORDS + 1, 0)
    starts = lengths_to_bounds(counts)[:-1][counts > 0]
    minhashes = [
        np.minimum.reduceat(shingles * multiplier, starts)
        for multiplier in _MULTIPLIERS
    ]
    return [
        to_lists(
            np.stack(minhashes, axis=1).ravel().view(np.int64),
            lengths_to_bounds(NUM_MINHASHES * (counts > 0)),
        )
    ]
