"""Per-language, byte-level n-gram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams of every text and derives the continuation counts, discounts and backoff weights.
The model is stored as two sorted arrays of hashes with their values, which tasks query by binary search. It
predicts bytes rather than words, so it needs no tokenizer and has no out-of-vocabulary words.

If there are too many n-grams to send to every task, the most frequent stay in memory and the rest are looked up
with a join, so every probability is exact.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tallyhouse.llm.copies import FULL_WEIGHT, text_digest
from tallyhouse.llm.counting import (
    frequency_cutoffs,
    label_totals,
    iter_partial_counts,
    with_label_values,
)
from tallyhouse.llm.kernels.arrays import (
    lengths_to_bounds,
    chained,
    distinct,
    find,
    row_counts,
    row_sums,
    mix64,
    to_lists,
)
from tallyhouse.llm.kernels.text import byte_ngrams
from tallyhouse.llm.model_files import load_model, save_model
from tallyhouse.llm.tasks import (
    Columns,
    map_partitions,
    map_slices,
    slice_batch,
    create_small_dataframe,
    step,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.lookup import lookup
from tallyhouse.sources.scratch import stage

_CONTEXT = "ngram & (shiftleft(1L, int(8 * length - 8)) - 1)"


def language_key() -> Column:
    """Return ``lang`` as a string key, treating null and empty as a single separate language."""
    return expr("coalesce(string(lang), '') AS lang")


class NgramHashTable:
    """Lookup table from n-gram hash to value, sorted by hash."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float):
        self._hashes, first_idx = np.unique(hashes, return_index=True)
        self._values = np.append(values[first_idx], default)

    def __len__(self) -> int:
        return len(self._hashes)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self._values[find(self._hashes, hashes)]

    def entries(self) -> np.ndarray:
        return np.rec.fromarrays([self._hashes, self._values[:-1]], names="hash, value")


def _hashes(language_id, length, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and context hashes for a language's n-grams of ``length`` bytes."""
    seed = mix64(np.atleast_1d(language_id * 8 + length))
    contexts = ngrams & ((1 << 8 * (length - 1)) - 1)
    return chained(seed, ngrams.view(np.uint64)), chained(
        seed, contexts.view(np.uint64)
    )


@dataclass(frozen=True)
class KneserNey:
    """P(byte | context) = shares[context + byte] + backoffs[context] * P(byte | shorter context).

    ``table`` holds ``(lang, length, ngram, share, backoff)`` for every n-gram, or is None if they all fit in memory.
    """

    order: int
    languages: list[str]
    shares: NgramHashTable
    backoffs: NgramHashTable
    table: DataFrame | None = None

    def probabilities(self, lang: str, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last byte given its context, or 1/256 for an unknown language."""
        if self.table is None:
            return self._held_probabilities(lang, ngrams)
        records = ((lang, ngram) for ngram in set(ngrams.tolist()))
        queries = create_small_dataframe(
            self.table.sparkSession, records, "lang string, ngram long"
        )
        probability_by_ngram = dict(
            self._joined_probabilities(queries).drop("lang").collect()
        )
        return np.array([probability_by_ngram[ngram] for ngram in ngrams.tolist()])

    def map_scored(
        self,
        df: DataFrame,
        transform: Callable[[pa.RecordBatch, np.ndarray], Columns],
        schema: str,
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``map_slices`` on rows with ``lang`` and ``text``, also passing their bits per byte to ``transform``.

        Bits per byte is the base-2 logarithm of the full text's perplexity. The end of the text counts as a byte.
        """
        in_memory_model = replace(self, table=None)
        has_rare = self.table is not None
        if has_rare:
            df = df.withColumn("digest", text_digest())
            rare_bits = self._rare_bits(df.select("digest", "lang", "text"))
            df = lookup(
                df, rare_bits, ["digest"], row_id=["spark_partition_id()"]
            ).fillna(0.0, "rare_bits")

        def score_batch(batch: pa.RecordBatch) -> Columns:
            bits = (
                batch["rare_bits"].to_numpy().copy()
                if has_rare
                else np.zeros(len(batch))
            )
            for lang in batch["lang"].unique().to_pylist():
                lang_mask = pc.equal(batch["lang"], lang).to_numpy(zero_copy_only=False)
                ngrams, bounds = byte_ngrams(
                    batch["text"].filter(lang_mask), in_memory_model.order
                )
                ngrams, inverse = distinct(ngrams)
                surprisal = -np.log2(in_memory_model._held_probabilities(lang, ngrams))
                if has_rare:
                    surprisal[in_memory_model._lacks(lang, ngrams)] = 0
                bits[lang_mask] = (
                    bits[lang_mask] + row_sums(surprisal[inverse], bounds)
                ) / np.diff(bounds)
            return transform(batch, bits)

        return map_slices(df, score_batch, schema, keep)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. The n-gram table is written as Parquet, so it outlives the application."""
        if self.table is not None:
            self.table.write.parquet(f"{path}/table")
        settings = {
            "order": self.order,
            "languages": self.languages,
            "has_table": self.table is not None,
        }
        arrays = {"shares": self.shares.entries(), "backoffs": self.backoffs.entries()}
        save_model(spark, path, "Kneser-Ney model", settings, **arrays)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KneserNey":
        settings, arrays = load_model(spark, path, "Kneser-Ney model")
        shares, backoffs = (
            (arrays[name]["hash"], arrays[name]["value"])
            for name in ("shares", "backoffs")
        )
        table = (
            spark.read.parquet(f"{path}/table")
            if settings.pop("has_table", False)
            else None
        )
        return cls(
            **settings,
            shares=NgramHashTable(*shares, 0.0),
            backoffs=NgramHashTable(*backoffs, 1.0),
            table=table,
        )

    def _number(self, lang: str) -> int:
        return self.languages.index(lang) if lang in self.languages else -1

    def _lacks(self, lang: str, ngrams: np.ndarray) -> np.ndarray:
        """Return a mask of the n-grams that are not in memory.

        The suffixes of an in-memory n-gram are at least as frequent, so they are in memory too.
        """
        return self.shares[_hashes(self._number(lang), self.order, ngrams)[0]] == 0

    def _held_probabilities(self, lang: str, ngrams: np.ndarray) -> np.ndarray:
        language_id = self._number(lang)
        probabilities = np.full(len(ngrams), 1 / 256)
        for length in range(1, self.order + 1):
            suffixes, inverse = distinct(ngrams >> 8 * (self.order - length))
            ngram_hashes, context_hashes = _hashes(language_id, length, suffixes)
            probabilities = (
                self.shares[ngram_hashes][inverse]
                + self.backoffs[context_hashes][inverse] * probabilities
            )
        return probabilities

    def _joined_probabilities(self, queries: DataFrame) -> DataFrame:
        """Add a ``probability`` column to distinct ``(lang, ngram)`` rows by joining the n-gram table."""
        exploded = queries.selectExpr(
            "lang", "ngram AS whole", f"explode(sequence(1L, {self.order}L)) AS length"
        )
        suffix = expr(f"shiftright(whole, int(8 * ({self.order} - length)))")
        suffixes = exploded.withColumn("ngram", suffix).withColumn(
            "context", expr(_CONTEXT)
        )
        shares = self.table.select("lang", "length", "ngram", "share")
        backoffs = self.table.selectExpr(
            "lang", "length", f"{_CONTEXT} AS context", "backoff"
        ).distinct()
        levels = lookup(suffixes, shares, ["lang", "length", "ngram"], row_id=["whole"])
        levels = lookup(
            levels, backoffs, ["lang", "length", "context"], row_id=["whole"]
        )
        level = "struct(length, coalesce(share, 0D) AS share, coalesce(backoff, 1D) AS backoff)"
        interpolated = f"aggregate(sort_array(collect_list({level})), 1D / 256, (p, n) -> n.share + n.backoff * p)"
        return levels.groupBy("lang", expr("whole AS ngram")).agg(
            expr(f"{interpolated} AS probability")
        )

    @step
    def _rare_bits(self, texts: DataFrame) -> DataFrame:
        """Return ``(digest, rare_bits)``: each distinct text's total surprisal over n-grams that are not in memory."""
        in_memory_model = replace(self, table=None)

        def extract_rare_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for lang, lang_batch in (
                pair for batch in batches for pair in _split_batch(batch, "lang")
            ):
                for part in slice_batch(lang_batch):
                    ngrams, bounds = byte_ngrams(part["text"], in_memory_model.order)
                    unique_ngrams, inverse = distinct(ngrams)
                    is_rare = in_memory_model._lacks(lang, unique_ngrams)[inverse]
                    yield part["digest"], part["lang"], to_lists(
                        ngrams[is_rare], lengths_to_bounds(row_counts(is_rare, bounds))
                    )

        rare_lists = map_partitions(
            texts, extract_rare_ngrams, "digest long, lang string, rare array<long>"
        )
        rare_lists = stage(
            rare_lists.filter("size(rare) > 0").dropDuplicates(["digest"])
        )
        rare_ngrams = rare_lists.selectExpr("digest", "lang", "explode(rare) AS ngram")
        probabilities = stage(
            self._joined_probabilities(
                stage(rare_ngrams.select("lang", "ngram").distinct())
            )
        )
        scored = lookup(
            rare_ngrams, probabilities, ["lang", "ngram"], "inner", ["digest"]
        )
        return scored.groupBy("digest").agg(
            expr("-sum(log2(probability)) AS rare_bits")
        )


def fit_kneser_ney(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    weight: str | None = None,
) -> KneserNey:
    """Fit a model of ``text`` per ``lang``, optionally weighting rows by the ``weight`` column over ``FULL_WEIGHT``.

    ``max_ngrams`` limits the number of n-grams sent to every task and does not affect the probabilities.
    """
    table = _estimate_probabilities(docs, order, weight)
    languages = list(label_totals(table, "lang", "occurrences"))
    [cutoff] = frequency_cutoffs(table, max_ngrams)
    indexed = with_label_values(
        table, "lang", zip(languages, range(len(languages))), "language long"
    )
    frequent = indexed.filter(col("occurrences") > cutoff).select(
        "language", "length", "ngram", "share", "backoff"
    )
    language_id, length, ngram, share, backoff = (
        column.to_numpy() for column in frequent.toArrow().columns
    )
    ngram_hashes, context_hashes = _hashes(language_id, length, ngram)
    hash_tables = NgramHashTable(ngram_hashes, share, 0.0), NgramHashTable(
        context_hashes, backoff, 1.0
    )
    return KneserNey(
        order, languages, *hash_tables, table.drop("occurrences") if cutoff else None
    )


@step
def _weighted_counts(docs: DataFrame, order: int, weight: str | None) -> DataFrame:
    """Return weighted counts as ``(lang, ngram, occurrences)``.

    Discounts require integer counts, so the counts are rounded, with a minimum of 1.
    """
    if not 1 <= order <= 7:
        raise ValueError("An n-gram must have from 1 to 7 bytes.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        keyed_ngrams = (
            ((lang, doc_weight), byte_ngrams(part["text"], order)[0])
            for batch in batches
            for lang, lang_batch in _split_batch(batch, "lang")
            for doc_weight, weight_batch in _split_batch(lang_batch, "weight")
            for part in slice_batch(weight_batch)
        )
        for (lang, doc_weight), ngrams, occurrences in iter_partial_counts(
            keyed_ngrams
        ):
            yield pa.repeat(lang, len(ngrams)), ngrams, occurrences * doc_weight

    texts = docs.select(
        language_key(),
        col("text").cast("string"),
        expr(f"{weight or FULL_WEIGHT} AS weight"),
    )
    partial_counts = map_partitions(
        texts, count_ngrams, "lang string, ngram long, weight long"
    )
    rounded_count = f"greatest((sum(weight) + {FULL_WEIGHT // 2}) DIV {FULL_WEIGHT}, 1) AS occurrences"
    return partial_counts.groupBy("lang", "ngram").agg(expr(rounded_count))


def _split_batch(
    batch: pa.RecordBatch, by: str
) -> Iterator[tuple[str | int, pa.RecordBatch]]:
    return (
        (value.as_py(), batch.filter(pc.equal(batch[by], value)))
        for value in batch[by].unique()
    )


@step
def _adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return the n-grams of every length with their adjusted counts.

    ``count`` is the number of occurrences for the highest order, and the continuation count (the number of
    distinct preceding bytes) for lower orders.
    """
    levels = [
        counts.selectExpr(
            "lang",
            f"{order}L AS length",
            "ngram",
            "occurrences AS count",
            "occurrences",
        )
    ]
    for _ in range(order - 1):
        suffixes = levels[-1].selectExpr(
            "lang", "length - 1 AS length", "ngram >> 8 AS ngram", "occurrences"
        )
        by_suffix = suffixes.groupBy("lang", "length", "ngram")
        levels.append(
            by_suffix.agg(
                expr("count(*) AS count"), expr("sum(occurrences) AS occurrences")
            )
        )
    return union_all(levels)


def _discounts(ngrams: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 1, 2 and 3+ per language and length, falling back to fixed defaults."""
    count_exprs = (expr(f"count_if(count = {k}) AS n{k}") for k in range(1, 5))
    counts_of_counts = ngrams.groupBy("lang", "length").agg(*count_exprs)
    estimates = [
        f"{k} - {k + 1} * try_divide(n1, n1 + 2 * n2) * try_divide(n{k + 1}, n{k})"
        for k in (1, 2, 3)
    ]
    all_positive = " AND ".join(f"{estimate} > 0" for estimate in estimates)
    discounts = f"if({all_positive}, array({', '.join(estimates)}), array(0.5D, 1D, 1.5D)) AS discounts"
    return counts_of_counts.selectExpr("lang", "length", discounts)


@step
def _estimate_probabilities(
    docs: DataFrame, order: int, weight: str | None
) -> DataFrame:
    ngrams = _adjusted_counts(_weighted_counts(docs, order, weight), order)
    # The broadcast and window partitions stay small: at most 7 discount rows per language and 256 n-grams per context.
    context_window = Window.partitionBy("lang", "length", expr(_CONTEXT))
    discounted_count = expr("count - discounts[int(least(count, 3)) - 1]")
    estimates = ngrams.join(
        broadcast(_discounts(ngrams)), ["lang", "length"]
    ).withColumns(
        {
            "share": discounted_count / F.sum("count").over(context_window),
            "backoff": 1
            - F.sum(discounted_count).over(context_window)
            / F.sum("count").over(context_window),
        }
    )
    return estimates.select(
        "lang", "length", "ngram", "occurrences", "share", "backoff"
    )
