"""Filter documents using count-based heuristics and per-language perplexity bounds.

Very high perplexity under the language's n-gram model indicates noise, while very low perplexity indicates
boilerplate or a repeated pattern. Each language therefore has both an upper and a lower perplexity bound.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, percentile, regexp_count

from tallyhouse.llm.copies import copy_weights, deduplicate_with_weights, text_digest
from tallyhouse.llm.documents import unwrap_rows, wrap_rows
from tallyhouse.llm.kernels.arrays import GOLDEN_GAMMA, row_counts, row_sums, run_bounds
from tallyhouse.llm.kernels.text import Words
from tallyhouse.llm.kneser_ney import KneserNey, fit_kneser_ney, language_key
from tallyhouse.llm.model_files import load_model, save_model
from tallyhouse.llm.tasks import Columns, workspace
from tallyhouse.sources.scratch import stage

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# Minimum bytes per symbol or exclamation mark for a text to count as prose.
BYTES_PER_MARK = 50

# Bits per byte is noisier for texts shorter than this, so their margin scales with sqrt(STEADY_BYTES / length).
STEADY_BYTES = 1500

# Minimum interquartile range (IQR) in bits per byte, so a few similar texts cannot collapse the accepted range.
MIN_SPREAD = 0.03

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, perplexity double, min_perplexity double, max_perplexity double
"""


@dataclass(frozen=True)
class QualityRules:
    """A quality filter based on an n-gram model and each language's lower and upper quartiles of bits per byte.

    The accepted range extends ``fence`` times the interquartile range beyond each quartile.
    """

    model: KneserNey
    quartiles: dict[str, list[float]]
    fence: float = 5.0
    min_words: int = 20
    max_repeat_percent: int = 30

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics, computed over the full text, and pass/fail flags to each row.

        ``word_chars`` counts the code points in words and ``n_symbols`` counts the characters in ``SYMBOLS``.
        ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
        in 8-word windows that occur more than once in the text. ``base_failed`` flags rows with too few words or
        too many repeated words. ``kept`` flags the remaining rows whose ``perplexity`` is between
        ``min_perplexity`` and ``max_perplexity``, inclusive.

        Null text is treated as empty and fails. Null and empty ``lang`` are treated as the same language, and
        languages not seen during fitting have no bounds. Rows are evaluated independently, so ids may be null or
        duplicated. Empty input produces empty output. Other columns pass through unless an output column has the
        same name.
        """
        assessed_df = self._judged(docs)
        return unwrap_rows(assessed_df, *assessed_df.columns[2:])

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass :meth:`assess`, unchanged."""
        return unwrap_rows(self._judged(docs).filter("kept"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, quartiles and thresholds to a new folder so the same rules can be applied to later data."""
        self.model.save(spark, f"{folder}/ngrams")
        settings = {
            name: value for name, value in vars(self).items() if name != "model"
        }
        save_model(spark, folder, "quality rules", settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityRules":
        settings, _ = load_model(spark, folder, "quality rules")
        return cls(KneserNey.load(spark, f"{folder}/ngrams"), **settings)

    def _judged(self, docs: DataFrame) -> DataFrame:
        # Drop the model from the closure: it may hold a DataFrame, which cannot be serialized to executors.
        assess_batch = replace(self, model=None)._judge
        return self.model.map_scored(
            wrap_rows(docs, language_key()),
            assess_batch,
            _METRICS_SCHEMA,
            keep=["row", "text"],
        )

    def _judge(self, batch: pa.RecordBatch, bits_per_byte: np.ndarray) -> Columns:
        words = Words(batch["text"])
        repeat_counts = _count_repeated_words(words)
        base_failed = (words.counts < self.min_words) | (
            100 * repeat_counts > self.max_repeat_percent * words.counts
        )
        min_bits, max_bits = self._bands(
            batch["lang"].to_pylist(), np.diff(words.texts.bounds)
        )
        passed = (
            ~base_failed & (min_bits <= bits_per_byte) & (bits_per_byte <= max_bits)
        )
        counts = (
            words.counts,
            _count_word_chars(words),
            _count_symbols(words),
            _count_duplicate_lines(batch["text"]),
            repeat_counts,
        )
        return *counts, base_failed, passed, 2**bits_per_byte, 2**min_bits, 2**max_bits

    def _bands(
        self, langs: list[str], byte_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        q1, q3 = np.array(
            [self.quartiles.get(lang, (-np.inf, np.inf)) for lang in langs]
        ).T
        length_factor = np.sqrt(np.maximum(STEADY_BYTES / (byte_lengths + 1), 1))
        margin = self.fence * np.maximum(q3 - q1, MIN_SPREAD) * length_factor
        return q1 - margin, q3 + margin


def fit_quality_rules(
    docs: DataFrame, model: KneserNey | None = None, **thresholds
) -> QualityRules:
    """Fit per-language perplexity bounds on all of ``docs``.

    If no ``model`` trained on trusted text is given, one is trained on the documents with low symbol density.
    A model trained on the corpus's common kinds of junk would assign them low perplexity.

    For both the model and the quartiles, exact duplicates count once and near-duplicates share the weight of one
    text. Otherwise a large duplicate cluster would be memorized, dominate a quartile and widen the bounds enough
    to admit junk.
    """
    texts_df = docs.select(language_key(), col("text").cast("string")).select(
        "*", text_digest()
    )
    weights = copy_weights(texts_df)
    symbol_count = regexp_count("text", lit(f"[!{SYMBOLS.decode()}]"))
    prose_df = texts_df.filter(symbol_count * BYTES_PER_MARK <= octet_length("text"))
    model = model or fit_kneser_ney(
        deduplicate_with_weights(prose_df, weights), weight="weight"
    )

    # Rounding limits the exact percentile's state to a few thousand distinct values per language.
    def round_scores(_: pa.RecordBatch, bits_per_byte: np.ndarray) -> Columns:
        return [bits_per_byte.round(3)]

    with workspace(docs.sparkSession):
        scored_df = model.map_scored(
            texts_df.filter("text != ''"),
            round_scores,
            "bits double",
            keep=["lang", "digest"],
        )
        by_language = deduplicate_with_weights(stage(scored_df), weights).groupBy(
            "lang"
        )
        quartiles = by_language.agg(
            percentile("bits", [0.25, 0.75], col("weight"))
        ).collect()
    return QualityRules(model, dict(quartiles), **thresholds)


def _count_word_chars(words: Words) -> np.ndarray:
    continuation_bytes = row_counts(
        words.texts.bytes & 0xC0 == 0x80, words.texts.bounds
    )
    return row_sums(words.ends - words.starts, words.bounds) - continuation_bytes


def _count_symbols(words: Words) -> np.ndarray:
    return row_counts(
        np.logical_or.reduce([words.texts.bytes == symbol for symbol in SYMBOLS]),
        words.texts.bounds,
    )


def _count_duplicate_lines(texts: pa.Array) -> list[int]:
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    non_blank_lines = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return [len(lines) - len(set(lines)) for lines in non_blank_lines]


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = (
        words.window_hashes(REPEAT_WINDOW)[starts]
        + words.text_of[starts].astype(np.uint64) * GOLDEN_GAMMA
    )
    order = np.argsort(window_hashes)
    occurrences = np.diff(run_bounds(window_hashes[order]))
    repeat_starts = starts[order[np.repeat(occurrences > 1, occurrences)]]
    return row_counts(
        words.covered(repeat_starts, repeat_starts + REPEAT_WINDOW), words.bounds
    )
