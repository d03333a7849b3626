"""Tests that models and shards saved by one job can be loaded and used by another."""

import random

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.llm.hmm import HmmLanguageModel, train_hmm
from tallyhouse.llm.language import LanguageFilters, fit_language_filters
from tallyhouse.llm.model_files import save_model
from tallyhouse.llm.quality import QualityRules, fit_quality_rules
from tallyhouse.llm.resharding import Shards
from tallyhouse.sources.scratch import scratch_scope
from tests.llm.corpus import SYLLABLES, documents, generate_text
from tests.support import assert_same_rows, collect_rows

MODELS = {
    "quality": (fit_quality_rules, QualityRules.assess),
    "language": (fit_language_filters, LanguageFilters.identify),
    "hmm": (
        lambda docs: train_hmm(docs, iterations=1, own_symbols=10, max_frequent=20),
        HmmLanguageModel.score,
    ),
}


def generate_corpus(spark, seed: int):
    rng = random.Random(seed)
    return documents(
        spark,
        [
            (n, generate_text(rng, 60, lang), lang)
            for n, lang in enumerate(list(SYLLABLES) * 5)
        ],
    )


@pytest.mark.parametrize("name", MODELS)
def test_loaded_model_matches_fitted_model_on_new_documents(spark, tmp_path, name):
    fit, predict = MODELS[name]
    with scratch_scope(spark):
        model = fit(generate_corpus(spark, 1))
        expected = collect_rows(predict(model, generate_corpus(spark, 2)))
        model.save(spark, tmp_path)
    loaded = type(model).load(spark, tmp_path)
    assert_same_rows(predict(loaded, generate_corpus(spark, 2)), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        loaded.save(spark, tmp_path)


def test_load_rejects_wrong_or_missing_model(spark, tmp_path):
    save_model(spark, tmp_path / "other", "something else", {})
    for directory in ("other", "absent"):
        with pytest.raises(ValueError, match="no saved language filters"):
            LanguageFilters.load(spark, tmp_path / directory)


def test_saved_shards_can_be_read_and_resharded_again(spark, tmp_path):
    generate_corpus(spark, 1).write.parquet(str(tmp_path / "table"))
    four_shards, _ = Shards.of_table(spark, str(tmp_path / "table")).reshard(
        4, str(tmp_path / "four")
    )
    four_shards.save(tmp_path / "four.json")
    loaded = Shards.load(spark, tmp_path / "four.json")
    assert loaded == four_shards
    two_shards, _ = loaded.reshard(2, str(tmp_path / "two"))
    assert_same_rows(two_shards.read().drop("shard", "slot"), generate_corpus(spark, 1))
    with pytest.raises(FileExistsError):
        two_shards.save(tmp_path / "four.json")
