"""Train, save, apply and evaluate classifiers."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.store import TableStore

# The table that records each model's saved path and test metrics.
MODEL_QUALITY = "model_quality"

NUM_HASHED_FEATURES = 1 << 13
MAX_ITERATIONS = 30

# The L2 penalty is this value divided by the training set size, so regularisation weakens as the data grows.
PRIOR_STRENGTH = 10

# Round scores to remove floating-point noise caused by task completion order.
SCORE_PLACES = 6


def train_test_split_sql(test_condition: str) -> str:
    """Build the SQL for ``split``: labelled rows are 'test' if they match the condition and 'train' otherwise."""
    return f"CASE WHEN label IS NULL THEN 'unlabelled' WHEN {test_condition} THEN 'test' ELSE 'train' END AS split"


class ModelRegistry:
    """A directory of saved models, with a quality table that tracks the current version of each.

    With ``retrain=False``, training is skipped and the current models are used for scoring.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, retrain: bool = True
    ):
        self._store = TableStore(spark, folder)
        self._retrain = retrain

    def saved_model(
        self,
        name: str,
        pipeline: Pipeline,
        examples: DataFrame,
        key_col: str,
        classes: int,
    ) -> str:
        """Return the path of the model to score with. If retraining, fit ``target`` on the train split and save it.

        One featureless placeholder example with negligible weight is added per class, so the model includes
        every class and predicts uniform probabilities when the training set is empty.
        """
        if not self._retrain:
            return self._current_path(name)
        placeholders = examples.sparkSession.range(classes).selectExpr(
            "CAST(id AS DOUBLE) AS target", "0.001D AS weight"
        )
        train_split = examples.filter("split = 'train'").withColumn("weight", lit(1.0))
        training_data = (
            union_all([train_split, placeholders])
            .fillna("")
            .repartition(key_col)
            .sortWithinPartitions(key_col, "target")
        )
        model_path = f"{self._store.folder}/models/{name}/{uuid.uuid4().hex}"
        pipeline.fit(training_data).save(model_path)
        return model_path

    def report_quality(self, name: str, model_path: str, metrics: DataFrame) -> None:
        """Register the saved model as the current version and record its ``(scorer, metric, value, test_rows)``."""
        report = metrics.select(
            lit(name).alias("model"), lit(model_path).alias("model_path"), "*"
        )
        with self._store.transaction() as transaction:
            transaction.replace_part(MODEL_QUALITY, name, report)

    def _current_path(self, name: str) -> str:
        current = (
            self._store.snapshot()[MODEL_QUALITY].filter(col("model") == name).first()
        )
        if current is None:
            raise KeyError(f"{self._store.folder} has no {name} model")
        return current.model_path


def area_under_roc(df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    """Compute the ROC AUC of each score column against ``label``, counting ties as half.

    Uses a score histogram that stays distributed across tasks regardless of the number of distinct scores.
    The AUC is null unless both classes are present.
    """
    scores = df.unpivot(
        "label",
        [col(name).cast("double").alias(name) for name in score_cols],
        "scorer",
        "level",
    )
    all_scorers = df.sparkSession.range(1).select(
        explode(lit(list(score_cols))).alias("scorer")
    )
    histogram = (
        union_all([scores, all_scorers])
        .groupBy("scorer", "level")
        .agg(
            expr("CAST(count_if(label) AS DOUBLE) AS positives"),
            expr("CAST(count_if(NOT label) AS DOUBLE) AS negatives"),
        )
    )
    window = BlockedWindow(["scorer"], ["level"])
    cumulative = window.with_running_total(
        window.split(histogram), col("negatives"), "so_far", "all_negatives"
    )
    return (
        cumulative.withColumn("beaten", expr("so_far - negatives / 2"))
        .groupBy("scorer")
        .agg(
            expr("'area_under_roc' AS metric"),
            expr(
                "try_divide(sum(positives * beaten), sum(positives) * sum(negatives)) AS value"
            ),
            expr("CAST(sum(positives + negatives) AS BIGINT) AS test_rows"),
        )
    )


def learn_probability(
    name: str,
    df: DataFrame,
    key_col: str,
    features: Mapping[str, str],
    baseline: str,
    registry: ModelRegistry,
) -> DataFrame:
    """Score every row with the probability that ``label`` is true, using logistic regression on the train split.

    ``features`` maps names to SQL expressions. String features are categorical, with nulls as a category too.
    Numeric features should have roughly unit scale, and their nulls are ignored. Saves the model, scores with
    the saved copy, and records its test metrics alongside those of the ``baseline`` expression.
    """
    feature_cols = [f"feature_{feature}" for feature in features]
    feature_exprs = (
        f"{expression} AS {column}"
        for column, expression in zip(feature_cols, features.values())
    )
    outcome_exprs = (
        "split",
        "label",
        "double(label) AS target",
        f"round(double({baseline}), {SCORE_PLACES}) AS baseline",
    )
    examples = stage(
        df.selectExpr(key_col, *outcome_exprs, *feature_exprs).fillna("", feature_cols)
    )
    regression = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=PRIOR_STRENGTH / max(examples.filter("split = 'train'").count(), 1),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    pipeline = Pipeline(stages=[hasher, regression])
    model_path = registry.saved_model(name, pipeline, examples, key_col, classes=2)
    score = F.round(vector_to_array(col("probability"))[1], SCORE_PLACES)
    scored = (
        PipelineModel.load(model_path).transform(examples).withColumn("score", score)
    )
    registry.report_quality(
        name,
        model_path,
        area_under_roc(scored.filter("split = 'test'"), ["score", "baseline"]),
    )
    return scored.select(key_col, "split", "label", "score")
