"""Classify support tickets by the words in their notes."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    expr,
    get,
    lit,
    lower,
    upper,
    when,
)

from tallyhouse.learning.training import ModelRegistry, train_test_split_sql
from tallyhouse.sources.scratch import stage

# The call centre's standard categories.
CATEGORIES = (
    "account_inquiry",
    "loan_question",
    "complaint",
    "fraud_report",
    "card_blocked",
    "transfer_issue",
    "general",
    "technical_support",
)

NUM_TEXT_FEATURES = 1 << 14


def predict_categories(
    tickets: DataFrame, registry: ModelRegistry, test_start_date: str = "2024-01-01"
) -> DataFrame:
    """Predict a standard category for every ticket using naive Bayes on the full text of its notes.

    Saves the model, predicts with the saved copy, and records its accuracy on the test period.
    """
    categories = lit(list(CATEGORIES))
    labelled = tickets.withColumn(
        "label", when(array_contains(categories, col("category")), col("category"))
    )
    examples = stage(
        labelled.select(
            "ticket_id",
            expr(
                train_test_split_sql(
                    f"CAST(created_at AS DATE) >= DATE '{test_start_date}'"
                )
            ),
            "label",
            (array_position(categories, col("label")) - 1.0).alias("target"),
            lower(upper("notes")).alias("text"),
        )
    )
    pipeline = Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="text",
                outputCol="words",
                pattern=r"\p{L}+",
                gaps=False,
                toLowercase=False,
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=NUM_TEXT_FEATURES
            ),
            NaiveBayes(labelCol="target", weightCol="weight", smoothing=0.1),
        ]
    )
    model_path = registry.saved_model(
        "ticket_category", pipeline, examples, "ticket_id", len(CATEGORIES)
    )
    predictions = (
        PipelineModel.load(model_path)
        .transform(examples)
        .select(
            "ticket_id",
            "split",
            "label",
            get(categories, col("prediction").cast("int")).alias("predicted"),
        )
    )
    accuracy = predictions.filter("split = 'test'").selectExpr(
        "'predicted' AS scorer",
        "'accuracy' AS metric",
        "avg(int(predicted = label)) AS value",
        "count(*) AS test_rows",
    )
    registry.report_quality("ticket_category", model_path, accuracy)
    return predictions
