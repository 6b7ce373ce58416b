"""A model of the probability that a stock's price is higher a few weeks after a signal."""

import uuid
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, isnotnull, lit, log, when

from barsieve.functions.numbers import clamp, is_true
from barsieve.functions.periods import utc_midnight
from barsieve.operators.events import OUTCOME_BARS
from barsieve.operators.screening import evaluate_daily_rules
from barsieve.operators.series import BARS
from barsieve.plans.prices import read_stock_prices
from barsieve.profiles import EQUITY
from barsieve.sources.inputs import Locations
from barsieve.sources.outputs import Outputs
from barsieve.sources.scratch import checkpoint_reliably

FEATURES = ("rsi", *EQUITY.daily_rules)
DEFAULT_TRAINING_END = date(2019, 1, 1)

# Keeps the log loss finite when the model assigns zero probability to the true class.
MIN_PROBABILITY = 1e-15


def signal_success_model(
    spark: SparkSession,
    data: Locations,
    output: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Score each signal bar with the probability that the price is higher 20 bars later.

    Trains a logistic regression on the RSI and rule flags, using only outcomes known before
    `training_end`. The `success_model_report` table records the log loss on the training and
    holdout rows, and the path of the saved model.
    """
    outputs = Outputs(spark, output)
    signals = checkpoint_reliably(
        build_labelled_signals(read_stock_prices(spark, data), training_end)
    )
    model_path = outputs.path(f"success_models/{uuid.uuid4().hex}")
    fit_success_model(signals.filter("is_training")).save(model_path)

    predictions = PipelineModel.load(model_path).transform(signals)
    probability = vector_to_array("probability")[1].alias("probability")
    scores = predictions.select("symbol", "ts", "went_up", "is_training", probability)
    report = compute_log_loss(scores).withColumn("model_path", lit(model_path))
    outputs.table("success_model_report").replace(report)
    return scores


def build_labelled_signals(prices: DataFrame, training_end: date) -> DataFrame:
    """Return bars that match a daily rule, with their features and, where known, their label."""
    went_up = BARS.lead("price", OUTCOME_BARS) > col("price")
    known_before_cutoff = is_true(
        BARS.lead("ts", OUTCOME_BARS) < utc_midnight(training_end)
    )
    labels = {
        "went_up": went_up,
        "is_training": went_up.isNotNull() & known_before_cutoff,
    }
    return (
        evaluate_daily_rules(prices.withColumns(labels), EQUITY)
        .filter(greatest(*EQUITY.daily_rules) & isnotnull("rsi"))
        .select("symbol", "ts", *labels, *FEATURES)
    )


def fit_success_model(training_df: DataFrame) -> PipelineModel:
    """Fit the logistic regression. If either class is missing, the model always predicts 0.5.

    Rounding the RSI to two decimals leaves at most 320,000 distinct rows, regardless of input size.
    The solver iterates over those rows, weighted by count, so the bars are scanned only once.
    """
    weighted_samples = checkpoint_reliably(
        training_df.groupBy(
            col("went_up").cast("double").alias("label"),
            F.round("rsi", 2).alias("rsi"),
            *EQUITY.daily_rules,
        ).agg(count("*").alias("weight"))
    )
    (has_both_classes,) = weighted_samples.select(
        F.min("label") < F.max("label")
    ).first()
    if not has_both_classes:
        zero_features = {name: lit(0.0) for name in FEATURES}
        balanced_labels = training_df.sparkSession.range(2).select(
            col("id").cast("double").alias("label")
        )
        weighted_samples = balanced_labels.withColumns(
            {**zero_features, "weight": lit(1)}
        )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(weightCol="weight")]).fit(
        weighted_samples
    )


def compute_log_loss(scores: DataFrame) -> DataFrame:
    """Compute the mean log loss (natural log) of labelled rows, grouped by `is_training`."""
    probability = col("probability")
    true_class_probability = when(col("went_up"), probability).otherwise(
        1 - probability
    )
    loss = -log(clamp(true_class_probability, MIN_PROBABILITY, 1.0))
    return (
        scores.filter(isnotnull("went_up"))
        .groupBy("is_training")
        .agg(count("*").alias("n_rows"), avg(loss).alias("log_loss"))
    )
