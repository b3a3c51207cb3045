"""Logistic regression forecast of the probability that a station's daily mean exceeds its limit the next day."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from airledger.functions.literals import double
from airledger.functions.numbers import exceeds_limit, signed_log
from airledger.models.saved import load_model, save_model
from airledger.operators.grouping import STATION_DAY_KEYS, aggregate
from airledger.session import checkpoint
from airledger.sources.store import save_table

FIRST_TEST_YEAR = 2023
_EVENING_HOUR = 18


def build_daily_examples(
    readings: DataFrame, measure: str, threshold: float
) -> DataFrame:
    """Build the ``exceeded`` label and ``predictors`` for each station-day with data on that day and the day before.

    All predictors are available by midnight: the previous day's mean, its evening mean, and the station's running mean.
    """
    days = aggregate(
        readings.filter(f"{measure} IS NOT NULL"),
        STATION_DAY_KEYS,
        f"avg({measure}) AS mean",
        f"coalesce(avg(if(hour(ts) >= {_EVENING_HOUR}, {measure}, NULL)), avg({measure})) AS evening",
    )
    window_spec = "PARTITION BY station_id ORDER BY date"
    predictors = (
        f"lag({signed_log('mean')}) OVER ({window_spec})",
        f"lag({signed_log('evening')}) OVER ({window_spec})",
        f"avg({signed_log('mean')}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    examples = days.selectExpr(
        "station_id",
        "date",
        f"{exceeds_limit('mean', double(threshold))} AS exceeded",
        f"array({', '.join(predictors)}) AS predictors",
        f"lag(date) OVER ({window_spec}) = date - 1 AS follows",
    )
    return examples.filter("follows").drop("follows")


def _count_outcomes(examples: DataFrame) -> tuple[int, int]:
    """Return the counts of positive (exceeded) and negative examples."""
    return tuple(
        examples.selectExpr("count_if(exceeded)", "count_if(NOT exceeded)").first()
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("predictors"))


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit the model to examples from `build_daily_examples`, which must include both classes."""
    labelled = _with_features(examples).selectExpr(
        "features", "double(exceeded) AS label"
    )
    return LogisticRegression(regParam=0.01, tol=1e-5).fit(labelled)


def predict(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add the exceedance ``probability`` to examples from `build_daily_examples`."""
    scored = model.transform(_with_features(examples))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def forecast_exceedances(
    readings: DataFrame,
    measure: str,
    threshold: float,
    output_path: str,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Train on years before ``first_test_year``, forecast the rest, and write ``model``, ``forecasts`` and ``quality``.

    If either class is missing from the training set, no model is fitted and every day gets the smoothed base rate.
    """
    spark = readings.sparkSession
    examples = checkpoint(build_daily_examples(readings, measure, threshold))
    is_train = f"year(date) < {int(first_test_year)}"
    train_df = examples.filter(is_train)
    test_df = examples.filter(f"NOT {is_train}")
    n_positive, n_negative = _count_outcomes(train_df)
    if n_positive and n_negative:
        save_model(spark, train(train_df), f"{output_path}/model")
        scored = predict(
            test_df, load_model(spark, LogisticRegressionModel, f"{output_path}/model")
        )
    else:
        scored = test_df.selectExpr(
            "*",
            f"{double((n_positive + 1) / (n_positive + n_negative + 2))} AS probability",
        )
    forecasts = save_table(scored.drop("predictors"), f"{output_path}/forecasts")

    labelled = forecasts.selectExpr("probability", "double(exceeded) AS label")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    area_under_roc = (
        evaluator.evaluate(labelled) if all(_count_outcomes(forecasts)) else None
    )
    metrics = labelled.selectExpr(
        "count(*) AS n_cases",
        "count_if(label = 1) AS n_exceeded",
        f"{double(area_under_roc)} AS area_under_roc",
        "avg(pow(probability - label, 2)) AS brier_score",
    )
    save_table(metrics, f"{output_path}/quality")
    return forecasts
