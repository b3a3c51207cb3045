"""Imputation of missing hourly PM2.5 readings from PM10, NO2 and weather.

PM2.5 is a varying fraction of PM10, so the model is linear in log space. This also limits the influence of
outliers, and the model trains in a single pass.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.literals import double
from airledger.functions.numbers import clamp, signed_exp, signed_log
from airledger.models.saved import load_model, save_model
from airledger.session import checkpoint
from airledger.sources.store import save_table

FIRST_TEST_YEAR = 2023

# Features that a station may not report, clamped to their plausible range.
_OPTIONAL_FEATURES = {
    "air_temp": clamp("air_temp", -20, 55),
    "humidity": clamp("humidity", 0, 100),
    "wind_speed": signed_log(clamp("wind_speed", 0, 60)),
    "no2": signed_log(clamp("no2", 0, 2000)),
}
MEASURES = ("pm2_5", "pm10", *_OPTIONAL_FEATURES)


def _with_features(df: DataFrame) -> DataFrame:
    features = [signed_log("pm10")]
    for name, expr in _OPTIONAL_FEATURES.items():
        # A missing-value indicator lets the model learn the best fill value for each feature.
        features += [f"coalesce({expr}, 0D)", f"double({name} IS NULL)"]
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(features)})"))
    )


def train(readings: DataFrame) -> LinearRegressionModel:
    """Fit the model to readings that have both pm2_5 and pm10."""
    labelled = _with_features(readings).selectExpr(
        "features", f"{signed_log('pm2_5')} AS label"
    )
    return LinearRegression(solver="normal", regParam=1e-4).fit(labelled)


def estimate(readings: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add the pm2_5 ``estimate`` to readings that have pm10."""
    scored = model.transform(_with_features(readings))
    return scored.selectExpr(
        *readings.columns, f"{signed_exp('prediction')} AS estimate"
    )


def fill_gaps(
    readings: DataFrame, output_path: str, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Train on years before ``first_test_year``, then estimate pm2_5 where it is missing and for the test years.

    Writes ``model``, ``estimates`` and ``quality``, which compares the mean absolute test error with a baseline that
    always predicts the training mean. Readings need ``file_id`` and ``line_no``; duplicate rows are removed.
    """
    spark = readings.sparkSession
    role = f"CASE WHEN pm2_5 IS NULL THEN 'fill' WHEN year(ts) < {int(first_test_year)} THEN 'train' ELSE 'test' END"
    examples = checkpoint(
        readings.filter("pm10 IS NOT NULL")
        .distinct()
        .selectExpr("*", f"{role} AS role")
    )
    train_df = examples.filter("role = 'train'")
    inference_df = examples.filter("role != 'train'")
    baseline = train_df.selectExpr("avg(pm2_5)").first()[0]
    if baseline is None:
        scored = inference_df.selectExpr("*", f"{double(None)} AS estimate")
    else:
        save_model(spark, train(train_df), f"{output_path}/model")
        scored = estimate(
            inference_df,
            load_model(spark, LinearRegressionModel, f"{output_path}/model"),
        )
    estimates = save_table(
        scored.selectExpr(
            "file_id",
            "line_no",
            "station_id",
            "ts",
            "role",
            "pm2_5 AS observed",
            "estimate",
        ),
        f"{output_path}/estimates",
    )
    metrics = estimates.filter("role = 'test'").selectExpr(
        "count(*) AS n_test",
        "avg(abs(observed - estimate)) AS test_error",
        f"avg(abs(observed - {double(baseline)})) AS baseline_error",
    )
    save_table(metrics, f"{output_path}/quality")
    return estimates
