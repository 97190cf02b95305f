"""Linear regression forecast of a security's next weight from its rolling statistics."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weightbook.plans.refine import FRAME_ROWS, STATISTIC_COLUMNS, add_statistics_over
from weightbook.plans.series import daily_window, daily_series
from weightbook.workspace import materialize

FEATURES = ("part", *STATISTIC_COLUMNS)


def build_examples(raw_df: DataFrame) -> DataFrame:
    """Build labelled examples with ``FEATURES``, ``target_date`` and ``actual``.

    Only days with a full window frame and a subsequent observation are included.
    """
    daily_df = daily_series(raw_df, "part").withColumns(
        {
            "target_date": F.lead("reference_date").over(daily_window()),
            "actual": F.lead("part").over(daily_window()),
            "place": F.row_number().over(daily_window()),
        }
    )
    return (
        add_statistics_over(daily_df, daily_window())
        .filter((F.col("place") >= FRAME_ROWS) & F.col("actual").isNotNull())
        .select("code", *FEATURES, "target_date", "actual")
    )


def train(train_df: DataFrame, model_path: str) -> None:
    """Fit and save one ordinary least squares model for all securities, in a single pass."""
    regression = LinearRegression(
        labelCol="actual", predictionCol="predicted", solver="normal"
    )
    regression.fit(_assemble_features(train_df)).save(model_path)


def predict(df: DataFrame, model_path: str) -> DataFrame:
    """Load the saved model and add its forecast as ``predicted``."""
    return (
        LinearRegressionModel.load(model_path)
        .transform(_assemble_features(df))
        .drop("features")
    )


def backtest(raw_df: DataFrame, split_date: date, model_path: str) -> DataFrame:
    """Train on target dates before ``split_date`` and forecast the rest.

    Predictions are null if the training set is empty.
    """
    examples = materialize(build_examples(raw_df))
    train_df = examples.filter(F.col("target_date") < split_date)
    test_df = examples.filter(F.col("target_date") >= split_date)
    if train_df.isEmpty():
        forecasts = test_df.withColumn("predicted", F.lit(None).cast("double"))
    else:
        train(train_df, model_path)
        forecasts = predict(test_df, model_path)
    return forecasts.select("code", "target_date", "actual", "predicted")


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)
