"""Next-day forecasts from models pooled across all tickers, evaluated on the latest days.

To avoid look-ahead bias, features use only prior bars and training ends before the first test day.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, lit, row_number, when

from quotemill.models.features import clipped_return, first_test_day
from quotemill.models.linear import (
    LinearModel,
    fit_least_squares,
    fit_logistic,
    model_table_spec,
    sigmoid,
)
from quotemill.operators.indicators import ticker_date_window, compute_unrounded_returns
from quotemill.schemas import BAR_KEY
from quotemill.storage.scratch import checkpoint
from quotemill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

VOLUME_MODEL = model_table_spec("analytics.volume_model")
DIRECTION_MODEL = model_table_spec("analytics.direction_model")


@dataclass(frozen=True)
class Forecast:
    """Test-set predictions with model and naive baseline errors; errors are None if it is empty."""

    rows: DataFrame
    error: float | None
    baseline_error: float | None


def forecast_volume(
    prices: DataFrame, warehouse: Warehouse, test_days: int = 20
) -> Forecast:
    """Fit and save a model of log volume on its trailing means, then forecast with the saved model.

    Features are centred on the 20-day mean, so tickers of any size can share the coefficients.
    The metric is mean absolute error; the baseline predicts the trailing five-day mean.
    """
    lookbacks = {
        "day": -1,
        "two_days": -2,
        "week": -5,
        "ever": Window.unboundedPreceding,
    }
    features = {
        name: _trailing_mean("log_volume", start) for name, start in lookbacks.items()
    }
    examples = checkpoint(
        prices.filter("volume > 0")
        .select(*BAR_KEY, F.log("volume").alias("log_volume"))
        .withColumns(
            features
            | {
                "month": _trailing_mean("log_volume", -20),
                "earlier": _preceding_row_count(),
            }
        )
        .filter("earlier >= 20")
        .withColumns({name: col(name) - col("month") for name in features})
        .withColumn("surprise", col("log_volume") - col("month"))
    )
    is_test = col("trade_date") >= first_test_day(prices, test_days)
    table = warehouse.table(VOLUME_MODEL)
    fit_least_squares(examples.filter(~is_test), list(features), "surprise").save(table)

    predicted_log_volume = col("month") + LinearModel.load(table).score()
    predictions = examples.filter(is_test).withColumn(
        "predicted_log_volume", predicted_log_volume
    )
    errors = predictions.selectExpr(
        "avg(abs(log_volume - predicted_log_volume))", "avg(abs(surprise - week))"
    ).first()
    log.info("volume forecast: test error %s, five-day mean's %s", *errors)
    return Forecast(
        predictions.select(*BAR_KEY, "log_volume", "predicted_log_volume"), *errors
    )


def predict_direction(
    prices: DataFrame, warehouse: Warehouse, test_days: int = 20
) -> Forecast:
    """Predict the probability that a close exceeds the previous close, and save the model.

    The metric is mean log loss; the baseline always predicts the training set's rate of up days.
    """
    features = {
        "constant": lit(1.0),
        "last_return": lag("return_pct").over(ticker_date_window()),
        "week_mean": _trailing_mean("return_pct", -5),
        "week_size": _trailing_mean(F.abs("return_pct"), -5),
    }
    examples = checkpoint(
        compute_unrounded_returns(prices)
        .withColumn("return_pct", clipped_return())
        .withColumns(features | {"earlier": _preceding_row_count()})
        .filter("earlier >= 5")
        .select(*BAR_KEY, *features, (col("return_pct") > 0).alias("went_up"))
    )
    is_test = col("trade_date") >= first_test_day(prices, test_days)
    training = examples.filter(~is_test)
    model = fit_logistic(training, list(features), "went_up")
    model.save(warehouse.table(DIRECTION_MODEL))

    predictions = examples.filter(is_test).withColumn(
        "up_probability", sigmoid(model.score())
    )
    base_rate = lit(
        training.selectExpr("coalesce(avg(double(went_up)), 0.5D)").first()[0]
    )
    errors = predictions.agg(
        _log_loss(col("up_probability")), _log_loss(base_rate)
    ).first()
    log.info("direction forecast: test log loss %s, base rate's %s", *errors)
    return Forecast(predictions.select(*BAR_KEY, "went_up", "up_probability"), *errors)


def _trailing_mean(column: Column | str, frame_start: int) -> Column:
    return avg(column).over(ticker_date_window().rowsBetween(frame_start, -1))


def _preceding_row_count() -> Column:
    return row_number().over(ticker_date_window()) - 1


def _log_loss(probability: Column) -> Column:
    return avg(-F.log(when(col("went_up"), probability).otherwise(1 - probability)))
