"""Regression model that estimates trip totals, so trips with no amount can be included in earnings.

A fare is a base fee plus per-mile and per-minute rates, scaled by the tip. The model is therefore linear in
those three terms, with interaction terms for each special rate code and for card payment. It is fitted in a
single pass over the data and applied as a native column expression.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflux.functions.times import seconds_between
from lakeflux.plans.datasets import load

logger = logging.getLogger(__name__)

MAX_MILES = 100
MAX_SECONDS = 6 * 60 * 60
MAX_AMOUNT = 400.0

# Non-standard rate codes: flat fare, two surcharged rates and negotiated fare.
_SPECIAL_RATE_CODES = (2, 3, 4, 5)
_CARD_PAYMENT_TYPE = 1
# Minimal L2 regularization keeps the normal equations solvable when a rate code has few or no trips.
_RIDGE_PENALTY = 1e-3


def _trip_duration_seconds() -> Column:
    return seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def is_usable() -> Column:
    """Return whether a trip's distance and duration are within the valid ranges."""
    miles = F.col("trip_distance")
    return (
        (miles > 0)
        & (miles <= MAX_MILES)
        & (_trip_duration_seconds() > 0)
        & (_trip_duration_seconds() <= MAX_SECONDS)
    )


def is_labelled() -> Column:
    """Return whether a trip's label, `total_amount`, is within the valid range."""
    return (F.col("total_amount") > 0) & (F.col("total_amount") <= MAX_AMOUNT)


def _features() -> list[Column]:
    base_features = [
        F.col("trip_distance"),
        _trip_duration_seconds().cast("double") / 60,
    ]
    indicators = [
        *(F.col("ratecode") == code for code in _SPECIAL_RATE_CODES),
        F.col("payment_type") == _CARD_PAYMENT_TYPE,
    ]
    terms = [F.lit(1.0), *base_features]
    return [
        *base_features,
        *(
            F.when(indicator, term).otherwise(0.0)
            for indicator in indicators
            for term in terms
        ),
    ]


@dataclass(frozen=True)
class AmountModel:
    """Linear model with an intercept and one weight per feature. The fare and total are never used as features."""

    intercept: float = 0.0
    weights: Sequence[float] = ()

    @classmethod
    def fit(cls, trips: DataFrame) -> Self:
        """Fit on the usable, labelled trips. If there are none, return a model that predicts zero."""
        training_trips = trips.filter(is_usable() & is_labelled())
        if training_trips.isEmpty():
            return cls()
        training_data = training_trips.select(
            array_to_vector(F.array(*_features())).alias("features"), "total_amount"
        )
        model = LinearRegression(
            labelCol="total_amount", solver="normal", regParam=_RIDGE_PENALTY
        ).fit(training_data)
        return cls(model.intercept, tuple(map(float, model.coefficients)))

    def prediction(self) -> Column:
        """Return the predicted total for a usable trip, with negative predictions clipped to zero."""
        terms = (feature * weight for feature, weight in zip(_features(), self.weights))
        return F.greatest(sum(terms, F.lit(self.intercept)), F.lit(0.0))

    def mean_absolute_error(self, trips: DataFrame) -> float | None:
        """Return the mean absolute error on the usable, labelled trips, or None if there are none."""
        abs_error = F.abs(self.prediction() - F.col("total_amount"))
        return (
            trips.filter(is_usable() & is_labelled()).agg(F.avg(abs_error)).first()[0]
        )


def trips_amount_model(
    spark: SparkSession,
    data_dir: str,
    training_year: str = "2022",
    target_year: str = "2023",
) -> DataFrame:
    """Train on `training_year` and return the usable trips of `target_year` with their predicted totals.

    The MAE on the target year's labelled trips is logged and stored in the `predicted_amount` column metadata.
    """
    trips = load(spark, data_dir, "taxi_trips")
    model = AmountModel.fit(trips.filter(F.col("year") == training_year))
    target_trips = trips.filter((F.col("year") == target_year) & is_usable())
    mae = model.mean_absolute_error(target_trips)
    logger.info(
        "The mean absolute error on the labelled trips of %s is %s.", target_year, mae
    )
    return target_trips.select(
        "*",
        model.prediction().alias(
            "predicted_amount", metadata={"mean_absolute_error": mae}
        ),
    )
