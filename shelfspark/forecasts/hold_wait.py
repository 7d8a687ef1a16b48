"""Forecast the wait time for new holds and the remaining wait time for pending holds."""

import math
from datetime import date, datetime
from typing import Any

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.forecasts.models import (
    Forecast,
    fit_and_predict,
    with_target_statistics,
)
from shelfspark.functions.dates import timestamp_literal
from shelfspark.operators.holds import UNFILLED
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.scratch import materialise_with_metrics

# Smoothing weight: at this many holds, a hold target's own mean wait is weighted equally with the global mean.
PRIOR_HOLDS = 5
# Lower bound on the standard deviation of ``ln(1 + days)``, even if the observed waits are nearly identical.
MIN_SPREAD = 0.1
_MICROSECONDS_PER_DAY = 86_400e6


def forecast_hold_waits(catalog: Catalog, cut_off: date) -> Forecast:
    """Predict the days from request to capture for holds requested on or after the cut-off.

    Fits a ridge regression on ``ln(1 + days)`` to holds captured before the cut-off. The features are hold type, pickup
    library, and the hold target's historical hold count and wait time. Reports the mean absolute error on the log scale
    for both the model and a baseline that always predicts the median wait.
    """
    test_filter = (
        f"request_time >= {timestamp_literal(cut_off)} AND capture_time >= request_time"
    )
    predicted, label_stats = _predict(
        catalog, cut_off, test_filter, waited_until="capture_time"
    )
    predictions, scores = materialise_with_metrics(
        predicted.selectExpr(
            "hold_id",
            "days AS actual_days",
            "expm1(greatest(prediction, 0)) AS predicted_days",
        ),
        "hold-wait-forecast",
        error="avg(abs(log1p(predicted_days) - log1p(actual_days)))",
        baseline_error=f"avg(abs({label_stats['median'] or 0.0} - log1p(actual_days)))",
    )
    return Forecast("hold wait forecast", predictions, scores)


def forecast_remaining_waits(catalog: Catalog, now: datetime) -> DataFrame:
    """Return each pending hold with its ``waited_days`` as of ``now`` and its predicted ``remaining_days``.

    Fits the :func:`forecast_hold_waits` regression to all holds captured before ``now``. Waits are assumed to follow a
    log-logistic distribution around the prediction. The estimate is the median conditional on exceeding the time
    already waited, so it is always in the future.
    """
    pending_filter = f"request_time <= {timestamp_literal(now)} AND capture_time IS NULL AND {UNFILLED}"
    predicted, label_stats = _predict(
        catalog,
        now,
        pending_filter,
        waited_until=f"coalesce(capture_time, {timestamp_literal(now)})",
    )
    scale = max(label_stats["spread"] or 0.0, MIN_SPREAD) * math.sqrt(3) / math.pi
    # The conditional median beyond z is ln(1 + 2 exp(z)). Factor out the larger term (log-sum-exp) to avoid overflow.
    max_term = "greatest(prediction, label)"
    median = f"{max_term} + {scale} * ln(exp((prediction - {max_term}) / {scale}) + 2 * exp((label - {max_term}) / {scale}))"
    return predicted.selectExpr(
        "hold_id", "days AS waited_days", f"expm1({median}) - days AS remaining_days"
    )


def _predict(
    catalog: Catalog, cut_off: date, test_filter: str, waited_until: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Return holds matching ``test_filter`` with a ``prediction`` of their ``label``, and training label statistics."""
    train_filter = (
        f"capture_time >= request_time AND capture_time < {timestamp_literal(cut_off)}"
    )
    days_expr = f"timestampdiff(MICROSECOND, request_time, {waited_until}) / double({_MICROSECONDS_PER_DAY})"
    waits = catalog.hold_requests.filter(f"{train_filter} OR {test_filter}").selectExpr(
        "id AS hold_id",
        "hold_type",
        "target",
        "pickup_lib",
        f"({train_filter}) IS TRUE AS training",
        f"{days_expr} AS days",
        f"log1p({days_expr}) AS label",
    )
    examples, label_stats = materialise_with_metrics(
        with_target_statistics(waits, ["hold_type", "target"], "hold_id"),
        "hold-waits",
        mean="avg(if(training, label, NULL))",
        median="percentile_approx(if(training, label, NULL), 0.5)",
        spread="stddev_pop(if(training, label, NULL))",
    )
    examples = examples.withColumn(
        "usual", F.lit(label_stats["mean"] or 0.0)
    ).selectExpr(
        "*",
        "log1p(past_count) AS demand",
        f"(past_sum - past_count * usual) / (past_count + {PRIOR_HOLDS}) AS delay",
    )
    train_df = examples.filter("training")
    test_df = examples.filter("NOT training")
    if label_stats["mean"] is None:
        predicted = test_df.selectExpr("*", "usual AS prediction")
    else:
        model = GeneralizedLinearRegression(regParam=0.1)
        predicted = fit_and_predict(
            model, train_df, test_df, ["demand", "delay"], ["hold_type", "pickup_lib"]
        )
    return predicted, label_stats
