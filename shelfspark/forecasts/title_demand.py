"""Forecast next quarter's checkouts for each title."""

from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from shelfspark.forecasts.models import Forecast, fit_and_predict
from shelfspark.functions.dates import Period
from shelfspark.operators.copies import copies_with_title_id
from shelfspark.operators.loans import all_loans
from shelfspark.operators.tables import summarise, union_all
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.scratch import materialise_with_metrics

QUARTER_DAYS = 92
# Number of past quarters to train on. Each uses features from the year preceding it.
TRAINING_QUARTERS = 3

# Quarters are indexed by lag: quarter 0 starts at the cut-off, and quarter 1 ends at it.
_LAG_QUARTERS = range(1, TRAINING_QUARTERS + 5)


def forecast_title_demand(catalog: Catalog, cut_off: date) -> Forecast:
    """Forecast each title's checkouts for the quarter starting at the cut-off, from past checkouts, copies and holds.

    The model is a ridge regression on log-transformed counts. It is evaluated by the RMSE of ``ln(1 + checkouts)``,
    alongside a naive baseline that repeats the previous quarter.
    """
    history, metrics = materialise_with_metrics(
        _build_quarterly_history(catalog, cut_off),
        "title-use",
        seasoned="count_if(owned_2 > 0)",
    )
    holdout = _with_features_as_of(history, 0)
    if metrics["seasoned"] == 0:
        log_predictions = holdout.selectExpr("*", "last_quarter AS prediction")
    else:
        training = union_all(
            _with_features_as_of(history, quarter).selectExpr(
                "*", f"log1p(lent_{quarter}) AS label"
            )
            for quarter in range(1, TRAINING_QUARTERS + 1)
        )
        log_predictions = fit_and_predict(
            GeneralizedLinearRegression(regParam=0.001),
            training,
            holdout,
            list(_feature_expressions(0)),
        )
    predictions, scores = materialise_with_metrics(
        log_predictions.selectExpr(
            "bib_id",
            "previous",
            "actual",
            "expm1(greatest(prediction, 0)) AS predicted",
        ),
        "title-demand",
        error="sqrt(avg(pow(log1p(predicted) - log1p(actual), 2)))",
        baseline_error="sqrt(avg(pow(log1p(previous) - log1p(actual), 2)))",
    )
    return Forecast("title demand forecast", predictions, scores)


def _build_quarterly_history(catalog: Catalog, cut_off: date) -> DataFrame:
    """Aggregate quarterly checkouts (``lent``), title holds (``held``) and quarter-end copies (``owned``) by title."""

    def quarter_lag_sql(time_column: str) -> str:
        return f"ceil(datediff(DATE '{cut_off}', {time_column}) / {QUARTER_DAYS}) AS quarter"

    period = Period.between(
        cut_off - timedelta(QUARTER_DAYS * _LAG_QUARTERS[-1]),
        cut_off + timedelta(QUARTER_DAYS - 1),
    )
    checkouts = (
        all_loans(catalog)
        .filter("parent_circ IS NULL")
        .filter(period.covers("xact_start"))
    )
    checkout_counts = summarise(
        checkouts.selectExpr("copy_id", quarter_lag_sql("xact_start")),
        "copy_id",
        **{f"lent_{lag}": f"count_if(quarter = {lag})" for lag in (0, *_LAG_QUARTERS)},
    )
    holds = catalog.hold_requests.filter("hold_type = 'T'").filter(
        period.covers("request_time")
    )
    hold_counts = summarise(
        holds.selectExpr("target AS bib_id", quarter_lag_sql("request_time")),
        "bib_id",
        **{f"held_{lag}": f"count_if(quarter = {lag})" for lag in _LAG_QUARTERS},
    )
    copies = copies_with_title_id(catalog).selectExpr(
        "copy_id", "bib_id", quarter_lag_sql("create_date")
    )
    titles = summarise(
        copies.join(checkout_counts, "copy_id", "left"),
        "bib_id",
        previous="sum(lent_1)",
        actual="sum(lent_0)",
        **{
            f"lent_{lag}": f"sum(if(quarter >= 1, lent_{lag}, 0))"
            for lag in _LAG_QUARTERS
        },
        **{f"owned_{lag}": f"count_if(quarter >= {lag})" for lag in _LAG_QUARTERS},
    )
    return titles.filter("owned_1 > 0").join(hold_counts, "bib_id", "left").fillna(0)


def _feature_expressions(quarter: int) -> dict[str, str]:
    """Return the SQL expression for each feature, using only data from before the given quarter."""

    def trailing_sum_sql(measure: str, num_quarters: int) -> str:
        return " + ".join(
            f"{measure}_{quarter + lag}" for lag in range(1, num_quarters + 1)
        )

    return {
        "last_quarter": f"log1p({trailing_sum_sql('lent', 1)})",
        "last_half_year": f"log1p(({trailing_sum_sql('lent', 2)}) / 2)",
        "last_year": f"log1p(({trailing_sum_sql('lent', 4)}) / 4)",
        "recent_holds": f"log1p({trailing_sum_sql('held', 2)})",
        "copies": f"log1p(owned_{quarter + 1})",
        "new_copies": f"log1p(owned_{quarter + 1} - owned_{quarter + 2})",
        "share_of_old_copies": f"owned_{quarter + 4} / owned_{quarter + 1}",
    }


def _with_features_as_of(history: DataFrame, quarter: int) -> DataFrame:
    features = (
        f"{sql} AS {name}" for name, sql in _feature_expressions(quarter).items()
    )
    return history.filter(f"owned_{quarter + 1} > 0").selectExpr("*", *features)
