"""Forecast the risk of late return for new loans."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from shelfspark.forecasts.models import (
    Forecast,
    fit_and_predict,
    with_target_statistics,
)
from shelfspark.functions.dates import timestamp_literal
from shelfspark.operators.copies import with_copy
from shelfspark.operators.loans import all_loans
from shelfspark.operators.patrons import all_patrons
from shelfspark.operators.skew import lookup_join
from shelfspark.operators.tables import summarise
from shelfspark.sources.catalog import Catalog
from shelfspark.storage.scratch import materialise_with_metrics

# Smoothing weight: at this many loans, a patron's own late rate is weighted equally with the global rate.
PRIOR_LOANS = 10

_CATEGORICAL_FEATURES = ("patron_group_id", "circ_modifier", "loan_weeks", "renewal")


def forecast_late_returns(
    catalog: Catalog, cut_off: date, due_before: date
) -> Forecast:
    """Predict the late return probability of each loan started on or after the cut-off and due before ``due_before``.

    Fits a logistic regression to loans due before the cut-off. The features are patron group, circulation modifier,
    loan length, renewal flag and the patron's historical late rate. Loans with identical features are aggregated into
    one weighted row, so training iterates over a small table regardless of the number of loans.
    """
    cut_off_sql = timestamp_literal(cut_off)
    train_filter = f"xact_start < {cut_off_sql} AND due_date < {cut_off_sql}"
    loans = all_loans(catalog).filter(
        f"{train_filter} OR xact_start >= {cut_off_sql} AND due_date < {timestamp_literal(due_before)}"
    )
    labelled_loans = loans.selectExpr(
        "loan_id",
        "patron_id",
        "copy_id",
        "datediff(due_date, xact_start) div 7 AS loan_weeks",
        "parent_circ IS NOT NULL AS renewal",
        f"{train_filter} AS training",
        "double(checkin_time IS NULL OR checkin_time > due_date) AS label",
    )
    # Archived loans have a null patron_id and may be the majority of loans, which skews the join key.
    loans_with_stats = with_target_statistics(labelled_loans, ["patron_id"], "loan_id")
    patron_groups = all_patrons(catalog).select("patron_id", "patron_group_id")
    loans_with_groups = lookup_join(
        loans_with_stats, patron_groups, "patron_id", spread_nulls_by="loan_id"
    )
    examples, label_stats = materialise_with_metrics(
        with_copy(loans_with_groups, catalog, "circ_modifier").drop(
            "patron_id", "copy_id"
        ),
        "loan-outcomes",
        loans="count_if(training)",
        late="count_if(training AND label = 1)",
    )
    examples = examples.withColumn(
        "usual", F.lit((label_stats["late"] + 1) / (label_stats["loans"] + 2))
    ).selectExpr(
        "*",
        f"round(ln((past_sum + {PRIOR_LOANS} * usual) / (past_count + {PRIOR_LOANS})), 1) AS patron_lateness",
    )
    test_df = examples.filter("NOT training")
    if label_stats["late"] in (0, label_stats["loans"]):
        predicted = test_df.selectExpr("*", "usual AS prediction")
    else:
        train_df = summarise(
            examples.filter("training"),
            *_CATEGORICAL_FEATURES,
            "patron_lateness",
            label="avg(label)",
            loans="double(count(*))",
        )
        model = GeneralizedLinearRegression(
            family="binomial", weightCol="loans", regParam=0.01, tol=0.01
        )
        predicted = fit_and_predict(
            model, train_df, test_df, ["patron_lateness"], _CATEGORICAL_FEATURES
        )
    risks, metrics = materialise_with_metrics(
        predicted.selectExpr("loan_id", "label = 1 AS late", "prediction AS risk"),
        "late-returns",
        both_outcomes="any(late) AND any(NOT late)",
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = (
        evaluator.evaluate(risks.selectExpr("risk", "double(late) AS label"))
        if metrics["both_outcomes"]
        else None
    )
    return Forecast("late return risk", risks, {"area_under_roc": auc})
