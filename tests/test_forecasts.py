"""Tests that forecasts beat their baselines on held-out rows, with no data leakage from after the cutoff."""

import math
from datetime import date
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from shelfspark import read_catalog
from shelfspark.forecasts.hold_wait import forecast_hold_waits, forecast_remaining_waits
from shelfspark.forecasts.late_returns import forecast_late_returns
from shelfspark.forecasts.title_demand import forecast_title_demand
from shelfspark.statements import load_statement
from tests.support import at, copy, hold, loan, rows, run_sql, volume

NEW_YEAR = date(2024, 1, 1)
SPRING = date(2024, 3, 1)
SNAPSHOT = date(2024, 6, 17)


@pytest.fixture
def sample(spark, folders):
    return read_catalog(spark, str(folders["sample"]))


@pytest.fixture
def stated(folders):
    return lambda name, dataset="sample": sorted(
        run_sql(load_statement(name), folders[dataset])[1]
    )


def test_title_demand_beats_previous_quarter_baseline_without_leakage(sample, stated):
    forecast = forecast_title_demand(sample, SPRING)
    predictions = rows(forecast.predictions)
    assert [row[:3] for row in predictions] == stated("quarterly_checkouts")
    error, baseline_error = (
        fmean((math.log1p(r[col_index]) - math.log1p(r[2])) ** 2 for r in predictions)
        ** 0.5
        for col_index in (3, 1)
    )
    assert forecast.scores == pytest.approx(
        {"error": error, "baseline_error": baseline_error}
    )
    assert error < 0.9 * baseline_error

    pre_cutoff_catalog = sample.with_tables(
        circulations=sample.circulations.filter("xact_start < '2024-03-01'"),
        hold_requests=sample.hold_requests.filter("request_time < '2024-03-01'"),
        copies=sample.copies.filter("create_date < '2024-03-01'"),
    )
    pre_cutoff_predictions = dict(
        rows(
            forecast_title_demand(pre_cutoff_catalog, SPRING).predictions,
            "bib_id",
            "predicted",
        )
    )
    assert pre_cutoff_predictions == pytest.approx(
        {row[0]: row[3] for row in predictions}
    )


def test_hold_waits_beat_median_baseline_without_leakage(sample, stated):
    waits = stated("hold_waits")
    median_wait = median(days for _, days, is_train, _ in waits if is_train)
    forecast = forecast_hold_waits(sample, NEW_YEAR)
    predictions = rows(forecast.predictions)
    assert [row[:2] for row in predictions] == [
        (hold_id, days) for hold_id, days, _, is_test in waits if is_test
    ]
    error = fmean(
        abs(math.log1p(predicted) - math.log1p(actual))
        for _, actual, predicted in predictions
    )
    baseline_error = fmean(
        abs(math.log1p(median_wait) - math.log1p(actual))
        for _, actual, _ in predictions
    )
    assert forecast.scores == pytest.approx(
        {"error": error, "baseline_error": baseline_error}, rel=0.01
    )
    assert error < 0.9 * baseline_error

    post_cutoff_condition = (
        "capture_time >= request_time AND capture_time >= '2024-01-01'"
    )
    delayed_capture_time = F.expr(
        f"if({post_cutoff_condition}, capture_time + INTERVAL 9 DAYS, capture_time)"
    )
    perturbed_catalog = sample.with_tables(
        hold_requests=sample.hold_requests.withColumn(
            "capture_time", delayed_capture_time
        )
    )
    perturbed_predictions = dict(
        rows(
            forecast_hold_waits(perturbed_catalog, NEW_YEAR).predictions,
            "hold_id",
            "predicted_days",
        )
    )
    assert perturbed_predictions == pytest.approx(
        {row[0]: row[2] for row in predictions}
    )


def test_late_returns_exceed_auc_threshold_without_leakage(sample, stated):
    forecast = forecast_late_returns(sample, NEW_YEAR, SNAPSHOT)
    predictions = rows(forecast.predictions)
    assert [row[:2] for row in predictions] == stated("loan_outcomes")
    late_risks, on_time_risks = (
        [risk for _, outcome, risk in predictions if outcome is label]
        for label in (True, False)
    )
    auc = fmean(
        (late > on_time) + (late == on_time) / 2
        for late in late_risks
        for on_time in on_time_risks
    )
    assert forecast.scores["area_under_roc"] == pytest.approx(auc, abs=0.001)
    assert auc > 0.65 and all(0 <= risk <= 1 for *_, risk in predictions)

    masked_checkin_time = F.expr("if(xact_start >= '2024-01-01', NULL, checkin_time)")
    perturbed_catalog = sample.with_tables(
        circulations=sample.circulations.withColumn("checkin_time", masked_checkin_time)
    )
    perturbed_predictions = dict(
        rows(
            forecast_late_returns(perturbed_catalog, NEW_YEAR, SNAPSHOT).predictions,
            "loan_id",
            "risk",
        )
    )
    assert perturbed_predictions == pytest.approx(
        {row[0]: row[2] for row in predictions}
    )


def test_remaining_wait_is_positive_for_every_pending_hold(spark, folder):
    catalog = read_catalog(spark, str(folder))
    pending_df = catalog.hold_requests.filter(
        "coalesce(capture_time, fulfillment_time, cancel_time) IS NULL"
    )
    predictions = rows(forecast_remaining_waits(catalog, at("2024-06-17")))
    assert [row[:1] for row in predictions] == rows(
        pending_df.filter("request_time <= '2024-06-17'"), "id"
    )
    assert all(
        elapsed >= 0 and 0 < remaining < math.inf
        for _, elapsed, remaining in predictions
    )


def test_about_half_of_pending_holds_are_captured_within_predicted_wait(
    spark, data_root
):
    catalog = read_catalog(spark, str(data_root / "sf0.1"))
    cutoff = at("2024-01-01")
    end_time_columns = ("capture_time", "fulfillment_time", "cancel_time")
    masked_columns = {
        column: F.expr(f"if({column} >= '{cutoff}', NULL, {column})")
        for column in end_time_columns
    }
    snapshot_catalog = catalog.with_tables(
        hold_requests=catalog.hold_requests.withColumns(masked_columns)
    )
    predicted_days = dict(
        rows(
            forecast_remaining_waits(snapshot_catalog, cutoff),
            "hold_id",
            "remaining_days",
        )
    )
    captures = rows(
        catalog.hold_requests.filter(f"capture_time >= '{cutoff}'"),
        "id",
        "capture_time",
    )
    within_forecast = [
        (time - cutoff).total_seconds() / 86_400 <= predicted_days[id]
        for id, time in captures
        if id in predicted_days
    ]
    assert len(within_forecast) > 100 and 0.35 < fmean(within_forecast) < 0.65


def test_dirty_data_yields_finite_prediction_for_every_row(spark, folders, stated):
    catalog = read_catalog(spark, str(folders["rough"]))
    waits = [
        (hold_id, days)
        for hold_id, days, _, is_test in stated("hold_waits", "rough")
        if is_test
    ]
    for forecast, expected in (
        (
            forecast_title_demand(catalog, SPRING),
            stated("quarterly_checkouts", "rough"),
        ),
        (forecast_hold_waits(catalog, NEW_YEAR), waits),
        (
            forecast_late_returns(catalog, NEW_YEAR, SNAPSHOT),
            stated("loan_outcomes", "rough"),
        ),
    ):
        predictions = rows(forecast.predictions)
        assert [row[:-1] for row in predictions] == expected
        assert all(0 <= row[-1] < math.inf for row in predictions)


def test_forecasts_handle_empty_training_data(library):
    catalog = library(
        call_numbers=[volume(1, 1)],
        copies=[copy(1, create_date=at("2023-12-30"))],
        circulations=[loan(1, 404, "2024-02-01", due_date=at("2024-02-22"))],
        hold_requests=[
            hold(
                1,
                None,
                None,
                request_time=at("2024-02-01"),
                capture_time=at("2024-02-02 12:00"),
            )
        ],
    )
    assert rows(forecast_title_demand(catalog, NEW_YEAR).predictions) == [
        (1, 0, 0, 0.0)
    ]
    assert rows(forecast_hold_waits(catalog, NEW_YEAR).predictions) == [(1, 1.5, 0.0)]
    assert rows(forecast_late_returns(catalog, NEW_YEAR, SNAPSHOT).predictions) == [
        (1, True, 0.5)
    ]


def test_sparse_history_and_unseen_values_yield_finite_predictions(library):
    catalog = library(
        call_numbers=[volume(1, 1)],
        copies=[copy(1)],
        circulations=[
            loan(1, 1, "2021-02-01", due_date=at("2021-02-22"), usr=1),
            loan(
                2,
                None,
                "2021-02-01",
                due_date=at("2021-02-08"),
                checkin_time=at("2021-02-02"),
            ),
            loan(3, 404, "2024-02-01", due_date=at("2023-02-22"), usr=404),
        ],
        hold_requests=[
            hold(1, "T", 1, capture_time=at("2018-01-04")),
            hold(
                2,
                None,
                None,
                pickup_lib=None,
                request_time=at("2024-02-01"),
                capture_time=at("2024-02-02"),
            ),
        ],
    )
    assert rows(forecast_title_demand(catalog, NEW_YEAR).predictions) == [
        (1, 0, 0, 0.0)
    ]
    assert rows(forecast_hold_waits(catalog, NEW_YEAR).predictions) == [(2, 1.0, 3.0)]
    [(_, _, risk)] = rows(
        forecast_late_returns(catalog, NEW_YEAR, SNAPSHOT).predictions
    )
    assert 0 < risk < 1
