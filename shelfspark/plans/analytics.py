"""Collection usage analytics and forecasting jobs."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.analytics import catalogue, estimates, libraries, reconciliation, stock
from shelfspark.forecasts.hold_wait import forecast_hold_waits, forecast_remaining_waits
from shelfspark.forecasts.late_returns import forecast_late_returns
from shelfspark.forecasts.models import Forecast
from shelfspark.forecasts.title_demand import forecast_title_demand
from shelfspark.operators.scope import org_scope
from shelfspark.plans.settings import EXAMPLE_SETTINGS, Settings
from shelfspark.sinks.run_log import RunLog
from shelfspark.sources.catalog import read_catalog


def catalog_reference_audit(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find orphaned foreign keys, which cause dropped rows or blank values in feeds and reports."""
    return catalogue.broken_links(read_catalog(spark, source))


def isbn_title_clusters(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Cluster duplicate catalogue records by shared ISBNs."""
    return catalogue.isbn_title_clusters(read_catalog(spark, source))


def feed_exclusions(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Reconcile each branch's copies against the daily items feed, with exclusion reasons."""
    catalog = read_catalog(spark, source)
    scope = org_scope(catalog, settings.organisation, ignore_case=True)
    return reconciliation.feed_exclusions(
        catalog, scope, settings.run_date, settings.excluded_modifiers
    )


def double_scans(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Find duplicate loan records, which inflate all loan counts."""
    return reconciliation.double_scans(read_catalog(spark, source))


def idle_stock_list(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """List long-unused copies as candidates for weeding."""
    return stock.idle_stock_list(read_catalog(spark, source), settings.idle_since)


def renewal_chains(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the renewal count and total loan duration for each initial checkout."""
    return stock.renewal_chains(read_catalog(spark, source))


def org_subtree_summary(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Roll up stock, patron, loan and hold totals for each org unit, including its descendants."""
    return libraries.org_subtree_summary(read_catalog(spark, source))


def waiting_holds_by_day(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each pickup library's hold queue length at the start of each day."""
    catalog = read_catalog(spark, source)
    return libraries.waiting_holds_by_day(
        catalog, settings.queue_since, settings.snapshot_time.date()
    )


def approx_active_borrowers(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Estimate distinct borrower counts per library and month, with totals for both dimensions."""
    return estimates.approx_active_borrowers(read_catalog(spark, source))


def approx_hold_wait_percentiles(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Estimate the median and upper percentiles of hold wait time per pickup library."""
    return estimates.approx_hold_wait_percentiles(read_catalog(spark, source))


def approx_most_lent_titles(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return each year's most lent titles with their loan counts."""
    return estimates.most_lent_titles(
        read_catalog(spark, source), settings.most_lent_count
    )


def title_demand_forecast(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Forecast next quarter's checkouts per title and write the model and baseline errors to the run log."""
    return _log_metrics_and_get_predictions(
        forecast_title_demand(read_catalog(spark, source), settings.demand_cut_off),
        settings,
    )


def hold_wait_forecast(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Predict each new hold's wait time and write the model and baseline errors to the run log."""
    return _log_metrics_and_get_predictions(
        forecast_hold_waits(read_catalog(spark, source), settings.outcome_cut_off),
        settings,
    )


def waiting_hold_forecast(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Return the elapsed wait and predicted days remaining for each hold awaiting a copy, for display to patrons."""
    return forecast_remaining_waits(read_catalog(spark, source), settings.snapshot_time)


def late_return_risk(
    spark: SparkSession, source: str, settings: Settings = EXAMPLE_SETTINGS
) -> DataFrame:
    """Predict each new loan's late-return risk and write the ROC AUC to the run log."""
    catalog = read_catalog(spark, source)
    return _log_metrics_and_get_predictions(
        forecast_late_returns(
            catalog, settings.outcome_cut_off, settings.snapshot_time
        ),
        settings,
    )


def _log_metrics_and_get_predictions(
    forecast: Forecast, settings: Settings
) -> DataFrame:
    spark = forecast.predictions.sparkSession
    log = RunLog(spark, f"{settings.folder(spark, 'forecasts')}/run_log", forecast.name)
    log.append(
        "scored",
        ", ".join(f"{name} = {value}" for name, value in forecast.scores.items()),
    )
    return forecast.predictions
