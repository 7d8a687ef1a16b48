"""Hourly anomaly detection using per-host baselines instead of static thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.monitoring.cpu import hourly_cpu_utilisation
from shelfspark.monitoring.hosts import hourly_host_metrics
from shelfspark.sources.catalog import Catalog

# Minimum spread for each hourly metric; higher values are worse for all of them. Without this floor, the first error
# on an otherwise error-free host would get an infinite z-score.
MIN_SPREAD = {
    "cpu_busy_pct": 2.0,
    "iowait_pct": 1.0,
    "steal_pct": 1.0,
    "memory_used_pct": 2.0,
    "worker_load_pct": 5.0,
    "disconnects": 2.0,
    "null_responses": 2.0,
    "lost_lines": 0.5,
}
# The standard threshold for robust z-scores (Iglewicz and Hoaglin, "How to Detect and Handle Outliers", 1993).
ANOMALY_THRESHOLD = 3.5
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def host_anomaly_scores(
    catalog: Catalog, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute anomaly scores per host and hour from CPU, memory, worker and error metrics. See :func:`score_hours`."""
    cpu_df = hourly_cpu_utilisation(catalog.host_samples).selectExpr(
        "*", "100 - idle_pct AS cpu_busy_pct"
    )
    return score_hours(
        hourly_host_metrics(catalog).join(cpu_df, ["host", "hour_start"], "left"),
        threshold,
    )


def score_hours(
    hourly_metrics: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add the highest robust z-score (``score``, floored at 0) and its metric (``cause``) for each host and hour.

    The baseline is the host's median, and the standard deviation is estimated from its interquartile range, so
    outliers do not skew either. Each window partition holds one row per hour for a single host.
    """
    metrics_df = hourly_metrics.select("host", "hour_start", *MIN_SPREAD)
    quartile_exprs = (
        f"percentile(double({metric}), array(0.25, 0.5, 0.75)) OVER (PARTITION BY host) AS {metric}_quartiles"
        for metric in MIN_SPREAD
    )
    scores_sql = ", ".join(
        _deviation_score_sql(metric, min_spread)
        for metric, min_spread in MIN_SPREAD.items()
    )
    return (
        metrics_df.selectExpr("*", *quartile_exprs)
        .selectExpr(*metrics_df.columns, f"greatest({scores_sql}) AS worst")
        .selectExpr(
            *metrics_df.columns,
            "worst.score",
            "if(worst.score > 0, worst.measure, NULL) AS cause",
            "if(worst.score > 0, worst.normal, NULL) AS normal_level",
        )
        .withColumn("unusual", F.col("score") >= threshold)
    )


def _deviation_score_sql(metric: str, min_spread: float) -> str:
    q1, median, q3 = (f"{metric}_quartiles[{index}]" for index in range(3))
    spread = f"greatest(({q3} - {q1}) / {_IQR_PER_STDDEV}, {min_spread})"
    score = f"greatest(({metric} - {median}) / {spread}, 0)"
    return f"struct({score} AS score, '{metric}' AS measure, {median} AS normal)"
