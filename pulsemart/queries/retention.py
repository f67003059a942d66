"""Cohort, retention and return probability queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsemart.models.returns import return_probability
from pulsemart.operators import retention
from pulsemart.periods import Period
from pulsemart.plans import first_seen
from pulsemart.queries import inputs
from pulsemart.queries.inputs import LAST_WEEK, RUN_DATE, YESTERDAY
from pulsemart.schemas import FEED, MESSENGER
from pulsemart.session import new_scratch_path


def _filter_service(cohorts: DataFrame, service: str) -> DataFrame:
    return cohorts.where(col("service") == service).drop("service")


def _legacy_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.legacy_cohort_counts(inputs.logs(spark, data_dir), LAST_WEEK)


def cohort_counts_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last week's new users by service, activity date, cohort start date and source."""
    return retention.cohort_counts(inputs.logs(spark, data_dir), LAST_WEEK)


def feed_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last week's new feed users by activity date, cohort start date and source."""
    return _filter_service(cohort_counts_week(spark, data_dir), FEED)


def message_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last week's new senders by activity date, cohort start date and source."""
    return _filter_service(cohort_counts_week(spark, data_dir), MESSENGER)


def legacy_feed_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last week's feed users by activity date, first active date that week and source."""
    return _filter_service(_legacy_cohorts(spark, data_dir), FEED)


def legacy_message_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count last week's senders by activity date, first active date that week and source."""
    return _filter_service(_legacy_cohorts(spark, data_dir), MESSENGER)


def retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for last week's new users."""
    return retention.retention_rates(cohort_counts_week(spark, data_dir))


def legacy_retention_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention, assigning cohorts by first active date within the week."""
    return retention.retention_rates(_legacy_cohorts(spark, data_dir))


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrices for the four retention heatmaps."""
    return retention.retention_matrix(cohort_counts_week(spark, data_dir), LAST_WEEK)


def legacy_retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrices for the legacy report's four retention heatmaps."""
    return retention.retention_matrix(_legacy_cohorts(spark, data_dir), LAST_WEEK)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention across all cohorts."""
    return retention.retention_curve(inputs.logs(spark, data_dir), RUN_DATE)


def retention_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each retention curve and extrapolate to day 60."""
    return retention.fit_retention_decay(retention_curve(spark, data_dir))


def user_first_seen_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the first-seen table in three increments: rows loaded before, on and after yesterday."""
    logs = inputs.logs(spark, data_dir)
    path = new_scratch_path(spark)
    increments = {
        "history": Period(end=YESTERDAY.start),
        "yesterday": YESTERDAY,
        "rest": Period(start=YESTERDAY.end),
    }
    for name, period in increments.items():
        first_seen_df = first_seen.apply_increment(
            logs.where(period.holds("loaded_at")), path, name
        )
    return first_seen_df.drop("last_loaded_at")


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's return probability for last week, as of its start, with the outcome."""
    return return_probability(inputs.logs(spark, data_dir), LAST_WEEK.first_day)
