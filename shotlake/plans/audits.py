"""Audit jobs that report input data quality issues and the rows dropped by reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from shotlake.lake import Lake
from shotlake.operators import quality, reconcile
from shotlake.session import checkpoint


def shot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each season's raw shots and the defects that would distort its totals and maps."""
    return quality.count_shot_defects(Lake(spark, data_dir).table("shot_detail"))


def unknown_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids in the shots and feeds that are unknown, ambiguous or of the wrong entity type."""
    lake = Lake(spark, data_dir)
    return quality.find_invalid_ids(
        lake.table("shot_detail"),
        lake.hustle(),
        lake.table("players"),
        lake.table("teams"),
    )


def reconciliation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of totals and hustle feeds, with the reason each row is kept or dropped."""
    lake = Lake(spark, data_dir)
    return reconcile.audit_reconciliation(checkpoint(lake.summary()), lake.hustle())


def hustle_feed_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's contested threes in the team feed with the sum over its players."""
    lake = Lake(spark, data_dir)
    return quality.compare_feeds(lake.table("hustle_player"), lake.table("hustle_team"))
