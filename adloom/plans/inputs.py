"""Input preparation helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.days import DayRange, parse_day
from adloom.operators import (
    attribution,
    packed,
    profile_features,
    profiles,
    samples,
    vocabulary,
)
from adloom.operators.attribution import AttributionRule
from adloom.operators.skew import spread
from adloom.sources import sample_text
from adloom.sources.feature_schema import FeatureSchema
from adloom.sources.files import write_report
from adloom.sources.tables import get_day_range, read_table
from adloom.sources.workspace import ScratchSpace


def read_attributed_clicks(
    spark: SparkSession, data_dir: str, days: DayRange, rule: AttributionRule
) -> DataFrame:
    """Read the uncleaned clicks for ``days`` and add ``label``, ``n_conversions`` and ``first_conv_day``."""
    clicks = attribution.extract_clicks(read_table(spark, data_dir, "push_log", days))
    conversions = read_table(
        spark, data_dir, "conversion_log", rule.conversion_days(days)
    )
    return attribution.attribute_conversions(clicks, conversions, rule)


def get_mature_days(
    spark: SparkSession, data_dir: str, rule: AttributionRule
) -> DayRange:
    """Return the days whose attribution window has closed as of the push log's latest day."""
    return DayRange(
        last=rule.last_mature_day(get_day_range(spark, data_dir, "push_log").last)
    )


def read_events(
    spark: SparkSession, data_dir: str, days: DayRange, contexts: Sequence[str]
) -> DataFrame:
    """Read impression and click events for ``days`` from the push log."""
    return profiles.extract_events(
        spread(read_table(spark, data_dir, "push_log", days)), contexts, days
    )


def read_samples_with_interests(
    spark: SparkSession, data_dir: str, days: DayRange
) -> DataFrame:
    """Read show-click samples for ``days``, joined to unpadded device profile summaries from two days earlier."""
    show_click_log = spread(read_table(spark, data_dir, "show_click_log", days))
    profile_lines = spread(
        read_table(
            spark, data_dir, "profile_lines", profile_features.snapshot_days(days)
        )
    )
    return profile_features.join_profiles(
        samples.show_click_samples(show_click_log),
        profile_features.profile_summaries(profile_lines),
    )


def read_valid_samples(
    spark: SparkSession, data_dir: str, schema: FeatureSchema, days: DayRange
) -> DataFrame:
    """Read the valid packed samples for ``days``."""
    return packed.valid_samples(
        spread(read_table(spark, data_dir, "rank_samples", days)), schema.width
    )


def read_sample_files(
    spark: SparkSession,
    export_dir: str | None,
    days: DayRange | None,
    list_file: str | None,
    schema: FeatureSchema,
    scratch: ScratchSpace,
    report_dir: str,
) -> tuple[DataFrame, set[date]]:
    """Read exported sample files and return the valid samples and the days with at least one line.

    The files are parsed only once. Valid and malformed line counts are written to a report in ``report_dir``.
    """
    parsed = sample_text.parse_lines(
        sample_text.read_sample_lines(spark, export_dir, days, list_file), schema.width
    )
    parsed = scratch.save(parsed.drop("line"), "sample-lines")
    daily_counts = (
        parsed.groupBy("idx_date")
        .agg(F.count("*").alias("n"), F.count("reason").alias("malformed"))
        .collect()
    )
    n_lines = sum(row.n for row in daily_counts)
    n_malformed = sum(row.malformed for row in daily_counts)
    write_report(
        spark,
        report_dir,
        "samples",
        {"valid": n_lines - n_malformed, "malformed": n_malformed},
    )
    return sample_text.select_valid_samples(parsed), {
        parse_day(row.idx_date) for row in daily_counts
    }


def read_token_counts(spark: SparkSession, data_dir: str, days: DayRange) -> DataFrame:
    """Return the distinct tokens and their counts in the valid samples for ``days``."""
    schema = FeatureSchema.load(spark, data_dir)
    return vocabulary.count_tokens(
        read_valid_samples(spark, data_dir, schema, days), schema
    )


def count_valid_samples(
    spark: SparkSession, data_dir: str, schema: FeatureSchema, days: DayRange
) -> int:
    return (
        read_table(spark, data_dir, "rank_samples", days)
        .filter(packed.is_valid_sample(schema.width))
        .count()
    )


def report_malformed(
    spark: SparkSession, data_dir: str, days: DayRange, report_dir: str, n_valid: int
) -> None:
    """Report the malformed sample count as total rows minus ``n_valid``, without scanning the features column."""
    n_rows = read_table(spark, data_dir, "rank_samples", days).count()
    write_report(
        spark, report_dir, "samples", {"valid": n_valid, "malformed": n_rows - n_valid}
    )
