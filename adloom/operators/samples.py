"""Labelled samples from the push log and the show-click log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.dates import partition_date
from adloom.functions.text import PLACEHOLDER, parse_number
from adloom.operators.cleaning import clean_columns

# A day is published only if its sample count exceeds the threshold.
MIN_CTR_ROWS = 10_000
MIN_CVR_ROWS = 1_000

_UNTRAINED_BUYING_TYPE = "2"


def is_impression() -> Column:
    return F.col("show_type") == "1"


def is_click() -> Column:
    return F.col("click_type") == "1"


def click_label() -> Column:
    """Return 1 for a clicked push and 0 otherwise."""
    return F.when(is_click(), 1).otherwise(0)


def is_show_click_sample() -> Column:
    """Return whether a show-click row has a valid label and a buying type used for training."""
    return F.col("isclick").isin(0, 1) & ~F.col("btype").eqNullSafe(
        _UNTRAINED_BUYING_TYPE
    )


def with_sample_day(log_df: DataFrame) -> DataFrame:
    """Replace the ``year``, ``month`` and ``day`` partition columns with a ``sample_day`` date column."""
    return log_df.withColumn("sample_day", partition_date()).drop(
        "year", "month", "day"
    )


def build_ctr_samples(push_log: DataFrame) -> DataFrame:
    """Build one cleaned sample per impression, using the numeric value of its click flag as the label."""
    impressions = with_sample_day(push_log.filter(is_impression()))
    labelled = impressions.withColumn(
        "label", parse_number(F.col("click_type")).cast("float")
    )
    return clean_columns(labelled, prices=["bid_floor"])


def show_click_samples(show_click_log: DataFrame) -> DataFrame:
    """Build one cleaned sample per show-click row eligible for training, using ``isclick`` as the label."""
    eligible = with_sample_day(show_click_log.filter(is_show_click_sample()))
    labelled = eligible.withColumn("label", F.col("isclick").cast("float")).drop(
        "isclick"
    )
    return clean_columns(labelled, prices=["bid_floor", "modelprice"])


def compute_label_stats(
    log_df: DataFrame, is_sample: Column, label: Column
) -> DataFrame:
    """Compute the row count, sample count, labelled sample count and mean label per day."""
    sample_label = F.when(is_sample, label)
    return (
        with_sample_day(log_df)
        .groupBy(F.col("sample_day").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_sample).alias("n_samples"),
            F.count(sample_label).alias("n_labelled"),
            F.avg(sample_label).alias("label_mean"),
        )
    )


def count_cleaned_values(
    log_df: DataFrame, price_columns: tuple[str, ...]
) -> DataFrame:
    """Count the values that cleaning would replace, per day and string column.

    All columns are counted in a single aggregation; only the daily totals are unpivoted.
    """
    df = with_sample_day(log_df)

    def build_column_stats(name: str) -> Column:
        column = F.col(name)
        n_unparsable = (
            F.count_if((column != "") & parse_number(column).isNull())
            if name in price_columns
            else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(column.isNull()).alias("n_null"),
            F.count_if(column == "").alias("n_empty"),
            F.count_if(column == PLACEHOLDER).alias("n_placeholder"),
            n_unparsable.cast("bigint").alias("n_unparsable"),
        )

    column_stats = F.array(
        *(
            build_column_stats(name)
            for name, data_type in df.dtypes
            if data_type == "string"
        )
    )
    daily = df.groupBy(F.col("sample_day").alias("day")).agg(
        column_stats.alias("columns")
    )
    return daily.select("day", F.inline("columns"))
