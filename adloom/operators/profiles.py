"""Device interest profiles: event counts, time decay, and eviction of idle devices."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, DayRange, format_day
from adloom.functions.dates import date_literal, epoch_date, midnight_epoch
from adloom.operators.cleaning import clean_columns
from adloom.operators.skew import (
    find_hot_keys_from_counts,
    salted_lookup_join,
    apply_per_key,
    estimate_num_tasks,
)
from adloom.sources.profile_text import CONTEXTS, EVENTS, LOG_CONTEXTS, TOTAL

COUNTER_KEY = ("deviceid", "evt", "ctx", "ctx_key")
DEVICE_DAY_KEY = ("day", "deviceid")
# Samples from day D use the profile from D - 2, the latest one guaranteed to be available at the start of D.
PROFILE_LAG_DAYS = 2

EVENTS_TEMPLATE = """
    SELECT make_date(int(log.year), int(log.month), int(log.day)) AS day, evt, log.* EXCEPT (year, month, day)
    FROM {push_log} AS log
    LATERAL VIEW stack(2, 'imp', show_type, 'clk', click_type) AS evt, flag
    WHERE (show_type = '1' OR click_type = '1') AND flag = '1'
      AND concat(log.year, log.month, log.day) BETWEEN :first_day AND :last_day
"""

# Placeholder timestamp for today's events during a merge; compares greater than any stored timestamp.
_TODAY_SENTINEL = 2**63 - 1


@dataclass(frozen=True)
class ProfileRule:
    """Weights are multiplied by ``decay`` each day; devices idle for more than ``max_idle_days`` are evicted."""

    contexts: tuple[str, ...] = LOG_CONTEXTS
    decay: float = 0.98
    max_idle_days: int = 90

    def __post_init__(self) -> None:
        if unknown_contexts := set(self.contexts) - set(CONTEXTS):
            raise ValueError(
                f"The profile format has no place for the contexts {sorted(unknown_contexts)}."
            )

    @property
    def max_gap(self) -> int:
        """Maximum gap in days that does not reset a profile. Each day's events are merged before eviction runs."""
        return self.max_idle_days + 1

    def fade(self, from_day: Column, to_day: Column) -> Column:
        """Return the cumulative decay factor from ``from_day`` to ``to_day``."""
        return F.pow(F.lit(self.decay), F.datediff(to_day, from_day))

    def is_evicted(self, last_day: Column, day: Column) -> Column:
        """Return whether a device is evicted by the end of ``day``. Devices with a null ``last_day`` are retained."""
        return F.coalesce(F.datediff(day, last_day) > self.max_idle_days, F.lit(False))


DEFAULT_PROFILE_RULE = ProfileRule()


def extract_events(
    push_log: DataFrame,
    contexts: Sequence[str] = LOG_CONTEXTS,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Extract impressions (``evt`` imp) and clicks (clk) for ``days`` in a single scan. A push can produce both."""
    bounds = {"first_day": format_day(days.first), "last_day": format_day(days.last)}
    events = push_log.sparkSession.sql(EVENTS_TEMPLATE, args=bounds, push_log=push_log)
    return clean_columns(events.select("day", "deviceid", "evt", *contexts))


def unpivot_contexts(events: DataFrame, contexts: Sequence[str]) -> DataFrame:
    """Unpivot the context columns into (``ctx``, ``ctx_key``) rows, with an extra row per event for the total."""
    keys = {TOTAL: F.lit(""), **{ctx: F.col(ctx) for ctx in contexts}}
    pairs = F.array(
        *(
            F.struct(F.lit(ctx).alias("ctx"), key.alias("ctx_key"))
            for ctx, key in keys.items()
        )
    )
    return events.select(
        *(name for name in events.columns if name not in contexts), F.inline(pairs)
    )


def daily_counts(events: DataFrame, contexts: Sequence[str]) -> DataFrame:
    """Return the event count ``n`` per day and counter key."""
    return (
        unpivot_contexts(events, contexts)
        .groupBy("day", *COUNTER_KEY)
        .agg(F.count("*").alias("n"))
    )


def clustered_daily_counts(events: DataFrame, contexts: Sequence[str]) -> DataFrame:
    """Return :func:`daily_counts` clustered by day. Each event is shuffled once rather than once per context."""
    return apply_per_key(
        events,
        DEVICE_DAY_KEY,
        lambda df, _: daily_counts(df, contexts),
        len(contexts) + 1,
    )


def event_counters(events: DataFrame, contexts: Sequence[str]) -> DataFrame:
    """Return the event count per day and counter key as ``weight``."""
    return clustered_daily_counts(events, contexts).select(
        *COUNTER_KEY, F.col("n").cast("double").alias("weight")
    )


def sum_counters(counters: DataFrame) -> DataFrame:
    """Sum weights and keep the latest ``time`` per counter key. Non-positive sums become null."""
    total = F.sum("weight")
    return counters.groupBy(*COUNTER_KEY).agg(
        F.when(total > 0, total).alias("weight"), F.max("time").alias("time")
    )


def merge_counters(
    stored_counters: DataFrame,
    new_counters: DataFrame,
    rule: ProfileRule,
    n_counters: int,
) -> DataFrame:
    """Decay yesterday's ``stored_counters``, add today's ``new_counters``, and attach each device's latest ``time``.

    Both inputs are pre-aggregated (about ``n_counters`` rows in total), so a device has roughly one row per value
    in its profile line. The null device ID holds the count of malformed lines and is not decayed.
    """
    decay = F.when(F.col("deviceid").isNotNull(), rule.decay).otherwise(1.0)
    decayed = stored_counters.select(
        *COUNTER_KEY, (F.col("weight") * decay).alias("weight"), "time"
    )
    combined = decayed.unionByName(
        new_counters.select(
            *COUNTER_KEY, "weight", F.lit(_TODAY_SENTINEL).alias("time")
        )
    )
    totals = sum_counters(
        combined.repartition(
            estimate_num_tasks(stored_counters.sparkSession, n_counters), "deviceid"
        )
    )
    return totals.withColumn("time", F.max("time").over(Window.partitionBy("deviceid")))


def latest_device_times(counters: DataFrame) -> DataFrame:
    """Return the latest ``time`` for each device."""
    return (
        counters.filter(F.col("deviceid").isNotNull())
        .groupBy("deviceid")
        .agg(F.max("time").alias("time"))
    )


def evict_idle_devices(
    merged_counters: DataFrame, day: date, rule: ProfileRule
) -> DataFrame:
    """Drop devices evicted by the end of ``day`` from :func:`merge_counters` output; set ``time`` to last activity."""
    time = F.when(
        F.col("time") == _TODAY_SENTINEL, midnight_epoch(date_literal(day))
    ).otherwise(F.col("time"))
    device_counters = merged_counters.filter(F.col("deviceid").isNotNull()).withColumn(
        "time", time
    )
    return device_counters.filter(
        ~rule.is_evicted(epoch_date(F.col("time")), date_literal(day))
    )


def active_days(df: DataFrame, rule: ProfileRule, *agg_exprs: Column) -> DataFrame:
    """Return one row per device and day, with ``agg_exprs``, ``previous_day`` and the profile start date ``began``.

    Windows over the result are safe from skew because each device has at most one row per calendar day.
    """
    device_window = Window.partitionBy("deviceid").orderBy("day")
    days = (
        df.groupBy("deviceid", "day").agg(*agg_exprs)
        if agg_exprs
        else df.select("deviceid", "day").distinct()
    )
    days = days.withColumn("previous_day", F.lag("day").over(device_window))
    is_profile_start = F.col("previous_day").isNull() | (
        F.datediff("day", "previous_day") > rule.max_gap
    )
    return days.withColumn(
        "began", F.max(F.when(is_profile_start, F.col("day"))).over(device_window)
    )


def decayed_counters(events: DataFrame, as_of: date, rule: ProfileRule) -> DataFrame:
    """Compute profiles at the end of ``as_of`` in one pass; equivalent to daily merges from an empty state."""
    end_day = date_literal(as_of)
    active_profiles = _profile_lifetimes(events, rule).filter(
        ~rule.is_evicted(F.col("last_day"), end_day)
    )
    return _sum_weights(_retained_events(events, active_profiles, end_day, rule))


def upsert_counters(
    stored_counters: DataFrame, events: DataFrame, as_of: date, rule: ProfileRule
) -> DataFrame:
    """Upsert events into counters whose weights are stored as of the end of each device's ``last_day``.

    This leaves rows unchanged for devices without new events. ``as_of`` may be a partial day, so devices due for
    eviction at the end of that day are retained.
    """
    existing = stored_counters.withColumnRenamed("last_day", "day")
    last_day = F.col("last_day")
    activity = events.select("deviceid", "day").unionByName(
        existing.select("deviceid", "day")
    )
    active_profiles = _profile_lifetimes(activity, rule).filter(
        ~rule.is_evicted(last_day, F.date_sub(date_literal(as_of), 1))
    )
    decayed = _filter_to_lifetimes(existing, active_profiles).withColumn(
        "weight", F.col("weight") * rule.fade(F.col("day"), last_day)
    )
    return _sum_weights(
        _retained_events(events, active_profiles, last_day, rule).unionByName(decayed)
    )


def counters_as_of(counters: DataFrame, day: date, rule: ProfileRule) -> DataFrame:
    """Apply eviction and decay through the end of ``day`` to the output of :func:`upsert_counters`."""
    retained = counters.filter(~rule.is_evicted(F.col("last_day"), date_literal(day)))
    return retained.withColumn(
        "weight", F.col("weight") * rule.fade(F.col("last_day"), date_literal(day))
    )


def daily_device_lifecycle_counts(events: DataFrame, rule: ProfileRule) -> DataFrame:
    """Count active, new, restarted and evicted devices per day, omitting days with none."""
    next_day = F.lead("day").over(Window.partitionBy("deviceid").orderBy("day"))
    days = active_days(events, rule).withColumn("next_day", next_day)
    daily = days.groupBy("day").agg(
        F.count("*").alias("n_active"),
        F.count_if(F.col("previous_day").isNull()).alias("n_new"),
        F.count_if(F.datediff("day", "previous_day") > rule.max_gap).alias(
            "n_restarted"
        ),
        F.count_if(
            F.col("next_day").isNull() | (F.datediff("next_day", "day") > rule.max_gap)
        ).alias("n_leaving"),
    )
    evictions = daily.select(
        F.date_add("day", rule.max_gap).alias("day"),
        F.col("n_leaving").alias("n_evicted"),
    )
    return daily.drop("n_leaving").join(evictions, "day", "full")


def value_days(events: DataFrame, context: str) -> DataFrame:
    """Count impressions (``imp``) and clicks (``clk``) per device, day and ``context`` value."""
    agg_exprs = (F.count_if(F.col("evt") == evt).alias(evt) for evt in EVENTS)
    return events.groupBy("deviceid", "day", context).agg(*agg_exprs)


def with_lagged_weights(
    samples: DataFrame, daily_totals: DataFrame, context: str, rule: ProfileRule
) -> DataFrame:
    """Add each sample's device weights as of two days earlier, both overall and for its ``context`` value.

    ``samples`` (``deviceid``, ``day``, ``context``) must be a subset of the impressions counted in ``daily_totals``,
    the output of :func:`value_days`. Weights are computed on these aggregates and then joined back to the samples,
    so even a device with a third of the rows costs no more than any other.
    """
    join_keys = ["deviceid", "day", context]
    agg_exprs = [F.sum(evt).alias(evt) for evt in EVENTS]
    as_of = F.date_sub("day", PROFILE_LAG_DAYS)
    history = F.col("history")

    def build_weight_columns(is_valid: Column, prefix: str = "") -> list[Column]:
        decayed = {evt: history[evt] * rule.fade(history.day, as_of) for evt in EVENTS}
        return [
            F.when(is_valid, value).otherwise(0.0).alias(f"{prefix}{evt}_weight")
            for evt, value in decayed.items()
        ]

    has_history = history.isNotNull() & ~rule.is_evicted(history.day, as_of)
    device_days = _with_weight_history(
        active_days(daily_totals, rule, *agg_exprs), ["deviceid"], rule
    ).select(
        "deviceid",
        "day",
        "began",
        F.when(has_history, history.began).alias("history_began"),
        *build_weight_columns(has_history),
    )
    hot_keys = find_hot_keys_from_counts(
        daily_totals, ["deviceid", "day"], F.sum("imp") + F.sum("clk")
    )
    by_value = salted_lookup_join(
        daily_totals, device_days, ["deviceid", "day"], hot=hot_keys
    ).repartition("deviceid", context)
    value_weights = _with_weight_history(by_value, ["deviceid", context], rule).select(
        *join_keys,
        "imp_weight",
        "clk_weight",
        *build_weight_columns(history.began == F.col("history_began"), f"{context}_"),
    )
    return salted_lookup_join(samples, value_weights, join_keys, hot=hot_keys)


def _profile_lifetimes(activity: DataFrame, rule: ProfileRule) -> DataFrame:
    """Return the start date (``began``) and ``last_day`` of each device's latest profile."""
    by_device = active_days(activity, rule).groupBy("deviceid")
    return by_device.agg(F.max("began").alias("began"), F.max("day").alias("last_day"))


def _filter_to_lifetimes(df: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Keep rows whose ``day`` falls within their device's profile lifetime, and add its ``last_day``."""
    joined = salted_lookup_join(df, lifetimes, ["deviceid"], "inner")
    return joined.filter(F.col("day") >= F.col("began")).drop("began")


def _retained_events(
    events: DataFrame, lifetimes: DataFrame, end_day: Column, rule: ProfileRule
) -> DataFrame:
    weighted = _filter_to_lifetimes(events, lifetimes).withColumn(
        "weight", rule.fade(F.col("day"), end_day)
    )
    return unpivot_contexts(weighted, rule.contexts)


def _sum_weights(counters: DataFrame) -> DataFrame:
    return counters.groupBy(*COUNTER_KEY).agg(
        F.sum("weight").alias("weight"), F.max("last_day").alias("last_day")
    )


def _with_weight_history(
    daily_totals: DataFrame, keys: Sequence[str], rule: ProfileRule
) -> DataFrame:
    """Add ``history``: each key's weights at the end of its last active day at least ``PROFILE_LAG_DAYS`` earlier.

    Rescaling each count to the profile's start date turns the decay recurrence into a running sum.
    """
    profile_window = Window.partitionBy(*keys, "began").orderBy("day")
    decay_factor = rule.fade(F.col("began"), F.col("day"))
    weights = (
        (F.sum(F.col(evt) / decay_factor).over(profile_window) * decay_factor).alias(
            evt
        )
        for evt in EVENTS
    )
    lagged_window = Window.partitionBy(*keys).orderBy(F.unix_date("day"))
    lagged_window = lagged_window.rangeBetween(
        Window.unboundedPreceding, -PROFILE_LAG_DAYS
    )
    states = daily_totals.withColumn("state", F.struct("day", "began", *weights))
    return states.withColumn("history", F.last("state").over(lagged_window)).drop(
        "state"
    )
