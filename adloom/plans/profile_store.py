"""Jobs that build and maintain the device profile store, with one snapshot per day.

Snapshots are stored as gzip text, the interchange format for other systems. The same counters are also stored as a
flat Parquet table, which is what the jobs return.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adloom.days import ALL_DAYS, EMPTY_DAY_RANGE, DayRange, add_days, format_day
from adloom.functions.dates import (
    date_in_range,
    date_literal,
    epoch_date,
    midnight_epoch,
)
from adloom.functions.text import breaks_line
from adloom.operators import profiles
from adloom.operators.profiles import (
    COUNTER_KEY,
    DEVICE_DAY_KEY,
    DEFAULT_PROFILE_RULE,
    ProfileRule,
)
from adloom.operators.skew import salted_lookup_join, apply_per_key, spread
from adloom.plans.inputs import read_events
from adloom.sources import profile_text
from adloom.sources.day_folders import GZIP_TEXT, DayFolders
from adloom.sources.files import write_report
from adloom.sources.profile_text import LOG_CONTEXTS
from adloom.sources.state_table import StateTable
from adloom.sources.tables import (
    SCHEMAS,
    get_day_range,
    create_literal_df,
    read_table,
    count_rows_per_day,
)
from adloom.sources.workspace import ScratchSpace, resolve_output_dir, save_table

_LINES = SCHEMAS["profile_lines"]
_DOCUMENT_LINES = "day date, line string"
_COUNTERS = "snap_day date, deviceid string, evt string, ctx string, ctx_key string, weight double, time bigint"


def profile_daily_counts(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
    contexts: Sequence[str] = LOG_CONTEXTS,
) -> DataFrame:
    """Count each device's impressions and clicks per day, in total and by the values of ``contexts``."""
    counts = profiles.clustered_daily_counts(
        read_events(spark, data_dir, days, contexts), contexts
    )
    folders = DayFolders(
        spark, f"{resolve_output_dir(spark, out_dir, 'profile-counts')}/counts", "day"
    )
    folders.write(counts, days, clustered=True)
    return folders.read(counts.schema, days)


def profile_daily_documents(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
    rule: ProfileRule = DEFAULT_PROFILE_RULE,
) -> DataFrame:
    """Write each day's events as one profile line per device. Completed partitions are never rewritten.

    Devices whose ID contains a tab or line break are skipped.
    """
    folders = DayFolders(
        spark,
        f"{resolve_output_dir(spark, out_dir, 'profile-documents')}/daily",
        "day",
        GZIP_TEXT,
    )
    log_days = set(count_rows_per_day(spark, data_dir, "push_log", days))
    _write_documents(data_dir, folders, log_days, rule)
    lines = folders.read(_DOCUMENT_LINES, log_days)
    return lines.select(
        "day", profile_text.extract_device_id().alias("deviceid"), "line"
    )


def profile_daily_fold(
    spark: SparkSession,
    data_dir: str,
    day: date | None = None,
    out_dir: str | None = None,
    rule: ProfileRule = DEFAULT_PROFILE_RULE,
) -> DataFrame:
    """Advance the profiles to the end of ``day``: decay the old weights, add the day's events, evict idle devices.

    ``day`` defaults to the day after the latest input snapshot. The previous day's snapshot is read from the store
    in ``out_dir``, or imported from the input if it is missing. Returns the new snapshot's counters.
    """
    folder = resolve_output_dir(spark, out_dir, "profile-store")
    if day is None:
        snapshot_range = get_day_range(spark, data_dir, "profile_lines")
        if not snapshot_range:
            return _read_snapshot_counters(spark, folder)
        day = add_days(snapshot_range.last, 1)
    if day not in _snapshot_folders(spark, folder).finished_days():
        _ensure_snapshot(spark, data_dir, folder, add_days(day, -1))
        _advance_snapshot_from_log(spark, data_dir, folder, day, rule)
    return _read_snapshot_counters(spark, folder, day)


def profile_catch_up(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: ProfileRule = DEFAULT_PROFILE_RULE,
) -> DataFrame:
    """Rebuild, in order, every missing snapshot from the earliest input snapshot to the push log's latest day.

    A rerun resumes from the first day without a completed snapshot. Returns the last snapshot's counters.
    """
    folder = resolve_output_dir(spark, out_dir, "profile-store")
    snapshot_range = get_day_range(spark, data_dir, "profile_lines")
    if not snapshot_range:
        return _read_snapshot_counters(spark, folder)
    base_day = snapshot_range.first
    last_day = max(base_day, get_day_range(spark, data_dir, "push_log").last)
    for day in _prepare_pending_days(
        spark, data_dir, folder, DayRange(add_days(base_day, 1), last_day)
    ):
        _advance_snapshot_from_log(spark, data_dir, folder, day, rule)
    return _read_snapshot_counters(spark, folder, last_day)


def profile_snapshots_from_documents(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    documents_dir: str | None = None,
    out_dir: str | None = None,
    rule: ProfileRule = DEFAULT_PROFILE_RULE,
) -> DataFrame:
    """Run the file-based nightly pipeline: write each day's documents and merge them into the previous snapshot.

    ``days`` defaults to the days after the earliest input snapshot, up to the push log's latest day. ``documents_dir``
    may be the ``daily`` folder of :func:`profile_daily_documents`; its completed partitions are reused. A rerun
    resumes from the first incomplete snapshot. Returns the counters of every day's snapshot.
    """
    folder = resolve_output_dir(spark, out_dir, "profile-store")
    if days.first == date.min:
        snapshot_range = get_day_range(spark, data_dir, "profile_lines")
        days = (
            DayRange(add_days(snapshot_range.first, 1), days.last)
            if snapshot_range
            else EMPTY_DAY_RANGE
        )
    if days.last == date.max:
        days = DayRange(days.first, get_day_range(spark, data_dir, "push_log").last)
    if days:
        document_folders = DayFolders(
            spark, documents_dir or f"{folder}/daily", "day", GZIP_TEXT
        )
        _write_documents(data_dir, document_folders, set(days), rule)
        for day in _prepare_pending_days(spark, data_dir, folder, days):
            lines = document_folders.read(_DOCUMENT_LINES, [day])
            _advance_snapshot(
                profile_text.stored_counters_outer(lines),
                profile_text.estimate_counter_count(lines),
                folder,
                day,
                rule,
            )
    return _format_result(
        _flat_snapshot_folders(spark, folder).read(_COUNTERS, days),
        F.col("snap_day").alias("day"),
    )


def profile_backfill(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
    rule: ProfileRule = DEFAULT_PROFILE_RULE,
) -> DataFrame:
    """Build the profiles from scratch using the log for ``days``, and write them as its latest day's snapshot.

    This also initializes a new store, which :func:`profile_daily_fold` can then update incrementally.
    """
    folder = resolve_output_dir(spark, out_dir, "profile-store")
    log_range = get_day_range(spark, data_dir, "push_log", days)
    if not log_range:
        return _read_snapshot_counters(spark, folder).withColumnRenamed(
            "uid", "deviceid"
        )
    as_of = log_range.last
    counters = profiles.decayed_counters(
        read_events(spark, data_dir, days, rule.contexts), as_of, rule
    )
    _write_snapshot(
        counters.withColumn("time", midnight_epoch(F.col("last_day"))), folder, as_of
    )
    return _read_snapshot_counters(spark, folder, as_of).withColumnRenamed(
        "uid", "deviceid"
    )


def profile_lines_parse(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load snapshots into the text store and flatten them to a table of counters, quarantining malformed lines."""
    folder = resolve_output_dir(spark, out_dir, "profile-parse")
    snap_days = count_rows_per_day(spark, data_dir, "profile_lines", days)
    snapshots = _snapshot_folders(spark, folder)
    input_lines = spread(read_table(spark, data_dir, "profile_lines", days), "snap_day")
    snapshots.write(input_lines, snap_days, clustered=True)
    snapshots.mark(snap_days)

    lines = snapshots.read(_LINES, snap_days)
    DayFolders(spark, f"{folder}/quarantine", "snap_day").write(
        profile_text.unreadable_lines(lines), snap_days
    )
    counters = profile_text.stored_counters(lines).select(
        "snap_day",
        F.col("deviceid").alias("uid"),
        F.col("time").alias("last_time"),
        "evt",
        "ctx",
        "ctx_key",
        "weight",
    )
    table = DayFolders(spark, f"{folder}/counters", "snap_day")
    table.write(counters, snap_days, clustered=True)
    return table.read(counters.schema, snap_days)


def profile_merge(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Sum the counters of all valid profile lines into one line per device, without decay or eviction."""
    folder = resolve_output_dir(spark, out_dir, "profile-merge")
    counters = profile_text.stored_counters_outer(
        spread(read_table(spark, data_dir, "profile_lines", days))
    )
    with ScratchSpace(spark) as scratch:
        sums = scratch.save(profiles.sum_counters(counters), "sums")
        devices = profiles.latest_device_times(sums).withColumn(
            "time", F.greatest("time", F.lit(-1))
        )
        merged = save_table(
            salted_lookup_join(sums.drop("time"), devices, ["deviceid"], "inner"),
            f"{folder}/counters",
        )
    GZIP_TEXT.writer(_serialize_documents(merged)).save(f"{folder}/merged")
    non_null_counters = merged.filter(F.col("weight").isNotNull())
    return non_null_counters.withColumnsRenamed(
        {"deviceid": "uid", "time": "last_time"}
    )


def profile_overlay(
    spark: SparkSession,
    data_dir: str,
    days: DayRange = ALL_DAYS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert snapshots, one at a time, into a table of each device's latest impression and click sections.

    A newer section fully replaces an older one; ties within a snapshot go to the lexicographically greatest line.
    The table tracks which snapshots have been applied, so a rerun skips them. Returns the table's counters.
    """

    def read_snapshot_sections(snapshot_days: DayRange) -> DataFrame:
        lines = spread(read_table(spark, data_dir, "profile_lines", snapshot_days))
        sections = profile_text.explode_sections(
            profile_text.parse_valid_documents(lines)
        ).filter(F.col("section").isNotNull())
        return sections.select(
            "deviceid", "evt", "section", F.col("snap_day").alias("from_day"), "line"
        )

    folder = resolve_output_dir(spark, out_dir, "profile-overlay")
    table = StateTable(
        spark, f"{folder}/sections", read_snapshot_sections(days).drop("line").schema
    )
    for day in count_rows_per_day(spark, data_dir, "profile_lines", days):
        applied_days = table.progress.get("snapshots", [])
        if format_day(day) not in applied_days:
            candidates = read_snapshot_sections(DayRange.of(day)).unionByName(
                table.read(), allowMissingColumns=True
            )
            latest_sections = candidates.groupBy("deviceid", "evt").agg(
                F.max_by("section", F.struct("from_day", "line")).alias("section"),
                F.max("from_day").alias("from_day"),
            )
            table.replace(latest_sections, snapshots=[*applied_days, format_day(day)])
    counters = profile_text.explode_section_counters(table.read())
    return counters.select(*COUNTER_KEY, "weight", "from_day").withColumnRenamed(
        "deviceid", "uid"
    )


def profile_eviction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rule: ProfileRule = DEFAULT_PROFILE_RULE,
) -> DataFrame:
    """Flag devices in the latest snapshot that exceed the idle limit on the next day, and write the retained lines."""
    folder = resolve_output_dir(spark, out_dir, "profile-eviction")
    snapshot_day = get_day_range(spark, data_dir, "profile_lines").last
    lines = spread(
        read_table(spark, data_dir, "profile_lines", DayRange.of(snapshot_day))
    )
    documents = profile_text.parse_valid_documents(
        lines, contexts=()
    ).withColumnRenamed("deviceid", "uid")
    next_day = date_literal(add_days(snapshot_day, 1))
    last_day = epoch_date(F.max("doc.time"))
    devices = documents.groupBy("uid").agg(
        last_day.alias("last_day"),
        F.datediff(next_day, last_day).alias("idle_days"),
        rule.is_evicted(last_day, next_day).alias("evicted"),
        F.count("*").alias("n_lines"),
    )
    devices = save_table(devices, f"{folder}/devices")
    flagged_lines = salted_lookup_join(
        documents.select("uid", "line"), devices.filter("evicted"), ["uid"]
    )
    GZIP_TEXT.writer(
        flagged_lines.filter(F.col("evicted").isNull()).select("line")
    ).save(f"{folder}/kept")
    return devices


def profile_store_size_daily(
    spark: SparkSession, data_dir: str, rule: ProfileRule = DEFAULT_PROFILE_RULE
) -> DataFrame:
    """Count the active, new, restarted, evicted and stored devices for each day in the push log's date range."""
    changes = profiles.daily_device_lifecycle_counts(
        profiles.extract_events(read_table(spark, data_dir, "push_log"), contexts=()),
        rule,
    )
    calendar = create_literal_df(
        spark, ([day] for day in get_day_range(spark, data_dir, "push_log")), "day date"
    )
    daily_counts = calendar.join(changes, "day", "left").fillna(0)
    net_change = F.col("n_new") + F.col("n_restarted") - F.col("n_evicted")
    # There is only one row per calendar day, so an unpartitioned window is safe.
    return daily_counts.withColumn(
        "n_stored", F.sum(net_change).over(Window.orderBy("day"))
    )


def _snapshot_folders(spark: SparkSession, folder: str) -> DayFolders:
    return DayFolders(spark, f"{folder}/snapshots", "snap_day", GZIP_TEXT)


def _flat_snapshot_folders(spark: SparkSession, folder: str) -> DayFolders:
    return DayFolders(spark, f"{folder}/flat_snapshots", "snap_day")


def _write_documents(
    data_dir: str, folders: DayFolders, days: set[date], rule: ProfileRule
) -> None:
    """Write the daily documents for any incomplete ``days`` and mark those partitions complete."""

    def build_lines(events: DataFrame, colocated: bool) -> DataFrame:
        counts = profiles.daily_counts(events, rule.contexts)
        counters = counts.withColumns(
            {"weight": F.col("n"), "time": midnight_epoch(F.col("day"))}
        )
        documents = profile_text.assemble_documents(
            counters, ["deviceid", "day"], colocated
        )
        return documents.select("day", profile_text.format_document_line())

    if pending_days := days - folders.finished_days():
        events = read_events(
            folders.spark,
            data_dir,
            DayRange(min(pending_days), max(pending_days)),
            rule.contexts,
        )
        events = events.filter(
            ~date_in_range(F.col("day"), days - pending_days)
            & ~breaks_line(F.col("deviceid"))
        )
        folders.write(
            apply_per_key(events, DEVICE_DAY_KEY, build_lines, len(rule.contexts) + 1),
            pending_days,
            clustered=True,
        )
        folders.mark(pending_days)


def _ensure_snapshot(
    spark: SparkSession, data_dir: str, folder: str, day: date
) -> None:
    """Import the input snapshot for ``day`` unless it is already in the store."""
    if day in _snapshot_folders(spark, folder).finished_days():
        return
    lines = read_table(spark, data_dir, "profile_lines", DayRange.of(day))
    if lines.isEmpty():
        raise ValueError(
            f"There is no profile snapshot of {day} to start from; profile_backfill can build one."
        )
    _snapshot_folders(spark, folder).write_day(spread(lines), day)


def _prepare_pending_days(
    spark: SparkSession, data_dir: str, folder: str, days: DayRange
) -> list[date]:
    """Ensure the snapshot preceding ``days`` exists, then return the incomplete days in order."""
    _ensure_snapshot(spark, data_dir, folder, add_days(days.first, -1))
    return sorted(set(days) - _snapshot_folders(spark, folder).finished_days())


def _advance_snapshot_from_log(
    spark: SparkSession, data_dir: str, folder: str, day: date, rule: ProfileRule
) -> None:
    events = read_events(spark, data_dir, DayRange.of(day), rule.contexts)
    _advance_snapshot(
        profiles.event_counters(events, rule.contexts),
        events.count() * (len(rule.contexts) + 1),
        folder,
        day,
        rule,
    )


def _advance_snapshot(
    new_counters: DataFrame,
    n_new_counters: int,
    folder: str,
    day: date,
    rule: ProfileRule,
) -> None:
    """Write the snapshot for ``day``, parsing the previous snapshot and counting its malformed lines in one pass."""
    spark = new_counters.sparkSession
    lines = _snapshot_folders(spark, folder).read(_LINES, [add_days(day, -1)])
    n_counters = profile_text.estimate_counter_count(lines) + n_new_counters
    with ScratchSpace(spark) as scratch:
        sums = scratch.save(
            profiles.merge_counters(
                profile_text.stored_counters_outer(lines),
                new_counters,
                rule,
                n_counters,
            ),
            "sums",
        )
        n_malformed = sum(
            row.weight or 0 for row in sums.filter(F.isnull("deviceid")).collect()
        )
        write_report(
            spark,
            folder,
            f"fold-{format_day(day)}",
            {"unreadable_lines": int(n_malformed)},
        )
        _write_snapshot(profiles.evict_idle_devices(sums, day, rule), folder, day)


def _write_snapshot(counters: DataFrame, folder: str, day: date) -> None:
    """Write a day's flat counters, then serialize them to text. The text output's marker commits the snapshot."""
    flat_folders = _flat_snapshot_folders(counters.sparkSession, folder)
    flat_folders.write_day(counters.select(*COUNTER_KEY, "weight", "time"), day)
    _snapshot_folders(counters.sparkSession, folder).write_day(
        _serialize_documents(flat_folders.read(_COUNTERS, [day])), day
    )


def _serialize_documents(counters: DataFrame) -> DataFrame:
    def build_lines(df: DataFrame, colocated: bool) -> DataFrame:
        return profile_text.assemble_documents(df, together=colocated).select(
            profile_text.format_document_line()
        )

    return apply_per_key(counters, ["deviceid"], build_lines)


def _read_snapshot_counters(spark: SparkSession, folder: str, *days: date) -> DataFrame:
    """Read the counters for ``days``, falling back to text because imported snapshots have no Parquet copy."""
    flat_folders = _flat_snapshot_folders(spark, folder)
    if flat_folders.finished_days().issuperset(days):
        return _format_result(flat_folders.read(_COUNTERS, days))
    return _format_result(
        profile_text.stored_counters(
            _snapshot_folders(spark, folder).read(_LINES, days)
        )
    )


def _format_result(counters: DataFrame, *leading_cols: Column) -> DataFrame:
    non_null_counters = counters.filter(F.col("weight").isNotNull())
    last_day = epoch_date(F.col("time")).alias("last_day")
    return non_null_counters.select(
        *leading_cols, *COUNTER_KEY, "weight", last_day
    ).withColumnRenamed("deviceid", "uid")
