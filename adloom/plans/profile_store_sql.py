"""DuckDB reference queries for the profile store jobs."""

from adloom.plans.common_sql import (
    DOCUMENTS,
    EVENTS,
    LATEST_DAY,
    STORED_COUNTERS,
    as_date,
)

_LAST_DAY = "if(max(time) > 0, DATE '1970-01-01' + (max(time) // 86400)::INT, NULL)"
_ACTIVE_DAYS = """active_days AS (
    SELECT *, day - lag(day) OVER (PARTITION BY deviceid ORDER BY day) AS gap
    FROM (SELECT DISTINCT deviceid, day FROM log_events))"""

DECAYED_COUNTERS = f"""{EVENTS}, {_ACTIVE_DAYS},
lives AS (
    SELECT deviceid, max(day) FILTER (gap IS NULL OR gap > 91) AS began, max(day) AS last_day
    FROM active_days GROUP BY deviceid),
decayed AS (
    SELECT deviceid, evt, ctx, ctx_key, sum(pow(0.98, {LATEST_DAY} - day)) AS weight, last_day
    FROM keyed_events JOIN lives USING (deviceid) WHERE day >= began AND {LATEST_DAY} - last_day <= 90
    GROUP BY deviceid, evt, ctx, ctx_key, last_day)"""


def _advance_snapshot_sql(
    base_day: str, target_day: str, event_filter: str = "true"
) -> str:
    """Build SQL that advances the ``base_day`` snapshot to each ``target_day``. Profiles reset after eviction."""
    return f"""
WITH {EVENTS}, {STORED_COUNTERS},
span AS (
    SELECT *, {target_day} AS last
    FROM (SELECT snap_day, {as_date("snap_day")} AS base FROM (SELECT {base_day} AS snap_day FROM profile_lines))),
old_devices AS (SELECT uid, {_LAST_DAY} AS old_day FROM documents SEMI JOIN span USING (snap_day) GROUP BY uid),
new_events AS (
    SELECT last, base, deviceid AS uid, keyed_events.* FROM keyed_events, span
    WHERE day > base AND day <= last AND {event_filter}),
returns AS (
    SELECT *, day - coalesce(lag(day) OVER (PARTITION BY last, uid ORDER BY day), old_day) AS gap
    FROM (SELECT DISTINCT last, base, uid, day FROM new_events) LEFT JOIN old_devices USING (uid)),
new_devices AS (
    SELECT last, uid, max(day) AS new_day, max(day) FILTER (gap > 91 AND day > base + 1) AS began
    FROM returns GROUP BY last, uid),
contributions AS (
    SELECT last, uid, evt, ctx, ctx_key, weight, base AS added FROM stored_counters JOIN span USING (snap_day)
    UNION ALL SELECT last, uid, evt, ctx, ctx_key, 1, day FROM new_events)
SELECT last AS day, uid, evt, ctx, ctx_key, sum(weight * pow(0.98, last - added)) AS weight,
       coalesce(new_day, old_day) AS last_day
FROM contributions LEFT JOIN old_devices USING (uid) LEFT JOIN new_devices USING (last, uid)
WHERE coalesce(added >= began, true) AND coalesce(last - last_day <= 90, true)
GROUP BY ALL HAVING sum(contributions.weight) > 0
"""


PROFILE_DAILY_COUNTS_SQL = (
    f"WITH {EVENTS} SELECT *, count(*) AS n FROM keyed_events GROUP BY ALL"
)

PROFILE_DAILY_DOCUMENTS_SQL = rf"""
WITH {EVENTS},
counts AS (SELECT *, count(*) AS n FROM keyed_events WHERE NOT regexp_matches(deviceid, '[\t\r\n]') GROUP BY ALL),
members AS (
    SELECT day, deviceid, evt, ctx, '"' || ctx || '":' || if(ctx = 'cnt', max(n)::VARCHAR,
               '{{' || string_agg(to_json(ctx_key) || ':' || n, ',' ORDER BY ctx_key) || '}}') AS member
    FROM counts GROUP BY day, deviceid, evt, ctx),
sections AS (
    SELECT day, deviceid, evt, '"' || evt || '":{{' || string_agg(member, ','
               ORDER BY list_position(['cnt', 'osv', 'advertiser_id', 'bundle', 'cid', 'crid'], ctx)) || '}}' AS section
    FROM members GROUP BY day, deviceid, evt)
SELECT day, deviceid, deviceid || chr(9) || chr(9) || '{{"time":' || epoch(day)::BIGINT || ','
           || string_agg(section, ',' ORDER BY evt DESC) || '}}' AS line
FROM sections GROUP BY day, deviceid
"""

PROFILE_DAILY_FOLD_SQL = f"SELECT * EXCLUDE (day) FROM ({_advance_snapshot_sql('max(snap_day)', 'base + 1')})"

PROFILE_CATCH_UP_SQL = f"SELECT * EXCLUDE (day) FROM ({_advance_snapshot_sql('min(snap_day)', LATEST_DAY)})"

PROFILE_SNAPSHOTS_FROM_DOCUMENTS_SQL = _advance_snapshot_sql(
    "min(snap_day)",
    f"unnest(generate_series(base + 1, {LATEST_DAY}, INTERVAL 1 DAY))::DATE",
    r"NOT regexp_matches(deviceid, '[\t\r\n]')",
)

PROFILE_BACKFILL_SQL = f"WITH {DECAYED_COUNTERS} SELECT * FROM decayed"

PROFILE_LINES_PARSE_SQL = f"""
WITH {STORED_COUNTERS} SELECT snap_day, uid, time AS last_time, evt, ctx, ctx_key, weight FROM stored_counters
"""

PROFILE_MERGE_SQL = f"""
WITH {STORED_COUNTERS},
times AS (SELECT uid, greatest(max(time), -1) AS last_time FROM documents GROUP BY uid)
SELECT uid, evt, ctx, ctx_key, sum(weight) AS weight, last_time
FROM stored_counters JOIN times USING (uid) GROUP BY ALL HAVING sum(stored_counters.weight) > 0
"""

PROFILE_OVERLAY_SQL = f"""
WITH {STORED_COUNTERS},
winners AS (
    SELECT line_id, evt FROM documents, (VALUES ('imp'), ('clk')) AS kinds(evt) WHERE json_exists(doc, evt)
    QUALIFY row_number() OVER (PARTITION BY uid, evt ORDER BY snap_day DESC, line DESC) = 1)
SELECT uid, evt, ctx, ctx_key, weight, snap_day AS from_day FROM stored_counters JOIN winners USING (line_id, evt)
"""

PROFILE_EVICTION_SQL = f"""
WITH {DOCUMENTS}
SELECT uid, {_LAST_DAY} AS last_day, ({as_date("snap_day")} + 1 - last_day)::INT AS idle_days,
       coalesce(idle_days > 90, false) AS evicted, count(*) AS n_lines
FROM documents WHERE snap_day = (SELECT max(snap_day) FROM profile_lines) GROUP BY uid, snap_day
"""

PROFILE_STORE_SIZE_DAILY_SQL = f"""
WITH {EVENTS}, {_ACTIVE_DAYS},
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS today FROM pushes),
devices AS (
    SELECT today, deviceid, today - max(day) AS idle, arg_max_null(gap, day) AS gap
    FROM calendar LEFT JOIN active_days ON day <= today GROUP BY today, deviceid)
SELECT today AS day, count(*) FILTER (idle = 0) AS n_active, count(*) FILTER (idle = 0 AND gap IS NULL) AS n_new,
       count(*) FILTER (idle = 0 AND gap > 91) AS n_restarted, count(*) FILTER (idle = 91) AS n_evicted,
       count(*) FILTER (idle <= 90) AS n_stored
FROM devices GROUP BY today
"""
