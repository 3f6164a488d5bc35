"""DuckDB reference queries for the expected output of the log streams once all files are processed."""

from adloom.plans.common_sql import (
    CLICKS,
    ATTRIBUTION_CONDITION,
    DOCUMENTS,
    PUSHES,
    SHOW_CLICK_SAMPLES,
    as_date,
    fill_missing_columns,
)
from adloom.plans.profile_features_sql import ACTIVITY_COLUMNS
from adloom.plans.profile_store_sql import PROFILE_BACKFILL_SQL

STREAM_DAILY_COUNTS_SQL = f"""
WITH {PUSHES}
SELECT coalesce(push_time::DATE, day) AS event_day, {fill_missing_columns("deviceid")}, count(*) FILTER (show_type = '1') AS n_imp,
       count(*) FILTER (click_type = '1') AS n_clk, count(*) FILTER (push_time::DATE < day) AS n_late
FROM pushes WHERE show_type = '1' OR click_type = '1' GROUP BY 1, 2
"""

STREAM_PROFILE_FOLD_SQL = PROFILE_BACKFILL_SQL

STREAM_CTR_SAMPLES_SQL = f"""
WITH {DOCUMENTS}, {SHOW_CLICK_SAMPLES},
totals AS (
    SELECT uid AS deviceid, {as_date("snap_day")} + 2 AS sample_day, max((doc ->> '$.imp.cnt')::DOUBLE) AS imp,
           max((doc ->> '$.clk.cnt')::DOUBLE) AS clk
    FROM documents GROUP BY ALL)
SELECT uid, deviceid, cid, crid, bundle, bid_floor, label, sample_day, totals.deviceid IS NOT NULL AS has_profile,
       {ACTIVITY_COLUMNS}
FROM show_click_samples LEFT JOIN totals USING (deviceid, sample_day)
"""

STREAM_ATTRIBUTION_SQL = f"""
WITH {CLICKS},
counted AS (
    SELECT uid, day AS click_day, count(*) AS n_clicks,
           (SELECT count(*) FROM conversions WHERE {ATTRIBUTION_CONDITION}) AS n_conversions
    FROM clicks WHERE uid IS NOT NULL GROUP BY uid, day)
SELECT *, (n_conversions > 0)::INT AS label FROM counted
"""
