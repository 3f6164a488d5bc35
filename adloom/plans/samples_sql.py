"""DuckDB reference queries for the sample jobs."""

from adloom.plans.common_sql import (
    ARRIVAL_DAY,
    CLICKS,
    ATTRIBUTION_CONDITION,
    LATEST_DAY,
    PUSHES,
    SHOW_CLICK_SAMPLES,
    as_date,
    fill_missing,
    fill_missing_columns,
    number,
    parse_price,
)
from adloom.plans.profile_features_sql import FEATURE_COLUMNS, RANKED_INTERESTS

_TEXT_COLUMNS = "uid deviceid show_type click_type bid_floor advertiser_id cid crid bundle osv os adtype city".split()
_CLEANED_COLUMNS = f"""{fill_missing_columns("uid")}, push_time, {fill_missing_columns("deviceid show_type click_type")}, {parse_price("bid_floor")},
    {fill_missing_columns("advertiser_id cid crid bundle osv os adtype city")}, day AS sample_day"""

CTR_SAMPLES_DAILY_SQL = f"""
WITH {PUSHES}
SELECT {_CLEANED_COLUMNS}, ({number("pushes.click_type")})::FLOAT AS label,
       count(*) OVER (PARTITION BY day) > 10000 AS published
FROM pushes WHERE show_type = '1'
"""

CVR_SAMPLES_DAILY_SQL = f"""
WITH {CLICKS}
SELECT {_CLEANED_COLUMNS}, (affpub IS NOT NULL)::FLOAT AS label,
       count(*) OVER (PARTITION BY day) > 1000 AND day + 6 <= {LATEST_DAY} AS published
FROM clicks LEFT JOIN conversions ON {ATTRIBUTION_CONDITION}
"""

SAMPLES_WITH_PROFILES = f"""{RANKED_INTERESTS}, {SHOW_CLICK_SAMPLES},
newest AS (
    SELECT line_id, uid AS deviceid, {as_date("snap_day")} + 2 AS sample_day, bare, bucketed,
           max(interests.imp) OVER device AS imp, max(interests.clk) OVER device AS clk
    FROM documents LEFT JOIN interests USING (line_id) WINDOW device AS (PARTITION BY uid, snap_day)
    QUALIFY row_number() OVER (PARTITION BY uid, snap_day ORDER BY coalesce(time, -1) DESC, line DESC) = 1),
enriched AS (
    SELECT show_click_samples.*, line_id IS NOT NULL AS has_profile, {FEATURE_COLUMNS}
    FROM show_click_samples LEFT JOIN newest USING (deviceid, sample_day))"""

CTR_SAMPLES_WITH_PROFILES_SQL = f"""
WITH {SAMPLES_WITH_PROFILES} SELECT *, count(*) OVER (PARTITION BY sample_day) > 10000 AS published FROM enriched
"""

NIGHTLY_SAMPLE_CATCH_UP_SQL = f"""
WITH {CLICKS},
due AS (
    SELECT 'ctr' AS task, {LATEST_DAY} - age::INT AS day, 10000 AS gate FROM range(0, 7) AS ages(age)
    UNION ALL SELECT 'cvr', {LATEST_DAY} - age::INT, 1000 FROM range(6, 14) AS ages(age)),
finished AS (SELECT task, {as_date("day")} AS day FROM job_ledger),
labelled AS (
    SELECT 'ctr' AS task, day, {number("click_type")} AS label FROM pushes WHERE show_type = '1'
    UNION ALL SELECT 'cvr', day, (affpub IS NOT NULL)::INT FROM clicks LEFT JOIN conversions ON {ATTRIBUTION_CONDITION})
SELECT task, day, 'skipped' AS status, NULL::BIGINT AS n_rows, NULL::DOUBLE AS label_mean
FROM due SEMI JOIN finished USING (task, day)
UNION ALL
SELECT task, day, if(count(labelled.day) > gate, 'written', 'too_small'), count(labelled.day), avg(label)
FROM due ANTI JOIN finished USING (task, day) LEFT JOIN labelled USING (task, day)
WHERE day IS NOT NULL GROUP BY task, day, gate
"""

MISSING_DAYS_SQL = f"""
WITH {PUSHES},
finished AS (SELECT task, {as_date("day")} AS day FROM job_ledger),
calendar AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM pushes),
missing AS (SELECT task, calendar.day FROM finished, calendar EXCEPT SELECT task, day FROM finished)
SELECT task, day, (SELECT count(*) FROM pushes WHERE pushes.day = missing.day) AS n_log_rows,
       (SELECT max(day) FROM finished WHERE finished.task = missing.task AND finished.day < missing.day) AS last_done
FROM missing
"""

LABEL_STATS_DAILY_SQL = f"""
WITH logged AS (
    SELECT 'push' AS source, {ARRIVAL_DAY} AS day, show_type = '1' AS is_sample, {number("click_type")} AS label
    FROM push_log
    UNION ALL
    SELECT 'show_click', {ARRIVAL_DAY}, isclick IN (0, 1) AND btype IS DISTINCT FROM '2', isclick FROM show_click_log)
SELECT source, day, count(*) AS n_rows, count(*) FILTER (is_sample) AS n_samples,
       count(label) FILTER (is_sample) AS n_labelled, avg(label) FILTER (is_sample) AS label_mean,
       n_samples > 10000 AS passes_gate
FROM logged GROUP BY source, day
"""

LOG_CLEANING_REPORT_SQL = f"""
WITH {PUSHES},
cells AS (SELECT day, unnest({_TEXT_COLUMNS}) AS column_name, unnest([{", ".join(_TEXT_COLUMNS)}]) AS cell FROM pushes)
SELECT day, column_name, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_null,
       count(*) FILTER (cell = '') AS n_empty, count(*) FILTER (cell = '_') AS n_placeholder,
       if(column_name = 'bid_floor', count(*) FILTER (cell <> '' AND {number("cell")} IS NULL), NULL) AS n_unparsable
FROM cells GROUP BY day, column_name
"""

EXAMPLE_RECORDS_ROUND_TRIP_SQL = f"""
SELECT {fill_missing_columns("uid deviceid bundle")}, [{fill_missing("advertiser_id")}, {fill_missing("cid")}, {fill_missing("crid")}] AS ad_path,
       (year || month || day)::BIGINT AS sample_day, (click_type IS NOT DISTINCT FROM '1')::FLOAT AS label
FROM push_log WHERE show_type = '1'
"""
