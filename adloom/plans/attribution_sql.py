"""DuckDB reference queries for the attribution reports."""

from adloom.plans.common_sql import (
    CLICKS,
    ATTRIBUTION_CONDITION,
    LATEST_DAY,
    as_date,
    fill_missing_columns,
)

_FIRST_CONVERSION = (
    f"(SELECT min(conv_day) FROM conversions WHERE {ATTRIBUTION_CONDITION})"
)

CVR_SAMPLES_ONE_PER_CLICK_SQL = f"""
WITH {CLICKS},
matched AS (
    SELECT *, (SELECT count(*) FROM conversions WHERE {ATTRIBUTION_CONDITION}) AS n_conversions,
           {_FIRST_CONVERSION} AS first_conv_day
    FROM clicks)
SELECT {fill_missing_columns("uid deviceid cid")}, day AS sample_day, (n_conversions > 0)::INT AS label, n_conversions,
       first_conv_day, day + 6 <= {LATEST_DAY} AS mature
FROM matched
"""

ATTRIBUTION_AUDIT_SQL = f"""
WITH {CLICKS},
reports AS (SELECT affpub, aff_id, {as_date("day")} AS conv_day FROM conversion_log),
judged AS (
    SELECT conv_day, affpub, CASE
        WHEN aff_id IS DISTINCT FROM '157' THEN 'other_network'
        WHEN NOT EXISTS (FROM clicks WHERE affpub = uid) THEN 'no_click'
        WHEN EXISTS (FROM clicks WHERE {ATTRIBUTION_CONDITION}) THEN 'attributed'
        WHEN EXISTS (FROM clicks WHERE affpub = uid AND conv_day > day) THEN 'too_late'
        ELSE 'before_click' END AS status
    FROM reports)
SELECT conv_day AS day, status, count(*) AS n, count(DISTINCT affpub) AS n_affpubs FROM judged GROUP BY ALL
"""

CONVERSION_LAG_CURVE_SQL = f"""
WITH {CLICKS},
lagged AS (
    SELECT {fill_missing_columns("advertiser_id")}, {_FIRST_CONVERSION} - day AS lag FROM clicks WHERE day + 6 <= {LATEST_DAY})
SELECT advertiser_id, lag_days::INT AS lag_days, count(*) AS n_clicks, count(*) FILTER (lag = lag_days) AS n_converted,
       count(*) FILTER (lag <= lag_days) / count(*) AS cum_cvr
FROM lagged, range(7) AS lags(lag_days) GROUP BY advertiser_id, lags.lag_days
"""

CAMPAIGN_FUNNEL_DAILY_SQL = f"""
WITH {CLICKS},
flagged AS (
    SELECT day, {fill_missing_columns("advertiser_id cid")}, show_type = '1' AS shown, click_type = '1' AS clicked,
           {_FIRST_CONVERSION} IS NOT NULL AS converted
    FROM pushes)
SELECT day, advertiser_id, cid, count(*) AS n_pushes, count(*) FILTER (shown) AS n_imp,
       count(*) FILTER (clicked) AS n_clk, count(*) FILTER (clicked AND converted) AS n_converted,
       count(*) FILTER (shown AND clicked) / nullif(n_imp, 0) AS ctr, n_converted / nullif(n_clk, 0) AS cvr
FROM flagged GROUP BY day, advertiser_id, cid
"""
