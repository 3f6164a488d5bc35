"""DuckDB reference queries for the counter jobs."""

from adloom.plans.common_sql import as_date, bucket, fill_missing

_IMPRESSIONS = f"""impressions AS MATERIALIZED (
    SELECT * REPLACE ({fill_missing("user_id")} AS user_id), user_id AS logged_user_id, row_number() OVER () AS row_id,
           {as_date("idx_date")} AS day, is_click IS NOT DISTINCT FROM 1 AS clicked,
           hour(log_time) AS day_h, dayofweek(log_time) + 1 AS week_day
    FROM rank_log)"""
# Unpivot to one row per impression and column, with values cast to strings.
_CELLS = f"""{_IMPRESSIONS},
cells AS (
    UNPIVOT (SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id))::VARCHAR, '') FROM impressions)
    ON COLUMNS(* EXCLUDE (row_id)) INTO NAME ctx VALUE cell)"""


def _expand_horizons(*templates: str) -> str:
    """Render the SELECT expressions for each ``{n}``-day horizon; ``{window}`` filters ``past`` rows to it."""
    return ",\n       ".join(
        template.format(n=n, window=f"today.day - past.day BETWEEN 1 AND {n}")
        for n in (1, 7, 15)
        for template in templates
    )


_COUNTS = (
    "count(*) FILTER ({window}) AS imp_cnt_{n}d",
    "count(*) FILTER ({window} AND clicked) AS clk_cnt_{n}d",
)


def _trailing_window_sql(entity_col: str, agg_exprs: str) -> str:
    return f"""
WITH {_IMPRESSIONS}
SELECT {entity_col}, today.idx_date, {agg_exprs}
FROM (SELECT DISTINCT {entity_col}, idx_date, day FROM impressions) AS today JOIN impressions AS past USING ({entity_col})
GROUP BY {entity_col}, today.idx_date
"""


def _trailing_counts_sql(entity_col: str, distinct_col: str) -> str:
    distinct_counts = (
        f"count(DISTINCT {distinct_col}) FILTER ({{window}}) AS imp_dcnt_{{n}}d",
        f"count(DISTINCT {distinct_col}) FILTER ({{window}} AND clicked) AS clk_dcnt_{{n}}d",
    )
    return _trailing_window_sql(
        entity_col, _expand_horizons(*_COUNTS, *distinct_counts)
    )


def _keyed_counters_sql(entity_type: str, entity_col: str) -> str:
    agg_exprs = _expand_horizons(
        *_COUNTS, "coalesce(clk_cnt_{n}d / nullif(imp_cnt_{n}d, 0), 0) AS ctr_{n}d"
    )
    return f"""
WITH {_CELLS},
keyed AS (
    SELECT {entity_col}, idx_date, day, clicked, ctx, {fill_missing("cell")} AS ctx_value FROM cells JOIN impressions USING (row_id)
    WHERE '{entity_type}__kv_' || ctx || '_imp_cnt_1d' IN (SELECT name FROM feature_schema))
SELECT {entity_col}, today.idx_date, ctx, ctx_value, {agg_exprs}
FROM (SELECT DISTINCT * EXCLUDE (clicked) FROM keyed) AS today JOIN keyed AS past USING ({entity_col}, ctx, ctx_value)
GROUP BY {entity_col}, today.idx_date, ctx, ctx_value
"""


USER_TRAILING_COUNTS_SQL = _trailing_counts_sql("user_id", "combination_un_id")

ITEM_TRAILING_COUNTS_SQL = _trailing_counts_sql("combination_un_id", "user_id")

ITEM_TRAILING_PV_STATS_SQL = _trailing_window_sql(
    "combination_un_id",
    _expand_horizons(
        "coalesce(sum(u_pv) FILTER ({window}), 0)::BIGINT AS sum_u_pv_{n}d",
        "coalesce(max(u_pv) FILTER ({window}), 0) AS max_u_pv_{n}d",
        "coalesce(min(u_pv) FILTER ({window}), 0) AS min_u_pv_{n}d",
        "coalesce(avg(u_pv) FILTER ({window}), 0) AS avg_u_pv_{n}d",
    ),
)

USER_KEYED_COUNTERS_SQL = _keyed_counters_sql("user", "user_id")

ITEM_KEYED_COUNTERS_SQL = _keyed_counters_sql("item", "combination_un_id")

WIDE_FEATURE_ROWS_SQL = f"""
WITH {_CELLS},
plain AS (SELECT row_id, ctx, {fill_missing("replace(cell, chr(2), '')")} AS field FROM cells),
ids AS (
    SELECT row_id, day, clicked, u_pv, field AS user_key, combination_un_id::VARCHAR AS ad_key
    FROM impressions JOIN plain USING (row_id) WHERE ctx = 'user_id'),
sides AS (
    SELECT *, 'user' AS side, user_key AS entity, ad_key AS partner, 'combination_un_id' AS partner_name FROM ids
    UNION ALL SELECT *, 'item', ad_key, user_key, 'user_id' FROM ids),
horizons AS (SELECT unnest([1, 7, 15]) AS n),
totals AS (
    SELECT side, entity, today.day, n,
           ['imp_cnt', 'clk_cnt', 'imp_' || partner_name || '_dcnt', 'clk_' || partner_name || '_dcnt',
            'sum_u_pv', 'max_u_pv', 'min_u_pv', 'avg_u_pv'] AS measures,
           [count(*), count(*) FILTER (clicked), count(DISTINCT partner), count(DISTINCT partner) FILTER (clicked),
            sum(u_pv), max(u_pv), min(u_pv), avg(u_pv)] AS amounts
    FROM (SELECT DISTINCT side, entity, day FROM sides) AS today JOIN sides AS past USING (side, entity), horizons
    WHERE today.day - past.day BETWEEN 1 AND n GROUP BY side, entity, today.day, n, partner_name),
keyed AS (
    SELECT row_id, side, entity, day, clicked, ctx, field FROM sides JOIN plain USING (row_id)
    WHERE side || '__kv_' || ctx || '_imp_cnt_1d' IN (SELECT name FROM feature_schema)),
keyed_totals AS (
    SELECT side, entity, ctx, field, today.day, n,
           ['kv_' || ctx || '_imp_cnt', 'kv_' || ctx || '_clk_cnt', 'kv_' || ctx || '_clk_div_imp_cnt'] AS measures,
           [count(*), count(*) FILTER (clicked), avg(clicked::INT)] AS amounts
    FROM (SELECT DISTINCT side, entity, ctx, field, day FROM keyed) AS today
    JOIN keyed AS past USING (side, entity, ctx, field), horizons
    WHERE today.day - past.day BETWEEN 1 AND n GROUP BY side, entity, ctx, field, today.day, n),
counters AS (
    SELECT row_id, side || '__' || unnest(measures) || '_' || n || 'd' AS name, unnest(amounts) AS amount
    FROM (SELECT row_id, side, n, measures, amounts FROM sides JOIN totals USING (side, entity, day)
          UNION ALL
          SELECT row_id, side, n, measures, amounts
          FROM keyed JOIN keyed_totals USING (side, entity, ctx, field, day))),
packed AS (
    SELECT row_id, string_agg(coalesce(field, {bucket("coalesce(amount, 0)::FLOAT", "edges")}::VARCHAR, '0'), chr(2)
                              ORDER BY pos) AS features
    FROM (SELECT row_id, feature_schema.* FROM ids, feature_schema)
    LEFT JOIN (SELECT row_id, ctx AS name, field FROM plain) USING (row_id, name)
    LEFT JOIN counters USING (row_id, name)
    GROUP BY row_id)
SELECT requestid, logged_user_id AS user_id, combination_un_id, is_click, features, idx_date
FROM impressions JOIN packed USING (row_id)
"""

_STORED_COUNTS = _expand_horizons(
    "count(*) FILTER (age < {n}) AS imp_cnt_{n}d",
    "count(*) FILTER (age < {n} AND clicked) AS clk_cnt_{n}d",
)
COUNTER_STORE_REFRESH_SQL = f"""
WITH {_IMPRESSIONS},
sides AS (
    SELECT unnest(['user', 'item']) AS side, unnest([user_id, combination_un_id::VARCHAR]) AS entity, clicked, idx_date,
           (SELECT max(day) FROM impressions) - day AS age
    FROM impressions)
SELECT side, entity, {_STORED_COUNTS}, max(idx_date) AS last_date
FROM sides WHERE entity IS NOT NULL AND age < 15 GROUP BY side, entity
"""

CALENDAR_CLICK_RATES_SQL = f"""
WITH {_IMPRESSIONS}
SELECT month(log_time)::INT AS month, week_day::INT AS week_day, day_h::INT AS day_h, count(*) AS n_imp,
       count(*) FILTER (clicked) AS n_clk, n_clk / n_imp AS ctr, count(*) FILTER (log_time::DATE < day) AS n_late
FROM impressions WHERE log_time IS NOT NULL GROUP BY 1, 2, 3
"""
