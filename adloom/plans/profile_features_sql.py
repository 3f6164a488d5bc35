"""DuckDB reference queries for the profile feature jobs."""

from adloom.plans.common_sql import (
    COUNT_EDGES,
    DOCUMENTS,
    EVENTS,
    RATE_EDGES,
    SHOW_CLICK_SAMPLES,
    STORED_COUNTERS,
    as_date,
    bucket,
    fill_missing_columns,
)
from adloom.plans.profile_store_sql import DECAYED_COUNTERS
from adloom.sources.profile_text import CONTEXTS

_SEQUENCE_CONTEXTS = ["advertiser_id", "cid", "crid", "adid"]


def _pad_sequence(keys_expr: str) -> str:
    return f"list_resize(coalesce({keys_expr}, []), 50, '_')"


RANKED_INTERESTS = f"""{STORED_COUNTERS},
ranked AS (
    SELECT line_id, evt, ctx, max(weight) AS total, list(ctx_key ORDER BY weight DESC, ctx_key) AS bare,
           list(ctx_key || '_' || {bucket("weight", COUNT_EDGES)} ORDER BY weight DESC, ctx_key) AS bucketed
    FROM stored_counters GROUP BY line_id, evt, ctx),
interests AS (
    SELECT line_id, max(total) FILTER (evt = 'imp' AND ctx = 'cnt') AS imp,
           max(total) FILTER (evt = 'clk' AND ctx = 'cnt') AS clk,
           map_from_entries(list((ctx || '_' || evt, bare))) AS bare,
           map_from_entries(list((ctx || '_' || evt, bucketed))) AS bucketed
    FROM ranked GROUP BY line_id)"""

ACTIVITY_COLUMNS = f"""{bucket("coalesce(imp, 0)", COUNT_EDGES)}::VARCHAR AS u_imp_cnt_d90,
    {bucket("coalesce(clk, 0)", COUNT_EDGES)}::VARCHAR AS u_clk_cnt_d90,
    {bucket("coalesce(clk, 0) / (coalesce(imp, 0) + 1e-20)", RATE_EDGES)}::VARCHAR AS u_ctr_d90"""

FEATURE_COLUMNS = ",\n".join(
    [ACTIVITY_COLUMNS]
    + [
        _pad_sequence(f"{map_col}['{ctx}_{evt}']")
        + f" AS {alias_template.format(f'{ctx}_{evt}')}"
        for map_col, alias_template, contexts in (
            ("bucketed", "u_{}_cnt_d90", CONTEXTS),
            ("bare", "u_v_{}_d90", _SEQUENCE_CONTEXTS),
        )
        for evt in ("imp", "clk")
        for ctx in contexts
    ]
)

PROFILE_FEATURE_TABLE_SQL = f"""
WITH {RANKED_INTERESTS} SELECT snap_day, uid, {FEATURE_COLUMNS} FROM documents LEFT JOIN interests USING (line_id)
"""

PROFILE_SEQUENCES_MASKED_SQL = f"""
WITH {RANKED_INTERESTS},
wanted AS (SELECT *, unnest({_SEQUENCE_CONTEXTS}) AS ctx FROM documents, (VALUES ('imp'), ('clk')) AS kinds(evt))
SELECT snap_day, uid, evt, ctx, {_pad_sequence("bare")} AS seq, list_transform(seq, lambda key: (key <> '_')::FLOAT) AS mask,
       array_to_string(seq, ',') AS seq_text, coalesce(len(bare), 0)::INT AS n_keys
FROM wanted LEFT JOIN ranked USING (line_id, evt, ctx)
"""

PROFILE_TOP_KEYS_SQL = f"""
WITH {DECAYED_COUNTERS},
rounded AS (SELECT * REPLACE (round(weight, 6) AS weight) FROM decayed WHERE ctx <> 'cnt')
SELECT deviceid, evt, ctx,
       row_number() OVER (PARTITION BY deviceid, evt, ctx ORDER BY weight DESC, ctx_key)::INT AS rank,
       ctx_key, weight, {bucket("weight", COUNT_EDGES)}::INT AS bucket
FROM rounded QUALIFY rank <= 50
"""

POINT_IN_TIME_PROFILE_SAMPLES_SQL = f"""
WITH {EVENTS},
impressions AS (
    SELECT {fill_missing_columns("uid deviceid cid")}, day AS sample_day, (click_type IS NOT DISTINCT FROM '1')::INT AS label
    FROM pushes WHERE show_type = '1'),
visible AS (
    SELECT *, day - lag(day) OVER (PARTITION BY deviceid, sample_day ORDER BY day) AS gap
    FROM (SELECT DISTINCT deviceid, sample_day FROM impressions) JOIN log_events USING (deviceid)
    WHERE day <= sample_day - 2),
history AS (
    SELECT deviceid, sample_day, cid, if(evt = 'imp', pow(0.98, sample_day - 2 - day), 0) AS imp,
           if(evt = 'clk', pow(0.98, sample_day - 2 - day), 0) AS clk
    FROM visible WINDOW device AS (PARTITION BY deviceid, sample_day)
    QUALIFY day >= max(if(gap <= 91, NULL, day)) OVER device AND max(day) OVER device >= sample_day - 92),
totals AS (SELECT deviceid, sample_day, sum(imp) AS imp, sum(clk) AS clk FROM history GROUP BY ALL),
campaigns AS (SELECT deviceid, sample_day, cid, sum(imp) AS imp, sum(clk) AS clk FROM history GROUP BY ALL)
SELECT impressions.*, coalesce(totals.imp, 0) AS imp_weight, coalesce(totals.clk, 0) AS clk_weight,
       coalesce(campaigns.imp, 0) AS cid_imp_weight, coalesce(campaigns.clk, 0) AS cid_clk_weight
FROM impressions LEFT JOIN totals USING (deviceid, sample_day) LEFT JOIN campaigns USING (deviceid, sample_day, cid)
"""

PROFILE_JOIN_COVERAGE_SQL = f"""
WITH {DOCUMENTS}, {SHOW_CLICK_SAMPLES},
judged AS (
    SELECT sample_day, deviceid, label, CASE
        WHEN sample_day - 2 NOT IN (SELECT {as_date("snap_day")} FROM profile_lines) THEN 'no_snapshot'
        WHEN deviceid = '_' THEN 'anonymous'
        WHEN EXISTS (FROM documents WHERE documents.uid = deviceid AND {as_date("snap_day")} = sample_day - 2)
            THEN 'matched'
        ELSE 'unmatched' END AS status
    FROM show_click_samples)
SELECT sample_day, status, count(*) AS n_samples, count(DISTINCT deviceid) AS n_devices, avg(label) AS ctr,
       count(*) / sum(count(*)) OVER (PARTITION BY sample_day) AS share
FROM judged GROUP BY sample_day, status
"""
