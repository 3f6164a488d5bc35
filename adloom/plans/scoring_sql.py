"""DuckDB reference queries for the scoring jobs."""

from adloom.plans.common_sql import (
    SCORE_BUCKET,
    MODEL_SCORES,
    TOKENS,
    mean_rank,
    rank_auc,
)
from adloom.plans.metrics_sql import OFFLINE_REPORT

_SCORED = f"""{TOKENS}, {MODEL_SCORES},
scored AS (
    SELECT requestid, user_id, combination_un_id, idx_date, is_click AS label, prob
    FROM valid_samples JOIN model_scores USING (row_id))"""

SCORE_SAMPLES_SQL = f"WITH {_SCORED} SELECT * FROM scored"

EVALUATE_CHECKPOINT_SQL = f"""
WITH {_SCORED},
ranked AS (SELECT idx_date, label, prob AS p, {mean_rank("idx_date", SCORE_BUCKET)} AS mean_rank FROM scored)
SELECT idx_date, count(*) AS cnt, avg(label) AS ctr, avg(p) AS prob, if(ctr = 0, 0, prob / ctr) AS pcoc,
       avg(abs(label - p)) AS mae, {rank_auc()} AS auc, avg(-ln(if(label = 1, p, 1 - p))) AS loss
FROM ranked GROUP BY idx_date
"""

CHECKPOINT_OFFLINE_REPORT_SQL = f"""
WITH {_SCORED}, usable AS (SELECT 1 AS task, user_id, label, prob FROM scored), {OFFLINE_REPORT}
"""
