"""DuckDB reference queries for the prediction reports."""

from adloom.plans.common_sql import SCORE_BUCKET, mean_rank, rank_auc

VALID_PREDICTIONS = """usable AS (
    SELECT * FROM (SELECT user_id, pred_day, weight, unnest([1, 2]) AS task, unnest([label_1, label_2]) AS label,
                          unnest([prob_1, prob_2]) AS prob
                   FROM score_log)
    WHERE label IN (0, 1) AND prob BETWEEN 0 AND 1)"""


def auc_by(group_cols: str, score_expr: str = "prob") -> str:
    """Build a subquery that computes counts, means and AUC of valid predictions, grouped by ``group_cols``."""
    return f"""(
    SELECT {group_cols}, count(*) AS n, sum(label)::BIGINT AS n_pos, {rank_auc()} AS auc, avg(label) AS ctr,
           avg(prob) AS mean_prob, avg(abs(label - prob)) AS mae
    FROM (SELECT *, {mean_rank(group_cols, score_expr)} AS mean_rank FROM usable) GROUP BY {group_cols})"""


_ELIGIBLE = "user_id IS NOT NULL AND n >= 10 AND auc IS NOT NULL"
_GAUC = f"coalesce(sum(n * auc) FILTER ({_ELIGIBLE}) / (sum(n) FILTER ({_ELIGIBLE}) + 1e-10), 0)"

# Requires a preceding CTE named ``usable``.
OFFLINE_REPORT = f"""users AS (SELECT task, {_GAUC} AS gauc FROM {auc_by("task, user_id")} GROUP BY task)
SELECT task, n, auc, gauc, mean_prob / (ctr + 1e-10) AS pcoc, mae, ctr AS real_ctr, mean_prob AS prob
FROM {auc_by("task")} JOIN users USING (task)
"""

OFFLINE_METRICS_REPORT_SQL = f"WITH {VALID_PREDICTIONS}, {OFFLINE_REPORT}"

AUC_EXACT_DAILY_SQL = f"""
WITH {VALID_PREDICTIONS} SELECT task, pred_day, n_pos, n - n_pos AS n_neg, auc FROM {auc_by("task, pred_day")}
"""

ROC_CURVE_BUCKETED_SQL = f"""
WITH {VALID_PREDICTIONS},
bands AS (SELECT task, {SCORE_BUCKET} AS band, sum(label) AS n_pos, sum(1 - label) AS n_neg FROM usable GROUP BY ALL),
curve AS (
    SELECT task, k::INT AS threshold_index, sum(if(band > k, n_pos, 0))::BIGINT AS true_pos,
           sum(if(band > k, n_neg, 0))::BIGINT AS false_pos
    FROM bands, range(4068) AS thresholds(k) GROUP BY task, k)
SELECT curve.*, auc FROM curve JOIN {auc_by("task", SCORE_BUCKET)} USING (task)
"""

USER_AUC_SQL = f"WITH {VALID_PREDICTIONS} SELECT task, user_id, n, n_pos, auc FROM {auc_by('task, user_id')} WHERE {_ELIGIBLE}"

GAUC_DAILY_SQL = f"""
WITH {VALID_PREDICTIONS}
SELECT task, pred_day, count(user_id) AS n_users, count(*) FILTER ({_ELIGIBLE}) AS n_eligible,
       coalesce(sum(n) FILTER ({_ELIGIBLE}), 0)::BIGINT AS n_eligible_rows, {_GAUC} AS gauc
FROM {auc_by("task, pred_day, user_id")} GROUP BY task, pred_day
"""

CALIBRATION_DAILY_SQL = f"""
WITH {VALID_PREDICTIONS}
SELECT task, pred_day, n AS cnt, ctr, mean_prob AS prob, mae, if(ctr = 0, 0, mean_prob / ctr) AS pcoc,
       mean_prob / (ctr + 1e-10) AS pcoc_offline
FROM {auc_by("task, pred_day")}
"""

LOGLOSS_DAILY_SQL = f"""
WITH {VALID_PREDICTIONS},
losses AS (
    SELECT pred_day, task,
           CASE prob WHEN 0 THEN -15 WHEN 1 THEN 15 ELSE least(greatest(ln(prob / (1 - prob)), -15), 15) END AS z,
           ln(1 + exp(if(label = 1, -z, z))) AS row_loss
    FROM usable)
SELECT pred_day, count(*) FILTER (task = 1) AS n_1, count(*) FILTER (task = 2) AS n_2,
       avg(row_loss) FILTER (task = 1) AS loss_1, avg(row_loss) FILTER (task = 2) AS loss_2,
       coalesce(loss_1, 0) + coalesce(loss_2, 0) AS loss
FROM losses GROUP BY pred_day
"""

RUNNING_METRIC_TOTALS_SQL = f"""
WITH {VALID_PREDICTIONS},
weighted AS (SELECT *, if(isfinite(weight) AND weight >= 0, weight, 1) AS w FROM usable)
SELECT task, days.pred_day, count(*) AS cnt, sum(label)::BIGINT AS n_pos, sum(w) AS weight_sum,
       sum(w * label) AS label_sum, sum(w * prob) AS prob_sum, if(label_sum = 0, 0, prob_sum / label_sum) AS pcoc
FROM (SELECT DISTINCT task, pred_day FROM usable) AS days JOIN weighted USING (task)
WHERE weighted.pred_day <= days.pred_day GROUP BY task, days.pred_day
"""
