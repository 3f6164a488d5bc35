"""DuckDB reference queries for the expected output of the model streams once all files are processed."""

from adloom.plans.common_sql import SCORE_BUCKET, MODEL_SCORES, REQUEST_TOKENS
from adloom.plans.metrics_sql import VALID_PREDICTIONS, auc_by
from adloom.plans.vocabulary_sql import VOCABULARY

STREAM_EVAL_METRICS_SQL = f"""
WITH {VALID_PREDICTIONS}
SELECT task, pred_day, n AS cnt, ctr, mean_prob AS prob, if(ctr = 0, 0, mean_prob / ctr) AS pcoc, mae, auc
FROM {auc_by("task, pred_day", SCORE_BUCKET)}
"""

STREAM_VOCABULARY_LAST_SEEN_SQL = (
    f"WITH {VOCABULARY} SELECT token, n_samples, last_date FROM vocabulary"
)

STREAM_REQUEST_SCORING_SQL = f"""
WITH {REQUEST_TOKENS}, {MODEL_SCORES}
SELECT requestid, request_time, prob FROM whole_requests JOIN model_scores USING (row_id)
"""
