"""DuckDB reference queries for the vocabulary jobs."""

from adloom.plans.common_sql import TOKENS

VOCABULARY = f"""{TOKENS},
vocabulary AS (
    SELECT token, slot, count(*) AS n_samples, sum(is_click)::BIGINT AS n_clicks, min(idx_date) AS first_date,
           max(idx_date) AS last_date
    FROM tokens GROUP BY token, slot)"""

TOKEN_VOCABULARY_SQL = f"WITH {VOCABULARY} SELECT * FROM vocabulary"

VOCABULARY_GROWTH_DAILY_SQL = f"""
WITH {VOCABULARY},
days AS (
    SELECT idx_date, count(DISTINCT row_id) AS n_samples, count(DISTINCT token) AS n_tokens FROM tokens GROUP BY ALL)
SELECT *, (SELECT count(*) FROM vocabulary WHERE first_date = idx_date) AS n_new,
       (SELECT count(*) FROM vocabulary WHERE first_date <= idx_date) AS dictionary_size
FROM days
"""
