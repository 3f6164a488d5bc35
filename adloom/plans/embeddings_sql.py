"""DuckDB reference queries for the embedding jobs."""

from adloom.plans.common_sql import MODEL_INPUTS, TOKENS
from adloom.plans.vocabulary_sql import VOCABULARY

EMBEDDING_LOOKUP_SQL = f"""
WITH {TOKENS}, {MODEL_INPUTS}
SELECT requestid, user_id, combination_un_id, idx_date, is_click AS label, inputs, n_unknown
FROM valid_samples JOIN model_inputs USING (row_id)
"""

EMBEDDING_EXPORT_SEEN_SQL = f"""
WITH {VOCABULARY}
SELECT token, sign, coalesce(emb, [0, 0, 0, 0, 0, 0, 0, 0, 0]) AS emb
FROM vocabulary LEFT JOIN token_vectors USING (token)
"""

VOCABULARY_LAST_SEEN_MERGE_SQL = f"""
WITH {VOCABULARY},
seen AS (SELECT token, strptime(last_date, '%Y%m%d') AS seen_at FROM vocabulary)
SELECT token, sign, greatest(stored.last_seen, seen_at) AS last_seen,
       CASE WHEN sign IS NULL THEN 'inserted' WHEN seen_at > stored.last_seen THEN 'updated' ELSE 'kept' END AS change
FROM token_vectors AS stored FULL JOIN seen USING (token)
"""

VOCABULARY_RESTRICT_SQL = """
SELECT sign, token, emb, last_seen FROM token_vectors
QUALIFY row_number() OVER (ORDER BY last_seen DESC, sign) <= least(100000000, ceil(count(*) OVER () / 2))
"""

EMBEDDING_COVERAGE_SQL = f"""
WITH {VOCABULARY},
unused AS (SELECT token FROM token_vectors ANTI JOIN vocabulary USING (token)),
slots AS (SELECT name AS slot FROM feature_schema WHERE is_slot)
SELECT slot, count(token) AS n_tokens, count(token) - count(sign) AS n_unknown_tokens,
       coalesce(sum(n_samples) FILTER (sign IS NULL), 0)::BIGINT AS n_missed_samples,
       1 - n_missed_samples / sum(n_samples) AS hit_rate,
       (SELECT count(*) FROM unused WHERE starts_with(unused.token, slot || chr(1) || chr(1))) AS n_unused_entries
FROM slots LEFT JOIN vocabulary USING (slot) LEFT JOIN token_vectors USING (token) GROUP BY slot
"""
