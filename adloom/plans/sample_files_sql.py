"""DuckDB reference queries for the sample file jobs."""

from adloom.plans.common_sql import VALID_SAMPLES

HAS_DELIMITER_CHARS = r"regexp_matches(concat(user_id, features), '[\t\r\n]')"

SAMPLE_EXPORT_DAILY_SQL = f"""
SELECT idx_date,
       concat(user_id, chr(9), requestid, chr(9), combination_un_id, chr(9), is_click, chr(9), features) AS line
FROM rank_samples WHERE NOT {HAS_DELIMITER_CHARS}
"""

SAMPLE_REJECT_REPORT_SQL = f"""
WITH judged AS (
    SELECT idx_date, CASE
        WHEN coalesce(features, '') = '' THEN 'no_features'
        WHEN {HAS_DELIMITER_CHARS} THEN 'breaks_line'
        WHEN len(string_split(features, chr(2))) < 551 THEN 'too_few'
        WHEN len(string_split(features, chr(2))) > 551 THEN 'too_many'
        WHEN is_click IS NULL OR is_click NOT IN (0, 1) THEN 'bad_label'
        ELSE 'ok' END AS reason
    FROM rank_samples)
SELECT idx_date, reason, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY idx_date) AS share
FROM judged GROUP BY idx_date, reason
"""

FIRST_THOUSAND_SAMPLES_SQL = f"""
WITH {VALID_SAMPLES}
SELECT row_number() OVER (ORDER BY idx_date, requestid, combination_un_id, user_id, is_click, features)::INT
           AS position,
       requestid, user_id, combination_un_id, idx_date, is_click, features
FROM valid_samples QUALIFY position <= 1000
"""
