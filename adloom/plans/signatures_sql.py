"""DuckDB reference queries for the signature jobs."""

from adloom.plans.common_sql import as_date


def _long_value_word(seed: int, prime: int) -> str:
    weights = [seed * 256**i % prime for i in range(256)]
    return f"list_sum(list_transform(codes, lambda code, i: code * {weights}[(i - 1) % 256 + 1])) % 4294967296"


def _pack_little_endian(codes: str) -> str:
    return f"coalesce(list_sum(list_transform({codes}, lambda code, i: code << (8 * (i - 1)))), 0)"


# Requires a preceding ``fields`` CTE with a ``value`` column.
_SIGNATURES = f"""letters AS (
    SELECT value, list_transform(range(1, length(value) + 1), lambda i: unicode(value[i])::HUGEINT) AS codes
    FROM (SELECT DISTINCT value FROM fields)),
signatures AS (
    SELECT value, if(len(codes) <= 8, {_pack_little_endian("codes[1:4]")} * 4294967296 + {_pack_little_endian("codes[5:8]")},
                     {_long_value_word(256, 16777213)} * 4294967296 + {_long_value_word(15824477, 16777199)}) AS v,
           v % 4294967296 * 4294967296 + v // 4294967296 AS w, (w >> 48) % 65536 AS t,
           ((v + (1::HUGEINT << 63)) % (1::HUGEINT << 64) - (1::HUGEINT << 63))::BIGINT AS sign64,
           xor(xor(xor(xor(xor(w % (1::HUGEINT << 48), t), t << 8), t << 16), t << 24), t << 32)::BIGINT AS sign48
    FROM letters)"""

SIGNED_SAMPLES_MONTHLY_SQL = f"""
WITH archived AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_id, string_split(features, chr(2)) AS parts
    FROM rank_samples WHERE idx_date BETWEEN '20230928' AND '20240415'),
fields AS (SELECT row_id, unnest(parts) AS value, unnest(range(len(parts))) AS k FROM archived),
{_SIGNATURES},
signed AS (
    SELECT row_id, string_agg((k << 48) + sign48, ' ' ORDER BY k) AS features
    FROM fields JOIN signatures USING (value) GROUP BY row_id)
SELECT user_id, requestid, combination_un_id, is_click, signed.features,
       least(strftime(last_day({as_date("idx_date")}), '%Y%m%d'), '20240415') AS idx_date
FROM archived LEFT JOIN signed USING (row_id)
"""

VALUE_SIGNATURES_SQL = f"""
WITH fields AS (SELECT unnest(string_split(features, chr(2))) AS value FROM rank_samples),
{_SIGNATURES}
SELECT value, sign64, sign48 FROM signatures
"""

SIGNATURE_COLLISIONS_SQL = f"""
WITH fields AS (
    SELECT DISTINCT unnest(string_split(features, chr(2))) AS value, unnest(range(551)) AS pos
    FROM rank_samples WHERE len(string_split(features, chr(2))) = 551),
{_SIGNATURES},
shared AS (SELECT *, count(*) OVER (PARTITION BY pos, sign48) > 1 AS collides FROM fields JOIN signatures USING (value))
SELECT name, count(value) AS n_values, count(DISTINCT sign48) AS n_signatures, count(*) FILTER (collides) AS n_colliding
FROM feature_schema LEFT JOIN shared USING (pos) GROUP BY name
"""
