"""DuckDB reference queries for the serving jobs."""

from adloom.operators.profile_features import ACTIVITY_FEATURES, LIST_FEATURES
from adloom.plans.common_sql import DECIMAL, REQUEST_FIELDS, REQUEST_TOKENS, TOKENS
from adloom.plans.samples_sql import SAMPLES_WITH_PROFILES


def _tagged_fields_json(tag: str) -> str:
    members = f"string_agg(to_json(name) || ':' || to_json(field), ',' ORDER BY pos) FILTER (tag = '{tag}')"
    return f"concat('{{', {members}, '}}')"


def _json_object(*names: str) -> str:
    value_exprs = {
        name: f"array_to_string({name}, ',')" if name in LIST_FEATURES else name
        for name in sorted(names)
    }
    members = ", ".join(f"'{name}', {expr}" for name, expr in value_exprs.items())
    return f"json_object({members})::VARCHAR"


SERVING_TOKENS_SQL = f"""
WITH {REQUEST_TOKENS}
SELECT requestid, request_time, list(token ORDER BY pos) AS tokens
FROM tokens JOIN whole_requests USING (row_id) GROUP BY row_id, requestid, request_time
"""

REQUEST_PAYLOADS_SQL = f"""
WITH {REQUEST_FIELDS}
SELECT requestid, request_time,
       '{{"userInfo":{{"userMap":' || {_tagged_fields_json("user")} || ',"contextMap":' || {_tagged_fields_json("ctx")}
           || '}},"map":{{"recall":[{{"map":' || {_tagged_fields_json("item")} || '}}]}}}}' AS payload
FROM request_fields JOIN whole_requests USING (row_id) GROUP BY row_id, requestid, request_time
"""

REQUEST_BODIES_FROM_RECORDS_SQL = f"""
WITH {SAMPLES_WITH_PROFILES}
SELECT uid, deviceid, sample_day,
       '{{"userInfo":{{"userMap":' || {_json_object(*ACTIVITY_FEATURES, *LIST_FEATURES)}
           || ',"contextMap":' || {_json_object("bundle", "osv", "bid_floor")}
           || '}},"map":{{"recall":[{{"map":' || {_json_object("advertiser_id", "cid", "crid")} || '}}]}}}}' AS payload
FROM (SELECT * REPLACE (replace(bid_floor::DOUBLE::VARCHAR, '-nan', 'nan') AS bid_floor) FROM enriched)
"""

TRAINING_SERVING_SKEW_SQL = f"""
WITH trained AS (
    WITH {TOKENS}
    SELECT pos, token, count(*) / sum(count(*)) OVER (PARTITION BY pos) AS p FROM tokens GROUP BY pos, token),
served AS (
    WITH {REQUEST_TOKENS}
    SELECT pos, token, count(*) / sum(count(*)) OVER (PARTITION BY pos) AS q FROM tokens GROUP BY pos, token)
SELECT name AS slot, count(p) AS n_train_values, count(q) AS n_serving_values,
       if(count(p) * count(q) > 0, sum(if(p IS NULL, q, 0)), NULL) AS unseen_share,
       if(count(p) * count(q) > 0, sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2, NULL) AS distance
FROM feature_schema LEFT JOIN (SELECT * FROM trained FULL JOIN served USING (pos, token)) USING (pos)
WHERE is_slot GROUP BY name
"""

DECLARED_SCHEMA_CHECK_SQL = rf"""
WITH {REQUEST_FIELDS},
declared AS (
    SELECT name, pos, if(is_slot, count(*) FILTER (is_slot) OVER (ORDER BY pos) - 1, NULL)::INT AS slot_index,
           regexp_extract(upper(type_text), 'STRING|FLOAT|LONG') AS elem_type,
           if(type_text ILIKE 'array%', coalesce(try_cast(regexp_extract(type_text, '[0-9]+') AS INT), 50), NULL)
               AS array_length
    FROM feature_schema),
checked AS (
    SELECT declared.*, field, if(array_length IS NULL, [field], string_split(field, ',')) AS elements,
           CASE elem_type WHEN 'LONG' THEN '[+-]?[0-9]{{1,18}}' WHEN 'FLOAT' THEN '{DECIMAL}' END AS pattern
    FROM declared LEFT JOIN request_fields USING (pos))
SELECT name, pos, slot_index, elem_type, array_length, count(field) AS n_values,
       count(*) FILTER (field = '') AS n_empty,
       count(*) FILTER (field <> '' AND (len(elements) > array_length
           OR list_bool_or(list_transform(elements, lambda one: NOT regexp_full_match(one, pattern))))) AS n_bad
FROM checked GROUP BY ALL
"""
