"""Shared SQL fragments for the DuckDB reference queries used to test the jobs.

The queries express each job's expected output as simply as possible and are not designed to scale. The query
constants each define one or more common table expressions (CTEs) over the input tables.
"""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ARRIVAL_DAY = "make_date(year::INT, month::INT, day::INT)"
COUNT_EDGES = "[0, 1, 2, 3, 5, 10, 15, 20, 25, 40, 80, 150]"
RATE_EDGES = "list_transform(range(15), lambda i: i * (1::DOUBLE / 14))"


def fill_missing(expr: str) -> str:
    return f"coalesce(nullif({expr}, ''), '_')"


def fill_missing_columns(columns: str) -> str:
    return ", ".join(
        f"{fill_missing(column)} AS {column}" for column in columns.split()
    )


def number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '(?i) *({DECIMAL}|[+-]?(nan|inf|infinity)) *') THEN {expr}::DOUBLE END"


def parse_price(column: str) -> str:
    return f"coalesce({number(column)}, -1)::FLOAT AS {column}"


def as_date(day_key: str) -> str:
    return f"strptime({day_key}, '%Y%m%d')::DATE"


def bucket(value: str, edges: str) -> str:
    return f"len(list_filter({edges}, lambda edge: edge <= {value}))"


def rank_auc(rank: str = "mean_rank", label: str = "label") -> str:
    """Return a SQL aggregate that computes the Mann-Whitney AUC from each row's :func:`mean_rank`."""
    positives = f"sum({label})"
    negatives = f"sum(1 - {label})"
    return f"(sum({label} * {rank}) - {positives} * ({positives} + 1) / 2) / nullif({positives} * {negatives}, 0)"


def mean_rank(group: str, score: str) -> str:
    """Return SQL that ranks rows by ``score`` within ``group``, assigning tied rows their average rank."""
    n_tied = f"count(*) OVER (PARTITION BY {group}, {score})"
    return f"rank() OVER (PARTITION BY {group} ORDER BY {score}) + ({n_tied} - 1) / 2"


SCORE_BUCKET = "greatest(1, ceil(prob * 4067))"

PUSHES = f"pushes AS (SELECT * EXCLUDE (year, month, day), {ARRIVAL_DAY} AS day FROM push_log)"
LATEST_DAY = "(SELECT max(day) FROM pushes)"

CLICKS = f"""{PUSHES},
conversions AS (SELECT affpub, {as_date("day")} AS conv_day FROM conversion_log WHERE aff_id = '157'),
clicks AS (SELECT * FROM pushes WHERE click_type = '1')"""
ATTRIBUTION_CONDITION = "affpub = uid AND conv_day - day BETWEEN 0 AND 6"

SHOW_CLICK_SAMPLES = f"""show_click_samples AS (
    SELECT {fill_missing_columns("uid")}, show_time, {fill_missing_columns("deviceid btype")}, {parse_price("bid_floor")}, {parse_price("modelprice")},
           {fill_missing_columns("advertiser_id cid crid bundle osv")}, {ARRIVAL_DAY} AS sample_day, isclick::FLOAT AS label
    FROM show_click_log WHERE isclick IN (0, 1) AND btype IS DISTINCT FROM '2')"""

_EVENT_COLUMNS = (
    f"day, {fill_missing_columns('deviceid osv advertiser_id bundle cid crid')}"
)
EVENTS = f"""{PUSHES},
log_events AS (
    SELECT 'imp' AS evt, {_EVENT_COLUMNS} FROM pushes WHERE show_type = '1'
    UNION ALL SELECT 'clk', {_EVENT_COLUMNS} FROM pushes WHERE click_type = '1'),
keyed_events AS (
    SELECT day, deviceid, evt, unnest(['cnt', 'osv', 'advertiser_id', 'bundle', 'cid', 'crid']) AS ctx,
           unnest(['', osv, advertiser_id, bundle, cid, crid]) AS ctx_key
    FROM log_events)"""

DOCUMENTS = """documents AS (
    SELECT row_number() OVER () AS line_id, snap_day, line, parts[1] AS uid, doc, (doc ->> 'time')::BIGINT AS time
    FROM (SELECT *, string_split(line, chr(9) || chr(9)) AS parts,
                 CASE WHEN len(parts) = 2 AND json_valid(parts[2]) THEN parts[2]::JSON END AS doc
          FROM profile_lines)
    WHERE json_type(doc) = 'OBJECT')"""
STORED_COUNTERS = f"""{DOCUMENTS},
stored_contexts AS (
    SELECT * EXCLUDE (doc, line), unnest(json_keys(doc -> evt)) AS ctx, doc -> evt AS section
    FROM documents, (VALUES ('imp'), ('clk')) AS kinds(evt)),
stored_counters AS (
    SELECT * EXCLUDE (section, entry), entry.key AS ctx_key, entry.value AS weight
    FROM (SELECT *, unnest(map_entries(CASE WHEN ctx = 'cnt' THEN MAP {{'': (section ->> ctx)::DOUBLE}}
                                            ELSE (section -> ctx)::MAP(VARCHAR, DOUBLE) END)) AS entry
          FROM stored_contexts))"""

VALID_SAMPLES = """valid_samples AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM rank_samples
    WHERE is_click IN (0, 1) AND len(string_split(features, chr(2))) = 551)"""
TOKENS = f"""{VALID_SAMPLES},
tokens AS (
    SELECT row_id, idx_date, is_click, pos, name AS slot, name || chr(1) || chr(1) || field AS token
    FROM (SELECT *, unnest(string_split(features, chr(2))) AS field, unnest(range(551)) AS pos FROM valid_samples)
    JOIN feature_schema USING (pos) WHERE is_slot)"""

REQUEST_FIELDS = """whole_requests AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM serving_requests WHERE len(string_split(raw_features, chr(2))) = 551),
request_fields AS (
    SELECT * FROM (SELECT row_id, unnest(string_split(raw_features, chr(2))) AS field, unnest(range(551)) AS pos
                   FROM whole_requests)
    JOIN feature_schema USING (pos))"""
REQUEST_TOKENS = f"""{REQUEST_FIELDS},
tokens AS (
    SELECT row_id, pos, name || chr(1) || chr(1)
               || if(edges IS NULL, field, {bucket("try_cast(field AS FLOAT)", "edges")}::VARCHAR) AS token
    FROM request_fields WHERE is_slot
    QUALIFY bool_and(edges IS NULL OR regexp_full_match(field, ' *{DECIMAL} *')) OVER (PARTITION BY row_id))"""

# MODEL_INPUTS and MODEL_SCORES must follow TOKENS or REQUEST_TOKENS in the WITH clause.
MODEL_INPUTS = """model_inputs AS (
    SELECT row_id, flatten(list(coalesce(emb, [0, 0, 0, 0, 0, 0, 0, 0, 0]) ORDER BY pos)) AS inputs,
           (count(*) - count(emb))::INT AS n_unknown
    FROM tokens LEFT JOIN token_vectors USING (token) GROUP BY row_id)"""
_PRE_ACTIVATION = "bias + list_dot_product(weights::DOUBLE[], inputs::DOUBLE[])"
_HIDDEN_LAYERS = ",\n".join(
    f"""layer_{layer} AS (
    SELECT row_id, list(greatest({_PRE_ACTIVATION}, 0) ORDER BY unit) AS inputs
    FROM {f"layer_{layer - 1}" if layer > 1 else "model_inputs"}, dense_layers WHERE layer = {layer} GROUP BY row_id)"""
    for layer in range(1, 5)
)
MODEL_SCORES = f"""{MODEL_INPUTS},
{_HIDDEN_LAYERS},
model_scores AS (
    SELECT row_id, 1 / (1 + exp(-least(greatest({_PRE_ACTIVATION}, -15), 15))) AS prob
    FROM layer_4, dense_layers WHERE layer = 5)"""
