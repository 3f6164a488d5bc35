"""Validation and unpacking of packed feature rows from training samples and serving requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.arrays import constant, take_elements
from adloom.functions.buckets import bucket_by_index
from adloom.functions.evaluation import with_column_evaluated_once
from adloom.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    breaks_line,
    parse_decimal,
)
from adloom.functions.tokens import (
    FIELD_SEPARATOR,
    to_packed_field,
    count_fields,
    split_fields,
    token,
)
from adloom.operators.request_bodies import request_body
from adloom.sources.feature_schema import PACKED_WIDTH, FeatureSchema

SAMPLE_ID_COLUMNS = ("requestid", "user_id", "combination_un_id", "idx_date")


def is_valid_sample(width: int = PACKED_WIDTH) -> Column:
    """Check that a sample has a 0/1 label and exactly ``width`` fields."""
    return F.col("is_click").isin(0, 1) & (count_fields(F.col("features")) == width)


def valid_samples(samples: DataFrame, width: int = PACKED_WIDTH) -> DataFrame:
    """Filter to valid samples and select their id columns, ``label`` and ``features``."""
    return samples.filter(is_valid_sample(width)).select(
        *SAMPLE_ID_COLUMNS, F.col("is_click").alias("label"), "features"
    )


def reject_reason(width: int = PACKED_WIDTH) -> Column:
    """Return the first reason a sample cannot be exported to training files, or ``ok``."""
    features = F.col("features")
    return (
        F.when(features.isNull() | (features == ""), "no_features")
        .when(breaks_line(F.col("user_id")) | breaks_line(features), "breaks_line")
        .when(is_valid_sample(width), "ok")
        .when(count_fields(features) < width, "too_few")
        .when(count_fields(features) > width, "too_many")
        .otherwise("bad_label")
    )


def pack_columns(*columns: str) -> Column:
    """Concatenate columns into a packed row, filling missing values with the placeholder."""
    return F.concat_ws(
        FIELD_SEPARATOR, *(to_packed_field(F.col(name)) for name in columns)
    )


def explode_fields(df: DataFrame, column: str, width: int) -> DataFrame:
    """Explode packed rows with exactly ``width`` fields into one (``pos``, ``field``) row per field."""
    valid_rows = df.filter(count_fields(F.col(column)) == width)
    return valid_rows.select(
        F.posexplode(split_fields(F.col(column))).alias("pos", "field")
    )


def explode_slot_fields(
    df: DataFrame, schema: FeatureSchema, *passthrough_cols: Column | str
) -> DataFrame:
    """Explode ``features`` into one row per slot, with its index in ``slot`` and its value in ``field``."""
    slot_index_by_pos = {pos: index for index, pos in enumerate(schema.slot_positions)}
    slot = constant(
        [slot_index_by_pos.get(pos, -1) for pos in range(schema.width)], "array<int>"
    )[F.col("pos")]
    projected = df.select(*passthrough_cols, "features")
    fields = projected.select(
        "*", F.posexplode(split_fields(F.col("features"))).alias("pos", "field")
    )
    return (
        fields.withColumn("slot", slot)
        .filter(F.col("slot") >= 0)
        .drop("features", "pos")
    )


def with_slots(df: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Add ``slots``: the slot fields of ``features``, in schema order."""
    return df.withColumn(
        "slots",
        F.filter(split_fields(F.col("features")), lambda _, pos: schema.is_slot(pos)),
    )


def with_tokens(df: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Add ``tokens``: the slot tokens of ``features``, in schema order."""
    tokens = F.zip_with(constant(schema.slot_names, "array<string>"), "slots", token)
    return with_slots(df, schema).withColumn("tokens", tokens).drop("slots")


def token_hashes(schema: FeatureSchema) -> Column:
    """Hash each slot of ``features``. Far cheaper than building token strings when the model uses feature hashing."""
    fields = split_fields(F.col("features"))
    hashes = F.transform(
        fields,
        lambda field, pos: F.when(
            schema.is_slot(pos), F.xxhash64(pos, field)
        ).otherwise(0),
    )
    return F.array_remove(hashes, 0)


def encode_requests(requests: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Add ``features``: ``raw_features`` with each counter slot replaced by its bucket index, as in training samples.

    Rows with the wrong field count or a non-numeric counter slot are dropped.
    """
    is_counter = _is_counter_slot(schema)
    edges = [feature.edges or () for feature in schema.features]

    def encode_field(value: Column, pos: Column) -> Column:
        bucket_text = bucket_by_index(value, pos, edges).cast("string")
        return F.when(is_counter[pos], bucket_text).otherwise(F.col("_fields")[pos])

    encoded = F.array_join(F.transform("_numbers", encode_field), FIELD_SEPARATOR)
    validated = _validate_requests(requests, schema)
    return validated.filter(F.col("reason").isNull()).select(
        *requests.columns, encoded.alias("features")
    )


def rejected_requests(requests: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Return the requests that :func:`encode_requests` drops, with the rejection ``reason``."""
    return (
        _validate_requests(requests, schema)
        .filter(F.col("reason").isNotNull())
        .select(*requests.columns, "reason")
    )


def violates_declared_type(schema: FeatureSchema) -> Column:
    """Check whether a non-empty ``field`` at ``pos`` violates its declared element type or maximum array length."""
    field, pos = F.col("field"), F.col("pos")
    element_type = constant(
        [feature.type.element for feature in schema.features], "array<string>"
    )[pos]
    max_length = constant(
        [feature.type.length for feature in schema.features], "array<int>"
    )[pos]

    def violates_pattern(pattern: str) -> Column:
        is_list = field.rlike(rf"\A{pattern}(?:,{pattern})*+\z")
        return ~F.when(max_length.isNull(), field.rlike(rf"\A{pattern}\z")).otherwise(
            is_list
        )

    return (
        F.when(field == "", False)
        .when(max_length.isNotNull() & (F.size(F.split(field, ",")) > max_length), True)
        .when(element_type == "LONG", violates_pattern(INTEGER_PATTERN))
        .when(element_type == "FLOAT", violates_pattern(DECIMAL_PATTERN))
        .otherwise(False)
    )


def with_request_payload(requests: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Add ``payload``, the JSON request for the ranking service, with features grouped by tag."""

    def build_feature_map(tag: str) -> Column:
        features = [feature for feature in schema.features if feature.tag == tag]
        names = constant([feature.name for feature in features], "array<string>")
        return F.map_from_arrays(
            names,
            take_elements(F.col("_fields"), [feature.pos for feature in features]),
        )

    fields = with_column_evaluated_once(
        requests, "_fields", split_fields(F.col("raw_features"))
    )
    return fields.withColumn("payload", request_body(build_feature_map)).drop("_fields")


def _is_counter_slot(schema: FeatureSchema) -> Column:
    return constant(
        [feature.is_slot and feature.edges is not None for feature in schema.features],
        "array<boolean>",
    )


def _validate_requests(requests: DataFrame, schema: FeatureSchema) -> DataFrame:
    """Add the split fields, their numeric values (0 for non-counter fields) and the rejection ``reason``, if any."""
    is_counter = _is_counter_slot(schema)
    has_expected_width = F.coalesce(F.size("_fields") == schema.width, F.lit(False))
    numeric_values = F.transform(
        "_fields",
        lambda field, pos: F.when(is_counter[pos], parse_decimal(field))
        .otherwise(0.0)
        .cast("float"),
    )
    fields = with_column_evaluated_once(
        requests, "_fields", split_fields(F.col("raw_features"))
    )
    parsed = with_column_evaluated_once(
        fields, "_numbers", F.when(has_expected_width, numeric_values)
    )
    reason = F.when(~has_expected_width, "wrong_field_count").when(
        F.exists("_numbers", F.isnull), "not_a_number"
    )
    return parsed.withColumn("reason", reason)
