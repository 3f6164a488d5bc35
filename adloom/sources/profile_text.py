"""Parse and serialize stored profiles: one line per device, with its id, two tabs and a JSON document.

    {"time": <epoch seconds of the last active day>, "imp": {"cnt": <total>, <ctx>: {<key>: <weight>}}, "clk": ...}

For processing, profiles are flattened into counter rows, ``deviceid, evt, ctx, ctx_key, weight``, so that merging
and decay are plain sums. Totals use the context ``cnt`` with an empty key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adloom.functions.arrays import constant
from adloom.functions.evaluation import let, with_column_evaluated_once
from adloom.functions.text import breaks_line, escape

EVENTS = ("imp", "clk")
TOTAL = "cnt"
# Contexts that may appear in a stored document.
CONTEXTS = tuple(
    """display cid bundle pub subcat adid advertiser_id tagid size crid make state adtype month camera_pixels osv
    reward appcat os chipset devicetype city model hour""".split()
)
# Contexts aggregated from the push log. These are serialized first in a document.
LOG_CONTEXTS = ("osv", "advertiser_id", "bundle", "cid", "crid")

_SEPARATOR = "\t\t"
_STRICT_JSON = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Spark's JSON parser rejects keys longer than 50,000 characters.
_MAX_JSON_NAME_LENGTH = 50_000


def parse_lines(lines: DataFrame, contexts: Sequence[str] = CONTEXTS) -> DataFrame:
    """Add ``deviceid`` and ``doc`` columns parsed from ``line``; ``doc`` is null for malformed lines.

    Only the given ``contexts`` are decoded, but the whole document is validated.
    """
    parts = F.col("_parts")
    split_lines = lines.withColumn("_parts", F.split("line", _SEPARATOR))
    decoded = let(
        F.when(F.size(parts) == 2, parts[1]),
        lambda text: _decode_any_length(text, contexts),
    )
    parsed = with_column_evaluated_once(split_lines, "doc", decoded)
    return parsed.select(
        *lines.columns, F.coalesce("doc.uid", parts[0]).alias("deviceid"), "doc"
    )


def parse_valid_documents(
    lines: DataFrame, contexts: Sequence[str] = CONTEXTS
) -> DataFrame:
    """Add ``deviceid`` and ``doc`` columns and drop malformed lines."""
    return parse_lines(lines, contexts).filter(F.col("doc").isNotNull())


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not consist of an id, two tabs and a complete JSON object."""
    return (
        parse_lines(lines, contexts=())
        .filter(F.col("doc").isNull())
        .select(*lines.columns)
    )


def explode_sections(documents: DataFrame) -> DataFrame:
    """Explode ``doc`` into one row per event type, with ``time``, ``evt`` and ``section`` (null if absent)."""
    sections = F.create_map(
        *(part for evt in EVENTS for part in (F.lit(evt), F.col("doc")[evt]))
    )
    other_columns = [name for name in documents.columns if name != "doc"]
    return documents.select(
        *other_columns, F.col("doc.time"), F.explode(sections).alias("evt", "section")
    )


def explode_section_counters(
    sections: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Explode ``section`` into one row per counter, with ``ctx``, ``ctx_key`` and ``weight``.

    With ``keep_empty``, a missing total yields a null weight, so a device without counters still has a row.
    """
    section = F.col("section")
    counters = {ctx: section[ctx] for ctx in sections.schema["section"].dataType.names}
    counters[TOTAL] = F.create_map(F.lit(""), section[TOTAL])
    entries = [
        F.struct(F.lit(ctx).alias("ctx"), counter.alias("counter"))
        for ctx, counter in counters.items()
    ]
    other_columns = [name for name in sections.columns if name != "section"]
    by_context = sections.select(*other_columns, F.inline(F.array(*entries)))
    exploded = by_context.select(
        *other_columns, "ctx", F.explode("counter").alias("ctx_key", "weight")
    )
    return exploded if keep_empty else exploded.filter(F.col("weight").isNotNull())


def stored_counters(lines: DataFrame) -> DataFrame:
    """Flatten valid lines into counter rows, each with its document's ``time``."""
    return explode_section_counters(
        explode_sections(parse_valid_documents(lines).drop("line"))
    )


def stored_counters_outer(lines: DataFrame) -> DataFrame:
    """Like :func:`stored_counters`, but emit at least one row per line, so all lines can be counted in one pass.

    A document without counters has null weights. A malformed line yields a null device with an ``imp`` total of 1.
    """
    parsed = parse_lines(lines).drop("line")
    fallback = F.from_json(
        F.lit(f'{{"imp":{{"{TOTAL}":1}}}}'), parsed.schema["doc"].dataType
    )
    overrides = {
        "deviceid": F.when(F.col("doc").isNotNull(), F.col("deviceid")),
        "doc": F.coalesce("doc", fallback),
    }
    return explode_section_counters(
        explode_sections(parsed.withColumns(overrides)), keep_empty=True
    )


def estimate_counter_count(lines: DataFrame) -> int:
    """Estimate the number of counters by counting colons, without parsing the JSON."""
    n_colons = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(":")))
    return lines.agg(F.sum(n_colons)).first()[0] or 0


def assemble_documents(
    counters: DataFrame, keys: Sequence[str] = ("deviceid",), together: bool = False
) -> DataFrame:
    """Aggregate summed counters into one row per ``keys``, with the latest ``time`` and ``imp`` and ``clk`` as JSON.

    Each context is serialized separately. Only the serialized fragments are combined in a single task, because the
    format requires one line per device. Counters with a null weight contribute only their time. Set ``together`` to
    skip the shuffle when the counters are already partitioned by ``keys``.
    """
    ctx, weight = F.col("ctx"), F.col("weight")
    entries = F.sort_array(
        F.collect_list(F.when(weight.isNotNull(), F.struct("ctx_key", "weight")))
    )
    by_context = (
        counters if together else counters.repartition(*keys, "evt", "ctx")
    ).groupBy(*keys, "evt", "ctx")
    by_context = by_context.agg(entries.alias("entries"), F.max("time").alias("time"))

    total = F.col("entries")[0].weight.cast("string")
    value = F.when(ctx == TOTAL, total).otherwise(
        F.to_json(F.map_from_entries("entries"))
    )
    member = F.struct(
        F.array_position(
            constant((TOTAL, *LOG_CONTEXTS, *CONTEXTS), "array<string>"), ctx
        ).alias("order"),
        F.concat(F.lit('"'), ctx, F.lit('":'), value).alias("json"),
    )

    def serialize_section(evt: str) -> Column:
        members = F.sort_array(
            F.collect_list(
                F.when((F.col("evt") == evt) & (F.size("entries") > 0), member)
            )
        )
        return F.when(
            F.size(members) > 0,
            F.concat(F.lit("{"), F.array_join(members["json"], ","), F.lit("}")),
        )

    sections_json = (serialize_section(evt).alias(evt) for evt in EVENTS)
    return by_context.groupBy(*keys).agg(F.max("time").alias("time"), *sections_json)


def format_document_line() -> Column:
    """Serialize a row from :func:`assemble_documents` as a profile ``line``.

    An id containing a tab or line break is escaped at the start of the line and stored verbatim in a ``uid`` field.
    """
    deviceid = F.col("deviceid")
    uid_json = F.to_json(F.struct(deviceid.alias("uid")))
    uid_member = F.when(
        breaks_line(deviceid), F.substr(uid_json, F.lit(2), F.length(uid_json) - 2)
    )
    members = [
        F.concat(F.lit(f'"{name}":'), F.col(name).cast("string"))
        for name in ("time", *EVENTS)
    ]
    escaped_id = F.when(breaks_line(deviceid), escape(deviceid)).otherwise(deviceid)
    body = F.concat_ws(",", uid_member, *members)
    return F.concat(escaped_id, F.lit(_SEPARATOR + "{"), body, F.lit("}")).alias("line")


def extract_device_id() -> Column:
    """Extract the device id from the start of a profile ``line``."""
    return F.substring_index("line", _SEPARATOR, 1)


def _decode(text: Column, contexts: Sequence[str]) -> Column:
    """Parse ``text`` as a profile document, returning null unless it is exactly one JSON object.

    The parser ignores trailing content after a complete value. To detect it, the text is wrapped in an array and
    must parse as the only element between two sentinels. These contain the text's own hash, so it cannot forge them.
    """
    section = ", ".join(
        [f"{TOTAL}: double", *(f"`{ctx}`: map<string, double>" for ctx in contexts)]
    )
    schema = f"docs array<struct<time: bigint, uid: string, imp: struct<{section}>, clk: struct<{section}>>>"

    def parse_with_sentinels(text_hash: Column) -> Column:
        def extract_document(parsed: Column) -> Column:
            docs = parsed.docs
            is_valid = (
                (F.size(docs) == 3)
                & (F.get(docs, 0).time == text_hash)
                & (F.get(docs, 2).time == text_hash)
            )
            return F.when(is_valid & parsed.corrupt.isNull(), docs[1])

        sentinel = F.concat(F.lit('{"time":'), text_hash.cast("string"), F.lit("}"))
        wrapped = F.concat(
            F.lit('{"docs":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        return let(
            F.from_json(wrapped, f"{schema}, corrupt string", _STRICT_JSON),
            extract_document,
        )

    return let(F.xxhash64(text), parse_with_sentinels)


def _decode_any_length(text: Column, contexts: Sequence[str]) -> Column:
    """Like :func:`_decode`, but replace oversized strings with digests for parsing and restore them afterwards."""

    def is_too_long(value: Column) -> Column:
        return F.octet_length(value) > _MAX_JSON_NAME_LENGTH

    def hash_long_literal(prefix: Column, literal: Column) -> Column:
        placeholder = F.when(
            is_too_long(literal), F.format_string('"%s"', F.sha2(literal, 256))
        )
        return F.concat(prefix, F.coalesce(placeholder, literal, F.lit("")))

    def to_lookup_entry(literal: Column) -> Column:
        value = F.from_json(F.concat(F.lit("["), literal, F.lit("]")), "array<string>")[
            0
        ]
        return F.struct(F.sha2(literal, 256), value)

    def restore_doc(doc: Column, originals: Column) -> Column:
        def restore(key: Column) -> Column:
            return F.coalesce(originals[key], key)

        def restore_section(section: Column) -> Column:
            counters = F.array(*(section[ctx] for ctx in contexts)).cast(
                "array<map<string, double>>"
            )
            restored = F.transform(
                counters,
                lambda counter: F.transform_keys(counter, lambda key, _: restore(key)),
            )
            return F.when(
                section.isNotNull(),
                let(
                    restored,
                    lambda maps: _section_struct(section[TOTAL], maps, contexts),
                ),
            )

        sections = F.transform(F.array(doc.imp, doc.clk), restore_section)
        restored_doc = let(
            sections,
            lambda pair: _document_struct(doc.time, restore(doc.uid), pair[0], pair[1]),
        )
        return F.when(
            doc.isNotNull() & ~F.exists(F.map_values(originals), F.isnull), restored_doc
        )

    literals = F.regexp_extract_all(text, F.lit(_JSON_STRING), 0)
    short_text = F.array_join(
        F.zip_with(F.split(text, _JSON_STRING), literals, hash_long_literal), ""
    )
    originals = F.map_from_entries(
        F.transform(F.array_distinct(F.filter(literals, is_too_long)), to_lookup_entry)
    )
    return let(
        let(
            F.when(is_too_long(text), short_text).otherwise(text),
            lambda json_text: _decode(json_text, contexts),
        ),
        lambda doc: F.when(
            is_too_long(text), let(originals, lambda lookup: restore_doc(doc, lookup))
        ).otherwise(doc),
    )


def _section_struct(total: Column, counters: Column, contexts: Sequence[str]) -> Column:
    return F.struct(
        total.alias(TOTAL),
        *(counters[index].alias(ctx) for index, ctx in enumerate(contexts)),
    )


def _document_struct(time: Column, uid: Column, imp: Column, clk: Column) -> Column:
    return F.struct(
        time.alias("time"), uid.alias("uid"), imp.alias("imp"), clk.alias("clk")
    )
