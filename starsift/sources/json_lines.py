"""Strict JSON Lines parsing: each line is either exactly one record or malformed.

Spark's built-in JSON reader accepts trailing text after the closing brace, expands a top-level
array into multiple rows, and cannot distinguish a malformed line from a type mismatch. This module
parses each line once against the schema and falls back to field-by-field parsing only on failure.
Duplicate keys resolve to the last value, at any depth and regardless of session config.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructType

OK = "ok"
MISTYPED = "mistyped"
MALFORMED = "malformed"

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "timeZone": "UTC",
}

# Each line is parsed as the first element of an array and is valid only if the second is the
# sentinel. This random key names both the array and the sentinel, so input cannot spoof either.
_SENTINEL_FIELD = f"_{uuid.uuid4().hex[:16]}"


def parse_objects(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse non-blank lines, adding a `status` and a `record` (null for malformed lines).

    A line is malformed unless its `value` is exactly one JSON object. In a mistyped line, fields
    with a type mismatch are set to null and the rest are kept. Unknown keys are ignored, and
    non-string values in a string field are read as JSON text.
    """
    parsed = drop_blank_lines(lines).select(*lines.columns, _parser(schema))
    return (
        parsed.withColumn("record", F.col("record").dropFields(_SENTINEL_FIELD))
        if schema
        else parsed
    )


def parse_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse lines with `parse_objects` and flatten `record` into top-level columns."""
    return parse_objects(lines, schema).select(*lines.columns, "status", "record.*")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Keep lines whose `value` contains a character other than a space or tab."""
    return lines.filter(
        F.col("value").startswith("{") | F.col("value").rlike(r"[^ \t]")
    )


def is_object(line: Column) -> Column:
    """Return whether a line is exactly one complete JSON object."""
    return _parse_strict_object(line, StructType()).isNotNull()


def object_members(line: Column) -> Column:
    """Parse a JSON object into a map of keys to JSON-encoded values, omitting nulls."""
    # Spark unquotes strings, making them indistinguishable from the JSON text of other values.
    # Parse the line again with all string values emptied to identify which ones were strings.
    masked_line = F.regexp_replace(
        line, rf'({JSON_STRING}\s*+:)|(?=(")){JSON_STRING}', "$1$2$2"
    )
    values, masked_values = (
        F.from_json(text, "map<string, string>", _OPTIONS)
        for text in (line, masked_line)
    )

    def restore_quotes(entry: Column, masked_value: Column) -> Column:
        text = F.when(masked_value == "", _quote_json_string(entry["value"])).otherwise(
            entry["value"]
        )
        return entry.withField("value", text)

    def deduplicate_keys(entries: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            later_keys = F.slice(entries, index + 2, F.size(entries))["key"]
            return entry["value"].isNotNull() & ~F.array_contains(
                later_keys, entry["key"]
            )

        return F.map_from_entries(F.filter(entries, should_keep))

    entries = F.zip_with(
        F.map_entries(values), F.map_values(masked_values), restore_quotes
    )
    return _let(entries, deduplicate_keys)


def null_unless_string(line: Column, key: str, parsed: Column) -> Column:
    """Return `parsed` if the line's value for `key` is a JSON string, otherwise null."""
    is_unambiguous_string = ~F.contains(
        F.lit("{[-0123456789"), F.left(parsed, F.lit(1))
    )
    is_unambiguous_string &= ~parsed.isin("true", "false")
    return F.when(
        parsed.isNull()
        | is_unambiguous_string
        | object_members(line)[key].startswith('"'),
        parsed,
    )


def normalize_object(line: Column, keys: Sequence[str] | None = None) -> Column:
    """Deduplicate a JSON object's keys and drop null values, keeping only `keys` if given."""
    members = object_members(line)
    if keys is not None:
        members = F.map_filter(members, lambda key, _: key.isin(*keys))
    return _format_object(_format_members(members))


def add_numeric_field(line: Column, key: str, number: Column) -> Column:
    """Append a numeric JSON field, overriding any existing value. `key` must not need escaping."""
    body = F.regexp_replace(line, r"\}[ \t]*+\z", "")
    separator = F.when(body.rlike(r"\A[ \t]*+\{[ \t]*+\z"), "").otherwise(",")
    return F.concat(
        body, separator, F.lit(f'"{key}":'), number.cast("string"), F.lit("}")
    )


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with JSON Lines, omitting null fields, and read the output back."""
    df.write.json(path, mode="overwrite", ignoreNullFields=True)
    return df.sparkSession.read.schema(df.schema).json(path, mode="FAILFAST")


@lru_cache(maxsize=64)
def _parser(schema: StructType) -> Column:
    """Build `status` and `record` as a generator, which predicate pushdown cannot duplicate."""
    line = F.col("value")

    def build_result(status: Column, record: Column) -> Column:
        return F.struct(status.alias("status"), record.alias("record"))

    def matches_schema(member: Column) -> Column:
        return _parse_strict_object(_format_object(F.array(member)), schema).isNotNull()

    def parse_valid_members(members: Column) -> Column:
        def reparse(valid_members: Column) -> Column:
            status = F.when(F.size(valid_members) == F.size(members), OK).otherwise(
                MISTYPED
            )
            return build_result(
                status, _parse_strict_object(_format_object(valid_members), schema)
            )

        return _let(F.filter(members, matches_schema), reparse)

    def unwrap_or_reparse(envelope: Column) -> Column:
        return (
            F.when(
                _unwrap_envelope(envelope).isNotNull(),
                build_result(F.lit(OK), _unwrap_envelope(envelope)),
            )
            .when(
                is_object(line),
                _let(_format_members(object_members(line)), parse_valid_members),
            )
            .otherwise(build_result(F.lit(MALFORMED), F.lit(None)))
        )

    return F.inline(
        F.transform(F.array(_parse_with_envelope(line, schema)), unwrap_or_reparse)
    )


def _parse_strict_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct, or return null unless it is one JSON object matching `schema`."""
    return _let(_parse_with_envelope(text, schema), _unwrap_envelope)


def _parse_with_envelope(text: Column, schema: StructType) -> Column:
    array_type = ArrayType(StructType([*schema]).add(_SENTINEL_FIELD, BooleanType()))
    envelope = StructType().add(_SENTINEL_FIELD, array_type).add("error", StringType())
    wrapped_json = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    return F.from_json(wrapped_json, envelope, _OPTIONS)


def _unwrap_envelope(envelope: Column) -> Column:
    items = envelope[_SENTINEL_FIELD]
    return F.when(
        envelope["error"].isNull() & F.get(items, 1)[_SENTINEL_FIELD], F.get(items, 0)
    )


def _format_members(members: Column) -> Column:
    """Format each entry of an `object_members` map as a `"key":value` string."""
    return F.transform(
        F.map_entries(members),
        lambda entry: F.concat_ws(
            ":", _quote_json_string(entry["key"]), entry["value"]
        ),
    )


def _format_object(members: Column) -> Column:
    return F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))


def _quote_json_string(text: Column) -> Column:
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), func), 0)
