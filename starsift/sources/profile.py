"""Profiling and schema inference for JSON Lines dumps."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from starsift.functions.columns import with_pushdown_barrier, alias_columns
from starsift.session import clone_session
from starsift.sources.inputs import read_lines
from starsift.sources.json_lines import (
    JSON_STRING,
    MALFORMED,
    is_object,
    drop_blank_lines,
    parse_objects,
)

CORRUPT_COLUMN = "_corrupt_record"

# Keys are case-sensitive, and duplicate keys resolve to the last value.
_EXACT_KEYS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Used to truncate numbers to 18 digits so every integer literal is inferred as an integer type.
# Also matches strings so that digits inside them are preserved.
_EXCESS_DIGITS = rf"({JSON_STRING})|(\d{{18}})\d++"


@dataclass(frozen=True)
class DumpProfile:
    """A dump's non-blank line count and the schema inferred from all of those lines."""

    row_count: int
    schema: StructType

    def report(self) -> str:
        """Format the profile as a plain-text report with a title."""
        title = "JSON Lines dump profile"
        lines = [
            title,
            "-" * len(title),
            f"Rows: {self.row_count}",
            f"Columns: {len(self.schema)}",
            f"Column names: {','.join(self.schema.names)}",
            f"Schema: {self.schema.simpleString()}",
        ]
        return "\n".join(lines)


def read_profile(spark: SparkSession, path: str) -> DumpProfile:
    """Count a dump's non-blank lines and infer their merged schema in a single pass.

    Fields are sorted by name, conflicting types fall back to string, and a `_corrupt_record`
    column is added if any line is not a JSON object.
    """
    line = F.col("value")
    truncated = F.when(
        line.rlike(r"\d{19}"), F.regexp_replace(line, _EXCESS_DIGITS, "$1$2")
    )
    record = F.when(is_object(line), F.try_parse_json(truncated.otherwise(line)))
    row_count, object_count, merged_type = (
        drop_blank_lines(
            read_lines(clone_session(spark, _EXACT_KEYS), path, numbered=False)
        )
        .select(with_pushdown_barrier(record).alias("record"))
        .agg(F.count("*"), F.count("record"), F.schema_of_variant_agg("record"))
        .first()
    )
    schema = _parse_variant_type(merged_type) if object_count else StructType()
    if object_count < row_count:
        fields = [field for field in schema if field.name != CORRUPT_COLUMN]
        schema = StructType(fields).add(CORRUPT_COLUMN, StringType())
    return DumpProfile(row_count, _as_json_type(schema))


def read_inferred(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read each non-blank line as a `line_id` and a `record` using the dump's inferred schema.

    All keys are preserved. Lines that are not JSON objects are stored in `_corrupt_record`. Objects
    that are always empty are read as maps, because Parquet cannot store an empty struct. The
    returned DataFrame belongs to a case-sensitive session.
    """
    fields = [
        StructField(field.name, _to_storable_type(field.dataType)) for field in schema
    ]
    parsed = parse_objects(
        read_lines(clone_session(spark, _EXACT_KEYS), path), StructType(fields)
    )
    columns = {name: F.col("record")[name] for name in schema.names}
    if StructField(CORRUPT_COLUMN, StringType()) in schema.fields:
        corrupt_record = F.when(F.col("status") == MALFORMED, F.col("value"))
        columns[CORRUPT_COLUMN] = corrupt_record.otherwise(columns[CORRUPT_COLUMN])
    record = (
        F.struct(*alias_columns(columns))
        if columns
        else F.create_map().cast(_to_storable_type(schema))
    )
    return parsed.select("line_id", record.alias("record"))


def _to_storable_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType(fields=[]):
            return MapType(StringType(), StringType())
        case StructType(fields=fields):
            return StructType(
                [StructField(f.name, _to_storable_type(f.dataType)) for f in fields]
            )
        case ArrayType(elementType=element_type):
            return ArrayType(_to_storable_type(element_type))
    return data_type


def _parse_variant_type(variant_schema: str) -> DataType:
    """Parse a variant schema, treating `OBJECT<...>` as a struct and preserving quoted names."""
    ddl = re.sub(
        r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT< ", variant_schema
    )
    return DataType.fromDDL(ddl)


def _as_json_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType(fields=fields):
            sorted_fields = sorted(fields, key=lambda field: field.name)
            return StructType(
                [StructField(f.name, _as_json_type(f.dataType)) for f in sorted_fields]
            )
        case ArrayType(elementType=element_type):
            return ArrayType(_as_json_type(element_type))
        case DecimalType():
            return DoubleType()
        case NullType() | VariantType():
            return StringType()
    return data_type
