"""Flatten nested records into their scalar values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_SCALAR_TYPES = ("bigint", "double", "boolean", "string")
_VALUE_FIELDS = ", ".join(f"{name}_value: {name}" for name in _SCALAR_TYPES)
_ENTRIES_SCHEMA = f"array<struct<path: string, type: string, {_VALUE_FIELDS}>>"


def flatten_scalars(
    value: Column, data_type: DataType, path: Column | None = None
) -> Column:
    """Return an array of all non-null scalars in a parsed JSON value.

    Each entry has the scalar's `path` as a JSON Pointer, its `type`, and one value field per type,
    such as `bigint_value`. Only the field matching the scalar's type is populated.
    """
    path = F.lit("") if path is None else path
    match data_type:
        case StructType(fields=fields):
            entries = F.concat(
                *(
                    flatten_scalars(
                        value[f.name], f.dataType, _append_json_pointer(path, f.name)
                    )
                    for f in fields
                )
            )
        case ArrayType(elementType=element_type):

            def flatten_element(element: Column, index: Column) -> Column:
                return flatten_scalars(
                    element, element_type, F.concat_ws("/", path, index)
                )

            entries = F.flatten(F.transform(value, flatten_element))
        case MapType():
            entries = F.array().cast(_ENTRIES_SCHEMA)
        case _:
            type_name = data_type.simpleString()
            values = (
                (value if name == type_name else F.lit(None).cast(name)).alias(
                    f"{name}_value"
                )
                for name in _SCALAR_TYPES
            )
            entries = F.array(
                F.struct(path.alias("path"), F.lit(type_name).alias("type"), *values)
            )
    return F.when(value.isNotNull(), entries).otherwise(F.array().cast(_ENTRIES_SCHEMA))


def _append_json_pointer(path: Column, key: str) -> Column:
    return F.concat(path, F.lit("/" + key.replace("~", "~0").replace("/", "~1")))
