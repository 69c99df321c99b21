"""The schema of the feed as its lines have it, fields that the declared schema leaves out included."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolens.sources.variants import is_array, is_object

_OBJECT = re.compile(r"`(?:[^`]|``)*`|\bOBJECT<")
_NAMES = {T.BooleanType: "boolean", T.LongType: "bigint", T.DecimalType: "double", T.DoubleType: "double",
          T.StructType: "struct", T.ArrayType: "array"}


def field_paths(path: str, kind: T.DataType) -> Iterator[tuple[str, str]]:
    """Each path and type at and below ``path``; what holds texts, mixtures or only nulls is a string."""
    if path:
        yield path, _NAMES.get(type(kind), "string")
    if isinstance(kind, T.StructType):
        for field in kind:
            yield from field_paths(f"{path}.{field.name}" if path else field.name, field.dataType)
    elif isinstance(kind, T.ArrayType) and not isinstance(kind.elementType, T.NullType):
        yield from field_paths(f"{path}[]", kind.elementType)


def infer_feed_schema(booking_lines: DataFrame) -> DataFrame:
    """One row (path, inferred_type) per field path of the feed's JSON objects.

    Objects are whole lines, or lie directly in a line that is one array; other
    lines are skipped.  Types merge while the feed is aggregated, in one pass, and only the
    merged schema reaches the session.  Elements of lists that hold nothing but nulls have no path.
    """
    # Within an array, anything after the first value of a line shows.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "line", F.lit("]"))), "$", "array<variant>")
    one = booking_lines.select(F.explode(F.array(values)).alias("v")).where(F.size("v") == 1).select(F.col("v")[0].alias("v"))
    v = F.col("v")
    objects = F.when(is_object(v), F.array(v)).when(
        is_array(v), F.filter(F.try_variant_get(v, "$", "array<variant>"), is_object))
    merged = one.select(F.explode(objects).alias("v")).agg(F.schema_of_variant_agg("v")).first()[0]
    ddl = _OBJECT.sub(lambda m: "STRUCT<" if m[0] == "OBJECT<" else m[0], merged or "STRUCT<>")
    fields = T.StructType.fromDDL(f"document {ddl}")["document"].dataType
    rows = list(field_paths("", fields)) if isinstance(fields, T.StructType) else []
    return booking_lines.sparkSession.createDataFrame(rows, "path string, inferred_type string")
