"""Kinds of JSON values held as Spark variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def json_kind(v: Column) -> Column:
    """JSON kind of a variant value: string, integer, decimal, boolean, null, object, array; SQL NULL is missing.

    Containers are recognised by a cast, so the (costly) schema of a large
    object is never built; only scalars have their type name inspected.  An
    integer of up to 18 digits is a BIGINT, so a decimal without fraction that is
    as short was written with one, such as 1.0.
    """
    s = F.schema_of_variant(v)
    integral = s.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | s.rlike(r"^DECIMAL\((19|[23]\d),0\)$")
    return (F.when(v.isNull(), F.lit("missing"))
            .when(F.is_variant_null(v), F.lit("null"))
            .when(is_object(v), F.lit("object"))
            .when(is_array(v), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(integral, F.lit("integer"))
            .otherwise(F.lit("decimal")))
