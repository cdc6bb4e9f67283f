"""Stacking of tables whose columns differ in order, spelling, type and presence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelbeta.functions.columns import quote

# Whole numbers from narrow to wide.
_WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_NUMBER = (*_WHOLE, T.FloatType, T.DoubleType, T.DecimalType)
_PLAIN = (*_NUMBER, T.StringType, T.BooleanType, T.DateType, T.TimestampType)


def wider_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type that holds the values of both.

    Whole numbers widen to the longer one, other pairs of number types to double, a date with
    a timestamp to timestamp, and any other two plain types to text. Nested types must be equal.
    """
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if not (isinstance(a, _PLAIN) and isinstance(b, _PLAIN)):
        raise TypeError(f"no common type for {a.simpleString()} and {b.simpleString()}")
    if isinstance(a, _WHOLE) and isinstance(b, _WHOLE):
        return max(a, b, key=lambda t: _WHOLE.index(type(t)))
    if isinstance(a, _NUMBER) and isinstance(b, _NUMBER):
        return T.DoubleType()
    if {type(a), type(b)} == {T.DateType, T.TimestampType}:
        return T.TimestampType()
    return T.StringType()


def aligned(tables: Sequence[DataFrame]) -> list[DataFrame]:
    """The tables with the same columns in the same order.

    Columns match by name ignoring case and keep the spelling and order in which they first
    appear. Where types differ, all tables get the wider one (:func:`wider_type`). A column
    that a table lacks is null there. Rows are neither dropped nor merged.
    """
    fields: dict[str, tuple[str, T.DataType]] = {}
    for table in tables:
        if len({name.lower() for name in table.columns}) < len(table.columns):
            raise ValueError(f"columns that differ in case only: {table.columns}")
        for field in table.schema.fields:
            name, kind = fields.get(field.name.lower(), (field.name, field.dataType))
            fields[field.name.lower()] = name, wider_type(kind, field.dataType)
    out = []
    for table in tables:
        own = {name.lower(): name for name in table.columns}
        out.append(
            table.select(
                *(
                    (F.col(quote(own[key])) if key in own else F.lit(None)).cast(kind).alias(name)
                    for key, (name, kind) in fields.items()
                )
            )
        )
    return out


def stack(tables: Sequence[DataFrame]) -> DataFrame:
    """All rows of all tables under the columns of :func:`aligned`."""
    return reduce(DataFrame.union, aligned(tables))
