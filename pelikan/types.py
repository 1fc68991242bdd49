"""Declared schemas built without a running session."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType, ByteType, DataType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    ShortType, StringType, StructField, StructType, TimestampNTZType, TimestampType,
)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "tinyint": ByteType(),
    "smallint": ShortType(), "double": DoubleType(), "boolean": BooleanType(), "date": DateType(),
    "timestamp": TimestampType(), "timestamp_ntz": TimestampNTZType(),
}


def type_of(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    return _SIMPLE[name]


def schema_of(columns: list[tuple[str, str]] | str) -> StructType:
    """A StructType from (name, type) pairs or from 'name type, name type' text."""
    if isinstance(columns, str):
        pairs = []
        for part in re.split(r",\s*(?![^()]*\))", columns.strip()):
            n, t = part.strip().split(None, 1)
            pairs.append((n, t.strip()))
        columns = pairs
    return StructType([StructField(n, type_of(t), True) for n, t in columns])
