"""Typed binary records in the Avro encoding, for sessions without the Avro connector.

A record is its fields in order.  Every field may be null: a union of null and
its type.  Text, double, arrays and nested records are supported.
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

NULL, PRESENT = 0, 2


def _put_number(number: int, out: bytearray) -> None:
    """Append a non-negative number, seven bits a byte; the lowest bit is the sign."""
    rest = number * 2
    while rest > 127:
        out.append(rest & 127 | 128)
        rest >>= 7
    out.append(rest)


def _take_number(data: bytes, at: int) -> tuple[int, int]:
    rest = shift = 0
    while data[at] > 127:
        rest |= (data[at] & 127) << shift
        at, shift = at + 1, shift + 7
    return (rest | data[at] << shift) // 2, at + 1


def writer(kind: T.DataType) -> Callable[[Any, bytearray], None]:
    """A function that appends a value of ``kind``, or null, to a buffer."""
    if isinstance(kind, T.StructType):
        fields = [(f.name, writer(f.dataType)) for f in kind]

        def put(value, out):
            for name, put_field in fields:
                put_field(value[name], out)
    elif isinstance(kind, T.ArrayType):
        put_item = writer(kind.elementType)

        def put(value, out):
            if value:
                _put_number(len(value), out)
                for item in value:
                    put_item(item, out)
            out.append(0)
    elif isinstance(kind, T.StringType):
        def put(value, out):
            text = value.encode()
            _put_number(len(text), out)
            out += text
    elif isinstance(kind, T.DoubleType):
        def put(value, out):
            out += struct.pack("<d", value)
    else:
        raise TypeError(f"no binary encoding for {kind.simpleString()}")

    def put_optional(value, out):
        out.append(NULL if value is None else PRESENT)
        if value is not None:
            put(value, out)
    return put_optional


def reader(kind: T.DataType) -> Callable[[bytes, int], tuple[Any, int]]:
    """A function that reads a value of ``kind`` at a position and returns the next position too."""
    if isinstance(kind, T.StructType):
        fields = [(f.name, reader(f.dataType)) for f in kind]

        def take(data, at):
            value = {}
            for name, take_field in fields:
                value[name], at = take_field(data, at)
            return value, at
    elif isinstance(kind, T.ArrayType):
        take_item = reader(kind.elementType)

        def take(data, at):
            items = []
            count, at = _take_number(data, at)
            while count:
                for _ in range(count):
                    item, at = take_item(data, at)
                    items.append(item)
                count, at = _take_number(data, at)
            return items, at
    elif isinstance(kind, T.StringType):
        def take(data, at):
            length, at = _take_number(data, at)
            if at + length > len(data):
                raise IndexError("text ends early")
            return data[at:at + length].decode(), at + length
    elif isinstance(kind, T.DoubleType):
        def take(data, at):
            return struct.unpack_from("<d", data, at)[0], at + 8
    else:
        raise TypeError(f"no binary encoding for {kind.simpleString()}")
    return lambda data, at: (None, at + 1) if data[at] == NULL else take(data, at + 1)


def to_binary(record: Column, schema: T.StructType) -> Column:
    """``record``, a struct with the fields of ``schema``, as binary."""
    @F.arrow_udf("binary")
    def encode(records: pa.Array) -> pa.Array:
        put, encoded = writer(schema), []
        for value in records.to_pylist():
            out = bytearray()
            put(value, out)
            encoded.append(bytes(out))
        return pa.array(encoded, pa.binary())
    return encode(record)


def from_binary(value: Column, schema: T.StructType) -> Column:
    """The record in ``value``; null where it is null or not such a record."""
    @F.arrow_udf(schema)
    def decode(values: pa.Array) -> pa.Array:
        take, records = reader(schema), []
        for data in values.to_pylist():
            try:
                record, end = take(data or b"\0", 0)
                records.append(record if end == len(data or b"\0") else None)
            except (IndexError, UnicodeDecodeError, struct.error):
                records.append(None)
        return pa.array(records, to_arrow_type(schema))
    return decode(value)
