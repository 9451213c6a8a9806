"""Declarative cleansing of raw JSON lines into typed detail rows.

A ``TableSpec`` lists the stored columns in order, each with its type and the
JSON keys it is read from. ``cleanse`` parses each line once with every value
as text, drops lines that are not exactly one JSON object, and types the values
column by column. It is a narrow transformation: no shuffle, and the
whole chain stays inside one code-generated stage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tutorlake.functions import fields as tf
from tutorlake.functions.json import is_json_object, parse_json_objects


@dataclass(frozen=True)
class Field:
    """One stored column.

    ``kind`` is ``text``, ``int``, ``decimal`` or ``timestamp``. ``keys`` are the
    JSON keys tried in order (the first present and non-null wins); by default
    the column's own name. A decimal with ``missing_zero`` stores 0 for a
    missing or null value.
    """

    name: str
    kind: str = "text"
    keys: tuple[str, ...] = ()
    precision: int = 0
    scale: int = 0
    missing_zero: bool = False

    @property
    def json_keys(self) -> tuple[str, ...]:
        return self.keys or (self.name,)


def text(name: str, *keys: str) -> Field:
    return Field(name, "text", tuple(keys))


def integer(name: str, *keys: str) -> Field:
    return Field(name, "int", tuple(keys))


def decimal(name: str, precision: int, scale: int, *keys: str, missing_zero: bool = False) -> Field:
    return Field(name, "decimal", tuple(keys), precision, scale, missing_zero)


def timestamp(name: str, *keys: str) -> Field:
    return Field(name, "timestamp", tuple(keys))


@dataclass(frozen=True)
class TableSpec:
    """A detail table: its raw source, stored columns and partitioning.

    ``source`` is a log table name, or ``("dim_log", log)`` for a dimension.
    ``derive`` replaces stored columns with computed ones (masking, decoding);
    it receives SQL for the raw text of every column and returns SQL by name.
    """

    name: str
    source: str | tuple[str, str]
    fields: tuple[Field, ...]
    partition_by: tuple[str, ...] = ("dt", "dn")
    read_only_keys: tuple[str, ...] = ()
    derive: Callable[[dict[str, str]], dict[str, str]] | None = field(default=None, compare=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]


def _raw_sql(spec_field: Field, struct: str = "_parsed") -> str:
    """SQL for the field's raw text: the first of its JSON keys present and non-null."""
    values = [f"{struct}.`{k}`" for k in spec_field.json_keys]
    return values[0] if len(values) == 1 else f"coalesce({', '.join(values)})"


def _typed_sql(raw: str, spec_field: Field) -> str:
    if spec_field.kind == "int":
        return tf.int_or_zero_sql(raw)
    if spec_field.kind == "decimal":
        return tf.decimal_sql(raw, spec_field.precision, spec_field.scale, spec_field.missing_zero)
    if spec_field.kind == "timestamp":
        return tf.timestamp_sql(raw)
    return raw


def json_objects(lines: DataFrame, column: str = "line") -> DataFrame:
    """Keep the lines that are exactly one JSON object, repeats included."""
    return lines.where(is_json_object(F.col(column)))


def cleanse(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed detail rows of ``spec`` from raw ``line`` rows."""
    keys = [k for f in spec.fields for k in f.json_keys] + list(spec.read_only_keys)
    raw = {f.name: _raw_sql(f) for f in spec.fields}
    columns = {f.name: _typed_sql(raw[f.name], f) for f in spec.fields}
    if spec.derive is not None:
        columns.update(spec.derive(raw))
    return parse_json_objects(lines, "line", keys).selectExpr(
        *[f"{columns[f.name]} AS `{f.name}`" for f in spec.fields])


def type_text_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Type a table whose columns hold the raw text of ``spec``'s columns."""
    return df.selectExpr(*[f"{_typed_sql(f'`{f.name}`', f)} AS `{f.name}`" for f in spec.fields])
