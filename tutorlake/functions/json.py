"""Column expressions for raw JSON log lines.

A raw line counts only if, trimmed of white space, it is exactly one JSON
object: ``{}`` is kept; arrays, scalars, ``null``, blank or truncated lines and
lines with text after the closing brace are dropped. Everything here is a
built-in expression, so the checks run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A line is parsed as the first element of an array that ends with this object.
# Text after the line's own object then breaks the array or adds elements to it.
_END = "_end_of_line"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}

# A field's bare number with a fraction or an exponent, and all that comes before it.
# Strings are skipped whole. Possessive loops keep the stack flat on long lines.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?+|[eE][+-]?[0-9]++)"
_BARE_FRACTION = rf'(?s)\G((?:[^":]++|{_STRING}|:(?!\s*+{_FRACTION}))*+:\s*+)({_FRACTION})'


def _parse(line: Column, keys: list[str]) -> Column:
    """The line and the end object as an array of structs, every key as text.

    Numbers such as ``1.50`` are quoted first, as the parser would rewrite them.
    """
    element = T.StructType([T.StructField(k, T.StringType()) for k in dict.fromkeys([*keys, _END])])
    exact = F.regexp_replace(line, _BARE_FRACTION, '$1"$2"')
    return F.from_json(F.concat(F.lit("["), exact, F.lit(f',{{"{_END}":"1"}}]')), T.ArrayType(element), _PARSE_OPTIONS)


def _one_object(parsed: Column) -> Column:
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull()
                      & (F.get(parsed, F.lit(1))[_END] == "1"), F.lit(False))


def is_json_object(line: Column) -> Column:
    """True when the line, trimmed of white space, is exactly one JSON object."""
    return F.exists(F.array(_parse(line, [])), _one_object)


def parse_json_objects(df: DataFrame, column: str, keys: list[str], carry: list[str] = ()) -> DataFrame:
    """Rows whose ``column`` is exactly one JSON object, parsed once into ``_parsed``.

    ``_parsed`` holds every key as text (a JSON number as its text, a JSON null
    or a missing key as null); typing happens afterwards with ``try_cast``.
    The parse is emitted through a one-row generator so the validity filter
    reads its result instead of parsing the line a second time. ``carry``
    columns are kept alongside.
    """
    parsed = _parse(F.col(column), keys).alias("_elements")
    rows = df.select(F.inline(F.array(F.struct(*[F.col(c) for c in carry], parsed))))
    return rows.where(_one_object(F.col("_elements"))).select(*carry, F.get("_elements", F.lit(0)).alias("_parsed"))
