"""Text parsing for delivered keys and CSV lines, using Spark's own CSV parser.

Lines are parsed with ``from_csv`` in permissive mode, the same parser
``spark.read.csv`` applies to files: fields bind by position, a value that does
not parse as its column's type becomes null, missing trailing fields are null
and fields past the schema are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "mode": "PERMISSIVE",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}

# Numbers as deliveries write them: digits with an optional point and exponent, NaN or Inf.
_DECIMAL = r"\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Inf)\z"
_WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"


def parse_int_key(text: Column | str) -> Column:
    """A text key as int: trimmed, optional sign and digits, within int range.

    Letters, fractions such as ``1.5``, empty text and null give null.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(_WHOLE_NUMBER), t.try_cast("int"))


def strip_line_end(line: Column | str) -> Column:
    """Drop one trailing carriage return, so CRLF-terminated lines parse alike."""
    return F.regexp_replace(line, "\r$", "")


def is_decimal(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.DoubleType, T.FloatType))


def decimals_as_text(schema: T.StructType) -> T.StructType:
    """``schema`` as the CSV parser reads it, with decimal numbers left to :func:`parse_decimal`."""
    return T.StructType([T.StructField(f.name, T.StringType()) if is_decimal(f) else f for f in schema.fields])


def parse_decimal(text: Column | str, kind: T.DataType = T.DoubleType()) -> Column:
    """A CSV field as a decimal number; null for spellings such as ``1.5d`` or ``0x1p3``, which Spark's parser takes."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_DECIMAL), text.try_cast(kind))


def parse_csv_line(line: Column | str, schema: T.StructType) -> Column:
    """Struct of ``schema`` parsed by position from one CSV line."""
    parsed = F.from_csv(strip_line_end(line), decimals_as_text(schema).simpleString(), CSV_OPTIONS)
    if not any(map(is_decimal, schema.fields)):
        return parsed
    # As the item of an array, the line is parsed once for all its fields instead of once for each.
    return F.transform(F.array(parsed), lambda row: F.struct(*(
        (parse_decimal(row[f.name], f.dataType) if is_decimal(f) else row[f.name]).alias(f.name) for f in schema.fields)))[0]


def split_csv_fields(line: Column | str, n: int) -> Column:
    """Struct ``c0..c{n-1}`` of the first ``n`` raw field texts, quotes removed."""
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(n)])
    return parse_csv_line(line, schema)


def csv_field_count(line: Column | str) -> Column:
    """Number of comma-separated fields; commas inside a field that quotes enclose do not count."""
    unquoted = F.regexp_replace(strip_line_end(line), '(^|,)"(?:[^"]|"")*+"(?=,|$)', "$1")
    return F.size(F.split(unquoted, ",", -1))
