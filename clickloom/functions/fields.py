"""Parse the ``line`` column into typed fields and validate it against a schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_csv,
    inline,
    lit,
    ltrim,
    octet_length,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from clickloom.schema import WAREHOUSE_SCHEMA

# Spark's casts also accept " 7", "7f", "0x1p3" and "inf", so numbers are validated by regex before
# casting. The possessive quantifiers keep matching linear on very long fields.
INTEGER_PATTERN = "[+-]?[0-9]++"
DECIMAL_PATTERN = "[+-]?(?:[0-9]++(?:[.][0-9]*+)?|[.][0-9]++)(?:[eE][+-]?[0-9]++)?"
NUMBER_PATTERN = f"(?:{DECIMAL_PATTERN}|NaN)"

BLANK = "blank"
VALID = "good"
ERROR_TYPES = ("field_count", "label", "number")

_BLANK_LINE_PATTERN = r"[ \t]*+\z"

# The characters ``from_csv`` treats as a quote and a line break, and the field count it fails at.
_CSV_SPECIAL_CHARS = ('"', "\uffff")
_MAX_CSV_FIELDS = 20_480


def _delimiter_pattern(sep: str) -> str:
    """Validate a single-character delimiter and escape it for use in a regex."""
    if len(sep) != 1 or sep.isalnum() or sep in '"\\.+-':
        raise ValueError(
            f"The delimiter must be one character that no number contains: {sep!r}"
        )
    return f"\\{sep}"


def _field_pattern(data_type: DataType, sep_pattern: str) -> str:
    """Return a regex that matches a possibly empty field of the given type."""
    if isinstance(data_type, BooleanType):
        return "[01]?"
    if isinstance(data_type, NumericType):
        return f"(?:{INTEGER_PATTERN if isinstance(data_type, IntegralType) else NUMBER_PATTERN})?"
    if isinstance(data_type, StringType):
        return f"[^{sep_pattern}]*"
    raise ValueError(
        f"Fields must be boolean, numeric or string, not {data_type.simpleString()}"
    )


def line_matches(pattern: str) -> Column:
    """Return whether the entire line matches a regex."""
    return col("line").rlike(rf"\A(?:{pattern})\z")


def is_blank() -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return ltrim("line", lit(" \t")) == ""


def is_valid_line(sep: str = "\t", schema: StructType = WAREHOUSE_SCHEMA) -> Column:
    """Return whether the line is non-blank and matches the schema. Any field may be empty."""
    sep_pattern = _delimiter_pattern(sep)
    fields_pattern = sep_pattern.join(
        _field_pattern(field.dataType, sep_pattern) for field in schema
    )
    return line_matches(f"(?!{_BLANK_LINE_PATTERN}){fields_pattern}")


def classify_line(sep: str = "\t", schema: StructType = WAREHOUSE_SCHEMA) -> Column:
    """Classify the line as ``VALID``, ``BLANK``, or the first of ``ERROR_TYPES`` that applies.

    The label must be the first field of the schema.
    """
    sep_pattern = _delimiter_pattern(sep)
    remaining_pattern = f"(?:{sep_pattern}[^{sep_pattern}]*+){{{len(schema) - 1}}}"
    return (
        when(is_valid_line(sep, schema), VALID)
        .when(is_blank(), BLANK)
        .when(
            line_matches(
                _field_pattern(schema[0].dataType, sep_pattern) + remaining_pattern
            ),
            "number",
        )
        .when(line_matches(f"[^{sep_pattern}]*+{remaining_pattern}"), "label")
        .otherwise("field_count")
    )


def parse_fields(sep: str, schema: StructType, quotes: bool, validated: bool) -> Column:
    """Parse the schema's columns by position; empty, missing and malformed fields become null.

    With ``quotes``, a field that starts with a double quote extends to the closing quote, or else
    to the end of the line, and the quotes are stripped. Set ``validated`` if the lines are already
    known to be valid.

    Spark's CSV parser is fast but lenient, so it is used only for unambiguous lines, which are the
    vast majority. The rest fall back to field-by-field parsing.
    """
    sep_pattern = _delimiter_pattern(sep)
    line = col("line")
    is_csv_safe = octet_length(line) < _MAX_CSV_FIELDS
    for character in _CSV_SPECIAL_CHARS:
        is_csv_safe &= ~line.contains(character)
    if not validated:
        is_csv_safe &= line.rlike(_unambiguous_prefix_pattern(schema, sep_pattern))
    # The CSV parser doesn't accept 0 and 1 as booleans, so read them as bytes and cast.
    csv_schema = StructType()
    for field in schema:
        csv_schema.add(
            field.name, "byte" if field.dataType == BooleanType() else field.dataType
        )
    parsed = from_csv(line, csv_schema.toDDL(), {"sep": sep}).cast(schema)
    record = when(is_csv_safe, parsed).otherwise(
        _parse_fields_individually(sep, schema, quotes)
    )
    # Unlike a projection, inline blocks predicate pushdown, which would parse each line again.
    return inline(array(record))


def _unambiguous_prefix_pattern(schema: StructType, sep_pattern: str) -> str:
    """Return a regex that matches unambiguous fields, through the last non-string field."""
    non_string_positions = [
        i for i, field in enumerate(schema, 1) if field.dataType != StringType()
    ]
    field_patterns = [
        (
            "[-+.0-9eE]*"
            if isinstance(data_type, NumericType)
            else _field_pattern(data_type, sep_pattern)
        )
        for data_type in (
            field.dataType for field in schema[: max(non_string_positions, default=1)]
        )
    ]
    return rf"\A{sep_pattern.join(field_patterns)}(?:{sep_pattern}|\z)"


def _parse_fields_individually(sep: str, schema: StructType, quotes: bool) -> Column:
    sep_pattern = rf"\x{{{ord(sep):x}}}"
    fields_sql = f"split(line, r'{sep_pattern}', {len(schema) + 1})"
    if quotes:
        matches_sql = rf"""regexp_extract_all(line, r'\G((?:"[^"]*+)?[^{sep_pattern}]*+)(?:{sep_pattern}|\z)')"""
        fields_sql = rf"""transform({matches_sql}, f -> regexp_replace(f, r'\A"([^"]*+)"?', '$1'))"""
    columns = []
    for i, field in enumerate(schema):
        value_sql = f"get(fields, {i})"
        data_type = field.dataType
        is_valid_sql = f"{value_sql} <> ''"
        if data_type != StringType():
            is_valid_sql += rf" AND {value_sql} RLIKE r'\A{_field_pattern(data_type, sep_pattern)}\z'"
        columns.append(
            f"try_cast(IF({is_valid_sql}, {value_sql}, NULL) AS {data_type.simpleString()})"
        )
    # The lambda evaluates the fields array once and keeps this rare path out of codegen.
    record_sql = (
        f"transform(array({fields_sql}), fields -> struct({', '.join(columns)}))[0]"
    )
    return expr(record_sql).cast(schema)
