"""Exact conversions of text columns, failing loudly on bad values.

Every conversion goes through ``try_cast`` and raises with ``raise_error``
when a non-NULL text does not convert, so results and failures do not depend
on the session's ANSI setting or time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Integer text: an optional sign, digits, and an optional '.0'.
INTEGER_TEXT = r"^([+-]?[0-9]+)(?:\.0)?$"
# Number text: digits with an optional fraction and exponent, or an infinity or nan.
NUMBER_TEXT = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity|nan)\s*$"
# Timestamp text: 'YYYY-MM-DD HH:MM:SS' with up to six fraction digits.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

_TYPE_ALIASES = {
    "int64": "bigint",
    "long": "bigint",
    "bigint": "bigint",
    "float64": "double",
    "double": "double",
    "string": "string",
    "str": "string",
    "timestamp": "timestamp_ntz",
    "timestamp_ntz": "timestamp_ntz",
    "datetime": "timestamp_ntz",
    "boolean": "boolean",
    "bool": "boolean",
}


def normalize_type(name: str) -> str:
    """Map a type spelling to one of bigint, double, string, timestamp_ntz, boolean."""
    key = name.strip().lower()
    if key not in _TYPE_ALIASES:
        raise ValueError(f"unsupported column type {name!r}")
    return _TYPE_ALIASES[key]


def _fail(name: str, target: str, text: Column, source: Column | None) -> Column:
    """Fail the job over a text that does not convert.

    Spark generates code for every column of a wide frame, and the JVM compiles no method that is
    too long. In a lambda the message adds nothing to that code.
    """
    where = [] if source is None else [F.lit(" in "), source]

    def fail(bad: Column) -> Column:
        return F.raise_error(
            F.concat(F.lit(f"column {name}: cannot convert '"), F.left(bad, F.lit(200)), F.lit(f"' to {target}"), *where)
        )

    return F.get(F.transform(F.array(text), fail), F.lit(0))


def try_bigint(text: Column) -> Column:
    """BIGINT of integer text ('1', '-2', '1.0'), NULL when it does not convert."""
    return F.regexp_extract(text, INTEGER_TEXT, 1).try_cast("bigint")  # other text gives '', which does not convert


def try_double(text: Column) -> Column:
    """DOUBLE of numeric text, NULL when it does not convert ('1D' and hexadecimal do not)."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double"))


def try_timestamp_ntz(text: Column) -> Column:
    """TIMESTAMP_NTZ of 'YYYY-MM-DD HH:MM:SS[.ffffff]', NULL unless a real calendar time."""
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def try_convert(text: Column, type_name: str) -> Column:
    """Convert text to the named type, NULL when it does not convert."""
    t = normalize_type(type_name)
    if t == "bigint":
        return try_bigint(text)
    if t == "double":
        return try_double(text)
    if t == "timestamp_ntz":
        return try_timestamp_ntz(text)
    if t == "boolean":
        return F.when(text.isin("True", "true", "TRUE"), F.lit(True)).when(
            text.isin("False", "false", "FALSE"), F.lit(False)
        )
    return text


def convert_or_fail(text: Column, type_name: str, name: str, source: Column | None = None) -> Column:
    """Convert text to the named type; a non-NULL text that does not convert fails the job.

    The error names the column, and the file if ``source`` holds it.
    """
    t = normalize_type(type_name)
    if t == "string":
        return text
    # A text that converts is matched and converted once; only NULL results are looked at again.
    return F.coalesce(try_convert(text, t), F.when(text.isNotNull(), _fail(name, t.upper(), text, source).cast(t)))


def cast_columns(df: DataFrame, type_map: Mapping[str, str]) -> DataFrame:
    """Convert named text columns to BIGINT, DOUBLE or STRING, exactly.

    Names absent from the frame are ignored; unlisted columns are unchanged.
    '1.0' converts to the integer 1, '9007199254740993' converts exactly, and
    '1.5' or 'abc' into BIGINT fails the job.
    """
    present = {c for c in df.columns}
    changes = {
        c: convert_or_fail(F.col(c).cast("string"), t, c)
        for c, t in type_map.items()
        if c in present
    }
    return df.withColumns(changes) if changes else df


def parse_timestamps(df: DataFrame, columns: list[str]) -> DataFrame:
    """Parse named text columns to TIMESTAMP_NTZ; a missing name or bad text fails."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"timestamp columns not in the frame: {missing}")
    return df.withColumns(
        {c: convert_or_fail(F.col(c).cast("string"), "timestamp_ntz", c) for c in columns}
    )
