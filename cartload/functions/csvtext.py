"""Splitting single CSV records, as column expressions around Spark's CSV parser.

The parser wants to know the number of fields beforehand. A mark is therefore
put behind each record as one more field: where it turns up tells how many
fields the record has, and if it turns up inside a field, a quote was never
closed. A quote mark inside an unquoted field is ordinary text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_END = "\x01"  # the field behind a record's last one; no text has it


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return, as CRLF files leave it."""
    return F.regexp_replace(line, r"\r$", "")


def count_commas(line: Column) -> Column:
    """The commas of a line, one less than it can have fields."""
    return F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))


def _let(value: Column, then) -> Column:
    """``then(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def parse_line(line: Column, width: int) -> Column:
    """A CSV record as ``struct<fields: array<string>, closed: boolean>``.

    ``fields`` holds the unquoted texts of all fields, or of the first ``width + 1`` if there
    are more than ``width``. ``closed`` is false if the last field's quote is never closed.
    """
    names = [f"f{i}" for i in range(width + 1)]
    schema = ", ".join(f"{name} string" for name in names)
    row = F.from_csv(F.concat(line, F.lit("," + _END)), F.lit(schema), {"quote": '"', "escape": '"'})
    texts = _let(row, lambda r: F.array(*[F.coalesce(r[name], F.lit("")) for name in names]))

    def cut(found: Column) -> Column:
        end = F.array_position(F.transform(found, lambda text: text.endswith(_END)), True).cast("int")
        last = F.get(found, end - 1)
        before = F.slice(found, F.lit(1), F.greatest(end - 1, F.lit(0)))
        rest = F.array(last.substr(F.lit(1), F.length(last) - 2))  # an unclosed field took the comma and the mark in
        whole = F.array_position(found, _END).cast("int")  # most records end with a field of its own for the mark
        return (
            F.when(whole > 0, F.struct(F.slice(found, F.lit(1), whole - 1).alias("fields"), F.lit(True).alias("closed")))
            .when(end == 0, F.struct(found.alias("fields"), F.lit(True).alias("closed")))
            .otherwise(F.struct(F.concat(before, rest).alias("fields"), F.lit(False).alias("closed")))
        )

    # A line without quotes needs no parser.
    plain = F.struct(F.split(line, ",").alias("fields"), F.lit(True).alias("closed"))
    return F.when(F.instr(line, '"') == 0, plain).otherwise(_let(texts, cut))


def has_further_text(line: Column, fields: Column, header: Column, width: int) -> Column:
    """True when a record has a field that is not empty beyond its header's names."""
    filled = parse_line(F.rtrim(line, F.lit(",")), width)["fields"]
    return F.when(F.size(fields) <= F.size(header), F.lit(False)).otherwise(F.size(filled) > F.size(header))


def header_fields(line: Column, width: int) -> Column:
    """The names in a header line; a name that occurs again gets the number of its repetition.

    Names that differ only in case count as the same.
    """

    def number(names: Column) -> Column:
        def numbered(name: Column, i: Column) -> Column:
            before = F.size(F.filter(F.slice(names, F.lit(1), i), lambda other: F.lower(other) == F.lower(name)))
            return F.when(before > 0, F.concat_ws(".", name, before)).otherwise(name)

        return F.transform(names, numbered)

    return _let(parse_line(line, width)["fields"], number)


def name_keys(header: Column) -> Column:
    """Header names in the form that fields are looked up by, which ignores case."""
    return F.transform(header, F.lower)


def place_of_name(keys: Column, name: str) -> Column:
    """The 0-based place of the header name ``name`` in any case, -1 if absent."""
    return (F.array_position(keys, F.lit(name.lower())) - 1).cast("int")


def field_by_name(fields: Column, keys: Column, name: str) -> Column:
    """The field whose header name is ``name`` in any case, NULL if absent or short."""
    return F.get(fields, place_of_name(keys, name))
