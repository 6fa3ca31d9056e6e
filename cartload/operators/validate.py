"""Raw CSV lines held as a table: split, judge, audit.

The input is a frame of ``(file_name, line_no, line)`` with one row per
physical line (line 1 the header), as a landing table or a text scan holds
raw files. Every operator is a distributed plan: header rows are joined
back to their file's lines (a broadcast, after a size check), and per-file
counts are plain aggregations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.casts import normalize_type, try_convert
from cartload.functions.csvtext import (
    count_commas,
    has_further_text,
    header_fields,
    name_keys,
    parse_line,
    place_of_name,
    strip_cr,
)
from cartload.functions.nulls import NA_TOKENS, null_tokens_in_array
from cartload.schemas import YELLOW_COLUMNS, YELLOW_TYPE_MAP
from cartload.session import sized_broadcast


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after line 1 that are not empty once one trailing CR is dropped."""
    text = strip_cr(F.col("line"))
    return lines.where((F.col("line_no") > 1) & (text != "")).withColumn("_text", text)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header names, CSV-split from line 1."""
    first = lines.where(F.col("line_no") == 1).select("file_name", strip_cr(F.col("line")).alias("_head"))
    return first.select("file_name", header_fields(F.col("_head"), header_width(lines)).alias("_header"))


def header_width(lines: DataFrame) -> int:
    """The number of names that the widest header can have."""
    return (lines.where(F.col("line_no") == 1).agg(F.max(count_commas(F.col("line")))).first()[0] or 0) + 1


def record_width(lines: DataFrame, width: int) -> int:
    """A number of fields, ``width`` or more, that no record of ``_text`` exceeds."""
    quoted = lines.where(F.instr("_text", '"') > 0)  # the others are split without a parser
    while quoted.where(F.size(parse_line(F.col("_text"), width)["fields"]) > width).take(1):
        width *= 2
    return width


def normalize_nulls(lines: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """Each data line's unquoted fields, missing-value tokens as NULL."""
    rows = data_lines(lines)
    fields = parse_line(F.col("_text"), record_width(rows, header_width(lines) + 1))["fields"]
    return rows.select("file_name", "line_no", null_tokens_in_array(fields, tokens).alias("fields"))


def judge_lines(
    lines: DataFrame,
    type_map: Mapping[str, str] = YELLOW_TYPE_MAP,
    columns: Sequence[str] = YELLOW_COLUMNS,
    tokens=NA_TOKENS,
) -> DataFrame:
    """Type data lines by header name and judge each one.

    A line is invalid when a quote is never closed, when it has a non-empty
    field beyond its header's count, or a non-NULL value that does not convert
    under ``type_map``.
    Returns ``file_name, line_no, valid``, the typed ``columns`` (all NULL
    when invalid), the raw ``line`` and a ``reason`` for invalid lines.
    """
    width = header_width(lines)
    d = data_lines(lines).withColumn("_parsed", parse_line(F.col("_text"), width))
    # Where a column stands is looked up once per file, not in every line.
    places = F.array(*[place_of_name(name_keys(F.col("_header")), c) for c in columns])
    d = d.join(sized_broadcast(headers(lines).withColumn("_places", places)), "file_name", "left")
    d = d.withColumn("_fields", null_tokens_in_array(F.col("_parsed.fields"), tokens))
    extra = has_further_text(F.col("_text"), F.col("_parsed.fields"), F.col("_header"), width)
    texts = {c: F.get("_fields", F.get("_places", F.lit(i))) for i, c in enumerate(columns)}
    typed = {c: try_convert(texts[c], type_map.get(c, "string")) for c in columns}
    bad = {c: texts[c].isNotNull() & typed[c].isNull() for c in columns}
    reason: Column = F.when(~F.col("_parsed.closed"), F.lit("a quote is never closed"))
    reason = reason.when(extra, F.lit("more fields than the header"))
    for c in columns:
        reason = reason.when(bad[c], F.concat(F.lit(f"bad {c}: "), texts[c]))
    d = d.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        *[typed[c].alias(c) for c in columns],
    )
    valid = F.col("reason").isNull()
    return d.select(
        "file_name",
        "line_no",
        valid.alias("valid"),
        *[
            F.when(valid, F.col(c)).cast(normalize_type(type_map.get(c, "string"))).alias(c)
            for c in columns
        ],
        "line",
        "reason",
    )


def validate_csv_lines(lines: DataFrame, **kw) -> DataFrame:
    """One row per data line: valid, then the typed values (NULL when invalid)."""
    judged = judge_lines(lines, **kw)
    return judged.drop("line", "reason")


def split_judged(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined lines with file, line number, raw text and reason)."""
    good = judged.where("valid").drop("valid", "line", "reason")
    bad = judged.where(~F.col("valid")).select("file_name", "line_no", "line", "reason")
    return good, bad


def header_drift_report(lines: DataFrame, expected: Sequence[str] = YELLOW_COLUMNS) -> DataFrame:
    """Per file: header width, missing and unexpected columns, and whether the order matches."""
    exp = F.array(*[F.lit(c) for c in expected])
    head = lines.where(F.col("line_no") == 1).select(
        "file_name", F.split(strip_cr(F.col("line")), ",", -1).alias("h")
    )
    return head.select(
        "file_name",
        F.size("h").alias("n_columns"),
        F.array_sort(F.array_except(exp, F.col("h"))).alias("missing_columns"),
        F.array_sort(F.array_except(F.col("h"), exp)).alias("unexpected_columns"),
        (F.col("h") == exp).alias("same_order"),
    )


HEADER_DRIFT_REPORT_SQL = """
WITH h AS (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), ',') AS h
           FROM trip_csv_lines WHERE line_no = 1),
e AS (SELECT ['VendorID', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
              'trip_distance', 'RatecodeID', 'store_and_fwd_flag', 'PULocationID', 'DOLocationID',
              'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
              'improvement_surcharge', 'total_amount', 'congestion_surcharge'] AS e)
SELECT file_name, CAST(len(h) AS INTEGER) AS n_columns,
       list_sort(list_distinct(list_filter(e, lambda x: NOT list_contains(h, x)))) AS missing_columns,
       list_sort(list_distinct(list_filter(h, lambda x: NOT list_contains(e, x)))) AS unexpected_columns,
       h = e AS same_order
FROM h, e
"""


def load_audit(lines: DataFrame, **kw) -> DataFrame:
    """Per file: lines, blank lines, data lines, valid, invalid and repeated data lines."""
    text = strip_cr(F.col("line"))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(text == "").alias("n_blank"),
        F.count_if((F.col("line_no") > 1) & (text != "")).alias("n_data"),
    )
    judged = judge_lines(lines, **kw).groupBy("file_name").agg(
        F.count_if("valid").alias("n_valid"), F.count_if(~F.col("valid")).alias("n_invalid")
    )
    repeats = (
        data_lines(lines)
        .groupBy("file_name", "_text")
        .agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("file_name")
        .agg(F.sum(F.col("_c") - 1).alias("n_repeated"))
    )
    out = per_file.join(judged, "file_name", "left").join(repeats, "file_name", "left")
    return out.select(
        "file_name",
        "n_lines",
        "n_blank",
        "n_data",
        F.coalesce("n_valid", F.lit(0)).alias("n_valid"),
        F.coalesce("n_invalid", F.lit(0)).alias("n_invalid"),
        F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
    )
