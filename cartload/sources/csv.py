"""Headed CSV files, read as text lines and bound to columns by header name.

Spark's CSV reader binds columns by position and takes one header for the
whole scan, so files whose headers differ are silently misread. This reader
instead:

1. scans the files as text (gzip and other codecs chosen by file suffix),
   drops blank lines, and tags every line with its file, the start of its
   split and a scan id that increases along the split;
2. writes the tagged lines once to the shared work folder, which fixes the
   ids and cuts the lineage;
3. summarises each split (line count, first id) and each file (header,
   number of data rows before it), a table with one row per split;
4. joins that summary back to the lines (a broadcast, after a size check):
   the line with the first id of a file's first split is the header, and
   every other line gets its 0-based position among the file's data rows
   without any global sort or single-task window.

Reads that need no positions (``scan_csv_lines``) write nothing: Spark's CSV
reader drops each file's header line, and the headers come from a pass over
the first splits.

Spark's CSV parser splits the lines; missing-value tokens become NULL. Names
are matched whatever their case, as table columns are. A header name that
occurs again in its header gets a number (``x``, ``x.1``). Records spanning
several lines (quoted newlines) are not supported here; a line with a quote
that is never closed fails the read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote as unquote_uri

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.functions.casts import convert_or_fail, try_convert, try_double
from cartload.functions.csvtext import (
    count_commas,
    field_by_name,
    has_further_text,
    header_fields,
    name_keys,
    parse_line,
)
from cartload.functions.names import named
from cartload.functions.nulls import NA_TOKENS, null_tokens_in_array
from cartload.session import save_table, sized_broadcast


# Between the columns of a file read as one column of whole lines; no text has it.
_NO_SEPARATOR = "\x01\x02\x01\x03"

# A gzip file is read by one task, which writes one file of lines; row groups of this size let all cores convert them.
LINE_GROUP_BYTES = 8 * 1024 * 1024


@dataclass
class CsvLines:
    """Data lines of a set of headed CSV files.

    ``rows`` has one row per data line: ``_file`` (file URI), ``_file_index``
    (0-based position among the file's data rows), ``_scan_index`` (0-based
    position among all data rows, files in ascending path order), ``_line``
    (raw text), ``_keys`` (the file's header names in lower case), ``_raw``
    (unquoted field texts), ``_fields`` (the same with missing-value tokens
    NULL), ``_closed`` (false if a quote is never closed) and ``_further`` (true
    if a field beyond the header is not empty). ``files`` has one row per file:
    ``_file``, ``_header``, ``_n_data``. Lines scanned without positions lack
    the two indexes and ``_n_data``.
    """

    rows: DataFrame
    files: DataFrame

    def bind(self, columns: Sequence[str]) -> DataFrame:
        """Select the named fields as strings, bound by header name.

        A name absent from a file's header gives NULL for that file's rows.
        """
        return self.rows.select(
            "*", *[field_by_name(F.col("_fields"), F.col("_keys"), c).alias(c) for c in columns]
        )


def _with_headers(files: DataFrame) -> tuple[DataFrame, int]:
    """The files with ``_header`` and ``_keys`` from their header lines (``_head``), and the width of the widest."""
    files = files.withColumn("_head", F.ltrim("_head", F.lit("\ufeff")))  # a byte order mark is no part of a name
    width = (files.agg(F.max(count_commas(F.col("_head")))).first()[0] or 0) + 1
    files = files.withColumn("_header", header_fields(F.col("_head"), width)).drop("_head")
    return files.withColumn("_keys", name_keys(F.col("_header"))), width


def _with_fields(rows: DataFrame, width: int, tokens) -> DataFrame:
    """Split ``_line`` of rows that carry their file's ``_header`` and ``_keys``."""
    # As generated columns, a line's fields are computed once, however many filters and columns use them.
    rows = rows.select("*", F.inline(F.array(parse_line(F.col("_line"), width))).alias("_raw", "_closed"))
    return rows.withColumns({
        "_fields": null_tokens_in_array(F.col("_raw"), tokens),
        "_further": has_further_text(F.col("_line"), F.col("_raw"), F.col("_header"), width),
    }).drop("_header")


def list_files(spark: SparkSession, paths: str | Sequence[str], name_glob: str | None = None) -> list[str]:
    """Files a text scan of ``paths`` would read, optionally filtered by name glob."""
    return sorted(_text_reader(spark, name_glob).load(_as_list(paths)).inputFiles())


def escape_glob(path: str) -> str:
    """A path that a reader takes as it stands, though the name holds ``[ ] { } * ?``."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def literal_path(uri: str) -> str:
    """The URI of a listed file as a path for a reader."""
    return escape_glob(unquote_uri(uri))


def _text_reader(spark: SparkSession, name_glob: str | None):
    """Text reader over every file below the given folders (or the files themselves)."""
    reader = spark.read.format("text").option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", name_glob) if name_glob else reader


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def tag_lines(spark: SparkSession, paths: str | Sequence[str], name_glob: str | None = None) -> DataFrame:
    """Non-blank lines of the files, tagged with file, split start and scan id."""
    return tag_text(_text_reader(spark, name_glob).load(_as_list(paths)))


def tag_text(text: DataFrame, keep_blank: bool = False) -> DataFrame:
    """Tag the lines of a text scan (batch or micro-batch) with file, split start and scan id.

    The id increases along each split, so within a split it orders lines.
    """
    if "_file" in text.columns:  # a micro-batch whose stream already carried the file metadata
        lines = text.select("_file", "_block", F.col("value").alias("_line"))
    else:
        lines = text.select(
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.col("value").alias("_line"),
        )
    if not keep_blank:
        lines = lines.where(F.col("_line") != "")
    return lines.withColumn("_rid", F.monotonically_increasing_id())


def physical_lines(tagged: DataFrame) -> DataFrame:
    """``(_file, line_no, line)``: 1-based physical line numbers of lines tagged
    with blank lines kept, computed per split without any global sort."""
    splits = tagged.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_rid0"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    info = sized_broadcast(splits.select("_file", "_block", "_rid0", "_offset"))
    return tagged.join(info, ["_file", "_block"]).select(
        "_file",
        (F.col("_rid") - F.col("_rid0") + F.col("_offset") + 1).alias("line_no"),
        F.col("_line").alias("line"),
    )


def lines_from_tagged(spark: SparkSession, tagged: DataFrame, tokens=NA_TOKENS) -> CsvLines:
    """Number and split tagged lines (see ``tag_lines``) of already materialised files."""
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_rid0")
    )
    first_block = Window.partitionBy("_file")
    splits = splits.withColumn("_first", F.col("_block") == F.min("_block").over(first_block))
    splits = splits.withColumn("_data", F.col("_n") - F.col("_first").cast("long"))
    before_in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn(
        "_split_offset", F.coalesce(F.sum("_data").over(before_in_file), F.lit(0))
    ).cache()

    heads = (
        tagged.join(
            sized_broadcast(splits.where("_first").select("_file", F.col("_rid0").alias("_rid"))),
            ["_file", "_rid"],
        )
        .select("_file", F.col("_line").alias("_head"))
    )
    per_file = splits.groupBy("_file").agg(F.sum("_data").alias("_n_data"))
    # One row per file; ordered by path, the running total is the number of
    # data rows in earlier files. The window runs over the file table only.
    before_files = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        per_file.join(heads, "_file", "left")
        .withColumn("_file_offset", F.coalesce(F.sum("_n_data").over(before_files), F.lit(0)))
        .cache()
    )
    files, width = _with_headers(files)
    # Two lookups, each broadcast only if small: one row per split (ids and
    # offsets) and one row per file (header and file offset).
    split_info = sized_broadcast(splits.select("_file", "_block", "_rid0", "_first", "_split_offset"))
    file_info = sized_broadcast(files.select("_file", "_header", "_keys", "_file_offset"))
    rows = tagged.join(split_info, ["_file", "_block"]).join(file_info, "_file")
    is_header = F.col("_first") & (F.col("_rid") == F.col("_rid0"))
    file_index = (
        F.col("_rid") - F.col("_rid0") - F.col("_first").cast("long") + F.col("_split_offset")
    )
    rows = (
        rows.where(~is_header)
        .withColumn("_file_index", file_index)
        .withColumn("_scan_index", file_index + F.col("_file_offset"))
        .drop("_block", "_rid0", "_first", "_split_offset", "_file_offset")
    )
    return CsvLines(rows=_with_fields(rows, width, tokens), files=files.select("_file", "_header", "_n_data"))


def read_csv_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    name_glob: str | None = None,
    tokens=NA_TOKENS,
) -> CsvLines:
    """Read headed CSV files into numbered, split data lines.

    The tagged lines are written once to the work folder, so later stages
    reuse the same ids and a lost executor recomputes nothing from the
    source files.
    """
    return lines_from_tagged(spark, save_table(tag_lines(spark, paths, name_glob), "csv-lines", LINE_GROUP_BYTES), tokens)


def scan_csv_lines(
    spark: SparkSession, paths: str | Sequence[str], name_glob: str | None = None, tokens=NA_TOKENS
) -> CsvLines:
    """Read headed CSV files into split data lines without positions, writing nothing."""
    first = tag_lines(spark, paths, name_glob).where(F.col("_block") == 0)
    files, width = _with_headers(first.groupBy("_file").agg(F.min_by("_line", "_rid").alias("_head")).cache())
    whole_lines = spark.read.schema("_line string").option("recursiveFileLookup", "true")
    if name_glob:
        whole_lines = whole_lines.option("pathGlobFilter", name_glob)
    lines = whole_lines.csv(_as_list(paths), sep=_NO_SEPARATOR, quote="", header=True, mode="FAILFAST")
    rows = lines.select(F.col("_metadata.file_path").alias("_file"), "_line").join(sized_broadcast(files), "_file")
    return CsvLines(rows=_with_fields(rows, width, tokens), files=files)


def read_first_lines(spark: SparkSession, files: Sequence[str], n: int) -> CsvLines:
    """The first n data lines of gzip files taken in the given order.

    A gzip file is one split, so reading stops after the lines that are
    needed, and files after them are not opened.
    """
    parts, missing = [], n
    for file in files:
        part = save_table(tag_lines(spark, file).limit(missing + 1), "csv-first-lines")
        parts.append(part)
        missing -= max(0, part.count() - 1)
        if missing <= 0:
            break
    return lines_from_tagged(spark, reduce(DataFrame.unionByName, parts))


def _fail_file(what: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{what} in "), F.col("_file"))).cast("boolean")


def type_rows(
    lines: CsvLines,
    type_map: Mapping[str, str],
    keep: Sequence[str] = (),
    fail_on_extra: bool = True,
) -> DataFrame:
    """Columns bound by header name and converted under a type map.

    Every header column is returned: mapped names with their type, other
    names as STRING (callers infer them with ``infer_types``). Columns in
    ``keep`` (such as ``_file_index``) are passed through first. A
    non-NULL value that does not convert, or (with ``fail_on_extra``) a row
    with a non-empty field beyond its header or an unclosed quote, fails the
    job.
    """
    names = header_names(lines, type_map)
    rows = lines.rows
    if fail_on_extra:
        # A filter is never pruned away, unlike an unused projected column.
        rows = rows.where(
            F.when(~F.col("_closed"), _fail_file("line with an unclosed quote"))
            .when(F.col("_further"), _fail_file("row with more fields than its header"))
            .otherwise(F.lit(True))
        )
    out = [F.col(k) for k in keep]
    for c in names:
        text = field_by_name(F.col("_fields"), F.col("_keys"), c)
        t = type_map.get(c)
        out.append((convert_or_fail(text, t, c, F.col("_file")) if t else text).alias(c))
    return rows.select(*out)


def header_names(lines: CsvLines, known: Iterable[str] = ()) -> list[str]:
    """Column names of the scan: the first file's header order, then names
    other files add, in their order.

    Names that differ only in case are one column. It is spelled as among the
    ``known`` names, or else as in the first file that has it.
    """
    heads = lines.files.groupBy("_header").agg(F.min("_file").alias("_first_file"))
    spelled = {name.lower(): name for name in known}
    names: dict[str, str] = {}
    for r in heads.orderBy("_first_file").collect():
        for c in r["_header"] or []:
            names.setdefault(c.lower(), spelled.get(c.lower(), c))
    return list(names.values())


# Spark type names reported for inferred columns.
INFERRED_TYPES = ("BIGINT", "DOUBLE", "BOOLEAN", "STRING")


def inference_aggs(text: Column, name: str) -> list[Column]:
    """Aggregates telling whether every non-NULL value is integer, float or boolean."""
    present = text.isNotNull()
    is_int = text.rlike(r"^[+-]?[0-9]+$") & text.try_cast("bigint").isNotNull()
    is_num = try_double(text).isNotNull()
    is_bool = text.isin("True", "False", "true", "false", "TRUE", "FALSE")
    return [
        F.count(text).alias(f"{name}__n"),
        F.bool_and(F.when(present, is_int)).alias(f"{name}__int"),
        F.bool_and(F.when(present, is_num)).alias(f"{name}__num"),
        F.bool_and(F.when(present, is_bool)).alias(f"{name}__bool"),
    ]


def inferred_type(n: Column, is_int: Column, is_num: Column, is_bool: Column) -> Column:
    """BIGINT, else DOUBLE, else BOOLEAN, else STRING; all-NULL columns are STRING."""
    return (
        F.when(n == 0, F.lit("STRING"))
        .when(is_int, F.lit("BIGINT"))
        .when(is_num, F.lit("DOUBLE"))
        .when(is_bool, F.lit("BOOLEAN"))
        .otherwise(F.lit("STRING"))
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer one type per string column with a single aggregate pass."""
    if not columns:
        return {}
    aggs = [a for c in columns for a in inference_aggs(named(c), c)]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        n, i, d, b = row[f"{c}__n"], row[f"{c}__int"], row[f"{c}__num"], row[f"{c}__bool"]
        if not n:
            out[c] = "STRING"
        elif i:
            out[c] = "BIGINT"
        elif d:
            out[c] = "DOUBLE"
        elif b:
            out[c] = "BOOLEAN"
        else:
            out[c] = "STRING"
    return out


def apply_inferred(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert string columns to their inferred types (values are known to convert)."""
    return df.withColumns(
        {c: try_convert(named(c), t.lower()) for c, t in types.items() if t != "STRING"}
    )


def read_csv_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    type_map: Mapping[str, str],
    name_glob: str | None = None,
    keep: Sequence[str] = (),
    infer_unlisted: bool = True,
) -> DataFrame:
    """Read headed CSV files under a by-name type map.

    Columns bind by header name, so files with reordered headers give the
    same values; map entries absent from every header are ignored, and
    unlisted columns are inferred (integer, float, boolean, else text).
    """
    read = read_csv_lines if {"_file_index", "_scan_index"} & set(keep) else scan_csv_lines
    typed = type_rows(read(spark, paths, name_glob), type_map, keep=keep)
    return infer_unlisted_columns(typed, type_map, keep) if infer_unlisted else typed


def infer_unlisted_columns(typed: DataFrame, type_map: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Type the columns that a type map leaves as text by what all their values are."""
    unlisted = [c for c in typed.columns if c not in type_map and c not in keep]
    if not unlisted:
        return typed
    # Written first, so that lines are split and converted once. Any text can be a header name, so the table has plain ones.
    names = typed.columns
    typed = save_table(typed.toDF(*[f"c{i}" for i in range(len(names))]), "typed-rows").toDF(*names)
    return apply_inferred(typed, infer_types(typed, unlisted))
