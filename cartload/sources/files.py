"""Folders of text files: entry listings and decoded contents.

Spark's file sources skip empty files, sub-folders and names starting with
'_' or '.', but a drop-folder listing must show them. Tasks therefore list the
folders and read the files themselves, through pyarrow's file systems (local,
HDFS, S3, GCS, Azure). Folders, entries and contents stay in DataFrames: the
driver holds none of them. Decoding checks UTF-8 validity in the JVM: valid bytes
are kept exactly (a byte-order mark stays U+FEFF, CRLF stays), invalid files are
flagged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.session import save_table

ENTRY_SCHEMA = "dir_path string, name string, is_dir boolean, size bigint, path string"
BYTES_AT_ONCE = 64 * 1024 * 1024  # contents that a task holds before it passes them on
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@cache
def _file_system(scheme: str, host: str) -> tuple:
    from pyarrow import fs

    if not scheme:
        return fs.LocalFileSystem(), ""
    system, base = fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/")
    return system, base.rstrip("/")


def _open_path(path: str) -> tuple:
    """The pyarrow file system of a full Hadoop path, and the path within it (nothing in it is escaped)."""
    scheme, sep, rest = path.partition("://")
    if not sep or scheme == "file":
        return _file_system("", "")[0], rest if sep else path.removeprefix("file:")
    host, _, inner = rest.partition("/")
    system, base = _file_system(scheme, host)
    return system, f"{base}/{inner}"


def _list(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from pyarrow import fs

    names = ["dir_path", "name", "is_dir", "size", "path"]
    types = [pa.string(), pa.string(), pa.bool_(), pa.int64(), pa.string()]
    for batch in batches:
        for row in batch.to_pylist():
            folder, full = row["folder"], row["full"].rstrip("/")
            system, inner = _open_path(row["full"])
            entries = [
                (folder, f.base_name, f.type == fs.FileType.Directory, f.size or 0, f"{full}/{f.base_name}")
                for f in system.get_file_info(fs.FileSelector(inner))
            ]
            if entries:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*entries), types)], names)


def _read_file(entry: dict) -> bytes | None:
    if entry["is_dir"] or not entry["size"]:
        return None if entry["is_dir"] else b""
    system, inner = _open_path(entry["path"])
    with system.open_input_stream(inner, compression=None) as stream:
        return stream.read()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start, held, contents = 0, 0, []
        for entry in batch.to_pylist():
            contents.append(_read_file(entry))
            held += entry["size"]
            if held > BYTES_AT_ONCE:
                yield _with_contents(batch.slice(start, len(contents)), contents)
                start, held, contents = start + len(contents), 0, []
        if contents:
            yield _with_contents(batch.slice(start), contents)


def _with_contents(batch: pa.RecordBatch, contents: list[bytes | None]) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns, pa.array(contents, pa.binary())], [*batch.schema.names, "content"])


def _dealt(df: DataFrame, by: str) -> DataFrame:
    """Rows dealt over the cluster: each is small, but stands for a folder or file to read."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, by)


def _full_path(spark: SparkSession, path: str) -> str:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString()


def list_entries(spark: SparkSession, folders: Sequence[str] | DataFrame) -> DataFrame:
    """One row per entry (file or sub-folder) directly inside each folder.

    ``folders`` are paths, or the frame that ``folders_below`` returns. ``dir_path`` is
    the folder as given; nothing is filtered by name.
    """
    if not isinstance(folders, DataFrame):
        folders = spark.createDataFrame([(f, _full_path(spark, f)) for f in folders], "folder string, full string")
    return _dealt(folders.select("folder", "full"), "full").mapInArrow(_list, ENTRY_SCHEMA)


def folders_below(spark: SparkSession, root: str, depth: int | None = None) -> DataFrame:
    """The folders ``depth`` levels below ``root``, or all of them and ``root`` itself.

    ``folder`` is the path relative to ``root``. Each level is listed by one job over
    the folders of the level above.
    """
    level = spark.createDataFrame([("", _full_path(spark, root))], "folder string, full string")
    found, at = level, 0
    while at != depth:
        entries = list_entries(spark, level).where("is_dir")
        name = F.concat_ws("/", F.when(F.col("dir_path") != "", F.col("dir_path")), "name")
        level = save_table(entries.select(name.alias("folder"), F.col("path").alias("full")), "folders")
        if depth is None and level.isEmpty():
            return found
        found, at = found.unionByName(level), at + 1
    return level


def _is_hidden(name) -> F.Column:
    return F.col(name).startswith("_") | F.col(name).startswith(".")


def read_contents(entries: DataFrame) -> DataFrame:
    """The entries with the bytes of each file as ``content``; NULL for sub-folders."""
    entries = entries.select("dir_path", "name", "is_dir", "size", "path")
    return _dealt(entries, "path").mapInArrow(_read, f"{ENTRY_SCHEMA}, content binary")


def decode_utf8(content: str = "content") -> tuple[F.Column, F.Column]:
    """(text or NULL, utf8_ok) of a binary column; bytes are kept exactly."""
    text = F.col(content).cast("string")
    ok = F.is_valid_utf8(text)
    return F.when(ok, text), ok


def list_text_files(
    spark: SparkSession,
    folders: Sequence[str] | DataFrame,
    skip_name: str = "list_files.py",
    quarantine: str | None = None,
) -> DataFrame:
    """Every entry of the folders except ``skip_name``, with decoded contents.

    Empty files, sub-folders and names starting with '.' or '_' are listed.
    ``content`` is NULL for sub-folders and for files that are not valid
    UTF-8, where ``utf8_ok`` is false (NULL for sub-folders). With
    ``quarantine`` the listing is written once to the work folder and the
    undecodable files are written as a Parquet table at that path.
    """
    entries = list_entries(spark, folders).where(F.col("name") != skip_name)
    text, ok = decode_utf8()
    listing = read_contents(entries).select("dir_path", "name", "is_dir", text.alias("content"), ok.alias("utf8_ok"))
    if quarantine is None:
        return listing
    listing = save_table(listing, "text-listing")
    undecodable_files(listing).write.mode("overwrite").parquet(quarantine)
    return listing


def scan_text_folder(
    spark: SparkSession, folders: Sequence[str] | DataFrame, skip_name: str = "list_files.py"
) -> DataFrame:
    """(dir_path, name, content) of each folder's readable files.

    Per folder: regular, non-empty files whose names start with neither '.'
    nor '_', other than ``skip_name``. A folder holding a file that is not
    valid UTF-8 yields nothing (its read fails); the others are returned.
    """
    entries = list_entries(spark, folders).where(
        ~F.col("is_dir") & (F.col("size") > 0) & ~_is_hidden("name") & (F.col("name") != skip_name)
    )
    text, ok = decode_utf8()
    rows = save_table(read_contents(entries).select("dir_path", "name", text.alias("content"), ok.alias("_ok")), "text-files")
    bad = rows.where(~F.col("_ok")).select("dir_path").distinct()
    return rows.join(bad, "dir_path", "left_anti").drop("_ok")


def undecodable_files(listing: DataFrame) -> DataFrame:
    """Quarantine list: files of a ``list_text_files`` result that are not valid UTF-8."""
    return listing.where(F.col("utf8_ok") == F.lit(False)).select("dir_path", "name")
