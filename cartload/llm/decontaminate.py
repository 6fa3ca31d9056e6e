"""Benchmark decontamination by winnowing.

Of every window of ``window`` consecutive words, the k-word run with the
smallest hash is its fingerprint. Two texts that share a window share its
fingerprint at the same place in it, so joining the fingerprints of documents
and benchmark items finds every shared window. Each joined pair carries the
words around its fingerprint. Comparing those confirms the match word by word
and extends it to the words of every shared window. Equal surroundings are
compared once, so a text that repeats itself, such as a grid of zeros, costs no
more than others.

Only document fingerprints that may be among the items' (``hashset``) leave
the scan, so a document that shares nothing costs one small row.

Defined results: null and empty texts have no words and no hits. Repeated rows
each get their own equal result. Items with equal ids count once. An item
without an id still marks words, but is not listed. Items without words match
nothing. Only the id and text columns are read; others may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.llm.hashset import contains, hash_set
from cartload.llm.rows import in_small_batches
from cartload.llm.words import ALPHANUMERIC, WordHasher, Words, join_hashes, mix
from cartload.session import save_table

WINDOW = 10  # words that must be shared
RUN = 5  # words in a fingerprint

_LOWER = bytes(int(b) or 0x20 for b in ALPHANUMERIC)
_PRINT = "struct<print:bigint,at:int,before:int,words:string>"
_PLACE = ["print", "words", "before"]  # a fingerprint with its surroundings
_PRINT_TYPE = pa.struct([("print", pa.int64()), ("at", pa.int32()), ("before", pa.int32()), ("words", pa.string())])


def winnow(words: Words, window: int, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of every document's windows."""
    grams = join_hashes(words.hashes, run)
    width = window - run + 1
    n = len(grams) - width + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    least = np.argmin(np.stack([grams[i:i + n] for i in range(width)]), axis=0)
    first = np.arange(n)
    ends = words.offsets[1:][np.searchsorted(words.offsets[1:], first, "right")]
    at = np.unique((first + least)[first + window <= ends])
    return at, grams[at]


def whole_runs(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of every run of ``length`` words, told apart from other lengths."""
    grams = join_hashes(words.hashes, length)
    first = np.arange(len(grams))
    ends = words.offsets[1:][np.searchsorted(words.offsets[1:], first, "right")]
    at = first[first + length <= ends]
    return at, mix(grams[at] ^ np.uint64(length))


def _context(words: Words, row: int, at: int, run: int, margin: int) -> tuple[int, str]:
    """How many words stand before a fingerprint within its document, up to margin, and all words around it."""
    first = max(int(words.offsets[row]), at - margin)
    last = min(int(words.offsets[row + 1]), at + run + margin)
    text = words.data[words.starts[first]:words.ends[last - 1]].tobytes()
    return at - first, b" ".join(text.translate(_LOWER).split()).decode("utf-8", "replace")


def _rows(words: Words, found: list[tuple[np.ndarray, np.ndarray, int, int]]) -> list[list[dict]]:
    """The fingerprints of each document with their words."""
    out: list[list[dict]] = [[] for _ in range(len(words.offsets) - 1)]
    for at, hashes, run, margin in found:
        rows = np.searchsorted(words.offsets, at, "right") - 1
        for row, place, value in zip(rows.tolist(), at.tolist(), hashes.view(np.int64).tolist()):
            before, text = _context(words, row, place, run, margin)
            out[row].append({"print": value, "at": place - int(words.offsets[row]), "before": before, "words": text})
    return out


def _print_items(window: int, run: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            sizes, prints = [], []
            for words in hasher.chunks(batch.column("text")):
                counts = np.diff(words.offsets)
                found = [(*winnow(words, window, run), run, window - run)]
                for length in np.unique(counts[(counts > 0) & (counts < window)]).tolist():
                    at, hashes = whole_runs(words, length)
                    rows = np.searchsorted(words.offsets, at, "right") - 1
                    found.append((at[counts[rows] == length], hashes[counts[rows] == length], length, 0))
                sizes += counts.tolist()
                prints += _rows(words, found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.list_(_PRINT_TYPE))],
                ["item_id", "n_words", "prints"],
            )

    return items


def _print_documents(window: int, run: int, short: list[int], known) -> Callable:
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(ALPHANUMERIC)
        for batch in batches:
            sizes, prints = [], []
            for words in hasher.chunks(batch.column("text")):
                found = []
                for (at, hashes), length, margin in [
                    (winnow(words, window, run), run, window - run),
                    *((whole_runs(words, length), length, 0) for length in short),
                ]:
                    hit = contains(known.value, hashes)
                    found.append((at[hit], hashes[hit], length, margin))
                sizes += np.diff(words.offsets).tolist()
                prints += _rows(words, found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(sizes, pa.int64()),
                 pa.array(prints, pa.list_(_PRINT_TYPE))],
                ["id", "text_hash", "n_words", "prints"],
            )

    return documents


def shared_words(
    words: str, before: int, item_words: str, item_before: int, run: int, window: int
) -> tuple[int, int] | None:
    """First and last (exclusive) shared word around two equal fingerprints, counted from the fingerprint.

    ``run`` is the fingerprint's length. None if fewer than ``window`` words agree.
    """
    a, b = words.split(" "), item_words.split(" ")
    if a[before:before + run] != b[item_before:item_before + run]:
        return None
    left, right = 0, run
    while left < min(before, item_before) and a[before - left - 1] == b[item_before - left - 1]:
        left += 1
    while before + right < len(a) and item_before + right < len(b) and a[before + right] == b[item_before + right]:
        right += 1
    return (-left, right) if left + right >= window else None


def _confirm(window: int, run: int) -> Callable:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, starts, ends = [], [], []
            columns = [batch.column(c).to_pylist() for c in ("words", "before", "item_words", "item_before", "n_item")]
            for i, (words, before, item_words, item_before, n_item) in enumerate(zip(*columns)):
                short = n_item < window
                span = shared_words(words, before, item_words, item_before, n_item if short else run, min(n_item, window))
                if span:
                    keep.append(i)
                    starts.append(span[0])
                    ends.append(span[1])
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(c) for c in _PLACE), kept.column("item_id"), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                [*_PLACE, "item_id", "first", "last"],
            )

    return confirm


def _covered(spans: F.Column) -> F.Column:
    """How many positions some (start, end) spans cover together."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reached"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], acc["reached"]))).alias("n"),
            F.greatest(acc["reached"], s["end"]).alias("reached"),
        ),
        lambda acc: acc["n"],
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, run: int = RUN,
    doc_id: str = "doc_id", item_id: str = "item_id",
) -> DataFrame:
    """For every document row: its words, those inside windows shared with a benchmark item, and the items.

    Columns: the document's id, ``text_hash`` (xxhash64 of its text; together
    they name the document), ``n_words``, ``n_hit`` and ``items`` (sorted
    distinct item ids as strings). Items of fewer than ``window`` words match
    as a whole.
    """
    docs = in_small_batches(docs)
    id_type = docs.schema[doc_id].dataType.simpleString()
    item_type = items.schema[item_id].dataType.simpleString()
    items = save_table(
        items.select(F.col(item_id).alias("id"), "text").mapInArrow(
            _print_items(window, run), f"item_id {item_type}, n_words bigint, prints array<{_PRINT}>"
        ),
        "item-prints",
    )
    prints = items.select("item_id", F.col("n_words").alias("n_item"), F.inline("prints")).select(
        "item_id", "n_item", "print", F.col("before").alias("item_before"), F.col("words").alias("item_words")
    ).distinct()
    short = [r[0] for r in items.where(f"n_words > 0 AND n_words < {int(window)}").select("n_words").distinct().collect()]
    docs = save_table(
        docs.select(F.col(doc_id).alias("id"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            _print_documents(window, run, sorted(short), hash_set(prints, "print")),
            f"id {id_type}, text_hash bigint, n_words bigint, prints array<{_PRINT}>",
        ),
        "document-prints",
    )
    found = docs.select("id", "text_hash", F.inline("prints"))
    # All shared spans around a fingerprint contain it, so together they are one span.
    shared = (
        found.select(_PLACE).distinct()
        .join(prints, "print")
        .select(*_PLACE, "item_id", "n_item", "item_words", "item_before")
        .mapInArrow(
            _confirm(window, run), f"print bigint, words string, before int, item_id {item_type}, first int, last int"
        )
        .groupBy(_PLACE)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )
    hits = (
        found.join(shared, _PLACE)
        .groupBy(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"))
        .agg(
            _covered(F.collect_set(F.struct((F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("last")).alias("end"))))
            .alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    return docs.join(
        hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left"
    ).select(
        F.col("id").alias(doc_id),
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in the documents: per document its hit words and a digest of the items found."""
    found = find_contamination(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
