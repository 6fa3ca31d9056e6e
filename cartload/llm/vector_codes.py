"""Product quantisation of vectors, with distances read from dictionaries of values.

Vectors are scaled to whole numbers and cut into parts. Every part position has a
codebook of a few entries, refined by k-means; a vector's code names the nearest
entry of each of its parts.

Distances are not computed vector by vector. Vectors are stored in chunks, and
each dimension of a chunk as a dictionary of its distinct values and one short
index per vector. For each dimension a round tabulates the squared differences of
the distinct values to all entries. The distance of a part is then the sum of the
table rows that the indexes pick. All sums are of whole numbers, so results don't
depend on how the vectors are split among tasks.

The driver only sees the codebooks and, per round, one sum for each entry and
dimension.

Defined results: vectors that are null, or hold a null or non-finite component, are
left out, as are vectors whose length differs from that of the first one kept. With
fewer vectors than entries, the codebooks are smaller. Rows with the same id are
coded one by one. Components must be below ``MOST`` in size once scaled; larger ones
raise an error, as their distances don't fit 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.session import save_table, sized_broadcast

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
CHUNK = 8192  # vectors in a chunk at most, so that an index fits 16 bits
MOST = 2**27


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and has only finite components."""
    infinite = float("inf")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != infinite))
    return vectors.where(F.col(vector).isNotNull() & finite)


def whole_numbers(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Scaled components, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * scale)
    if scaled.size and np.abs(scaled).max() >= MOST:
        raise ValueError(f"a component is {MOST} or more once scaled by {scale}")
    return scaled.astype(np.int64)


def _chunks(vectors: DataFrame, key: str, label: str, vector: str, size: int, scale: int) -> DataFrame:
    """The vectors in dictionary form, up to ``CHUNK`` in a row."""

    def one_list(values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, CHUNK) for i in range(0, batch.num_rows, CHUNK)):
                flat = part.column(vector).flatten().to_numpy(zero_copy_only=False)
                columns = whole_numbers(flat.reshape(part.num_rows, size), scale).T
                found = [np.unique(column, return_inverse=True) for column in columns]
                yield pa.RecordBatch.from_pydict({
                    "keys": one_list(part.column(key)),
                    "labels": one_list(part.column(label)),
                    "found_values": pa.array([[v.tobytes() for v, _ in found]], pa.list_(pa.binary())),
                    "indexes": pa.array([[i.astype(np.uint16).tobytes() for _, i in found]], pa.list_(pa.binary())),
                })

    types = dict(vectors.select(key, label).dtypes)
    schema = f"keys array<{types[key]}>, labels array<{types[label]}>, found_values array<binary>, indexes array<binary>"
    return vectors.select(key, label, vector).mapInArrow(pack, schema)


def _dictionaries(chunk: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for values, indexes in zip(chunk["found_values"], chunk["indexes"]):
        yield np.frombuffer(values, np.int64), np.frombuffer(indexes, np.uint16)


def nearest(dictionaries: list[tuple[np.ndarray, np.ndarray]], entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For one part: each vector's nearest entry (the first of equally near ones) and its squared distance.

    ``dictionaries`` holds the distinct values and the indexes of each of the part's dimensions.
    """
    distance = np.zeros((len(dictionaries[0][1]), len(entries)), np.int64)
    for (values, indexes), components in zip(dictionaries, entries.T):
        distance += ((values[:, None] - components) ** 2)[indexes]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best]


def _refine(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with every entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((parts, entries), np.int64)
        totals = np.zeros((parts, width, entries), np.int64)
        for chunk in (row for batch in batches for row in batch.to_pylist()):
            found = list(_dictionaries(chunk))
            for part, book in enumerate(codebooks):
                own = found[part * width:(part + 1) * width]
                best, _ = nearest(own, book)
                counts[part] += np.bincount(best, minlength=entries)
                for place, (values, indexes) in enumerate(own):
                    # Sums of a chunk stay below 2**53 and are therefore exact.
                    totals[part, place] += np.bincount(best, values[indexes], entries).astype(np.int64)
        part, place, entry = (axis.ravel() for axis in np.indices(totals.shape))
        yield pa.RecordBatch.from_pydict({
            "part": part, "place": place, "entry": entry, "n": counts[part, entry], "total": totals.ravel()
        })

    found = chunks.select("found_values", "indexes").mapInArrow(
        sums, "part bigint, place bigint, entry bigint, n bigint, total bigint"
    )
    refined = codebooks.copy()
    for row in found.groupBy("part", "place", "entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        if row["n"]:
            refined[row["part"], row["entry"], row["place"]] = row["total"] // row["n"]
    return refined


def _assign(chunks: DataFrame, codebooks: np.ndarray, key: str, label: str) -> DataFrame:
    """Every vector's key and label with its code and squared distance."""
    width = codebooks.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = list(_dictionaries({n: batch.column(n)[row].as_py() for n in ("found_values", "indexes")}))
                chosen = [nearest(found[p * width:(p + 1) * width], book) for p, book in enumerate(codebooks)]
                codes = np.stack([best for best, _ in chosen], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_pydict({
                    key: batch.column("keys")[row].values,
                    label: batch.column("labels")[row].values,
                    "code": [code.tobytes().hex() for code in codes],
                    "error": sum(distance for _, distance in chosen),
                })

    types = {name: kind.removeprefix("array<").removesuffix(">") for name, kind in chunks.dtypes}
    return chunks.mapInArrow(assign, f"`{key}` {types['keys']}, `{label}` {types['labels']}, code string, error bigint")


def compress(
    vectors: DataFrame, key: str = "vec_id", label: str = "label", vector: str = "embedding",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Each usable vector's key, label, code and squared error, and the codebooks (part, entry, place).

    The codebooks start as the parts of the vectors with the smallest keys. A code has
    two hexadecimal digits for each part, so there are at most 256 entries.
    """
    if entries > 256:
        raise ValueError("a code has room for 256 entries")
    kept = usable(vectors, vector)
    first = kept.orderBy(F.col(key).asc_nulls_last(), vector).limit(1).collect()
    size = len(first[0][vector]) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    kept = kept.where(F.size(vector) == size)
    start = [r[vector] for r in kept.orderBy(F.col(key).asc_nulls_last(), vector).limit(entries).collect()]
    if not size:
        empty = kept.select(key, label, F.lit("00" * parts).alias("code"), F.lit(0).cast("bigint").alias("error"))
        return empty, np.zeros((parts, min(len(start), 1), 0), np.int64)
    books = whole_numbers(np.array(start), scale).reshape(len(start), parts, size // parts).transpose(1, 0, 2)
    chunks = save_table(_chunks(kept, key, label, vector, size, scale), "vector-chunks")
    for _ in range(rounds):
        books = _refine(chunks, books)
    return _assign(chunks, books, key, label), books


def codebook_digest(codebooks: np.ndarray) -> str:
    """The SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_code_report(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all embeddings, with their errors alone and summed over each label."""
    found, codebooks = compress(spark.read.parquet(f"{tables}/embeddings.parquet"))
    codes = save_table(found, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(sized_broadcast(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
