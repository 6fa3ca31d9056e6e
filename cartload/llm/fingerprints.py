"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For every
sample, each word draws a value from its weight and from gamma and uniform
numbers that only depend on the word and the sample. The word with the least
value is the sample's outcome. Two texts agree on a sample with a probability
equal to their generalised Jaccard similarity (the sum of the smaller weights
over the sum of the larger), so the share of equal samples estimates it.

Defined results: null counts as empty text. Equal texts have equal
fingerprints. A text without words is fingerprinted by its characters as a
whole. All other columns are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartload.llm.rows import in_small_batches
from cartload.llm.words import ALPHANUMERIC, WordHasher

SAMPLES = 128
SLICE_BYTES = 64 * 1024 * 1024  # of text in one task
_DRAWS = 2**16  # rows in the table that words pick their random numbers from


class Fingerprinter:
    """Computes fingerprints: one 16-bit code for each sample."""

    def __init__(self, samples: int = SAMPLES):
        rng = np.random.default_rng(1902)
        self.factors = rng.integers(0, 2**31, (samples, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.shape = rng.gamma(2, 1, _DRAWS).astype(np.float32)
        self.shift = rng.random(_DRAWS, np.float32)
        self.log_scale = np.log(rng.gamma(2, 1, _DRAWS)).astype(np.float32)
        # What a word that occurs once draws.
        self.single = self.log_scale + self.shape * self.shift - self.shape
        self.hasher = WordHasher(ALPHANUMERIC)

    def __call__(self, texts: list[str]) -> np.ndarray:
        """A row of codes for every text."""
        out = np.empty((len(texts), len(self.factors)), np.uint16)
        for words in self.hasher.chunks(pa.array(texts, pa.large_string())):
            for i in range(len(words.offsets) - 1):
                own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
                row = words.first_row + i
                if len(own):
                    out[row] = self._sample(*np.unique(own, return_counts=True))
                else:
                    digest = hashlib.blake2b(texts[row].encode("utf-8", "replace"), digest_size=8).digest()
                    out[row] = self._sample(np.frombuffer(digest, np.uint64), np.ones(1, np.int64))
        return out

    def _sample(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        keys = (terms >> np.uint64(32)).astype(np.uint32)
        draws = (keys * self.factors) >> np.uint32(16)
        values = self.single[draws]
        often = np.flatnonzero(counts > 1)
        steps = np.zeros((len(self.factors), len(terms)), np.int32)
        if len(often):
            at = draws[:, often]
            shape, shift = self.shape[at], self.shift[at]
            steps[:, often] = step = np.floor(np.log(counts[often]).astype(np.float32) / shape + shift)
            values[:, often] = self.log_scale[at] - shape * (step - shift) - shape
        chosen = values.argmin(axis=1)
        step = steps[np.arange(len(steps)), chosen].astype(np.uint64)
        return ((terms[chosen] + step * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(48)).astype(np.uint16)


def _text(codes: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in codes]


def add_fingerprints(docs: DataFrame, text: str = "text", out: str = "fingerprint") -> DataFrame:
    """Every row with the fingerprint of its whole text in a new column, four hex digits a sample.

    A column that has the new one's name is replaced.
    """
    docs = docs.drop(out)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter()
        for batch in batches:
            found = pa.array(_text(fingerprint([t.as_py() or "" for t in batch.column(text)])), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, out])

    return in_small_batches(docs).mapInArrow(add, T.StructType([*docs.schema, T.StructField(out, T.StringType())]))


def likeness(a: F.Column, b: F.Column) -> F.Column:
    """Estimated similarity of two fingerprints: the share of equal samples."""
    at = F.sequence(F.lit(1), F.length(a), F.lit(4))
    same = F.filter(at, lambda i: F.substring(a, i, F.lit(4)) == F.substring(b, i, F.lit(4)))
    return F.size(same) / (F.length(a) / 4)


def _slices(docs: DataFrame, slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds that cut the ids into slices of similar size, and the first id of every slice that has any."""
    shares = [i / slices for i in range(slices)]
    bounds = docs.agg(F.percentile_approx("key", shares, 20 * slices)).first()[0]
    bounds = np.unique(np.array(bounds or [], np.int64))[1:]

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(batch.column("key").to_numpy(zero_copy_only=False))
            places, at = np.unique(np.searchsorted(bounds, keys, "right"), return_index=True)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(keys[at], pa.int64())], ["slice", "key"])

    first = docs.select("key").mapInArrow(firsts, "slice bigint, key bigint").groupBy("slice").agg(F.min("key")).collect()
    return bounds, np.array(sorted(first), np.int64).reshape(-1, 2)


def compare_with_next(docs: DataFrame, slices: int | None = None) -> DataFrame:
    """Fingerprints of every text and of a copy edited with the beginning of the next text.

    In the copy, the last quarter of the characters is replaced by as many
    from the start of the next document by ascending ``doc_id`` (after the
    last comes the first). Rows with equal ids follow each other by a hash of
    their text; rows without an id come first.

    Texts are shuffled once, into slices of neighbouring ids. Every slice also
    gets the document after its last one. Each slice is a task of its own; unless
    their number is given, there are enough for slices of about ``SLICE_BYTES``.
    """
    if slices is None:
        n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        slices = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // SLICE_BYTES))
    docs = in_small_batches(docs).select("doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("key"), "text")
    bounds, first = _slices(docs, slices)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy(zero_copy_only=False)
            own = np.searchsorted(bounds, keys, "right")
            leads = np.flatnonzero(np.isin(keys, first[:, 1]))  # these also end the slice before theirs
            before = first[np.searchsorted(first[:, 0], own[leads]) - 1, 0]
            rows = pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own, pa.int64()), pa.array(np.zeros(len(own), bool))],
                ["doc_id", "key", "text", "slice", "ahead"],
            )
            yield rows
            if len(leads):
                again = rows.take(pa.array(leads))
                yield pa.RecordBatch.from_arrays(
                    [*again.columns[:3], pa.array(before, pa.int64()), pa.array(np.ones(len(leads), bool))], again.schema.names
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprint = Fingerprinter()
        ids, texts, ahead = [], [], []
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids += part.column("doc_id").to_pylist()
                texts += [t or "" for t in part.column("text").to_pylist()]
                ahead += part.column("ahead").to_pylist()
                own = [i for i in range(len(texts) - 1) if not ahead[i]]
                edited = []
                for i in own:
                    n = len(texts[i]) // 4
                    edited.append(texts[i][:len(texts[i]) - n] + texts[i + 1][:n])
                codes, edited_codes = fingerprint(texts), fingerprint(edited)
                at = np.array(own, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([ids[i] for i in own], part.schema.field("doc_id").type),
                        pa.array([len(texts[i]) for i in own], pa.int64()),
                        pa.array([hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited], pa.string()),
                        pa.array(_text(codes[at]), pa.string()),
                        pa.array(_text(edited_codes), pa.string()),
                        pa.array((codes[at] == edited_codes).mean(axis=1), pa.float64()),
                        pa.array((codes[at] == codes[at + 1]).mean(axis=1), pa.float64()),
                    ],
                    ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )
                ids, texts, ahead = ids[-1:], texts[-1:], ahead[-1:]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.mapInArrow(deal, f"doc_id {id_type}, key bigint, text string, slice bigint, ahead boolean")
        .repartitionById(len(bounds) + 1, F.col("slice").cast("int"))
        .sortWithinPartitions("slice", "ahead", "key", F.xxhash64("text"))
        .mapInArrow(
            compare,
            f"doc_id {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def fingerprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """How well fingerprints tell an edited copy of each document from an unrelated document."""
    return compare_with_next(spark.read.parquet(f"{tables}/documents.parquet"))
