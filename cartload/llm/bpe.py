"""Byte-level BPE encoding and decoding by tree reduction.

A text longer than a leaf is halved, its halves are encoded on their own, and
the results are joined: the text around the cut is encoded again, in a window
that grows until it starts and ends at seams. A seam is a place where every
text is split, whatever surrounds it, such as between a letter and a space. No
token crosses a seam, and what is split on one side does not depend on the
other side. Tokens outside the window are therefore final. Decoding joins the
bytes of the halves.

The result equals encoding the whole text at once, but no step handles more
than a leaf or one unbroken run of characters at a time.

Defined results: null is encoded as empty text, which has no tokens. Ids that
are outside the vocabulary make decoding fail. Columns that have the names of new ones
are replaced; all others are kept.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartload.llm.rows import in_small_batches

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# How texts are split before merging bytes; it belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
WINDOW_CHARS = 64

_SEAM = regex.compile(r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}'])(?=[\p{L}\p{N}])")


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a tiktoken rank file (one base64 token and its rank a line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class TreeCodec:
    """Encodes and decodes texts of any length with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf: int = LEAF_CHARS):
        self.leaf = max(leaf, 2)
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self.sizes = {rank: len(token) for token, rank in ranks.items()}

    @cached_property
    def pieces(self) -> tiktoken.Encoding:
        """Takes any text as one piece; only very long runs need it."""
        return tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.encoding.encode_ordinary(text)
        cut = len(text) // 2
        left, right = self.encode(text[:cut]), self.encode(text[cut:])
        return self._join(text, cut, left, right)

    def _join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        """Encode a window around the cut again and keep the tokens outside it."""
        start, end = self._seam_before(text, cut), self._seam_after(text, cut)
        keep = self._tokens_within(reversed(left), text[start:cut])
        skip = self._tokens_within(right, text[cut:end])
        return left[:len(left) - keep] + self._window(text[start:end]) + right[skip:]

    def _seam_before(self, text: str, cut: int) -> int:
        size = WINDOW_CHARS
        while size < cut:
            seams = [m.start() for m in _SEAM.finditer(text, cut - size, cut)]
            seams = [s for s in seams if cut - size < s < cut - 2]  # a contraction spans up to three characters
            if seams:
                return seams[-1]
            size *= 2
        return 0

    def _seam_after(self, text: str, cut: int) -> int:
        size = WINDOW_CHARS
        while cut + size < len(text):
            seam = next((m.start() for m in _SEAM.finditer(text, cut, cut + size) if cut < m.start() < cut + size), None)
            if seam:
                return seam
            size *= 2
        return len(text)

    def _tokens_within(self, tokens: Iterator[int], text: str) -> int:
        """How many of the first tokens make up a text that ends at a seam."""
        size, n = len(text.encode("utf-8", "replace")), 0
        for token in tokens:
            if size <= 0:
                break
            size -= self.sizes[token]
            n += 1
        return n

    def _window(self, text: str) -> list[int]:
        if len(text) <= self.leaf:
            return self.encoding.encode_ordinary(text)
        # One very long run: split it here, since the encoder's own splitting recurses over such runs.
        return [t for piece in self.pattern.findall(text) for t in self.pieces.encode_ordinary(piece)]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf:
            return self.encoding.decode_bytes(ids)
        return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, name])


def encode_texts(
    docs: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", intact: str | None = None
) -> DataFrame:
    """Every row with the token ids of its whole text in a new column.

    ``intact`` names another new column: whether the ids decode to the text again.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop(ids, *([intact] if intact else []))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part.column(text)
                found = [codec.encode(t.as_py() or "") for t in texts]
                out = _with_column(part, ids, pa.array(found, pa.list_(pa.int32())))
                if intact:
                    same = [codec.decode(i) == (t.as_py() or "").encode() for i, t in zip(found, texts)]
                    out = _with_column(out, intact, pa.array(same, pa.bool_()))
                yield out

    added = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if intact:
        added.append(T.StructField(intact, T.BooleanType()))
    return in_small_batches(docs).mapInArrow(encode, T.StructType([*docs.schema, *added]))


def decode_ids(tokens: DataFrame, ranks_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Every row with the bytes of its token ids in place of the ids."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rest = [f for f in tokens.schema if f.name != ids and f.name.lower() != out.lower()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks.value)
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = pa.array([codec.decode(x.as_py() or []) for x in part.column(ids)], pa.binary())
                yield _with_column(part.select([f.name for f in rest]), out, found)

    return in_small_batches(tokens).mapInArrow(decode, T.StructType([*rest, T.StructField(out, T.BinaryType())]))


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the text decoded from them."""
    encoded = encode_texts(docs.select("doc_id", "text"), ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        "token_ids",
    )
    return decode_ids(encoded, ranks_path).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def token_report(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document and decode it again; digests show that ids and round trips are right."""
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), default_ranks())
