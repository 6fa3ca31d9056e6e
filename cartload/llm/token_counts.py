"""Token counts by rank-synchronous merging of arrays.

A byte-level BPE tokenizer splits a text into short pieces and merges the bytes
of each piece, always the pair of lowest rank first. Here many pieces lie in one
ragged array, and each round merges the lowest-ranked pair of every piece at
once. A piece is finished when no pair of its symbols has a rank. The symbols
that are left are its tokens; they are counted, never put together.

Pieces repeat a lot, so each distinct piece is merged once and its count kept in
a table of bounded size.

Defined results: null counts as empty text, which has no tokens. Special tokens
written out in a text count as one token each, as the tokenizers library reads
them by default. A column that has the name of the new one is replaced; all
other columns and all rows are kept.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

from cartload.llm.rows import in_small_batches

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
KNOWN_PIECES = 500_000  # counts kept by a task
MERGED_BYTES = 2**20  # pieces merged together, in bytes; a longer piece is merged alone

# How texts are split before merging; it belongs to the byte-level tokenizers.
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Merges:
    """The merges of a tokenizer file as arrays, ready to be looked up for many pairs at once."""

    def __init__(self, tokenizer: dict):
        ids = tokenizer["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
        self.special = [t["content"] for t in tokenizer["added_tokens"]]
        self.letters = np.array([ids[letter] for letter in byte_letters()], np.int64)
        self.size = max(ids.values()) + 1
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], _NO_RANK)

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols are left of each piece once no pair can be merged."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts = np.zeros(len(pieces), np.int64)
        symbols = self.letters[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        ranks = np.full(len(symbols), _NO_RANK)  # of the pair that starts at each symbol
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == _NO_RANK
            if done.any():
                counts[owner[starts[done]]] = lengths[done]
                left = np.repeat(~done, lengths)
                symbols, owner, ranks = symbols[left], owner[left], ranks[left]
                lowest, lengths = lowest[~done], lengths[~done]
            symbols, owner, ranks = self._merge(symbols, owner, ranks, np.repeat(lowest, lengths))
        return counts

    def _merge(self, symbols: np.ndarray, owner: np.ndarray, ranks: np.ndarray, lowest: np.ndarray) -> tuple:
        at = np.flatnonzero(ranks == lowest)
        if not len(at):
            return symbols, owner, ranks
        # In a run such as "aaaa" the pairs overlap; every other one is merged, from the left.
        place = np.arange(len(at))
        first = np.maximum.accumulate(np.where(np.r_[True, np.diff(at) != 1], place, 0))
        at = at[(place - first) % 2 == 0]
        symbols[at] = self.merged[ranks[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))  # where the merged symbols stand after the others moved up
        symbols, owner, ranks = symbols[keep], owner[keep], ranks[keep]
        changed = np.r_[at, at[at > 0] - 1]
        ranks[changed] = _NO_RANK
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[owner[changed] == owner[changed + 1]]
        ranks[changed] = self.rank(symbols[changed], symbols[changed + 1])
        return symbols, owner, ranks


class Splitter:
    """Splits texts as the tokenizers library does.

    ``regex`` is several times faster, but knows a newer Unicode version. A text
    with a character that the two take for different kinds is left to the library.
    """

    def __init__(self, special: list[str]):
        self.library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.tested: set[str] = set()
        self.strange: set[str] = set()

    def parts(self, text: str) -> tuple[int, list[str]]:
        """The number of special tokens in a text, and the pieces between them."""
        between = self.special.split(text)
        return len(between) - 1, [piece for part in between for piece in self.pieces(part)]

    def pieces(self, text: str) -> list[str]:
        if not text.isascii():
            letters = set(text)
            for letter in letters - self.tested:
                probe = f"a{letter}1{letter}!"
                if self._by_library(probe) != PIECE.findall(probe):
                    self.strange.add(letter)
            self.tested |= letters
            if not self.strange.isdisjoint(letters):
                return self._by_library(text)
        return PIECE.findall(text)

    def _by_library(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]


class Counter:
    """Counts the tokens of batches of texts."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.splitter = Splitter(merges.special)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        split = [self.splitter.parts(text) for text in texts]
        self._learn({piece for _, pieces in split for piece in pieces}.difference(self.known))
        return [special + sum(map(self.known.__getitem__, pieces)) for special, pieces in split]

    def _learn(self, pieces: set[str]) -> None:
        group, size = [], 0
        for piece in pieces:
            group.append(piece)
            size += len(piece)
            if size >= MERGED_BYTES:
                self._merge(group)
                group, size = [], 0
        if group:
            self._merge(group)

    def _merge(self, pieces: list[str]) -> None:
        self.known.update(zip(pieces, self.merges.count([piece.encode() for piece in pieces]).tolist()))


def default_vocabulary() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Every row with the number of tokens of its whole text."""
    with open(tokenizer_path, encoding="utf-8") as file:
        merges = docs.sparkSession.sparkContext.broadcast(Merges(json.load(file)))
    docs = docs.drop(out)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(merges.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text).to_pylist()]
            counts = pa.array(counter.count(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, out])

    return in_small_batches(docs).mapInArrow(count, T.StructType([*docs.schema, T.StructField(out, T.LongType())]))


def token_count_report(spark: SparkSession, tables: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds a context of 1024 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    return count_tokens(sized, default_vocabulary()).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )
