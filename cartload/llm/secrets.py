"""Secret scans: known credential shapes, and strings that a tokenizer finds hard to write.

Three shapes are always reported: values assigned to names such as password or
token (``assign``), cloud access keys (``access``) and long hexadecimal strings
(``hex``). On top of these, long strings without spaces are measured by their
characters per token under a public BPE vocabulary. Words and names take few
tokens for their length. Random strings take many, and are reported as
``random``. Strings that are random by nature but no secret are left out:
UUIDs, digests named as such, plain numbers and data written in base64, such as
images. So are names made of words, numbers and times, such as MAX_POOL_SIZE, which
take many tokens only for their capitals and digits. Strings of fewer than
``MIN_RANDOM_CHARS`` characters are too short to tell and are not measured. In a URL,
the parts between slashes and the like are measured one by one, and so is a password
before its host, from ``MIN_PASSWORD_CHARS`` characters on.

Spans count code points; the end is exclusive. Defined results: null and empty
texts have no spans. A column named ``secrets`` is replaced; all others are kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartload.llm.bpe import TreeCodec, default_ranks, read_ranks
from cartload.llm.rows import in_small_batches

KINDS = ("assign", "access", "hex", "random")
MIN_RANDOM_CHARS = 20
MIN_PASSWORD_CHARS = 8
MAX_CHARS_PER_TOKEN = 1.9
MIN_LETTERS_PER_TOKEN = 2.5  # of words in lower case; random letters stay below

_SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DENSE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_RANDOM_CHARS},}}")
_LONG_WORD = re.compile(rf"\S{{{MIN_RANDOM_CHARS},}}")
_IDENTIFIER = re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9_+/=-]+")
_DIGIT = re.compile(r"[0-9]")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_DIGEST_NAME = re.compile(r"(md5|sha-?(1|224|256|384|512)|blake[23][bs]?|crc32|etag|commit|checksum|digest)\W{0,3}$", re.I)
_URL = re.compile(r"://|www\.")
_URL_PASSWORD = re.compile(r"://[^\s/:@?#]*:([^\s/@?#]+)@")
_URL_PART = re.compile(rf"[A-Za-z0-9_-]{{{MIN_RANDOM_CHARS},}}")
_TIME = re.compile(r"\d+(T\d+Z?)?")

Span = tuple[int, int, str]


def known_shapes(text: str) -> list[Span]:
    """Credentials of a known shape, by start and then by kind."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in _ASSIGN_NAMES):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def made_of_words(name: str, codec: TreeCodec) -> bool:
    """Whether a string consists of words, joined by signs or capitals, and of numbers and times between signs."""
    words = [part for part in re.split(r"[+/_=-]+", name) if not _TIME.fullmatch(part)]
    if not words or any(map(_DIGIT.search, words)):
        return not words
    parts = _NAME_PART.findall("_".join(words))
    return sum(map(len, parts)) > MIN_LETTERS_PER_TOKEN * len(codec.encode("".join(f" {p.lower()}" for p in parts)))


def random_strings(text: str, known: list[Span], codec: TreeCodec) -> list[Span]:
    """Strings of few characters per token that are no identifiers and lie outside the known spans."""
    found = []

    def measure(start: int, end: int) -> None:
        value = text[start:end]
        if (
            not any(a < end and start < b for a, b, _ in known)
            and not _IDENTIFIER.fullmatch(value)
            and end - start < MAX_CHARS_PER_TOKEN * len(codec.encode(value))
            and not made_of_words(value, codec)
        ):
            found.append((start, end, "random"))

    for word in _LONG_WORD.finditer(text):
        first, last = word.span()
        url = _URL.search(text, first, last)
        inside = url.end() if url else last
        for m in _DENSE.finditer(text, first, last):
            start, end = m.span()
            if start >= inside:
                break
            if not _DIGEST_NAME.search(text[max(0, start - 30):start]) and not text.endswith("base64,", 0, start):
                measure(start, end)
        if not url:
            continue
        password = _URL_PASSWORD.search(text, first, last)
        if password and len(password[1]) >= MIN_PASSWORD_CHARS:
            measure(*password.span(1))
            inside = password.end()
        for m in _URL_PART.finditer(text, inside, last):
            measure(*m.span())
    return found


def redact(text: str, spans: list[Span], mark: str) -> str:
    """The text with every span, overlapping ones together, replaced by a mark."""
    out, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, ranks_path: str, text: str = "text", mark: str | None = None) -> DataFrame:
    """Every row with its secrets in a new column ``secrets`` (kind, start, end), by start and kind.

    With a ``mark``, the secrets in the text are replaced by it; the spans
    still count in the text as it was.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    docs = docs.drop("secrets")
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(ranks.value)
        for batch in batches:
            texts, found = [], []
            for value in batch.column(text):
                value = value.as_py()
                spans = known_shapes(value or "")
                spans = sorted(
                    spans + random_strings(value or "", spans, codec), key=lambda s: (s[0], KINDS.index(s[2]))
                )
                found.append([{"kind": kind, "start": start, "end": end} for start, end, kind in spans])
                texts.append(redact(value, spans, mark) if mark is not None and spans else value)
            columns = [pa.array(texts, c.type) if n == text else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, span_type)], [*batch.schema.names, "secrets"])

    added = T.StructType.fromDDL(f"secrets {_SPANS}")
    return in_small_batches(docs).mapInArrow(scan, T.StructType([*docs.schema, *added]))


def _listed(spans: F.Column) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: how many of each known shape, and where all of them are."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = scan_secrets(docs, default_ranks())

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
