"""Language identification by sparse multinomial logistic regression.

Features are character n-grams (one to three characters of lower-cased text,
anything but letters read as a space), hashed into a fixed number of bins and
weighted by relative frequency times inverse document frequency. Weights are
learned by follow-the-regularised-leader with an L1 and an L2 penalty, so most
of them are zero. A temperature fitted on rows kept out of training turns the
scores into probabilities that can be trusted.

Document frequencies are counted over all labelled rows. The weights are
learned from about ``rows_per_language`` rows of each language, chosen by a
hash of their text.

Defined results: text that is null or has no letter is ``und`` with score 0,
and so is every text if there was no labelled row to learn from. Labelled rows
without text or language are not learned from. All other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartload.llm.rows import in_small_batches

BINS = 2**16
SIZES = (1, 2, 3)
ROWS_PER_LANGUAGE = 1000
UNKNOWN = "und"
_SCALE = 10.0  # brings relative frequencies to a size that the learning rate suits


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngram_bins(text: str) -> np.ndarray:
    """The bin of every character n-gram that has a letter; empty if the text has none."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letters = _letters()[chars]
    if not letters.any():
        return np.empty(0, np.uint16)
    space = np.concatenate([[False], letters, [False]])
    chars = np.concatenate([[0], np.where(letters, chars, 0), [0]]).astype(np.uint32)
    # A run of several spaces counts as one.
    keep = space | np.concatenate([[True], space[:-1]])
    chars, space = chars[keep], space[keep]
    out, value, any_letter = [], np.zeros(len(chars), np.uint32), np.zeros(len(chars), bool)
    for size in range(1, max(SIZES) + 1):
        n = len(chars) - size + 1
        value = (value[:n] + chars[size - 1:] + np.uint32(1)) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        any_letter = any_letter[:n] | space[size - 1:]
        if size in SIZES:
            out.append((value[any_letter] * np.uint32(0x85EBCA6B)) >> np.uint32(16))
    return np.concatenate(out).astype(np.uint16)


@dataclass
class LanguageModel:
    """Languages and, for each of them, the weight of every bin (frequencies and temperature included)."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        bins = ngram_bins(text or "")
        if not len(bins) or not self.languages:
            return UNKNOWN, 0.0
        bins = bins.astype(np.intp)
        chances = _softmax(np.array([own.take(bins, mode="clip").mean() for own in self.weights], np.float64))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bins, counts = np.unique(ngram_bins(text), return_counts=True)
    return bins, _SCALE * counts / max(1, counts.sum()) * idf[bins]


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]], classes: list[int], n_classes: int,
    rate: float = 0.5, l1: float = 0.002, l2: float = 0.01, epochs: int = 3,
) -> np.ndarray:
    """FTRL-proximal on the multinomial log loss; returns weights by bin and class."""
    z = np.zeros((BINS, n_classes))
    squares = np.zeros((BINS, n_classes))

    def weights(at) -> np.ndarray:
        pull = z[at]
        return -np.where(np.abs(pull) > l1, pull - np.sign(pull) * l1, 0) / ((1 + np.sqrt(squares[at])) / rate + l2)

    order = np.random.default_rng(5)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            bins, values = rows[i]
            own = weights(bins)
            error = _softmax(values @ own)
            error[classes[i]] -= 1
            gradient = values[:, None] * error
            before = squares[bins]
            squares[bins] = before + gradient**2
            z[bins] += gradient - (np.sqrt(squares[bins]) - np.sqrt(before)) / rate * own
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the scores under which the true classes are most likely."""
    choices = np.geomspace(0.02, 50, 120)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(classes)), classes] + 1e-300).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, int]:
    """In how many texts each bin occurs, and how many texts there are; summed on the executors."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(BINS, np.int64), 0
        present = np.zeros(BINS, bool)
        for batch in batches:
            for value in batch.column(text):
                present[:] = False
                present[ngram_bins(value.as_py() or "")] = True
                total += present
            n += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(used, -1), pa.int32()), pa.array(np.append(total[used], n), pa.int64())], ["bin", "n"]
        )

    counts = in_small_batches(docs).select(text).mapInArrow(count, "bin int, n bigint")
    out, n = np.zeros(BINS, np.int64), 0
    for at, number in counts.groupBy("bin").sum("n").collect():
        if at < 0:
            n = number
        else:
            out[at] = number
    return out, n


def train(
    labelled: DataFrame, text: str = "text", language: str = "lang", rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from the rows that have text and a language.

    Document frequencies use all of them. Weights are learned from a sample of distinct
    texts, about ``rows_per_language`` of each language and never more than twice as many.
    """
    labelled = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(text, language)
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BINS), np.float32))
    languages = sorted(sizes)
    frequencies, n = document_frequencies(labelled, text)
    idf = np.log((1 + n) / (1 + frequencies)) + 1
    shares = F.create_map(*(F.lit(x) for k in languages for x in (k, int(2**20 * rows_per_language / sizes[k]))))
    sample = labelled.where(F.pmod(F.xxhash64(text), F.lit(2**20)) < shares[F.col(language)]).dropDuplicates([text, language])
    place = F.row_number().over(Window.partitionBy(language).orderBy(F.xxhash64(text)))
    sample = sample.withColumn("place", place).where(F.col("place") <= 2 * rows_per_language).select(text, language)
    rows, classes = [], []
    for value, name in sample.orderBy(F.xxhash64(text)).toLocalIterator():
        rows.append(_tf_idf(value, idf))
        classes.append(languages.index(name))
    held = range(0, len(rows), 5) if len(rows) >= 50 else range(len(rows))  # for the temperature
    learn = [i for i in range(len(rows)) if i not in set(held)] or list(held)
    weights = fit_weights([rows[i] for i in learn], [classes[i] for i in learn], len(languages))
    scores = np.array([values @ weights[bins] for bins, values in (rows[i] for i in held)]).reshape(-1, len(languages))
    temperature = fit_temperature(scores, np.array([classes[i] for i in held])) if len(scores) else 1.0
    return LanguageModel(languages, (_SCALE / temperature * idf * weights.T).astype(np.float32, order="C"))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Every row with its most likely language and that language's probability (lang_pred, score).

    Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(value.as_py()) for value in batch.column(text)]
            names, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, names, scores], [*batch.schema.names, "lang_pred", "score"])

    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return in_small_batches(docs).mapInArrow(predict, T.StructType([*docs.schema, *added]))


def held_out(key: str) -> F.Column:
    """A third of all rows, by a checksum of their key, that training never sees."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of the rows."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = train(docs.where(~held_out("doc_id")))
    return identify(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model).drop("text")
