import json
import os
import random

import pytest
from tokenizers import Tokenizer

from cartload.llm.token_counts import Counter, Merges, count_tokens, default_vocabulary, token_count_report


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return default_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def counter(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        return Counter(Merges(json.load(file)))


def test_documents_count_as_the_library_counts(spark, small_tables, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}
    rows = token_count_report(spark, small_tables).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        text = texts[r["doc_id"]]
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), n, n > 1024)


def test_unusual_texts(counter, library):
    # Made-up pieces: runs that merge in overlapping pairs, scripts, letters of recent Unicode versions, special tokens.
    parts = [
        "don't", "we'll", "'", "''re", " ", "  ", "\n\n ", "été", "字字字", "🙂🙂", "12345", "a" * 90, "ab" * 40, " " * 70,
        "!?", "x1y", " ", "'s5", "<|endoftext|>", "<|endoftext", "՘", "\x85", "\x1c", "\U00010940", "aaaaa",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(2000)]
    texts.append("".join(rng.choice("ACGT") for _ in range(50_000)))
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_odd_rows_and_other_columns(spark, vocabulary, no_documents):
    rows = [(1, None, "a"), (1, "", "b"), (None, "two words", "c"), (None, "two words", "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, N_tokens string")
    found = count_tokens(docs, vocabulary)
    assert found.columns == ["doc_id", "text", "n_tokens"]
    assert sorted(r["n_tokens"] for r in found.collect()) == [0, 0, 2, 2]
    assert count_tokens(no_documents, vocabulary).count() == 0
