import hashlib
import random

import pytest
import tiktoken

from cartload.llm.bpe import SPLIT_PATTERN, TreeCodec, decode_ids, encode_texts, read_ranks, token_digests


@pytest.fixture(scope="module")
def plain(ranks_path):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks_path), special_tokens={})


def test_documents_encode_as_a_whole_text_does(documents, ranks_path, plain):
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    rows = token_digests(documents, ranks_path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = plain.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


@pytest.mark.parametrize("leaf", [2, 7, 40, 300])
def test_small_leaves_give_the_same_tokens(ranks_path, plain, leaf):
    codec = TreeCodec(read_ranks(ranks_path), leaf=leaf)
    rng = random.Random(leaf)
    parts = ["don't", "we'll", "'", "''re", " ", "  ", "\n\n ", "été", "字字字", "🙂🙂", "12345", "a" * 90, " " * 70, "!?", "x1y", " ", "'s5"]
    for _ in range(400):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(60)))
        ids = codec.encode(text)
        assert ids == plain.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_runs_longer_than_a_leaf(ranks_path):
    codec = TreeCodec(read_ranks(ranks_path))
    for text in (" " * 300_000 + "x", "ab" * 100_000, "字" * 50_000 + " end"):
        assert codec.decode(codec.encode(text)) == text.encode()


def test_odd_rows_and_other_columns(spark, ranks_path, no_documents):
    rows = [(1, None, "a"), (1, "", "b"), (None, "same", "c"), (None, "same", "c")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, decoded string")
    encoded = encode_texts(docs, ranks_path)
    assert [r["token_ids"] for r in encoded.where("coalesce(text, '') = ''").collect()] == [[], []]
    back = decode_ids(encoded.drop("decoded"), ranks_path).collect()
    assert sorted((r["text"] or "", bytes(r["decoded"])) for r in back) == [("", b""), ("", b""), ("same", b"same"), ("same", b"same")]
    assert token_digests(no_documents, ranks_path).count() == 0
