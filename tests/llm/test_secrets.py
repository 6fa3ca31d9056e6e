"""All credentials in these tests are made up for the tests."""

import hashlib
import random
import re
import string

from cartload.llm.bpe import TreeCodec, read_ranks
from cartload.llm.secrets import known_shapes, random_strings, redact, scan_secrets, secret_report

KEYWORD = "|".join(
    "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in name)
    for name in ("password", "passwd", "secret", "token", "api_?key")
)


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Every match of each shape from left to right, then the short ones dropped."""
    value = "[A-Za-z0-9+/_.=-]+"
    found = [(*m.span(), "assign") for m in re.finditer(rf"""({KEYWORD})["']?\x20*[:=]\x20*["']?({value})""", text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[2])))


def test_report_equals_plain_matching(spark, tables):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = secret_report(spark, tables).collect()
    assert len(rows) == len(texts) and sum(r["n_assign"] for r in rows) > 0
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]])
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(s[2] == k for s in spans) for k in ("assign", "access", "hex")]
        assert set(listed) <= set(r["spans"].split(",")) or not listed


def test_known_shapes_on_mixed_pieces():
    rng = random.Random(4)
    parts = ["token", "Secret", "PASSWORD", "api_key", "apikey", "passwd", "=", ":", " ", '"', "'", "abc", "a1b2c3", "AKIA", "AKIAQ2", "ZZ9" * 6,
             "0f" * 13, "deadbeef", "\n", "ſecret", "toKen", "é", ".", "/x"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(30)))
        assert known_shapes(text) == plain_spans(text)


def test_random_strings_stand_out(ranks_path):
    codec = TreeCodec(read_ranks(ranks_path))
    made_up = "kJ8vQ2xZr7Lw9TbN4mYc6PdF"
    assert random_strings(f"é {made_up}.", [], codec) == [(2, 2 + len(made_up), "random")]
    for harmless in (
        "internationalisation-of-configuration", "123e4567-e89b-12d3-a456-426614174000", "4111111111111111111111111",
        f"sha256: {made_up}", "a" * 500, f"data:image/png;base64,{made_up}{made_up}", "2024-01-02T10-11-12_run_0001_model",
        "https://example.com/2024/01/the-long-way-home-from-the-market?page=2", "https://user:password@example.com/",
    ):
        assert random_strings(harmless, [], codec) == []


def test_secrets_in_urls(ranks_path):
    codec = TreeCodec(read_ranks(ranks_path))
    made_up = "kJ8vQ2xZr7Lw9TbN4mYc6PdF"
    for before, value, after in (
        ("postgres://user:", "x7Kq9Zr2Lw", "@db:5432/orders"), ("https://hooks.example.com/services/T0/", made_up, "."),
        ("https://example.com/" + "a/" * 400, made_up, "?b=1"), ("see www.example.com/?key=", made_up, "&a=b"),
    ):
        at = len(before)
        assert random_strings(before + value + after, [], codec) == [(at, at + len(value), "random")]


def test_random_letters_stand_out_from_names(ranks_path):
    codec, rng = TreeCodec(read_ranks(ranks_path)), random.Random(8)
    for letters in (string.ascii_letters, string.ascii_uppercase, string.ascii_letters + "_-"):
        for size in (24, 40, 64):
            made_up = "x" + "".join(rng.choices(letters, k=size))
            assert random_strings(made_up, [], codec) == [(0, size + 1, "random")]
    for name in ("MAX_CONNECTION_POOL_SIZE", "ABSTRACT_SINGLETON_PROXY_FACTORY_BEAN", "getElementsByTagNameNS", "HTTP_SSL_CERT_PATH_DIR",
                 "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT", "and/or/with/without/them"):
        assert random_strings(name, [], codec) == []


def test_redaction_and_odd_rows(spark, ranks_path, no_documents):
    rows = [(1, None), (2, ""), (3, 'é token = "abcdef123456", x'), (3, 'é token = "abcdef123456", x'), (4, "b" * 300_000)]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "doc_id int, text string, kind string")
    found = sorted(scan_secrets(docs, ranks_path, mark="[secret]").collect(), key=lambda r: r["doc_id"])
    assert [r["text"] for r in found] == [None, "", 'é [secret]", x', 'é [secret]", x', "[secret]"]
    assert [len(r["secrets"]) for r in found] == [0, 0, 1, 1, 1] and found[0]["kind"] == "n"
    assert redact("abcdef", [(1, 3, "a"), (2, 4, "b"), (4, 5, "c")], "-") == "a--f"
    assert scan_secrets(no_documents, ranks_path).count() == 0
    assert scan_secrets(docs.withColumnRenamed("kind", "Secrets"), ranks_path).columns == ["doc_id", "text", "secrets"]
