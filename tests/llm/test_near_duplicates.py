import random

import numpy as np
import pytest

from cartload.llm.components import connected_components
from cartload.llm.near_duplicates import (
    HASHES,
    keep_one_of_each,
    least_matches,
    near_duplicate_report,
    near_duplicates,
    shared_counts,
    signature,
)
from tests.llm.plain import components, shingle_set


def test_report_equals_comparing_all_pairs(spark, tables):
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    expected = components(texts, 2, 80)
    rows = near_duplicate_report(spark, tables).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert len(set(expected.values())) < len(texts)
    sizes = {key: len(shingle_set(text, 2)) for key, text in texts}
    assert all(r["n_shingles"] == sizes[r["doc_id"]] and r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


@pytest.mark.parametrize("words", [2, 5])
def test_group_around_a_common_text(spark, words, monkeypatch):
    monkeypatch.setattr("cartload.llm.near_duplicates.SIGNATURE_BLOCK", 150)  # more blocks than such a group needs
    rng = random.Random(words)
    base = [f"w{rng.randrange(400)}" for _ in range(120)]
    rows = []
    for i in range(700):  # more than one block of variants, many of them near the threshold
        own = list(base)
        for _ in range(rng.randrange(26 // words)):
            own[rng.randrange(len(own))] = f"v{rng.randrange(10**6)}"
        rows.append((i, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), words).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == components(rows, words, 80)


def test_odd_rows(spark, no_documents):
    rows = [
        (5, None), (4, ""), (3, " \n"), (9, "one"), (8, "ONE"), (7, "one two three"), (6, "one  two\tthree"), (6, "one two three"),
        (None, "one two three"), (None, None), (2, "x" * 300_000), (1, "x" * 300_000), (0, "a b " * 60_000),
    ]
    docs = spark.createDataFrame([(*r, 1, "n") for r in rows], "doc_id int, text string, node int, id string")
    found = sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in near_duplicates(docs).collect())
    assert found == sorted([
        ("5", 0, "5"), ("4", 0, "4"), ("3", 0, "3"), ("9", 1, "8"), ("8", 1, "8"), ("7", 1, "6"), ("6", 1, "6"), ("6", 1, "6"),
        ("None", 1, "6"), ("None", 0, "None"), ("2", 1, "1"), ("1", 1, "1"), ("0", 2, "0"),
    ])
    assert near_duplicates(no_documents).count() == 0


def test_signature_matches_follow_the_similarity():
    rng = np.random.default_rng(1)
    both, a, b = (rng.integers(0, 2**63, n, dtype=np.uint64) for n in (600, 100, 100))
    equal = [
        (signature(np.append(both, a) ^ key) == signature(np.append(both, b) ^ key)).mean()
        for key in rng.integers(0, 2**63, 100, dtype=np.uint64)
    ]
    assert abs(np.mean(equal) - 0.75) < 0.01


def test_shared_counts_are_exact():
    rng = np.random.default_rng(5)
    a, b = ([np.unique(rng.integers(0, 9000, n).astype(np.uint64)) for n in rng.integers(1, 9000, 12)] for _ in range(2))
    assert shared_counts(a, b).tolist() == [[len(np.intersect1d(x, y)) for y in b] for x in a]


def test_pruning_keeps_pairs_at_the_threshold():
    from math import comb

    for compared in (32, 96, HASHES):
        need = least_matches(compared, 0.8, 1e-5)
        lost = sum(comb(compared, m) * 0.8**m * 0.2 ** (compared - m) for m in range(need))
        assert lost < 1e-4 and need > 0.4 * compared


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(2)
    order = rng.sample(range(10**6), 400)
    links = [*zip(order[:200], order[1:200]), *((order[200], n) for n in order[201:300]), (order[300], order[300])]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = {n: min(part) for part in (order[:200], order[200:300], order[300:301]) for n in part}
    assert {r["node"]: r["component"] for r in found} == expected and len(found) == len(expected)


def test_one_row_of_each_group_stays(spark):
    """Repeated rows, repeated and missing ids, near copies under one id, and rows without words."""
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(2, one), (1, one), (1, one), (None, one), (5, two), (5, two + " more"), (None, three), (None, three)]
    rows += [(3, None), (3, None), (4, "")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = sorted((str(r["doc_id"]), (r["text"] or "")[:2]) for r in kept)
    assert found == [("1", "a0"), ("3", ""), ("3", ""), ("4", ""), ("5", "b0"), ("None", "c0")]
