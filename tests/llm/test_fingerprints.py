import hashlib
from collections import Counter

import numpy as np

from cartload.llm.fingerprints import Fingerprinter, add_fingerprints, compare_with_next, likeness
from tests.llm.plain import words


def jaccard(a: str, b: str) -> float:
    a, b = Counter(words(a)), Counter(words(b))
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_equal_samples_follow_weighted_similarity():
    rng = np.random.default_rng(3)
    errors = []
    for _ in range(60):
        names = [f"w{i}" for i in rng.integers(0, 10**6, 60)]
        counts = rng.integers(0, 6, (2, 60))
        a, b = (" ".join(n for n, c in zip(names, row) for _ in range(c)) for row in counts)
        codes = Fingerprinter(512)([a, b])
        errors.append((codes[0] == codes[1]).mean() - jaccard(a, b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04


def check_edits(found, rows) -> None:
    """Rows in order of id; the next of the last is the first."""
    following = {key: (text, rows[(i + 1) % len(rows)][1]) for i, (key, text) in enumerate(rows)}
    assert len(found) == len(rows)
    for r in found:
        text, after = (t or "" for t in following[r["doc_id"]])
        n = len(text) // 4
        edited = text[:len(text) - n] + after[:n]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"] == r["edited_fingerprint"]) or edited != text
        assert 0 <= r["near_next"] <= 1 and abs(r["near_edited"] - jaccard(text, edited)) < 0.25 or not words(text)


def test_neighbours_across_slices(documents):
    rows = sorted((r["doc_id"], r["text"]) for r in documents.collect())
    for slices in (1, 7, 64):
        check_edits(compare_with_next(documents, slices).collect(), rows)


def test_odd_rows(spark, no_documents):
    rows = [(None, "no id"), (-3, "é" * 9), (2, None), (5, ""), (6, "?! ?!"), (2**62 + 1, "one two three four"), (2**62 + 2, "x " * 200_000)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, key int")
    check_edits(compare_with_next(docs, 3).collect(), rows)
    check_edits(compare_with_next(docs.where("doc_id = 5"), 3).collect(), [(5, "")])
    again = compare_with_next(docs.union(docs), 3).collect()
    assert len(again) == 2 * len(rows) and len({(r["doc_id"], r["fingerprint"]) for r in again}) == len(rows)
    assert compare_with_next(no_documents).count() == 0
    marked = add_fingerprints(docs).select(likeness("fingerprint", "fingerprint").alias("same"), "key")
    assert {tuple(r) for r in marked.collect()} == {(1.0, 1)}
