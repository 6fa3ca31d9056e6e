import numpy as np
import pytest

from cartload.llm.vector_codes import codebook_digest, compress, vector_code_report

SCHEMA = "vec_id bigint, label int, embedding array<float>"


def plain_codes(rows: list[tuple], parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[dict, np.ndarray]:
    """Codes and errors by id, comparing every vector with every entry."""
    rows = sorted(rows, key=lambda r: r[0])
    vectors = np.floor(np.array([r[2] for r in rows], np.float64) * 4096).astype(int).reshape(len(rows), parts, -1)
    books = vectors[:entries].transpose(1, 0, 2).copy()

    def distances() -> np.ndarray:
        return ((vectors[:, :, None] - books[None]) ** 2).sum(-1)

    for _ in range(rounds):
        nearest = distances().argmin(-1)
        for part in range(parts):
            for entry in range(books.shape[1]):
                own = vectors[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    last = distances()
    codes = ["".join(f"{c:02x}" for c in row) for row in last.argmin(-1)]
    return {r[0]: (code, int(e)) for r, code, e in zip(rows, codes, last.min(-1).sum(-1))}, books


@pytest.mark.parametrize("n", [3, 16, 700])
def test_codes_match_a_plain_version(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i * 3, i % 4 or None, np.round(rng.normal(size=16), 1).tolist()) for i in range(n)]
    rows += [(10_000 + i, 1, rows[0][2]) for i in range(20)]
    # Vectors that can't be used: none, with a gap, not finite, too short.
    gaps = [(-1, 1, None), (-2, 1, [None] * 16), (-3, 1, [float("nan")] * 16), (-4, 1, [float("inf")] * 16), (99_999, 1, [1.0])]
    found, books = compress(spark.createDataFrame(rows + gaps, SCHEMA))
    expected, plain_books = plain_codes([(r[0], r[1], np.float32(r[2])) for r in rows])
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found.collect()} == expected
    assert (books == plain_books).all()


def test_report_on_all_embeddings(spark, small_tables):
    rows = [tuple(r) for r in spark.read.parquet(f"{small_tables}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    expected, books = plain_codes(rows)
    by_label = {}
    for key, label, _ in rows:
        by_label[label] = by_label.get(label, 0) + expected[key][1]
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_code_report(spark, small_tables).collect()}
    assert found == {key: (*expected[key], by_label[label], codebook_digest(books)) for key, label, _ in rows}


def test_no_vectors_and_large_components(spark):
    nothing, _ = compress(spark.createDataFrame([(1, 1, None)], SCHEMA))
    assert nothing.count() == 0
    with pytest.raises(ValueError, match="once scaled"):
        compress(spark.createDataFrame([(1, 1, [1e9] * 8)], SCHEMA))
