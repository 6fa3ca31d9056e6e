import random
import zlib
from collections import Counter

from cartload.llm.shards import assign_shards, minimax_cuts


def least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest possible largest shard, trying every cut."""
    best = [0, *([10**9] * len(sizes))]
    for _ in range(shards):
        best = [min([max(best[j], sum(sizes[j:i])) for j in range(i + 1)]) for i in range(len(sizes) + 1)]
    return best[-1]


def test_cuts_are_minimax():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice([1, 2, 3, 50]) for _ in range(rng.randrange(12))]
        shards = rng.randrange(1, 6)
        cuts = minimax_cuts(sizes, shards)
        parts = [sum(sizes[a:b]) for a, b in zip([0, *cuts], cuts)]
        assert len(cuts) == shards and cuts == sorted(cuts) and cuts[-1] == len(sizes)
        assert max(parts) == least_capacity(sizes, shards)


def test_documents_fill_even_shards(documents):
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    rows = assign_shards(documents, 5).collect()
    assert len(rows) == len(texts)
    places, sizes = {}, Counter()
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        assert places.setdefault(data, r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
    largest = max(sum(r["size"] for r in rows if texts[r["doc_id"]] == t) for t in set(texts.values()))
    assert max(sizes.values()) <= sum(sizes.values()) / 5 + largest


def test_slots_are_gapless_and_odd_rows_are_kept(spark, no_documents):
    rows = [(i, "copy") for i in range(5000)] + [(i % 7, f"text {i % 90}") for i in range(900)] + [(None, None), (None, ""), (1, "é" * 200_000)]
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id int, text string, bin int, size int")
    placed = assign_shards(docs, 4, bins=64).collect()
    assert len(placed) == len(rows)
    slots = Counter((r["shard"], r["slot"]) for r in placed)
    counts = Counter(r["shard"] for r in placed)
    assert set(slots) == {(s, i) for s, n in counts.items() for i in range(n)} and max(slots.values()) == 1
    assert assign_shards(no_documents, 4).count() == 0
