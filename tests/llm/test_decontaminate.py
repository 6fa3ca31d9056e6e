import hashlib
import random

import pytest

from cartload.llm.decontaminate import contamination_report, find_contamination
from tests.llm.plain import contamination


def test_report_equals_comparing_every_window(spark, tables):
    items = [tuple(r) for r in spark.read.parquet(f"{tables}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = contamination_report(spark, tables).collect()
    assert len(rows) == len(texts)
    found = 0
    for r in random.Random(3).sample(rows, 300) + [r for r in rows if r["contaminated"]][:100]:
        n_words, n_hit, names = contamination(texts[r["doc_id"]], items, 10)
        digest = hashlib.sha256(",".join(names).encode()).hexdigest()
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (n_words, n_hit, len(names), digest)
        found += r["contaminated"]
    assert found > 0


ODD_TEXTS = [
    None,
    "",
    " ... \x00 ",
    "one two",
    "a B c d e f g h i j k",
    "a b c d e f g h i",
    "x x x x x x x x x x x x x x x",
    "Él está AQUÍ ï 字 字 字 a b c d",
    "zero one two three a b c d e f g h i j k one two",
    "w " * 30_000 + "a b c d e f g h i j",
]
ODD_ITEMS = [None, "", "Two", "one two", "a b c d e f g h i j k", "x x x x x x x x x x x", "字 字 字", "字 字 字", "b c d e f g h i j"]


@pytest.mark.parametrize("window,run", [(10, 5), (4, 2), (3, 3)])
def test_odd_rows(spark, window, run):
    items = [*enumerate(ODD_ITEMS), (4, "one two three")]
    texts = [*enumerate(ODD_TEXTS), (3, "one two"), (3, "two")]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in texts], "doc_id int, text string, item_id string, n_words int")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id int, text string"), window, run).collect()
    expected = sorted((k, *contamination(t, items, window)) for k, t in texts)
    assert sorted((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in found) == expected


def test_repetitive_texts_match_as_others_do(spark):
    texts = {1: "0 " * 8000, 2: "1 " + "0 " * 8000 + "2", 3: "0 1 " * 3000, 4: "x " + "0 " * 9 + "x"}
    items = [(1, "0 " * 2000), (2, "1 0 " * 500), (3, "5 " + "0 " * 20)]
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    rows = find_contamination(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    found = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows}
    assert found == {1: (8000, 8000, ["1", "3"]), 2: (8002, 8000, ["1", "3"]), 3: (6000, 6000, ["2"]), 4: (11, 0, [])}


def test_empty_tables(spark, documents, no_documents, small_tables):
    items = spark.read.parquet(f"{small_tables}/benchmark.parquet")
    assert find_contamination(no_documents, items).count() == 0
    assert find_contamination(documents, items.limit(0)).where("n_hit > 0 OR size(items) > 0").count() == 0
