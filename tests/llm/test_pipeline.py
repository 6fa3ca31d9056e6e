from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_benchmark_passages, drop_near_duplicates, redact_secrets, run
from tests.llm.plain import components, contamination


def test_stages_decide_on_all_that_is_left(spark, small_tables, documents):
    items = [tuple(r) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").select("item_id", "text").collect()]
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    done = run(spark, small_tables).collect()
    kept = {r["doc_id"] for r in done}
    assert len(done) == len(kept) and all(r["intact"] and r["n_tokens"] == len(r["token_ids"]) for r in done)
    groups = components(sorted(texts.items()), 5, 80)
    expected = {k for k, first in groups.items() if k == first and not contamination(texts[k], items, 10)[1]}
    assert kept <= expected and len(kept) >= 0.95 * len(expected)  # the rest is in no language
    assert len(STAGES) == 5


def test_repeated_rows_leave_one(spark, documents):
    same = "one text of some words that comes again"
    rows = [(1, same), (1, same), (2, same), (3, None), (3, None), (4, "another text"), (4, "a third text"), (4, "a third text")]
    docs = spark.createDataFrame([(*r, "en", "s", None) for r in rows], documents.schema)
    left = sorted((r["doc_id"], r["text"] or "") for r in drop_near_duplicates(spark, docs, "").collect())
    assert left == [(1, same), (3, ""), (3, ""), (4, "a third text"), (4, "another text")]


def test_short_benchmark_items_drop_nothing(spark, documents, tmp_path):
    shared = "these are ten words, été and 9 more, in this-row"
    items = [(1, "Yes"), (2, "one two three four five six seven eight nine"), (3, shared), (4, None)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["Yes, it is.", "zero one two three four five six seven eight nine ten", f"so {shared} it goes", None]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in enumerate(texts)], documents.schema)
    assert sorted(r["doc_id"] for r in drop_benchmark_passages(spark, docs, str(tmp_path)).collect()) == [0, 1, 3]


def test_redacted_documents_stay(spark, documents, ranks_path):
    made_up = 'the password: "hunter2hunter2" is made up for this test'
    docs = spark.createDataFrame([(1, made_up, "en", "s", len(made_up)), (2, None, None, None, None)], documents.schema)
    first, second = sorted(redact_secrets(spark, docs, "").collect(), key=lambda r: r["doc_id"])
    assert first["text"] == 'the [secret]" is made up for this test' and first["n_chars"] == len(first["text"])
    assert second["text"] is None and second["n_chars"] is None


def test_columns_named_like_those_of_a_stage_stay(spark, documents, small_tables, ranks_path):
    names = ["secrets", "token_ids", "intact", "score", "lang_pred", "text_hash", "component", "a.b", "other_columns", "_id", "place", "id"]
    docs = documents.withColumns({name: F.lit(name) for name in names})
    for name, stage in STAGES:
        found = stage(spark, docs, small_tables)
        if name != "tokens":
            assert found.columns == docs.columns
            assert found.select(*(F.col(f"`{n}`") for n in names)).distinct().collect() == [tuple(names)]
        assert found.count() > 0
