from cartload.llm.language import UNKNOWN, identify, language_report, train


def test_held_out_documents_are_recognised(spark, tables):
    rows = language_report(spark, tables).join(
        spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id"
    ).collect()
    held = [r for r in rows if r["held_out"] and r["lang"]]
    right = sum(r["lang"] == r["lang_pred"] for r in held)
    assert 200 < len(held) < 500 and right >= 0.98 * len(held)
    # Probabilities are calibrated: on average they equal the share of right answers.
    assert abs(sum(r["score"] for r in held) - right) < 0.03 * len(held)


def test_odd_rows(spark, documents, no_documents):
    model = train(documents)
    rows = [(1, None), (2, ""), (3, "12 345 !?"), (4, "the and that " * 50_000), (4, "the and that " * 50_000), (None, "e")]
    docs = spark.createDataFrame([(*r, "xx") for r in rows], "doc_id int, text string, lang string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in identify(docs, model).collect()}
    assert found[1] == found[2] == found[3] == (UNKNOWN, 0.0)
    assert found[4][0] == "en" and found[None][0] in model.languages and 0 < found[None][1] <= 1
    assert identify(no_documents, model).count() == 0
    nothing = train(no_documents)
    assert {r["lang_pred"] for r in identify(docs, nothing).collect()} == {UNKNOWN}
