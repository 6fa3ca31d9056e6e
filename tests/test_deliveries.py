"""Whole-file CSV deliveries: records over several lines, redeliveries, changing columns."""

from __future__ import annotations

import csv
import gzip
import io

from pyspark.sql import functions as F

from cartload.plans import deliveries
from cartload.session import work_path
from cartload.sources.csv_documents import document_records, read_documents, split_documents
from tests.conftest import data_dir

# Made-up files: quoted line ends, doubled quotes, blank lines, short and long rows.
TEXTS = [
    'a,b\n1,"x\r\ny, ""z""\n"\n\n,\n3\n4,5,6',
    'a,b\r\n"", \r\n"\n\n",""""\r\n',
    'a\n1\n"never closed\n2\n',
    "a,b\n",
    "",
    "a\n" + '"' + '""\n' * 50_000 + '"\n' + ",".join(["7"] * 20_000),
    None,
]


def parsed(text):
    if text is None or (text.count('"') % 2):
        return []
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r][1:]


def records(frame):
    out = {}
    for r in frame.orderBy("delivery_id", "record_no").collect():
        assert r["record_no"] == len(out.setdefault(r["delivery_id"], []))
        out[r["delivery_id"]].append(r["fields"])
    return out


def test_records_equal_a_plain_parser(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "delivery_id bigint, content string")
    split = split_documents(docs)
    assert records(document_records(split, ["delivery_id"])) == {i: parsed(t) for i, t in enumerate(TEXTS) if parsed(t)}
    assert [r[0] for r in split.where("not closed").select("delivery_id").collect()] == [2]


def test_given_deliveries_equal_a_plain_parser(spark):
    folder = data_dir("odd")
    given = {r["delivery_id"]: parsed(r["content"]) for r in deliveries.deliveries(spark, folder).collect()}
    assert records(deliveries.scan_csv_multiline(spark, folder)) == {k: v for k, v in given.items() if v}


def test_files_are_read_whole(spark, tmp_path):
    with gzip.open(tmp_path / "notes.csv.gz", "wt", newline="") as f:
        f.write(TEXTS[0])
    rows = document_records(split_documents(read_documents(spark, str(tmp_path))), ["file_name"])
    assert [r["fields"] for r in rows.orderBy("record_no").collect()] == parsed(TEXTS[0])


# Made-up deliveries of two files.
GIVEN = [
    (1, "a.csv", "VendorID,trip_distance,note\n1,2.50,7\n1,2.5,7\n2,-0.0,8\n"),
    (2, "b.csv", "VendorID\n5\n"),
    (3, "a.csv", "VendorID,trip_distance\nx,1\n"),
    (4, "a.csv", "trip_distance,VendorID,Shift\n2.5,1,NA\n0,2,\n3,3,\n"),
    (5, "b.csv", 'VendorID\n"6\n'),
    (6, "b.csv", "VendorID\n1,\n"),
    (7, "c.csv", "VendorID,note\n9,late\n"),
    (8, "b.csv", "VendorID\n"),
    (9, "d.csv", ""),
]


def test_store(spark):
    new = spark.createDataFrame(GIVEN, "delivery_id bigint, file_name string, content string")
    once, steps = work_path(spark, "deliveries"), work_path(spark, "deliveries")
    deliveries.take_in(spark, new, once)
    for part in ("delivery_id < 4", "delivery_id < 6", "delivery_id > 2", "true"):
        deliveries.take_in(spark, new.where(part), steps)
    for store in (once, steps):
        rows = deliveries.delivered_trips(spark, store).orderBy("delivery_id", "index")
        got = [(r["delivery_id"], r["index"], r["VendorID"], r["trip_distance"], r["note"], r["Shift"]) for r in rows.collect()]
        assert got == [(4, 0, 1, 2.5, None, None), (4, 1, 2, 0.0, None, None), (4, 2, 3, 3.0, None, None), (7, 0, 9, None, "late", None)]
        bad = {r["delivery_id"]: r["reason"] for r in deliveries.quarantine(spark, store).collect()}
        assert bad == {3: "bad VendorID: x", 5: "a quote is never closed", 6: "more fields than the header", 9: "no header"}
        diff = {r["delivery_id"]: tuple(r)[2:] for r in deliveries.changes(spark, store).collect()}
        assert diff == {4: (1, 2, 1, 1, ["Shift"], ["note"]), 8: (2, 0, 0, 1, [], [])}
        ddl = {r[0]: r[1] for r in deliveries.create_statements(spark, store, "t").collect()}
        assert ddl[1] == 'CREATE TABLE t ("VendorID" BIGINT, trip_distance FLOAT(53), note BIGINT)'
        assert ddl[4] == 'CREATE TABLE t (trip_distance FLOAT(53), "VendorID" BIGINT, "Shift" TEXT)'
        assert ddl[8] == 'CREATE TABLE t ("VendorID" BIGINT)' and set(ddl) == {1, 2, 4, 7, 8}


def test_given_deliveries_load(spark):
    folder = data_dir("odd")
    rows = deliveries.load_deliveries(spark, folder)
    assert rows.count() == rows.select("delivery_id", "index").distinct().count() > 0
    assert dict(rows.dtypes)["shift_no"] == "bigint"
    assert rows.groupBy("file_name").agg(F.count_distinct("delivery_id").alias("n")).where("n > 1").isEmpty()
