"""Jobs without SQL: checked by exact round trips and against exact counts."""

import json
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tidewater.operators.conform import conform_to_target
from tidewater.operators.documents import nested_to_json, stringify_id
from tidewater.plans import changelog, extract
from tidewater.sources.tables import read_table


def _drop_nulls(value):
    if isinstance(value, dict):
        return {k: _drop_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_drop_nulls(v) for v in value]
    return value


def test_nested_to_json_round_trips(spark, sf_small):
    docs = read_table(spark, sf_small, "notice_docs")
    original = {r["_id"]["oid"]: r.asDict(recursive=True) for r in docs.collect()}
    for row in extract.run_nested_to_json(spark, sf_small).collect():
        oid = json.loads(row["_id"])["oid"]
        src = original[oid]
        for col in ("firm", "tags", "attachments"):
            if src[col] is None:
                assert row[col] is None
            else:
                assert json.loads(row[col]) == _drop_nulls(src[col])
                assert " " not in row[col].replace(" ", "") and ", " not in row[col]
        assert row["title"] == src["title"]


def test_stringify_id_gives_plain_oid(spark, sf_small):
    rows = stringify_id(read_table(spark, sf_small, "notice_docs")).select("_id").collect()
    assert all(len(r[0]) == 24 and all(c in "0123456789abcdef" for c in r[0]) for r in rows)
    df = spark.createDataFrame([("[abc]",), ("x",)], "_id string")
    assert [r[0] for r in stringify_id(df).collect()] == ["abc", "x"]


def test_document_scan_window_and_flattening(spark, sf_small):
    out = extract.run_document_scan(spark, sf_small)
    docs = read_table(spark, sf_small, "notice_docs")
    want = docs.where(F.col("update_time") < F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")).count()
    assert out.count() == want
    assert dict(out.dtypes)["firm"] == "string" and dict(out.dtypes)["_id"] == "string"
    assert nested_to_json(docs).columns == docs.columns


def test_key_cardinality_within_five_percent(spark, sf_small):
    est = {r.partition_date: (r.rows, r.distinct_keys_estimate)
           for r in changelog.run_key_cardinality_estimate(spark, sf_small).collect()}
    exact = {r.partition_date: (r.rows, r.keys) for r in read_table(spark, sf_small, "reg_changes")
             .groupBy("partition_date").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("md5_id").alias("keys"))
             .collect()}
    assert est.keys() == exact.keys()
    for p, (rows, keys) in exact.items():
        assert est[p][0] == rows
        assert abs(est[p][1] - keys) <= 0.05 * keys


def test_conform_counts_failed_casts_and_reports_drift(spark):
    df = spark.createDataFrame([("1", "2024-01-01", "x"), ("oops", "not a date", "y"), (None, None, "z")],
                               "`ID` string, est string, extra string")
    target = StructType([StructField("id", StringType()), StructField("est", DateType()),
                         StructField("phone", StringType())])
    conformed = conform_to_target(df, target)
    rows = conformed.df.collect()
    assert [r.asDict() for r in rows][0] == {"id": "1", "est": datetime(2024, 1, 1).date(), "phone": None}
    assert conformed.drift.source_only == ["extra"] and conformed.drift.target_only == ["phone"]
    assert conformed.rejected_count() == 1


def test_nested_timestamps_keep_microseconds(spark):
    df = spark.createDataFrame([((datetime(2024, 1, 2, 3, 4, 5, 678901), "x"),)],
                               "s struct<t: timestamp_ntz, n: string>")
    assert nested_to_json(df).first()[0] == '{"t":"2024-01-02T03:04:05.678901","n":"x"}'
