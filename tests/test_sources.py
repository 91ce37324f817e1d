"""Round trips through the readers and writers, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from medtrail.sources import files, schemas, sinks


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_model_store_round_trip(spark, out_dir):
    w = spark.createDataFrame([(1, 0, 0.5), (1, 3, -1.0), (2, 0, 2.0)], "model_id int, feature_id int, weight double")
    sinks.save_models(w, out_dir + "/models")
    back = sorted(tuple(r) for r in sinks.load_models(spark, out_dir + "/models").collect())
    assert back == [(1, 0, 0.5), (1, 3, -1.0), (2, 0, 2.0)]
    only = sorted(tuple(r) for r in sinks.load_models(spark, out_dir + "/models", [2]).collect())
    assert only == [(2, 0, 2.0)]
    single = spark.createDataFrame([(4, 0.25)], "feature_id int, weight double")
    sinks.save_models(single, out_dir + "/one")
    assert [tuple(r) for r in sinks.load_models(spark, out_dir + "/one").collect()] == [(1, 4, 0.25)]


def test_writers_refuse_existing_paths(spark, out_dir):
    df = spark.createDataFrame([(1, "a")], "patient_id bigint, x string")
    sinks.write_delimited(df, out_dir + "/t")
    with pytest.raises(Exception):
        sinks.write_delimited(df, out_dir + "/t")


def test_register_csv_names_views_by_stem(spark, out_dir):
    path = _write(out_dir + "/lab_results.csv", "id,member,value\n1,MBR1,\n2,MBR2,\"1,234.5\"\n")
    assert files.register_csv(spark, path) == "lab_results"
    rows = spark.sql("SELECT * FROM lab_results ORDER BY id").collect()
    assert [tuple(r) for r in rows] == [("1", "MBR1", None), ("2", "MBR2", "1,234.5")]
    other = _write(out_dir + "/other.csv", "id\n7\n")
    assert files.register_csv(spark, other, "lab_results") == "lab_results"
    assert spark.table("lab_results").count() == 1


def test_code_file_is_lowered_and_distinct(spark, out_dir):
    path = _write(out_dir + "/codes.txt", "250.01\nV77.1\nv77.1\nMetformin \n")
    got = sorted(r.code for r in files.read_code_file(spark, path).collect())
    assert got == ["250.01", "metformin ", "v77.1"]


def test_delimited_read_nulls_bad_fields(spark, out_dir):
    # made-up event lines, one with an unreadable date and one with an unreadable value
    path = _write(out_dir + "/ev/part-0.csv",
                  "1,DIAG1,desc,3397-09-03,1.0\n2,LAB2,,not-a-date,5.5\n3,LAB3,\"a, b\",3000-01-01,n/a\n")
    got = [tuple(r) for r in files.read_delimited(spark, out_dir + "/ev", schemas.EVENT_SCHEMA).orderBy("patient_id").collect()]
    assert got == [(1, "DIAG1", "desc", dt.date(3397, 9, 3), 1.0), (2, "LAB2", None, None, 5.5),
                   (3, "LAB3", "a, b", dt.date(3000, 1, 1), None)]


def test_event_tables_with_headers(spark, out_dir):
    ev = _write(out_dir + "/e/a.csv", "patient_id,event_id,event_description,event_date,value\n5,DRUG1,,3001-02-03,\n")
    mo = _write(out_dir + "/m/a.csv", "patient_id,death_date,label\n5,3001-03-01,1\n")
    fm = _write(out_dir + "/f/a.csv", "feature_id,feature\n0,DRUG1\n")
    e, m, f = files.read_event_tables(spark, os.path.dirname(ev), os.path.dirname(mo), os.path.dirname(fm))
    assert [tuple(r) for r in e.collect()] == [(5, "DRUG1", None, dt.date(3001, 2, 3), None)]
    assert [tuple(r) for r in m.collect()] == [(5, dt.date(3001, 3, 1), 1)]
    assert [tuple(r) for r in f.collect()] == [(0, "DRUG1")]


def test_predictions_export_has_header(spark, out_dir):
    scored = spark.createDataFrame([(9, 1), (3, 0)], "patient_id bigint, label int")
    sinks.export_predictions(scored, out_dir + "/p")
    lines = [r.value for r in spark.read.text(out_dir + "/p").collect()]
    assert lines[0] == "patient_id,label" and sorted(lines[1:]) == ["3,0", "9,1"]
