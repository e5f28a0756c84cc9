"""Request parsing, CSV uploads, CSV round trips, model storage and request streams."""

import datetime as dt
import os

import pytest
from lamina.operators.logreg import fit
from lamina.sources import csv_uploads as up
from lamina.sources.csv_files import read_labelled_csv, write_labelled_csv
from lamina.streaming import requests as stream


# Request bodies below are made up for the test.
BODIES = [
    (1, "m", '{"instances": [[3, 0], [-3, 0], [0.0, 1e1]], "parameters": {"x": 1}}', None),
    (2, "m", '{"instances": [[1, "2"]]}', "bad_instance"),
    (3, "m", '{"instances": [[1, null]]}', "bad_instance"),
    (4, "m", '{"instances": [[1, 2], [3', "malformed"),
    (5, "m", '{"inputs": [[1, 2]]}', "malformed"),
    (6, "m", None, "malformed"),
    (7, "m", '{"instances": [[1, 2, 3]]}', "bad_instance"),
    (8, "nope", '{"instances": [[1, 2]]}', "unknown_model"),
    (9, "bare", '{"instances": [[1, 2]]}', "no_parameters"),
    (10, "m", '{"instances": []}', None),
    (11, "m", '{\n  "instances": [\n    [3,  0]\n  ]\n}\n', None),
    (12, "m", '{"instances": [1, 2]}', "malformed"),
    (13, "m", "{'instances': [[1, 2]]}", "malformed"),
    (14, "m", '{"instances": ["[1, 2]"]}', "malformed"),
    (15, "m", '{"instances": [[1, 2]]} and more', "malformed"),
    (16, "m", '{"instances": [[1, 2]]}}', "malformed"),
    (17, "m", '{"instances": [[1, [2]]]}', "bad_instance"),
    (18, "m", '{"instances": [[1, true]]}', "bad_instance"),
    (19, "m", '{"instances": [null]}', "malformed"),
    (20, None, '{"instances": [[1, 2]]}', "unknown_model"),
]


def _requests(spark, rows=BODIES):
    t0 = dt.datetime(2026, 3, 1)
    data = [(rid, name, t0 + dt.timedelta(seconds=rid), body) for rid, name, body, _ in rows]
    return spark.createDataFrame(data, "request_id bigint, model_name string, received_at timestamp, body string")


# CSV file contents below are made up for the test.
UPLOADS = [
    (1, "﻿sepal length (cm),sepal width (cm),petal length (cm),petal width (cm),target\r\n1.5,2,3,4,0\r\n\r\nNA, 2 ,\"3\",N/A,1\r\n5,6\r\n"),
    (2, "target,petal width (cm),sepal width (cm),petal length (cm),sepal length (cm),extra\n2,1,1,1,1,z\n"),
    (3, ""),
    (4, "sepal length (cm),sepal width (cm),petal length (cm),target\n1,2,3,0\n"),
    (5, "sepal length (cm),sepal width (cm),petal length (cm),petal width (cm),target\n1,2,3,4,0,9\n"),
    (6, "sepal length (cm),sepal width (cm),petal length (cm),petal width (cm),target\nn/m,2,3,4,0\n"),
    (7, 'sepal length (cm),sepal width (cm),petal length (cm),petal width (cm),target\n"5,1",2,3,4,0\n'),
    (8, "sepal length (cm),sepal width (cm),petal length (cm),petal width (cm),target\n"),
    (9, "sepal length (cm),sepal width (cm),petal length (cm),petal width (cm),target\n1,2,3,4,1.5\n"),
]


def test_upload_cells_with_tabs_blank_lines_and_large_labels(spark):
    head = "sepal length (cm),sepal width (cm),petal length (cm),petal width (cm),target\n"
    data = [(1, head + "\t1\t,2,3,4,\t0\n\t\n"), (2, head + "1,2,3,4,3000000000\n")]
    table = spark.createDataFrame([(k, "XX-1", "f", None, t) for k, t in data],
                                  "upload_id bigint, site_code string, file_name string, uploaded_at timestamp, content string")
    parsed = up.parse_uploads(table)
    got = {r.upload_id: (r.status, r.data_rows) for r in up.upload_outcomes(parsed).collect()}
    assert got == {1: ("accepted", 1), 2: ("rejected", 0)}
    (row,) = up.accepted_rows(parsed).collect()
    assert row["sepal length (cm)"] == 1.0 and row.target == 0


def test_csv_files_with_different_headers_are_an_error(spark, scratch):
    os.makedirs(scratch + "/csv")
    for name, head in (("1", "a,b,target"), ("2", "b,a,target")):
        with open(f"{scratch}/csv/{name}.csv", "w") as f:
            f.write(head + "\n1,2,0\n")
    with pytest.raises(Exception):
        read_labelled_csv(spark, scratch + "/csv", ["a", "b"], "target").collect()


def _uploads(spark):
    t0 = dt.datetime(2026, 1, 1)
    data = [(uid, "XX-1", f"f{uid}.csv", t0, content) for uid, content in UPLOADS]
    return up.parse_uploads(spark.createDataFrame(
        data, "upload_id bigint, site_code string, file_name string, uploaded_at timestamp, content string"))


def test_upload_outcomes(spark):
    parsed = _uploads(spark)
    got = {r.upload_id: (r.status, r.data_rows, r.missing_cells) for r in up.upload_outcomes(parsed).collect()}
    assert got[1] == ("accepted", 3, 5)
    assert got[2] == ("accepted", 1, 0)
    assert got[8] == ("accepted", 0, 0)
    for uid in (3, 4, 5, 6, 7, 9):
        assert got[uid] == ("rejected", 0, 0)
    reasons = {r.upload_id: r.reason for r in up.rejected_files(parsed).collect()}
    assert reasons == {3: "empty_file", 4: "missing_column", 5: "too_many_fields", 6: "unparsable_number",
                       7: "unparsable_number", 9: "unparsable_number"}


def test_accepted_rows_and_profile(spark):
    parsed = _uploads(spark)
    rows = {r.row_id: r for r in up.accepted_rows(parsed).collect()}
    assert set(rows) == {"1:2", "1:4", "1:5", "2:2"}
    assert rows["1:4"]["sepal length (cm)"] is None and rows["1:4"]["petal length (cm)"] == 3.0
    assert rows["1:5"]["petal length (cm)"] is None and rows["1:5"].target is None
    assert rows["2:2"].target == 2
    prof = {(r.upload_id, r.column): r for r in up.upload_profile(parsed).collect()}
    p = prof[(1, "sepal length (cm)")]
    assert (p.n_rows, p.n_missing, p.min, p.max, p.mean) == (3, 1, 1.5, 5.0, 3.25)
    assert prof[(8, "target")].mean is None


def test_csv_round_trip_keeps_values_and_missingness(spark, scratch):
    rows = [(1.5, 0.1 + 0.2, 1), (None, float("nan"), None), (float("inf"), -1e-7, 2)]
    df = spark.createDataFrame(rows, "a double, b double, target int")
    path = os.path.join(scratch, "csv")
    write_labelled_csv(df, ["a", "b", "target"], path)
    back = sorted(read_labelled_csv(spark, path, ["a", "b"], "target").collect(), key=lambda r: str(r.target))
    assert [tuple(r) for r in back] == [(1.5, 0.1 + 0.2, 1), (float("inf"), -1e-7, 2), (None, None, None)]
    with open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "a,b,target"


def test_stream_state_needs_no_python_per_request(spark):
    plan = stream.earliest_deliveries(_requests(spark))._jdf.queryExecution().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan
