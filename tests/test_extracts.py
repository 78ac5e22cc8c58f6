"""CSV extracts: what is written comes back equal, and broken records are found and kept."""

import datetime as dt
import os
import tempfile

import pytest

from riskloom.plans import borrowers
from riskloom.sources import extracts, schemas, store

SCHEMA = "id string, note string, amount double, n int, at timestamp"


def folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "extract")


def test_round_trip(spark):
    """The texts are made up to hold everything that a CSV file gives a meaning to."""
    at = dt.datetime(2025, 3, 1, 12, 30, 15, 123456)
    notes = ['say "hi"', "a,b", "back\\slash\\", "two\nlines\r\nand more", "  outer  ", "\ttab\t", '"', "\\", "é 漢", "#no comment", None]
    rows = [(str(k), note, 0.1 + k / 3, k, at) for k, note in enumerate(notes)] + [("x", "e", 1e300, -5, None), ("y", "f", -0.0, None, at)]
    path = folder()
    extracts.write_extract(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    read = extracts.read_extract(spark, path, spark.createDataFrame([], SCHEMA).schema)
    assert sorted(map(repr, rows)) == sorted(repr(tuple(r)[:5]) for r in read.collect())
    assert read.where("reject_reason IS NOT NULL").isEmpty()


def test_broken_records_are_set_aside(spark):
    """The broken lines are made up for the test."""
    path = folder()
    os.mkdir(path)
    lines = ["id,note,amount,n,at", "a,fine,1.5,2,", 'b,"x, ""y""",1', 'c,"x,\ny",1,2,,', "d,z,n/a,2,", "e,z,1,2,yesterday", "f,,,,"]
    with open(os.path.join(path, "part.csv"), "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    found = extracts.read_extract(spark, path, spark.createDataFrame([], SCHEMA).schema).collect()
    assert {tuple(r) for r in found} == {
        ("a", "fine", 1.5, 2, None, None, None), ("f", None, None, None, None, None, None),
        *((None,) * 5 + (reason, line) for reason, line in zip(["missing_field", "extra_field", "bad_number", "bad_time"], lines[2:6])),
    }


def test_another_header_is_refused(spark):
    path = folder()
    extracts.write_extract(spark.createDataFrame([("a", 1)], "id string, other int"), path)
    with pytest.raises(Exception, match="(?i)header"):
        extracts.read_extract(spark, path, spark.createDataFrame([], "id string, n int").schema).collect()


def test_borrowers_come_back_from_an_extract(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "odd", "borrowers.parquet")).select(*schemas.BORROWERS.names)
    path = folder()
    extracts.write_extract(raw, path)
    back = borrowers.import_borrower_csv(spark, path, path + "_quarantine")
    assert store.read_current(spark, path + "_quarantine").isEmpty()

    def plain(df):
        return sorted(repr([None if v in ("",) or v != v else v for v in r]) for r in df.select(*raw.columns).collect())

    assert plain(back) == plain(raw)
