from __future__ import annotations

import os
import zipfile

import pytest
from hangar.sources.csv_files import read_csv_by_header
from hangar.sources.registry import read_registry_csv


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csv_columns_matched_by_name(spark, scratch):
    _write(os.path.join(scratch, "one.csv"), 'a,b\n1,"x, y"\n2,\n')
    _write(os.path.join(scratch, "two #1%20.csv"), 'b,a,c\n"say ""hi""",3,z\n  sp  ,4,\n')
    got = read_csv_by_header(spark, scratch, columns=("a", "b", "c")).collect()
    rows = sorted((r.a, r.b, r.c) for r in got)
    assert rows == [
        ("1", "x, y", None),
        ("2", None, None),
        ("3", 'say "hi"', "z"),
        ("4", "  sp  ", None),
    ]


def _zip(path, members):
    with zipfile.ZipFile(path, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, text in members.items():
            zf.writestr(name, text)


def test_each_landed_archive_has_a_task(spark, scratch):
    from hangar.streaming.reissues import load_landed_archives

    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    os.makedirs(landing)
    for k in range(1, 7):
        _zip(os.path.join(landing, f"{k}.zip"), {"m.csv": f"FlightDate\n2031-01-{k:02}\n"})
    assert load_landed_archives(spark, landing, bronze) == 6
    assert len(spark.read.parquet(f"{bronze}/lines").inputFiles()) == 6


def test_landings_are_compared_without_a_shuffle_of_the_lines(spark, scratch):
    from hangar.streaming.reissues import load_landed_archives, reissue_changes

    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    os.makedirs(landing)
    for text in ("FlightDate\nx\n", "FlightDate\nnew\nnew\n"):
        _zip(os.path.join(landing, "a.zip"), {"1.csv": text})
        load_landed_archives(spark, landing, bronze)
    # The only exchange of rows left is the one that counts the copies.
    assert reissue_changes(spark, bronze)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_changes_of_a_reissued_archive(spark, scratch):
    from hangar.streaming.reissues import load_landed_archives, reissue_changes

    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    os.makedirs(landing)
    changes = lambda: {(r.source_file, r.FlightDate): (r.kept, r.removed, r.added) for r in reissue_changes(spark, bronze).collect()}
    _zip(os.path.join(landing, "a.zip"), {"1.csv": "FlightDate,Dest\nx,\nx,\nx,\nold,\n", "2.csv": "FlightDate\ny\n"})
    _zip(os.path.join(landing, "b.zip"), {"1.csv": "FlightDate\nz\n"})
    load_landed_archives(spark, landing, bronze)
    assert changes() == {}
    _zip(os.path.join(landing, "a.zip"), {"1.csv": "FlightDate\nx\nnew\nnew\n"})
    load_landed_archives(spark, landing, bronze)
    own = {("a.zip/1.csv", "x"): (1, 2, 0), ("a.zip/1.csv", "old"): (0, 1, 0), ("a.zip/1.csv", "new"): (0, 0, 2), ("a.zip/2.csv", "y"): (0, 1, 0)}
    assert changes() == own


def test_registry_headers_renamed_values_kept(spark, scratch):
    path = os.path.join(scratch, "master.txt")
    with open(path, "w", encoding="utf-8-sig") as fh:
        fh.write(" N-NUMBER ,MFR MDL CODE  ,YEAR MFR\n101AA ,0000001,\n 202BB,0012345 ,1999\n")
    df = read_registry_csv(spark, path)
    assert df.columns == ["n_number", "mfr_mdl_code", "year_mfr"]
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(" 202BB", "0012345 ", "1999"), ("101AA ", "0000001", None)]


def test_registry_headers_as_published(spark, scratch):
    from hangar.sources.registry import load_registry

    _write(os.path.join(scratch, "master.txt"), "N-NUMBER,MFR MDL CODE,YEAR MFR\n1 ,0000001,2001\n")
    _write(os.path.join(scratch, "models.txt"), "CODE,MFR,MODEL,NO-SEATS\n0000001,ACME,A-1,080\n")
    row = load_registry(spark, os.path.join(scratch, "master.txt"), os.path.join(scratch, "models.txt")).first()
    assert (row.n_number, row.year_mfr, row.model, row.no_seats) == ("1 ", "2001", "A-1", "080")


def test_archive_landed_again_replaces_its_lines(spark, scratch):
    from hangar.streaming.reissues import load_landed_archives, read_landed_archives

    landing, bronze = os.path.join(scratch, "landing"), os.path.join(scratch, "bronze")
    os.makedirs(landing)
    lines = lambda: sorted((r.source_file, r.FlightDate) for r in read_landed_archives(spark, bronze).collect())
    _zip(os.path.join(landing, "a.zip"), {"1.csv": "FlightDate\nx\nx\n", "2.csv": "FlightDate\ny\n"})
    _zip(os.path.join(landing, "b.zip"), {"1.csv": "FlightDate\nz\n"})
    assert load_landed_archives(spark, landing, bronze) == 2
    assert lines() == [("a.zip/1.csv", "x"), ("a.zip/1.csv", "x"), ("a.zip/2.csv", "y"), ("b.zip/1.csv", "z")]
    _zip(os.path.join(landing, "a.zip"), {"1.csv": "FlightDate\ncorrected\n"})
    assert load_landed_archives(spark, landing, bronze) == 1
    assert lines() == [("a.zip/1.csv", "corrected"), ("b.zip/1.csv", "z")]
    assert load_landed_archives(spark, landing, bronze) == 0
    _zip(os.path.join(landing, "b.zip"), {"1.csv": "FlightDate\n"})
    assert load_landed_archives(spark, landing, bronze) == 1
    assert lines() == [("a.zip/1.csv", "corrected")]
