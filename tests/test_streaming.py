from __future__ import annotations

import os
import shutil
import zipfile
from datetime import datetime
from rows import RAW_SCHEMA, flight


def _zip(path, lines):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("m.csv", "FlightDate,Tail_Number\n" + "".join(f"{d},{t}\n" for d, t in lines))


def _stream(spark, scratch, rows):
    folder = os.path.join(scratch, "lines")
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(RAW_SCHEMA).parquet(folder)


def test_one_alert_per_aircraft_across_restarts(spark, scratch):
    from hangar.streaming.alerts import raise_overhaul_alerts

    landing, out, ckpt = (os.path.join(scratch, n) for n in ("landing", "out", "ckpt"))
    log = spark.createDataFrame([(f"a.zip/{k}", datetime(2031, 1, 9 - k)) for k in range(4)], "member_path string, landed_at timestamp")
    # One hour and one cycle cost 430; N2 never gets there, and a flight without a tail is no aircraft.
    arrivals = [
        [("N1", "a.zip/3"), ("N2", "a.zip/3")],
        [("N1", "a.zip/1"), ("N1", "a.zip/2"), (None, "a.zip/2"), ("N3", "unlisted"), ("N3", "a.zip/2"), ("N3", "a.zip/1")],
        [("N1", "a.zip/0"), ("N3", "a.zip/0")],
        [],
    ]
    for rows in arrivals:
        if rows:
            lines = [flight(tail, "60.00", "0.00", "0.00", source=source) for tail, source in rows]
            spark.createDataFrame(lines, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(RAW_SCHEMA).parquet(landing)
        raise_overhaul_alerts(stream, log, out, ckpt, threshold=860)
    got = {r.tail_key: (r.source_file, r.alerted_at, r.known_mrl) for r in spark.read.parquet(out).collect()}
    # Exactly 860 isn't above the threshold.
    assert got == {"N1": ("a.zip/1", datetime(2031, 1, 8), 1290.0), "N3": ("unlisted", None, 1290.0)}
    assert spark.read.parquet(out).count() == 2
