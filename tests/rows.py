"""Small hand-made flight and registry tables with the awkward cases."""

from __future__ import annotations

from hangar.sources.tables import MASTER_COLUMNS, MODEL_COLUMNS, RAW_COLUMNS

RAW_SCHEMA = ", ".join(f"`{c}` string" for c in RAW_COLUMNS)


def flight(tail, air, cancelled, arr, causes=(None,) * 5, date="2031-01-15", carrier="AA",
           origin="DFW", dest="MIA", diverted="0.00", source="a.zip/a.csv"):
    row = dict.fromkeys(RAW_COLUMNS)
    row.update(
        source_file=source, FlightDate=date, Reporting_Airline=carrier,
        DOT_ID_Reporting_Airline="19805", IATA_CODE_Reporting_Airline=carrier,
        Tail_Number=tail, Origin=origin, OriginCityName="Dallas, TX", OriginStateName="Texas",
        Dest=dest, DestCityName="Miami, FL", DestStateName="Florida", AirTime=air,
        Cancelled=cancelled, Diverted=diverted, ArrDelay=arr, Distance="1121.00",
        DepDelay="0.00",
    )
    for name, value in zip(
        ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"), causes
    ):
        row[name] = value
    return tuple(row[c] for c in RAW_COLUMNS)


# Eight flights covering early, late, cancelled, junk, NULL-flag, zero and negative cases.
FLIGHTS = [
    flight("N101AA", "120.00", "0.00", "-5.00"),
    flight("101AA", "60.00", "0.00", "45.00", ("30.00", "0.00", "15.00", "0.00", "0.00")),
    flight(None, None, "1.00", None),
    flight("N202BB", "90.00", "1.00", "10.00"),
    flight("N202BB", "abc", "0.00", "0.00"),
    flight("N303CC", "30.00", None, None),
    flight("N999ZZ", "0.00", "0.00", "15.00", ("1", "2", "3", "4", "5")),
    flight("N999ZZ", "-60.00", "0.00", "1.00", ("-1", "0", "0", "0", "0")),
]


def flights_df(spark, rows=FLIGHTS):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def master_df(spark):
    rows = [
        ("101AA", "0000001 "),
        ("202bb ", "9999999"),
        ("N303CC", None),
        ("404DD", "0000001"),
        (None, "0000001"),
    ]
    full = [(n, None, code) + (None,) * (len(MASTER_COLUMNS) - 3) for n, code in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in MASTER_COLUMNS))


def models_df(spark):
    row = ("0000001", "ACME  ", "A-1", "5", None, None, None, None, "080", None, None)
    return spark.createDataFrame([row], ", ".join(f"{c} string" for c in MODEL_COLUMNS))
