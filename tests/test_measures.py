from __future__ import annotations

import datetime as dt
import re

from hangar.operators import assets as A
from hangar.operators import audit as R
from hangar.operators import carriers as C
from hangar.operators import trends as TR
from hangar.operators.flights import price_flights
from hangar.operators.quality import flight_pricing
from rows import RAW_SCHEMA, flight, flights_df, master_df, models_df


def test_flight_prices(spark):
    got = flight_pricing(flights_df(spark)).select("MRL_Liability", "Estimated_Cost").collect()
    assert [(r[0], r[1]) for r in got] == [
        (680.0, 0.0), (430.0, 3375.0), (0.0, 0.0), (0.0, 750.0),
        (0.0, 0.0), (305.0, 0.0), (180.0, 1125.0), (-70.0, 75.0),
    ]


def test_silver_report_and_phantom(spark):
    p = price_flights(flights_df(spark))
    r = C.silver_run_report(p).first()
    assert (r.Total_Rows, r.Unique_Aircraft, r.Total_MRL_Liability, r.Cancelled_Flights) == (8, 5, 1525.0, 2)
    ph = C.phantom_liability(p).first()
    assert ph.phantom_liability == 360.0 and ph.no_airtime_flights == 1


def test_asset_rollup_law_and_threshold_boundary(spark):
    assets = A.asset_rollup(price_flights(flights_df(spark)))
    rows = {r.tail_key: r for r in assets.collect()}
    assert "NUNKNOWN" not in rows
    assert rows["N101AA"].mrl == 1110.0
    for r in rows.values():
        assert abs(r.mrl - (r.air_minutes / 60 * 250 + r.cycles * 180)) < 1e-9
    flag = {r.tail_key: r.at_risk for r in A.classify_risk(assets, 1109).collect()}
    assert flag["N101AA"] is True
    flag = {r.tail_key: r.at_risk for r in A.classify_risk(assets, 1110).collect()}
    assert flag["N101AA"] is False


def test_threshold_sweep_never_rises(spark):
    assets = A.asset_rollup(price_flights(flights_df(spark)))
    sweep = A.threshold_sweep(assets, [0, 100, 300, 1109, 1110, 5000]).orderBy("threshold").collect()
    counts = [r.at_risk for r in sweep]
    assert counts == sorted(counts, reverse=True)
    assert sweep[0].change is None
    assert [r.change for r in sweep[1:]] == [b - a for a, b in zip(counts, counts[1:])]


def test_reconciliation_against_registry(spark):
    p = price_flights(flights_df(spark))
    active = R.active_fleet(p)
    registered = R.registered_fleet(master_df(spark))
    c = R.reconciliation_counts(active, registered).first()
    assert (c.Active_Fleet, c.Registered_Fleet, c.Ghost_Aircraft) == (5, 4, 2)
    ghosts = [r[0] for r in R.ghost_aircraft(active, registered).collect()]
    assert ghosts == ["N999ZZ", "NUNKNOWN"]


def test_aircraft_dimension(spark):
    p = price_flights(flights_df(spark))
    dim = R.aircraft_dimension(R.enrich_registry(master_df(spark), models_df(spark)), R.active_fleet(p))
    rows = {r.n_number: r for r in dim.collect()}
    assert set(rows) == {"N101AA", "N202BB", "N303CC"}
    assert rows["N101AA"].mfr == "ACME  " and rows["N101AA"].no_seats == "080"
    assert rows["N202BB"].mfr is None and rows["N303CC"].model is None


def test_carrier_measures(spark):
    p = price_flights(flights_df(spark))
    otp = C.on_time_performance(p).first()
    # Completed: early, late(45), junk air time (0), zero air (15), negative (1).
    assert (otp.completed, otp.on_time) == (5, 3)
    tdr = C.dispatch_reliability(p).first()
    assert tdr.disrupted == 4  # two cancelled, carrier delay 30 and 1
    ratio = C.controllability_ratio(p).first()
    assert ratio.controllable_cost == 75.0 * 31


def test_critical_assets_exact_quantile(spark):
    p = price_flights(flights_df(spark))
    assets = A.asset_rollup(p)
    got = A.critical_assets(assets, quantile=0.5).collect()
    pdf = assets.toPandas()
    mrl_limit = pdf.mrl.quantile(0.5)
    delay_limit = pdf.delay_minutes.quantile(0.5)
    expected = pdf[(pdf.mrl > mrl_limit) & (pdf.delay_minutes > delay_limit)].tail_key.tolist()
    assert sorted(r.tail_key for r in got) == sorted(expected)
    if got:
        assert abs(got[0].mrl_limit - mrl_limit) < 1e-9


def test_fleet_health_and_target(spark):
    p = price_flights(flights_df(spark))
    assets = A.asset_rollup(p)
    reg = R.registered_fleet(master_df(spark))
    h = A.fleet_health(assets, reg, threshold=500).first()
    assert (h.registered_assets, h.healthy) == (3, 2)
    t = A.health_target_threshold(assets, reg, target=0.5).first()
    # Registered MRLs: 305 (N303CC), 1110 (N101AA... via 101AA), 0 (N202BB).
    assert t.threshold == 305.0 and abs(t.fleet_health - 2 / 3) < 1e-12


def test_empty_registry_gives_null_health(spark):
    p = price_flights(flights_df(spark))
    empty = spark.createDataFrame([], "tail_key string")
    t = A.health_target_threshold(A.asset_rollup(p), empty).first()
    assert t.threshold is None and t.registered_assets == 0


def test_cost_concentration_shares(spark):
    assets = A.asset_rollup(price_flights(flights_df(spark)))
    rows = A.cost_concentration(assets).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    assert abs(rows[-1].cum_cost_share - 1.0) < 1e-12
    assert sum(r.in_top for r in rows) == -(-len(rows) // 5)
    costs = [r.delay_cost for r in rows]
    assert costs == sorted(costs, reverse=True)


def test_delay_decomposition_shares(spark):
    p = price_flights(flights_df(spark))
    rows = {r.delay_type: r for r in C.delay_decomposition(p).collect()}
    # Positive causes: carrier 30 and 1, NAS 15 and 3, weather 2, security 4, late aircraft 5.
    assert (rows["Carrier Delay"].events, rows["Carrier Delay"].minutes) == (2, 31)
    assert rows["NAS Delay"].minutes == 18
    assert abs(sum(r.minute_share for r in rows.values()) - 1.0) < 1e-12


def test_fleet_summary_by_group_adds_up(spark, data_dir):
    import os

    from hangar import jobs

    folder = os.path.join(data_dir, "sf0.001")
    p = jobs.priced(spark, folder)
    reg = jobs.registered_keys(spark, folder)
    whole = C.fleet_summary(p, reg).first()
    per = C.fleet_summary(p, reg, by=("Reporting_Airline",)).collect()
    assert abs(sum(r.Total_MRL for r in per) - whole.Total_MRL) < 1e-6
    assert all(r.Carriers == (0 if r.Reporting_Airline is None else 1) for r in per)
    assert max(r.Registered_Aircraft for r in per) <= whole.Registered_Aircraft


def test_health_target_uses_least_rank(spark):
    # 500 registered aircraft with MRL 1..500: 331/500 equals the target exactly.
    assets = spark.createDataFrame(
        [(f"N{i}", float(i)) for i in range(1, 501)], "tail_key string, mrl double"
    )
    reg = assets.select("tail_key")
    row = A.health_target_threshold(assets, reg).first()
    assert row.threshold == 331.0 and row.registered_assets == 500


def test_controllable_causes_and_grain_are_parameters(spark):
    p = price_flights(flights_df(spark))
    both = C.controllability_ratio(p, controllable=("carrier_delay", "nas_delay")).first()
    assert both.controllable_cost == 75.0 * (31 + 18)
    days = TR.cumulative_liability(p, grain="day").collect()
    months = TR.cumulative_liability(p).collect()
    assert abs(days[-1].cumulative_mrl - months[-1].cumulative_mrl) < 1e-9


def test_options_for_drill_through_burn_rate_and_known_quirks(spark):
    from hangar.functions import standardize_tail

    p = price_flights(flights_df(spark))
    assets = A.asset_rollup(p)
    whole = {r.tail_key: r.variance for r in A.asset_profile(assets).collect()}
    one = A.asset_profile(assets, tails=["N101AA"]).collect()
    assert len(one) == 1 and one[0].variance == whole["N101AA"]
    carrier = A.group_burn_rate(p).first()
    assert abs(carrier.mrl - 1525.0) < 1e-9
    assert [r[0] for r in R.active_fleet(p, drop_unknown=True).collect()].count("NUNKNOWN") == 0
    df = spark.createDataFrame([("n12",)], "t string")
    assert df.select(standardize_tail("t", fold_case=True)).first()[0] == "N12"
    assert df.select(standardize_tail("t")).first()[0] == "Nn12"


def test_monthly_trend_covers_every_year(spark):
    from hangar.operators.trends import asset_month_utilisation, asset_monthly_trend

    rows = [
        flight("N1", "60.00", "0.00", "0.00", date="2030-12-31"),
        flight("N1", "60.00", "0.00", "10.00", date="2031-01-01"),
        flight("N1", "60.00", "1.00", None, date="2031-01-02"),
    ]
    priced = price_flights(flights_df(spark, rows))
    trend = {str(r.month): (r.mrl, r.delay_minutes, r.running_mrl) for r in asset_monthly_trend(priced).collect()}
    assert len(trend) == 24
    assert trend["2030-12-01"] == (430.0, 0, 430.0) and trend["2031-01-01"] == (430.0, 10, 860.0)
    assert trend["2031-12-01"] == (0.0, 0, 860.0)
    used = {str(r.month): (r.flights, r.air_hours, r.days_flown) for r in asset_month_utilisation(priced).collect()}
    assert used == {"2030-12-01": (1, 1.0, 1), "2031-01-01": (2, 1.0, 1)}


def test_overhaul_dates_and_days_left(spark):
    rows = [
        flight("N1", "60", "0", None, date="2031-01-01"), flight("N1", "60", "0", None, date="2031-01-03"),
        flight("N2", "60", "0", None, date="2031-02-20"), flight("N3", "60", "0", None, date="2031-01-02"),
        flight(None, "60", "0", None, date="2031-03-01"),
    ]
    found = {r.tail_key: r for r in TR.overhaul_schedule(price_flights(flights_df(spark, rows)), threshold=500).collect()}
    assert (str(found["N1"].crossed_on), found["N1"].burn_30, found["N1"].days_left) == ("2031-01-03", 0.0, 0.0)
    assert (found["N2"].crossed_on, found["N2"].burn_30, found["N2"].days_left) == (None, 430.0, 30 * 70 / 430)
    assert (found["N3"].crossed_on, found["N3"].burn_30, found["N3"].days_left) == (None, 0.0, None)
    assert len(found) == 3


def test_flights_outside_their_certificates(spark):
    rows = [flight("N1", "60", "0", None, date=f"2031-01-0{k}") for k in (1, 2, 3, 4)]
    rows += [flight("N1", "60", "1", None, date="2031-01-05"), flight("N2", "60", "0", None), flight("N9", "60", "0", None)]
    lines = [("1", "20310102", "20310102 "), ("N1", "20310104", "20310231"), ("2", " ", None)]
    master = spark.createDataFrame(lines, "n_number string, cert_issue_date string, expiration_date string")
    found = {r.tail_key: tuple(r)[1:] for r in R.registration_gaps(price_flights(flights_df(spark, rows)), master).collect()}
    day = lambda k: dt.date(2031, 1, k)
    assert found == {"N1": (4, 2, 860.0, day(1), day(3)), "N2": (1, 0, 0.0, None, None)}


def test_revisions_follow_the_landings(spark):
    rows = [flight("N1", "60", "0", None, source=s) for s in ("b.zip/1", "a.zip/1", "a.zip/2", "c.zip/1")]
    landed = [("a.zip/1", "a.zip", 5), ("a.zip/2", "a.zip", 9), ("b.zip/1", "b.zip", 7)]
    files = spark.createDataFrame(landed, "member_path string, archive string, landed_at long")
    found = TR.liability_revisions(price_flights(flights_df(spark, rows)), files).orderBy("revision").collect()
    assert [(r.archive, r.flights, r.added_mrl, r.known_mrl) for r in found] == [
        ("b.zip", 1, 430.0, 430.0), ("a.zip", 2, 860.0, 1290.0), (None, 1, 430.0, 1720.0)
    ]


def test_utilisation_reads_the_flights_once(spark, scratch):
    from hangar.operators.trends import asset_month_utilisation

    spark.createDataFrame([flight("N1", "60", "0", "5")], RAW_SCHEMA).write.parquet(f"{scratch}/flights")
    used = asset_month_utilisation(price_flights(spark.read.parquet(f"{scratch}/flights")))
    assert "parquet" not in used._jdf.queryExecution().executedPlan().toString()
