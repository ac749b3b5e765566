"""Routes, mistyped registrations and period estimates against plain Python."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

from hangar.operators.flights import price_flights
from hangar.operators.network import fewest_legs, missing_legs
from hangar.operators.periods import estimate_periods, flying_spells, monthly_summaries
from hangar.operators.registrations import near_misses
from rows import flight, flights_df


def is_route(legs):
    """Whether some order lets each leg start where the one before ended."""

    def goes_on(at, left):
        return not left or any(goes_on(d, left[:k] + left[k + 1 :]) for k, (o, d) in enumerate(left) if o == at)

    return any(goes_on(o, legs) for o, _ in legs)


def fewest_missing(legs):
    airports = sorted({a for leg in legs for a in leg})
    every = list(itertools.product(airports, airports))
    return next(n for n in itertools.count() if any(is_route(legs + list(more)) for more in itertools.combinations_with_replacement(every, n)))


def test_missing_legs(spark):
    pick = random.Random(1)
    # The first four are known cases: none, one, one and two legs missing; the others are made up.
    days = [[("A", "B"), ("B", "C")], [("A", "B"), ("C", "D")], [("A", "B"), ("B", "A"), ("C", "D"), ("D", "C")], [("A", "B"), ("A", "C"), ("A", "D")]]
    days += [[(pick.choice("ABCD"), pick.choice("ABCD")) for _ in range(pick.randint(1, 4))] for _ in range(40)]
    rows = []
    for day, legs in enumerate(days):
        for k, (o, d) in enumerate(legs):
            rows.append(flight(f"N{day}", str(k), "0.00", "0", origin=o, dest=d))
        rows.append(flight(f"N{day}", "1", "1.00", "0", origin="X", dest="Y"))  # cancelled
    rows += rows[:3] + [flight(None, "1", "0", "0", origin="A", dest="B"), flight(None, "1", "0", "0", origin="C", dest="D")]
    found = {r.tail_key: (r.legs, r.missing_legs) for r in missing_legs(price_flights(flights_df(spark, rows).repartition(3))).collect()}
    want = {f"N{day}": (len(legs), fewest_missing(legs)) for day, legs in enumerate(days)}
    assert [want[f"N{k}"][1] for k in range(4)] == [0, 1, 1, 2]
    assert found == {k: v for k, v in want.items() if v[1]}


def test_missing_leg_in_the_middle_of_a_rotation(spark):
    legs = [("A", "B"), ("B", "C"), ("C", "D"), ("D", "A")]
    rows = [flight("N1", str(k), "0", "0", origin=o, dest=d) for k, (o, d) in enumerate(legs) if k != 1]
    row = missing_legs(price_flights(flights_df(spark, rows))).collect()
    assert row == []  # C-D, D-A, A-B is a route without it
    rows.append(flight("N1", "9", "0", "0", origin="B", dest="E"))
    rows.append(flight("N1", "9", "0", "0", origin="C", dest="E"))
    assert [r.missing_legs for r in missing_legs(price_flights(flights_df(spark, rows))).collect()] == [1]


def test_legs_are_told_apart_by_all_columns(spark):
    # Delay causes made up so that their texts are alike when run together.
    causes = [("1", None), (None, "1"), ("1", ""), ("", "1"), ("1,2", "3"), ("1", "2,3"), ("12", "3"), (None, None), ("", ""), ("-", None), ("é", None), ("e\u0301", None)]
    rows = [flight("N1", "1", "0", "0", (*own, None, None, None)) for own in causes]
    found = missing_legs(price_flights(flights_df(spark, rows + rows[::2])))
    assert [(r.tail_key, r.legs, r.missing_legs) for r in found.collect()] == [("N1", len(causes), len(causes) - 1)]


def test_legs_are_moved_without_their_other_columns(spark):
    plan = missing_legs(price_flights(flights_df(spark)))._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().head()
    assert plan.output().size() == 5


def test_fewest_legs_reports_unreachable_airports(spark):
    # A long chain, a shortcut that was never flown and an airport seen only on a diverted flight.
    chain = [flight("N1", "1", "0", "0", origin=f"P{k:02}", dest=f"P{k + 1:02}") for k in range(15)]
    rows = chain + [flight("N1", "1", "1", "0", origin="P00", dest="P15"), flight("N1", "1", None, "0", origin="P03", dest="Q", diverted="1")]
    legs = {(r.Origin, r.Dest): r.legs for r in fewest_legs(price_flights(flights_df(spark, rows))).collect()}
    assert len(legs) == 17 * 16
    assert (legs["P00", "P15"], legs["P00", "P01"], legs["P15", "P00"], legs["P03", "Q"]) == (15, 1, None, None)


def test_near_misses(spark):
    assets = spark.createDataFrame([("N12AB", 3), ("NZZZ", 1), ("NN", 2), ("NÉ1", 1), ("N12AC", 9)], "tail_key string, flights long")
    keys = ["N12B", "NN12AB", "N12AC", "N21AB", "N12ABCD", "N12BA", "N", "NNN", "N1É", "12ABN"]
    found = near_misses(assets, spark.createDataFrame([(k,) for k in keys], "tail_key string")).collect()
    assert sorted((r.tail_key, r.registered_key, r.error, r.flights, r.registered_flown) for r in found if r.registered_key) == [
        ("N12AB", "N12AC", "wrong", 3, True), ("N12AB", "N12B", "extra", 3, False), ("N12AB", "N12BA", "swapped", 3, False),
        ("N12AB", "N21AB", "swapped", 3, False), ("N12AB", "NN12AB", "missing", 3, False), ("NN", "NNN", "missing", 2, False),
        ("NÉ1", "N1É", "swapped", 1, False),
    ]
    assert [tuple(r) for r in found if not r.registered_key] == [("NZZZ", None, None, 1, None)]


def test_spells_part_after_more_than_the_limit(spark):
    rows = [flight("N1", "60", "0", "0", date=f"2031-01-{d:02}") for d in (1, 8, 17, 17)] + [flight("N1", "60", "1", "0", date="2031-01-12")]
    got = [(str(r.first_date), str(r.last_date), r.flights, r.mrl, r.idle_days) for r in flying_spells(price_flights(flights_df(spark, rows))).orderBy("first_date").collect()]
    assert got == [("2031-01-01", "2031-01-08", 2, 860.0, 8), ("2031-01-17", "2031-01-17", 2, 860.0, None)]


def test_period_estimates_stay_within_their_errors(spark):
    pick = random.Random(2)
    rows = []
    for _ in range(6000):
        tail = None if pick.random() < 0.05 else f"N{int(pick.paretovariate(0.6)) % 3000}"
        delay = None if pick.random() < 0.1 else str(int(pick.gauss(5, 40)))
        rows.append(flight(tail, "60", "0", delay, date=f"2031-{pick.choice([1, 2, 5]):02}-10", carrier=pick.choice(["AA", "AA", "BB"])))
    rows.append(flight(None, "60", "1", None, date="2031-04-01", carrier="CC"))
    found = estimate_periods(monthly_summaries(price_flights(flights_df(spark, rows)))).collect()
    names = ("Reporting_Airline", "FlightDate", "Tail_Number", "ArrDelay")
    flown = [tuple(r) for r in flights_df(spark, rows).select(*names).collect()]
    periods = [(a, b) for a in range(1, 6) for b in range(a, 6)]
    tails, delays = defaultdict(set), defaultdict(list)
    for (carrier, date, tail, delay), (a, b) in itertools.product(flown, periods):
        if a <= int(date[5:7]) <= b:
            tails[carrier, a, b] |= {tail} - {None}
            delays[carrier, a, b] += [] if delay is None else [int(delay)]
    assert Counter((r.Reporting_Airline, r.first_month.month, r.last_month.month) for r in found) == Counter(list(tails))
    for r in found:
        key = (r.Reporting_Airline, r.first_month.month, r.last_month.month)
        assert abs(r.approx_aircraft - len(tails[key])) <= 0.05 * len(tails[key]) and r.completed == len(delays[key])
        for value, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            if not delays[key]:
                assert value is None
                continue
            n = len(delays[key])
            assert sum(d <= value for d in delays[key]) >= (q - 0.01) * n and sum(d < value for d in delays[key]) <= (q + 0.01) * n
