"""Runnable jobs: each reads the input tables of a folder and returns a DataFrame.

Every function takes ``(spark, folder)`` where ``folder`` holds the input
tables as ``<name>.parquet`` (``flight_records``, ``aircraft_master``,
``aircraft_models``, ``registry_extract``, ``landing_files``). Parameters
such as thresholds default to the published values. The operators they call
are plain DataFrame functions that can be reused on any table of the same
shape.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangar.functions import strict_date
from hangar.operators import assets as A
from hangar.operators import audit as R
from hangar.operators import carriers as C
from hangar.operators import network as N
from hangar.operators import periods as P
from hangar.operators import quality as Q
from hangar.operators import registrations as G
from hangar.operators import star as S
from hangar.operators import trends as TR
from hangar.operators.flights import price_flights
from hangar.operators.ordering import materialize
from hangar.session import checkpoint_dir
from hangar.sources.tables import RAW_COLUMNS, path_exists, read_table, table_path, write_table

log = logging.getLogger(__name__)


def flights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_records", RAW_COLUMNS)


def priced(spark: SparkSession, folder: str) -> DataFrame:
    return price_flights(flights(spark, folder))


def master(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "aircraft_master")


def models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "aircraft_models")


def assets(spark: SparkSession, folder: str) -> DataFrame:
    return A.asset_rollup(priced(spark, folder))


def registered_keys(spark: SparkSession, folder: str) -> DataFrame:
    return R.registered_fleet(master(spark, folder))


# Per-aircraft risk


def asset_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return assets(spark, folder)


def risk_classification(spark: SparkSession, folder: str) -> DataFrame:
    return A.classify_risk(assets(spark, folder))


def critical_assets(spark: SparkSession, folder: str) -> DataFrame:
    return A.critical_assets(assets(spark, folder))


def approx_kill_zone(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_critical_assets(assets(spark, folder))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return A.threshold_sweep(assets(spark, folder))


def maintenance_priority(spark: SparkSession, folder: str) -> DataFrame:
    return A.maintenance_priority(assets(spark, folder))


def fleet_health(spark: SparkSession, folder: str) -> DataFrame:
    return A.fleet_health(assets(spark, folder), registered_keys(spark, folder))


def health_target_threshold(spark: SparkSession, folder: str) -> DataFrame:
    return A.health_target_threshold(assets(spark, folder), registered_keys(spark, folder))


def cost_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return A.cost_concentration(assets(spark, folder))


def carrier_risk(spark: SparkSession, folder: str) -> DataFrame:
    return A.carrier_risk(priced(spark, folder))


def asset_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.asset_profile(assets(spark, folder))


def asset_delay_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return A.asset_delay_breakdown(priced(spark, folder))


def burn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return A.burn_rate(assets(spark, folder))


# Carrier and fleet measures


def fleet_summary(spark: SparkSession, folder: str) -> DataFrame:
    return C.fleet_summary(priced(spark, folder), registered_keys(spark, folder))


def on_time_performance(spark: SparkSession, folder: str) -> DataFrame:
    return C.on_time_performance(priced(spark, folder))


def dispatch_reliability(spark: SparkSession, folder: str) -> DataFrame:
    return C.dispatch_reliability(priced(spark, folder))


def avg_technical_delay(spark: SparkSession, folder: str) -> DataFrame:
    return C.avg_technical_delay(priced(spark, folder))


def controllability_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return C.controllability_ratio(priced(spark, folder))


def delay_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    return C.delay_decomposition(priced(spark, folder), by=("Reporting_Airline",))


def carrier_delay_cost(spark: SparkSession, folder: str) -> DataFrame:
    return C.carrier_delay_cost(priced(spark, folder))


def liability_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return C.liability_by_state(priced(spark, folder))


def phantom_liability(spark: SparkSession, folder: str) -> DataFrame:
    return C.phantom_liability(priced(spark, folder))


def carrier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return C.carrier_scorecard(priced(spark, folder))


def executive_overview(spark: SparkSession, folder: str) -> DataFrame:
    return C.executive_overview(priced(spark, folder), registered_keys(spark, folder))


def approx_monthly_fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_monthly_fleet_size(priced(spark, folder))


def approx_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return C.approx_delay_percentiles(priced(spark, folder))


def silver_run_report(spark: SparkSession, folder: str) -> DataFrame:
    return C.silver_run_report(priced(spark, folder))


def liability_by_model(spark: SparkSession, folder: str) -> DataFrame:
    rollup = materialize(assets(spark, folder))
    dim = R.aircraft_dimension(
        R.enrich_registry(master(spark, folder), models(spark, folder)), R.active_fleet(rollup)
    )
    return R.liability_by_model(rollup, dim)


# Time


def asset_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return TR.asset_monthly_trend(priced(spark, folder))


def asset_month_utilisation(spark: SparkSession, folder: str) -> DataFrame:
    return TR.asset_month_utilisation(priced(spark, folder))


def fleet_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The headline totals per carrier and month, which the dashboard's slicers show."""
    monthly = priced(spark, folder).withColumn("month", F.trunc(strict_date("FlightDate"), "month"))
    return C.fleet_summary(monthly, registered_keys(spark, folder), by=("Reporting_Airline", "month")).drop("Carriers").select(
        "Reporting_Airline", "month", "Total_MRL", "Total_Delay_Cost", "Registered_Aircraft", "Airports"
    )


def cumulative_liability(spark: SparkSession, folder: str) -> DataFrame:
    return TR.cumulative_liability(priced(spark, folder))


def months_to_inflection(spark: SparkSession, folder: str) -> DataFrame:
    return TR.months_to_inflection(priced(spark, folder))


def reserve_exhaustion_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return TR.reserve_exhaustion_forecast(priced(spark, folder))


def overhaul_schedule(spark: SparkSession, folder: str) -> DataFrame:
    return TR.overhaul_schedule(priced(spark, folder))


def liability_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    return TR.liability_revisions(priced(spark, folder), read_table(spark, folder, "landing_files"))


def flying_spells(spark: SparkSession, folder: str) -> DataFrame:
    return P.flying_spells(priced(spark, folder))


def liability_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return P.liability_subtotals(priced(spark, folder))


def period_fleet_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Aircraft and delay percentiles of every run of months, answered from one written summary per month."""
    summaries = f"{checkpoint_dir(spark)}/monthly-summaries-{uuid.uuid4().hex}"
    write_table(P.monthly_summaries(priced(spark, folder)), summaries)
    return P.estimate_periods(spark.read.parquet(summaries))


# Route network


def missing_legs(spark: SparkSession, folder: str) -> DataFrame:
    return N.missing_legs(priced(spark, folder))


def fewest_legs(spark: SparkSession, folder: str) -> DataFrame:
    return N.fewest_legs(priced(spark, folder))


def station_delay_index(spark: SparkSession, folder: str) -> DataFrame:
    return N.station_delay_index(priced(spark, folder))


# Registry reconciliation


def near_miss_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return G.near_misses(materialize(assets(spark, folder)), registered_keys(spark, folder))


def registry_status_on_flight_day(spark: SparkSession, folder: str) -> DataFrame:
    return G.status_on_flight_day(priced(spark, folder), read_table(spark, folder, "registry_extract"))


def registry_source_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return G.compare_registries(
        R.enrich_registry(master(spark, folder), models(spark, folder)), read_table(spark, folder, "registry_extract")
    )


def fleet_key_sets(spark: SparkSession, folder: str) -> DataFrame:
    return R.fleet_key_sets(R.active_fleet(priced(spark, folder)), registered_keys(spark, folder))


def ghost_aircraft_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.ghost_aircraft(R.active_fleet(priced(spark, folder)), registered_keys(spark, folder))


def reconciliation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.reconciliation_counts(
        R.active_fleet(priced(spark, folder)), registered_keys(spark, folder)
    )


def aircraft_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return R.aircraft_dimension(
        R.enrich_registry(master(spark, folder), models(spark, folder)),
        R.active_fleet(priced(spark, folder)),
    )


def active_registry_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Flown rows of the Parquet registry; none, with a log entry, where there is no such registry."""
    path = table_path(folder, "registry_extract")
    if not path_exists(spark, path):
        log.warning("active_registry_extract skipped: no registry at %s", path)
        return spark.createDataFrame([], "Tail_Number string")
    return R.active_registry(spark.read.parquet(path), priced(spark, folder))


def reconciliation_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return R.reconciliation_funnel(flights(spark, folder), registered_keys(spark, folder))


def ghost_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return R.ghost_exposure(priced(spark, folder), registered_keys(spark, folder))


def ghost_flights_by_carrier(spark: SparkSession, folder: str) -> DataFrame:
    return R.ghost_flights_by_carrier(priced(spark, folder), registered_keys(spark, folder))


def registration_gap_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return R.registration_gaps(priced(spark, folder), master(spark, folder))


def registry_key_normalization(spark: SparkSession, folder: str) -> DataFrame:
    return R.registry_key_normalization(master(spark, folder))


def registry_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return R.registry_duplicate_audit(master(spark, folder), models(spark, folder))


# Star schema


def silver_flights(spark: SparkSession, folder: str) -> DataFrame:
    return S.silver_flights(flights(spark, folder))


def flight_id_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return S.assign_flight_ids(flights(spark, folder))


def flight_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.flight_fact(S.silver_flights(flights(spark, folder)))


def delay_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    return S.delay_fact(S.silver_flights(flights(spark, folder)))


def airline_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return S.airline_dimension(flights(spark, folder))


def airport_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return S.airport_dimension(flights(spark, folder))


def star_view(spark: SparkSession, folder: str) -> DataFrame:
    raw = materialize(S.assign_flight_ids(flights(spark, folder)))
    silver = S.clean_flights(raw)
    active = R.active_fleet(price_flights(raw))
    aircraft = R.keyed_registry(R.enrich_registry(master(spark, folder), models(spark, folder)))
    ghosts = R.ghost_aircraft(active, registered_keys(spark, folder))
    return S.star_view(
        S.flight_fact(silver),
        S.airline_dimension(raw),
        S.airport_dimension(raw),
        aircraft,
        ghosts,
    )


def star_link_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each link of the published star schema, checked for lost and multiplied rows."""
    raw = materialize(S.assign_flight_ids(flights(spark, folder)))
    silver = S.clean_flights(raw)
    fact = S.flight_fact(silver)
    active = materialize(R.active_fleet(price_flights(raw)))
    aircraft = R.aircraft_dimension(R.enrich_registry(master(spark, folder), models(spark, folder)), active)
    ghosts = R.ghost_aircraft(active, registered_keys(spark, folder))
    airports = S.airport_dimension(raw)
    fleet = aircraft.select(F.col("n_number").alias("tail")).unionByName(ghosts.select(F.col("Ghost_Tail_Number").alias("tail")))
    return S.check_links(
        {
            "airline": (fact, "Reporting_Airline", S.airline_dimension(raw), "Reporting_Airline"),
            "origin": (fact, "Origin", airports, "AirportCode"),
            "destination": (fact, "Dest", airports, "AirportCode"),
            "aircraft": (fact, "Tail_Number", aircraft, "n_number"),
            "ghost": (fact, "Tail_Number", ghosts, "Ghost_Tail_Number"),
            "fleet": (fact, "Tail_Number", fleet, "tail"),
            "delay": (S.delay_fact(silver), "Flight_ID", fact, "Flight_ID"),
        }
    )


# Data quality


def lenient_integer_parse(spark: SparkSession, folder: str) -> DataFrame:
    return Q.lenient_integer_parse(flights(spark, folder))


def flight_date_check(spark: SparkSession, folder: str) -> DataFrame:
    return Q.flight_date_check(flights(spark, folder))


def tail_standardization(spark: SparkSession, folder: str) -> DataFrame:
    return Q.tail_standardization(flights(spark, folder))


def flight_pricing(spark: SparkSession, folder: str) -> DataFrame:
    return Q.flight_pricing(flights(spark, folder))


def late_report_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.late_report_audit(flights(spark, folder))


def repeated_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_line_audit(flights(spark, folder))


def raw_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.raw_field_profile(flights(spark, folder))


def flight_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return Q.quarantine(flights(spark, folder))[1]


def airport_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.airport_label_conflicts(flights(spark, folder))


def airline_code_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.airline_code_conflicts(flights(spark, folder))
