"""Reference SQL (DuckDB dialect) stating what each measure returns.

Each constant is a plain-SQL restatement of one measure over the input
tables registered as views under their names (``flight_records``,
``aircraft_master``, ``aircraft_models``, ``registry_extract``,
``landing_files``). The tests run them on DuckDB and compare with the Spark
operators. They are written for clarity, row by row, not for scale.
"""

from __future__ import annotations


def _int(c: str) -> str:
    """Lenient integer: trimmed text through a decimal, rounded half away from zero."""
    return f"TRY_CAST(ROUND(TRY_CAST(TRIM({c}, ' ') AS DECIMAL(38,18)), 0) AS INTEGER)"


def _tail(c: str) -> str:
    t = f"TRIM({c}, ' ')"
    return (
        f"(CASE WHEN {c} IS NULL OR {t} = '' THEN 'UNKNOWN' "
        f"WHEN starts_with({t}, 'N') THEN {t} ELSE 'N' || {t} END)"
    )


_WS = r"[\s\pZ\x{85}\x{1C}-\x{1F}]"


def _key(c: str) -> str:
    s = f"upper(regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g'))"
    return f"(CASE WHEN {s} IS NULL THEN NULL WHEN starts_with({s}, 'N') THEN {s} ELSE 'N' || {s} END)"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


MEASURES = (
    "AirTime",
    "Cancelled",
    "Distance",
    "DepDelay",
    "Diverted",
    "ArrDelay",
    "CarrierDelay",
    "WeatherDelay",
    "NASDelay",
    "SecurityDelay",
    "LateAircraftDelay",
)

RAW = (
    "source_file, FlightDate, Reporting_Airline, DOT_ID_Reporting_Airline, "
    "IATA_CODE_Reporting_Airline, Tail_Number, Flight_Number_Reporting_Airline, Origin, "
    "OriginCityName, OriginStateName, Dest, DestCityName, DestStateName, DepDelay, ArrDelay, "
    "Cancelled, Diverted, AirTime, Distance, CarrierDelay, WeatherDelay, NASDelay, "
    "SecurityDelay, LateAircraftDelay"
)

# Priced flights: every raw row with its parsed integers, tail, key and prices.
PRICED = f"""
p0 AS (
  SELECT *,
    {_int('AirTime')} AS air, {_int('Cancelled')} AS canc, {_int('Diverted')} AS div,
    {_int('ArrDelay')} AS arr, {_int('CarrierDelay')} AS cd, {_int('WeatherDelay')} AS wd,
    {_int('NASDelay')} AS nd, {_int('SecurityDelay')} AS sd, {_int('LateAircraftDelay')} AS ld,
    {_tail('Tail_Number')} AS tail
  FROM flight_records),
p AS (
  SELECT *, {_key('tail')} AS tail_key,
    (canc IS DISTINCT FROM 1 AND air IS NOT NULL) AS accruing,
    CASE WHEN canc = 1 OR air IS NULL THEN 0.0 ELSE air / 60 * 250 + 180 END AS mrl_row,
    CASE WHEN arr > 0 THEN arr ELSE 0 END AS dmin,
    CASE WHEN arr > 0 THEN 75.0 * arr ELSE 0.0 END AS cost_row,
    coalesce(canc = 1, false) AS is_canc,
    (NOT coalesce(canc = 1, false) AND NOT coalesce(div = 1, false) AND arr IS NOT NULL) AS completed
  FROM p0)"""

REGISTERED = f"""
reg AS (SELECT DISTINCT {_key('n_number')} AS tail_key FROM aircraft_master
        WHERE {_key('n_number')} IS NOT NULL)"""

ASSETS = f"""
{PRICED},
assets AS (
  SELECT tail_key, count(*)::BIGINT AS flights,
    count(*) FILTER (WHERE accruing)::BIGINT AS cycles,
    coalesce(sum(air) FILTER (WHERE accruing), 0)::BIGINT AS air_minutes,
    sum(mrl_row) AS mrl,
    sum(dmin)::BIGINT AS delay_minutes,
    75.0 * sum(dmin) AS delay_cost
  FROM p WHERE tail_key <> 'NUNKNOWN' GROUP BY tail_key)"""

ASSET_ROLLUP = f"WITH {ASSETS} SELECT * FROM assets"

RISK_CLASSIFICATION = f"""WITH {ASSETS}
SELECT tail_key, mrl, mrl > 900000 AS at_risk,
  CASE WHEN mrl > 900000 THEN '#D92525' ELSE '#114477' END AS color,
  CASE WHEN mrl > 900000 THEN 'OVERHAUL REQUIRED' ELSE 'OPERATIONAL' END AS status
FROM assets"""

CRITICAL_ASSETS = f"""WITH {ASSETS},
lim AS (SELECT quantile_cont(mrl, 0.99) AS mrl_limit,
               quantile_cont(delay_minutes, 0.99)::DOUBLE AS delay_limit FROM assets)
SELECT tail_key, mrl, delay_minutes, mrl_limit, delay_limit
FROM assets, lim WHERE mrl > mrl_limit AND delay_minutes > delay_limit"""

THRESHOLD_SWEEP = f"""WITH {ASSETS},
t AS (SELECT * FROM (VALUES (600000.0), (700000.0), (800000.0), (900000.0), (1000000.0)) v(threshold)),
c AS (SELECT t.threshold::DOUBLE AS threshold,
        count(a.tail_key)::BIGINT AS at_risk, coalesce(sum(a.mrl), 0.0) AS at_risk_mrl
      FROM t LEFT JOIN assets a ON a.mrl > t.threshold GROUP BY t.threshold)
SELECT threshold, at_risk, at_risk_mrl,
  at_risk - lag(at_risk) OVER (ORDER BY threshold) AS change FROM c"""

MAINTENANCE_PRIORITY = f"""WITH {ASSETS}
SELECT (row_number() OVER (ORDER BY mrl DESC, tail_key))::INTEGER AS priority,
  tail_key, mrl, 'OVERHAUL REQUIRED' AS status
FROM assets WHERE mrl > 900000"""

FLEET_HEALTH = f"""WITH {ASSETS}, {REGISTERED},
r AS (SELECT a.* FROM assets a WHERE a.tail_key IN (SELECT tail_key FROM reg))
SELECT count(*)::BIGINT AS registered_assets,
  count(*) FILTER (WHERE mrl <= 900000)::BIGINT AS healthy,
  CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE mrl <= 900000))::DOUBLE / count(*) END AS fleet_health
FROM r"""

HEALTH_TARGET_THRESHOLD = f"""WITH {ASSETS}, {REGISTERED},
r AS (SELECT a.mrl FROM assets a WHERE a.tail_key IN (SELECT tail_key FROM reg)),
h AS (SELECT mrl, (SELECT count(*) FROM r r2 WHERE r2.mrl <= r.mrl)::DOUBLE
                  / (SELECT count(*) FROM r) AS health FROM r),
best AS (SELECT min(mrl) AS threshold FROM h WHERE health >= 0.662)
SELECT best.threshold,
  (SELECT max(health) FROM h WHERE h.mrl = best.threshold) AS fleet_health,
  (SELECT count(*) FROM r)::BIGINT AS registered_assets
FROM best"""

COST_CONCENTRATION = f"""WITH {ASSETS},
o AS (SELECT tail_key, delay_cost,
        row_number() OVER (ORDER BY delay_cost DESC, tail_key) AS position,
        sum(delay_cost) OVER (ORDER BY delay_cost DESC, tail_key ROWS UNBOUNDED PRECEDING) AS run,
        count(*) OVER () AS n, sum(delay_cost) OVER () AS total
      FROM assets)
SELECT tail_key, delay_cost, position::INTEGER AS position, position / n AS cum_fleet_share,
  CASE WHEN total <> 0 THEN run / total END AS cum_cost_share,
  position <= ceil(0.2 * n) AS in_top
FROM o"""

CARRIER_RISK = f"""WITH {ASSETS},
pairs AS (SELECT DISTINCT Reporting_Airline, tail_key FROM p WHERE tail_key <> 'NUNKNOWN')
SELECT pairs.Reporting_Airline, count(*)::BIGINT AS aircraft,
  count(*) FILTER (WHERE a.mrl > 900000)::BIGINT AS at_risk,
  (count(*) FILTER (WHERE a.mrl > 900000))::DOUBLE / count(*) AS at_risk_share
FROM pairs JOIN assets a USING (tail_key) GROUP BY pairs.Reporting_Airline"""

ASSET_PROFILE = f"""WITH {ASSETS}, m AS (SELECT avg(mrl) AS mean FROM assets)
SELECT tail_key, mrl, 900000 - mrl AS remaining_budget, mrl - mean AS variance,
  CASE WHEN mean <> 0 THEN (mrl - mean) / mean END AS variance_pct,
  CASE WHEN mrl > 900000 THEN 'OVERHAUL REQUIRED' ELSE 'OPERATIONAL' END AS status
FROM assets, m"""

ASSET_DELAY_BREAKDOWN = f"""WITH {PRICED}
SELECT tail_key, sum(mrl_row) AS mrl, sum(dmin)::BIGINT AS delay_minutes,
  coalesce(sum(cd) FILTER (WHERE cd > 0), 0)::BIGINT AS carrier,
  coalesce(sum(wd) FILTER (WHERE wd > 0), 0)::BIGINT AS weather,
  coalesce(sum(nd) FILTER (WHERE nd > 0), 0)::BIGINT AS nas,
  coalesce(sum(sd) FILTER (WHERE sd > 0), 0)::BIGINT AS security,
  coalesce(sum(ld) FILTER (WHERE ld > 0), 0)::BIGINT AS late_aircraft
FROM p WHERE tail_key <> 'NUNKNOWN' GROUP BY tail_key"""

BURN_RATE = f"""WITH {ASSETS}
SELECT tail_key, mrl, air_minutes / 60.0 AS air_hours,
  CASE WHEN air_minutes <> 0 THEN mrl / (air_minutes / 60.0) END AS burn_rate
FROM assets"""

GHOST_AIRCRAFT_AUDIT = f"""WITH {PRICED}, {REGISTERED}
SELECT DISTINCT tail_key AS Ghost_Tail_Number FROM p
WHERE tail_key IS NOT NULL AND tail_key NOT IN (SELECT tail_key FROM reg)
ORDER BY 1"""

RECONCILIATION_COUNTS = f"""WITH {PRICED}, {REGISTERED},
act AS (SELECT DISTINCT tail_key FROM p WHERE tail_key IS NOT NULL)
SELECT (SELECT count(*) FROM act)::BIGINT AS Active_Fleet,
  (SELECT count(*) FROM reg)::BIGINT AS Registered_Fleet,
  (SELECT count(*) FROM act WHERE tail_key NOT IN (SELECT tail_key FROM reg))::BIGINT AS Ghost_Aircraft"""

FLEET_KEY_SETS = f"""WITH {PRICED}, {REGISTERED}
SELECT DISTINCT 'active' AS fleet, tail_key FROM p WHERE tail_key IS NOT NULL
UNION ALL SELECT 'registered', tail_key FROM reg"""

ENRICHED = f"""
enr AS (
  SELECT m.n_number, m.serial_number, m.mfr_mdl_code, m.eng_mfr_mdl, m.year_mfr,
    m.type_registrant, m.name, m.city, m.state, m.status_code, m.cert_issue_date,
    m.last_action_date, m.expiration_date, m.type_aircraft, m.type_engine, m.mode_s_code_hex,
    c.code, c.mfr, c.model, c.type_acft, c.type_eng, c.ac_cat, c.build_cert_ind, c.no_eng,
    c.no_seats, c.ac_weight, c.speed
  FROM aircraft_master m LEFT JOIN aircraft_models c
    ON {_strip('m.mfr_mdl_code')} = {_strip('c.code')})"""

AIRCRAFT_DIMENSION = f"""WITH {PRICED}, {ENRICHED},
act AS (SELECT DISTINCT tail_key FROM p WHERE tail_key IS NOT NULL)
SELECT {_key('n_number')} AS n_number, mfr, model, year_mfr, type_acft, no_seats
FROM enr WHERE {_key('n_number')} IN (SELECT tail_key FROM act)"""

REGISTRY_FILE_LOAD = f"WITH {ENRICHED} SELECT * FROM enr"

ACTIVE_REGISTRY_EXTRACT = f"""WITH {PRICED}
SELECT * FROM registry_extract WHERE Tail_Number IN (SELECT tail FROM p)"""

SILVER_RUN_REPORT = f"""WITH {PRICED}
SELECT count(*)::BIGINT AS Total_Rows, count(DISTINCT tail)::BIGINT AS Unique_Aircraft,
  sum(mrl_row) AS Total_MRL_Liability, count(*) FILTER (WHERE is_canc)::BIGINT AS Cancelled_Flights
FROM p"""

_FLEET_COUNTS = f"""
regflown AS (SELECT count(DISTINCT tail_key)::BIGINT AS n FROM p WHERE tail_key IN (SELECT tail_key FROM reg)),
carriers AS (SELECT count(DISTINCT Reporting_Airline)::BIGINT AS n FROM p),
airports AS (SELECT count(DISTINCT code)::BIGINT AS n FROM
  (SELECT Origin AS code FROM p UNION ALL SELECT Dest FROM p) WHERE code IS NOT NULL)"""

FLEET_SUMMARY = f"""WITH {PRICED}, {REGISTERED}, {_FLEET_COUNTS}
SELECT (SELECT sum(mrl_row) FROM p) AS Total_MRL, (SELECT sum(cost_row) FROM p) AS Total_Delay_Cost,
  (SELECT n FROM regflown) AS Registered_Aircraft, (SELECT n FROM carriers) AS Carriers,
  (SELECT n FROM airports) AS Airports"""

ON_TIME_PERFORMANCE = f"""WITH {PRICED}
SELECT Reporting_Airline, count(*) FILTER (WHERE completed)::BIGINT AS completed,
  count(*) FILTER (WHERE completed AND arr < 15)::BIGINT AS on_time,
  CASE WHEN count(*) FILTER (WHERE completed) > 0 THEN
    (count(*) FILTER (WHERE completed AND arr < 15))::DOUBLE / count(*) FILTER (WHERE completed) END AS otp
FROM p GROUP BY Reporting_Airline"""

DISPATCH_RELIABILITY = f"""WITH {PRICED}
SELECT Reporting_Airline, count(*)::BIGINT AS flights,
  count(*) FILTER (WHERE is_canc OR cd > 0)::BIGINT AS disrupted,
  1 - (count(*) FILTER (WHERE is_canc OR cd > 0))::DOUBLE / count(*) AS tdr
FROM p GROUP BY Reporting_Airline"""

AVG_TECHNICAL_DELAY = f"""WITH {PRICED}
SELECT Reporting_Airline, count(*)::BIGINT AS events, sum(cd)::BIGINT AS minutes,
  sum(cd)::DOUBLE / count(*) AS avg_minutes
FROM p WHERE cd > 0 GROUP BY Reporting_Airline"""

CONTROLLABILITY_RATIO = f"""WITH {PRICED},
s AS (SELECT Reporting_Airline,
  coalesce(sum(cd) FILTER (WHERE cd > 0), 0) AS c,
  coalesce(sum(wd) FILTER (WHERE wd > 0), 0) + coalesce(sum(nd) FILTER (WHERE nd > 0), 0)
    + coalesce(sum(sd) FILTER (WHERE sd > 0), 0) AS e,
  coalesce(sum(ld) FILTER (WHERE ld > 0), 0) AS l
  FROM p GROUP BY Reporting_Airline)
SELECT Reporting_Airline, 75.0 * c AS controllable_cost, 75.0 * e AS external_cost,
  75.0 * l AS late_aircraft_cost, CASE WHEN c + e + l <> 0 THEN c::DOUBLE / (c + e + l) END AS ratio
FROM s"""

CARRIER_DELAY_COST = f"""WITH {PRICED},
s AS (SELECT Reporting_Airline, sum(cost_row) AS delay_cost FROM p GROUP BY Reporting_Airline)
SELECT Reporting_Airline, delay_cost,
  CASE WHEN sum(delay_cost) OVER () <> 0 THEN delay_cost / sum(delay_cost) OVER () END AS share,
  (rank() OVER (ORDER BY delay_cost DESC))::INTEGER AS cost_rank
FROM s"""

LIABILITY_BY_STATE = f"""WITH {PRICED},
st AS (SELECT code, min(state) AS state FROM
  (SELECT Origin AS code, OriginStateName AS state FROM p
   UNION ALL SELECT Dest, DestStateName FROM p) WHERE state IS NOT NULL GROUP BY code),
s AS (SELECT st.state, sum(mrl_row) AS mrl, count(*)::BIGINT AS flights
      FROM p LEFT JOIN st ON p.Origin = st.code GROUP BY st.state)
SELECT state, mrl, flights, mrl / flights AS mrl_per_flight,
  CASE WHEN sum(mrl) OVER () <> 0 THEN mrl / sum(mrl) OVER () END AS mrl_share,
  flights / sum(flights) OVER () AS flight_share
FROM s"""

PHANTOM_LIABILITY = f"""WITH {PRICED}
SELECT Reporting_Airline, count(*) FILTER (WHERE is_canc)::BIGINT AS cancelled_flights,
  180.0 * count(*) FILTER (WHERE is_canc) AS phantom_liability,
  count(*) FILTER (WHERE NOT is_canc AND air IS NULL)::BIGINT AS no_airtime_flights,
  180.0 * count(*) FILTER (WHERE NOT is_canc AND air IS NULL) AS no_airtime_liability
FROM p GROUP BY Reporting_Airline"""

CARRIER_SCORECARD = f"""WITH {ASSETS},
pairs AS (SELECT DISTINCT Reporting_Airline, tail_key FROM p WHERE tail_key <> 'NUNKNOWN'),
risk AS (SELECT pairs.Reporting_Airline, count(*) FILTER (WHERE a.mrl > 900000) AS r
         FROM pairs JOIN assets a USING (tail_key) GROUP BY pairs.Reporting_Airline)
SELECT p.Reporting_Airline, count(*)::BIGINT AS flights, sum(mrl_row) AS mrl,
  sum(cost_row) AS delay_cost,
  CASE WHEN count(*) FILTER (WHERE completed) > 0 THEN
    (count(*) FILTER (WHERE completed AND arr < 15))::DOUBLE / count(*) FILTER (WHERE completed) END AS otp,
  1 - (count(*) FILTER (WHERE is_canc OR cd > 0))::DOUBLE / count(*) AS tdr,
  coalesce(max(risk.r), 0)::BIGINT AS at_risk_aircraft
FROM p LEFT JOIN risk ON p.Reporting_Airline IS NOT DISTINCT FROM risk.Reporting_Airline
GROUP BY p.Reporting_Airline"""

EXECUTIVE_OVERVIEW = f"""WITH {ASSETS}, {REGISTERED}, {_FLEET_COUNTS},
ghosts AS (SELECT count(DISTINCT tail_key) AS n FROM p
           WHERE tail_key IS NOT NULL AND tail_key NOT IN (SELECT tail_key FROM reg)),
t AS (SELECT sum(mrl_row) AS total_mrl, sum(cost_row) AS total_delay_cost, count(*) AS n,
  count(*) FILTER (WHERE is_canc) AS canc, count(*) FILTER (WHERE is_canc OR cd > 0) AS dis,
  count(*) FILTER (WHERE completed) AS comp, count(*) FILTER (WHERE completed AND arr < 15) AS ot,
  coalesce(sum(cd) FILTER (WHERE cd > 0), 0) AS cmin, count(*) FILTER (WHERE cd > 0) AS cev,
  coalesce(sum(cd) FILTER (WHERE cd > 0), 0) + coalesce(sum(wd) FILTER (WHERE wd > 0), 0)
   + coalesce(sum(nd) FILTER (WHERE nd > 0), 0) + coalesce(sum(sd) FILTER (WHERE sd > 0), 0)
   + coalesce(sum(ld) FILTER (WHERE ld > 0), 0) AS allmin
  FROM p)
SELECT total_mrl, total_delay_cost, (SELECT n FROM regflown) AS registered_aircraft,
  (SELECT n FROM carriers) AS carriers, (SELECT n FROM airports) AS airports,
  (SELECT count(*) FROM assets WHERE mrl > 900000)::BIGINT AS at_risk,
  (SELECT n FROM ghosts)::BIGINT AS ghosts, 180.0 * canc AS phantom_liability,
  CASE WHEN n > 0 THEN 1 - dis::DOUBLE / n END AS tdr,
  CASE WHEN comp > 0 THEN ot::DOUBLE / comp END AS otp,
  CASE WHEN allmin <> 0 THEN cmin::DOUBLE / allmin END AS carrier_share,
  CASE WHEN cev > 0 THEN cmin::DOUBLE / cev END AS avg_technical_delay
FROM t"""

LIABILITY_BY_MODEL = f"""WITH {ASSETS}, {ENRICHED},
act AS (SELECT DISTINCT tail_key FROM p WHERE tail_key IS NOT NULL),
dim AS (SELECT {_key('n_number')} AS n_number, mfr, model, year_mfr, type_acft, no_seats
        FROM enr WHERE {_key('n_number')} IN (SELECT tail_key FROM act)),
least AS (SELECT n_number, trim(mfr, ' ') AS mfr, trim(model, ' ') AS model FROM (
  SELECT *, row_number() OVER (PARTITION BY n_number ORDER BY mfr ASC NULLS LAST,
    model ASC NULLS LAST, year_mfr ASC NULLS LAST, type_acft ASC NULLS LAST,
    no_seats ASC NULLS LAST) AS rn FROM dim) WHERE rn = 1)
SELECT least.mfr, least.model, count(*)::BIGINT AS assets, sum(a.mrl) AS mrl,
  count(*) FILTER (WHERE a.mrl > 900000)::BIGINT AS at_risk
FROM assets a LEFT JOIN least ON a.tail_key = least.n_number
GROUP BY least.mfr, least.model"""

GHOST_EXPOSURE = f"""WITH {ASSETS}, {REGISTERED}
SELECT tail_key, flights, cycles, air_minutes, mrl, delay_minutes FROM assets
WHERE tail_key NOT IN (SELECT tail_key FROM reg)"""

GHOST_FLIGHTS_BY_CARRIER = f"""WITH {PRICED}, {REGISTERED},
g AS (SELECT DISTINCT tail_key FROM p WHERE tail_key IS NOT NULL AND tail_key NOT IN (SELECT tail_key FROM reg))
SELECT Reporting_Airline, count(DISTINCT tail_key)::BIGINT AS ghost_aircraft,
  count(*)::BIGINT AS ghost_flights, sum(mrl_row) AS ghost_mrl
FROM p WHERE tail_key IN (SELECT tail_key FROM g) GROUP BY Reporting_Airline"""

RECONCILIATION_FUNNEL = f"""WITH {REGISTERED},
raw AS (SELECT DISTINCT Tail_Number FROM flight_records
        WHERE Tail_Number IS NOT NULL AND {_strip('Tail_Number')} <> ''),
un AS (SELECT Tail_Number FROM raw WHERE Tail_Number NOT IN (SELECT tail_key FROM reg))
SELECT (SELECT count(*) FROM raw)::BIGINT AS raw_tails, (SELECT count(*) FROM un)::BIGINT AS raw_unmatched,
  (SELECT count(*) FROM un WHERE {_key('Tail_Number')} IN (SELECT tail_key FROM reg))::BIGINT AS resolved,
  (SELECT count(*) FROM un WHERE {_key('Tail_Number')} NOT IN (SELECT tail_key FROM reg))::BIGINT AS confirmed"""

REGISTRY_KEY_NORMALIZATION = f"""
SELECT n_number AS raw, {_key('n_number')} AS reg_key, count(*)::BIGINT AS lines
FROM aircraft_master GROUP BY n_number"""

REGISTRY_DUPLICATE_AUDIT = f"""
SELECT 'registry' AS source, key, count(*)::BIGINT AS lines, count(DISTINCT line)::BIGINT AS distinct_lines
FROM (SELECT {_key('n_number')} AS key, to_json(m) AS line FROM aircraft_master m)
WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2
UNION ALL
SELECT 'model', key, count(*)::BIGINT, count(DISTINCT line)::BIGINT
FROM (SELECT {_strip('code')} AS key, to_json(c) AS line FROM aircraft_models c)
WHERE key IS NOT NULL GROUP BY key HAVING count(*) >= 2"""

LENIENT_INTEGER_PARSE = "\nUNION\n".join(
    f"SELECT '{c}' AS column, {c} AS raw, {_int(c)} AS value FROM flight_records"
    for c in MEASURES
)

RAW_FIELD_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')::BIGINT AS blanks,
  count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') <> '' AND {_int(c)} IS NULL)::BIGINT AS unparseable,
  count(*) FILTER (WHERE TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18)) IS NOT NULL
    AND TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18)) <> floor(TRY_CAST(trim({c}, ' ') AS DECIMAL(38,18))))::BIGINT AS fractional
FROM flight_records"""
    for c in MEASURES
)

_DATE = "TRY_CAST(FlightDate AS DATE)"

FLIGHT_DATE_CHECK = f"""
SELECT count(*)::BIGINT AS rows, min({_DATE}) AS first_date, max({_DATE}) AS last_date,
  count(DISTINCT {_DATE})::BIGINT AS distinct_dates FROM flight_records"""

TAIL_STANDARDIZATION = f"""
SELECT Tail_Number AS raw, {_tail('Tail_Number')} AS fact_tail,
  {_key(_tail('Tail_Number'))} AS audit_key, {_key('Tail_Number')} AS raw_key
FROM (SELECT DISTINCT Tail_Number FROM flight_records)"""

FLIGHT_PRICING = f"""WITH {PRICED}
SELECT source_file, FlightDate, Tail_Number, AirTime, Cancelled, ArrDelay,
  mrl_row AS MRL_Liability, cost_row AS Estimated_Cost FROM p"""

LATE_REPORT_AUDIT = f"""
WITH d AS (SELECT source_file, {_DATE} AS d FROM flight_records),
m AS (SELECT source_file, date_trunc('month', max(d))::DATE AS reporting_month FROM d GROUP BY source_file)
SELECT d.source_file, m.reporting_month, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE d.d < m.reporting_month)::BIGINT AS late_rows, min(d.d) AS earliest_date
FROM d JOIN m USING (source_file) GROUP BY d.source_file, m.reporting_month"""

REPEATED_LINE_AUDIT = f"""
SELECT source_file, count(*)::BIGINT AS lines, count(DISTINCT line)::BIGINT AS distinct_lines,
  (count(*) - count(DISTINCT line))::BIGINT AS repeated_lines
FROM (SELECT source_file, to_json(f) AS line FROM flight_records f) GROUP BY source_file"""

_BAD = " ".join(
    f"WHEN {c} IS NOT NULL AND trim({c}, ' ') <> '' AND {_int(c)} IS NULL THEN '{c}'"
    for c in MEASURES
)

FLIGHT_QUARANTINE = f"""
SELECT * FROM (
  SELECT {RAW},
    CASE WHEN NOT coalesce(regexp_full_match(FlightDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                            AND TRY_CAST(FlightDate AS DATE) IS NOT NULL, false) THEN 'FlightDate'
         {_BAD} END AS reason
  FROM flight_records) WHERE reason IS NOT NULL"""

_LABELS = """
l AS (SELECT Origin AS AirportCode, OriginCityName AS City, OriginStateName AS State FROM flight_records
      UNION ALL SELECT Dest, DestCityName, DestStateName FROM flight_records)"""

AIRPORT_LABEL_CONFLICTS = f"""WITH {_LABELS},
c AS (SELECT AirportCode, City, State, count(*)::BIGINT AS rows FROM l
      WHERE AirportCode IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE AirportCode IN
  (SELECT AirportCode FROM c GROUP BY AirportCode HAVING count(*) >= 2)"""

AIRPORT_DIMENSION = f"WITH {_LABELS} SELECT DISTINCT * FROM l"

AIRLINE_DIMENSION = """
SELECT DISTINCT Reporting_Airline, DOT_ID_Reporting_Airline, IATA_CODE_Reporting_Airline
FROM flight_records WHERE Reporting_Airline IS NOT NULL"""

AIRLINE_CODE_CONFLICTS = f"""
WITH c AS (SELECT Reporting_Airline, DOT_ID_Reporting_Airline, IATA_CODE_Reporting_Airline,
  count(*)::BIGINT AS rows, min({_DATE}) AS first_date, max({_DATE}) AS last_date
  FROM flight_records WHERE Reporting_Airline IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE Reporting_Airline IN
  (SELECT Reporting_Airline FROM c GROUP BY Reporting_Airline HAVING count(*) >= 2)"""

_MONTHLY = f"""{PRICED},
dm AS (SELECT tail_key, date_trunc('month', FlightDate::DATE)::DATE AS month, mrl_row, dmin FROM p
       WHERE tail_key <> 'NUNKNOWN')"""

ASSET_MONTHLY_TREND = f"""WITH {_MONTHLY},
y AS (SELECT year(min(FlightDate::DATE)) AS y FROM p),
months AS (SELECT unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 1), INTERVAL 1 MONTH))::DATE AS month FROM y),
grid AS (SELECT DISTINCT dm.tail_key, months.month FROM dm, months),
agg AS (SELECT tail_key, month, sum(mrl_row) AS mrl, sum(dmin) AS dmin FROM dm GROUP BY ALL)
SELECT g.tail_key, g.month, coalesce(a.mrl, 0.0) AS mrl, coalesce(a.dmin, 0)::BIGINT AS delay_minutes,
  75.0 * coalesce(a.dmin, 0) AS delay_cost,
  sum(coalesce(a.mrl, 0.0)) OVER (PARTITION BY g.tail_key ORDER BY g.month) AS running_mrl
FROM grid g LEFT JOIN agg a USING (tail_key, month)"""

CUMULATIVE_LIABILITY = f"""WITH {PRICED},
m AS (SELECT date_trunc('month', FlightDate::DATE)::DATE AS month, sum(mrl_row) AS period_mrl FROM p GROUP BY 1)
SELECT month, period_mrl, sum(period_mrl) OVER (ORDER BY month) AS cumulative_mrl,
  1500000000 - sum(period_mrl) OVER (ORDER BY month) AS headroom,
  sum(period_mrl) OVER (ORDER BY month) > 1500000000 AS breached
FROM m"""

MONTHS_TO_INFLECTION = f"""WITH {PRICED},
d AS (SELECT FlightDate::DATE AS FlightDate, sum(mrl_row) AS daily_mrl FROM p GROUP BY 1),
w AS (SELECT FlightDate, daily_mrl,
  sum(daily_mrl) OVER (ORDER BY FlightDate) AS cumulative_mrl,
  sum(daily_mrl) OVER (ORDER BY FlightDate RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW) AS burn_30,
  FlightDate - min(FlightDate) OVER () AS since FROM d)
SELECT FlightDate, daily_mrl, cumulative_mrl, burn_30,
  CASE WHEN burn_30 <> 0 AND since >= 29 THEN greatest(1500000000 - cumulative_mrl, 0) / burn_30 END AS months_left
FROM w"""

RESERVE_EXHAUSTION_FORECAST = f"""WITH {PRICED},
d AS (SELECT FlightDate::DATE AS d, sum(mrl_row) AS y FROM p GROUP BY 1),
pts AS (SELECT d, y, (d - min(d) OVER ())::DOUBLE AS t FROM d),
fit AS (SELECT regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
  sum(y) AS cumulative_mrl, max(d) AS last, max(t) AS t_last FROM pts),
path AS (SELECT k, cumulative_mrl + sum(greatest(intercept + slope * (t_last + k), 0))
                  OVER (ORDER BY k) AS run
         FROM fit, range(1, 3651) r(k))
SELECT slope, intercept, cumulative_mrl,
  CASE WHEN cumulative_mrl >= 1500000000 THEN last
       ELSE last + (SELECT min(k) FROM path WHERE run >= 1500000000)::INTEGER END AS exhaustion_date
FROM fit"""

_ID_ORDER = (
    "FlightDate NULLS FIRST, source_file NULLS FIRST, Reporting_Airline NULLS FIRST, "
    "DOT_ID_Reporting_Airline NULLS FIRST, IATA_CODE_Reporting_Airline NULLS FIRST, "
    "Tail_Number NULLS FIRST, Flight_Number_Reporting_Airline NULLS FIRST, Origin NULLS FIRST, "
    "OriginCityName NULLS FIRST, OriginStateName NULLS FIRST, Dest NULLS FIRST, "
    "DestCityName NULLS FIRST, DestStateName NULLS FIRST, DepDelay NULLS FIRST, "
    "ArrDelay NULLS FIRST, Cancelled NULLS FIRST, Diverted NULLS FIRST, AirTime NULLS FIRST, "
    "Distance NULLS FIRST, CarrierDelay NULLS FIRST, WeatherDelay NULLS FIRST, "
    "NASDelay NULLS FIRST, SecurityDelay NULLS FIRST, LateAircraftDelay NULLS FIRST"
)

FLIGHT_ID_ASSIGNMENT = f"""
SELECT {RAW}, (row_number() OVER (ORDER BY {_ID_ORDER}))::BIGINT AS Flight_ID FROM flight_records"""

SILVER = f"""
ids AS ({FLIGHT_ID_ASSIGNMENT}),
silver AS (
  SELECT Flight_ID, FlightDate::DATE AS FlightDate, {_tail('Tail_Number')} AS Tail_Number, Origin, Dest,
    Reporting_Airline, {_int('AirTime')} AS AirTime, {_int('Cancelled')} AS Cancelled,
    {_int('Distance')} AS Distance, {_int('DepDelay')} AS DepDelay, {_int('Diverted')} AS Diverted,
    CASE WHEN {_int('Cancelled')} = 1 OR {_int('AirTime')} IS NULL THEN 0.0
         ELSE {_int('AirTime')} / 60 * 250 + 180 END AS MRL_Liability,
    CASE WHEN {_int('ArrDelay')} > 0 THEN 75.0 * {_int('ArrDelay')} ELSE 0.0 END AS Estimated_Cost,
    1 AS Flights, DOT_ID_Reporting_Airline, IATA_CODE_Reporting_Airline, OriginCityName,
    OriginStateName, DestCityName, DestStateName, {_int('ArrDelay')} AS ArrDelay,
    {_int('CarrierDelay')} AS CarrierDelay, {_int('WeatherDelay')} AS WeatherDelay,
    {_int('NASDelay')} AS NASDelay, {_int('SecurityDelay')} AS SecurityDelay,
    {_int('LateAircraftDelay')} AS LateAircraftDelay
  FROM ids)"""

SILVER_FLIGHTS = f"WITH {SILVER} SELECT * FROM silver"

FLIGHT_FACT_TABLE = f"""WITH {SILVER}
SELECT Flight_ID, FlightDate, Tail_Number, Origin, Dest, Reporting_Airline, AirTime, Cancelled,
  Distance, DepDelay, Diverted, MRL_Liability, Estimated_Cost, Flights, ArrDelay FROM silver"""

DELAY_FACT_TABLE = f"""WITH {SILVER},
u AS (SELECT Flight_ID, 'Carrier Delay' AS "Delay Type", CarrierDelay AS Minutes FROM silver
  UNION ALL SELECT Flight_ID, 'Weather Delay', WeatherDelay FROM silver
  UNION ALL SELECT Flight_ID, 'NAS Delay', NASDelay FROM silver
  UNION ALL SELECT Flight_ID, 'Security Delay', SecurityDelay FROM silver
  UNION ALL SELECT Flight_ID, 'Late Aircraft Delay', LateAircraftDelay FROM silver)
SELECT * FROM u WHERE Minutes > 0"""

STAR_VIEW = f"""WITH {SILVER}, {REGISTERED}, {ENRICHED}, {_LABELS},
keys AS (SELECT DISTINCT {_key('Tail_Number')} AS k FROM silver WHERE {_key('Tail_Number')} IS NOT NULL),
al AS (SELECT Reporting_Airline, DOT_ID_Reporting_Airline FROM (
  SELECT *, row_number() OVER (PARTITION BY Reporting_Airline ORDER BY DOT_ID_Reporting_Airline NULLS LAST,
    IATA_CODE_Reporting_Airline NULLS LAST) AS rn
  FROM (SELECT DISTINCT Reporting_Airline, DOT_ID_Reporting_Airline, IATA_CODE_Reporting_Airline
        FROM flight_records WHERE Reporting_Airline IS NOT NULL)) WHERE rn = 1),
ap AS (SELECT AirportCode, City, State FROM (
  SELECT *, row_number() OVER (PARTITION BY AirportCode ORDER BY City NULLS LAST, State NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM l)) WHERE rn = 1),
dim AS (SELECT {_key('n_number')} AS n_number, mfr, model, year_mfr, type_acft, no_seats
        FROM enr WHERE {_key('n_number')} IN (SELECT k FROM keys)),
ac AS (SELECT n_number, mfr, model FROM (
  SELECT *, row_number() OVER (PARTITION BY n_number ORDER BY mfr NULLS LAST, model NULLS LAST,
    year_mfr NULLS LAST, type_acft NULLS LAST, no_seats NULLS LAST) AS rn FROM dim) WHERE rn = 1),
gh AS (SELECT k FROM keys WHERE k NOT IN (SELECT tail_key FROM reg))
SELECT s.Flight_ID, s.FlightDate, s.Tail_Number, s.Reporting_Airline, s.Origin, s.Dest,
  s.MRL_Liability, s.Estimated_Cost, s.ArrDelay, s.Cancelled, al.DOT_ID_Reporting_Airline,
  o.City AS Origin_City, o.State AS Origin_State, d.City AS Dest_City, d.State AS Dest_State,
  ac.mfr, ac.model, gh.k IS NOT NULL AS is_ghost
FROM silver s
LEFT JOIN al ON s.Reporting_Airline = al.Reporting_Airline
LEFT JOIN ap o ON s.Origin = o.AirportCode
LEFT JOIN ap d ON s.Dest = d.AirportCode
LEFT JOIN ac ON {_key('s.Tail_Number')} = ac.n_number
LEFT JOIN gh ON {_key('s.Tail_Number')} = gh.k"""

DELAY_DECOMPOSITION = f"""WITH {PRICED},
u AS (SELECT Reporting_Airline, 'Carrier Delay' AS delay_type, cd AS m FROM p
  UNION ALL SELECT Reporting_Airline, 'Weather Delay', wd FROM p
  UNION ALL SELECT Reporting_Airline, 'NAS Delay', nd FROM p
  UNION ALL SELECT Reporting_Airline, 'Security Delay', sd FROM p
  UNION ALL SELECT Reporting_Airline, 'Late Aircraft Delay', ld FROM p),
a AS (SELECT Reporting_Airline, delay_type, count(*)::BIGINT AS events, sum(m)::BIGINT AS minutes
      FROM u WHERE m > 0 GROUP BY ALL)
SELECT Reporting_Airline, delay_type, events, minutes,
  minutes::DOUBLE / sum(minutes) OVER (PARTITION BY Reporting_Airline) AS minute_share
FROM a"""

OVERHAUL_SCHEDULE = f"""WITH {PRICED},
f AS (SELECT *, FlightDate::DATE AS d, max(FlightDate::DATE) OVER () AS last FROM p),
r AS (SELECT *, sum(mrl_row) OVER (PARTITION BY tail_key ORDER BY d) AS running FROM f WHERE tail_key <> 'NUNKNOWN'),
a AS (SELECT tail_key, sum(mrl_row) AS mrl, min(d) FILTER (WHERE running > 900000) AS crossed_on,
        coalesce(sum(mrl_row) FILTER (WHERE d >= last - 29), 0.0) AS burn_30 FROM r GROUP BY tail_key)
SELECT tail_key, mrl, crossed_on, burn_30,
  CASE WHEN crossed_on IS NOT NULL THEN 0.0 WHEN burn_30 > 0 THEN 30 * (900000 - mrl) / burn_30 END AS days_left
FROM a"""

LIABILITY_REVISION_HISTORY = f"""WITH {PRICED},
t AS (SELECT archive, max(landed_at) AS landed_at FROM landing_files GROUP BY archive),
m AS (SELECT date_trunc('month', FlightDate::DATE)::DATE AS month, l.archive, count(*)::BIGINT AS flights, sum(mrl_row) AS added_mrl
      FROM p LEFT JOIN landing_files l ON p.source_file = l.member_path GROUP BY 1, 2),
o AS (SELECT m.*, t.landed_at, row_number() OVER (
        PARTITION BY month ORDER BY m.archive IS NULL, t.landed_at, m.archive) AS revision
      FROM m LEFT JOIN t ON m.archive = t.archive)
SELECT month, archive, landed_at, revision::INTEGER AS revision, flights, added_mrl,
  sum(added_mrl) OVER (PARTITION BY month ORDER BY revision) AS known_mrl
FROM o"""

REGISTRATION_GAP_EXPOSURE = f"""WITH {PRICED},
c AS (SELECT {_key('n_number')} AS k, TRY_STRPTIME({_strip('cert_issue_date')}, '%Y%m%d')::DATE AS a,
        TRY_STRPTIME({_strip('expiration_date')}, '%Y%m%d')::DATE AS b FROM aircraft_master),
f AS (SELECT tail_key, FlightDate::DATE AS d, mrl_row, is_canc,
        NOT EXISTS (SELECT 1 FROM c WHERE k = tail_key AND coalesce(a <= FlightDate::DATE, true)
                    AND coalesce(FlightDate::DATE <= b, true)) AND NOT is_canc AS bare
      FROM p WHERE tail_key <> 'NUNKNOWN' AND tail_key IN (SELECT k FROM c))
SELECT tail_key, count(*) FILTER (WHERE NOT is_canc)::BIGINT AS flights, count(*) FILTER (WHERE bare)::BIGINT AS uncovered_flights,
  coalesce(sum(mrl_row) FILTER (WHERE bare), 0.0) AS uncovered_mrl,
  min(d) FILTER (WHERE bare) AS first_uncovered, max(d) FILTER (WHERE bare) AS last_uncovered
FROM f GROUP BY tail_key"""


def _link(name: str, values: str, keys: str) -> str:
    return f"""SELECT '{name}' AS link, count(*)::BIGINT AS rows, count(*) FILTER (WHERE n IS NULL)::BIGINT AS unmatched,
  count(*) FILTER (WHERE n > 1)::BIGINT AS multiplied, coalesce(sum(n), 0)::BIGINT AS linked_rows
FROM ({values}) t(v) LEFT JOIN (SELECT k, count(*) AS n FROM ({keys}) s(k) GROUP BY k) ON v = k"""


_AIRPORT_CODES = f"WITH {_LABELS} SELECT AirportCode FROM (SELECT DISTINCT * FROM l)"
_AIRCRAFT = f"SELECT n_number FROM ({AIRCRAFT_DIMENSION})"
_GHOSTS = f"SELECT Ghost_Tail_Number FROM ({GHOST_AIRCRAFT_AUDIT})"
_TAILS = f"SELECT {_tail('Tail_Number')} FROM flight_records"

STAR_LINK_CHECK = "\nUNION ALL\n".join(
    [
        _link("airline", "SELECT Reporting_Airline FROM flight_records", f"SELECT Reporting_Airline FROM ({AIRLINE_DIMENSION})"),
        _link("origin", "SELECT Origin FROM flight_records", _AIRPORT_CODES),
        _link("destination", "SELECT Dest FROM flight_records", _AIRPORT_CODES),
        _link("aircraft", _TAILS, _AIRCRAFT),
        _link("ghost", _TAILS, _GHOSTS),
        _link("fleet", _TAILS, f"{_AIRCRAFT} UNION ALL {_GHOSTS}"),
        _link("delay", f"SELECT Flight_ID FROM ({DELAY_FACT_TABLE})", f"SELECT Flight_ID FROM ({FLIGHT_FACT_TABLE})"),
    ]
)

# Query name -> reference SQL, for every measure that has an exact answer.
# Damerau-Levenshtein distance 1 is one character missing, extra, wrong, or two neighbours swapped.
NEAR_MISS_REGISTRATIONS = f"""WITH {ASSETS}, {REGISTERED},
ghosts AS (SELECT tail_key, flights FROM assets WHERE tail_key NOT IN (SELECT tail_key FROM reg)),
near AS (SELECT g.tail_key, r.tail_key AS registered_key,
    CASE WHEN length(g.tail_key) < length(r.tail_key) THEN 'missing' WHEN length(g.tail_key) > length(r.tail_key) THEN 'extra'
      WHEN hamming(g.tail_key, r.tail_key) = 1 THEN 'wrong' ELSE 'swapped' END AS error
  FROM ghosts g JOIN reg r ON r.tail_key <> 'N' AND damerau_levenshtein(g.tail_key, r.tail_key) = 1)
SELECT g.tail_key, registered_key, error, flights,
  CASE WHEN registered_key IS NOT NULL THEN registered_key IN (SELECT tail_key FROM assets) END AS registered_flown
FROM ghosts g LEFT JOIN near USING (tail_key)"""

REGISTRY_STATUS_ON_FLIGHT_DAY = f"""WITH {PRICED},
e AS (SELECT {_key('Tail_Number')} AS k, status, updated_at FROM registry_extract)
SELECT source_file, FlightDate::DATE AS FlightDate, tail_key, mrl_row AS MRL_Liability, r.status, r.updated_at
FROM p LEFT JOIN LATERAL (SELECT status, updated_at FROM e WHERE k = tail_key AND updated_at::DATE <= FlightDate::DATE
  ORDER BY updated_at DESC, status LIMIT 1) r ON true"""

REGISTRY_SOURCE_COMPARISON = f"""WITH
m AS (SELECT {_key('a.n_number')} AS k, nullif({_strip('mfr')}, '') AS mfr, nullif({_strip('model')}, '') AS model,
    try_cast({_strip('no_seats')} AS INTEGER) AS seats, try_cast({_strip('year_mfr')} AS INTEGER) AS yr
  FROM aircraft_master a LEFT JOIN aircraft_models c ON {_strip('a.mfr_mdl_code')} = {_strip('c.code')}),
e AS (SELECT {_key('Tail_Number')} AS k, nullif({_strip('manufacturer')}, '') AS mfr, nullif({_strip('model')}, '') AS model,
    seats, year_mfr AS yr FROM registry_extract),
keys AS (SELECT k FROM m UNION SELECT k FROM e)
SELECT k AS tail_key,
  CASE WHEN k NOT IN (SELECT k FROM e WHERE k IS NOT NULL) THEN 'master' WHEN k NOT IN (SELECT k FROM m WHERE k IS NOT NULL) THEN 'extract' ELSE 'both' END AS found_in,
  """ + ",\n  ".join(
    f"CASE WHEN (SELECT count({c}) FROM m WHERE m.k = keys.k) > 0 AND (SELECT count({c}) FROM e WHERE e.k = keys.k) > 0 "
    f"THEN (SELECT count(*) FROM m JOIN e ON m.k = e.k AND m.{c} = e.{c} WHERE m.k = keys.k) > 0 END AS same_{name}"
    for c, name in (("mfr", "mfr"), ("model", "model"), ("seats", "seats"), ("yr", "year"))
) + """
FROM keys WHERE k IS NOT NULL AND k <> 'N'"""

FLYING_SPELLS = f"""WITH {PRICED},
d AS (SELECT tail_key, FlightDate::DATE AS d, count(*) AS n, sum(mrl_row) AS mrl FROM p
      WHERE tail_key <> 'NUNKNOWN' AND NOT is_canc GROUP BY 1, 2),
b AS (SELECT *, CASE WHEN d - lag(d) OVER w <= 7 THEN 0 ELSE 1 END AS fresh FROM d WINDOW w AS (PARTITION BY tail_key ORDER BY d)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY tail_key ORDER BY d) AS spell FROM b),
g AS (SELECT tail_key, min(d) AS first_date, max(d) AS last_date, sum(n)::BIGINT AS flights, sum(mrl) AS mrl FROM s GROUP BY tail_key, spell)
SELECT *, (lead(first_date) OVER (PARTITION BY tail_key ORDER BY first_date) - last_date - 1)::INTEGER AS idle_days FROM g"""

LIABILITY_SUBTOTALS = f"""WITH {PRICED},
codes AS (SELECT code, min(state) AS state FROM (SELECT Origin AS code, OriginStateName AS state FROM flight_records
  UNION ALL SELECT Dest, DestStateName FROM flight_records) GROUP BY code),
f AS (SELECT p.*, state, date_trunc('month', FlightDate::DATE)::DATE AS month FROM p LEFT JOIN codes ON code = Origin)
SELECT CASE grouping(Reporting_Airline, state, month) WHEN 0 THEN 'carrier+state+month' WHEN 1 THEN 'carrier+state'
    WHEN 2 THEN 'carrier+month' WHEN 3 THEN 'carrier' WHEN 4 THEN 'state+month' WHEN 5 THEN 'state' WHEN 6 THEN 'month' ELSE 'all' END AS grouped_by,
  Reporting_Airline, state, month, count(*)::BIGINT AS flights, sum(mrl_row) AS mrl, sum(cost_row) AS delay_cost,
  count(DISTINCT CASE WHEN tail_key <> 'NUNKNOWN' THEN tail_key END)::BIGINT AS aircraft
FROM f GROUP BY CUBE (Reporting_Airline, state, month)"""

STATION_DELAY_INDEX = f"""WITH {PRICED},
m AS (SELECT Origin, Reporting_Airline AS c, CASE WHEN cd > 0 THEN cd ELSE 0 END AS mins FROM p),
r AS (SELECT c, sum(mins) / count(*) AS rate FROM m GROUP BY c)
SELECT Origin, count(*)::BIGINT AS flights, sum(mins)::BIGINT AS delay_minutes, sum(rate) AS expected_minutes,
  CASE WHEN sum(rate) > 0 THEN sum(mins) / sum(rate) END AS delay_index
FROM m JOIN r ON m.c IS NOT DISTINCT FROM r.c GROUP BY Origin"""

FEWEST_LEGS = f"""WITH RECURSIVE {PRICED},
c AS (SELECT DISTINCT Origin AS o, Dest AS d FROM p WHERE NOT is_canc AND NOT coalesce(div = 1, false) AND Origin <> Dest),
ports AS (SELECT Origin AS a FROM p UNION SELECT Dest FROM p),
w AS (SELECT o, d, 1 AS legs FROM c UNION SELECT w.o, c.d, legs + 1 FROM w JOIN c ON w.d = c.o WHERE legs < 12)
SELECT x.a AS "Origin", y.a AS "Dest", min(legs)::INTEGER AS legs
FROM ports x JOIN ports y ON x.a <> y.a LEFT JOIN w ON o = x.a AND d = y.a GROUP BY ALL"""

REFERENCE_SQL = {
    "asset_rollup": ASSET_ROLLUP,
    "risk_classification": RISK_CLASSIFICATION,
    "critical_assets": CRITICAL_ASSETS,
    "threshold_sweep": THRESHOLD_SWEEP,
    "maintenance_priority": MAINTENANCE_PRIORITY,
    "fleet_health": FLEET_HEALTH,
    "health_target_threshold": HEALTH_TARGET_THRESHOLD,
    "cost_concentration": COST_CONCENTRATION,
    "carrier_risk": CARRIER_RISK,
    "asset_profile": ASSET_PROFILE,
    "asset_delay_breakdown": ASSET_DELAY_BREAKDOWN,
    "burn_rate": BURN_RATE,
    "ghost_aircraft_audit": GHOST_AIRCRAFT_AUDIT,
    "reconciliation_counts": RECONCILIATION_COUNTS,
    "fleet_key_sets": FLEET_KEY_SETS,
    "aircraft_dimension": AIRCRAFT_DIMENSION,
    "active_registry_extract": ACTIVE_REGISTRY_EXTRACT,
    "silver_run_report": SILVER_RUN_REPORT,
    "fleet_summary": FLEET_SUMMARY,
    "on_time_performance": ON_TIME_PERFORMANCE,
    "dispatch_reliability": DISPATCH_RELIABILITY,
    "avg_technical_delay": AVG_TECHNICAL_DELAY,
    "controllability_ratio": CONTROLLABILITY_RATIO,
    "carrier_delay_cost": CARRIER_DELAY_COST,
    "delay_decomposition": DELAY_DECOMPOSITION,
    "liability_by_state": LIABILITY_BY_STATE,
    "phantom_liability": PHANTOM_LIABILITY,
    "carrier_scorecard": CARRIER_SCORECARD,
    "executive_overview": EXECUTIVE_OVERVIEW,
    "liability_by_model": LIABILITY_BY_MODEL,
    "ghost_exposure": GHOST_EXPOSURE,
    "ghost_flights_by_carrier": GHOST_FLIGHTS_BY_CARRIER,
    "reconciliation_funnel": RECONCILIATION_FUNNEL,
    "registry_key_normalization": REGISTRY_KEY_NORMALIZATION,
    "registry_duplicate_audit": REGISTRY_DUPLICATE_AUDIT,
    "lenient_integer_parse": LENIENT_INTEGER_PARSE,
    "raw_field_profile": RAW_FIELD_PROFILE,
    "flight_date_check": FLIGHT_DATE_CHECK,
    "tail_standardization": TAIL_STANDARDIZATION,
    "flight_pricing": FLIGHT_PRICING,
    "late_report_audit": LATE_REPORT_AUDIT,
    "repeated_line_audit": REPEATED_LINE_AUDIT,
    "flight_quarantine": FLIGHT_QUARANTINE,
    "airport_label_conflicts": AIRPORT_LABEL_CONFLICTS,
    "airport_dimension": AIRPORT_DIMENSION,
    "airline_dimension": AIRLINE_DIMENSION,
    "airline_code_conflicts": AIRLINE_CODE_CONFLICTS,
    "asset_monthly_trend": ASSET_MONTHLY_TREND,
    "cumulative_liability": CUMULATIVE_LIABILITY,
    "months_to_inflection": MONTHS_TO_INFLECTION,
    "reserve_exhaustion_forecast": RESERVE_EXHAUSTION_FORECAST,
    "flight_id_assignment": FLIGHT_ID_ASSIGNMENT,
    "silver_flights": SILVER_FLIGHTS,
    "flight_fact_table": FLIGHT_FACT_TABLE,
    "delay_fact_table": DELAY_FACT_TABLE,
    "star_view": STAR_VIEW,
    "star_link_check": STAR_LINK_CHECK,
    "overhaul_schedule": OVERHAUL_SCHEDULE,
    "liability_revision_history": LIABILITY_REVISION_HISTORY,
    "registration_gap_exposure": REGISTRATION_GAP_EXPOSURE,
    "near_miss_registrations": NEAR_MISS_REGISTRATIONS,
    "registry_status_on_flight_day": REGISTRY_STATUS_ON_FLIGHT_DAY,
    "registry_source_comparison": REGISTRY_SOURCE_COMPARISON,
    "flying_spells": FLYING_SPELLS,
    "liability_subtotals": LIABILITY_SUBTOTALS,
    "station_delay_index": STATION_DELAY_INDEX,
    "fewest_legs": FEWEST_LEGS,
}

# A refresh after the last arrival publishes the same flight fact as a batch build.
STREAMING_FACT_REFRESH = FLIGHT_FACT_TABLE
