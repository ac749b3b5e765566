"""Alerts raised while flights land, with each aircraft's liability kept as state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hangar.functions import DEFAULT_RATES, Rates, liability_from_totals
from hangar.operators.assets import DEFAULT_THRESHOLD
from hangar.operators.flights import is_asset_flight, price_flights


def raise_overhaul_alerts(
    raw_stream: DataFrame,
    landing_files: DataFrame,
    out_path: str,
    checkpoint: str,
    threshold: float = DEFAULT_THRESHOLD,
    rates: Rates = DEFAULT_RATES,
) -> None:
    """Append one alert per aircraft as soon as its known liability is above ``threshold``.

    Known is what has landed, whatever the flights' dates. The alert names
    the file that took the aircraft over the threshold; files that arrive
    together count in the order of ``landing_files``, unlisted ones last. The
    state of an aircraft is its accruing minutes and cycles and whether it
    had its alert; it never expires, as liability doesn't either.
    """
    landed = landing_files.select(F.col("member_path").alias("source_file"), "landed_at")
    flights = (
        price_flights(raw_stream, rates).where(is_asset_flight()).select("tail_key", "source_file", "air_minutes", "cycles")
        .join(landed, "source_file", "left")
    )

    def follow(key: tuple[str], parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        minutes, cycles, alerted = state.get if state.exists else (0, 0, False)
        # Added up as plain numbers: there are as many calls as aircraft, each with few rows.
        files: dict[tuple, list[int]] = {}
        for part in parts:
            columns = part["landed_at"].isna(), part["landed_at"].astype("datetime64[us]").astype("int64"), part["source_file"], part["air_minutes"], part["cycles"]
            for unlisted, landed_at, source_file, *own in zip(*(c.tolist() for c in columns)):
                total = files.setdefault((unlisted, landed_at, source_file is None, source_file or ""), [0, 0])
                total[0] += own[0]
                total[1] += own[1]
        for (unlisted, landed_at, unnamed, source_file), own in sorted(files.items()):
            minutes, cycles = minutes + own[0], cycles + own[1]
            known = (minutes * rates.hourly + cycles * rates.per_cycle * 60) / 60
            if known > threshold and not alerted:
                alerted = True
                at = pd.NaT if unlisted else pd.Timestamp(landed_at, unit="us")
                yield pd.DataFrame({"tail_key": key, "source_file": [None if unnamed else source_file], "alerted_at": [at], "minutes": [minutes], "cycles": [cycles]})
        state.update((minutes, cycles, alerted))

    alerts = flights.groupBy("tail_key").applyInPandasWithState(
        follow, "tail_key string, source_file string, alerted_at timestamp, minutes long, cycles long",
        "minutes long, cycles long, alerted boolean", "append", GroupStateTimeout.NoTimeout,
    )
    known = liability_from_totals(F.col("minutes"), F.col("cycles"), rates).alias("known_mrl")
    query = (
        alerts.select("tail_key", "source_file", "alerted_at", known)
        .writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
        .trigger(availableNow=True).start(out_path)
    )
    query.awaitTermination()
