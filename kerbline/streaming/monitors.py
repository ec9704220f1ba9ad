"""Fleet monitoring tables, updated incrementally as lines, readings and sheets arrive.

Logs can arrive days late and must still be counted, so there are no watermarks. Only state that does not grow over time
is kept in Spark's state store. Otherwise, the keys affected by a batch are recomputed from their zones (partitions) of
the stored tables. See :func:`kerbline.streaming.runner.run_stream` for the ``every`` parameter that all jobs accept.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    DAY,
    HOUR,
    to_period_index,
    explode_periods,
    start_of_hour,
)
from kerbline.functions.columns import (
    with_columns,
    semi_join,
    summarize,
    with_group_aggregates,
)
from kerbline.functions.geo import HAS_FIX
from kerbline.functions.names import log_date
from kerbline.functions.text import parse_bus_number
from kerbline.operators import audits
from kerbline.operators.cleaning import apply_trip_steps
from kerbline.operators.kinematics import (
    MEASURE_LOOKBACK_ROWS,
    STARTS_EVENT,
    HarshLimits,
    measure,
)
from kerbline.operators.ordered import Sequence, apply_ordered_steps
from kerbline.operators.parsing import (
    IS_MARKER,
    RECORD_DATE,
    parse_lines,
    parse_record_times,
)
from kerbline.operators.shifts import build_shift_windows
from kerbline.runtime import materialize_as_parquet, materialize
from kerbline.sinks.store import Store, day_zone
from kerbline.streaming.runner import run_stream

SESSION_GAP_SECONDS = 300

_TRIP_HOUR = ["trip_id", "hour"]
# Trip IDs are chronological, so a batch touches few zones. The modulus caps the zone count for any ID scheme.
_TRIP_ZONE = "pmod(trip_id div 4096, 65536)"


def track_line_quality(
    lines: DataFrame, date_prefix: str, store: Store, every: str | None = None
) -> DataFrame:
    """Maintain the ``line_quality`` table: malformed line counts per arrival hour and sending bus."""
    key_cols = ["arrival_hour", "bus"]
    zone = day_zone("arrival_hour")
    metrics = {
        "line_count": F.count("*"),
        "wrong_width": F.count_if(audits.has_wrong_width()),
        "unknown_date": F.count_if(audits.has_unknown_date(date_prefix)),
        "marker_lines": F.count_if(F.expr(IS_MARKER)),
        "bad_lines": F.count_if(audits.is_bad(date_prefix)),
    }

    def process_batch(batch_df: DataFrame) -> None:
        counts = summarize(
            with_columns(batch_df, arrival_hour=start_of_hour("arrived_at")),
            key_cols,
            **metrics,
        )
        if store.has("line_quality"):
            counts = materialize_as_parquet(counts)
            combined_counts = counts.union(
                store.lookup("line_quality", counts.select(*key_cols), zone)
            )
            counts = summarize(
                combined_counts, key_cols, **{name: f"sum({name})" for name in metrics}
            )
        store.replace("line_quality", counts, key_cols, zone=zone)

    run_stream(lines, store, process_batch, every=every)
    return store.read("line_quality")


def track_last_positions(
    lines: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Maintain the ``positions`` table: each bus's latest record with a GPS fix, by event time."""
    fixes = parse_lines(lines).dropna(subset=["bus_id", "lat", "lon"]).where(HAS_FIX)
    latest = summarize(
        fixes,
        ["bus_id"],
        fix="max(struct(logged_at, file_name, line_no, lat, lon, heading, speed))",
    )
    upsert_positions = partial(store.replace, "positions", key=["bus_id"])
    run_stream(
        latest.select("bus_id", "fix.*"),
        store,
        upsert_positions,
        output_mode="update",
        every=every,
    )
    return store.read("positions")


def merge_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each bus's spans (``start_ts``, ``end_ts``, ``record_count``) that are at most ``gap_seconds`` apart."""

    def mark_starts(df: DataFrame, bus: Sequence) -> DataFrame:
        df = bus.earlier(df, "_reached", "max", "end_ts")
        return with_columns(
            df,
            _opens=f"if(start_ts <= _reached + INTERVAL {gap_seconds} SECOND, NULL, start_ts)",
        )

    def forward_fill_starts(df: DataFrame, bus: Sequence) -> DataFrame:
        return bus.earlier(df, "_opened", "max", "_opens")

    def aggregate(df: DataFrame) -> DataFrame:
        return summarize(
            df,
            ["bus_id", "start_ts"],
            end_ts="max(end_ts)",
            record_count="sum(record_count)",
        )

    marked = apply_ordered_steps(
        materialize(aggregate(spans)),
        ["bus_id"],
        ["start_ts"],
        mark_starts,
        forward_fill_starts,
    )
    return aggregate(with_columns(marked, start_ts="coalesce(_opens, _opened)"))


def track_logging_sessions(
    lines: DataFrame,
    store: Store,
    gap_seconds: int = SESSION_GAP_SECONDS,
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``sessions`` table: each bus's periods of continuous logging. Late logs can extend or merge them.

    ``session_days`` indexes each session by every day on which a record could be merged into it, so a batch reads
    only the sessions near its own records.
    """
    session_key = ["bus_id", "start_ts"]
    zone = F.col("day")

    def explode_days(sessions: DataFrame) -> DataFrame:
        gap = f"INTERVAL {gap_seconds} SECOND"
        padded = with_columns(
            sessions, _from=f"start_ts - {gap}", _until=f"end_ts + {gap}"
        )
        return with_columns(padded, day=explode_periods("_from", "_until", DAY)).drop(
            "_from", "_until"
        )

    def process_batch(batch_df: DataFrame) -> None:
        # Records in the same gap-length period share a session, so pre-aggregate them and shuffle only the periods.
        periods = summarize(
            parse_record_times(batch_df).dropna(subset="bus_id"),
            ["bus_id", to_period_index("logged_at", gap_seconds).alias("period")],
            start_ts="min(logged_at)",
            end_ts="max(logged_at)",
            record_count="count(*)",
        )
        spans = periods.drop("period")
        nearby_sessions = spans.limit(0)
        if store.has("sessions"):
            spans = materialize(spans)
            bus_days = with_columns(
                spans, day=explode_periods("start_ts", "end_ts", DAY)
            ).select("bus_id", "day")
            nearby_sessions = materialize(
                store.lookup("session_days", bus_days, zone).drop("day").distinct()
            )
        merged = materialize(
            merge_spans(spans.unionByName(nearby_sessions), gap_seconds)
        )
        stale = merged.unionByName(nearby_sessions)
        store.replace("sessions", merged, session_key, stale)
        store.replace(
            "session_days",
            explode_days(merged),
            [*session_key, "day"],
            explode_days(stale),
            zone,
        )

    run_stream(lines, store, process_batch, every=every)
    return store.read("sessions")


def _get_hours_to_recompute(new_hours: DataFrame, stored_hours: DataFrame) -> DataFrame:
    """Return the trip hours to recompute for ``new_hours``; ``is_stale`` marks those whose alerts can change.

    A flag depends on the previous ``MEASURE_LOOKBACK_ROWS`` readings, which span at most that many non-empty hours.
    """
    offsets = range(-MEASURE_LOOKBACK_ROWS, MEASURE_LOOKBACK_ROWS + 1)
    lead_exprs = {
        f"_new{index}": f"lead(is_new, {offset})"
        for index, offset in enumerate(offsets)
    }
    lookback_cols = list(lead_exprs)[: MEASURE_LOOKBACK_ROWS + 1]

    existing = with_columns(
        semi_join(stored_hours, new_hours, ["trip_id"]), is_new="false"
    )
    hours = summarize(
        with_columns(new_hours, is_new="true").unionByName(existing),
        _TRIP_HOUR,
        is_new="max(is_new)",
    )
    hours = apply_ordered_steps(
        hours, ["trip_id"], ["hour"], lambda df, trip: trip.neighbours(df, **lead_exprs)
    )
    return materialize(
        hours.where(" OR ".join(lead_exprs)).selectExpr(
            *_TRIP_HOUR, f"{' OR '.join(lookback_cols)} AS is_stale"
        )
    )


def raise_harsh_alerts(
    readings: DataFrame,
    store: Store,
    limits: HarshLimits = HarshLimits(),
    every: str | None = None,
) -> DataFrame:
    """Maintain the ``alerts`` table: one row for the start of each harsh event in the raw readings.

    A late reading changes the flags of subsequent readings. Only the hours around new readings are
    recomputed, so the cost of a batch does not grow with trip length.
    """

    def process_batch(batch_df: DataFrame) -> None:
        date_zone = F.expr("hour div 24")
        trip_zone = F.expr(_TRIP_ZONE)
        stored_hours = (
            store.read("hours", batch_df.select(trip_zone))
            if store.has("hours")
            else None
        )
        df = store.append(
            "readings",
            with_columns(batch_df.drop("heading"), hour=to_period_index("ts", HOUR)),
            date_zone,
        )
        stale_hours = store.append(
            "hours", df.select(*_TRIP_HOUR).distinct(), trip_zone
        )
        if stored_hours is not None:
            hours = _get_hours_to_recompute(stale_hours, stored_hours)
            df = store.lookup("readings", hours.select(*_TRIP_HOUR), date_zone)
            stale_hours = hours.where("is_stale")
        starts = apply_trip_steps(df, partial(measure, limits=limits)).where(
            STARTS_EVENT
        )
        alerts = starts.selectExpr(
            *_TRIP_HOUR,
            "ts",
            "map_grouping_unique AS kind",
            "lat",
            "lon",
            "speed",
            "g_force_g",
        )
        store.replace(
            "alerts",
            semi_join(alerts, stale_hours, _TRIP_HOUR),
            _TRIP_HOUR,
            stale_hours,
        )

    run_stream(readings, store, process_batch, every=every)
    return store.read("alerts").drop("hour")


def match_log_dates(log_dates: DataFrame, published: DataFrame) -> DataFrame:
    """Classify each log date as waiting, retried or on time by comparing ``arrived_at`` with shift publication times.

    Arrivals and publications are unioned into one timeline per bus-day, which avoids join fan-out on a hot bus key.
    """

    def count_shifts(df: DataFrame, bus_day: Sequence) -> DataFrame:
        df = bus_day.earlier(df, "in_time", "sum", "shifts")
        df = bus_day.overall(df, "shift_count", "sum", "shifts")
        return bus_day.overall(df, "last_published", "max", "if(is_log, NULL, at)")

    arrivals = log_dates.selectExpr(
        "bus_id",
        "log_date",
        "arrived_at AS at",
        "true AS is_log",
        "file_name",
        "0L AS shifts",
    )
    sheets = with_columns(published, is_log="false", file_name="''")
    events = materialize(
        with_columns(arrivals.unionByName(sheets), bus_key="coalesce(bus_id, -1)")
    )
    shift_counts = apply_ordered_steps(
        events, ["bus_key", "log_date"], ["at", "is_log", "file_name"], count_shifts
    )
    return with_columns(
        shift_counts.where("is_log"), late_shifts="shift_count - coalesce(in_time, 0)"
    ).selectExpr(
        "file_name",
        "bus_id",
        "log_date",
        "at AS arrived_at",
        "shift_count",
        "late_shifts",
        "CASE WHEN shift_count = 0 THEN 'waiting' WHEN late_shifts > 0 THEN 'retried' ELSE 'on_time' END AS outcome",
        "if(shift_count > 0, greatest(at, last_published), NULL) AS complete_at",
    )


def retry_late_sheets(
    lines: DataFrame, yard_rows: DataFrame, store: Store, every: str | None = None
) -> DataFrame:
    """Maintain the ``matches`` table: for each date in each log, whether its shifts are on time, late or missing.

    Both inputs are streams, and either may arrive first. Rows with the outcome ``waiting`` are still
    pending a match and never expire.
    """
    bus_day_key = ["bus_id", "log_date"]
    date_zone = day_zone("log_date")
    file_zone = day_zone(log_date("file_name"))

    def process_batch(batch_df: DataFrame) -> None:
        counts = with_columns(
            batch_df.groupBy(*batch_df.columns).count(), bus_id=parse_bus_number("bus")
        ).drop("bus")
        new_events = store.append("seen", counts, date_zone)
        store.append("seen_by_log", new_events.where("is_log"), file_zone)
        # Rematch a log if it has new lines, or if there are new shifts for any of its dates.
        affected = new_events.union(
            store.lookup(
                "seen", new_events.where("NOT is_log").select(*bus_day_key), date_zone
            )
        ).where("is_log")
        logs = store.lookup(
            "seen_by_log",
            materialize(affected.select("file_name").distinct()),
            file_zone,
        )
        logs = with_group_aggregates(logs, ["file_name"], arrived_at="max(at)")
        log_dates = materialize(
            logs.dropna(subset="log_date")
            .select("file_name", *bus_day_key, "arrived_at")
            .distinct()
        )
        shift_events = store.lookup(
            "seen", log_dates.select(*bus_day_key), date_zone
        ).where("NOT is_log")
        published = summarize(shift_events, [*bus_day_key, "at"], shifts="sum(count)")
        store.replace("matches", match_log_dates(log_dates, published), ["file_name"])

    arrivals = lines.selectExpr(
        "true AS is_log",
        "file_name",
        "bus",
        f"{RECORD_DATE} AS log_date",
        "arrived_at AS at",
    )
    publications = build_shift_windows(yard_rows, "published_at").selectExpr(
        "false AS is_log",
        "'' AS file_name",
        "string(bus_id) AS bus",
        "service_date AS log_date",
        "published_at AS at",
    )
    run_stream(arrivals.unionByName(publications), store, process_batch, every=every)
    return store.read("matches")
