"""Monitor active generation runs: failure rates, the file catalog, sessions and repair times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from crystal_screen.functions import sql
from crystal_screen.functions.paths import SOURCE
from crystal_screen.functions.text import TEXT_BYTES
from crystal_screen.operators.changes import IS_CHANGE, IS_PUT, VERSION_EXPR
from crystal_screen.operators.generation_runs import YIELD_METRICS
from crystal_screen.sources.cif import parse_cif
from crystal_screen.sources.commits import KeyedTable
from crystal_screen.storage import materialized
from crystal_screen.streaming.feed import FeedJob

# Durations are in microseconds.
SECOND = 10**6
HOUR = 3600 * SECOND
SESSION_GAP = HOUR // 2
REPAIR_WINDOW = 24 * HOUR


def _window_start_expr(duration_micros: int) -> str:
    """Return SQL for the event's tumbling window start, epoch-aligned to ignore the session time zone."""
    return f"timestamp_micros(unix_micros(event_ts) - pmod(unix_micros(event_ts), {duration_micros}))"


class UpsertJob(FeedJob):
    """Base class for jobs that upsert each micro-batch into a keyed table."""

    schema: str
    keys: list[str]

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = KeyedTable(self.output, "rows", self.schema, self.keys)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ErrorMonitor(UpsertJob):
    """Count parsed and failed puts per source and hour. Late events update their event-time window."""

    schema = (
        "source string, window_start timestamp, n_files bigint, n_empty bigint, n_parsed bigint,"
        " n_postprocess_failed bigint, n_no_structures bigint, failure_rate double"
    )
    keys = ["source", "window_start"]

    def transform(self, events_df: DataFrame) -> DataFrame:
        parse_results_df = parse_cif(events_df.filter(IS_PUT)).selectExpr(
            "event_id",
            SOURCE,
            f"{_window_start_expr(HOUR)} AS window_start",
            "reason",
            "has_warning",
        )
        return sql.aggregate(
            parse_results_df.dropDuplicates(["event_id"]), self.keys, **YIELD_METRICS
        )


class FileCatalog(UpsertJob):
    """Track the latest change per path. Using ``max`` tolerates out-of-order and duplicate events."""

    schema = (
        "path string, event_id bigint, event_ts timestamp, deleted boolean, size_bytes bigint,"
        " first_ts timestamp"
    )
    keys = ["path"]

    def transform(self, events_df: DataFrame) -> DataFrame:
        changes_df = sql.add(
            events_df.filter(IS_CHANGE),
            deleted=f"NOT {IS_PUT}",
            size_bytes=f"if({IS_PUT}, {TEXT_BYTES}, NULL)",
        )
        return sql.aggregate(
            changes_df,
            self.keys,
            newest="max(struct(event_ts, event_id, deleted, size_bytes))",
            first_ts="min(event_ts)",
        ).select("path", "newest.*", "first_ts")


class RunSessions(UpsertJob):
    """Sessionize each run's puts, starting a new session after a gap of more than 30 minutes.

    The stream aggregates per run and 30-minute window, which spreads a hot run over many keys. A
    session gap cannot fit inside one window, so sessions are built by merging windows on read. A
    late event that closes a gap merges two sessions without requiring a retraction.
    """

    schema = (
        "run_id bigint, slot timestamp, started_at timestamp, ended_at timestamp,"
        " n_puts bigint, n_empty bigint, total_bytes bigint"
    )
    keys = ["run_id", "slot"]

    def transform(self, events_df: DataFrame) -> DataFrame:
        puts_df = events_df.filter(f"{IS_PUT} AND run_id IS NOT NULL").selectExpr(
            "event_id", "run_id", "event_ts", f"{TEXT_BYTES} AS n_bytes"
        )
        return sql.aggregate(
            sql.add(
                puts_df.dropDuplicates(["event_id"]),
                slot=_window_start_expr(SESSION_GAP),
            ),
            self.keys,
            started_at="min(event_ts)",
            ended_at="max(event_ts)",
            n_puts="count(*)",
            n_empty="count_if(n_bytes = 0)",
            total_bytes="sum(n_bytes)",
        )

    def result(self) -> DataFrame:
        run_window = "OVER (PARTITION BY run_id ORDER BY slot)"
        gap_expr = f"unix_micros(started_at) - unix_micros(lag(ended_at) {run_window})"
        slots_df = sql.add(self.table.read(), after_pause=f"{gap_expr} > {SESSION_GAP}")
        return sql.aggregate(
            sql.add(slots_df, session_no=f"count_if(after_pause) {run_window}"),
            ["run_id", "session_no"],
            started_at="min(started_at)",
            ended_at="max(ended_at)",
            **{name: f"sum({name})" for name in ("n_puts", "n_empty", "total_bytes")},
        ).drop("session_no")


class RepairTimes(UpsertJob):
    """Match each put that fails to parse with the first valid rewrite in the next 24 hours.

    Each batch is combined with the stored puts for its paths from the same and adjacent days. A
    late rewrite can only move a repair earlier, in which case the stored row is updated.
    """

    output_mode = "append"
    schema = (
        "path string, day timestamp, event_id bigint, event_ts timestamp, parsed boolean,"
        " repair_ts timestamp, repair_event_id bigint"
    )
    keys = ["path", "day", "event_id"]

    def transform(self, events_df: DataFrame) -> DataFrame:
        puts_df = parse_cif(events_df.filter(IS_PUT)).selectExpr(
            "path",
            f"{_window_start_expr(REPAIR_WINDOW)} AS day",
            "event_id",
            "event_ts",
            "reason IS NULL AS parsed",
        )
        return puts_df.dropDuplicates(["event_id"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as staged_df:
            puts_df = sql.add(staged_df, is_new="true").unionByName(
                self._stored_near(staged_df), allowMissingColumns=True
            )
            stored_repair = sql.struct(event_ts="repair_ts", event_id="repair_event_id")
            is_earlier_repair = f"repair IS NOT NULL AND (repair_ts IS NULL OR repair < {stored_repair})"
            updates_df = with_repair(puts_df).filter(f"is_new OR {is_earlier_repair}")
            self.table.upsert(
                sql.add(
                    updates_df,
                    repair_ts="repair.event_ts",
                    repair_event_id="repair.event_id",
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        wait_expr = f"(unix_micros(repair_ts) - unix_micros(event_ts)) div {SECOND} AS wait_seconds"
        failed_df = self.table.read().filter("NOT parsed")
        return failed_df.selectExpr(
            "event_id", "path", "event_ts", "repair_event_id", wait_expr
        )

    def _stored_near(self, batch_df: DataFrame) -> DataFrame:
        """Read stored puts for the batch's paths from the same and adjacent days.

        The extra range filter on ``day`` is pushed down so that the scan skips older parts.
        """
        days_expr = sql.array(
            f"timestamp_micros(unix_micros(day) + {offset * REPAIR_WINDOW})"
            for offset in (-1, 0, 1)
        )
        lookup_keys_df = batch_df.selectExpr("path", f"explode({days_expr}) AS day")
        min_day, max_day = lookup_keys_df.selectExpr(
            "min(unix_micros(day))", "max(unix_micros(day))"
        ).first()
        in_range = col("day").between(
            timestamp_micros(lit(min_day)), timestamp_micros(lit(max_day))
        )
        return self.table.read(keys_of=lookup_keys_df.distinct()).filter(in_range)


def with_repair(puts_df: DataFrame) -> DataFrame:
    """Add ``repair``: the timestamp and ID of the path's next ``parsed`` put, if it is within 24 hours.

    One window is partitioned by path and hour, and a second runs over the hourly aggregates. This
    avoids sorting all events of a frequently rewritten path in a single partition.
    """
    hourly_df = sql.add(
        puts_df,
        hour=_window_start_expr(HOUR),
        readable=f"if(parsed, {VERSION_EXPR}, NULL)",
    )
    later_hours_df = sql.aggregate(
        hourly_df, ["path", "hour"], first="min(readable)"
    ).selectExpr(
        "path",
        "hour",
        """min(first) OVER (PARTITION BY path ORDER BY hour DESC
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS in_later_hour""",
    )
    same_hour_repair = (
        f"min(readable) OVER (PARTITION BY path, hour ORDER BY {VERSION_EXPR} DESC)"
    )
    repairs_df = sql.add(
        hourly_df.join(later_hours_df, ["path", "hour"]),
        repair=f"coalesce({same_hour_repair}, in_later_hour)",
    )
    in_repair_window = (
        f"unix_micros(repair.event_ts) - unix_micros(event_ts) <= {REPAIR_WINDOW}"
    )
    return sql.add(repairs_df, repair=f"if({in_repair_window}, repair, NULL)").drop(
        "hour", "readable", "in_later_hour"
    )
