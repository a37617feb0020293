"""The command line: ``python -m clicktide COMMAND --help``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from clicktide import schemas
from clicktide.files import Folder
from clicktide.functions.time import MINUTE_MS, SECOND_MS, TREND_MS
from clicktide.jobs import (
    backfill,
    database_totals,
    maintenance,
    positions,
    records,
    training,
)
from clicktide.models.fraud import ModelRegistry
from clicktide.operators.clicks import complete_clicks
from clicktide.operators.counts import count_by, query_province_totals
from clicktide.operators.ranking import DEFAULT_TOP_N
from clicktide.operators.sliding import AD_KEY
from clicktide.operators.validity import DAILY_LIMIT, MAX_REPEATS
from clicktide.plans import all_queries
from clicktide.session import get_session
from clicktide.sinks import catalog
from clicktide.sinks.console import Preview
from clicktide.sinks.database import MAX_TEXT_CHARACTERS, Database
from clicktide.sinks.mirror import DatabaseMirror
from clicktide.sinks.store import Store
from clicktide.sources.feed import (
    KafkaSource,
    ParquetSource,
    Source,
    TextSource,
    to_partition_offsets,
)
from clicktide.streaming import (
    alerts,
    click_stats,
    gates,
    ingest,
    lateness,
    repeats,
    scoring,
    sessions,
    totals,
    windows,
)
from clicktide.streaming.job import IDLE_MS, Listener, StreamJob, WholeBatchJob

OPTIONS = {
    "--source": dict(help="a folder, or Kafka's bootstrap servers"),
    "--format": dict(
        choices=["kafka", "records", "log", "text"],
        default="kafka",
        help="Kafka topics, Parquet raw records, Parquet log rows or text lines",
    ),
    "--topics": dict(help="comma-separated topic names"),
    "--source-option": dict(
        action="append", default=[], metavar="KEY=VALUE", help="for Spark"
    ),
    "--tables": dict(help="the folder of the stored tables"),
    "--checkpoint": dict(help="the folder from which the stream restarts"),
    "--every": dict(help='keep running and trigger so often, as in "5 seconds"'),
    "--final": dict(
        action="store_true", help="the source has ended: judge its last batch too"
    ),
    "--idle-seconds": dict(
        type=int,
        default=IDLE_MS // SECOND_MS,
        help="how long a batch waits for a silent partition",
    ),
    "--preview": dict(
        action="store_true", help="print the tables' changes after every batch"
    ),
    "--threshold": dict(
        type=int, default=DAILY_LIMIT, help="valid clicks allowed per ad and day"
    ),
    "--max-repeats": dict(
        type=int, default=MAX_REPEATS, help="how often a valid click may occur"
    ),
    "--top": dict(type=int, default=DEFAULT_TOP_N, help="the length of the top lists"),
    "--window-minutes": dict(
        type=int, default=TREND_MS // MINUTE_MS, help="a window's length"
    ),
    "--slide-seconds": dict(
        type=int, help="the time between the ends of sliding windows"
    ),
    "--keys": dict(
        nargs="+",
        choices=schemas.CLICK_TEXT_COLUMNS,
        default=AD_KEY,
        help="what sliding-counts counts by",
    ),
    "--log": dict(help="a Parquet table of logged clicks"),
    "--feed": dict(help="a Parquet table of raw records"),
    "--blacklist": dict(help="a Parquet table of banned user ids"),
    "--reviews": dict(help="a Parquet table of analysts' verdicts"),
    "--commits": dict(help="a Parquet table of saved read positions"),
    "--group": dict(help="the consumer group whose read positions to take over"),
    "--models": dict(help="the folder of fraud models"),
    "--days": dict(nargs="+", help="rebuild only these days, as yyyy-MM-dd"),
    "--servers": dict(help="Kafka's bootstrap servers"),
    "--output": dict(help="the folder, or with --servers the topic, to write to"),
    "--set-aside": dict(help="the folder for rows that cannot be used"),
    "--archive": dict(help="the folder of input tables"),
    "--jdbc-url": dict(
        help="the database that holds the blacklist and receives the results"
    ),
    "--jdbc-properties": dict(
        help="a local file of KEY=VALUE lines: user, password and so on"
    ),
    "--jdbc-batch-size": dict(type=int, default=1000, help="rows per insert batch"),
    "--jdbc-connections": dict(
        type=int, default=8, help="parallel readers and writers"
    ),
    "--jdbc-transaction-rows": dict(
        type=int, default=100_000, help="rows per bulk commit"
    ),
}
_STREAM = ["--format", "--source-option", "--every"]
_JDBC = [
    "--jdbc-properties",
    "--jdbc-batch-size",
    "--jdbc-connections",
    "--jdbc-transaction-rows",
]


@dataclass
class Run:
    """What the options of one command line stand for."""

    spark: SparkSession
    args: argparse.Namespace

    def need(self, option: str) -> str:
        """The value of an option that only some jobs or formats require."""
        if value := getattr(self.args, option):
            return value
        raise SystemExit(f"this job needs --{option}")

    def read(self, option: str, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.ARCHIVE_SCHEMAS[table]).parquet(
            self.need(option)
        )

    def log(self) -> DataFrame:
        return self.read("log", "click_log")

    def reviews(self) -> DataFrame:
        return self.read("reviews", "fraud_reviews")

    def positions(self) -> DataFrame:
        """The group's positions by the given commits, or else as ``lag`` stored them."""
        group = self.need("group")
        if self.args.commits:
            return positions.get_committed_offsets(
                self.read("commits", "offset_commits"), group
            )
        stored = self.store.read(positions.GROUP_POSITIONS)
        own = stored.filter(stored.consumer_group == group).drop("consumer_group")
        if own.isEmpty():
            raise SystemExit(
                f"no positions of {group} are stored, so this job needs --commits"
            )
        return own

    def given_blacklist(self) -> DataFrame | None:
        if not self.args.blacklist:
            return None
        return catalog.to_blacklist_rows(self.read("blacklist", "user_blacklist"))

    def blacklist(self) -> DataFrame:
        """The given blacklist, or else the stored one."""
        return self.given_blacklist() or self.store.read(catalog.BLACKLIST)

    def outside_blacklist(self) -> DataFrame:
        """The users who are now on the given blacklist or on that of the database."""
        users = (self.given_blacklist() or catalog.BLACKLIST.empty(self.spark)).select(
            "user_id"
        )
        return (
            users.union(self.database.read(catalog.BLACKLIST))
            if self.database
            else users
        )

    def registry(self) -> ModelRegistry:
        return ModelRegistry(self.spark, self.need("models"))

    def source(self, folder_columns: tuple[str, ...] = ()) -> Source:
        args = self.args
        options = _parse_key_values(self.args.source_option)
        start = (
            to_partition_offsets(self.positions())
            if getattr(args, "group", None)
            else {}
        )
        if args.format == "kafka":
            return KafkaSource(args.source, self.need("topics"), options, start=start)
        if args.format == "records":
            return ParquetSource(
                args.source, schemas.RECORD_SCHEMA, options, start=start
            )
        if start:
            raise SystemExit("--group needs a source that has offsets")
        if args.format == "text":
            return TextSource(args.source, folder_columns, options)
        return ParquetSource(args.source, schemas.LOGGED_CLICK_SCHEMA, options)

    def limits(self) -> dict:
        """The arguments that decide who is a heavy clicker, live or in a log."""
        return {"threshold": self.args.threshold, "max_repeats": self.args.max_repeats}

    def sliding(self) -> dict:
        """The arguments that all sliding jobs take. Each has a default slide of its own."""
        seconds = self.args.slide_seconds
        slide = {"slide_ms": seconds * SECOND_MS} if seconds else {}
        return {"length_ms": self.args.window_minutes * MINUTE_MS, **slide}

    def ban_rule(self) -> dict:
        """The arguments that all banning jobs take."""
        return {
            **self.limits(),
            "outside_blacklist": self.outside_blacklist if self.database else None,
            "max_characters": MAX_TEXT_CHARACTERS if self.database else None,
        }

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.args.tables)

    @cached_property
    def database(self) -> Database | None:
        args = self.args
        if not args.jdbc_url:
            return None
        lines = (
            Path(args.jdbc_properties).read_text().splitlines()
            if args.jdbc_properties
            else []
        )
        sizes = args.jdbc_batch_size, args.jdbc_connections, args.jdbc_transaction_rows
        return Database(self.spark, args.jdbc_url, _parse_key_values(lines), *sizes)

    def emit(self, rows: DataFrame) -> None:
        if self.args.output:
            rows.write.parquet(self.args.output)
        else:
            rows.show(truncate=40)


LIVE_JOBS: dict[str, Callable[[Run], StreamJob]] = {
    "click-stats": lambda run: click_stats.ClickStats(
        **run.ban_rule(), top_size=run.args.top
    ),
    "click-stats-cumulative": lambda run: click_stats.CumulativeClickStats(
        **run.ban_rule(), top_size=run.args.top
    ),
    "blacklist-loop": lambda run: click_stats.BlacklistLoop(**run.ban_rule()),
    "user-clicks": lambda run: totals.UserClicks(
        run.outside_blacklist, run.args.max_repeats
    ),
    "ad-counts": lambda run: totals.AdCounts(run.outside_blacklist),
    "ad-trend": lambda run: totals.AdTrend(run.outside_blacklist),
    "ad-tables": lambda run: totals.AdTables(run.outside_blacklist, run.args.top),
    "top-ads": lambda run: totals.TopAds(run.outside_blacklist, run.args.top),
    "top-overall": lambda run: totals.TopOverall(run.args.top),
    "click-copies": lambda run: repeats.RunningClickCounts(),
    "never-repeated": lambda run: repeats.NeverRepeatedClicks(run.args.max_repeats),
    "deduplicate": lambda run: repeats.FirstCopies(),
    "recent-trend": lambda run: windows.RecentTrend(
        run.outside_blacklist, run.args.window_minutes * MINUTE_MS
    ),
    "sliding-counts": lambda run: windows.SlidingCounts(
        **run.sliding(), keys=run.args.keys
    ),
    "sliding-top-ads": lambda run: windows.SlidingTopAds(
        run.outside_blacklist, **run.sliding(), top_size=run.args.top
    ),
    "sliding-users": lambda run: windows.SlidingUsers(**run.sliding()),
    "timely-trend": lambda run: lateness.TimelyTrend(),
    "sessions": lambda run: sessions.UserSessions(),
    "leader-changes": lambda run: alerts.LeaderChanges(),
    "shared-ip-alerts": lambda run: alerts.SharedIpAlerts(),
    "temporary-bans": lambda run: gates.TemporaryBans(),
    "review-bans": lambda run: gates.ReviewBans(run.blacklist(), run.reviews),
    "fraud-filter": lambda run: scoring.FraudFilter(run.registry()),
    "resume": lambda run: ingest.ResumeCountingJob(run.blacklist(), run.positions()),
    "quarantine": lambda run: ingest.QuarantineJob(),
    "load-files": lambda run: ingest.FileIngestJob(),
    "feed-health": lambda run: ingest.FeedHealth(),
}

COMMANDS: dict[
    str, tuple[Callable[[Run], None], Sequence[str], Sequence[str], dict]
] = {}


def register_command(
    required: Sequence[str], optional: Sequence[str] = (), **positional: dict
):
    """Register the function ``run_some_name`` as the command ``some-name`` with these options."""

    def register(function: Callable[[Run], None]) -> Callable[[Run], None]:
        name = function.__name__.removeprefix("run_").replace("_", "-")
        COMMANDS[name] = function, required, optional, positional
        return function

    return register


@register_command(
    ["--source", "--tables", "--checkpoint"],
    [
        *_STREAM,
        *[
            "--topics",
            "--final",
            "--preview",
            "--threshold",
            "--top",
            "--blacklist",
            "--reviews",
        ],
        *["--commits", "--group", "--models", "--output", "--idle-seconds", "--log"],
        *[
            "--max-repeats",
            "--window-minutes",
            "--slide-seconds",
            "--keys",
            "--jdbc-url",
            *_JDBC,
        ],
    ],
    job=dict(choices=list(LIVE_JOBS), metavar="JOB", help="one of %(choices)s"),
)
def run_stream(run: Run) -> None:
    """Run a live job. Without --every, work off what has arrived, show the result and stop.

    With --log, a new stream first rebuilds the tables from that log, and then counts on from them.
    """
    args, job = run.args, LIVE_JOBS[run.args.job](run)
    if (args.preview or args.jdbc_url) and not job.result_tables:
        raise SystemExit(
            "--preview and --jdbc-url need a job that keeps one of the result tables"
        )
    source = run.source(job.folder_columns)
    if isinstance(job, click_stats.BanningJob) and args.blacklist:
        backfill.ban_users(run.blacklist(), run.store)
    if isinstance(job, WholeBatchJob):
        job.idle_ms = args.idle_seconds * SECOND_MS
    if args.log and not Folder(run.spark, args.checkpoint).list():
        backfill.backfill(run.log(), run.store, top_size=args.top, **run.limits())

    listeners: list[Listener] = [Preview(job.result_tables)] if args.preview else []
    if run.database:
        mirror = DatabaseMirror(run.database, job.result_tables)
        mirror(run.store.snapshot())
        listeners.append(mirror)

    if args.every:
        job.start(
            source, run.store, args.checkpoint, args.every, listeners
        ).awaitTermination()
    else:
        job.catch_up(source, run.store, args.checkpoint, listeners)
    if args.final:
        job.finish(source, run.store, listeners)
    run.emit(job.result(run.store))


@register_command(["--source", "--topics", "--output", "--checkpoint"], _STREAM)
def run_land(run: Run) -> None:
    """Append the raw records of some topics to a folder, each exactly once."""
    args = run.args
    ingest.land_topics(
        run.spark, run.source(), args.topics, args.output, args.checkpoint, args.every
    ).awaitTermination()


@register_command(["--log", "--output", "--set-aside"], ["--servers"])
def run_publish(run: Run) -> None:
    """Export logged clicks as tab-separated records, to a text folder or a topic."""
    args = run.args
    if args.servers:
        target = records.kafka_topic_sink(args.servers, args.output)
    else:
        target = records.text_folder_sink(args.output)
    records.publish(run.log(), target, args.set_aside)


@register_command(
    ["--log", "--tables"],
    ["--threshold", "--max-repeats", "--top", "--blacklist", "--days"],
)
def run_backfill(run: Run) -> None:
    """Rebuild the five result tables from logged clicks."""
    args = run.args
    if args.blacklist:
        backfill.ban_users(run.blacklist(), run.store)
    backfill.backfill(
        run.log(), run.store, top_size=args.top, days=args.days, **run.limits()
    )


@register_command(["--log", "--tables"], ["--threshold", "--max-repeats"])
def run_ban(run: Run) -> None:
    """Add the users who passed the daily limit in logged clicks to the stored blacklist."""
    backfill.ban_heavy_clickers(run.log(), run.store, **run.limits())


@register_command(["--tables"])
def run_compact(run: Run) -> None:
    """Rewrite the stored per-user table with one row per key and real day."""
    maintenance.compact_user_clicks(run.store.read(catalog.USER_CLICKS), run.store)


@register_command(["--tables"])
def run_unused(run: Run) -> None:
    """List the folders that earlier runs left behind and that no stored table needs any more."""
    for path in run.store.unused_folders():
        print(path)


@register_command(["--tables"], ["--blacklist", "--top"])
def run_retract(run: Run) -> None:
    """Take the clicks that listed users made before their ban out of the stored ad totals."""
    user_clicks = run.store.read(catalog.USER_CLICKS)
    maintenance.retract_banned_clicks(
        user_clicks, run.blacklist(), run.store, run.args.top
    )


@register_command(["--reviews", "--tables"])
def run_ban_convicted(run: Run) -> None:
    """Add the users whom analysts found fraudulent to the stored blacklist."""
    backfill.ban_convicted_users(run.reviews(), run.store)


@register_command(["--reviews", "--log", "--tables"], ["--top"])
def run_reinstate(run: Run) -> None:
    """Lift the bans that analysts overturned, and add those users' clicks to the ad totals."""
    maintenance.reinstate_cleared_users(
        run.reviews(), run.log(), run.store, run.args.top
    )


@register_command(["--tables"], ["--output"])
def run_recover(run: Run) -> None:
    """Move the quarantined records that can be repaired to the table of parsed clicks."""
    records.recover_quarantined(run.store)
    run.emit(records.recovery_report(run.store))


@register_command(["--feed", "--commits", "--tables"], ["--output"])
def run_lag(run: Run) -> None:
    """Store each consumer group's positions for --group, and report its lag hour by hour."""
    commits = run.read("commits", "offset_commits")
    feed = run.read("feed", "click_feed")
    positions.store_committed_offsets(commits, feed, run.store)
    run.emit(positions.compute_consumer_lag(commits, feed))


@register_command(["--log", "--jdbc-url", "--set-aside"], _JDBC)
def run_database_counts(run: Run) -> None:
    """Upsert the ad totals of logged clicks into a database, under the blacklist kept there."""
    database_totals.update_ad_counts(
        run.log(), run.database, Store(run.spark, run.args.set_aside)
    )


@register_command(["--log", "--reviews", "--models", "--tables"])
def run_train(run: Run) -> None:
    """Give a fraud filter's tables the users' history, and publish a first model."""
    training.bootstrap_filter(
        complete_clicks(run.log()), run.reviews(), run.store, run.registry()
    )


@register_command(["--tables", "--reviews", "--models", "--output"])
def run_retrain(run: Run) -> None:
    """Train on what a fraud filter has seen, publish the model if better, and log the trial."""
    training.retrain(
        run.store, run.reviews(), run.registry(), Store(run.spark, run.args.output)
    )


@register_command(["--tables"], ["--output"], statement=dict(help="a Spark SQL query"))
def run_sql(run: Run) -> None:
    """Query the five result tables, the quarantine and the view province_totals by name."""
    snapshot = run.store.snapshot()
    for table in (*catalog.RESULT_TABLES, catalog.QUARANTINE):
        snapshot.read(table).createOrReplaceTempView(table.name)
    province_totals = count_by(
        snapshot.read(catalog.AD_COUNTS), "click_day", "ad_id", "province"
    )
    run.emit(query_province_totals(province_totals, run.args.statement))


@register_command(
    ["--archive"],
    ["--output"],
    name=dict(choices=list(all_queries()), metavar="NAME", help="one of %(choices)s"),
)
def run_query(run: Run) -> None:
    """Run a ready-made query over an archive."""
    run.emit(all_queries()[run.args.name](run.spark, run.args.archive))


def _parse_key_values(lines: Sequence[str]) -> dict[str, str]:
    return dict(
        line.split("=", 1)
        for line in lines
        if line.strip() and not line.startswith("#")
    )


def build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="clicktide")
    commands = root.add_subparsers(required=True, metavar="COMMAND")
    for name, (function, required, optional, positional) in COMMANDS.items():
        options = commands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        options.set_defaults(function=function)
        for argument, settings in positional.items():
            options.add_argument(argument, **settings)
        for flag in (*required, *optional):
            options.add_argument(flag, required=flag in required, **OPTIONS[flag])
    return root


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("clicktide").setLevel(logging.INFO)
    args.function(Run(get_session(), args))
