"""Run the warehouse's jobs and ask it questions from the command line."""

import argparse
import inspect
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.time import GRAINS
from skyledger.metrics import METRICS, BadRequest, query_metrics
from skyledger.models.warehouse import MODELS, Warehouse
from skyledger.plans import briefing, build, changes, collect, export, refresh
from skyledger.quality.checks import get_failing_rows
from skyledger.quality.suite import declared_checks
from skyledger.queries.index import named_queries
from skyledger.schemas import EXTRACTS
from skyledger.session import build_session
from skyledger.settings import Box, Settings
from skyledger.sources.landing import Landing
from skyledger.storage.history import ARRIVALS, STATES
from skyledger.storage.lake import Lake
from skyledger.streaming import views

# The landed table that each stream follows.
_STREAMS = {
    "state_history": "state_history",
    "arrival_history": "arrival_history",
    "decoded_flights": "arrival_responses",
    "latest_positions": "state_history",
    "congestion_history": "state_history",
    "arrivals_daily": "arrival_history",
    "route_totals": "arrival_history",
}


class Commands:
    """One method per command; its docstring is the help text and its result the exit status."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.settings = Settings(
            **{f.name: getattr(options, f.name) for f in fields(Settings)}
        )
        self.landing = Landing(spark, options.landing) if "landing" in options else None
        self.lake = Lake(spark, options.lake) if "lake" in options else None

    def refresh(self) -> None:
        """Load, build, check and export, whatever the checks find."""
        self._show(refresh.refresh(self.landing, self.lake, self.settings))

    def load(self) -> None:
        """Refresh the lake's raw tables."""
        refresh.load_raw_tables(self.landing, self.lake)

    def build(self) -> int:
        """Build from the lake's raw tables behind the checks; exit with 1 unless all pass."""
        outcomes = build.gated_build(
            Warehouse.to_build(self.lake, self.settings), self.lake
        )
        self._show(build.build_status_report(self.spark, outcomes))
        return int(any(outcome.status != "passed" for outcome in outcomes))

    def export(self) -> None:
        """Write the extracts from the stored marts and print where they are."""
        export.export_extracts(Warehouse.published(self.lake, self.settings), self.lake)
        for name in EXTRACTS:
            print(name, self.lake.extract(name).path)

    def collect(self) -> None:
        """Merge the landed responses into monthly history and rebuild the time series."""
        self._show(collect.collect_snapshots(self.landing, self.lake))
        collect.rebuild_series(self.landing, self.lake, self.settings)

    def changes(self) -> None:
        """Collect, bring the three time-series marts up to date and publish what changed."""
        self._show(
            changes.change_summary(
                changes.update_marts_incrementally(
                    self.landing, self.lake, self.settings
                )
            )
        )

    def briefing(self) -> None:
        """Write the chat's data briefing from the extracts and print where it is."""
        briefing.write_briefing(self.lake)
        print(self.lake.briefing().path)

    def migrate(self) -> None:
        """Move the landed flat histories into monthly history."""
        self._show(collect.migrate_history(self.landing, self.lake))

    def stream(self) -> None:
        """Keep a table current from the files that land."""
        source = self.landing.stream(
            _STREAMS[self.options.table], self.options.files_per_batch
        )
        view = self._live_view(self.options.table)
        view.follow(source, self.options.every).awaitTermination()
        self._show(view.read())

    def metrics(self) -> None:
        """Answer a request for metrics by dimensions."""
        warehouse = Warehouse.published(self.lake, self.settings)
        asked = self.options
        shape = asked.metrics, asked.by, asked.grain, asked.order
        self._show(
            query_metrics(warehouse, *shape, asked.since, asked.until, asked.where)
        )

    def sql(self) -> None:
        """Run SQL over the staging models and marts."""
        Warehouse.published(self.lake, self.settings).create_views()
        self._show(self.spark.sql(self.options.text))

    def failures(self) -> None:
        """Show what fails each data check of a model."""
        rows = Warehouse.published(self.lake, self.settings).model(self.options.model)
        for check in declared_checks(self.settings)[self.options.model]:
            print(f"{check.name} on {check.column}")
            self._show(get_failing_rows(rows, check))

    def query(self) -> None:
        """Run a ready-made query over landed tables."""
        function = named_queries()[self.options.name]
        arguments = [self.spark, self.options.landing, self.settings]
        result = function(*arguments[: len(inspect.signature(function).parameters)])
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            self._show(result)

    def _live_view(self, table: str) -> views.LiveView:
        match table:
            case "state_history":
                return views.MonthlyHistory(self.lake, STATES)
            case "arrival_history":
                return views.MonthlyHistory(self.lake, ARRIVALS)
            case "decoded_flights":
                return views.DecodedFlights(self.lake)
            case "latest_positions":
                return views.LatestPositions(self.lake)
        view = {
            "congestion_history": views.CongestionSeries,
            "arrivals_daily": views.DailyArrivals,
            "route_totals": views.RouteTotals,
        }[table]
        return view(self.lake, self.landing["airport_catalog"], self.settings)

    def _show(self, rows: DataFrame) -> None:
        rows.show(self.options.rows, truncate=False)


def _epoch(text: str) -> int:
    if text.isdigit():
        return int(text)
    moment = datetime.fromisoformat(text)
    return int(moment.replace(tzinfo=moment.tzinfo or UTC).timestamp())


def _names(text: str) -> list[str]:
    return text.split(",")


def _box(text: str) -> Box:
    return Box(*map(float, _names(text)))


def _centres(text: str) -> tuple[tuple[float, float], ...]:
    degrees = list(map(float, _names(text)))
    return tuple(zip(degrees[::2], degrees[1::2], strict=True))


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument(
        "--as-of",
        type=_epoch,
        default=int(time.time()),
        help="epoch or ISO time; default: now",
    )
    shared.add_argument(
        "--country", default=Settings.country, help="ISO code of the home country"
    )
    shared.add_argument("--zone", default=Settings.zone, help="zone of local dates")
    shared.add_argument("--radius-km", type=float, default=Settings.radius_km)
    shared.add_argument("--recent-days", type=int, default=Settings.recent_days)
    shared.add_argument(
        "--box", type=_box, default=Settings.box, help="south,north,west,east"
    )
    shared.add_argument(
        "--query-centres",
        type=_centres,
        default=Settings.query_centres,
        help="lat,lon,lat,lon,...",
    )
    shared.add_argument(
        "--query-radius-km", type=float, default=Settings.query_radius_km
    )
    shared.add_argument(
        "--max-domestic-km", type=float, default=Settings.max_domestic_km
    )
    shared.add_argument(
        "--rows", type=int, default=50, help="how many result rows to print"
    )
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *folders: str) -> argparse.ArgumentParser:
        added = commands.add_parser(run.__name__, parents=[shared], help=run.__doc__)
        added.set_defaults(run=run)
        for folder in folders:
            added.add_argument(folder, help=f"the {folder} folder")
        return added

    for job in (Commands.refresh, Commands.load, Commands.collect, Commands.migrate):
        command(job, "landing", "lake")
    command(Commands.changes, "landing", "lake")
    command(Commands.build, "lake")
    command(Commands.export, "lake")
    command(Commands.briefing, "lake")
    command(Commands.sql, "lake").add_argument("text")
    command(Commands.failures, "lake").add_argument("model", choices=MODELS)

    stream = command(Commands.stream, "landing", "lake")
    stream.add_argument("table", choices=_STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int, default=10_000)

    metrics = command(Commands.metrics, "lake")
    described = " ".join(
        f"{name}: {metric.description}" for name, metric in METRICS.items()
    )
    metrics.add_argument("metrics", type=_names, help=f"comma-separated. {described}")
    metrics.add_argument(
        "--by", type=_names, default=[], help="comma-separated dimensions"
    )
    metrics.add_argument("--grain", choices=GRAINS, default="day")
    metrics.add_argument(
        "--order", type=_names, default=[], help="such as --order=-total_arrivals"
    )
    metrics.add_argument(
        "--since", type=date.fromisoformat, help="the first local date"
    )
    metrics.add_argument("--until", type=date.fromisoformat, help="the last local date")
    metrics.add_argument("--where", help="a SQL condition on dimensions")

    query = command(Commands.query, "landing")
    query.add_argument(
        "name", choices=sorted(named_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        return options.run(Commands(spark or build_session(), options)) or 0
    except (BadRequest, FileNotFoundError) as mistake:
        parser.error(str(mistake))
