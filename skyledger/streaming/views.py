"""Materialized views that are updated incrementally, one micro-batch at a time."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.functions.time import epoch_to_timestamp, seconds_between
from skyledger.models import arrivals, congestion, staging
from skyledger.models.airports import country_airports
from skyledger.operators.dedupe import greatest_per_key
from skyledger.schemas import MARTS, conform_to_schema, build_schema
from skyledger.settings import DAY, EARLIEST_PLAUSIBLE_EPOCH, Settings
from skyledger.sources.arrivals import decode_flights, parse_responses
from skyledger.storage.history import ARRIVALS, PERIOD_COLUMN, STATES, Dataset, History
from skyledger.storage.lake import Lake
from skyledger.storage.table import Table


class LiveView(ABC):
    """A lake table maintained from a stream. Its files and offsets are in ``streams/<name>``."""

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.folder = f"streams/{name}"

    @abstractmethod
    def update(self, batch_df: DataFrame) -> None:
        """Apply a micro-batch. Must be idempotent, including after an interrupted attempt."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last micro-batch."""

    def follow(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint, running every ``interval`` or else until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(
                lambda batch_df, _: self.update(batch_df)
            )
            .option("checkpointLocation", f"{self.lake.root}/{self.folder}/offsets")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.follow(stream_df).awaitTermination()
        return self.read()

    def _latest_versions(self, dataset: Dataset) -> History:
        path = f"{self.lake.root}/{self.folder}/{dataset.name}"
        return History(self.lake.spark, path, dataset, monthly=False)

    def _by_period(self, name: str, schema: StructType) -> Table:
        """Return a table partitioned by period, so that a batch rewrites only the affected periods."""
        partitioned_schema = build_schema(schema, **{PERIOD_COLUMN: "string"})
        return self.lake.table(
            f"{self.folder}/{name}", partitioned_schema, [PERIOD_COLUMN]
        )


class MonthlyHistory(LiveView):
    """The lake's monthly history of a dataset, maintained from a stream of collected rows."""

    def __init__(self, lake: Lake, dataset: Dataset):
        super().__init__(lake, dataset.table)
        self.history = lake.history(dataset)

    def update(self, batch_df: DataFrame) -> None:
        self.history.merge(batch_df)

    def read(self) -> DataFrame:
        return self.history.read()


class DecodedFlights(LiveView):
    """One row per flight, from a stream of responses. Failed or malformed responses are skipped."""

    def __init__(self, lake: Lake):
        super().__init__(lake, "decoded_flights")
        self.flights = self._latest_versions(ARRIVALS)

    def update(self, batch_df: DataFrame) -> None:
        flights_df = decode_flights(
            parse_responses(batch_df), collected=F.col("fetched_at")
        )
        conformed_df = conform_to_schema(flights_df, ARRIVALS.schema).persist()
        try:
            self.flights.merge(conformed_df)
        finally:
            conformed_df.unpersist()

    def read(self) -> DataFrame:
        return self.flights.read()


class LatestPositions(LiveView):
    """The latest valid position per aircraft. Size scales with aircraft count, not stream length."""

    SCHEMA = build_schema(
        icao24="string",
        snapshot_ts="bigint",
        latitude="double",
        longitude="double",
        on_ground="boolean",
        collected_at="bigint",
    )

    def __init__(self, lake: Lake):
        super().__init__(lake, "latest_positions")
        self.table = lake.table(f"{self.folder}/positions", self.SCHEMA)

    def update(self, batch_df: DataFrame) -> None:
        seconds_ahead = seconds_between(F.col("collected_at"), F.col("snapshot_ts"))
        is_plausible = (F.col("snapshot_ts") >= EARLIEST_PLAUSIBLE_EPOCH) & (
            seconds_ahead <= DAY
        )
        valid_df = staging.filter_with_coordinates(batch_df).filter(
            F.col("icao24").isNotNull() & is_plausible
        )
        combined_df = self.read().unionByName(valid_df.select(self.SCHEMA.names))
        self.table.replace(
            greatest_per_key(combined_df, ["icao24"], ["snapshot_ts", "collected_at"])
        )

    def read(self) -> DataFrame:
        return self.table.read()


class CongestionSeries(LiveView):
    """The congestion history, maintained from a stream of collected states.

    Days affected by a batch are recomputed from their stored states. This updates or retracts
    counts from superseded versions and handles snapshots that are split across batches.
    """

    def __init__(self, lake: Lake, catalog: DataFrame, settings: Settings):
        super().__init__(lake, "congestion_history")
        self.home = country_airports(catalog, settings.country)
        self.radius_km = settings.radius_km
        self.states = self._latest_versions(STATES)
        self.series = self._by_period("series", MARTS["congestion_history"])

    def update(self, batch_df: DataFrame) -> None:
        affected_partitions = self.states.merge(batch_df)
        if not affected_partitions:
            return
        positions_df = staging.stage_live_states(self.states.read(affected_partitions))
        recomputed_df = congestion.congestion_history(
            self.home, positions_df, self.radius_km
        )
        output_df = recomputed_df.withColumn(
            PERIOD_COLUMN, STATES.period_of(F.col("snapshot_at"))
        )
        self.series.replace_partitions(
            output_df.hint("rebalance", PERIOD_COLUMN), affected_partitions
        )

    def read(self) -> DataFrame:
        return self.series.read().drop(PERIOD_COLUMN)


class FlightCounts(LiveView):
    """Counts over the latest version of each flight, from a stream of collected arrivals.

    A correction can move a flight to another date or route, but never to another departure
    period. Partial counts are therefore stored per departure period in ``tally``. Each batch
    recomputes them for the affected periods, then re-aggregates every output period that the
    old or new partial counts contribute to.
    """

    def __init__(
        self, lake: Lake, name: str, catalog: DataFrame, settings: Settings, **by: str
    ):
        super().__init__(lake, name)
        self.catalog = catalog
        self.settings = settings
        self.by = [PERIOD_COLUMN, *by]
        self.flights = self._latest_versions(ARRIVALS)
        partial_counts_schema = build_schema(
            arrival_airport_icao="string", **by, flights="bigint"
        )
        self.tally = self._by_period("tally", partial_counts_schema)
        self.counts = self._by_period(
            "counts", self.summarise(self.tally.read([])).schema
        )

    @abstractmethod
    def summarise(self, partial_counts_df: DataFrame) -> DataFrame:
        """Aggregate partial counts into the rows to publish."""

    @abstractmethod
    def published_period(self) -> Column:
        """Return the output period expression, valid for both published rows and partial counts."""

    def update(self, batch_df: DataFrame) -> None:
        affected_partitions = self.flights.merge(batch_df)
        if not affected_partitions:
            return
        departure_ts = epoch_to_timestamp(F.col("first_seen"))
        flights_df = self.flights.read(affected_partitions).withColumn(
            PERIOD_COLUMN, ARRIVALS.period_of(departure_ts)
        )
        recomputed_df = arrivals.aggregate_arrivals(flights_df, self.settings, self.by)
        version = self.tally.version()
        load = self.tally.write(
            recomputed_df.select(self.tally.schema.names).hint(
                "rebalance", PERIOD_COLUMN
            )
        )
        self._publish_counts(self.tally.preview(load), affected_partitions)
        # Publish last, so that a replay can still find the output periods of the old partial counts.
        self.tally.publish(load, onto=version)

    def _publish_counts(
        self, recomputed_df: DataFrame, affected_partitions: list[str]
    ) -> None:
        period = self.published_period()
        old_and_new_df = self.tally.read(affected_partitions).unionByName(recomputed_df)
        output_periods = [
            name for (name,) in old_and_new_df.select(period).distinct().collect()
        ]
        unchanged_df = self.tally.read(
            self.tally.folders().keys() - set(affected_partitions)
        )
        aggregated_df = self.summarise(
            unchanged_df.unionByName(recomputed_df).filter(period.isin(output_periods))
        )
        output_df = aggregated_df.withColumn(PERIOD_COLUMN, period).hint(
            "rebalance", PERIOD_COLUMN
        )
        self.counts.replace_partitions(
            output_df, [f"{PERIOD_COLUMN}={name}" for name in output_periods]
        )

    def read(self) -> DataFrame:
        return self.counts.read().drop(PERIOD_COLUMN)


class DailyArrivals(FlightCounts):
    """Flight counts per destination and local date."""

    def __init__(self, lake: Lake, catalog: DataFrame, settings: Settings):
        super().__init__(lake, "arrivals_daily", catalog, settings, arrival_date="date")

    def summarise(self, partial_counts_df: DataFrame) -> DataFrame:
        return arrivals.arrivals_daily(
            partial_counts_df, country_airports(self.catalog, self.settings.country)
        )

    def published_period(self) -> Column:
        return ARRIVALS.period_of_date(F.col("arrival_date"))


class RouteTotals(FlightCounts):
    """Flight counts per destination code and known origin. Size scales with routes, not time."""

    def __init__(self, lake: Lake, catalog: DataFrame, settings: Settings):
        super().__init__(
            lake, "route_totals", catalog, settings, departure_airport_icao="string"
        )

    def summarise(self, partial_counts_df: DataFrame) -> DataFrame:
        airports_df = staging.stage_airports(self.catalog)
        return (
            arrivals.join_origin_airport(
                partial_counts_df, airports_df, self.settings.country
            )
            .groupBy(
                "arrival_airport_icao",
                "origin_ident",
                "origin_country",
                "is_international",
            )
            .agg(F.sum("flights").alias("flights"))
        )

    def published_period(self) -> Column:
        return F.lit("all")
