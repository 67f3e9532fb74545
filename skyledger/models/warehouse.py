"""Registry of all models by name, wired to their upstream dependencies."""

import copy
import threading
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.concurrency import run_concurrently
from skyledger.functions.geo import HAVERSINE_FUNCTION_SQL
from skyledger.models import airports, arrivals, congestion, staging
from skyledger.schemas import MARTS
from skyledger.settings import Settings
from skyledger.storage.history import STATES
from skyledger.storage.lake import Lake
from skyledger.storage.scratch import checkpoint

STAGING_MODELS = (
    "stage_airports",
    "stage_live_states",
    "stage_state_history",
    "stage_arrivals",
)
MART_MODELS = tuple(MARTS)
MODELS = (*STAGING_MODELS, *MART_MODELS)


class Warehouse:
    """Expose the staging models and marts for a set of raw tables as attributes.

    Each model is a lazy ``DataFrame`` defined on first access, so requesting a model reads only
    the tables it depends on.

    Args:
        raw: Raw tables keyed by name, such as a ``Landing``.
        settings: The reporting time and country.
        share_tally: Deduplicate and aggregate flights once and share the result across all
            arrival marts. Otherwise, each mart reads only the columns and days it needs.
        compacted: Whether the history tables are known to have one row per key, which avoids
            the deduplication shuffle.
    """

    def __init__(
        self,
        raw: Mapping[str, DataFrame],
        settings: Settings,
        share_tally: bool = False,
        compacted: bool = False,
    ):
        self.raw = raw
        self.settings = settings
        self._share_tally = share_tally
        self._compacted = compacted
        self._tallying = threading.Lock()

    @classmethod
    def to_build(cls, lake: Lake, settings: Settings) -> "Warehouse":
        """Create a warehouse from a lake's raw tables, whose histories are compacted on load."""
        return cls(lake.raw_tables(), settings, share_tally=True, compacted=True)

    @classmethod
    def published(cls, lake: Lake, settings: Settings) -> "Warehouse":
        """Create a warehouse that reads materialized marts from the lake where they exist."""
        warehouse = cls.to_build(lake, settings)
        for name in MART_MODELS:
            if lake.mart(name).exists():
                warehouse.use_stored(name, lake.mart(name).read())
        return warehouse

    def model(self, name: str) -> DataFrame:
        """Return the staging model or mart with the given name."""
        if name not in MODELS:
            raise ValueError(f"unknown model {name!r}")
        return getattr(self, name)

    def models(self, names: Sequence[str] = MODELS) -> dict[str, DataFrame]:
        """Return the named models, defined concurrently because some eagerly size a lookup."""
        spark = self.stage_airports.sparkSession
        return dict(
            zip(
                names,
                run_concurrently(spark, (partial(self.model, name) for name in names)),
            )
        )

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Override a model with its materialized data for all models defined after this call."""
        setattr(self, name, df)

    def from_time(self, epoch: int) -> "Warehouse":
        """Return a copy for queries from ``epoch`` onwards, whose models may skip earlier rows."""
        filtered = copy.copy(self)
        filtered.latest_states = self.latest_states.filter(
            F.col("snapshot_ts") >= epoch
        )
        if not self._compacted:
            filtered.flights = staging.flights_landed_since(
                self._flight_versions, epoch
            )
        return filtered

    def create_views(self, names: Sequence[str] = MODELS) -> None:
        """Register models as temporary views, along with the ``haversine_km`` SQL function."""
        for name, df in self.models(names).items():
            df.createOrReplaceTempView(name)
        self.stage_airports.sparkSession.sql(HAVERSINE_FUNCTION_SQL)

    @cached_property
    def stage_airports(self) -> DataFrame:
        """The global airport catalogue with typed columns."""
        return staging.stage_airports(self.raw["airport_catalog"])

    @cached_property
    def stage_live_states(self) -> DataFrame:
        """Aircraft states with coordinates in the current snapshot."""
        return staging.stage_live_states(self.raw["live_states"])

    @cached_property
    def stage_state_history(self) -> DataFrame:
        """States with coordinates, one row per aircraft and stored snapshot."""
        return staging.stage_state_history(self.latest_states)

    @cached_property
    def stage_arrivals(self) -> DataFrame:
        """One row per flight, from history and the live fetch."""
        return staging.stage_arrivals(self.flights)

    @cached_property
    def positions(self) -> DataFrame:
        """The rows of ``stage_state_history`` with their raw columns."""
        return staging.filter_with_coordinates(self.latest_states)

    @cached_property
    def flights(self) -> DataFrame:
        """The rows of ``stage_arrivals`` with their raw columns."""
        if self._compacted:
            history = self.raw["arrival_history"]
            live = self.raw["live_arrivals"]
            return staging.merge_live_flights(history, live)
        return staging.deduplicate_flights(self._flight_versions)

    @cached_property
    def recent_flights(self) -> DataFrame:
        """The ``flights`` in the trailing arrivals window."""
        return staging.flights_landed_since(
            self._flight_versions, self.settings.recent_since
        )

    @cached_property
    def home_airports(self) -> DataFrame:
        """Airports in the configured home country."""
        return airports.country_airports(
            self.raw["airport_catalog"], self.settings.country
        )

    @cached_property
    def airport_distances(self) -> DataFrame:
        """Distances between scheduled home airports."""
        return airports.airport_distances(self.home_airports)

    @cached_property
    def congestion_now(self) -> DataFrame:
        """Aircraft near each scheduled home airport in the current snapshot."""
        return congestion.congestion_now(
            self.home_airports, self.stage_live_states, self.settings.radius_km
        )

    @cached_property
    def congestion_history(self) -> DataFrame:
        """Aircraft near each scheduled home airport in every stored snapshot."""
        return congestion.congestion_history(
            self.home_airports, self.stage_state_history, self.settings.radius_km
        )

    @cached_property
    def arrivals_7d(self) -> DataFrame:
        """Flight counts per destination in the trailing arrivals window."""
        counts = self._tally_by("is_recent", recent_only=True)
        return arrivals.arrivals_7d(
            counts, self.home_airports, self.settings.recent_days
        )

    @cached_property
    def arrivals_daily(self) -> DataFrame:
        """Flight counts per destination and local date."""
        counts = self._tally_by("arrival_date")
        return arrivals.arrivals_daily(counts, self.home_airports)

    @cached_property
    def arrival_origins(self) -> DataFrame:
        """Flight counts per destination, local date and known origin."""
        counts = self._tally_by("arrival_date", "departure_airport_icao")
        return arrivals.arrival_origins(
            counts, self.stage_airports, self.home_airports, self.settings.country
        )

    @cached_property
    def route_totals(self) -> DataFrame:
        """Flight counts per destination and known origin."""
        return arrivals.route_totals(self.arrival_origins)

    @cached_property
    def labelled_distances(self) -> DataFrame:
        """``airport_distances`` with a display code for both airports in each pair."""
        return airports.label_distances(self.airport_distances, self.home_airports)

    @property
    def arrival_tally(self) -> DataFrame:
        """Flight counts grouped by every dimension the arrival marts need, computed once."""
        with self._tallying:
            return self._full_tally

    @cached_property
    def latest_states(self) -> DataFrame:
        """The latest version of every stored state, including those without coordinates."""
        history = self.raw["state_history"]
        return history if self._compacted else STATES.latest(history)

    @cached_property
    def _flight_versions(self) -> DataFrame:
        return staging.union_flight_versions(
            self.raw["arrival_history"], self.raw["live_arrivals"]
        )

    @cached_property
    def _full_tally(self) -> DataFrame:
        return checkpoint(arrivals.aggregate_arrivals(self.flights, self.settings))

    def _tally_by(self, *group_cols: str, recent_only: bool = False) -> DataFrame:
        if self._share_tally:
            return self.arrival_tally
        flights = self.recent_flights if recent_only else self.flights
        return arrivals.aggregate_arrivals(flights, self.settings, group_cols)
