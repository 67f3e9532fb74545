"""Run configuration: the as-of time, the home country and its geographic parameters."""

from dataclasses import dataclass

HOUR = 3600
DAY = 86400

# 2000-01-01 00:00:00 UTC. An earlier timestamp indicates a faulty clock in the feed.
EARLIEST_PLAUSIBLE_EPOCH = 946684800


@dataclass(frozen=True)
class Box:
    """A latitude/longitude bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. The defaults describe Malaysia.

    Attributes:
        as_of: Reporting time in epoch seconds. Jobs never read the system clock, so reruns
            and backfills are deterministic.
        country: ISO code of the home country.
        zone: Time zone for local dates, either an offset such as ``+08:00`` or a region name.
        radius_km: Radius within which an aircraft counts towards an airport's congestion.
        recent_days: Length of the trailing arrivals window.
        box: Bounding box of the home region.
        query_centres: Latitude and longitude of the centre of each fallback feed radius query.
        query_radius_km: Radius of those queries, 250 nautical miles.
        max_domestic_km: Maximum distance between two home airports, for data quality checks.
    """

    as_of: int
    country: str = "MY"
    zone: str = "+08:00"
    radius_km: float = 50.0
    recent_days: int = 7
    box: Box = Box(south=0.8, north=7.4, west=99.6, east=119.3)
    query_centres: tuple[tuple[float, float], ...] = (
        (2.74, 101.70),
        (1.48, 110.34),
        (5.94, 116.05),
    )
    query_radius_km: float = 463.0
    max_domestic_km: float = 5000.0

    @property
    def recent_since(self) -> int:
        """Inclusive start of the trailing arrivals window, which has no upper bound."""
        return self.as_of - self.recent_days * DAY
