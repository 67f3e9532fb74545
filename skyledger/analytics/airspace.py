"""Spatial analytics on stored positions and airports with scheduled service ("sites") worldwide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import has_position
from skyledger.functions.numbers import zero_if_null
from skyledger.functions.time import epoch_to_timestamp
from skyledger.operators.graph import connected_components
from skyledger.operators.joins import join_lookup, union_all
from skyledger.operators.spatial import nearest_site, radius_join
from skyledger.storage.history import STATES
from skyledger.storage.scratch import checkpoint

_COORDINATE_COLUMNS = ["latitude", "longitude"]


def find_nearby_aircraft(
    sites: DataFrame, positions: DataFrame, radius_km: float
) -> DataFrame:
    """Return every (site, position) pair at most ``radius_km`` apart."""
    nearby = radius_join(
        positions, sites.select("ident", *_COORDINATE_COLUMNS), radius_km
    )
    return nearby.select("ident", *STATES.key, "on_ground", "distance_km")


def assign_nearest_airport(sites: DataFrame, positions: DataFrame) -> DataFrame:
    """Assign each position to its nearest site, so neighbouring sites don't double-count it."""
    return nearest_site(
        positions.select(*STATES.key, *_COORDINATE_COLUMNS), sites, "ident"
    ).drop(*_COORDINATE_COLUMNS)


def world_congestion(
    sites: DataFrame, positions: DataFrame, radius_km: float
) -> DataFrame:
    """Compute each site's total, mean and peak nearby aircraft, and rank it within its country.

    The mean is taken over all snapshots, without materializing rows for zero counts.
    """
    points = positions.select("snapshot_ts", *_COORDINATE_COLUMNS)
    nearby = radius_join(
        points, sites.select("ident", *_COORDINATE_COLUMNS), radius_km, "left"
    )
    counts = checkpoint(nearby.groupBy("ident", "snapshot_ts").count())
    num_snapshots = counts.select("snapshot_ts").distinct().count()
    earliest_peak = F.min_by("snapshot_ts", F.struct(-F.col("count"), "snapshot_ts"))
    traffic = counts.groupBy("ident").agg(
        F.sum("count").alias("total"),
        F.max("count").alias("peak"),
        earliest_peak.alias("peak_ts"),
    )
    rank_window = Window.partitionBy("iso_country").orderBy(
        F.desc_nulls_last("total"), "ident"
    )
    return (
        sites.filter(F.lit(num_snapshots > 0))
        .join(traffic, "ident", "left")
        .select(
            "ident",
            "iso_country",
            zero_if_null("total").alias("aircraft_total"),
            F.try_divide(zero_if_null("total"), F.lit(num_snapshots)).alias(
                "avg_aircraft"
            ),
            zero_if_null("peak").alias("peak_aircraft"),
            epoch_to_timestamp(F.col("peak_ts")).alias("peak_at"),
            F.row_number().over(rank_window).alias("country_rank"),
        )
    )


def build_density_map(
    positions: DataFrame, cell_degrees: Sequence[float] = (2, 0.5, 0.125)
) -> DataFrame:
    """Count total, airborne and peak positions and distinct aircraft per ``zoom`` and grid cell.

    The peak is the highest position count in a single snapshot. Neither the peak nor the distinct
    count can be rolled up from finer cells, so each cell is grouped both by snapshot and by
    aircraft. Grouping sets do this in one aggregation and limit skew by spreading a hot cell over
    one key per snapshot and one per aircraft.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    size = F.col("size")
    valid_positions = positions.filter(
        latitude.between(-90, 90) & longitude.between(-180, 180)
    )
    sizes = F.posexplode(F.lit([float(degrees) for degrees in cell_degrees])).alias(
        "zoom", "size"
    )
    cell_y = F.least(F.floor(latitude / size), F.ceil(90 / size) - 1)
    cell_x = F.floor(F.when(longitude == 180, -180).otherwise(longitude) / size)
    cell_keys = ["zoom", "cell_y", "cell_x"]
    binned = valid_positions.select("*", sizes).withColumns(
        {"cell_y": cell_y.cast("int"), "cell_x": cell_x.cast("int")}
    )
    counts = binned.groupingSets(
        [[*cell_keys, name] for name in STATES.key], *cell_keys, *STATES.key
    ).agg(
        F.count("*").alias("seen"),
        F.count_if(~F.col("on_ground")).alias("flying"),
        (F.grouping("snapshot_ts") == 0).alias("by_snapshot"),
    )
    position_count, airborne_count = (
        F.when(F.col("by_snapshot"), F.col(name)) for name in ("seen", "flying")
    )
    return counts.groupBy(cell_keys).agg(
        F.sum(position_count).alias("positions"),
        F.sum(airborne_count).alias("airborne"),
        F.count("icao24").alias("aircraft"),
        F.max(position_count).alias("peak_positions"),
    )


def cluster_sites(sites: DataFrame, link_km: float) -> DataFrame:
    """Cluster sites into connected components, linking those at most ``link_km`` apart.

    Returns each site with its coordinates and ``cluster_id``, the lowest ident in its component.
    Co-located sites are linked to one representative, and only that one enters the spatial join.
    """
    sites = checkpoint(sites.select("ident", *_COORDINATE_COLUMNS))
    locations = (
        sites.filter(has_position(*_COORDINATE_COLUMNS))
        .groupBy(_COORDINATE_COLUMNS)
        .agg(F.min("ident").alias("dst"))
    )
    colocated_edges = sites.withColumnRenamed("ident", "src").join(
        locations, _COORDINATE_COLUMNS
    )
    nearby_edges = radius_join(
        locations.withColumnRenamed("dst", "src"), locations, link_km
    )
    components = connected_components(union_all([colocated_edges, nearby_edges])).toDF(
        "ident", "cluster_id"
    )
    return sites.join(components, "ident", "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", "ident")
    )


def compute_catchment_clusters(
    sites: DataFrame, positions: DataFrame, radius_km: float
) -> DataFrame:
    """Cluster sites with overlapping catchment circles and count distinct positions per cluster."""
    members = checkpoint(cluster_sites(sites, 2 * radius_km))
    circles = members.select("cluster_id", *_COORDINATE_COLUMNS).distinct()
    matches = radius_join(
        positions.select(*STATES.key, *_COORDINATE_COLUMNS), circles, radius_km
    )
    positions_and_sites = union_all(
        [
            matches.select(*STATES.key, "cluster_id").distinct().select("cluster_id"),
            members.select("cluster_id", "ident"),
        ]
    )
    clusters = positions_and_sites.groupBy("cluster_id").agg(
        F.count("ident").alias("cluster_size"),
        F.count_if(F.col("ident").isNull()).alias("cluster_aircraft"),
    )
    return join_lookup(members.select("ident", "cluster_id"), clusters, ["cluster_id"])
