"""Exact spatial joins on the sphere, expressed as equi-joins.

Points are converted to unit vectors and indexed in a 3D grid of cubic cells. Cell size does not
depend on location, so the poles and the antimeridian need no special handling. A point belongs
to one cell; a site is replicated to every cell in which it could match. Both inputs must have
``latitude`` and ``longitude`` columns.

Temporary columns, for each axis ``x``: ``_x`` is the point's coordinate, ``_site_x`` the site's
and ``_cube_x`` the cell index along that axis.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import (
    chord_length,
    has_position,
    haversine_km,
    haversine_sql,
    unit_vector,
)
from skyledger.operators.joins import join_lookup

_AXES = "xyz"
_SITE_COORDINATE_RENAMES = {
    "latitude": "_site_latitude",
    "longitude": "_site_longitude",
}

# The grid spans -_GRID_EXTENT to _GRID_EXTENT on each axis, slightly more than the unit sphere.
_GRID_EXTENT = 1.001

# A cell ID bit-packs its three axis indices, which limits how small cells can be.
_BITS_PER_AXIS = 20
_MIN_CELL_SIZE = 1e-5

# Far above rounding error and far below any real distance; it only ever adds candidates.
_TOLERANCE = 1e-9

# The nearest-site index splits a cell with more than _CELL_SPLIT_THRESHOLD candidates into
# _SPLIT_FACTOR parts per axis, at most _MAX_LEVELS times. The smallest cells are 12 km wide.
_CELL_SPLIT_THRESHOLD = 6
_SPLIT_FACTOR = 4
_MAX_LEVELS = 5


def radius_join(
    points: DataFrame, sites: DataFrame, radius_km: float, how: str = "inner"
) -> DataFrame:
    """Join each point to every site at most ``radius_km`` away, and add ``distance_km``.

    Cells are as wide as the search diameter, so a site is replicated to at most eight. Points are
    never replicated, and aren't shuffled if the sites can be broadcast. With ``how="left"``,
    unmatched points are kept with null site columns.
    """
    chord_radius = chord_length(radius_km) + _TOLERANCE
    cell_size = max(2 * chord_radius, _MIN_CELL_SIZE)
    site_cells = _prepare_sites(sites)
    for axis in _AXES:
        first, last = (
            _cell_index_sql(f"_site_{axis} {sign} {chord_radius}d", cell_size)
            for sign in "-+"
        )
        site_cells = site_cells.withColumn(
            f"_cube_{axis}", F.expr(f"explode(sequence({first}, {last}))")
        )
    site_cells = site_cells.withColumn("_cube", _cell_id(*_each("_cube_{0}"))).drop(
        *_each("_cube_{0}")
    )
    point_cells = _prepare_points(points).withColumn(
        "_cube", _cell_id(*_each(_cell_index_sql("_{0}", cell_size)))
    )

    distance = haversine_km("latitude", "longitude", *_SITE_COORDINATE_RENAMES.values())
    # The dot product rejects most candidates without any trigonometry.
    prefilter = (
        F.expr(_sum_over_axes_sql("_{0} * _site_{0}"))
        >= 1 - chord_radius**2 / 2 - _TOLERANCE
    )
    joined = join_lookup(
        point_cells, site_cells, ["_cube"], how, prefilter & (distance <= radius_km)
    )
    temp_cols = [
        "_cube",
        *_each("_{0}"),
        *_each("_site_{0}"),
        *_SITE_COORDINATE_RENAMES.values(),
    ]
    return joined.withColumn("distance_km", distance).drop(*temp_cols)


def nearest_site(points: DataFrame, sites: DataFrame, id_col: str) -> DataFrame:
    """Add the ``id_col`` and ``distance_km`` of each point's nearest site.

    There is no search radius. Ties are broken by the smallest ID, and both columns are null only
    if no distance can be computed. The index cells cover the sphere without overlap, so probing a
    point's cell at every level matches exactly one of them. The point is compared with that
    cell's few candidate sites, so no group-by is needed after the join.
    """
    unique_sites = _prepare_sites(
        sites.groupBy("latitude", "longitude").agg(F.min(id_col).alias("_name"))
    )
    cell_ids = [
        _multilevel_cell_id(
            cells_per_axis,
            *_each(_cell_index_sql("_{0}", 2 * _GRID_EXTENT / cells_per_axis)),
        )
        for cells_per_axis in (
            _SPLIT_FACTOR**level for level in range(1, _MAX_LEVELS + 1)
        )
    ]
    can_match = has_position("latitude", "longitude") & F.lit(
        not unique_sites.isEmpty()
    )
    probe_cell = F.explode_outer(F.when(can_match, F.array(cell_ids)))
    probes = _prepare_points(points).withColumn("_cube", probe_cell)
    joined = join_lookup(probes, _build_nearest_index(unique_sites), ["_cube"], "left")
    distance_sql = haversine_sql(
        "latitude", "longitude", "site._site_latitude", "site._site_longitude"
    )
    nearest_sql = f"array_min(transform(_sites, site -> ({distance_sql} AS distance_km, site._name AS {id_col})))"
    return (
        joined.filter("_sites IS NOT NULL OR _cube IS NULL")
        .withColumn("_best", F.expr(nearest_sql))
        .select(*points.columns, f"_best.{id_col}", "_best.distance_km")
    )


def _build_nearest_index(sites: DataFrame) -> DataFrame:
    """Build an adaptive grid index that maps each cell to its candidate nearest ``_sites``.

    A site is pruned if the anchor (the site nearest the cell centre) is closer everywhere in the
    cell. A point ``p`` is closer to site ``s`` than to anchor ``a`` if ``p . (s - a) > 0``; that
    is linear in ``p``, so its maximum is at a corner. ``_cuts`` is the number of cells per axis
    at the cell's level.
    """
    cell_size = f"({2 * _GRID_EXTENT}d / _cuts)"
    centre = f"((_cube_{{0}} + 0.5d) * {cell_size} - {_GRID_EXTENT}d)"
    anchor_offset = "(_site_{0} - _anchor._site_{0})"
    surface_distance = f"abs(sqrt({_sum_over_axes_sql(f'{centre} * {centre}')}) - 1)"
    intersects_sphere = (
        f"{surface_distance} <= {cell_size} * {math.sqrt(3) / 2 + _TOLERANCE}d"
    )
    is_candidate = f"{_sum_over_axes_sql(f'{centre} * {anchor_offset} + {cell_size} / 2 * abs({anchor_offset})')} >= -{_TOLERANCE}d"
    cell_window = Window.partitionBy("_cuts", *_each("_cube_{0}"))
    dot_product = F.expr(_sum_over_axes_sql(f"{centre} * _site_{{0}}"))
    anchor = F.max(F.struct(dot_product, *_each("_site_{0}"))).over(cell_window)
    split_factor = F.when(
        F.count("*").over(cell_window) > _CELL_SPLIT_THRESHOLD, _SPLIT_FACTOR
    ).otherwise(1)

    site_cells = sites.selectExpr(
        "*", *_each("0 AS _cube_{0}"), "1 AS _cuts", f"{_SPLIT_FACTOR} AS _parts"
    )
    for level in range(_MAX_LEVELS):
        for index_col in _each("_cube_{0}"):
            child_indices = f"explode(sequence({index_col} * _parts, ({index_col} + 1) * _parts - 1))"
            site_cells = site_cells.withColumn(index_col, F.expr(child_indices))
        site_cells = site_cells.withColumn("_cuts", F.expr("_cuts * _parts")).filter(
            intersects_sphere
        )
        if level:
            # Use the parent cell's anchor to prune most sites before the shuffle.
            site_cells = site_cells.filter(is_candidate)
        site_cells = (
            site_cells.withColumn("_anchor", anchor)
            .filter(is_candidate)
            .withColumn("_parts", split_factor)
        )
    return site_cells.groupBy(
        _multilevel_cell_id("_cuts", *_each("_cube_{0}")).alias("_cube")
    ).agg(
        F.collect_list(F.struct("_name", *_SITE_COORDINATE_RENAMES.values())).alias(
            "_sites"
        )
    )


def _prepare_sites(sites: DataFrame) -> DataFrame:
    vector = dict(zip(_each("_site_{0}"), unit_vector("latitude", "longitude")))
    valid_sites = sites.filter(has_position("latitude", "longitude"))
    return valid_sites.withColumns(vector).withColumnsRenamed(_SITE_COORDINATE_RENAMES)


def _prepare_points(points: DataFrame) -> DataFrame:
    """Add unit vector columns to the points.

    The columns are non-nullable to avoid a pushed-down null check that repeats the trigonometry.
    """
    vector = (
        F.coalesce(value, F.lit(0.0)) for value in unit_vector("latitude", "longitude")
    )
    return points.withColumns(dict(zip(_each("_{0}"), vector)))


def _each(template: str) -> list[str]:
    """Format the template once per axis, replacing ``{0}`` with the axis name."""
    return [template.format(axis) for axis in _AXES]


def _sum_over_axes_sql(template: str) -> str:
    """Return SQL that sums the template expression over all axes."""
    return " + ".join(_each(template))


def _cell_index_sql(coordinate: str, cell_size: float) -> str:
    """Return SQL for a coordinate's cell index along one axis."""
    return f"floor(({coordinate} + {_GRID_EXTENT}d) / {cell_size}d)"


def _cell_id(x: str, y: str, z: str) -> Column:
    """Pack a cell's three axis indices into a single join key."""
    packed = f"shiftleft(shiftleft(bigint({x}), {_BITS_PER_AXIS}) + {y}, {_BITS_PER_AXIS}) + {z}"
    return F.expr(f"coalesce({packed}, 0)")


def _multilevel_cell_id(cells_per_axis: int | str, x: str, y: str, z: str) -> Column:
    """Return a cell ID that is unique across levels, given that ``x < cells_per_axis``."""
    return _cell_id(f"{cells_per_axis} + {x}", y, z)
