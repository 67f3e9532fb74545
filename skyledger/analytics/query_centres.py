"""Choose the centres of the fallback feed's three query circles to maximize aircraft coverage.

The candidates form a lattice that includes every whole-degree point of the home region, whatever
its size. Their circles divide it into coverage regions, in which all positions are covered by the
same candidates. Spark counts the positions per region once, and the search runs on those counts.

The algorithm is a greedy local search with swaps. Each iteration scores every candidate by its
marginal gain over each subset of the current centres, then evaluates every triple of the top
candidates, so up to three centres can be swapped at once. It stops when coverage no longer
improves. The result is optimal if the whole lattice fits in the shortlist.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import EARTH_RADIUS_KM, haversine_km, in_any_circle, in_box
from skyledger.settings import Box, Settings
from skyledger.storage.scratch import checkpoint, materialize_to_parquet

# Number of candidates compared per iteration. N circles form at most N^2 coverage regions, which
# bounds the number of rows collected to the driver.
_SHORTLIST_SIZE = 200

# Small bounding boxes use a finer lattice, which still includes the whole-degree points.
_REFINEMENT_STEPS = (1 / 64, 1 / 16, 1 / 4, 1 / 2)


@dataclass(frozen=True)
class _Lattice:
    """Grid points at multiples of ``step`` degrees in a bounding box, with row-major ids."""

    step: float
    rows: range
    columns: range

    @classmethod
    def over(cls, box: Box) -> "_Lattice":
        for step in (*_REFINEMENT_STEPS, 1.0):
            rows = range(math.ceil(box.south / step), math.floor(box.north / step) + 1)
            columns = range(math.ceil(box.west / step), math.floor(box.east / step) + 1)
            lattice = cls(step, rows, columns)
            if len(lattice) >= 3 and (len(lattice) <= _SHORTLIST_SIZE or step == 1):
                return lattice
        raise ValueError(f"{box} has no room for three centres")

    def __len__(self) -> int:
        return len(self.rows) * len(self.columns)

    def centre(self, candidate_id: int) -> tuple[float, float]:
        row, column = divmod(candidate_id, len(self.columns))
        return self.rows[row] * self.step, self.columns[column] * self.step


def learn_query_centres(positions: DataFrame, settings: Settings) -> DataFrame:
    """Return the best three centres, west to east, with their coverage and the current baseline."""
    radius = settings.query_radius_km
    in_home_box = in_box("latitude", "longitude", settings.box)
    points = materialize_to_parquet(
        positions.select("latitude", "longitude").filter(in_home_box)
    )
    lattice = _Lattice.over(settings.box)
    selected = _run_local_search(
        checkpoint(_build_coverage_regions(points, lattice, radius)), len(lattice)
    )
    centres = sorted(map(lattice.centre, selected), key=lambda centre: centre[::-1])

    distances = F.array(
        *(haversine_km("latitude", "longitude", *centre) for centre in centres)
    )
    min_distance = F.array_min("distances")
    assigned = points.withColumn("distances", distances).withColumn(
        "centre_no",
        F.when(min_distance <= radius, F.array_position("distances", min_distance)),
    )
    in_baseline = in_any_circle("latitude", "longitude", settings.query_centres, radius)
    centre_stats = [
        F.struct(
            F.lit(centre_no).alias("centre_no"),
            F.lit(latitude).alias("latitude"),
            F.lit(longitude).alias("longitude"),
            F.count_if(F.col("centre_no") == centre_no).alias("covered"),
            F.count("*").alias("box_positions"),
            F.count_if(in_baseline).alias("baseline_covered"),
        )
        for centre_no, (latitude, longitude) in enumerate(centres, start=1)
    ]
    return assigned.agg(F.array(*centre_stats).alias("centres")).select(
        F.inline("centres")
    )


def _build_coverage_regions(
    points: DataFrame, lattice: _Lattice, radius_km: float
) -> DataFrame:
    """Return the covering ``candidates`` and point ``count`` for each coverage region.

    In each lattice row, the candidates that cover a point form a contiguous column range, so a
    region is keyed by the first and last column of each row within the radius.
    """
    latitude = F.radians("latitude")
    longitude = F.col("longitude")
    step = lattice.step
    angular_radius = radius_km / EARTH_RADIUS_KM

    def get_covering_range(row: Column) -> Column:
        row_latitude = F.radians(row * step)
        numerator = math.cos(angular_radius) - F.sin(latitude) * F.sin(row_latitude)
        cosine = F.try_divide(numerator, F.cos(latitude) * F.cos(row_latitude))
        half_width = F.degrees(F.acos(F.greatest(cosine, F.lit(-1.0))))
        first = F.ceil((longitude - half_width) / step)
        last = F.floor((longitude + half_width) / step)
        if len(lattice.columns) * step <= 180:
            first = F.greatest(first, F.lit(lattice.columns[0]))
            last = F.least(last, F.lit(lattice.columns[-1]))
        column_range = F.struct(
            row.alias("row"), first.alias("first"), last.alias("last")
        )
        return F.when(cosine <= 1, F.when(first <= last, column_range))

    def to_candidate_ids(column_range: Column) -> Column:
        """Expand a range to ids. It may cross the antimeridian and re-enter a very wide box."""
        offsets = F.sequence(
            column_range["first"] - lattice.columns[0],
            column_range["last"] - lattice.columns[0],
        )
        wrapped = F.array_distinct(
            F.transform(offsets, lambda c: F.pmod(c, round(360 / step)))
        )
        valid_columns = F.filter(wrapped, lambda column: column < len(lattice.columns))
        row_offset = (column_range["row"] - lattice.rows[0]) * len(lattice.columns)
        return F.transform(
            valid_columns, lambda column: (row_offset + column).cast("int")
        )

    south = F.floor((F.col("latitude") - math.degrees(angular_radius)) / step)
    north = F.ceil((F.col("latitude") + math.degrees(angular_radius)) / step)
    min_row = F.lit(lattice.rows[0])
    max_row = F.lit(lattice.rows[-1])
    rows = F.sequence(
        *(F.least(F.greatest(row, min_row), max_row) for row in (south, north))
    )
    counts = points.groupBy(
        F.array_compact(F.transform(rows, get_covering_range)).alias("runs")
    ).count()
    return counts.select(
        F.flatten(F.transform("runs", to_candidate_ids)).alias("candidates"), "count"
    )


def _run_local_search(regions: DataFrame, num_candidates: int) -> list[int]:
    if num_candidates <= _SHORTLIST_SIZE:
        return _select_best_centres(regions, range(num_candidates))[0]
    selected, best_coverage = [0, 1, 2], -1
    while True:
        proposed, coverage = _select_best_centres(
            regions, sorted({*selected, *_shortlist_candidates(regions, selected)})
        )
        if coverage <= best_coverage:
            return selected
        selected, best_coverage = proposed, coverage


def _shortlist_candidates(regions: DataFrame, selected: list[int]) -> list[int]:
    """Return the top candidates by marginal gain for each subset of the selected centres."""
    subsets = [
        list(subset) for size in range(4) for subset in combinations(selected, size)
    ]
    retained = F.explode(
        F.array(*(F.lit(subset).cast("array<int>") for subset in subsets))
    )
    uncovered = regions.withColumn("kept", retained).filter(
        ~F.arrays_overlap("kept", "candidates")
    )
    exploded = uncovered.select(
        "kept", "count", F.explode("candidates").alias("candidate")
    )
    gains = exploded.groupBy("kept", "candidate").agg(F.sum("count").alias("gain"))
    rank = F.row_number().over(
        Window.partitionBy("kept").orderBy(F.desc("gain"), "candidate")
    )
    shortlist = gains.withColumn("place", rank).filter(
        F.col("place") <= _SHORTLIST_SIZE // len(subsets)
    )
    return [row.candidate for row in shortlist.collect()]


def _select_best_centres(
    regions: DataFrame, shortlist: Sequence[int]
) -> tuple[list[int], float]:
    """Return the best three candidates in ``shortlist`` and the number of points they cover."""
    shortlisted = F.array_intersect(F.lit(list(shortlist)), "candidates")
    region_counts = regions.groupBy(shortlisted).sum("count").collect()
    coverage_matrix = np.zeros((len(region_counts), len(shortlist)), bool)
    for region_index, (candidate_ids, _) in enumerate(region_counts):
        coverage_matrix[region_index, np.searchsorted(shortlist, candidate_ids)] = True
    best_triple, coverage = _find_max_coverage_triple(
        coverage_matrix, np.array([count for _, count in region_counts])
    )
    return [shortlist[index] for index in best_triple], coverage


def _find_max_coverage_triple(
    coverage_matrix: np.ndarray, weights: np.ndarray
) -> tuple[tuple[int, int, int], float]:
    """Return the three column indices that maximize weighted coverage, and that coverage."""
    best_triple, best_coverage = (0, 1, 2), -1.0
    for first in range(coverage_matrix.shape[1] - 2):
        uncovered = ~coverage_matrix[:, first]
        remaining = coverage_matrix[uncovered, first + 1 :].astype(float)
        overlap = remaining.T @ (remaining * weights[uncovered, None])
        single_gains = overlap.diagonal()
        pair_gains = single_gains[:, None] + single_gains[None, :] - overlap
        np.fill_diagonal(pair_gains, -1)
        second, third = np.unravel_index(pair_gains.argmax(), pair_gains.shape)
        coverage = weights[~uncovered].sum() + pair_gains[second, third]
        if coverage > best_coverage:
            best_triple = (first, first + 1 + int(second), first + 1 + int(third))
            best_coverage = coverage
    return best_triple, best_coverage
