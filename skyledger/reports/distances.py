"""Reports on the distances between airports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.geo import haversine_km
from skyledger.functions.numbers import rounded_ratio, to_tenths
from skyledger.models.airports import filter_scheduled
from skyledger.operators.joins import union_all, unordered_pairs
from skyledger.operators.ordering import top_k


def _expand_both_directions(
    pairs: DataFrame, **endpoint_columns: tuple[str, str]
) -> DataFrame:
    """Expand each pair into one row per direction in a single scan.

    Each ``x=(column_a, column_b)`` argument produces the columns ``from_x`` and ``to_x``.
    """

    def build_direction_struct(from_index: int) -> Column:
        fields = [F.lit(from_index == 0).alias("is_forward")]
        for name, columns in endpoint_columns.items():
            fields.append(F.col(columns[from_index]).alias(f"from_{name}"))
            fields.append(F.col(columns[1 - from_index]).alias(f"to_{name}"))
        return F.struct(*fields)

    return pairs.select(
        F.inline(F.array(build_direction_struct(0), build_direction_struct(1))),
        "distance_km",
    )


_NAME_COLUMNS = ("airport_a_name", "airport_b_name")
_CODE_COLUMNS = ("iata_a", "iata_b")


def distance_stats(distances: DataFrame) -> DataFrame:
    """Return the count, min, max and mean (rounded half to even) of the non-null distances."""
    mean_tenths = rounded_ratio(
        F.sum(to_tenths(F.col("distance_km"))), F.count("distance_km"), half_even=True
    )
    return distances.agg(
        F.count("distance_km").alias("pairs"),
        F.min("distance_km").alias("min_km"),
        F.max("distance_km").alias("max_km"),
        (mean_tenths / 10).alias("mean_km"),
    )


def extreme_pairs(
    distances: DataFrame, k: int = 5, farthest: bool = False
) -> DataFrame:
    """Return the ``k`` closest or farthest airport pairs with their rank."""
    distance_order = F.desc("distance_km") if farthest else F.asc("distance_km")
    non_null_distances = distances.filter(F.col("distance_km").isNotNull())
    kind = F.lit("farthest" if farthest else "closest").alias("kind")
    top_pairs = top_k(non_null_distances, k, [distance_order, "airport_a", "airport_b"])
    return top_pairs.select(kind, "rank_no", *_NAME_COLUMNS, "distance_km")


def distance_summary(distances: DataFrame, k: int = 5) -> DataFrame:
    """Return the closest and farthest pairs, with ``distance_stats`` appended to each row."""
    stats = distance_stats(distances).select(F.struct("*")).scalar()
    extremes = union_all(
        extreme_pairs(distances, k, farthest) for farthest in (False, True)
    )
    return extremes.withColumn("stats", stats).select(*extremes.columns, "stats.*")


def paired_airport_names(airports: DataFrame) -> DataFrame:
    """Return the sorted airport names that a user can select in ``distances_from``.

    The result is empty if there is only one scheduled airport, since it forms no pairs.
    """
    scheduled_airports = filter_scheduled(airports)
    paired_airports = scheduled_airports.filter(
        scheduled_airports.select(F.count("*")).scalar() > 1
    )
    return paired_airports.select("name").distinct().orderBy("name")


def distances_from(distances: DataFrame, name: str | None = None) -> DataFrame:
    """Rank destinations nearest first for the airport ``name``, or for every airport if omitted.

    Airports with the same name share one ranking, in which the pair between them appears once.
    """
    routes = _expand_both_directions(distances, airport=_NAME_COLUMNS)
    routes = routes.filter(
        F.col("is_forward") | (F.col("from_airport") != F.col("to_airport"))
    )
    if name is not None:
        routes = routes.filter(F.col("from_airport") == name)
    distance_window = Window.partitionBy("from_airport").orderBy(
        F.asc_nulls_last("distance_km"), "to_airport"
    )
    rank = F.row_number().over(distance_window)
    return routes.select(
        "from_airport", rank.alias("rank_no"), "to_airport", "distance_km"
    )


def code_names(labelled_distances: DataFrame) -> DataFrame:
    """Map each display ``code`` to its maximum ``airport_b_name``, else ``airport_a_name``."""
    routes = _expand_both_directions(
        labelled_distances, code=_CODE_COLUMNS, name=_NAME_COLUMNS
    )
    name = F.max_by("to_name", F.struct("is_forward", "to_name"))
    return routes.groupBy(F.col("to_code").alias("code")).agg(name.alias("name"))


def symmetric_distances(labelled_distances: DataFrame) -> DataFrame:
    """Return every pair in both directions, with display codes and their airport names."""
    name_lookup = code_names(labelled_distances)
    return (
        _expand_both_directions(
            labelled_distances, ident=("airport_a", "airport_b"), iata=_CODE_COLUMNS
        )
        .join(name_lookup.toDF("from_iata", "from_name"), "from_iata")
        .join(name_lookup.toDF("to_iata", "to_name"), "to_iata")
        .select(
            "from_ident",
            "to_ident",
            "from_iata",
            "to_iata",
            "from_name",
            "to_name",
            "distance_km",
        )
    )


def distance_matrix(labelled_distances: DataFrame) -> DataFrame:
    """Return one row per code with a ``distances_km`` array ordered by destination code.

    Missing distances default to 0.0. If airports share a code, the maximum distance is used.
    """
    routes = _expand_both_directions(labelled_distances, iata=_CODE_COLUMNS)
    diagonal = routes.select("from_iata", F.col("from_iata").alias("to_iata"))
    cells = (
        union_all([routes, diagonal])
        .groupBy("from_iata", "to_iata")
        .agg(F.coalesce(F.max("distance_km"), F.lit(0.0)).alias("km"))
    )
    distance_array = F.sort_array(F.collect_list(F.struct("to_iata", "km")))["km"]
    return cells.groupBy("from_iata").agg(distance_array.alias("distances_km"))


def pivot_matrix(matrix: DataFrame) -> DataFrame:
    """Pivot the matrix to one column per code, with rows sorted by code.

    File formats treat column names as case-insensitive, so collisions get trailing underscores.
    """
    code_rows = matrix.select("from_iata").orderBy("from_iata").collect()
    used_names, columns = {"from_iata"}, []
    for index, (name,) in enumerate(code_rows):
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        columns.append(F.get("distances_km", index).alias(name))
    return matrix.orderBy("from_iata").select("from_iata", *columns)


def country_distance_stats(airports: DataFrame) -> DataFrame:
    """Return the count, min, max and mean of distances between scheduled airports per country pair.

    Averaging rounded distances requires computing each one. Airports at the same location are first
    grouped into one weighted row. Pairs are aggregated in the task that generates them, so
    individual pairs are never shuffled.
    """
    locations = (
        filter_scheduled(airports)
        .groupBy(F.struct("iso_country", "latitude", "longitude").alias("spot"))
        .agg(F.count("*").alias("sites"))
    )
    airport_count = F.col("sites")
    cross_location_pairs = unordered_pairs(locations, "spot").withColumn(
        "pairs", F.col("a_sites") * F.col("b_sites")
    )
    same_location_pairs = locations.filter(airport_count > 1).select(
        F.col("spot").alias("a_spot"),
        F.col("spot").alias("b_spot"),
        F.shiftright(airport_count * (airport_count - 1), 1).alias("pairs"),
    )
    distance_tenths = to_tenths(
        haversine_km(
            "a_spot.latitude", "a_spot.longitude", "b_spot.latitude", "b_spot.longitude"
        )
    )
    pair_distances = union_all([cross_location_pairs, same_location_pairs]).select(
        F.col("a_spot.iso_country").alias("country_a"),
        F.col("b_spot.iso_country").alias("country_b"),
        "pairs",
        distance_tenths.alias("tenths"),
    )
    non_null_pair_count = F.sum(F.when(F.col("tenths").isNotNull(), F.col("pairs")))
    return pair_distances.groupBy("country_a", "country_b").agg(
        F.sum("pairs").alias("pairs"),
        (F.min("tenths") / 10).alias("min_km"),
        (F.max("tenths") / 10).alias("max_km"),
        (F.sum(F.col("tenths") * F.col("pairs")) / non_null_pair_count / 10).alias(
            "mean_km"
        ),
    )
