"""Declared columns of every table that enters or leaves the warehouse. Nothing is inferred."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "array<string>": ArrayType(StringType()),
}


class SchemaMismatch(ValueError):
    """A table's column names or types are not the declared ones."""


def build_schema(base: StructType | None = None, /, **columns: str) -> StructType:
    """A schema from ``name="type"`` pairs, after those of ``base``.

    A type that ends in ``not null`` marks a required column. Unlike ``StructType.fromDDL``
    this needs no running session, so schemas can be module constants.
    """
    fields = [
        StructField(
            name, _TYPES[kind.removesuffix(" not null")], not kind.endswith("not null")
        )
        for name, kind in columns.items()
    ]
    return StructType([*(base or []), *fields])


def _string_schema(*names: str) -> StructType:
    return build_schema(**dict.fromkeys(names, "string"))


def _typed_columns(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]


def conform_to_schema(
    rows: DataFrame, schema: StructType, keep_extra: bool = False
) -> DataFrame:
    """Cut ``rows`` to the declared columns, adding the missing ones as typed nulls."""
    present = rows.columns
    declared = [
        f"CAST({name if name in present else 'NULL'} AS {kind}) AS {name}"
        for name, kind in _typed_columns(schema)
    ]
    extra = [f"`{name}`" for name in present if keep_extra and name not in schema.names]
    return rows.selectExpr(*declared, *extra)


def require_schema(rows: DataFrame, schema: StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` on a missing, extra, mistyped or misplaced column."""
    declared = _typed_columns(schema)
    found = rows.dtypes
    if found == declared:
        return
    wanted, actual = dict(declared), dict(found)
    problems = [f"missing column {name}" for name in wanted if name not in actual]
    problems += [f"extra column {name}" for name in actual if name not in wanted]
    problems += [
        f"{name} is {actual[name]}, not {kind}"
        for name, kind in declared
        if actual.get(name, kind) != kind
    ]
    raise SchemaMismatch(
        f"{table}: {'; '.join(problems) or 'columns repeated or out of order'}"
    )


# The columns of the catalogue download, in its order.
CATALOG = _string_schema(
    "id",
    "ident",
    "type",
    "name",
    "latitude_deg",
    "longitude_deg",
    "elevation_ft",
    "continent",
    "iso_country",
    "iso_region",
    "municipality",
    "scheduled_service",
    "icao_code",
    "iata_code",
    "keywords",
)

# The columns of the offline sample snapshot.
SAMPLE = _string_schema(
    "baro_altitude",
    "callsign",
    "geo_altitude",
    "icao24",
    "last_contact",
    "latitude",
    "longitude",
    "on_ground",
    "origin_country",
    "position_source",
    "snapshot_ts",
    "spi",
    "squawk",
    "time_position",
    "true_track",
    "velocity",
    "vertical_rate",
)

STATES = build_schema(
    icao24="string",
    callsign="string",
    origin_country="string",
    longitude="double",
    latitude="double",
    baro_altitude="double",
    on_ground="boolean",
    velocity="double",
    snapshot_ts="bigint",
    source="string",
)

ARRIVALS = build_schema(
    icao24="string",
    callsign="string",
    est_departure_airport="string",
    arrival_airport_icao="string",
    first_seen="bigint",
    last_seen="bigint",
)

_RESPONSE = build_schema(
    response_id="bigint", run_id="bigint", request_seq="int", fetched_at="bigint"
)

# The landed tables.
INPUTS = {
    "airport_catalog": CATALOG,
    "catalog_lines": build_schema(line_no="bigint", line="string"),
    "sample_states": SAMPLE,
    "live_states": STATES,
    "state_history": build_schema(STATES, collected_at="bigint"),
    "live_arrivals": build_schema(
        ARRIVALS,
        est_arrival_airport="string",
        departure_airport_candidates_count="bigint",
    ),
    "arrival_history": build_schema(ARRIVALS, collected_at="bigint"),
    "collector_runs": build_schema(
        run_id="bigint",
        started_at="bigint",
        lookback_s="bigint",
        airports="array<string>",
    ),
    "state_responses": build_schema(
        _RESPONSE, feed="string", status="int", body="string"
    ),
    "arrival_responses": build_schema(
        _RESPONSE,
        airport="string",
        range_begin="bigint",
        range_end="bigint",
        status="int",
        body="string",
    ),
    "chat_replies": build_schema(
        reply_id="bigint", replied_at="timestamp", reply_text="string"
    ),
}

# A new installation has no history yet, and one without credentials never gets arrivals.
OPTIONAL_INPUTS = ("live_arrivals", "state_history", "arrival_history")

# The marts' contracts. Names and types are checked on every write, and nulls by a gated build.
MARTS = {
    "home_airports": build_schema(
        airport_id="int not null",
        ident="string not null",
        airport_type="string not null",
        name="string not null",
        latitude="double not null",
        longitude="double not null",
        elevation_ft="int",
        iso_region="string",
        municipality="string",
        has_scheduled_service="boolean",
        icao_code="string",
        iata_code="string",
    ),
    "airport_distances": build_schema(
        airport_a="string not null",
        airport_a_name="string not null",
        airport_b="string not null",
        airport_b_name="string not null",
        distance_km="double not null",
    ),
    "congestion_now": build_schema(
        ident="string not null",
        name="string not null",
        iata_code="string",
        aircraft_within_50km="bigint not null",
        aircraft_on_ground="bigint not null",
        aircraft_airborne="bigint not null",
        snapshot_at="timestamp",
        data_source="string",
    ),
    "congestion_history": build_schema(
        ident="string not null",
        name="string not null",
        iata_code="string",
        snapshot_at="timestamp not null",
        aircraft_within_50km="bigint not null",
        aircraft_airborne="bigint not null",
    ),
    "arrivals_7d": build_schema(
        arrival_airport_icao="string not null",
        airport_name="string",
        iata_code="string",
        arrivals_7d="bigint not null",
        arrivals_per_day="double not null",
        earliest_arrival="timestamp",
        latest_arrival="timestamp",
    ),
    "arrivals_daily": build_schema(
        arrival_airport_icao="string not null",
        airport_name="string",
        iata_code="string",
        arrival_date="date not null",
        arrivals="bigint not null",
    ),
    "arrival_origins": build_schema(
        arrival_airport_icao="string not null",
        arrival_airport_name="string",
        arrival_date="date not null",
        origin_ident="string not null",
        origin_name="string",
        origin_country="string not null",
        origin_municipality="string",
        is_international="boolean not null",
        flights="bigint not null",
    ),
}

LANDED_FILES = build_schema(file="string", size="bigint", modified="timestamp")

DATE_SPINE = build_schema(date_day="date not null")

CHECK_RESULTS = build_schema(
    model="string", column_name="string", check_name="string", failures="bigint"
)

# The CSV files that the dashboards read, under the names they know them by.
EXTRACTS = {
    "airports_my": MARTS["home_airports"],
    "distances": build_schema(
        MARTS["airport_distances"], iata_a="string", iata_b="string"
    ),
    "congestion": MARTS["congestion_now"],
    "congestion_history": MARTS["congestion_history"],
    "arrivals": MARTS["arrivals_7d"],
    "arrivals_daily": MARTS["arrivals_daily"],
    "arrival_origins": build_schema(
        arrival_airport_icao="string",
        arrival_airport_name="string",
        origin_ident="string",
        origin_name="string",
        origin_country="string",
        is_international="boolean",
        flights="bigint",
    ),
    "meta": build_schema(
        generated_at_utc="string",
        arrivals_available="boolean",
        aircraft_source="string",
    ),
}
