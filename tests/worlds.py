"""Small landing datasets. All airports, flights, feed responses and chat replies are synthetic."""

import csv
import io
import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger import Warehouse
from skyledger.queries.defaults import DEFAULT_SETTINGS
from skyledger.schemas import CATALOG, INPUTS, SAMPLE
from skyledger.settings import DAY, HOUR

AS_OF = DEFAULT_SETTINGS.as_of
FEBRUARY = AS_OF - 10 * DAY

Tables = Mapping[str, list[dict]]


def airport(ident: str, latitude=3.0, longitude=101.0, **columns) -> dict:
    """Build a catalog row, by default a domestic airport with scheduled service."""
    return {
        **dict.fromkeys(CATALOG.names, ""),
        "id": str(int.from_bytes(ident.encode()) % 1_000_000_007),
        "ident": ident,
        "type": "large_airport",
        "name": f"{ident} Field",
        "latitude_deg": str(latitude),
        "longitude_deg": str(longitude),
        "iso_country": "MY",
        "scheduled_service": "yes",
        "icao_code": ident,
        "iata_code": ident[1:],
        **columns,
    }


def state(icao24: str | None = "a1", latitude=3.0, longitude=101.0, **columns) -> dict:
    """Build an aircraft state row, by default airborne over the default airport."""
    return {
        "icao24": icao24,
        "latitude": latitude,
        "longitude": longitude,
        "on_ground": False,
        "snapshot_ts": AS_OF - HOUR,
        "source": "primary",
        "collected_at": AS_OF - HOUR,
        **columns,
    }


def flight(
    icao24: str | None = "a1", origin=None, to="QAAA", landed=AS_OF - DAY, **columns
) -> dict:
    """Build a flight row with a default duration of one hour."""
    return {
        "icao24": icao24,
        "est_departure_airport": origin,
        "arrival_airport_icao": to,
        "first_seen": landed and landed - HOUR,
        "last_seen": landed,
        "collected_at": AS_OF - HOUR,
        **columns,
    }


def make_response(body, run_id: int = 1, **columns) -> dict:
    """Build a raw response row for any feed, JSON-encoding the body unless it is text or None."""
    return {
        "run_id": run_id,
        "request_seq": 0,
        "fetched_at": AS_OF - HOUR + run_id,
        "feed": "primary",
        "airport": "QAAA",
        "range_begin": 0,
        "range_end": 0,
        "status": 200,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_state_vector(
    icao24: str | None = "a1", latitude=3.0, longitude=101.0, callsign="QQ1  "
) -> list:
    """Build a complete state vector in the primary feed's format."""
    return [
        *(
            icao24,
            callsign,
            "Nowhere",
            AS_OF - 9,
            AS_OF - 8,
            longitude,
            latitude,
            900.5,
            False,
        ),
        *(120, 45.5, -1.5, [1, 2], 950.0, "0042", False, 0),
    ]


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow landing table. Missing columns are null; response IDs are generated."""
    rows_with_ids = [{"response_id": index, **row} for index, row in enumerate(rows)]
    return pa.Table.from_pylist(rows_with_ids, to_arrow_schema(INPUTS[table_name]))


def to_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Convert rows to a ``DataFrame`` with the landing table's schema."""
    return spark.createDataFrame(to_arrow_table(table_name, rows), INPUTS[table_name])


def make_warehouse(
    spark: SparkSession, settings=DEFAULT_SETTINGS, **tables: list[dict]
) -> Warehouse:
    """Build a warehouse from the given rows, leaving the other raw tables empty."""
    names = (
        "airport_catalog",
        "live_states",
        "state_history",
        "live_arrivals",
        "arrival_history",
    )
    return Warehouse(
        {name: to_dataframe(spark, name, tables.get(name, [])) for name in names},
        settings,
    )


def write_landing_tables(folder: Path, tables: Tables) -> str:
    """Write every landing table to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUTS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only the given columns."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def csv_line(entry: dict) -> str:
    """Serialize a catalog row as a line of the source CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        entry[name] for name in CATALOG.names
    )
    return buffer.getvalue()


def _make_line_rows(lines: list[str]) -> list[dict]:
    return [{"line_no": line_no, "line": line} for line_no, line in enumerate(lines)]


def make_clean_dataset() -> dict[str, list[dict]]:
    """Build a small dataset that passes every data quality check."""
    catalog = [
        airport("QAAA"),
        airport("QBBB", 5.3, 100.3, name=' Bay, "North" é\\ '),
        airport("XCCC", 35.5, 139.8, iso_country="XC"),
    ]
    raw_flight = {
        "icao24": "a3",
        "estDepartureAirport": "XCCC",
        "firstSeen": 1,
        "lastSeen": AS_OF,
    }
    return {
        "airport_catalog": catalog,
        "catalog_lines": _make_line_rows(
            [",".join(CATALOG.names), *map(csv_line, catalog)]
        ),
        "live_states": [state()],
        "state_history": [
            state(snapshot_ts=FEBRUARY, collected_at=FEBRUARY),
            state("a2"),
        ],
        "live_arrivals": [flight("a2", "XCCC")],
        "arrival_history": [
            flight("a1", "QBBB", landed=FEBRUARY, collected_at=FEBRUARY)
        ],
        "state_responses": [
            make_response(
                {
                    "time": AS_OF,
                    "states": [make_state_vector("a3"), make_state_vector("a4")],
                }
            )
        ],
        "arrival_responses": [make_response([raw_flight])],
    }


def make_messy_dataset(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality data so ties, nulls, duplicates and boundary values are common."""
    rng = random.Random(seed)
    catalog = _make_messy_catalog()
    csv_lines = [*map(csv_line, catalog[1:]), csv_line(airport("QBBB", name="Second"))]
    runs = [
        {
            "run_id": run_id,
            "started_at": AS_OF - rng.randrange(3) * 2 * DAY,
            "lookback_s": rng.choice([None, 0, -5, 1, DAY, DAY + 1, 7 * DAY]),
            "airports": rng.choice(
                [None, [], ["QAAA", None, "QAAA"], ["QAAA", "QBBB", "qaaa"]]
            ),
        }
        for run_id in rng.sample(range(100), 24)
    ]
    sample = {
        **dict.fromkeys(SAMPLE.names, ""),
        "icao24": "s1",
        "snapshot_ts": f" {AS_OF} ",
    }
    with_coords = {
        **sample,
        "latitude": " 3.01",
        "longitude": "101",
        "on_ground": " TRUE ",
    }
    return {
        "airport_catalog": catalog,
        "catalog_lines": _make_line_rows(
            [
                '"id","ident"',
                "",
                *csv_lines,
                "77,SHRT,closed",
                "78,LONG" + ",x" * 20,
                "id",
            ]
        ),
        "sample_states": [
            sample,
            with_coords,
            with_coords,
            {**with_coords, "on_ground": "1", "velocity": "?"},
        ],
        "live_states": _make_messy_states(rng, 40),
        "state_history": _make_messy_states(rng, 500),
        "live_arrivals": _make_messy_flights(rng, 250) + _make_messy_flights(rng, 250),
        "arrival_history": _make_messy_flights(rng, 1500),
        "collector_runs": runs,
        "state_responses": [
            row for run in runs for row in _make_messy_state_responses(rng, run)
        ],
        "arrival_responses": [
            row for run in runs for row in _make_messy_arrival_responses(rng, run)
        ],
        "chat_replies": [
            {"reply_id": reply_id, "replied_at": 0, "reply_text": text}
            for reply_id, text in enumerate(_make_messy_chat_replies())
        ],
    }


def _make_messy_catalog() -> list[dict]:
    foreign_country = {"iso_country": "XA"}
    return [
        airport("QAAA", iso_region="MY-01", elevation_ft="12.5"),
        airport(
            "QAAB",
            name="QAAA Field",
            icao_code="QAAA",
            iata_code="",
            elevation_ft="-2.5",
        ),
        airport(
            "QAAC", 3.31, 101.17, name="Éclair", icao_code="QAAA", type="small_airport"
        ),
        airport("QBBB", " 5.3 ", 100.3, name=' Bay, "North" 𝔸\\ ', iata_code="AAA"),
        airport(
            "MY-0001", 1.49, 110.3, icao_code="QDDD", iata_code="", iso_region="MY-02"
        ),
        airport(
            "QEEE",
            "3,5",
            101.2,
            iata_code="aaa",
            elevation_ft="n/a",
            type="medium_airport",
        ),
        airport("QFFF", 6.1, 116.1, scheduled_service="Yes"),
        airport("QGGG", 5.93, 116.04, icao_code=""),
        airport("QHHH", 4.2, 118.3, iso_country="my"),
        airport("QHEL", 3.0, 101.0, type="heliport", id="none"),
        airport("XWST", -16.7, 179.93, **foreign_country),
        airport("XEST", -16.9, -179.81, iso_country="XB"),
        airport("XPOL", 89.87, 14.0, **foreign_country),
        airport("XPOM", 89.62, -163.0, **foreign_country),
        airport("XNAN", "NaN", "inf", **foreign_country),
        *(
            airport(f"XCH{9 - i}", 40.03, 10 + i * 1.07, **foreign_country)
            for i in range(8)
        ),
    ]


def _deduplicate_and_add_repeats(
    rng: random.Random, rows: list[dict], *key_columns: str
) -> list[dict]:
    """Deduplicate by key, as a collection holds one version per key, then add exact duplicates."""
    unique_rows = list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )
    return unique_rows + rng.sample(unique_rows, len(unique_rows) // 10)


def _make_messy_states(rng: random.Random, count: int) -> list[dict]:
    centers = [
        (3, 101),
        (3.2, 101.1),
        (5.3, 100.3),
        (-16.8, 179.7),
        (89.7, 60),
        (40, 13),
        (-60, 3),
    ]
    timestamps = [
        5,
        946684800,
        FEBRUARY,
        AS_OF - 8 * HOUR,
        AS_OF - DAY,
        AS_OF + DAY,
        AS_OF + DAY + 1,
    ]
    rows = [
        state("edge", 0.8, 119.3),
        state("lost", None, None, snapshot_ts=AS_OF - 3 * DAY),
    ]
    for _ in range(count):
        latitude, longitude = (
            value + rng.uniform(-0.3, 0.3) for value in rng.choice(centers)
        )
        row = state(
            rng.choice([None, "", "A1", *(f"a{n}" for n in range(25))]),
            rng.choice([None, *[latitude] * 9]),
            rng.choice([None, *[longitude] * 9]),
            callsign=rng.choice([None, "", "  ", " qq1 ", "QQ2\t"]),
            on_ground=rng.choice([None, True, False]),
            snapshot_ts=rng.choice(timestamps),
            source=rng.choice(["primary", "primary", "fallback", "sample", "Primary"]),
            collected_at=rng.choice(
                [FEBRUARY, AS_OF - 3 * DAY - 1, AS_OF - 3 * DAY, AS_OF]
            ),
        )
        rows.append(row)
    return _deduplicate_and_add_repeats(
        rng, rows, "icao24", "snapshot_ts", "collected_at"
    )


def _make_messy_flight(rng: random.Random) -> dict:
    codes = ["QAAA", "QAAA", "QAAA", "QBBB", "QDDD", "XWST", "MY-0001", ""]
    origins = [
        None,
        None,
        None,
        "qaaa",
        "QAAA\n",
        "QHEL",
        "ZZZZ",
        "XPOL",
        "QEEE",
        "XCH5",
        *codes,
    ]
    departure_ts = (
        AS_OF - rng.choice([1, 2, 7, 8, 12, 20]) * DAY - rng.choice([HOUR, 9 * HOUR])
    )
    duration = rng.choice(
        [HOUR, HOUR, HOUR, HOUR - 1, 2 * HOUR, 8 * HOUR, 0, -60, 30 * DAY]
    )
    return flight(
        rng.choice([None, "a1", "a1", "a2", "a3", "A1"]),
        rng.choice(origins),
        rng.choice(codes),
        callsign=rng.choice([None, "", " QQ1 ", "QQ2", "\tQQ3"]),
        first_seen=rng.choice([None, 7, *[departure_ts] * 20]),
        last_seen=rng.choice([None, *[departure_ts + duration] * 20]),
        collected_at=rng.choice(
            [FEBRUARY, AS_OF - 3 * DAY - 1, AS_OF - 3 * DAY, AS_OF - HOUR]
        ),
        est_arrival_airport=rng.choice([None, "QAAA"]),
    )


def _make_messy_flights(rng: random.Random, count: int) -> list[dict]:
    rows = [_make_messy_flight(rng) for _ in range(count)]
    return _deduplicate_and_add_repeats(
        rng, rows, "icao24", "arrival_airport_icao", "first_seen", "collected_at"
    )


def _make_response_with_random_faults(
    rng: random.Random, run: dict, body, **columns
) -> dict:
    """Build a response, occasionally injecting a failure status or a malformed body."""
    text = json.dumps(body)
    malformed_bodies = [
        None,
        "",
        text[:-1],
        text + " and more",
        text + "]",
        "7",
        "null",
        "[]",
        "{}",
    ]
    malformed_bodies += ['{"ac": "none", "states": {}}', '{"ac": {"lat": 1}}', '""']
    return make_response(
        rng.choice(malformed_bodies) if rng.random() < 0.2 else text,
        run["run_id"],
        status=rng.choice([None, 404, 500, 304, *[200] * 16]),
        fetched_at=run["started_at"] + rng.randrange(2),
        request_seq=rng.randrange(2),
        **columns,
    )


def _make_messy_state_responses(rng: random.Random, run: dict) -> list[dict]:
    vectors = [
        make_state_vector(),
        make_state_vector(callsign=None),
        make_state_vector(None, None),
        make_state_vector("a2")[:6],
        [*make_state_vector("a3", "north"), 9],
        [],
        None,
        7,
        "[redacted]",
    ]
    aircraft = [
        {
            "hex": "a1",
            "flight": "\tQQ1 ",
            "lat": 3.1,
            "lon": 101,
            "alt_baro": 1000,
            "gs": 200.5,
        },
        {"hex": "a1", "lat": 5.3, "lon": 100.3, "alt_baro": "ground"},
        {"hex": "a1", "lat": None, "lon": 100.0},
        {"hex": "A1", "flight": None, "lat": 2, "alt_baro": "high"},
        {"lat": 3.05, "lon": 101.02, "extra": {"hex": "no"}},
        None,
        [1],
        '{"hex": "quoted", "lat": 3}',
    ]
    primary_body = {
        "time": rng.choice([None, 0, FEBRUARY, AS_OF - DAY]),
        "states": rng.choice([None, [], *[rng.choices(vectors, k=6)] * 2]),
    }
    fallback_bodies = [
        {"ac": rng.choice([None, *[rng.choices(aircraft, k=4)] * 4])} for _ in range(3)
    ]
    return [
        _make_response_with_random_faults(rng, run, primary_body),
        *(
            _make_response_with_random_faults(rng, run, body, feed="fallback")
            for body in fallback_bodies
        ),
    ]


def _make_messy_arrival_responses(rng: random.Random, run: dict) -> list[dict]:
    def make_raw_flight() -> dict | int | None:
        row = _make_messy_flight(rng)
        fields = {
            "icao24": row["icao24"],
            "callsign": row["callsign"],
            "estDepartureAirport": row["est_departure_airport"],
            "estArrivalAirport": "ZZZZ",
            "firstSeen": row["first_seen"],
            "lastSeen": rng.choice(["soon", *[row["last_seen"]] * 9]),
        }
        return rng.choice([None, 7, {}, "{rate limited}", *[fields] * 12])

    range_ends = [run["started_at"] - rng.randrange(2) * DAY for _ in range(3)]
    bodies = [
        [make_raw_flight() for _ in range(rng.choice([0, 0, 15]))] for _ in range_ends
    ]
    return [
        _make_response_with_random_faults(
            rng, run, body, range_begin=end - DAY, range_end=end
        )
        for body, end in zip(bodies, range_ends)
    ]


def _make_messy_chat_replies() -> list[str | None]:
    """Build synthetic chat replies with a few valid chart specs and many malformed variants."""

    def make_chart(*values, **fields) -> str:
        points = [
            {"label": f"é{index % 3}", "value": value}
            for index, value in enumerate(values)
        ]
        return json.dumps({"chart": "bar", "data": points, **fields})

    return [
        None,
        "",
        "Traffic is light {today}.",
        make_chart(1, 2.5, -3e20, title="Flights", x_label="", y_label=4),
        f" \n\t{make_chart(1, chart='pie', title=None)}\n",
        f"Here:\n```json\n{make_chart(1)}\n```\nand ```json\n{make_chart(2)}```",
        f"```json\nnot a chart\n``` ```json{make_chart(2)}```",
        f"```JSON\n{make_chart(1)}\n```",
        f"```json\n{make_chart(1)}",
        make_chart(1) + " done",
        make_chart(1) + make_chart(2),
        make_chart(1)[:-1],
        f"[{make_chart(1)}]",
        make_chart(1).replace('"', "'"),
        make_chart(),
        make_chart(True),
        make_chart("7"),
        make_chart(None),
        make_chart(*range(16)),
        make_chart(*range(15), "late"),
        make_chart(1, chart="Bar"),
        make_chart(data=[{"label": 1, "value": 1}]),
        make_chart(data=[{"label": "a", "value": 1}, 7]),
        make_chart(data=[{"label": "a", "value": 1}, None]),
        make_chart(data={"label": "a", "value": 1}),
    ]
