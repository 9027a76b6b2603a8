"""Builders for small test inputs. All users, locations and message texts are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from waymark.marts.enrichment import enrich_messages
from waymark.sources import schemas
from waymark.sources.cities import build_city_dimension

SYDNEY = (-33.9, 151.2)
PERTH = (-32.0, 115.9)
DARWIN = (-12.5, 130.8)
RAW_CITY_ROWS = [
    ("1", "Sydney", "-33,9", "151,2"),
    ("2", "Perth", "-32,0", "115,9"),
    ("3", "Darwin", "-12,5", "130,8"),
]
START_TIME = datetime(2024, 1, 1)
_message_ids = count(1_000_000)


def day(offset: float) -> datetime:
    return START_TIME + timedelta(days=offset)


def make_event(
    kind: str | None, time, place=(None, None), loaded: date | None = None, **payload
) -> dict:
    payload["datetime"] = (
        f"{time:%Y-%m-%d %H:%M:%S}" if isinstance(time, datetime) else time
    )
    return {
        "event_type": kind,
        "lat": place[0],
        "lon": place[1],
        "event": payload,
        "load_date": loaded,
    }


def message(
    sender: int | None, time=START_TIME, place=SYDNEY, to: int | None = None, **fields
) -> dict:
    fields.setdefault("message_id", next(_message_ids))
    return make_event(
        "message", time, place, message_from=sender, message_to=to, **fields
    )


def make_reaction(user, time=START_TIME, **fields) -> dict:
    return make_event("reaction", time, reaction_from=str(user), **fields)


def make_subscription(user, channel: int | None, time=START_TIME, **fields) -> dict:
    return make_event(
        "subscription",
        time,
        subscription_user=str(user),
        subscription_channel=channel,
        **fields,
    )


def make_arrow_table(rows: list, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: str | StructType) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(list(rows), schema), schema)


def make_events_df(spark: SparkSession, events: list[dict]) -> DataFrame:
    return make_df(spark, events, schemas.DATED_EVENTS)


def make_cities_df(spark: SparkSession) -> DataFrame:
    return build_city_dimension(make_df(spark, RAW_CITY_ROWS, schemas.RAW_PLACES))


def make_enriched_messages(
    spark: SparkSession, events: list[dict], **options
) -> DataFrame:
    return enrich_messages(
        make_events_df(spark, events), make_cities_df(spark), **options
    )


def write_events(path: Path, events: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(events, schemas.DATED_EVENTS), path)
    return str(path)


def write_dataset(
    folder: Path,
    events=(),
    new_events=(),
    cities=RAW_CITY_ROWS,
    localities=(),
    city_lines=(),
    app_events=(),
) -> str:
    """Write the input tables in the layout the named queries expect and return the directory path."""
    write_events(folder / "geo_events.parquet", events)
    write_events(folder / "geo_events_new.parquet", new_events)
    write_events(folder / "app_events.parquet", app_events)
    tables = {
        "cities": (cities, schemas.RAW_PLACES),
        "localities": (localities, schemas.RAW_PLACES),
        "city_timezones": (
            [("Perth", "Australia/Perth"), ("Darwin", "Australia/Darwin")],
            schemas.TIMEZONES,
        ),
        "city_file": (list(enumerate(city_lines, 1)), schemas.TEXT_LINES),
        "account_reviews": ([], schemas.REVIEWS),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def haversine(point1, point2) -> float:
    (lat1, lon1), (lat2, lon2) = point1, point2
    if not all(map(math.isfinite, (lat1, lon1, lat2, lon2))):
        return math.nan
    lon_term = (
        math.cos(math.radians(lat1))
        * math.cos(math.radians(lat2))
        * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    )
    return (
        2
        * 6371.0
        * math.asin(
            math.sqrt(
                min(1, max(0, math.sin(math.radians(lat2 - lat1) / 2) ** 2 + lon_term))
            )
        )
    )


def generate_positions(
    rng: random.Random, size: int, spread: float = 0.01
) -> list[tuple[float, float]]:
    """Generate coordinates near cities, the antimeridian or the pole, or out of range. About 20% are duplicates."""
    positions = []
    for _ in range(size):
        lat, lon = rng.choice(
            [
                SYDNEY,
                SYDNEY,
                SYDNEY,
                PERTH,
                DARWIN,
                (-16.3, 180.0),
                (-90.0, None),
                SYDNEY[::-1],
            ]
        )
        lon = (
            rng.uniform(-180, 180)
            if lon is None
            else (rng.gauss(lon, spread) + 180) % 360 - 180
        )
        positions.append(
            rng.choice(positions)
            if positions and rng.random() < 0.2
            else (rng.gauss(lat, spread), lon)
        )
    return positions


EDGE_CASE_CITIES = [
    ("id", "city", "lat", "lng"),
    *RAW_CITY_ROWS,
    RAW_CITY_ROWS[0],
    ("10", "Sydney", "-33,905", "151,21"),
    ("4", None, "-33,89", "151,195"),
    ("x", "Nameless Id", "-32,01", "115,91"),
    ("9", "Darwin Twin", "-12,5", "130,8"),
    ("2", ' Perth; "East"\n', "-31,99", "115,915"),
    ("6", "", "-16,3", "-179,99"),
    ("0", "Nowhere", "NaN", "1e1"),
    ("7", "Unreadable", "1,2,3", None),
]


def generate_edge_case_events(
    rng: random.Random,
    size: int,
    start: datetime,
    days: int,
    message_ids: range,
    users: range,
) -> list[dict]:
    """Generate events skewed toward one user, with frequent ties, duplicate IDs, late arrivals and malformed values."""
    positions = generate_positions(random.Random(0), 120)
    invalid_positions = [
        (None, None),
        (math.nan, 151.0),
        (-33.9, math.inf),
        (0.0, 0.0),
        (None, 115.0),
    ]
    timestamp_formats = ["{:%Y-%m-%d %H:%M:%S}"] * 25 + [
        " {:%Y-%m-%d %H:%M:%S}.123456789",
        "{:%Y-%m-%dT%H:%M:%S}+09:30",
        "{:%Y-%m-%d %H:%M:%S}-02:00",
        "{:%Y-%m-%d}",
        "2024-02-30 10:00:00",
        "",
    ]
    events, time = [], start
    for _ in range(size):
        user = (
            users[0]
            if rng.random() < 0.33
            else users[int(rng.random() ** 2 * len(users))]
        )
        if rng.random() < 0.25:
            time = start + timedelta(
                days=rng.randrange(days), minutes=rng.randrange(0, 1440, 10)
            )
        time += timedelta(seconds=rng.choice([0, 0, 0, 1, 600, 601, 1800, 1801, 3600]))
        is_at_home = user % 2 == 0 and rng.random() < 0.99
        place = (
            positions[(user + (time.month > 10) * 7) % len(positions)]
            if is_at_home
            else rng.choice(positions + invalid_positions)
        )
        load_date = time.date() + timedelta(
            days=rng.choice([0, 0, 0, 0, -1, 1, 45, 90])
        )
        common_fields = {
            "place": place,
            "loaded": None if rng.random() < 0.02 else load_date,
        }
        raw_timestamp = rng.choice(timestamp_formats).format(time)
        raw_user_id = rng.choice([user] * 30 + [f"0{user}", f" {user}", ""])
        event_type_draw = rng.random()
        if event_type_draw < 0.65:
            recipients = [
                user + 1,
                user - 1,
                user + 2,
                user - 2,
                user,
                users[0],
                None,
                user + 100,
            ]
            row = message(
                rng.choice([user] * 50 + [None]),
                raw_timestamp,
                to=rng.choice(users) if user == users[0] else rng.choice(recipients),
                message_id=None if rng.random() < 0.02 else rng.choice(message_ids),
                message=rng.choice(
                    ["hello", "Hello", "", None, 'two\n"lines"', "привет"]
                ),
                message_ts=rng.choice(
                    [None, f"{time - timedelta(days=365):%Y-%m-%d %H:%M:%S}.5"]
                ),
                **common_fields,
            )
        elif event_type_draw < 0.8:
            row = make_reaction(
                raw_user_id,
                raw_timestamp,
                message_from=user,
                message_to=user + 9,
                **common_fields,
            )
        elif event_type_draw < 0.98:
            row = make_subscription(
                raw_user_id,
                rng.choice([5, None, *range(user % 4 * 4, user % 4 * 4 + 8)]),
                raw_timestamp,
                **common_fields,
            )
        else:
            row = {
                **make_event(
                    rng.choice(["Message", "ping", None, "message"]),
                    raw_timestamp,
                    **common_fields,
                ),
                "event": None,
            }
        events += [row] * rng.choice([1] * 20 + [2, 3])
    return events


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    events = generate_edge_case_events(
        rng, 4000, datetime(2024, 8, 1), 157, range(1, 20_000), range(7, 67)
    )
    new_events = generate_edge_case_events(
        rng, 600, datetime(2024, 12, 25), 40, range(15_000, 25_000), range(7, 75)
    )
    # User 500's only message is later superseded by a version from another sender that is closer to a city.
    events.append(
        message(500, day(300), (-20.0, 140.0), message_id=0, loaded=date(2024, 8, 2))
    )
    new_events.append(
        message(501, day(301), SYDNEY, message_id=0, loaded=date(2025, 1, 9))
    )
    localities = [
        (
            rng.choice([str(2**40 + i)] * 9 + ["x"]),
            rng.choice(["Hill", "Dale", None]),
            str(lat),
            str(lon),
        )
        for i, (lat, lon) in enumerate(generate_positions(rng, 200))
    ]
    city_lines = ["id;city;lat;lng", "", ";;;", '1;"Sydney; West";-33,9;151,19;extra']
    city_lines += [";Perth;-32;115.9", "3;;-12;131", "8;Short"]
    localities.append(("1", "Lost", "NaN", "0"))
    # Subscriptions are dense enough for accounts to co-occur by chance, often just under or over one minute apart.
    times = [
        START_TIME
        + timedelta(seconds=30 * rng.randrange(30), microseconds=rng.randrange(2))
        for _ in range(500)
    ]
    app_events = [
        make_subscription(rng.randrange(60, 130), rng.randrange(9), str(time))
        for time in times
    ]
    return write_dataset(
        folder, events, new_events, EDGE_CASE_CITIES, localities, city_lines, app_events
    )
