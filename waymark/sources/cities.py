"""Read and clean the city list and finer-grained gazetteers, and enrich cities with time zones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from waymark.functions.clock import DEFAULT_TIMEZONE, city_timezone
from waymark.functions.parsing import parse_decimal_comma
from waymark.sources.schemas import RAW_PLACES, TIMEZONES
from waymark.sources.snapshots import read_validated

# Major Australian cities by IANA time zone, used when no time zone lookup table is provided.
CITIES_BY_TIMEZONE = {
    "Australia/Adelaide": ("Adelaide",),
    "Australia/Brisbane": (
        "Brisbane",
        "Gold Coast",
        "Townsville",
        "Ipswich",
        "Cairns",
        "Toowoomba",
        "Mackay",
        "Rockhampton",
    ),
    "Australia/Darwin": ("Darwin",),
    "Australia/Hobart": ("Hobart", "Launceston"),
    "Australia/Melbourne": (
        "Melbourne",
        "Cranbourne",
        "Geelong",
        "Ballarat",
        "Bendigo",
    ),
    "Australia/Perth": ("Perth", "Bunbury"),
    "Australia/Sydney": ("Sydney", "Canberra", "Newcastle", "Wollongong", "Maitland"),
}
KNOWN_TIMEZONES = {
    city: zone for zone, cities in CITIES_BY_TIMEZONE.items() for city in cities
}

SEPARATOR = ";"
# These options are required for empty or multiline names to round-trip through CSV.
_VERBATIM_CSV_OPTIONS = {"multiLine": True, "lineSep": "\n", "nullValue": "\0"}


def read_city_text(
    spark: SparkSession, path: str, sep: str = SEPARATOR, verbatim: bool = False
) -> DataFrame:
    """Read ``id;city;lat;lng`` lines as four text columns, by position and without a header.

    Short, long and malformed lines don't fail the read, and empty fields are null. With ``verbatim``, for files
    made by ``write_city_text``, a quoted field may span lines and a quoted empty field stays empty.
    """
    reader = spark.read.options(**(_VERBATIM_CSV_OPTIONS if verbatim else {}))
    return reader.csv(path, schema=RAW_PLACES, sep=sep, escape='"', mode="PERMISSIVE")


def write_city_text(raw_df: DataFrame, path: str, sep: str = SEPARATOR) -> None:
    """Write raw city rows as CSV, preserving whitespace."""
    raw_df.select(*RAW_PLACES.names).write.csv(
        path,
        sep=sep,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def clean_places(
    raw_df: DataFrame, prefix: str = "city", id_type: str = "int"
) -> DataFrame:
    """Parse raw rows into the typed columns ``<prefix>_id, <prefix>_name, lat, lng``.

    Rows with a missing or unparseable coordinate are dropped, including any header row. Rows with an unparseable id
    are kept with a null id.
    """
    return raw_df.select(
        col("id").try_cast(id_type).alias(f"{prefix}_id"),
        col("city").alias(f"{prefix}_name"),
        parse_decimal_comma("lat").alias("lat"),
        parse_decimal_comma("lng").alias("lng"),
    ).filter("lat IS NOT NULL AND lng IS NOT NULL")


def build_city_dimension(
    raw_df: DataFrame,
    timezones: DataFrame | Mapping[str, str] = KNOWN_TIMEZONES,
    default: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Clean the city rows and look up each time zone by exact city name, falling back to ``default``."""
    cities_df = clean_places(raw_df)
    if not isinstance(timezones, DataFrame):
        return cities_df.withColumn(
            "timezone", city_timezone("city_name", timezones, default)
        )
    lookup_df = timezones.select(col("city").alias("city_name"), "timezone")
    return cities_df.join(lookup_df, "city_name", "left").select(
        *cities_df.columns, coalesce("timezone", lit(default)).alias("timezone")
    )


def read_cities(
    spark: SparkSession,
    path: str,
    timezones_path: str | None = None,
    verbatim: bool = False,
) -> DataFrame:
    """Load the city dimension from a CSV file, or from a ``.parquet`` table with the same four string columns."""
    if path.rstrip("/").endswith(".parquet"):
        raw_df = read_validated(spark, path, RAW_PLACES)
    else:
        raw_df = read_city_text(spark, path, verbatim=verbatim)
    return build_city_dimension(
        raw_df,
        (
            read_validated(spark, timezones_path, TIMEZONES)
            if timezones_path
            else KNOWN_TIMEZONES
        ),
    )
