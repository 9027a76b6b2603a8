"""Named queries for the intermediate steps of the four data products. Each takes a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from waymark.dataset import Dataset
from waymark.marts import enrichment, friends, users, zones
from waymark.sources import events


def city_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned city dimension with time zones."""
    return Dataset(spark, data_dir).cities


def city_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the revised city list from semicolon-delimited text."""
    return Dataset(spark, data_dir).revised_cities


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested event log into rows with one acting user and one timestamp each."""
    return events.typed_events(Dataset(spark, data_dir).events)


def located_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrichment input: messages with a sender and coordinates, with or without a timestamp."""
    return enrichment.filter_located_messages(Dataset(spark, data_dir).events)


def message_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every located, timestamped message with its nearest city, before deduplication."""
    dataset = Dataset(spark, data_dir)
    return enrichment.enrich_messages(dataset.events, dataset.cities, dedupe=False)


def message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw messages that enrichment drops, deduplicates and keeps."""
    return enrichment.audit_messages(Dataset(spark, data_dir).events)


def geocode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest and second-nearest city for every event with coordinates."""
    dataset = Dataset(spark, data_dir)
    return enrichment.geocode_events(
        events.typed_events(dataset.events), dataset.cities, runner_up=True
    )


def latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last known coordinates, zone and timestamp."""
    return Dataset(spark, data_dir).positions


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and local time of each user's latest message."""
    return users.get_current_city(Dataset(spark, data_dir).messages)


def city_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's consecutive messages from the same city into visits with start and end times."""
    return users.city_visits(Dataset(spark, data_dir).messages)


def travel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's visit count and visited cities in chronological order."""
    return users.travel_history(Dataset(spark, data_dir).messages)


def daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities each user sent messages from on each day."""
    return users.aggregate_daily_presence(Dataset(spark, data_dir).messages)


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's stays: runs of active days in the same city."""
    return users.city_stays(Dataset(spark, data_dir).messages)


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's home city from their latest stay of at least 27 active days."""
    return users.infer_home_city(Dataset(spark, data_dir).messages)


def home_city_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's home city, requiring 27 consecutive calendar days."""
    return users.infer_home_city(Dataset(spark, data_dir).messages, max_gap_days=1)


def registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time and zone of each user's first message."""
    return zones.derive_registrations(Dataset(spark, data_dir).messages)


def activity_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages, registrations, reactions and subscriptions with their zones."""
    dataset = Dataset(spark, data_dir)
    return zones.activity_log(dataset.messages, dataset.events)


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the zone mart's counts by month and zone."""
    return zones.aggregate_monthly_activity(Dataset(spark, data_dir).daily_activity)


def zone_mart_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart with year as an additional grouping key."""
    dataset = Dataset(spark, data_dir)
    return zones.zone_mart(dataset.messages, dataset.events, by_year=True)


def channel_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's channel memberships with the first subscription time."""
    return friends.channel_memberships(Dataset(spark, data_dir).events)


def contact_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs that have exchanged messages, with counts for each direction."""
    return Dataset(spark, data_dir).contacts


def nearby_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of users last seen within one kilometre of each other."""
    return friends.find_nearby_pairs(Dataset(spark, data_dir).stored_positions)


def nearby_channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs within one kilometre that share a channel, including existing contacts."""
    dataset = Dataset(spark, data_dir)
    return friends.find_shared_channel_pairs(dataset.positions, dataset.memberships)
