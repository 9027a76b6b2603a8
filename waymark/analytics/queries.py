"""Named analytics queries. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from waymark.analytics import (
    deliveries,
    estimates,
    mobility,
    network,
    places,
    recommendations,
    rings,
    stays,
    zones,
)
from waymark.dataset import RUN_TIME, Dataset
from waymark.marts.enrichment import geocode_events
from waymark.sources.events import typed_events
from waymark.sources.scratch import new_scratch_path
from waymark.sources.snapshots import write_snapshot


def message_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message IDs delivered more than once and classify them as duplicates or conflicting versions."""
    return deliveries.message_id_conflicts(Dataset(spark, data_dir).events)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event arrival delays by load date and event type."""
    return deliveries.late_arrivals(Dataset(spark, data_dir).events)


def home_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's home city history with effective date ranges."""
    return mobility.home_city_history(Dataset(spark, data_dir).messages)


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly moves between cities."""
    return mobility.city_flows(Dataset(spark, data_dir).messages)


def travel_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routes of two to four cities in users' travel histories."""
    return mobility.travel_routes(Dataset(spark, data_dir).messages)


def user_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each user's trips away from their home city."""
    return mobility.user_trips(Dataset(spark, data_dir).stored_messages)


def user_mobility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute travel distance and spatial spread metrics for each user."""
    return mobility.user_mobility(Dataset(spark, data_dir).messages)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect position changes that imply an impossible travel speed."""
    return mobility.impossible_travel(Dataset(spark, data_dir).messages)


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect locations where each user stayed at least 20 minutes, with arrival and departure times."""
    return stays.detect_stay_points(Dataset(spark, data_dir).messages)


def nearest_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each message to its nearest suburb or village."""
    dataset = Dataset(spark, data_dir)
    return places.find_nearest_locality(dataset.stored_messages, dataset.raw_localities)


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's five nearest neighbors."""
    return places.find_nearest_users(Dataset(spark, data_dir).stored_positions)


def user_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who were within 1 km and 10 minutes of each other."""
    return places.user_encounters(Dataset(spark, data_dir).messages)


def density_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and users per map tile at three grid resolutions."""
    return places.density_tiles(Dataset(spark, data_dir).messages)


def user_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect dense clusters of users from their latest positions."""
    return places.detect_user_hotspots(Dataset(spark, data_dir).positions)


def zone_activity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions and subscriptions by the user's zone at event time."""
    dataset = Dataset(spark, data_dir)
    return zones.zone_activity_as_of(dataset.stored_messages, dataset.events)


def zone_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users per zone."""
    return zones.zone_active_users(Dataset(spark, data_dir).daily_activity)


def zone_local_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per zone by local weekday and hour."""
    return zones.zone_local_hours(Dataset(spark, data_dir).messages)


def zone_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each zone's monthly users into residents and visitors."""
    return zones.zone_visitors(Dataset(spark, data_dir).messages)


def zone_daily_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by their last known zone at the end of each day."""
    return zones.zone_daily_population(Dataset(spark, data_dir).messages)


def zone_activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a zone's activity far exceeds its trailing average."""
    return zones.zone_activity_spikes(Dataset(spark, data_dir).daily_activity)


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention by zone and month of registration."""
    return zones.registration_cohorts(Dataset(spark, data_dir).daily_activity)


def zone_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by member count in each zone."""
    dataset = Dataset(spark, data_dir)
    return zones.zone_top_channels(dataset.messages, dataset.memberships)


def zone_message_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message traffic between zones."""
    return zones.zone_message_flows(Dataset(spark, data_dir).stored_messages)


def ranked_friend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top five friend recommendations with their ranking signals."""
    dataset = Dataset(spark, data_dir)
    return recommendations.rank_recommendations(
        dataset.stored_positions, dataset.memberships, dataset.contacts, RUN_TIME
    )


def recommendation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pairs that pass each recommendation filter, per zone and radius."""
    dataset = Dataset(spark, data_dir)
    return recommendations.recommendation_funnel(
        dataset.stored_positions, dataset.memberships, dataset.contacts
    )


def recommendation_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degrees of separation for each recommended pair."""
    dataset = Dataset(spark, data_dir)
    return recommendations.compute_recommendation_hops(
        dataset.positions, dataset.memberships, dataset.contacts
    )


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related channels by membership overlap."""
    return network.compute_channel_overlap(Dataset(spark, data_dir).memberships)


def subscription_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect groups of accounts with coordinated channel subscriptions across both event logs."""
    return rings.detect_subscription_rings(Dataset(spark, data_dir).both_logs)


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with highly similar channel sets."""
    return network.find_similar_subscribers(Dataset(spark, data_dir).memberships)


def friends_of_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who are not contacts but have at least two mutual friends."""
    dataset = Dataset(spark, data_dir)
    return network.find_friends_of_friends(dataset.contacts, dataset.memberships)


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and clustering coefficient in the contact graph."""
    return network.count_contact_triangles(Dataset(spark, data_dir).contacts)


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of two-way conversations."""
    return network.find_contact_components(Dataset(spark, data_dir).contacts)


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly message each other."""
    return network.detect_contact_communities(Dataset(spark, data_dir).contacts)


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed messaging graph."""
    return network.compute_user_influence(Dataset(spark, data_dir).contacts)


def infer_user_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a zone for users with no known position from their contacts' locations."""
    dataset = Dataset(spark, data_dir)
    return network.infer_user_zones(dataset.contacts, dataset.messages)


def zone_user_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per zone and month, with rollups, from stored daily sketches."""
    summaries = estimates.build_zone_day_summaries(
        Dataset(spark, data_dir).daily_activity
    )
    return estimates.roll_up_zone_users(
        write_snapshot(summaries, new_scratch_path(spark, "zone-day-summaries"))
    )


def city_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the distance from events to their assigned city."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_city_distance_quantiles(
        geocode_events(typed_events(dataset.events), dataset.cities)
    )


def heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: senders, recipients and channels with at least 0.2% of the traffic."""
    return estimates.find_hot_keys(Dataset(spark, data_dir).events)


def channel_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users who share a channel with each user."""
    return estimates.estimate_channel_peers(Dataset(spark, data_dir).memberships)


def zone_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of zones."""
    return estimates.estimate_zone_overlap(Dataset(spark, data_dir).messages)
