"""Contact and membership graph analytics. ``contacts`` holds contact pairs; friends are two-way contacts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from waymark.marts.friends import PAIR_KEYS, exclude_contacts
from waymark.marts.users import get_latest_zones
from waymark.operators import graphs, sets, walks
from waymark.operators.skew import allow_skew_split
from waymark.sources.scratch import stage


def build_contact_edges(contacts: DataFrame) -> DataFrame:
    return contacts.selectExpr("user_left AS src", "user_right AS dst")


def build_friend_edges(contacts: DataFrame) -> DataFrame:
    return build_contact_edges(contacts.filter("two_way"))


def get_user_channels(members: DataFrame) -> DataFrame:
    return members.selectExpr("user_id AS owner", "channel_id AS element")


def compute_channel_overlap(members: DataFrame) -> DataFrame:
    """Return channel pairs with at least two members in common, with their sizes and Jaccard similarity."""
    channel_sizes = allow_skew_split(members.groupBy("channel_id").count())
    return (
        sets.find_overlapping_pairs(
            members.selectExpr("channel_id AS owner", "user_id AS element")
        )
        .toDF("channel_left", "channel_right", "shared_members")
        .join(channel_sizes.toDF("channel_left", "members_left"), "channel_left")
        .join(channel_sizes.toDF("channel_right", "members_right"), "channel_right")
        .select(
            "channel_left",
            "channel_right",
            "shared_members",
            "members_left",
            "members_right",
        )
        .withColumn(
            "jaccard",
            expr("shared_members / (members_left + members_right - shared_members)"),
        )
    )


def find_similar_subscribers(
    members: DataFrame, threshold: float = 0.5, min_channels: int = 5
) -> DataFrame:
    """Return user pairs whose channel sets meet the Jaccard similarity ``threshold``, with no false negatives."""
    pairs = sets.find_similar_pairs(get_user_channels(members), threshold, min_channels)
    return pairs.toDF(*PAIR_KEYS, "shared_channels", "jaccard")


def find_friends_of_friends(contacts: DataFrame, members: DataFrame) -> DataFrame:
    """Return non-contact pairs with at least two mutual friends, at any distance, and their shared channel count."""
    contacts = stage(contacts)
    friend_sets = graphs.symmetrize_edges(build_friend_edges(contacts)).toDF(
        "owner", "element"
    )
    non_contact_pairs = exclude_contacts(
        sets.find_overlapping_pairs(friend_sets).toDF(*PAIR_KEYS, "common_friends"),
        contacts,
    )
    return sets.with_shared_count(
        non_contact_pairs, PAIR_KEYS, get_user_channels(members), "shared_channels"
    )


def count_contact_triangles(contacts: DataFrame) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient in the contact graph."""
    return (
        graphs.count_triangles(build_contact_edges(contacts))
        .toDF("user_id", "contacts", "triangles")
        .withColumn(
            "clustering",
            expr(
                "IF(contacts < 2, 0, 2 * triangles / (contacts * double(contacts - 1)))"
            ),
        )
    )


def find_contact_components(contacts: DataFrame) -> DataFrame:
    """Find connected components of the friend graph. Users with only one-way contacts form singleton components."""
    # A two-way contact becomes an edge; a one-way contact becomes two self-loops so both users remain in the graph.
    edges = contacts.selectExpr(
        """stack(2, user_left, IF(two_way, user_right, user_left),
                    IF(two_way, NULL, user_right), user_right) AS (src, dst)"""
    )
    components = graphs.connected_components(edges.filter("src IS NOT NULL").distinct())
    return components.toDF("user_id", "component_id", "component_size")


def detect_contact_communities(contacts: DataFrame) -> DataFrame:
    """Detect densely connected communities in the friend graph."""
    return graphs.detect_communities(build_friend_edges(contacts)).toDF(
        "user_id", "community_id", "community_size"
    )


def compute_user_influence(contacts: DataFrame) -> DataFrame:
    """Compute each user's in-degree (distinct senders) and PageRank in the directed message graph."""
    edges = contacts.selectExpr(
        "stack(2, user_left, user_right, left_to_right, user_right, user_left, right_to_left) AS (src, dst, messages)"
    )
    return walks.page_rank(edges.filter("messages > 0")).toDF(
        "user_id", "senders", "score"
    )


def infer_user_zones(contacts: DataFrame, messages: DataFrame) -> DataFrame:
    """Infer a zone for users who have none in the marts, using label propagation over the contact graph."""
    seed_labels = get_latest_zones(messages).toDF("node", "label")
    return walks.propagate_labels(build_contact_edges(contacts), seed_labels).toDF(
        "user_id", "zone_id", "round_no", "votes"
    )
