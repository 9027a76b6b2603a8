"""Channel suggestions by item-to-item collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from waymark.analytics.network import compute_channel_overlap
from waymark.operators.ranking import with_global_rank
from waymark.operators.skew import salted_join
from waymark.operators.top_sums import top_sums
from waymark.session import run_concurrently
from waymark.sources.scratch import stage

# Smoothing term added to a channel's size, so that a few members are not treated as strong evidence.
SHRINKAGE = 3
# Probabilities are summed as fixed-point integers, so scores do not depend on summation order.
_EXACT = "decimal(18, 12)"
_UNIT = "0.000000000001"


def find_related_channels(memberships: DataFrame) -> DataFrame:
    """Pair each channel with every ``suggestion`` channel that shares several of its members.

    ``chance`` is the smoothed probability that a member of the channel also subscribes to the suggestion.
    """
    return (
        compute_channel_overlap(memberships)
        .selectExpr(
            "shared_members",
            """stack(2, channel_left, channel_right, members_left, channel_right, channel_left, members_right)
               AS (channel_id, suggestion, members)""",
        )
        .selectExpr(
            "channel_id",
            "suggestion",
            f"CAST(shared_members / (members + {SHRINKAGE}) AS {_EXACT}) AS chance",
        )
    )


def suggest_channels(memberships: DataFrame, top: int = 10) -> DataFrame:
    """Suggest the ``top`` channels each member has not joined, or all of them if there are fewer.

    A channel's score is the sum of its conditional probabilities given each of the user's channels. The most popular
    channels fill any remaining slots.

    No links are pruned. A large channel links to nearly every other, so links are never materialised per member.
    """
    memberships = stage(memberships)
    # Index channels in id order to preserve tie-breaking.
    channel_sizes = with_global_rank(
        memberships.groupBy("channel_id").count(), ["channel_id"]
    ).withColumnRenamed("rank", "number")
    channel_index = channel_sizes.select("channel_id", "number")
    indexed_memberships = stage(
        salted_join(memberships, channel_index, ["channel_id"]).selectExpr(
            "user_id", "number AS channel_id"
        )
    )
    related_channels, size_ranks = run_concurrently(
        memberships.sparkSession,
        lambda: find_related_channels(indexed_memberships),
        lambda: with_global_rank(channel_sizes, [desc("count"), "number"]),
    )
    # Add each user to a synthetic channel -n that links to the n largest channels, with n large enough to include
    # ``top`` channels the user has not joined.
    fallback_memberships = indexed_memberships.groupBy("user_id").agg(
        (-count("*") - top).alias("channel_id")
    )
    fallback_links = (
        fallback_memberships.select("channel_id")
        .distinct()
        .selectExpr("channel_id", "explode(sequence(1, -channel_id)) AS rank")
        .join(size_ranks.select("rank", "number"), "rank")
        .selectExpr(
            "channel_id",
            "number AS suggestion",
            f"CAST(1e-3 / rank AS {_EXACT}) AS chance",
        )
    )
    links = related_channels.unionByName(fallback_links).selectExpr(
        "channel_id AS source",
        "suggestion AS target",
        f"bigint(chance / {_UNIT}) AS weight",
    )
    top_suggestions = top_sums(
        indexed_memberships.unionByName(fallback_memberships).toDF("owner", "source"),
        links,
        top,
    ).selectExpr(
        "owner AS user_id",
        "rank",
        "target AS number",
        f"double(total * {_UNIT}) AS score",
    )
    return salted_join(stage(top_suggestions), channel_index, ["number"]).select(
        "user_id", "rank", "channel_id", "score"
    )


def with_subscription_labels(
    suggestions: DataFrame, holdout_memberships: DataFrame
) -> DataFrame:
    """Add ``joined``: whether the user later subscribed to the suggested channel."""
    labelled = suggestions.join(
        holdout_memberships.withColumn("joined", lit(True)),
        ["user_id", "channel_id"],
        "left",
    )
    return labelled.select(
        *suggestions.columns, col("joined").isNotNull().alias("joined")
    )
