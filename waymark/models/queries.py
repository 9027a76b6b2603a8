"""Named queries for the models. Each trains on data available at the cut-off; later data only supply outcomes."""

from pyspark.sql import DataFrame, SparkSession

from waymark.dataset import CUTOFF_TIME, Dataset
from waymark.marts import enrichment, friends, zones
from waymark.models import (
    accounts,
    channels,
    churn,
    clusters,
    contacts,
    forecast,
    moderation,
    travel,
)
from waymark.models.learning import Backtest
from waymark.sources.events import nullify_message_text
from waymark.sources.scratch import stage

BACKTEST = Backtest(CUTOFF_TIME)


def learned_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sixty zone centres to user positions."""
    data = Dataset(spark, data_dir)
    return clusters.learned_zone_centres(data.positions, data.cities)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity volume, frequency and geographic spread."""
    return clusters.user_segments(Dataset(spark, data_dir).daily_activity)


def channel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten channel suggestions per user, and whether the user later joined each one."""
    data = Dataset(spark, data_dir)
    return channels.with_subscription_labels(
        channels.suggest_channels(data.memberships),
        friends.memberships(data.new_events),
    )


def contact_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recommended pair's probability of first contact, with the actual outcome."""
    data = Dataset(spark, data_dir)
    return contacts.with_contact_labels(
        contacts.predict_contacts(data.messages, data.events, BACKTEST), data.new_events
    )


def user_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recently active user's churn probability, with the actual outcome."""
    data = Dataset(spark, data_dir)
    return churn.with_churn_labels(
        churn.predict_churn(data.events, BACKTEST), data.new_events, BACKTEST
    )


def zone_message_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return four weeks of daily message forecasts per zone, with the flat baseline and actual counts."""
    data = Dataset(spark, data_dir)
    return forecast.with_actuals(
        forecast.forecast_messages(data.messages, BACKTEST), data.new_messages
    )


def next_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted and actual next city."""
    data = Dataset(spark, data_dir)
    predictions = travel.predict_next_city(data.stored_messages, data.cities, BACKTEST)
    return travel.with_actual_city(predictions, data.stored_messages, data.new_messages)


def automated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account with its automation signals and verdict."""
    data = Dataset(spark, data_dir)
    return accounts.flag_automated_accounts(data.events, data.messages)


def account_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score automation risk for accounts across both logs, training on reviews and including later verdicts."""
    data = Dataset(spark, data_dir)
    messages = enrichment.enrich_messages(data.both_logs, data.cities, with_text=False)
    return moderation.score_account_risk(
        moderation.build_behaviour_profiles(data.both_logs, messages),
        data.reviews,
        CUTOFF_TIME,
    )


def zone_mart_without_automated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart, excluding events from accounts flagged as automated."""
    data = Dataset(spark, data_dir)
    flagged = accounts.flag_automated_accounts(data.events, data.messages).filter(
        "is_automated"
    )
    events = accounts.exclude_accounts(
        nullify_message_text(data.events), stage(flagged)
    )
    return zones.zone_mart(
        enrichment.enrich_messages(events, data.cities, with_text=False), events
    )
