"""Seasonal and interaction features."""

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide, when

from basketcast.functions.calendar import (
    encode_campaign_flag,
    cyclical_encode,
    encode_time_of_day,
)
from basketcast.functions.numeric import snap_to_zero
from basketcast.operators.stage import Stage

DAYS_PER_WEEK = 7
TIMES_PER_DAY = 3

# Weight of each term in the seasonality score.
SEASONALITY_WEIGHTS = {"day_sin": 0.4, "time_sin": 0.3, "campaign_effect": 0.3}

# Scaled engagement above this counts as high.
HIGH_ENGAGEMENT_THRESHOLD = 0.5

# Indicator columns used in interaction features.
INTERACTING_INDICATORS = (
    "campaign_period_true",
    "device_type_mobile",
    "device_type_desktop",
    "time_of_day_evening",
    "time_of_day_morning",
)


def add_seasonality(df: DataFrame) -> DataFrame:
    """Add weekly and daily cyclical encodings, the campaign effect and their weighted sum.

    `time_of_day` must already be cleaned. Missing values produce missing features. If an input
    column is absent, its features are omitted and it contributes 0 to the score.
    """
    features = {}
    if "day_index" in df.columns:
        features["day_sin"], features["day_cos"] = cyclical_encode(
            col("day_index"), DAYS_PER_WEEK
        )
    if "time_of_day" in df.columns:
        time_index = encode_time_of_day(col("time_of_day"))
        features["time_sin"], features["time_cos"] = cyclical_encode(
            time_index, TIMES_PER_DAY
        )
    if "campaign_period" in df.columns:
        features["campaign_effect"] = encode_campaign_flag(col("campaign_period"))
    terms = [
        col(name) * weight
        for name, weight in SEASONALITY_WEIGHTS.items()
        if name in features
    ]
    score = snap_to_zero(sum(terms, lit(0.0)))
    return df.withColumns(features).withColumn("seasonality_score", score)


def build_interaction_features(df: DataFrame) -> dict[str, Column]:
    """Build ratio and product feature expressions for a scaled and encoded DataFrame.

    The discount is a fraction after scaling. An indicator column that is absent because its
    category was not seen during fitting defaults to 0.
    """

    def get_indicator(name: str) -> Column:
        return col(name) if name in df.columns else lit(0.0)

    price = col("price")
    discount = col("discount")
    engagement = col("engagement_score")
    email = col("email_interaction")
    return {
        "price_discount_ratio": try_divide(price, 1 + discount),
        "engagement_x_socio": engagement * col("socioeconomic_status_score"),
        "email_x_engagement": email * engagement,
        "effective_price": price * (1 - discount),
        "email_campaign_interaction": email * get_indicator("campaign_period_true"),
        "high_engagement": when(engagement > HIGH_ENGAGEMENT_THRESHOLD, 1.0).otherwise(
            0.0
        ),
        "price_discount_interaction": price * discount,
        "cart_value_proxy": col("items_in_cart") * price,
        "engagement_per_review": try_divide(engagement, col("reviews_read") + 0.01),
        "mobile_evening": get_indicator("device_type_mobile")
        * get_indicator("time_of_day_evening"),
        "desktop_morning": get_indicator("device_type_desktop")
        * get_indicator("time_of_day_morning"),
    }


class SeasonalFeatures(Stage, Transformer):
    """Pipeline stage that applies `add_seasonality`."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_seasonality(dataset)


class InteractionFeatures(Stage, Transformer):
    """Adds the columns from `build_interaction_features` to a scaled and encoded DataFrame."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(build_interaction_features(dataset))
