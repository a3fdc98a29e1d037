"""Calendar features: cyclical encodings and campaign windows."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, cos, lit, pmod, sin, when

from basketcast.functions.numeric import snap_to_zero
from basketcast.schema import CAMPAIGNS, KNOWN_LEVELS

Campaigns = Mapping[str, tuple[int, int]]


def cyclical_encode(value: Column, period: int) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine. Values a period apart encode identically."""
    angle = 2 * math.pi * pmod(value, lit(period)) / period
    return snap_to_zero(sin(angle)), snap_to_zero(cos(angle))


def encode_time_of_day(time_of_day: Column) -> Column:
    """Encode morning, afternoon and evening as 0, 1 and 2. Other labels become null."""
    levels = KNOWN_LEVELS["time_of_day"]
    return coalesce(
        *[when(time_of_day == level, code) for code, level in enumerate(levels)]
    )


def encode_campaign_flag(flag: Column) -> Column:
    """Encode a campaign flag (boolean or normalised string) as 1 or 0."""
    text = flag.cast("string")
    return when(text == "true", 1.0).when(text == "false", 0.0)


def get_campaign_name(day: Column, campaigns: Campaigns = CAMPAIGNS) -> Column:
    """Return the name of the campaign active on `day`, or null if there is none."""
    return coalesce(
        *[when(day.between(*days), name) for name, days in campaigns.items()]
    )


def is_in_campaign(day: Column, campaigns: Campaigns = CAMPAIGNS) -> Column:
    """Return whether a campaign is active on `day`, or null if `day` is null."""
    return when(day.isNotNull(), get_campaign_name(day, campaigns).isNotNull())
