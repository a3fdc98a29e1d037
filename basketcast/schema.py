"""Session table schema, column groups and documented value constraints."""

from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

SESSION_SCHEMA = (
    StructType()
    .add("id", LongType())
    .add("session_id", StringType())
    .add("purchase", LongType())
    .add("age", LongType())
    .add("gender", LongType())
    .add("reviews_read", LongType())
    .add("price", DoubleType())
    .add("discount", LongType())
    .add("category", LongType())
    .add("items_in_cart", LongType())
    .add("time_of_day", StringType())
    .add("email_interaction", LongType())
    .add("device_type", StringType())
    .add("payment_method", StringType())
    .add("referral_source", StringType())
    .add("socioeconomic_status_score", DoubleType())
    .add("engagement_score", DoubleType())
    .add("day_index", LongType())
    .add("campaign_period", BooleanType())
    .add("pm_rs_combo", StringType())
    .add("price_sine", DoubleType())
    .add("ab_bucket", DoubleType())
)
SESSION_COLUMNS = tuple(SESSION_SCHEMA.names)

KEYS = ("id", "session_id")
LABEL = "purchase"

# Factors are categorical features and measures are numeric features, both in schema order.
FACTORS = (
    "time_of_day",
    "device_type",
    "payment_method",
    "referral_source",
    "campaign_period",
    "pm_rs_combo",
)
MEASURES = tuple(
    name for name in SESSION_COLUMNS if name not in (*KEYS, LABEL, *FACTORS)
)

# Features derived from the day, the time of day and the campaign flag.
SEASONAL_COLUMNS = (
    "day_sin",
    "day_cos",
    "time_sin",
    "time_cos",
    "campaign_effect",
    "seasonality_score",
)

# First and last day of each marketing campaign.
CAMPAIGNS = {"first": (25, 50), "second": (75, 90)}

# Documented levels of the categorical features, after cleaning.
KNOWN_LEVELS = {
    "time_of_day": ("morning", "afternoon", "evening"),
    "device_type": ("mobile", "desktop", "tablet"),
    "payment_method": ("credit", "paypal", "bank", "cash"),
    "referral_source": ("direct", "social_media", "search_engine", "email", "ads"),
}

# Documented (min, max) values; None means unbounded.
VALUE_RANGES = {
    "purchase": (0, 1),
    "age": (18, 65),
    "gender": (0, 1),
    "reviews_read": (0, None),
    "price": (0, None),
    "discount": (0, 100),
    "category": (0, 4),
    "items_in_cart": (0, None),
    "email_interaction": (0, 1),
    "day_index": (1, 100),
}
