"""Test cleaning, encoding, scaling and derived features."""

import math

import pytest
from pyspark.ml import Pipeline

from basketcast.operators.categories import (
    CategoryEncoder,
    LabelCleaner,
    clean_labels,
    fit_modes,
)
from basketcast.operators.cleaning import CleaningState, fit_cleaning
from basketcast.operators.columns import get_columns_by_kind
from basketcast.operators.features import InteractionFeatures, add_seasonality
from basketcast.operators.scaling import RangeScaler
from basketcast.schema import SESSION_SCHEMA
from basketcast.workspace import create_small_frame
from tests.support import assert_same_rows, collect_rows, session

# Synthetic misspelt labels mapped to their expected cleaned values.
NORMALIZATION_CASES = {
    "Time_of_Day": {
        " M0rning": "morning",
        "midnight": "morning",
        "night": "night",
        " NaN ": None,
    },
    "payment_method": {
        "Credit card": "credit",
        "pay pal": "paypal",
        "pay-pal": "pay-pal",
    },
    "referral_source": {
        "S0cial media": "social_media",
        "search\nengine": "search\nengine",
    },
    "device_type": {
        "\tTÉLÉ\N{NO-BREAK SPACE}": "télé",
        "ΟΔΟΣ": "οδος",
        "  ": "",
        None: None,
    },
}


@pytest.mark.parametrize("column", NORMALIZATION_CASES)
def test_label_cleaning_is_correct_and_idempotent(spark, column):
    cleaned_df = clean_labels(
        create_small_frame(spark, zip(NORMALIZATION_CASES[column]), f"{column} string")
    )
    assert [row[0] for row in cleaned_df.collect()] == list(
        NORMALIZATION_CASES[column].values()
    )
    assert clean_labels(cleaned_df).collect() == cleaned_df.collect()


def test_selects_columns_by_data_type(spark):
    df = spark.sql(
        "select 1 id, 1.5 money, 2d x, 'a' text, true flag, array(1) list, now() at"
    )
    assert get_columns_by_kind(df, "numeric", exclude=["id"]) == ["money", "x"]
    assert get_columns_by_kind(df, "string") == ["text"]
    assert get_columns_by_kind(df, "non_numeric") == ["text", "flag"]


def test_mode_ties_use_smallest_category_and_unseen_categories_encode_as_zeros(spark):
    train_df = create_small_frame(
        spark, [(x, None) for x in ["b", "a", "b", "a", None]], "x string, y string"
    )
    assert fit_modes(train_df, ["x", "y"]) == {"x": "a", "y": None}
    encoder = CategoryEncoder(factors=["x", "y"]).fit(train_df)
    result = encoder.transform(train_df.union(spark.sql("select 'c', 'c'")))
    assert result.toArrow().to_pydict() == {
        "x_a": [0, 1, 0, 1, 1, 0],
        "x_b": [1, 0, 1, 0, 0, 0],
    }


def test_encoder_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="more than 20 levels"):
        CategoryEncoder(factors=["x"], max_indicators=20).fit(
            spark.range(21).selectExpr("'' || id x")
        )


def test_scaling_preserves_missing_values_and_does_not_clip(spark):
    schema = "a double, b long, c double"
    train_df = create_small_frame(
        spark, [(2, 7, None), (10, 7, math.nan), (math.inf, 7, None)], schema
    )
    test_df = create_small_frame(
        spark, [(4, 7, 1), (18, 9, 1), (math.nan, None, 1)], schema
    )
    result = RangeScaler(columns=train_df.columns).fit(train_df).transform(test_df)
    assert list(map(tuple, result.collect())) == [
        (0.25, 0, None),
        (2, 2, None),
        (None, None, None),
    ]


def test_seasonality_treats_absent_column_as_zero_but_propagates_nulls(spark):
    rows = [(7, "afternoon", True), (-7, None, True)]
    df = create_small_frame(
        spark, rows, "day_index long, time_of_day string, campaign_period boolean"
    )
    scores = [row.seasonality_score for row in add_seasonality(df).collect()]
    assert scores == [pytest.approx(0.559808, abs=1e-6), None]
    without_time_df = add_seasonality(df.drop("time_of_day"))
    assert "time_sin" not in without_time_df.columns
    assert [row.seasonality_score for row in without_time_df.collect()] == [0.3, 0.3]


def test_stages_compose_in_spark_ml_pipeline(spark):
    rows = [
        session(1, price=10.0, discount=0),
        session(2, price=30.0, discount=50, time_of_day="EVE"),
    ]
    df = spark.createDataFrame(rows, SESSION_SCHEMA)
    stages = [LabelCleaner(), CategoryEncoder(), RangeScaler(), InteractionFeatures()]
    second_row = Pipeline(stages=stages).fit(df).transform(df).filter("id = 2").first()
    assert second_row.price_discount_ratio == 0.5
    assert (second_row.mobile_evening, second_row.desktop_morning) == (1, 0)


def test_cleaning_supports_arbitrary_columns_and_save_load_round_trip(spark, tmp_path):
    rows = [
        (1, "A", 1.0, "Red", "x"),
        (2, "B", 5.0, "blue", "x"),
        (3, "C", None, " RED", None),
    ]
    df = create_small_frame(
        spark, rows, "id long, session_id string, size double, hue string, same string"
    )
    with pytest.raises(ValueError, match="absent: session_id"):
        fit_cleaning(df.drop("session_id"))

    state, imputed_df = fit_cleaning(df)
    cleaned_df = state.scale(imputed_df)
    features = ["size", "seasonality_score", "hue_blue", "hue_red", "same_x"]
    assert cleaned_df.columns == ["id", *features, "session_id"]
    assert tuple(cleaned_df.filter("id = 3").first()) == (3, 0, 0, 0, 1, 0, "c")

    state.save(str(tmp_path))
    loaded = CleaningState.load(spark, str(tmp_path))
    assert_same_rows(collect_rows(loaded.transform(df)), collect_rows(cleaned_df))
    with pytest.raises(ValueError, match="absent: hue"):
        loaded.transform(df.drop("hue"))
