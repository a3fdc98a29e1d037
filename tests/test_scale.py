"""Scalability tests for query plans, data skew and shared storage."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit, nullif, spark_partition_id

from basketcast import workspace
from basketcast.models.training import ColumnRoles, TrainingSet
from basketcast.operators import lookup, ranking
from basketcast.operators.cleaning import fit_cleaning
from basketcast.operators.imputation import prepare_donors
from basketcast.operators.neighbours import DonorIndex, SimilaritySpec
from basketcast.plans import evaluation, preparation, targeting
from basketcast.schema import FACTORS, MEASURES
from basketcast.streaming.retraining import build_vectors_by_arrival
from tests.support import measured_work


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which a third of the 900 rows share one key."""
    return spark.range(900).selectExpr("id", "if(id % 3 = 0, 50, id % 100) as key")


def test_campaign_report_prunes_columns_and_avoids_global_sort(
    spark, small_dir, plan_of
):
    plan = plan_of(targeting.campaign_report(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "id:bigint,price:double,discount:bigint",
        "id:bigint,purchase_proba:double",
    }


def test_label_filter_is_pushed_down(spark, small_dir, plan_of):
    assert "In(purchase, [0,1])" in plan_of(evaluation.best_threshold(spark, small_dir))


@pytest.mark.parametrize(
    "job",
    [
        preparation.clean_categories,
        preparation.seasonality_features,
        preparation.interaction_features,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, plan_of, job):
    assert not re.search("Exchange|Python|Arrow", plan_of(job(spark, small_dir)))


def test_row_numbering_splits_hot_key_across_partitions(spark):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    keys_df = no_coalesce_spark.range(900).selectExpr(
        "if(id % 3 = 0, 50, id % 100) as key"
    )
    numbered_df = ranking.add_row_numbers(keys_df, ["key"], "place", start=1)
    rows = sorted(numbered_df.select("place", "key", spark_partition_id()).collect())
    assert [row[:2] for row in rows] == list(
        enumerate(sorted(row.key for row in rows), start=1)
    )
    assert len({partition for _, key, partition in rows if key == 50}) > 2


def test_top_n_results_match_above_and_below_heap_limit(hot, monkeypatch):
    def collect_top_rows():
        return sorted(
            ranking.top_n_rows(hot, [desc("key"), "id"], 400, "place").collect()
        )

    heap_rows = collect_top_rows()
    monkeypatch.setattr(ranking, "HEAP_LIMIT", 10)
    assert collect_top_rows() == heap_rows and len(heap_rows) == 400


def test_lookup_join_is_salted_above_broadcast_threshold(
    spark, hot, monkeypatch, plan_of
):
    lookup_df = spark.range(60).selectExpr("id as key", "concat('key ', id) as name")
    broadcast_df = lookup.join_lookup(hot, lookup_df, ["key"], "id")
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    salted_df = lookup.join_lookup(hot, lookup_df, ["key"], "id")
    assert "_salt" in plan_of(salted_df) and "_salt" not in plan_of(broadcast_df)
    assert sorted(salted_df.collect()) == sorted(broadcast_df.collect())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matches = (
        spark.range(200_000)
        .filter(lookup.bloom_might_contain(spark.range(3000), ["id"]))
        .collect()
    )
    assert {row.id for row in matches} >= set(range(3000)) and len(matches) < 3100
    assert (
        spark.range(1000)
        .filter(lookup.bloom_might_contain(spark.range(0), ["id"]))
        .isEmpty()
    )


def test_sparse_join_preserves_unmatched_rows(spark, hot, monkeypatch, plan_of):
    lookup_df = spark.range(45, 60).selectExpr(
        "id as key", "concat('key ', id) as name"
    )
    input_df = hot.withColumn("key", nullif("key", lit(1)))
    expected = sorted(input_df.join(lookup_df, "key", "left").collect(), key=repr)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 16)
    joined_df = lookup.join_lookup(input_df, lookup_df, ["key"], "id", sparse=True)
    assert (
        "Union" in plan_of(joined_df)
        and sorted(joined_df.collect(), key=repr) == expected
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert workspace.new_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.resolve_shared_root(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_cleaning_materializes_full_size_tables_as_parquet(spark):
    input_df = spark.range(60).selectExpr(
        "id", "nullif(id % 9, 0) as `a b`", "string(id % 2) as kind"
    )
    _, imputed_df = fit_cleaning(input_df, keys=["id"])
    assert imputed_df.inputFiles() and all(
        path.endswith(".parquet") for path in imputed_df.inputFiles()
    )
    assert imputed_df.filter("`a b` is not null and kind_1 = id % 2").count() == 60


def test_donor_index_shuffles_only_heavily_duplicated_points(spark):
    columns = [f"x{k}" for k in range(12)]
    exprs = [
        f"double(xxhash64(greatest(id, 99), '{name}')) as {name}" for name in columns
    ]
    similarity = SimilaritySpec(columns)
    input_df = spark.range(4000).selectExpr("id", *exprs)
    with measured_work(spark) as metrics:
        index = DonorIndex(prepare_donors(input_df, similarity), similarity.space, k=3)
    donor_ids = sorted(row.donor_id for row in index.donors.collect())
    assert donor_ids == [0, 1, 2, *range(100, 4000)]
    assert metrics.shuffled_bytes < 4000 * 12 * 8 / 3


def test_training_set_is_stored_as_parquet_despite_column_name_collisions(spark):
    input_df = spark.range(41).selectExpr(
        "id as key",
        "40 - id as id",
        "id % 2 as purchase",
        "id % 5 as features",
        "id % 3 as y",
    )
    training_df = TrainingSet.of_table(
        input_df, ColumnRoles("y", keys=["key"], time="id")
    ).rows
    assert training_df.inputFiles() and all(
        path.endswith(".parquet") for path in training_df.inputFiles()
    )
    actual = sorted(
        map(
            tuple,
            training_df.select("row_position", "id", "purchase", "features").collect(),
        )
    )
    assert actual == [
        (40 - key, key, int(key % 3 == 1), [(40 - key) / 40, key % 2, key % 5 / 4, 0])
        for key in range(40, -1, -1)
    ]


def test_retraining_shuffle_size_is_independent_of_feature_count(spark):
    feature_exprs = [f"id as {name}" for name in MEASURES] + [
        f"' A' as {name}" for name in FACTORS
    ]
    base_exprs = "id", "0 as batch_no", "-id as received_at", "id % 2 as purchase"
    sessions_df = spark.range(300).selectExpr(*base_exprs, *feature_exprs)
    shuffle_bytes = []
    for repeats in (1, 30):
        with measured_work(spark) as metrics:
            vectors_df = build_vectors_by_arrival(
                sessions_df, ["price", "device_type_a"] * repeats
            )
        shuffle_bytes.append(metrics.shuffled_bytes)
        actual = dict(vectors_df.select("row_position", "features").collect())
        assert actual == {299 - id: [id, 1] * repeats for id in range(300)}
    assert shuffle_bytes[1] < 1.05 * shuffle_bytes[0]
