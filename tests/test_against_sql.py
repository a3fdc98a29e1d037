"""Compare every job expressible in SQL against DuckDB, on tables that include edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketcast.plans import (
    evaluation,
    evaluation_sql,
    experiments,
    experiments_sql,
    imputation,
    imputation_sql,
    ingest,
    ingest_sql,
    preparation,
    preparation_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    targeting,
    targeting_sql,
)
from tests.support import assert_same_rows, query_duckdb, collect_rows

REFERENCE_SQL_BY_JOB = {
    ingest.load_session_csv: ingest_sql.LOADED_SESSIONS,
    ingest.csv_rejected_lines: ingest_sql.REJECTED_LINES,
    ingest.csv_schema_inference: ingest_sql.INFERRED_TYPES,
    ingest.merge_session_feed: ingest_sql.MERGED_SESSIONS,
    quality.validate_sessions: quality_sql.VIOLATION_COUNTS,
    quality.session_column_profile: quality_sql.COLUMN_PROFILE,
    quality.campaign_window_check: quality_sql.CAMPAIGN_FLAGS,
    quality.feature_alignment_check: quality_sql.FEATURE_ALIGNMENT,
    quality.category_spelling_audit: quality_sql.SPELLING_AUDIT,
    preparation.clean_categories: preparation_sql.CLEANED_CATEGORIES,
    preparation.impute_mode: preparation_sql.MODE_IMPUTED,
    preparation.one_hot_vocabulary: preparation_sql.VOCABULARY,
    preparation.one_hot_encode: preparation_sql.ENCODED,
    preparation.scale_minmax: preparation_sql.SCALED,
    preparation.seasonality_features: preparation_sql.SEASONAL_FEATURES,
    preparation.interaction_features: preparation_sql.INTERACTIONS,
    imputation.impute_knn: imputation_sql.KNN_IMPUTED,
    imputation.impute_knn_by_day: imputation_sql.FILLS_BY_DAY,
    imputation.knn_donor_list: imputation_sql.DONOR_LIST,
    imputation.imputation_error_by_k: imputation_sql.ERRORS_BY_K,
    evaluation.time_series_folds: evaluation_sql.FOLDS,
    evaluation.class_weight: evaluation_sql.CLASS_WEIGHT,
    evaluation.f1_by_fold: evaluation_sql.F1_BY_FOLD,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.best_threshold: evaluation_sql.BEST_THRESHOLD,
    evaluation.threshold_walk_forward: evaluation_sql.WALK_FORWARD,
    evaluation.score_calibration: evaluation_sql.CALIBRATION,
    experiments.trial_history_export: experiments_sql.TRIAL_HISTORY,
    experiments.best_trial: experiments_sql.BEST_TRIALS,
    experiments.subset_scores_export: experiments_sql.RANKED_SUBSETS,
    experiments.best_subset: experiments_sql.BEST_SUBSETS,
    experiments.stored_model_importance: experiments_sql.GAIN_RANKING,
    scoring.score_stored_model: scoring_sql.LATEST_MODEL_SCORES,
    scoring.project_top_features: scoring_sql.TOP_FEATURES,
    scoring.stored_model_comparison: scoring_sql.LEARNING_CURVES,
    scoring.stored_model_campaigns: scoring_sql.MODEL_CAMPAIGNS,
    targeting.campaign_report: targeting_sql.CAMPAIGN_REPORT,
    targeting.target_list_export: targeting_sql.TARGET_LIST,
    targeting.submission_export: targeting_sql.SUBMISSION,
    targeting.expected_values: targeting_sql.EXPECTED_VALUES,
    targeting.imputed_campaign_report: targeting_sql.IMPUTED_REPORT,
    targeting.daily_target_lists: targeting_sql.DAILY_LISTS,
    targeting.roi_by_list_size: targeting_sql.RETURNS_BY_SIZE,
    targeting.target_mix_by_segment: targeting_sql.SEGMENT_MIX,
    targeting.campaign_backtest: targeting_sql.BACKTEST,
    targeting.campaign_conversion: targeting_sql.CONVERSION_RATES,
}


@pytest.fixture(scope="module")
def results(spark, odd_dir, request):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(lambda job: collect_rows(job(spark, odd_dir)), job)
            for job in jobs
        }


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(results, odd_dir, job):
    assert_same_rows(
        results[job].result(), query_duckdb(odd_dir, REFERENCE_SQL_BY_JOB[job])
    )
