"""Names of the jobs, for the command line and for scheduling by name."""

from __future__ import annotations

from pathlib import Path

from shoplytics.plans import (customers, demographics, features, imports, lines, models, profiling, rankings,
                              rebalance, streaming)

JOBS = {
    "hot_items": rankings.hot_items,
    "hot_items_dedup": rankings.hot_items_dedup,
    "young_merchants": rankings.young_merchants,
    "young_merchants_dedup": rankings.young_merchants_dedup,
    "daily_hot_items": rankings.daily_hot_items,
    "item_ranking_comparison": rankings.item_ranking_comparison,
    "first_actions": rankings.first_actions,
    "log_preview": rankings.log_preview,
    "dedup_log_replays": rankings.dedup_log_replays,
    "approx_hot_items": rankings.approx_hot_items,
    "approx_distinct_buyers_per_merchant": rankings.approx_distinct_buyers_per_merchant,
    "buyer_gender_share": demographics.buyer_gender_share,
    "buyer_age_share": demographics.buyer_age_share,
    "buyer_gender_counts": demographics.buyer_gender_counts,
    "buyer_age_counts": demographics.buyer_age_counts,
    "buyer_age_counts_ranked": demographics.buyer_age_counts_ranked,
    "daily_action_funnel": demographics.daily_action_funnel,
    "user_activity_sessions": demographics.user_activity_sessions,
    "normalized_profiles": profiling.normalized_profiles,
    "age_band_distribution": profiling.age_band_distribution,
    "age_code_distribution": profiling.age_code_distribution,
    "gender_distribution": profiling.gender_distribution,
    "age_gender_crosstab": profiling.age_gender_crosstab,
    "time_stamp_histogram": profiling.time_stamp_histogram,
    "action_type_distribution": profiling.action_type_distribution,
    "user_log_profile": profiling.user_log_profile,
    "user_info_profile": profiling.user_info_profile,
    "pairs_profile": profiling.pairs_profile,
    "approx_log_profile": profiling.approx_log_profile,
    "user_merchant_activity": features.user_merchant_activity,
    "approx_pair_activity": features.approx_pair_activity,
    "train_features": features.train_features,
    "test_features": features.test_features,
    "train_features_zero_fill": features.train_features_zero_fill,
    "test_features_zero_fill": features.test_features_zero_fill,
    "label_non_null_counts": features.label_non_null_counts,
    "feature_correlations_train": features.feature_correlations_train,
    "class_counts": features.class_counts,
    "merchant_repeat_rates": features.merchant_repeat_rates,
    "repeat_rate_by_age_band": features.repeat_rate_by_age_band,
    "parse_log_lines": lines.parse_log_lines,
    "quarantine_log_lines": lines.quarantine_log_lines,
    "item_ranking_from_lines": lines.item_ranking_from_lines,
    "item_ranking_dedup_from_lines": lines.item_ranking_dedup_from_lines,
    "merchant_ranking_from_lines": lines.merchant_ranking_from_lines,
    "merchant_ranking_dedup_from_lines": lines.merchant_ranking_dedup_from_lines,
    "buyer_shares_from_lines": lines.buyer_shares_from_lines,
    "buyer_counts_from_lines": lines.buyer_counts_from_lines,
    "load_log_lines": lines.load_log_lines,
    "import_csv_files": imports.import_csv_files,
    "import_log_files": imports.import_log_files,
    "items_bought_together": customers.items_bought_together,
    "repeat_purchase_cohorts": customers.repeat_purchase_cohorts,
    "customer_segments": customers.customer_segments,
    "recommend_merchants": customers.recommend_merchants,
    "merchant_sales_report": customers.merchant_sales_report,
    "unfinished_purchases": customers.unfinished_purchases,
    "fill_log_gaps": customers.fill_log_gaps,
    "campaign_reach": customers.campaign_reach,
    "predict_sale_day_buyers": customers.predict_sale_day_buyers,
    "crawler_accounts": customers.crawler_accounts,
    "undersample_train": rebalance.undersample_train,
    "minority_neighbours": rebalance.minority_neighbours,
    "smote_oversample": rebalance.smote_oversample,
    "borderline_smote_oversample": rebalance.borderline_smote_oversample,
    "svm_smote_oversample": rebalance.svm_smote_oversample,
    "feature_correlations_oversampled": rebalance.feature_correlations_oversampled,
    "rf_undersampled_predictions": models.rf_undersampled_predictions,
    "lr_undersampled_predictions": models.lr_undersampled_predictions,
    "svm_undersampled_predictions": models.svm_undersampled_predictions,
    "rf_oversampled_predictions": models.rf_oversampled_predictions,
    "gbt_oversampled_predictions": models.gbt_oversampled_predictions,
    "repeat_buyer_run": models.repeat_buyer_run,
    "score_new_buyers": models.score_new_buyers,
    "score_test_pairs_upsert": models.score_test_pairs_upsert,
    "repeat_buyer_evaluation": models.repeat_buyer_evaluation,
    "streaming_hot_items": streaming.streaming_hot_items,
    "streaming_young_merchants": streaming.streaming_young_merchants,
    "streaming_pair_activity": streaming.streaming_pair_activity,
    "streaming_log_ingest": streaming.streaming_log_ingest,
    "streaming_daily_action_counts": streaming.streaming_daily_action_counts,
    "streaming_buyer_gender_share": streaming.streaming_buyer_gender_share,
    "streaming_hot_items_late_drop": streaming.streaming_hot_items_late_drop,
}

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating the result of each job that has an exact SQL form."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
