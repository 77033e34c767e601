"""Every job of the library by name, each taking (spark, tables_dir).

A tables folder holds ``review_text_epoch.parquet``, ``review_text_iso.parquet``
and ``review_rows.parquet``. The command line (``python -m reviewlens``)
runs jobs from this table.
"""

from __future__ import annotations

from reviewlens.plans import (components, current, epoch, groups, insights, iso, model, pair_updates, recommendations,
                              report_lines, reviewers, rows, sketches, trends)
from reviewlens.streaming import jobs as streaming

JOBS = {
    # Line splitting, ingest and quarantine.
    "split_review_fields": epoch.split_review_fields,
    "malformed_review_lines": epoch.malformed_review_lines,
    "filter_header_rows": iso.filter_header_lines,
    "review_epoch_years": epoch.review_epoch_years,
    "review_iso_years": iso.review_iso_years,
    "ingest_review_lines": epoch.ingest_review_lines,
    "ingest_iso_review_lines": iso.ingest_iso_review_lines,
    "ingest_quoted_reviews": epoch.ingest_quoted_reviews,
    # Reports over the epoch lines.
    "top_words_per_year": epoch.top_words_per_year,
    "top_words_per_year_rome": epoch.top_words_per_year_rome,
    "word_counts_by_year": epoch.word_counts_by_year,
    "product_yearly_avg_score": epoch.product_yearly_avg_score,
    "product_pair_common_users": epoch.product_pair_common_users,
    "product_pairs_min_common_users": epoch.product_pairs_min_common_users,
    "stage_pair_users": epoch.stage_pair_users,
    "product_pair_common_users_staged": epoch.product_pair_common_users_staged,
    # Reports over the ISO lines.
    "leading_word_counts_by_year": iso.leading_word_counts_by_year,
    "leading_words_per_year": iso.leading_words_per_year,
    "product_year_avg_score_iso": iso.product_year_avg_score_iso,
    "product_score_history": iso.product_score_history,
    "first_pair_user_counts": iso.first_pair_user_counts,
    # Typed review rows.
    "filter_required_fields": rows.filter_required_fields,
    "filter_nonblank_summary": rows.filter_nonblank_summary,
    "filter_min_year": rows.filter_min_year,
    "filter_year_range": rows.filter_year_range,
    "filter_valid_score": rows.filter_valid_score,
    "summary_tokens": rows.summary_tokens,
    "summary_leading_words": rows.summary_leading_words,
    "top_words_per_year_rows": rows.top_words_per_year_rows,
    "product_yearly_avg_score_rows": rows.product_yearly_avg_score_rows,
    "product_score_history_rows": rows.product_score_history_rows,
    "product_years_with_valid_score": rows.product_years_with_valid_score,
    "product_avg_score": rows.product_avg_score,
    "product_pair_common_users_rows": rows.product_pair_common_users_rows,
    "user_product_pairs": rows.user_product_pairs,
    "pair_user_row_counts": rows.pair_user_row_counts,
    "user_baskets": rows.user_baskets,
    "multi_product_users": rows.multi_product_users,
    "first_pair_per_user": rows.first_pair_per_user,
    "first_pair_user_counts_rows": rows.first_pair_user_counts_rows,
    # Written reports read back line by line.
    "top_words_report_lines": report_lines.top_words_report_lines,
    "avg_score_report_lines": report_lines.avg_score_report_lines,
    "pair_report_lines": report_lines.pair_report_lines,
    "leading_words_report_lines": report_lines.leading_words_report_lines,
    "score_history_report_lines": report_lines.score_history_report_lines,
    "first_pair_report_lines": report_lines.first_pair_report_lines,
    # Further questions to the reviews.
    "helpfulness_share_by_product": insights.helpfulness_share_by_product,
    "reviewer_activity_by_year": insights.reviewer_activity_by_year,
    "summary_words_by_score": insights.summary_words_by_score,
    "similar_products": insights.similar_products,
    "reviewer_recommendations": recommendations.reviewer_recommendations,
    "late_arrival_lines": insights.late_arrival_lines,
    "current_reviews": current.current_reviews,
    "products_with_similar_reviewers": groups.products_with_similar_reviewers,
    "frequent_product_sets": groups.frequent_product_sets,
    "current_product_pair_common_users": pair_updates.current_product_pair_common_users,
    "summary_word_bursts": trends.summary_word_bursts,
    "product_score_shifts": trends.product_score_shifts,
    "distinctive_words_per_product": trends.distinctive_words_per_product,
    "product_preference_ranking": reviewers.product_preference_ranking,
    "reviewer_core_groups": reviewers.reviewer_core_groups,
    "same_person_reviewer_names": reviewers.same_person_reviewer_names,
    # Graph, model and sketches.
    "product_co_review_components": components.product_co_review_components,
    "summary_positive_model": model.summary_positive_model,
    "summary_positive_model_quality": model.summary_positive_model_quality,
    "approx_common_users_per_pair": sketches.approx_common_users_per_pair,
    "approx_top_words_per_year": sketches.approx_top_words_per_year,
    "approx_distinct_pair_count": sketches.approx_distinct_pair_count,
    # Streaming jobs, run over the whole table and read back.
    "streaming_ingest_review_lines": streaming.streaming_ingest_review_lines,
    "streaming_word_counts_by_year": streaming.streaming_word_counts_by_year,
    "streaming_top_words_per_year": streaming.streaming_top_words_per_year,
    "streaming_product_yearly_avg_score": streaming.streaming_product_yearly_avg_score,
    "streaming_product_pair_common_users": streaming.streaming_product_pair_common_users,
    "streaming_leading_words_per_year": streaming.streaming_leading_words_per_year,
    "streaming_first_pair_user_counts": streaming.streaming_first_pair_user_counts,
}
