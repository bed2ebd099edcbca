"""Every named query with a SQL statement, against DuckDB on the same tables."""

import pytest

from examlake.plans import answers, fragments, grades, items, jobs, students
from examlake.streaming import jobs as streams
from tests.oracle import assert_same, connect

CASES = {
    "mean_age_by_sex": (students.mean_age_by_sex, students.MEAN_AGE_BY_SEX_SQL),
    "mean_age_by_state": (students.mean_age_by_state, students.MEAN_AGE_BY_STATE_SQL),
    "mean_score_by_state": (students.mean_score_by_state, students.MEAN_SCORE_BY_STATE_SQL),
    "sort_by_mean_desc": (students.sort_by_mean_desc, students.SORT_BY_MEAN_DESC_SQL),
    "state_sex_counts": (students.state_sex_counts, students.STATE_SEX_COUNTS_SQL),
    "mean_score_by_institution": (students.mean_score_by_institution, students.MEAN_SCORE_BY_INSTITUTION_SQL),
    "mean_score_by_area_group": (students.mean_score_by_area_group, students.MEAN_SCORE_BY_AREA_GROUP_SQL),
    "mean_score_by_modality": (students.mean_score_by_modality, students.MEAN_SCORE_BY_MODALITY_SQL),
    "mean_score_by_state_sex": (students.mean_score_by_state_sex, students.MEAN_SCORE_BY_STATE_SEX_SQL),
    "age_band_scores": (students.age_band_scores, students.AGE_BAND_SCORES_SQL),
    "inner_join_using": (students.inner_join_using, students.INNER_JOIN_USING_SQL),
    "median_score_by_state": (students.median_score_by_state, students.MEDIAN_SCORE_BY_STATE_SQL),
    "state_summary_codes": (students.state_summary_codes, students.STATE_SUMMARY_CODES_SQL),
    "mean_age_by_canonical_sex": (students.mean_age_by_canonical_sex, students.MEAN_AGE_BY_CANONICAL_SEX_SQL),
    "state_code_repair": (fragments.state_code_repair, fragments.STATE_CODE_REPAIR_SQL),
    "mean_score_overall": (fragments.mean_score_overall, fragments.MEAN_SCORE_OVERALL_SQL),
    "count_by_state": (fragments.count_by_state, fragments.COUNT_BY_STATE_SQL),
    "count_rows": (fragments.count_rows, fragments.COUNT_ROWS_SQL),
    "global_row_number": (fragments.global_row_number, fragments.GLOBAL_ROW_NUMBER_SQL),
    "sort_ascending": (fragments.sort_ascending, fragments.SORT_ASCENDING_SQL),
    "preview": (fragments.preview, fragments.PREVIEW_SQL),
    "parquet_scan": (fragments.parquet_scan, fragments.PARQUET_SCAN_SQL),
    "drop_shared_columns": (fragments.drop_shared_columns, fragments.DROP_SHARED_COLUMNS_SQL),
    "filter_codes": (fragments.filter_codes, fragments.FILTER_CODES_SQL),
    "positional_zip": (fragments.positional_zip, fragments.POSITIONAL_ZIP_SQL),
    "fragment_count_audit": (fragments.fragment_count_audit, fragments.FRAGMENT_COUNT_AUDIT_SQL),
    "mean_score_by_course": (fragments.mean_score_by_course, fragments.MEAN_SCORE_BY_COURSE_SQL),
    "presence_by_course": (fragments.presence_by_course, fragments.PRESENCE_BY_COURSE_SQL),
    "score_histogram": (fragments.score_histogram, fragments.SCORE_HISTOGRAM_SQL),
    "top_courses_by_score": (fragments.top_courses_by_score, fragments.TOP_COURSES_BY_SCORE_SQL),
    "score_rank_in_course": (fragments.score_rank_in_course, fragments.SCORE_RANK_IN_COURSE_SQL),
    "distinct_institutions_by_state": (fragments.distinct_institutions_by_state, fragments.DISTINCT_INSTITUTIONS_BY_STATE_SQL),
    "sex_code_inventory": (fragments.sex_code_inventory, fragments.SEX_CODE_INVENTORY_SQL),
    "age_profile_by_course": (fragments.age_profile_by_course, fragments.AGE_PROFILE_BY_COURSE_SQL),
    "largest_courses": (fragments.largest_courses, fragments.LARGEST_COURSES_SQL),
    "course_state_consistency": (fragments.course_state_consistency, fragments.COURSE_STATE_CONSISTENCY_SQL),
    "score_text_quarantine": (fragments.score_text_quarantine, fragments.SCORE_TEXT_QUARANTINE_SQL),
    "answer_length_quarantine": (fragments.answer_length_quarantine, fragments.ANSWER_LENGTH_QUARANTINE_SQL),
    "items_typed": (items.items_typed, items.ITEMS_TYPED_SQL),
    "items_dedupe": (items.items_dedupe, items.ITEMS_DEDUPE_SQL),
    "item_params_by_area": (items.item_params_by_area, items.ITEM_PARAMS_BY_AREA_SQL),
    "items_per_booklet": (items.items_per_booklet, items.ITEMS_PER_BOOKLET_SQL),
    "item_booklet_usage": (items.item_booklet_usage, items.ITEM_BOOKLET_USAGE_SQL),
    "student_correct_count": (answers.student_correct_count, answers.STUDENT_CORRECT_COUNT_SQL),
    "item_correct_rate": (answers.item_correct_rate, answers.ITEM_CORRECT_RATE_SQL),
    "answer_choice_distribution": (answers.answer_choice_distribution, answers.ANSWER_CHOICE_DISTRIBUTION_SQL),
    "item_discrimination": (answers.item_discrimination, answers.ITEM_DISCRIMINATION_SQL),
    "item_discrimination_corrected": (answers.item_discrimination_corrected, answers.ITEM_DISCRIMINATION_CORRECTED_SQL),
    "item_bias_by_sex": (answers.item_bias_by_sex, answers.ITEM_BIAS_BY_SEX_SQL),
    "booklet_information": (items.booklet_information, items.BOOKLET_INFORMATION_SQL),
    "course_grades": (grades.course_grades, grades.COURSE_GRADES_SQL),
    "ingest_fragments": (jobs.ingest_fragments, jobs.INGEST_FRAGMENTS_SQL),
    "sex_summary": (jobs.sex_summary, students.MEAN_AGE_BY_SEX_SQL),
    "state_summary": (jobs.state_summary, jobs.STATE_SUMMARY_SQL),
    "final_report": (jobs.final_report, jobs.FINAL_REPORT_SQL),
    "lake_refresh": (jobs.lake_refresh, jobs.FINAL_REPORT_SQL),
    "catalog_register": (jobs.catalog_register, jobs.CATALOG_REGISTER_SQL),
    "scores_stream_by_course": (streams.scores_stream_by_course, streams.SCORES_STREAM_BY_COURSE_SQL),
    "scores_stream_quarantine": (streams.scores_stream_quarantine, streams.SCORES_STREAM_QUARANTINE_SQL),
}

ORDERED = {"sort_ascending", "sort_by_mean_desc", "preview", "state_summary", "state_summary_codes"}
# Strict jobs refuse the odd tables, whose fragments disagree on course counts.
STRICT = {"ingest_fragments", "lake_refresh", "catalog_register"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql_at_sf001(spark, sf001, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, sf001).toPandas(), connect(sf001).execute(sql).df(), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(set(CASES) - STRICT))
def test_query_matches_sql_on_odd_rows(spark, odd, name):
    fn, sql = CASES[name]
    assert_same(fn(spark, odd).toPandas(), connect(odd).execute(sql).df(), ordered=name in ORDERED)


@pytest.mark.parametrize("name", sorted(STRICT))
def test_strict_jobs_refuse_disagreeing_fragments(spark, odd, name):
    with pytest.raises(jobs.FragmentCountMismatch, match="course"):
        CASES[name][0](spark, odd)
