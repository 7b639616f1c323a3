"""Physical plans keep their scale properties: pushdown, one scan, map-side combining, no Python."""

import re

from sessionlens.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _action_scans(text: str) -> int:
    return len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*visit_actions\.parquet\]", text))


def test_single_task_report_plan(spark, tables_01):
    df = jobs.session_report(spark, tables_01, 26)
    text = _formatted(df)
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert _action_scans(text) == 1
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,2026-03-01\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(date,2026-03-19\)", text)
    assert "partial_min(struct(" in text and "partial_count(" in text


def test_all_task_report_plan(spark, tables_01):
    text = _formatted(jobs.session_report_all_tasks(spark, tables_01))
    assert "EvalPython" not in text
    assert _action_scans(text) == 1
    assert "NestedLoopJoin" not in text
    # Actions reach the first shuffle partially aggregated per (session, load date).
    assert re.search(r"partial_collect_set\(keyword", text)
    assert "CartesianProduct" not in text


def test_quality_reports_are_map_side_combined(spark, tables_01):
    for name in ("repeated_action_rows", "duplicate_user_profiles", "approx_distinct_sessions_by_date",
                 "multi_user_sessions"):
        text = _formatted(getattr(jobs, name)(spark, tables_01))
        assert "partial_" in text, name
        assert "EvalPython" not in text, name


def test_scans_read_only_needed_columns(spark, tables_01):
    text = _formatted(jobs.session_step_length(spark, tables_01))
    read = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "search_keyword" not in read and "order_category_ids" not in read


def test_category_report_prunes_both_scans_by_date(spark, tables_01):
    text = _formatted(jobs.top_categories_by_task(spark, tables_01))
    assert len(re.findall(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(date,", text)) == _action_scans(text)


def test_counting_a_keyword_task_gathers_no_keywords(spark):
    from helpers import actions_df, tasks_df, users_df

    from sessionlens.plans import report
    param = '{"startDate":["2026-03-01"],"endDate":["2026-03-02"],"keywords":["tea"],"categoryIds":["3"]}'
    tables = actions_df(spark, []), users_df(spark, []), tasks_df(spark, [(1, param)])
    assert "collect_set" not in _formatted(report.session_report(*tables, 1))
    assert "collect_set" in _formatted(report.segment_sessions(*tables, 1))


def test_time_slices_reach_the_scan(spark, tables_001):
    assert "LessThan(action_time,2026-03-15!)" in _formatted(jobs.actions_before(spark, tables_001))
    assert "GreaterThanOrEqual(action_time,2026-03-15)" in _formatted(jobs.actions_after(spark, tables_001))


def test_bucket_counts_come_from_one_scan(spark, tables_001):
    assert _action_scans(_formatted(jobs.bucket_counts_all_tasks(spark, tables_001))) == 1


def test_sessions_are_credited_without_a_join(spark, tables_001):
    assert "Join" not in _formatted(jobs.search_attribution(spark, tables_001))


def test_category_report_moves_a_session_once_for_all_tasks(spark, tables_001):
    text = _formatted(jobs.top_categories_by_task(spark, tables_001))
    assert not re.search(r"hashpartitioning\(task_id#\d+L?, session_id", text)
