"""Category activity reports on made-up actions."""

import json

from helpers import act, actions_df, tasks_df, users_df

from sessionlens.operators.categories import top_categories, top_categories_by_task
from sessionlens.plans.all_tasks import AllTasksPlan


def test_top_categories_counts_clicks_orders_and_pays(spark):
    rows = [act("s", 1, "2026-03-01 1:00:00", category=5), act("s", 1, "2026-03-01 1:00:01", category=5),
            act("s", 1, "2026-03-01 1:00:02", order_category_ids=",5,, 7", pay_category_ids="7"),
            act("t", 2, "2026-03-01 1:00:00", category=7, order_category_ids="n/a")]
    out = [tuple(r) for r in top_categories(actions_df(spark, rows), 2).collect()]
    assert out == [(1, 5, 2, 1, 0), (2, 7, 1, 1, 1)]


def test_by_task_counts_each_session_once_and_only_in_range(spark):
    rows = [act("s", 1, "2026-03-01 1:00:00", category=5), act("s", 1, "2026-03-02 1:00:00", category=6),
            act("u", 2, "2026-03-01 2:00:00", category=6)]
    users = users_df(spark, [(1, 30, "a", "x", "m"), (1, 30, "a", "x", "m"), (2, 40, "b", "y", "f")])
    tasks = tasks_df(spark, [(1, json.dumps({"startDate": ["2026-03-01"], "endDate": ["2026-03-01"]})),
                             (2, json.dumps({"startDate": ["2026-03-01"], "endDate": ["2026-03-02"], "sex": ["f"]}))])
    actions = actions_df(spark, rows)
    plan = AllTasksPlan(actions, users, tasks)
    out = sorted(tuple(r) for r in top_categories_by_task(plan.selected_rows(), plan.tasks, actions).collect())
    assert out == [(1, 1, 5, 1, 0, 0), (1, 2, 6, 1, 0, 0), (2, 1, 6, 1, 0, 0)]
