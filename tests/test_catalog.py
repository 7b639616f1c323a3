"""Reports from catalog tables: by name and by path, reading only the dates that tasks cover."""

from helpers import act, actions_df, tasks_df, users_df

from sessionlens.operators.actions import ingest_actions
from sessionlens.plans import all_tasks, catalog_reports
from sessionlens.sources import catalog

TASKS = [(1, '{"startDate":["2026-03-02"],"endDate":["2026-03-03"]}'),
         (2, '{"startDate":["2026-03-05"],"endDate":["9999-12-31"],"keywords":["tea"]}'),
         (3, '{"startDate":["2026-03-09"],"endDate":["2026-03-01"]}')]


def made_up_tables(spark):
    rows = [act("a", 1, f"2026-03-0{d} 10:00:0{s}", keyword="tea" if d == 5 else None) for d in range(1, 8) for s in (1, 4)]
    return actions_df(spark, rows), users_df(spark, [(1, 30, "cook", "Anmu", "female"), (1, 31, "cook", "Anmu", "female")])


def test_name_and_path_give_the_rows_of_the_raw_log(spark):
    actions, users = made_up_tables(spark)
    database = catalog.new_database(spark, "reports")
    catalog.save_action_table(ingest_actions(actions), f"{database}.visits")
    catalog.save_table(users, f"{database}.people")
    tasks = tasks_df(spark, TASKS)
    by_name = catalog_reports.session_report_all_tasks(spark, f"{database}.visits", f"{database}.people", tasks)
    folder = spark.sql(f"DESCRIBE DATABASE `{database}`").where("info_name = 'Location'").first().info_value
    by_path = catalog_reports.session_report_all_tasks(spark, f"{folder}/visits", f"{folder}/people", tasks)
    raw = all_tasks.session_report_all_tasks(actions, users, tasks)
    assert {r.task_id: r.session_count for r in by_name.collect()} == {1: 2, 2: 2, 3: 0}
    assert sorted(by_name.collect()) == sorted(by_path.collect()) == sorted(raw.collect())


def test_only_covered_dates_are_read(spark):
    database = catalog.new_database(spark, "reports")
    catalog.save_action_table(ingest_actions(made_up_tables(spark)[0]), f"{database}.visits")
    plan = catalog_reports.TypedTasksPlan(catalog.open_actions(spark, f"{database}.visits"), made_up_tables(spark)[1],
                                          tasks_df(spark, TASKS))
    read = plan.actions_in_span()
    assert sorted(f.split("date=")[1][:10] for f in read.inputFiles()) == [f"2026-03-0{d}" for d in (2, 3, 5, 6, 7)]
    assert "PartitionFilters: [date#" in read._jdf.queryExecution().executedPlan().toString()


def test_rows_set_aside_count_nowhere(spark):
    actions, users = made_up_tables(spark)
    late = actions_df(spark, [act("a", 1, "not a time", date="2026-03-02"), act("b", 1, "not a time", date="2026-03-02")])
    database = catalog.new_database(spark, "reports")
    catalog.save_action_table(ingest_actions(actions.unionAll(late)), f"{database}.visits")
    catalog.save_table(users, f"{database}.people")
    row = catalog_reports.session_report_all_tasks(spark, f"{database}.visits", f"{database}.people", tasks_df(spark, TASKS[:1])).first()
    assert (row.session_count, row.step_length_4_6_ratio) == (2, 1.0)
