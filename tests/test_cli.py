import os

from sessionlens.__main__ import main


def test_cli_all_tasks_and_invalid_report(spark, scratch, tables_001):
    out = os.path.join(scratch, "reports")
    assert main(["all-tasks", "--tables", tables_001, "--out", out]) == 0
    assert sorted(os.listdir(out)) == ["rejected", "results"]
    invalid = spark.read.parquet(os.path.join(out, "rejected")).select("task_id").first()["task_id"]
    assert main(["report", "--tables", tables_001, "--task", str(invalid), "--stats", os.path.join(scratch, "s")]) == 2
