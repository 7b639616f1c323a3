"""End-to-end plans: one task's report, all tasks' reports and the jobs over a table folder."""
