WITH
-- include: _task_counts
SELECT * FROM ratios
