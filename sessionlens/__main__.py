"""Command line: run the writing jobs over a folder of tables.

    python -m sessionlens report       --tables DIR --task ID --stats OUT
    python -m sessionlens all-tasks    --tables DIR --out OUT [--resume] [--tasks-per-commit N]
    python -m sessionlens sessions     --tables DIR --out OUT
    python -m sessionlens ingest       --raw PATH --out OUT --quarantine OUT [--load-id ID]
    python -m sessionlens segment      --tables DIR --task ID --out OUT
    python -m sessionlens patch        --tables DIR --out OUT

The Spark session comes from the environment (``spark-submit`` settings or
``SparkSession.builder`` defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from sessionlens.operators import sessions
from sessionlens.operators.tasks import TaskError
from sessionlens.plans import outputs
from sessionlens.sources.tables import Tables


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m sessionlens", description="Session analytics jobs")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="append one task's report row to a statistics table")
    r.add_argument("--tables", required=True)
    r.add_argument("--task", required=True, type=int)
    r.add_argument("--stats", required=True)
    a = sub.add_parser("all-tasks", help="report every valid task, keyed by task id")
    a.add_argument("--tables", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--resume", action="store_true")
    a.add_argument("--tasks-per-commit", type=int, default=500)
    s = sub.add_parser("sessions", help="build the enriched session table")
    s.add_argument("--tables", required=True)
    s.add_argument("--out", required=True)
    i = sub.add_parser("ingest", help="type raw action files and quarantine unusable rows")
    i.add_argument("--raw", required=True)
    i.add_argument("--out", required=True)
    i.add_argument("--quarantine", required=True)
    i.add_argument("--load-id", default="default")
    g = sub.add_parser("segment", help="export one task's selected sessions")
    g.add_argument("--tables", required=True)
    g.add_argument("--task", required=True, type=int)
    g.add_argument("--out", required=True)
    c = sub.add_parser("patch", help="write packed records after their patches")
    c.add_argument("--tables", required=True)
    c.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"sessionlens-{args.command}").getOrCreate()
    try:
        if args.command == "report":
            outputs.run_session_report(spark, args.tables, args.task, args.stats)
        elif args.command == "all-tasks":
            t = Tables(spark, args.tables)
            outputs.run_all_tasks(spark, t.actions, t.users, t.tasks, args.out, args.resume, args.tasks_per_commit)
        elif args.command == "sessions":
            t = Tables(spark, args.tables)
            outputs.write_session_table(sessions.session_table_build(t.actions, t.users), args.out)
        elif args.command == "ingest":
            outputs.ingest_action_files(spark, args.raw, args.out, args.quarantine, args.load_id)
        elif args.command == "segment":
            outputs.export_segment(spark, args.tables, args.task, args.out)
        elif args.command == "patch":
            t = Tables(spark, args.tables)
            outputs.write_patched_records(t.packed_sessions, t.record_patches, args.out)
    except TaskError as e:
        print(f"error: {e}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
