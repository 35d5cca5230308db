"""Run one job from the command line (or spark-submit).

    python -m strata report_customers /data/raw --output /data/out/report_customers
    python -m strata --list

Without ``--output`` the first rows are shown.  The master and other Spark
settings come from spark-submit or the usual Spark configuration.
"""

from __future__ import annotations

import argparse
import inspect

from strata import jobs
from strata.session import build_session


def _job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:1] == ["spark"]
        and name not in {"silver_tables", "star_schema", "open_warehouse"}
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description="Run one warehouse job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder of raw <table>.parquet files (extract folder for loads)")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--warehouse", help="storage folder of the warehouse that loads write to (default: a new scratch one)")
    parser.add_argument("--namespace", default="", help="prefix of that warehouse's databases")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(_job_names()))
        return
    if args.job not in _job_names() or not args.source_dir:
        parser.error(f"unknown job or missing source folder: {args.job}")
    spark = build_session(app_name=f"strata-{args.job}")
    if args.warehouse:
        spark.conf.set(jobs.WAREHOUSE_DIR, args.warehouse)
        spark.conf.set(jobs.WAREHOUSE_NAMESPACE, args.namespace)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
