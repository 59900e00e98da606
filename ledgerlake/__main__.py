"""Command line: run one job over a landing folder.

    python -m ledgerlake top_coins /data/landing --show 25
    python -m ledgerlake daily_lakehouse_run /data/landing --master local[8]
    python -m ledgerlake sentiment_history /data/landing --save /lake/exports/sentiment

Jobs are the public ``(spark, data_dir)`` functions of ``ledgerlake.plans`` and
``ledgerlake.streaming.runs``; ``--list`` prints their names.
"""

from __future__ import annotations

import argparse
import inspect

from ledgerlake.session import build_session


def available_jobs() -> dict:
    from ledgerlake.plans import assets, bronze, gold, history, lakehouse, parts, snapshot
    from ledgerlake.streaming import runs

    jobs = {}
    for module in (parts, snapshot, history, assets, bronze, lakehouse, gold, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "data_dir"]):
                jobs[name] = fn
    jobs["ingest_global"] = jobs.pop("ingest_global_job", jobs.get("ingest_global"))
    jobs["unify_sources"] = gold.unify_sources
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="landing folder with the feed tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", default=None, help="write the result as Parquet here")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs or not args.data_dir:
        parser.error("give a job from --list and a landing folder")
    spark = build_session(args.master, f"ledgerlake-{args.job}")
    result = jobs[args.job](spark, args.data_dir)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
