"""Command line: run a named job, or start a continuous stream.

    python -m surgeplane list
    python -m surgeplane run history_area_rates --tables DIR --out DIR
    python -m surgeplane run publish_positions --tables DIR --out DIR --keep DIR/position_log.parquet
    python -m surgeplane stream rates --tables DIR --out DIR --every "30 seconds"

``run`` writes the job's result as parquet to ``--out`` (which must not
exist yet).  ``--keep`` names the log or table that a job appends to or
maintains; the next run with the same folder continues it.  ``stream`` starts the continuous queries with their
checkpoints under ``--out`` and runs until stopped; restarting with the same
``--out`` resumes where it stopped.
"""

from __future__ import annotations

import argparse
import sys

from surgeplane.jobs import JOBS, KEEPING_JOBS, STREAMS
from surgeplane.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="surgeplane")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs and streams")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--keep", help="folder of the log or table that the job keeps; default: a new one")
    stream = sub.add_parser("stream", help="start a continuous stream")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--tables", required=True)
    stream.add_argument("--out", required=True)
    stream.add_argument("--every", default="30 seconds", help="micro-batch interval")
    stream.add_argument("--files-per-batch", type=int, help="most files that one micro-batch takes, to split a large backlog")
    for p in (run, stream):
        p.add_argument("--master", default=None, help="Spark master; default: as configured by spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("jobs:", " ".join(sorted(JOBS)))
        print("streams:", " ".join(sorted(STREAMS)))
        return 0

    if args.command == "run" and args.keep and args.job not in KEEPING_JOBS:
        parser.error(f"{args.job} keeps no log or table")
    spark = build_session(args.master)
    if args.command == "run":
        JOBS[args.job](spark, args.tables, *filter(None, [args.keep])).write.mode("errorifexists").parquet(args.out)
        return 0

    options = {"maxFilesPerTrigger": str(args.files_per_batch)} if args.files_per_batch else None
    queries = STREAMS[args.name](spark, args.tables, args.out, {"processingTime": args.every}, options)
    queries = queries if isinstance(queries, tuple) else (queries,)
    spark.streams.awaitAnyTermination()
    for q in queries:
        if q.exception() is not None:
            print(q.exception(), file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
