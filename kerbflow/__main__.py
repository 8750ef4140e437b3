"""Command-line interface: ``python -m kerbflow list | run | app``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from kerbflow.plans import catalog
from kerbflow.session import new_session
from kerbflow.settings import Settings
from kerbflow.streaming.app import run_app
from kerbflow.streaming.progress import ProgressListener


def main(argv: Sequence[str] | None = None) -> None:
    jobs = catalog.jobs()
    parser = argparse.ArgumentParser(
        prog="kerbflow", description="Parking-lot data jobs for Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    subparsers.add_parser("list", help="name every job and say what it does")

    run_parser = subparsers.add_parser(
        "run", help="run one job over a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=sorted(jobs), metavar="JOB")
    run_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables and logs"
    )
    run_parser.add_argument(
        "--work", help="where the job keeps what it stores; a stream resumes from there"
    )
    run_parser.add_argument(
        "--output",
        help="a new Parquet folder for the result; without it, some rows are shown",
    )

    app_parser = subparsers.add_parser("app", help="run the streaming application")
    app_parser.add_argument("settings", help="a TOML file")
    app_parser.add_argument(
        "--drain", action="store_true", help="stop once all input is worked off"
    )

    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32} {catalog.summary(job)}")
    elif args.command == "app":
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger("kerbflow").setLevel(logging.INFO)
        settings = Settings.load(args.settings)
        spark = new_session()
        spark.streams.addListener(ProgressListener())
        run_app(spark, settings, args.drain)
    else:
        job = jobs[args.job]
        if args.work and "work_dir" not in catalog.parameters(job):
            parser.error(f"{args.job} stores nothing, so it takes no --work")
        job_kwargs = {"work_dir": args.work} if args.work else {}
        result_df = job(new_session(f"kerbflow {args.job}"), args.data, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


if __name__ == "__main__":
    main()
