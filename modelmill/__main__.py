"""Run one job: `python -m modelmill JOB DATA_DIR [--output DIR] [--set NAME=VALUE ...]`."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence

from modelmill.jobs import discover_jobs, get_job_summary
from modelmill.runtime import build_session
from modelmill.sources.tables import write_table


def parse_setting(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, treating the value as a string if it is not a Python literal."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    try:
        return name, ast.literal_eval(value)
    except (ValueError, SyntaxError):
        return name, value


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run a job and show its first rows. With `--output`, also write `result.parquet` there."""
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="modelmill",
        epilog="jobs:\n"
        + "\n".join(f"  {name:31}{get_job_summary(job)}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds <table>.parquet")
    parser.add_argument(
        "--output", help="the folder for the result and the job's other files"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=parse_setting,
        metavar="NAME=VALUE",
        help="a keyword argument of the job",
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("modelmill").setLevel(logging.INFO)
    job, job_kwargs = jobs[args.job], dict(args.set)
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output
    result_df = job(build_session(), args.data_dir, **job_kwargs)
    if args.output:
        result_df = write_table(result_df, args.output, "result")
    result_df.show()


if __name__ == "__main__":
    main()
