"""Run a job from the command line: ``python -m tabulark air.region_scores data_dir=/data mode=Median``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tabulark.plans import files
from tabulark.plans.air import jobs as air
from tabulark.plans.football import jobs as football
from tabulark.plans.health import jobs as health
from tabulark.plans.racing import jobs as racing
from tabulark.plans.sky import jobs as sky
from tabulark.session import build_session
from tabulark.streaming import jobs as stream

DOMAINS = {
    "air": air,
    "files": files,
    "football": football,
    "health": health,
    "racing": racing,
    "sky": sky,
    "stream": stream,
}


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    return {
        f"{domain}.{name}": job
        for domain, module in DOMAINS.items()
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def describe_job(name: str, job: Callable[..., DataFrame]) -> str:
    parameters = ", ".join(list(inspect.signature(job).parameters)[1:])
    return f"{name}({parameters})\n    {inspect.getdoc(job).splitlines()[0]}"


def parse_argument(text: str) -> tuple[str, object]:
    """Parse a ``name=value`` argument, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(argv: Sequence[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tabulark", description=__doc__)
    parser.add_argument(
        "job",
        nargs="?",
        choices=jobs,
        metavar="job",
        help="leave it out to list all jobs",
    )
    parser.add_argument(
        "arguments",
        nargs="*",
        type=parse_argument,
        metavar="name=value",
        help="the job's arguments",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to this new folder instead of showing it",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        print("\n".join(describe_job(name, job) for name, job in jobs.items()))
        return

    job = jobs[args.job]
    job_kwargs = dict(args.arguments)
    try:
        inspect.signature(job).bind(None, **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabulark").setLevel(logging.INFO)
    result = job(build_session(), **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
