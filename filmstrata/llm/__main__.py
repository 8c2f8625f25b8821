"""Run a corpus job on a data folder, and show its result or write it as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from filmstrata.llm import queries
from filmstrata.session import build_session

JOBS = {
    name: member
    for name, member in vars(queries).items()
    if inspect.getmodule(member) is queries and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    job_help = [
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="filmstrata.llm",
        description=__doc__,
        epilog="\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", help="a new folder for the result")
    args = parser.parse_args(argv)

    result = JOBS[args.job](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output, mode="errorifexists")
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
