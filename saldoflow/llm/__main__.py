"""CLI for running a corpus plan: `python -m saldoflow.llm PLAN --tables FOLDER --save FOLDER`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from saldoflow.llm import plans
from saldoflow.session import build_session

PLANS = {
    name: plan
    for name, plan in inspect.getmembers(plans, inspect.isfunction)
    if plan.__module__ == plans.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="saldoflow.llm", description="Run a plan on a whole corpus."
    )
    parser.add_argument("plan", choices=PLANS)
    parser.add_argument(
        "--tables", required=True, help="folder of tables, each as <name>.parquet"
    )
    parser.add_argument(
        "--save", required=True, help="new folder for the result as Parquet"
    )
    args = parser.parse_args(argv)
    PLANS[args.plan](build_session(), args.tables).write.parquet(args.save)


if __name__ == "__main__":
    main()
