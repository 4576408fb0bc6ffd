"""Run one report from the command line and write it as Parquet.

    python -m ledger_aging stock_aging --tables /data/erp --out /reports/aging/2024-06-30 \
        --param aging_date=2024-06-30

Reports are the jobs of ``ledger_aging.plans.reports``; ``--param name=value`` passes
their parameters (dates as ``YYYY-MM-DD``; parameters whose default is a whole number,
such as ``k`` or ``lag_days``, as integers; codes as text).  The output path must not
exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledger_aging.plans import reports


def available_reports() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(reports, inspect.isfunction)
        if fn.__module__ == reports.__name__ and not name.startswith("_")
    )


def _typed_params(job, params: dict[str, str]) -> dict[str, object]:
    """Convert ``--param`` text to the type of the job's default (codes and dates stay text)."""
    signature = inspect.signature(job)
    out = {}
    for name, text in params.items():
        if name not in signature.parameters:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        default = signature.parameters[name].default
        out[name] = int(text) if isinstance(default, int) and not isinstance(default, bool) else text
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m ledger_aging", description=__doc__.splitlines()[0])
    parser.add_argument("report", choices=available_reports())
    parser.add_argument("--tables", required=True, help="folder holding one Parquet dataset per table")
    parser.add_argument("--out", required=True, help="Parquet output path (must not exist)")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"ledger-aging-{args.report}").getOrCreate()
    job = getattr(reports, args.report)
    job(spark, args.tables, **_typed_params(job, params)).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
