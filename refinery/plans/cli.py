"""Command-line entry points, runnable with ``spark-submit`` or ``python -m``.

    python -m refinery.plans.cli sales-transform <input_path> <output_path>
    python -m refinery.plans.cli trip-clean <input_path> <output_path>
    python -m refinery.plans.cli sales-refresh <delivery_path> <root> <database>
    python -m refinery.plans.cli trip-refresh <delivery_path> <root> <database>
    python -m refinery.plans.cli models <root> <database>

Any other number of arguments prints the usage and exits with status -1. The
sales refresh exits with status 1 if a check failed; its models are published
by then. ``models`` prints what both refreshes left. These entry points are the applications: they are the
only place that starts (and stops) a SparkSession.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence

USAGE = {
    "sales-transform": "sales-transform <input_path> <output_path>",
    "trip-clean": "trip-clean <input_path> <output_path>",
    "sales-refresh": "sales-refresh <delivery_path> <root> <database>",
    "trip-refresh": "trip-refresh <delivery_path> <root> <database>",
    "models": "models <root> <database>",
}


def _run(job: Callable, app_name: str, *args: str) -> None:
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(app_name).getOrCreate()
    try:
        job(spark, *args)
    finally:
        spark.stop()


def sales_transform_main(args: Sequence[str]) -> int:
    """Clean a raw sales delivery; writes <output>/cleaned and <output>/genre_sales."""
    if len(args) != 2:
        print(f"Usage: {USAGE['sales-transform']}", file=sys.stderr)
        return -1
    from refinery.plans.sales_jobs import transform_job

    _run(transform_job, "sales-transform", args[0], args[1])
    return 0


def trip_clean_main(args: Sequence[str]) -> int:
    """Clean raw trip CSV into Parquet at <output>."""
    if len(args) != 2:
        print(f"Usage: {USAGE['trip-clean']}", file=sys.stderr)
        return -1
    from refinery.plans.trip_jobs import clean_trips_job

    _run(clean_trips_job, "trip-clean", args[0], args[1])
    return 0


def sales_refresh_main(args: Sequence[str]) -> int:
    """Refresh the sales tables of <database> under <root> from a zip delivery."""
    if len(args) != 3:
        print(f"Usage: {USAGE['sales-refresh']}", file=sys.stderr)
        return -1
    from refinery.operators.quality import QualityGateError
    from refinery.plans.sales_jobs import full_refresh

    try:
        _run(full_refresh, "sales-refresh", *args)
    except QualityGateError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def trip_refresh_main(args: Sequence[str]) -> int:
    """Refresh the trip tables of <database> under <root> from a gzip delivery."""
    if len(args) != 3:
        print(f"Usage: {USAGE['trip-refresh']}", file=sys.stderr)
        return -1
    from refinery.plans.trip_jobs import trip_full_refresh

    _run(trip_full_refresh, "trip-refresh", *args)
    return 0


def models_main(args: Sequence[str]) -> int:
    """Print every model published under <root>, read by name, with its rows and failed checks."""
    if len(args) != 2:
        print(f"Usage: {USAGE['models']}", file=sys.stderr)
        return -1
    from refinery.plans.overview import published_models

    _run(lambda spark, root, database: published_models(spark, root, database).show(truncate=False), "models", *args)
    return 0


COMMANDS = {
    "sales-transform": sales_transform_main,
    "trip-clean": trip_clean_main,
    "sales-refresh": sales_refresh_main,
    "trip-refresh": trip_refresh_main,
    "models": models_main,
}


def main(argv: Sequence[str] | None = None) -> int:
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or argv[0] not in COMMANDS:
        print("Usage: " + " | ".join(USAGE.values()), file=sys.stderr)
        return -1
    return COMMANDS[argv[0]](argv[1:])


if __name__ == "__main__":
    if not __package__:
        # Run as a file (``spark-submit refinery/plans/cli.py``): make the
        # checkout that holds the package importable.
        from pathlib import Path

        sys.path.insert(0, str(Path(__file__).resolve().parents[2]))
    sys.exit(main())
