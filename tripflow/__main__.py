"""Run one named job from the command line.

    python -m tripflow JOB DATA_DIR [--show N] [--output PATH] [--format parquet]
                        [--store DIR] [--database NAME] [--upload ID]

JOB is a job name such as ``top_revenue_pickup_zones`` or ``trips_incremental_load``
(``python -m tripflow --list`` prints them); DATA_DIR holds the source tables as
``<name>.parquet``.  With --output the result is written there, otherwise the first
rows are shown.  ``trips_first_load --store DIR`` keeps the loaded layers in DIR, and
``add_upload --store DIR --upload ID`` merges one more upload into them.
Jobs on stored layers, such as ``stored_layer_reports``, take their catalog database with --database.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripflow.plans import airport, approx, geometry, layers, loads, models, movement, quality, reports, stored
from tripflow.streaming import alerts
from tripflow.streaming import jobs as streaming

# Parameters of jobs that can be given on the command line.
OPTIONS = ("store_dir", "upload_id", "database")
MODULES = (layers, loads, stored, reports, quality, airport, movement, geometry, approx, models, streaming, alerts)


def _is_job(module, attr: str, fn) -> bool:
    """A public function of (spark, data_dir) whose other parameters have defaults or are options."""
    if not (inspect.isfunction(fn) and fn.__module__ == module.__name__):
        return False
    if attr.startswith("_") or attr.endswith("_of"):
        return False
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "data_dir"]
            and all(p.default is not inspect.Parameter.empty or p.name in OPTIONS for p in params[2:]))


def find_job(name: str):
    """The job function called ``name`` (or ``name_job``) in the plan modules."""
    for module in MODULES:
        for candidate in (name, f"{name}_job"):
            fn = getattr(module, candidate, None)
            if _is_job(module, candidate, fn):
                return fn
    return None


def job_names() -> list[str]:
    names = set()
    for module in MODULES:
        for attr, fn in vars(module).items():
            if _is_job(module, attr, fn):
                names.add(attr.removesuffix("_job"))
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the job names")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--output", help="write the result to this path")
    parser.add_argument("--format", default="parquet", help="output format for --output")
    parser.add_argument("--store", dest="store_dir", help="folder of the stored layers")
    parser.add_argument("--database", help="catalog database of the stored layers")
    parser.add_argument("--upload", dest="upload_id", type=int, help="id of the upload to load")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    fn = find_job(args.job)
    if fn is None:
        parser.error(f"unknown job {args.job!r}; see --list")
    given = {name: value for name in OPTIONS if (value := getattr(args, name)) is not None}
    try:
        inspect.signature(fn).bind(None, args.data_dir, **given)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    spark = (SparkSession.builder.appName(f"tripflow-{args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    df = fn(spark, args.data_dir, **given)
    if args.output:
        df.write.format(args.format).mode("overwrite").save(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
