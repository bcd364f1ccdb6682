"""Run one bundled job from the command line and write its result as Parquet.

    python -m cohortspark <job> <tables_dir> <output_dir>
    spark-submit --py-files cohortspark.zip cohortspark/__main__.py <job> <tables_dir> <output_dir>

The session comes from the environment (``spark-submit`` or ``spark-defaults.conf``); it must name a
shared ``spark.checkpoint.dir`` for the job's side outputs.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from cohortspark import jobs


def available() -> list[str]:
    """Jobs that need no more than ``(spark, tables_dir)``."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
        if needed == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str]) -> int:
    if len(argv) != 3 or argv[0] not in available():
        print(__doc__.strip(), file=sys.stderr)
        print("\njobs: " + ", ".join(available()), file=sys.stderr)
        return 2
    name, tables_dir, output_dir = argv
    spark = SparkSession.builder.appName(f"cohortspark-{name}").getOrCreate()
    getattr(jobs, name)(spark, tables_dir).write.mode("errorifexists").parquet(output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
