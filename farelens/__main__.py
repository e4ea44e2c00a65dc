"""Run one named job over a folder of tables and print its first rows.

    python -m farelens route_summary /data/tables [rows]
    python -m farelens --list
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import SparkSession

from farelens.plans import auditing, collection, reporting, storage, streams


def jobs() -> dict:
    """Every job of the form ``job(spark, data_dir)`` by name."""
    found = {}
    for module in (reporting, collection, auditing, storage, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                runnable = all(p.default is not inspect.Parameter.empty for p in params[2:])
                if [p.name for p in params[:2]] == ["spark", "data_dir"] and runnable:
                    found[name] = fn
    return found


def main(argv: list[str]) -> int:
    known = jobs()
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        for name, fn in sorted(known.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if len(argv) < 2 or argv[0] not in known:
        print(f"usage: python -m farelens JOB DATA_DIR [ROWS]; jobs: {', '.join(sorted(known))}", file=sys.stderr)
        return 2
    rows = int(argv[2]) if len(argv) > 2 else 20
    spark = SparkSession.builder.appName(f"farelens-{argv[0]}").getOrCreate()
    known[argv[0]](spark, argv[1]).show(rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
