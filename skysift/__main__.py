"""Run one job from the command line.

    python -m skysift catalog.headline_class_summary /path/to/tables
    python -m skysift cleaning.clean_catalog /path/to/tables --write /path/out --format parquet

The job is named as <module>.<function> under skysift.plans (or
streaming.jobs.<function>); it reads the tables of the given folder.
Without --write the first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skysift", description="Run a skysift job on a folder of tables.")
    parser.add_argument("job", help="module.function, e.g. catalog.headline_class_summary")
    parser.add_argument("folder", help="folder holding the input Parquet tables")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the environment's")
    parser.add_argument("--write", default=None, help="write the result to this path instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    package = "skysift." + (module_name if module_name.startswith("streaming") else "plans." + module_name)
    job = getattr(importlib.import_module(package), func_name)

    from skysift.session import build_session
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.write:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.write)
        else:
            getattr(writer, args.format)(args.write)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
