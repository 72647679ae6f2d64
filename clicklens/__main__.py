"""Run one job over a data folder and write its result.

    python -m clicklens JOB DATA_DIR OUT_DIR [--format parquet|csv|json] [--target DIR] [--text-files]

JOB is the name of any job in ``clicklens.plans.jobs``, ``clicklens.plans.streams``
or ``clicklens.plans.batch`` (``python -m clicklens --list`` prints them).
Streaming jobs and the article merge continue the table in the --target folder.
The end-to-end runs take raw text files with --text-files.
The session is built with the recommended settings; set
``spark.checkpoint.dir`` to shared storage when running on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clicklens.plans import batch, jobs, streams


def available_jobs() -> dict:
    """Public functions of the job modules taking ``(spark, data_dir)`` and at most one of the options."""
    found = {}
    for module in (jobs, streams, batch):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                first, more = (p := list(inspect.signature(fn).parameters))[:2], p[2:]
                if first == ["spark", "data_dir"] and more in ([], ["target"], ["text_files"]):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clicklens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--target", help="folder with the table and progress of earlier runs")
    parser.add_argument("--text-files", action="store_true",
                        help="read raw lines from text files in DATA_DIR/article_lines and DATA_DIR/click_lines")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return 0
    if not (args.job and args.data_dir and args.out_dir):
        parser.error("JOB, DATA_DIR and OUT_DIR are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    job = registry[args.job]
    if args.target and "target" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no table between runs; leave out --target")
    if args.text_files and "text_files" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} does not start from text files; leave out --text-files")
    from clicklens.session import build_session
    spark = build_session(f"clicklens-{args.job}")
    more = ({"target": args.target} if args.target else {}) | ({"text_files": True} if args.text_files else {})
    job(spark, args.data_dir, **more).write.format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
