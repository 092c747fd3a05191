"""Command line: ``python -m ovenbook list`` and
``python -m ovenbook run JOB SOURCE [--param key=value ...] [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse
import inspect
import sys

from ovenbook.plans import jobs_by_name


def _typed(fn, key: str, text: str):
    parameter = inspect.signature(fn).parameters[key]
    default = parameter.default
    if default is None and str(parameter.annotation).startswith("int"):
        return int(text)
    if isinstance(default, bool):
        return text.lower() in {"1", "true", "yes"}
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ovenbook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("source", help="folder holding the shop's tables")
    run.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--local", action="store_true", help="run on a local session")
    args = parser.parse_args(argv)

    known = jobs_by_name()
    if args.command == "list":
        for name in sorted(known):
            print(name)
        return 0
    if args.job not in known:
        parser.error(f"unknown job {args.job!r}; see 'python -m ovenbook list'")
    fn = known[args.job]
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        params[key] = _typed(fn, key, value)

    from ovenbook.session import build_local_session, cluster_session

    spark = build_local_session() if args.local else cluster_session()
    result = fn(spark, args.source, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
