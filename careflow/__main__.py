"""Run one job from the command line and write its result as Parquet.

    python -m careflow <job> <tables_dir> <out_dir> [name=value ...]
    python -m careflow --list

``name=value`` pairs become keyword arguments of the job (numbers are parsed,
``none`` is None). Submit with ``spark-submit -m careflow ...`` or run locally;
the session takes its master and resources from the environment.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from careflow.plans import jobs, models
from careflow.session import build_session
from careflow.streaming import jobs as streams


def _catalog() -> dict:
    out = {}
    for module in (jobs, models, streams):
        for name, fn in vars(module).items():
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    out[name] = fn
    return out


def _value(text: str):
    if text.lower() == "none":
        return None
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    catalog = _catalog()
    parser = argparse.ArgumentParser(prog="careflow", description="Run a careflow job and write its result.")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out_dir", nargs="?")
    parser.add_argument("params", nargs="*", help="name=value keyword arguments")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(catalog)))
        return 0
    if not (args.job and args.tables_dir and args.out_dir) or args.job not in catalog:
        parser.error("give a known job, a tables folder and an output folder (see --list)")
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session(app_name=f"careflow-{args.job}")
    result = catalog[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
