"""Run one job and write its result.

    python -m rillflow orders.running_order_totals /data/tables /data/out/totals --format parquet
    spark-submit --py-files rillflow.zip rillflow/__main__.py terminals.terminal_connection_stats /data/tables /data/out

    python -m rillflow words.trending_words /data/live /data/out/trends --every "3 seconds"

The job is ``<module>.<function>`` from ``rillflow.plans``; the tables folder
holds ``<table>.parquet`` files. Streaming checkpoints go under
``spark.checkpoint.dir`` (set it to shared storage on a cluster). With ``--every``, a
streaming job starts a micro-batch at that interval, goes on until it is
interrupted (Ctrl-C), and then writes the result of all that it has read.
"""

from __future__ import annotations

import argparse
import importlib

from rillflow.session import build_session
from rillflow.streaming.runner import EVERY

MODULES = ("terminals", "orders", "words", "events", "feeds")


def resolve(job: str):
    module, _, name = job.partition(".")
    if module not in MODULES or not name or name.startswith("_"):
        raise SystemExit(f"job must be <{'|'.join(MODULES)}>.<function>, not {job!r}")
    fn = getattr(importlib.import_module(f"rillflow.plans.{module}"), name, None)
    if not callable(fn):
        raise SystemExit(f"no job {job!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="rillflow", description="Run one rillflow job and write its result.")
    p.add_argument("job", help="<module>.<function>, e.g. terminals.terminal_connection_stats")
    p.add_argument("tables", help="folder holding <table>.parquet files")
    p.add_argument("output", help="where to write the result")
    p.add_argument("--format", default="parquet", help="output format (default parquet)")
    p.add_argument("--mode", default="errorifexists", help="save mode (default errorifexists)")
    p.add_argument("--checkpoint-dir", default=None,
                   help="shared folder for streaming checkpoints (spark.checkpoint.dir)")
    p.add_argument("--every", default=None, help="run a streaming job until stopped, with a micro-batch at this interval")
    args = p.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(app_name=f"rillflow {args.job}", checkpoint_dir=args.checkpoint_dir)
    if args.every:
        spark.conf.set(EVERY, args.every)
    job(spark, args.tables).write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
