"""Command line: run the ingest, or any named job over a folder of tables.

    python -m roadlake ingest --root s3a://bucket/feeds [--bootstrap host:9092] [--trigger-seconds 30]
    python -m roadlake stop --root s3a://bucket/feeds
    python -m roadlake run trip_distance --folder /data/telemetry --out /data/reports/trip_distance
    python -m roadlake list

Jobs are the functions of ``roadlake.plans``; ``run`` writes the result as
Parquet (overwriting ``--out``) or shows the first rows when no output is given.
"""

from __future__ import annotations

import argparse
import inspect

from roadlake.config import IngestConfig
from roadlake.plans import analytics, feeds, models, quality, streams
from roadlake.session import build_session
from roadlake.sources.transport import configured_transport
from roadlake.streaming.ingest import request_stop, run_until, stop_requested

MODULES = (feeds, analytics, quality, streams, models)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name != "message_transport":
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadlake")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="stream the five topics into checkpointed Parquet tables")
    ing.add_argument("--root", required=True)
    ing.add_argument("--bootstrap", default=None, help="Kafka bootstrap servers (default: from the environment)")
    ing.add_argument("--profile", choices=["typed", "declared"], default="typed")
    ing.add_argument("--trigger-seconds", type=int, default=None)
    ing.add_argument("--max-offsets-per-trigger", type=int, default=None)
    ing.add_argument("--files", default=None, help="read message files from this folder instead of a broker")
    ing.add_argument("--max-files-per-trigger", type=int, default=None)
    stop = sub.add_parser("stop", help="tell the running ingest to stop after its current batches")
    stop.add_argument("--root", required=True)
    run = sub.add_parser("run", help="run one named job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--folder", required=True)
    run.add_argument("--out", default=None)
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    spark = build_session(app_name=f"roadlake-{args.command}")
    if args.command == "ingest":
        config = IngestConfig.from_env(
            root=args.root, profile=args.profile, trigger={"processingTime": f"{args.trigger_seconds or 0} seconds"},
            max_offsets_per_trigger=args.max_offsets_per_trigger, max_files_per_trigger=args.max_files_per_trigger,
            **({"bootstrap_servers": args.bootstrap} if args.bootstrap else {}))
        run_until(spark, config, configured_transport(config, args.files), stop_requested(spark, args.root))
        return
    if args.command == "stop":
        request_stop(spark, args.root)
        return

    job = jobs()[args.job]
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
