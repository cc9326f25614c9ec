"""Run one job from the command line.

Batch jobs: ``python -m revcycle <job> <tables-folder> [--show N] [--out PATH]``.
Streaming jobs: ``python -m revcycle <stream> <landing-folder> --target PATH --checkpoint PATH``; each run
processes every file that has landed since the last run and stops.
Warehouse: ``python -m revcycle load_warehouse_csv <csv-folder> --target PATH``; fails when the load is refused.
"""

from __future__ import annotations

import argparse
import sys

from revcycle import jobs
from revcycle.session import build_session
from revcycle.streaming import incremental, monitors, versions

STREAMS = {
    "remittance_load": incremental.load_remittances,
    "acknowledgment_load": incremental.load_acknowledgments,
    "remittance_daily_totals": monitors.remittance_stream_daily_totals,
    "acknowledgment_rejections": monitors.acknowledgment_rejection_stream,
    "claim_change_feed": versions.run_status_change_feed,
    "claim_version_upsert": versions.run_claim_version_upsert,
}


def main(argv: list[str] | None = None) -> int:
    names = sorted(n for n, f in vars(jobs).items() if callable(f) and not n.startswith("_")
                   and getattr(f, "__module__", "") == jobs.__name__)
    parser = argparse.ArgumentParser(prog="revcycle", description="Run a claims revenue-cycle job.")
    parser.add_argument("job", choices=names + sorted(STREAMS))
    parser.add_argument("folder", help="tables folder (<table>.parquet each), or the landing folder of a stream")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", default=None, help="also write a batch result as Parquet here")
    parser.add_argument("--target", default=None, help="table a stream writes to, or folder for the warehouse of load_warehouse_csv")
    parser.add_argument("--checkpoint", default=None, help="checkpoint folder of a stream (shared storage)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job in STREAMS:
        if not (args.target and args.checkpoint):
            parser.error("streaming jobs need --target and --checkpoint")
        STREAMS[args.job](spark, args.folder, args.target, args.checkpoint)
        upsert = args.job == "claim_version_upsert"
        stored = versions.read_current_claims(spark, args.target) if upsert else spark.read.parquet(args.target)
        stored.show(args.show, truncate=False)
        return 0
    if args.job == "load_warehouse_csv":
        loaded = jobs.load_warehouse_csv(spark, args.folder, args.target)
        loaded.show(args.show, truncate=False)
        return int(not loaded.filter("Violations > 0").isEmpty())
    df = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    df.show(args.show, truncate=False)
    return int(args.job == "data_quality_gate" and not df.isEmpty())


if __name__ == "__main__":
    sys.exit(main())
