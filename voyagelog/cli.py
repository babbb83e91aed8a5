"""Command line: run the journey pipelines over raw text archives.

Examples::

    python -m voyagelog converted-users "/logs/2024/**/*" /out/converted
    python -m voyagelog transaction-paths /out/converted "/logs/2024/**/*" /out/paths
    python -m voyagelog sampled-export /out/converted "/logs/2024/**/*" /out/export
    python -m voyagelog log-profile "/logs/2024/01/15/**/*" /out/distinct-lines
    python -m voyagelog date-window /logs 2024-01-15 --days-back 1
    python -m voyagelog window-buyers /logs 2024-01-15 /out/buyers --days-back 1

Inputs are comma-joined roots or globs of archived text files (one JSON
message per line); cohorts are text files of GUIDs, one per line. Outputs
refuse to overwrite unless ``--overwrite`` is given. The session comes from
the launcher (``spark-submit``) or is created with defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voyagelog.functions.messages import parse_messages
from voyagelog.plans.journeys import converted_users_of, ranked_paths_of, sampled_messages_of
from voyagelog.plans.lines import log_profile_of, write_log_profile
from voyagelog.plans.window_buyers import run_window_buyer_export
from voyagelog.sources.archive import date_window_glob, scan_nested_glob
from voyagelog.sources.cohort import read_key_list
from voyagelog.sources.sinks import sink_per_key, sink_ranked_pairs, sink_text


def text_archive(spark: SparkSession, spec: str) -> DataFrame:
    """Raw archive lines with ``file_path`` and a per-file-split ``line_no`` identity."""
    return scan_nested_glob(spark, spec, with_path=True).withColumn("line_no", F.monotonically_increasing_id())


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voyagelog", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("converted-users", help="GUID of every booking-confirmation message")
    p.add_argument("input"), p.add_argument("output")
    for name, text in (("transaction-paths", "rank cohort users' time-ordered message paths"),
                       ("sampled-export", "one ordered file per user of a seeded cohort sample")):
        p = sub.add_parser(name, help=text)
        p.add_argument("cohort"), p.add_argument("input"), p.add_argument("output")
    sub.choices["sampled-export"].add_argument("--size", type=int, default=50)
    sub.choices["sampled-export"].add_argument("--seed", type=int, default=0)
    p = sub.add_parser("log-profile", help="append distinct lines; print the count of lines holding a literal")
    p.add_argument("input"), p.add_argument("output"), p.add_argument("--literal", default="b")
    p = sub.add_parser("date-window", help="print the glob of the archive days ending at END")
    p.add_argument("base"), p.add_argument("end", type=dt.date.fromisoformat)
    p.add_argument("--days-back", type=int, default=1)
    p = sub.add_parser("window-buyers", help="buyers of the archive days ending at END, and their messages in time order")
    p.add_argument("base"), p.add_argument("end", type=dt.date.fromisoformat), p.add_argument("output")
    p.add_argument("--days-back", type=int, default=1)
    for p in sub.choices.values():
        p.add_argument("--overwrite", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.job == "date-window":
        print(date_window_glob(args.base, args.end, args.days_back))
        return 0
    spark = SparkSession.builder.appName(f"voyagelog-{args.job}").getOrCreate()
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.job == "converted-users":
        msgs = parse_messages(text_archive(spark, args.input), ["guid", "page_name"])
        sink_text(converted_users_of(msgs), args.output, "guid", mode)
    elif args.job == "transaction-paths":
        keys = read_key_list(spark, args.cohort)
        sink_ranked_pairs(ranked_paths_of(keys, text_archive(spark, args.input)), args.output, mode)
    elif args.job == "sampled-export":
        keys = read_key_list(spark, args.cohort)
        rows = sampled_messages_of(keys, text_archive(spark, args.input), args.size, args.seed)
        sink_per_key(rows, args.output, "guid", "line", ("ts_ms", "line"), mode)
    elif args.job == "log-profile":
        print(write_log_profile(log_profile_of(text_archive(spark, args.input), args.literal), args.output))
    elif args.job == "window-buyers":
        run_window_buyer_export(spark, args.base, args.end, args.output, args.days_back, mode)
    return 0


if __name__ == "__main__":
    sys.exit(main())
