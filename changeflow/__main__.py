"""Command line: run a sync over landed change logs.

    python -m changeflow active-areas --sources DIR --state DIR --checkpoint DIR [--continuous]
    python -m changeflow audited-areas --sources DIR --state DIR --checkpoint DIR [--continuous]
    python -m changeflow areas --sources DIR --state DIR --checkpoint DIR [--continuous]
    python -m changeflow user-contacts --sources DIR --state DIR --checkpoint DIR [--continuous]
    python -m changeflow json-feed --sources DIR --output DIR --checkpoint DIR [--continuous]
    python -m changeflow active-areas-from-feed --sources DIR --state DIR --checkpoint DIR [--continuous]
    python -m changeflow user-contacts-from-feed --sources DIR --state DIR --checkpoint DIR [--continuous]

The first four also keep a relational table, given ``--jdbc-url URL --jdbc-table NAME
--dialect mysql|sqlserver|derby`` and, for user and password, ``--jdbc-properties FILE``
(a JSON object).  ``--print-ddl`` prints the statement that creates it, and stops.

Without ``--continuous`` the sync applies everything landed and stops; with
it, a trigger fires every 5 seconds until interrupted, and a later start
resumes from the checkpoint folder.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from changeflow.session import RECOMMENDED_CONF, ensure_checkpoint_dir
from changeflow.sources.tables import table_path


def _session() -> SparkSession:
    builder = SparkSession.builder.appName("changeflow")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _target(parser: argparse.ArgumentParser, args: argparse.Namespace):
    from changeflow.sinks.relational import TARGETS, target_of
    if args.job not in TARGETS or not args.jdbc_table:
        parser.error(f"a relational table needs --jdbc-table and one of the jobs {', '.join(TARGETS)}")
    properties = {}
    if args.jdbc_properties:
        with open(args.jdbc_properties, encoding="utf-8") as file:
            properties = json.load(file)
    return target_of(args.job, args.jdbc_url or "", args.jdbc_table, args.dialect, properties)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow")
    parser.add_argument("job", choices=["active-areas", "audited-areas", "areas", "user-contacts",
                                        "json-feed", "active-areas-from-feed",
                                        "user-contacts-from-feed"])
    parser.add_argument("--sources", required=True, help="folder of landed tables")
    parser.add_argument("--state", help="folder for the maintained state and target")
    parser.add_argument("--output", help="folder for JSON events")
    parser.add_argument("--rejects", help="folder for messages that cannot be decoded (default: <output>-rejects)")
    parser.add_argument("--text", action="store_true", help="print JSON events as lines of text")
    parser.add_argument("--checkpoint", required=True, help="folder for streaming progress")
    parser.add_argument("--topic", default="wms_src.dbo.member_phone")
    parser.add_argument("--continuous", action="store_true")
    parser.add_argument("--jdbc-url", help="database that holds the table to keep")
    parser.add_argument("--jdbc-table", help="the table to keep")
    parser.add_argument("--jdbc-properties", help="JSON file of connection properties")
    parser.add_argument("--dialect", choices=["mysql", "sqlserver", "derby"], default="mysql")
    parser.add_argument("--print-ddl", action="store_true", help="print how to create the table, and stop")
    args = parser.parse_args(argv)
    needed = "output" if args.job == "json-feed" else "state"
    if not getattr(args, needed):
        parser.error(f"{args.job} needs --{needed}")
    target = _target(parser, args) if args.jdbc_url or args.print_ddl else None
    if args.print_ddl:
        print(target.create_table_ddl())
        return 0
    spark = _session()
    drain = not args.continuous
    if target is not None:
        from changeflow.sinks.relational import start_delivery
        query = start_delivery(spark, args.job, args.sources, args.state, args.checkpoint, target, available_now=drain)
    elif args.job == "active-areas":
        from changeflow.streaming.jobs import run_active_areas
        query, _ = run_active_areas(spark, table_path(args.sources, "house_changes"),
                                    table_path(args.sources, "site_changes"), args.state,
                                    args.checkpoint, available_now=drain)
    elif args.job in ("audited-areas", "areas"):
        from changeflow.streaming.jobs import run_area_table
        query, _ = run_area_table(spark, table_path(args.sources, "house_changes"),
                                  table_path(args.sources, "site_changes"), args.state,
                                  args.checkpoint, audited=args.job == "audited-areas",
                                  available_now=drain)
    elif args.job == "user-contacts":
        from changeflow.streaming.jobs import run_user_contacts
        query, _ = run_user_contacts(spark, table_path(args.sources, "member_changes"),
                                     table_path(args.sources, "phone_ct"), args.state,
                                     args.checkpoint, available_now=drain)
    elif args.job in ("active-areas-from-feed", "user-contacts-from-feed"):
        from changeflow.streaming import syncs
        areas_job = args.job == "active-areas-from-feed"
        sync = (syncs.active_areas_feed_sync if areas_job else syncs.user_contacts_feed_sync)(
            spark, args.state)
        topics = ((syncs.HOUSE_TOPIC, syncs.SITE_TOPIC) if areas_job
                  else (syncs.MEMBER_TOPIC, syncs.PHONE_TOPIC))
        feed = syncs.envelope_feed(spark, table_path(args.sources, "raw_feed"), topics=topics)
        query = syncs.start_sync(feed, sync, args.checkpoint, available_now=drain)
    else:
        from changeflow.streaming.feeds import start_json_feed
        query = start_json_feed(spark, table_path(args.sources, "raw_feed"), args.output,
                                args.checkpoint, args.topic, args.rejects or f"{args.output.rstrip('/')}-rejects",
                                as_text=args.text, available_now=drain)
    query.awaitTermination()
    return 0 if query.exception() is None else 1


if __name__ == "__main__":
    sys.exit(main())
