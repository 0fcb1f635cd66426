"""Command-line entry points for the packaged jobs (``python -m bourse ...``).

The cluster launcher supplies the master and resources; every path, topic
and connection detail comes from the arguments.

    python -m bourse report LISTINGS_CSV PRICES_CSV DATABASE
    python -m bourse london INPUT_DIR OUTPUT_DIR CHECKPOINT [--city London] [--trigger "30 seconds"]
    python -m bourse distinct-records INPUT_DIR OUTPUT_DIR CHECKPOINT [--trigger ...]
    python -m bourse decode-console SERVERS TOPIC CHECKPOINT [--trigger "5 seconds"]
    python -m bourse publish INPUT_DIR SERVERS TOPIC CHECKPOINT [--trigger "10 seconds"]
"""

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="bourse")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("report", help="listing and price CSVs to three report tables")
    r.add_argument("listings")
    r.add_argument("prices")
    r.add_argument("database")
    r.add_argument("--top", type=int, default=10)

    ld = sub.add_parser("london", help="watch a folder and keep one city's records")
    ld.add_argument("input")
    ld.add_argument("output")
    ld.add_argument("checkpoint")
    ld.add_argument("--city", default="London")
    ld.add_argument("--trigger", default="30 seconds")

    dd = sub.add_parser("distinct-records", help="watch a folder and emit each record once")
    dd.add_argument("input")
    dd.add_argument("output")
    dd.add_argument("checkpoint")
    dd.add_argument("--trigger", default="30 seconds")

    dc = sub.add_parser("decode-console", help="decode a topic from the earliest offset and print it")
    dc.add_argument("servers")
    dc.add_argument("topic")
    dc.add_argument("checkpoint")
    dc.add_argument("--trigger", default="5 seconds")

    pb = sub.add_parser("publish", help="publish records from a folder to a topic")
    pb.add_argument("input")
    pb.add_argument("servers")
    pb.add_argument("topic")
    pb.add_argument("checkpoint")
    pb.add_argument("--trigger", default="10 seconds")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"bourse-{args.command}").getOrCreate()
    if args.command == "report":
        from bourse.plans.reports import batch_growth_report

        batch_growth_report(spark, args.listings, args.prices, args.database, n=args.top).show(
            100, truncate=False
        )
        return 0
    if args.command == "london":
        from bourse.streaming.records import stream_headquarters

        query = stream_headquarters(
            spark, args.input, args.output, args.checkpoint, args.city, args.trigger
        )
    elif args.command == "distinct-records":
        from bourse.streaming.records import stream_distinct_records

        query = stream_distinct_records(spark, args.input, args.output, args.checkpoint, args.trigger)
    elif args.command == "decode-console":
        from bourse.sources.messages import read_message_log
        from bourse.streaming.messages import stream_decoded_console

        log = read_message_log(spark, args.servers, args.topic, streaming=True)
        query = stream_decoded_console(log, args.checkpoint, args.trigger)
    else:
        from bourse.streaming.records import stream_publish_records
        from bourse.streaming.sinks import KafkaSink

        query = stream_publish_records(
            spark, args.input, KafkaSink(args.servers, args.topic), args.checkpoint, args.trigger
        )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
