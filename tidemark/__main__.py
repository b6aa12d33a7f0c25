"""Command line: run one job over a folder of tables and store or show its result.

    python -m tidemark list
    python -m tidemark run http_metrics --data /data/tables --out /data/out/http_metrics
    python -m tidemark run top_error_clients --data /data/tables --show 20
    python -m tidemark stream http_metrics --topic /data/topics/weblogs --out /data/out/m --checkpoint /data/cp/m
    python -m tidemark stream log_ingest --logs /var/log/web /data/geo_ranges.parquet --out /data/out/i \\
        --checkpoint /data/cp/i
"""

from __future__ import annotations

import argparse
import inspect

from tidemark.plans import accesslogs, clients, feed, quality, usage, visitors, weblogs
from tidemark.session import build_session
from tidemark.sources.topics import read_kafka, read_topic_stream
from tidemark.streaming import feed as stream_feed
from tidemark.streaming import usage as stream_usage
from tidemark.streaming import weblogs as stream_weblogs
from tidemark.streaming.ingest import log_ingest_stream

# Streaming jobs over a topic: name -> function(topic, out_dir, checkpoint_dir, available_now=...).
TOPIC_STREAMS = {
    "http_metrics": stream_weblogs.http_metrics_stream,
    "bad_clients": stream_weblogs.bad_clients_stream,
    "decode": stream_weblogs.decode_stream,
    "signature_relay": stream_feed.signature_relay_stream,
    "value_relay": stream_feed.value_relay_stream,
    "record_digest": stream_feed.record_digest_stream,
}

_MODULES = (weblogs, accesslogs, feed, usage, clients, visitors, quality)


def jobs() -> dict:
    """Every public job function ``(spark, data_dir, ...)`` of the plan modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and fn.__doc__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    stream = sub.add_parser("stream", help="start a streaming job")
    stream.add_argument("job", choices=sorted([*TOPIC_STREAMS, "usage_severity", "log_ingest"]))
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="folder of Parquet files in Kafka's row shape (or of samples)")
    source.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="a live Kafka topic")
    source.add_argument("--logs", nargs=2, metavar=("FOLDER", "GEO_RANGES"),
                        help="for log_ingest: the folder that log files arrive in, and the geo table")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    stream.add_argument("--master")
    args = parser.parse_args(argv)
    if args.command == "stream":
        run_stream(args)
        return
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m tidemark list'")
    spark = build_session(args.master)
    result = available[args.job](spark, args.data)
    if args.explain:
        result.explain(mode="formatted")
    if args.out:
        result.write.mode("error").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show and not args.explain:
        print(result.count(), "rows")


def run_stream(args) -> None:
    """Start a streaming job and wait for it (until stopped, or until done with --available-now)."""
    if (args.job == "log_ingest") != bool(args.logs):
        raise SystemExit("log_ingest reads --logs; every other job reads --topic or --kafka")
    spark = build_session(args.master)
    if args.job == "log_ingest":
        folder, geo_ranges = args.logs
        started = log_ingest_stream(spark, folder, spark.read.parquet(geo_ranges), args.out, args.checkpoint,
                                    available_now=args.available_now)
    elif args.job == "usage_severity":
        samples = spark.read.parquet(args.topic)
        stream_source = spark.readStream.schema(samples.schema).parquet(args.topic)
        started = stream_usage.usage_severity_stream(stream_source, args.out, args.checkpoint,
                                                     available_now=args.available_now)
    else:
        topic = (read_kafka(spark, *args.kafka) if args.kafka
                 else read_topic_stream(spark, args.topic))
        started = TOPIC_STREAMS[args.job](topic, args.out, args.checkpoint, available_now=args.available_now)
    queries = started if isinstance(started, list) else [started]
    for query in queries:
        query.awaitTermination()


if __name__ == "__main__":
    main()
