"""Command line: run a named query or start a stream job.

    python -m shopstream list
    python -m shopstream query realtime_hour_dau /data/shop --param date=2025-03-15
    python -m shopstream query sale_detail /data/shop --out /data/marts/sale_detail
    python -m shopstream stream dau /data/shop /shared/dau --trigger "5 seconds"

Query results are shown (``--show N`` rows) or written as Parquet with
``--out``.  Stream jobs read the table as a stream of files and run until
stopped (``--trigger once`` processes what is there and stops).
"""

from __future__ import annotations

import argparse
import inspect

from shopstream.plans import activity, orders, sales, streams, writes

STREAM_JOBS = ("dau", "events", "log_collect", "orders", "order_relay", "order_mirror")


def named_queries() -> dict:
    """Every named query: functions of ``(spark, base_dir, **params)`` in the plan modules."""
    out = {}
    for mod in (activity, orders, sales, streams):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "base_dir"] \
                    and not name.startswith(("_", "run_", "default_")) and not name.endswith("_frame"):
                out[name] = fn
    return out


def _params(pairs):
    out = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        out[key] = int(value) if value.lstrip("-").isdigit() else value
    return out


def _start_stream(spark, job, base_dir, out_dir, trigger):
    from shopstream.sources.streams import table_stream
    from shopstream.streaming import devices, jobs

    def logs():
        return table_stream(spark, base_dir, "app_logs")

    def entries():
        return table_stream(spark, base_dir, "change_entries")

    if job == "dau":
        return devices.start_dau_stream(logs(), out_dir, trigger=trigger)
    if job == "events":
        return jobs.start_event_stream(logs(), out_dir, trigger=trigger)
    if job == "log_collect":
        return jobs.start_log_collect(logs(), out_dir, trigger=trigger)
    if job == "orders":
        return jobs.start_order_stream(entries(), out_dir, trigger=trigger)
    if job == "order_relay":
        return jobs.start_order_relay(entries(), out_dir, trigger=trigger)
    return jobs.start_order_mirror(entries(), out_dir, trigger=trigger)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="shopstream", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the named queries")
    q = sub.add_parser("query", help="run a named query")
    q.add_argument("name")
    q.add_argument("base_dir")
    q.add_argument("--param", action="append", help="query parameter as key=value")
    q.add_argument("--out", help="write the result as Parquet here")
    q.add_argument("--show", type=int, default=20)
    s = sub.add_parser("stream", help="start a stream job")
    s.add_argument("job", choices=STREAM_JOBS)
    s.add_argument("base_dir")
    s.add_argument("out_dir")
    s.add_argument("--trigger", default="5 seconds", help="processing interval, or 'once'")
    w = sub.add_parser("write", help="run a table-writing job from shopstream.plans.writes")
    w.add_argument("job")
    w.add_argument("base_dir")
    w.add_argument("target")
    w.add_argument("--param", action="append")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(named_queries()):
            print(name)
        return 0

    from shopstream.session import build_session
    spark = build_session()
    spark.sparkContext.setLogLevel("WARN")
    if args.command == "query":
        df = named_queries()[args.name](spark, args.base_dir, **_params(args.param))
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return 0
    if args.command == "write":
        getattr(writes, args.job)(spark, args.base_dir, args.target, **_params(args.param))
        return 0
    trigger = {"availableNow": True} if args.trigger == "once" else {"processingTime": args.trigger}
    run = _start_stream(spark, args.job, args.base_dir, args.out_dir, trigger)
    run.await_all()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
