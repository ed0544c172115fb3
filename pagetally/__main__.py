"""Command line for scheduled runs (``python -m pagetally`` or ``spark-submit pagetally/__main__.py``)::

    python -m pagetally report   --source s3://exports --as-of 2024-03-17 --days 7 --tables s3://reports
    python -m pagetally backfill --source s3://exports --first 2024-01-01 --last 2024-03-31 --tables s3://reports
    python -m pagetally stage    --source s3://exports --out s3://staging
    python -m pagetally activity-stream --source s3://exports/actions --out s3://reports/daily_activity
"""

from __future__ import annotations

import argparse
import datetime as dt

from pagetally.functions.period import Period


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pagetally")
    sub = parser.add_subparsers(dest="command", required=True)

    rep = sub.add_parser("report", help="compute, store and address one period's report")
    rep.add_argument("--source", required=True)
    rep.add_argument("--as-of", type=_date, default=dt.date.today())
    rep.add_argument("--days", type=int, default=1)
    rep.add_argument("--tables", required=True, help="folder of the report and outbox tables")

    back = sub.add_parser("backfill", help="compute every scheduled period between two dates")
    back.add_argument("--source", required=True)
    back.add_argument("--first", type=_date, required=True)
    back.add_argument("--last", type=_date, required=True)
    back.add_argument("--tables", required=True)

    stage = sub.add_parser("stage", help="stage the source tables as typed tables")
    stage.add_argument("--source", required=True)
    stage.add_argument("--out", required=True)

    act = sub.add_parser("activity-stream", help="keep daily activity up to date from the action log")
    act.add_argument("--source", required=True, help="folder the action log files arrive in")
    act.add_argument("--out", required=True)
    act.add_argument("--checkpoint", default=None)
    act.add_argument("--lateness", default="4 days")
    act.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    args = parser.parse_args(argv)
    if args.command == "report":
        Period(args.as_of, args.days)  # reject a bad period before starting Spark

    from pagetally.session import build_session

    spark = build_session()
    if args.command == "report":
        from pagetally.plans.runs import report_run

        report_run(spark, args.source, args.as_of, args.days, args.tables).show(truncate=False)
    elif args.command == "backfill":
        from pagetally.plans.backfill import backfill_run

        print(backfill_run(spark, args.source, args.first, args.last, args.tables).count(), "periods stored")
    elif args.command == "stage":
        from pagetally.sources.staging import stage_sources

        stage_sources(spark, args.source, args.out).show()
    elif args.command == "activity-stream":
        from pagetally.streaming.activity import daily_activity_stream

        checkpoint = args.checkpoint or f"{args.out.rstrip('/')}/_checkpoint"
        q = daily_activity_stream(spark, args.source, args.out, checkpoint, args.lateness,
                                  available_now=not args.continuous)
        q.awaitTermination()


if __name__ == "__main__":
    main()
