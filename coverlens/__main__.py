"""Command line: ``python -m coverlens {land,refresh,resume,republish,validate} TABLES_DIR``.

``validate`` exits with status 0 when the published set is approved and 1
otherwise, so a scheduler can stop on a failed check.
"""

from __future__ import annotations

import argparse
import sys

from coverlens import profile as P


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="coverlens")
    parser.add_argument("command", choices=["land", "refresh", "resume", "republish", "validate"])
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from coverlens.session import RECOMMENDED_CONF, local_session

    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        builder = SparkSession.builder.appName("coverlens")
        for k, v in RECOMMENDED_CONF.items():
            builder = builder.config(k, v)
        spark = builder.getOrCreate()

    from coverlens.plans import landing, refresh, republish
    from coverlens.operators import quality

    if args.command == "land":
        landing.land(spark, args.tables_dir).show(truncate=False)
        return 0
    reports = {"refresh": refresh.daily_refresh, "resume": refresh.resume_daily_refresh, "republish": republish.republish_history}
    if args.command in reports:
        report = reports[args.command](spark, args.tables_dir)
        report.show(truncate=False)
        verdicts = {r["verdict"] for r in report.collect()}
        return 0 if verdicts == {P.VERDICT_PASS} else 1
    pub = refresh.chosen_set(spark, args.tables_dir)
    if pub is None:
        print("no accepted batch")
        return 1
    checks = quality.validate(spark, pub)
    checks.show(50, truncate=False)
    verdicts = {r["verdict"] for r in checks.select("verdict").distinct().collect()}
    return 0 if verdicts == {P.VERDICT_PASS} else 1


if __name__ == "__main__":
    sys.exit(main())
