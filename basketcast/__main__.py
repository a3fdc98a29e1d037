"""CLI entry point: `python -m basketcast --train ... --test ... --output ...`."""

import argparse
import logging
from collections.abc import Sequence

from basketcast.plans.buyer_targeting import RunSettings, read_report, target_buyers
from basketcast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the job, and print its report."""
    defaults = RunSettings()
    parser = argparse.ArgumentParser(
        "basketcast", description="From raw sessions to targets."
    )
    parser.add_argument(
        "--train", required=True, help="labelled sessions, as Parquet or CSV"
    )
    parser.add_argument(
        "--test", required=True, help="sessions to predict, as Parquet or CSV"
    )
    parser.add_argument(
        "--output", required=True, help="folder for all results; reuse it to resume"
    )
    parser.add_argument(
        "--trials", type=int, default=defaults.n_trials, help="search trials"
    )
    parser.add_argument(
        "--folds", type=int, default=defaults.n_folds, help="validation folds"
    )
    parser.add_argument(
        "--list-size", type=int, default=defaults.list_size, help="sessions to target"
    )
    parser.add_argument(
        "--budget", type=float, default=defaults.budget, help="budget in euros"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("basketcast").setLevel(logging.INFO)
    settings = RunSettings(
        n_trials=args.trials,
        n_folds=args.folds,
        list_size=args.list_size,
        budget=args.budget,
    )
    spark = build_session()
    target_buyers(spark, args.train, args.test, args.output, settings)
    for name, value in read_report(spark, args.output).asDict().items():
        print(f"{name}: {value}")


if __name__ == "__main__":
    main()
