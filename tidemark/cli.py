"""Command line: run a job over a source folder and print or save its result.

    python -m tidemark.cli run build_feature_store --source /data/raw [--out /data/out]
    python -m tidemark.cli promote --source /data/raw --model churn-risk-60d --version 4 [--force]
    python -m tidemark.cli train --source /data/raw [--algorithm logistic]

``promote`` exits with status 3 when the gate refuses; ``train`` exits with
status 3 when a check or the leakage gate refuses training.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from tidemark.session import build_session

REFUSED = 3
JOB_MODULES = ("store", "dataset", "drift", "scores", "explore", "registry", "training", "serving", "streams", "monitor", "history", "cycle")


def find_job(name: str):
    for module in JOB_MODULES:
        mod = importlib.import_module(f"tidemark.jobs.{module}")
        fn = getattr(mod, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--source", required=True)
    run.add_argument("--out", help="write the result as parquet here instead of printing it")
    promote = sub.add_parser("promote", help="apply the promotion gate to a version")
    promote.add_argument("--source", required=True)
    promote.add_argument("--model", default="churn-risk-60d")
    promote.add_argument("--version", type=int, required=True)
    promote.add_argument("--force", action="store_true")
    promote.add_argument("--registry", help="registry folder to read and append to")
    train = sub.add_parser("train", help="train, calibrate, evaluate and register a candidate")
    train.add_argument("--source", required=True)
    train.add_argument("--algorithm", default="logistic", choices=("logistic", "boosting"))
    train.add_argument("--registry", help="registry folder to append to")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "run":
        df = find_job(args.job)(spark, args.source)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return 0
    if args.command == "promote":
        from tidemark.jobs.registry import promote as run_promote

        outcome = run_promote(spark, args.source, args.model, args.version, args.force, args.registry)
        outcome.stages.show(truncate=False)
        if not outcome.allowed and not args.force:
            print(f"refused: {', '.join(outcome.failed_checks)}", file=sys.stderr)
            return REFUSED
        return 0
    from tidemark.jobs.training import TrainingRefused, train_and_register

    try:
        train_and_register(spark, args.source, args.algorithm, registry_dir=args.registry).show(truncate=False)
    except TrainingRefused as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return REFUSED
    return 0


if __name__ == "__main__":
    sys.exit(main())
