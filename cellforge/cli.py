"""Command line for the four jobs, each driven by a TOML spec.

    python -m cellforge generate SPEC.toml --output ROOT [--source PATH]
    python -m cellforge etl SPEC.toml [--var name=value ...]
    python -m cellforge encode SPEC.toml --model-dir DIR --output DIR
    python -m cellforge encode --wide PATH --model-dir DIR --output DIR
    python -m cellforge model SPEC.toml --mode train|predict

``generate`` reads the spec's catalog table unless ``--source`` names a
Parquet path. ``encode`` takes any table with a spec; with ``--wide`` it encodes
the per-user table that the Generate job's features are joined to. Run it with ``spark-submit`` (or plain ``python`` for a local
session); settings such as ``spark.checkpoint.dir`` come from the session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cellforge", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="job", required=True)
    g = sub.add_parser("generate", help="feature datasets from an event table")
    g.add_argument("spec")
    g.add_argument("--output", required=True, help="root folder of the feature datasets")
    g.add_argument("--source", help="Parquet path of the event table (default: the spec's table)")
    e = sub.add_parser("etl", help="SQL tasks into tables")
    e.add_argument("spec")
    e.add_argument("--var", action="append", default=[], help="name=value for ${name} in the spec")
    n = sub.add_parser("encode", help="vectors from a wide per-entity table")
    inputs = n.add_mutually_exclusive_group(required=True)
    inputs.add_argument("spec", nargs="?", help="spec naming the table and its columns")
    inputs.add_argument("--wide", help="Parquet path of the wide per-user table")
    n.add_argument("--model-dir", required=True)
    n.add_argument("--output", required=True)
    m = sub.add_parser("model", help="train or apply a model")
    m.add_argument("spec")
    m.add_argument("--mode", required=True)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"cellforge-{args.job}").getOrCreate()
    if args.job == "generate":
        from cellforge.plans.generate import run_feature_job
        from cellforge.spec import FeatureSpec

        with open(args.spec) as f:
            spec = FeatureSpec.from_toml(f.read())
        source = spark.read.parquet(args.source) if args.source else None
        for label, path in run_feature_job(spark, spec, args.output, source=source).items():
            print(f"{label}\t{path}")
    elif args.job == "etl":
        from cellforge.plans.etl import EtlSpec, run_etl

        variables = dict(v.split("=", 1) for v in args.var)
        with open(args.spec) as f:
            spec = EtlSpec.from_toml(f.read(), variables or None)
        for table in run_etl(spark, spec):
            print(table)
    elif args.job == "encode":
        if args.spec:
            from cellforge.plans.spec_encoding import EncodeSpec, run_spec_encode_job

            with open(args.spec) as f:
                run_spec_encode_job(spark, EncodeSpec.from_toml(f.read()), args.model_dir, args.output)
        else:
            from cellforge.plans.encoding import run_encode_job

            run_encode_job(spark.read.parquet(args.wide), args.model_dir, args.output)
        print(args.output)
    else:
        from cellforge.plans.models import parse_algo_specs, run_model_job

        with open(args.spec) as f:
            specs = parse_algo_specs(f.read())
        for spec in specs:
            out = run_model_job(spark, spec, args.mode)
            print(spec.modelpath if args.mode == "train" else spec.out_table)
            if args.mode == "train":
                out.candidates.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
