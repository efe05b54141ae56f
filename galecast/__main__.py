"""Command-line entry points for the production jobs.

    python -m galecast prepare-series   --data DIR --out PATH
    python -m galecast train-forecaster --data DIR --model-table PATH [--base-model ID] [--time-limit S]
    python -m galecast fine-tune        --data DIR --model-table PATH --base-model ID [--time-limit S]
    python -m galecast train-from-csv   --data DIR --model-table PATH [--time-limit S]
    python -m galecast fine-tune-from-files --files URI --model-table PATH --base-model ID --out PATH
    python -m galecast train-from-series --files URI --item-id ID --model-table PATH
    python -m galecast serve-requests   --data DIR --responses PATH [--model-table PATH --model ID]
    python -m galecast serve-stream     --data DIR --out PATH [--model-table PATH --model ID
                                        --model-version N]

``--data`` holds the input tables as ``<name>.parquet``; ``--files`` names CSV files in
storage. ``serve-stream`` answers what has arrived and resumes from there when started
again with the same ``--out``. Model tables are
partitioned by model id and version; every run appends a new version.
Run with ``spark-submit -m``-style launchers or plain ``python`` against a
configured Spark installation.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import datetime

from pyspark.sql import functions as F

from galecast.session import build_session


def _spark(args):
    return build_session(args.master, app_name=f"galecast-{args.command}")


def prepare_series(args) -> None:
    from galecast.operators.series import prepare_series as prepare
    from galecast.plans.preparation import quarantine
    from galecast.sources import sinks, tables
    spark = _spark(args)
    readings = tables.telemetry(spark, args.data)
    sinks.write_table(quarantine(readings), f"{args.out}/quarantine")
    sinks.write_keyed(prepare(readings), f"{args.out}/series", ["item_id", "timestamp"])


def _train(args, regular, model_id: str, prior_id: str | None) -> None:
    from galecast.operators.models import ModelTable
    from galecast.plans.models import train_model
    spark = regular.sparkSession
    table = ModelTable(spark, args.model_table)
    prior = None
    if prior_id:
        if table.versions(prior_id):
            prior = table.load(prior_id)
        else:
            from galecast.operators.models import select_model
            from galecast.sources import tables
            prior = select_model(tables.stored_models(spark, args.data), prior_id)
    stored = train_model(regular, table, model_id, args.time_limit,
                         report_path=f"{args.model_table.rstrip('/')}/_reports/{model_id}/"
                                     f"{datetime.now():%Y%m%dT%H%M%S.%f}",
                         prior_model=prior, eval_metric=args.eval_metric,
                         extra_config={"base_model": prior_id} if prior_id else None)
    _report(stored)


def _report(stored) -> None:
    row = stored.first()
    print(json.dumps({"model_id": row["model_id"], "version": row["version"],
                      "holdout_rmse": json.loads(row["config"]).get("holdout_rmse")}))


def train_forecaster(args) -> None:
    from galecast.plans.models import FLEET_MODEL
    from galecast.plans.preparation import regular_10min
    spark = _spark(args)
    _train(args, regular_10min(spark, args.data), args.model_id or FLEET_MODEL, args.base_model)


def fine_tune(args) -> None:
    from galecast.plans.preparation import regular_10min
    spark = _spark(args)
    _train(args, regular_10min(spark, args.data), args.base_model, args.base_model)


def train_from_csv(args) -> None:
    from galecast.operators import series as S
    from galecast.plans.models import CSV_MODEL
    from galecast.sources import tables
    from galecast.sources.csv_exports import parse_exports
    spark = _spark(args)
    readings, quarantine = parse_exports(tables.csv_exports(spark, args.data))
    quarantine.write.mode("append").parquet(f"{args.model_table.rstrip('/')}/_quarantine")
    series = readings.select("item_id", "timestamp", F.col("active_power").alias("target"))
    _train(args, S.regularize(series, S.TEN_MINUTES), CSV_MODEL, None)


def fine_tune_from_files(args) -> None:
    from galecast.operators.models import ModelTable
    from galecast.plans.exports import fine_tune_from_files as fine_tune_files
    spark = _spark(args)
    stored = fine_tune_files(spark, args.files, ModelTable(spark, args.model_table),
                             args.base_model, args.out, args.time_limit)
    _report(stored)


def train_from_series(args) -> None:
    from galecast.operators import series as S
    from galecast.plans.exports import series_from_file
    from galecast.plans.models import FLEET_MODEL
    series = series_from_file(_spark(args), args.files, args.item_id, args.target)
    _train(args, S.regularize(series, S.TEN_MINUTES), args.model_id or FLEET_MODEL, None)


def serve_stream(args) -> None:
    from galecast.operators.models import ModelTable
    from galecast.streaming.jobs import serve_stream as serve
    spark = _spark(args)
    model = None
    if args.model_table:
        model = ModelTable(spark, args.model_table).load(args.model, args.model_version).cache()
    serve(spark, args.data, args.out, model=model)


def serve_requests(args) -> None:
    from galecast.plans import serving
    from galecast.sources.storage import exists
    spark = _spark(args)
    requests = serving.distinct_requests(spark, args.data)
    if exists(spark, args.responses):  # leave out what an earlier run answered
        answered = spark.read.parquet(args.responses).select("request_id")
        requests = requests.join(answered, "request_id", "left_anti")
    if args.model_table:
        from galecast.operators.models import ModelTable
        model = ModelTable(spark, args.model_table).load(args.model).cache()
        scored = serving.score_with_model(requests, model)
    else:
        scored = serving.score_requests(requests)
    scored.write.mode("append").parquet(args.responses)


COMMANDS = {"prepare-series": prepare_series, "train-forecaster": train_forecaster,
            "fine-tune": fine_tune, "train-from-csv": train_from_csv,
            "fine-tune-from-files": fine_tune_from_files, "train-from-series": train_from_series,
            "serve-requests": serve_requests, "serve-stream": serve_stream}


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="galecast")
    p.add_argument("command", choices=sorted(COMMANDS))
    p.add_argument("--data", help="folder holding <table>.parquet inputs")
    p.add_argument("--files", help="CSV file or folder of CSV files")
    p.add_argument("--item-id", help="series id of a file that holds one turbine")
    p.add_argument("--target", default="ActivePower", help="CSV column to forecast")
    p.add_argument("--master", default=None)
    p.add_argument("--out")
    p.add_argument("--model-table")
    p.add_argument("--model-id")
    p.add_argument("--base-model")
    p.add_argument("--model", default="base-10min")
    p.add_argument("--model-version", type=int, help="stored version; the latest by default")
    p.add_argument("--responses")
    p.add_argument("--time-limit", type=float, default=100.0)
    p.add_argument("--eval-metric", choices=["RMSE", "MAE", "WQL"], default="RMSE",
                   help="holdout score that picks the trained model")
    args = p.parse_args(argv)
    needed = {"prepare-series": ["data", "out"], "train-forecaster": ["data", "model_table"],
              "fine-tune": ["data", "model_table", "base_model"],
              "train-from-csv": ["data", "model_table"],
              "fine-tune-from-files": ["files", "model_table", "base_model", "out"],
              "train-from-series": ["files", "item_id", "model_table"],
              "serve-requests": ["data", "responses"], "serve-stream": ["data", "out"]}[args.command]
    missing = [n for n in needed if getattr(args, n) is None]
    if missing:
        p.error("missing " + ", ".join("--" + n.replace("_", "-") for n in missing))
    COMMANDS[args.command](args)


if __name__ == "__main__":
    main(sys.argv[1:])
