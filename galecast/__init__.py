"""galecast: probabilistic forecasting of many turbine series on Apache Spark.

The package turns raw turbine telemetry, landed CSV exports and JSON forecast
requests into regular series, quantile forecasts, stored linear models and
JSON responses, using DataFrame, MLlib and Structured Streaming jobs.

Layout:
    sources/    reading and writing tables, CSV files and the model table
    functions/  Column-level building blocks (time parsing, the forecaster,
                JSON request handling, linear model scoring)
    operators/  DataFrame -> DataFrame operators on series, forecasts, models
    plans/      end-to-end jobs, one per query, taking (spark, data_dir)
    streaming/  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
