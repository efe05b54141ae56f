"""Series preparation: from raw telemetry to regular, filled series and contexts.

The series table is ``item_id string, timestamp timestamp_ntz, target double``
keyed by ``(item_id, timestamp)``. Operators here are DataFrame -> DataFrame.

Scale notes. Raw series can be very uneven: one high-rate turbine may hold
a large share of all rows. Operators that touch raw rows therefore avoid
one-task-per-item windows: de-duplication and bucketing are hash aggregates
on ``(item_id, timestamp)`` (partial aggregation before the shuffle), and
consecutive gaps are computed within day chunks with a small carry table.
Windows keyed by ``item_id`` alone run only on regular grids, whose size per
item is bounded by the time span divided by the step, not by the raw rate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galecast.functions.timeparse import (bucket_start, epoch_seconds, from_epoch_seconds,
                                          wall_clock)

SENTINELS = [99999.0, -99999.0]
TEN_MINUTES = 600
HOUR = 3600
DAY = 86400
# Rows of a series that one task handles at a time when windows are cut.
CHUNK_ROWS = 4096


def clean_item_id(c: Column | str) -> Column:
    """Series id from a turbine id: surrounding white space removed, upper case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def clean_power(c: Column | str) -> Column:
    """Power with NaN and the logger sentinels (+/-99999) made null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(col) | col.isin(*SENTINELS), F.lit(None).cast("double")).otherwise(col)


def keyed_readings(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Telemetry rows mapped to series keys, before choosing winners.

    Adds ``item_id``, ``timestamp`` (null when the time text is invalid) and
    ``target``; keeps ``reading_id`` and ``received_at`` for ordering, and
    the columns named in ``keep``.
    """
    return readings.select(
        "reading_id", "received_at", "ts_text",
        clean_item_id("turbine_id").alias("item_id"),
        wall_clock("ts_text").alias("timestamp"),
        clean_power("active_power").alias("target"), *keep)


def choose_winners(keyed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (item_id, timestamp): the latest received_at wins, ties to
    the larger reading_id. Exact repeats share a reading_id, so they collapse.

    A hash aggregate on the full key: partial aggregation runs before the
    shuffle and the key spreads even a very hot turbine over all partitions.
    """
    win = F.max(F.struct("received_at", "reading_id", "target", *keep)).alias("w")
    return (keyed.groupBy("item_id", "timestamp").agg(win)
            .select("item_id", "timestamp", *[F.col("w." + c).alias(c) for c in ("target", *keep)]))


def prepare_series(readings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw telemetry -> series table (one row per item and wall-clock time),
    with further columns of the chosen readings if asked for."""
    keyed = keyed_readings(readings, keep).where(F.col("timestamp").isNotNull())
    return choose_winners(keyed, keep)


def bucket_means(series: DataFrame, step_seconds: int = TEN_MINUTES) -> DataFrame:
    """Mean of non-null targets per item and aligned bucket (observed buckets only)."""
    return (series
            .withColumn("timestamp", bucket_start("timestamp", step_seconds))
            .groupBy("item_id", "timestamp")
            .agg(F.avg("target").alias("target")))


def insert_missing(buckets: DataFrame, step_seconds: int | str | Column,
                   key: str | list[str] = "item_id", time: str = "timestamp") -> DataFrame:
    """Add null-value rows for every missing bucket between a key's first
    and last bucket. ``buckets`` holds one row per observed bucket.

    ``lead`` over the key's observed buckets gives the number of grid steps to
    the next one; a single ``explode`` then emits the bucket itself (position
    0, with its values) and the gap after it, so the input is read once.
    ``step_seconds`` is a literal, a column name or a Column.
    """
    keys = [key] if isinstance(key, str) else key
    if isinstance(step_seconds, int):
        step = F.lit(step_seconds)
    elif isinstance(step_seconds, str):
        step = F.col(step_seconds)
    else:
        step = step_seconds
    w = Window.partitionBy(*keys).orderBy(time)
    steps_on = ((F.lead("__secs").over(w) - F.col("__secs")) / F.col("__step")).cast("bigint")
    spread = (buckets.withColumn("__secs", epoch_seconds(time))
              .withColumn("__step", step.cast("bigint"))
              .withColumn("__last", F.greatest(F.lit(1), F.coalesce(steps_on, F.lit(1))) - 1)
              .withColumn("__k", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__last")))))
    own = F.col("__k") == 0
    gap_time = from_epoch_seconds(F.col("__secs") + F.col("__k") * F.col("__step"))

    def on_grid(c: str) -> Column:
        if c in keys:
            return F.col(c)
        return F.when(own, F.col(c)).otherwise(gap_time if c == time else F.lit(None)).alias(c)

    return spread.select(*[on_grid(c) for c in buckets.columns])


def regularize(series: DataFrame, step_seconds: int = TEN_MINUTES) -> DataFrame:
    """Series on a fixed grid: one row per bucket from each item's first to
    last bucket; target is the bucket mean, null for empty buckets."""
    return insert_missing(bucket_means(series, step_seconds), step_seconds)


def fill_forward(df: DataFrame, value: str = "target", key: str | list[str] = "item_id",
                 time: str = "timestamp") -> DataFrame:
    """Nulls take the nearest earlier non-null value of the item; leading
    nulls take the item's first non-null value; all-null items stay null."""
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(time)
    before = F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first(value, ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return df.withColumn(value, F.coalesce(F.col(value), before, first))


def fill_zero(df: DataFrame, value: str = "target") -> DataFrame:
    return df.withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))


def holdout_split(regular: DataFrame, prediction_length: int = 24) -> DataFrame:
    """Mark each item's last ``prediction_length`` rows 'holdout', the rest 'train'."""
    w = Window.partitionBy("item_id").orderBy(F.col("timestamp").desc())
    return (regular.withColumn("__rn", F.row_number().over(w))
            .withColumn("split", F.when(F.col("__rn") <= prediction_length, "holdout")
                        .otherwise("train"))
            .drop("__rn"))


def last_values(filled: DataFrame, context_length: int = 512, key: str | list[str] = "item_id",
                time: str = "timestamp", value: str = "target") -> DataFrame:
    """Pack each item's last ``context_length`` values, oldest first.

    ``row_number() <= C`` over a descending window is planned as a
    WindowGroupLimit, which trims each partition to C rows per item before
    the shuffle; the grouped collect then sees at most C rows per item.
    """
    keys = [key] if isinstance(key, str) else key
    w = Window.partitionBy(*keys).orderBy(F.col(time).desc())
    top = filled.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= context_length)
    packed = top.groupBy(*keys).agg(
        F.max(time).alias("last_timestamp"),
        F.sort_array(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))))
        .alias("__pts"))
    return packed.select(*keys, "last_timestamp",
                         F.transform("__pts", lambda p: p["v"]).alias("values"))


def pad_left(values: str, length: int) -> Column:
    """``values`` left-padded with nulls to exactly ``length`` elements."""
    pad = F.greatest(F.lit(0), F.lit(length) - F.size(values))
    return F.concat(F.array_repeat(F.lit(None).cast("double"), pad), F.col(values))


def mean_abs_scale(values: str) -> Column:
    """Mean absolute value of the non-null elements; 1 when 0 or undefined."""
    present = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, x: acc + F.abs(x))
    mean = F.when(F.size(present) > 0, total / F.size(present))
    return F.when(mean.isNull() | (mean == 0), F.lit(1.0)).otherwise(mean)


def scale_context(context: DataFrame) -> DataFrame:
    """Divide each context by its mean absolute value (see ``mean_abs_scale``)."""
    return (context.withColumn("scale", mean_abs_scale("values"))
            .select("item_id", "scale",
                    F.transform("values", lambda x: x / F.col("scale")).alias("scaled")))


def series_chunks(train: DataFrame, lags: int, horizon: int, chunk: int = CHUNK_ROWS,
                  extra: Sequence[str] = ()) -> DataFrame:
    """Each item's filled train series cut into bounded, overlapping chunks.

    Chunk k owns the windows ending at rows kC+1..(k+1)C and holds rows
    kC+1-(L-1) .. (k+1)C+H, so every window lies inside its owner's chunk.
    A row belongs to at most three chunks; no chunk exceeds C+L+H-1 values,
    however long the item's history is.
    Output: item_id, chunk, n (item rows), start (first row number), values and
    an array for each column in ``extra``.
    """
    w = Window.partitionBy("item_id").orderBy("timestamp")
    ranked = train.select(
        "item_id", "target", *extra, F.row_number().over(w).alias("rn"),
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding,
                                             Window.unboundedFollowing)).alias("n"))
    k = F.floor((F.col("rn") - 1) / chunk)
    member = F.filter(F.array(
        k,
        F.when(F.col("rn") > (k + 1) * chunk - (lags - 1), k + 1),
        F.when((k > 0) & (F.col("rn") <= k * chunk + horizon), k - 1)), lambda x: x.isNotNull())
    rows = ranked.select("item_id", "n", "rn", "target", *extra, F.explode(member).alias("chunk"))
    packed = rows.groupBy("item_id", "chunk").agg(
        F.first("n").alias("n"), F.min("rn").alias("start"),
        F.sort_array(F.collect_list(F.struct("rn", "target", *extra))).alias("pts"))
    return packed.select("item_id", "chunk", "n", "start", F.col("pts.target").alias("values"),
                         *[F.col(f"pts.{c}").alias(c) for c in extra])


def training_windows(filled_train: DataFrame, lags: int = 144, prediction_length: int = 24,
                     stride: int = 6, chunk: int = CHUNK_ROWS) -> DataFrame:
    """Complete (past ``lags``, next ``prediction_length``) windows per item,
    one per ``stride`` steps, ending at rows lags, lags+stride, ...

    Windows are sliced from bounded chunks of each series, only where one ends.
    """
    chunks = series_chunks(filled_train, lags, prediction_length, chunk, extra=["timestamp"])
    least = F.greatest(F.col("chunk") * chunk + 1, F.lit(lags))
    first = F.ceil((least - lags) / stride) * stride + lags
    last = F.least((F.col("chunk") + 1) * chunk, F.col("n") - prediction_length)
    ends = F.when(first <= last, F.sequence(first, last, F.lit(stride).cast("bigint")))

    def window(end: Column) -> Column:
        at = (end - F.col("start") + 1).cast("int")
        return F.struct(F.element_at("timestamp", at).alias("origin"),
                        F.slice("values", at - lags + 1, F.lit(lags)).alias("past"),
                        F.slice("values", at + 1, F.lit(prediction_length)).alias("future"))

    return chunks.select("item_id", F.inline(F.transform(ends, window)))


def consecutive_gaps(series: DataFrame, chunk_seconds: int = DAY) -> DataFrame:
    """Seconds between each row and the item's previous row in time order.

    Computed per (item, day chunk) window so a very long series is spread
    over many tasks; the gaps between chunks come from a small table of their
    first and last timestamps. Rows without a predecessor are dropped.
    Output: ``item_id, gap``.
    """
    secs = series.select("item_id", epoch_seconds("timestamp").alias("s"))
    secs = secs.withColumn("chunk", F.floor(F.col("s") / chunk_seconds))
    inner = Window.partitionBy("item_id", "chunk").orderBy("s")
    within = secs.select("item_id", (F.col("s") - F.lag("s").over(inner)).alias("gap"))
    ends = secs.groupBy("item_id", "chunk").agg(F.min("s").alias("first"), F.max("s").alias("last"))
    before = F.lag("last").over(Window.partitionBy("item_id").orderBy("chunk"))
    between = ends.select("item_id", (F.col("first") - before).alias("gap"))
    return within.unionByName(between).where(F.col("gap").isNotNull())


def infer_frequency(series: DataFrame) -> DataFrame:
    """Per item: ``n_points``, ``step_seconds`` (commonest gap, smallest on a
    tie; null for one row) and ``irregular`` (some gap is not a multiple)."""
    counts = consecutive_gaps(series).groupBy("item_id", "gap").count()
    best = counts.groupBy("item_id").agg(
        F.max(F.struct(F.col("count"), (-F.col("gap")).alias("neg"))).alias("b"))
    step = best.select("item_id", (-F.col("b.neg")).cast("bigint").alias("step_seconds"))
    irregular = (counts.join(step, "item_id")
                 .groupBy("item_id")
                 .agg(F.bool_or(F.pmod(F.col("gap"), F.col("step_seconds")) != 0).alias("irregular")))
    sizes = series.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_points"))
    return (sizes.join(step, "item_id", "left").join(irregular, "item_id", "left")
            .select("item_id", "n_points", "step_seconds",
                    F.coalesce("irregular", F.lit(False)).alias("irregular")))


def detect_season(regular: DataFrame, seasons: dict[str, int], horizon: int) -> DataFrame:
    """Per item, which season repeats best: ``season`` in steps, 1 for none, and the errors.

    ``rmse_<name>`` is the error of repeating the value one season earlier; ``rmse_none`` that of
    repeating the last value over all steps up to ``horizon``. Both values must be known; an error
    without any such pair is null. Equal errors go to the shorter season.
    """
    w = Window.partitionBy("item_id").orderBy("timestamp")
    steps = sorted({*range(1, horizon + 1), *seasons.values()})
    changes = regular.select("item_id", *[(F.col("target") - F.lag("target", k).over(w)).alias(f"c{k}") for k in steps])
    squares = changes.groupBy("item_id").agg(*[F.avg(F.col(f"c{k}") * F.col(f"c{k}")).alias(f"v{k}") for k in steps])
    all_steps = F.array(*[F.col(f"v{k}") for k in range(1, horizon + 1)])
    errors = {"rmse_none": F.sqrt(F.aggregate(all_steps, F.lit(0.0), lambda a, v: a + v) / horizon),
              **{f"rmse_{name}": F.sqrt(F.col(f"v{k}")) for name, k in seasons.items()}}
    found = squares.select("item_id", *[e.alias(name) for name, e in errors.items()])
    least = F.least(*errors) * (1 + 1e-9)
    season = F.coalesce(*[F.when(F.col(name) <= least, k) for name, k in zip(errors, [1, *seasons.values()])], F.lit(1))
    return found.select("item_id", season.alias("season"), *errors)


def future_index(series: DataFrame, freq: DataFrame, prediction_length: int = 24) -> DataFrame:
    """Forecast positions n-1+h and timestamps last + h * step for h = 1..H."""
    stats = series.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"),
                                          F.max("timestamp").alias("last"))
    joined = stats.join(freq.select("item_id", "step_seconds"), "item_id", "left")
    return joined.select(
        "item_id",
        F.explode(F.sequence(F.lit(1), F.lit(prediction_length))).alias("step"),
        "n", "last", "step_seconds").select(
        "item_id", "step",
        (F.col("n") - 1 + F.col("step")).cast("bigint").alias("position"),
        F.timestamp_add("SECOND", F.col("step") * F.col("step_seconds"), F.col("last"))
        .alias("timestamp"))


def series_profile(series: DataFrame) -> DataFrame:
    return series.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.count_if(F.col("target").isNull()).alias("n_null"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min("target").alias("min_target"),
        F.max("target").alias("max_target"),
        F.avg("target").alias("mean_target"))


def gap_runs(regular: DataFrame, step_seconds: int = TEN_MINUTES) -> DataFrame:
    """Maximal runs of consecutive null-target buckets per item.

    A run's rows share ``position - rank among null rows``; positions come
    from the bucket time, so only the null rows are windowed.
    """
    nulls = regular.where(F.col("target").isNull()).select(
        "item_id", "timestamp", (epoch_seconds("timestamp") / step_seconds).cast("bigint").alias("pos"))
    w = Window.partitionBy("item_id").orderBy("pos")
    grouped = nulls.withColumn("run", F.col("pos") - F.row_number().over(w))
    return grouped.groupBy("item_id", "run").agg(
        F.min("timestamp").alias("gap_start"), F.max("timestamp").alias("gap_end"),
        F.count(F.lit(1)).alias("buckets")).drop("run")


def daily_completeness(regular: DataFrame) -> DataFrame:
    return (regular.groupBy("item_id", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("buckets"),
                 F.count("target").alias("filled"))
            .withColumn("share", F.col("filled") / F.col("buckets")))


def tail_context(buckets: DataFrame, context_length: int = 512,
                 step_seconds: int | str = TEN_MINUTES, key: str | list[str] = "item_id",
                 time: str = "timestamp", value: str = "target") -> DataFrame:
    """Context of the last ``context_length`` grid buckets, gaps filled.

    Equal to ``last_values(fill_forward(insert_missing(buckets)))`` but never
    builds an item's whole grid: the work per item is bounded by the context
    length however long or dense its history is.

    ``buckets`` holds observed buckets only (one row per key and bucket
    start; the value may be null). ``step_seconds`` is a literal or the name
    of a per-key column in ``buckets``.

    The input is read once. Per key, only the last C buckets with a value and
    the last C without one are kept (a WindowGroupLimit, trimmed before the
    shuffle). They settle everything the context needs:

    * its end, the last bucket, and its start S, C buckets back or the key's
      first bucket: if a bucket was trimmed, C later ones lie after it, so S
      is C buckets back in any case;
    * the value carried into it: with fewer than C values inside the context,
      the latest value before S is among those kept.

    Each kept value then fills the grid up to the next one.
    """
    keys = [key] if isinstance(key, str) else key
    empty = F.col(value).isNull()
    w = Window.partitionBy(*keys, empty).orderBy(F.col(time).desc())
    recent = (buckets.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") <= context_length))
    step = (F.lit(step_seconds) if isinstance(step_seconds, int) else F.first(step_seconds))
    packed = recent.groupBy(*keys).agg(
        F.min(time).alias("__first"), F.max(time).alias("last_timestamp"),
        step.cast("bigint").alias("__step"),
        F.sort_array(F.collect_list(F.when(~empty, F.struct(
            F.col(time).alias("t"), F.col(value).cast("double").alias("v"))))).alias("__pts"))
    start = F.greatest("__first", F.timestamp_add(
        "SECOND", -(context_length - 1) * F.col("__step"), F.col("last_timestamp")))

    def grid_position(t: Column) -> Column:
        offset = F.timestamp_diff("SECOND", F.col("__start"), t) / F.col("__step")
        return F.greatest(F.lit(0), offset.cast("int"))

    placed = packed.withColumn("__start", start).select(
        *keys, "last_timestamp", (grid_position(F.col("last_timestamp")) + 1).alias("__n"),
        F.transform("__pts", lambda p: p["v"]).alias("__v"),
        F.transform("__pts", lambda p: grid_position(p["t"])).alias("__at"))
    # The first value also fills the buckets before it.
    later = F.slice("__at", 2, F.greatest(F.lit(0), F.size("__at") - 1))
    begins = F.concat(F.array(F.lit(0)), later)
    lengths = F.zip_with(begins, F.concat(later, F.array("__n")), lambda a, b: b - a)
    filled = F.flatten(F.zip_with("__v", lengths, lambda v, n: F.array_repeat(v, n)))
    nothing = F.array_repeat(F.lit(None).cast("double"), F.col("__n"))
    return placed.select(*keys, "last_timestamp",
                         F.when(F.size("__v") == 0, nothing).otherwise(filled).alias("values"))
