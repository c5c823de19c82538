"""Profiling and data-quality checks, returned as tables.

Each check is one aggregation over the data (plus, where the month matters,
the small per-name station table). Nothing is collected to the driver except
the schema, which is metadata.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.clean import (
    DEFAULT_CUTOFF_MIN,
    DEFAULT_MONTH,
    attach_station_names,
    duration_minutes,
    filter_month,
    station_names,
)
from tripflow.operators.sizing import broadcast_if_small

DEFAULT_PERCENTILES = (0.25, 0.5, 0.75, 0.85, 0.9)
TRIP_METRICS = ("duration_min", "distance_km", "speed_kmh")
_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)


def _percentile_name(p: float) -> str:
    return "p" + f"{p * 100:g}".replace(".", "_")


def is_snake_case(name: str) -> bool:
    return name == name.lower() and "_" in name


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type, row, non-null and null counts, snake-case name."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col("_rows").alias("row_count"),
                F.col(f"_nn{i}").alias("non_null_count"),
                (F.col("_rows") - F.col(f"_nn{i}")).alias("null_count"),
                F.lit(is_snake_case(f.name)).alias("snake_case"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(entries))


def exact_percentiles(df: DataFrame, columns, percentages: Column) -> DataFrame:
    """``(_i, _p)``: exact percentiles of column ``i`` of ``columns``.

    Rows are first reduced to one count per distinct (column, value), a
    shuffle on the value that is combined map-side; the percentile then
    weighs each value by its count. The final step per column therefore
    receives each distinct value once, instead of one value map from every
    input task.
    """
    values = F.array(
        *[
            F.struct(F.lit(i).alias("_i"), F.col(f"`{c}`").cast("double").alias("_v"))
            for i, c in enumerate(columns)
        ]
    )
    counts = (
        df.select(F.inline(values))
        .where(F.col("_v").isNotNull())
        .groupBy("_i", "_v")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    return counts.groupBy("_i").agg(F.percentile(F.col("_v"), percentages, F.col("_w")).alias("_p"))


def _summary(df: DataFrame, columns, percentiles, label: str, approx_accuracy: int | None) -> DataFrame:
    """count, mean, std, min, percentiles and max per column.

    Exact percentiles interpolate linearly at position p*(count-1) over
    per-value counts (see ``exact_percentiles``); their memory grows with the
    number of distinct values, which for coordinates and two-decimal
    features is bounded by their precision. The approximate variant uses a
    fixed-size quantile sketch inside the one global aggregation.
    """
    ps = F.array(*[F.lit(float(p)) for p in percentiles])
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        aggs += [
            F.count(x).alias(f"_n{i}"),
            F.avg(x).alias(f"_mean{i}"),
            F.stddev_samp(x).alias(f"_std{i}"),
            F.min(x).alias(f"_min{i}"),
            F.max(x).alias(f"_max{i}"),
        ]
        if approx_accuracy is not None:
            aggs.append(F.percentile_approx(x, ps, approx_accuracy).alias(f"_p{i}"))
    one = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).alias("_i"),
                F.lit(c).alias(label),
                F.col(f"_n{i}").alias("count"),
                F.col(f"_mean{i}").alias("mean"),
                F.col(f"_std{i}").alias("std"),
                F.col(f"_min{i}").alias("min"),
                F.col(f"_max{i}").alias("max"),
                (F.col(f"_p{i}") if approx_accuracy is not None else F.lit(None)).alias("_pa"),
            )
            for i, c in enumerate(columns)
        ]
    )
    stats = one.select(F.inline(entries))
    if approx_accuracy is None:
        stats = stats.drop("_pa").join(exact_percentiles(df, columns, ps), "_i", "left")
    else:
        stats = stats.withColumnRenamed("_pa", "_p")
    return stats.orderBy("_i").select(
        label,
        "count",
        "mean",
        "std",
        "min",
        *[F.col("_p").getItem(k).alias(_percentile_name(p)) for k, p in enumerate(percentiles)],
        "max",
    )


def numeric_summary(df: DataFrame, percentiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Describe every numeric column: count, mean, std, min, quartiles, max."""
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]
    return _summary(df, columns, percentiles, "column_name", None)


def metric_percentiles(
    trips: DataFrame, percentiles=DEFAULT_PERCENTILES, metrics=TRIP_METRICS
) -> DataFrame:
    """Distribution of duration, distance and speed with chosen percentiles."""
    return _summary(trips, list(metrics), percentiles, "metric", None)


def approx_metric_percentiles(
    trips: DataFrame,
    percentiles=DEFAULT_PERCENTILES,
    metrics=TRIP_METRICS,
    rank_error: float = 0.01,
) -> DataFrame:
    """As ``metric_percentiles`` with sketch percentiles of bounded memory.

    The sketch is sized ten times finer than the requested rank error.
    """
    accuracy = max(100, int(round(10.0 / rank_error)))
    return _summary(trips, list(metrics), percentiles, "metric", accuracy)


def duplicate_row_count(df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows (NULLs equal) and the copies beyond the first."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def flag_duplicate_keys(
    df: DataFrame, key: str = "ride_id", row_id: tuple[str, ...] | None = None
) -> DataFrame:
    """Mark each row that repeats an earlier row's key; no row is dropped.

    Within a key, rows are ordered by the other columns (schema order,
    ascending, NULLs first) and the first gets ``repeat_of_key = false``.

    Only the keys are shuffled at first: a count per key (combined map-side)
    finds the keys that repeat, and that set is broadcast after a size
    check. Rows whose key occurs once are false without further work. For
    the rest, each key's first row is found with an aggregation and
    identified by ``row_id``, columns unique per row such as a file path
    with a row index; without ``row_id`` a positional id is generated,
    which requires a deterministic input. A key shared by a third of the
    table is reduced map-side and then matched against one broadcast row.
    """
    cols = [c for c in df.columns if c not in (row_id or ())]
    others = [c for c in cols if c != key]
    if row_id:
        tagged = df
        rid = list(row_id)
    else:
        tagged = df.withColumn("_row_id", F.monotonically_increasing_id())
        rid = ["_row_id"]
    k = F.col(f"`{key}`")
    repeated = broadcast_if_small(
        tagged.groupBy(k.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("_key")
    )
    matches = tagged[key].eqNullSafe(repeated["_key"])
    single = tagged.join(repeated, matches, "left_anti").select(
        *[F.col(f"`{c}`") for c in cols], F.lit(False).alias("repeat_of_key")
    )
    candidates = tagged.join(repeated, matches, "left_semi")
    first = F.min(F.struct(*[F.col(f"`{c}`") for c in others], *[F.col(r) for r in rid]))
    firsts = broadcast_if_small(
        candidates.groupBy(k.alias("_first_key")).agg(first.alias("_first")).select(
            "_first_key", *[F.col(f"_first.{r}").alias(f"_first{j}") for j, r in enumerate(rid)]
        )
    )
    same = None
    for j, r in enumerate(rid):
        part = F.col(r) == F.col(f"_first{j}")
        same = part if same is None else same & part
    repeats = candidates.join(
        firsts, candidates[key].eqNullSafe(firsts["_first_key"]), "inner"
    ).select(*[F.col(f"`{c}`") for c in cols], (~same).alias("repeat_of_key"))
    return single.unionByName(repeats)


def _kept(month: int):
    return F.coalesce(F.month("started_at") == month, F.lit(False))


def quality_audit(
    raw: DataFrame, month: int = DEFAULT_MONTH, cutoff_min: float = DEFAULT_CUTOFF_MIN
) -> DataFrame:
    """One-row audit: out-of-month rows and, among the rest, the flag counts."""
    kept = _kept(month)
    names = broadcast_if_small(station_names(filter_month(raw, month)))
    joined = attach_station_names(raw, names)
    duration = duration_minutes(F.col("started_at"), F.col("ended_at"))
    end_name = F.col("end_station_name")
    incomplete = end_name.isNull()
    outlier = duration > F.lit(cutoff_min)
    return joined.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~kept).alias("out_of_month_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & (duration <= 0)).alias("nonpositive_durations"),
        F.count_if(kept & outlier).alias("duration_outliers"),
        F.count_if(kept & incomplete).alias("incomplete_rides"),
        F.count_if(kept & incomplete & outlier).alias("incomplete_outliers"),
        F.count_if(
            kept & end_name.isNotNull() & ~F.coalesce(F.col("_is_origin"), F.lit(False))
        ).alias("cross_river_rides"),
        F.count_if(kept & end_name.isNotNull() & (F.col("start_station_name") == end_name)).alias(
            "round_trips"
        ),
    )


def backfill_audit(raw: DataFrame, month: int = DEFAULT_MONTH) -> DataFrame:
    """Named destinations without id before and after the repair, and the difference."""
    kept = filter_month(raw, month)
    joined = attach_station_names(kept, None)
    missing = F.col("end_station_name").isNotNull() & F.col("end_station_id").isNull()
    agg = joined.agg(
        F.count_if(missing).alias("missing_before"),
        F.count_if(missing & F.col("_fill_id").isNull()).alias("missing_after"),
    )
    return agg.withColumn("recovered", F.col("missing_before") - F.col("missing_after"))
