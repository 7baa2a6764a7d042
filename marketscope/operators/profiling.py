"""Profiling and statistics as distributed aggregates.

Every statistic is a ``groupBy``/``agg`` that Spark evaluates with partial aggregation; only the
small results (a few quantiles, bin bounds) are ever brought to the driver, and only where a
later step needs them as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketscope.session import materialize, store

PERCENTILES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)
PERCENTILE_NAMES = ("p01", "p05", "p10", "p25", "p50", "p75", "p90", "p95", "p99")


def long_form(df: DataFrame, ids, metrics, value_type: str = "double") -> DataFrame:
    """Unpivot ``metrics`` into (metric, value) rows, keeping the ``ids`` columns."""
    cols = [F.col(m).cast(value_type).alias(m) for m in metrics]
    return df.select(*ids, *cols).unpivot(list(ids), list(metrics), "metric", "value")


def percentile_table(df: DataFrame, by, metrics, probs=PERCENTILES, names=PERCENTILE_NAMES) -> DataFrame:
    """Exact interpolated percentiles of each metric per group; all NULL when a group has no values."""
    found = exact_percentiles(long_form(df, by, metrics), (*by, "metric"), "value", probs)
    return found.select(*by, "metric", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def approx_percentile_table(df: DataFrame, metrics, accuracy: int = 1000, probs=PERCENTILES, names=PERCENTILE_NAMES) -> DataFrame:
    """Whole-table percentiles from a mergeable quantile sketch.

    Each value is an element of the data whose rank is within ``n / accuracy`` of the requested
    rank; memory per metric is bounded by ``accuracy``, not by the number of rows.
    """
    lf = long_form(df, (), metrics)
    q = F.percentile_approx(F.col("value"), [float(p) for p in probs], accuracy)
    agg = lf.groupBy("metric").agg(F.count("value").alias("n"), q.alias("_q"))
    return agg.select("metric", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def describe(df: DataFrame, metrics) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max per metric."""
    lf = long_form(df, (), metrics)
    q = F.percentile(F.col("value"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return lf.groupBy("metric").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"),
        q.alias("_q"),
        F.max("value").alias("max"),
    ).select("metric", "count", "mean", "std", "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def histogram(values: DataFrame, col: str, bins: int, spark: SparkSession) -> DataFrame:
    """Equal-width counts over [min, max]; the last bin includes max; empty bins appear with 0.

    With min = max every value falls in bin 1, of zero width.
    """
    v = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return frame.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("row_count"))
    width = (hi - lo) / bins
    if width == 0:
        binned = v.select(F.lit(1).alias("bin"))
    else:
        raw = F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int") + 1
        binned = v.select(F.least(F.greatest(raw, F.lit(1)), F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("row_count"))
    out = frame.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
    )
    return out.orderBy("bin")


def missingness_by_group(df: DataFrame, group_cols, keys, measures) -> DataFrame:
    """NULL and zero counts of each column per group, in one pass; a key column's zeros aren't counted."""
    columns = (*keys, *measures)
    counted = df.groupBy(*[F.col(c).alias(f"_{c}") for c in group_cols]).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_null_{c}") for c in columns],
        *[F.count(F.when(F.col(c) == 0, F.lit(1))).alias(f"_zero_{c}") for c in measures],
    )
    cells = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"_null_{c}").alias("null_count"),
            (F.col(f"_zero_{c}") if c in measures else F.lit(0).cast("bigint")).alias("zero_count"))
        for c in columns
    ])
    return counted.select(*[F.col(f"_{c}").alias(c) for c in group_cols], "row_count", F.inline(cells)).select(
        *group_cols, "column_name", "row_count", "null_count",
        (F.col("null_count") / F.col("row_count")).alias("null_share"), "zero_count")


def pearson_pairs(df: DataFrame, cols, x_name: str = "x", y_name: str = "y", value_name: str = "pearson") -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair of ``cols``, in one pass.

    Both orders of a pair share its sums.

    NULL when fewer than 2 complete rows or when either side has zero variance.
    """
    aggs = []
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                pairs.append((x, y, f"_{j}_{i}"))
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv = F.when(both, F.col(x).cast("double"))
            yv = F.when(both, F.col(y).cast("double"))
            tag = f"_{i}_{j}"
            aggs += [
                F.count(xv).alias(f"n{tag}"),
                F.sum(xv).alias(f"sx{tag}"),
                F.sum(yv).alias(f"sy{tag}"),
                F.sum(xv * xv).alias(f"sxx{tag}"),
                F.sum(yv * yv).alias(f"syy{tag}"),
                F.sum(xv * yv).alias(f"sxy{tag}"),
            ]
            pairs.append((x, y, tag))
    stats = df.agg(*aggs)
    rows = []
    for x, y, tag in pairs:
        n = F.col(f"n{tag}").cast("double")
        sx, sy = F.col(f"sx{tag}"), F.col(f"sy{tag}")
        vx = n * F.col(f"sxx{tag}") - sx * sx
        vy = n * F.col(f"syy{tag}") - sy * sy
        cov = n * F.col(f"sxy{tag}") - sx * sy
        ok = (F.col(f"n{tag}") >= 2) & (vx > 0) & (vy > 0)
        value = F.lit(1.0) if x == y else F.least(F.greatest(cov / F.sqrt(vx * vy), F.lit(-1.0)), F.lit(1.0))
        r = F.when(ok, value)
        rows.append(F.struct(F.lit(x).alias(x_name), F.lit(y).alias(y_name), F.col(f"n{tag}").alias("n"), r.alias(value_name)))
    return stats.select(F.inline(F.array(*rows)))


def _placed_values(counts: DataFrame, value_col: str, buckets: int) -> DataFrame:
    """Adds to rows (``_g``, value, ``_c``) the group's row count ``_n`` and its rows with smaller values, ``_below``.

    Each group's distinct values are cut into about ``buckets`` ranges at approximate quantiles. A
    value has below it the rows of the ranges before its own (a small per-group prefix sum) and those
    before it inside its range, so no task ever orders a whole group.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy("_g").agg(F.array_distinct(F.percentile_approx(value_col, probs, 10 * buckets)).alias("_cuts"))
    lower = F.size(F.filter(F.col("_cuts"), lambda cut: cut < F.col(value_col)))
    located = counts.join(F.broadcast(cuts), "_g").withColumn(
        "_b", F.when(F.col(value_col).isNull() | F.col("_cuts").isNull(), 0).otherwise(lower)
    ).drop("_cuts")
    per_bucket = located.groupBy("_g", "_b").agg(F.sum("_c").alias("_bc"))
    group = Window.partitionBy("_g")
    before = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_g", "_b", F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_off"), F.sum("_bc").over(group).alias("_n")
    )
    inside = Window.partitionBy("_g", "_b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    return located.withColumn("_in", F.coalesce(F.sum("_c").over(inside), F.lit(0))).join(offsets, ["_g", "_b"]).select(
        "_g", value_col, "_c", "_n", (F.col("_off") + F.col("_in")).alias("_below")
    )


def average_ranks(long: DataFrame, group_cols, value_col: str = "value", buckets: int = 512) -> DataFrame:
    """Average rank (ties share the mean position) of each distinct value within its group."""
    counts = long.groupBy(F.struct(*group_cols).alias("_g"), value_col).agg(F.count(F.lit(1)).alias("_c"))
    placed = _placed_values(counts, value_col, buckets)
    rank = F.col("_below").cast("double") + (F.col("_c").cast("double") + 1.0) / 2.0
    return placed.select("_g.*", value_col, rank.alias("avg_rank"))


def exact_percentiles(long: DataFrame, group_cols, value_col: str, probs, buckets: int = 512) -> DataFrame:
    """Per group the number of values ``n`` and their exact interpolated percentiles, an array ``q``.

    Equal to the ``percentile`` aggregate, which holds all distinct values of a group in one task;
    here a value is picked by its position inside a range of the group. NULL values don't count, and
    a group of NULLs alone has n = 0 and NULL percentiles. ``group_cols`` may hold NULLs.
    """
    # Cuts, ranges and positions all read the counts; they are written once.
    counts = store(
        long.groupBy(F.struct(*group_cols).alias("_g"), F.col(value_col).cast("double").alias("_v")).agg(F.count(value_col).alias("_c")),
        "value-counts",
    )
    places = [(F.col("_n") - 1).cast("double") * F.lit(float(p)) for p in probs]

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("_below") <= place) & (place < F.col("_below") + F.col("_c")), F.col("_v")))

    found = _placed_values(counts, "_v", buckets).groupBy("_g").agg(
        F.max("_n").alias("_n"),
        *[value_at(F.floor(x)).alias(f"_lo{i}") for i, x in enumerate(places)],
        *[value_at(F.ceil(x)).alias(f"_hi{i}") for i, x in enumerate(places)],
    )
    between = [
        F.when(F.col(f"_lo{i}") == F.col(f"_hi{i}"), F.col(f"_lo{i}")).otherwise(
            (F.ceil(x) - x) * F.col(f"_lo{i}") + (x - F.floor(x)) * F.col(f"_hi{i}"))
        for i, x in enumerate(places)
    ]
    return found.select("_g.*", F.col("_n").alias("n"), F.array(*between).alias("q"))


def spearman_pairs(df: DataFrame, key_cols, pairs, x_name: str = "x", y_name: str = "y") -> DataFrame:
    """Spearman correlation per (x, y) pair: Pearson of average ranks over complete rows.

    ``key_cols`` identify a row; ranks are taken within the rows where both values are present.
    """
    # One pass over the input: each row becomes one (pair, x, y) row per pair.
    cells = F.array(*[
        F.struct(F.lit(x).alias(x_name), F.lit(y).alias(y_name), F.col(x).cast("double").alias("xv"), F.col(y).cast("double").alias("yv"))
        for x, y in pairs
    ])
    long = df.select(*key_cols, F.inline(cells)).where(F.col("xv").isNotNull() & F.col("yv").isNotNull())
    # Several aggregates read the long form; write it once instead of recomputing its inputs.
    long = materialize(long)
    gx = average_ranks(long, (x_name, y_name), "xv").withColumnRenamed("avg_rank", "rx")
    gy = average_ranks(long, (x_name, y_name), "yv").withColumnRenamed("avg_rank", "ry")
    ranked = long.join(gx, [x_name, y_name, "xv"]).join(gy, [x_name, y_name, "yv"])
    n = F.count(F.lit(1)).cast("double")
    sx, sy = F.sum("rx"), F.sum("ry")
    agg = ranked.groupBy(x_name, y_name).agg(
        F.count(F.lit(1)).alias("n"),
        (n * F.sum(F.col("rx") * F.col("ry")) - sx * sy).alias("_cov"),
        (n * F.sum(F.col("rx") * F.col("rx")) - sx * sx).alias("_vx"),
        (n * F.sum(F.col("ry") * F.col("ry")) - sy * sy).alias("_vy"),
    )
    ok = (F.col("n") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    value = F.least(F.greatest(F.col("_cov") / F.sqrt(F.col("_vx") * F.col("_vy")), F.lit(-1.0)), F.lit(1.0))
    return agg.select(
        x_name, y_name, "n",
        F.when(ok, F.when(F.col(x_name) == F.col(y_name), F.lit(1.0)).otherwise(value)).alias("spearman"),
    )


def value_counts(df: DataFrame, cols, top: int | None = None) -> DataFrame:
    """Frequencies of each column's values, NULL included as a value; optionally the top ``top``
    per column, ties by value ascending with NULL first."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    out = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    if top is not None:
        w = Window.partitionBy("column_name").orderBy(F.col("row_count").desc(), F.col("value").asc_nulls_first())
        out = out.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= top).drop("_pos")
    return out


def is_numeric_text(col: Column) -> Column:
    return F.trim(col).try_cast("double").isNotNull()


def missingness(df: DataFrame, expected_cols, numeric_share: float = 0.8) -> DataFrame:
    """Per expected column: exists, NULL count and share, and zero count, from one aggregate.

    Zeros count for numeric columns, and for text columns where more than ``numeric_share`` of
    the non-NULL values parse as numbers.
    """
    present = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(expected_cols):
        if c not in present:
            continue
        col = F.col(f"`{c}`")
        aggs.append(F.count(F.when(col.isNull(), F.lit(1))).alias(f"_null{i}"))
        if present[c] in ("string",):
            aggs.append(F.count(F.when(is_numeric_text(col), F.lit(1))).alias(f"_num{i}"))
            aggs.append(F.count(F.when(F.trim(col).try_cast("double") == 0, F.lit(1))).alias(f"_zero{i}"))
        elif present[c].startswith(("int", "bigint", "double", "float", "decimal", "smallint", "tinyint")):
            aggs.append(F.count(F.when(col == 0, F.lit(1))).alias(f"_zero{i}"))
    stats = df.agg(*aggs)
    rows = []
    rows_col = F.col("_rows")
    for i, c in enumerate(expected_cols):
        if c not in present:
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("exists"), F.lit(None).cast("bigint").alias("null_count"), F.lit(None).cast("double").alias("null_share"), F.lit(None).cast("bigint").alias("zero_count")))
            continue
        nulls = F.col(f"_null{i}")
        if present[c] == "string":
            nonnull = rows_col - nulls
            zero = F.when((nonnull > 0) & (F.col(f"_num{i}").cast("double") > F.lit(numeric_share) * nonnull.cast("double")), F.col(f"_zero{i}")).otherwise(F.lit(0))
        elif f"_zero{i}" in stats.columns:
            zero = F.col(f"_zero{i}")
        else:
            zero = F.lit(0)
        rows.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(True).alias("exists"), nulls.cast("bigint").alias("null_count"),
            F.when(rows_col > 0, nulls.cast("double") / rows_col.cast("double")).alias("null_share"),
            zero.cast("bigint").alias("zero_count"),
        ))
    return stats.select(F.inline(F.array(*rows)))


def quantile_edges(df: DataFrame, col: str, steps: int = 10) -> list[float]:
    """Exact interpolated quantiles 0, 1/steps, ..., 1 of ``col`` (a handful of numbers)."""
    probs = [i / steps for i in range(steps + 1)]
    row = exact_percentiles(long_form(df, (), (col,)), ("metric",), "value", probs).first()
    return list(row["q"]) if row and row["n"] else []


def finite(x) -> bool:
    return x is not None and not math.isnan(x)
