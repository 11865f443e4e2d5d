"""Profiles, counts, histograms and cross-tabulations.

Design rules for scale:

* A profile over many columns is one scan: the columns are unpivoted with
  `inline` into (column, value) pairs and aggregated together, so the
  number of jobs does not grow with the number of columns.
* Counts use hash aggregation with map-side partial aggregation, so a hot
  key (one subdivision holding a third of all rows) is reduced to one row
  per map task before the shuffle.
* Only scalars (min, max, the busiest key) and small dictionaries (the
  category values of one column) reach the driver. Zero-filled grids are
  built by exploding such a dictionary next to each key, never by a
  cross join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from railprobe.functions.text import clean_text, null_nan, strip_ws
from railprobe.operators.cleaning import missing_flag
from railprobe.session import broadcast_if_small


def _clean(df: DataFrame, name: str) -> Column:
    """The normal form of one column: stripped text with empty as null, or
    a number with NaN as null."""
    t = df.schema[name].dataType
    if isinstance(t, StringType):
        return clean_text(name)
    if isinstance(t, (DoubleType, FloatType)):
        return null_nan(name)
    return F.col(name)


def _unpivot_text(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, value) pairs with the value cleaned to text or null."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), _clean(df, c).cast("string").alias("value"))
                        for c in cols])
    return df.select(F.inline(entries))


def completeness_report(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Rows, complete rows (no missing cell among `cols`) and the fraction kept."""
    names = list(cols) if cols is not None else df.columns
    any_missing = F.lit(False)
    for n in names:
        any_missing = any_missing | missing_flag(df, n)
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~any_missing).alias("complete"))
    return out.select("rows", "complete",
                      F.try_divide(F.col("complete").cast("double"), F.col("rows")).alias("fraction"))


def column_missing_fraction(df: DataFrame, cols: list[str]) -> DataFrame:
    """Share of missing cells per column, `round(1 - present / rows, 2)`."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~missing_flag(df, c)).alias(f"_p{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_p{i}").alias("present"))
                        for i, c in enumerate(cols)])
    return (wide.select("_rows", F.inline(entries))
                .select("column", F.round(F.lit(1.0) - F.try_divide(F.col("present").cast("double"),
                                                                   F.col("_rows")), 2)
                        .alias("missing_fraction")))


def _value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows per (column, cleaned value), missing being one null value."""
    return _unpivot_text(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))


def _for_every_column(counted: DataFrame, cols: list[str]) -> DataFrame:
    """`counted` with a row for every column; an empty table has no value in any."""
    names = counted.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return names.join(F.broadcast(counted), "column", "left").withColumn("distinct", F.coalesce("distinct", F.lit(0)))


def column_distinct_count(df: DataFrame, cols: list[str]) -> DataFrame:
    """Exact distinct values per column; missing (null or blank) counts as one value."""
    return _for_every_column(_value_counts(df, cols).groupBy("column").agg(F.count(F.lit(1)).alias("distinct")), cols)


def column_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct count and missing fraction (null for an empty table) per column, from one scan."""
    counted = (_value_counts(df, cols).groupBy("column")
               .agg(F.count(F.lit(1)).alias("distinct"),
                    F.sum("n").alias("_rows"),
                    F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("_present"))
               .select("column", "distinct",
                       F.round(F.lit(1.0) - F.col("_present").cast("double") / F.col("_rows"), 2)
                       .alias("missing_fraction")))
    return _for_every_column(counted, cols)


def column_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct count and missing fraction of every column, those of an empty table too.

    All white space at the ends of text is ignored. The fraction is rounded
    to two places in whole numbers, halves up; it is null for an empty table.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    real = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    # Adding 0.0 makes -0.0 equal to 0.0 as text.
    plain = df.select(*[(F.btrim(F.col(c), F.lit(" \t\n\v\f\r")) if c in text else F.col(c) + F.lit(0.0) if c in real
                         else F.col(c)).alias(c) for c in cols])
    counted = _value_counts(plain, cols).groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("_missing"))
    return _for_every_column(counted, cols).select(
        "column", "distinct",
        (F.expr("(200 * _missing + _rows) div (2 * _rows)") / F.lit(100.0)).alias("missing_fraction"))


def frequent_value_profile(df: DataFrame, keys: list[str], value: str, date: str) -> DataFrame:
    """Per group of `keys`: rows, latest `date`, most frequent `value` (ties to the smaller) and its rows."""
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"), F.max(date).alias("_last"))
    top = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col(value).alias("v"))))
    return counts.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.max("_last").alias("latest"), top.alias("_top")).select(
        *keys, "rows", "latest", F.col("_top.v").alias("top_value"), F.coalesce(-F.col("_top.n"), F.lit(0)).alias("top_rows"))


def _sketch_key(df: DataFrame, name: str) -> Column:
    """The cleaned value in a form the HLL sketch accepts (text or integer).

    Doubles are keyed by their shortest text, with -0.0 folded into 0.0 so
    equal numbers share a key."""
    t = df.schema[name].dataType
    x = _clean(df, name)
    if isinstance(t, (DoubleType, FloatType)):
        return (x + F.lit(0.0)).cast("string")
    if isinstance(t, StringType):
        return x
    return x.cast("bigint")


def approx_column_distinct_count(df: DataFrame, cols: list[str], lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-missing values per column.

    One aggregate with one compact, mergeable sketch per column
    (`hll_sketch_agg`); with 2^14 buckets the relative standard error is
    about 0.8%, well inside 5%.
    """
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(df, c), lg_k)).alias(f"_d{i}")
                    for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_d{i}").cast("bigint")
                                 .alias("distinct_approx")) for i, c in enumerate(cols)])
    return wide.select(F.inline(entries))


def group_counts(df: DataFrame, keys: list[str], name: str = "n") -> DataFrame:
    """Rows per combination of cleaned key values; missing is its own key."""
    return (df.select(*[_clean(df, k).alias(k) for k in keys])
              .groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))


def label_histogram(df: DataFrame, col: str, keep_missing: bool = True) -> DataFrame:
    """Rows per cleaned label value; the null label is kept or left out."""
    out = group_counts(df, [col])
    return out if keep_missing else out.filter(F.col(col).isNotNull())


def busiest_group(df: DataFrame, keys: list[str]) -> tuple | None:
    """The key values with the most rows (ties by values ascending), or None."""
    counts = group_counts(df, keys).dropna(subset=keys)
    row = counts.orderBy(F.desc("n"), *[F.asc(k) for k in keys]).first()
    return None if row is None else tuple(row[k] for k in keys)


def cohort_label_histogram(df: DataFrame, label: str, cohorts: Mapping[str, Column]) -> DataFrame:
    """Label counts for several cohorts in one aggregate.

    `cohorts` maps an output column to a boolean condition; the output has
    `n_all` plus one count per cohort, zero where absent. `df` should be
    cleaned already so the label groups are the cleaned values.
    """
    aggs = [F.count(F.lit(1)).alias("n_all")]
    aggs += [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in cohorts.items()]
    return df.groupBy(label).agg(*aggs)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-missing values of a column and their number."""
    values = df.select(_clean(df, col).alias("value")).dropna().distinct().cache()
    n = values.count()
    return values.select("value", F.lit(n).cast("bigint").alias("n_values"))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, sample variance and deviation, max, min and missing count per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = null_nan(c)
        aggs += [F.avg(x).alias(f"_m{i}"), F.var_samp(x).alias(f"_v{i}"), F.stddev_samp(x).alias(f"_s{i}"),
                 F.max(x).alias(f"_hi{i}"), F.min(x).alias(f"_lo{i}"), F.count_if(x.isNull()).alias(f"_n{i}")]
    wide = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("mean"),
                                 F.col(f"_v{i}").alias("variance"), F.col(f"_s{i}").alias("stddev"),
                                 F.col(f"_hi{i}").alias("max"), F.col(f"_lo{i}").alias("min"),
                                 F.col(f"_n{i}").alias("missing")) for i, c in enumerate(cols)])
    return wide.select(F.inline(entries))


def vector_column_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per-dimension count, mean, sample variance, max, min, non-zeros and
    L1/L2 norms of the vectors formed by `cols`, over rows complete in them."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & null_nan(c).isNotNull()
    rows = df.filter(complete)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [F.count(x).alias(f"_c{i}"), F.avg(x).alias(f"_m{i}"), F.var_samp(x).alias(f"_v{i}"),
                 F.max(x).alias(f"_hi{i}"), F.min(x).alias(f"_lo{i}"), F.count_if(x != 0).alias(f"_nz{i}"),
                 F.sum(F.abs(x)).alias(f"_l1{i}"), F.sqrt(F.sum(x * x)).alias(f"_l2{i}")]
    wide = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("dim"), F.col(f"_c{i}").alias("count"),
                                 F.col(f"_m{i}").alias("mean"), F.col(f"_v{i}").alias("variance"),
                                 F.col(f"_hi{i}").alias("max"), F.col(f"_lo{i}").alias("min"),
                                 F.col(f"_nz{i}").alias("nonzeros"), F.col(f"_l1{i}").alias("l1"),
                                 F.col(f"_l2{i}").alias("l2")) for i in range(len(cols))])
    return wide.select(F.inline(entries))


def equal_width_bin(x: Column, lo: float, hi: float, bins: int) -> Column:
    """Bin index of x on [lo, hi] in `bins` equal-width bins, closed on the
    left, the last one also holding hi; everything in bin 0 when lo == hi."""
    if hi == lo:
        return F.lit(0)
    return F.least(F.floor((x - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")


def _histogram_from_values(values: DataFrame, bins: int) -> DataFrame:
    spark = values.sparkSession
    lo, hi = values.agg(F.min("x"), F.max("x")).first()
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("n"))
    counts = values.groupBy(equal_width_bin(F.col("x"), lo, hi, bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    width = (hi - lo) / bins
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(hi - lo) / F.lit(bins)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(hi - lo) / F.lit(bins) + F.lit(width)).alias("upper"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def numeric_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width histogram over the column's own range; empty bins included.

    The range is two scalars from one aggregate; the binning is a column
    expression, so the count is an ordinary partial aggregation.
    """
    values = df.select(null_nan(col).alias("x")).dropna()
    return _histogram_from_values(values, bins)


def smallest_n_histogram(df: DataFrame, col: str, n: int = 100, bins: int = 10) -> DataFrame:
    """Histogram of the n smallest values over their own range.

    `orderBy().limit()` plans as a per-partition top-n followed by a merge
    of n rows per task, so no full sort happens.
    """
    values = df.select(null_nan(col).alias("x")).dropna().orderBy("x").limit(n).cache()
    return _histogram_from_values(values, bins)


def dense_grid_counts(df: DataFrame, row: str, col: str, col_values: list, row_filter: Column | None = None,
                      count_filter: Column | None = None) -> DataFrame:
    """Counts per (row value, column value), zero-filled over `col_values`.

    The row keys are the distinct non-null values of `row` (after
    `row_filter`); each is paired with every column value by exploding the
    small literal list, then the counts are left-joined on both keys.
    """
    base = df if row_filter is None else df.filter(row_filter)
    base = base.filter(F.col(row).isNotNull())
    counted = base if count_filter is None else base.filter(count_filter)
    counts = (counted.filter(F.col(col).isin(col_values))
              .groupBy(row, col).agg(F.count(F.lit(1)).alias("n")))
    keys = base.select(row).distinct()
    grid = keys.select(row, F.explode(F.array(*[F.lit(v) for v in col_values])).alias(col))
    return (grid.join(counts, [row, col], "left")
            .select(row, col, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def crosstab_dense(df: DataFrame, row: str, col: str, row_filter: Column | None = None) -> DataFrame:
    """Zero-filled counts by (row, col); the column values are all distinct
    non-null values of `col` over every row, fixed before `row_filter`."""
    clean = df.select(_clean(df, row).alias(row), _clean(df, col).alias(col))
    values = [r[0] for r in clean.select(col).dropna().distinct().orderBy(col).collect()]
    if not values:
        return clean.sparkSession.createDataFrame([], f"{row} {clean.schema[row].dataType.simpleString()}, "
                                                      f"{col} string, n bigint")
    return dense_grid_counts(clean, row, col, values, row_filter)


def most_common(df: DataFrame, col: str, k: int = 8, ascending: bool = False) -> DataFrame:
    """The k most (or least) frequent non-missing values with rank and count;
    ties by value ascending."""
    counts = label_histogram(df, col, keep_missing=False)
    order = [F.asc("n") if ascending else F.desc("n"), F.asc(col)]
    top = counts.orderBy(*order).limit(k)
    # The window runs over the k rows left after the limit.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), F.col(col), F.col("n"))


def top_labels_crosstab(df: DataFrame, row: str, label: str, k: int = 5) -> DataFrame:
    """Counts by (row value, label) for the k most common labels; every
    distinct non-null row value is kept and the grid is zero-filled."""
    clean = df.select(_clean(df, row).alias(row), _clean(df, label).alias(label))
    top = [r[label] for r in most_common(clean, label, k).collect()]
    if not top:
        return clean.sparkSession.createDataFrame([], f"{row} double, {label} string, n bigint")
    return dense_grid_counts(clean, row, label, top)


def hexbin_counts(df: DataFrame, x: str, y: str, gridsize: int = 25) -> DataFrame:
    """Hexagonal two-dimensional density over the data's extent.

    With nx = gridsize and ny = floor(nx / sqrt(3)), points are scaled to
    u in [0, nx] and v in [0, ny]; each takes the nearer of the two lattice
    centres (round(u), round(v)) and (floor(u) + 0.5, floor(v) + 0.5) under
    du^2 + 3 dv^2, the second on ties. Returns the non-empty cells.
    """
    pts = df.select(null_nan(x).alias("x"), null_nan(y).alias("y")).dropna()
    xmin, xmax, ymin, ymax = pts.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    nx = gridsize
    ny = math.floor(nx / math.sqrt(3))
    if xmin is None:
        return pts.sparkSession.createDataFrame([], "cx double, cy double, n bigint")
    u = (F.col("x") - F.lit(xmin)) / F.lit(xmax - xmin) * F.lit(nx) if xmax > xmin else F.lit(0.0)
    v = (F.col("y") - F.lit(ymin)) / F.lit(ymax - ymin) * F.lit(ny) if ymax > ymin else F.lit(0.0)
    scaled = pts.select(u.alias("u"), v.alias("v"))
    c1x, c1y = F.floor(F.col("u") + 0.5), F.floor(F.col("v") + 0.5)
    c2x, c2y = F.floor("u") + 0.5, F.floor("v") + 0.5
    d1 = F.pow(F.col("u") - c1x, 2) + 3 * F.pow(F.col("v") - c1y, 2)
    d2 = F.pow(F.col("u") - c2x, 2) + 3 * F.pow(F.col("v") - c2y, 2)
    first = d1 < d2
    cells = scaled.select(F.when(first, c1x).otherwise(c2x).cast("double").alias("cx"),
                          F.when(first, c1y).otherwise(c2y).cast("double").alias("cy"))
    return cells.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"))


def scatter_points(df: DataFrame, x: str, y: str) -> DataFrame:
    """Distinct (x, y) pairs with both present and their multiplicity."""
    return (df.select(null_nan(x).alias(x), null_nan(y).alias(y)).dropna()
              .groupBy(x, y).agg(F.count(F.lit(1)).alias("n")))


def keep_large_groups(df: DataFrame, keys: list[str], min_rows: int = 700) -> DataFrame:
    """Rows of groups (cleaned keys) holding at least `min_rows` rows.

    The group sizes come from a partially aggregated count; the qualifying
    keys are a small table joined back with a left-semi join, broadcast
    after a size check, so the rows themselves are never shuffled.
    """
    tmp = [f"_key{i}" for i in range(len(keys))]
    keyed = df.select("*", *[clean_text(k).alias(t) for k, t in zip(keys, tmp)])
    big = (keyed.groupBy(*tmp).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") >= min_rows).select(*tmp))
    big = broadcast_if_small(big.select(*[F.col(t).alias(f"_big{t}") for t in tmp]))
    same = F.lit(True)
    for t in tmp:  # a missing key is a group like any other
        same = same & F.col(t).eqNullSafe(F.col(f"_big{t}"))
    return keyed.join(big, same, "left_semi").drop(*tmp)


def map_label_group(df: DataFrame, classes: DataFrame, label: str = "defect_type",
                    group: str = "defect_group", id_col: str = "defect_id") -> DataFrame:
    """Attach the super-class of each row's stripped label; null when the
    code is unknown or has no group. The code list is broadcast after a
    size check."""
    codes = broadcast_if_small(classes.select(F.col(label).alias("_code"), F.col(group)).dropDuplicates(["_code"]))
    rows = df.select(F.col(id_col), strip_ws(label).alias(label))
    return (rows.join(codes, rows[label] == codes["_code"], "left")
                .select(id_col, label, group))
