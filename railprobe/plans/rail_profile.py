"""Profiling and preparation jobs over the rail defect table.

Each job takes a session and a data folder, reads the tables it needs and
returns a DataFrame; nothing is collected except scalars and small
dictionaries the plan needs as parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railprobe.functions.text import clean_text, parse_date, strip_ws
from railprobe.operators import cleaning, features, profiling
from railprobe.plans.spec import RAIL_SPEC, RAIL_VECTOR, SPLIT_SEED, TEST_PERCENT
from railprobe.sources.tables import DEFECT_CLASSES, RAIL, read_table

S = RAIL_SPEC


def rail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAIL)


def cohort_label_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect-type counts over all rows, complete rows (ignoring the sparse
    joint_weld) and the busiest (division, subdivision), in one aggregate."""
    clean = cleaning.clean_table(rail(spark, data_dir))
    complete = F.lit(True)
    for c in clean.columns:
        if c not in S.sparse:
            complete = complete & F.col(c).isNotNull()
    busiest = profiling.busiest_group(clean, list(S.region))
    in_busiest = F.lit(False)
    if busiest is not None:
        in_busiest = (F.col(S.region[0]) == F.lit(busiest[0])) & (F.col(S.region[1]) == F.lit(busiest[1]))
    return profiling.cohort_label_histogram(clean, S.label, {"n_complete": complete, "n_subdivision": in_busiest})


def blank_to_null(spark: SparkSession, data_dir: str, whole_row: bool = False) -> DataFrame:
    """Blank cells to null, or rows with a blank joint_weld dropped."""
    return cleaning.blank_to_null(rail(spark, data_dir), whole_row=whole_row, row_column="joint_weld")


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing cell in any column."""
    return cleaning.drop_incomplete(rail(spark, data_dir))


def drop_incomplete_subset(spark: SparkSession, data_dir: str, subset: list[str] | None = None,
                           ignore: tuple[str, ...] = S.sparse) -> DataFrame:
    """Rows complete in `subset`, or in every column but the ignored ones."""
    return cleaning.drop_incomplete(rail(spark, data_dir), subset=subset, ignore=() if subset else ignore)


def subdivision_slice(spark: SparkSession, data_dir: str, division: str | None = None,
                      sub_division: str | None = None) -> DataFrame:
    """Rows of one division, or one (division, subdivision) pair; by default
    the pair of the most frequent stripped sub_division."""
    df = rail(spark, data_dir)
    if division is None:
        top = profiling.busiest_group(df, [S.region[1]])
        if top is None:
            return df.limit(0)
        sub_division = top[0]
        pair = (df.filter(strip_ws(S.region[1]) == F.lit(sub_division))
                  .select(clean_text(S.region[0]).alias("d")).dropna()
                  .groupBy("d").count().orderBy(F.desc("count"), "d").first())
        division = pair["d"] if pair else None
    values = {S.region[0]: division}
    if sub_division is not None:
        values[S.region[1]] = sub_division
    return cleaning.filter_equals(df, **values)


def filter_outliers(spark: SparkSession, data_dir: str, mode: str = "models") -> DataFrame:
    return cleaning.filter_outliers(rail(spark, data_dir), mode)


def completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.completeness_report(rail(spark, data_dir))


def count_by_division(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.group_counts(rail(spark, data_dir), [S.region[0]])


def count_by_subdivision(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.group_counts(rail(spark, data_dir), list(S.region))


def label_histogram(spark: SparkSession, data_dir: str, keep_missing: bool = True) -> DataFrame:
    return profiling.label_histogram(rail(spark, data_dir), S.label, keep_missing)


def distinct_values(spark: SparkSession, data_dir: str, col: str = "division") -> DataFrame:
    return profiling.distinct_values(rail(spark, data_dir), col)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_numeric(rail(spark, data_dir), list(S.numeric))


def vector_column_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.vector_column_stats(rail(spark, data_dir), list(RAIL_VECTOR))


# Bins per column for the equal-width histograms.
HISTOGRAM_BINS = {"rolled_year": 500, "age": 100}


def numeric_histogram(spark: SparkSession, data_dir: str, col: str = "rolled_year") -> DataFrame:
    return profiling.numeric_histogram(rail(spark, data_dir), col, HISTOGRAM_BINS[col])


def smallest_n_histogram(spark: SparkSession, data_dir: str, n: int = 100, bins: int = 10) -> DataFrame:
    return profiling.smallest_n_histogram(rail(spark, data_dir), "rolled_year", n, bins)


def crosstab_year_track(spark: SparkSession, data_dir: str, after_year: float = 1940) -> DataFrame:
    """Rows by rolled year and track type, zero-filled, for years after 1940."""
    return profiling.crosstab_dense(rail(spark, data_dir), "rolled_year", "track_type",
                                    row_filter=F.col("rolled_year") > F.lit(after_year))


def top_labels_crosstab(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return profiling.top_labels_crosstab(rail(spark, data_dir), "age", S.label, k)


def hexbin_counts(spark: SparkSession, data_dir: str, gridsize: int = 25) -> DataFrame:
    return profiling.hexbin_counts(rail(spark, data_dir), "size", "mgt", gridsize)


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.scatter_points(rail(spark, data_dir), "size", "age")


def most_common(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    return profiling.most_common(rail(spark, data_dir), S.label, k)


def least_common(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return profiling.most_common(rail(spark, data_dir), S.label, k, ascending=True)


def keep_large_groups(spark: SparkSession, data_dir: str, min_rows: int = 700) -> DataFrame:
    return profiling.keep_large_groups(rail(spark, data_dir), list(S.region), min_rows)


def map_label_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.map_label_group(rail(spark, data_dir), read_table(spark, data_dir, DEFECT_CLASSES),
                                     S.label, "defect_group", S.id_col)


def approx_column_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = rail(spark, data_dir)
    return profiling.approx_column_distinct_count(df, df.columns)


def encode_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.encode_first_seen(rail(spark, data_dir), list(S.categorical), S.id_col)


def minmax_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.minmax_normalize(rail(spark, data_dir), ["size", "weight", "mgt", "age"], S.id_col)


def binarize_label(spark: SparkSession, data_dir: str, positive: str = "TDD") -> DataFrame:
    return features.binarize_label(rail(spark, data_dir), S.label, positive, S.id_col)


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.split_train_test(rail(spark, data_dir), S.id_col, SPLIT_SEED, TEST_PERCENT)


def prepare_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blanks to null, first-seen codes, complete rows, model outlier bounds."""
    numeric = ["size", "weight", "mgt", "age"]
    return features.prepare_classification(
        rail(spark, data_dir), S.id_col, S.label, numeric, list(S.categorical),
        required=[S.label, *numeric, "track_type", "curve_tang"])


def rail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct count and missing share of every rail defect column."""
    df = rail(spark, data_dir)
    return profiling.column_summary(df, df.columns)


def exact_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sets with exactly 30 percent of the rows, rounded up, in the test set."""
    return features.split_exact_size(rail(spark, data_dir), S.id_col, SPLIT_SEED, TEST_PERCENT)


def section_defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects of every mile of railroad, with the latest find and the most common type.

    Rows with one id are copies of one record; should they differ, the smallest counts.
    """
    cols = [*S.region, "milepost", S.label, "date_found"]
    clean = cleaning.clean_table(rail(spark, data_dir).select(S.id_col, *cols))
    records = clean.groupBy(S.id_col).agg(F.min(F.struct(*cols)).alias("r")).select("r.*")
    found = records.select(*S.region, F.floor("milepost").cast("bigint").alias("mile"), S.label,
                           parse_date("date_found").alias("found"))
    out = profiling.frequent_value_profile(found, [*S.region, "mile"], S.label, "found")
    return out.select(*S.region, "mile", F.col("rows").alias("defects"), F.col("latest").alias("last_found"),
                      F.col("top_value").alias("top_type"), F.col("top_rows").alias("top_count"))
