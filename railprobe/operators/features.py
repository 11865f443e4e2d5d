"""Feature preparation: category codes, scaling, one-vs-rest labels, splits.

Category dictionaries are built from one unpivoted aggregate over all the
coded columns, ranked per column (a dictionary holds one row per category,
so its window partitions are small), and joined back with a broadcast
after a size check. The rows themselves are never shuffled for coding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railprobe.functions.hashing import is_test_row
from railprobe.functions.text import clean_text, null_nan, strip_ws
from railprobe.operators.cleaning import clean_table, drop_incomplete, filter_outliers
from railprobe.session import broadcast_if_small
from railprobe.sources.csv_sink import number_rows


def category_dictionary(df: DataFrame, cols: list[str], order: str = "value",
                        id_col: str | None = None) -> DataFrame:
    """(column, value, code) for the distinct non-null cleaned values of `cols`.

    `order="value"` numbers values in ascending code-point order;
    `order="first_seen"` numbers them by their smallest `id_col`, ties by
    value. Codes run 0, 1, 2 ... per column.
    """
    fields = [F.struct(F.lit(c).alias("column"), clean_text(c).alias("value")) for c in cols]
    select = [F.inline(F.array(*fields))] if id_col is None else [F.col(id_col).alias("_id"), F.inline(F.array(*fields))]
    pairs = df.select(*select).filter(F.col("value").isNotNull())
    if order == "value":
        values = pairs.select("column", "value").distinct()
        w = Window.partitionBy("column").orderBy("value")
    elif order == "first_seen":
        if id_col is None:
            raise ValueError("first_seen order needs id_col")
        values = pairs.groupBy("column", "value").agg(F.min("_id").alias("_first"))
        w = Window.partitionBy("column").orderBy("_first", "value")
    else:
        raise ValueError("order must be 'value' or 'first_seen'")
    return values.select("column", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def apply_dictionary(df: DataFrame, dictionary: DataFrame, cols: list[str], dtype: str = "int",
                     suffix: str = "") -> DataFrame:
    """Replace each of `cols` (cleaned) by its code; null and unknown values give null.

    Output columns keep their names unless `suffix` is given, in which case
    the codes are added as new columns `<col><suffix>`.
    """
    dictionary = broadcast_if_small(dictionary)
    out = df
    for c in cols:
        d = dictionary.filter(F.col("column") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").cast(dtype).alias(f"_c_{c}"))
        out = out.join(d, clean_text(out[c]) == d[f"_v_{c}"], "left").drop(f"_v_{c}")
        target = f"{c}{suffix}" if suffix else c
        out = out.withColumn(target, F.col(f"_c_{c}")).drop(f"_c_{c}")
    return out


def encode_first_seen(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Codes 0, 1, 2 ... in order of first appearance by `id_col`; null stays null."""
    dictionary = category_dictionary(df, cols, order="first_seen", id_col=id_col)
    return apply_dictionary(df.select(id_col, *cols), dictionary, cols).select(id_col, *cols)


def index_categories(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """Dense alphabetical (code-point order) codes as doubles; null stays null."""
    dictionary = category_dictionary(df, cols, order="value")
    return apply_dictionary(df.select(id_col, *cols), dictionary, cols, dtype="double").select(id_col, *cols)


def feature_arities(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    """Distinct values of each feature among rows complete in label and features."""
    kept = drop_incomplete(clean_table(df.select(label, *features)))
    wide = kept.agg(*[F.count_distinct(f).alias(f"_a{i}") for i, f in enumerate(features)])
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                                 F.col(f"_a{i}").cast("bigint").alias("arity")) for i, f in enumerate(features)])
    return wide.select(F.inline(entries))


def minmax_normalize(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """(x - min) / (max - min) per column over present values; null when x is
    missing or the column is constant. Min and max are scalars from one
    aggregate."""
    row = df.agg(*[F.min(null_nan(c)).alias(f"lo{i}") for i, c in enumerate(cols)],
                 *[F.max(null_nan(c)).alias(f"hi{i}") for i, c in enumerate(cols)]).first()
    out = [F.col(id_col)]
    for i, c in enumerate(cols):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is None or hi == lo:
            out.append(F.lit(None).cast("double").alias(c))
        else:
            out.append(((null_nan(c) - F.lit(lo)) / F.lit(hi - lo)).alias(c))
    return df.select(*out)


def binarize_label(df: DataFrame, label: str, positive: str, id_col: str) -> DataFrame:
    """1 when the stripped label equals `positive`, else 0 (null gives 0)."""
    hit = F.coalesce(strip_ws(label) == F.lit(positive), F.lit(False))
    return df.select(F.col(id_col), hit.cast("int").alias("label"))


def binary_label(label: str, positive: str) -> Column:
    """The one-vs-rest target as a double for the classifiers."""
    return F.coalesce(F.col(label) == F.lit(positive), F.lit(False)).cast("double")


def split_train_test(df: DataFrame, id_col: str, seed: int = 42, test_percent: int = 30) -> DataFrame:
    """Deterministic held-out flag from the id hash."""
    return df.select(F.col(id_col), is_test_row(id_col, seed, test_percent).alias("is_test"))


def split_exact_size(df: DataFrame, id_col: str, seed: int = 42, test_percent: int = 30) -> DataFrame:
    """Held-out flag for exactly `test_percent` of the rows, rounded up: those with the smallest id hashes.

    Rows are numbered in the order of their hash by ranges, so no task sorts
    the whole table; copies of one id may be split at the cut.
    """
    draws = df.select(id_col, F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))).alias("_draw"))
    numbered = number_rows(draws, "_draw", "_place")
    test_rows = -(-test_percent * numbered.count() // 100)
    return numbered.select(id_col, (F.col("_place") < test_rows).alias("is_test"))


def prepare_classification(df: DataFrame, id_col: str, label: str, numeric: list[str],
                           coded: list[str], required: list[str]) -> DataFrame:
    """The shared preparation before every rail experiment.

    Text stripped with blank to null and NaN to null; `coded` columns
    replaced by first-seen codes over all rows; rows missing any of
    `required` dropped; model outlier bounds applied.
    """
    clean = clean_table(df.select(id_col, label, *numeric, *coded))
    dictionary = category_dictionary(df, coded, order="first_seen", id_col=id_col)
    coded_df = apply_dictionary(clean, dictionary, coded)
    kept = drop_incomplete(coded_df, subset=required)
    return filter_outliers(kept, "models").select(id_col, label, *numeric, *coded)


def prepare_model_rows(df: DataFrame, id_col: str, label: str, features: list[str],
                       categorical: list[str] = (), seed: int = 42, test_percent: int = 30,
                       extra: list[str] = ()) -> DataFrame:
    """Rows ready for a classifier: cleaned, categorical features coded by
    first appearance (over all rows), rows missing the label or a feature
    dropped, model outlier bounds applied, and the `is_test` flag added.
    """
    categorical = [c for c in features if c in set(categorical)]
    needed = list(dict.fromkeys([id_col, label, *features, "size", "age", *extra]))
    clean = clean_table(df.select(*needed))
    if categorical:
        dictionary = category_dictionary(df, categorical, order="first_seen", id_col=id_col)
        clean = apply_dictionary(clean, dictionary, categorical, dtype="double")
    kept = drop_incomplete(clean, subset=[label, *features])
    kept = filter_outliers(kept, "models")
    return kept.withColumn("is_test", is_test_row(id_col, seed, test_percent))
