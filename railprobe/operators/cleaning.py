"""Cleaning, projection and row filters.

Every operator is `DataFrame -> DataFrame`, takes column names and is a
single narrow transformation (one `select` or `filter`), so a chain of them
fuses into one whole-stage-codegen span after the scan and filters reach
the parquet reader where Catalyst can push them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from railprobe.functions.text import (
    clean_text,
    is_blank_text,
    is_missing,
    is_plain_decimal,
    null_nan,
    parse_decimal,
    strip_ws,
)


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def clean_cells(df: DataFrame, drop_index: str | None = "row_number") -> DataFrame:
    """Drop the exported row number and strip spaces and tabs from every cell.

    Null stays null and an all-space cell becomes the empty string; inner
    spaces, case and Unicode are kept. Column names are stripped too.
    """
    cols = []
    for f in df.schema.fields:
        if f.name == drop_index:
            continue
        name = f.name.strip(" \t")
        cols.append((strip_ws(f.name) if _is_text(df, f.name) else F.col(f.name)).alias(name))
    return df.select(*cols)


def clean_table(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Text stripped with empty turned into null, NaN turned into null.

    This is the normal form every profile and model works on. Columns in
    `keep` pass through unchanged.
    """
    keep = set(keep)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.name in keep:
            cols.append(c)
        elif _is_text(df, f.name):
            cols.append(clean_text(c).alias(f.name))
        elif _is_float(df, f.name):
            cols.append(null_nan(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def blank_to_null(df: DataFrame, whole_row: bool = False, row_column: str = "joint_weld") -> DataFrame:
    """Turn blank cells into nulls, or void whole rows whose `row_column` is blank.

    A text cell is blank when it is empty or only spaces and tabs; a float
    cell is blank when NaN. With `whole_row=False` each blank cell becomes
    null and every other cell is left as stored (not stripped). With
    `whole_row=True` rows whose `row_column` is blank are dropped and the
    others are kept unchanged.
    """
    if whole_row:
        return df.filter(~F.coalesce(is_blank_text(row_column), F.lit(False)))
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if _is_text(df, f.name):
            cols.append(F.when(~is_blank_text(c) | c.isNull(), c).alias(f.name))
        elif _is_float(df, f.name):
            cols.append(null_nan(c).alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def missing_flag(df: DataFrame, name: str) -> Column:
    """True when the cell is null, NaN, empty or only white space."""
    return is_missing(F.col(name), df.schema[name].dataType)


def drop_incomplete(df: DataFrame, subset: Iterable[str] | None = None,
                    ignore: Iterable[str] = ()) -> DataFrame:
    """Keep rows with no missing cell among `subset` (default: all columns
    not in `ignore`). Kept rows are unchanged."""
    ignore = set(ignore)
    names = list(subset) if subset is not None else [c for c in df.columns if c not in ignore]
    if not names:
        return df
    any_missing = F.lit(False)
    for n in names:
        any_missing = any_missing | missing_flag(df, n)
    return df.filter(~any_missing)


def filter_equals(df: DataFrame, **values: str) -> DataFrame:
    """Rows whose stripped text equals each given value exactly; null never matches."""
    cond = F.lit(True)
    for name, v in values.items():
        cond = cond & (strip_ws(name) == F.lit(v))
    return df.filter(F.coalesce(cond, F.lit(False)))


# Outlier bounds: strict upper bounds, a missing value fails its test.
OUTLIER_MODES = ("models", "charts")


def filter_outliers(df: DataFrame, mode: str = "models", size: str = "size", age: str = "age",
                    mgt: str = "mgt") -> DataFrame:
    """Drop extreme records.

    `models`: size < 1000 and age < 100. `charts`: size < 700 and either
    age < 100 or mgt present. Null and NaN fail every bound.
    """
    # NaN compares above every number and null fails every comparison, so
    # plain comparisons already reject both and stay pushable to the scan.
    s, a, m = F.col(size), F.col(age), F.col(mgt)
    if mode == "models":
        return df.filter((s < 1000) & (a < 100))
    if mode == "charts":
        return df.filter((s < 700) & ((a < 100) | (m.isNotNull() & ~F.isnan(m))))
    raise ValueError(f"mode must be one of {OUTLIER_MODES}")


def filter_label_set(df: DataFrame, label: str, values: Iterable[str]) -> DataFrame:
    """Rows whose label is one of `values`."""
    return df.filter(F.col(label).isin(list(values)))


def select_columns(df: DataFrame, cols: Iterable[str | int], label: str | None = None) -> DataFrame:
    """Project by name or position, with the label column first when given."""
    names = [df.columns[c] if isinstance(c, int) else c for c in cols]
    if label is not None:
        names = [label] + [n for n in names if n != label]
    return df.select(*names)


def row_missing_count(df: DataFrame, cols: list[str], id_col: str = "row_number") -> DataFrame:
    """Number of missing cells (null or empty after stripping) in each row."""
    total = F.lit(0)
    for c in cols:
        total = total + missing_flag(df, c).cast("int")
    return df.select(F.col(id_col), total.cast("int").alias("missing"))


def try_float(df: DataFrame, cols: list[str], id_col: str = "row_number") -> DataFrame:
    """One row per (row, column): the stored text and its value when it is a
    plain decimal, else null. Long format keeps the schema fixed however
    many columns the export has."""
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in cols])
    return (df.select(F.col(id_col), F.inline(entries))
              .select(id_col, "column", "text", parse_decimal("text").alias("value")))


def numeric_subrecord(df: DataFrame, cols: list[str], id_col: str = "row_number") -> DataFrame:
    """The parsable cells of each row, in column order; lengths vary."""
    values = F.filter(F.array(*[parse_decimal(c) for c in cols]), lambda x: x.isNotNull())
    return df.select(F.col(id_col), values.alias("values"))


def numeric_columns(df: DataFrame, cols: list[str]) -> list[str]:
    """Columns whose every non-empty stripped cell is a plain decimal.

    One aggregate over the table; only the list of names reaches the driver.
    """
    flags = [F.bool_and(F.when(clean_text(c).isNotNull(), is_plain_decimal(c))).alias(c) for c in cols]
    row = df.agg(*flags).first()
    # A column with no non-empty cell is vacuously numeric.
    return [c for c in cols if row[c] is not False]


def numeric_complete_matrix(df: DataFrame, cols: list[str], id_col: str = "row_number",
                            numeric: list[str] | None = None) -> DataFrame:
    """Only the wholly numeric columns, only rows complete in them, as a
    fixed-length array of doubles in column order."""
    numeric = numeric_columns(df, cols) if numeric is None else numeric
    complete = F.lit(True)
    for c in numeric:
        complete = complete & clean_text(c).isNotNull()
    return (df.filter(complete)
              .select(F.col(id_col), F.array(*[parse_decimal(c) for c in numeric]).alias("values")))
