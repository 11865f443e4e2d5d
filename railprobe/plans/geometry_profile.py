"""Jobs over the all-text geometry exception export.

The export has a `row_number` column and 41 text columns; numbers, dates
and blanks are all text. The column list is taken from the table schema,
so the jobs work on any export with the same layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from railprobe.operators import cleaning, features, geo, profiling, regions
from railprobe.plans.spec import GEOMETRY_SPEC
from railprobe.session import materialize, scratch_path
from railprobe.sources.tables import GEOMETRY, read_table, text_columns

G = GEOMETRY_SPEC
FEATURES = list(G.feature_sets["geometry"])


def geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export, spread over the cluster when it scans in few splits: every
    job parses or strips all 41 text cells of every row."""
    return read_table(spark, data_dir, GEOMETRY, spread=True)


def _cells(df: DataFrame) -> list[str]:
    return text_columns(df, exclude=(G.id_col,))


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 41 cells stripped, without the exported row number."""
    return cleaning.clean_cells(geometry(spark, data_dir), drop_index=G.id_col)


def try_float(spark: SparkSession, data_dir: str) -> DataFrame:
    df = geometry(spark, data_dir)
    return cleaning.try_float(df, _cells(df), G.id_col)


def numeric_subrecord(spark: SparkSession, data_dir: str) -> DataFrame:
    df = geometry(spark, data_dir)
    return cleaning.numeric_subrecord(df, _cells(df), G.id_col)


def numeric_complete_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wholly numeric columns of complete rows as vectors; their names are written as a table."""
    df = geometry(spark, data_dir)
    numeric = cleaning.numeric_columns(df, _cells(df))
    # The matrix has no names of its own; they are written beside it.
    materialize(spark.createDataFrame(list(enumerate(numeric)), "position int, column string"), "numeric-columns")
    return cleaning.numeric_complete_matrix(df, _cells(df), G.id_col, numeric)


def row_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = geometry(spark, data_dir)
    return cleaning.row_missing_count(df, _cells(df), G.id_col)


def column_missing_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    df = geometry(spark, data_dir)
    return profiling.column_missing_fraction(df, _cells(df))


def column_distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    df = geometry(spark, data_dir)
    return profiling.column_distinct_count(df, _cells(df))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    df = geometry(spark, data_dir)
    return profiling.column_profile(df, _cells(df))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.index_categories(geometry(spark, data_dir), [*FEATURES, G.label], G.id_col)


def feature_arities(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_arities(geometry(spark, data_dir), G.label, FEATURES)


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label code and a vector of category codes for complete rows; codes
    are dense, in code-point order of the values among kept rows."""
    df = geometry(spark, data_dir)
    kept = cleaning.drop_incomplete(cleaning.clean_table(df.select(G.id_col, G.label, *FEATURES)))
    coded = features.index_categories(kept, [G.label, *FEATURES], G.id_col)
    return coded.select(G.id_col, F.col(G.label).alias("label"),
                        F.array(*[F.col(f) for f in FEATURES]).alias("features"))


def extract_geo_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exception type with numeric coordinates; longitude made east-positive."""
    return geo.extract_geo_points(geometry(spark, data_dir), G.label, "latitude", "longitude", G.id_col)


def geo_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_bounds(extract_geo_points(spark, data_dir))


def project_lambert(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.project_lambert(extract_geo_points(spark, data_dir)).select(G.id_col, "type", "x", "y")


def geometry_subdivision_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-squared distance between exception-type shares of every pair of subdivisions."""
    df = cleaning.clean_table(geometry(spark, data_dir).select(G.label, "subdivision"))
    df = df.dropna(subset=[G.label, "subdivision"])
    pairs = regions.region_chi2_distance(df, ["subdivision"], G.label, normalize=True)
    return pairs.select(F.col("subdivision_a"), F.col("subdivision_b"), "distance")


POINT_SCHEMA = StructType([StructField("type", StringType()), StructField("lat", DoubleType()),
                           StructField("lon", DoubleType())])


def write_geo_points(points: DataFrame, path: str) -> None:
    """Headerless 'type, lat, lon' lines, quoted only where the type needs it."""
    (points.select("type", F.concat(F.lit(" "), F.col("lat").cast("string")).alias("lat"),
                   F.concat(F.lit(" "), F.col("lon").cast("string")).alias("lon"))
     .write.mode("errorifexists").option("header", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_geo_points(spark: SparkSession, path: str) -> DataFrame:
    """Read point lines back typed, leading spaces ignored."""
    return (spark.read.schema(POINT_SCHEMA).option("header", False)
            .option("ignoreLeadingWhiteSpace", True).option("mode", "FAILFAST").csv(path))


def geo_points_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the points as headerless text lines and read them back typed.

    Points keep the longitude as stored (west positive). The folder is a new
    one under the checkpoint root unless `path` is given.
    """
    df = geometry(spark, data_dir)
    pts = geo.extract_geo_points(df, G.label, "latitude", "longitude", G.id_col, west_positive=False)
    out = path or scratch_path(spark, "geo-points")
    write_geo_points(pts, out)
    return read_geo_points(spark, out)
