"""Geographic points, bounding boxes and the Lambert conformal conic projection.

The projection is plain column arithmetic (`radians`, `tan`, `pow`, `sin`,
`cos`), so it runs inside generated code next to the scan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprobe.functions.text import clean_text, parse_decimal


def extract_geo_points(df: DataFrame, label: str, lat: str, lon: str, id_col: str,
                       west_positive: bool = True) -> DataFrame:
    """(id, type, lat, lon) for rows whose label and both coordinates are
    present and plain decimals; a west-positive longitude is negated so
    the output is east-positive."""
    t, la, lo = clean_text(label), parse_decimal(lat), parse_decimal(lon)
    pts = df.select(F.col(id_col), t.alias("type"), la.alias("lat"), lo.alias("lon")).dropna(
        subset=["type", "lat", "lon"])
    if west_positive:
        pts = pts.withColumn("lon", -F.col("lon"))
    return pts


def geo_bounds(points: DataFrame, lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Bounding box of the points."""
    return points.agg(F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"),
                      F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"))


@dataclass(frozen=True)
class LambertParams:
    """Spherical Lambert conformal conic; angles in degrees, lengths in metres.

    Defaults: the map of the eastern United States the inspection points are
    drawn on, with standard parallels 25 and 55 N, origin 40 N 80 W, a
    12,000 km by 9,000 km frame with its origin at the lower left, on a
    sphere of radius 6,370,997 m.
    """
    lat1: float = 25.0
    lat2: float = 55.0
    lat0: float = 40.0
    lon0: float = -80.0
    radius: float = 6370997.0
    width: float = 12_000_000.0
    height: float = 9_000_000.0


def project_lambert(points: DataFrame, params: LambertParams = LambertParams(), lat: str = "lat",
                    lon: str = "lon") -> DataFrame:
    """Add map coordinates x and y (Snyder's spherical formulas).

    With t(p) = tan(pi/4 + p/2): n = ln(cos p1 / cos p2) / ln(t(p2) / t(p1)),
    rho(p) = R cos(p1) t(p1)^n / (n t(p)^n),
    x = rho(lat) sin(n (lon - lon0)) + width / 2,
    y = rho(lat0) - rho(lat) cos(n (lon - lon0)) + height / 2.
    """
    p1, p2, p0 = (math.radians(v) for v in (params.lat1, params.lat2, params.lat0))

    def t(p: float) -> float:
        return math.tan(math.pi / 4 + p / 2)

    if params.lat1 == params.lat2:
        n = math.sin(p1)
    else:
        n = math.log(math.cos(p1) / math.cos(p2)) / math.log(t(p2) / t(p1))
    big_f = params.radius * math.cos(p1) * t(p1) ** n / n
    rho0 = big_f / t(p0) ** n
    rho = F.lit(big_f) / F.pow(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2), F.lit(n))
    theta = F.lit(n) * F.radians(F.col(lon) - F.lit(params.lon0))
    x = rho * F.sin(theta) + F.lit(params.width / 2)
    y = F.lit(rho0) - rho * F.cos(theta) + F.lit(params.height / 2)
    return points.withColumn("x", x).withColumn("y", y)
