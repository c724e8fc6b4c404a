"""WGS 84 degrees to Lambert-93 metres (EPSG:2154), as a closed form.

Lambert conformal conic, ellipsoidal form (Snyder 1987, ch. 15), GRS 80 with
no datum shift from WGS 84.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faunaflow import spec


def _radius_theta(lon: Column, lat: Column) -> tuple[Column, Column]:
    phi = F.radians(lat)
    sin_phi = F.sin(phi)
    iso_lat = F.atanh(sin_phi) - F.lit(spec.L93_E) * F.atanh(F.lit(spec.L93_E) * sin_phi)
    r = F.lit(spec.L93_C) * F.exp(-F.lit(spec.L93_N) * iso_lat)
    theta = F.lit(spec.L93_N) * F.radians(lon - F.lit(spec.L93_LON0_DEG))
    return r, theta


def lambert93_x(lon: Column, lat: Column) -> Column:
    """Easting in metres; NULL when either coordinate is NULL."""
    r, theta = _radius_theta(lon, lat)
    x = F.lit(spec.L93_X0) + r * F.sin(theta)
    return F.when(lon.isNotNull() & lat.isNotNull(), x)


def lambert93_y(lon: Column, lat: Column) -> Column:
    """Northing in metres; NULL when either coordinate is NULL."""
    r, theta = _radius_theta(lon, lat)
    y = F.lit(spec.L93_YS) - r * F.cos(theta)
    return F.when(lon.isNotNull() & lat.isNotNull(), y)


def lambert93_point(lon: Column, lat: Column) -> Column:
    """A point struct (x, y, srid) in Lambert-93; NULL (not a struct of NULLs) without coordinates."""
    return F.when(
        lon.isNotNull() & lat.isNotNull(),
        F.struct(
            lambert93_x(lon, lat).alias("x"),
            lambert93_y(lon, lat).alias("y"),
            F.lit(spec.L93_SRID).alias("srid"),
        ),
    )
