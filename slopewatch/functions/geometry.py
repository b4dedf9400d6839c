"""Displacement and direction of a GNSS receiver between two positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def displacement_mm(d_e: Column, d_n: Column, d_h: Column | None = None) -> Column:
    """Straight-line distance in millimetres, rounded half away from zero to 3 places.

    Without ``d_h`` this is the planar (2D) distance. A NULL delta gives NULL.
    """
    squares = d_e * d_e + d_n * d_n
    if d_h is not None:
        squares = squares + d_h * d_h
    return F.round(F.sqrt(squares) * F.lit(1000.0), 3)


def azimuth_deg(d_e: Column, d_n: Column) -> Column:
    """Clockwise bearing from north in whole degrees, 0..359.

    The angle is truncated toward zero before wrapping, so -26.57 gives 334;
    zero movement gives 0.
    """
    angle = F.degrees(F.atan2(d_e, d_n)).cast("int")
    return ((angle + F.lit(360)) % F.lit(360)).cast("int")
