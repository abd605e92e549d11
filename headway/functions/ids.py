"""Composite identifiers of the transit domain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lines numbered from this value upward are buses; lower numbers are trams.
BUS_LINE_FROM = 100


def composite_id(left: Column, right: Column) -> Column:
    """``left/right``; null when either part is null (a vehicle is ``line/brigade``,
    a stop post is ``group/post``)."""
    return F.concat(left, F.lit("/"), right)


def mode_of_line(line: Column, bus_from: int = BUS_LINE_FROM) -> Column:
    return F.when(line >= bus_from, F.lit("bus")).when(line.isNotNull(), F.lit("tram"))
