"""Measured lines as Spark arrays.

A vertex is ``struct<x, y, m>``: x is the longitude, y the latitude and m the zone-less time in
seconds since 1970. A line is an array of vertices in line order, in SRID 4326, so it can be
stored in Parquet, exploded, sliced and concatenated with built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatrack.schema import LINE_TYPE


def point(x: Column, y: Column, m: Column) -> Column:
    """A measured vertex."""
    return F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"), m.alias("m"))


def empty_line() -> Column:
    """The empty measured line."""
    return F.array().cast(LINE_TYPE)


def plain_number(x: Column) -> Column:
    """A double as the shortest decimal text that reads back as the same value, without exponent.

    Whole values have no decimal point (``-95``, ``1711324807``) and there are no trailing zeros
    (``12.25``). Spark's own cast gives the shortest digits but switches to exponent notation
    outside [1e-3, 1e7) (``1.711324807E9``); this moves the decimal point instead.
    """
    text = F.abs(x).cast("string")
    parts = F.split(text, "E")
    exponent = F.coalesce(F.get(parts, 1).cast("int"), F.lit(0))
    mantissa = F.split(F.get(parts, 0), r"\.")
    whole = F.get(mantissa, 0)
    digits = F.concat(whole, F.coalesce(F.get(mantissa, 1), F.lit("")))
    # Significant digits without leading or trailing zeros, and the number of digits that
    # come before the decimal point counted from the first significant one.
    unpadded = F.regexp_replace(digits, "^0+", "")
    point_at = F.length(whole) + exponent - (F.length(digits) - F.length(unpadded))
    significant = F.regexp_replace(unpadded, "0+$", "")
    n = F.length(significant)
    body = (
        F.when(n == 0, F.lit("0"))
        .when(point_at >= n, F.concat(significant, F.repeat(F.lit("0"), point_at - n)))
        .when(point_at <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_at), significant))
        .otherwise(
            F.concat(
                F.substring(significant, F.lit(1), point_at),
                F.lit("."),
                F.substring(significant, point_at + 1, n),
            )
        )
    )
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    # Fast paths first: whole numbers (all times, many positions) print as integers, and
    # Spark's own text is already plain when it has no exponent.
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when((x == F.floor(x)) & (F.abs(x) < 1e15), x.cast("long").cast("string"))
        .when(~text.contains("E"), F.concat(sign, text))
        .otherwise(F.concat(F.when(body != "0", sign).otherwise(F.lit("")), body))
    )


def vertex_text(v: Column) -> Column:
    """``x y m`` of one vertex in plain decimals."""
    return F.concat_ws(" ", plain_number(v["x"]), plain_number(v["y"]), plain_number(v["m"]))


def vertices_text(line: Column) -> Column:
    """The vertices of a line as ``x y m`` texts joined by commas; empty text for an empty line."""
    return F.array_join(F.transform(line, vertex_text), ",")


def line_wkt(line: Column) -> Column:
    """Well-known text of a measured line string, without SRID prefix."""
    return F.when(F.size(line) == 0, F.lit("LINESTRING M EMPTY")).otherwise(
        F.concat(F.lit("LINESTRING M ("), vertices_text(line), F.lit(")"))
    )
