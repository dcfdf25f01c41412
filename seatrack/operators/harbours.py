"""Harbours and anchorages, found from port calls, and the traffic between them.

A cell of the density grid with enough calls is busy; busy cells that touch, also over others,
are one harbour. A harbour is named by its cell with the most calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatrack.functions.times import epoch_seconds
from seatrack.operators.components import connected_components
from seatrack.operators.port_calls import voyages
from seatrack.operators.positions import CELLS_PER_DEGREE

CELL = ["cell_y", "cell_x"]
#: Cells around the globe.
AROUND = 360 * CELLS_PER_DEGREE
#: Calls that make a cell busy.
BUSY = 3


def with_cell(calls: DataFrame) -> DataFrame:
    """Adds the grid cell of each call; the 180th meridian lies in the cells east of it."""
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    cells = {"cell_y": F.col("latitude"), "cell_x": longitude}
    return calls.withColumns({name: F.floor(degrees * CELLS_PER_DEGREE) for name, degrees in cells.items()})


def harbour_cells(calls: DataFrame) -> DataFrame:
    """cell_y, cell_x, calls, harbour: the busy cells, and a number that those of one harbour share."""
    busy = with_cell(calls).groupBy(*CELL).agg(F.count("*").alias("calls")).where(F.col("calls") >= BUSY)

    def node(dy: int, dx: int):
        return (F.col("cell_y") + dy) * AROUND + F.pmod(F.col("cell_x") + dx, F.lit(AROUND))

    busy = busy.withColumn("node", node(0, 0)).checkpoint()
    # Half of the eight neighbours suffice: the others see this cell as theirs.
    touching = F.explode(F.array(node(0, 1), node(1, -1), node(1, 0), node(1, 1)))
    links = busy.select(F.col("node").alias("a"), touching.alias("b"))
    links = links.join(busy.select(F.col("node").alias("b")), "b", "left_semi")
    groups = connected_components(links)
    return busy.join(groups, "node", "left").select(*CELL, "calls", F.coalesce("component", "node").alias("harbour"))


def _names(cells: DataFrame) -> DataFrame:
    name = F.min(F.struct((-F.col("calls")).alias("fewer"), *CELL)).alias("name")
    named = cells.groupBy("harbour").agg(name, F.count("*").alias("cells"), F.sum("calls").alias("calls"))
    return named.select("harbour", "name.cell_y", "name.cell_x", "cells", "calls")


def harbours(calls: DataFrame) -> DataFrame:
    """cell_y, cell_x, cells, calls, vessels of each harbour. ``calls`` is read several times, so it
    should be a stored table."""
    cells = harbour_cells(calls).checkpoint()
    visits = with_cell(calls).join(cells.select(*CELL, "harbour"), CELL).select("harbour", "mmsi").distinct()
    vessels = visits.groupBy("harbour").agg(F.count("*").alias("vessels"))
    return _names(cells).join(vessels, "harbour").select(*CELL, "cells", "calls", "vessels")


def harbour_traffic(calls: DataFrame) -> DataFrame:
    """Voyages between each two harbours, one row for each direction: the cells that name them, voyages,
    vessels, median_hours, median_km. Voyages from or to a call outside of harbours don't count."""
    cells = harbour_cells(calls).checkpoint()
    names = _names(cells).select("harbour", F.struct(*CELL).alias("at"))
    placed = with_cell(calls).join(cells.select(*CELL, "harbour"), CELL).join(names, "harbour").select("mmsi", "call_no", "at")
    start = placed.select("mmsi", F.col("call_no").alias("voyage_no"), F.col("at").alias("start"))
    end = placed.select("mmsi", (F.col("call_no") - 1).alias("voyage_no"), F.col("at").alias("end"))
    sailed = voyages(calls).join(start, ["mmsi", "voyage_no"]).join(end, ["mmsi", "voyage_no"])
    hours = (epoch_seconds(F.col("arrival")) - epoch_seconds(F.col("departure"))) / 3600
    pairs = sailed.groupBy("start", "end").agg(
        F.count("*").alias("voyages"),
        F.count_distinct("mmsi").alias("vessels"),
        F.median(hours).alias("median_hours"),
        F.median("distance_km").alias("median_km"),
    )
    return pairs.select(
        *[F.col(f"{side}.{c}").alias(f"{name}_{c}") for side, name in (("start", "from"), ("end", "to")) for c in CELL],
        "voyages", "vessels", "median_hours", "median_km",
    )
