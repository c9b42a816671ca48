"""Spatial joins without cartesian products: grid-cell equi-joins, then exact tests.

* Point in polygon: every polygon is cut into grid cells.  A cell holds the
  border edges that cross it and whether its corner lies inside, so a point
  meets only the few edges of its own cell, however long the polygon's ring.
* Within distance: points are binned into square cells of side ``d``; each
  point joins the points of its own and the 8 neighbouring cells, so every
  pair within ``d`` is found exactly once with an equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from .sizing import broadcast_if_small

ZONE_CELL_DEG = 0.25
# Grid lines lie off the round degrees that borders and their corners like to follow.
GRID_SHIFT_DEG = 0.0314159265
# Edges also count for cells that they miss by less than this, so that rounding loses none.
EDGE_MARGIN_DEG = 1e-9
# A cell is cut from south to north into slabs of about so many edges, up to a number of slabs.
EDGES_PER_SLAB = 8
MOST_SLABS = 64


def _cell(degrees: Column) -> Column:
    return F.floor((degrees - GRID_SHIFT_DEG) / ZONE_CELL_DEG).cast("int")


def _grid_line(cell: Column) -> Column:
    return cell * ZONE_CELL_DEG + GRID_SHIFT_DEG


def _height_at(edge, x: Column) -> Column:
    """Where the line through an edge meets the vertical at ``x``."""
    return edge["y1"] + (edge["y2"] - edge["y1"]) * (x - edge["x1"]) / (edge["x2"] - edge["x1"])


def _place_at(edge, y: Column) -> Column:
    """Where the line through an edge meets the horizontal at ``y``."""
    return edge["x1"] + (edge["x2"] - edge["x1"]) * (y - edge["y1"]) / (edge["y2"] - edge["y1"])


def ring_edges(zones: DataFrame) -> DataFrame:
    """``ring, zone_name, edge``: one row per border edge; rings are told apart by a hash of their vertices."""
    edges = F.transform(
        F.sequence(F.lit(1), F.size("ring_lon") - 1),
        lambda i: F.struct(
            F.element_at("ring_lon", i).alias("x1"), F.element_at("ring_lat", i).alias("y1"),
            F.element_at("ring_lon", i + 1).alias("x2"), F.element_at("ring_lat", i + 1).alias("y2"),
        ),
    )
    return zones.where(F.size("ring_lon") > 3).select(
        F.xxhash64("zone_name", "ring_lon", "ring_lat").alias("ring"), "zone_name", F.explode(edges).alias("edge"))


def _edges_by_cell(edges: DataFrame) -> DataFrame:
    """Edges with every cell they cross: column by column, the rows between their heights at its two sides."""
    e = F.col("edge")
    west, east = F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])
    columns = F.sequence(_cell(west - EDGE_MARGIN_DEG), _cell(east + EDGE_MARGIN_DEG))
    spread = edges.withColumn("cx", F.explode(columns))
    sides = [F.least(F.greatest(_grid_line(F.col("cx") + i), west), east) for i in (0, 1)]
    steep = e["x1"] == e["x2"]
    heights = [F.when(steep, y).otherwise(_height_at(e, x)) for y, x in zip((e["y1"], e["y2"]), sides)]
    rows = F.sequence(_cell(F.least(*heights) - EDGE_MARGIN_DEG), _cell(F.greatest(*heights) + EDGE_MARGIN_DEG))
    return spread.select("ring", "zone_name", "cx", F.explode(rows).alias("cy"), "edge")


def _corners_inside(edges: DataFrame) -> DataFrame:
    """Cells whose south-west corner lies in the ring: along each grid line, those between an odd crossing and the next."""
    e = F.col("edge")
    lines = F.sequence(_cell(F.least(e["y1"], e["y2"])), _cell(F.greatest(e["y1"], e["y2"])))
    crossed = edges.withColumn("cy", F.explode(lines)).withColumn("y", _grid_line(F.col("cy")))
    crossed = crossed.where((e["y1"] > F.col("y")) != (e["y2"] > F.col("y"))).withColumn("x", _place_at(e, F.col("y")))
    along = Window.partitionBy("ring", "cy").orderBy("x")
    spans = crossed.select(
        "ring", "zone_name", "cy", (_cell(F.col("x")) + 1).alias("first"), _cell(F.lead("x").over(along)).alias("last"),
        F.row_number().over(along).alias("n"),
    ).where("n % 2 = 1 and first <= last")
    return spans.select("ring", "zone_name", F.explode(F.sequence("first", "last")).alias("cx"), "cy")


def _slabs(edges: Column, corner: Column, cx: Column, cy: Column) -> Column:
    """A cell's edges by slab, and whether each slab's own south-west corner lies inside."""
    n = F.least(F.lit(MOST_SLABS), F.greatest(F.lit(1), F.ceil(F.size(edges) / EDGES_PER_SLAB))).cast("int")
    x0, y0 = _grid_line(cx), _grid_line(cy)

    def slab(i: Column) -> Column:
        south, north = y0 + i * (ZONE_CELL_DEG / n), y0 + (i + 1) * (ZONE_CELL_DEG / n)

        def below(edge) -> Column:
            height = _height_at(edge, x0)
            return ((edge["x1"] > x0) != (edge["x2"] > x0)) & (height >= y0) & (height < south)

        met = F.aggregate(edges, F.lit(0), lambda k, edge: k + F.when(below(edge), 1).otherwise(0))
        near = F.filter(edges, lambda edge: (F.least(edge["y1"], edge["y2"]) <= north + EDGE_MARGIN_DEG)
                        & (F.greatest(edge["y1"], edge["y2"]) >= south - EDGE_MARGIN_DEG))
        return F.struct(south.alias("south"), ((met + corner.cast("int")) % 2 == 1).alias("corner"), near.alias("edges"))

    return F.transform(F.sequence(F.lit(0), n - 1), slab)


def zone_cells(zones: DataFrame) -> DataFrame:
    """The polygon index: per grid cell the zones that reach into it, with their edges there by slab.

    Takes ``zone_name, ring_lon, ring_lat`` (closed rings; several may share a name).
    """
    edges = ring_edges(zones)
    parts = _edges_by_cell(edges).withColumn("corner", F.lit(False)).unionByName(
        _corners_inside(edges).select("*", F.lit(None).cast("struct<x1:double,y1:double,x2:double,y2:double>").alias("edge"),
                                      F.lit(True).alias("corner")))
    per_ring = parts.groupBy("cx", "cy", "ring", "zone_name").agg(
        F.max("corner").alias("corner"), F.collect_list("edge").alias("edges"))
    per_ring = per_ring.withColumn("slabs", _slabs(F.col("edges"), F.col("corner"), F.col("cx"), F.col("cy")))
    return per_ring.groupBy("cx", "cy").agg(
        F.array_sort(F.collect_list(F.struct("zone_name", "corner", "edges", "slabs"))).alias("_zones"))


def _inside(slab, x: Column, y: Column, x0: Column) -> Column:
    """Whether a zone holds a point of the slab: walk from its corner north, then east, and count the edges met."""

    def met(edge) -> Column:
        north = ((edge["x1"] > x0) != (edge["x2"] > x0)) & _height_at(edge, x0).between(slab["south"], y)
        east = ((edge["y1"] > y) != (edge["y2"] > y)) & _place_at(edge, y).between(x0, x)
        return north.cast("int") + east.cast("int")

    crossings = F.aggregate(slab["edges"], F.lit(0), lambda n, edge: n + met(edge))
    return (crossings + slab["corner"].cast("int")) % 2 == 1


def zone_column(df: DataFrame, lat: str, lon: str, cells: DataFrame, out: str) -> DataFrame:
    """Add the name of the zone containing (lat, lon) as column ``out`` (null when none; the first name if several).

    Each row meets at most one cell row, so no row is duplicated or dropped,
    and the cell table is broadcast after a size check, so the rows are not shuffled.
    """
    placed = df.withColumn("_zcx", _cell(F.col(lon))).withColumn("_zcy", _cell(F.col(lat)))
    index = cells.select(F.col("cx").alias("_zcx"), F.col("cy").alias("_zcy"), F.transform(
        "_zones", lambda z: F.struct(z["zone_name"].alias("zone_name"), z["slabs"].alias("slabs"))).alias("_zones"))
    joined = placed.join(broadcast_if_small(index), ["_zcx", "_zcy"], "left")
    joined = joined.withColumn("_zx0", _grid_line(F.col("_zcx"))).withColumn("_zup", F.col(lat) - _grid_line(F.col("_zcy")))

    def slab_of(zone) -> Column:
        slabs = zone["slabs"]
        place = F.floor(F.col("_zup") / ZONE_CELL_DEG * F.size(slabs)).cast("int")
        return F.struct(zone["zone_name"].alias("zone_name"), F.element_at(
            slabs, F.least(F.greatest(place, F.lit(0)), F.size(slabs) - 1) + 1).alias("slab"))

    holds = F.filter(F.transform("_zones", slab_of), lambda z: _inside(z["slab"], F.col(lon), F.col(lat), F.col("_zx0")))
    return joined.withColumn(out, F.try_element_at(holds, F.lit(1))["zone_name"]).drop("_zcx", "_zcy", "_zones", "_zx0", "_zup")


def pairs_within(left: DataFrame, right: DataFrame, d: float, left_key: str, right_key: str,
                 x: str = "x", y: str = "y") -> DataFrame:
    """All (left_key, right_key, distance) with planar distance <= d, by a 3x3 cell equi-join.

    ``left`` and ``right`` carry columns ``x`` and ``y``.  The right side is
    replicated into the 9 cells around it (a fixed factor), the left side is
    not replicated at all.
    """
    lcell = left.select(
        F.col(left_key).alias("_lk"), F.col(x).alias("_lx"), F.col(y).alias("_ly"),
        F.floor(F.col(x) / d).cast("long").alias("_cx"), F.floor(F.col(y) / d).cast("long").alias("_cy"),
    )
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    rcell = right.select(
        F.col(right_key).alias("_rk"), F.col(x).alias("_rx"), F.col(y).alias("_ry"),
        F.floor(F.col(x) / d).cast("long").alias("bx"), F.floor(F.col(y) / d).cast("long").alias("by"),
    ).select("_rk", "_rx", "_ry", "bx", "by", F.explode(offsets).alias("o")).select(
        "_rk", "_rx", "_ry", (F.col("bx") + F.col("o.dx")).alias("_cx"), (F.col("by") + F.col("o.dy")).alias("_cy"),
    )
    joined = lcell.join(rcell, ["_cx", "_cy"])
    dist = F.sqrt((F.col("_lx") - F.col("_rx")) ** 2 + (F.col("_ly") - F.col("_ry")) ** 2)
    return joined.select(
        F.col("_lk").alias(left_key if left_key != right_key else "left_" + left_key),
        F.col("_rk").alias(right_key if left_key != right_key else "right_" + right_key),
        dist.alias("distance"),
    ).filter(F.col("distance") <= d)

