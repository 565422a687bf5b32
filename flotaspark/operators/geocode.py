"""Reverse geocoding against a table of known addresses.

Each point takes the nearest place (squared degree distance, ties by the
smaller place_id) among places within ``max_deg`` in both latitude and
longitude, else the text 'Lat: {lat}, Lon: {lon}'.

Plan: places and points fall into square cells of side ``max_deg``, and each
point's cell meets its own and the eight neighbouring cells by equality, so no
cross join is formed. Where places lie dense, cells are halved again and again
until each holds few places. After every halving a point cell drops the place
cells that are too far away to hold the nearest place of any of its points, which
leaves it a few near cells at any density. Only then do points meet places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from flotaspark.functions.text import float_text

DEFAULT_MAX_DEG = 0.01
# Cells are halved until none holds more places than this, at most so many times.
CELL_PLACES = 64
MOST_HALVINGS = 20


def _whole(x: Column) -> Column:
    """``x`` rounded down, as a double at any size."""
    return x - F.pmod(x, F.lit(1.0))


def _cell(c: str, size: float, level: int = 0) -> Column:
    """Number of the cell after ``level`` halvings as a double, so that any coordinate has one;
    NULL for NaN and infinity."""
    cell = _whole(F.col(c) / F.lit(size) * F.lit(2.0 ** level))
    return F.when(~F.isnan(cell), cell)


def fallback_address(lat: str = "lat", lon: str = "lon"):
    return F.concat(F.lit("Lat: "), float_text(lat), F.lit(", Lon: "), float_text(lon))


def _with_cells(df: DataFrame, size: float, level: int, x: str, y: str) -> DataFrame:
    return (df.withColumns({x: _cell("lat", size, level), y: _cell("lon", size, level)})
            .where(F.col(x).isNotNull() & F.col(y).isNotNull()))


def _halvings(places: DataFrame, size: float, cell_places: int) -> int:
    """How often to halve cells until none holds more than ``cell_places`` places."""
    level = 0
    while level < MOST_HALVINGS:
        most = (_with_cells(places, size, level, "x", "y").groupBy("x", "y").count()
                .agg(F.max("count")).first()[0] or 0)
        if most <= cell_places:
            break
        # Evenly spread places would quarter with each halving.
        while most > cell_places and level < MOST_HALVINGS:
            level, most = level + 1, most / 4
    return level


def _near_cells(points: DataFrame, places: DataFrame, size: float, levels: int) -> DataFrame:
    """Pairs of a point cell (cx, cy) and a place cell (px, py) that can hold a nearest place."""
    def cells(df: DataFrame, level: int, x: str, y: str) -> DataFrame:
        return _with_cells(df, size, level, x, y).select(x, y).distinct()

    # The 3x3 block of cells around each point cell, as (dx, dy) offsets.
    block = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                      for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    pairs = (cells(points, 0, "cx", "cy").select("cx", "cy", F.explode(block).alias("o"))
             .select("cx", "cy", (F.col("cx") + F.col("o.dx")).alias("px"),
                     (F.col("cy") + F.col("o.dy")).alias("py")))
    for level in range(1, levels + 1):
        def halves(df: DataFrame, x: str, y: str) -> DataFrame:
            return cells(df, level, f"_{x}", f"_{y}").withColumns(
                {x: _whole(F.col(f"_{x}") / 2), y: _whole(F.col(f"_{y}") / 2)})

        pairs = (pairs.join(halves(points, "cx", "cy"), ["cx", "cy"])
                 .join(halves(places, "px", "py"), ["px", "py"])
                 .select(*[F.col(f"_{c}").alias(c) for c in ("cx", "cy", "px", "py")]))
        dx, dy = F.abs(F.col("cx") - F.col("px")), F.abs(F.col("cy") - F.col("py"))
        # Any place of a cell that lies in range as a whole is a bound for the nearest one.
        reach = F.when((dx + 1 < 2 ** level) & (dy + 1 < 2 ** level),
                       (dx + 1) * (dx + 1) + (dy + 1) * (dy + 1))
        gap_x, gap_y = F.greatest(dx - 1, F.lit(0.0)), F.greatest(dy - 1, F.lit(0.0))
        bound = F.min(reach).over(W.partitionBy("cx", "cy"))
        pairs = (pairs.withColumn("bound", bound)
                 .where((F.col("bound").isNull() | (gap_x * gap_x + gap_y * gap_y <= F.col("bound")))
                        & (gap_x <= 2 ** level) & (gap_y <= 2 ** level)).drop("bound"))
    return pairs


def nearest_places(points: DataFrame, direcciones: DataFrame, max_deg: float = DEFAULT_MAX_DEG,
                   cell_places: int = CELL_PLACES) -> DataFrame:
    """Distinct (lat, lon) of ``points`` with the nearest place's place_id and display_name.

    Points with no place in range are absent from the result. How dense the places
    lie is counted when this is called.
    """
    size = float(max_deg)
    places = (direcciones.groupBy("lat", "lon")
              .agg(F.min(F.struct("place_id", "display_name")).alias("p")))
    positions = points.select("lat", "lon").distinct()
    levels = _halvings(direcciones.select("lat", "lon").distinct(), size, cell_places)
    candidates = (_near_cells(positions, direcciones, size, levels)
                  .join(_with_cells(places, size, levels, "px", "py")
                        .select("px", "py", F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon")),
                        ["px", "py"])
                  .select("cx", "cy", "p_lat", "p_lon"))
    dlat = F.col("p_lat") - F.col("lat")
    dlon = F.col("p_lon") - F.col("lon")

    def distances(df: DataFrame) -> DataFrame:
        return (_with_cells(df, size, levels, "cx", "cy").join(candidates, ["cx", "cy"])
                .where((F.abs(dlat) <= F.lit(size)) & (F.abs(dlon) <= F.lit(size)))
                .withColumn("d2", dlat * dlat + dlon * dlon))

    # The smallest number of a group is kept while pairs are made; a smallest struct would
    # need all pairs sorted first. So distances come first, and then the places that have them.
    least = distances(positions).groupBy("lat", "lon").agg(F.min("d2").alias("least"))
    nearest = distances(least).where("d2 = least").select("lat", "lon", "p_lat", "p_lon")
    return (nearest.join(places.select(F.col("lat").alias("p_lat"), F.col("lon").alias("p_lon"), "p"),
                         ["p_lat", "p_lon"])
            .groupBy("lat", "lon").agg(F.min("p").alias("best"))
            .select("lat", "lon", "best.place_id", "best.display_name"))


def reverse_geocode(points: DataFrame, direcciones: DataFrame,
                    max_deg: float = DEFAULT_MAX_DEG, key: str = "id_ruta") -> DataFrame:
    """Per point (``key``, lat, lon): direccion (nearest place or fallback text) and place_id."""
    best = nearest_places(points, direcciones, max_deg)
    # NaN points have no cell, hence no place, and keep the fallback text.
    return (points.select(key, "lat", "lon").join(best, ["lat", "lon"], "left")
            .select(key, F.coalesce("display_name", fallback_address()).alias("direccion"),
                    "place_id"))


REVERSE_GEOCODE_SQL = """
WITH pts AS (SELECT id AS id_ruta, origen_lat AS lat, origen_lon AS lon FROM rutas_programadas
             WHERE origen_lat IS NOT NULL AND origen_lon IS NOT NULL),
cand AS (
  SELECT p.id_ruta, d.place_id, d.display_name,
         row_number() OVER (PARTITION BY p.id_ruta
           ORDER BY (d.lat - p.lat) * (d.lat - p.lat) + (d.lon - p.lon) * (d.lon - p.lon), d.place_id) AS rn
  FROM pts p JOIN direcciones d
    ON abs(d.lat - p.lat) <= 0.01 AND abs(d.lon - p.lon) <= 0.01
  WHERE NOT isnan(p.lat) AND NOT isnan(p.lon))
SELECT p.id_ruta,
       coalesce(c.display_name, 'Lat: ' || p.lat::VARCHAR || ', Lon: ' || p.lon::VARCHAR) AS direccion,
       c.place_id
FROM pts p LEFT JOIN cand c ON c.id_ruta = p.id_ruta AND c.rn = 1
"""
