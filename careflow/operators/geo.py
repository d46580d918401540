"""Distances from requested locations to clinics, and the nearest clinics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careflow.functions.geo import haversine_km


#: Cells are halved so many times; the smallest are 800 m wide.
CELL_LEVELS = 14


def _ranked(pairs: DataFrame, point: list[str]) -> DataFrame:
    """Pairs of (lat, lng) and (clat, clng) with their distance and the clinic's position for the ``point``, nearest first."""
    nearest = Window.partitionBy(*point).orderBy("distance_km", "clinic_id")
    return pairs.select(*point, "clinic_id", haversine_km(F.col("lat"), F.col("lng"), F.col("clat"), F.col("clng")).alias("distance_km")) \
        .withColumn("position", F.row_number().over(nearest).cast("int"))


def _places(clinics: DataFrame) -> DataFrame:
    return clinics.select(F.col("id").alias("clinic_id"), F.col("lat").alias("clat"), F.col("lng").alias("clng"))


def clinic_distances(points: DataFrame, clinics: DataFrame) -> DataFrame:
    """Haversine km from every point (seq, lat, lng) to every clinic, ranked nearest first."""
    return _ranked(points.select("seq", "lat", "lng").join(_places(clinics), F.lit(True)), ["seq"])


def _in_cells(places: DataFrame, lat: str, lng: str) -> DataFrame:
    """Each place once per level, with the numbers x, y and z of its cell there.

    Cells are cubes in the space around the globe, so they know no date line and no poles.
    """
    phi, lam = F.radians(lat), F.radians(lng)
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    levels = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(CELL_LEVELS)))).withColumn("_n", F.pow(F.lit(2), F.col("level")))
    return levels.select(*places.columns, "level", *(
        F.greatest(F.lit(0), F.least(F.floor((value + 1) / 2 * F.col("_n")), F.col("_n") - 1)).cast("int").alias(name) for name, value in axes.items()))


def nearest_clinics(points: DataFrame, clinics: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` nearest clinics of every point (seq, lat, lng); ties go to the lower clinic id.

    The smallest cell around a point that holds ``k`` clinics bounds the distance to the k-th one by its
    diagonal.  Cells twice as wide, the point's own and those around it, then hold all clinics within that
    distance, and only these are measured.  A point far from all clinics gets large cells, and with them more clinics.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cell = ["level", "x", "y", "z"]
    placed = _in_cells(_places(clinics), "clat", "clng")
    full = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= k).select(*cell, F.lit(True).alias("full"))
    spots = points.select("lat", "lng").distinct()
    # With fewer than k clinics no cell is full, and the largest one has them all.
    wide = _in_cells(spots, "lat", "lng").join(full, cell, "left").groupBy("lat", "lng").agg(
        F.greatest(F.coalesce(F.max(F.when(F.col("full"), F.col("level"))), F.lit(0)) - 1, F.lit(0)).alias("search"))
    around = _in_cells(wide, "lat", "lng").filter("level = search")
    for axis in ("x", "y", "z"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    found = _ranked(around.join(placed, cell), ["lat", "lng"]).filter(F.col("position") <= k)
    return points.select("seq", "lat", "lng").join(found, ["lat", "lng"]).select("seq", "clinic_id", "distance_km", "position")


def clinic_distances_sql(k: int | None = None) -> str:
    from careflow.sources.requests import commands_sql
    keep = f"WHERE position <= {k}" if k is not None else ""
    return f"""
WITH {commands_sql('nearby', 'p')},
d AS (
  SELECT p.seq, c.id AS clinic_id,
         2 * 6371.0 * asin(sqrt(least(greatest(
           pow(sin(radians(c.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - p.lng) / 2), 2), 0), 1))) AS distance_km
  FROM p CROSS JOIN clinics c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY seq ORDER BY distance_km, clinic_id) AS INTEGER) AS position FROM d)
SELECT seq, clinic_id, distance_km, position FROM r {keep}
"""
