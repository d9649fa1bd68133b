"""Nearest neighbours on a sphere by joins on cubes of growing size.

Points become unit vectors. Two points closer than a cube's edge lie in the same cube or in neighbouring ones, so a join
on the 27 cubes around each point finds every neighbour up to that distance. Points without one try again with
larger cubes, until one cube holds the sphere. So each point meets only points nearby, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import checkpoint_dir

EARTH_RADIUS_KM = 6371.0
#: First edge on the unit sphere (about 64 km on Earth) and its growth from one round to the next.
FIRST_EDGE = 0.01
GROWTH = 3.0


def has_position(lat: str = "lat", lng: str = "lng") -> Column:
    """Whether both coordinates are present and in range (NaN is not)."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180), F.lit(False))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two positions in degrees, by the haversine formula."""
    h = (
        F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(F.radians(lng_b - lng_a) / 2), 2)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _cube(edge: float) -> list[Column]:
    lat, lng = F.radians("lat"), F.radians("lng")
    return [F.floor(c / F.lit(edge)) for c in (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))]


def nearest_points(points: DataFrame, targets: DataFrame) -> DataFrame:
    """``id``, ``nearest_id`` and ``distance_km`` for each of ``points``; both inputs have id, lat and lng.

    Equal distances go to the least id. Points without a position are left out, and targets without one are never
    chosen; without any target the result is empty.
    """
    checkpoint_dir(points.sparkSession)
    # Targets at one position are as near as each other, so the least id stands for them.
    targets = targets.where(has_position()).groupBy("lat", "lng").agg(F.min("id").alias("id")).checkpoint(eager=True)
    left = points.where(has_position()).select("id", "lat", "lng").checkpoint(eager=True)
    out = None
    edge = FIRST_EDGE
    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    while True:
        x, y, z = _cube(edge)
        homes = targets.select(F.col("id").alias("nearest_id"), F.col("lat").alias("to_lat"), F.col("lng").alias("to_lng"),
                               x.alias("x"), y.alias("y"), z.alias("z"))
        near = left.select("*", x.alias("cx"), y.alias("cy"), z.alias("cz"))
        for axis in "xyz":
            near = near.withColumn("step", F.explode(around)).withColumn(axis, F.col(f"c{axis}") + F.col("step")).drop("step")
        distance = great_circle_km(F.col("lat"), F.col("lng"), F.col("to_lat"), F.col("to_lng"))
        best = near.join(homes, ["x", "y", "z"]).groupBy("id").agg(
            F.min(F.struct(distance.alias("distance_km"), "nearest_id")).alias("best")
        ).select("id", "best.nearest_id", "best.distance_km")
        # Anything nearer than the edge was met, and a chord is shorter than its arc.
        whole = edge > 2
        if not whole:
            best = best.where(2 * F.sin(F.col("distance_km") / (2 * EARTH_RADIUS_KM)) < edge)
        best = best.checkpoint(eager=True)
        out = best if out is None else out.union(best)
        left = left.join(best, "id", "left_anti").checkpoint(eager=True)
        if whole or left.isEmpty():
            return out
        edge *= GROWTH
