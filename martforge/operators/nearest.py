"""Distances on the sphere, and the nearest of many points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import write_intermediate

EARTH_RADIUS_KM = 6371.0
#: Widths of the grids that are tried in turn, in radii of the sphere: 50 km at first. With the last one, a cell and
#: its neighbours hold the whole sphere.
GRID_WIDTHS = (2 ** -7, 2 ** -5, 2 ** -3, 2 ** -1, 2.0)


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance between two points given in degrees; null if one is."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))  # rounding may exceed 1


def _cell(lat: str, lng: str, width: float) -> list[Column]:
    """The cell of a point in a grid of cubes around the sphere, which has neither poles nor a date line."""
    a, b = F.radians(lat), F.radians(lng)
    return [F.floor(x / width) for x in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]


def nearest(queries: DataFrame, points: DataFrame, query_id: str, point_id: str, k: int) -> DataFrame:
    """The ``k`` nearest ``points`` of each query (all, if there are fewer): the query's id, ``rank`` from 1,
    the point's id and ``distance_km``. Equal distances go to the smaller id.

    Both inputs have distinct ids and ``lat`` and ``lng`` in degrees. A query first meets the points in its own and
    the neighbouring cells of a fine grid. If the k-th of them is no further away than a cell is wide, none outside
    can be nearer. The queries that are left go on to a wider grid, so nearly all meet only points around them. Of
    the points at one place only the ``k`` smallest ids take part.
    """
    at_place = Window.partitionBy("lat", "lng").orderBy(point_id)
    points = write_intermediate(points.select(point_id, F.col("lat").alias("lat_"), F.col("lng").alias("lng_"),
                                              F.row_number().over(at_place).alias("place")).where(F.col("place") <= k).drop("place"), "points")
    left, found = write_intermediate(queries.select(query_id, "lat", "lng"), "queries"), []
    around = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for width in GRID_WIDTHS:
        cells = left.select("*", *[c.alias(f"c{i}") for i, c in enumerate(_cell("lat", "lng", width))])
        for i in range(3):
            cells = cells.withColumn(f"d{i}", F.explode(around)).withColumn(f"c{i}", F.col(f"c{i}") + F.col(f"d{i}")).drop(f"d{i}")
        near = cells.join(points.select("*", *[c.alias(f"c{i}") for i, c in enumerate(_cell("lat_", "lng_", width))]), ["c0", "c1", "c2"])
        near = near.select(query_id, point_id, distance_km(F.col("lat"), F.col("lng"), F.col("lat_"), F.col("lng_")).alias("distance_km"))
        ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy(query_id).orderBy("distance_km", point_id))).where(F.col("rank") <= k)
        if width < GRID_WIDTHS[-1]:
            # a chord is shorter than its arc, so an arc within the width lies within the neighbouring cells
            sure = ranked.where((F.col("rank") == k) & (F.col("distance_km") < width * EARTH_RADIUS_KM * (1 - 1e-9))).select(query_id)
            ranked = ranked.join(sure, query_id, "left_semi")
        found.append(write_intermediate(ranked, "nearest"))
        left = write_intermediate(left.join(found[-1].select(query_id).distinct(), query_id, "left_anti"), "queries")
        if left.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select(query_id, "rank", point_id, "distance_km")
