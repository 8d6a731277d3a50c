"""City readings beside those of the cities around them, to find faulty values."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermograph.plans.anomalies import PLACE, degrees, monthly_anomalies, places_with_normals
from thermograph.plans.cleaning import written_once
from thermograph.sources.tables import RawTables

EARTH_KM = 6371.0
POINT = ["lat", "lon"]
# The search starts with this share of the greatest distance and doubles it for places that find too few.
FIRST_RADIUS = 1 / 16
# Places are judged together by map cells of this size. A cell with more than so many places is cut along smaller squares.
AREA_DEGREES, SQUARE_DEGREES = 20, 4
PLACES_TOGETHER = 300


def on_sphere(places: DataFrame) -> DataFrame:
    """Adds the point's place in space, ``x``, ``y`` and ``z`` in km from the earth's centre, to ``lat`` and ``lon``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns(
        {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}
    )


def nearest_places(places: DataFrame, neighbours: int, most_km: float) -> DataFrame:
    """For each place its ``neighbours`` nearest other ones up to ``most_km`` away, as ``near`` (a struct of :data:`PLACE`).

    ``places`` has :data:`PLACE`, ``lat`` and ``lon``. Among equally near places (to the millimetre) the first by name count.

    Space is cut into cubes as wide as the search radius, so all places within the radius lie in a cube or
    those around it, also across the date line and the poles. Places at one point share one search, and
    a point offers no more of its places than anyone can need. The radius grows only for points that found too few.
    """
    name = F.struct(*PLACE)
    first = F.row_number().over(Window.partitionBy(*POINT).orderBy(*PLACE))
    offered = places.withColumn("n", first).where(F.col("n") <= neighbours + 1)
    offered = written_once(on_sphere(offered).select(name.alias("near"), F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz")), "offered_places")
    open_points, found, radius = written_once(on_sphere(places.select(*POINT).distinct()), "points"), [], most_km * FIRST_RADIUS
    cube = lambda axis: F.floor(F.col(axis) / radius)
    while True:
        around = [F.explode(F.sequence(cube(axis) - 1, cube(axis) + 1)).alias(f"c{axis}") for axis in "xyz"]
        searching = reduce(lambda df, column: df.select("*", column), around, open_points)
        cells = offered.select("*", *[cube(f"n{axis}").alias(f"c{axis}") for axis in "xyz"])
        chord = F.sqrt(sum(((F.col(a) - F.col(f"n{a}")) ** 2 for a in "xyz"), F.lit(0.0)))
        apart = F.round(2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0))), 6)
        nearest = Window.partitionBy(*POINT).orderBy("km", "near")
        within = (
            searching.join(cells, ["cx", "cy", "cz"])
            .select(*POINT, "near", apart.alias("km"))
            .where(F.col("km") <= radius)
            .withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= neighbours + 1)
        )
        within = written_once(within, "near_places")
        if radius >= most_km:
            found.append(within)
            break
        full = within.where(F.col("rank") == neighbours + 1).select(*POINT)  # one of them may be the place itself
        found.append(within.join(full, POINT, "left_semi"))
        open_points = written_once(open_points.join(full, POINT, "left_anti"), "points")
        radius = min(2 * radius, most_km)
    others = places.join(reduce(DataFrame.unionByName, found), POINT).where(name != F.col("near"))
    place = F.row_number().over(Window.partitionBy(*PLACE).orderBy("rank"))
    return others.withColumn("place", place).where(F.col("place") <= neighbours).select(*PLACE, "near")


def areas(places: DataFrame, near: DataFrame) -> DataFrame:
    """Places that lie together: per place its ``area``, its ``id`` and the ids of its neighbours, ``around``.

    An area is part of a map cell and holds :data:`PLACES_TOGETHER` places at most. (Cells are told apart by a hash. Two
    with the same one would be handled together, which changes no result.)
    """
    cell, square = ([F.floor(F.col(c) / size) for c in POINT] for size in (AREA_DEGREES, SQUARE_DEGREES))
    part = F.floor((F.row_number().over(Window.partitionBy(*cell).orderBy(*square, *POINT, *PLACE)) - 1) / PLACES_TOGETHER)
    home = places.select(*PLACE, "id", F.xxhash64(*cell, part).alias("area"))
    others = places.select(F.struct(*PLACE).alias("near"), F.col("id").alias("near_id"))
    around = near.join(others, "near").groupBy(*PLACE).agg(F.collect_list("near_id").alias("around"))
    return home.join(around, PLACE)


def far_months(readings: pd.DataFrame, places: pd.DataFrame, least: int, degrees_apart: float) -> pd.DataFrame:
    """The months of one area's ``places`` that are too far from the median of their neighbours.

    ``readings`` holds the anomalies of the area's places and of all their neighbours, by ``id`` and ``day``.
    """
    ids, row = np.unique(readings["id"], return_inverse=True)
    days, column = np.unique(readings["day"], return_inverse=True)
    values, known = np.full((len(ids), len(days)), np.nan), np.zeros((len(ids), len(days)), bool)
    values[row, column], known[row, column] = readings["anomaly"], True
    found = []
    for place in places.itertuples(index=False):
        around = np.searchsorted(ids, place.around)
        count, ordered = known[around].sum(axis=0), np.sort(values[around], axis=0)  # unknown ones come last
        lower, upper = (np.take_along_axis(ordered, np.maximum(at, 0)[None], 0)[0] for at in ((count - 1) // 2, np.minimum(count // 2, len(around) - 1)))
        median, own = np.where(count % 2 == 1, lower, 0.5 * lower + 0.5 * upper), np.searchsorted(ids, place.id)
        far = np.flatnonzero(known[own] & (count >= least) & ~(np.abs(values[own] - median) <= degrees_apart))
        names = {c: getattr(place, c) for c in PLACE}
        found.append(pd.DataFrame({"day": days[far], **names, "anomaly": values[own][far], "neighbours": count[far], "nearby_anomaly": median[far]}))
    return pd.concat(found) if found else pd.DataFrame(columns=["day", *PLACE, "anomaly", "neighbours", "nearby_anomaly"])


def far_from_neighbours(
    anomalies: DataFrame, places: DataFrame, neighbours: int = 10, most_km: float = 1000, least: int = 3, degrees_apart: float = 3
) -> DataFrame:
    """Months in which a place's anomaly is more than ``degrees_apart`` from the median of its neighbours'.

    A month counts where at least ``least`` neighbours have an anomaly. ``places`` are those with any anomaly.

    Places that lie together have most neighbours in common. So a place's anomalies go once to each area that needs
    them, not to every neighbour.
    """
    located = places.select(*PLACE, degrees("Latitude", "NS", 90).alias("lat"), degrees("Longitude", "EW", 180).alias("lon"))
    located = written_once(located.where("lat IS NOT NULL AND lon IS NOT NULL").withColumn("id", F.monotonically_increasing_id()), "located_places")
    near = nearest_places(located.drop("id"), neighbours, most_km)
    judged = written_once(areas(located, near), "areas")
    needed = judged.select("area", F.explode(F.concat(F.array("id"), "around")).alias("id")).distinct()
    needed = needed.groupBy("id").agg(F.collect_list("area").alias("areas")).join(located.select("id", *PLACE), "id")
    # The anomalies lie by place already, so they stay where they are until they go to their areas.
    readings = anomalies.where(F.col("anomaly").isNotNull()).join(needed, PLACE)
    readings = readings.select(F.explode("areas").alias("area"), "id", F.unix_date("dt").alias("day"), "anomaly")

    def far(readings: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        return far_months(readings, places, least, degrees_apart)

    fields = f"day int, {', '.join(f'{c} string' for c in PLACE)}, anomaly double, neighbours bigint, nearby_anomaly double"
    found = readings.groupBy("area").cogroup(judged.groupBy("area")).applyInPandas(far, fields)
    return found.select(F.date_from_unix_date("day").alias("dt"), *PLACE, "anomaly", "neighbours", "nearby_anomaly")


def nearby_city_check(spark: SparkSession, folder: str) -> DataFrame:
    """City readings that disagree with those of nearby cities in the same month."""
    city_temps = RawTables(spark, folder).city_temps
    return far_from_neighbours(monthly_anomalies(city_temps), places_with_normals(city_temps))
