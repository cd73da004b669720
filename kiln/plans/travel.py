"""Airports and where they lead: flights from the busiest airport, and the nearest city of a gazetteer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.keys import first_per_key
from kiln.plans.flat import cities_rows, flight_table
from kiln.session import ensure_checkpoint_dir

EARTH_KM = 6371.0


# Flights from the hub --------------------------------------------------------

def fewest_steps(edges: DataFrame, starts: DataFrame, group: list[str]) -> DataFrame:
    """The least number of edges from a group's start to every node that can be reached: group, node, steps.

    ``edges`` has source and target, ``starts`` has node.  Each round follows
    the edges of the nodes found last, so an edge is followed once.  The nodes
    of every round are written, so a round never repeats earlier ones.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(*group, "source", "target").distinct().checkpoint()
    reached = latest = starts.select(*group, "node").distinct().withColumn("steps", F.lit(0)).checkpoint()
    steps = 0
    while not latest.isEmpty():
        steps += 1
        onward = latest.select(*group, F.col("node").alias("source")).join(edges, [*group, "source"])
        latest = (onward.select(*group, F.col("target").alias("node")).distinct().join(reached, [*group, "node"], "left_anti")
                  .withColumn("steps", F.lit(steps)).checkpoint())
        reached = reached.unionByName(latest).checkpoint()
    return reached


def fewest_flights_from_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many flights it takes from each network's busiest airport to every other one; NULL if none lead there."""
    airports = flight_table(spark, base_dir, "airports.dat").select("dataset", "airport_id").dropna().distinct()
    routes = flight_table(spark, base_dir, "routes.dat").select("dataset", F.col("source_airport_id").alias("source"), F.col("destination_airport_id").alias("target"))
    counted = routes.groupBy("dataset", "source", "target").agg(F.count("*").alias("n"))
    for end in ("source", "target"):
        counted = counted.join(airports.withColumnRenamed("airport_id", end), ["dataset", end], "left_semi")
    counted = counted.checkpoint()
    hubs = (counted.groupBy("dataset", "source").agg(F.sum("n").alias("n")).groupBy("dataset")
            .agg(F.max_by("source", F.struct("n", -F.col("source"))).alias("hub_id")))
    found = fewest_steps(counted, hubs.withColumnRenamed("hub_id", "node"), ["dataset"])
    return (airports.join(hubs, "dataset", "left").join(found.withColumnRenamed("node", "airport_id"), ["dataset", "airport_id"], "left")
            .select("dataset", "airport_id", "hub_id", F.col("steps").alias("flights")))


# Nearest cities --------------------------------------------------------------

def _on_sphere(latitude: str, longitude: str) -> list[Column]:
    """The point of the unit sphere at a latitude and longitude: x, y and z."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _cells(size: float, reach: int) -> Column:
    """The cubes of an edge length that hold a point (``_x``, ``_y``, ``_z``) or lie within ``reach`` cubes of it."""
    own = [F.floor(F.col(c) / size) for c in ("_x", "_y", "_z")]
    near = range(-reach, reach + 1)
    return F.array(*(F.struct((own[0] + i).alias("i"), (own[1] + j).alias("j"), (own[2] + k).alias("k")) for i in near for j in near for k in near))


def nearest_places(points: DataFrame, places: DataFrame, first_km: float = 25.0) -> DataFrame:
    """The nearest place to each point, however far: points with a ``nearest`` struct (distance_km, id, no_name, name).

    ``points`` and ``places`` have latitude and longitude, ``places`` also id
    and name.  Space is cut into cubes as long as the search distance, so all
    places within it lie in a point's own cube or the 26 around it.  Points
    that find none that near look again at twice the distance.  Of places at
    one spot only the first by id and name is kept, so repeats never meet a
    point.
    """
    ensure_checkpoint_dir(points.sparkSession)
    first = F.struct(F.col("id"), F.col("name").isNull().alias("no_name"), F.col("name"))
    xyz = dict(zip(("_x", "_y", "_z"), _on_sphere("latitude", "longitude")))
    spots = places.dropna(subset=["id", "latitude", "longitude"]).groupBy("latitude", "longitude").agg(F.min(first).alias("place")).withColumns(xyz).checkpoint()
    left = points.dropna(subset=["latitude", "longitude"]).select("latitude", "longitude").distinct().withColumns(xyz).checkpoint()
    half = F.pow(F.sin((F.radians("latitude") - F.radians("_lat")) / 2), 2) + F.cos(F.radians("latitude")) * F.cos(F.radians("_lat")) * F.pow(
        F.sin((F.radians("longitude") - F.radians("_lon")) / 2), 2)
    distance = 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))
    found, size = None, first_km / EARTH_KM
    while not (spots.isEmpty() or left.isEmpty()):
        there = spots.select(F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), "place", F.explode(_cells(size, 0)).alias("cell"))
        pairs = left.withColumn("cell", F.explode(_cells(size, 1))).join(there, "cell")
        best = pairs.groupBy("latitude", "longitude").agg(F.min(F.struct(distance.alias("distance_km"), "place.id", "place.no_name", "place.name")).alias("nearest"))
        # The straight line through the sphere is shorter than the way over it.  From an edge of 2 on, a search sees everything.
        sure = 2 * F.sin(F.col("nearest.distance_km") / (2 * EARTH_KM)) <= size * (1 - 1e-9)
        best = (best if size >= 2.01 else best.filter(sure)).checkpoint()
        found = best if found is None else found.unionByName(best)
        left = left.join(best, ["latitude", "longitude"], "left_anti").checkpoint()
        size *= 2
    if found is None:
        return points.withColumn("nearest", F.lit(None).cast("struct<distance_km:double,id:int,no_name:boolean,name:string>"))
    return points.join(found, ["latitude", "longitude"], "left")


def nearest_city_to_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest gazetteer city of every airport, with its distance over the earth's surface."""
    airports = first_per_key(flight_table(spark, base_dir, "airports.dat").dropna(subset=["airport_id"]), ["dataset", "airport_id"], "line_no")
    airports = airports.select("dataset", "airport_id", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
    cities = cities_rows(spark, base_dir).select(F.col("geonameid").alias("id"), "name", F.col("latitude").cast("double").alias("latitude"), F.col("longitude").cast("double").alias("longitude"))
    return nearest_places(airports, cities).select("dataset", "airport_id", F.col("nearest.id").alias("geonameid"), F.col("nearest.name").alias("city_name"), "nearest.distance_km")
