"""The nearest sellers of what each area buys.

A search that compares every area with every seller grows with their product. Here places are points on the
unit sphere, sorted into cubes of several widths. The smallest cube around an area that holds enough sellers of a
category tells how far away the last one wanted can be, namely no farther than all those sellers are. Only the few
cubes within that reach are looked at, and only sellers within it are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.expressions import haversine_km
from marketlens.operators.geo import zip_centroids
from marketlens.operators.products import product_features

# Widths of the cubes: the one of level 0 holds the whole sphere, each level halves it; the last is 6 km wide.
WIDEST = 4.0
LEVELS = 12


def _on_sphere(lat: str, lng: str) -> list[Column]:
    """The point as x, y and z between 0 and 2."""
    a, b = F.radians(lat), F.radians(lng)
    return [(F.cos(a) * F.cos(b) + 1).alias("x"), (F.cos(a) * F.sin(b) + 1).alias("y"), (F.sin(a) + 1).alias("z")]


def _index(position: Column, level: Column) -> Column:
    """Number, along one axis, of the cube that holds a position; positions outside count as at the border."""
    inside = F.greatest(F.lit(0.0), F.least(F.lit(2.0), position))
    return F.floor(inside * F.pow(F.lit(2.0), level) / WIDEST)


def _cube(level: Column, i: Column, j: Column, k: Column) -> Column:
    """A level and the numbers of a cube along each axis as one number."""
    cube = level.cast("long")
    for n in (i, j, k):
        cube = cube * (1 << LEVELS) + n
    return cube


def _in_cubes(points: DataFrame) -> DataFrame:
    """Each point once per level, with the cube that holds it."""
    level = F.col("level")
    return (points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
            .withColumn("cube", _cube(level, *(_index(F.col(c), level) for c in "xyz"))))


def _nearest(candidates: DataFrame, within: list[str], count: int) -> DataFrame:
    """The ``count`` nearest sellers of each group, each at its nearest place, with their rank."""
    order = Window.partitionBy(*within).orderBy("distance_km", "seller_id")
    return (candidates.groupBy(*within, "seller_id").agg(F.min("distance_km").alias("distance_km"))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count))


def _within_reach(asked: DataFrame, places: DataFrame, count: int) -> DataFrame:
    """Each area and category with a ``reach`` that holds enough sellers, once per ``cube`` that it touches."""
    # Cubes with enough sellers, each counted at one of its places, and the box in which these are.
    one_place = places.groupBy("category", "seller_id").agg(F.min(F.struct(*"xyz")).alias("at")).select("category", "at.*")
    box = [f(c).alias(f"{f.__name__}_{c}") for c in "xyz" for f in (F.min, F.max)]
    enough = (_in_cubes(one_place).groupBy("category", "level", "cube").agg(F.count(F.lit(1)).alias("n"), *box)
              .where(F.col("n") >= count).drop("n"))

    smallest = (_in_cubes(asked).select("area", "category", "cube").join(enough, ["category", "cube"])
                .groupBy("area", "category")
                .agg(F.max(F.struct("level", *(f"{f}_{c}" for c in "xyz" for f in ("min", "max")))).alias("box")))
    # The sellers wanted are no farther than the farthest corner of the box. Without a box, all sellers count.
    corner = sum((F.pow(F.greatest(F.col(c) - F.col(f"box.min_{c}"), F.col(f"box.max_{c}") - F.col(c)), F.lit(2.0))
                  for c in "xyz"), F.lit(0.0))
    reach = F.coalesce(F.sqrt(corner) * (1 + 1e-6) + 1e-9, F.lit(WIDEST))
    # A cube at least twice as wide as the reach: along each axis, one or two of them hold all that is within it.
    level = F.greatest(F.lit(0), F.least(F.lit(LEVELS), F.floor(F.log2(WIDEST / 2 / F.col("reach"))))).cast("int")
    around = (asked.join(smallest, ["area", "category"], "left").withColumn("reach", reach).drop("box")
              .withColumn("level", level))
    for n, c in zip("ijk", "xyz"):
        ends = (_index(F.col(c) + side * F.col("reach"), F.col("level")) for side in (-1, 1))
        around = around.withColumn(n, F.explode(F.sequence(*ends)))
    return around.withColumn("cube", _cube(*map(F.col, ("level", *"ijk")))).drop("level", *"ijk")


def nearest_offers(areas: DataFrame, offers: DataFrame, count: int = 3) -> DataFrame:
    """The ``count`` nearest sellers of each area and category: (area, category, rank, seller_id, distance_km).

    ``areas`` (area, category, lat, lng) has one row per area and category, ``offers`` (category, seller_id, lat, lng)
    one per place of a seller. A seller counts at its nearest place; equal distances rank by seller_id. Where a
    category has fewer sellers, all of them are returned.
    """
    # Of the sellers at one place, the first ones by id come before all others in any ranking.
    first = Window.partitionBy("category", "lat", "lng").orderBy("seller_id")
    places = (offers.distinct().withColumn("n", F.row_number().over(first)).where(F.col("n") <= count)
              .select("category", "seller_id", "lat", "lng", *_on_sphere("lat", "lng")))
    asked = areas.select("area", "category", "lat", "lng", *_on_sphere("lat", "lng"))
    around = _within_reach(asked, places, count)

    a, p = around.alias("a"), _in_cubes(places).drop("level").alias("p")
    apart = sum(((F.col(f"a.{c}") - F.col(f"p.{c}")) * (F.col(f"a.{c}") - F.col(f"p.{c}")) for c in "xyz"), F.lit(0.0))
    km = haversine_km(F.col("p.lng"), F.col("p.lat"), F.col("a.lng"), F.col("a.lat"))
    # Merged by cube, so that each cube's candidates stand together and only its nearest ones travel on to the area.
    found = (a.join(p.hint("merge"), [F.col(f"a.{c}") == F.col(f"p.{c}") for c in ("category", "cube")])
             .where(apart <= F.col("a.reach") * F.col("a.reach"))
             .select("a.area", "a.category", "a.cube", "p.seller_id", km.alias("distance_km")))
    of_cubes = _nearest(found, ["area", "category", "cube"], count).repartition("area", "category")
    return _nearest(of_cubes, ["area", "category"], count).select("area", "category", "rank", "seller_id", "distance_km")


def nearest_category_sellers(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                             products: DataFrame, translation: DataFrame, geolocation: DataFrame) -> DataFrame:
    """The three nearest sellers of each category that an area's customers buy.

    An area is a customer zip prefix; a seller offers the categories it has sold. ``shipped_km`` is the mean distance
    over which the area's items of the category came, so the two distances show what a nearer seller would save.
    Areas without a known place get no rows.
    """
    centroids = (zip_centroids(geolocation).toDF("zip", "lat", "lng")
                 .where("lat IS NOT NULL AND lng IS NOT NULL"))
    category = product_features(products, translation).select("product_id", "category")
    seller_places = (sellers.where("seller_id IS NOT NULL").groupBy("seller_id", F.col("seller_zip_code_prefix").alias("zip"))
                     .agg(F.count(F.lit(1)).alias("listed")).join(centroids, "zip").drop("zip"))
    offers = (items.where("seller_id IS NOT NULL").select("product_id", "seller_id").distinct()
              .join(category, "product_id").select("category", "seller_id").distinct()
              .join(seller_places.drop("listed"), "seller_id"))

    area_of = (orders.select("order_id", "customer_id")
               .join(customers.select("customer_id", F.col("customer_zip_code_prefix").alias("area")), "customer_id")
               .select("order_id", "area"))
    # Checkpointed, in the shared checkpoint folder, since both the areas and their shipping distances are read from it.
    bought = (items.select("order_id", "product_id", "seller_id").join(category, "product_id").join(area_of, "order_id")
              .groupBy("area", "category", "seller_id").agg(F.count(F.lit(1)).alias("units"))
              .join(centroids.withColumnRenamed("zip", "area"), "area").checkpoint())
    km = haversine_km(F.col("seller_lng"), F.col("seller_lat"), F.col("lng"), F.col("lat"))
    rows = F.col("units") * F.col("listed")
    shipped = (bought.join(seller_places.withColumnsRenamed({"lat": "seller_lat", "lng": "seller_lng"}), "seller_id")
               .groupBy("area", "category").agg((F.sum(km * rows) / F.sum(rows)).alias("shipped_km")))
    nearest = nearest_offers(bought.select("area", "category", "lat", "lng").distinct(), offers)
    return (nearest.join(shipped, ["area", "category"], "left")
            .select(F.col("area").alias("customer_zip_code_prefix"), "category", "rank", "seller_id", "distance_km",
                    "shipped_km"))
