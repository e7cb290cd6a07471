"""Prices per square metre of closed sales, and what they say about listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hestia.functions.text import utrim
from hestia.operators.medians import group_medians
from hestia.sources.storage import checkpointed

# Comparable surfaces, as hundredths of the listing's surface.
FROM, TO = 80, 120
# Each size class is this much wider than the one below it.
CLASS_RATIO = 1.25
# Price classes are about 1% wide; prices of zero or less share the lowest one.
PRICE_STEPS, LOWEST = 100, -100_000


def distinct_sales(sales: DataFrame) -> DataFrame:
    """Sales without those that repeat the city, type, date and price of one with a lower id."""
    key = ["city", "property_type", "sold_at", "sale_price"]
    return sales.groupBy(*key).agg(F.min_by("surface_m2", "id").alias("surface_m2"))


def sales_price_per_m2_by_city(sales: DataFrame) -> DataFrame:
    """Number, average and exact median of the prices per square metre per city and year."""
    priced = (distinct_sales(sales).where("surface_m2 > 0")
              .select("city", F.year("sold_at").alias("year"), (F.col("sale_price") / F.col("surface_m2")).alias("price_per_m2")))
    means = priced.groupBy("city", "year").agg(F.count("*").alias("sale_count"), F.avg("price_per_m2").alias("average_price_per_m2")).alias("m")
    medians = group_medians(priced, ["city", "year"], "price_per_m2").alias("d")
    same = F.col("m.city").eqNullSafe(F.col("d.city")) & F.col("m.year").eqNullSafe(F.col("d.year"))
    return means.join(medians, same).select("m.*", F.col("median").alias("median_price_per_m2"))


def _size_class(surface: Column) -> Column:
    return F.floor(F.log(surface.cast("double")) / F.log(F.lit(CLASS_RATIO))).cast("int")


def _key(text: str) -> Column:
    return F.lower(utrim(F.col(text)))


def _middle_prices(sold: DataFrame, wanted: DataFrame) -> DataFrame:
    """`count` and exact `median` of the comparable sales' prices per city, type and surface.

    Pairs of a surface and a sale are many more than the sales, so they are only counted by
    price class where they arise. Those in the class that holds the middle are then sorted.
    """
    near = (F.col("surface_m2") * 100 >= F.col("surface") * FROM) & (F.col("surface_m2") * 100 <= F.col("surface") * TO)
    group = ["city", "type", "size", "surface"]
    classes = (sold.join(wanted.hint("merge"), ["city", "type", "size"]).where(near).groupBy(*group, "class").agg(
        F.count("*").alias("held"), F.min("price_per_m2").alias("low"), F.max("price_per_m2").alias("high")))
    whole = Window.partitionBy(*group)
    # first, last: ranks of the two middle prices, from 0. Where they lie in two classes, they are the end of one and the start of the other.
    middle = (classes.withColumn("count", F.sum("held").over(whole))
              .withColumn("before", F.sum("held").over(whole.orderBy("class")) - F.col("held"))
              .withColumn("first", F.expr("(count - 1) div 2")).withColumn("last", F.expr("count div 2"))
              .where("first < before + held and last >= before")
              .groupBy(*group, "count", "first", "last").agg(
                  F.count("*").alias("classes"), F.min("class").alias("class"), F.min("before").alias("before"),
                  F.min("low").alias("low"), F.max("high").alias("high"), F.min("high").alias("end"), F.max("low").alias("start")))
    middle = checkpointed(middle)
    mean = lambda a, b: (F.col(a) / 2 + F.col(b) / 2).alias("median")
    key = ["city", "type", "surface", "count"]
    apart = middle.where("classes = 2").select(*key, mean("end", "start"))
    equal = middle.where("classes = 1 and low = high").select(*key, mean("low", "high"))
    mixed = middle.where("classes = 1 and low < high").select(*group, "class", "count", "first", "last", "before")
    rank = F.row_number().over(Window.partitionBy(*group, "class").orderBy("price_per_m2")) - 1 + F.col("before")
    ranked = (sold.join(mixed.hint("merge"), ["city", "type", "size", "class"]).where(near).withColumn("rank", rank)
              .where("rank in (first, last)").groupBy(*group, "class", "count").agg(F.min("price_per_m2").alias("low"), F.max("price_per_m2").alias("high")))
    return ranked.select(*key, mean("low", "high")).unionByName(apart).unionByName(equal)


def estimate_listing_values(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Every listing's value from closed sales of the same city and type and a similar surface.

    Returns id, comparable_count, estimated_price (the median price per square metre of
    the comparable sales times the surface) and price_ratio (asked over estimated price).

    Listings with the same city, type and surface share their comparables, so these are
    looked up once for each such combination. Each sale goes to the few size classes that
    hold listings of a similar surface, and meets them there.
    """
    listed = listings.select("id", "price", F.when(F.col("surface_m2") > 0, F.col("surface_m2")).alias("surface"),
                             _key("city").alias("city"), _key("type").alias("type"))
    wanted = listed.where("surface is not null").select("city", "type", "surface").distinct().withColumn("size", _size_class(F.col("surface")))
    price = F.col("sale_price") / F.col("surface_m2")
    # A little wider than the limits, so that rounding loses no class.
    low, high = _size_class(F.col("surface_m2") * (99.99 / TO)), _size_class(F.col("surface_m2") * (100.01 / FROM))
    sold = (distinct_sales(sales).where("surface_m2 > 0 and sale_price is not null")
            .select(_key("city").alias("city"), _key("property_type").alias("type"), "surface_m2", price.alias("price_per_m2"),
                    F.when(price > 0, F.floor(F.log(price) * PRICE_STEPS)).otherwise(LOWEST).cast("int").alias("class"),
                    F.explode(F.sequence(low, high)).alias("size")))
    found = _middle_prices(sold, wanted)
    estimate = F.col("median") * F.col("surface")
    return listed.join(found, ["city", "type", "surface"], "left").select(
        "id", F.coalesce("count", F.lit(0)).cast("long").alias("comparable_count"), estimate.alias("estimated_price"),
        F.when(estimate != 0, F.col("price") / estimate).alias("price_ratio"))


# ---- reference SQL (DuckDB) stating the expected results ----------------

_SALES = """SELECT * FROM sales_history
QUALIFY row_number() OVER (PARTITION BY city, property_type, sold_at, sale_price ORDER BY id) = 1"""

SALES_PRICE_PER_M2_BY_CITY_SQL = f"""
SELECT city, CAST(year(sold_at) AS INTEGER) AS year, count(*) AS sale_count,
       avg(sale_price / surface_m2) AS average_price_per_m2, median(sale_price / surface_m2) AS median_price_per_m2
FROM ({_SALES}) WHERE surface_m2 > 0 GROUP BY 1, 2
"""

_TRIMMED = r"lower(regexp_replace({}, '^[\s\x{{a0}}\x{{2000}}-\x{{200a}}\x{{202f}}\x{{3000}}]+|[\s\x{{a0}}\x{{2000}}-\x{{200a}}\x{{202f}}\x{{3000}}]+$', '', 'g'))"

ESTIMATE_LISTING_VALUES_SQL = f"""
SELECT id, count(ppm) AS comparable_count, median(ppm) * any_value(surface_m2) AS estimated_price,
       any_value(price) / nullif(median(ppm) * any_value(surface_m2), 0) AS price_ratio
FROM (SELECT l.id, l.price, l.surface_m2, s.sale_price / s.surface_m2 AS ppm
      FROM listings l LEFT JOIN ({_SALES}) s
        ON {_TRIMMED.format('s.city')} = {_TRIMMED.format('l.city')} AND {_TRIMMED.format('s.property_type')} = {_TRIMMED.format('l.type')}
       AND s.surface_m2 > 0 AND l.surface_m2 > 0 AND s.surface_m2 * 100 BETWEEN l.surface_m2 * 80 AND l.surface_m2 * 120)
GROUP BY id
"""
