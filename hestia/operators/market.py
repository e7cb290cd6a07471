"""Market indicators: portfolio and demand figures, city hotspots, prices by
type with their bar index, recent sales and the printable market report.

All averages are exact means rounded half away from zero (see
``hestia.functions.numbers``) and rankings use the rounded figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hestia.functions.numbers import mean_rounded, rounded_mean, scaled_sum
from hestia.functions.text import decimal_text, euros, short_decimal
from hestia.operators.listings import AVAILABLE, ranked


def portfolio_summary(listings: DataFrame) -> DataFrame:
    """total_properties, available_properties (status exactly 'Disponible'),
    average_price and average_surface (NULL surface counts as 0)."""
    return listings.agg(
        F.count(F.lit(1)).alias("total_properties"),
        F.sum(F.when(F.col("status") == AVAILABLE, 1).otherwise(0)).cast("long")
         .alias("available_properties"),
        mean_rounded(F.col("price"), 0).alias("average_price"),
        rounded_mean(scaled_sum(F.coalesce(F.col("surface_m2"), F.lit(0)), 0),
                     F.count(F.lit(1)), 0).alias("average_surface"),
    )


def demand_summary(metrics: DataFrame) -> DataFrame:
    """Average views (0 places), interest (1) and days on market (0) over the
    metrics table alone."""
    return metrics.agg(
        mean_rounded(F.col("monthly_views"), 0).alias("average_views"),
        mean_rounded(F.col("buyer_interest_score"), 1).alias("average_interest"),
        mean_rounded(F.col("estimated_days_on_market"), 0).alias("average_days_on_market"),
    )


HOTSPOT_COLUMNS = ["rank", "city", "property_count", "average_price", "interest_score",
                   "rent_yield", "days_on_market"]


def city_figures(listings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per exact city text: listing count and rounded means, missing metrics as 0.

    Only the three metric columns are joined, so the scan of the metrics
    table is pruned to them.
    """
    met = metrics.select(F.col("property_id").alias("id"), "buyer_interest_score",
                         "estimated_rent_yield", "estimated_days_on_market")
    joined = listings.select("id", "city", "price").join(met, "id", "left")
    n = F.count(F.lit(1))

    def zero(c: str):
        return F.coalesce(F.col(c), F.lit(0))

    return joined.groupBy("city").agg(
        n.alias("property_count"),
        mean_rounded(F.col("price"), 0).alias("average_price"),
        rounded_mean(scaled_sum(zero("buyer_interest_score"), 1), n, 1).alias("interest_score"),
        rounded_mean(scaled_sum(zero("estimated_rent_yield"), 1), n, 1).alias("rent_yield"),
        rounded_mean(scaled_sum(zero("estimated_days_on_market"), 0), n, 0).alias("days_on_market"),
    )


def _hotspot_order():
    return [F.col("interest_score").desc(), F.col("rent_yield").desc(),
            F.col("average_price").asc(), F.col("city").asc()]


def city_market_table(listings: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every city with its figures and hotspot rank.

    The rank is a window over the grouped table, one row per distinct
    city text, not over listings.
    """
    figures = city_figures(listings, metrics)
    return ranked(figures, _hotspot_order(), None).select(*HOTSPOT_COLUMNS)


def city_hotspots(listings: DataFrame, metrics: DataFrame, k: int = 4) -> DataFrame:
    """The first k cities by interest, yield desc, price asc, city."""
    return ranked(city_figures(listings, metrics), _hotspot_order(), k).select(*HOTSPOT_COLUMNS)


def price_by_type(listings: DataFrame) -> DataFrame:
    """Listing count and rounded average price per exact type, dearest first."""
    figures = listings.groupBy("type").agg(
        F.count(F.lit(1)).alias("property_count"),
        mean_rounded(F.col("price"), 0).alias("average_price"))
    out = ranked(figures, [F.col("average_price").desc(), F.col("type")], None)
    return out.select("rank", "type", "property_count", "average_price")


def price_index(by_type: DataFrame) -> DataFrame:
    """Add price_index: 100 * price / max(dearest, 1), rounded half up, at least 8.

    The maximum is a one-row aggregate joined back by broadcast; the input
    has one row per listing type.
    """
    top = by_type.agg(F.greatest(F.max("average_price"), F.lit(1.0)).alias("_m"))
    idx = F.round((F.col("average_price") / F.col("_m")) * F.lit(100.0), 0).cast("long")
    return (by_type.crossJoin(F.broadcast(top))
            .withColumn("price_index", F.greatest(idx, F.lit(8).cast("long"))).drop("_m"))


def price_index_by_type(listings: DataFrame) -> DataFrame:
    """(type, price_index) for every listing type."""
    return price_index(price_by_type(listings)).select("type", "price_index")


SALE_COLUMNS = ["id", "city", "property_type", "sale_price", "surface_m2", "sold_at"]


def recent_sales(sales: DataFrame, k: int = 6) -> DataFrame:
    """The k most recent sales (sold_at desc, then id)."""
    out = ranked(sales, [F.col("sold_at").desc(), F.col("id")], k)
    return out.select("rank", *SALE_COLUMNS)


def top_hotspot(hotspots: DataFrame) -> DataFrame:
    """The rank-1 hotspot with a headline and a French summary sentence."""
    first = hotspots.filter(F.col("rank") == 1)
    headline = F.concat(F.col("city"), F.lit(" · score "),
                        short_decimal(F.col("interest_score")), F.lit("/100"))
    summary = F.concat(F.col("city"), F.lit(" combine "), short_decimal(F.col("days_on_market")),
                       F.lit(" jours moyens, "), short_decimal(F.col("rent_yield")),
                       F.lit("% de rendement estime et un prix moyen de "),
                       euros(F.col("average_price")), F.lit("."))
    return first.select("city", headline.alias("headline"), summary.alias("summary"))


def _printed(c, kind: str):
    # Python-style printing of report figures: integers as such, rounded
    # figures with one decimal kept ('699778.0'), NULL as 'None'.
    text = c.cast("long").cast("string") if kind == "int" else decimal_text(c)
    return F.coalesce(text, F.lit("None"))


def market_report(portfolio: DataFrame, demand: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Numbered (line_no, label, value) lines: seven headline figures, then one
    line per hotspot city in rank order."""
    lines = [
        ("Biens totaux", _printed(F.col("total_properties"), "int")),
        ("Biens disponibles", _printed(F.col("available_properties"), "int")),
        ("Prix moyen", F.concat(_printed(F.col("average_price"), "dec"), F.lit(" EUR"))),
        ("Surface moyenne", F.concat(_printed(F.col("average_surface"), "dec"), F.lit(" m2"))),
        ("Vues moyennes", _printed(F.col("average_views"), "dec")),
        ("Interet acheteur moyen", _printed(F.col("average_interest"), "dec")),
        ("Delai moyen estime",
         F.concat(_printed(F.col("average_days_on_market"), "dec"), F.lit(" jours"))),
    ]
    head = portfolio.crossJoin(demand).select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("line_no"), F.lit(label).alias("label"), value.alias("value"))
        for i, (label, value) in enumerate(lines)])))
    cities = hotspots.select(
        (F.col("rank") + len(lines)).cast("int").alias("line_no"),
        F.col("city").alias("label"),
        F.concat(F.lit("score "), _printed(F.col("interest_score"), "dec"),
                 F.lit(", rendement "), _printed(F.col("rent_yield"), "dec"),
                 F.lit("%, prix moyen "), _printed(F.col("average_price"), "dec"),
                 F.lit(" EUR")).alias("value"))
    return head.unionByName(cities)


# ---- reference SQL (DuckDB) stating the expected results ----------------

def _sql_mean(total: str, n: str, places: int) -> str:
    # Exact mean rounded half away from zero for non-negative integer sums.
    t = f"CAST({total} AS HUGEINT)"
    return (f"CASE WHEN {n} > 0 THEN CAST((2 * {t} + {n}) // (2 * {n}) AS DOUBLE)"
            f" / {10 ** places} END")


PORTFOLIO_SUMMARY_SQL = f"""
SELECT count(*) AS total_properties,
       sum(CASE WHEN status = 'Disponible' THEN 1 ELSE 0 END) AS available_properties,
       {_sql_mean('sum(price)', 'count(price)', 0)} AS average_price,
       {_sql_mean('sum(coalesce(surface_m2, 0))', 'count(*)', 0)} AS average_surface
FROM listings
"""

DEMAND_SUMMARY_SQL = f"""
SELECT {_sql_mean('sum(monthly_views)', 'count(*)', 0)} AS average_views,
       {_sql_mean('sum(round(buyer_interest_score * 10))', 'count(*)', 1)} AS average_interest,
       {_sql_mean('sum(estimated_days_on_market)', 'count(*)', 0)} AS average_days_on_market
FROM listing_metrics
"""

CITY_MARKET_TABLE_SQL = f"""
WITH f AS (
  SELECT l.city, count(*) AS n, sum(l.price) AS sp,
         sum(coalesce(round(m.buyer_interest_score * 10), 0)) AS si,
         sum(coalesce(round(m.estimated_rent_yield * 10), 0)) AS sy,
         sum(coalesce(m.estimated_days_on_market, 0)) AS sd
  FROM listings l LEFT JOIN listing_metrics m ON m.property_id = l.id
  GROUP BY l.city),
g AS (
  SELECT city, n AS property_count, {_sql_mean('sp', 'n', 0)} AS average_price,
         {_sql_mean('si', 'n', 1)} AS interest_score, {_sql_mean('sy', 'n', 1)} AS rent_yield,
         {_sql_mean('sd', 'n', 0)} AS days_on_market
  FROM f)
SELECT CAST(row_number() OVER (ORDER BY interest_score DESC, rent_yield DESC,
                                        average_price ASC, city ASC) AS INTEGER) AS rank,
       city, property_count, average_price, interest_score, rent_yield, days_on_market
FROM g
"""

CITY_HOTSPOTS_SQL = f"SELECT * FROM ({CITY_MARKET_TABLE_SQL}) WHERE rank <= 4"

PRICE_BY_TYPE_SQL = f"""
WITH g AS (SELECT type, count(*) AS property_count,
                  {_sql_mean('sum(price)', 'count(*)', 0)} AS average_price
           FROM listings GROUP BY type)
SELECT CAST(row_number() OVER (ORDER BY average_price DESC, type) AS INTEGER) AS rank,
       type, property_count, average_price
FROM g
"""

PRICE_INDEX_BY_TYPE_SQL = f"""
WITH t AS ({PRICE_BY_TYPE_SQL}), m AS (SELECT greatest(max(average_price), 1) AS m FROM t)
SELECT type, CAST(greatest(8, round(average_price / m * 100)) AS BIGINT) AS price_index
FROM t, m
"""

RECENT_SALES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sold_at DESC, id) AS INTEGER) AS rank,
       id, city, property_type, sale_price, surface_m2, sold_at
FROM sales_history
QUALIFY rank <= 6
"""
