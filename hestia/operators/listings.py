"""Listing enrichment, search criteria and the ranked catalogue page.

The catalogue ranks listings by availability, then buyer interest, then
price, then id. Ranked outputs carry an explicit ``rank`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTING_COLUMNS = ["id", "reference", "title", "type", "city", "postal_code", "price",
                   "surface_m2", "rooms", "status", "description", "energy_class"]
METRIC_COLUMNS = ["monthly_views", "buyer_interest_score", "estimated_days_on_market",
                  "estimated_rent_yield", "district_score"]
ENRICHED_COLUMNS = LISTING_COLUMNS + ["agency_name", "region", "primary_media_url"] + METRIC_COLUMNS

# Listing statuses in catalogue order; any other status ranks after them.
STATUS_ORDER = ("Disponible", "Sous offre")
AVAILABLE = "Disponible"
UNDER_OFFER = "Sous offre"
PAGE_SIZE = 24


def primary_media(media: DataFrame) -> DataFrame:
    """(property_id, primary_media_url): the lowest-id primary image per listing."""
    return (media.filter(F.col("is_primary") == 1)
            .groupBy("property_id")
            .agg(F.min_by("url", "id").alias("primary_media_url")))


def enrich_listings(listings: DataFrame, agencies: DataFrame, media: DataFrame,
                    metrics: DataFrame) -> DataFrame:
    """One row per listing with agency name and region, primary image url
    ('' if none) and the five demand metrics (0 when the listing has none).

    Three left joins: the listing count is kept, and so is the ``rank`` of
    listings that were ranked before.
    """
    rank = [c for c in listings.columns if c == "rank"]
    lst = listings.select(*rank, *LISTING_COLUMNS, F.col("agency_id").alias("_agency_id"))
    ag = agencies.select(F.col("id").alias("_agency_id"),
                         F.col("name").alias("agency_name"), "region")
    img = primary_media(media).withColumnRenamed("property_id", "id")
    met = metrics.select(F.col("property_id").alias("id"), *METRIC_COLUMNS)
    out = (lst.join(img, "id", "left")
              .join(met, "id", "left")
              .join(ag, "_agency_id", "left"))
    fills = {"primary_media_url": F.lit(""), "monthly_views": F.lit(0).cast("long"),
             "buyer_interest_score": F.lit(0.0), "estimated_days_on_market": F.lit(0).cast("long"),
             "estimated_rent_yield": F.lit(0.0), "district_score": F.lit(0.0)}
    return out.select(*[F.coalesce(F.col(c), fills[c]).alias(c) if c in fills else F.col(c)
                        for c in rank + ENRICHED_COLUMNS])


def _text_criterion(value: str | None) -> str | None:
    if value is None:
        return None
    v = value.strip()
    return v or None


def listing_predicate(id: int | None = None, city: str | None = None,
                      type: str | None = None, max_price: int | None = None,
                      status: str | None = None) -> Column:
    """AND of the present criteria over enriched listing columns.

    city is a literal substring of the listing city, type and status are
    equalities, all compared after Unicode lower-casing of both sides; the
    listing's own value is not trimmed. max_price = 0 is a real bound.
    """
    cond = F.lit(True)
    if id is not None:
        cond = cond & (F.col("id") == F.lit(id).cast("long"))
    city, type, status = map(_text_criterion, (city, type, status))
    if city is not None:
        cond = cond & F.lower(F.col("city")).contains(F.lower(F.lit(city)))
    if type is not None:
        cond = cond & (F.lower(F.col("type")) == F.lower(F.lit(type)))
    if status is not None:
        cond = cond & (F.lower(F.col("status")) == F.lower(F.lit(status)))
    if max_price is not None:
        cond = cond & (F.col("price") <= F.lit(max_price).cast("long"))
    return cond


def filter_listings(enriched: DataFrame, **criteria) -> DataFrame:
    """Enriched listings matching the optional criteria, unordered."""
    return enriched.filter(listing_predicate(**criteria))


def listing_by_id(enriched: DataFrame, id: int) -> DataFrame:
    """The enriched row of one listing, or no row."""
    return enriched.filter(F.col("id") == F.lit(id).cast("long"))


def status_rank(status: Column) -> Column:
    """0 for available, 1 for under offer, 2 for anything else (exact text)."""
    rank = F.lit(len(STATUS_ORDER))
    for i, s in reversed(list(enumerate(STATUS_ORDER))):
        rank = F.when(status == s, F.lit(i)).otherwise(rank)
    return rank


def catalogue_order() -> list[Column]:
    """The catalogue sort: status rank, interest desc, price desc, id."""
    return [status_rank(F.col("status")), F.col("buyer_interest_score").desc(),
            F.col("price").desc(), F.col("id")]


def ranked(df: DataFrame, order: list[Column], limit: int | None,
           partition: list[str] | None = None) -> DataFrame:
    """Add ``rank`` (from 1) in the given order, keeping the first ``limit`` rows.

    Without a partition this is a global top-k (a TakeOrderedAndProject
    followed by a window over at most ``limit`` rows); with one it is a
    per-group top-k that Spark limits on the map side before the shuffle.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        out = df.withColumn("rank", F.row_number().over(w))
        return out.filter(F.col("rank") <= limit) if limit is not None else out
    top = df.orderBy(*order)
    if limit is not None:
        top = top.limit(limit)
    # The window sees at most `limit` rows, so its single partition is harmless.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def search_listings(enriched: DataFrame, limit: int = PAGE_SIZE, **criteria) -> DataFrame:
    """The catalogue page: matching listings in catalogue order, first ``limit``."""
    page = ranked(filter_listings(enriched, **criteria), catalogue_order(), limit)
    return page.select("rank", *ENRICHED_COLUMNS)


def page_rows(listings: DataFrame, metrics: DataFrame, limit: int = PAGE_SIZE, **criteria) -> DataFrame:
    """The ranked rows of a catalogue page with their interest score, without any labels."""
    score = metrics.select(F.col("property_id").alias("id"), "buyer_interest_score")
    scored = (filter_listings(listings, **criteria).join(score, "id", "left")
              .fillna(0.0, ["buyer_interest_score"]))
    return ranked(scored, catalogue_order(), limit)


def catalogue_page(listings: DataFrame, agencies: DataFrame, media: DataFrame, metrics: DataFrame,
                   limit: int = PAGE_SIZE, **criteria) -> DataFrame:
    """The rows of ``search_listings``, ranked before they are enriched.

    Only the interest score is joined to every matching listing; agencies,
    images and the other metrics are looked up for the page alone.
    """
    page = page_rows(listings, metrics, limit, **criteria)
    images = media.join(page.select(F.col("id").alias("property_id")), "property_id", "left_semi")
    return enrich_listings(page, agencies, images, metrics)


def recommended_listings(page: DataFrame, k: int = 4) -> DataFrame:
    """The first k available rows of a catalogue page, renumbered in page order."""
    avail = page.filter(F.col("status") == AVAILABLE)
    out = ranked(avail.withColumnRenamed("rank", "page_rank"), [F.col("page_rank")], k)
    return out.select("rank", "id", "title", "city", "price", "buyer_interest_score")


def priority_listings(page: DataFrame, k: int = 4) -> DataFrame:
    """Available rows of a catalogue page by interest desc, ties in page order."""
    avail = page.filter(F.col("status") == AVAILABLE).withColumnRenamed("rank", "page_rank")
    out = ranked(avail, [F.col("buyer_interest_score").desc(), F.col("page_rank")], k)
    return out.select("rank", "id", "buyer_interest_score")


# ---- reference SQL (DuckDB) stating the expected results ----------------

ENRICH_LISTINGS_SQL = """
SELECT l.id, l.reference, l.title, l.type, l.city, l.postal_code, l.price, l.surface_m2, l.rooms,
       l.status, l.description, l.energy_class, a.name AS agency_name, a.region,
       coalesce(p.url, '') AS primary_media_url,
       coalesce(m.monthly_views, 0) AS monthly_views,
       coalesce(m.buyer_interest_score, 0) AS buyer_interest_score,
       coalesce(m.estimated_days_on_market, 0) AS estimated_days_on_market,
       coalesce(m.estimated_rent_yield, 0) AS estimated_rent_yield,
       coalesce(m.district_score, 0) AS district_score
FROM listings l
LEFT JOIN agencies a ON a.id = l.agency_id
LEFT JOIN (SELECT property_id, arg_min(url, id) AS url FROM listing_media
           WHERE is_primary = 1 GROUP BY property_id) p ON p.property_id = l.id
LEFT JOIN listing_metrics m ON m.property_id = l.id
"""

FILTER_LISTINGS_SQL = f"""
SELECT * FROM ({ENRICH_LISTINGS_SQL}) e
WHERE lower(e.type) = lower('maison') AND e.price <= 650000
"""

SEARCH_LISTINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY CASE status WHEN 'Disponible' THEN 0
                                                    WHEN 'Sous offre' THEN 1 ELSE 2 END,
                                        buyer_interest_score DESC, price DESC, id) AS INTEGER)
         AS rank, *
FROM ({ENRICH_LISTINGS_SQL})
QUALIFY rank <= 24
"""

LISTING_BY_ID_SQL = f"SELECT * FROM ({ENRICH_LISTINGS_SQL}) WHERE id = 1"

RECOMMENDED_LISTINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS rank, id, title, city, price,
       buyer_interest_score
FROM ({SEARCH_LISTINGS_SQL}) WHERE status = 'Disponible'
QUALIFY row_number() OVER (ORDER BY rank) <= 4
"""

PRIORITY_LISTINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY buyer_interest_score DESC, rank) AS INTEGER) AS rank,
       id, buyer_interest_score
FROM ({SEARCH_LISTINGS_SQL}) WHERE status = 'Disponible'
QUALIFY row_number() OVER (ORDER BY buyer_interest_score DESC, rank) <= 4
"""
