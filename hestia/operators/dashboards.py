"""Role spaces and public pages assembled from the other operators.

Each builder takes already computed frames (the lead page, the catalogue
page, one-row summaries) and returns one row per client or a single row.
Nested lists are collected only from frames of bounded size (a page, a
per-client top-k), never from a whole table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hestia.operators.leads import HOT_STATUSES
from hestia.operators.listings import UNDER_OFFER
from hestia.operators.market import HOTSPOT_COLUMNS, SALE_COLUMNS
from hestia.operators.network import NETWORK_COLUMNS


def _ordered(rank: str, value: str) -> Column:
    """Aggregate: the values of a group in rank order."""
    return F.transform(F.array_sort(F.collect_list(F.struct(F.col(rank), F.col(value)))),
                       lambda s: s[value])


def _rows(frame: DataFrame, columns: list[str], out: str) -> DataFrame:
    """One row: the columns of a ranked frame of bounded size, as a list in rank order."""
    return frame.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", *columns))),
                                 lambda s: F.struct(*[s[c].alias(c) for c in columns])).alias(out))


def _top_city(hotspots: DataFrame) -> DataFrame:
    return hotspots.agg(F.max(F.when(F.col("rank") == 1, F.col("city"))).alias("top_city"))


def _clients(users_with_role: DataFrame) -> DataFrame:
    return users_with_role.filter(F.col("login_role") == "Client").select("user_id", "email")


def client_kpis(users_with_role: DataFrame, per_client: DataFrame, history: DataFrame,
                hotspots: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Per client: leads followed (at most 12), listings viewed (at most 6),
    top city and average portfolio price."""
    reqs = per_client.groupBy("email_key").agg(F.count(F.lit(1)).alias("request_count"))
    seen = history.groupBy(F.col("owner").alias("email")).agg(
        F.count(F.lit(1)).alias("viewed_count"))
    one = _top_city(hotspots).crossJoin(portfolio.select("average_price"))
    return (_clients(users_with_role)
            .join(reqs, F.lower(F.col("email")) == F.col("email_key"), "left")
            .join(seen, "email", "left")
            .crossJoin(F.broadcast(one))
            .select("user_id", F.coalesce("request_count", F.lit(0)).alias("request_count"),
                    F.coalesce("viewed_count", F.lit(0)).alias("viewed_count"), "top_city",
                    "average_price"))


def client_dashboard(kpis: DataFrame, users_with_role: DataFrame, per_client: DataFrame,
                     listings_for_user: DataFrame) -> DataFrame:
    """Client kpis plus the ids of its latest leads and of its viewed or
    recommended listings with their source."""
    reqs = per_client.groupBy("email_key").agg(_ordered("rank", "id").alias("request_ids"))
    picks = listings_for_user.groupBy("user_id").agg(
        _ordered("rank", "property_id").alias("listing_ids"),
        F.min("source").alias("listing_source"))
    base = _clients(users_with_role).join(kpis, "user_id")
    return (base.join(reqs, F.lower(F.col("email")) == F.col("email_key"), "left")
            .join(picks, "user_id", "left")
            .select("user_id", "request_count", "viewed_count", "top_city", "average_price",
                    F.coalesce("request_ids", F.array().cast("array<long>")).alias("request_ids"),
                    F.coalesce("listing_ids", F.array().cast("array<long>")).alias("listing_ids"),
                    "listing_source"))


def agent_kpis(page: DataFrame, portfolio: DataFrame, hotspots: DataFrame,
               demand: DataFrame) -> DataFrame:
    """Hot leads on the page (before any fallback), available listings, top
    city and average days on market."""
    hot = page.agg(F.count_if(F.col("status").isin(*HOT_STATUSES)).alias("hot_lead_count"))
    return (hot.crossJoin(portfolio.select(
                F.coalesce("available_properties", F.lit(0)).cast("long")
                 .alias("available_properties")))
            .crossJoin(_top_city(hotspots))
            .crossJoin(demand.select(F.coalesce("average_days_on_market", F.lit(0.0))
                                     .alias("average_days_on_market"))))


def manager_kpis(page: DataFrame, search_page: DataFrame, totals: DataFrame,
                 demand: DataFrame) -> DataFrame:
    """Leads on the page, under-offer rows of the catalogue page, offices and
    average interest."""
    n = page.agg(F.count(F.lit(1)).alias("request_count"))
    offer = search_page.agg(F.count_if(F.col("status") == UNDER_OFFER)
                            .alias("under_offer_count"))
    return (n.crossJoin(offer).crossJoin(totals.select("agency_count"))
            .crossJoin(demand.select(F.coalesce("average_interest", F.lit(0.0))
                                     .alias("average_interest"))))


def agent_dashboard(kpis: DataFrame, queue: DataFrame, priority: DataFrame) -> DataFrame:
    """Agent kpis, the lead queue and the priority listings as id lists."""
    return (kpis.crossJoin(queue.agg(_ordered("rank", "id").alias("lead_ids")))
                .crossJoin(priority.agg(_ordered("rank", "id").alias("priority_ids"))))


def manager_dashboard(kpis: DataFrame, queue: DataFrame, status_counts: DataFrame,
                      top: DataFrame) -> DataFrame:
    """Manager kpis, the arbitration queue, status counts as a map and the top
    agencies in rank order."""
    counts = status_counts.agg(F.map_from_entries(F.collect_list(
        F.struct("status", "request_count"))).alias("status_counts"))
    agencies = top.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "agency_name", "request_count"))),
        lambda s: F.struct(s["agency_name"].alias("agency_name"),
                           s["request_count"].alias("request_count"))).alias("top_agencies"))
    return (kpis.crossJoin(queue.agg(_ordered("rank", "id").alias("queue_ids")))
                .crossJoin(counts).crossJoin(agencies))


def home_highlights(top: DataFrame, recommended: DataFrame) -> DataFrame:
    """The hottest city's headline and summary (NULL without listings) and
    the recommended listing ids."""
    rec = recommended.agg(_ordered("rank", "id").alias("recommended_ids"))
    return rec.join(top, F.lit(True), "left").select("city", "headline", "summary",
                                                     "recommended_ids")


def dashboard_document(portfolio: DataFrame, demand: DataFrame, hotspots: DataFrame, by_type: DataFrame,
                       sales: DataFrame, sites: DataFrame, totals: DataFrame) -> DataFrame:
    """The market document behind every role's page, as one row.

    summary and analytics are the portfolio's and the demand's headline figures;
    hotspots, price_by_type and recent_sales are lists in rank order; network holds the
    main sites with the totals of the whole network. Lists of empty tables are empty.
    """
    def figures(frame: DataFrame, out: str) -> DataFrame:
        return frame.select(F.struct(*frame.columns).alias(out))

    listed = {"hotspots": (hotspots, HOTSPOT_COLUMNS), "price_by_type": (by_type, ["rank", "type", "property_count", "average_price"]),
              "recent_sales": (sales, ["rank", *SALE_COLUMNS]), "sites": (sites, NETWORK_COLUMNS)}
    parts = [figures(portfolio, "summary"), figures(demand, "analytics"),
             *[_rows(frame, [c for c in columns if c != "rank"], out) for out, (frame, columns) in listed.items()], totals]
    network = F.struct("sites", "agency_count", "total_workstations", "headquarters_city").alias("network")
    # Every part has one row.
    return reduce(DataFrame.crossJoin, parts).select("summary", "analytics", "hotspots", "price_by_type", "recent_sales", network)


def market_data_page(by_type_indexed: DataFrame, sales: DataFrame) -> DataFrame:
    """Prices by type with their bar index, and the recent sales, as lists."""
    types = by_type_indexed.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "type", "property_count", "average_price",
                                             "price_index"))),
        lambda s: F.struct(s["type"].alias("type"), s["property_count"].alias("property_count"),
                           s["average_price"].alias("average_price"),
                           s["price_index"].alias("price_index"))).alias("types"))
    recent = sales.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "id", "city", "property_type", "sale_price",
                                             "surface_m2", "sold_at"))),
        lambda s: F.struct(*[s[c].alias(c) for c in ("id", "city", "property_type", "sale_price",
                                                      "surface_m2", "sold_at")]))
        .alias("recent_sales"))
    return types.crossJoin(recent)
