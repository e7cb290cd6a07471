"""The agency network: agencies with their IT site, totals and main sites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hestia.operators.leads import HOT_STATUSES
from hestia.operators.listings import AVAILABLE, ranked

HEAD_OFFICE = "Siege"
OFFICE = "Agence"
NETWORK_COLUMNS = ["rank", "agency_id", "name", "city", "region", "phone", "email",
                   "site_type", "workstations_count", "printers_count", "vpn_enabled", "notes"]


def _network_rows(agencies: DataFrame, sites: DataFrame) -> DataFrame:
    ag = agencies.select(F.col("id").alias("agency_id"), "name", "city", "region", "phone",
                         "email")
    return ag.join(sites, "agency_id", "inner")


def _network_order():
    return [F.when(F.col("site_type") == HEAD_OFFICE, 0).otherwise(1), F.col("city"),
            F.col("name"), F.col("agency_id")]


def agency_network(agencies: DataFrame, sites: DataFrame) -> DataFrame:
    """Agencies with an IT site (inner join), head office first, then city,
    name and id; ranked from 1."""
    return ranked(_network_rows(agencies, sites), _network_order(), None).select(*NETWORK_COLUMNS)


def main_sites(agencies: DataFrame, sites: DataFrame, k: int = 4) -> DataFrame:
    """The first k rows of the agency network list."""
    return ranked(_network_rows(agencies, sites), _network_order(), k).select(*NETWORK_COLUMNS)


def network_totals(agencies: DataFrame, sites: DataFrame) -> DataFrame:
    """site_count, agency_count ('Agence' exactly), total_workstations (0 when
    empty), vpn_count and the city of the first head-office row."""
    rows = _network_rows(agencies, sites)
    siege = F.col("site_type") == HEAD_OFFICE
    first_siege_key = F.when(siege, F.struct("city", "name", "agency_id"))
    return rows.agg(
        F.count(F.lit(1)).alias("site_count"),
        F.count_if(F.col("site_type") == OFFICE).alias("agency_count"),
        F.coalesce(F.sum("workstations_count"), F.lit(0)).cast("long").alias("total_workstations"),
        F.count_if(F.col("vpn_enabled") == 1).alias("vpn_count"),
        F.min_by(F.when(siege, F.col("city")), first_siege_key).alias("headquarters_city"),
    )


def network_overview(agencies: DataFrame, sites: DataFrame, k: int = 4) -> DataFrame:
    """Network totals plus the names of the k main sites in rank order."""
    names = main_sites(agencies, sites, k).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "name"))),
                    lambda s: s["name"]).alias("main_site_names"))
    return network_totals(agencies, sites).crossJoin(names)


def agency_performance(agencies: DataFrame, listings: DataFrame, requests: DataFrame, sales: DataFrame) -> DataFrame:
    """Every agency's portfolio, leads and closed sales; figures without rows are 0.

    Leads count for the agency of their listing. A sale that repeats the city, type, date and
    price of one with a lower id is left out. Each table is summed up by agency before the
    three meet, so no row is counted twice.
    """
    n = F.count("*")
    portfolio = listings.groupBy("agency_id").agg(n.alias("listing_count"), F.count_if(F.col("status") == AVAILABLE).alias("available_count"))
    per_listing = (requests.where("property_id is not null").groupBy("property_id")
                   .agg(n.alias("leads"), F.count_if(F.col("status").isin(*HOT_STATUSES)).alias("open")))
    leads = (listings.select(F.col("id").alias("property_id"), "agency_id").distinct().join(per_listing, "property_id")
             .groupBy("agency_id").agg(F.sum("leads").alias("lead_count"), F.sum("open").alias("open_lead_count")))
    closed = (sales.groupBy("city", "property_type", "sold_at", "sale_price").agg(F.min(F.struct("id", "agency_id")).alias("first"))
              .groupBy("first.agency_id").agg(n.alias("sale_count"), F.sum("sale_price").alias("sale_total")))
    out = agencies.select(F.col("id").alias("agency_id"), "name")
    for figures in (portfolio, leads, closed):
        out = out.join(figures, "agency_id", "left")
    return out.fillna(0)


# ---- reference SQL (DuckDB) stating the expected results ----------------

AGENCY_PERFORMANCE_SQL = """
WITH l AS (SELECT agency_id, count(*) AS n, count(*) FILTER (WHERE status = 'Disponible') AS available FROM listings GROUP BY 1),
r AS (SELECT p.agency_id, count(*) AS n, count(*) FILTER (WHERE r.status IN ('Nouveau', 'Relance', 'Planifie')) AS open
      FROM contact_requests r JOIN (SELECT DISTINCT id, agency_id FROM listings) p ON p.id = r.property_id GROUP BY 1),
d AS (SELECT * FROM sales_history QUALIFY row_number() OVER (PARTITION BY city, property_type, sold_at, sale_price ORDER BY id) = 1),
s AS (SELECT agency_id, count(*) AS n, sum(sale_price) AS total FROM d GROUP BY 1)
SELECT a.id AS agency_id, a.name, coalesce(l.n, 0), coalesce(l.available, 0), coalesce(r.n, 0), coalesce(r.open, 0),
       coalesce(s.n, 0), coalesce(s.total, 0)
FROM agencies a LEFT JOIN l ON l.agency_id = a.id LEFT JOIN r ON r.agency_id = a.id LEFT JOIN s ON s.agency_id = a.id
"""

AGENCY_NETWORK_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN s.site_type = 'Siege' THEN 0 ELSE 1 END,
                                        a.city, a.name, a.id) AS INTEGER) AS rank,
       a.id AS agency_id, a.name, a.city, a.region, a.phone, a.email, s.site_type,
       s.workstations_count, s.printers_count, s.vpn_enabled, s.notes
FROM agencies a JOIN network_sites s ON s.agency_id = a.id
"""

MAIN_SITES_SQL = f"SELECT * FROM ({AGENCY_NETWORK_SQL}) WHERE rank <= 4"

NETWORK_TOTALS_SQL = f"""
SELECT count(*) AS site_count,
       count(*) FILTER (WHERE site_type = 'Agence') AS agency_count,
       coalesce(sum(workstations_count), 0) AS total_workstations,
       count(*) FILTER (WHERE vpn_enabled = 1) AS vpn_count,
       arg_min(city, rank) FILTER (WHERE site_type = 'Siege') AS headquarters_city
FROM ({AGENCY_NETWORK_SQL})
"""
