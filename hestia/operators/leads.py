"""Leads: enrichment, the lead page and its roll-ups, per-client queues and
the answers to lead-list requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hestia.functions.numbers import parse_integer_text
from hestia.functions.text import utrim
from hestia.functions.times import parse_stamp
from hestia.operators.listings import ranked
from hestia.sources.payloads import first_param, query_pairs, requests_for

REQUEST_COLUMNS = ["id", "property_id", "full_name", "email", "phone", "preferred_contact",
                   "message", "status", "created_at"]
ENRICHED_REQUEST_COLUMNS = ["id", "full_name", "email", "phone", "preferred_contact", "message",
                            "status", "created_at", "property_id", "property_reference",
                            "property_title", "property_city", "agency_name"]
DEFAULT_AGENCY = "Agence du reseau"
UNKNOWN_STATUS = "Inconnu"
# Lead statuses shown in the agent queue and in the manager's arbitration queue.
HOT_STATUSES = ("Nouveau", "Relance", "Planifie")
ARBITRATION_STATUSES = ("Relance", "Planifie", "Qualifie")
PAGE_DEFAULT, PAGE_MAX = 20, 50


def enrich_requests(requests: DataFrame, listings: DataFrame, agencies: DataFrame,
                    fallback_agency: str = DEFAULT_AGENCY) -> DataFrame:
    """Every lead with its listing's reference, title and city and the
    listing's agency name, with fallback labels. Row count is kept, and so is
    the ``rank`` of leads that were ranked before."""
    lst = listings.select(F.col("id").alias("property_id"), F.col("reference").alias("_ref"),
                          F.col("title").alias("_title"), F.col("city").alias("_city"),
                          F.col("agency_id").alias("_agency_id"))
    ag = agencies.select(F.col("id").alias("_agency_id"), F.col("name").alias("_agency"))
    rank = [c for c in requests.columns if c == "rank"]
    out = (requests.select(*rank, *REQUEST_COLUMNS)
           .join(lst, "property_id", "left")
           .join(ag, "_agency_id", "left"))
    has_listing = F.col("_ref").isNotNull()
    return out.select(
        *rank, *ENRICHED_REQUEST_COLUMNS[:9],
        F.when(has_listing, F.col("_ref")).otherwise(F.lit("")).alias("property_reference"),
        F.when(has_listing, F.col("_title")).otherwise(F.lit("Bien non precise"))
         .alias("property_title"),
        F.when(has_listing, F.col("_city")).otherwise(F.lit("Ville non precise"))
         .alias("property_city"),
        F.coalesce(F.col("_agency"), F.lit(fallback_agency)).alias("agency_name"))


def email_key(c) -> F.Column:
    """Trimmed, lower-cased email used to look leads up."""
    return F.lower(utrim(c))


def _email_param(email: str | None):
    if email is None or not email.strip():
        return None
    return email


def requests_by_email(requests: DataFrame, email: str | None) -> DataFrame:
    """Stored leads whose email equals the given one, ignoring case and
    surrounding spaces; a blank email means every lead."""
    email = _email_param(email)
    rows = requests.select(*REQUEST_COLUMNS)
    if email is None:
        return rows
    return rows.filter(F.lower(F.col("email")) == email_key(F.lit(email)))


def lead_order():
    """Newest first by parsed created_at (unparsable last), then id desc."""
    return [parse_stamp(F.col("created_at")).desc_nulls_last(), F.col("id").desc()]


def clamp_limit(limit: int | None) -> int:
    return max(1, min(PAGE_MAX, PAGE_DEFAULT if limit is None else int(limit)))


def latest_requests(requests: DataFrame, email: str | None = None,
                    limit: int | None = PAGE_DEFAULT) -> DataFrame:
    """The newest leads, optionally of one email, with all their columns.

    Stored leads can be cut to the page first and enriched after.
    """
    email = _email_param(email)
    rows = requests
    if email is not None:
        rows = rows.filter(email_key(F.col("email")) == email_key(F.lit(email)))
    return ranked(rows, lead_order(), clamp_limit(limit)).select("rank", *requests.columns)


def request_status_counts(page: DataFrame) -> DataFrame:
    """Leads per exact status; NULL or empty status counts as 'Inconnu'."""
    status = F.coalesce(F.nullif(F.col("status"), F.lit("")), F.lit(UNKNOWN_STATUS))
    return page.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("request_count"))


def top_agencies(page: DataFrame, k: int = 4) -> DataFrame:
    """Agencies by lead count desc, then name, first k."""
    counts = page.groupBy("agency_name").agg(F.count(F.lit(1)).alias("request_count"))
    out = ranked(counts, [F.col("request_count").desc(), F.col("agency_name")], k)
    return out.select("rank", "agency_name", "request_count")


def queue(page: DataFrame, statuses: tuple[str, ...]) -> DataFrame:
    """Page rows with one of the statuses, or the whole page if none has."""
    hit = F.col("status").isin(*statuses)
    # A page has at most PAGE_MAX rows, so one task may count them.
    hits = F.count_if(hit).over(Window.partitionBy())
    return page.withColumn("_hits", hits).filter(hit | (F.col("_hits") == 0)).select("rank", "id")


def request_digest(page: DataFrame, k: int = 4) -> DataFrame:
    """An enriched lead page as one row: items, count, status_counts and top_agencies.

    items are the page's leads in rank order, status_counts maps each status to its
    leads (empty ones count as 'Inconnu'), top_agencies are the k agencies with the
    most leads, then by name. All of it is read from the collected page, at most PAGE_MAX
    rows, so the page is built once. An empty page gives one row without items.
    """
    leads = page.agg(F.array_sort(F.collect_list(F.struct("rank", *ENRICHED_REQUEST_COLUMNS))).alias("items"))
    status = F.transform("items", lambda r: F.coalesce(F.nullif(r["status"], F.lit("")), F.lit(UNKNOWN_STATUS)))
    agency = F.transform("items", lambda r: r["agency_name"])

    def count(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == value)).cast("long")

    names = F.array_distinct("_status")
    most = F.array_sort(F.transform(F.array_distinct("_agency"), lambda a: F.struct((-count(F.col("_agency"), a)).alias("n"), a.alias("name"))))
    return leads.withColumns({"_status": status, "_agency": agency}).select(
        "items", F.size("items").cast("long").alias("count"),
        F.map_from_arrays(names, F.transform(names, lambda s: count(F.col("_status"), s))).alias("status_counts"),
        F.transform(F.slice(most, 1, k), lambda a: F.struct(a["name"].alias("agency_name"), (-a["n"]).alias("request_count"))).alias("top_agencies"))


def hot_leads(page: DataFrame) -> DataFrame:
    """The agent's queue: new, follow-up and scheduled leads of the page."""
    return queue(page, HOT_STATUSES)


def arbitration_queue(page: DataFrame) -> DataFrame:
    """The manager's queue: follow-up, scheduled and qualified leads."""
    return queue(page, ARBITRATION_STATUSES)


def latest_requests_per_client(requests: DataFrame, k: int = 12) -> DataFrame:
    """(email_key, rank, id): the k newest leads of every lower-cased email.

    A per-group top-k: Spark keeps k rows per email on the map side before
    the shuffle, so an email sending a large share of leads stays cheap.
    """
    rows = requests.withColumn("email_key", F.lower(F.col("email")))
    return ranked(rows, lead_order(), k, partition=["email_key"]).select("email_key", "rank", "id")


def lead_query_params(payloads: DataFrame) -> DataFrame:
    """GET /api/contact-requests: seq, the cleaned email (NULL if blank) and the limit's raw text."""
    pairs = F.col("_pairs")
    return requests_for(payloads, "GET", "/api/contact-requests").select(
        "seq", query_pairs(F.col("query")).alias("_pairs")).select(
        "seq", F.nullif(email_key(first_param(pairs, "email")), F.lit("")).alias("email"), first_param(pairs, "limit").alias("raw"))


def parse_lead_queries(payloads: DataFrame) -> DataFrame:
    """GET /api/contact-requests: (seq, email, limit, reject_reason)."""
    raw = lead_query_params(payloads)
    ok, value = parse_integer_text(F.col("raw"))
    # Text beyond a long is still an integer, so it is clamped by its sign.
    value = F.coalesce(value, F.when(F.contains(F.col("raw"), F.lit("-")), 1).otherwise(PAGE_MAX))
    absent = F.col("raw").isNull() | (F.col("raw") == "") | (F.col("raw") == "null")
    typed = raw.select(
        "seq", "email",
        F.when(absent, F.lit(PAGE_DEFAULT)).otherwise(
            F.least(F.greatest(value, F.lit(1)), F.lit(PAGE_MAX))).cast("long").alias("limit"),
        (~absent & ~ok).alias("_bad"))
    bad = F.col("_bad")
    return typed.select("seq", F.when(~bad, F.col("email")).alias("email"),
                        F.when(~bad, F.col("limit")).alias("limit"),
                        F.when(bad, F.lit("invalid_number")).alias("reject_reason"))


def answer_lead_queries(queries: DataFrame, requests: DataFrame) -> DataFrame:
    """(seq, rank, id): the lead page of every accepted lead-list request.

    Requests without an email all read the same global page, computed once
    (at most 50 rows, broadcast). Requests with an email are joined to the
    50 newest leads of that email, computed once per requested email.
    """
    accepted = queries.filter(F.col("reject_reason").isNull()).select("seq", "email", "limit")
    order = lead_order()
    everyone = ranked(requests, order, PAGE_MAX).select("rank", "id")
    open_requests = (accepted.filter(F.col("email").isNull())
                     .crossJoin(F.broadcast(everyone))
                     .filter(F.col("rank") <= F.col("limit")))
    wanted = accepted.filter(F.col("email").isNotNull()).select("email").distinct()
    keyed = requests.withColumn("email", email_key(F.col("email")))
    per_email = ranked(keyed.join(wanted, "email", "left_semi"), order, PAGE_MAX,
                       partition=["email"]).select("email", "rank", "id")
    by_email = (accepted.filter(F.col("email").isNotNull()).join(per_email, "email")
                .filter(F.col("rank") <= F.col("limit")))
    cols = ["seq", F.col("rank").cast("int").alias("rank"), "id"]
    return open_requests.select(*cols).unionByName(by_email.select(*cols))


def response_backlog(requests: DataFrame, listings: DataFrame, agencies: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """(agency_name, age_band, lead_count): open leads per agency by the time they have waited.

    Open leads are those of the agent's queue statuses. Their age runs to `as_of`, by
    default the time of the newest stored lead; leads without a readable time are 'unknown'.
    """
    stamp = parse_stamp(F.col("created_at"))
    end = requests.agg(F.coalesce(F.lit(as_of).cast("timestamp"), F.max(stamp)).alias("_end"))
    age = F.unix_micros("_end") - F.unix_micros(stamp)
    day = 86_400_000_000
    band = (F.when(age < day, "under 1 day").when(age < 7 * day, "1 to 7 days").when(age < 30 * day, "7 to 30 days")
            .when(age.isNotNull(), "30 days and more").otherwise("unknown"))
    waiting = enrich_requests(requests.where(F.col("status").isin(*HOT_STATUSES)), listings, agencies)
    return (waiting.crossJoin(F.broadcast(end)).groupBy("agency_name", band.alias("age_band"))
            .agg(F.count("*").alias("lead_count")))


# ---- reference SQL (DuckDB) stating the expected results ----------------

_STAMP_RE = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
             r"(?:[ T]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$")


def _sql_stamp(c: str) -> str:
    g = [f"regexp_extract({c}, '{_STAMP_RE}', {i})" for i in range(5)]
    text = (f"{g[1]} || 'T' || coalesce(nullif({g[2]}, ''), '00:00') || ':' || "
            f"coalesce(nullif({g[3]}, ''), '00') || "
            f"coalesce(nullif(replace({g[4]}, 'Z', '+00:00'), ''), '+00:00')")
    return (f"(CASE WHEN regexp_full_match({c}, '{_STAMP_RE}') "
            f"THEN try_cast({text} AS TIMESTAMPTZ) END)")


ENRICH_REQUESTS_SQL = """
SELECT r.id, r.full_name, r.email, r.phone, r.preferred_contact, r.message, r.status,
       r.created_at, r.property_id,
       CASE WHEN l.id IS NULL THEN '' ELSE l.reference END AS property_reference,
       CASE WHEN l.id IS NULL THEN 'Bien non precise' ELSE l.title END AS property_title,
       CASE WHEN l.id IS NULL THEN 'Ville non precise' ELSE l.city END AS property_city,
       coalesce(a.name, 'Agence du reseau') AS agency_name
FROM contact_requests r
LEFT JOIN listings l ON l.id = r.property_id
LEFT JOIN agencies a ON a.id = l.agency_id
"""

RESPONSE_BACKLOG_SQL = f"""
WITH e AS (SELECT max({_sql_stamp('created_at')}) AS latest FROM contact_requests),
r AS (SELECT agency_name, epoch_us(latest) - epoch_us({_sql_stamp('created_at')}) AS age
      FROM ({ENRICH_REQUESTS_SQL}), e WHERE status IN ('Nouveau', 'Relance', 'Planifie'))
SELECT agency_name, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 86400000000 THEN 'under 1 day'
                         WHEN age < 7 * 86400000000 THEN '1 to 7 days' WHEN age < 30 * 86400000000 THEN '7 to 30 days'
                         ELSE '30 days and more' END AS age_band, count(*) AS lead_count
FROM r GROUP BY 1, 2
"""

REQUESTS_BY_EMAIL_SQL = """
SELECT id, property_id, full_name, email, phone, preferred_contact, message, status, created_at
FROM contact_requests WHERE lower(email) = 'leads.portail@partenaire.example.test'
"""

LATEST_REQUESTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_sql_stamp('created_at')} DESC NULLS LAST, id DESC)
            AS INTEGER) AS rank, *
FROM ({ENRICH_REQUESTS_SQL})
QUALIFY rank <= 20
"""

REQUEST_STATUS_COUNTS_SQL = f"""
SELECT coalesce(nullif(status, ''), 'Inconnu') AS status, count(*) AS request_count
FROM ({LATEST_REQUESTS_SQL}) GROUP BY 1
"""

REQUEST_STATUS_COUNTS_ALL_SQL = """
SELECT coalesce(nullif(status, ''), 'Inconnu') AS status, count(*) AS request_count
FROM contact_requests GROUP BY 1
"""

TOP_AGENCIES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, agency_name) AS INTEGER) AS rank,
         agency_name, count(*) AS request_count
  FROM ({LATEST_REQUESTS_SQL}) GROUP BY agency_name)
WHERE rank <= 4
"""

TOP_AGENCIES_ALL_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, agency_name) AS INTEGER) AS rank,
         agency_name, count(*) AS request_count
  FROM ({ENRICH_REQUESTS_SQL}) GROUP BY agency_name)
WHERE rank <= 4
"""


def _sql_queue(statuses: tuple[str, ...]) -> str:
    names = ", ".join(f"'{s}'" for s in statuses)
    return f"""
WITH p AS ({LATEST_REQUESTS_SQL}),
     n AS (SELECT count(*) FILTER (WHERE status IN ({names})) AS hits FROM p)
SELECT rank, id FROM p, n WHERE status IN ({names}) OR hits = 0
"""


HOT_LEADS_SQL = _sql_queue(HOT_STATUSES)
ARBITRATION_QUEUE_SQL = _sql_queue(ARBITRATION_STATUSES)

LATEST_REQUESTS_PER_CLIENT_SQL = f"""
SELECT lower(email) AS email_key,
       CAST(row_number() OVER (PARTITION BY lower(email)
                               ORDER BY {_sql_stamp('created_at')} DESC NULLS LAST, id DESC)
            AS INTEGER) AS rank, id
FROM contact_requests
QUALIFY rank <= 12
"""
