"""Runnable jobs: each reads the tables it needs from a folder of Parquet
files (``<base>/<table>.parquet``) and returns the result DataFrame.

These are the entry points a scheduler calls; the operators they combine
live in ``hestia.operators`` and take DataFrames, so they can also run on
tables from any other source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hestia.operators import listings as L
from hestia.operators import maintenance as T
from hestia.operators import market as M
from hestia.operators import accounts as A
from hestia.operators import dashboards as D
from hestia.operators import feeds as X
from hestia.operators import history as H
from hestia.operators import ingest as G
from hestia.operators import leads as R
from hestia.operators import network as N
from hestia.operators import search as Q
from hestia.operators import valuation as V
from hestia.operators.replay import replay_requests
from hestia.sources import payloads as P
from hestia.sources import tables as S
from hestia.sources.storage import checkpointed, commit_tables, job_dir, stored
from hestia.sources.tables import read_tables


def _commit(spark: SparkSession, base: str, job: str, target: str | None, tables: dict, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Write a job's tables to its target, by default one folder per job and source."""
    return commit_tables(spark, target or job_dir(spark, job, base), tables, fmt)


def _stored_table(base: str, name: str) -> str:
    return f"{base}/{name}.parquet"


def enriched_listings(spark: SparkSession, base: str) -> DataFrame:
    return L.enrich_listings(*read_tables(spark, base, "listings", "agencies",
                                          "listing_media", "listing_metrics"))


def listing_page(spark: SparkSession, base: str) -> DataFrame:
    """The rows of the unfiltered catalogue page, for jobs that show none of its labels."""
    return L.page_rows(*read_tables(spark, base, "listings", "listing_metrics"))


def catalogue_page(spark: SparkSession, base: str, limit: int = L.PAGE_SIZE,
                   **criteria) -> DataFrame:
    return L.catalogue_page(*read_tables(spark, base, "listings", "agencies", "listing_media",
                                         "listing_metrics"), limit=limit, **criteria)


# ---- listings -------------------------------------------------------------

def enrich_listings(spark: SparkSession, base: str) -> DataFrame:
    """One row per listing with agency, primary image and demand metrics."""
    return enriched_listings(spark, base)


def filter_listings(spark: SparkSession, base: str, type: str | None = "maison",
                    max_price: int | None = 650000, **criteria) -> DataFrame:
    """Enriched listings matching the criteria (by default houses up to 650 000)."""
    return L.filter_listings(enriched_listings(spark, base), type=type, max_price=max_price,
                             **criteria)


def search_listings(spark: SparkSession, base: str, limit: int = L.PAGE_SIZE,
                    **criteria) -> DataFrame:
    """The ranked catalogue page for the criteria (default: none)."""
    return catalogue_page(spark, base, limit, **criteria)


def listing_by_id(spark: SparkSession, base: str, id: int = 1) -> DataFrame:
    """The detail record of one listing."""
    return L.listing_by_id(enriched_listings(spark, base), id)


def recommended_listings(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """The first available listings of the unfiltered catalogue page."""
    return L.recommended_listings(listing_page(spark, base), k)


def priority_listings(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Available rows of the catalogue page by buyer interest."""
    return L.priority_listings(listing_page(spark, base), k)


# ---- market ---------------------------------------------------------------

def portfolio_summary(spark: SparkSession, base: str) -> DataFrame:
    """Listing count, available count, average price and surface."""
    return M.portfolio_summary(*read_tables(spark, base, "listings"))


def demand_summary(spark: SparkSession, base: str) -> DataFrame:
    """Average views, interest and days on market over the metrics table."""
    return M.demand_summary(*read_tables(spark, base, "listing_metrics"))


def city_hotspots(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """The k hottest cities."""
    return M.city_hotspots(*read_tables(spark, base, "listings", "listing_metrics"), k=k)


def city_market_table(spark: SparkSession, base: str) -> DataFrame:
    """Every city with its market figures and rank."""
    return M.city_market_table(*read_tables(spark, base, "listings", "listing_metrics"))


def price_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Count and average price per listing type."""
    return M.price_by_type(*read_tables(spark, base, "listings"))


def price_index_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Average price per type as a share of the dearest type."""
    return M.price_index_by_type(*read_tables(spark, base, "listings"))


def recent_sales(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """The most recent closed sales."""
    return M.recent_sales(*read_tables(spark, base, "sales_history"), k=k)


def top_hotspot(spark: SparkSession, base: str) -> DataFrame:
    """The hottest city with headline and summary."""
    return M.top_hotspot(city_hotspots(spark, base))


def market_report(spark: SparkSession, base: str) -> DataFrame:
    """The printable market report lines."""
    listings, metrics = read_tables(spark, base, "listings", "listing_metrics")
    return M.market_report(M.portfolio_summary(listings), M.demand_summary(metrics),
                           M.city_hotspots(listings, metrics))


def sales_price_per_m2_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Median and average price per square metre of closed sales, by city and year."""
    return V.sales_price_per_m2_by_city(*read_tables(spark, base, "sales_history"))


def estimate_listing_values(spark: SparkSession, base: str) -> DataFrame:
    """Every listing's value estimated from comparable closed sales."""
    return V.estimate_listing_values(*read_tables(spark, base, "listings", "sales_history"))


# ---- network --------------------------------------------------------------

def agency_network(spark: SparkSession, base: str) -> DataFrame:
    """Agencies with their IT site, head office first."""
    return N.agency_network(*read_tables(spark, base, "agencies", "network_sites"))


def network_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals over the agency network."""
    return N.network_totals(*read_tables(spark, base, "agencies", "network_sites"))


def main_sites(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """The first rows of the agency network list."""
    return N.main_sites(*read_tables(spark, base, "agencies", "network_sites"), k=k)


def network_overview(spark: SparkSession, base: str) -> DataFrame:
    """Network totals and main site names in one row."""
    return N.network_overview(*read_tables(spark, base, "agencies", "network_sites"))


def agency_performance(spark: SparkSession, base: str) -> DataFrame:
    """Every agency's portfolio, leads and closed sales."""
    return N.agency_performance(*read_tables(spark, base, "agencies", "listings", "contact_requests", "sales_history"))


# ---- searches ------------------------------------------------------------

def normalize_searches(spark: SparkSession, base: str) -> DataFrame:
    """Typed criteria of every received catalogue search."""
    return Q.normalize_searches(*read_tables(spark, base, "api_payloads"))


def answer_search_requests(spark: SparkSession, base: str) -> DataFrame:
    """The ranked page of every accepted catalogue search."""
    searches = Q.normalize_searches(*read_tables(spark, base, "api_payloads"))
    listings, metrics = read_tables(spark, base, "listings", "listing_metrics")
    score = metrics.select(F.col("property_id").alias("id"), "buyer_interest_score")
    return Q.answer_searches(searches, listings.join(score, "id", "left").fillna(0.0, ["buyer_interest_score"]))


# ---- leads ----------------------------------------------------------------

def enriched_requests(spark: SparkSession, base: str) -> DataFrame:
    return R.enrich_requests(*read_tables(spark, base, "contact_requests", "listings",
                                          "agencies"))


def lead_rows(spark: SparkSession, base: str) -> DataFrame:
    """The stored rows of the lead page, for jobs that show none of its labels."""
    return R.latest_requests(*read_tables(spark, base, "contact_requests"))


def lead_page(spark: SparkSession, base: str, email: str | None = None,
              limit: int = R.PAGE_DEFAULT) -> DataFrame:
    requests, listings, agencies = read_tables(spark, base, "contact_requests", "listings",
                                               "agencies")
    return R.enrich_requests(R.latest_requests(requests, email, limit), listings, agencies)


def enrich_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every lead with its listing and agency labels."""
    return enriched_requests(spark, base)


def requests_by_email(spark: SparkSession, base: str,
                      email: str = "leads.portail@partenaire.example.test") -> DataFrame:
    """Stored leads of one email address, whatever its case."""
    return R.requests_by_email(*read_tables(spark, base, "contact_requests"), email)


def latest_requests(spark: SparkSession, base: str, email: str | None = None,
                    limit: int = R.PAGE_DEFAULT) -> DataFrame:
    """The lead page."""
    return lead_page(spark, base, email, limit)


def request_status_counts(spark: SparkSession, base: str) -> DataFrame:
    """Leads per status on the lead page."""
    return R.request_status_counts(lead_rows(spark, base))


def request_status_counts_all(spark: SparkSession, base: str) -> DataFrame:
    """Leads per status over the whole lead table."""
    return R.request_status_counts(*read_tables(spark, base, "contact_requests"))


def top_agencies(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Agencies with the most leads on the lead page."""
    return R.top_agencies(lead_page(spark, base), k)


def top_agencies_all(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Agencies with the most leads over the whole lead table."""
    return R.top_agencies(enriched_requests(spark, base), k)


def hot_leads(spark: SparkSession, base: str) -> DataFrame:
    """The agent's lead queue."""
    return R.hot_leads(lead_rows(spark, base))


def arbitration_queue(spark: SparkSession, base: str) -> DataFrame:
    """The manager's arbitration queue."""
    return R.arbitration_queue(lead_rows(spark, base))


def lead_response_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Open leads per agency by the time they have waited."""
    return R.response_backlog(*read_tables(spark, base, "contact_requests", "listings", "agencies"))


def request_digest(spark: SparkSession, base: str, email: str | None = None, limit: int = R.PAGE_DEFAULT) -> DataFrame:
    """The lead page as one document, with its counts per status and top agencies."""
    return R.request_digest(lead_page(spark, base, email, limit))


def latest_requests_per_client(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """The twelve newest leads of every email."""
    return R.latest_requests_per_client(*read_tables(spark, base, "contact_requests"), k)


def lead_queries(spark: SparkSession, base: str) -> DataFrame:
    """Parsed lead-list requests with their rejection reason."""
    return R.parse_lead_queries(*read_tables(spark, base, "api_payloads"))


def answer_lead_queries(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The lead page of every accepted lead-list request; writes `rejected`."""
    queries = lead_queries(spark, base)
    rejected = queries.where("reject_reason is not null").select("seq", "reject_reason")
    _commit(spark, base, "answer_lead_queries", target, {"rejected": rejected})
    return R.answer_lead_queries(queries, *read_tables(spark, base, "contact_requests"))


# ---- accounts -------------------------------------------------------------

def users_with_role(spark: SparkSession, base: str, email: str | None = None, id: int | None = None) -> DataFrame:
    """Every account with its lowest role and login role, or the one with an email or id."""
    return A.users_with_role(*read_tables(spark, base, "accounts", "account_roles"), email=email, id=id)


def identify_requesters(spark: SparkSession, base: str) -> DataFrame:
    """The account and login role behind every lead-list request."""
    return A.identify_requesters(*read_tables(spark, base, "api_payloads", "accounts", "account_roles"))


def import_registrations(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Registration requests accepted as accounts or rejected with a reason.

    Writes `accounts` and `account_roles` with the new rows, and `rejected`.
    """
    out = stored(A.import_registrations(*read_tables(spark, base, "api_payloads", "accounts")), "import_registrations")
    accounts, roles = A.new_accounts(out)
    _commit(spark, base, "import_registrations", target, {
        "accounts": [_stored_table(base, "accounts"), accounts],
        "account_roles": [_stored_table(base, "account_roles"), roles],
        "rejected": out.where("reject_reason is not null").select("seq", "reject_reason")})
    return out.select("seq", "user_id", "email", "role_id", "reject_reason")


def upsert_accounts(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The next accounts table after upserting registrations by email; writes it as `accounts`."""
    accounts = A.upsert_accounts(*read_tables(spark, base, "api_payloads", "accounts"))
    return _commit(spark, base, "upsert_accounts", target, {"accounts": accounts})["accounts"]


def resolve_role_names(spark: SparkSession, base: str) -> DataFrame:
    """Role ids of the role names in registration requests."""
    return A.resolve_role_names(*read_tables(spark, base, "api_payloads"))


def assign_roles(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """New role grants named by registration requests; writes `account_roles` with them."""
    grants = stored(A.assign_roles(*read_tables(spark, base, "api_payloads", "accounts", "account_roles")), "assign_roles")
    _commit(spark, base, "assign_roles", target, {"account_roles": [_stored_table(base, "account_roles"), grants]})
    return grants


# ---- history --------------------------------------------------------------

def recently_viewed(spark: SparkSession, base: str, k: int = 6) -> DataFrame:
    """Per visitor the last six distinct listings viewed."""
    return H.recently_viewed(*read_tables(spark, base, "listing_views", "listings", "agencies"),
                             k=k)


def views_as_shown(spark: SparkSession, base: str) -> DataFrame:
    """Every listing view with the title, city and price shown at that moment."""
    return H.views_as_shown(*read_tables(spark, base, "listing_views", "listing_revisions"))


def visitor_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Signed-in visitors' views grouped into visits."""
    return H.visitor_sessions(*read_tables(spark, base, "listing_views"))


def price_drop_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Available listings that got cheaper since a visitor last looked at them."""
    return H.price_drop_alerts(*read_tables(spark, base, "listing_views", "listing_revisions", "listings"))


def history_or_recommended(spark: SparkSession, base: str) -> DataFrame:
    """Viewed listings of every account, or recommended ones."""
    (accounts,) = read_tables(spark, base, "accounts")
    return H.history_or_recommended(accounts, recently_viewed(spark, base),
                                    recommended_listings(spark, base))


# ---- dashboards -----------------------------------------------------------

def _client_parts(spark: SparkSession, base: str):
    listings, metrics = read_tables(spark, base, "listings", "listing_metrics")
    uwr = users_with_role(spark, base)
    per_client = latest_requests_per_client(spark, base)
    history = recently_viewed(spark, base)
    kpis = D.client_kpis(uwr, per_client, history, M.city_hotspots(listings, metrics),
                         M.portfolio_summary(listings))
    return uwr, per_client, history, kpis


def client_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of every client's space."""
    return _client_parts(spark, base)[3]


def client_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """Every client's space in one row."""
    uwr, per_client, _, kpis = _client_parts(spark, base)
    return D.client_dashboard(kpis, uwr, per_client, history_or_recommended(spark, base))


def _agent_kpis(spark: SparkSession, base: str, page: DataFrame) -> DataFrame:
    listings, metrics = read_tables(spark, base, "listings", "listing_metrics")
    return D.agent_kpis(page, M.portfolio_summary(listings),
                        M.city_hotspots(listings, metrics), M.demand_summary(metrics))


def agent_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of the agent space."""
    return _agent_kpis(spark, base, lead_rows(spark, base))


def _manager_kpis(spark: SparkSession, base: str, page: DataFrame) -> DataFrame:
    return D.manager_kpis(page, listing_page(spark, base), network_totals(spark, base), demand_summary(spark, base))


def manager_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Headline figures of the manager space."""
    return _manager_kpis(spark, base, lead_rows(spark, base))


def agent_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The agent space in one row."""
    page = checkpointed(lead_rows(spark, base))
    return D.agent_dashboard(_agent_kpis(spark, base, page), R.hot_leads(page), priority_listings(spark, base))


def manager_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The manager space in one row."""
    page = checkpointed(lead_page(spark, base))
    return D.manager_dashboard(_manager_kpis(spark, base, page), R.arbitration_queue(page),
                               R.request_status_counts(page), R.top_agencies(page))


def dashboard_document(spark: SparkSession, base: str) -> DataFrame:
    """The market figures, hotspots, prices, sales and network behind every role's page, as one row."""
    return D.dashboard_document(
        portfolio_summary(spark, base), demand_summary(spark, base), city_hotspots(spark, base), price_by_type(spark, base),
        recent_sales(spark, base), main_sites(spark, base), network_totals(spark, base))


def home_highlights(spark: SparkSession, base: str) -> DataFrame:
    """The home page highlights."""
    return D.home_highlights(top_hotspot(spark, base), recommended_listings(spark, base))


def market_data_page(spark: SparkSession, base: str) -> DataFrame:
    """Prices by type with their index, and the recent sales."""
    (listings,) = read_tables(spark, base, "listings")
    return D.market_data_page(M.price_index(M.price_by_type(listings)), recent_sales(spark, base))


# ---- feeds ----------------------------------------------------------------

def listing_feed(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Export-ready listing cards, also written as JSON lines."""
    cards = X.listing_feed(enriched_listings(spark, base))
    return _commit(spark, base, "listing_feed", target, {"cards": cards}, "json")["cards"]


def classify_listings(spark: SparkSession, base: str) -> DataFrame:
    """Type slug, category and image of every listing."""
    return X.classify_listings(enriched_listings(spark, base))


def catalogue_feed(spark: SparkSession, base: str, target: str | None = None, **criteria) -> DataFrame:
    """The catalogue page as export cards, also written as JSON lines."""
    cards = X.catalogue_feed(catalogue_page(spark, base, **criteria))
    return _commit(spark, base, "catalogue_feed", target, {"cards": cards}, "json")["cards"]


def request_feed(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Export-ready leads, also written as JSON lines."""
    cards = X.request_feed(enriched_requests(spark, base))
    return _commit(spark, base, "request_feed", target, {"cards": cards}, "json")["cards"]


def sales_feed(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Export-ready closed sales, also written as JSON lines."""
    cards = X.sales_feed(*read_tables(spark, base, "sales_history"))
    return _commit(spark, base, "sales_feed", target, {"cards": cards}, "json")["cards"]


# ---- feed ingestion -------------------------------------------------------

def parse_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Classification of every received JSON body."""
    return P.parse_payloads(*read_tables(spark, base, "api_payloads"))


def ingest_contact_requests(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Lead-form requests accepted with new ids or rejected with a reason.

    Writes `contact_requests` with the accepted leads, and `rejected`.
    """
    out = stored(G.ingest_contact_requests(*read_tables(spark, base, "api_payloads", "listings", "contact_requests")),
                 "ingest_contact_requests")
    _commit(spark, base, "ingest_contact_requests", target, {
        "contact_requests": [_stored_table(base, "contact_requests"), G.accepted_leads(out)],
        "rejected": out.where("reject_reason is not null").select("seq", "reject_reason")})
    return out


def apply_listing_patches(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Listings after applying the edit requests; writes the next `listings`, and `rejected`."""
    edited, rejected, listings = G.apply_listing_patches(*read_tables(spark, base, "api_payloads", "listings"))
    return _commit(spark, base, "apply_listing_patches", target,
                   {"edited": edited, "rejected": rejected, "listings": listings})["edited"]


def ingest_images(spark: SparkSession, base: str) -> DataFrame:
    """Uploaded images checked and turned into data URLs."""
    return G.ingest_images(*read_tables(spark, base, "image_uploads", "listings"))


def replace_primary_media(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The next image table after the uploads replace primary images; writes it as `listing_media`."""
    media, uploads, listings = read_tables(spark, base, "listing_media", "image_uploads",
                                           "listings")
    images = G.replace_primary_media(media, G.ingest_images(uploads, listings))
    return _commit(spark, base, "replace_primary_media", target, {"listing_media": images})["listing_media"]


def replay_api_feed(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The outcome of every received API request, with all accepted writes applied together.

    Writes the next `listings`, `contact_requests`, `accounts` and `account_roles`, and
    `rejected`, in one commit: a run that stops halfway changes none of them, and another
    run over the same feed adds nothing.
    """
    names = ("listings", "contact_requests", "accounts", "account_roles")
    payloads, *tables = read_tables(spark, base, "api_payloads", *names)
    outcomes, listings, leads, accounts, roles = replay_requests(payloads, *tables[:3])
    written = _commit(spark, base, "replay_api_feed", target, {
        "outcomes": outcomes, "listings": listings, "contact_requests": [_stored_table(base, "contact_requests"), leads],
        "accounts": [_stored_table(base, "accounts"), accounts], "account_roles": [_stored_table(base, "account_roles"), roles],
        "rejected": outcomes.where("reject_reason is not null")})
    return written["outcomes"]


# ---- maintenance ----------------------------------------------------------

def load_domain_tables(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Load all tables under their declared schemas; a rerun replaces them."""
    return S.load_domain_tables(spark, base, target or job_dir(spark, "load_domain_tables", base))


def _loaded(spark: SparkSession, base: str, table: str, target: str | None, kept: DataFrame, skipped: DataFrame, **more: DataFrame) -> DataFrame:
    return _commit(spark, base, f"load_{table}", target, {table: kept, "rejected": skipped, **more})[table]


def load_sales_history(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Sales kept by an idempotent load into an empty table; writes them and `rejected`."""
    return _loaded(spark, base, "sales_history", target, *T.load_sales_history(*read_tables(spark, base, "sales_history")))


def load_agencies(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Agencies kept by an idempotent load into an empty table; writes them and `rejected`."""
    return _loaded(spark, base, "agencies", target, *T.load_agencies(*read_tables(spark, base, "agencies")))


def load_listings(spark: SparkSession, base: str, target: str | None = None, strict: bool = False) -> DataFrame:
    """Listings kept by an idempotent load into an empty table.

    Writes them, `rejected`, and `unknown_agencies`: the listings whose agency does not
    exist, which are loaded without one. With `strict` these make the load fail instead.
    """
    kept, skipped, unknown = T.load_listings(*read_tables(spark, base, "listings", "agencies"), strict=strict)
    return _loaded(spark, base, "listings", target, kept, skipped, unknown_agencies=unknown)


def load_listing_media(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Images kept by an idempotent load under both unique rules; writes them and `rejected`."""
    return _loaded(spark, base, "listing_media", target, *T.load_listing_media(*read_tables(spark, base, "listing_media")))


def append_new_requests(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Stored leads kept when re-sent copies are skipped; writes them and `rejected`."""
    return _loaded(spark, base, "contact_requests", target, *T.append_new_requests(*read_tables(spark, base, "contact_requests")))


def import_partner_listings(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Every partner listing with its new id or the reason it is skipped.

    Writes `listings` and `listing_metrics` with the new rows, and `rejected`.
    """
    out = stored(T.import_partner_listings(*read_tables(spark, base, "partner_listings", "listings", "agencies")), "import_partner_listings")
    listings, metrics = T.partner_tables(out)
    _commit(spark, base, "import_partner_listings", target, {
        "listings": [_stored_table(base, "listings"), listings], "listing_metrics": [_stored_table(base, "listing_metrics"), metrics],
        "rejected": out.where("reject_reason is not null").select("id", "reject_reason")})
    return out.select("id", "listing_id", "reference", "status", "agency_id", "reject_reason")


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Every broken declared rule with its number of offending rows."""
    names = T.CHECKED_TABLES
    return T.check_constraints(dict(zip(names, read_tables(spark, base, *names))))


def cascade_delete_agencies(spark: SparkSession, base: str, city: str = "Ajaccio", target: str | None = None) -> DataFrame:
    """Deletion report for the agencies of one city; writes the next `agencies` and `network_sites`."""
    report, agencies, sites = T.cascade_delete_agencies(
        *read_tables(spark, base, "agencies", "network_sites", "listings", "sales_history"), city=city)
    return _commit(spark, base, "cascade_delete_agencies", target,
                   {"report": report, "agencies": agencies, "network_sites": sites})["report"]


def cascade_delete_listings(spark: SparkSession, base: str, status: str = "Vendu", target: str | None = None) -> DataFrame:
    """Deletion report for the listings of one status; writes the next `listings`, `listing_media` and `listing_metrics`."""
    report, listings, media, metrics = T.cascade_delete_listings(
        *read_tables(spark, base, "listings", "listing_media", "listing_metrics", "contact_requests"), status=status)
    return _commit(spark, base, "cascade_delete_listings", target,
                   {"report": report, "listings": listings, "listing_media": media, "listing_metrics": metrics})["report"]
