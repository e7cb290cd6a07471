"""Role spaces, public pages, labels and lookups over a small made-up agency network.

The expected values are worked out by hand from the rows below.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from hestia.functions.text import GROUP_SEPARATOR
from hestia.operators.history import visitor_sessions
from hestia.operators.leads import response_backlog
from hestia.plans import jobs
from hestia.sources.schemas import TABLES
from hestia.sources.storage import committed
from hestia.sources.tables import read_tables
from tests.conftest import rows_of

AT = dt.datetime(2026, 1, 1, 12)
LEAD, REGISTER, SEARCH = "/api/contact-requests", "/api/auth/register", "/api/properties"
ROWS = {
    "agencies": [(1, "Siege Aix", "Aix", "Sud", None, None, AT), (2, "Agence Lyon", "Lyon", None, None, None, AT),
                 (3, "Agence Nice", "Nice", None, None, None, AT)],
    "network_sites": [(1, "Siege", 10, 2, 1, None), (2, "Agence", 5, 0, 0, None)],
    "listings": [(1, "R1", "Villa", "Maison", "Lyon", None, 400000, 100, 5, "Disponible", "Belle", "B", AT, AT, 2),
                 (2, "R2", "Loft", "Appartement", "Lyon", None, 200000, 50, 2, "Disponible", None, "C", AT, AT, 3),
                 (3, "R3", "Plateau", "Local professionnel", "Nice", None, 300000, None, 0, "Sous offre", None, None, AT, AT, None),
                 (4, "R4", "", "Terrain", "Nice", None, 0, 500, 0, "Vendu", "", "", AT, AT, None)],
    "listing_media": [(1, 1, " /a.jpg ", None, 1), (2, 2, "", None, 1), (3, 2, "/b.jpg", None, 0)],
    "listing_metrics": [(1, 100, 80.0, 30, 4.0, 7.0), (2, 50, 90.0, 20, 6.0, 8.0), (3, 10, 60.5, 40, 5.0, 0.0)],
    "sales_history": [(1, "Maison", "Lyon", 100000, 80, dt.date(2025, 1, 5), 2), (2, "Terrain", "Nice", 50000, 300, dt.date(2026, 2, 1), None)],
    "contact_requests": [(1, 1, "Ann", "a@x.test", None, None, "m", "Nouveau", "2026-01-01 10:00:00"),
                         (2, None, "", "A@x.test", None, None, "m", "", "2026-01-02 09:05:00"),
                         (3, 3, "Bea", "b@x.test", None, None, "m", "Qualifie", "2026-01-03T10:00:00"),
                         (4, 2, "Bea", "b@x.test", None, None, "m", "Clos", "")],
    "listing_views": [(1, "a@x.test", 2, AT), (2, "a@x.test", 1, AT + dt.timedelta(hours=1))],
    "accounts": [(1, "A", "A", "a@x.test", None, "h", "Actif", AT), (2, "M", "M", "M@x.test", None, "h", "Actif", AT),
                 (3, "N", "N", "n@x.test", None, "h", "Actif", AT)],
    "account_roles": [(1, 1), (2, 3)],
    "api_payloads": [(1, AT, "GET", SEARCH, "city=%20lyon%20&max_price=250000&type=", None), (2, AT, "GET", SEARCH, "id=1.5&city=Nice", None),
                     (3, AT, "GET", LEAD, "email=B%40X.test&limit=1", None), (4, AT, "GET", LEAD, "email=m%40x.test&limit=x", None),
                     (5, AT, "GET", LEAD, "limit=2", None), (6, AT, "GET", LEAD, "email=z%40x.test", None),
                     (7, AT, "POST", REGISTER, None, '{"email": "A@x.test", "role": " Agent "}'),
                     (8, AT, "POST", REGISTER, None, '{"email": "n@x.test", "role": "Chef"}'),
                     (9, AT, "POST", REGISTER, None, '{"email": "n@x.test"}'),
                     (10, AT, "POST", LEAD, None, '{"full_name": 12.50, "email": "c@x.test", "message": {"b": 1e3, "a": 2}, "property_id": 1}'),
                     (11, AT, "POST", LEAD, None, '{"full_name": "C", "email": "c@x.test", "message": "m", "property_id": 1.0}')],
    "partner_listings": [(5, "P1", "T", "Maison", "Lyon", 9, None, None, "Agence Lyon", 12.5, AT), (6, "P1", "T", "Maison", "Lyon", 9, None, "", None, None, AT),
                         (7, "R1", "T", "Maison", "Lyon", 9, None, None, None, None, AT), (8, "P2", None, "Maison", "Lyon", 9, None, None, None, None, AT),
                         (9, "P2", "T", "Maison", "Lyon", 9, 40, "", "agence lyon", None, AT)],
}
EUR = f"{GROUP_SEPARATOR}000 EUR"
SUMMARY = f"Lyon combine 25 jours moyens, 5% de rendement estime et un prix moyen de 300{EUR}."
TOP_AGENCIES = (("Agence du reseau", 2), ("Agence Lyon", 1), ("Agence Nice", 1))
STATUSES = (("Clos", 1), ("Inconnu", 1), ("Nouveau", 1), ("Qualifie", 1))
SALES = ((2, "Nice", "Terrain", 50000, 300, dt.date(2026, 2, 1)), (1, "Lyon", "Maison", 100000, 80, dt.date(2025, 1, 5)))

EXPECTED = {
    "top_hotspot": [("Lyon", "Lyon · score 85/100", SUMMARY)],
    "market_report": [(1, "Biens totaux", "4"), (2, "Biens disponibles", "2"), (3, "Prix moyen", "225000.0 EUR"), (4, "Surface moyenne", "163.0 m2"),
                      (5, "Vues moyennes", "53.0"), (6, "Interet acheteur moyen", "76.8"), (7, "Delai moyen estime", "30.0 jours"),
                      (8, "Lyon", "score 85.0, rendement 5.0%, prix moyen 300000.0 EUR"), (9, "Nice", "score 30.3, rendement 2.5%, prix moyen 150000.0 EUR")],
    "network_overview": [(2, 1, 15, 1, "Aix", ("Siege Aix", "Agence Lyon"))],
    "history_or_recommended": [(1, 1, 1, "history"), (1, 2, 2, "history"), (2, 1, 2, "recommended"), (2, 2, 1, "recommended"),
                               (3, 1, 2, "recommended"), (3, 2, 1, "recommended")],
    "client_kpis": [(1, 2, 2, "Lyon", 225000.0), (3, 0, 0, "Lyon", 225000.0)],
    "client_dashboard": [(1, 2, 2, "Lyon", 225000.0, (2, 1), (1, 2), "history"), (3, 0, 0, "Lyon", 225000.0, (), (2, 1), "recommended")],
    "agent_kpis": [(1, 2, "Lyon", 30.0)],
    "manager_kpis": [(4, 1, 1, 76.8)],
    "agent_dashboard": [(1, 2, "Lyon", 30.0, (1,), (2, 1))],
    "manager_dashboard": [(4, 1, 1, 76.8, (3,), STATUSES, TOP_AGENCIES)],
    "home_highlights": [("Lyon", "Lyon · score 85/100", SUMMARY, (2, 1))],
    "market_data_page": [((("Maison", 1, 400000.0, 100), ("Local professionnel", 1, 300000.0, 75), ("Appartement", 1, 200000.0, 50), ("Terrain", 1, 0.0, 8)), SALES)],
    "classify_listings": [(1, "maison", "maison", "/a.jpg"), (2, "appartement", "appartement", "/IMG/property-apartment.svg"),
                          (3, "local-professionnel", "local-professionnel", "/IMG/property-office.svg"), (4, "terrain", "default", "/IMG/property-apartment.svg")],
    "listing_feed": [(1, f"400{EUR}", "5 pieces · 100 m2 · DPE B", ("100 vues/mois", "interet 80/100", "30 jours"), "Lyon", "Villa", "Belle"),
                     (2, f"200{EUR}", "2 pieces · 50 m2 · DPE C", ("50 vues/mois", "interet 90/100", "20 jours"), "Lyon", "Loft", "Description a completer."),
                     (3, f"300{EUR}", "", ("10 vues/mois", "interet 60.5/100", "40 jours"), "Nice", "Plateau", "Description a completer."),
                     (4, "0 EUR", "500 m2", (), "Nice", "Bien sans titre", "Description a completer.")],
    "request_feed": [(1, "nouveau", "01 janv. 2026 10:00", "Ann", "Nouveau"), (2, None, "02 janv. 2026 09:05", "Contact", "Inconnu"),
                     (3, "qualifie", "03 janv. 2026 10:00", "Bea", "Qualifie"), (4, "clos", "date inconnue", "Bea", "Clos")],
    "normalize_searches": [(1, None, "lyon", None, 250000, None, None), (2, None, None, None, None, None, "invalid_number")],
    "answer_lead_queries": [(3, 1, 3), (5, 1, 3), (5, 2, 2)],
    "resolve_role_names": [(7, "Agent", 2), (8, "Chef", None), (9, None, None)],
    "assign_roles": [(1, 2), (3, 1)],
    "identify_requesters": [(3, "b@x.test", None, None), (4, "m@x.test", 2, "Manager"), (6, "z@x.test", None, None)],
    "import_partner_listings": [(5, 5, "P1", "Disponible", 2, None), (6, None, None, None, None, "duplicate_reference"),
                                (7, None, None, None, None, "duplicate_reference"), (8, None, None, None, None, "not_null"), (9, 6, "P2", "", None, None)],
}


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("network"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLES[name].schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_worked_out_values(spark, base, name):
    assert rows_of(getattr(jobs, name)(spark, base)) == sorted(EXPECTED[name], key=repr)


def test_catalogue_cards_follow_the_page(spark, base):
    cards = jobs.catalogue_feed(spark, base).orderBy("rank").collect()
    assert [(c["rank"], c["id"], c["category"]) for c in cards] == [
        (1, 2, "appartement"), (2, 1, "maison"), (3, 3, "local-professionnel"), (4, 4, "default")]
    assert (cards[1]["price_label"], cards[1]["image_url"]) == (f"400{EUR}", "/a.jpg")


def test_market_document(spark, base):
    (page,) = rows_of(jobs.dashboard_document(spark, base))
    summary, analytics, hotspots, types, sales, (sites, *totals) = page
    assert (summary, analytics) == ((4, 2, 225000.0, 163.0), (53.0, 76.8, 30.0))
    assert [h[0] for h in hotspots] == ["Lyon", "Nice"] and [t[0] for t in types] == ["Maison", "Local professionnel", "Appartement", "Terrain"]
    assert sales == SALES
    assert [s[1] for s in sites] == ["Siege Aix", "Agence Lyon"] and totals == [1, 15, "Aix"]


def test_lead_page_digest(spark, base):
    (digest,) = jobs.request_digest(spark, base).collect()
    assert [(i["rank"], i["id"]) for i in digest["items"]] == [(1, 3), (2, 2), (3, 1), (4, 4)] and digest["count"] == 4
    assert tuple(sorted(digest["status_counts"].items())) == STATUSES
    assert tuple(map(tuple, digest["top_agencies"])) == TOP_AGENCIES
    (empty,) = jobs.request_digest(spark, base, email="nobody@x.test").collect()
    assert tuple(empty) == ([], 0, {}, [])


def test_one_account_by_email_or_id(spark, base):
    assert rows_of(jobs.users_with_role(spark, base, email=" m@X.test ")) == [(2, "M@x.test", 3, "Manager", "Manager")]
    assert rows_of(jobs.users_with_role(spark, base, id=3)) == [(3, "n@x.test", None, None, "Client")]
    assert rows_of(jobs.users_with_role(spark, base, email="nobody@x.test")) == []


def test_body_numbers_keep_their_spelling(spark, base):
    leads = {r["seq"]: r for r in jobs.ingest_contact_requests(spark, base).collect()}
    assert (leads[10]["full_name"], leads[10]["property_id"], leads[10]["reject_reason"]) == ("12.50", 1, None)
    assert leads[10]["message"].index("b") < leads[10]["message"].index("a")
    assert leads[11]["reject_reason"] == "invalid_property_id"


def test_imported_partner_listings_are_stored_with_defaults(spark, base, tmp_path):
    for _ in range(2):
        jobs.import_partner_listings(spark, base, target=str(tmp_path))
        listings = {r["id"]: r for r in committed(spark, str(tmp_path), "listings").collect()}
        metrics = {r["property_id"]: tuple(r)[1:] for r in committed(spark, str(tmp_path), "listing_metrics").collect()}
        assert sorted(listings) == [1, 2, 3, 4, 5, 6] and sorted(metrics) == [1, 2, 3, 5, 6]
        assert (listings[5]["status"], listings[5]["agency_id"], listings[5]["created_at"], listings[5]["rooms"]) == ("Disponible", 2, AT, None)
        assert metrics[5] == (0, 12.5, 0, 0.0, 0.0) and metrics[6] == (0, 0.0, 0, 0.0, 0.0)
        assert committed(spark, str(tmp_path), "rejected").count() == 3


def test_visits_end_after_more_than_the_pause(spark):
    minutes = {1: 0, 2: 30, 3: 60, 4: 91}
    views = [(seq, "a@x.test", seq % 2, AT + dt.timedelta(minutes=m)) for seq, m in minutes.items()]
    other = [(5, "", 1, AT), (6, None, 1, AT), (7, "b@x.test", 1, AT)]
    frame = spark.createDataFrame([*views, views[0], *other], TABLES["listing_views"].schema)
    assert rows_of(visitor_sessions(frame)) == [
        ("a@x.test", AT, AT + dt.timedelta(minutes=60), 3, 2), ("a@x.test", AT + dt.timedelta(minutes=91), AT + dt.timedelta(minutes=91), 1, 1),
        ("b@x.test", AT, AT, 1, 1)]


def test_age_bands_include_their_lower_limit(spark, base):
    ages = {"2026-01-31 00:00:00": "under 1 day", "2026-01-30 00:00:00": "1 to 7 days", "2026-01-24 00:00:00": "7 to 30 days",
            "2026-01-01 00:00:00": "30 days and more", "2026-02-05 00:00:00": "under 1 day", "soon": "unknown"}
    leads = [(i, None, "n", "e@x.test", None, None, "m", "Relance", created) for i, created in enumerate(ages)]
    tables = read_tables(spark, base, "listings", "agencies")
    got = response_backlog(spark.createDataFrame(leads, TABLES["contact_requests"].schema), *tables, as_of=dt.datetime(2026, 1, 31, tzinfo=dt.timezone.utc))
    assert {r["age_band"]: r["lead_count"] for r in got.collect()} == Counter(ages.values())
