"""Declared schemas of the twelve stored and received tables.

Each table carries its column types, its required (never NULL) columns,
its unique keys, its foreign keys and its default values as plain data, so that loading,
constraint checking and cascading deletes read the rules from one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()
TS = T.TimestampType()
DT = T.DateType()
B = T.BinaryType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    required: tuple[str, ...]
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = field(default=())
    # Values of columns that a new row leaves out.
    defaults: tuple[tuple[str, str | int], ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t, c not in self.required) for c, t in self.columns]
        )

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


AGENCIES = TableSpec(
    "agencies",
    (("id", L), ("name", S), ("city", S), ("region", S), ("phone", S),
     ("email", S), ("created_at", TS)),
    required=("id", "name", "city", "created_at"),
    primary_key=("id",),
    unique=(("name",),),
)

NETWORK_SITES = TableSpec(
    "network_sites",
    (("agency_id", L), ("site_type", S), ("workstations_count", L),
     ("printers_count", L), ("vpn_enabled", I), ("notes", S)),
    required=("agency_id", "site_type", "workstations_count", "printers_count",
              "vpn_enabled"),
    primary_key=("agency_id",),
    foreign_keys=(("agency_id", "agencies", "id"),),
    defaults=(("printers_count", 1), ("vpn_enabled", 1)),
)

LISTINGS = TableSpec(
    "listings",
    (("id", L), ("reference", S), ("title", S), ("type", S), ("city", S),
     ("postal_code", S), ("price", L), ("surface_m2", L), ("rooms", L),
     ("status", S), ("description", S), ("energy_class", S),
     ("created_at", TS), ("updated_at", TS), ("agency_id", L)),
    required=("id", "reference", "title", "type", "city", "price", "status",
              "created_at", "updated_at"),
    primary_key=("id",),
    unique=(("reference",),),
    foreign_keys=(("agency_id", "agencies", "id"),),
    defaults=(("status", "Disponible"),),
)

LISTING_MEDIA = TableSpec(
    "listing_media",
    (("id", L), ("property_id", L), ("url", S), ("alt_text", S), ("is_primary", I)),
    required=("id", "property_id", "url", "is_primary"),
    primary_key=("id",),
    unique=(("property_id", "url"),),
    foreign_keys=(("property_id", "listings", "id"),),
    defaults=(("is_primary", 0),),
)

LISTING_METRICS = TableSpec(
    "listing_metrics",
    (("property_id", L), ("monthly_views", L), ("buyer_interest_score", D),
     ("estimated_days_on_market", L), ("estimated_rent_yield", D),
     ("district_score", D)),
    required=("property_id", "monthly_views", "buyer_interest_score",
              "estimated_days_on_market", "estimated_rent_yield", "district_score"),
    primary_key=("property_id",),
    foreign_keys=(("property_id", "listings", "id"),),
    defaults=(("monthly_views", 0), ("buyer_interest_score", 0), ("estimated_days_on_market", 0),
              ("estimated_rent_yield", 0), ("district_score", 0)),
)

SALES_HISTORY = TableSpec(
    "sales_history",
    (("id", L), ("property_type", S), ("city", S), ("sale_price", L),
     ("surface_m2", L), ("sold_at", DT), ("agency_id", L)),
    required=("id", "property_type", "city", "sale_price", "surface_m2", "sold_at"),
    primary_key=("id",),
    unique=(("city", "property_type", "sold_at", "sale_price"),),
    foreign_keys=(("agency_id", "agencies", "id"),),
)

CONTACT_REQUESTS = TableSpec(
    "contact_requests",
    (("id", L), ("property_id", L), ("full_name", S), ("email", S), ("phone", S),
     ("preferred_contact", S), ("message", S), ("status", S), ("created_at", S)),
    required=("id", "full_name", "email", "message", "status", "created_at"),
    primary_key=("id",),
    foreign_keys=(("property_id", "listings", "id"),),
    defaults=(("status", "Nouveau"),),
)

LISTING_VIEWS = TableSpec(
    "listing_views",
    (("seq", L), ("owner", S), ("property_id", L), ("viewed_at", TS)),
    required=("seq", "property_id", "viewed_at"),
)

ACCOUNTS = TableSpec(
    "accounts",
    (("id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone", S),
     ("password_hash", S), ("status", S), ("created_at", TS)),
    required=("id", "first_name", "last_name", "email", "password_hash", "status",
              "created_at"),
    primary_key=("id",),
    unique=(("email",),),
    defaults=(("status", "Actif"),),
)

ACCOUNT_ROLES = TableSpec(
    "account_roles",
    (("user_id", L), ("role_id", L)),
    required=("user_id", "role_id"),
    primary_key=("user_id", "role_id"),
    foreign_keys=(("user_id", "accounts", "id"),),
)

API_PAYLOADS = TableSpec(
    "api_payloads",
    (("seq", L), ("received_at", TS), ("method", S), ("path", S), ("query", S),
     ("body", S)),
    required=("seq", "received_at", "method", "path"),
)

IMAGE_UPLOADS = TableSpec(
    "image_uploads",
    (("seq", L), ("property_id", L), ("file_name", S), ("mime_type", S),
     ("data", B), ("uploaded_at", TS)),
    required=("seq", "property_id", "file_name", "data", "uploaded_at"),
)

LISTING_REVISIONS = TableSpec(
    "listing_revisions",
    (("revision_id", L), ("property_id", L), ("changed_at", TS), ("title", S), ("city", S), ("price", L)),
    required=("revision_id", "property_id", "changed_at", "title", "city", "price"),
    primary_key=("revision_id",),
)

PARTNER_LISTINGS = TableSpec(
    "partner_listings",
    (("id", L), ("reference", S), ("title", S), ("type", S), ("city", S), ("price", L), ("surface_m2", L),
     ("status", S), ("agency_name", S), ("buyer_interest_score", D), ("received_at", TS)),
    required=("id", "received_at"),
    primary_key=("id",),
)

# The tables that the site itself stores or receives.
DOMAIN_TABLES = ("agencies", "network_sites", "listings", "listing_media", "listing_metrics", "sales_history",
                 "contact_requests", "listing_views", "accounts", "account_roles", "api_payloads", "image_uploads")

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (AGENCIES, NETWORK_SITES, LISTINGS, LISTING_MEDIA, LISTING_METRICS,
              SALES_HISTORY, CONTACT_REQUESTS, LISTING_VIEWS, ACCOUNTS,
              ACCOUNT_ROLES, API_PAYLOADS, IMAGE_UPLOADS, LISTING_REVISIONS, PARTNER_LISTINGS)
}

# Role vocabulary: role id and its exact name.
ROLES: tuple[tuple[int, str], ...] = (
    (1, "Client"),
    (2, "Agent"),
    (3, "Manager"),
    (4, "Admin IT"),
)
