"""Table maintenance: idempotent loads under unique rules, constraint
reports and cascading deletes.

Loads follow the rule of a store that inserts rows one at a time and
ignores a row that collides with an already inserted one. With several
unique keys a row may be skipped only because of a row that was itself
kept, so the outcome is computed as a fixpoint rather than a plain
"first row per key": each round keeps every undecided row that comes
first among the undecided rows of all its key groups and skips every row
that meets an already kept row; undecided rows carry on. Rows only ever
compare within one key group, each round is two shuffles, and the number
of rounds is the length of the longest chain of collisions (one or two in
practice). Between rounds the state is checkpointed to cut the lineage.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hestia.operators.ids import first_error, next_ids
from hestia.sources.schemas import ROLES, TABLES
from hestia.sources.storage import checkpointed, stored

KEPT, SKIPPED, OPEN = "kept", "skipped", "open"


class ForeignKeyViolation(RuntimeError):
    """A load that would store a reference to a missing parent row."""


@dataclass(frozen=True)
class UniqueRule:
    reason: str
    columns: tuple[str, ...]
    when: Column | None = None

    def value(self) -> Column:
        cols = [F.col(c) for c in self.columns]
        present = F.lit(True)
        for c in cols:
            present = present & c.isNotNull()
        if self.when is not None:
            present = present & self.when
        return F.when(present, F.to_json(F.struct(*cols)))


def _checkpoint(df: DataFrame) -> DataFrame:
    return checkpointed(df)


def sequential_insert(rows: DataFrame, order: list[str], rules: list[UniqueRule],
                      required: tuple[str, ...] = (),
                      existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept, skipped) for inserting ``rows`` one at a time in ``order``.

    A row with a NULL in a ``required`` column is skipped as 'not_null'. A
    row colliding on any rule with a kept row (or a row of ``existing``,
    which counts as already inserted) is skipped with the reason of the
    first such rule. NULLs in a key never collide, as in SQL.
    """
    cols = rows.columns
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    batch = rows.withColumn("_null", missing).withColumn("_src", F.lit(1))
    # A total order: source, declared order, then a tie number among rows
    # equal in the declared order (identical rows are interchangeable).
    tie = F.row_number().over(Window.partitionBy(*order).orderBy(
        F.xxhash64(*[F.col(c) for c in cols])))
    batch = batch.withColumn("_tie", tie)
    if existing is not None:
        old = (existing.select(*cols).withColumn("_null", F.lit(False))
               .withColumn("_src", F.lit(0)).withColumn("_tie", F.lit(0)))
        batch = old.unionByName(batch)
    batch = batch.withColumn("_ord", F.struct("_src", *order, "_tie"))
    batch = _checkpoint(batch)

    live = batch.filter(~F.col("_null"))
    pairs = live.select("_ord", F.explode(F.array(*[
        F.struct(F.lit(i).alias("ki"), r.value().alias("kv")) for i, r in enumerate(rules)]))
        .alias("p")).select("_ord", "p.*").filter(F.col("kv").isNotNull())
    pairs = _checkpoint(pairs)
    state = live.select("_ord", F.when(F.col("_src") == 0, F.lit(KEPT))
                        .otherwise(F.lit(OPEN)).alias("_state"))
    state = _checkpoint(state)
    while True:
        p = pairs.join(state, "_ord")
        groups = p.groupBy("ki", "kv").agg(
            F.max((F.col("_state") == KEPT).cast("int")).alias("_has_kept"),
            F.min(F.when(F.col("_state") == OPEN, F.col("_ord"))).alias("_first"))
        verdict = (p.filter(F.col("_state") == OPEN).join(groups, ["ki", "kv"])
                   .groupBy("_ord").agg(
                       F.max(F.col("_has_kept") == 1).alias("_hit"),
                       F.min(F.col("_ord") == F.col("_first")).alias("_first_everywhere")))
        nxt = state.join(verdict, "_ord", "left").select(
            "_ord",
            F.when(F.col("_state") != OPEN, F.col("_state"))
             .when(F.col("_hit"), F.lit(SKIPPED))
             .when(F.col("_first_everywhere").isNull() | F.col("_first_everywhere"), F.lit(KEPT))
             .otherwise(F.lit(OPEN)).alias("_state"))
        state = _checkpoint(nxt)
        if state.filter(F.col("_state") == OPEN).limit(1).count() == 0:
            break

    kept_pairs = pairs.join(state.filter(F.col("_state") == KEPT), "_ord")
    first_kept = kept_pairs.groupBy("ki", "kv").agg(F.min("_ord").alias("_kmin"))
    skipped_pairs = (pairs.join(state.filter(F.col("_state") == SKIPPED), "_ord")
                     .join(first_kept, ["ki", "kv"])
                     .filter(F.col("_kmin") < F.col("_ord"))
                     .groupBy("_ord").agg(F.min("ki").alias("_rule")))
    reason_of = F.lit(None).cast("string")
    for i, r in reversed(list(enumerate(rules))):
        reason_of = F.when(F.col("_rule") == i, F.lit(r.reason)).otherwise(reason_of)
    fresh = batch.filter(F.col("_src") == 1)
    labelled = fresh.join(state, "_ord", "left").join(skipped_pairs, "_ord", "left")
    kept = labelled.filter(F.col("_state") == KEPT).select(*cols)
    skipped = labelled.filter(F.col("_null") | (F.col("_state") == SKIPPED)).select(
        *cols, F.when(F.col("_null"), F.lit("not_null")).otherwise(reason_of).alias("reason"))
    return kept, skipped


def load_sales_history(sales: DataFrame, existing: DataFrame | None = None):
    """(kept, skipped) of a sales batch: unique id and unique
    (city, property_type, sold_at, sale_price), exact text."""
    rules = [UniqueRule("duplicate_id", ("id",)),
             UniqueRule("duplicate_key", ("city", "property_type", "sold_at", "sale_price"))]
    return sequential_insert(sales, ["id"], rules, TABLES["sales_history"].required, existing)


def load_agencies(agencies: DataFrame, existing: DataFrame | None = None):
    """(kept, skipped) of an agencies batch: unique id and exact name."""
    rules = [UniqueRule("duplicate_id", ("id",)), UniqueRule("duplicate_name", ("name",))]
    return sequential_insert(agencies, ["id"], rules, TABLES["agencies"].required, existing)


def load_listings(listings: DataFrame, agencies: DataFrame, existing: DataFrame | None = None, strict: bool = False):
    """(kept, skipped, unknown) of a listings batch: unique id and reference.

    A kept row that names an agency which does not exist is kept without one, and
    listed in unknown (id, agency_id). With `strict` such a row raises
    ForeignKeyViolation instead, before anything is written.
    """
    rules = [UniqueRule("duplicate_id", ("id",)),
             UniqueRule("duplicate_reference", ("reference",))]
    kept, skipped = sequential_insert(listings, ["id"], rules, TABLES["listings"].required,
                                      existing)
    known = agencies.select(F.col("id").alias("_agency")).distinct()
    # Rows without an agency would all meet in one task of the join.
    unknown = (kept.filter(F.col("agency_id").isNotNull())
               .join(known, F.col("agency_id") == F.col("_agency"), "left_anti").select("id", "agency_id"))
    if strict and (bad := unknown.limit(5).collect()):
        raise ForeignKeyViolation(
            "listings.agency_id names no agency, e.g. "
            + ", ".join(f"listing {r['id']} -> agency {r['agency_id']}" for r in bad))
    columns = [F.col("_agency").alias(c) if c == "agency_id" else F.col(c) for c in kept.columns]
    return kept.join(known, F.col("agency_id") == F.col("_agency"), "left").select(*columns), skipped, unknown


def load_listing_media(media: DataFrame, existing: DataFrame | None = None):
    """(kept, skipped) of an images batch: unique id, unique (listing, url)
    and at most one primary image per listing."""
    rules = [UniqueRule("duplicate_id", ("id",)),
             UniqueRule("duplicate_url", ("property_id", "url")),
             UniqueRule("duplicate_primary", ("property_id",), F.col("is_primary") == 1)]
    return sequential_insert(media, ["id"], rules, TABLES["listing_media"].required, existing)


def append_new_requests(requests: DataFrame, existing: DataFrame | None = None):
    """(kept, skipped) of a lead batch: a lead is a re-sent copy when an
    earlier kept lead has the same (email, full_name, created_at) text."""
    rules = [UniqueRule("duplicate_request", ("email", "full_name", "created_at"))]
    return sequential_insert(requests, ["id"], rules, (), existing)


# ---- new rows from other sources ------------------------------------------

def resolve_keys(rows: DataFrame, parents: DataFrame, name: str, natural_key: str, out: str, keep_unmatched: bool = True) -> DataFrame:
    """rows with `out`, the id of the parent whose natural key equals column `name` exactly.

    The lowest id counts if several parents share the key. Rows without a parent get
    NULL, or are dropped unless `keep_unmatched`.
    """
    ids = parents.where(F.col(natural_key).isNotNull()).groupBy(F.col(natural_key).alias("_key")).agg(F.min("id").alias(out))
    return rows.join(ids, F.col(name) == F.col("_key"), "left" if keep_unmatched else "inner").drop("_key")


def apply_defaults(rows: DataFrame, table: str) -> DataFrame:
    """rows with exactly the columns of a table: absent or NULL values get the
    declared default, or stay NULL where the table declares none."""
    spec = TABLES[table]
    defaults = dict(spec.defaults)

    def value(column: str, kind) -> Column:
        given = F.col(column) if column in rows.columns else F.lit(None)
        return F.coalesce(given, F.lit(defaults.get(column))).cast(kind).alias(column)

    return rows.select(*[value(c, t) for c, t in spec.columns])


PARTNER_REQUIRED = ("reference", "title", "type", "city", "price")


def import_partner_listings(partners: DataFrame, listings: DataFrame, agencies: DataFrame) -> DataFrame:
    """Every row of a partner catalogue with its new listing id or the reason it is skipped.

    In order of id, a row is skipped for a missing reference, title, type, city or price
    ('not_null'), or for a reference that a listing or an earlier accepted row has
    ('duplicate_reference'). Accepted rows get listing_id above the largest one, the
    id of the agency they name (NULL if unknown) and default values. Other columns
    stay as given.
    """
    same_id = Window.partitionBy("id").orderBy(F.xxhash64(*partners.columns))
    rows = partners.withColumn("_copy", F.row_number().over(same_id))
    complete = reduce(Column.__and__, [F.col(c).isNotNull() for c in PARTNER_REQUIRED])
    # A minimum per reference is taken before the shuffle, however often a reference is sent.
    first = (rows.where(complete).groupBy("reference").agg(F.min(F.struct("id", "_copy")).alias("first"))
             .join(listings.select("reference"), "reference", "left_anti").select("first.*", F.lit(True).alias("_new")))
    # Ids are given to stored rows, so both halves see the same verdict.
    decided = stored(rows.join(first, ["id", "_copy"], "left").withColumn("reject_reason", first_error(
        (~complete, "not_null"), (F.col("_new").isNull(), "duplicate_reference"))).drop("_copy", "_new"), "import_partner_listings")
    accepted = next_ids(decided.where("reject_reason is null"), "id", listings, out="listing_id")
    accepted = resolve_keys(accepted, agencies, "agency_name", "name", "agency_id")
    accepted = accepted.withColumn("status", F.coalesce("status", F.lit(dict(TABLES["listings"].defaults)["status"])))
    skipped = decided.where("reject_reason is not null").select("id", "reject_reason")
    return accepted.unionByName(skipped, allowMissingColumns=True)


def partner_tables(imported: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(listings rows, listing_metrics rows) of the accepted partner listings."""
    new = imported.where("reject_reason is null")
    listings = new.withColumns({"id": F.col("listing_id"), "created_at": F.col("received_at"), "updated_at": F.col("received_at")})
    metrics = new.select(F.col("listing_id").alias("property_id"), "buyer_interest_score")
    return apply_defaults(listings, "listings"), apply_defaults(metrics, "listing_metrics")


# ---- constraint report ----------------------------------------------------

CHECKED_TABLES = ("agencies", "network_sites", "listings", "listing_media", "listing_metrics",
                  "sales_history", "contact_requests", "accounts", "account_roles")
SITE_TYPES = ("Siege", "Agence")


def _declared_rules() -> list[tuple[str, str, str, tuple[str, ...], str | None]]:
    """(table, rule, kind, columns, parent table) of every rule; kinds are 'row', 'key' and 'parent'."""
    rules = []
    for name in CHECKED_TABLES:
        spec = TABLES[name]
        rules += [(name, f"not_null:{c}", "row", (c,), None) for c in spec.required]
        rules.append((name, f"primary_key:{','.join(spec.primary_key)}", "key", spec.primary_key, None))
        rules += [(name, f"unique:{','.join(u)}", "key", u, None) for u in spec.unique]
        rules += [(name, f"foreign_key:{column}", "parent", (column,), parent) for column, parent, _ in spec.foreign_keys]
    return rules + [("network_sites", "check:site_type", "row", ("site_type",), None),
                    ("listing_media", "one_primary:property_id", "key", ("property_id",), None),
                    ("account_roles", "foreign_key:role_id", "row", ("role_id",), None)]


def _broken(rule: str, column: str) -> Column:
    """Whether a row by itself breaks a rule."""
    if rule == "check:site_type":
        return ~F.coalesce(F.col(column).isin(*SITE_TYPES), F.lit(False))
    if rule == "foreign_key:role_id":
        return ~F.col(column).isin(*[r for r, _ in ROLES])
    return F.col(column).isNull()


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rule, violations) for every declared rule that is broken.

    One pass over each table lists its keys and references as (rule, key), with 128-bit
    hashes as keys; counting them is the only shuffle of rows. A key counts when it stands
    there twice, a reference when no parent row has it. What rows break by themselves is
    counted where they lie.
    """
    rules = _declared_rules()
    listed, counted = [], []
    for name in CHECKED_TABLES:
        keys, rows = [], []
        for number, (table, rule, kind, columns, parent) in enumerate(rules):
            def key(columns: tuple[str, ...], own: int, number: int = number) -> Column:
                return F.struct(F.lit(number).alias("rule"), F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"),
                                F.lit(own).alias("rows"), F.lit(1 - own).alias("parents"))

            if table == name and kind == "row":
                rows.append(F.struct(F.lit(number).alias("rule"), F.count_if(_broken(rule, columns[0])).alias("violations")))
            elif table == name:
                present = reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])
                keys.append(F.when(present & (F.col("is_primary") == 1) if rule.startswith("one_primary") else present, key(columns, 1)))
            if parent == name:
                keys.append(key(TABLES[name].primary_key, 0))
        listed.append(tables[name].select(F.explode(F.array(*keys)).alias("key")).where("key is not null").select("key.*"))
        counted.append(tables[name].agg(F.array(*rows).alias("found")).select(F.inline("found")))
    of = lambda place: F.element_at(F.array(*[F.lit(r[place]) for r in rules]), F.col("rule") + 1)
    keys = (reduce(DataFrame.unionByName, listed).groupBy("rule", "a", "b").agg(F.sum("rows").alias("rows"), F.sum("parents").alias("parents"))
            .where(F.when(of(2) == "key", F.col("rows") > 1).otherwise(F.col("parents") == 0)).groupBy("rule").agg(F.sum("rows").alias("violations")))
    return (reduce(DataFrame.unionByName, [keys, *counted]).where("violations > 0")
            .select(of(0).alias("table_name"), of(1).alias("rule"), "violations"))


# ---- cascading deletes -----------------------------------------------------

def cascade_delete_agencies(agencies: DataFrame, sites: DataFrame, listings: DataFrame,
                            sales: DataFrame, city: str = "Ajaccio"):
    """Delete the agencies of one city with their IT sites unless a listing
    or a sale names them.

    Returns (report, next_agencies, next_sites); the report has agency_id,
    deleted, blocked_by ('listings' first, then 'sales_history') and
    sites_removed.
    """
    req = agencies.filter(F.col("city") == city).select(F.col("id").alias("agency_id"))
    by_listing = listings.select("agency_id").distinct().withColumn("_l", F.lit(True))
    by_sale = sales.select("agency_id").distinct().withColumn("_s", F.lit(True))
    n_sites = sites.groupBy("agency_id").agg(F.count(F.lit(1)).alias("_n"))
    flags = (req.join(by_listing, "agency_id", "left").join(by_sale, "agency_id", "left")
             .join(n_sites, "agency_id", "left"))
    blocked = (F.when(F.col("_l").isNotNull(), F.lit("listings"))
                .when(F.col("_s").isNotNull(), F.lit("sales_history")))
    report = flags.select("agency_id", blocked.isNull().alias("deleted"),
                          blocked.alias("blocked_by"),
                          F.when(blocked.isNull(), F.coalesce("_n", F.lit(0)))
                           .otherwise(F.lit(0)).cast("long").alias("sites_removed"))
    gone = report.filter("deleted").select("agency_id")
    next_agencies = agencies.join(gone.withColumnRenamed("agency_id", "id"), "id", "left_anti")
    next_sites = sites.join(gone, "agency_id", "left_anti")
    return report, next_agencies, next_sites


def cascade_delete_listings(listings: DataFrame, media: DataFrame, metrics: DataFrame,
                            requests: DataFrame, status: str = "Vendu"):
    """Delete listings of one status with their images and metrics unless a
    stored lead points at them.

    Returns (report, next_listings, next_media, next_metrics); the report
    has property_id, deleted, media_removed and metrics_removed.
    """
    req = listings.filter(F.col("status") == status).select(F.col("id").alias("property_id"))
    leads = requests.select("property_id").distinct().withColumn("_r", F.lit(True))
    n_media = media.groupBy("property_id").agg(F.count(F.lit(1)).alias("_m"))
    n_metrics = metrics.groupBy("property_id").agg(F.count(F.lit(1)).alias("_k"))
    flags = (req.join(leads, "property_id", "left").join(n_media, "property_id", "left")
             .join(n_metrics, "property_id", "left"))
    deleted = F.col("_r").isNull()
    report = flags.select(
        "property_id", deleted.alias("deleted"),
        F.when(deleted, F.coalesce("_m", F.lit(0))).otherwise(F.lit(0)).cast("long")
         .alias("media_removed"),
        F.when(deleted, F.coalesce("_k", F.lit(0))).otherwise(F.lit(0)).cast("long")
         .alias("metrics_removed"))
    gone = report.filter("deleted").select("property_id")
    return (report,
            listings.join(gone.withColumnRenamed("property_id", "id"), "id", "left_anti"),
            media.join(gone, "property_id", "left_anti"),
            metrics.join(gone, "property_id", "left_anti"))


# ---- reference SQL (DuckDB) stating the expected results ----------------
# With unique ids (as the stored tables promise) sequential insertion under
# one more key reduces to "first row per key in id order".

LOAD_SALES_HISTORY_SQL = """
SELECT * FROM sales_history
WHERE id IS NOT NULL AND property_type IS NOT NULL AND city IS NOT NULL
  AND sale_price IS NOT NULL AND surface_m2 IS NOT NULL AND sold_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, property_type, sold_at, sale_price ORDER BY id) = 1
"""

LOAD_AGENCIES_SQL = """
SELECT * FROM agencies
WHERE id IS NOT NULL AND name IS NOT NULL AND city IS NOT NULL AND created_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1
"""

APPEND_NEW_REQUESTS_SQL = """
SELECT id, property_id, full_name, email, phone, preferred_contact, message, status, created_at
FROM contact_requests
QUALIFY row_number() OVER (PARTITION BY email, full_name, created_at ORDER BY id) = 1
"""

IMPORT_PARTNER_LISTINGS_SQL = """
WITH p AS (
  SELECT *, reference IS NOT NULL AND title IS NOT NULL AND type IS NOT NULL AND city IS NOT NULL
            AND price IS NOT NULL AS complete
  FROM partner_listings),
d AS (
  SELECT *, CASE WHEN NOT complete THEN 'not_null'
                 WHEN reference IN (SELECT reference FROM listings WHERE reference IS NOT NULL)
                      OR row_number() OVER (PARTITION BY complete, reference ORDER BY id) > 1
                 THEN 'duplicate_reference' END AS reject_reason
  FROM p)
SELECT id, (SELECT coalesce(max(id), 0) FROM listings) + row_number() OVER (ORDER BY id) AS listing_id,
       reference, coalesce(status, 'Disponible') AS status,
       (SELECT min(a.id) FROM agencies a WHERE a.name = d.agency_name) AS agency_id, NULL AS reject_reason
FROM d WHERE reject_reason IS NULL
UNION ALL
SELECT id, NULL, NULL, NULL, NULL, reject_reason FROM d WHERE reject_reason IS NOT NULL
"""

CASCADE_DELETE_AGENCIES_SQL = """
SELECT a.id AS agency_id,
       NOT (EXISTS (SELECT 1 FROM listings l WHERE l.agency_id = a.id)
            OR EXISTS (SELECT 1 FROM sales_history s WHERE s.agency_id = a.id)) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM listings l WHERE l.agency_id = a.id) THEN 'listings'
            WHEN EXISTS (SELECT 1 FROM sales_history s WHERE s.agency_id = a.id)
            THEN 'sales_history' END AS blocked_by,
       CASE WHEN EXISTS (SELECT 1 FROM listings l WHERE l.agency_id = a.id)
              OR EXISTS (SELECT 1 FROM sales_history s WHERE s.agency_id = a.id) THEN 0
            ELSE (SELECT count(*) FROM network_sites n WHERE n.agency_id = a.id) END
         AS sites_removed
FROM agencies a WHERE a.city = 'Ajaccio'
"""

CASCADE_DELETE_LISTINGS_SQL = """
SELECT l.id AS property_id,
       NOT EXISTS (SELECT 1 FROM contact_requests r WHERE r.property_id = l.id) AS deleted,
       CASE WHEN EXISTS (SELECT 1 FROM contact_requests r WHERE r.property_id = l.id) THEN 0
            ELSE (SELECT count(*) FROM listing_media m WHERE m.property_id = l.id) END
         AS media_removed,
       CASE WHEN EXISTS (SELECT 1 FROM contact_requests r WHERE r.property_id = l.id) THEN 0
            ELSE (SELECT count(*) FROM listing_metrics m WHERE m.property_id = l.id) END
         AS metrics_removed
FROM listings l WHERE l.status = 'Vendu'
"""
