"""Per-visitor viewing history and its fallback to recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hestia.operators.listings import AVAILABLE, ranked
from hestia.sources.storage import checkpointed

BUSIEST = 1000
GUEST = "guest"
HISTORY_COLUMNS = ["owner", "rank", "property_id", "title", "city", "price", "type",
                   "agency_name"]


def owner_key(owner: Column) -> Column:
    """The view's owner, or 'guest' when NULL or empty."""
    return F.when(owner.isNull() | (owner == ""), F.lit(GUEST)).otherwise(owner)


def latest_views(views: DataFrame) -> DataFrame:
    """(owner, property_id, last_at, last_seq): the latest view of every
    listing by every owner. A max is idempotent, so repeated rows count once;
    the aggregation is partial on the map side, so a hot owner or listing
    shuffles one row per map task."""
    return (views.select(owner_key(F.col("owner")).alias("owner"), "property_id",
                         F.struct(F.col("viewed_at").alias("last_at"),
                                  F.col("seq").alias("last_seq")).alias("_last"))
            .groupBy("owner", "property_id").agg(F.max("_last").alias("_last"))
            .select("owner", "property_id", "_last.*"))


def top_recent(latest: DataFrame, listings: DataFrame, agencies: DataFrame,
               k: int = 6) -> DataFrame:
    """The k newest existing listings per owner, with current details."""
    lst = listings.select(F.col("id").alias("property_id"), "title", "city", "price", "type",
                          "agency_id")
    existing = latest.join(lst, "property_id")
    top = ranked(existing, [F.col("last_at").desc(), F.col("last_seq").desc()], k,
                 partition=["owner"])
    ag = agencies.select(F.col("id").alias("agency_id"), F.col("name").alias("agency_name"))
    return top.join(ag, "agency_id", "left").select(*HISTORY_COLUMNS)


def recently_viewed(views: DataFrame, listings: DataFrame, agencies: DataFrame,
                    k: int = 6) -> DataFrame:
    """Per owner the last k distinct existing listings viewed, newest first.

    A repeat view moves a listing to the front; a late arrival falls into
    place by its view time; ties on time go to the larger seq.
    """
    return top_recent(latest_views(views), listings, agencies, k)


def history_or_recommended(accounts: DataFrame, history: DataFrame, recommended: DataFrame,
                           n: int = 3) -> DataFrame:
    """(user_id, rank, property_id, source) for every account: its history
    (owner equal to its email), else the first n recommended listings.

    The recommended rows are at most n, so they are broadcast to the
    accounts without history.
    """
    users = accounts.select(F.col("id").alias("user_id"), F.col("email").alias("owner"))
    seen = users.join(history.select("owner", "rank", "property_id"), "owner").select(
        "user_id", "rank", "property_id", F.lit("history").alias("source"))
    owners = history.select("owner").distinct()
    rec = recommended.filter(F.col("rank") <= n).select("rank", F.col("id").alias("property_id"))
    fallback = (users.join(owners, "owner", "left_anti").crossJoin(F.broadcast(rec))
                .select("user_id", "rank", "property_id", F.lit("recommended").alias("source")))
    return seen.unionByName(fallback)


def views_as_shown(views: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every view with the title, city and price that its listing showed then.

    Views and revisions of a listing are sorted by time together, and each view
    takes the last revision before it; one at the same moment counts, and of several
    the one with the largest id. Views from before the first revision get NULLs. Copies
    of a view lie next to each other in that order, so they are dropped on the way.

    A listing with a large share of the views is cut into days. The revision in
    force when a day begins is carried into it, so the days can be sorted apart.
    """
    views = views.select("seq", owner_key(F.col("owner")).alias("owner"), "property_id", F.col("viewed_at").alias("at"))
    shown = F.struct("title", "city", "price")
    changes = (revisions.where("property_id is not null and changed_at is not null")
               .select("property_id", F.col("changed_at").alias("at"), "revision_id", shown.alias("shown")))

    # At most BUSIEST listings can each have this share of the views, so they fit a broadcast.
    counts = checkpointed(views.groupBy("property_id").agg(F.count("*").alias("views")))
    total = counts.agg(F.sum("views")).first()[0] or 0
    busy = F.broadcast(counts.where(F.col("views") * BUSIEST > total).select(F.col("property_id").alias("_busy")))
    day = F.when(F.col("_busy").isNotNull(), F.unix_date(F.col("at").cast("date"))).otherwise(0)
    sliced = lambda rows: rows.join(busy, F.col("property_id") == F.col("_busy"), "left").withColumn("day", day)
    views, changes = sliced(views), sliced(changes)

    starts = views.where("_busy is not null").select("property_id", "day").distinct()
    own = changes.where("_busy is not null")
    # One row per day of a busy listing, and its revisions: the last one of an earlier day is carried over.
    before = Window.partitionBy("property_id").orderBy("day", F.col("revision_id").isNotNull(), "at", "revision_id")
    carried = (own.select("property_id", "day", "at", "revision_id", "shown")
               .unionByName(starts, allowMissingColumns=True)
               .withColumn("shown", F.last("shown", ignorenulls=True).over(before))
               .where("revision_id is null and shown is not null").select("property_id", "day", "shown"))

    events = (views.select("property_id", "day", "at", F.lit(True).alias("viewed"), "seq", "owner")
              .unionByName(changes.select("property_id", "day", "at", "revision_id", "shown", F.lit(False).alias("viewed")), allowMissingColumns=True)
              .unionByName(carried.withColumn("viewed", F.lit(False)), allowMissingColumns=True))
    order = Window.partitionBy("property_id", "day").orderBy("at", "viewed", "revision_id", "seq")
    return (events.withColumn("shown", F.last("shown", ignorenulls=True).over(order))
            .withColumn("_previous", F.lag("seq").over(order)).where(F.col("viewed") & ~F.col("seq").eqNullSafe(F.col("_previous")))
            .select("seq", "owner", "property_id", F.col("at").alias("viewed_at"), "shown.title", "shown.city", "shown.price"))


def visitor_sessions(views: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Signed-in visitors' views grouped into visits: owner, started_at, ended_at, view_count, listing_count.

    A visit ends when its next view would come more than `pause` later; a pause of exactly
    that length continues it. Copies of a view count once, and views without an owner are left out.

    Views are sorted by owner and day, so a visitor with a large share of them is spread over
    many tasks. Copies of a view lie next to each other in that order, so they are dropped on the way.
    Only the first visit of a day can continue an earlier one: visits close enough to midnight are
    chained by their first and last views, and then counted as one.
    """
    gap = F.expr(f"interval {pause}")
    begins = lambda at, previous: previous.isNull() | (at > previous + gap)
    # The order names every column, so both uses below need the same columns and share one shuffle.
    by_time = Window.partitionBy("owner", "day").orderBy("viewed_at", "seq", "property_id")
    signed_in = (views.where("owner != ''").select("owner", F.to_date("viewed_at").alias("day"), "viewed_at", "seq", "property_id").where("day is not null")
                 .withColumns({"previous": F.lag("viewed_at").over(by_time), "copied": F.lag("seq").over(by_time)})
                 .withColumn("begin", F.max(F.when(begins(F.col("viewed_at"), F.col("previous")), F.col("viewed_at"))).over(by_time))
                 .where(F.col("previous").isNull() | ~F.col("seq").eqNullSafe(F.col("copied"))))
    near_midnight = (F.col("begin") <= F.col("day").cast("timestamp") + gap) | (F.col("end") + gap >= F.date_add("day", 1).cast("timestamp"))
    of_owner = Window.partitionBy("owner").orderBy("begin")
    continued = (signed_in.groupBy("owner", "day", "begin").agg(F.max("viewed_at").alias("end")).where(near_midnight)
                 .withColumn("new", begins(F.col("begin"), F.lag("end").over(of_owner)))
                 .withColumn("started_at", F.max(F.when(F.col("new"), F.col("begin"))).over(of_owner))
                 .where(~F.col("new")).select("owner", "day", F.col("begin").alias("first"), "started_at"))
    started = F.when(F.col("begin") == F.col("first"), F.col("started_at")).otherwise(F.col("begin"))
    return (signed_in.join(continued, ["owner", "day"], "left").groupBy("owner", started.alias("started_at")).agg(
        F.max("viewed_at").alias("ended_at"), F.count("*").alias("view_count"), F.count_distinct("property_id").alias("listing_count")))


def price_drop_alerts(views: DataFrame, revisions: DataFrame, listings: DataFrame) -> DataFrame:
    """Available listings that cost less now than when a signed-in visitor last looked at them.

    One row per owner and listing: last_viewed_at, the price shown then and the current one.
    Listings without a known price at that time give no row.
    """
    last = latest_views(views.where("owner != ''")).withColumnsRenamed({"last_at": "viewed_at", "last_seq": "seq"})
    now = listings.where(F.col("status") == AVAILABLE).select(F.col("id").alias("property_id"), F.col("price").alias("current_price"))
    return (views_as_shown(last, revisions).join(now, "property_id").where("current_price < price")
            .select("owner", "property_id", F.col("viewed_at").alias("last_viewed_at"), F.col("price").alias("seen_price"), "current_price"))


# ---- reference SQL (DuckDB) stating the expected results ----------------

VISITOR_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM listing_views WHERE owner <> ''),
g AS (SELECT *, CASE WHEN viewed_at - lag(viewed_at) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS first
      FROM v WINDOW w AS (PARTITION BY owner ORDER BY viewed_at, seq)),
s AS (SELECT *, sum(first) OVER (PARTITION BY owner ORDER BY viewed_at, seq) AS visit FROM g)
SELECT owner, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS view_count,
       count(DISTINCT property_id) AS listing_count
FROM s GROUP BY owner, visit
"""

PRICE_DROP_ALERTS_SQL = """
WITH v AS (SELECT owner, property_id, max(viewed_at) AS last_viewed_at FROM listing_views WHERE owner <> '' GROUP BY 1, 2),
p AS (SELECT v.*, (SELECT arg_max(r.price, (r.changed_at, r.revision_id)) FROM listing_revisions r
                   WHERE r.property_id = v.property_id AND r.changed_at <= v.last_viewed_at) AS seen_price FROM v)
SELECT owner, property_id, last_viewed_at, seen_price, l.price AS current_price
FROM p JOIN listings l ON l.id = p.property_id WHERE l.status = 'Disponible' AND l.price < seen_price
"""

RECENTLY_VIEWED_SQL = """
WITH v AS (
  SELECT CASE WHEN owner IS NULL OR owner = '' THEN 'guest' ELSE owner END AS owner,
         property_id, max(viewed_at) AS last_at,
         arg_max(seq, (epoch_us(viewed_at), seq)) AS last_seq
  FROM listing_views GROUP BY 1, 2),
r AS (
  SELECT v.*, CAST(row_number() OVER (PARTITION BY owner ORDER BY last_at DESC, last_seq DESC)
                   AS INTEGER) AS rank
  FROM v JOIN listings l ON l.id = v.property_id
  QUALIFY rank <= 6)
SELECT r.owner, r.rank, r.property_id, l.title, l.city, l.price, l.type, a.name AS agency_name
FROM r JOIN listings l ON l.id = r.property_id LEFT JOIN agencies a ON a.id = l.agency_id
"""

VIEWS_AS_SHOWN_SQL = """
WITH v AS (SELECT DISTINCT * FROM listing_views)
SELECT v.seq, CASE WHEN v.owner IS NULL OR v.owner = '' THEN 'guest' ELSE v.owner END AS owner,
       v.property_id, v.viewed_at, r.title, r.city, r.price
FROM v LEFT JOIN listing_revisions r ON r.property_id = v.property_id AND r.changed_at <= v.viewed_at
QUALIFY row_number() OVER (PARTITION BY v.seq ORDER BY r.changed_at DESC NULLS LAST, r.revision_id DESC NULLS LAST) = 1
"""
