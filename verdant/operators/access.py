"""Row scopes, column masks and permission flags for quotations, orders, ads
and subscriptions.

Access routes joined by OR would make Spark fall back to a nested-loop join,
so each route is its own equi-join and the routes are unioned.  These shape
data for reports and listings; they are not a security boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions.core import contains_ci, date_lit, ts_lit

QUOTATION_BUYER_STATUSES = ("CUSTOMER_SENT", "CUSTOMER_ACCEPTED", "CUSTOMER_REJECTED", "CONVERTED")
QUOTATION_DRAFTS = ("CUSTOMER_DRAFT", "INTERNAL_DRAFT")
AD_LIFETIME = "INTERVAL 30 DAYS"


# ---- actors --------------------------------------------------------------

def owners(nurseries: DataFrame) -> DataFrame:
    """``(user_id, nursery_id)`` for every nursery with an owner."""
    return (nurseries.filter(F.col("owner_user_id").isNotNull())
                     .select(F.col("owner_user_id").alias("user_id"), "nursery_id"))


def quotation_managers(quotations: DataFrame, nurseries: DataFrame) -> DataFrame:
    """Users who create or are assigned quotations and own no nursery."""
    staff = (quotations.select(F.col("created_by_user_id").alias("user_id"))
             .unionByName(quotations.select(F.col("assigned_manager_user_id").alias("user_id")))
             .filter(F.col("user_id").isNotNull()).distinct())
    return staff.join(owners(nurseries).select("user_id"), "user_id", "left_anti")


def actor_scope(nurseries: DataFrame, quotations: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user seen in the data, with roles and scope.

    ``roles`` holds ``OWNER`` (owns a nursery), ``MANAGER`` (creates or is
    assigned quotations, or is assigned orders) and ``BUYER`` (customer of a
    quotation or buyer of an order).  ``owned_nursery_id`` is the smallest
    nursery the user owns; ``managed_nursery_id`` the smallest nursery whose
    quotations or orders they handle; ``manager_only`` is true for staff who
    own no nursery.
    """
    own = owners(nurseries).select("user_id", F.lit("OWNER").alias("role"),
                                   F.col("nursery_id").alias("owned"),
                                   F.lit(None).cast("bigint").alias("managed"))

    def staff(df: DataFrame, user: str) -> DataFrame:
        return df.select(F.col(user).alias("user_id"), F.lit("MANAGER").alias("role"),
                         F.lit(None).cast("bigint").alias("owned"),
                         F.col("nursery_id").alias("managed"))

    def buyer(df: DataFrame, user: str) -> DataFrame:
        return df.select(F.col(user).alias("user_id"), F.lit("BUYER").alias("role"),
                         F.lit(None).cast("bigint").alias("owned"),
                         F.lit(None).cast("bigint").alias("managed"))

    seller = F.coalesce(F.col("nursery_id"), F.col("seller_nursery_id")).alias("nursery_id")
    o = orders.select(seller, "assigned_manager_user_id", "buyer_user_id")
    rows = (own
            .unionByName(staff(quotations, "created_by_user_id"))
            .unionByName(staff(quotations, "assigned_manager_user_id"))
            .unionByName(staff(o, "assigned_manager_user_id"))
            .unionByName(buyer(quotations, "customer_user_id"))
            .unionByName(buyer(o, "buyer_user_id"))
            .filter(F.col("user_id").isNotNull()))
    out = (rows.groupBy("user_id")
               .agg(F.array_sort(F.collect_set("role")).alias("roles"),
                    F.min("owned").alias("owned_nursery_id"),
                    F.min("managed").alias("managed_nursery_id")))
    is_owner = F.array_contains("roles", "OWNER")
    return out.withColumn("manager_only", F.array_contains("roles", "MANAGER") & ~is_owner)


# ---- quotations ------------------------------------------------------------

def quotation_search(quotations: DataFrame, text: str | None = None, status: str | None = None,
                     unassigned: bool | None = None, amount_min=None, amount_max=None,
                     date_from=None, date_to=None) -> DataFrame:
    """Filter live quotations; a ``None`` parameter means no filter.

    Text matches case-insensitively inside the recipient name or the code.
    The date range is inclusive of the whole ``date_to`` day.
    """
    q = quotations.filter(F.col("deleted_at").isNull())
    if text is not None:
        q = q.filter(F.coalesce(contains_ci("recipient_name", text), F.lit(False))
                     | F.coalesce(contains_ci("quotation_code", text), F.lit(False)))
    if status is not None:
        q = q.filter(F.col("status") == status)
    if unassigned:
        q = q.filter(F.col("assigned_manager_user_id").isNull())
    if amount_min is not None:
        q = q.filter(F.col("total_amount") >= F.lit(str(amount_min)).cast("decimal(12,2)"))
    if amount_max is not None:
        q = q.filter(F.col("total_amount") <= F.lit(str(amount_max)).cast("decimal(12,2)"))
    if date_from is not None:
        q = q.filter(F.col("created_at") >= ts_lit(date_lit(date_from)))
    if date_to is not None:
        q = q.filter(F.col("created_at") < ts_lit(F.date_add(date_lit(date_to), 1)))
    return q.select("quotation_id", "quotation_code", "status", "total_amount", "created_at")


def quotation_routes(quotations: DataFrame, nurseries: DataFrame) -> DataFrame:
    """``(user_id, quotation_id, route)`` for the owner, manager and buyer routes.

    Only live quotations.  Owners see their nursery's rows; users who own no
    nursery see rows they created or are assigned; customers see their own
    rows once sent (sent, accepted, rejected or converted).
    """
    live = quotations.filter(F.col("deleted_at").isNull())
    by_owner = (owners(nurseries)
                .join(live.select("quotation_id", "nursery_id"), "nursery_id")
                .select("user_id", "quotation_id", F.lit("owner").alias("route")))
    managers = quotation_managers(quotations, nurseries)
    created = live.select(F.col("created_by_user_id").alias("user_id"), "quotation_id")
    assigned = live.select(F.col("assigned_manager_user_id").alias("user_id"), "quotation_id")
    by_manager = (created.unionByName(assigned).join(managers, "user_id", "left_semi")
                  .select("user_id", "quotation_id", F.lit("manager").alias("route")))
    by_buyer = (live.filter(F.col("customer_user_id").isNotNull()
                            & F.col("status").isin(*QUOTATION_BUYER_STATUSES))
                .select(F.col("customer_user_id").alias("user_id"), "quotation_id",
                        F.lit("buyer").alias("route")))
    return by_owner.unionByName(by_manager).unionByName(by_buyer).distinct()


def quotation_visibility(quotations: DataFrame, nurseries: DataFrame) -> DataFrame:
    """One row per distinct ``(user_id, quotation_id)`` visible by any route."""
    return quotation_routes(quotations, nurseries).select("user_id", "quotation_id").distinct()


def quotation_mask(quotations: DataFrame, nurseries: DataFrame) -> DataFrame:
    """Hide recipient contact and rejection reason from manager-only viewers.

    The viewer of a quotation is its assignee, else its creator; a viewer who
    owns any nursery is not manager-only and sees the values as stored.
    """
    owner_ids = owners(nurseries).select("user_id").distinct().withColumn("_owner", F.lit(True))
    q = quotations.select("quotation_id",
                          F.coalesce("assigned_manager_user_id", "created_by_user_id").alias("user_id"),
                          "recipient_name", "recipient_mobile", "rejection_reason")
    j = q.join(owner_ids, "user_id", "left")
    masked = F.col("_owner").isNull()

    def keep(c: str) -> Column:
        return F.when(masked, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)

    return j.select("quotation_id", F.col("user_id").alias("viewer_user_id"),
                    keep("recipient_name"), keep("recipient_mobile"), keep("rejection_reason"))


def effective_quotation_status(as_of) -> Column:
    """``EXPIRED`` for sent rows past ``valid_until`` (strictly) or stored as expired."""
    s = F.col("status")
    expired = ((s == "CUSTOMER_SENT") & F.col("valid_until").isNotNull()
               & (F.col("valid_until") < ts_lit(as_of))) | (s == "EXPIRED")
    return F.when(expired, F.lit("EXPIRED")).otherwise(s)


def quotation_expiry(quotations: DataFrame, as_of) -> DataFrame:
    return quotations.select("quotation_id", "status",
                             effective_quotation_status(as_of).alias("effective_status"))


def quotation_permissions(quotations: DataFrame, nurseries: DataFrame, as_of) -> DataFrame:
    """Per actor and visible quotation: may they edit, delete or assign it.

    Edit: drafts only, by staff, and only the assignee when there is one.
    Delete: owners, on drafts and rejected or expired rows.  Assign: owners.
    Converted rows are locked for everyone; buyers only read.
    """
    routes = quotation_routes(quotations, nurseries)
    role = (routes.groupBy("user_id", "quotation_id")
                  .agg(F.bool_or(F.col("route") == "owner").alias("is_owner"),
                       F.bool_or(F.col("route") == "manager").alias("is_manager")))
    q = quotations.select("quotation_id", "status", "assigned_manager_user_id",
                          effective_quotation_status(as_of).alias("effective_status"))
    j = role.join(q, "quotation_id")
    locked = F.col("status") == "CONVERTED"
    staff = F.col("is_owner") | F.col("is_manager")
    draft = F.col("status").isin(*QUOTATION_DRAFTS)
    assignee_ok = F.col("assigned_manager_user_id").isNull() | (F.col("assigned_manager_user_id") == F.col("user_id"))
    return j.select(
        "user_id", "quotation_id", "effective_status",
        (~locked & staff & draft & assignee_ok).alias("can_edit"),
        (~locked & F.col("is_owner")
         & F.col("effective_status").isin(*QUOTATION_DRAFTS, "CUSTOMER_REJECTED", "EXPIRED")).alias("can_delete"),
        (~locked & F.col("is_owner")).alias("can_assign"))


# ---- orders ----------------------------------------------------------------

STAFF_EDITABLE = ("PENDING", "CONFIRMED", "LOADING")


def order_visibility(orders: DataFrame, nurseries: DataFrame) -> DataFrame:
    """``(user_id, order_id, route)``: owners see their nursery's orders, buyers their own.

    The seller is ``nursery_id`` else ``seller_nursery_id``; deleted orders
    are hidden; walk-in orders (no buyer) have no buyer route.
    """
    live = orders.filter(F.col("deleted_at").isNull())
    sold = live.select("order_id", F.coalesce("nursery_id", "seller_nursery_id").alias("nursery_id"))
    by_owner = (owners(nurseries).join(sold, "nursery_id")
                .select("user_id", "order_id", F.lit("owner").alias("route")))
    by_buyer = (live.filter(F.col("buyer_user_id").isNotNull())
                .select(F.col("buyer_user_id").alias("user_id"), "order_id", F.lit("buyer").alias("route")))
    return by_owner.unionByName(by_buyer).distinct()


def order_permissions(orders: DataFrame) -> DataFrame:
    """Which actions each role may take on each order in its current status.

    Status is compared exactly, so unknown or dirty statuses allow nothing.
    """
    s = F.col("order_status")
    known = s.isin("PENDING", "CONFIRMED", "LOADING", "LOADED", "PARTIALLY_FULFILLED")
    return orders.select(
        "order_id", "order_status",
        F.coalesce(s.isin(*STAFF_EDITABLE), F.lit(False)).alias("staff_edit_lines"),
        F.coalesce(s.isin(*STAFF_EDITABLE), F.lit(False)).alias("staff_cancel"),
        F.coalesce((s == "PENDING") & F.col("buyer_user_id").isNotNull(), F.lit(False)).alias("buyer_cancel"),
        F.coalesce(s == "PENDING", F.lit(False)).alias("delete"),
        F.coalesce(known, F.lit(False)).alias("assign"))


# ---- market ----------------------------------------------------------------

def ad_browse(ads: DataFrame, as_of, text: str | None = None, plant_id: int | None = None,
              viewer_nursery_id: int | None = None, mine: bool = False) -> DataFrame:
    """Published, unexpired ads matching a text and plant filter.

    An ad is listed while ``published_at + 30 days >= as_of``.  With ``mine``
    the viewer's own ads are listed in every status instead.
    """
    if mine:
        a = ads.filter(F.col("nursery_id") == F.lit(viewer_nursery_id))
    else:
        a = ads.filter((F.col("status") == "PUBLISHED")
                       & ((F.col("published_at") + F.expr(AD_LIFETIME)) >= ts_lit(as_of)))
    if text is not None:
        hit = F.lit(False)
        for c in ("title", "description", "plant_name"):
            hit = hit | F.coalesce(contains_ci(c, text), F.lit(False))
        a = a.filter(hit)
    if plant_id is not None:
        a = a.filter(F.col("plant_id") == F.lit(plant_id))
    return a.select("ad_id", "title", "nursery_id", "price_per_unit", "published_at")


MARKET_ROLES = ("OWNER", "MANAGER", "BUYER", "DRIVER", "ADMIN")


def market_permissions(ads: DataFrame) -> DataFrame:
    """Per ad and role, which market actions are allowed.

    Owners and managers act for their own nursery (``own_nursery`` true) or as
    another nursery; buyers and drivers get nothing; admins browse, post,
    edit, archive and review reports but do not save, enquire or report.
    Other nurseries see and answer only published ads; nobody enquires on their
    own nursery's ad, whose staff reply to enquiries instead.  Rows are generated per ad with
    ``explode``, so no join is needed.
    """
    s = F.col("status")
    live = s == "PUBLISHED"
    not_archived = F.coalesce(s != "ARCHIVED", F.lit(True))

    def row(role: str, own: bool | None) -> Column:
        staff = role in ("OWNER", "MANAGER")
        admin = role == "ADMIN"
        own_lit = F.lit(own) if own is not None else F.lit(None).cast("boolean")
        return F.struct(
            F.lit(role).alias("role"), own_lit.alias("own_nursery"),
            (F.lit((staff and bool(own)) or admin) | (F.lit(staff) & F.coalesce(live, F.lit(False)))).alias("browse"),
            ((F.lit(staff and bool(own)) | F.lit(admin)) & not_archived).alias("edit"),
            ((F.lit(staff and bool(own)) | F.lit(admin)) & not_archived).alias("archive"),
            (F.lit(staff and not own) & live).alias("save"),
            (F.lit(staff and not own) & live).alias("enquire"),
            F.lit(staff and bool(own)).alias("reply"),
            (F.lit(staff and not own) & live).alias("report"),
            F.lit(admin).alias("review_reports"))

    rows = [row("OWNER", True), row("OWNER", False), row("MANAGER", True), row("MANAGER", False),
            row("BUYER", None), row("DRIVER", None), row("ADMIN", None)]
    return (ads.select("ad_id", "status", F.explode(F.array(*rows)).alias("p"))
               .select("ad_id", "status", "p.*"))


# ---- subscriptions ---------------------------------------------------------

def subscription_list(subscriptions: DataFrame, plans: DataFrame, status: str | None = None,
                      text: str | None = None, user_id: int | None = None) -> DataFrame:
    """Subscriptions with their plan name, filtered by user, exact status and text.

    Text matches case-insensitively in the subscription code or plan name.
    """
    s = subscriptions
    if user_id is not None:
        s = s.filter(F.col("user_id") == F.lit(user_id))
    if status is not None:
        s = s.filter(F.col("subscription_status") == status)
    j = s.join(plans.select("plan_id", "plan_name"), "plan_id", "left")
    if text is not None:
        j = j.filter(F.coalesce(contains_ci("subscription_code", text), F.lit(False))
                     | F.coalesce(contains_ci("plan_name", text), F.lit(False)))
    return j.select("user_subscription_id", "user_id", "plan_name", "subscription_status",
                    "start_date", "end_date")


# ---- listing ---------------------------------------------------------------

def paginate(rows: DataFrame, sort_by: str, key: str, descending: bool = True,
             page: int = 1, per_page: int = 50, columns: tuple[str, ...] = ()) -> DataFrame:
    """One sorted page, positions numbered from 1 across the whole list.

    The key breaks ties so pages never overlap.  Spark plans the sort with an
    offset and a limit as a single top-k (``TakeOrderedAndProject``), so only
    ``page * per_page`` rows per partition are kept while scanning; numbering
    happens on the page alone.
    """
    if page < 1 or per_page < 1:
        raise ValueError("page and per_page start at 1")
    order = [F.col(sort_by).desc_nulls_last() if descending else F.col(sort_by).asc_nulls_last(),
             F.col(key).asc()]
    start = (page - 1) * per_page
    page_rows = rows.orderBy(*order).offset(start).limit(per_page)
    position = (F.row_number().over(Window.orderBy(*order)) + F.lit(start)).cast("int")
    return page_rows.select(position.alias("position"), key, *(columns or (sort_by,)))
