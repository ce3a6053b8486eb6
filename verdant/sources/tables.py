"""Declared schemas of the twelve marketplace tables and their readers.

Each table is one Parquet dataset named ``<root>/<table>.parquet``.  Schemas are
declared, never inferred: the declared type of a column is what every operator
may rely on.  ``read_table`` applies the declaration as a projection, so the
scan reads only the declared columns and Catalyst prunes further when an
operator uses fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared column types, as Spark DDL.  Timestamps carry no time zone (UTC wall
# clock); money and quantities are exact decimals.
TABLES: dict[str, str] = {
    "subscription_plans": (
        "plan_id bigint, plan_code string, plan_name string, monthly_price decimal(12,2), "
        "yearly_price decimal(12,2), max_users int, max_nurseries int, max_managers int, "
        "is_active boolean, features string, created_at timestamp_ntz"),
    "nurseries": (
        "nursery_id bigint, nursery_code string, nursery_name string, owner_user_id bigint, "
        "mobile string, email string, status string, city string, latitude decimal(10,7), "
        "longitude decimal(10,7), network_member boolean, service_radius_km int, "
        "created_at timestamp_ntz, deleted_at timestamp_ntz"),
    "nursery_inventory": (
        "inventory_id bigint, inventory_code string, nursery_id bigint, plant_id bigint, "
        "size_id smallint, available_quantity int, inventory_status string, "
        "last_updated_at timestamp_ntz, created_at timestamp_ntz"),
    "quotations": (
        "quotation_id bigint, quotation_code string, quotation_type string, status string, "
        "nursery_id bigint, created_by_user_id bigint, assigned_manager_user_id bigint, "
        "customer_user_id bigint, buyer_nursery_id bigint, recipient_name string, "
        "recipient_mobile string, notes string, rejection_reason string, "
        "total_amount decimal(12,2), sent_at timestamp_ntz, valid_until timestamp_ntz, "
        "converted_order_id bigint, deleted_at timestamp_ntz, created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
    "quotation_items": (
        "quotation_item_id bigint, quotation_id bigint, plant_id bigint, scientific_name string, "
        "quantity decimal(12,2), unit_price decimal(12,2), total_price decimal(12,2), "
        "created_at timestamp_ntz"),
    "nursery_orders": (
        "order_id bigint, order_code string, order_status string, nursery_id bigint, "
        "seller_nursery_id bigint, buyer_user_id bigint, buyer_nursery_id bigint, "
        "quotation_id bigint, customer_name string, customer_mobile string, "
        "assigned_manager_user_id bigint, total_amount decimal(15,2), notes string, "
        "order_date timestamp_ntz, cancelled_at timestamp_ntz, cancel_reason string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"),
    "order_items": (
        "order_item_id bigint, order_id bigint, plant_id bigint, plant_name_snapshot string, "
        "size_id smallint, quantity decimal(12,2), unit_price decimal(15,2), "
        "total_price decimal(15,2), loaded_quantity decimal(12,2), created_at timestamp_ntz, "
        "updated_at timestamp_ntz"),
    "market_ads": (
        "ad_id bigint, ad_code string, nursery_id bigint, created_by_user_id bigint, "
        "plant_id bigint, plant_name string, title string, description string, quantity int, "
        "price_per_unit decimal(12,2), photos string, pickup_latitude decimal(10,7), "
        "pickup_longitude decimal(10,7), status string, view_count int, save_count int, "
        "enquiry_count int, published_at timestamp_ntz, expires_at timestamp_ntz, "
        "archived_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz"),
    "market_ad_views": (
        "view_id bigint, ad_id bigint, nursery_id bigint, viewed_at timestamp_ntz"),
    "driver_pings": (
        "location_id bigint, driver_id bigint, dispatch_id bigint, latitude decimal(10,7), "
        "longitude decimal(10,7), location struct<lon:double,lat:double>, "
        "recorded_at timestamp_ntz"),
    "user_subscriptions": (
        "user_subscription_id bigint, subscription_code string, user_id bigint, plan_id bigint, "
        "billing_cycle string, start_date date, end_date date, subscription_status string, "
        "auto_renew boolean, created_at timestamp_ntz, updated_at timestamp_ntz"),
    "payments": (
        "payment_id bigint, payment_code string, payment_for string, order_id bigint, "
        "user_subscription_id bigint, payer_user_id bigint, amount decimal(15,2), "
        "payment_method string, payment_status string, payment_date timestamp_ntz, "
        "provider string, provider_order_id string, raw_response string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"),
}


SIDE_TABLES: dict[str, str] = {
    "quotation_logs": (
        "log_id bigint, quotation_id bigint, action_type string, new_data string, "
        "changed_by bigint, changed_at timestamp_ntz"),
    "users": (
        "user_id bigint, user_code string, first_name string, last_name string, mobile string, status string, "
        "created_by bigint, updated_by bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "deleted_at timestamp_ntz, driver_id bigint, license_number string, license_expiry_date date, "
        "vehicle_type string, approval_status string, approved_at timestamp_ntz, applied_at timestamp_ntz"),
    "dispatches": (
        "dispatch_id bigint, dispatch_code string, order_id bigint, nursery_id bigint, driver_id bigint, "
        "dispatch_status string, destination_latitude decimal(10,7), destination_longitude decimal(10,7), "
        "trip_started_at timestamp_ntz, completed_at timestamp_ntz, created_at timestamp_ntz, "
        "updated_at timestamp_ntz, deleted_at timestamp_ntz"),
    "quotation_requests": (
        "request_id bigint, quotation_type string, nursery_id bigint, created_by_user_id bigint, "
        "recipient_name string, recipient_mobile string, valid_until timestamp_ntz, "
        "items array<struct<plant_id: bigint, quantity: decimal(12,2), unit_price: decimal(12,2)>>, "
        "received_at timestamp_ntz"),
}
"""Change logs, accounts, deliveries and app requests.  They lie beside the marketplace tables but are
not part of a dataset version."""


def declared_schema(table: str) -> StructType:
    """The declared ``StructType`` of a table."""
    return StructType.fromDDL(TABLES.get(table) or SIDE_TABLES[table])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


_STORED: dict[str, StructType] = {}


def forget_tables() -> None:
    """Drop the remembered stored schemas, so the next read looks at the files
    again.  Needed only when a table's columns or types were changed in place."""
    _STORED.clear()


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table and project it onto its declared columns and types.

    Columns whose stored type already equals the declared one pass through
    untouched (so filters still push down to the Parquet scan); others are
    converted with ``try_cast``.  Use ``read_declared`` to see which values
    failed to convert.

    Only the stored schema is remembered between reads.  The files are listed
    every time, so rows added during a session are seen.
    """
    path = table_path(root, table)
    if path not in _STORED:
        _STORED[path] = spark.read.parquet(path).schema
    raw, schema = spark.read.schema(_STORED[path]).parquet(path), declared_schema(table)
    stored = {f.name: f.dataType for f in _STORED[path].fields}
    if all(stored.get(f.name) == f.dataType for f in schema.fields):
        return raw.select(*schema.names)
    cols = []
    for field in schema.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_tables(spark: SparkSession, root: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, root, t) for t in tables]


def read_declared(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table with its declared types and flag values that do not convert.

    Adds ``accepted`` (boolean) and ``reason`` (``'type:COLUMN'`` for the first
    column, in declared order, whose non-null stored value cannot be represented
    in its declared type; null when accepted).  Values never silently become
    null: a failed conversion is always reported.  A declared column that the
    stored table lacks fails every row (``'missing:COLUMN'``).
    """
    schema = declared_schema(table)
    raw = spark.read.parquet(table_path(root, table))
    stored = {f.name: f.dataType for f in raw.schema.fields}
    cols, failures = [], []
    for field in schema.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            failures.append(F.lit(f"missing:{field.name}"))
            continue
        if stored[field.name] == field.dataType:
            cols.append(F.col(field.name))
            continue
        converted = F.col(field.name).try_cast(field.dataType)
        cols.append(converted.alias(field.name))
        failures.append(F.when(F.col(field.name).isNotNull() & converted.isNull(),
                               F.lit(f"type:{field.name}")))
    reason = F.coalesce(*failures) if failures else F.lit(None).cast("string")
    return (raw.select(*cols, reason.alias("reason"))
               .withColumn("accepted", F.col("reason").isNull())
               .select(*[f.name for f in schema.fields], "accepted", "reason"))
