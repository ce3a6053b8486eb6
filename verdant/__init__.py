"""verdant: Spark jobs for a plant-nursery marketplace.

Quotations, orders with partial fulfilment, a local ad market, subscriptions and
payments, stock and driver positions are processed as whole tables: a rule that
an online service applies to one request is applied here to every row at once,
as DataFrame plans that Catalyst optimises and Spark distributes.

Layout:
    sources/    declared schemas, readers, versioned snapshot writers
    functions/  Column-level helpers (money, dates, geography, statuses)
    operators/  DataFrame -> DataFrame operators, grouped by business area
    plans/      ready-made jobs ``(spark, root) -> DataFrame`` over a table folder
    streaming/  Structured Streaming ingestion and live state
"""

__version__ = "0.1.0"
