"""Declared schemas of the raw retail tables.

Every table is read against one of these declarations: a missing column is an
error, and every column is cast to its declared type, so the operators never
depend on what a writer happened to infer.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
QTY = T.DecimalType(18, 3)
LONG = T.LongType()
STR = T.StringType()
DATE = T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TICKET_LINES = _schema(
    ("ticket_id", LONG),
    ("store_id", LONG),
    ("article_id", LONG),
    ("sale_date", DATE),
    ("units", QTY),
    ("net_amount", MONEY),
    ("gross_amount", MONEY),
    ("unit_cost", MONEY),
    ("loaded_at", T.TimestampType()),
)

LOYALTY_MOVES = _schema(
    ("ticket_id", LONG),
    ("customer_id", LONG),
    ("store_id", LONG),
    ("visit_date", DATE),
    ("movement_type", STR),
    ("loaded_at", T.TimestampType()),
)

PROMOTIONS = _schema(
    ("event_id", LONG),
    ("event_name", STR),
    ("offer_type_id", LONG),
    ("offer_type_name", STR),
    ("article_id", LONG),
    ("store_id", LONG),
    ("start_date", DATE),
    ("end_date", DATE),
    ("offer_price", MONEY),
    ("forecast_sales", MONEY),
)

STOCK_DAYS = _schema(
    ("store_id", LONG),
    ("article_id", LONG),
    ("stock_date", DATE),
    ("units", QTY),
    ("shelf_price", MONEY),
    ("is_active", T.BooleanType()),
)

BASELINES = _schema(
    ("store_id", LONG),
    ("article_id", LONG),
    ("baseline_ts", T.TimestampNTZType()),
    ("baseline_units", QTY),
)

COMPETITOR_QUOTES = _schema(
    ("article_id", LONG),
    ("store_id", LONG),
    ("quote_date", DATE),
    ("price", MONEY),
)

AFFINITY_SCORES = _schema(
    ("customer_id", LONG),
    ("subclass_id", LONG),
    ("score", T.IntegerType()),
)

CAMPAIGN_LEDGER = _schema(
    ("campaign", STR),
    ("send_date", DATE),
    ("profile", STR),
    ("customer_id", LONG),
    ("subclass_id", LONG),
    ("doc_type", STR),
    ("doc_number", STR),
    ("email", STR),
    ("phone", STR),
)

ARTICLES = _schema(
    ("article_id", LONG),
    ("article_code", STR),
    ("sku", STR),
    ("article_name", STR),
    ("brand_id", LONG),
    ("brand_name", STR),
    ("section_id", LONG),
    ("status_id", LONG),
    ("subclass_id", LONG),
    ("subclass_name", STR),
    ("class_id", LONG),
    ("class_name", STR),
    ("dept_id", LONG),
    ("dept_name", STR),
    ("group_id", LONG),
    ("group_name", STR),
)

PRODUCT_MONTHS = _schema(
    ("sku", STR),
    ("month", DATE),
    ("tickets_per_1000", T.DoubleType()),
    ("units", QTY),
    ("net_amount", MONEY),
    ("basket", STR),
)

SHOPS = _schema(
    ("store_id", LONG),
    ("store_code", LONG),
    ("store_name", STR),
    ("business_unit", LONG),
    ("region_id", LONG),
    ("region_name", STR),
)

MEMBERS = _schema(
    ("customer_id", LONG),
    ("doc_type", STR),
    ("doc_number", STR),
    ("first_name", STR),
    ("birth_date", DATE),
    ("phone", STR),
    ("email", STR),
    ("has_messaging", T.BooleanType()),
    ("opted_out", T.BooleanType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "ticket_lines": TICKET_LINES,
    "backlog_lines": TICKET_LINES,
    "loyalty_moves": LOYALTY_MOVES,
    "promotions": PROMOTIONS,
    "stock_days": STOCK_DAYS,
    "baselines": BASELINES,
    "competitor_quotes": COMPETITOR_QUOTES,
    "affinity_scores": AFFINITY_SCORES,
    "campaign_ledger": CAMPAIGN_LEDGER,
    "articles": ARTICLES,
    "product_months": PRODUCT_MONTHS,
    "shops": SHOPS,
    "members": MEMBERS,
}

# Audience files exported by the weekly job and read back by the ledger backfill.
AUDIENCE_FILE = _schema(
    ("customer_id", STR),
    ("subclass_id", STR),
    ("email", STR),
    ("phone", STR),
)
