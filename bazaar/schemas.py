"""Column lists, lineage names and sentinel values shared by every layer of the warehouse."""

from __future__ import annotations

import datetime as _dt

# Raw invoice feed columns, in file order (all text).
INVOICE_COLUMNS = [
    "invoice_no", "customer_id", "category", "payment_method", "coupon_id", "discount",
    "quantity", "price", "costs", "revenue", "timestamp", "shopping_mall", "district",
    "lat", "long", "company_name", "customer_rating", "discount_size",
]

# Raw card-payment feed columns, in file order (all text).
CARD_COLUMNS = [
    "customer_id", "gender", "age", "payment_method", "payment_amount", "shopping_mall",
    "timestamp", "customer_name",
]

# Delivery bookkeeping carried next to the raw columns.
DELIVERY_ID = "delivery_id"
DELIVERED_AT = "delivered_at"
BATCH_ID = "batch_id"
REFRESH_DT = "refresh_dt"

# Unknown-member values: text, numeric id and date defaults.
NA = "n.a."
UNKNOWN_ID = -1
UNKNOWN_DATE = _dt.date(1900, 1, 1)
OPEN_END = _dt.date(9999, 12, 31)

# Lineage: (source_system, source_entity) of each hop.
INVOICE_SYSTEM, INVOICE_ENTITY = "SA_SALES_INVOICES", "SRC_INVOICES"
CARD_SYSTEM, CARD_ENTITY = "SA_SALES_CUSTOMERS_CC", "SRC_CUSTOMERS_CC"
WORK_SYSTEM, WORK_ENTITY = "BL_CL", "WRK_CUSTOMERS"
MANUAL = "MANUAL"
NORMALIZED_SYSTEM = "BL_3NF"

# Sales origin labels (the staging entity a sale came from).
INVOICE_ORIGIN = INVOICE_ENTITY
CARD_ORIGIN = CARD_ENTITY

# Payment methods that make a source sale a card payment.
CARD_METHODS = ["Credit Card", "Debit Card"]

MONEY = "decimal(18,2)"
COORD = "decimal(18,15)"
SUM_MONEY = "decimal(38,2)"

CUSTOMER_COLUMNS = [
    "customer_id", "customer_src_id", "customer_name", "customer_gender", "customer_age",
    "start_dt", "end_dt", "is_active", "insert_dt", "source_system", "source_entity",
]
