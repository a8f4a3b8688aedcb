"""Declared schemas of the raw feeds and the column orders of published tables.

Types follow the warehouse: integer ids and counts are BIGINT, money and rates
DOUBLE, ``date`` a TIMESTAMP and calendar dates DATE.  Declaring them avoids an
inference pass over the files and keeps text such as ZIP codes from being
mangled into numbers.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """A flat schema from ``name TYPE, ...`` (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


STORES = _schema(
    "store_id BIGINT, country STRING, city STRING, store_name STRING, number_of_employees BIGINT,"
    " zip_code STRING, latitude DOUBLE, longitude DOUBLE"
)
EMPLOYEES = _schema("employee_id BIGINT, store_id BIGINT, name STRING, position STRING")
PRODUCTS = _schema(
    "product_id BIGINT, category STRING, sub_category STRING, description_pt STRING,"
    " description_de STRING, description_fr STRING, description_es STRING, description_en STRING,"
    " description_zh STRING, color STRING, sizes STRING, production_cost DOUBLE"
)
CUSTOMERS = _schema(
    "customer_id BIGINT, name STRING, email STRING, telephone STRING, city STRING, country STRING,"
    " gender STRING, date_of_birth DATE, job_title STRING"
)
TRANSACTIONS = _schema(
    "invoice_id STRING, line BIGINT, customer_id BIGINT, product_id BIGINT, size STRING, color STRING,"
    " unit_price DOUBLE, quantity BIGINT, date TIMESTAMP, discount DOUBLE, line_total DOUBLE,"
    " store_id BIGINT, employee_id BIGINT, currency STRING, currency_symbol STRING,"
    " transaction_type STRING, payment_method STRING, invoice_total DOUBLE"
)
DISCOUNTS = _schema(
    "start_date DATE, end_date DATE, discount DOUBLE, description STRING, category STRING,"
    " sub_category STRING"
)

# Declared schema of each landed entity, by entity name.
ENTITY_SCHEMAS = {
    "stores": STORES,
    "employees": EMPLOYEES,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "transactions": TRANSACTIONS,
    "discounts": DISCOUNTS,
}

# Columns that must never be NULL in a typed load, by entity.
REQUIRED_COLUMNS = {
    "stores": (),
    "employees": ("employee_id", "store_id"),
    "products": ("product_id",),
}

SILVER_STORE_COLUMNS = STORES.fieldNames()
SILVER_EMPLOYEE_COLUMNS = EMPLOYEES.fieldNames()
SILVER_PRODUCT_COLUMNS = [
    "product_id", "category", "sub_category", "description_en", "color", "sizes", "production_cost",
]
SILVER_CUSTOMER_COLUMNS = CUSTOMERS.fieldNames()
SILVER_TRANSACTION_COLUMNS = [
    "invoice_id", "line", "customer_id", "product_id", "size", "color", "unit_price", "quantity",
    "date", "discount", "line_total", "store_id", "employee_id", "currency", "currency_symbol",
    "sku", "transaction_type", "payment_method", "invoice_total", "source_file", "load_time",
]
DIM_EMPLOYEE_COLUMNS = ["employee_id", "name", "position", "city", "country"]
FACT_COLUMNS = [
    "invoice_id", "line", "customer_id", "product_id", "size", "color", "unit_price", "quantity",
    "transaction_date", "discount", "line_total", "store_id", "employee_id", "currency",
    "currency_symbol", "sku", "transaction_type", "payment_method", "invoice_total",
]
