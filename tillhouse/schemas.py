"""Flat file schemas, and warehouse table definitions with their constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
FRACTION = DecimalType(4, 2)
PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)
MONEY = DecimalType(22, 2)

DEFAULT_REORDER_LEVEL = 50

# In permissive mode, holds the raw text of a CSV record that has the wrong number of fields.
CORRUPT_RECORD_COLUMN = "broken_record"


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema``, overriding existing column types and appending new columns."""
    return build_schema(
        **{**{field.name: field.dataType for field in schema}, **columns}
    )


# Dates and quantities arrive in mixed formats, so they are read as strings and parsed later.
RAW_SALES_SCHEMA = build_schema(
    order_id=TEXT,
    order_date=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    store_id=TEXT,
    store_name=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    sub_category=TEXT,
    quantity=TEXT,
    unit_price=DOUBLE,
    discount=DOUBLE,
    sales_amount=DOUBLE,
    cost_amount=DOUBLE,
    profit_amount=DOUBLE,
    supplier=TEXT,
    payment_method=TEXT,
)

CLEAN_SALES_SCHEMA = build_schema(
    order_id=TEXT,
    order_date=DATE,
    order_year=INT,
    order_month=INT,
    month_name=TEXT,
    order_quarter=INT,
    weekday_name=TEXT,
    is_weekend=BooleanType(),
    customer_id=TEXT,
    customer_name=TEXT,
    city=TEXT,
    state=TEXT,
    region=TEXT,
    store_id=TEXT,
    store_name=TEXT,
    product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    sub_category=TEXT,
    quantity=DOUBLE,
    unit_price=DOUBLE,
    discount=DOUBLE,
    sales_amount=DOUBLE,
    cost_amount=DOUBLE,
    profit_amount=DOUBLE,
    margin_pct=DOUBLE,
    supplier=TEXT,
    payment_method=TEXT,
)

# The cleaned extract plus each row's line number in the source file.
FLAT_SALES_SCHEMA = StructType(
    [StructField("line_no", LONG), *CLEAN_SALES_SCHEMA.fields]
)

LOAD_LINES_SCHEMA = build_schema(line_no=LONG, file_name=TEXT, csv_line=TEXT)

STOCK_UPDATES_SCHEMA = build_schema(
    update_id=LONG,
    product_id=TEXT,
    store_id=TEXT,
    stock_quantity=INT,
    reorder_level=INT,
    last_updated=TIMESTAMP_NTZ,
)

FORECAST_SCHEMA = build_schema(date=DATE, revenue=DOUBLE)


@dataclass(frozen=True)
class Field:
    """A warehouse column and its constraints. ``minimum`` and ``maximum`` are inclusive.

    ``default`` applies only when the whole column is missing from a load file. A ``generated``
    column is populated by the load job and never appears in a load file.
    """

    name: str
    dtype: DataType
    required: bool = True
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    default: int | None = None
    generated: bool = False


@dataclass(frozen=True)
class Table:
    """A warehouse table. The first field is its primary key; it has a foreign key per parent."""

    name: str
    fields: tuple[Field, ...]
    parents: tuple[Table, ...] = ()
    also_unique: tuple[str, ...] = ()

    @property
    def stored_name(self) -> str:
        return f"wh_{self.name}"

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def has_serial_key(self) -> bool:
        return self.fields[0].generated

    @property
    def natural_key(self) -> tuple[str, ...]:
        """The columns that must be unique in a load file; empty for sales lines."""
        return self.also_unique if self.has_serial_key else (self.key,)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def load_fields(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if not field.generated)

    @property
    def schema(self) -> StructType:
        return build_schema(**{field.name: field.dtype for field in self.fields})


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", TEXT, max_length=10),
        Field("customer_name", TEXT, max_length=100),
        Field("city", TEXT, required=False, max_length=50),
        Field("state", TEXT, required=False, max_length=50),
        Field("region", TEXT, max_length=20),
    ),
)

STORES = Table(
    "stores",
    (
        Field("store_id", TEXT, max_length=10),
        Field("store_name", TEXT, max_length=100),
        Field("region", TEXT, max_length=20),
    ),
)

PRODUCTS = Table(
    "products",
    (
        Field("product_id", TEXT, max_length=10),
        Field("product_name", TEXT, max_length=150),
        Field("category", TEXT, max_length=50),
        Field("sub_category", TEXT, max_length=50),
        Field("unit_price", PRICE, minimum=0),
        Field("unit_cost", PRICE, minimum=0),
        Field("supplier", TEXT, required=False, max_length=100),
    ),
)

ORDERS = Table(
    "orders",
    (
        Field("order_id", TEXT, max_length=15),
        Field("order_date", DATE),
        Field("customer_id", TEXT, max_length=10),
        Field("store_id", TEXT, max_length=10),
        Field("payment_method", TEXT, required=False, max_length=30),
    ),
    parents=(CUSTOMERS, STORES),
)

SALES = Table(
    "sales",
    (
        Field("sale_id", LONG, generated=True),
        Field("order_id", TEXT, max_length=15),
        Field("product_id", TEXT, max_length=10),
        Field("quantity", INT, minimum=1),
        Field("discount", FRACTION, required=False, minimum=0, maximum=1, default=0),
        Field("sales_amount", AMOUNT, minimum=0),
        Field("cost_amount", AMOUNT, minimum=0),
        Field("profit_amount", AMOUNT),
    ),
    parents=(ORDERS, PRODUCTS),
)

INVENTORY = Table(
    "inventory",
    (
        Field("inventory_id", LONG, generated=True),
        Field("product_id", TEXT, max_length=10),
        Field("store_id", TEXT, max_length=10),
        Field("stock_quantity", INT, minimum=0),
        Field("reorder_level", INT, default=DEFAULT_REORDER_LEVEL),
        Field("last_updated", TIMESTAMP_NTZ, required=False, generated=True),
    ),
    parents=(PRODUCTS, STORES),
    also_unique=("product_id", "store_id"),
)

# In dependency order: parent tables come before their children.
TABLES = (CUSTOMERS, STORES, PRODUCTS, ORDERS, SALES, INVENTORY)

# The partition column of each table that is partitioned by order month.
MONTH_PARTITION_COLUMNS = {ORDERS: "order_month", SALES: "sale_month"}
