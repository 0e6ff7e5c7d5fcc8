"""Column lists and schemas shared by every stage."""

from pyspark.sql import types as T

# The typed raw order table, one row per order as delivered.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(14, 2)),
        T.StructField("discount", T.DecimalType(5, 2)),
        T.StructField("sales", T.DecimalType(16, 2)),
        T.StructField("profit", T.DecimalType(16, 2)),
        T.StructField("payment_mode", T.StringType()),
    ]
)

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Display names used in delivered CSV headers, in schema order.
DISPLAY_NAMES = [
    "Order ID",
    "Order Date",
    "Customer Name",
    "Region",
    "City",
    "Category",
    "Sub-Category",
    "Product Name",
    "Quantity",
    "Unit Price",
    "Discount",
    "Sales",
    "Profit",
    "Payment Mode",
]

# Text columns that cleaning trims.
TEXT_COLUMNS = [
    "customer_name",
    "region",
    "city",
    "category",
    "sub_category",
    "product_name",
    "payment_mode",
]

# The clean order table, one row per order id.
CLEAN_COLUMNS = [
    "order_id",
    "order_date",
    "customer_key",
    "customer_name",
    "region",
    "city",
    "category",
    "sub_category",
    "product_name",
    "payment_mode",
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_sales",
    "discount_amount",
    "net_sales",
    "profit",
    "profit_margin_pct",
    "order_year",
    "order_month",
    "order_month_year",
]

MONEY = T.DecimalType(38, 2)
