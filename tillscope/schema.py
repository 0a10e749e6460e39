"""Fixed schemas of the purchase fact table and the six report tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve purchase fact columns, in their canonical order.
FACT_COLUMNS = (
    "id", "event_time", "order_id", "product_id", "category_id", "category_code",
    "brand", "price", "user_id", "age", "sex", "local",
)

# Header names a CSV upload must contain, in the order they are reported.
REQUIRED_COLUMNS = ("id", "event_time", "order_id", "product_id")

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(18, 4)

FACT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("event_time", T.DateType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", PRICE),
    T.StructField("user_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("local", T.StringType()),
])

FACT_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)


class ReportSpec:
    """One keyed report table: its short name, stored table name and columns."""

    def __init__(self, name: str, table: str, schema: T.StructType, money: str | None,
                 count: str | None):
        self.name = name
        self.table = table
        self.schema = schema
        self.key = schema.fields[0].name
        self.money = money
        self.count = count

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable=(i > 0)) for i, (n, t) in enumerate(fields)])


REPORTS = {
    "daily": ReportSpec("daily", "stored_daily_sales",
                        _schema(("date", T.StringType()), ("total_sales", MONEY)),
                        money="total_sales", count=None),
    "category": ReportSpec("category", "stored_category_sales",
                           _schema(("category", T.StringType()), ("total_sales", MONEY)),
                           money="total_sales", count=None),
    "brand": ReportSpec("brand", "stored_brand_sales",
                        _schema(("brand", T.StringType()), ("total_sales", MONEY),
                                ("total_count", T.LongType())),
                        money="total_sales", count="total_count"),
    "province": ReportSpec("province", "stored_province_counts",
                           _schema(("province", T.StringType()), ("count", T.LongType())),
                           money=None, count="count"),
    "gender": ReportSpec("gender", "stored_gender_counts",
                         _schema(("gender", T.StringType()), ("count", T.LongType())),
                         money=None, count="count"),
    "age": ReportSpec("age", "stored_age_counts",
                      _schema(("age_group", T.StringType()), ("count", T.LongType())),
                      money=None, count="count"),
}

# Order in which a refresh runs and reports the six reports.
REPORT_ORDER = ("daily", "category", "brand", "province", "gender", "age")
