"""Catalog of the raw marketplace tables stored as Parquet, one per table.

``Catalog.raw(name)`` returns a table as exported (time columns are text);
``Catalog.table(name)`` returns it typed: columns bound by name and cast to the
declared types, time text parsed to ``timestamp_ntz`` and numbers read (whatever can't
be read -> NULL), and NaN turned into NULL. Both are lazy scans, so Catalyst prunes columns and
pushes filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import null_if_nan, parse_time, read_number, unparsable_time
from marketlens.sources.schemas import RAW_SCHEMAS, SELLER_TIME_COLUMNS, TIME_COLUMNS


def typed_columns(df: DataFrame, name: str, strict: bool = False) -> list[Column]:
    """Projection that types a raw frame of table ``name`` by column name.

    Extra columns are ignored; a missing declared column is an error. With
    ``strict``, unparsable text in a seller-side time column raises at run
    time instead of becoming NULL.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    times = set(TIME_COLUMNS.get(name, ()))
    strict_times = set(SELLER_TIME_COLUMNS.get(name, ())) if strict else set()
    out = []
    for field in RAW_SCHEMAS[name].fields:
        if field.name not in present:
            raise ValueError(f"table {name!r} has no column {field.name!r}")
        src = F.col(field.name)
        if field.name in times:
            if isinstance(present[field.name], (T.TimestampNTZType, T.TimestampType, T.DateType)):
                col = src.cast("timestamp_ntz")
            else:
                col = parse_time(src.cast("string"))
                if field.name in strict_times:
                    col = F.when(
                        unparsable_time(src.cast("string")),
                        F.raise_error(F.concat(
                            F.lit(f"unparsable time in {name}.{field.name}: "), src)),
                    ).otherwise(col)
        elif isinstance(field.dataType, T.NumericType) and present[field.name] != field.dataType:
            col = read_number(src, field.dataType)
        elif isinstance(field.dataType, T.DoubleType):
            col = null_if_nan(src)
        else:
            col = src.cast(field.dataType)
        out.append(col.alias(field.name))
    return out


def type_table(df: DataFrame, name: str, strict: bool = False) -> DataFrame:
    """Type a raw frame of table ``name`` (see ``typed_columns``)."""
    return df.select(*typed_columns(df, name, strict))


STRICT_TIMES_KEY = "spark.marketlens.strict.times"


class Catalog:
    """The marketplace tables of one data folder.

    ``path_template`` places each table; by default ``{root}/{name}.parquet``.
    ``strict`` (default: the session setting ``spark.marketlens.strict.times``)
    makes unparsable seller-side time text fail the job instead of counting
    as missing.
    """

    def __init__(self, spark: SparkSession, root: str,
                 path_template: str = "{root}/{name}.parquet", strict: bool | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.path_template = path_template
        if strict is None:
            strict = str(spark.conf.get(STRICT_TIMES_KEY, "false")).lower() == "true"
        self.strict = strict

    def path(self, name: str) -> str:
        return self.path_template.format(root=self.root, name=name)

    def raw(self, name: str) -> DataFrame:
        """The table as stored."""
        return self.spark.read.parquet(self.path(name))

    def table(self, name: str) -> DataFrame:
        """The table with declared types and parsed times."""
        return type_table(self.raw(name), name, self.strict)

    # Short names for the tables the jobs read most.
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    def items(self) -> DataFrame:
        return self.table("order_items")

    def reviews(self) -> DataFrame:
        return self.table("order_reviews")

    def customers(self) -> DataFrame:
        return self.table("customers")

    def sellers(self) -> DataFrame:
        return self.table("sellers")

    def products(self) -> DataFrame:
        return self.table("products")

    def translation(self) -> DataFrame:
        return self.table("product_category_name_translation")

    def geolocation(self) -> DataFrame:
        return self.table("geolocation")
