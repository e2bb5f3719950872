"""Column layouts of the sales source, silver, the dimensions and the fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The twelve sales columns, in the source's order.
SALES_COLUMNS = [
    "Branch_ID", "Dealer_ID", "Model_ID", "Revenue", "Units_Sold", "Date_ID",
    "Day", "Month", "Year", "BranchName", "DealerName", "Product_Name",
]

SALES_SCHEMA = T.StructType([
    T.StructField("Branch_ID", T.StringType()),
    T.StructField("Dealer_ID", T.StringType()),
    T.StructField("Model_ID", T.StringType()),
    T.StructField("Revenue", T.LongType()),
    T.StructField("Units_Sold", T.LongType()),
    T.StructField("Date_ID", T.StringType()),
    T.StructField("Day", T.IntegerType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("BranchName", T.StringType()),
    T.StructField("DealerName", T.StringType()),
    T.StructField("Product_Name", T.StringType()),
])

# The source table adds the time each row was inserted.
SOURCE_SCHEMA = T.StructType(SALES_SCHEMA.fields + [T.StructField("loaded_at", T.TimestampType())])

SILVER_COLUMNS = SALES_COLUMNS + ["model_name", "revenue_per_unit"]
SILVER_SCHEMA = T.StructType(SALES_SCHEMA.fields + [
    T.StructField("model_name", T.StringType()),
    T.StructField("revenue_per_unit", T.DoubleType()),
])

MEASURES = ["Revenue", "Units_Sold", "revenue_per_unit"]

CONTROL_SCHEMA = T.StructType([
    T.StructField("source_name", T.StringType()),
    T.StructField("last_load", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

CURSOR = "Date_ID"
NAME_DATE = "name_date"


@dataclass(frozen=True)
class DimensionSpec:
    """One type-1 dimension: its natural key, optional attribute and surrogate key.

    The attribute has the same name in silver and in the dimension table.
    """

    name: str
    table: str
    natural_key: str
    attribute: str | None
    surrogate_key: str

    @property
    def columns(self) -> list[str]:
        cols = [self.natural_key]
        if self.attribute:
            cols.append(self.attribute)
        return cols + [self.surrogate_key]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(self.natural_key, T.StringType())]
        if self.attribute:
            fields.append(T.StructField(self.attribute, T.StringType()))
        return T.StructType(fields + [T.StructField(self.surrogate_key, T.LongType())])

    @property
    def stored_schema(self) -> T.StructType:
        """The dimension as a warehouse keeps it: with the date of the sale that each name comes from.

        The date is empty if that sale has none, and NULL for names adopted from elsewhere.
        """
        return T.StructType(self.schema.fields + ([T.StructField(NAME_DATE, T.StringType())] if self.attribute else []))


BRANCH = DimensionSpec("branch", "dim_branch", "Branch_ID", "BranchName", "dim_branch_key")
DEALER = DimensionSpec("dealer", "dim_dealer", "Dealer_ID", "DealerName", "dim_dealer_key")
MODEL = DimensionSpec("model", "dim_model", "Model_ID", "model_name", "dim_model_key")
DATE = DimensionSpec("date", "dim_date", "Date_ID", None, "dim_date_key")

# The sales star: its dimensions in fact-column order.
DIMENSIONS = (BRANCH, DEALER, MODEL, DATE)

FACT_COLUMNS = MEASURES + [d.surrogate_key for d in DIMENSIONS]
FACT_SCHEMA = T.StructType([
    T.StructField("Revenue", T.LongType()),
    T.StructField("Units_Sold", T.LongType()),
    T.StructField("revenue_per_unit", T.DoubleType()),
] + [T.StructField(d.surrogate_key, T.LongType()) for d in DIMENSIONS])

FACT_KEYS = [d.surrogate_key for d in DIMENSIONS]


def dimension(name: str) -> DimensionSpec:
    for d in DIMENSIONS:
        if d.name == name:
            return d
    raise KeyError(name)
