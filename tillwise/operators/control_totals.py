"""Control totals for reconciling two copies of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillwise.functions import money
from tillwise.schema import AMOUNT, TEXT, TIME, TableSpec


def compute_control_totals(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute a table's row count, null count, text length, amount total and latest timestamp."""

    def get_columns_by_type(data_type: DataType) -> list[Column]:
        return [
            F.col(name)
            for name, col_type in spec.columns.items()
            if col_type == data_type
        ]

    null_count = sum(F.col(name).isNull().cast("int") for name in spec.columns)
    char_count = sum(
        (money.or_zero(F.length(col)) for col in get_columns_by_type(TEXT)), F.lit(0)
    )
    timestamp = F.coalesce(*get_columns_by_type(TIME), F.lit(None).cast(TIME))
    return df.agg(
        F.lit(spec.name).alias("table_name"),
        F.count("*").alias("row_count"),
        money.or_zero(F.sum(null_count)).alias("null_values"),
        money.or_zero(F.sum(char_count)).alias("text_chars"),
        money.total(sum(get_columns_by_type(AMOUNT), F.lit(0))).alias("amount_total"),
        F.max(timestamp).alias("latest_time"),
    )
