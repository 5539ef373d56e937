"""Data skipping for point lookups on the fact table by date, order, product or payment.

Files and row groups cover date ranges, so min/max statistics prune other dates. The three id columns are not clustered
by date, so each row group has Bloom filters for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

LOOKUP_COLUMNS = ("timekey", "orderid", "productid", "paymentid")

# Keep row groups small, as lookups read them in full. Each Bloom filter is sized for the ids in its row group.
PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": "250000",
    "parquet.bloom.filter.adaptive.enabled": "true",
    **{
        f"parquet.bloom.filter.enabled#{column}": "true"
        for column in LOOKUP_COLUMNS[1:]
    },
}


def sort_for_data_skipping(fact: DataFrame) -> DataFrame:
    """Sort by date, then by order id and line number so that range partitions can split a skewed date or bulk order."""
    return fact.orderBy("timekey", "orderid", "order_item_id")


def filter_by_value(fact: DataFrame, column: str, value: object) -> DataFrame:
    """Return the fact rows where ``column`` equals ``value``. Null never matches."""
    if column not in LOOKUP_COLUMNS:
        raise ValueError(
            f"The fact can be searched by {', '.join(LOOKUP_COLUMNS)}, but not by {column}."
        )
    return fact.filter(col(column) == lit(value))


def find_most_frequent_value(fact: DataFrame, column: str) -> object:
    """Return the most frequent non-null value (the smallest on a tie), or None if there is none."""
    top_row = (
        fact.dropna(subset=column)
        .groupBy(column)
        .count()
        .orderBy(desc("count"), column)
        .first()
    )
    return top_row and top_row[column]
