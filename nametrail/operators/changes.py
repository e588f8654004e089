"""Differences between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(earlier: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Rows that were added, changed or removed, with their current values (removed ones: the earlier).

    ``key`` is unique and never null in both tables.  ``changed_columns`` names what
    differs in a changed row, in the order of the columns; null equals null.
    """
    columns = [name for name in current.columns if name != key]
    was = earlier.select(F.col(key), F.struct(*columns).alias("was"))
    now = current.select(F.col(key), F.struct(*columns).alias("now"))
    differ = [F.when(~F.col(f"was.{name}").eqNullSafe(F.col(f"now.{name}")), F.lit(name)) for name in columns]
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    both = was.join(now, key, "full").withColumn("change", change)
    listed = F.when(F.col("change") == "changed", F.array_compact(F.array(*differ))).otherwise(F.array().cast("array<string>"))
    both = both.withColumn("changed_columns", listed).where((F.col("change") != "changed") | (F.size("changed_columns") > 0))
    return both.select(key, "change", F.coalesce("now", "was").alias("row"), "changed_columns").select(key, "change", "row.*", "changed_columns")
