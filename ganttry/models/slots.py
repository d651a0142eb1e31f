"""A lookup table from each known category value to its slot (its index in a one-hot block)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    map_from_arrays,
    when,
)

from ganttry.common.ranking import add_row_numbers
from ganttry.common.scaling import collect_if_small, skew_join
from ganttry.common.workspace import stage
from ganttry.functions.core import column
from ganttry.models.sparse import NO_SLOT
from ganttry.operators.profiling import category_counts

# Vocabularies up to this size are inlined as array literals. Larger ones are joined.
MAX_LISTED_VALUES = 1000

SCHEMA = "column_name string, category string, slot int"


@dataclass(frozen=True)
class SlotDictionary:
    """A lookup `table` of (column_name, category, slot), with each column's cardinality in `sizes`.

    Each column's slots are numbered from 0 in code-point order. The table is fitted, saved and
    applied on the executors, so there is no limit on cardinality.
    """

    table: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, rows: DataFrame, names: Sequence[str]) -> SlotDictionary:
        """Assign a slot to each distinct non-null value of the named columns in `rows`."""
        categories_df = category_counts(rows, names).select("column_name", "category")
        collected = collect_if_small(categories_df, MAX_LISTED_VALUES)
        if collected is None:
            slots_df, sizes = _assign_slots_by_sort(categories_df)
        else:
            slots_pdf = collected.sort_by("category").to_pandas()
            slots_pdf["slot"] = slots_pdf.groupby("column_name").cumcount()
            slots_df = rows.sparkSession.createDataFrame(
                pa.table(slots_pdf), SCHEMA
            ).coalesce(1)
            sizes = slots_pdf["column_name"].value_counts()
        return cls(slots_df, {name: int(sizes.get(name, 0)) for name in names})

    def with_slot(self, df: DataFrame, name: str, output: str) -> DataFrame:
        """Add the slot of column `name` as `output`: `NO_SLOT` if unseen, and null if null."""
        value = column(name).cast("string")
        if name in self._listed:
            vocabulary = lit(self._listed[name]).cast("array<string>")
            return df.withColumn(output, array_position(vocabulary, value) - 1)
        lookup_df = self.table.where(col("column_name") == name).drop("column_name")
        joined_df = skew_join(
            df.withColumn("_value", value),
            lookup_df.toDF("_value", output),
            ["_value"],
            "left",
        )
        slot = when(value.isNotNull(), coalesce(output, lit(NO_SLOT)))
        return joined_df.withColumn(output, slot).drop("_value")

    @cached_property
    def _listed(self) -> dict[str, list[str]]:
        """The vocabulary of each low-cardinality column, in slot order."""
        vocabularies = {
            name: [] for name, size in self.sizes.items() if size <= MAX_LISTED_VALUES
        }
        if vocabularies:
            entries = self.table.where(col("column_name").isin(*vocabularies)).toArrow()
            for entry in entries.sort_by("slot").to_pylist():
                vocabularies[entry["column_name"]].append(entry["category"])
        return vocabularies


def _assign_slots_by_sort(values: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Number all values in one distributed sort, then subtract each column's starting offset."""
    numbered_df = add_row_numbers(values, ["column_name", "category"], "place", start=0)
    column_stats = (
        numbered_df.groupBy("column_name").agg(F.min("place"), count("*")).collect()
    )
    names, offsets, sizes = map(list, zip(*column_stats))
    offset = map_from_arrays(lit(names), lit(offsets))[col("column_name")]
    slot = (col("place") - offset).cast("int").alias("slot")
    return stage(numbered_df.select("column_name", "category", slot)), dict(
        zip(names, sizes)
    )
