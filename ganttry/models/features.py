"""Encode DataFrame columns as feature vectors and label codes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    col,
    concat,
    lit,
    map_from_arrays,
    raise_error,
    size,
    struct,
    when,
)

from ganttry.common.ranking import add_row_numbers
from ganttry.common.scaling import collect_if_small, skew_join
from ganttry.functions.core import column
from ganttry.models.slots import SlotDictionary
from ganttry.models.sparse import NO_SLOT
from ganttry.operators.cleaning import is_missing, require_columns
from ganttry.operators.embedding import TextEncoder

# Up to this many distinct labels are indexed on the driver, avoiding a distributed sort.
MAX_LISTED_LABELS = 1000


@dataclass(frozen=True)
class FeatureColumns:
    """A model's input columns by type, in the order they appear in the feature vector."""

    categories: Sequence[str] = ()
    texts: Sequence[str] = ()
    numbers: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        return [*self.categories, *self.texts, *self.numbers]


@dataclass(frozen=True)
class FeatureEncoder:
    """Assembles one-hot categories, text embeddings and unscaled numeric features, in that order.

    In a DataFrame, each one-hot block is stored as the index of its active slot, so row size does
    not depend on cardinality. Tasks read the features as `SparseRows`; for other tools, see
    `dense_features` and `sparse_features`. `slots` is None if there are no categorical columns.
    """

    columns: FeatureColumns
    slots: SlotDictionary | None
    text_encoder: TextEncoder

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: FeatureColumns, text_encoder: TextEncoder
    ) -> FeatureEncoder:
        """Assign a one-hot slot to each category value in `rows`, in code-point order."""
        slots = (
            SlotDictionary.fit(rows, columns.categories) if columns.categories else None
        )
        return cls(columns, slots, text_encoder)

    @property
    def slot_counts(self) -> tuple[int, ...]:
        return tuple(self.slots.sizes[name] for name in self.columns.categories)

    def transform(self, df: DataFrame, unknown: str = "ignore") -> DataFrame:
        """Add the `features` (null if any input is missing) and `unseen_count` columns.

        An unknown category value is encoded as all zeros and counted in `unseen_count`. With
        `unknown="error"` it fails the job instead.
        """
        if unknown not in ("ignore", "error"):
            raise ValueError(f"unknown must be 'ignore' or 'error', not {unknown!r}")
        require_columns(df, self.columns.names)
        blocks, unseen_count = [], lit(0)
        slot_cols = {
            name: f"_slot_{index}" for index, name in enumerate(self.columns.categories)
        }
        for name, slot_col in slot_cols.items():
            value = column(name).cast("string")
            slot = col(slot_col)
            df = self.slots.with_slot(df, name, slot_col)
            block = when(value.isNotNull(), array(slot.cast("double")))
            if unknown == "error":
                unknown_error = raise_error(concat(lit(f"Unknown {name}: "), value))
                block = when(slot == NO_SLOT, unknown_error).otherwise(block)
            blocks.append(block)
            unseen_count += (slot == NO_SLOT).cast("int")
        vector_cols = {
            name: f"_vector_{index}" for index, name in enumerate(self.columns.texts)
        }
        for name, vector_col in vector_cols.items():
            df = self.text_encoder.encode(df, name, vector_col)
            blocks.append(col(vector_col))
        for name in self.columns.numbers:
            blocks.append(
                when(~is_missing(df, name), array(column(name).cast("double")))
            )
        encoded = df.withColumns(
            {"features": concat(*blocks), "unseen_count": unseen_count}
        )
        return encoded.drop(*slot_cols.values(), *vector_cols.values())

    def slot_positions(self) -> DataFrame:
        """Return the slot dictionary with each slot's zero-based `position` in the full vector."""
        offsets = list(accumulate(self.slot_counts[:-1], initial=0))
        offset_map = map_from_arrays(lit(list(self.columns.categories)), lit(offsets))
        return self.slots.table.withColumn(
            "position", offset_map[col("column_name")] + col("slot")
        )


def dense_features(slot_counts: Sequence[int]) -> Column:
    """Return the `features` column with each slot index expanded to a one-hot block."""
    slots = (col("features")[i].cast("int") + 1 for i in range(len(slot_counts)))
    return concat(*map(_one_hot, slots, slot_counts), features_after_slots(slot_counts))


def sparse_features(slot_counts: Sequence[int]) -> Column:
    """Return `dense_features` as a sparse (size, indices, values) struct of non-zero entries."""
    *offsets, total_slots = accumulate(slot_counts, initial=0)
    continuous = features_after_slots(slot_counts)

    def make_entry(index: Column, value: Column) -> Column:
        return struct(
            index.cast("int").alias("index"), value.cast("double").alias("value")
        )

    slots = (col("features")[i] for i in range(len(slot_counts)))
    one_hot = (
        array(make_entry(offset + slot, slot != NO_SLOT))
        for offset, slot in zip(offsets, slots)
    )
    entries = concat(
        *one_hot,
        F.transform(continuous, lambda value, i: make_entry(total_slots + i, value)),
    )
    nonzero = F.filter(entries, lambda entry: entry["value"] != 0)
    return struct(
        (total_slots + size(continuous)).alias("size"),
        nonzero["index"].alias("indices"),
        nonzero["value"].alias("values"),
    )


def features_after_slots(slot_counts: Sequence[int]) -> Column:
    """Return the text embeddings and numeric features from the `features` column."""
    return F.slice("features", len(slot_counts) + 1, size("features"))


def _one_hot(slot: Column, width: int) -> Column:
    """One-hot encode the 1-based `slot` into `width` elements; slot 0 gives all zeros."""
    return F.slice(array_insert(array_repeat(lit(0.0), width), slot + 1, 1.0), 2, width)


def label_codes(df: DataFrame, label: str) -> DataFrame:
    """Return (label, code) for each distinct non-null label, indexed from 0 in code-point order."""
    labels = df.select(column(label).alias("label")).dropna().distinct()
    collected = collect_if_small(labels, MAX_LISTED_LABELS)
    if collected is None:
        indexed = add_row_numbers(labels, ["label"], "code", start=0)
        return indexed.selectExpr("label", "int(code) AS code")
    codes = {
        "label": collected["label"].sort(),
        "code": np.arange(len(collected), dtype=np.int32),
    }
    return df.sparkSession.createDataFrame(pa.table(codes))


def encode_labels(
    df: DataFrame, codes: DataFrame, label: str, output: str
) -> DataFrame:
    """Add an `output` column with each row's code from `label_codes`."""
    return skew_join(df, codes.toDF(label, output), [label], "left")


def decode_labels(df: DataFrame, codes: DataFrame, code: str, output: str) -> DataFrame:
    """Add an `output` column with the original label for each row's `code`."""
    return skew_join(df, codes.toDF(output, code), [code], "left")
