"""Registries of training methods, and a fitted model bundled with its encoders."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    when,
    zip_with,
)

from ganttry.common.scaling import skew_join
from ganttry.common.storage import Location
from ganttry.common.workspace import stage
from ganttry.functions.core import column
from ganttry.functions.vectors import from_matrix
from ganttry.models.features import (
    FeatureColumns,
    FeatureEncoder,
    decode_labels,
    features_after_slots,
)
from ganttry.models.forest import Forest, fit_forest
from ganttry.models.groves import GroveForest, grow_groves
from ganttry.models.kernel import KernelModel, fit_svc, fit_svr
from ganttry.models.linear import (
    LinearModel,
    fit_least_squares,
    fit_partial_least_squares,
    fit_ridge,
)
from ganttry.models.neural import Network, fit_network
from ganttry.models.slots import SlotDictionary
from ganttry.models.sparse import NO_SLOT
from ganttry.models.training import ArrayModel, TrainingSet, Untrained
from ganttry.operators.embedding import TextEncoder, load_encoder
from ganttry.sources.releases import get_latest_release, publish_release

MAX_BROADCAST_SLOT_BYTES = 64 << 20

Predictor = ArrayModel | GroveForest
Method = Callable[[TrainingSet], Predictor]

REGRESSORS: Mapping[str, Method] = {
    "LR": fit_least_squares,
    "SVR": partial(fit_svr, cost=50.0, epsilon=0.1),
    "RF": partial(fit_forest, trees=100, max_depth=5),
    "MLP": partial(fit_network, hidden=(300, 3), max_epochs=500),
    "PLS": partial(fit_partial_least_squares, components=2),
    "KR": partial(fit_ridge, alpha=1.0),
}
CLASSIFIERS: Mapping[str, Method] = {
    "RF": partial(grow_groves, trees=500),
    "SVM": partial(fit_svc, cost=1.0),
    "MLP": partial(fit_network, hidden=(100,), max_epochs=200),
}

_PREDICTORS = {
    predictor_cls.__name__: predictor_cls
    for predictor_cls in (
        LinearModel,
        KernelModel,
        Network,
        Forest,
        GroveForest,
        Untrained,
    )
}


def resolve_method(methods: Mapping[str, Method], name: str, **overrides) -> Method:
    """Look up a training method by `name`, raising ValueError if it is unknown.

    `overrides` replace its default hyperparameters, such as a kernel's `landmarks`, a solver's
    `tolerance` or a forest's `max_depth`.
    """
    if name not in methods:
        raise ValueError(f"Unknown method {name!r}; use one of {list(methods)}")
    return partial(methods[name], **overrides)


def fit_or_abstain(method: Method, data: TrainingSet) -> Predictor:
    """Fit `method` on `data`, or return a model that predicts null if `data` is empty."""
    return method(data) if data.width else Untrained()


@dataclass(frozen=True)
class Model:
    """A predictor with its feature encoder and, for a classifier, its label lookup table.

    `labels` has the columns (label, code). It is joined, so there may be any number of classes.
    """

    features: FeatureEncoder
    predictor: Predictor
    labels: DataFrame | None = None

    def transform(
        self, df: DataFrame, output: str, unknown: str = "ignore"
    ) -> DataFrame:
        """Add `unseen_count` and the prediction column `output` (null if an input is missing)."""
        return self.predict(self.features.transform(df, unknown), output).drop(
            "features"
        )

    def predict(self, encoded_df: DataFrame, output: str) -> DataFrame:
        """Add the prediction column to a DataFrame that already has a `features` column.

        Slot weights grow with category cardinality. Up to `MAX_BROADCAST_SLOT_BYTES` they are
        broadcast with the rest of the predictor; above that they are joined to the rows.
        """
        predictor = self.predictor
        counts = self.features.slot_counts
        has_weights = isinstance(predictor, ArrayModel)
        if (
            has_weights
            and predictor.slot_weights(sum(counts)).nbytes > MAX_BROADCAST_SLOT_BYTES
        ):
            predictions_df = _predict_by_join(predictor, encoded_df, output, counts)
        else:
            predictions_df = predictor.predict(encoded_df, output, counts)
        if self.labels is None:
            return predictions_df
        codes_df = predictions_df.withColumn("_code", column(output).cast("int")).drop(
            output
        )
        return decode_labels(codes_df, self.labels, "_code", output).drop("_code")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Publish the model and its encoders as one release of plain JSON, Parquet and arrays.

        Category values and class labels are stored in the `slots` and `labels` tables.
        """
        metadata = {
            "columns": asdict(self.features.columns),
            "slot_counts": self.features.slot_counts,
            "predictor": type(self.predictor).__name__,
        }
        metadata_json = json.dumps(metadata).encode()
        parts = {
            "model.json": lambda path: Location(spark, path).write(metadata_json),
            "predictor": partial(self.predictor.save, spark),
            "text_encoder": partial(self.features.text_encoder.save, spark),
        }
        if self.features.slots:
            parts["slots"] = self.features.slots.table
        if self.labels is not None:
            parts["labels"] = self.labels
        publish_release(spark, folder, parts)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, encoder: TextEncoder | None = None
    ) -> Model:
        """Load the latest model in `folder`. A pretrained `encoder` must be supplied again."""
        release = get_latest_release(spark, folder)
        metadata = json.loads(Location(spark, release.part_path("model.json")).read())
        columns = FeatureColumns(**metadata["columns"])
        cardinalities = dict(zip(columns.categories, metadata["slot_counts"]))
        features = FeatureEncoder(
            columns,
            (
                SlotDictionary(release.table("slots"), cardinalities)
                if cardinalities
                else None
            ),
            encoder or load_encoder(spark, release.part_path("text_encoder")),
        )
        predictor_cls = _PREDICTORS[metadata["predictor"]]
        labels_df = release.table("labels") if "labels" in release.schemas else None
        return cls(
            features,
            predictor_cls.load(spark, release.part_path("predictor")),
            labels_df,
        )


def _predict_by_join(
    predictor: ArrayModel, df: DataFrame, output: str, slot_counts: Sequence[int]
) -> DataFrame:
    """Join each row to the weights of its active slots, and predict from their sum."""
    *offsets, num_slots = accumulate(slot_counts, initial=0)
    weights = predictor.slot_weights(num_slots)
    arrow_table = pa.table(
        {"_position": np.arange(num_slots), "_weights": from_matrix(weights)}
    )
    weights_df = stage(df.sparkSession.createDataFrame(arrow_table))
    zeros = array_repeat(lit(0.0), weights.shape[1])
    df = df.withColumns({"_sum": zeros, "_features": col("features")})
    for index, offset in enumerate(offsets):
        slot = col("features")[index].cast("long")
        keyed_df = df.withColumn("_position", when(slot != NO_SLOT, offset + slot))
        joined_df = skew_join(keyed_df, weights_df, ["_position"], "left")
        weight_sum = zip_with("_sum", coalesce("_weights", zeros), add)
        df = joined_df.withColumn("_sum", weight_sum).drop("_position", "_weights")
    summed_df = df.withColumn(
        "features", concat("_sum", features_after_slots(slot_counts))
    )
    predictions_df = predictor.on_slot_sums(num_slots).predict(summed_df, output)
    return predictions_df.withColumn("features", col("_features")).drop(
        "_sum", "_features"
    )
