"""Trained gradient-boosted models: scoring on Spark, reporting, and Parquet persistence."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from forecourt.models.trees import Tree, route, iter_scored_chunks
from forecourt.models.vocabulary import Vocabulary
from forecourt.runtime import create_local_table

# Limit on the number of leaf indices, and separately of scores, that a task holds in memory during prediction.
_VALUES_PER_BATCH = 1 << 20

_MODELS_SCHEMA = "target string, predictors array<string>, losses array<double>"
_TREES_SCHEMA = "target string, number int, predictors array<int>, rights array<binary>, leaves array<array<float>>"
_DICTIONARY_SCHEMA = "column_name string, code int, text string, number bigint"


@dataclass(frozen=True)
class BoostedModel:
    """Gradient-boosted trees that predict ``target``. ``losses`` is the loss curve used to select the tree count."""

    target: str
    predictors: Sequence[str]
    vocabulary: Vocabulary
    trees: Sequence[Tree]
    losses: Sequence[float]

    @property
    def classes(self) -> Sequence[str] | Sequence[int]:
        """Distinct target values in the training data, in ascending order. Empty if there were no training rows."""
        return self.vocabulary.values[self.target]

    def _chunks_of_scores(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        bins = np.stack(
            [self.vocabulary.bins(name, batch[name]) for name in self.predictors]
        )
        chunk_size = _VALUES_PER_BATCH // max(len(self.trees), len(self.classes), 1) + 1
        for chunk_bins in np.split(
            bins, range(chunk_size, len(batch), chunk_size), axis=1
        ):
            scores = np.zeros((chunk_bins.shape[1], len(self.classes)))
            if self.trees:
                for index, chunk in iter_scored_chunks(
                    scores,
                    self.trees,
                    route(self.trees, chunk_bins),
                    np.arange(len(scores)),
                ):
                    scores[index] = chunk
            yield scores

    def scores(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a score for each row and class. Higher scores indicate more likely classes."""
        return np.vstack(list(self._chunks_of_scores(batch)))

    def predict(self, batch: pa.RecordBatch) -> pa.Array:
        """Return the highest-scoring class for each row, choosing the first class on ties."""
        return pa.array(self.classes).take(
            np.hstack([chunk.argmax(axis=1) for chunk in self._chunks_of_scores(batch)])
        )


Models = Mapping[str, BoostedModel]


def loss_curves(spark: SparkSession, models: Models) -> DataFrame:
    """Return the cross-validated ``log_loss`` per ``target`` and ``round_no``, flagging the ``chosen`` round."""
    rows = [
        (target, round_no, loss, round_no == len(model.trees))
        for target, model in models.items()
        for round_no, loss in enumerate(model.losses, start=1)
    ]
    return create_local_table(
        spark, rows, "target string, round_no int, log_loss double, chosen boolean"
    )


def feature_importance(spark: SparkSession, models: Models) -> DataFrame:
    """Rank each model's predictors by the number of tree ``splits`` that use them."""
    rows = [
        (
            target,
            name,
            sum(int((tree.predictors == index).sum()) for tree in model.trees),
        )
        for target, model in models.items()
        for index, name in enumerate(model.predictors)
    ]
    rank_window = Window.partitionBy("target").orderBy(desc("splits"), "predictor")
    split_counts = create_local_table(
        spark, rows, "target string, predictor string, splits bigint"
    )
    return split_counts.withColumn("importance_rank", row_number().over(rank_window))


def save_models(spark: SparkSession, models: Models, path: str) -> None:
    """Write jointly trained models to a new directory as Parquet tables of vocabulary, trees and metadata."""
    values_by_column = {
        name: values
        for model in models.values()
        for name, values in model.vocabulary.values.items()
    }
    dictionary_rows = [
        (name, code, *((None, value) if isinstance(value, int) else (value, None)))
        for name, values in values_by_column.items()
        for code, value in enumerate(values)
    ]
    tree_rows = [
        (
            target,
            tree.number,
            tree.predictors,
            list(map(bytes, tree.rights)),
            list(tree.leaves),
        )
        for target, model in models.items()
        for tree in model.trees
    ]
    model_rows = [
        (target, list(model.predictors), list(model.losses))
        for target, model in models.items()
    ]
    create_local_table(spark, dictionary_rows, _DICTIONARY_SCHEMA).write.parquet(
        f"{path}/dictionary"
    )
    create_local_table(spark, tree_rows, _TREES_SCHEMA).write.parquet(f"{path}/trees")
    create_local_table(spark, model_rows, _MODELS_SCHEMA).write.parquet(
        f"{path}/models"
    )


def load_models(spark: SparkSession, path: str) -> Models:
    """Load models written by ``save_models``."""

    def read_sorted_rows(table: str, schema: str) -> list:
        return sorted(spark.read.schema(schema).parquet(f"{path}/{table}").collect())

    model_rows = read_sorted_rows("models", _MODELS_SCHEMA)
    values_by_column = {
        name: []
        for target, predictors, _ in model_rows
        for name in (target, *predictors)
    }
    for name, _, text, number in read_sorted_rows("dictionary", _DICTIONARY_SCHEMA):
        values_by_column[name].append(number if text is None else text)
    trees = {row.target: [] for row in model_rows}
    for target, number, predictors, right_masks, leaves in read_sorted_rows(
        "trees", _TREES_SCHEMA
    ):
        packed_masks = np.stack([np.frombuffer(mask, np.uint8) for mask in right_masks])
        trees[target].append(
            Tree(
                number,
                np.array(predictors, np.intp),
                packed_masks,
                np.array(leaves, np.float32),
            )
        )
    return {
        target: BoostedModel(
            target,
            tuple(predictors),
            Vocabulary(values_by_column),
            trees[target],
            losses,
        )
        for target, predictors, losses in model_rows
    }
