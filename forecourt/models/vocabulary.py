"""Per-column vocabularies for encoding values as bins. They are stored with the model, so scoring needs no join."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType


@dataclass(frozen=True)
class Vocabulary:
    """The known values of each column, either strings or integers, in ascending order."""

    values: Mapping[str, Sequence[str] | Sequence[int]]

    def is_ordered(self, column: str) -> bool:
        """Return whether the column holds integers and is therefore treated as ordinal."""
        return any(isinstance(value, int) for value in self.values[column][:1])

    def bins(self, column: str, data: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Encode ``data`` as 1-based indices into the column's known values.

        Nulls and unknown strings map to 0. An unknown number maps to the bin of the next lower known value.
        """
        known_values = self.values[column]
        if self.is_ordered(column):
            return np.searchsorted(
                known_values,
                np.asarray(data.cast("float64").fill_null(-np.inf)),
                side="right",
            )
        indices = pc.index_in(data.cast("string"), pa.array(known_values, pa.string()))
        return np.asarray(indices.fill_null(-1), dtype=np.intp) + 1


def build_vocabulary(patterns: DataFrame, columns: Sequence[str]) -> Vocabulary:
    """Collect every distinct non-null value of the categorical ``columns``, with no frequency cutoff.

    The values are part of the model: each split stores one bit per value.
    """
    distinct_values = (
        patterns.unpivot(
            [],
            [col(name).cast("string").alias(name) for name in columns],
            "name",
            "value",
        )
        .filter(col("value").isNotNull())
        .distinct()
        .toArrow()
    )
    values = {}
    for name in columns:
        parse = int if isinstance(patterns.schema[name].dataType, IntegralType) else str
        values[name] = sorted(
            map(
                parse,
                distinct_values.filter(pc.field("name") == name)["value"].to_pylist(),
            )
        )
    return Vocabulary(values)
