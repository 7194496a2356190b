"""Feature matrix representation of payments."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from ringwatch.functions import vectors

VECTOR_TYPE = ArrayType(DoubleType())
NO_SLOT = -1


@dataclass(frozen=True)
class FeatureSpec:
    """Imputation and scaling parameters for one feature: ``(coalesce(cells[slot], fill) - center) / scale``."""

    name: str
    slot: int = NO_SLOT
    fill: float = 0.0
    center: float = 0.0
    scale: float = 1.0


@dataclass(frozen=True)
class Matrix:
    """A feature matrix: ``rows`` holds context columns and the raw ``cells`` array, ``entries`` the feature specs.

    The specs are applied to whole Arrow batches in the task that consumes the vectors. Selecting or reordering
    features therefore has no cost, and only the raw cells, which compress well, are shuffled.
    """

    rows: DataFrame
    entries: tuple[FeatureSpec, ...]

    @classmethod
    def of_vectors(cls, df: DataFrame, names: Sequence[str]) -> "Matrix":
        """Create a matrix from a precomputed ``features`` column, such as the output of :meth:`with_vectors`."""
        specs = tuple(FeatureSpec(name, slot) for slot, name in enumerate(names))
        return cls(df.withColumnRenamed("features", "cells"), specs)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(spec.name for spec in self.entries)

    def over(self, df: DataFrame) -> "Matrix":
        """Return a matrix with the same feature specs over ``df``, which must be derived from this matrix's rows."""
        return Matrix(df, self.entries)

    def where(self, condition: Column | str) -> "Matrix":
        return self.over(self.rows.where(condition))

    def part(self, split: str) -> "Matrix":
        return self.where(F.col("split") == split)

    def keeping(self, *context_cols: Column | str) -> "Matrix":
        """Return a matrix with only the given context columns and ``cells``."""
        return self.over(self.rows.select(*context_cols, "cells"))

    def aligned(self, names: Sequence[str]) -> "Matrix":
        """Select and reorder features to match a model's input order. Missing features default to 0."""
        specs_by_name = dict(zip(self.names, self.entries, strict=True))
        return Matrix(
            self.rows,
            tuple(specs_by_name.get(name, FeatureSpec(name)) for name in names),
        )

    def value(self, name: str) -> Column:
        """Return a feature as a column, or a null column if the feature is missing."""
        if name not in self.names:
            return F.lit(None).cast("double")
        spec = self.entries[self.names.index(name)]
        return (
            F.coalesce(F.get("cells", spec.slot), F.lit(spec.fill)) - spec.center
        ) / spec.scale

    def filled_vector(self) -> np.ndarray:
        """Return the feature vector of an all-null row. For sparse features, most rows have these values."""
        return np.array(
            [(spec.fill - spec.center) / spec.scale for spec in self.entries]
        )

    def reader(self) -> Callable[[pa.Array | pa.ChunkedArray], np.ndarray]:
        """Return an executor-side function that converts a batch's ``cells`` to an (n_rows, n_features) array."""
        slots, fill_values, centers, scales = np.reshape(
            [astuple(spec)[1:] for spec in self.entries], (-1, 4)
        ).T

        def read_features(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
            raw = vectors.lists_to_matrix(cells)
            values = (
                raw.take(slots.astype(int), axis=1)
                if raw.size
                else np.empty((len(raw), len(slots)))
            )
            return (
                np.where(np.isnan(values) | (slots == NO_SLOT), fill_values, values)
                - centers
            ) / scales

        return read_features

    def map(
        self,
        batch_fn: Callable[[np.ndarray], np.ndarray],
        output_col: str,
        data_type: DataType,
        keep_cells: bool = False,
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch of feature vectors and return the context columns plus ``output_col``."""
        passthrough_fields = [
            field for field in self.rows.schema if keep_cells or field.name != "cells"
        ]
        passthrough_cols = [field.name for field in passthrough_fields]
        read_features = self.reader()
        to_arrow = vectors.to_lists if data_type == VECTOR_TYPE else pa.array

        def transform_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.select(passthrough_cols).append_column(
                    output_col, to_arrow(batch_fn(read_features(batch["cells"])))
                )

        return self.rows.mapInArrow(
            transform_batches,
            StructType([*passthrough_fields, StructField(output_col, data_type)]),
        )

    def with_vectors(self) -> DataFrame:
        """Return the context columns plus the imputed and scaled vectors in ``features``."""
        return self.map(lambda values: values, "features", VECTOR_TYPE)
