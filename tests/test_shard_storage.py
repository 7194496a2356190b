"""Test compact storage and cleanup of training shards. All payments are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringwatch.functions import vectors
from ringwatch.sources import catalog


@pytest.mark.parametrize("share", [0, 0.1, 1])
def test_sparse_encoding_stores_only_non_default_values_and_round_trips(share):
    rng = np.random.default_rng(0)
    defaults = rng.random(45, np.float32)
    non_default_mask = rng.random((30, 45)) < share
    matrix = np.where(
        non_default_mask, 1 + rng.random(non_default_mask.shape, np.float32), defaults
    )
    masks, values = (
        pa.chunked_array([array[:7], array[7:]])
        for array in vectors.encode_sparse(matrix, defaults)
    )
    assert sum(map(len, values.to_pylist())) == 4 * non_default_mask.sum()
    assert np.array_equal(vectors.decode_sparse(masks, values, defaults), matrix)
