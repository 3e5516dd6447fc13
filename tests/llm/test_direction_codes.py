import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm.direction_codes import (
    CosineBounds,
    decode_directions,
    encode_directions,
)
from fitwright.llm.vectors import to_unit_matrix

COMPONENTS = st.floats(-1e300, 1e300) | st.integers(-3, 3).map(float)
VECTORS = st.lists(
    st.lists(COMPONENTS, min_size=1, max_size=7).filter(any), min_size=2, max_size=12
)


@settings(deadline=None)
@given(VECTORS, st.integers(0, 9))
def test_quantized_cosine_is_within_bounds_of_exact_cosine(vectors, seed):
    width = max(map(len, vectors))
    column = pa.array(vectors)
    codes, errors = encode_directions(column, width, seed)
    unit_vectors = to_unit_matrix(column, width)
    decoded = decode_directions(codes, width)
    for exact, quantized in zip(
        (unit_vectors @ unit_vectors.T).clip(-1, 1).flat, (decoded @ decoded.T).flat
    ):
        bounds = CosineBounds.around(exact, errors.max(), width)
        assert bounds.possible <= quantized <= bounds.sure


@pytest.mark.parametrize("width", [64, 1536])
def test_bounds_stay_tight_with_dominant_component(width):
    matrix = np.random.default_rng(width).standard_normal((500, width))
    matrix[::2, 3] = 300
    codes, errors = encode_directions(pa.array(list(matrix)), width, seed=0)
    bounds = CosineBounds.around(0.95, errors.max(), width)
    assert {len(code) for code in codes.to_pylist()} == {width}
    assert 0.94 < bounds.possible < 0.95 < bounds.sure < 0.96
