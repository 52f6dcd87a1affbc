"""Test that the shared assert_same_rows helper detects value, row count and schema mismatches."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

EXPECTED = {"zone": ["a", "a", "b"], "price": [1.0, 1.0, None]}


def test_ignores_row_order_and_float_rounding_error():
    assert_same_rows(
        pa.table({"zone": ["b", "a", "a"], "price": [None, 1.0 + 1e-13, 1.0]}),
        pa.table(EXPECTED),
    )


@pytest.mark.parametrize(
    "actual",
    [
        {"zone": ["a", "a", "b"], "price": [1.0, 1.00001, None]},
        {"zone": ["a", "a", "b"], "price": [1.0, 1.0, 0.0]},
        {"zone": ["a", "a", "b"], "price": [1.0, 1.0, float("nan")]},
        {"zone": ["a", "b", "b"], "price": [1.0, None, None]},
        {"zone": ["a", "b"], "price": [1.0, None]},
        {"zone": ["a", "a", "b"], "price": [1, 1, None]},
        {"zone": ["a", "a", "b"], "cost": [1.0, 1.0, None]},
    ],
)
def test_detects_data_and_schema_mismatches(actual):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(actual), pa.table(EXPECTED))
