"""Column-level helpers: null/NaN handling, label normalisation and strict JSON handling."""

from strata.functions.columns import (
    is_missing,
    nan_to_null,
    normalized_label,
    without_nan,
)

__all__ = ["is_missing", "nan_to_null", "normalized_label", "without_nan"]
