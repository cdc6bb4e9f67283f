"""Reusable column expressions."""

from panelbeta.functions.columns import (
    all_finite,
    all_of,
    any_nonfinite,
    any_of,
    canonical_column,
    exposures_array,
    finite_sql,
    inverse_variance_weight,
    is_finite,
    is_nonfinite,
    nonfinite_sql,
    normalised_name,
    position_of,
    quote,
    sharpe_ratio,
    universe_flag,
)

__all__ = [
    "all_finite",
    "all_of",
    "any_nonfinite",
    "any_of",
    "canonical_column",
    "exposures_array",
    "finite_sql",
    "inverse_variance_weight",
    "is_finite",
    "is_nonfinite",
    "nonfinite_sql",
    "normalised_name",
    "position_of",
    "quote",
    "sharpe_ratio",
    "universe_flag",
]
