"""Column expressions: derived columns, type conformance and CSV field rules."""

from starloom.functions.derive import (
    cast_to_string,
    conform_types,
    derive_prefix,
    derive_ratio,
    latest_value,
)

__all__ = ["cast_to_string", "conform_types", "derive_prefix", "derive_ratio", "latest_value"]
