"""Reading source extracts and reading/writing layer tables."""

from ledgerlake.sources.extracts import (
    declared_schema_read,
    parameterised_read,
    read_named_source,
    read_raw,
    validate_schema,
)
from ledgerlake.sources.layers import LayerStore

__all__ = [
    "LayerStore",
    "declared_schema_read",
    "parameterised_read",
    "read_named_source",
    "read_raw",
    "validate_schema",
]
