"""Scalar column expressions shared by the jobs."""

from eventflow.functions.parse import (
    comma_fields,
    contains_ignore_case,
    epoch_millis_to_timestamp,
    space_tokens,
    strict_int,
    strict_utc_timestamp,
)

__all__ = [
    "comma_fields",
    "contains_ignore_case",
    "epoch_millis_to_timestamp",
    "space_tokens",
    "strict_int",
    "strict_utc_timestamp",
]
