"""Column expression helpers and join hints shared by several operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    from_json,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    transform,
    translate,
    when,
)

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_BROADCAST_IDS = 2_000_000


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` reuses it."""
    return transform(array(value), lambda bound: func(bound))[0]


def large_literal(value: Any, data_type: str) -> Column:
    """Build a large constant as a single plan node; ``lit`` would create one node per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def or_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    # On pure ASCII text, ``lower`` is equivalent to ``translate`` and many times faster.
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def word_count(text: Column | str) -> Column:
    """Return the number of words, or 0 for null."""
    return regexp_count(or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the id table is small, so that joins avoid shuffling the texts.

    Triggers a ``count`` on ``ids_df``.
    """
    return broadcast(ids_df) if ids_df.count() <= MAX_BROADCAST_IDS else ids_df
