"""Apply a chat template to conversations at the token level to produce training sequences.

Each text is encoded separately, and the template's markers are inserted as reserved ids beyond the
vocabulary. No token spans two turns, and no text can encode to a marker. Control strings inside
texts are still escaped, so that the decoded conversation is also unambiguous as plain text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from echofall.llm import bpe
from echofall.llm.expressions import broadcast_if_small, large_literal, or_empty
from echofall.llm.text_arrays import to_list_array
from echofall.operators.ordering import assign_global_row_numbers
from echofall.storage.scratch import materialize

TURNS_PER_PART = 512

_TURN_ORDER = ["turn", "role", "text"]

# The opening and closing marker of each standard role.
_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


def _build_alternation_regex(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the markers that delimit turns and the role that the model is trained on.

    A turn consists of its role's opening marker, its text and its closing marker. For a role without
    markers, the role name goes between the first two ``other_markers``, and the third closes the
    turn. With ``learn_end``, the loss includes the closing marker of ``learned_role``, so the model
    learns to stop.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_markers: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    escape_mark: str = "\N{SYMBOL FOR ESCAPE}"
    learned_role: str = "assistant"
    learn_end: bool = True

    def __post_init__(self) -> None:
        for control in self.controls:
            is_substring_of_another = (
                sum(control in other for other in self.controls) > 1
            )
            if (
                len(control) < 2
                or self.escape_mark in control
                or is_substring_of_another
            ):
                raise ValueError(
                    f"The marker {control!r} could not be told from other text"
                )

    @property
    def controls(self) -> list[str]:
        """All control strings, ordered by reserved id."""
        return [
            *(marker for pair in self.markers.values() for marker in pair),
            *self.other_markers,
        ]

    def escape(self, text: Column) -> Column:
        """Insert ``escape_mark`` after each control string's first character, and after itself."""
        pattern = (
            f"(?s)(?={_build_alternation_regex([*self.controls, self.escape_mark])})(.)"
        )
        return regexp_replace(text, pattern, f"$1\\{self.escape_mark}")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``. Also works on a concatenation of escaped texts."""
        return regexp_replace(text, f"(?s){re.escape(self.escape_mark)}(.)", "$1")


def _build_loss_mask(
    ids: Column | str, opening_id: int, closing_id: int, learn_end: bool
) -> Column:
    """Mask in the tokens after each ``opening_id``, including ``closing_id`` if ``learn_end``."""

    def loss_mask(sequences: pa.Array) -> pa.Array:
        tokens = sequences.flatten().to_numpy()
        depth_deltas = (tokens == opening_id).astype(np.int8) - (tokens == closing_id)
        is_inside_turn = np.cumsum(depth_deltas, dtype=np.int8) - depth_deltas > 0
        return to_list_array(
            is_inside_turn & (learn_end or depth_deltas == 0), sequences.value_lengths()
        )

    return arrow_udf(loss_mask, "array<boolean>")(ids)


def _get_first_turn_ranges(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Return each conversation's first turn range (``stretch``) and whether it ``fits`` in one part.

    Does not read the text column.
    """
    fits_one_part = (F.min("stretch") == F.max("stretch")) & (
        count("*") <= turns_per_part
    )
    return turns_df.groupBy("conv_id").agg(
        F.min("stretch").alias("stretch"), fits_one_part.alias("fits")
    )


def _add_turn_positions(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``place``, a position that increases within each turn range, and the ``fits`` flag.

    A turn range can exceed one part only if turn numbers are null or duplicated. Such skewed ranges
    use a range-partitioned sort across many tasks, even if all their rows are identical.
    """
    group_keys = ["conv_id", "stretch"]

    def number_with_window(unskewed_df: DataFrame) -> DataFrame:
        position = (
            row_number().over(Window.partitionBy(*group_keys).orderBy(*_TURN_ORDER)) - 1
        )
        first_ranges_df = _get_first_turn_ranges(turns_df, turns_per_part)
        return unskewed_df.withColumn("place", position).join(
            first_ranges_df, group_keys, "left"
        )

    counts_df = (
        turns_df.groupBy(*group_keys).count().toDF("crowded_id", "crowded", "size")
    )
    skewed_keys_df = materialize(
        counts_df.filter(col("size") > turns_per_part), "crowded"
    )
    if skewed_keys_df.isEmpty():
        return number_with_window(turns_df)
    skewed_keys_df = broadcast_if_small(skewed_keys_df)
    join_condition = expr("conv_id <=> crowded_id AND stretch = crowded")
    skewed_df = materialize(
        turns_df.join(skewed_keys_df, join_condition, "semi"), "crowded-turns"
    )
    skewed_df = skewed_df.withColumn("repeat", col("_metadata.row_index"))
    skewed_df, _ = assign_global_row_numbers(
        skewed_df, [*group_keys, *_TURN_ORDER, "repeat"], "number"
    )
    skewed_df = skewed_df.select(*turns_df.columns, (col("number") - 1).alias("place"))
    return number_with_window(
        turns_df.join(skewed_keys_df, join_condition, "anti")
    ).unionByName(skewed_df, allowMissingColumns=True)


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the vocabulary that it extends with reserved ids."""

    vocabulary: bpe.Vocabulary
    template: ChatTemplate = field(default_factory=ChatTemplate)

    def reserved_id(self, control: str) -> int:
        """Return the token id of a control string."""
        return len(self.vocabulary.pieces) + self.template.controls.index(control)

    def _segments(self) -> Column:
        """Build a turn's text segments, each with the reserved ids ``before`` and ``after`` it."""
        template = self.template

        def build_segment(
            prefix_markers: list[str], text_col: str, suffix_marker: str
        ) -> Column:
            return struct(
                large_literal(
                    list(map(self.reserved_id, prefix_markers)), "array<int>"
                ).alias("before"),
                template.escape(col(text_col)).alias("text"),
                array(lit(self.reserved_id(suffix_marker))).alias("after"),
            )

        opening, separator, closing = template.other_markers
        segments = array(
            build_segment([opening], "role", separator),
            build_segment([], "text", closing),
        )
        for role, (opening, closing) in template.markers.items():
            role_segments = array(build_segment([opening], "text", closing))
            segments = when(col("role") == role, role_segments).otherwise(segments)
        return segments

    def assemble(
        self, turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
    ) -> DataFrame:
        """Tokenize ``conv_id, turn, role, text`` into ``conv_id, part, is_whole, ids, loss_mask``.

        A conversation becomes a single row with ``is_whole`` set if it has at most ``turns_per_part``
        turns, all numbered in ``[0, turns_per_part)``. Longer conversations are split at turn
        boundaries, so no task collects one in full; sort by ``part`` to restore their order.

        Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept. A
        null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation,
        which never has ``is_whole`` set.
        """
        turn_range = coalesce(floor(col("turn") / turns_per_part), lit(2**63 - 1))
        normalised_df = turns_df.select(
            "conv_id",
            "turn",
            turn_range.alias("stretch"),
            or_empty("role").alias("role"),
            or_empty("text").alias("text"),
        )
        sorted_turns = sort_array(collect_list(struct("place", "segments")))
        chunk_index = floor(col("place") / turns_per_part).alias("piece")
        # Unless a turn range is skewed, its window, join and groupBy share one shuffle of the texts.
        parts_df = (
            _add_turn_positions(normalised_df, turns_per_part)
            .withColumn("segments", self._segments())
            .groupBy(
                "conv_id",
                "stretch",
                chunk_index,
                col("fits").eqNullSafe(True).alias("is_whole"),
            )
            .agg(flatten(sorted_turns["segments"]).alias("segments"))
        )
        part = struct("stretch", "piece").alias("part")
        markers = (col("segments")[side].alias(side) for side in ("before", "after"))
        passthrough = struct("conv_id", part, "is_whole", *markers)
        encoded_df = bpe.encode_segments(
            parts_df, col("segments.text"), passthrough, self.vocabulary
        )

        def add_markers(ids: Column, index: Column) -> Column:
            return concat(
                col("carried.before")[index], ids, col("carried.after")[index]
            )

        ids = flatten(transform("segment_ids", add_markers)).alias("ids")
        learned_marker_ids = map(
            self.reserved_id, self.template.markers[self.template.learned_role]
        )
        mask = _build_loss_mask("ids", *learned_marker_ids, self.template.learn_end)
        assembled_df = encoded_df.select(
            "carried.conv_id", "carried.part", "carried.is_whole", ids
        )
        return assembled_df.withColumn("loss_mask", mask)

    def text(self, ids: Column | str) -> Column:
        """Decode token ids. Markers become control strings; the texts between them stay escaped."""
        pieces = [*self.vocabulary.pieces, *map(str.encode, self.template.controls)]
        return bpe.decode(ids, pieces).cast("string")

    def turns(self, text: Column | str) -> Column:
        """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""
        template = self.template
        role_by_marker = {
            opening: role for role, (opening, _) in template.markers.items()
        }
        opening, separator, closing = template.other_markers
        opening_pattern = _build_alternation_regex([*role_by_marker, opening])
        closing_pattern = _build_alternation_regex(
            [*(marker for _, marker in template.markers.values()), closing]
        )
        turn_pattern = (
            f"(?s)\\A({opening_pattern})(?:(.*){re.escape(separator)})?(.*)\\z"
        )

        def parse_turn(turn: Column) -> Column:
            marker, role_name, content = (
                regexp_extract(turn, turn_pattern, group) for group in (1, 2, 3)
            )
            standard_role = large_literal(role_by_marker, "map<string, string>")[marker]
            role = coalesce(standard_role, template.unescape(role_name))
            return struct(role.alias("role"), template.unescape(content).alias("text"))

        return transform(
            F.filter(split(text, closing_pattern), lambda turn: turn != ""), parse_turn
        )

    def loss_text(self, ids: Column, loss_mask: Column) -> Column:
        """Decode and unescape the tokens selected by the loss mask."""
        return self.template.unescape(
            self.text(F.filter(ids, lambda _, index: loss_mask[index]))
        )
