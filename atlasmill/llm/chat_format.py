"""Format canonical chat turns as training text with a loss mask and escaped special tokens."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
)

from atlasmill.llm.expressions import let, with_struct_fields

RECORDS_PER_PART = 512

_LAST_CHUNK_INDEX = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text, ``end``.

    If a role or text contains a special token (a delimiter or a ``reserved`` string), a backslash
    is inserted after the token's first character. An already escaped token gets one more
    backslash, so escaping is fully reversible. All other text is left unchanged.
    """

    start: str = "<s>"
    separator: str = "<|text|>"
    end: str = "</s>"
    reserved: Sequence[str] = (
        "[INST]",
        "[/INST]",
        "<|endoftext|>",
        "<|im_start|>",
        "<|im_end|>",
    )
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {token[:1] for token in self.controls}
        for token in self.controls:
            if len(token) < 2 or "\\" in token or first_chars & set(token[1:]):
                raise ValueError(
                    f"{token!r} is too short, holds a backslash or can overlap"
                )

    @property
    def controls(self) -> list[str]:
        return [self.start, self.separator, self.end, *self.reserved]

    def escape(self, text: Column) -> Column:
        return regexp_replace(coalesce(text, lit("")), self._opener, r"$0\\")

    def unescape(self, text: str) -> str:
        return re.sub(rf"({self._opener})\\", r"\1", text)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` for each turn in a formatted conversation."""
        for turn in formatted.split(self.end)[:-1]:
            role, _, text = turn.removeprefix(self.start).partition(self.separator)
            yield self.unescape(role), self.unescape(text)

    def trained_texts(
        self, formatted: str, loss_mask: Iterable[Mapping]
    ) -> Iterator[str]:
        """Yield the unescaped text segments that the mask includes in the loss."""
        start = 0
        for segment in loss_mask:
            if segment["in_loss"]:
                yield self.unescape(formatted[start : start + segment["length"]])
            start += segment["length"]

    @cached_property
    def _opener(self) -> str:
        """Regex (Java and Python) for the first character of a special token, escaped or not."""
        return "|".join(
            rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls
        )


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    records_per_part: int = RECORDS_PER_PART,
) -> DataFrame:
    """Format ``(conv_id, position, turns)`` rows as ``(conv_id, part, text, loss_mask)``.

    The mask is run-length encoded: each segment spans ``length`` code points and is ``in_loss`` if
    it is a trained role's text. A conversation becomes one row, unless its position range or record
    count exceeds ``records_per_part``. It is then split into parts, built by separate tasks where
    positions differ, whose texts concatenate in ``part`` order. This bounds row size under skew.

    Null positions sort last, ties are ordered by turns, and duplicate rows are kept. Null IDs form
    a single conversation. A null role or text is treated as empty, and null turns are skipped.
    Other columns are ignored, and empty input produces empty output.
    """
    window = Window.partitionBy("conv_id", "stretch").orderBy("position", "turns")
    chunk = floor((row_number().over(window) - 1) / records_per_part)
    sorted_turns = sort_array(collect_list(struct("position", "turns")))["turns"]
    parts_df = (
        df.select("conv_id", "position", "turns")
        .withColumn("stretch", _chunk_index(records_per_part))
        .withColumn("chunk", chunk)
        .groupBy("conv_id", "stretch", "chunk")
        .agg(flatten(array_compact(sorted_turns)).alias("turns"))
        .select("conv_id", struct("stretch", "chunk").alias("part"), "turns")
    )
    segments = flatten(transform("turns", lambda turn: _turn_segments(turn, template)))
    return with_struct_fields(parts_df, let(segments, _text_and_mask)).drop("turns")


def find_multipart_conversations(
    df: DataFrame, records_per_part: int = RECORDS_PER_PART
) -> DataFrame:
    """Return each ``conv_id``, including null, that :func:`format_conversations` splits into parts.

    Only IDs and positions are read. Consumers that need whole conversations must reassemble the
    parts for these IDs and can use all other rows as is.
    """
    counts_df = df.groupBy("conv_id", _chunk_index(records_per_part)).count()
    n_parts = F.sum(ceil(col("count") / records_per_part)).alias("n_parts")
    return (
        counts_df.groupBy("conv_id")
        .agg(n_parts)
        .filter(col("n_parts") > 1)
        .select("conv_id")
    )


def _chunk_index(records_per_part: int) -> Column:
    index = call_function("div", col("position").cast("bigint"), lit(records_per_part))
    return coalesce(index, lit(_LAST_CHUNK_INDEX))


def _turn_segments(turn: Column, template: ChatTemplate) -> Column:
    def make_segment(text: Column, in_loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(in_loss).alias("in_loss"))

    header = concat(
        lit(template.start), template.escape(turn["role"]), lit(template.separator)
    )
    is_trained_role = coalesce(turn["role"].isin(*template.trained_roles), lit(False))
    content = make_segment(template.escape(turn["text"]), is_trained_role)
    return array(make_segment(header), content, make_segment(lit(template.end)))


def _text_and_mask(runs: Column) -> Column:
    def to_mask_entry(run: Column) -> Column:
        return struct(
            length(run["text"]).alias("length"), run["in_loss"].alias("in_loss")
        )

    text = array_join(runs["text"], "")
    return struct(text.alias("text"), transform(runs, to_mask_entry).alias("loss_mask"))
