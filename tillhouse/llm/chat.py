"""Format conversations as training text with role markers and a loss mask, and parse them back into turns.

Text assembly is vectorized. For each batch of turns, NumPy computes the length and offset of
every marker and message, then scatters them into a preallocated Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm import columnar
from tillhouse.llm.columnar import to_byte_buffers, lengths_to_offsets, run_indices
from tillhouse.llm.rows import integer_divide, add_group_rank, text_or_empty
from tillhouse.operators.sieve import sift
from tillhouse.runtime import materialize

TURNS_PER_PART = 1024

_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANS]", "</s>"),
}
_ASSEMBLED_SCHEMA = (
    "struct<text: string, loss_spans: array<struct<start: long, end: long>>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Special tokens that delimit a conversation and its turns.

    ``roles`` maps each role to its opening and closing markers. Any other role's name is written between
    the first two markers of ``other_role``. To prevent turn injection, text is escaped by doubling
    backslashes and inserting one after the first character of each special token, as in ``<\/s>``.
    """

    start: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_ROLE_MARKERS.copy)
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        special_tokens = self.controls
        reserved_chars = {token[:1] for token in special_tokens} | {"\\"}
        for token in special_tokens:
            is_prefix = any(
                other != token and other.startswith(token) for other in special_tokens
            )
            if (
                len(token) < 2
                or token[0] == "\\"
                or reserved_chars & set(token[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {token!r} cannot be told from others or from text"
                )
        openers = [
            self.start,
            self.other_role[0],
            *(opener for opener, _ in self.roles.values()),
        ]
        if len(set(openers)) < len(openers):
            raise ValueError("Each role needs an opening marker of its own")

    @property
    def controls(self) -> list[str]:
        """The distinct special tokens, in sorted order."""
        return sorted(
            {
                self.start,
                *self.other_role,
                *(marker for pair in self.roles.values() for marker in pair),
            }
        )

    def escape(self, texts: pa.Array) -> pa.Array:
        """Escape backslashes and special tokens in each text."""
        texts = pc.replace_substring(texts, "\\", "\\\\")
        for token in self.controls:
            texts = pc.replace_substring(texts, token, f"{token[0]}\\{token[1:]}")
        return texts

    def unescape(self, text: str) -> str:
        """Reverse :meth:`escape` to recover the original text."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def parse(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` pair per turn."""
        _, _, _, *segments = re.split(
            f"({'|'.join(map(re.escape, self.controls))})", formatted_text
        )
        role_by_opener = {opener: role for role, (opener, _) in self.roles.items()}
        pairs = zip(segments[::2], map(self.unescape, segments[1::2]), strict=True)
        turns = []
        for marker, content in pairs:
            turns.append(
                (role_by_opener[marker], content)
                if marker in role_by_opener
                else (content, next(pairs)[1])
            )
            next(pairs)
        return turns


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate | None = None,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each conversation as a row of ``conv_id``, ``part``, ``n_parts``, ``text`` and ``loss_spans``.

    ``turns_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``loss_spans`` are the zero-based character
    ranges of the escaped messages from ``template.learned_role``. A conversation with more than
    ``turns_per_part`` turns is split across multiple rows, so it is never collected in full.

    Every row is a turn, including duplicates. Turns are ordered by ``turn`` (nulls last), then by role and
    text. A null role or text is treated as empty, and all rows with a null ``conv_id`` form one conversation.
    """
    template = template or ChatTemplate()

    def assemble_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chats in batches:
            turn_offsets = lengths_to_offsets(chats.value_lengths().to_numpy())
            for chunk in columnar.iter_bounded_slices(
                to_byte_buffers(chats.flatten().field("text"))[1][turn_offsets]
            ):
                yield _assemble_chats(chats[chunk], template)

    turn_struct = struct(
        col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    split_df = _split_into_parts(
        turns_df.select("conv_id", turn_struct.alias("turn")), turns_per_part
    )
    chats = split_df.groupBy("conv_id", "part", "n_parts").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    assembled_df = chats.withColumn(
        "assembled", arrow_udf(assemble_batches, _ASSEMBLED_SCHEMA)("turns")
    )
    return assembled_df.select("conv_id", "part", "n_parts", "assembled.*")


def parse_chats(
    formatted_df: DataFrame, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse formatted chats into turns: ``conv_id``, ``part``, ``position`` in the part, ``role`` and ``text``."""
    template = template or ChatTemplate()
    turn_list_type = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
    turns_col = columnar.map_texts(
        lambda texts: pa.array(map(template.parse, texts.to_pylist()), turn_list_type),
        "text",
        "array<struct<role: string, text: string>>",
    )
    exploded_df = formatted_df.select(
        "conv_id", "part", posexplode(turns_col).alias("position", "turn")
    )
    return exploded_df.select("conv_id", "part", "position", "turn.*")


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only oversized conversations need a distributed sort to rank their turns."""
    conv_hash = xxhash64("conv_id")
    turn_counts_df = turns_df.groupBy(conv_hash.alias("key")).count()
    oversized_keys_df = materialize(
        turn_counts_df.filter(col("count") > turns_per_part).select("key")
    )
    single_part_columns = {"part": lit(0).cast("long"), "n_parts": lit(1).cast("long")}
    if oversized_keys_df.isEmpty():
        return turns_df.withColumns(single_part_columns)
    flagged_df = sift(turns_df, conv_hash, oversized_keys_df)
    matched_df = flagged_df.filter("caught").select(
        struct("row.conv_id").alias("conversation"), "row.turn"
    )
    split_df = add_group_rank(matched_df, ["conversation"], ["turn"]).select(
        "conversation.conv_id",
        "turn",
        integer_divide(col("rank"), lit(turns_per_part)).alias("part"),
        integer_divide(col("total") + turns_per_part - 1, lit(turns_per_part)).alias(
            "n_parts"
        ),
    )
    return (
        flagged_df.filter(~col("caught"))
        .select("row.*")
        .withColumns(single_part_columns)
        .union(split_df)
    )


def _assemble_chats(chats: pa.Array, template: ChatTemplate) -> pa.Array:
    """Build the formatted text and loss spans for each list of turns."""
    turns = chats.flatten()
    turn_offsets = lengths_to_offsets(chats.value_lengths().to_numpy())
    string_pool, segments = _build_segments(turns, turn_offsets, template)
    source, source_offsets = to_byte_buffers(string_pool)
    lengths = np.diff(source_offsets)[segments]
    offsets = lengths_to_offsets(lengths.ravel())
    output_offsets = offsets[:-1].reshape(lengths.shape)

    buffer = pa.allocate_buffer(int(offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for output_offset, segment, length in zip(
        output_offsets.T, segments.T, lengths.T, strict=True
    ):
        output[run_indices(output_offset, length)] = source[
            run_indices(source_offsets[segment], length)
        ]
    chat_offsets = offsets[turn_offsets * segments.shape[1]]

    loss_mask = pc.equal(turns.field("role"), template.learned_role).to_numpy(
        zero_copy_only=False
    )
    bases = np.repeat(chat_offsets[:-1], np.diff(turn_offsets))
    base, start, end = columnar.byte_to_char_offsets(
        output, np.vstack([bases, output_offsets.T[-2:]])[:, loss_mask]
    )
    spans = pa.record_batch(
        {"start": start - base, "end": end - base}
    ).to_struct_array()
    texts = columnar.to_binary_array(buffer, chat_offsets).cast(pa.string())
    loss_spans = columnar.to_list_array(
        spans, lengths_to_offsets(loss_mask)[turn_offsets]
    )
    return pa.record_batch({"text": texts, "loss_spans": loss_spans}).to_struct_array()


def _build_segments(
    turns: pa.Array, turn_offsets: np.ndarray, template: ChatTemplate
) -> tuple[pa.Array, np.ndarray]:
    """Return a string pool and the pool indices of each turn's six segments.

    The segments are the conversation start marker, opening marker, role name, role name terminator,
    text and closing marker. A missing segment uses index 0, the empty string.
    """
    markers = ["", *template.controls]
    n_turns = len(turns)
    triples = [
        *((opener, "", closer) for opener, closer in template.roles.values()),
        template.other_role,
    ]
    role_ids = pc.index_in(
        turns.field("role"), pa.array(list(template.roles), pa.string())
    )
    role_ids = role_ids.fill_null(len(template.roles)).to_numpy()
    opener, name_end, closer = np.array(
        [[markers.index(marker) for marker in row] for row in triples]
    )[role_ids].T
    start = np.zeros(n_turns, np.int64)
    start[turn_offsets[:-1]] = markers.index(template.start)
    name = np.where(
        role_ids == len(template.roles), len(markers) + np.arange(n_turns), 0
    )
    text = len(markers) + n_turns + np.arange(n_turns)
    string_arrays = [
        pa.array(markers),
        template.escape(turns.field("role")),
        template.escape(turns.field("text")),
    ]
    string_pool = pa.concat_arrays(
        [array.cast(pa.large_string()) for array in string_arrays]
    )
    return string_pool, np.column_stack([start, opener, name, name_end, text, closer])
