"""Round-trip validation of chat formatting: format, write, read back and hash."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.chat import TURNS_PER_PART, ChatTemplate, format_chats
from tillhouse.llm.columnar import iter_text_slices
from tillhouse.runtime import materialize

_COLUMNS = {
    "conv_id": "long",
    "n_turns": "long",
    "turns_sha256": "string",
    "loss_chars": "long",
    "loss_sha256": "string",
    "formatted_chars": "long",
}
_ROWS_PER_BATCH = 10_000


def chat_digests(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format and materialize conversations, then compute each digest from only the stored text and loss spans.

    ``turns_sha256`` hashes every turn's role and text, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text in the loss spans. SHA-256 cannot be
    parallelized, so the parts of an oversized conversation are streamed in order through a single task.
    """
    template = ChatTemplate()
    schema = pa.schema(
        {
            name: pa.int64() if dtype == "long" else pa.string()
            for name, dtype in _COLUMNS.items()
        }
    )

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            row
            for batch in batches
            for chunk in iter_text_slices(batch["text"])
            for row in batch[chunk].to_pylist()
        )
        digests = (
            _compute_digest(conv_id, group, template)
            for conv_id, group in groupby(parts, key=lambda row: row["conv_id"])
        )
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    chats_df = materialize(format_chats(turns_df, template, turns_per_part))
    multipart_df = (
        chats_df.filter(col("n_parts") > 1)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    ordered_df = chats_df.filter(col("n_parts") == 1).union(multipart_df)
    return ordered_df.mapInArrow(
        compute_digests,
        ", ".join(f"{name} {dtype}" for name, dtype in _COLUMNS.items()),
    )


def _compute_digest(
    conv_id: int | None, parts: Iterable[dict], template: ChatTemplate
) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_COLUMNS, values, strict=True))
