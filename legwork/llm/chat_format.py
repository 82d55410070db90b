"""Format conversations as training text with a loss mask, using one buffer per batch slice."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from legwork.llm.arrays import bytes_and_offsets, lengths_to_offsets, concat_ranges
from legwork.llm.frames import (
    Batches,
    text_or_empty,
    slice_text_batches,
    with_computed_columns,
)

_ESCAPE_CHAR = "\\"
_ESCAPE_SEQUENCE_RE = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening`, role, newline, text, `closing`, newline.

    Roles and texts are escaped so that they cannot contain a marker: backslashes are doubled, and
    a backslash is inserted after the first character of each marker. Newlines in roles are also
    prefixed with a backslash.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"

    def __post_init__(self):
        markers = (self.opening, self.closing)
        if min(map(len, markers)) < 2 or {_ESCAPE_CHAR, "\n"} & {
            *self.opening,
            *self.closing,
        }:
            raise ValueError(
                "A marker has two characters or more, and no backslash or line break."
            )
        is_nested = self.opening in self.closing or self.closing in self.opening
        if is_nested or any(
            marker[0] in other[1:] for marker in markers for other in markers
        ):
            raise ValueError("No marker may be able to start inside a marker.")

    def escape(self, values: pa.Array) -> pa.Array:
        values = pc.replace_substring(values, _ESCAPE_CHAR, 2 * _ESCAPE_CHAR)
        for marker in (self.opening, self.closing):
            values = pc.replace_substring(
                values, marker, marker[0] + _ESCAPE_CHAR + marker[1:]
            )
        return values

    def read_turns(self, text: str) -> list[tuple[str, str]]:
        """Parse formatted `text` back into its original (role, text) pairs."""
        opening = re.escape(self.opening)
        closing = re.escape(self.closing)
        turns = re.findall(
            rf"{opening}((?:[^\\\n]|\\.)*)\n(.*?){closing}\n", text, re.DOTALL
        )
        return [(unescape(role), unescape(content)) for role, content in turns]


def unescape(text: str) -> str:
    return _ESCAPE_SEQUENCE_RE.sub(r"\1", text)


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_block: int = 4096,
    bytes_per_part: int = 1 << 23,
) -> DataFrame:
    """Format rows of `conv_id`, `turn` (0-based), `role` and `text` as training text.

    Returns `conv_id`, `block`, `part`, `text`, `n_turns` and `loss_spans`, the character offsets
    (0-based `start`, exclusive `end`) of the messages from `loss_roles`. A conversation normally
    produces one row. To bound task memory, large conversations are split at turn boundaries, first
    into blocks by turn number and then into parts by size. Concatenating the rows in (block, part)
    order gives the full conversation.

    NULL roles and texts are treated as empty, NULL turns sort first, and NULL ids form a single
    conversation. Rows with duplicate turn numbers are all kept, ordered by role and text.
    """
    normalized_df = turns.select(
        "conv_id",
        floor(greatest("turn", lit(0)) / turns_per_block).alias("block"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    template_overhead = len(template.opening + template.closing) + 2
    turn_size = (
        octet_length("role").cast("long") + octet_length("text") + template_overhead
    )
    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    offset = (
        F.sum(turn_size).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_size
    )
    parts_df = (
        normalized_df.withColumn("part", floor(offset / bytes_per_part))
        .groupBy("conv_id", "block", "part")
        .agg(
            sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"),
            F.sum(turn_size).alias("size"),
        )
    )
    return with_computed_columns(
        parts_df,
        [col("turns")],
        lambda: lambda turn_lists: _render_turns(turn_lists, template, loss_roles),
        "text string, n_turns long, loss_spans array<struct<start: long, end: long>>",
        weight=col("size"),
        drop=["turns", "size"],
    )


def chat_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum formatted conversations to verify that formatting was lossless.

    Returns one row per `conv_id` with `n_turns`; `turns_sha256` over each newline-terminated role
    and text; `loss_chars` and `loss_sha256` of the unescaped text in the loss spans; and
    `formatted_chars`. Hashing is sequential, so a conversation's parts are streamed one at a time
    through a single task.
    """
    metrics_schema = StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
        " formatted_chars long"
    )
    schema = StructType([formatted.schema["conv_id"], *metrics_schema])
    arrow_schema = to_arrow_schema(schema)

    def compute_digest(conv_id, parts) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for part in parts:
            n_chars += len(part["text"])
            for role, content in template.read_turns(part["text"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{content}\n".encode())
            for span in part["loss_spans"]:
                content = unescape(part["text"][span["start"] : span["end"]])
                loss_chars += len(content)
                loss_hash.update(content.encode())
        row = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )
        return dict(zip(arrow_schema.names, row))

    def process_partition(batches: Batches) -> Batches:
        parts = (
            part for batch in slice_text_batches(batches) for part in batch.to_pylist()
        )
        digests = (
            compute_digest(*group)
            for group in groupby(parts, lambda part: part["conv_id"])
        )
        while chunk := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block", "part"
    )
    return sorted_df.select("conv_id", "text", "loss_spans").mapInArrow(
        process_partition, schema
    )


def _render_turns(
    turn_lists: pa.Array, template: ChatTemplate, loss_roles: Sequence[str]
):
    turns = turn_lists.flatten()
    roles = pc.replace_substring(
        template.escape(turns.field("role")), "\n", _ESCAPE_CHAR + "\n"
    )
    segments = [
        pa.repeat(template.opening, len(turns)),
        roles,
        pa.repeat("\n", len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.closing + "\n", len(turns)),
    ]
    stride, text_idx = len(segments), 3
    n_turns = turn_lists.value_lengths().to_numpy().astype(np.int64)
    turn_offsets = lengths_to_offsets(n_turns)

    sizes = np.column_stack([pc.binary_length(segment) for segment in segments])
    byte_offsets = lengths_to_offsets(sizes.ravel())
    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(byte_offsets[i:-1:stride], sizes[:, i])] = (
            bytes_and_offsets(segment)[0]
        )
    offsets_buffer = pa.py_buffer(byte_offsets[turn_offsets * stride].astype(np.int32))
    texts = pa.Array.from_buffers(
        pa.string(), len(turn_lists), [None, offsets_buffer, buffer]
    )

    char_offsets = lengths_to_offsets(
        np.column_stack([pc.utf8_length(segment) for segment in segments]).ravel()
    )
    row_starts = np.repeat(char_offsets[turn_offsets[:-1] * stride], n_turns)
    is_loss_role = np.asarray(
        pc.is_in(turns.field("role"), pa.array(loss_roles, pa.string()))
    )
    bounds = [
        (char_offsets[i::stride] - row_starts)[is_loss_role]
        for i in (text_idx, text_idx + 1)
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        lengths_to_offsets(is_loss_role)[turn_offsets], spans
    )
    return texts, pa.array(n_turns), loss_spans
