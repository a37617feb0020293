"""Reconstruct conversations from a chat service's event log and format them for training.

The log follows ``EVENT_SCHEMA``. Messages are keyed and ordered by ``conv_id``, ``turn`` and
``message_id``, and each message's events are applied in ``seq`` order. The ``kind`` is one of:

* ``message``, ``edit`` or ``regenerate``: overwrite the message with ``text``;
* ``delta``: append streamed ``text`` to the message;
* ``delete``: delete the message and discard subsequent deltas.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.llm.chat_template import Template
from clicktide.llm.texts import MAX_BATCH_BYTES, split_batches

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint, seq bigint, kind string, role string,"
    " text string"
)
SEGMENT_SCHEMA = (
    "conv_id bigint, turn bigint, message_id bigint,"
    " loss_spans array<struct<start: bigint, end: bigint>>, text string"
)
DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint"
)

SEGMENT_TURNS = 128
SEGMENT_CHARS = 2**20

_MESSAGE_KEY = ("conv_id", "turn", "message_id")
_OVERWRITE_KINDS = ("message", "edit", "regenerate")
_ROW_OVERHEAD = 64


class _Message(NamedTuple):
    conv_id: int | None
    turn: int | None
    message_id: int | None
    role: str
    text: str


def messages_to_events(messages: DataFrame) -> DataFrame:
    """Convert each row of ``conv_id``, ``turn``, ``role`` and ``text`` to one ``message`` event.

    Rows in the same turn, including duplicates, become separate messages ordered by role and text.
    """
    turn_window = Window.partitionBy("conv_id", "turn")
    message_id = F.row_number().over(
        turn_window.orderBy(*map(F.asc_nulls_last, ("role", "text")))
    )
    event_cols = [
        message_id.alias("message_id"),
        F.lit(0).alias("seq"),
        F.lit("message").alias("kind"),
    ]
    return messages.select("conv_id", "turn", *event_cols, "role", "text").to(
        StructType.fromDDL(EVENT_SCHEMA)
    )


def format_conversations(
    events: DataFrame,
    template: Template = Template(),
    segment_turns: int = SEGMENT_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Replay the event log and render the final messages as ``SEGMENT_SCHEMA`` rows.

    Most conversations fit in one row. Long ones are split at message boundaries, every
    ``segment_turns`` turns and after ``segment_chars`` characters, so they can be processed in
    parallel. Concatenating the rows by ``turn`` and ``message_id`` gives the full text.
    ``loss_spans`` holds code point offsets within each row.

    Null keys sort last, and null text is treated as empty. A message takes the last non-null role
    among its events, defaulting to an empty string. Duplicate events are dropped, ties on ``seq``
    are broken by kind, role and text, and unknown kinds are ignored. Conversations with no messages
    produce no rows.
    """

    def render_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
        def segment_key(message: _Message) -> tuple:
            return message.conv_id, (
                None if message.turn is None else message.turn // segment_turns
            )

        for _, messages in groupby(_replay_events(rows), segment_key):
            for batch in _batch_rows(messages, segment_chars):
                text, loss_spans = template.render(
                    (msg.role, msg.text) for msg in batch
                )
                yield batch[0].conv_id, batch[0].turn, batch[
                    0
                ].message_id, loss_spans, text

    event_log = events.to(StructType.fromDDL(EVENT_SCHEMA))
    event_log = event_log.repartition(
        "conv_id", F.col("turn") - F.pmod("turn", F.lit(segment_turns))
    )
    return _map_rows(
        _sort_within_partitions(event_log, event_log.columns),
        render_segments,
        SEGMENT_SCHEMA,
    )


def digest_conversations(
    segments: DataFrame, template: Template = Template()
) -> DataFrame:
    """Parse formatted conversations and return one ``DIGEST_SCHEMA`` row for each.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. The loss columns
    cover the unescaped text in the loss spans. Digests must be computed sequentially, so all rows
    of a conversation stream through one task, which holds only a few in memory at a time.
    """

    def compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, loss_spans, formatted in conv_rows:
                formatted_chars += len(formatted)
                for role, text in template.parse(formatted):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in loss_spans:
                    text = template.unescape(formatted[span["start"] : span["end"]])
                    loss_chars += len(text)
                    loss_hash.update(text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_segments = _sort_within_partitions(
        segments.repartition("conv_id"), _MESSAGE_KEY
    )
    return _map_rows(
        sorted_segments.select("conv_id", "loss_spans", "text"),
        compute_digests,
        DIGEST_SCHEMA,
    )


def _sort_within_partitions(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.sortWithinPartitions(*map(F.asc_nulls_last, columns))


def _replay_events(events: Iterator[tuple]) -> Iterator[_Message]:
    deduplicated = (event for event, _ in groupby(events))
    for key, message_events in groupby(
        deduplicated, lambda event: event[: len(_MESSAGE_KEY)]
    ):
        role, parts, is_deleted = "", [], False
        for *_, kind, event_role, text in message_events:
            if kind in _OVERWRITE_KINDS:
                parts, is_deleted = [text or ""], False
            elif kind == "delta":
                parts.append(text or "")
            elif kind == "delete":
                is_deleted = True
            else:
                continue
            role = role if event_role is None else event_role
        if parts and not is_deleted:
            yield _Message(*key, role, "".join(parts))


def _batch_rows(rows: Iterable[tuple], max_chars: int) -> Iterator[list]:
    """Batch consecutive rows, flushing once a batch's estimated size is at least ``max_chars``."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += _ROW_OVERHEAD + sum(
            len(value) for value in row if isinstance(value, str)
        )
        if batch_chars >= max_chars:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples. Requires a ``text`` column."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in split_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for output_rows in _batch_rows(transform(input_rows), MAX_BATCH_BYTES):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(map_partition, schema)
