"""Reconstruct conversations from their event logs and format them for training.

Each event has a sequence number `seq` and applies to message `message_id` at position `turn` in
conversation `conv_id`. Its `kind` is one of:

- `message` creates the message with a `role` and initial `text`.
- `delta` appends streamed `text`.
- `edit` replaces `length` code points at `start` with `text`. A null `start` replaces everything.
- `regenerate` resets the message to `text` and starts the given `attempt`. Deltas and edits for a
  different attempt are stale and are ignored.
- `delete` removes the message until it is created or regenerated again.

The log is partitioned by conversation, sorted by message and sequence number, and replayed as a
stream, one message at a time. Long conversations are split by turn range across multiple tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice
from operator import attrgetter, itemgetter
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.chat_template import ChatTemplate
from ledgerline.llm.tasks import map_rows

# Event log columns other than `conv_id` and `message_id`. Missing columns are treated as null.
_EVENT_TYPES = {
    "turn": "long",
    "seq": "long",
    "kind": "string",
    "role": "string",
    "text": "string",
    "attempt": "long",
    "start": "long",
    "length": "long",
}
# Sentinel turn that sorts first in part 0 and marks the conversation as having other parts.
_MULTIPART_MARKER_TURN = -(2**63)
_SPANS = "array<struct<start: long, end: long>>"
_DIGEST = "struct<turns: long, of_turns: binary, loss_chars: long, of_loss: binary, chars: long>"


@dataclass(frozen=True)
class ChatRules:
    """Formatting options: chat template, roles included in the loss, and output row size limits."""

    template: ChatTemplate = ChatTemplate()
    loss_roles: tuple[str, ...] = ("assistant",)
    turns_per_part: int = 256
    chars_per_chunk: int = 1 << 20


class Event(NamedTuple):
    conv_id: Any
    part: int | None
    turn: int | None
    message_id: Any
    seq: int | None
    kind: str | None
    role: str | None
    text: str | None
    attempt: int | None
    start: int | None
    length: int | None


def format_conversations(
    events_df: DataFrame, rules: ChatRules = ChatRules()
) -> DataFrame:
    """Replay an event log and render each conversation as training text with loss spans.

    Returns `conv_id`, `part`, `chunk`, `whole`, `n_turns`, `text` and `loss_spans`.

    A typical conversation has all its events in part 0 and produces one row with `whole` set. For
    any other, concatenate `text` ordered by `part` (nulls last) and `chunk`; messages are never
    split across rows. `loss_spans` are the code point ranges `[start, end)` of the row's text that
    contain messages from `loss_roles`.

    Messages are ordered by turn, then id, with nulls last. Each message's events are deduplicated
    by sequence number, keeping the first in column order, so redelivery is idempotent. Events
    without a sequence number are applied last. A null role or text is treated as empty, and a null
    `conv_id` as a regular conversation. Unknown event kinds and extra columns are ignored.
    Conversations with no remaining messages produce no rows.
    """
    input_columns = set(events_df.columns)
    typed_df = events_df.select(
        "conv_id",
        "message_id",
        *(
            (F.col(name) if name in input_columns else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in _EVENT_TYPES.items()
        ),
    )
    log_df = typed_df.withColumn("part", F.expr(f"turn div {rules.turns_per_part:d}"))
    sorted_df = (
        _with_multipart_markers(log_df)
        .select(*Event._fields)
        .repartition("conv_id", "part")
    )
    sorted_df = sorted_df.sortWithinPartitions(*map(F.asc_nulls_last, Event._fields))

    def replay_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, part_events in groupby(
            map(Event._make, rows), attrgetter("conv_id", "part")
        ):
            yield from _replay_part(part_events, rules)

    columns = f"part long, chunk int, whole boolean, n_turns long, text string, loss_spans {_SPANS}"
    return map_rows(
        sorted_df, replay_partition, f"conv_id {_id_type(events_df)}, {columns}"
    )


def reduce_message_events(events: Iterable[Event]) -> tuple[str, str] | None:
    """Reduce a message's ordered events to its final (role, text), or None if deleted or absent."""
    role = None
    fragments = None
    attempt = 0
    last_seq = None
    deleted = False
    for event in events:
        if event.seq is not None and event.seq == last_seq:
            continue
        last_seq, text = event.seq, event.text or ""
        if event.kind in ("message", "regenerate"):
            fragments, deleted = [text], False
            default_attempt = attempt + 1 if event.kind == "regenerate" else 0
            attempt = default_attempt if event.attempt is None else event.attempt
        elif event.kind == "delete":
            deleted = True
        elif event.kind not in ("delta", "edit") or event.attempt not in (
            None,
            attempt,
        ):
            continue
        elif fragments is None or (event.kind == "edit" and event.start is None):
            fragments = [text]
        elif event.kind == "delta":
            fragments.append(text)
        else:
            content = "".join(fragments)
            start = max(0, event.start)
            fragments = [
                content[:start],
                text,
                content[start + max(0, event.length or 0) :],
            ]
        role = event.role or role
    return None if deleted or fragments is None else (role or "", "".join(fragments))


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted rows into one row of checksums per conversation, to verify nothing was lost.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`.
    `loss_sha256` and `loss_chars` are the hash and length of the unescaped text in the loss spans.

    `whole` rows are hashed map-side, so their text is not shuffled. Partial SHA-256 hashes cannot
    be merged, so the rows of any other conversation are streamed through a single task in order.
    """

    def digest_whole_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *chunk_key, is_whole, text, spans in rows:
            if is_whole:
                yield *chunk_key, _digest([(text, spans)], template), None, None
            else:
                yield *chunk_key, None, text, spans

    def digest_split_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, digest), group in groupby(rows, itemgetter(0, 1)):
            chunks = map(itemgetter(2, 3), group)
            yield conv_id, (
                tuple(digest.values()) if digest else _digest(chunks, template)
            )

    key_ddl = f"conv_id {_id_type(formatted_df)}"
    partial_df = map_rows(
        formatted_df.select("conv_id", "part", "chunk", "whole", "text", "loss_spans"),
        digest_whole_rows,
        f"{key_ddl}, part long, chunk int, digest {_DIGEST}, text string, loss_spans {_SPANS}",
    )
    sorted_df = (
        partial_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("part"), "chunk")
        .select("conv_id", "digest", "text", "loss_spans")
    )
    return map_rows(
        sorted_df, digest_split_rows, f"{key_ddl}, digest {_DIGEST}"
    ).select(
        "conv_id",
        F.col("digest.turns").alias("n_turns"),
        F.lower(F.hex("digest.of_turns")).alias("turns_sha256"),
        "digest.loss_chars",
        F.lower(F.hex("digest.of_loss")).alias("loss_sha256"),
        F.col("digest.chars").alias("formatted_chars"),
    )


def _with_multipart_markers(log_df: DataFrame) -> DataFrame:
    """Add a marker row to part 0 of each conversation with other parts. Scans only two columns."""
    multipart_ids_df = (
        log_df.filter(~F.col("part").eqNullSafe(0)).select("conv_id").distinct()
    )
    markers_df = multipart_ids_df.withColumns(
        {"part": F.lit(0), "turn": F.lit(_MULTIPART_MARKER_TURN)}
    )
    return log_df.unionByName(markers_df, allowMissingColumns=True)


def _replay_part(events: Iterator[Event], rules: ChatRules) -> Iterator[tuple]:
    """Replay the ordered events of one conversation part and yield its formatted rows."""
    first = next(events)
    messages = groupby(chain([first], events), attrgetter("turn", "message_id"))
    chunks = _render(
        filter(None, (reduce_message_events(group) for _, group in messages)), rules
    )
    lookahead = list(islice(chunks, 2))
    is_whole = (
        first.part == 0 and first.turn != _MULTIPART_MARKER_TURN and len(lookahead) == 1
    )
    for chunk_index, chunk in enumerate(chain(lookahead, chunks)):
        yield first.conv_id, first.part, chunk_index, is_whole, *chunk


def _render(messages: Iterable[tuple[str, str]], rules: ChatRules) -> Iterator[tuple]:
    """Render messages as (turn count, text, loss spans) chunks, split at turn boundaries."""
    turns, spans, offset = [], [], 0
    for role, text in messages:
        prefix, body, suffix = rules.template.render(role, text)
        if role in rules.loss_roles:
            spans.append((offset + len(prefix), offset + len(prefix) + len(body)))
        turns.append(prefix + body + suffix)
        offset += len(turns[-1])
        if offset >= rules.chars_per_chunk:
            yield len(turns), "".join(turns), spans
            turns, spans, offset = [], [], 0
    if turns:
        yield len(turns), "".join(turns), spans


def _digest(chunks: Iterable[tuple[str, list]], template: ChatTemplate) -> tuple:
    """Compute the `_DIGEST` fields from one conversation's ordered (text, loss spans) chunks."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = total_chars = 0
    for text, spans in chunks:
        total_chars += len(text)
        for role, message in template.parse(text):
            turns_hash.update(f"{role}\n{message}\n".encode())
            n_turns += 1
        for span in spans:
            loss_text = template.unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return n_turns, turns_hash.digest(), loss_chars, loss_hash.digest(), total_chars


def _id_type(df: DataFrame) -> str:
    return df.schema["conv_id"].dataType.simpleString()
