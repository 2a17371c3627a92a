"""Format conversations with any chat template and derive the loss mask from its output.

The template is treated as a black-box function from turns to text. Rendering successive prefixes
of a conversation gives each turn's span, and rendering the turn with two placeholder texts locates
its text within that span. If an output does not start with the previous one, the template rewrites
history, for example by dropping the reasoning from earlier responses. Such conversations are
flagged, and their turns are located in the final output instead.
"""

from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.functions.columns import row_count
from tallyhouse.llm import chatml
from tallyhouse.llm.chatml import Turn
from tallyhouse.llm.frames import to_record_batch, null_to_empty
from tallyhouse.operators.joins import salted_join

Template = Callable[[Sequence[Turn]], str]

# Two single-character texts that any template should treat the same way.
PLACEHOLDER_TEXTS = ("x", "y")

# Substituted for the preceding turns when rendering a later part of a conversation.
PLACEHOLDER_TURNS = (("user", "x"), ("assistant", "y"))

# Rendering cost is quadratic in the number of turns rendered together.
TURNS_PER_PART = 128
BATCH_CHARS = 4 << 20


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and its text in the output. End offsets are exclusive."""

    start: int
    end: int
    text_start: int
    text_end: int


class RenderedChat(NamedTuple):
    """A formatted conversation."""

    text: str
    spans: list[TurnSpan]
    rewrites_history: bool


# (part index, input rows, rendered output)
Part = tuple[int, list[dict], RenderedChat]

TURN_SPAN_FIELDS = {
    "role": pa.string(),
    "loss": pa.bool_(),
    **dict.fromkeys(TurnSpan._fields, pa.int64()),
}
FORMATTED_CHAT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "turns": pa.list_(pa.struct(TURN_SPAN_FIELDS)),
        "rewrites_history": pa.bool_(),
    }
)


def format_chats(
    conversations: DataFrame,
    template: Template = chatml.render,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    independent_turns: bool = False,
) -> DataFrame:
    """Format the ``role`` and ``text`` rows of each ``conv_id``, ordered by ``turn``.

    The result has ``FORMATTED_CHAT_SCHEMA``. The loss mask covers the text spans of ``turns`` with
    ``loss`` set. A conversation of up to ``turns_per_part`` turns produces one row, regardless of
    turn numbering. Longer ones are split into parts of at most that many turns. Concatenating the
    parts by ``first_turn`` (nulls last), then ``part``, gives the full rendering. If the template
    rewrites history, there are no turn boundaries to split on and the conversation stays one row.

    A template may depend on any earlier turn, so each conversation is rendered in a single task.
    Set ``independent_turns`` only if each turn's output is independent of the other turns. Parts
    are then rendered in separate tasks, as they always are for ``chatml.render``.

    Null roles and texts are treated as empty, and long texts are not truncated. Null turns sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    turns_df = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )

    def to_output_row(
        part_index: int, part: list[dict], rendered: RenderedChat
    ) -> tuple:
        text, spans, rewrites_history = rendered
        labelled_spans = [
            (row["role"], row["role"] in loss_roles, *span)
            for row, span in zip(part, spans)
        ]
        return (
            part[0]["conv_id"],
            part[0]["turn"],
            part_index,
            text,
            labelled_spans,
            rewrites_history,
        )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        turns = (row for batch in batches for row in batch.to_pylist())
        for part_index, part, rendered in render_parts(turns, template, turns_per_part):
            buffer.append(to_output_row(part_index, part, rendered))
            buffered_chars += sum(len(row["text"]) + 1 for row in part)
            if buffered_chars >= BATCH_CHARS:
                yield to_record_batch(buffer, FORMATTED_CHAT_SCHEMA)
                buffer, buffered_chars = [], 0
        yield to_record_batch(buffer, FORMATTED_CHAT_SCHEMA)

    partition_keys, render_parts = ("conv_id",), _render_whole_conversations
    if independent_turns or template is chatml.render:
        turns_df = _assign_blocks(turns_df, turns_per_part)
        partition_keys, render_parts = ("conv_id", "block"), _render_parts_independently
    sort_keys = (*partition_keys, F.asc_nulls_last("turn"), "role", "text")
    sorted_df = turns_df.repartition(*partition_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(
        format_partition, from_arrow_schema(FORMATTED_CHAT_SCHEMA)
    )


def render_with_spans(turns: Sequence[Turn], template: Template) -> RenderedChat:
    """Render one conversation and compute the span of each turn.

    If the template rewrites history, the markers between texts cannot be attributed to a turn, so
    each span covers only the turn's text. Text omitted by the template gets an empty span.
    """
    output, spans, rewrites_history = "", [], False
    for index in range(len(turns)):
        prefix = turns[: index + 1]
        previous, output = output, template(prefix)
        text_start, text_end = _locate_text(prefix, index, output, template)
        rewrites_history |= not output.startswith(previous) or text_start < len(
            previous
        )
        spans.append(TurnSpan(len(previous), len(output), text_start, text_end))
    if rewrites_history:
        text_spans = (
            _locate_text(turns, index, output, template) for index in range(len(turns))
        )
        spans = [TurnSpan(*span, *span) for span in text_spans]
    return RenderedChat(output, spans, rewrites_history)


def render_continuation(turns: Sequence[Turn], template: Template) -> RenderedChat:
    """Render turns as the continuation of a conversation, without the template's preamble.

    If the template rewrites history, its output cannot be appended, so the turns are rendered as
    a standalone conversation.
    """
    # Some templates require alternating user and assistant roles.
    prefix = (
        PLACEHOLDER_TURNS[:-1]
        if turns[0][0] == PLACEHOLDER_TURNS[-1][0]
        else PLACEHOLDER_TURNS
    )
    text, spans, rewrites_history = render_with_spans([*prefix, *turns], template)
    if rewrites_history:
        return render_with_spans(turns, template)._replace(rewrites_history=True)
    return _slice_turns(text, spans[len(prefix) :])


def _slice_turns(text: str, spans: Sequence[TurnSpan]) -> RenderedChat:
    """Extract consecutive turns and rebase their spans. Assumes history was not rewritten."""
    start, end = spans[0].start, spans[-1].end
    return RenderedChat(
        text[start:end],
        [TurnSpan(*(offset - start for offset in span)) for span in spans],
        False,
    )


def _assign_blocks(turns: DataFrame, size: int) -> DataFrame:
    """Split long conversations into blocks by turn number. Each conversation starts at block 0.

    Turns numbered below ``size`` are always in block 0, so only the rest are joined to their
    conversation's turn count. Trailing null turns in a long conversation get a null block.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.withColumns(
        {
            "key": F.struct("conv_id"),
            "block": F.expr(f"if(turn < 0, 0, turn div {size})"),
        }
    )
    is_later_turn = F.expr(f"turn >= {size} OR turn IS NULL")
    stats_df = keyed_df.groupBy("key").agg(
        row_count("n_turns"),
        F.min("block").alias("least"),
        F.bool_or(is_later_turn).alias("goes_on"),
    )
    later_turns_df = salted_join(
        keyed_df.where(is_later_turn), stats_df.where("goes_on"), "key"
    ).withColumn(
        "block", F.expr(f"if(n_turns <= {size} OR least IS NULL, 0, block - least)")
    )
    columns = (*turns.columns, "block")
    return (
        keyed_df.where(~is_later_turn)
        .select(*columns)
        .union(later_turns_df.select(*columns))
    )


def _locate_text(
    turns: Sequence[Turn], index: int, output: str, template: Template
) -> tuple[int, int]:
    """Find the start and end offsets of a turn's text by diffing two placeholder renderings."""
    role = turns[index][0]
    probe_a, probe_b = (
        template([*turns[:index], (role, x), *turns[index + 1 :]])
        for x in PLACEHOLDER_TEXTS
    )
    if probe_a == probe_b:
        return len(output), len(output)
    prefix_len = _common_prefix_length(probe_a, probe_b)
    suffix_len = _common_prefix_length(probe_a[::-1], probe_b[::-1])
    start = min(prefix_len, _common_prefix_length(probe_a, output))
    return start, max(start, len(output) - suffix_len)


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix, using binary search over slices."""
    lengths = range(min(len(left), len(right)))
    return bisect_left(lengths, True, key=lambda n: not left.startswith(right[: n + 1]))


def _render_whole_conversations(
    rows: Iterator[dict], template: Template, size: int
) -> Iterator[Part]:
    """Render each conversation in full, then split it into parts."""
    for _, group in groupby(rows, itemgetter("conv_id")):
        conv_rows = list(group)
        rendered = render_with_spans(
            [(row["role"], row["text"]) for row in conv_rows], template
        )
        if rendered.rewrites_history:
            yield 0, conv_rows, rendered
            continue
        for part_index, start in enumerate(range(0, len(conv_rows), size)):
            yield part_index, conv_rows[start : start + size], _slice_turns(
                rendered.text, rendered.spans[start : start + size]
            )


def _render_parts_independently(
    rows: Iterator[dict], template: Template, size: int
) -> Iterator[Part]:
    """Split each block into parts and render each part without its preceding turns."""
    for (_, block), block_rows in groupby(rows, itemgetter("conv_id", "block")):
        for part_index, part in enumerate(
            iter(lambda: list(islice(block_rows, size)), [])
        ):
            render = (
                render_with_spans if part_index == block == 0 else render_continuation
            )
            yield part_index, part, render(
                [(row["role"], row["text"]) for row in part], template
            )
