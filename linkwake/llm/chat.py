"""Convert chat session event logs into training text with a loss mask, using only built-in Spark functions.

An event log has the columns conv_id, seq, message_id, kind, role and text. The event kinds are:

- message creates a message with its role and initial text;
- delta appends streamed text to it;
- edit replaces its text;
- regenerate discards the current response and restarts from the event's text, usually followed by deltas;
- delete removes it, unless a later message, edit or regenerate event restores it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkwake.llm.batches import columns_except
from linkwake.operators.skew import split_hot_keys

# Events with the same `seq` are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert completed conversations (conv_id, turn, role, text) to an event log with one message event per row."""
    return turns.selectExpr(
        "conv_id",
        "turn AS seq",
        "BIGINT(NULL) AS message_id",
        "'message' AS kind",
        "role",
        "text",
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Replay an event log into final messages (conv_id, seq, role, text), each with the `seq` of its first event.

    The log is partitioned by conversation, and `render_conversations` reuses that partitioning. Each message's events
    are applied in `seq` order. Conversations too large for one task are partitioned by message instead.

    Events with a null `seq` sort last, and ties are broken by kind, role and text. Duplicate events are applied once,
    but every event with a null message_id is a separate message, even if duplicated. A message takes the first
    non-null role of its events. Null roles and texts become empty strings, and a null conv_id is treated as a regular
    conversation. Events of unknown or null kind and extra columns are ignored. Empty input returns no rows.
    """
    valid_events = events.filter(F.col("kind").isin(*EVENT_KINDS)).selectExpr(
        "conv_id",
        "message_id",
        "IF(message_id IS NULL, seq, NULL) AS lone_seq",
        "seq",
        "kind",
        "role",
        "text",
    )
    regular_events, hot_events = split_hot_keys(valid_events, ["conv_id"])
    messages = _replay_partitioned_events(regular_events.repartition("conv_id"))
    return (
        messages
        if hot_events is None
        else messages.union(
            _replay_partitioned_events(
                hot_events.repartition("conv_id", "message_id", "lone_seq")
            )
        )
    )


def render_conversations(
    messages: DataFrame,
    trained_role: str = "assistant",
    seqs_per_segment: int | None = None,
) -> DataFrame:
    """Render each conversation from `replay_events` as (conv_id, segment, formatted, loss_spans).

    Each turn is formatted as `<|im_start|>role\\ntext<|im_end|>\\n`. Roles and texts are escaped by inserting a
    backslash after each `<` that precedes `|` or a backslash, so content cannot be mistaken for a marker and
    `parse_rendered` can restore it. `loss_spans` holds the (start, length) of each `trained_role` text in UTF-8
    bytes, zero-based, to match byte-level tokenization.

    By default each conversation is a single segment 0 and must fit in one Spark string. With `seqs_per_segment`, each
    range of that many sequence numbers becomes a separate row, built by its own task. Concatenating the rows in
    `segment` order, nulls last, yields the same text. Turns are ordered by `seq`, nulls last, then by role and text.
    """
    segment = (
        F.floor(F.col("seq").cast("decimal(20)") / seqs_per_segment)
        if seqs_per_segment
        else F.lit(0)
    )
    escaped_role = F.replace(_escape_markers(F.col("role")), F.lit("\n"), F.lit("<\\n"))
    turns = messages.select(
        "conv_id",
        segment.cast("bigint").alias("segment"),
        "seq",
        "role",
        "text",
        _escape_markers(F.col("text")).alias("body"),
    ).withColumn(
        "turn",
        F.concat(F.lit(TURN_START), escaped_role, F.lit("\n"), "body", F.lit(TURN_END)),
    )

    turn_window = Window.partitionBy("conv_id", "segment").orderBy(
        F.asc_nulls_last("seq"), "role", "text"
    )
    turns_with_offsets = turns.withColumn("length", F.octet_length("body")).withColumn(
        "end",
        F.sum(F.octet_length("turn")).over(
            turn_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    span = F.struct(
        (F.col("end") - len(TURN_END) - F.col("length")).cast("int").alias("start"),
        "length",
    )
    return turns_with_offsets.groupBy("conv_id", "segment").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "turn")))["turn"], ""
        ).alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def parse_rendered(rendered: DataFrame) -> DataFrame:
    """Parse the output of `render_conversations`, adding `turns` (role, text) and `loss_text`, both unescaped."""

    def parse_turn(raw_turn: Column) -> Column:
        role_and_text = F.split(F.substr(raw_turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        role = F.replace(role_and_text[0], F.lit("<\\n"), F.lit("\n"))
        return F.struct(
            _unescape_markers(role).alias("role"),
            _unescape_markers(role_and_text[1]).alias("text"),
        )

    def extract_loss_text(data: Column) -> Column:
        span_texts = F.transform(
            "loss_spans",
            lambda span: F.substring(data, span.start + 1, span.length).cast("string"),
        )
        return F.array_join(F.transform(span_texts, _unescape_markers), "")

    raw_turns = F.array_remove(F.split("formatted", rf"\Q{TURN_END}\E"), "")
    # Pass the bytes as a lambda argument so the text is cast to binary once, not once per span.
    loss_text = F.transform(
        F.array(F.col("formatted").cast("binary")), extract_loss_text
    )[0]
    return rendered.select(
        *columns_except(rendered, ["turns", "loss_text"]),
        F.transform(raw_turns, parse_turn).alias("turns"),
        loss_text.alias("loss_text"),
    )


def _replay_partitioned_events(partitioned_events: DataFrame) -> DataFrame:
    """Build each message from its last non-delta event, which resets the text, and the deltas that follow it."""
    kind_order = F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind"))
    event = F.struct(F.col("seq").isNull(), "seq", kind_order, "kind", "role", "text")
    # Only distinguishes duplicate events with a null message_id within a task; results do not depend on the values.
    standalone_event_id = F.when(
        F.col("message_id").isNull(), F.monotonically_increasing_id()
    )
    last_reset_from_end = (
        "array_position(reverse(transform(events.kind, kind -> kind != 'delta')), true)"
    )
    return (
        partitioned_events.withColumn("lone_copy", standalone_event_id)
        .groupBy("conv_id", "message_id", "lone_seq", "lone_copy")
        .agg(F.sort_array(F.collect_set(event)).alias("events"))
        .withColumn(
            "deciding",
            F.expr(f"INT(coalesce(nullif({last_reset_from_end}, 0), size(events)))"),
        )
        .filter("element_at(events, -deciding).kind != 'delete'")
        .selectExpr(
            "conv_id",
            "events[0].seq AS seq",
            "coalesce(get(array_compact(events.role), 0), '') AS role",
            "array_join(slice(events.text, -deciding, deciding), '') AS text",
        )
    )


def _escape_markers(text: Column) -> Column:
    backslash_escaped = F.replace(
        F.coalesce(text, F.lit("")), F.lit("<\\"), F.lit("<\\\\")
    )
    return F.replace(backslash_escaped, F.lit("<|"), F.lit("<\\|"))


def _unescape_markers(text: Column) -> Column:
    return F.replace(text, F.lit("<\\"), F.lit("<"))
