"""Convert multi-party dialogues into one training example per participant using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import text_or_empty
from orderloom.operators.keys import skew_join
from orderloom.sources.scratch import materialize

# The turn markers of the ChatML template.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
UNKNOWN_SPEAKER = "unknown"


def rotate_perspectives(
    conversations: DataFrame, turns_per_part: int = 128, system_role: str = "system"
) -> DataFrame:
    """Render each dialogue (``conv_id``, ``turn``, ``role``, ``text``) once per participant.

    Every role except ``system_role`` is a participant. In a ``speaker``'s example, their messages have the
    assistant role and other participants are named users. Each row holds the ``messages``, their ChatML
    ``text``, and the loss mask as ``loss_spans``: zero-based, end-exclusive character ranges covering the
    speaker's messages and their end markers. ``loss_chars`` is the total length of those spans.

    Long dialogues are split into parts of ``turns_per_part`` turn numbers, so no row or task holds an entire one.
    Concatenating the parts' texts by ``first_turn`` and ``slice`` reconstructs the dialogue. ``slice`` is 0 unless
    turn numbers repeat so often that a part must be split further.

    Null text is treated as empty, a null role becomes ``unknown``, null turns sort first, and rows with a null id
    form one dialogue. Identical rows are deduplicated; distinct messages in a turn are sorted by speaker and text.
    Turn markers inside a message are escaped with a space to prevent turn injection. Texts are never truncated.
    Dialogues without participants produce no rows, and other columns are ignored.
    """
    messages = conversations.select(
        F.struct("conv_id").alias("dialogue"),
        F.floor(F.col("turn") / turns_per_part).alias("block"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        text_or_empty().alias("text"),
    )
    with_parts = _assign_parts(messages, turns_per_part)
    parts = with_parts.groupBy("part").agg(
        F.sort_array(F.collect_set(F.struct("turn", "speaker", "text"))).alias("said")
    )
    # Join parts to participants without the message text so that it is shuffled only once.
    participants = (
        messages.filter(F.col("speaker") != system_role)
        .select("dialogue", "speaker")
        .distinct()
    )
    part_speakers = skew_join(
        with_parts.select("dialogue", "part").distinct(), participants, "dialogue"
    ).drop("dialogue")

    perspective = F.transform(
        "said",
        lambda message: _to_speaker_perspective(message, F.col("speaker"), system_role),
    )
    examples = parts.join(part_speakers, "part").withColumn("messages", perspective)
    examples = examples.withColumn("loss_spans", _loss_spans(F.col("messages")))
    rendered = F.transform(
        "messages",
        lambda message: F.concat(
            _format_turn_header(message), _format_turn_body(message), F.lit("\n")
        ),
    )
    return examples.select(
        "part.dialogue.conv_id",
        "speaker",
        F.col("said")[0]["turn"].alias("first_turn"),
        "part.slice",
        "messages",
        F.array_join(rendered, "").alias("text"),
        "loss_spans",
        F.aggregate(
            "loss_spans", F.lit(0), lambda total, span: total + span.end - span.start
        ).alias("loss_chars"),
    )


def _assign_parts(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``part`` key. Blocks with far more messages than turn numbers are split further by turn and hash."""
    blocks = messages.withColumn("block", F.struct("dialogue", "block"))
    slice_counts = blocks.groupBy("block").agg(
        F.ceil(F.count("*") / turns_per_part).alias("slices")
    )
    with_slice_counts = blocks.join(
        materialize(slice_counts.filter("slices > 2"), "crowded"), "block", "left"
    )
    part = F.struct(
        "block.dialogue",
        "block.block",
        F.when(F.col("slices").isNotNull(), F.col("turn")).alias("turn"),
        F.coalesce(F.pmod(F.xxhash64("speaker", "text"), "slices"), F.lit(0)).alias(
            "slice"
        ),
    )
    return with_slice_counts.withColumn("part", part)


def _to_speaker_perspective(
    message: Column, speaker: Column, system_role: str
) -> Column:
    role = (
        F.when(message.speaker == system_role, "system")
        .when(message.speaker == speaker, "assistant")
        .otherwise("user")
    )
    name = F.when(
        role == "user",
        F.regexp_replace(_escape_special_tokens(message.speaker), r"\s", "_"),
    )
    return F.struct(
        role.alias("role"),
        name.alias("name"),
        _escape_special_tokens(message.text).alias("content"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return F.replace(text, F.lit("<|im_"), F.lit("< |im_"))


def _format_turn_header(message: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.concat_ws(" name=", message["role"], message["name"]),
        F.lit("\n"),
    )


def _format_turn_body(message: Column) -> Column:
    return F.concat(message.content, F.lit(TURN_END))


def _loss_spans(messages: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.length + turn.opening
        end = acc.length + turn.opening + turn.body
        spans = F.when(
            turn.trained,
            F.array_append(acc.spans, F.struct(start.alias("start"), end.alias("end"))),
        )
        return F.struct(
            (end + 1).alias("length"), spans.otherwise(acc.spans).alias("spans")
        )

    def measure_turn(message: Column) -> Column:
        header_length = F.length(_format_turn_header(message))
        body_length = F.length(_format_turn_body(message))
        return F.struct(
            header_length.alias("opening"),
            body_length.alias("body"),
            (message.role == "assistant").alias("trained"),
        )

    initial_state = F.struct(
        F.lit(0).alias("length"),
        F.array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return F.aggregate(
        F.transform(messages, measure_turn), initial_state, accumulate_spans
    ).spans
