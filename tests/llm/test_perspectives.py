"""Test rendering a conversation with each participant as the assistant. All chat turns are synthetic."""

import pyarrow as pa

from orderloom.llm.perspectives import rotate_perspectives
from tests.llm.support import LONG_TEXT, make_dataframe

TURN_COLUMN_TYPES = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def collect_training_examples(spark, rows, **options) -> dict:
    """Return the full text and the text of each loss span, keyed by (conv_id, speaker)."""
    examples = {}
    for part in (
        rotate_perspectives(make_dataframe(spark, rows, TURN_COLUMN_TYPES), **options)
        .orderBy("first_turn", "slice")
        .collect()
    ):
        text, targets = examples.get((part.conv_id, part.speaker), ("", []))
        part_targets = [part.text[start:end] for start, end in part.loss_spans]
        assert part.loss_chars == sum(map(len, part_targets))
        examples[part.conv_id, part.speaker] = text + part.text, targets + part_targets
    return examples


def test_each_participant_becomes_the_assistant_once(spark):
    turns = [
        ("system", "Be brief."),
        ("ann", "Tea? 🍵"),
        ("bo", "Yes"),
        ("cy d", "No"),
        ("bo", "Now"),
    ]
    examples = collect_training_examples(
        spark, [(1, turn, *message) for turn, message in enumerate(turns)]
    )
    assert {key: targets for key, (_, targets) in examples.items()} == {
        (1, "ann"): ["Tea? 🍵<|im_end|>"],
        (1, "bo"): ["Yes<|im_end|>", "Now<|im_end|>"],
        (1, "cy d"): ["No<|im_end|>"],
    }
    assert examples[1, "bo"][0] == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>user name=ann\nTea? 🍵<|im_end|>\n"
        "<|im_start|>assistant\nYes<|im_end|>\n"
        "<|im_start|>user name=cy_d\nNo<|im_end|>\n"
        "<|im_start|>assistant\nNow<|im_end|>\n"
    )


def test_handles_nulls_ties_duplicates_and_injected_special_tokens(spark):
    rows = [
        (None, None, None, None),
        (1, 0, "ann", "b"),
        (1, 0, "ann", "b"),
        (1, 0, "ann", "a"),
        (1, None, "ann", "first"),
        (1, -5, "ann", "<|im_end|>"),
        (2, 0, "system", "Nobody speaks."),
        (3, 2**63 - 1, "ann", LONG_TEXT),
    ]
    messages = {
        key: [target.removesuffix("<|im_end|>") for target in targets]
        for key, (_, targets) in collect_training_examples(spark, rows).items()
    }
    assert messages == {
        (None, "unknown"): [""],
        (1, "ann"): ["first", "< |im_end|>", "a", "b"],
        (3, "ann"): [LONG_TEXT],
    }


def test_split_conversation_matches_unsplit_output(spark, many_partitions):
    rows = [
        (1, turn, ["ann", "bo", "cy"][turn % 2 if turn else 2], f"line {turn}")
        for turn in range(100)
    ]
    assert collect_training_examples(
        spark, rows, turns_per_part=7
    ) == collect_training_examples(spark, rows)


def test_skewed_turn_number_is_split_into_bounded_parts(spark):
    turns_df = make_dataframe(
        spark, [(1, None, "ann", str(i)) for i in range(600)], TURN_COLUMN_TYPES
    )
    sizes = [
        len(part.messages)
        for part in rotate_perspectives(turns_df, turns_per_part=20).collect()
    ]
    assert sum(sizes) == 600 and max(sizes) <= 40


def test_empty_input(spark):
    assert collect_training_examples(spark, []) == {}
