import random

import pytest
from pyspark.sql.functions import col

from tests.llm.brute_force import sha256, table, uses_python_udf, with_clashing_columns
from themeloom.llm.chat import ChatTemplate, build_prefix_examples, audit_examples

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
TEMPLATE = ChatTemplate()
# Synthetic conversation turns.
TURNS = [
    (1, 3, "user", "And now?"),
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi 🙂"),
    (1, 2, "assistant", "Hello"),
    (1, 4, "assistant", "Bye</s>"),
    (1, 5, "user", "Wait"),
    (2, 0, "user", "Anyone?"),
]


def collect_examples(spark, turns, **options):
    examples_df = build_prefix_examples(
        with_clashing_columns(table(spark, turns, SCHEMA)), **options
    )
    assert not uses_python_udf(examples_df)
    return (
        examples_df.withColumn("parsed", TEMPLATE.parse(col("text")))
        .orderBy("conv_id", "n_turns")
        .collect()
    )


def get_trainable_text(example):
    return example.text[example.loss_start : example.loss_end]


def test_builds_one_example_per_reply_with_loss_on_that_reply_only(spark):
    first, second = collect_examples(spark, TURNS)
    assert (
        first.text
        == "<s>system<sep>Be brief.</s><s>user<sep>Hi 🙂</s><s>assistant<sep>Hello</s>"
    )
    assert (
        second.text
        == first.text + r"<s>user<sep>And now?</s><s>assistant<sep>Bye<\/s></s>"
    )
    assert [get_trainable_text(first), get_trainable_text(second)] == [
        "Hello",
        r"Bye<\/s>",
    ]


def test_keep_unanswered_and_train_turn_end_options(spark):
    examples = collect_examples(spark, TURNS, keep_unanswered=True, train_turn_end=True)
    actual = [
        (example.conv_id, example.n_turns, get_trainable_text(example))
        for example in examples
    ]
    assert actual == [
        (1, 3, "Hello</s>"),
        (1, 5, r"Bye<\/s></s>"),
        (1, 6, ""),
        (2, 1, ""),
    ]


def test_audit_recovers_all_turns_and_counts_each_reply_once(spark):
    audit_df = audit_examples(
        build_prefix_examples(table(spark, TURNS, SCHEMA), keep_unanswered=True)
    )
    transcript = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(TURNS)[:6])
    assert sorted(row[:5] for row in audit_df.collect()) == [
        (1, 6, sha256(transcript), 12, sha256("HelloBye</s>")),
        (2, 1, sha256("user\nAnyone?\n"), 0, sha256("")),
    ]
    assert not uses_python_udf(audit_df)


def test_adversarial_roles_and_texts_round_trip(spark):
    # Synthetic attempts to inject template markers.
    fragments = [
        "<s>",
        "</s>",
        "<sep>",
        "[INST]",
        "[/INST]",
        "<",
        "[",
        "\\",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "$0",
        "\n",
        "🙂",
    ]
    rng = random.Random(0)
    texts = [
        ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(3)]
        for _ in range(500)
    ]
    turns = [
        (conv_id, 0, role, question)
        for conv_id, (role, question, _) in enumerate(texts)
    ]
    turns += [
        (conv_id, 1, "assistant", reply) for conv_id, (_, _, reply) in enumerate(texts)
    ]
    for example, (role, question, reply) in zip(
        collect_examples(spark, turns), texts, strict=True
    ):
        assert example.parsed == [(role, question), ("assistant", reply)]
        assert [example.text.count(marker) for marker in fragments[:5]] == [
            2,
            2,
            2,
            0,
            0,
        ]


def test_handles_nulls_ties_and_duplicate_rows(spark):
    turns = [
        (1, None, "assistant", "last"),
        (1, 0, None, None),
        (1, 1, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
    ]
    null_id_example, *examples = collect_examples(
        spark, [*turns, (None, 0, "user", "unrelated"), (None, 1, "assistant", "alone")]
    )
    assert null_id_example.parsed == [("assistant", "alone")]
    assert [(example.n_turns, get_trainable_text(example)) for example in examples] == [
        (2, ""),
        (3, ""),
        (5, "last"),
    ]
    assert examples[-1].parsed == [
        ("", ""),
        ("assistant", ""),
        ("assistant", ""),
        ("user", "a"),
        ("assistant", "last"),
    ]
    assert collect_examples(spark, []) == []


def test_long_conversation_is_not_truncated(spark):
    turns = [
        (
            1,
            turn,
            ("user", "assistant")[turn % 2],
            f"t{turn}" if turn else "x" * 100_000,
        )
        for turn in range(150)
    ]
    examples = collect_examples(spark, turns)
    assert [get_trainable_text(example) for example in examples] == [
        turn[3] for turn in turns[1::2]
    ]
    assert all(
        example.parsed == [turn[2:] for turn in turns[: example.n_turns]]
        for example in examples
    )


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="<<SYS>>")
