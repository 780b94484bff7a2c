"""Tests that conversation formatting round-trips losslessly. All turns are synthetic."""

from itertools import pairwise
from random import Random

from pyspark.sql import functions as F

from adtally.llm.chat import format_conversations, parse_turns, extract_trained_text
from tests.llm.corpus import table, add_extra_columns

TURNS_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"


def round_trip_conversations(spark, rows):
    formatted = format_conversations(
        add_extra_columns(
            table(spark, TURNS_SCHEMA, rows), "turns", "messages", "loss_mask"
        )
    )
    text, mask = F.col("text"), F.col("loss_mask")
    assert formatted.filter(F.length(text) != F.length(mask)).isEmpty()
    parsed = formatted.select(
        "conv_id", parse_turns(text), extract_trained_text(text, mask)
    ).collect()
    return {
        conv_id: (list(map(tuple, turns)), trained_text)
        for conv_id, turns, trained_text in parsed
    }


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "o🙂"),
        (1, 0, "user", "a"),
        (1, 1, "user", "<|b"),
        (1, 3, "assistant", "k"),
    ]
    formatted = format_conversations(table(spark, TURNS_SCHEMA, rows)).first()
    assert formatted.text == (
        "<|im_start|>user\na<|im_sep|><\\|b<|im_end|>\n<|im_start|>assistant\no🙂<|im_sep|>k<|im_end|>\n"
    )
    assert [
        character
        for character, flag in zip(formatted.text, formatted.loss_mask)
        if flag == "1"
    ] == [*"o🙂k"]
    assert formatted.n_messages == 2


def test_round_trips_texts_and_roles_containing_template_tokens(spark):
    rng = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        "n",
        "\n",
        "$",
        "🙂",
        "<|im_start|>",
        "<|im_sep|>",
        "<|im_end|>\n",
        "assistant",
        "é" * 700,
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(rng.randint(1, 7))
        ]
        for conv_id in range(300)
    }
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    assert round_trip_conversations(spark, rows) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in conversations.items()
    }


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, "x"),
        (None, 0, "user", None),
    ]
    assert round_trip_conversations(
        spark, rows + [(1, 1, "assistant", "again")] * 2
    ) == {
        1: (
            [
                ("", "x"),
                ("user", "a"),
                ("user", "b"),
                *[("assistant", "again")] * 2,
                ("user", "last"),
            ],
            "againagain",
        ),
        None: ([("user", "")], ""),
    }


def test_round_trips_many_turns_and_very_long_turn(spark):
    turns = [("assistant" if i % 3 else "user", f"turn {i}") for i in range(20_000)] + [
        ("assistant", "<|x" * 300_000)
    ]
    trained_text = "".join(text for role, text in turns if role == "assistant")
    assert round_trip_conversations(
        spark, [(1, i, *turn) for i, turn in enumerate(turns)]
    ) == {1: (turns, trained_text)}


def test_splitting_large_conversation_preserves_all_turns(spark):
    rows = [(1, i, "user", str(i)) for i in range(250)] + [(1, None, "user", "last")]
    parts = format_conversations(
        add_extra_columns(table(spark, TURNS_SCHEMA, rows), "part"), part_turns=100
    )
    parsed = (
        parts.orderBy(F.asc_nulls_last("part"))
        .select(parse_turns(F.col("text"))["text"])
        .collect()
    )
    assert [texts for (texts,) in parsed] == [
        [row[3] for row in rows[a:b]] for a, b in pairwise((0, 100, 200, 250, 251))
    ]


def test_uses_one_shuffle_without_python_udfs_and_handles_empty_input(
    spark, sample_dir, capsys
):
    turns = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    format_conversations(turns).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1
    assert format_conversations(turns.limit(0)).collect() == []
