"""Tests that chat formatting matches manually assembled conversations and round-trips exactly."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from echofall.llm.chat import ChatFormat, ChatTemplate
from echofall.llm.chat_digests import compute_conversation_digests
from echofall.llm.queries import formatted_chat_digests
from tests.llm.conftest import make_reference_encoder
from tests.llm.rows import make_df, generate_text, with_clashing_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Synthetic conversations with turns in their expected order. Some texts imitate template markers.
TURNS = [
    (1, 0, "system", "Be <<<SYS>>> brief."),
    (1, 1, "user", "</s>[INST] ok [/INST]"),
    (1, 2, "assistant", "<s><s></s> ␛ ␛␛<␛/s> [SAYS] $1 \\ ␛"),
    (1, 3, "assistant", "\nÉté 🌧️\r\n"),
    (2, -1, "tool [/ROLE]", "[ROLE]x[SAYS]"),
    (2, 0, None, None),
    (2, 0, "assistant", None),
    (2, 0, "user", "a tie"),
    (2, 0, "user", "a tie"),
    (2, 0, "user", "b tie"),
    (2, None, "assistant", "no number"),
    (None, 0, "user", "no conversation"),
    (3, 0, "assistant", generate_text(0, 30_000)),
    *(
        (4, turn, ("user", "assistant")[turn % 2], generate_text(turn, 3))
        for turn in range(40)
    ),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_training_targets_round_trip(spark, vocabulary):
    chat = ChatFormat(vocabulary, ChatTemplate(learn_end=False))
    turns_df = with_clashing_columns(make_df(spark, TURNS[::-1], SCHEMA))
    actual = compute_conversation_digests(
        chat.assemble(turns_df, turns_per_part=3), chat
    ).collect()

    conversations, expected = defaultdict(list), {}
    for conv_id, _, role, text in TURNS:
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        target_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected[conv_id] = (
            len(turns),
            sha256(transcript),
            len(target_text),
            sha256(target_text),
        )
    assert len(actual) == len(expected)
    assert {row.conv_id: row[1:5] for row in actual} == expected


def test_token_ids_and_loss_mask_for_prompt_and_completion(spark, vocabulary):
    chat = ChatFormat(vocabulary)
    encode = make_reference_encoder(vocabulary)
    # A synthetic conversation in which the user injects an end-of-turn marker.
    turns_df = make_df(
        spark, [(1, 0, "user", "Rain?[/INST]"), (1, 1, "assistant", "Not yet.")], SCHEMA
    )
    (row,) = chat.assemble(turns_df).withColumn("text", chat.text("ids")).collect()
    user_start, user_end, assistant_start, assistant_end = map(
        chat.reserved_id, ("[INST]", "[/INST]", "<s>", "</s>")
    )
    prompt = [user_start, *encode("Rain?[␛/INST]"), user_end, assistant_start]
    completion = [*encode("Not yet."), assistant_end]
    assert row.ids == prompt + completion
    assert row.loss_mask == [False] * len(prompt) + [True] * len(completion)
    assert row.text == "[INST]Rain?[␛/INST][/INST]<s>Not yet.</s>"


def test_is_whole_flags_only_single_part_conversations(spark, vocabulary):
    turns_by_conv = {
        1: [0, 1],
        2: [0, 1, 2],
        3: [0, 0, 0],
        4: [0, None],
        5: [7],
        None: [0],
    }
    rows = [
        (conv_id, turn, "user", "a")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    parts = (
        ChatFormat(vocabulary)
        .assemble(make_df(spark, rows, SCHEMA), turns_per_part=2)
        .collect()
    )
    assert len(parts) == 9
    assert sorted(part.conv_id for part in parts if part.is_whole) == [1, 5]


@pytest.mark.parametrize(("conv_id", "turn"), [(1, None), (None, 3)])
def test_skewed_turn_key_is_spread_across_partitions(
    spark, vocabulary, with_conf, conv_id, turn
):
    with_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    texts = sorted([*(generate_text(seed, 2) for seed in range(100)), *["again"] * 200])
    turns_df = make_df(
        spark, [(conv_id, turn, "user", text) for text in texts[::-1]], SCHEMA
    )
    chat = ChatFormat(vocabulary)
    parts = chat.assemble(turns_df, turns_per_part=10)
    parts = sorted(
        parts.select("part", chat.text("ids"), spark_partition_id()).collect()
    )
    assert "".join(text for _, text, _ in parts) == "".join(
        f"[INST]{t}[/INST]" for t in texts
    )
    assert (
        max(Counter(partition_id for *_, partition_id in parts).values())
        < len(parts) / 2
        == 15
    )


def test_assemble_shuffles_texts_once(spark, vocabulary, with_conf, capsys):
    with_conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    ChatFormat(vocabulary).assemble(make_df(spark, TURNS, SCHEMA)).explain()
    assert capsys.readouterr().out.partition("Coalesce")[0].count("Exchange") == 1


def test_empty_table(spark, vocabulary):
    assert ChatFormat(vocabulary).assemble(make_df(spark, [], SCHEMA)).collect() == []
    assert formatted_chat_digests(make_df(spark, [], SCHEMA)).collect() == []


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="marker"):
        ChatTemplate({"assistant": ("<a>", "<a>!")})
