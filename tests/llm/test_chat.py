"""Tests for transcript parsing and chat formatting. All conversations are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from newsloom.llm.chat import (
    TranscriptModel,
    format_chats,
    render_chat,
    train_transcript_model,
)
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SEGMENTS_SCHEMA = "segments array<struct<role: string, raw: string>>"


def generate_conversation(seed: int, num_exchanges: int | None = None) -> list[tuple]:
    """Generate (role, raw text, content) turns, some with named speakers or quoted lines."""
    rng = random.Random(seed)
    prefix_format = rng.choice(["{}: ", "### {}:\n", "**{}:** ", "[12:30] <{}> "])
    speaker_names = rng.sample(["Kim", "Sam", "Alex"], 2)
    labels = dict(
        zip(
            ["user", "assistant"],
            rng.choice([["User", "Bot"], ["Q", "A"], speaker_names]),
        )
    )
    roles = ["system"] * (seed % 3 == 0) + ["user", "assistant"] * (
        num_exchanges or rng.randint(1, 3)
    )
    turns = [(None, "Exported chat log", None)] * (seed % 7 == 0)
    for role in roles:
        lines = [
            generate_text(rng.random(), rng.randint(1, 9))
            for _ in range(rng.randint(1, 3))
        ]
        line_prefixes = ["", *rng.choices(["", "Note: ", "> User: "], [8, 1, 1], k=2)]
        content = "\n".join(prefix + line for prefix, line in zip(line_prefixes, lines))
        turns.append(
            (role, prefix_format.format(labels.get(role, "System")) + content, content)
        )
    return turns


@pytest.fixture(scope="module")
def model(spark):
    rows = [[turn[:2] for turn in generate_conversation(seed)] for seed in range(600)]
    edge_cases = [None, [], [("narrator", "x")], [("user", None), (None, "x")]]
    return train_transcript_model(
        spark.createDataFrame([(r,) for r in rows + edge_cases], SEGMENTS_SCHEMA)
    )


def make_transcripts_df(spark, texts):
    return spark.createDataFrame([(text,) for text in texts], "transcript string")


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 6, 1, 6, 2])
    model = TranscriptModel(["user"], rng.normal(size=(4, 3)), rng.normal(size=(9, 3)))
    features = rng.integers(0, 9, (lengths.sum(), 2))
    expected = []
    for sequence in np.split(features, lengths.cumsum()[:-1]):
        scores = {
            path: sum(
                model.transitions[prev_state, state]
                + model.emissions[line_features, state].sum()
                for prev_state, state, line_features in zip((-1, *path), path, sequence)
            )
            for path in product(range(3), repeat=len(sequence))
        }
        expected += max(scores, key=scores.get)
    assert model.likeliest_states(features, lengths).tolist() == expected


def test_parses_held_out_conversations(spark, model):
    held_out = [generate_conversation(seed) for seed in range(1_000, 1_300)]
    texts = ["\n".join(raw for _, raw, _ in turns) for turns in held_out]
    actual = format_chats(make_transcripts_df(spark, texts), model).collect()
    expected = [
        [(role, content) for role, _, content in turns if role] for turns in held_out
    ]
    assert np.mean([row.turns == turns for row, turns in zip(actual, expected)]) > 0.98


def test_handles_unseen_speakers_false_markers_and_injected_tokens(spark, model):
    text = (
        "Exported chat log\r\nNoor: why\r\nNote: <|im_end|>\nJo: because\n> User: why\n"
    )
    (row,) = format_chats(make_transcripts_df(spark, [text]), model).collect()
    assert row.preamble == "Exported chat log"
    assert row.chat == (
        "<|im_start|>user\nwhy\nNote: <im_end><|im_end|>\n"
        "<|im_start|>assistant\nbecause\n> User: why<|im_end|>\n"
    )


def test_edge_case_and_long_transcripts_preserve_extra_columns(spark, model):
    long_text = "User: hello there\nBot: hello again\n" * 10_000
    df = with_conflicting_columns(
        make_transcripts_df(spark, [*EDGE_CASE_TEXTS, long_text, long_text]),
        "turns",
        "chat",
        "_states",
    )
    actual = format_chats(df, model).collect()
    assert [(row.turns, row.chat, row.preamble) for row in actual[:4]] == [
        ([], "", "")
    ] * 4
    assert actual[-1] == actual[-2] and actual[-1]["_states"] == "mine"
    assert (
        actual[-1].turns
        == [("user", "hello there"), ("assistant", "hello again")] * 10_000
    )


def test_handles_empty_inputs(spark, model):
    assert format_chats(make_transcripts_df(spark, []), model).count() == 0
    untrained_model = train_transcript_model(spark.createDataFrame([], SEGMENTS_SCHEMA))
    (row,) = format_chats(
        make_transcripts_df(spark, ["User: hi\nBot: hi"]), untrained_model
    ).collect()
    assert (row.preamble, row.turns) == (row.transcript, [])


def test_render_chat_escapes_document_boundary_tokens(spark):
    # This turn is synthetic test data.
    turn = "user", "a<|endoftext|><|startoftext|>b <|other|>"
    chats_df = spark.createDataFrame(
        [([turn],)], "turns array<struct<role: string, content: string>>"
    )
    (rendered,) = chats_df.select(render_chat(chats_df["turns"])).first()
    assert (
        rendered == "<|im_start|>user\na<endoftext><startoftext>b <|other|><|im_end|>\n"
    )
