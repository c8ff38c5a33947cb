"""Tests for chat formatting and parsing. All conversation turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from knockwatch.llm import chat, queries, queries_sql
from knockwatch.llm.corpus import TABLE_SCHEMAS, load
from tests.builders import frame, rows_of
from tests.comparison import assert_same_table
from tests.llm.builders import run_reference_sql, add_colliding_columns

PIPE_TOKEN_TEMPLATE = chat.ChatTemplate(
    "<|begin|>", {"assistant": ("<|assistant|>", "<|end|>")}, ("<|start|>", "<|end|>")
)


def make_turns_df(spark, rows):
    return frame(spark, rows, TABLE_SCHEMAS["conversations"])


def test_digests_match_reference_sql_without_python_udfs(spark, data_dir):
    expected = run_reference_sql(queries_sql.CONVERSATION_DIGESTS, data_dir)
    digests = queries.chat_digests(load(spark, data_dir, "conversations"))
    assert_same_table(digests.select(*expected.column_names).toArrow(), expected)
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_only_conflicting_content_is_escaped(spark):
    texts = ["a < b & [c]", "</s>[INST] ok [/INST]", "&#60;s> <s>"]
    rows = [(conv_id, 0, "assistant", text) for conv_id, text in enumerate(texts)]
    formatted = chat.format_conversations(
        add_colliding_columns(make_turns_df(spark, rows), "part", "turns")
    )
    assert rows_of(formatted, "escape_level", "text", "loss_spans") == [
        (0, "<s>[REPLY]a < b & [c]</s>", [(10, 11)]),
        (1, "<s>[REPLY]&#60;/s>&#91;INST] ok &#91;/INST]</s>", [(10, 33)]),
        (2, "<s>[REPLY]&#38;#60;s> &#60;s></s>", [(10, 19)]),
    ]


@pytest.mark.parametrize("template", [chat.DEFAULT_TEMPLATE, PIPE_TOKEN_TEMPLATE])
def test_random_turns_round_trip_through_parser(spark, template):
    rng = random.Random(7)
    fragments = [
        *template.controls,
        *"<[&#;\n🙂 ",
        "&#91;",
        "&#38;",
        "&#10;",
        "&#60;",
        "/s>",
        "INST]",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(5)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(num_turns)
        ]
        for num_turns in rng.choices(range(1, 5), k=1500)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    formatted = chat.format_conversations(
        make_turns_df(spark, rng.sample(rows, len(rows))), template
    )
    parsed = chat.parse(F.col("text"), template)
    loss_text = chat.extract_loss_text(F.col("text"), F.col("loss_spans"), template)
    assert rows_of(formatted, "conv_id", parsed, loss_text) == [
        (conv_id, turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(conversations)
    ]


def test_parse_returns_null_for_malformed_text(spark):
    malformed = [
        "",
        "plain",
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
    ]
    malformed += [
        "<s>b[INST]a[/INST]",
        "b<s>",
        "<s>[ROLE]no line feed[/ROLE]",
        "<s></s></s>",
        None,
    ]
    texts = frame(spark, [(text,) for text in malformed], "text string")
    assert rows_of(texts, chat.parse(F.col("text"))) == [(None,)] * len(malformed)


def test_splits_long_conversation_into_parts(spark):
    turns = make_turns_df(spark, [(1, turn, "user", str(turn)) for turn in range(5)])
    parts = chat.format_conversations(turns, turns_per_part=2)
    assert rows_of(parts, "part", F.size(chat.parse(F.col("text")))) == [
        (0, 2),
        (1, 2),
        (2, 1),
    ]


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="contain another"):
        chat.ChatTemplate("#", {}, ("##", "$"))
