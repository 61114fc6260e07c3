"""The conversations here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docweave.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


@pytest.fixture
def formatted(spark):
    def make(rows):
        turns = spark.createDataFrame([(*row, "other") for row in rows], SCHEMA)
        found = chat_format.format_conversations(turns.repartition(3))
        return found.select(
            "conv_id",
            chat_format.full_text("segments").alias("text"),
            chat_format.learned_texts("segments").alias("learned"),
        ).withColumn("turns", chat_format.read_turns("text"))

    return make


def test_adjacent_turns_of_one_role_share_a_message(formatted):
    row = formatted([(1, 2, "assistant", "B"), (1, 0, "user", "Hi"), (1, 1, "assistant", "A")]).first()
    assert row["text"] == "<|start|>user<|message|>Hi<|end|><|start|>assistant<|message|>A<|next|>B<|end|>"
    assert row["learned"] == ["A", "B"]


def test_everything_can_be_read_back(formatted):
    """Control strings in texts and roles, backslashes before them, and missing, empty, repeated and very long turns."""
    texts = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<\\\\|[\\INST]", "<<|next|>", "", None, "漢字 😀\n\x00", "x" * 300_000, "$1 \\ |", "\\"]
    roles = ["user", "assistant", "assistant", None, None, "", "<|message|>", "a\nb", "system", "assistant", "assistant"]
    rows = [(7, i, role, text) for i, (role, text) in enumerate(zip(roles, texts))]
    rows += [(7, 20, "user", "same"), (7, 20, "user", "same"), (None, None, "assistant", "no id"), (8, 0, None, None)]
    found = {row["conv_id"]: row for row in formatted(rows).collect()}
    want = [(role, text or "") for role, text in zip(roles, texts)] + [("user", "same")] * 2
    assert [tuple(t) for t in found[7]["turns"]] == want
    assert found[7]["learned"] == [text for role, text in want if role == "assistant"]
    assert [tuple(t) for t in found[None]["turns"]] == [("assistant", "no id")]
    assert [tuple(t) for t in found[8]["turns"]] == [(None, "")]


def test_long_conversations_and_none(formatted):
    rows = [(1, i, "user" if i % 3 else "assistant", f"text {i}") for i in range(5000)]
    assert [t["text"] for t in formatted(rows).first()["turns"]] == [f"text {i}" for i in range(5000)]
    assert formatted([]).collect() == []


def test_plan_has_no_python(formatted):
    plan = formatted([(1, 0, "user", "Hi")]).where(F.col("conv_id") > 0)._jdf.queryExecution().toString()
    assert "Python" not in plan and "InArrow" not in plan
