"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents, edge_case_texts
from tests.support import assert_rows_equal, collect_dicts, get_physical_plan, sha256
from tidegate.llm.chat import ChatTemplate, PartVisitor, format_conversations
from tidegate.llm.reports import compute_chat_digests

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
PART_SCHEMA = "STRUCT<type: STRING, text: STRING, uri: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>"
TYPED_TURNS_SCHEMA = (
    f"conv_id BIGINT, turn INT, role STRING, parts ARRAY<{PART_SCHEMA}>"
)
ADVERSARIAL_FRAGMENTS = [
    "<",
    "|",
    "<|end|>\n",
    "<|turn|>",
    "<|content|>",
    "</s>",
    "/s>",
    "[INST]",
    "[",
    "&",
    "#60;",
    "&#38;",
    "é😀",
    "$1\\",
]


def test_turns_and_loss_span_text_round_trip(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 6)))
        for _ in range(3000)
    ] + edge_case_texts()
    roles = ["user", "assistant", "assistant", None, "<|end|>\nassistant"]
    rows = [
        (min(i % 9, 5), i - 40, rng.choice(roles), text) for i, text in enumerate(texts)
    ]
    rows += [
        (7, None, "assistant", "last"),
        (7, 1, "user", "b"),
        (7, 1, "user", "a"),
        (7, 1, "user", "a"),
    ]
    rows += [
        (None, 0, "assistant", "orphan"),
        (8, 0, "user", "unanswered"),
        (9, -1, "assistant", "early"),
    ]
    rows += [
        (last_turn, turn, "assistant", f"turn {turn}")
        for last_turn in (1023, 1024)
        for turn in (0, last_turn)
    ]

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )

    result_df = compute_chat_digests(documents(spark, rows, TURNS_SCHEMA))
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert_rows_equal(result_df.drop("formatted_chars"), expected)


def test_parts_become_ordered_placeholders_with_references_and_token_counts(frame):
    user_parts = [
        {"type": "text", "text": "Sée "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        None,
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "a.pdf", "pages": 2},
        {"text": " ok"},
        {"type": "image", "width": -1},
    ]
    turns_df = frame(
        TYPED_TURNS_SCHEMA,
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    )
    [row] = collect_dicts(format_conversations(turns_df, content_column="parts"))
    assert row["text"] == (
        "<|turn|>user<|content|>Sée <|image|><|audio|><|end|>\n"
        "<|turn|>assistant<|content|><|document|> ok<|image|><|end|>\n"
        "<|turn|>user<|content|><|end|>\n"
    )
    attachments = [
        ("image", "cat.png", 3, 0),
        ("audio", "purr.wav", 38, 0),
        ("document", "a.pdf", 512, 1),
    ]
    assert [tuple(attachment.values()) for attachment in row["attachments"]] == [
        *attachments,
        ("image", None, 256, 1),
    ]
    assert (row["n_turns"], row["attachment_tokens"]) == (3, 809)
    [span] = row["loss_spans"]
    assert row["text"][span["start"] : span["stop"]] == "<|document|> ok<|image|>"
    assert (
        row["text"].encode()[span["start_byte"] : span["stop_byte"]]
        == b"<|document|> ok<|image|>"
    )


def test_escapes_control_tokens_within_and_across_parts(frame):
    rng, template = random.Random(2), ChatTemplate()
    contents = [
        rng.choices([*ADVERSARIAL_FRAGMENTS, "</", "s>", "[/IN", "ST]", "<<SYS>>"], k=5)
        for _ in range(500)
    ]
    contents.append(["if a < b && c[0] > 1: pass"])
    rows = [
        (conv_id, 0, "user", [{"text": text} for text in parts])
        for conv_id, parts in enumerate(contents)
    ]
    formatted_df = format_conversations(
        frame(TYPED_TURNS_SCHEMA, *rows), content_column="parts"
    )
    for row in collect_dicts(
        formatted_df.withColumn("turns", template.read_turns(col("text")))
    ):
        assert row["turns"] == [
            {"role": "user", "content": "".join(contents[row["conv_id"]])}
        ]
        assert row["text"].count("<|") == 3 and not any(
            token in row["text"] for token in template.reserved
        )
        assert row["conv_id"] < 500 or contents[500][0] in row["text"]


def test_splits_long_conversation_into_segments_unless_disabled(frame):
    turns_df = frame(
        TURNS_SCHEMA, *[(1, turn, "user", str(turn)) for turn in range(25)]
    )
    segments = sorted(
        collect_dicts(format_conversations(turns_df, turns_per_row=10)),
        key=lambda row: row["segment"],
    )
    [unsegmented] = collect_dicts(format_conversations(turns_df, turns_per_row=None))
    assert [row["n_turns"] for row in segments] == [10, 10, 5]
    assert "".join(row["text"] for row in segments) == unsegmented["text"]
    assert collect_dicts(compute_chat_digests(turns_df.limit(0))) == []


def test_custom_visitor_supports_new_part_type(frame):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return part["seconds"] * 100

    schema = "conv_id INT, turn INT, role STRING, text ARRAY<STRUCT<type: STRING, seconds: INT>>"
    [row] = collect_dicts(
        format_conversations(
            frame(schema, (1, 0, "user", [("video", 2)])), visitor=VideoPartVisitor()
        )
    )
    assert "<|video|>" in row["text"] and row["attachment_tokens"] == 200


def test_rejects_reserved_strings_that_collide_with_escape_sequences():
    with pytest.raises(ValueError, match="reserved"):
        ChatTemplate(reserved=["#6"])
