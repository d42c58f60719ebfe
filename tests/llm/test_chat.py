"""Test chat layouts, the chat template and its loss mask. All chat turns are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, parse_json

from atlasmill.llm.chat_format import (
    ChatTemplate,
    find_multipart_conversations,
    format_conversations,
)
from atlasmill.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    Turn,
    field_paths,
    schema_fingerprint,
    with_turns,
)
from atlasmill.operators.frames import create_local_dataframe
from tests.llm.support import collect_rows, with_conflicting_columns
from tests.support import max_partition_fraction

CONVERSATION_SCHEMA = (
    "conv_id bigint, position bigint, turns array<struct<role: string, text: string>>"
)
GREETING_TURNS = [("user", "hi"), ("assistant", "ho")]
TEXT_ONLY_MESSAGES = [{"text": "a"}, {"text": "b"}]

CASES = [
    ({"prompt": "hi", "completion": "ho"}, "prompt", GREETING_TURNS),
    (
        {"response": "ho", "id": {"n": [1]}, "question": "hi", "system_prompt": ""},
        "prompt",
        GREETING_TURNS,
    ),
    ({"instruction": "hi", "input": "", "output": "ho"}, "instruction", GREETING_TURNS),
    (
        {"system": "be brief", "instruction": "add", "context": "1 2", "response": 3},
        "instruction",
        [("system", "be brief"), ("user", "add\n\n1 2"), ("assistant", "3")],
    ),
    (
        {
            "prompt": "hi",
            "messages": [{"role": r, "content": t} for r, t in GREETING_TURNS],
        },
        "messages",
        GREETING_TURNS,
    ),
    (
        {
            "messages": [
                {"role": None, "content": TEXT_ONLY_MESSAGES},
                {"content": None},
            ]
        },
        "messages",
        [("", "ab"), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "hi"},
                {"from": "gpt", "value": "ho"},
            ]
        },
        "speakers",
        GREETING_TURNS,
    ),
    (
        {
            "system_instruction": {"parts": [{"text": "be brief"}]},
            "contents": [
                {"role": "model", "parts": [{"text": "h"}, {"image": 1}, {"text": "o"}]}
            ],
        },
        "parts",
        [("system", "be brief"), ("assistant", "ho")],
    ),
    ({"prompt": "no answer"}, None, None),
    ({"prompt": ["hi"], "completion": "ho"}, None, None),
    ({"messages": []}, None, None),
    ([1, 2], None, None),
]


def convert_records(spark, records, layouts=LAYOUTS):
    df = with_conflicting_columns(
        create_local_dataframe(spark, zip(records), "record string"), "turns", "Layout"
    )
    return with_turns(df, layouts).collect()


def format_records(spark, records, **options):
    df = with_conflicting_columns(
        create_local_dataframe(spark, records, CONVERSATION_SCHEMA),
        "text",
        "stretch",
        "part",
    )
    return collect_rows(format_conversations(df, **options).orderBy("conv_id", "part"))


def test_normalizes_each_layout_to_canonical_turns(spark):
    records = [json.dumps(record) for record, _, _ in CASES] + [
        None,
        "",
        '{"prompt": "cut',
    ]
    expected = [case[1:] for case in CASES] + [(None, None)] * 3
    assert [
        (row.layout, row.turns) for row in convert_records(spark, records * 2)
    ] == expected * 2
    assert convert_records(spark, []) == []


def test_fingerprint_depends_on_field_paths_not_values_or_order(spark):
    records = [
        '{"prompt": "a", "completion": "b"}',
        '{"completion": null, "x": 1, "prompt": "c"}',
    ]
    fingerprints = {row.fingerprint for row in convert_records(spark, records)}
    assert fingerprints == {schema_fingerprint(["prompt", "completion"])}
    nested = parse_json(lit('{"a": [{"b": 1}, {"b": 2, "c": {"d": [null]}}], "e": {}}'))
    assert spark.range(1).select(field_paths(nested, 5)).first()[0] == [
        "a[].b",
        "a[].c.d[]",
    ]


def test_custom_layouts(spark):
    ticket_layout = Layout(
        "ticket", [Turn("user", ["ticket.body"]), Turn("assistant", ["reply"])]
    )
    (row,) = convert_records(
        spark, ['{"ticket": {"body": "hi"}, "reply": "ho"}'], [*LAYOUTS, ticket_layout]
    )
    assert (row.layout, row.turns) == ("ticket", GREETING_TURNS)
    with pytest.raises(ValueError, match="two layouts"):
        convert_records(spark, [], [ticket_layout, ticket_layout])


def test_renders_expected_text_and_loss_mask(spark):
    (row,) = format_records(
        spark, [(1, 1, [("assistant", "🙂 </s>")]), (1, 0, [("user", "[INST]")])]
    )
    assert row["text"] == r"<s>user<|text|>[\INST]</s><s>assistant<|text|>🙂 <\/s></s>"
    runs = [(run["length"], run["in_loss"]) for run in row["loss_mask"]]
    assert runs == [
        (15, False),
        (7, False),
        (4, False),
        (20, False),
        (7, True),
        (4, False),
    ]


def test_arbitrary_text_round_trips_without_turn_injection(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.controls,
        *"<[\\/s>|\n $🙂",
        "\\\\",
        "<\\/s>",
        "[\\\\INST]",
        "INST]",
        "/s>",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(12)))

    chats = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    chats.append([("assistant", "long <s> " * 100_000)])
    rows = format_records(spark, [(n, 0, turns) for n, turns in enumerate(chats)])
    for row, turns in zip(rows, chats, strict=True):
        assert list(template.parse(row["text"])) == turns
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert (
            list(template.trained_texts(row["text"], row["loss_mask"]))
            == assistant_texts
        )
        assert [row["text"].count(token) for token in template.controls] == [
            len(turns)
        ] * 3 + [0] * 5


def test_handles_nulls_ties_and_duplicates(spark):
    records = [
        (None, None, [("z", None)]),
        (None, 2, [("b", "")]),
        (None, 2, [(None, "a")]),
    ]
    rows = format_records(spark, [*records, records[1], (None, 1, None)])
    turns = list(ChatTemplate().parse("".join(row["text"] for row in rows)))
    assert turns == [("", "a"), ("b", ""), ("b", ""), ("z", "")]
    assert format_records(spark, []) == []


def test_splits_oversized_conversation_into_bounded_parts(spark, as_if_large):
    records = [(1, min(n, 380), [("user", f"{n:03}")]) for n in range(400)]
    rows = format_records(spark, records, records_per_part=8)
    parts = [list(ChatTemplate().parse(row["text"])) for row in rows]
    assert (
        sum(parts, []) == [turns[0] for _, _, turns in records]
        and max(map(len, parts)) == 8
    )
    formatted_df = format_conversations(
        create_local_dataframe(spark, records, CONVERSATION_SCHEMA), records_per_part=8
    )
    assert max_partition_fraction(formatted_df) < 0.3


def test_finds_conversations_with_multiple_output_rows(spark):
    positions_by_id = {
        1: [0, 3],
        2: [3, 4],
        3: [5] * 4,
        4: [5] * 5,
        5: [None],
        6: [0, None],
        None: [0, 9],
    }
    records = [
        (conv_id, pos, GREETING_TURNS)
        for conv_id, positions in positions_by_id.items()
        for pos in positions
    ]
    ids = [row["conv_id"] for row in format_records(spark, records, records_per_part=4)]
    actual = find_multipart_conversations(
        create_local_dataframe(spark, records, CONVERSATION_SCHEMA), 4
    ).collect()
    assert (
        {row.conv_id for row in actual}
        == {n for n in ids if ids.count(n) > 1}
        == {2, 4, 6, None}
    )


def test_rejects_ambiguous_templates():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(end="###")
