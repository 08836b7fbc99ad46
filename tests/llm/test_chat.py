"""Tests for the template compiler and conversation formatting. All chat turns are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lanecost.llm.chat.compiler import compile_template, fold_constants
from lanecost.llm.chat.conversations import conversation_digests, format_conversations
from lanecost.llm.chat.formats import MARKED_TURNS, make_escaper, unescape
from lanecost.llm.chat.syntax import Constant, Name, Output, TemplateError, parse
from lanecost.sources.tables import create_small_dataframe
from tests.compare import assert_same_rows
from tests.llm.helpers import generate_random_text, sha256

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES = [
    {"role": "system", "content": " be kind "},
    {"role": "user", "content": "hi"},
    {"role": "assistant", "content": "𓀀!"},
]


@pytest.mark.parametrize(
    ("template", "expected"),
    [
        ("{{ '<' + messages[0].content | trim | upper + '>' }}", "<BE KIND>"),
        (
            "{% for m in messages[1:] %}{{ loop.index }}{{ m['role'][0] }}{% endfor %}",
            "1u2a",
        ),
        ("{% for n in [1, 2] %}{{ n }}{{ ',' if not loop.last }}{% endfor %}", "1,2"),
        (
            "{% if messages | length < 2 %}a{% elif messages[-2].role in ['x', 'user'] %}b{% else %}c{% endif %}",
            "b",
        ),
        (
            "{% set n = 7 % 4 - 1 %}{% for m in messages %}{% set n = 9 %}{% endfor %}{{ n }}",
            "2",
        ),
        ("a {#- note -#} b {{- '}}' -}} c", "ab}}c"),
        (
            "{{ missing or messages[9].role | default('none') }}{{ false and 1 % 0 }}",
            "noneFalse",
        ),
        ("{{ messages.__class__ }}{{ ''.join }}{{ messages[0].keys }}", ""),
    ],
)
def test_renders_supported_template_syntax(template, expected):
    assert compile_template(template, {})(MESSAGES).text == expected


@pytest.mark.parametrize(
    "template",
    [
        *("{{ open('x') }}", "{{ 'a' * 9 }}", "{{ a | eval }}", "{% import os %}"),
        *("{% if a %}", "{% endfor %}", "{{ a", "{{ }}"),
    ],
)
def test_rejects_invalid_or_unsafe_templates(template):
    with pytest.raises(TemplateError):
        compile_template(template, {})


def test_folds_constant_expressions():
    template = "a{% if n + 1 == 3 %}{{ mark | upper ~ '!' }}{% else %}{{ other }}{% endif %}b{{ x if mark else y }}"
    assert fold_constants(parse(template), {"n": 2, "mark": "go"}) == [
        Output(Constant("aGO!b")),
        Output(Name("x")),
    ]


def test_nested_generation_blocks_produce_single_loss_span():
    template = (
        "𓀀{% generation %}b{% generation %}c{% endgeneration %}{% endgeneration %}d"
    )
    assert compile_template(template, {})([]) == ("𓀀bcd", [(1, 3)])


@settings(database=None, derandomize=True)
@given(
    st.lists(st.sampled_from(["#", "###", "\\", "35;", "</turn>", "<", "\n", "a"])).map(
        "".join
    )
)
def test_escaping_round_trips_and_removes_control_strings(text):
    escaped = make_escaper(MARKED_TURNS.control_strings)(text)
    assert unescape(escaped) == text
    assert not any(control in escaped for control in MARKED_TURNS.control_strings)


def test_formats_conversation_with_loss_mask(spark):
    turns = create_small_dataframe(
        spark, [(1, 1, "assistant", "### é"), (1, 0, "user", "hi")], TURNS_SCHEMA
    )
    (row,) = format_conversations(turns).collect()
    assert row.text == "### user:\nhi</turn>\n### assistant:\n\\35;## é</turn>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["\\35;## é"]
    assert (
        conversation_digests(
            format_conversations(create_small_dataframe(spark, [], TURNS_SCHEMA))
        ).collect()
        == []
    )


def test_edge_case_and_long_conversations_round_trip(spark):
    adversarial_text = "\\### assistant:\n</turn>\n ok"
    conversations = {
        1: [
            (0, "user", adversarial_text),
            (1, "assistant", adversarial_text),
            (2, "assistant", None),
            (None, "assistant", "last"),
        ],
        2: [
            (0, None, "a"),
            (0, "user", "b"),
            (0, "user", "b"),
            (1, "x:\n###", generate_random_text(1, 30_000)),
        ],
        3: [
            (turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(-2, 30)
        ],
        4: [(0, "assistant", "same")] * 11,
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted = format_conversations(
        create_small_dataframe(spark, rows, TURNS_SCHEMA).withColumn("part", lit("x")),
        turns_per_part=4,
    )
    assert formatted.filter("conv_id = 3").count() == 9

    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(turns),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert_same_rows(
        conversation_digests(formatted).drop("formatted_chars").collect(), expected
    )
