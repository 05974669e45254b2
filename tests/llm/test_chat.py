"""Tests for the template compiler and lossless round trips. All chat turns are synthetic."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starload.llm import ChatFormat, format_conversations
from starload.llm.chat import INSTRUCTION_FORMAT, digest_conversations
from starload.llm.jobs import formatted_conversations
from starload.llm.templates import (
    Block,
    Constant,
    Field,
    TemplateError,
    Turn,
    compile_template,
    fold,
    parse,
)
from tests.support import (
    assert_same_rows,
    query_duckdb,
    rows_of,
    shared_tables_dir,
    table,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EDGE_CASE_TEXTS = [
    "</s>[INST] ok [/INST]",
    "\\",
    "<\\/s>\\\\[",
    "{{ end }}",
    "😀\n\r\0é",
    "[[REPLY]<<s>",
    "",
]
TURNS = [
    *(
        (1, n, ("user", "assistant")[n % 2], text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ),
    (2, 1, "assistant", None),
    (2, None, "[/ROLE]tool", "no turn"),
    (2, 0, None, "no role"),
    *[(2, 2, "assistant", "twice")] * 2,
    (2, 2, "assistant", "a tie"),
    (None, 0, "system", "no conversation"),
    (3, 0, "assistant", "long " * 100_000),
    *((4, -n, ("user", "assistant")[n % 2], f"turn {n}") for n in range(300)),
]


def expected_digests(turns):
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows_of(
        (c, n, r or "", t or "") for c, n, r, t in turns
    ):
        conversations[conv_id].append((role, text))
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(messages), transcript_hash, len(loss_text), loss_hash


def wrap_in_message_loop(body):
    return f"{{% for m in messages %}}{body}{{% endfor %}}"


def test_folds_constants_and_eliminates_dead_branches():
    source = "a {{- upper(x) + 'c' }}{# no #}{% if n > 1 and x %}{{ n % 2 }}{% else %}no{% endif %}"
    tree = fold(
        parse(
            source + wrap_in_message_loop("{{ m.text if n else m.role }}"),
            {"x": "b", "n": 3},
        )
    )
    assert tree == Block((Constant("aBc1"), Block((Field("text"),), "for")))


def test_compiled_template_renders_turns_and_marks_generation_spans():
    body = """
        {%- if m.role in ("tool", "system") %}!
        {%- elif not loop.first or m.text == "" %}{% generation %}{{ trim(m.text) }}
        {%- endgeneration %}{% else %}{{ loop.index0 + 1 }}:{{ length(m.text) }}{% endif -%}
    """
    turns = [Turn("user", "hi", 0, True, False), Turn("tool", "", 1, False, False)]
    output = compile_template(f"<{wrap_in_message_loop(body)}>", {})(
        [*turns, Turn("a", " yo ", 2, False, True)]
    )
    assert ("".join(output.pieces), output.spans) == ("<1:2!yo>", [(5, 7)])


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.text.__class__ }}"),
        wrap_in_message_loop("{{ __import__('os') }}"),
        wrap_in_message_loop("{{ m }}"),
        wrap_in_message_loop("{{ 'x' * 999999999999 }}"),
        wrap_in_message_loop("{{ '%999999999d' % 1 }}"),
        wrap_in_message_loop("{{ [c for c in m.text] }}"),
        wrap_in_message_loop("{{ }}"),
        wrap_in_message_loop("{{ m.text"),
        wrap_in_message_loop("{% if m.text %}"),
        wrap_in_message_loop("{% include 'x' %}"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m.text }}",
        "no loop",
    ],
)
def test_rejects_malformed_or_unsafe_templates(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


@pytest.mark.parametrize("text", EDGE_CASE_TEXTS)
def test_escaped_text_contains_no_control_strings(text):
    escaped = INSTRUCTION_FORMAT.escape(text)
    assert not any(control in escaped for control in INSTRUCTION_FORMAT.control_strings)


@pytest.mark.parametrize(("session", "turns_per_part"), [("spark", 1024), ("huge", 4)])
def test_edge_case_conversations_round_trip(request, session, turns_per_part):
    turns = table(request.getfixturevalue(session), SCHEMA, TURNS)
    clashing_df = turns.withColumns(
        dict.fromkeys(["part", "n_turns", "messages"], F.lit("x"))
    )
    formatted = format_conversations(clashing_df, turns_per_part=turns_per_part)
    assert_same_rows(
        digest_conversations(formatted).drop("formatted_chars"), expected_digests(TURNS)
    )


def test_parts_concatenate_to_full_conversation(spark):
    chat_format = ChatFormat(
        f"<{wrap_in_message_loop('{{ loop.index0 }}{{ m.text }}')}>", ("<|end|>",)
    )
    turns = table(
        spark, SCHEMA, [(1, n, "user", text) for n, text in enumerate("abcde")]
    )
    parts = format_conversations(turns, chat_format, turns_per_part=2).select(
        "part", "text"
    )
    assert rows_of(parts) == [(0, "<0a1b"), (1, "2c3d"), (2, "4e>")]


def test_empty_input_returns_no_rows(spark):
    assert (
        digest_conversations(format_conversations(table(spark, SCHEMA, []))).count()
        == 0
    )


def test_job_output_round_trips(spark):
    data_dir = shared_tables_dir("sf0.01")
    turns = rows_of(
        query_duckdb(data_dir, "SELECT conv_id, turn, role, text FROM conversations")
    )
    digests = digest_conversations(formatted_conversations(spark, data_dir))
    assert_same_rows(digests.drop("formatted_chars"), expected_digests(turns))
