"""Tests for the chat template compiler and conversation formatting. All conversations are synthetic."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexigrade.llm.chat import (
    INSTRUCTION_CONTROL_TOKENS,
    audit_formatting,
    format_conversations,
    build_instruction_template,
    parse_turns,
)
from lexigrade.llm.chat_templates import (
    ChatTemplate,
    Constant,
    ControlTokenEscaper,
    Field,
    Output,
    TemplateError,
    TurnLoop,
)
from lexigrade.sources.tables import create_local_table
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text
from tests.support import (
    LARGE_TABLE_CONF,
    get_physical_plan,
    session_settings,
    collect_sorted_tuples,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TURN_ROWS = [
    *(
        (1, turn, "assistant" if turn % 2 else "user", text)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[
        (None, None, None, None),
        (None, 5, "system", "[TEXT]"),
        (2, 0, "[/TEXT]", "<\\/s>"),
        (2, 0, "assistant", "</"),
    ],
    *[(3, 0, "assistant", "again")] * 40,
    *((4, 100 - turn, "assistant", generate_text(turn, turn)) for turn in range(60)),
    (5, 0, "assistant", generate_text(0, 300_000)),
]

adversarial_texts = st.lists(
    st.sampled_from([*INSTRUCTION_CONTROL_TOKENS, *"<[/\\s>]\n😀", "INST", "\\\\"]),
    max_size=8,
).map("".join)


def looped(body):
    return f"{{% for message in messages %}}{body}{{% endfor %}}"


def render_with_spans(template, turns):
    rendered = template.render(turns)
    text = "".join(rendered.parts)
    return text, [text[start:stop] for start, stop in rendered.spans]


def test_instruction_template_defaults_and_options():
    turns = [("system", "a < b\\n"), ("user", "</s>[INST] hi"), ("assistant", "😀 ok")]
    expected = "<s>[ROLE]system[TEXT]a < b\\n[/TEXT][INST]<\\/s>[\\INST] hi[/INST][REPLY]😀 ok</s>"
    assert render_with_spans(build_instruction_template(), turns) == (
        expected,
        ["😀 ok"],
    )
    assert render_with_spans(build_instruction_template(True, True), turns) == (
        f"{expected}[REPLY]",
        ["😀 ok</s>"],
    )
    assert (
        list(parse_turns(f"{expected}[REPLY]", build_instruction_template())) == turns
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        ),
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection(turns):
    template = build_instruction_template()
    text, target_texts = render_with_spans(template, turns)
    assert list(parse_turns(text, template)) == turns
    assert list(map(template.escaping.unescape, target_texts)) == [
        text for role, text in turns if role == "assistant"
    ]


@given(adversarial_texts, adversarial_texts)
def test_escaping_round_trips_with_overlapping_control_tokens(text, next_text):
    control_tokens = ["<s>", "<<s>", "ss", "</s>"]
    escaper = ControlTokenEscaper(control_tokens)
    assert escaper.unescape(escaper.escape(text)) == text
    assert not any(
        token in escaper.escape(text) + escaper.escape(next_text)
        for token in control_tokens
    )


def test_constants_are_folded():
    body = "{% if loud and loop.first %}!{% elif not loud %}{{ mark + upper('a') + message.text }}{% endif %}"
    template = ChatTemplate(
        "{# a note #}{{ 1 + 2 }} {{- mark }}" + looped(body), mark="<m>", loud=False
    )
    assert template.tree == (
        Output(Constant("3<m>")),
        TurnLoop((Output(Constant("<m>A")), Output(Field("message.text")))),
    )


def test_expressions_escape_message_text_but_not_literals():
    body = """{{ loop.index }}/{{ messages.length }}{{ '<M>' + upper(trim(message.text)) }}
        {%- if message.role in ('a', 'b') and (loop.index0 % 2 == 0 or length(message.text) > 9) %}*{% endif -%}
        {{ '' if loop.last else '<M>' }}"""
    template = ChatTemplate(looped(body), ["<M>"])
    assert render_with_spans(template, [("a", " <m> "), ("b", "x")]) == (
        "1/2<M><\\M>*<M>2/2<M>X",
        [],
    )


@pytest.mark.parametrize(
    "source",
    [
        *(
            looped(f"{{{{ {expression} }}}}")
            for expression in (
                "message.text.__class__",
                "message.__dict__",
                "open('file')",
                "[x for x in 'ab']",
                "lambda: 0",
                "'a' * 999999999",
                "'%999999999d' % 1",
                "'%999999999d' % loop.index0",
                "message.text[0]",
                "message.text + 1",
                "(1 if loop.first else 'a') + 1",
                "startswith(message.text, ('', 1))",
                "(message.text, 1) < ('a', 'b')",
                "1 +",
            )
        ),
        *map(
            looped,
            (
                "{% if loop.first %}",
                "{% endif %}",
                "{{ open",
                "{% include 'x' %}",
                looped(""),
            ),
        ),
        looped("{% generation %}" * 2 + "{% endgeneration %}" * 2),
        "{{ message.text }}" + looped(""),
        "{% if messages.length %}" + looped("") + "{% endif %}",
        "{% for message in range(9) %}{% endfor %}",
    ],
)
def test_sandbox_rejects_unsafe_or_invalid_templates(source):
    with pytest.raises(TemplateError):
        ChatTemplate(source)


@pytest.mark.parametrize(
    "piece_bytes, settings", [(2**23, {}), (130, {}), (1_000, LARGE_TABLE_CONF)]
)
def test_edge_case_formatting_is_independent_of_chunk_size(
    spark, piece_bytes, settings
):
    extra_columns = dict.fromkeys(
        ["key", "message", "piece", "formatted", "n_turns", "whole", "a.b"],
        F.lit("theirs"),
    )
    turns_df = (
        create_local_table(spark, TURN_ROWS, TURNS_SCHEMA)
        .repartition(3)
        .withColumns(extra_columns)
    )
    expected = plain.group_conversations(TURN_ROWS)
    template = build_instruction_template()
    numbered_template = ChatTemplate(
        "(" + looped("{{ loop.index }}/{{ messages.length }}{{ message.text }}") + ")"
    )
    with session_settings(spark, settings):
        chunks = collect_sorted_tuples(
            format_conversations(turns_df, numbered_template, piece_bytes)
        )
        audit_by_conv = {
            row[0]: row[1:]
            for row in collect_sorted_tuples(audit_formatting(turns_df, piece_bytes))
        }
    assert (len(chunks) > len(expected)) == (piece_bytes < 2**23)
    for conv_id, turns in expected.items():
        assert (
            "".join(chunk[2] for chunk in chunks if chunk[0] == conv_id)
            == render_with_spans(numbered_template, turns)[0]
        )
        assert audit_by_conv.pop(conv_id) == (
            *plain.compute_chat_digests(turns),
            len(render_with_spans(template, turns)[0]),
        )
    assert not audit_by_conv


def test_audit_shuffles_small_conversations_once_and_handles_empty_input(spark):
    assert (
        get_physical_plan(
            audit_formatting(create_local_table(spark, TURN_ROWS[:9], TURNS_SCHEMA))
        ).count("Exchange")
        == 1
    )
    assert not audit_formatting(create_local_table(spark, [], TURNS_SCHEMA)).collect()
