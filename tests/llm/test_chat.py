"""Chat formatting tests. All conversations, including turn injection attempts, are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from txrisk.llm.chat import (
    audit_conversations,
    compile_chat_template,
    format_conversations,
    parse_turns,
    unescape,
)
from txrisk.llm.templates import ListSlice, Node, Template, TemplateError
from txrisk.sources.tables import create_literal_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = ["<|im_end|>", "<|im_start|>", *"<|\\n\né\U0001f600"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)

NUMBERED_TEMPLATE = """<s>{% for m in messages %}{{ loop.index }}/{{ loop.length }}:
    {%- generation %}{{ m.content }}{% endgeneration %}{{ '' if loop.last else ',' }}
    {%- endfor %}</s>"""


@pytest.mark.parametrize(
    "source, text",
    [
        ("{{ 1 + 7 % 4 - n }}|{{ -n }}|{{ (1 + n) % 2 }}", "2|-2|1"),
        ("{{ name | trim | upper ~ '!' }}{{ '}}\\n\\'' }}", "ADA!}}\n'"),
        ("{{ items[0].a }}{{ items[-1]['a'] }}{{ items | length }}", "122"),
        ("{{ nothing | default('-') }}{{ nothing }}{{ nothing or 'x' }}", "-x"),
        (
            "{% if n < 2 %}a{% elif n in [2, 3] and not nothing %}b{% else %}c{% endif %}",
            "b",
        ),
        ("{% if 'z' not in name %}{{ ['x', name] | join('/') }}{% endif %}", "x/ Ada "),
        ("a \n{#- note -#} b {{- n -}} \n c", "ab2c"),
        (
            "{% for n in items %}{% set name = n.a %}{{ name }}{% endfor %}{{n ~ name}}",
            "122 Ada ",
        ),
        (
            "{% for a in 'xy' %}{% for b in items %}{{ loop.index0 }}{%endfor%}{%endfor%}",
            "0101",
        ),
        (
            "{{ nothing and nothing.a }}{% if nothing %}{{ 1 % 0 if false else 1 }}{% endif %}",
            "",
        ),
    ],
)
def test_template_renders_identically_with_and_without_constant_folding(source, text):
    context = {"n": 2, "name": " Ada ", "items": [{"a": 1}, {"a": 2}], "nothing": None}
    assert Template(source).render(**context).text == text
    assert Template(source, context).render().text == text


def test_constant_folding_produces_single_emit_node():
    source = "a{% set b = word | upper %}{% if flag %}{{ b ~ 1 }}{% else %}{{ x }}{% endif %}c"
    (statement,) = Template(source, {"flag": True, "word": "b"}).tree.children
    assert statement == Node("emit", children=(Node("constant", "aB1c"),))


@pytest.mark.parametrize(
    "source",
    [
        "{{ name.__class__ }}",
        "{{ ''.join }}",
        "{{ name | eval }}",
        "{{ open('file') }}",
        "{{ '%99999999d' % 1 }}",
        "{{ unknown }}",
        "{% include 'file' %}",
        "{% if name %}",
        "{% endfor %}",
        "{% if name %}{% else %}{% else %}{% endif %}",
        "{{ name",
        "{{ }}",
        "{{ [1, }}",
    ],
)
def test_rejects_malformed_templates_and_sandbox_escapes(source):
    with pytest.raises(TemplateError):
        Template(source).render(name="x")


def test_rendered_slices_concatenate_to_full_output():
    template = Template(NUMBERED_TEMPLATE)
    messages = [{"content": text} for text in "abc"]
    parts = [
        template.render(messages=ListSlice(messages[n : n + 1], n, 3)) for n in range(3)
    ]
    assert [part.text for part in parts] == ["<s>1/3:a,", "2/3:b,", "3/3:c</s>"]
    assert [part.generated for part in parts] == [[(7, 8)], [(4, 5)], [(4, 5)]]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.just("assistant") | ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY
        )
    )
)
def test_adversarial_text_cannot_inject_turns_or_corrupt_loss_mask(turns):
    rendered = compile_chat_template().render(
        messages=[{"role": r, "content": c} for r, c in turns]
    )
    assert parse_turns(rendered.text) == turns
    assert rendered.text.count("<|") == 2 * len(turns)
    loss_texts = [
        unescape(rendered.text[start:end]) for start, end in rendered.generated
    ]
    assert loss_texts == [text for role, text in turns if role == "assistant" and text]


def test_generation_prompt_starts_assistant_turn():
    template = compile_chat_template(add_generation_prompt=True)
    rendered = template.render(messages=[{"role": "user", "content": "hi"}])
    assert rendered.text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n"


def test_renders_long_conversation_in_parts(spark):
    rows = [(1, 3 * n - 20, "user", str(n)) for n in range(50)] + [
        (2, 0, "user", "alone")
    ]
    parts_df = format_conversations(
        create_literal_df(spark, rows[::-1], TURNS_SCHEMA),
        Template(NUMBERED_TEMPLATE),
        8,
    )
    *long_parts, short_part = sorted(parts_df.collect())
    expected = "<s>" + ",".join(f"{n + 1}/50:{n}" for n in range(50)) + "</s>"
    assert "".join(part.text for part in long_parts) == expected
    assert len(long_parts) > 6 and not any(part.is_whole for part in long_parts)
    assert (short_part.text, short_part.is_whole) == ("<s>1/1:alone</s>", True)


@pytest.mark.parametrize("part_turns", [2, 256])
def test_edge_case_conversations_round_trip(spark, part_turns):
    ordered_turns = {
        1: [
            (0, None, "a"),
            (1, "assistant", None),
            (2, "assistant", "é\\"),
            (None, "user", "z"),
        ],
        2: [
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "assistant", "c"),
            (0, "user", "a"),
        ],
        None: [(5, "assistant", "<|im_end|>\n" * 30_000)],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in ordered_turns.items()
        for turn in reversed(turns)
    ]
    turns_df = create_literal_df(spark, rows, TURNS_SCHEMA)
    turns_df = turns_df.selectExpr("*", "1 AS section", "2 AS start", "3 AS count")
    audit_rows = audit_conversations(
        format_conversations(turns_df, part_turns=part_turns)
    ).collect()
    assert len(audit_rows) == 3
    for row in audit_rows:
        messages = [
            (role or "", text or "") for _, role, text in ordered_turns[row.conv_id]
        ]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(messages), len(loss_text))
        assert row.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()
        assert row.formatted_chars > len(transcript)


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_conversations(
            format_conversations(create_literal_df(spark, [], TURNS_SCHEMA))
        ).count()
        == 0
    )


def test_rejects_template_that_requires_full_conversation(spark):
    with pytest.raises(TemplateError, match="loop over messages once"):
        format_conversations(
            create_literal_df(spark, [], TURNS_SCHEMA),
            Template("{{ messages[0].content }}"),
        )
