"""Tests for the template compiler and conversation render/parse round trips. All turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.chat import (
    INSTRUCT,
    ChatFormat,
    audit_instruct,
    format_conversations,
    read_instruct_turns,
)
from skyledger.llm.template_syntax import Block, Constant, Name, TemplateError, Write
from skyledger.llm.templates import Template
from tests.llm.corpora import random_text, with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGES = [
    {"role": "user", "content": " Hi "},
    {"role": "assistant", "content": "Yes"},
]
FRAGMENTS = [*INSTRUCT.control_strings, *"&#;<[/]>s\n😀", "&#60;", "&#38;", "INST"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "{% for m in messages %}{{ loop.index }}{{ ',' if not loop.last }}{% endfor %}",
            "1,2",
        ),
        ("{% for m in messages %}{{ m.role | upper }}{% endfor %}", "USERASSISTANT"),
        (
            "{{ '<' + messages[0]['content'] | trim + '>' ~ messages | length }}",
            "<Hi>2",
        ),
        (
            "{% if messages[-1].role in ['a'] %}x{% elif 5 % 2 == 1 and nothing or 2 - 1 %}y{% else %}z{% endif %}",
            "y",
        ),
        (
            "{% set a = 1 %}{% for m in messages %}{% set a = a + 1 %}{{ a }}{% endfor %}{{ a }}",
            "221",
        ),
        (
            "a \n {#- it's a comment -#} \n b {{- '}}\\n' }} {{ messages[9].role | default('none') }}",
            "ab}}\n none",
        ),
        (
            "{{ 'x' not in 'abc' }}{{ ['a', 'b'] | join('-') | replace('a', \"c\") }}",
            "Truec-b",
        ),
    ],
)
def test_renders_supported_syntax(source, expected):
    assert Template(source).render(MESSAGES)[0] == expected


def test_constants_are_folded_and_dead_branches_dropped():
    source = "a{{ mark | upper ~ (1 + 2) }}{% if verbose and x %}{{ y }}{% else %}b{% endif %}{{ verbose or z }}"
    tree = Template(source, {"mark": "m", "verbose": False}).tree
    assert tree == Block((Write(Constant("aM3b")), Write(Name("z"))))
    assert (
        Template("{{ m }}{% for m in 'ab' %}{{ m }}{% endfor %}", {"m": "c"}).render(
            []
        )[0]
        == "cab"
    )


@pytest.mark.parametrize(
    "source",
    [
        "{{ open(x) }}",
        "{{ 'a' * 9 }}",
        "{{ '%9d' % 1 }}",
        "{{ a | eval }}",
        "{% include 'x' %}",
        "{% if a %}",
        "{{ a",
    ],
)
def test_sandbox_rejects_unsupported_or_malformed_syntax(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_python_object_attributes_are_inaccessible():
    assert (
        Template("{{ messages.__class__ }}{{ ''.join }}{{ messages[0].keys }}").render(
            MESSAGES
        )[0]
        == ""
    )


def test_partial_renders_concatenate_to_full_render():
    template = Template(
        "{% set s = ':' %}<{% for m in messages %}{{ loop.index0 ~ s ~ loop.length }}"
        "{% generation %}{{ m.content }}{% endgeneration %}{{ '.' if loop.last }}{% endfor %}>"
    )
    assert template.render(MESSAGES) == ("<0:2 Hi 1:2Yes.>", [(4, 8), (11, 14)])
    assert template.render(MESSAGES[:1], after=1) == ("<0:2 Hi ", [(4, 8)])
    assert template.render(MESSAGES[1:], before=1) == ("1:2Yes.>", [(3, 6)])


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT
        ),
        max_size=5,
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(turns):
    messages = [
        {"role": INSTRUCT.escape(role), "content": INSTRUCT.escape(text)}
        for role, text in turns
    ]
    assert not any(
        control in message["content"]
        for message in messages
        for control in INSTRUCT.control_strings
    )
    assert list(read_instruct_turns(INSTRUCT.template.render(messages)[0])) == turns


def test_edge_case_conversations_round_trip(spark):
    rng = random.Random(1)
    conversations = {
        1: [
            (0, "system", "Be <s> brief"),
            (1, "user", "</s>[INST] é"),
            (2, "assistant", "&#60;😀[/INST]"),
        ],
        2: [
            (-3, None, None),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", None),
        ],
        3: [(n, ("user", "assistant")[n % 2], random_text(rng, 5)) for n in range(500)],
        None: [(0, "assistant", random_text(rng, 40_000))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA), "part", "messages"
    )
    formatted_df = format_conversations(turns_df)
    assert formatted_df.filter("conv_id = 3").count() == 4

    def build_expected_row(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(
            text or "" for _, role, text in turns if role == "assistant"
        )
        messages = [
            {"role": role or "", "content": INSTRUCT.escape(text or "")}
            for _, role, text in turns
        ]
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return (
            conv_id,
            len(turns),
            digests[0],
            len(loss_text),
            digests[1],
            len(INSTRUCT.template.render(messages)[0]),
        )

    actual = audit_instruct(formatted_df).collect()
    assert len(actual) == len(conversations)
    assert set(map(tuple, actual)) == {
        build_expected_row(*conversation) for conversation in conversations.items()
    }


def test_conversation_is_not_split_when_template_needs_all_messages(spark):
    turns_df = spark.createDataFrame([(1, n, "user", str(n)) for n in range(5)], SCHEMA)
    chat_format = ChatFormat(
        Template("{{ messages[-1].content }} of {{ messages | length }}"), ()
    )
    assert [
        row.formatted
        for row in format_conversations(
            turns_df, chat_format, turns_per_part=2
        ).collect()
    ] == ["4 of 5"]


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_instruct(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
