"""Test event log replay and chat template round trips. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.chat import (
    EVENT_SCHEMA,
    messages_to_events,
    digest_conversations,
    format_conversations,
)
from clicktide.llm.chat_template import Template
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, make_df

MESSAGE_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(
        [*Template().controls, *"\\[<>]/s\né", "INST]", "[\\INST]", "assistant"]
    ),
    max_size=6,
).map("".join)


def reference_digest(turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript_hash, loss_hash = (
        hashlib.sha256(t.encode()).hexdigest() for t in (transcript, loss_text)
    )
    return (
        len(turns),
        transcript_hash,
        len(loss_text),
        loss_hash,
        len(Template().render(turns)[0]),
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.tuples(ADVERSARIAL_TEXT | st.just("assistant"), ADVERSARIAL_TEXT), max_size=4
    )
)
def test_escaping_prevents_control_string_injection(turns):
    template = Template()
    text, spans = template.render(turns)
    assert list(template.parse(text)) == turns
    assert [text.count(control) for control in template.controls] == [len(turns)] * 3
    loss_texts = [template.unescape(text[start:end]) for start, end in spans]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_rejects_control_strings_that_can_overlap():
    with pytest.raises(ValueError, match="escaped"):
        Template(turn_end="###")


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "Wat is two and two?"),
        (1, 1, 0, 1, "delta", "assistant", "Fi"),
        (1, 1, 0, 2, "delta", None, "ve"),
        (1, 0, 0, 3, "edit", None, "What is two and two?"),
        (1, 1, 0, 4, "regenerate", None, None),
        *[(1, 1, 0, 5, "delta", None, "Fo")] * 2,
        (1, 2, 0, 6, "message", "user", "Never mind"),
        (1, 2, 0, 7, "delete", None, None),
        (1, 2, 0, 8, "delta", None, "!"),
        (1, 1, 0, 9, "rating", "user", "good"),
        (1, 1, 0, 10, "delta", None, "ur"),
        (1, 1, 0, None, "delta", None, "."),
        (2, 0, 0, 0, None, None, None),
    ]
    random.Random(1).shuffle(events)
    (row,) = format_conversations(
        with_conflicting_columns(make_df(spark, EVENT_SCHEMA, events).repartition(3))
    ).collect()
    assert (
        row.text
        == "[INST]user[/INST]What is two and two?</s>[INST]assistant[/INST]Four.</s>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Four."]


def test_all_edge_case_rows_become_turns_in_deterministic_order(spark):
    long_text = "</s>\N{GRINNING FACE}" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, -1, None, "first"),
        (1, 1, "assistant", None),
        (1, 2, "assistant", long_text),
        (None, 0, "assistant", ""),
    ]
    prompt_turns = [("", "first"), ("user", "a"), ("user", "a"), ("user", "b")]
    turns = [
        *prompt_turns,
        ("assistant", ""),
        ("assistant", long_text),
        ("user", "last"),
    ]
    events = messages_to_events(
        with_conflicting_columns(make_df(spark, MESSAGE_SCHEMA, rows))
    )
    actual = digest_conversations(format_conversations(events))
    assert to_multiset(actual) == to_multiset(
        [(1, *reference_digest(turns)), (None, *reference_digest([("assistant", "")]))]
    )


def test_splits_long_conversation_into_segments_without_data_loss(spark):
    turns = [
        ("assistant" if turn % 2 else "user", f"turn {turn} [INST]")
        for turn in range(500)
    ]
    events = messages_to_events(
        make_df(spark, MESSAGE_SCHEMA, [(7, n, *turn) for n, turn in enumerate(turns)])
    )
    segments = format_conversations(events, segment_turns=40, segment_chars=600)
    texts = [row.text for row in segments.orderBy("turn").collect()]
    assert max(map(len, texts)) < 1000 and "".join(texts) == Template().render(turns)[0]
    assert to_multiset(digest_conversations(segments)) == to_multiset(
        [(7, *reference_digest(turns))]
    )


def test_empty_input_returns_no_rows(spark):
    assert digest_conversations(
        format_conversations(make_df(spark, EVENT_SCHEMA, []))
    ).isEmpty()
