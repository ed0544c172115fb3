from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from pagetally.llm.chat import conversation_digests, format_conversations, read_back, render

EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string"
#: Made-up pieces of texts that could be taken for parts of the template.
PIECES = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "<", "[", "\\", "\n", "/", "s>", "INST]", "a"])).map("".join)


@given(st.lists(st.tuples(st.one_of(st.none(), st.just("assistant"), PIECES), PIECES)))
def test_any_text_reads_back(messages):
    rendered = [render(role, text) for role, text in messages]
    assert read_back("".join(r[0] for r in rendered)) == messages


def test_log_is_folded_into_final_messages(spark):
    # A made-up chat: an edited question, an answer in pieces, and one that is generated anew.
    log = [
        (1, 1, 0, "message", "user", "Helo"), (1, 2, 1, "message", "assistant", "Hi"), (1, 3, 1, "delta", None, " there"), (1, 4, 2, "message", "user", "Dropped"),
        (1, 5, 1, "regenerate", "assistant", "Good"), (1, 6, 1, "delta", None, None), (1, 7, 1, "delta", None, " day"), (1, 8, 2, "message", "user", "Bye"), (1, 9, 0, "edit", None, "Hello"),
        (2, 1, 0, "message", None, None), (None, 1, 0, "message", "assistant", "</s>"), (2, 2, 1, "message", "assistant", "x" * 3_000_000),
    ]
    events = spark.createDataFrame(log, EVENTS).repartition(4)
    rows = format_conversations(events).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (str(r["conv_id"]), r["turn"])):
        found.setdefault(r["conv_id"], []).extend(read_back(r["formatted"]))
    assert found == {1: [("user", "Hello"), ("assistant", "Good day"), ("user", "Bye")], 2: [(None, ""), ("assistant", "x" * 3_000_000)], None: [("assistant", "</s>")]}
    digests = {r["conv_id"]: r for r in conversation_digests(format_conversations(events)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert digests[1]["turns_sha256"] == sha("user\nHello\nassistant\nGood day\nuser\nBye\n")
    assert (digests[1]["n_turns"], digests[1]["loss_chars"], digests[1]["loss_sha256"]) == (3, 8, sha("Good day"))
    assert digests[None]["loss_sha256"] == sha("</s>")
    assert conversation_digests(format_conversations(events.limit(0))).count() == 0
