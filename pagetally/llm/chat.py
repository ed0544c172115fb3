"""Chat formatting from event logs.

A chat service logs events, not messages: a turn begins, text arrives in pieces, a
message is edited, an answer is generated anew. Each conversation's log is sorted and
folded into its final messages, and these are rendered for training, with the spans
that the loss covers.

The template wraps turns in control strings. The same strings inside a text or a role
get a backslash after their first character, and lose it when read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CONTROL = r"([<\[])(\\*)(?=/?(?:s>|INST\]))"
ESCAPE = re.compile(CONTROL)
UNESCAPE = re.compile(CONTROL.replace(r"(\\*)", r"\\(\\*)"))
#: What stands before and after the texts of users (and systems, tools) and of assistants.
TURN = {False: ("[INST]", "[/INST]"), True: ("<s>", "</s>")}
READ = re.compile(r"(\[INST\]|<s>)(.*?)\n(.*?)(?:\[/INST\]|</s>)", re.S)
TRAINED = "assistant"

MESSAGE = "conv_id long, turn long, formatted string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2", text)


def render(role: str | None, text: str) -> tuple[str, int, int]:
    """A message in the template, and where its text begins and ends if the loss covers it (else 0, 0).

    A null role stays apart from an empty one.
    """
    before, after = TURN[role == TRAINED]
    name = "\\0" if role is None else escape(role.replace("\\", "\\\\").replace("\n", "\\n"))
    head, body = f"{before}{name}\n", escape(text)
    return head + body + after, *((len(head), len(head) + len(body)) if role == TRAINED else (0, 0))


def read_back(formatted: str) -> list[tuple[str | None, str]]:
    """Role and text of each message in a formatted text."""
    plain = lambda name: None if name == "\\0" else re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
    return [(plain(name), unescape(text)) for _, name, text in READ.findall(formatted)]


def final_events(events: DataFrame) -> DataFrame:
    """The events that count, of ``events(conv_id, seq, turn, kind, role, text)``.

    ``message`` begins a turn with a role and text, ``delta`` appends to its text,
    ``edit`` replaces the text, and ``regenerate`` begins the turn anew and discards
    all that the conversation said from that turn on.
    """
    # Going back from the end, an event counts if no later one discards its turn.
    later = Window.partitionBy("conv_id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    discarded_from = F.min(F.when(F.col("kind") == "regenerate", F.col("turn"))).over(later)
    return events.withColumn("discarded_from", discarded_from).where("discarded_from is null or turn < discarded_from")


def format_conversations(events: DataFrame) -> DataFrame:
    """Fold event logs into final messages and render them; ``MESSAGE`` has the columns.

    A conversation's formatted text is that of its messages in order. They are next to
    each other in one partition, so a conversation of any length passes through a task
    message by message. A null text counts as empty. Events that repeat a ``seq`` are
    taken one after the other, by kind, role and text. No rows give no rows.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])
    columns = ["conv_id", "turn", "kind", "role", "text"]
    batch_of = lambda rows: pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

    def folded(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, role, parts, out, held = None, None, [], [], 0
        for batch in it:
            for conv, turn, kind, own_role, text in zip(*(batch[c].to_pylist() for c in columns)):
                if key != (conv, turn) or kind == "message":
                    if key:
                        out.append((*key, *render(role, "".join(parts))))
                        held += len(out[-1][2])
                    key, role, parts = (conv, turn), own_role, []
                if kind in ("edit", "regenerate"):
                    parts = []
                parts.append(text or "")
                if held > 4 << 20 or len(out) >= 10_000:
                    yield batch_of(out)
                    out, held = [], 0
        if key:
            yield batch_of([*out, (*key, *render(role, "".join(parts)))])

    sorted_log = final_events(events).select("seq", *columns).sortWithinPartitions("conv_id", "turn", "seq", "kind", "role", "text")
    return sorted_log.select(*columns).mapInArrow(folded, MESSAGE)


def conversation_digests(messages: DataFrame) -> DataFrame:
    """One row for each conversation, read back from the output of ``format_conversations``.

    Its rows must come as that function returns them. ``turns_sha256`` covers role, line
    break, text, line break of each turn, ``loss_sha256`` all text under the loss mask.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digested(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, row, out = (), None, []
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        done = lambda: out.append({k: v.hexdigest() if k.endswith("sha256") else v for k, v in zip(names, row)})
        for batch in it:
            for conv, formatted, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if key != (conv,):
                    if key:
                        done()
                    key, row = (conv,), [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_back(formatted):
                    row[1] += 1
                    row[2].update(f"{role or ''}\n{text}\n".encode())
                loss = unescape(formatted[start:end])
                row[3] += len(loss)
                row[4].update(loss.encode())
                row[5] += len(formatted)
            if len(out) >= 10_000:
                yield pa.RecordBatch.from_pylist(out)
                out.clear()
        if key:
            done()
            yield pa.RecordBatch.from_pylist(out)

    return messages.mapInArrow(digested, schema)
