"""Formatted conversations are read back exactly. All turns are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakekit.llm import chat

PIECES = ["### Assistant: ", "### Role x: ", "</turn>\n", "<", "/", "#", "\\", ":", "\n", "é", "word ", "日本", "\x00", "$0"]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@settings(max_examples=10, database=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.integers(), min_size=50, max_size=50))
def read_constants(_):
    """Hypothesis reads the constants of all loaded modules in an early draw, which must not count as a slow draw of a test."""


def test_random_turns_come_back(spark):
    """Texts and roles put together from the strings that mark turns."""
    read_constants()
    text = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)
    turns: list[list[tuple[str, str]]] = []

    @settings(max_examples=300, database=None)
    @given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant", "system"]), text), text), min_size=1, max_size=4))
    def collect(conversation):
        turns.append(conversation)

    collect()
    rows = [(c, t, role, text) for c, conversation in enumerate(turns) for t, (role, text) in enumerate(conversation)]
    formatted = chat.format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    whole: dict[int, dict[int, str]] = {}
    for row in formatted:
        whole.setdefault(row["conv_id"], {})[row["turn"]] = "".join(s["text"] for s in row["segments"])
    for c, conversation in enumerate(turns):
        assert list(chat.read_turns("".join(whole[c][t] for t in sorted(whole[c])))) == conversation


def test_digests_order_and_loss(spark):
    rows = [
        (1, 1, "assistant", "Hi </turn>", "x"), (1, 0, "user", "Hello", "x"), (1, 2, "user", None, "x"), (1, 3, "assistant", "Bye", "x"),
        (2, 0, "assistant", "first", None), (3, 0, None, "who", None), (3, None, "user", "early", None), (4, 0, "user", "a", None), (4, 0, "user", "a", None),
        (None, 0, "user", "x" * 200_000, None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    assert found[1]["turns_sha256"] == digest("user\nHello\nassistant\nHi </turn>\nuser\n\nassistant\nBye\n")
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[1]["loss_sha256"]) == (4, 13, digest("Hi </turn>Bye"))
    assert found[3]["turns_sha256"] == digest("user\nearly\n\nwho\n")
    assert {k: r["in_order"] for k, r in found.items()} == {1: True, 2: False, 3: False, 4: False, None: True}
    assert found[4]["n_turns"] == 2 and found[4]["loss_chars"] == 0
    assert found[None]["formatted_chars"] == 200_000 + len("### User: </turn>\n")
    assert chat.conversation_digests(turns.limit(0)).count() == 0
