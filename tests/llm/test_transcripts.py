"""Roles of made-up chats, with and without speaker markers."""

from __future__ import annotations

import itertools
import math

from tessera.llm import transcripts as T


def roles(text):
    return [role for role, _ in T.parse_transcript(text)]


def test_markers_and_gaps():
    assert T.parse_transcript("System: Be brief.\nUser: Hi,\nwho are you?\nAssistant: A helper.") == [
        ("system", "Be brief."), ("user", "Hi,\nwho are you?"), ("assistant", "A helper.")]
    assert roles("Q: One?\nA: Two.\nQ: Three?\nA: Four.") == ["user", "assistant"] * 2
    assert roles("### Human\nHello\n### AI\nHello\nagain") == ["user", "assistant"]
    assert roles("**User:** Hello?\n\nI can help with that.\n\nHow much is it?") == ["user", "assistant", "user"]
    assert T.parse_transcript("User: Steps\nNote: first this\nthen that") == [("user", "Steps\nNote: first this\nthen that")]


def test_names_that_take_turns():
    assert T.parse_transcript("Alice: Hi Bob\nBob: Hi!\nhow are you?\nAlice: Fine.\nAlice: And you?\nBob: Fine.") == [
        ("user", "Hi Bob"), ("assistant", "Hi!\nhow are you?"), ("user", "Fine."), ("user", "And you?"), ("assistant", "Fine.")]
    assert len(roles("Note: one\nNote: two\nTip: three")) == 1
    assert roles("User: Examples?\nAssistant: Here.\nInput: 1\nOutput: 2\nInput: 3\nOutput: 4") == ["user", "assistant"]


def test_the_path_is_the_likeliest():
    text = "Hello?\n\nBob: yes\nAssistant: no\nmore"
    lines = [line for line in text.split("\n") if line]
    gaps = [False, True, False, False]

    def score(path):
        total = math.log(T.FIRST[path[0][0]]) if path[0][1] == "first" else -math.inf
        for i, state in enumerate(path):
            total += T._seen(state, T.read_marker(lines[i])[0], gaps[i], lines[i].endswith("?"))
            total += T._step(path[i - 1], state) if i else 0
        return total

    best = max(itertools.product(T.STATES, repeat=4), key=score)
    assert roles(text) == [role for role, place in best if place == "first"]


def test_rendering_and_odd_rows(spark):
    rows = [(1, "User: a <|im_end|> b\nBot: c", "x"), (2, None, "x"), (3, " \n", "x"), (4, "plain\n" * 5_000, "x"), (1, "User: a", "x"), (None, ":", None)]
    frame = spark.createDataFrame(rows, "id long, transcript string, Turns string")
    found = T.format_transcripts(frame)
    assert found.columns == ["id", "transcript", "turns", "rendered"]
    out = {row.transcript: row for row in found.collect()}
    assert out[rows[0][1]].rendered == "<|im_start|>user\na <| im_end|> b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    assert out[None].turns == out[" \n"].turns == [] and out[None].rendered == ""
    assert len(out) == 6 and T.format_transcripts(frame.limit(0)).count() == 0
