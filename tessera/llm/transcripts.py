"""Chat transcripts: recover who speaks, then write the turns in one format.

A hidden Markov model walks over the lines of a transcript.  Its states are the
speakers, each at the first line of a turn or further inside it; what it sees of
a line is its speaker marker, if any, whether a blank line precedes it and
whether it asks something.  The likeliest path (Viterbi) gives every line a role,
also where markers are missing or name no known role.  Where no marker names a
role, the two names that take turns become the user and the assistant.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
MARKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "prompt", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "model", "agent", "answer", "response", "a"),
}
ROLE_OF = {marker: role for role, markers in MARKERS.items() for marker in markers}
MARKER = re.compile(r"^\s*(?:#+\s*|\*\*|\[|<\|?)?([A-Za-z]{1,12})(?:\*\*)?(?:\s*:(?:\*\*)?|\]:?|\|?>)\s*|^\s*#+\s*([A-Za-z]{1,12})\s*$")

#: Chance of the role that opens a transcript, and of the next speaker after each.
FIRST = {"system": 0.3, "user": 0.6, "assistant": 0.1}
NEXT = {
    "system": {"system": 0.02, "user": 0.9, "assistant": 0.08},
    "user": {"system": 0.01, "user": 0.04, "assistant": 0.95},
    "assistant": {"system": 0.01, "user": 0.95, "assistant": 0.04},
}
#: Chance that a turn goes on after a line.
STAYS = 0.6
#: Chance of a marker of the own role, of another role, of an unknown name, and of none, at the first line of a turn and inside it.
MARKED = {"first": (0.75, 0.002, 0.03, 0.218), "inside": (0.001, 0.001, 0.02, 0.978)}
#: Chance of a blank line before the first line of a turn, and before a line inside it.
GAP = {"first": 0.7, "inside": 0.05}
#: Chance that a line ends with a question mark.
ASKS = {"system": 0.02, "user": 0.3, "assistant": 0.08}

STATES = [(role, place) for role in ROLES for place in ("first", "inside")]


def _step(before: tuple[str, str], after: tuple[str, str]) -> float:
    if after[1] == "inside":
        return math.log(STAYS) if before[0] == after[0] else -math.inf
    return math.log((1 - STAYS) * NEXT[before[0]][after[0]])


STEPS = [[_step(before, after) for before in STATES] for after in STATES]


def named_speakers(lines: list[str]) -> dict[str, str]:
    """Roles by marker: the known ones, or those of two people who take turns in a transcript without known markers."""
    names = [(match[1] or match[2]).lower() for line in lines if (match := MARKER.match(line))]
    pair = list(dict.fromkeys(names))[:2]
    said = [name for name in names if name in pair]
    changes = sum(a != b for a, b in zip(said, said[1:]))
    if changes < 2 or 2 * changes < len(said) or not MARKER.match(lines[0]) or any(name in ROLE_OF for name in names):
        return ROLE_OF
    return dict(zip(pair, ("user", "assistant")))


def read_marker(line: str, role_of: dict[str, str] = ROLE_OF) -> tuple[str | None, str]:
    """The role that a line's marker names ('' for an unknown name, None without marker), and the rest of the line."""
    match = MARKER.match(line)
    if not match:
        return None, line
    role = role_of.get((match[1] or match[2]).lower(), "")
    return role, line[match.end():] if role else line


def _seen(state: tuple[str, str], marker: str | None, gap: bool, asks: bool) -> float:
    role, place = state
    kind = 3 if marker is None else 2 if not marker else 0 if marker == role else 1
    return (math.log(MARKED[place][kind]) + math.log(GAP[place] if gap else 1 - GAP[place])
            + math.log(ASKS[role] if asks else 1 - ASKS[role]))


def parse_transcript(text: str | None) -> list[tuple[str, str]]:
    """Turns of a transcript as (role, text); a null or blank one has none."""
    lines, gaps = [], []
    blank = False
    for line in (text or "").split("\n"):
        if line.strip():
            lines.append(line)
            gaps.append(blank and len(lines) > 1)
            blank = False
        else:
            blank = True
    if not lines:
        return []
    role_of = named_speakers(lines)
    read = [read_marker(line, role_of) for line in lines]
    scores, back = [], []
    for i, ((marker, _), gap) in enumerate(zip(read, gaps)):
        seen = [_seen(state, marker, gap, lines[i].rstrip().endswith("?")) for state in STATES]
        if not i:
            scores = [math.log(FIRST[role]) + here if place == "first" else -math.inf for (role, place), here in zip(STATES, seen)]
            continue
        came = [max(range(len(STATES)), key=lambda b, steps=steps: scores[b] + steps[b]) for steps in STEPS]
        scores = [scores[b] + STEPS[a][b] + seen[a] for a, b in enumerate(came)]
        back.append(bytes(came))
    path = [max(range(len(STATES)), key=scores.__getitem__)]
    for came in reversed(back):
        path.append(came[path[-1]])
    turns: list[tuple[str, list[str]]] = []
    for state, (marker, rest), gap in zip(reversed(path), read, gaps):
        role, place = STATES[state]
        if place == "first":
            turns.append((role, [rest] if rest.strip() else []))
        else:
            turns[-1][1].extend([""] * (gap and bool(turns[-1][1])) + [rest])
    return [(role, "\n".join(body)) for role, body in turns]


def render_turns(turns: list[tuple[str, str]]) -> str:
    """Turns in one format; the format's own marks inside a text get a space, so that they open no turn."""
    return "".join(f"<|im_start|>{role}\n{body.replace('<|im_', '<| im_')}<|im_end|>\n" for role, body in turns)


def format_transcripts(transcripts: DataFrame, text: str = "transcript") -> DataFrame:
    """``transcripts`` with ``turns`` (an array of role and text) and ``rendered``, all turns in one format.

    Null and blank transcripts have no turns and render as an empty text.  Other
    columns pass through; columns already named like the new ones are replaced.
    """
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    @F.arrow_udf("turns array<struct<role:string,text:string>>, rendered string")
    def parse(texts: pa.Array) -> pa.Array:
        found = [parse_transcript(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays([
            pa.array([[{"role": role, "text": body} for role, body in turns] for turns in found], kind),
            pa.array(map(render_turns, found), pa.string())], names=["turns", "rendered"])

    rest = [F.col(f"`{name}`") for name in transcripts.columns if name.lower() not in ("turns", "rendered")]
    return transcripts.withColumn("__parsed", parse.asNondeterministic()(F.col(text))).select(*rest, "__parsed.turns", "__parsed.rendered")
