"""Benchmark decontamination with a suffix automaton of the benchmark's words.

The automaton holds every run of words that occurs in any item.  A document is
streamed through it once; the length of the longest item passage that ends at
the current word tells which words lie in a shared passage, and the automaton's
state tells whose.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of normalised text: ASCII letters in lower case, digits and all non-ASCII bytes stay, the rest separates words.
NORMAL = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: Benchmark words in one automaton; larger benchmarks are searched block after block.
BLOCK_WORDS = 200_000


def normal_words(text: str | None) -> list[bytes]:
    return text.encode().translate(NORMAL).split() if text else []


@dataclass
class PassageAutomaton:
    """Generalised suffix automaton over items, with the owners of their windows.

    A window is a run of ``window`` words; a shorter item is one window.
    """

    window: int
    steps: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    length: list[int] = field(default_factory=lambda: [0])
    link: list[int] = field(default_factory=lambda: [-1])

    @classmethod
    def build(cls, items: list[tuple[str, list[bytes]]], window: int) -> PassageAutomaton:
        made = cls(window)
        for _, words in items:
            last = 0
            for word in words:
                last = made._extend(last, word)
        made._own(items)
        return made

    def _state(self, length: int, link: int, steps: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.length) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.steps[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _split(self, last: int, word: bytes, known: int) -> int:
        """Part the shorter passages of a state from its longer ones."""
        part = self._state(self.length[last] + 1, self.link[known], dict(self.steps[known]))
        self.link[known] = part
        while last >= 0 and self.steps[last].get(word) == known:
            self.steps[last][word] = part
            last = self.link[last]
        return part

    def _own(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Note which items have a window at which state, and where a state's windows end up."""
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, int] = {}
        self.home = [0] * len(self.length)  # of the longest passage's last ``window`` words
        self.next_short = [0] * len(self.length)  # nearest state with a whole short item, itself included
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            if self.length[state] >= self.window:
                self.home[state] = state if self.length[self.link[state]] < self.window else self.home[self.link[state]]
        for item, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.steps[state][word]
                if at >= self.window:
                    self.owners.setdefault(self.home[state], set()).add(item)
            if 0 < len(words) < self.window:
                self.owners.setdefault(-state, set()).add(item)
                self.short[state] = len(words)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            self.next_short[state] = state if state in self.short else self.next_short[self.link[state]]

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans of words [start, end) inside occurring windows, and the items those belong to."""
        steps, link, length, window, next_short = self.steps, self.link, self.length, self.window, self.next_short
        spans: list[list[int]] = []
        homes: set[int] = set()
        root = steps[0]
        state = matched = 0
        for end, word in enumerate(words, 1):
            step = steps[state].get(word)
            if step is None:
                if word not in root:
                    state = matched = 0
                    continue
                while step is None:
                    state = link[state]
                    step = steps[state].get(word)
                matched = length[state]
            state = step
            matched += 1
            hit = 0
            if matched >= window:
                homes.add(self.home[state])
                hit = matched
            short = next_short[state]
            while short:
                if self.short[short] <= matched:
                    homes.add(-short)
                    hit = max(hit, self.short[short])
                short = next_short[link[short]]
            if hit:
                start = end - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        return spans, set().union(*map(self.owners.__getitem__, homes))


def joined(spans: list[list[int]]) -> list[list[int]]:
    """Sorted spans with overlapping and touching ones united."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return out


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str, str], ...], window: int) -> PassageAutomaton:
    return PassageAutomaton.build([(item, normal_words(text)) for item, text in items], window)


def item_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list[tuple[tuple[str, str], ...]]:
    """The items that have a text, in blocks of about ``BLOCK_WORDS`` words."""
    blocks: list[list[tuple[str, str]]] = [[]]
    size = 0
    for item, body in benchmark.select(F.col(item_id).cast("string"), text).where(f"`{text}` is not null").distinct().toLocalIterator():
        words = len(normal_words(body))
        if blocks[-1] and size + words > BLOCK_WORDS:
            blocks.append([])
            size = 0
        blocks[-1].append((item or "", body))
        size += words
    return [tuple(sorted(block)) for block in blocks]


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_span: int = 1,
                       max_coverage: float = 0.05, text: str = "text") -> DataFrame:
    """``docs`` with what each whole text shares with the benchmark items.

    Adds n_words, n_hit (words inside shared windows), items (their ids as
    sorted strings), contaminated (at least ``max_coverage`` of the words are
    shared) and clean_text: the text without shared spans of ``min_span`` or
    more words.  Null texts have no words and stay null; items without a text or
    words match nothing, and an item without id counts as item ''.  Repeated
    items count once.  Other columns pass through; columns already named like
    the new ones are replaced.

    The benchmark is the query set: it must fit the driver as text, and its
    automata, each of a bounded number of words, are visited one after another.
    """
    blocks = item_blocks(benchmark)
    kind = "n_words long, n_hit long, items array<string>, clean_text string"

    @F.arrow_udf(kind)
    def search(texts: pa.Array) -> pa.Array:
        bodies = texts.to_pylist()
        words = [normal_words(body) for body in bodies]
        spans: list[list[list[int]]] = [[] for _ in bodies]
        items: list[set[str]] = [set() for _ in bodies]
        for block in blocks:
            automaton = _automaton(block, window)
            for i, row in enumerate(words):
                found, owners = automaton.search(row)
                if found:
                    spans[i] += found
                    items[i] |= owners
        spans = [joined(row) for row in spans]
        return pa.StructArray.from_arrays([
            pa.array(map(len, words), pa.int64()), pa.array([sum(b - a for a, b in row) for row in spans], pa.int64()),
            pa.array(map(sorted, items), pa.list_(pa.string())),
            pa.array([without_spans(body, row, min_span) if row else None for body, row in zip(bodies, spans)], pa.string()),
        ], names=["n_words", "n_hit", "items", "clean_text"])

    new = ["n_words", "n_hit", "items", "contaminated", "clean_text"]
    found = docs.withColumn("__found", search.asNondeterministic()(F.col(text)))
    return found.select(
        *[F.col(f"`{name}`") for name in docs.columns if name.lower() not in new],
        "__found.n_words", "__found.n_hit", "__found.items",
        F.expr(f"__found.n_hit > 0 and __found.n_hit >= {max_coverage}D * __found.n_words").alias("contaminated"),
        F.coalesce("__found.clean_text", F.col(text)).alias("clean_text"))


def without_spans(text: str, spans: list[list[int]], min_span: int) -> str:
    """The text without the given spans of words that are at least ``min_span`` words long."""
    places = [match.span() for match in WORD.finditer(text)]
    out, at = [], 0
    for start, end in spans:
        if end - start >= min_span:
            out.append(text[at:places[start][0]])
            at = places[end - 1][1]
    return "".join([*out, text[at:]])


def run_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is inside 13-word windows of benchmark items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    found = find_contamination(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        "contaminated")
