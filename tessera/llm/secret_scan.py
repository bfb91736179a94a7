"""Secrets in text: known key formats, and values that would be hard to guess.

Besides fixed formats, every value in a credential context (after ``pwd:``, in a
bearer header, in a connection string) is priced: the cheapest way to spell it
out of common words, dates, repeated characters, keyboard walks and brute-force
characters estimates how many guesses an attacker needs.  Expensive values are
secrets; placeholders and plain words are not.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from functools import lru_cache
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bpe import _vocabulary, read_ranks

BASE_KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Further places where a credential is written; the last group is the value.  In an address it ends at the '@' before the host;
#: without one, or with a path after digits, what follows the colon is a port.
#: "The password is ..." is also plain prose, so after "is" the value needs a digit, a symbol between letters or a capital after a small one.
CHOSEN = r"""(?=[\ ]*["']?[^\s"'<>]*?(?:[0-9]|(?-i:[a-z][A-Z])|[a-z][!\#$%&*+=?@^_~][a-z]))"""
CONTEXT = re.compile(r"""(?ai:(?:(?:(?<![a-z0-9])(?:pwd|pass|passphrase|passcode|credentials?|auth|pin|secret[_-]key|access[_-]key|private[_-]key|passwort|contraseña|mot\ de\ passe)|password|passwd)["']?[\ ]*(?:[:=]|\bis\b""" + CHOSEN + r""")"""
                     r"""|(?:secret|token|api[_-]?key)["']?[\ ]*(?:[:=]|\bis\b(?=[\ ]*["']?[^\s"'<>0-9]*[0-9])))[\ ]*["']?"""
                     r"""|\bbearer[\ ]+)([^\s"'<>]{6,})"""
                     r"""|://[^\s/:@\[]*:(?![0-9]{1,5}[/?\#])(?=[^\s"'<>]{6})((?:(?!://)[^\s"'<>@])++(?:@[^\s"'<>@/?\#,]*)*)(?=@)""")
CONTEXT_WORDS = ("pwd", "pass", "credential", "auth", "pin", "key", "secret", "token", "bearer", "://", "contraseña")

#: Words that people build passwords and placeholders from, most used first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "letmein", "login", "secret", "master", "dragon", "monkey", "football",
    "baseball", "princess", "sunshine", "shadow", "superman", "iloveyou", "hello", "test", "user", "guest", "root",
    "default", "changeme", "example", "sample", "dummy", "placeholder", "your", "token", "key", "value", "none", "null",
    "true", "false", "string", "pass", "word", "here", "my", "the", "is", "not", "required", "summer", "winter",
    "spring", "autumn", "love", "money", "house", "computer", "internet", "server", "database", "system", "public",
)
WORD_RANK = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}


@lru_cache(maxsize=1)
def word_ranks(vocabulary: bytes | None) -> dict[str, int]:
    """The common words, then the whole words of a tokenizer's vocabulary, which are ranked by their use in plain text."""
    ranks = dict(WORD_RANK)
    for token in read_ranks(vocabulary) if vocabulary else ():
        word = token[1:].decode("utf-8", "ignore")
        if token[:1] == b" " and len(word) > 2 and word.isalpha() and word.islower():
            ranks.setdefault(word, len(ranks) + 1)
    return ranks


KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEY = {pair for row in KEY_ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
LOOKALIKES = str.maketrans("4310$5@7", "aeiossat")
DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d")

#: Punctuation of the text around a value, if nothing else follows a fixed format.
CLOSING = ".,;:)]}"

#: Characters of the longest word or date; repeats and walks can be longer.
LONGEST_SEGMENT = 12

#: Values that cost at least this many guesses, as a power of ten, are reported.
LEAST_GUESSES = 8.0


def guess_cost(value: str, enough: float = math.inf, ranks: dict[str, int] = WORD_RANK) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs.

    Segments are common words (also with look-alike characters or capitals),
    dates, repeats of one character, walks over neighbouring keys and single
    brute-force characters.  Each further segment adds the cost of finding out
    how the value is composed.

    Reading stops where the whole value is certain to cost ``enough``; the result
    is then a lower bound of at least that.
    """
    plain = value.lower()
    spelled = plain.translate(LOOKALIKES)
    alphabet = 10 * any(c.isdigit() for c in value) + 26 * any(c.islower() for c in value) \
        + 26 * any(c.isupper() for c in value) + 33 * any(not c.isalnum() for c in value)
    single = math.log10(max(alphabet, 10))
    best = [0.0] + [math.inf] * len(value)
    repeat = walk = 0  # where the current repeat and walk began
    for end in range(1, len(value) + 1):
        at = end - 1
        if at and plain[at] != plain[at - 1]:
            repeat = at
        if at and (plain[at - 1], plain[at]) not in NEXT_KEY:
            walk = at
        options = [best[at] + single]
        if end - repeat >= 3:
            options.append(best[repeat] + single + math.log10(end - repeat))
        if end - walk >= 3:
            options.append(best[walk] + 1.5 + math.log10(end - walk))
        for size in range(2, min(LONGEST_SEGMENT, end) + 1):
            rank = ranks.get(plain[end - size:end]) or ranks.get(spelled[end - size:end])
            if rank:
                changed = value[end - size:end] != plain[end - size:end] or plain[end - size:end] not in ranks
                options.append(best[end - size] + math.log10(rank + 1) + 0.6 * changed + 0.3)
        for size in (4, 6, 7, 8, 10):
            if size <= end and DATE.fullmatch(value, end - size, end):
                options.append(best[end - size] + (2.0 if size == 4 else 4.3))
        best[end] = min(options)
        if best[end] >= enough:
            # A segment that reaches past here starts at one of these places.
            least = min(best[repeat], best[walk], *best[max(end - LONGEST_SEGMENT + 1, 0):end + 1])
            if least >= enough:
                return least
    return best[-1]


def merged(spans: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """The ranges that ``spans`` cover, in order and apart from each other."""
    out: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_secrets(text: str | None, least_guesses: float = LEAST_GUESSES, ranks: dict[str, int] = WORD_RANK) -> list[tuple[int, int, str]]:
    """All secrets of one text as (start, end, kind), by start and then kind.

    ``assign``, ``access`` and ``hex`` are matches of fixed formats.  A
    ``guarded`` span is a value in a credential context that costs at least
    ``least_guesses`` and that reaches beyond what fixed formats cover.  Offsets
    are characters.
    """
    if not text:
        return []
    lower = text.lower()
    found: list[tuple[int, int, str]] = []
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(*match.span(), "assign") for match in ASSIGN.finditer(text) if len(match[1]) >= 6]
    if "AKIA" in text:
        found += [(*match.span(), "access") for match in ACCESS.finditer(text)]
    found += [(*match.span(), "hex") for match in HEX.finditer(text)]
    if any(word in lower for word in CONTEXT_WORDS):
        known = merged(found)
        for match in CONTEXT.finditer(text):
            start, end = match.span(match.lastindex)
            at = bisect_right(known, start, key=itemgetter(0)) - 1
            beyond = text[max(start, known[at][1]) if at >= 0 else start:end]
            if beyond.strip(CLOSING) and guess_cost(text[start:end], least_guesses, ranks) >= least_guesses:
                found.append((start, end, "guarded"))
    order = {kind: i for i, kind in enumerate((*BASE_KINDS, "guarded"))}
    return sorted(found, key=lambda span: (span[0], order[span[2]], span[1]))


def redact(text: str, spans: list[tuple[int, int, str]], mark: str = "[secret]") -> str:
    """The text with every span, overlapping ones together, replaced by ``mark``."""
    out, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, text: str = "text", least_guesses: float = LEAST_GUESSES, vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the secrets of every whole text and the text without them.

    Adds secrets (an array of start, end and kind) and redacted.  Null and empty
    texts have none and stay as they are.  Other columns pass through; columns
    already named like the new ones are replaced.

    ``vocabulary`` names a rank file of a byte-level tokenizer, whose words are
    cheap to guess; by default the 50k file in ``TOKENIZER_DIR``.
    """
    words = _vocabulary(vocabulary)

    @F.arrow_udf("secrets array<struct<start:int,end:int,kind:string>>, redacted string")
    def scan(texts: pa.Array) -> pa.Array:
        bodies, ranks = texts.to_pylist(), word_ranks(words)
        found = [find_secrets(body, least_guesses, ranks) for body in bodies]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        rows = [[dict(zip(("start", "end", "kind"), span)) for span in spans] for spans in found]
        changed = [redact(body, spans) if spans else None for body, spans in zip(bodies, found)]
        return pa.StructArray.from_arrays([pa.array(rows, kind), pa.array(changed, pa.string())], names=["secrets", "redacted"])

    rest = [F.col(f"`{name}`") for name in docs.columns if name.lower() not in ("secrets", "redacted")]
    scanned = docs.withColumn("__scan", scan.asNondeterministic()(F.col(text)))
    return scanned.select(*rest, "__scan.secrets", F.coalesce("__scan.redacted", F.col(text)).alias("redacted"))


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the secrets found in every document."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    listed = F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    base = F.filter(listed, lambda s: ~s.startswith("guarded"))
    count = [F.expr(f"cast(size(filter(secrets, secret -> secret.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *count, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(listed, ",").alias("spans"))
