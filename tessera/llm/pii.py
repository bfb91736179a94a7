"""Personal data in text, found by labelers that vote.

Fixed formats give base spans.  Looser patterns propose further candidates, such
as spelled-out addresses, national phone numbers and names after a title.  Every
candidate is judged by several weak labelers: its format, a gazetteer, a
checksum and the words around it.  Expectation-maximisation estimates from their
agreement how reliable each labeler is; the resulting soft labels train a
logistic classifier that decides which candidates become spans.

All work on texts is done by SQL expressions.  Only counts of vote patterns, of
which there is a fixed number, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage

KINDS = ("email", "ip", "card", "phone", "name")

#: Base formats.  Possessive quantifiers and the look-behinds keep long runs linear without changing what matches.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for a base format to be worth searching.
BASE_HINT = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}

#: Looser formats that only propose candidates.
LOOSE = {
    "email": r"(?<![\w.+-])[\w.+-]{1,64}+ ?(?:\(at\)|\[at\]| at ) ?[\w-]{1,64}+(?: ?(?:\(dot\)|\[dot\]| dot ) ?[\w-]{2,64}+)+",
    "card": r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}+",
    "phone": r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "name": r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\.? \p{Lu}\p{Ll}{1,20}+(?: \p{Lu}\p{Ll}{1,20}+)?",
}
LOOSE_HINT = {"email": r"\bdot\b", "card": r"[0-9]{4}[ -]?[0-9]{4}", "phone": r"[0-9]{3}[ .-][0-9]{4}", "name": r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra)\b"}

#: Common given names in English, German, French, Spanish and Italian.
GIVEN_NAMES = """
Adam Alan Alice Amy Andrew Angela Ann Anna Anne Anthony Barbara Benjamin Brian Carol Charles Christine Christopher Daniel David Deborah Dennis
Donald Dorothy Edward Elizabeth Emily Emma Eric Eva Frank Gary George Grace Hannah Helen Henry Jack Jacob James Jane Jason Jeffrey Jennifer
Jessica John Joseph Julia Karen Kevin Laura Linda Lisa Margaret Mark Martin Mary Matthew Michael Michelle Nancy Nicole Oliver Patricia Patrick
Paul Peter Rachel Rebecca Richard Robert Ruth Samuel Sandra Sarah Scott Simon Sophie Stephen Steven Susan Thomas Timothy Victoria William
Andreas Claudia Dieter Fritz Hans Heike Jens Jürgen Karl Katharina Klaus Monika Petra Sabine Stefan Ursula Uwe Wolfgang
Antoine Camille Claire Élise François Isabelle Jacques Jean Louis Luc Marie Nathalie Nicolas Philippe Pierre Sylvie
Alejandro Ana Antonio Carlos Carmen Diego Elena Fernando Francisco Isabel Javier Jose José Juan Lucia Lucía Luis Manuel Maria María Miguel Pablo Pilar
Alessandro Chiara Francesca Giovanni Giulia Giuseppe Lorenzo Marco Matteo Paola
"""

#: Gazetteers: endings of mail hosts, first digits of card issuers and of area codes, and given names.
GAZETTEER = {
    "email": r"(?i)\b(com|org|net|edu|gov|io|de|fr|es|it|nl|uk|eu|ch|at|info)$",
    "ip": r"^(?!0|127\.|255\.)",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(\+|\(?[2-9][0-9]{2})",
    "name": rf"\b(?:{'|'.join(GIVEN_NAMES.split())})\b",
}
#: Words near personal data, and near numbers that only look like it.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|address|host|server|client|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|amex|credit|debit|payment|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono)\b",
    "name": r"(?i)\b(dear|sincerely|patient|born|called|named)\b",
}
AGAINST = r"(?i)\b(version|order|invoice|isbn|serial|build|part no|item|sku)\b"
CONTEXT_CHARS = 40

LABELERS = ("format", "gazetteer", "checksum", "context")


SPANS = "array<struct<at:int,end:int,value:string>>"
#: Matches that are placed at a time: appending to an array copies it, so long lists of matches are put together from short ones.
BLOCK = 256


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (at, end, value), in characters."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)  # the text between the matches, one piece more than those
    pieces = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(value.alias("value"), F.length(gap).alias("gap")))
    blocks = using(pieces, lambda whole: F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)),
                                                     lambda first: F.slice(whole, first, BLOCK)))
    placed = lambda at, spans: F.struct(at.alias("at"), spans.alias("spans"))

    def place(done: Column, piece: Column) -> Column:
        at = done["at"] + piece["gap"]
        end = at + F.length(piece["value"])
        return placed(end, F.concat(done["spans"], F.array(F.struct(at.alias("at"), end.alias("end"), piece["value"].alias("value")))))

    none = F.expr(f"cast(array() as {SPANS})")
    return F.aggregate(
        blocks, F.array(placed(F.lit(0), none)),
        lambda done, block: F.concat(done, F.array(F.aggregate(block, placed(F.element_at(done, -1)["at"], none), place))),
        lambda done: F.flatten(F.transform(done, lambda block: block["spans"])))


def using(value: Column, make: Callable[[Column], Column]) -> Column:
    """``make(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), make), 1)


def n_below(ascending: Column, limit: Column) -> Column:
    """How many numbers of a sorted array are smaller than ``limit``, by binary search."""
    return F.aggregate(F.array(*[F.lit(1 << i) for i in range(27, -1, -1)]), F.lit(0),
                       lambda n, step: F.when(F.get(ascending, n + step - 1) < limit, n + step).otherwise(n))


def apart_from(spans: Column, others: Column) -> Column:
    """The spans that overlap none of the others."""
    edge = lambda name: F.array_sort(F.transform(others, lambda span: span[name]))
    return using(F.struct(edge("at").alias("starts"), edge("end").alias("ends")), lambda edges: F.filter(
        spans, lambda span: n_below(edges["starts"], span["end"]) == n_below(edges["ends"], span["at"] + 1)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn checksum."""
    each = F.transform(F.filter(F.split(F.reverse(digits(value)), ""), lambda c: c != ""),
                       lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    """Checks of a base match beyond its pattern."""
    size = F.length(digits(value))
    if kind == "card":
        return size.between(12, 19) & luhn(value)
    if kind == "phone":
        return size.between(9, 15)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                        & (F.regexp_replace(part, "^0+(?=[0-9])", "").substr(1, 4).cast("int") <= 255))
    return F.lit(True)


def votes(kind: Column, value: Column, around: Column, strict: Column) -> Column:
    """A vote of 1, 0 or -1 from each labeler, as an array in the order of ``LABELERS``."""
    by_kind = lambda make: reduce(lambda rest, name: F.when(kind == name, make(name)).otherwise(rest), KINDS, F.lit(0))
    sign = lambda test: F.when(test, 1).otherwise(-1)
    checks = {"card": luhn(value), "phone": F.length(digits(value)).between(9, 15)}
    return F.array(
        F.when(strict, 1).otherwise(0),
        by_kind(lambda name: sign(value.rlike(GAZETTEER[name]))),
        by_kind(lambda name: sign(checks[name]) if name in checks else F.lit(0)),
        F.when(around.rlike(AGAINST), -1).otherwise(by_kind(lambda name: F.when(around.rlike(CONTEXT[name]), 1).otherwise(0))))


def propose(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with all candidates and their votes in ``__candidates``."""
    body = F.coalesce(F.col(text), F.lit(""))
    # The text in pieces as long as a context, after a blank one, as reaching far into a long text would be slow.
    pieces = F.regexp_extract_all(F.concat(F.lit(" " * CONTEXT_CHARS), body), F.lit(f"(?s).{{1,{CONTEXT_CHARS}}}"), F.lit(0))

    def context(pieces: Column, at: Column) -> Column:
        piece = F.floor(at / CONTEXT_CHARS).cast("int")
        return F.substring(F.concat(F.get(pieces, piece), F.coalesce(F.get(pieces, piece + 1), F.lit(""))), at % CONTEXT_CHARS + 1, F.lit(CONTEXT_CHARS))

    def search(kind: str, pattern: str, hint: str, strict: bool) -> Column:
        spans = F.when(body.rlike(hint), find_spans(body, pattern)).otherwise(F.expr(f"cast(array() as {SPANS})"))
        if strict:
            spans = F.filter(spans, lambda span: valid(kind, span["value"]))
        return F.transform(spans, lambda span: F.struct(
            span["at"].alias("at"), span["end"].alias("end"), F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), span["value"].alias("value")))

    def judge(spans: Column) -> Column:
        return using(pieces, lambda pieces: F.transform(spans, lambda span: F.struct(
            span["at"].alias("at"), span["end"].alias("end"), span["kind"].alias("kind"), span["strict"].alias("strict"),
            using(F.concat(context(pieces, span["at"]), span["value"], F.coalesce(context(pieces, span["end"] + CONTEXT_CHARS), F.lit(""))),
                  lambda around: votes(span["kind"], span["value"], around, span["strict"])).alias("votes"))))

    found = docs.withColumn("__base", F.concat(*[search(kind, pattern, BASE_HINT[kind], True) for kind, pattern in BASE.items()]))
    found = found.withColumn("__loose", F.concat(*[search(kind, pattern, LOOSE_HINT[kind], False) for kind, pattern in LOOSE.items()]))
    candidates = using(F.concat("__base", F.when(F.size("__loose") > 0, apart_from(F.col("__loose"), F.col("__base"))).otherwise(F.col("__loose"))),
                       lambda spans: F.when(F.size(spans) > 0, judge(spans)).otherwise(F.array()))
    return found.select(*[F.col(f"`{name}`") for name in docs.columns if name != text], candidates.alias("__candidates"))


def estimate_reliabilities(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that each pattern of votes is personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth; each has its own chance of
    being right under either truth, and an abstention (0) says nothing.  The
    majority starts the first round, and every labeler starts with a few made-up
    right and wrong votes, so that one that rarely votes stays uncertain.
    """
    belief = {votes: min(0.9, max(0.1, 0.5 + 0.2 * sum(votes))) for votes in patterns}
    for _ in range(rounds):
        total = [1.0, 1.0]
        seen = [[{-1: 2.0 - truth, 1: 1.0 + truth} for _ in LABELERS] for truth in (0, 1)]
        for votes, n in patterns.items():
            for truth, share in enumerate((1 - belief[votes], belief[votes])):
                total[truth] += n * share
                for labeler, vote in enumerate(votes):
                    if vote:
                        seen[truth][labeler][vote] += n * share
        for votes in patterns:
            odds = total[1] / total[0]
            for labeler, vote in enumerate(votes):
                if vote:
                    chance = [counts[labeler][vote] / sum(counts[labeler].values()) for counts in seen]
                    odds *= chance[1] / chance[0]
            belief[votes] = min(0.99, max(0.01, odds / (1 + odds)))
    return belief


def span_classifier(found: DataFrame) -> Callable[[Column], Column] | None:
    """A function from a candidate span to the log odds that it is personal data.

    None if there is no candidate at all.
    """
    counts = cut_lineage(found.select(F.explode("__candidates").alias("span")).groupBy("span.kind", "span.votes").agg(F.count("*").alias("n")))
    rows = counts.collect()
    if not rows:
        return None
    belief: dict[tuple[int, ...], int] = {}
    for row in rows:
        belief[tuple(row.votes)] = belief.get(tuple(row.votes), 0) + row.n
    soft = estimate_reliabilities(belief)
    truth = F.create_map(*[part for votes, p in soft.items() for part in (F.lit(",".join(map(str, votes))), F.lit(p))])
    inputs = lambda kind, votes: [votes[i].cast("double") for i in range(len(LABELERS))] + [(kind == name).cast("double") for name in KINDS]
    labelled = counts.withColumn("p", truth[F.array_join(F.col("votes").cast("array<string>"), ",")]).select(
        array_to_vector(F.array(*inputs(F.col("kind"), F.col("votes")))).alias("features"),
        F.inline(F.array(F.struct(F.lit(1.0).alias("label"), (F.col("n") * F.col("p")).alias("weight")),
                         F.struct(F.lit(0.0).alias("label"), (F.col("n") * (1 - F.col("p"))).alias("weight")))))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, standardization=False).fit(labelled)
    weights = [float(w) for w in model.coefficients]
    return lambda span: reduce(lambda a, b: a + b, [x * w for x, w in zip(inputs(span["kind"], span["votes"]), weights)], F.lit(float(model.intercept)))


def find_personal_data(docs: DataFrame, text: str = "text", least: float = 0.0) -> DataFrame:
    """``docs`` without the text, with ``spans`` of personal data: (at, end, kind, strict).

    Spans are sorted by start, then by the order of ``KINDS``; offsets count
    characters and ends are exclusive.  ``strict`` marks base spans, which always
    stay; other candidates need log odds above ``least``.  Null and empty texts
    have no spans.  Other columns pass through; one already named ``spans``, in any
    case, is replaced.
    """
    found = cut_lineage(propose(docs, text))
    odds = span_classifier(found)
    kept = F.filter("__candidates", lambda span: span["strict"] | (odds(span) > least)) if odds else F.col("__candidates")
    rank = F.create_map(*[part for i, kind in enumerate(KINDS) for part in (F.lit(kind), F.lit(i))])
    ordered = F.sort_array(F.transform(kept, lambda span: F.struct(span["at"].alias("at"), rank[span["kind"]].alias("rank"),
                                                                   span["end"].alias("end"), span["kind"].alias("kind"), span["strict"].alias("strict"))))
    spans = F.transform(ordered, lambda span: F.struct(span["at"].alias("at"), span["end"].alias("end"), span["kind"].alias("kind"), span["strict"].alias("strict")))
    rest = [F.col(f"`{name}`") for name in found.columns if name != "__candidates" and name.lower() != "spans"]
    return found.select(*rest, spans.alias("spans"))


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["at"].cast("string"), s["end"].cast("string"))), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    counts = [F.expr(f"cast(size(filter(spans, span -> span.strict and span.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in BASE]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
