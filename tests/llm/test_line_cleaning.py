"""Counts against plain Python, and which lines go."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

from tessera.llm import line_cleaning as L


def brute(text):
    text = text or ""
    words = re.findall(L.WORD, text)
    runs = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(L.WORD, line)]
    return len(words), sum(map(len, words)), sum(c in L.SYMBOLS for c in text), len(lines) - len(set(lines)), len(covered)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts(spark, small, odd_docs, no_docs):
    rng = random.Random(4)
    made = spark.createDataFrame([("".join(rng.choice(["a", "b", "c", " ", " ", "\n", "\t", "|", "é", "😀"]) for _ in range(rng.randint(0, 80))),)
                                  for _ in range(400)], "text string")
    for docs in (made, odd_docs, spark.read.parquet(f"{small}/documents.parquet")):
        for row in L.word_counts(docs).collect():
            assert tuple(row[name] for name in COUNTS) == brute(row.text), row.text
    assert L.word_counts(L.clean_lines(no_docs)).count() == 0


def test_lines(spark, odd_docs):
    text = "A plain sentence, with an end.\nHome | News | Sport | Login\n### $$$ *** buy\nSHOUTED TEXT ALL THE WAY DOWN HERE\nAll rights reserved.\nUnd noch ein Satz."
    row = L.clean_lines(spark.createDataFrame([(text,)], "text string")).first()
    assert row.clean_text == "A plain sentence, with an end.\nUnd noch ein Satz." and not row.accepted
    rows = {row.doc_id: row for row in L.clean_lines(odd_docs).collect()}
    assert rows[0].lost == rows[1].lost == 0 and rows[0].accepted and rows[0].clean_text is None


def test_long_lines_may_mention_boilerplate(spark):
    prose = "The mill on the river was rebuilt after the flood and has ground flour for the town ever since. " * 5
    article = prose + "It is powered by water, as the privacy policy of its museum also says. " + prose
    footer = "Powered by Mill. Read more in our privacy policy and terms of use. Click here to accept cookies. " * 10
    rows = L.clean_lines(spark.createDataFrame([(article,), (footer,), (f"{prose}\nSign up for our letters and never miss a story.",)], "text string")).collect()
    assert [(row.clean_text, row.accepted) for row in rows] == [(article, True), ("", False), (prose, True)]


def test_good_documents_stay(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = L.run_quality_rules(spark, folder).join(labels, "doc_id").where("not base_failed").toPandas()
    assert rows[rows.quality == 1].kept.mean() > 0.99
    assert rows[rows.quality == 0].kept.mean() < 0.2


def test_punctuation_of_other_scripts_and_dialogue(spark):
    lines = ["今天下午，委员会决定：先修桥，再修路。“很好！”大家说。", "“Wait!” she cried — “don’t go… not yet!”", "« Où vas-tu ? » demanda-t-il ; elle ne répondit pas !",
             "¿Quién viene? ¡Nadie, por ahora!", "=== ### *** <<>> ||| {} [] ###"]
    rows = spark.createDataFrame([(line,) for line in lines], "text string")
    assert {row.text for row in L.clean_lines(rows).where("accepted").collect()} == set(lines[:4])
