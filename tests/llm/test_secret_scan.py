"""Fixed formats against their plain patterns, and the price of guessing. All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from tessera.llm import secret_scan as S

PLAIN = {
    "assign": r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def brute(text):
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or ""):
            if len(match[2]) >= 6 if kind == "assign" else len(match[0]) >= {"access": 20, "hex": 24}[kind]:
                found.append((match.start(), order, f"{kind}:{match.start()}:{match.end()}"))
    return [span for *_, span in sorted(found)]


def test_fixed_formats(spark):
    rng = random.Random(2)
    parts = ["password", "TOKEN", "Api_Key", "apikey", "secret", "=", ": ", " = \"", "'", "abc", "deadbeef" * 4, "AKIA", "ABCDEFGH12345678",
             "0f" * 12, "é", "ſecret", " ", "\n", "x.y", "123456"]
    docs = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))) for i in range(2_000)]
    for _, text in docs:
        assert [f"{k}:{a}:{b}" for a, b, k in S.find_secrets(text) if k != "guarded"] == brute(text), text


def test_documents(spark, small):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for row in S.run_secret_scan(spark, small).collect():
        spans = brute(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


def test_guess_cost():
    cheap = ["password", "P@ssw0rd", "aaaaaaaaaaaa", "qwertyuiop", "changeme2024", "19840312", "your-password-here"]
    dear = ["vT9#kQ2!xLp7", "zx81-Gh2k-99qP", "mauve7Ostrich%Kelp"]
    assert max(map(S.guess_cost, cheap)) < S.LEAST_GUESSES < min(map(S.guess_cost, dear))
    assert S.guess_cost("") == 0


def test_guarded_values_and_redaction():
    text = "pwd: vT9#kQ2!xLp7 then pwd: changeme and postgres://app:Zk3!uW8$eR@db/x plus password=hunter22"
    spans = S.find_secrets(text)
    assert [text[a:b] for a, b, _ in spans] == ["vT9#kQ2!xLp7", "Zk3!uW8$eR", "password=hunter22"]
    assert S.redact(text, spans) == "pwd: [secret] then pwd: changeme and postgres://app:[secret]@db/x plus [secret]"


def found(text):
    return [text[a:b] for a, b, _ in S.find_secrets(text)]


def test_values_are_taken_to_their_end():
    rng = random.Random(5)
    long = "".join(rng.choice("abcXYZ0189_-.") for _ in range(700))
    assert found(f"Authorization: Bearer {long} end") == [long]
    assert found("pwd: P4x@9kL!2mQz") == ["P4x@9kL!2mQz"]


def test_values_beyond_a_fixed_format():
    for text, left in {
        "password: Tr0ub4dor&3xQz! next": "[secret] next",
        "DB_PASSWORD=k9$Lm2!xQ7": "DB_PASSWORD=[secret]",
        "MYSQL_PWD=k9$Lm2!xQ7": "MYSQL_PWD=[secret]",
        "clientSecret: 'k9$Lm2!xQ7'": "clientSecret: '[secret]'",
        "the token is k9$Lm2!xQ7": "the token is [secret]",
        "X-Api-Key: k9$Lm2!xQ7": "X-Api-Key: [secret]",
        "(password=hunter22), the token is deprecated": "([secret]), the token is deprecated",
        "a compass: northwestern": "a compass: northwestern",
    }.items():
        assert S.redact(text, S.find_secrets(text)) == left
    assert [kind for *_, kind in S.find_secrets("(password=hunter22),")] == ["assign"]


def test_passwords_in_addresses():
    for clean in ("http://localhost:8080/index.html", "http://localhost:8080/users/mail@example.org", "http://[::1]:8080/a@b",
                  "http://build-host:8080,http://test-host:9090/index.html"):
        assert found(clean) == []
    assert found("http://localhost:8080,postgres://app:Zk3!uW8$eR@db/x?mail=a@b") == ["Zk3!uW8$eR"]
    assert found("redis://:Zk3!u@W8$eR@cache:6379/0") == ["Zk3!u@W8$eR"]


def test_a_cost_that_is_enough_ends_the_reading():
    rng = random.Random(6)
    parts = ["password", "aaaaaaaa", "qwertyuiop", "2024-01-31", "x", "Q", "7", "#", "P@ss", "placeholder", "zzzz"]
    for _ in range(2_000):
        value = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        cost, bound = S.guess_cost(value), S.guess_cost(value, S.LEAST_GUESSES)
        assert bound <= cost and (bound >= S.LEAST_GUESSES) == (cost >= S.LEAST_GUESSES), value


def test_odd_rows(odd_docs, no_docs):
    found = S.scan_secrets(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert all(row.redacted == row.text and row.secrets == [] for row in found)
    assert S.scan_secrets(no_docs).count() == 0


def test_prose_stays_whole(spark):
    prose = ["The mountain pass is located near the village", "The password is incorrect", "The pin is removable", "Access: pass: available on request",
             "My password is required here, and the credential is temporarily suspended."]
    # Made-up credentials.
    secrets = ["the password is Tr!ckyZebra", "her pin is 83920174655", "pwd: gT7#kk2Lq9"]
    rows = spark.createDataFrame([(text,) for text in prose + secrets], "text string")
    found = {row.text: row.redacted for row in S.scan_secrets(rows).collect()}
    assert all(found[text] == text for text in prose)
    assert all(found[text].endswith("[secret]") for text in secrets)
