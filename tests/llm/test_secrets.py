"""Secret scans against running every rule on every text. All credentials here are made up for the tests."""

from __future__ import annotations

import random
import re

from flowsentry.llm import secrets


def plain_spans(text):
    """Every rule over the whole text, without an index."""
    found = []
    for order, (kind, pattern, group, least, flags) in enumerate(secrets.RULES):
        for m in re.finditer(pattern, text or "", flags):
            if len(m[group]) >= least:
                found.append((m.start(), order, kind, m.end()))
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == ("and", frozenset({"aki", "kia"}))
    assert secrets.trigram_query("[0-9a-f]{24,}") is True
    assert secrets.trigram_query("(abc|xy)d?") is True
    assert secrets.trigram_query("(?:abc|xyz)+[0-9]*") == ("or", frozenset({"abc", "xyz"}))


def test_index_loses_no_match():
    random.seed(4)
    pieces = [
        "password: ", "PASSWD='", "api_key=", "ApiKey = \"", "token", "=", "abcdef1", "x" * 7, " ", "\n", "é", "AKIA", "Q7" * 9,
        "0123456789abcdef" * 2, "ghp_" + "a1" * 20, "xoxb-1234567890ab", "-----BEGIN RSA PRIVATE KEY-----", "sk_live_" + "z9" * 9,
        "https://me:pw@host", "AIza" + "k" * 36, "eyJhbGciOiJI.eyJzdWIiOiIx.c2ln", "\u212a", "secret:",
    ]
    texts = [None, "", "x" * 20_000] + ["".join(random.choices(pieces, k=random.randint(1, 12))) for _ in range(1500)]
    found = secrets.find_secrets(texts)
    assert found == [plain_spans(t) for t in texts]
    assert {k for spans in found for k, *_ in spans} == {r.kind for r in secrets.RULES}


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "a password=hunter22 b", 21), (2, None, None), (3, "clean é", 7), (4, "token=" + "ab12" * 8, 38), (4, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = secrets.redact_secrets(docs).collect()
    assert [tuple(r) for r in found] == [
        (1, "a [secret] b", 12), (2, None, None), (3, "clean é", 7), (4, "[secret]", 8), (4, "", 0),
    ]
    assert secrets.redact_secrets(docs.limit(0)).count() == 0


def test_whole_private_keys_are_redacted(spark):
    lines = ["MIIEvQ" + "aB3+" * 14, "Zz/9" * 16, "kLmNoPq"]
    block = lambda label, gap, *headers: gap.join([f"-----BEGIN {label}-----", *headers, *lines, f"-----END {label}-----"])
    cut = "\n".join(["-----BEGIN RSA PRIVATE KEY-----", "DEK-Info: AES-128-CBC,0F", "", *lines])
    cases = {
        block("PRIVATE KEY", "\n"): "[secret]",
        '{"private_key": "' + block("PRIVATE KEY", "\\n") + '\\n", "id": 1}': '{"private_key": "[secret]\\n", "id": 1}',
        block("RSA PRIVATE KEY", "\r\n", "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,0F", ""): "[secret]",
        block("PGP PRIVATE KEY BLOCK", "\n", "Version: GnuPG v2 (any)", ""): "[secret]",
        block("EC PRIVATE KEY", '\\n" +\n    "'): "[secret]",
        cut: "[secret]",
        f"{cut}\nThe next paragraph.": "[secret]\nThe next paragraph.",
        f"{cut}\n-----BEGIN CERTIFICATE-----\nx\n{block('PRIVATE KEY', ' ')}": "[secret]\n-----BEGIN CERTIFICATE-----\nx\n[secret]",
        "Look for -----BEGIN PRIVATE KEY----- in your files.": "Look for [secret] in your files.",
        f"see https://me:{'p' * 300}@host/": "see [secret]host/",
    }
    docs = spark.createDataFrame([(text,) for text in cases], "text string")
    assert [r.text for r in secrets.redact_secrets(docs).collect()] == list(cases.values())
