"""Personal-data spans against plain regular expressions; all addresses, numbers and keys are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from spamsift.llm.personal_data import (base_spans, find_personal_data, labeller_posterior, mask_personal_data,
                                          personal_data_in_documents)

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if i % 2 == 0 else sum(divmod(2 * v, 10)) for i, v in enumerate(values)) % 10 == 0


def plain_spans(text):
    out = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), order, m.end(), kind))
    return [(a, b, kind) for a, _, b, kind in sorted(out)]


def test_base_spans_equal_plain_patterns():
    rng = random.Random(11)
    pieces = ["a", "é", "@", ".", "-", "+", " ", "1", "25", "0", "4111 1111-11111111", "b.c@d-e.fr", "10.0.0.255",
              "+49 (030) 123456", "(", ")", "%", "\n", "+1"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert base_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1." * 150_000, "+1" + "(" * 300_000, "1 " * 150_000, "@a" * 100_000):
        base_spans(text)


def test_secrets_are_learned_and_masked(spark):
    rng = random.Random(2)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"é words in 2024-01-05 and file_{i}.part0001 then password={key(18)} end" if i % 3 else
             f'plain text, room 12345678 at 10:30 token = "{key(40)}" mail a{i}@b.org') for i in range(60)]
    rows += [(100, None), (101, ""), (102, "nothing here"), (102, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as spans", "'x' as kind")
    texts = dict(rows)
    for r in find_personal_data(docs).collect():
        found = [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "secret"]
        expected = re.findall(r"\b(?:[0-9a-f]{18}|[0-9a-f]{40})\b", texts[r.doc_id] or "")
        assert found == expected
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[100] is None and masked[102] == "nothing here"
    assert masked[0] == 'plain text, room 12345678 at 10:30 token = "[SECRET]" mail [EMAIL]'
    assert masked[1].endswith("then password=[SECRET] end")
    assert mask_personal_data(docs).columns == docs.columns


def test_passwords_of_any_characters_are_masked(spark):
    rng = random.Random(4)
    key = lambda n: "".join(rng.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"words in 2024-01-05 and file_{i}.part0001 then password={key(18)} end") for i in range(60)]
    rows += [(100, "password = correct-horse-battery"), (101, "the pwd: 'p@ss!w0rd#x' works"), (102, "ratio: two to one, a = b")]
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [masked[i] for i in (100, 101, 102)] == ["password = [SECRET]", "the pwd: '[SECRET]' works", rows[-1][1]]


def test_digests_of_all_documents(spark, tables_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables_dir}/documents.parquet").collect()}
    rows = personal_data_in_documents(spark, tables_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = plain_spans(texts[r.doc_id])
        kinds = [kind for *_, kind in expected]
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(map(kinds.count, PLAIN))
        listed = [f"{kind}:{a}:{b}" for a, b, kind in expected]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [x for x in r.spans.split(",") if x and not x.startswith("secret")] == listed
    assert sum("secret" in r.spans for r in rows) > 0


def test_posterior_finds_the_unreliable_labeller():
    rng = np.random.default_rng(0)
    truth = rng.random(5000) < 0.3
    right = np.array([0.95, 0.9, 0.9, 0.5])
    votes = np.where(rng.random((5000, 4)) < right, truth[:, None], ~truth[:, None]).astype(float)
    found = labeller_posterior(votes, np.ones(5000)) > 0.5
    assert (found == truth).mean() > 0.95


def test_sentences_about_secrets_stay_whole(spark):
    """Texts and credentials are made up for the test."""
    plain = ["The secret: never give up.", "Password: please enter it below", "Token: Die Karte gilt heute", "secret: work, rest and play"]
    hidden = ["password: hunter", "password = correct-horse-battery", 'secret: "open sesame"', "token: x9!kk now"]
    plain += ["room 1234567890 is free", "order A12345678 came"]
    docs = spark.createDataFrame(list(enumerate(plain + hidden)), "doc_id long, text string")
    masked = [r.text for r in mask_personal_data(docs).orderBy("doc_id").collect()]
    assert masked[:6] == plain
    assert masked[6:] == ["password: [SECRET]", "password = [SECRET]", 'secret: "[SECRET]"', "token: [SECRET] now"]
