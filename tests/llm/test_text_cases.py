"""Hard cases of the text operations: scripts without spaces, passages just too short, texts full of secrets, other file layouts.

All texts, keys and tokens are made up for these tests.
"""

import random
import string
import time

from ledgerspan.llm import line_dedup, passage_dedup, quality_classifier, secret_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], SCHEMA)


def _words(draw, n):
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


def test_repeated_text_without_spaces(spark):
    draw = random.Random(1)
    long_, short = ("".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(n)) for n in (360, 60))
    spans = line_dedup.repeated_spans(_documents(spark, [long_, f"{short}\n{long_}", short])).collect()
    assert [(r["doc_id"], r["start"], r["end"]) for r in spans] == [(1, 61, 421)]


def test_repeated_lines_against_brute_force(spark):
    draw = random.Random(2)
    pool = [" ".join(_words(draw, n)) for n in (3, 8, 9, 16, 20)]
    docs = [[draw.choice(pool) if draw.random() < 0.6 else " ".join(_words(draw, 5)) for _ in range(12)] for _ in range(25)]
    seen, want = {}, set()
    for i, lines in enumerate(docs):
        at, run = 0, []
        for line in [*lines, None]:
            if line is not None and line in seen:
                run.append((at, at + len(line), len(line.split())))
            else:
                if sum(n for *_, n in run) >= line_dedup.MIN_WORDS:
                    want.add((i, run[0][0], run[-1][1]))
                run = []
            seen.setdefault(line, i)
            at += len(line or "") + 1
    found = line_dedup.repeated_spans(_documents(spark, ["\n".join(lines) for lines in docs])).collect()
    assert {(r["doc_id"], r["start"], r["end"]) for r in found} == want


def test_one_word_too_few_is_no_passage(spark):
    draw = random.Random(3)
    texts = []
    for shared in (49, 50):
        for _ in range(60):
            passage = _words(draw, shared)
            texts += [" ".join(_words(draw, 20) + passage + _words(draw, 20)) for _ in range(2)]
    found = passage_dedup.repeated_passages(_documents(spark, texts)).collect()
    assert {(r["doc_id"], r["start"], r["end"]) for r in found} == {(i, 20, 70) for i in range(120, 240)}


def test_time_for_secrets_grows_with_the_text():
    def seconds(n):
        text = " ".join(f"token={i:x}abcdef0123456789" for i in range(n))
        start = time.perf_counter()
        assert len(secret_scan.find_secrets(text)) >= n
        return time.perf_counter() - start

    seconds(1_000)
    assert seconds(80_000) < 20 * max(seconds(10_000), 0.02)


def test_keys_of_letters_only():
    draw = random.Random(4)
    key = "".join(draw.choices(string.ascii_letters, k=32))
    assert secret_scan.find_secrets(f"the private key {key} of ours") == [(16, 48, "novel")]
    for name in ("getAuthenticationManagerFactory", "internationalisation", "PUBLIC_KEY_OF_THE_SERVER"):
        assert secret_scan.find_secrets(f"the private key {name} of ours") == []


def test_secrets_against_a_plain_reading(spark):
    """Known kinds by trying every place of the text, from left to right."""
    import re

    draw = random.Random(6)
    parts = ["password = 'abcdef'", "API-KEY:x", "api_key:abc", "tokens", 'Secret": "a=b/c.d"', "AKIA" + "A1" * 8, "AKIA" + "A" * 15, "0af" * 8, "0af" * 7, "\n", "é"]
    patterns = {
        "assign": r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6,}",
        "access": r"AKIA[A-Z0-9]{16,}",
        "hex": r"[0-9a-f]{24,}",
    }
    for _ in range(80):
        text = "".join(draw.choice(parts) + draw.choice(["", " ", ","]) for _ in range(12))
        want = []
        for kind, pattern in patterns.items():
            at = 0
            while at < len(text):
                if match := re.compile(pattern, re.ASCII).match(text, at):
                    want.append((at, match.end(), kind))
                    at = match.end()
                else:
                    at += 1
        found = [span for span in secret_scan.find_secrets(text) if span[2] != "novel"]
        assert sorted(found) == sorted(want)


def test_scores_do_not_depend_on_file_layout(spark):
    draw = random.Random(5)
    docs = _documents(spark, [" ".join(_words(draw, 30)) if i % 2 else "!! ## " * draw.randint(3, 20) for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    scores = []
    for table in (docs.repartition(2, "text"), docs.repartition(7)):
        model = quality_classifier.learn_quality(table, labels)
        scores.append({r["doc_id"]: r["score"] for r in quality_classifier.score_quality(table, model).collect()})
    assert scores[0] == scores[1]
