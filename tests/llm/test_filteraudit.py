"""The filter audit against running every order of the filters one after the other on small made-up rows."""

import random
import re
from itertools import permutations

import numpy as np

from priorsight.llm import filteraudit

DOCUMENTS = "doc_id long, lang string, text string, failed string, part int"
LABELS = "doc_id long, quality int, toxic int"


def made_texts():
    draw = random.Random(3)
    words = ["alpha", "Beta", "GAMMA", "d#", "é", "x|y", *(f"w{i}" for i in range(150))]
    texts = [None, "", " ", " ", "A" * 5, "one\x0btwo", *(" ".join(draw.choices(words, k=draw.choice((5, 99, 100, 101, 160)))) for _ in range(60))]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (99, 100, 101)] + [" ".join([f"w{i}" for i in range(80)] + ["w0"] * 20)]
    texts += [draw.choice(texts) for _ in range(60)]
    return [(i, draw.choice(["en", "de", "", None]), t) for i, t in enumerate(texts)]


def failures(rows):
    out = {}
    for i, _, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[i] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(j < i and (other or "") == text for j, _, other in rows),
        }
    return out


def one_order(rows, bad, labels, order):
    left, out = {i for i, *_ in rows}, []
    for f in order:
        gone = {i for i in left if bad[i][f]}
        failing = {i for i, *_ in rows if bad[i][f]}
        only = {i for i in failing if sum(bad[i].values()) == 1}
        lost = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
        out.append((f, len(left) - len(gone), len(gone), len(failing - left), len(only), *lost))
        left -= gone
    return out


def test_every_order_matches_running_the_filters(spark):
    rows = made_texts()
    labels = {i: (i % 3 == 0, int(i % 5 == 0)) for i, *_ in rows if i % 4}
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCUMENTS)
    marks = spark.createDataFrame([(i, int(q), t) for i, (q, t) in labels.items()] + [(1, None, None), (999, 1, 1)], LABELS)
    judged = filteraudit.judge_texts(table).withColumnRenamed("lang", "part")
    got = filteraudit.audit_filters(judged, marks).collect()
    bad, want = failures(rows), {}
    for part in ("", "de", "en"):
        ours = [r for r in rows if (r[1] or "") == part]
        orders = {"".join(o): one_order(ours, bad, labels, o) for o in permutations("ABCDE")}
        total = {f: sum(s[2] for steps in orders.values() for s in steps if s[0] == f) for f in "ABCDE"}
        want |= {(part, o, n): (*s, total[s[0]]) for o, steps in orders.items() for n, s in enumerate(steps, 1)}
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want
    assert len(got) == 3 * 600


def test_repeated_rows_and_empty_table(spark):
    twice = spark.createDataFrame([(5, "en", "same", "x", 1)] * 2 + [(6, "en", "same", "x", 1)], DOCUMENTS)
    assert sorted(r.failed & 16 for r in filteraudit.judge_texts(twice).collect()) == [0, 0, 16]
    none = filteraudit.judge_texts(twice.limit(0)).withColumnRenamed("lang", "part")
    assert filteraudit.audit_filters(none, spark.createDataFrame([], LABELS)).count() == 0


def test_words_of_long_texts_are_split_in_pieces(monkeypatch):
    text = b" ".join(b"w%d" % (i % 700) for i in range(5_000))
    whole = filteraudit._words(text)
    monkeypatch.setattr(filteraudit, "BLOCK_BYTES", 64)
    assert filteraudit._words(text) == whole == (5_000, 700)


def test_bit_counts():
    draw = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 7, 100, 1_000):
        words = draw.integers(0, 1 << 32, n, dtype=np.uint32)
        assert filteraudit.count_bits(words).tolist() == [int(((words >> b) & 1).sum()) for b in range(32)]
