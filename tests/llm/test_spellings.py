"""Spelling variants against a comparison of all pairs of words on small made-up texts."""

import random
import re
import zlib
from collections import Counter

from priorsight.llm import spellings

SCHEMA = "doc_id long, text string, word int, n string"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slipped(doc_id, run):
    code = zlib.crc32(f"{doc_id}:{run}".encode())
    return run if code % 31 else run[: code % len(run)] + run[code % len(run) + 1 :]


def plain_groups(rows):
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            n[slipped(doc_id, "".join(c.lower() if c.isascii() else c for c in run))] += 1
    n = {w: c for w, c in n.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return out


def test_groups_match_all_pairs(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("aabé", k=draw.randrange(6, 12))) for _ in range(40)] + ["Größenwahn", "ÀÉÎÕÜÿ÷", "aaaaaaaa"]
    words += [w[:i] + draw.choice("abcÉ") + w[i + draw.randrange(2) :] for w in words for i in [draw.randrange(len(w))]]
    weights = [draw.choice((1, 1, 3, 60, 900)) for _ in words]
    rows = [(i, draw.choice([" ", "1", "\n", "_"]).join(draw.choices(words, weights, k=150))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "b" * 50_000 + " " + "b" * 50_000), rows[0], rows[0]]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA)
    got = spellings.group_spellings(spellings.count_words(table, slips=31)).collect()
    want = plain_groups(rows)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want
    assert len(got) == len(want) and any(form for form, *_ in want.values())


def test_chain_of_forms_and_ties(spark):
    chain = [("aaaaaaaa", 1), ("aaaaaaab", 10), ("aaaaaabb", 100), ("aaaaabbb", 1_000), ("zaaaaaaa", 10), ("éaaaaaaa", 10)]
    got = spellings.group_spellings(spark.createDataFrame(chain, "word string, n long")).collect()
    assert {r.word: (r.form, r.root) for r in got} == {
        "aaaaaaaa": ("aaaaaaab", "aaaaabbb"), "aaaaaaab": ("aaaaaabb", "aaaaabbb"), "aaaaaabb": ("aaaaabbb", "aaaaabbb"),
        "aaaaabbb": (None, "aaaaabbb"), "zaaaaaaa": (None, "zaaaaaaa"), "éaaaaaaa": (None, "éaaaaaaa"),
    }


def test_no_documents(spark):
    assert spellings.group_spellings(spellings.count_words(spark.createDataFrame([], SCHEMA))).count() == 0
