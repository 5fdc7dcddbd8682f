"""Document operators against brute-force versions on small made-up texts."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest

from priorsight.llm import minhash, mixing, pieces, quality, sharding, suffixes
from priorsight.llm.queries import piece_model

SCHEMA = "doc_id long, text string, source string, mark int, count int"


def table(spark, rows):
    """Documents with two extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, s, 1, 2) for i, t, s in rows], SCHEMA)


def made_up_texts(seed=3):
    """Random words with exact copies, near copies, shared passages, a long run and odd rows."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 7))) for _ in range(900)]
    say = lambda n: " ".join(draw.choices(words, k=n))
    passage, texts = say(60), [None, "", " \t\n", "one two", "ONE  two", "x" * 900, "ab " * 400]
    for _ in range(25):
        text = say(draw.randint(20, 90))
        texts += [text, f"{say(9)} {passage} {say(12)}"]
        near = text.split(" ")
        near[draw.randrange(len(near))] = "changed"
        texts += [" ".join(near), text] if draw.random() < 0.6 else []
    return [(i, t, draw.choice(["a", "b", "é", None])) for i, t in enumerate(texts)]


def test_multikey_quicksort_and_blind_tries_sort_like_bytes():
    draw = random.Random(1)
    texts = [bytes(draw.choices(b"\0ab", k=draw.randint(0, 40))) for _ in range(400)]
    texts += [b"a" * 30 + t for t in texts] + [b"", b"a" * 30]
    assert [texts[i] for i in suffixes.deep_shallow_order(texts)] == sorted(texts)


@pytest.mark.parametrize("crowded", [2, suffixes.CROWDED])
def test_removed_bytes_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffixes, "CROWDED", crowded)
    rows = made_up_texts()
    data = {i: (t or "").encode() for i, t, _ in rows}
    seen = {}
    for text in data.values():
        for p in range(len(text) - 199):
            seen[text[p : p + 200]] = seen.get(text[p : p + 200], 0) + 1
    got = {r.doc_id: r for r in suffixes.remove_repeated_strings(table(spark, rows)).collect()}
    assert len(got) == len(rows)
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - 199):
            if seen[text[p : p + 200]] > 1:
                gone[p : p + 200] = True
        kept = bytes(b for b, g in zip(text, gone, strict=False) if not g)
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(text), int(gone.sum()), runs), i
        assert got[i].kept_sha256 == hashlib.sha256(kept).hexdigest()
    cut = {r.doc_id: r for r in suffixes.without_repeated_strings(table(spark, rows)).collect()}
    assert {i: r.text for i, r in cut.items()} == {i: r.kept_text for i, r in got.items()}
    assert cut[3].mark == 1


def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_MEMBERS", 3)
    rows = made_up_texts()
    base = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    for k in range(0, 26, 2):  # a chain: neighbours are similar, its ends are not
        rows.append((len(rows), " ".join(base[k // 2 :] + [f"w{j}" for j in range(k // 2)]), "a"))
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = minhash.near_duplicates(table(spark, rows), width=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_repeated_rows_and_empty_tables(spark):
    twice = table(spark, [(1, "w " * 300, "a"), (1, "w " * 300, "a"), (1, "other words here now", None)])
    assert [r.component_id for r in minhash.near_duplicates(twice).collect()] == [1, 1, 1]
    assert sum(r.n_removed for r in suffixes.remove_repeated_strings(twice).collect()) == 1200
    none = table(spark, [])
    assert minhash.near_duplicates(none).count() == suffixes.remove_repeated_strings(none).count() == 0
    assert mixing.plan_mix(none).count() == mixing.mixed_documents(none).count() == 0
    assert sharding.shard_documents(none, 4).count() == quality.judge_quality(none).count() == 0
    assert pieces.encode_documents(none, piece_model()).count() == 0


def test_mix_meets_its_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RUN", 7)
    rows = made_up_texts()
    plan = mixing.plan_mix(table(spark, rows)).collect()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in rows}
    names = sorted({s for _, _, s in rows if s}) + [None]
    own = {s: sum(size[i] for i, _, o in rows if o == s) for s in names}
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    target, left = {}, set(names)
    while True:
        unit = (1.5 * sum(own.values()) - sum(target.values())) / sum(weight[s] for s in left)
        above = {s for s in left if weight[s] * unit > 2 * own[s]}
        if not above:
            break
        target |= {s: 2.0 * own[s] for s in above}
        left -= above
    target |= {s: weight[s] * unit for s in left}
    source = {i: s for i, _, s in rows}
    taken = dict.fromkeys(names, 0)
    for r in plan:
        assert r["size"] == size[r.doc_id] and r.source_size == own[source[r.doc_id]]
        assert r.target == pytest.approx(target[source[r.doc_id]])
        assert 0 <= r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions)
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in names)
    assert sorted(mixing.plan_mix(table(spark, rows)).collect()) == sorted(plan)
    mixed = mixing.mixed_documents(table(spark, rows)).collect()
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed) == sum(r.taken for r in plan)


def test_shards_are_balanced_and_keep_equal_texts_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_RUN", 2)
    rows = made_up_texts()
    got = sharding.shard_documents(table(spark, rows), 5).collect()
    text = {i: t for i, t, _ in rows}
    shards = {}
    for r in got:
        assert r["size"] == len((text[r.doc_id] or "").encode()) + 16
        assert r.text_crc32 == (None if text[r.doc_id] is None else zlib.crc32(text[r.doc_id].encode()))
        shards.setdefault(r.shard, []).append(r)
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in shards.values())
    assert all(len({r.shard for r in got if text[r.doc_id] == t}) == 1 for t in text.values())
    loads = [sum(r["size"] for r in rs) for rs in shards.values()]
    assert len(loads) == 5 and max(loads) - min(loads) < 200


def test_quality_agrees_with_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality.judge_quality(spark.read.parquet(f"{folder}/documents.parquet"))
    both = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.kept == (r.quality == 1) for r in both]) > 0.97


def test_quality_keeps_empty_texts_and_other_alphabets(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    prose = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    # Made-up texts; the Cyrillic one says that an old house stands by the river.
    cyrillic = "Старый дом стоит у реки, и каждое утро над водой поднимается туман. " * 3 + "Потом светит солнце."
    odd = [(-1, None, "x"), (-2, "", "x"), (-3, cyrillic, "x"), (-4, "$$$ ### !!! BUY BUY BUY NOW NOW !!!\n" * 30, "x")]
    judged = quality.judge_quality(prose.unionByName(spark.createDataFrame(odd, "doc_id long, text string, source string")))
    assert {r.doc_id: r.kept for r in judged.where("doc_id < 0").collect()} == {-1: True, -2: True, -3: True, -4: False}


def test_pieces_are_the_best_split_and_decode_exactly(spark):
    rows = [*made_up_texts(), (900, "▁ mark  and\n\n lines \U0001f600 中 ", None), (901, "antidisestablishmentarianism  the the", None)]
    model = piece_model()
    got = pieces.decode_documents(pieces.encode_documents(table(spark, rows), model), model).collect()
    assert {r.doc_id: r.decoded for r in got} == {i: t for i, t, _ in rows}

    vocabulary = pieces.Vocabulary(model)
    score = {i: s for s, i in vocabulary.pieces.values()}

    def best(word):
        """Largest score over all splits, tried out one by one."""
        if not word:
            return 0.0
        ends = range(1, len(word) + 1)
        return max(vocabulary.pieces[word[:e]][0] + best(word[e:]) if word[:e] in vocabulary.pieces else -math.inf for e in ends)

    for word, ids in vocabulary.solve(sorted([" there", " therein", " the", " thesis", " unheard", " lines", " lined"])):
        assert sum(score[i] for i in ids) == pytest.approx(best(word))
