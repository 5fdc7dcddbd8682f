"""Vector, address and conversation operators against brute-force versions on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from priorsight.llm import neighbours, preferences, urlfilter, vectordedup
from priorsight.llm.components import connected_components

VECTORS = "vec_id long, embedding array<double>, label int, rank int"


def vectors(spark):
    """Random vectors with copies, near copies and rows that must link with nothing."""
    draw = np.random.default_rng(5)
    points = draw.normal(size=(300, 8))
    points[100:160] = points[:60] + draw.normal(size=(60, 8)) * 0.12
    points[160:190] = points[0]
    rows = [(i, p.tolist(), int(i % 3 if i < 100 else (i - 100) % 3), 0) for i, p in enumerate(points)]
    rows += [(300, None, 1, 0), (301, [0.0] * 8, 1, 0), (302, [float("nan")] * 8, 1, 0), (303, [None] * 8, 1, 0)]
    return rows + [(304, rows[0][1], None, 0), (305, [1.0, 2.0], 1, 0)]


def plain(rows):
    return {i: np.array(v) for i, v, _, _ in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}


@pytest.mark.parametrize("cell", [1_000, 20])
def test_vector_links_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(vectordedup, "CELL_VECTORS", cell)
    monkeypatch.setattr(vectordedup, "BLOCK_VECTORS", 16)
    rows = vectors(spark)
    points, label = plain(rows), {r[0]: r[2] for r in rows}
    near = lambda a, b: len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98
    links = {i: {j for j in points if j != i and label[i] == label[j] is not None and near(points[i], points[j])} for i in points}
    group = {r[0]: r[0] for r in rows}
    for _ in rows:
        for i, others in links.items():
            for j in others:
                group[i] = group[j] = min(group[i], group[j])
    got = vectordedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {
        i: (len(links.get(i, ())), g, g == i) for i, g in group.items()
    }


def test_a_vector_is_sent_once_while_its_label_fits_a_block(spark, monkeypatch):
    monkeypatch.setattr(vectordedup, "CELL_VECTORS", 20)
    sent, link = spark.sparkContext.accumulator(0), vectordedup._link

    def counting(*settings):
        compare = link(*settings)

        def count(rows):
            sent.add(len(rows))
            return compare(rows)

        return count

    monkeypatch.setattr(vectordedup, "_link", counting)
    rows = vectors(spark)
    vectordedup.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    label = {r[0]: r[2] for r in rows}
    assert sent.value == len({(label[i], tuple(p)) for i, p in plain(rows).items() if label[i] is not None})


def test_nearest_vectors_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VECTORS", 90)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 10)
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 8)
    rows = vectors(spark)
    points = plain(rows)
    want = []
    for i in (i for i in points if i % 20 == 0 or i == 305):
        others = [(-float((points[i] * p).sum()), j) for j, p in points.items() if j != i and len(p) == len(points[i])]
        want += [(i, n + 1, j) for n, (_, j) in enumerate(sorted(others)[:20])]
    asks = (F.col("vec_id") % 20 == 0) | (F.col("vec_id") == 305)
    got = neighbours.nearest(spark.createDataFrame(rows, VECTORS), asks).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == sorted(want)
    loose = neighbours.nearest(spark.createDataFrame(rows, VECTORS), asks, factor=1.5).collect()
    assert len({(r.query_id, r.vec_id) for r in loose} & {(q, v) for q, _, v in want}) >= 0.9 * len(want)


def test_components_of_long_paths_and_stars(spark):
    links = [(i + 1, i) for i in range(50)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    got = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 130)}
    assert len(got) == 81


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vectordedup.near_duplicate_vectors(none).count() == neighbours.nearest(none, F.lit(True)).count() == 0


def test_url_rules_and_terms(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    cases = {  # made-up addresses
        "http://WWW.Example.com/en/1?q=casino": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "https://x.net/es/": ("x.net", "/es/", "net/es/", "block"),
        "https://x.com": ("x.com", "", None, "allow"),
        "https://free.org/casinos": ("free.org", "/casinos", None, "allow"),
        "https://free-free.org/": ("free-free.org", "/", None, "allow"),
        "https://free.org/bets": ("free.org", "/bets", None, "block"),
        "https://CASINO.org#a/b": ("casino.org", "", None, "block"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string").withColumn("rule", F.lit(0))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urlfilter.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))


def test_preference_rows(spark):
    # Turns made up for the test.
    schema = "pair_id long, turn long, role string, text string, prompt int"
    good = [(1, 0, "user", "hi", 0), (1, 1, "assistant", "yes", 0), (1, 2, "user", None, 0), (1, 3, "assistant", "good", 0)]
    bad = [(1, 1, "assistant", "yes", 0), (1, 0, "user", "hi", 0), (1, 2, "user", "", 0), (1, 3, "assistant", "bad", 0)]
    same = [(2, 0, "user", "only", 0)]
    frames = [spark.createDataFrame(rows, schema) for rows in (good + same + [(3, 0, "user", "alone", 0)], bad + same)]
    got = {r.pair_id: r for r in preferences.preference_rows(*frames).collect()}
    assert set(got) == {1, 2}
    assert got[1].shared_turns == 3 and got[1].prompt.count("<|end|>") == 3
    assert [(s.text, s.trained) for s in got[1].chosen] == [("<|assistant|>\n", False), ("good<|end|>\n", True)]
    assert got[1].rejected_text == "<|assistant|>\nbad<|end|>\n" == "".join(s.text for s in got[1].rejected)
    assert (got[2].shared_turns, got[2].chosen, got[2].rejected_text) == (1, [], "")
    plan = preferences.preference_rows(*frames)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
