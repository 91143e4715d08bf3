import random

import numpy as np

from shopsight.llm import groups, shingle_join, vectors


def test_shingle_join_equals_brute_force(spark, texts_of):
    rng = random.Random(4)
    texts = [None, "", "  ", "one two", "One  two", "one two three"]
    for _ in range(25):
        words = [str(rng.randrange(500)) for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(rng.randint(1, 5)):
            texts.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = "x"
    texts.append("long " * 30_000)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").lower().split()) else None for t in texts]
    links = {(a, b) for a, s in enumerate(sets) for b, t in enumerate(sets)
             if a != b and s and t and len(s & t) >= 0.8 * len(s | t)}
    least = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            least[a] = min(least[a], least[b])
    want = {k: (least[k], sum(a == k for a, _ in links)) for k in range(len(texts))}
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in shingle_join.join_similar(texts_of(spark, texts)).collect()}
    assert got == want
    kept = shingle_join.without_copies(texts_of(spark, texts))
    assert {r["doc_id"] for r in kept.collect()} == {k for k, v in enumerate(least) if k == v} and "label" in kept.columns


def test_one_row_stays_of_repeated_ids_and_rows(spark):
    a, b = " ".join(map(str, range(60))), " ".join(map(str, range(100, 160)))
    rows = [(7, a, 1), (7, b, 1), (3, b, 1), (5, a + " x", 1), (8, "same row", 1), (8, "same row", 1), (None, "same row", 2),
            (None, "no id", 1), (None, "no id", 1), (9, a + " y", 1), (1, None, 1), (1, None, 1), (2, "", 1)]
    kept = shingle_join.without_copies(spark.createDataFrame(rows, "doc_id long, text string, version int"))
    assert kept.columns == ["doc_id", "text", "version"]
    want = [(3, b), (5, a + " x"), (8, "same row"), (None, "no id"), (1, None), (1, None), (2, "")]
    assert sorted(map(str, (tuple(r)[:2] for r in kept.collect()))) == sorted(map(str, want))


def test_large_group_with_repeated_rows_and_missing_ids(spark):
    rng = random.Random(6)
    words = [str(k) for k in range(60)]
    texts = []
    for k in range(1100):
        own = list(words)
        own[rng.choice([0, 0, 30, 59, 59])] = f"x{k}"
        texts.append(" ".join(own))
    rows = [(None if k % 7 == 0 else k, t, k, k) for k, t in enumerate(texts)]
    rows += rows[:40] + [(None, "unlike " * 9, 0, 0), (None, "unlike " * 9, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id int, _version int")
    grams = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in (r[1].split() for r in rows)]
    at = {g: n for n, g in enumerate(set().union(*grams))}
    member = np.zeros((len(rows), len(at)), np.float32)
    for row, own in zip(member, grams, strict=True):
        row[[at[g] for g in own]] = 1
    common, size = member @ member.T, member.sum(axis=1)
    links = (common >= 0.8 * (size[:, None] + size - common) - 1e-4).sum(axis=1) - 1
    got = shingle_join.join_similar(docs).collect()
    want = [(r[0], None if r[1].startswith("unlike") else 1, int(n)) for r, n in zip(rows, links, strict=True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    kept = shingle_join.without_copies(docs)
    assert sorted((r["doc_id"] or 0, r["_id"]) for r in kept.collect()) == [(0, 0), (1, 1)] and kept.columns == docs.columns


def test_joins_of_empty_tables(spark, texts_of):
    assert shingle_join.join_similar(texts_of(spark, []).where("doc_id < 0")).collect() == []
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.link_vectors(none).collect() == []


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(1000, None, 1), (1001, [0.0] * 8, 1), (1002, [float("nan")] * 8, 1), (1003, [None] * 8, 1),
            (1004, [float("inf")] * 8, 1), (1005, [1.0] * 8, None), (1006, [], 1), (1007, [1.0] * 7, 1)]
    for k in range(160):
        base = np.random.default_rng(k // 4).standard_normal(8)
        rows.append((k, (base + rng.standard_normal(8) * 0.15).tolist() if k % 5 else base.tolist(), k % 2 if k > 80 else 3))
    got = {r["vec_id"]: tuple(r)[1:] for r in vectors.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 1000}
    links = {(a, b) for a, (u, x) in good.items() for b, (v, y) in good.items() if a != b and x == y and u @ v >= 0.93}
    least = {i: i for i, _, _ in rows}
    for _ in range(10):
        for a, b in links:
            least[a] = min(least[a], least[b])
    assert got == {i: (sum(a == i for a, _ in links), least[i], least[i] == i) for i in least}


def test_groups_in_rounds_equal_groups_in_one_task(spark, monkeypatch):
    rng = random.Random(2)
    edges = [(k, k + 1) for k in range(100)] + [(500 + rng.randrange(80), 500 + rng.randrange(80)) for _ in range(60)]
    links = spark.createDataFrame(edges, "a long, b long")
    def parts():
        found = {}
        for r in groups.components(links).collect():
            found.setdefault(r["root"], set()).add(r["node"])
        return sorted(map(sorted, found.values()))
    at_once = parts()
    monkeypatch.setattr(groups, "FEW", 10)
    assert parts() == at_once and list(range(101)) in at_once
