import numpy as np

from shopsight.llm import edit_sketch, languages, page_text, quality, toxicity
from shopsight.llm.common import fold_of, read_table
from shopsight.llm.page_examples import labelled_pages


def held_out(spark, root, run, label):
    """Scores and labels of held-out documents."""
    labels = read_table(spark, root, "labels").where(fold_of("doc_id", 5) == 0).where(f"{label} is not null")
    rows = run(spark, root).join(labels, "doc_id").select("score", "predicted", label).collect()
    return np.array(rows, float).T


def test_classifiers_on_held_out_labels(spark, data_dir):
    root = str(data_dir / "sf0.1")
    score, predicted, label = held_out(spark, root, quality.run_quality_scores, "quality")
    assert (predicted == label).mean() > 0.97 and predicted[label == 1].mean() > 0.99
    score, predicted, label = held_out(spark, root, toxicity.run_toxicity_scores, "toxic")
    assert predicted[label == 0].mean() < 0.02 and predicted[label == 1].mean() > 0.7


def test_scores_of_odd_texts_and_without_labels(spark, texts_of):
    docs = texts_of(spark, [None, "", "word " * 50_000, "a b", "a b"])
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for model in (quality.fit_quality(docs, none), toxicity.fit_toxicity(docs, none)):
        assert [r[0] for r in docs.select(model.scorer(spark)("text")).collect()] == [0.5] * 5


def test_languages_and_mixtures(spark, data_dir, texts_of):
    docs = read_table(spark, str(data_dir / "sf0.01"), "documents")
    model = languages.fit_languages(docs.where(fold_of("doc_id", 4) != 2))
    rows = docs.where(fold_of("doc_id", 4) == 2).where("lang is not null").select(
        "lang", "text", model.predictor(spark)("text").alias("p")).collect()
    assert np.mean([r["lang"] == r["p"]["lang_pred"] for r in rows]) > 0.98
    longest = {r["lang"]: r["text"] for r in sorted(rows, key=lambda r: len(r["text"] or ""))}
    both = longest["en"][:3000] + " " + longest["de"][:1500]
    odd = texts_of(spark, [None, "", "12 !?", both])
    found = [r["p"] for r in odd.select(model.predictor(spark)("text").alias("p")).collect()]
    assert [f["lang_pred"] for f in found] == ["und", "und", "und", "en"] and set(found[3]["languages"]) == {"en", "de"}


def test_page_text(spark):
    model = page_text.train(labelled_pages())
    pages = [None, "", "<p>", """<html><body><nav><ul><li><a href=/>Home</a></li></ul></nav><div class="cookie-notice"><p>We use
        cookies.</p></div><article><h1>A &amp; B</h1><p>First<br>line <b>bold</b>.<p>Second   one.</p><script>var p="</p>";</script>
        </article><aside><p>See also</p></aside><section id="comments"><p>I agree.</p></section><footer>&copy; us</footer>"""]
    assert model.texts(pages) == ["", "", "", "A & B\n\nFirst line bold.\n\nSecond one."]
    parsed = [page_text.parse(s, labelled=True) for s in labelled_pages(100, seed=99)]
    forest = page_text.Forest(parsed)
    labels = np.array([k or 0 for p in parsed for k in p.kept])
    assert ((forest.marginals(model.weights, model.pair)[0] >= 0.5) == labels).mean() > 0.98


def test_messages_equal_enumeration():
    page = page_text.parse("<div><p>a</p><div><p>b</p></div></div>")
    forest, rng = page_text.Forest([page]), np.random.default_rng(0)
    weights, pair, n = rng.standard_normal(page_text.WEIGHTS), rng.standard_normal((2, 2)), len(page.parents)
    own = np.bincount(forest.owner, weights[forest.ids], n)
    states = np.array(np.meshgrid(*[[0, 1]] * n)).reshape(n, -1).T
    odds = states @ own + sum(pair[states[:, p], states[:, k]] for k, p in enumerate(page.parents) if p >= 0)
    chance = np.exp(odds) / np.exp(odds).sum()
    assert np.allclose(forest.marginals(weights, pair)[0], chance @ states)


def test_fingerprints_follow_edits(spark, data_dir, texts_of):
    texts = [r["text"] for r in read_table(spark, str(data_dir / "sf0.01"), "documents").where("length(text) > 800").collect()][:60]
    sketch = edit_sketch.EditSketch()
    plain = sketch.fingerprints(texts)
    assert (plain == np.concatenate([sketch.fingerprints([t]) for t in texts])).all()
    near = edit_sketch.same_share(plain, sketch.fingerprints([t[:300] + "xy" + t[301:] for t in texts]))
    assert np.median(near) > 0.7 and edit_sketch.same_share(plain[:-1], plain[1:]).mean() < 0.1
    docs = texts_of(spark, [texts[0], texts[1], texts[0], texts[1][:-1] + "!", None, ""])
    assert [r["group_id"] for r in edit_sketch.near_groups(docs).orderBy("doc_id").collect()] == [0, 1, 0, 1, 4, 5]


def test_fingerprints_see_all_of_a_long_text():
    letters = np.random.default_rng(5).choice(list("abcdefghijklmnopqrstuvwxyz    "), 1_000_000)  # made up for the test
    text, other, third = "".join(letters[:500_000]), "".join(letters[500_000:]), 500_000 // 3
    changed = [text[:start] + other[:third] + text[start + third:] for start in (0, third, 500_000 - third)]
    prints = edit_sketch.EditSketch().fingerprints([text, *changed])
    near = edit_sketch.same_share(prints[:1], prints[1:])
    assert (near > 0.5).all() and (near < 0.8).all()


def test_edited_copies(spark, texts_of):
    docs = texts_of(spark, ["abcdef", None, "xyézuvw", "q"])
    rows = {r["doc_id"]: r for r in edit_sketch.with_next(docs, rows_in_range=1).where("guest = 0").collect()}
    assert {k: r["next_text"] for k, r in rows.items()} == {3: "xyézuvw", 2: "", 1: "abcdef", 0: "q"}
    found = edit_sketch.edited_fingerprints(docs).collect()
    assert len(found) == 4 and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)
    assert edit_sketch.edited_fingerprints(docs.where("doc_id < 0")).collect() == []
