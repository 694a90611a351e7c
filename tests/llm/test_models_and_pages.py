"""Page text, classifiers, decontamination, token totals and the pipeline, on rows made up for the tests."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import decontaminate, page_text, quality, samples, token_rollup, tokens, toxicity

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><div class="cookie-notice">We
use cookies</div><article><header><h1>Head {0}</h1></header><p><b>First&nbsp; &amp; <i>bold</i><br><p>Second
 {0}<script>var t="</p>";</script></p><ul><li>one<li>two</ul><aside>Also read</aside><form>Name</form></article>
<div id=comments><p>Reader says</p></div><footer>Site</footer>"""


def test_article_text_without_its_surroundings():
    assert page_text.main_text(PAGE.format(1)) == "Head 1\nFirst & bold\nSecond 1\none\ntwo"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p>") == ""
    assert page_text.main_text("a < b &lt; c<div>d</div>e") == "a < b < c\nd\ne"


@pytest.mark.parametrize("page", [
    "<article class='post category-social'>{}</article><article>Teaser</article>",
    "<main class='no-sidebar'>{}</main>",
    "<div class='site has-sidebar'><article>{}</article></div>",
    "<form action=/page><nav>Home</nav><article>{}</article></form>",
    "<form action=/page><nav>Home</nav><div>{}</div></form>",
    "<main><article class='post category-social'>{}</article></main>"])
def test_names_and_forms_around_the_article_leave_it(page):
    text = "The clinic opens at eight and closes at noon."
    comments = "<div class=comments><article>Thanks for this.</article></div>"
    got = page_text.main_text(page.format(f"<p>{text}</p>{comments}"))
    assert got.replace("\nTeaser", "") == text


def test_templates_are_removed_per_host(spark):
    body = "<div><div>Call us today</div><p>Text {}</p></div>"
    rows = [(i, f"http://A.example/{i}", body.format(i)) for i in range(6)]
    rows += [(10 + i, "http://b.example/", body.format(7)) for i in range(6)]  # copies of one page prove no template
    rows += [(20, None, None), (None, "x", ""), (21, "http://c.example", body.format(3))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert all(got[i] == f"Text {i}" for i in range(6))
    assert all(got[10 + i] == "Call us today\nText 7" for i in range(6))
    assert got[20] == got[None] == "" and got[21] == "Call us today\nText 3"


def test_boxes_within_articles_are_removed_but_not_copied_articles(spark):
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("alan", "emer", "itis", "opor", "unda")]
    story = [" ".join(np.random.default_rng(i).permutation(words)) for i in range(8)]
    box = "<div class=x1><p>Book a visit</p><p>Call the desk</p></div>"
    page = "<article><p>{}</p>" + box + "<p>{}</p></article>"
    rows = [(i, "http://a.example/", page.format(story[i], f"End {i}")) for i in range(8)]
    rows += [(10 + i, "http://b.example/", page.format(story[0], story[1] + f" {i}")) for i in range(8)]  # near copies
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"{story[i]}\nEnd {i}" for i in range(8))
    assert all(got[10 + i] == f"{story[0]}\nBook a visit\nCall the desk\n{story[1]} {i}" for i in range(8))


@pytest.mark.parametrize("article", ["article", "div"])
def test_recurring_headings_and_items_of_articles_stay(spark, article):
    """Recipes made up for the test share headings, ingredients and steps, and all carry one advert."""
    names = "bread soup cake salad stew pie rice tart".split()
    box = "<div class=x7><p>Cook with us</p><p>Join the course</p></div>"
    page = ("<nav>Home</nav><{0}><h1>Best {1}</h1><h2>Ingredients</h2><ul><li>Salt<li>Fresh {1} base</ul>{2}<h2>Method</h2>"
            "<ol><li>Mix<li>Serve {1}</ol></{0}>")
    rows = [(i, "http://food.example/", page.format(article, name, box)) for i, name in enumerate(names)]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Best {name}\nIngredients\nSalt\nFresh {name} base\nMethod\nMix\nServe {name}" for i, name in enumerate(names)}


def test_marginals_equal_those_of_all_taggings():
    rng = np.random.default_rng(1)
    lengths, transition = np.array([3, 0, 5, 1]), rng.normal(size=(2, 2))
    emission = rng.normal(size=9)
    chances, pairs = toxicity.Chains(lengths).marginals(emission, transition)
    expected, expected_pairs = [], np.zeros((2, 2))
    for part in np.split(emission, np.cumsum(lengths)[:-1]):
        tags = list(itertools.product((0, 1), repeat=len(part)))
        weight = np.array([np.exp(sum(e * t for e, t in zip(part, ts)) + sum(transition[a, b] for a, b in zip(ts, ts[1:])))
                           for ts in tags])
        weight /= weight.sum()
        expected += [sum(w * ts[i] for w, ts in zip(weight, tags)) for i in range(len(part))]
        for w, ts in zip(weight, tags):
            for a, b in zip(ts, ts[1:]):
                expected_pairs[a, b] += w
    assert np.allclose(chances, expected) and np.allclose(pairs, expected_pairs)


def made_up_documents(count, seed):
    """Invented words; toxic documents hold two of a few others, bad ones are shouted."""
    rng = np.random.default_rng(seed)
    words = np.array([a + b + c for a in "bdfgk" for b in "aeiou" for c in ("lan", "mer", "tis", "por")])
    for i in range(count):
        text, toxic, good = rng.choice(words, 40).tolist(), i % 4 == 0, i % 3 != 0
        if toxic:
            text[5], text[20] = rng.choice(["zaxon", "zaxonly", "quorb,"], 2)
        yield i, " ".join(text if good else [w.upper() + "!!" for w in text]), int(toxic), int(good)


def test_toxic_documents_and_their_spans(spark):
    rows = pd.DataFrame(made_up_documents(600, 1), columns=["doc_id", "text", "label", "good"])
    model = toxicity.fit(rows[["text", "label"]])
    held_out = pd.DataFrame(made_up_documents(200, 2), columns=["doc_id", "text", "label", "good"])
    docs = spark.createDataFrame([*held_out[["doc_id", "text"]].itertuples(index=False, name=None), (900, None), (901, " "),
                                  (902, "balan " * 50_000 + "zaxon zaxon")], "doc_id long, text string")
    got = toxicity.score_toxicity(docs, model).toPandas().set_index("doc_id")
    assert ((got["score"][:200] >= 0.5) == (held_out["label"] == 1)).mean() > 0.97
    assert got["score"][900] == got["score"][901] < 0.5 <= got["score"][902]
    assert [text[s["start"]:s["end"]] for s in got["spans"][0] for text in [held_out["text"][0]]] == [
        w for w in held_out["text"][0].split() if w.lower().startswith(("zaxon", "quorb"))]


def test_quality_of_held_out_documents(spark):
    rows = pd.DataFrame(made_up_documents(600, 3), columns=["doc_id", "text", "toxic", "label"])
    model = quality.fit(rows[["text", "label"]])
    held_out = pd.DataFrame(made_up_documents(200, 4), columns=["doc_id", "text", "toxic", "label"])
    docs = spark.createDataFrame([*held_out[["doc_id", "text"]].itertuples(index=False, name=None), (900, None)],
                                 "doc_id long, text string")
    got = quality.score_quality(docs, model).toPandas().set_index("doc_id")["score"]
    assert ((got[:200] >= 0.5) == (held_out["label"] == 1)).mean() > 0.97 and 0 <= got[900] <= 1
    assert {r.doc_id for r in quality.keep_good(docs, model).collect()} == set(got.index[got >= 0.5])
    assert 900 not in {r.doc_id for r in quality.keep_good(docs, model, got[900] + 1e-6).collect()}


@pytest.mark.parametrize("module", [toxicity, quality])
def test_models_without_labels_answer_one_half(spark, module):
    model = module.fit(pd.DataFrame({"text": [], "label": []}))
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    score = module.score_toxicity if module is toxicity else module.score_quality
    assert [r.score for r in score(docs, model).collect()] == [0.5, 0.5]


def test_samples_leave_out_the_held_out_fold(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(50)] + [(None, "x")], "doc_id long, text string")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    held_out = {r[0] for r in docs.where(samples.fold(F.col("doc_id"), 5) == 0).select("text").collect()}
    sample = set(samples.labelled_sample(docs, labels, "toxic", 5, 0)["text"])
    assert held_out and not held_out & sample and len(held_out | sample) >= 50


ITEM = "Which of these four organs makes the hormone that lowers the level of sugar in human blood after a meal?"


def test_leaks_are_found_at_their_place(spark):
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (None, ITEM)], "item_id long, text string")
    near = ITEM.replace("Which", "What").upper()
    far = " ".join(ITEM.split()[::-1])
    texts = ["intro words " + ITEM + " and more", near, far, None, "", ITEM[:40], "x\n" + ITEM.replace(" ", "\n"), "w " * 30_000 + ITEM]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_leaks(docs, items).collect()}
    assert found.keys() == {0, 1, 6, 7}
    assert (found[0].start_word, found[0].words, found[0].item_id) == (2, len(ITEM.split()), 1)
    assert found[7].start_word == 30_000
    assert {r.doc_id for r in decontaminate.drop_leaking(docs, items).collect()} == {2, 3, 4, 5}
    assert decontaminate.drop_leaking(docs, items.limit(0)).count() == len(texts)


def test_items_in_several_blocks_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", 100)
    texts = [(i, " ".join(f"{w}{i}" for w in ITEM.split())) for i in range(6)]
    items = spark.createDataFrame(texts, "item_id long, text string")
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, items).collect()) == [(i, i) for i in range(6)]


@pytest.mark.parametrize("block_characters", [400, 20_000_000])
def test_leaks_equal_those_of_all_windows_however_the_benchmark_is_split(spark, monkeypatch, block_characters):
    """Items made up for the test share a third of their words; documents hold them with some words changed."""
    monkeypatch.setattr(decontaminate, "BLOCK_CHARACTERS", block_characters)
    rng = np.random.default_rng(2)
    words = [a + b + c for a in "bdfglmn" for b in "aeiou" for c in ("tor", "lin", "mus")]
    common = [str(w) for w in rng.choice(words, 12)]
    items = {i: common + [str(w) for w in rng.choice(words, 24)] for i in range(12)}
    docs = {}
    for d in range(60):
        text = list(items[d % 12])
        for at in rng.choice(len(text), d // 20, replace=False):
            text[at] = "changed"
        docs[d] = ["before"] * (d % 7) + text + ["after"] * 9

    def shingles(ws):
        return Counter(zip(*(ws[i:] for i in range(5))))

    used = Counter(s for item in items.values() for s in shingles(item))
    expected = {}
    for (d, text), (i, item) in itertools.product(docs.items(), items.items()):
        own = shingles(item)
        for start in range(len(text) - len(item) + 1):
            window = shingles(text[start:start + len(item)])
            weight = {s: np.log1p(12 / used[s]) if s in own else np.log1p(12) for s in own | window}
            similarity = sum(weight[s] * n for s, n in (own & window).items()) / sum(weight[s] * n for s, n in (own | window).items())
            if similarity >= 0.8:
                expected[d, i] = max(similarity, expected.get((d, i), 0))
    got = decontaminate.find_leaks(
        spark.createDataFrame([(d, " ".join(t)) for d, t in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in got} == {k: round(v, 9) for k, v in expected.items()}
    assert 20 < len(expected) < 60


def test_token_totals_follow_signed_changes(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b", "s", "en"), (2, "a", "s", "en"), (3, None, None, "de")],
                                 "doc_id long, text string, source string, lang string")
    counts, folder = token_rollup.count_tokens(docs, tokens.default_tokenizer(), "v1"), str(tmp_path / "totals")
    token_rollup.commit(counts, folder, "1")
    token_rollup.commit(counts, folder, "1")

    def now():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in token_rollup.totals(spark, folder).collect()}

    assert now() == {("s", "en"): (2, 3), (None, "de"): (1, 0)}
    longer = token_rollup.count_tokens(docs.where("doc_id = 2").withColumn("text", F.lit("a b c d")), tokens.default_tokenizer(), "v1")
    token_rollup.commit(token_rollup.revisions(counts.where("doc_id = 2"), longer), folder, "2")
    token_rollup.commit(token_rollup.deletions(counts.where("doc_id = 3")), folder, "3")
    assert now() == {("s", "en"): (2, 6)}


def test_merged_totals_equal_a_plain_sum_of_the_last_versions(spark, tmp_path):
    rng, folder, batches = np.random.default_rng(6), str(tmp_path / "totals"), {}
    assert token_rollup.totals(spark, folder).count() == 0
    for step in range(12):
        name = f"b{int(rng.integers(0, 8))}"
        rows = [(str(rng.choice(["a", "b"])), None, "v", int(rng.integers(-2, 3)), int(rng.integers(-9, 9))) for _ in range(6)]
        token_rollup.commit(spark.createDataFrame(rows, "source string, lang string, tokenizer string, documents long, tokens long"), folder, name)
        if step < 6 or name not in merged:
            batches[name] = rows
        if step == 5:
            token_rollup.merge(spark, folder)
            merged = set(batches)
    expected = Counter()
    for source, _, _, documents, size in itertools.chain(*batches.values()):
        expected[source, "documents"] += documents
        expected[source, "tokens"] += size
    for _ in range(2):
        got = {(r.source, k): r[k] for r in token_rollup.totals(spark, folder).collect() for k in ("documents", "tokens")}
        assert {k: v for k, v in got.items() if v} == {k: v for k, v in expected.items() if v}
        token_rollup.merge(spark, folder)


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    rows = list(made_up_documents(120, 5))
    good = [i for i, _, _, label in rows if label]
    texts = {i: t for i, t, _, _ in rows}
    texts[good[1]] = texts[good[0]]
    texts[good[2]] += " " + ITEM
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, good, toxic) for i, _, toxic, good in rows], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == set(good) - {good[1], good[2]}


def test_survivors_of_near_duplicates_are_rows(spark):
    a, b, c = (" ".join(np.random.default_rng(i).permutation([f"w{n}" for n in range(60)])) for i in range(3))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c), (5, b), (7, c + " end"), (9, None), (9, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs.withColumnRenamed("row", "lang"), "").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted([(1, a), (2, b), (7, c + " end"), (9, None)], key=str)
