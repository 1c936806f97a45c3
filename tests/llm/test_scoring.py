"""Held-out accuracy of the classifiers, the quality ledger against brute force, mixing and page text."""

import os
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from fleetlens.llm import boosted_trees, html_text, mixing, quality_rules, toxicity


def accuracy(scored, root, label):
    found = scored.toPandas().merge(duckdb.sql(f"SELECT * FROM '{root}/labels.parquet'").df(), on="doc_id")
    found = found[found["held_out"]]
    return (found["predicted"] == found[label]).mean()


def test_quality_classifier_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    assert accuracy(boosted_trees.quality_scores_from(spark, root), root, "quality") > 0.97


def test_toxicity_on_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    assert accuracy(toxicity.toxicity_scores_from(spark, root), root, "toxic") > 0.95


def test_network_gradients_match_differences():
    net, texts_ = toxicity.Network(1), pa.array(["aa bb cc dd ee", "ff gg", "hh aa zz kk"])
    words = toxicity.texts.split_words(texts_)
    start, length, _ = toxicity.windows(words.first)
    codes = np.append(words.array().dictionary_encode().indices.to_numpy(), 10)
    at, filled = toxicity.layout(codes, start, length)
    vectors = np.random.default_rng(2).normal(0, 1, (11, toxicity.WIDTH)).astype(np.float32)
    logits, memory = net.forward(vectors, at, filled)
    grads, _ = net.gradients(vectors, at, filled, np.ones(3, np.float32), memory)
    for name, grad in grads.items():
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        sums = []
        for step in (1e-2, -2e-2):
            net.w[name][place] += step
            sums.append(float(net.forward(vectors, at, filled)[0].sum(dtype=np.float64)))
        net.w[name][place] += 1e-2
        assert (sums[0] - sums[1]) / 2e-2 == pytest.approx(float(grad[place]), rel=0.05, abs=1e-3)


def test_toxic_word_late_in_a_text_without_spaces():
    # Words of random characters; the one that marks toxic texts is made up, too.
    draw = np.random.default_rng(4)
    vocabulary = ["".join(map(chr, draw.integers(0x4E00, 0x5E00, n))) for n in draw.integers(1, 4, 60)]

    def text(toxic):
        words = list(draw.choice(vocabulary, 120))
        return "".join([*words[:80], "龍龜龘" * toxic, *words[80:]])

    labels = np.arange(300) % 2
    network = toxicity.fit(pa.array([text(x) for x in labels]), labels)
    found = network.score(pa.array([text(x) for x in labels])) >= 0.5
    assert (found == labels).mean() > 0.95


def test_threshold_is_set_by_whole_texts(spark):
    # Made-up words.  Long clean texts hold the telling word once, mostly outside the stretch that is learned from.
    draw = np.random.default_rng(6)

    def text(toxic):
        words = draw.choice(["lorem", "ipsum", "dolor", "amet", "elit"], 40 if toxic else 6000)
        words[draw.integers(len(words))] = "grobb"
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    network = toxicity.train(docs.drop("toxic"), docs.drop("text"), "toxic")
    assert toxicity.score(docs, network).where("toxic = 0 and score >= 0.5").count() < 15


def test_long_words_are_cut_without_losing_an_ngram():
    long = "".join(map(chr, range(0x4E00, 0x4E40)))
    coded = toxicity.code_words(pa.array(["a b", f"c {long} d", None, "one-two,three\u00a0four\u3000five--six " + "-" * 30, "e"]))
    words = [x.as_py() for x in coded.dictionary.take(pa.array(coded.codes[:-1]))]
    by_text = [words[a:b] for a, b in zip(coded.first, coded.first[1:])]
    assert by_text[0] == [b"a", b"b"] and by_text[2] == [] and by_text[4] == [b"e"]
    assert by_text[3] == [b"one", b"two", b"three", b"four", b"five", b"six"]
    assert by_text[1][0] == b"c" and by_text[1][-1] == b"d" and max(map(len, words)) <= toxicity.LONGEST
    raw, grams = long.encode(), {p[i: i + 4] for p in by_text[1] for i in range(len(p) - 3)}
    assert {raw[i: i + 4] for i in range(len(raw) - 3)} == grams


def test_classifiers_take_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(14)] + [(None, 1), (2, None)], "doc_id long, mark int")
    forest = boosted_trees.train(odd_docs, labels, "mark")
    network = toxicity.train(odd_docs, labels, "mark")
    for scored in (boosted_trees.score(odd_docs, forest), toxicity.score(odd_docs, network)):
        assert scored.columns == odd_docs.columns and scored.where("score between 0 and 1").count() == odd_docs.count()
    nothing = labels.where("false")
    assert boosted_trees.score(odd_docs, boosted_trees.train(odd_docs, nothing, "mark")).where("score >= 0").count()
    assert toxicity.score(no_docs, toxicity.train(no_docs, nothing, "mark")).count() == 0
    assert toxicity.drop_toxic(odd_docs, nothing.withColumnRenamed("mark", "toxic")).columns == odd_docs.columns


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    inside = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_ledger_measures_like_brute_force(spark, data_dir, odd_docs, odd_rows, no_docs):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(map(tuple, quality_rules.ledger(odd_docs).select(*columns).collect())) == \
        sorted(measures(r[1]) for r in odd_rows)
    docs = spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet"))
    got = {r[0]: tuple(r[1:]) for r in quality_rules.ledger(docs).select("doc.doc_id", *columns).collect()}
    assert got == {r.doc_id: measures(r.text) for r in docs.collect()}
    assert quality_rules.ledger(no_docs).count() == 0


def test_repeats_in_a_huge_document(spark):
    # The hashes of these two windows differ in their last 20 bits only.
    one, other = "46071 x y", "3016040 x y"
    text = f"{one} a {other} b {one} c " + "word " * 600_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert quality_rules.ledger(docs).first().n_repeat_words == measures(text)[-1]


def test_ablation_counts_what_each_rule_removes(odd_docs):
    rows = quality_rules.ledger(odd_docs).cache()
    got = {r.rule: (r.failed, r.failed_alone) for r in quality_rules.ablation(rows, "2").collect()}
    failed = [[bool(r.failed >> i & 1) for i in range(len(quality_rules.RULES))] for r in rows.collect()]
    for i, rule in enumerate(quality_rules.RULES):
        assert got[rule] == (sum(f[i] for f in failed), sum(f[i] and sum(f) == 1 for f in failed))


def test_mix_fills_the_targets(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = mixing.mixture_from(spark, root).toPandas()
    source = duckdb.sql(f"SELECT doc_id, source FROM '{root}/documents.parquet'").df()
    by = got.merge(source, on="doc_id").groupby("source", dropna=False)
    sizes, targets = by["size"].sum(), by["target"].first()
    assert targets.sum() == pytest.approx(1.5 * sizes.sum()) and (targets <= 2 * sizes + 1e-6).all()
    level = [t / w for t, w, s in zip(targets.sort_index(), [5, 2, 1] * 99, sizes.sort_index()) if t < 2 * s - 1e-6]
    assert max(level) == pytest.approx(min(level))
    assert ((by["taken"].sum() / targets - 1).abs() < 0.03).all()
    assert (got["taken"] <= 2 * got["size"]).all()
    assert got.sort_values("doc_id")["taken"].tolist() == \
        mixing.mixture_from(spark, root).toPandas().sort_values("doc_id")["taken"].tolist()


def test_mixing_odd_rows(odd_docs, no_docs):
    rows = mixing.copies(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.copies <= 2 for r in rows if r["size"])
    assert mixing.mix(odd_docs).columns == odd_docs.columns
    assert mixing.copies(no_docs).count() == 0 and mixing.copies(odd_docs.where("text = ''")).count() == 1


PAGE = """<html><head><title>T</title><script>var t = "</p>";</script></head><body><div id="cookie-notice">We use cookies, a
lot of them, on every page of this site.</div><header>Site name and motto</header><nav><a href="/">Home</a></nav>
<div class="content"><h1>Heading</h1><p>First  paragraph &amp; more<b>over</b>, of some length.</p><p>Short.</p><p>The last
paragraph is a little longer than the others.<p>End.</div><aside>Other stories</aside><form>Name <input></form>
<div class="comments"><p>A reader's long comment that isn't part of the article at all.</p></div><footer>&copy; us</footer>"""


def test_page_text_without_its_surroundings(spark):
    want = ("Heading First paragraph & moreover, of some length. Short. The last paragraph is a little longer than the "
            "others. End.")
    assert html_text.main_text(PAGE) == want
    assert html_text.main_text(f"<article>{PAGE[PAGE.index('<h1>'):PAGE.index('</div><aside>')]}</article><p>{'x ' * 900}") == want
    for page in (None, "", "<nav>a</nav>", "<p", "<!-- never closed", "<div class='", "<" * 5000, "<a " + "\"'" * 3000):
        assert isinstance(html_text.main_text(page), str)
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, None)], "page_id long, html string, text string")
    assert [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [want, ""]


def test_page_text_keeps_all_sections_beside_a_long_paragraph():
    parts = ["long " * 2400, "Short.", *(f"{i} " + "text " * 100 for i in range(3)), "A.", "B.", "C.", "D.", "last " * 100, "End."]
    want = " ".join(" ".join(parts).split())
    for holder in ("div", "section"):
        blocks = "".join(f"<{holder}><p>{part}</p></{holder}>" for part in parts)
        for name in ("article", "div"):
            assert html_text.main_text(f"<nav>Home</nav><{name}>{blocks}</{name}><div><p>Top</p><p>Us</p></div>") == want


def test_page_text_beside_short_or_side_articles():
    text = "".join(f"<p>{i} {'text ' * 60}</p>" for i in range(4))
    want = " ".join(re.sub("<.*?>", " ", text).split())
    for name in ("teaser", "related", "post-card related-posts"):
        side = f'<article class="{name}"><h2>Another story</h2><p>How it begins.</p></article>'
        for main in (f"<div>{text}</div>", f"<article>{text}</article>", f"<div>{text}{side}</div>"):
            assert html_text.main_text(f"<body>{side}{main}{side}</body>") == want
    short = "<article><h2>News</h2><p>In brief.</p></article>"
    assert html_text.main_text(f"<body>{short}<div>{text}</div></body>") == f"News In brief. {want}"
    assert html_text.main_text(f"<body>{short}<div><p>{'text ' * 900}</p></div></body>").count("text") == 900
    assert html_text.main_text(f'<body><article class="post comments-open">{text}</article><div>Us</div></body>') == want


def test_page_text_in_wrappers_named_like_side_parts():
    text = "".join(f"<p>{i} {'text ' * 60}</p>" for i in range(4))
    want = " ".join(re.sub("<.*?>", " ", text).split())
    around = ("<header>Site</header><ul class='menu'><li>Home<li>News</ul>", "<div id='comments'><p>" + "Me too. " * 400
              + "</p></div><footer>Us</footer>")
    for main in (text, f"<article>{text}</article>"):
        for name in ("content no-sidebar", "page with-sidebar", "has-share-links", "widget-area", "main-search"):
            assert html_text.main_text(f"<body>{around[0]}<div class='{name}'>{main}</div>{around[1]}</body>") == want
        assert html_text.main_text(f"<body><form id='aspnetForm'>{around[0]}<div>{main}</div>{around[1]}</form></body>") == want
        for name in ("nav", "aside"):
            assert want in html_text.main_text(f"<body><{name}><a>Home</a><div>{main}</div>{around[1]}</body>")
    # Nothing but side parts: there is no main text.
    for name in ("cookie-notice", "newsletter", "comments"):
        assert html_text.main_text(f"<nav>Home</nav><div class='{name}'>{text}</div>") == ""
    assert html_text.main_text(f"<aside><p>{'Other story. ' * 40}</p></aside><article>{text[:400]}</article>").startswith("0 text")


def test_documents_are_drawn_by_their_odds(spark):
    """Of two kinds of documents, one with nine times the odds; the sizes differ so that their order matters."""
    docs = spark.range(12_000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), (F.col("id") % 2).alias("kind"),
        F.repeat(F.lit("w "), (1 + F.col("id") % 7).cast("int")).alias("text"))
    got = mixing.copies(docs, weights=[1], share=0.5, odds=F.when(F.col("kind") == 1, 9.0).otherwise(1.0)) \
        .groupBy("doc.kind").agg(F.avg("copies").alias("share"), F.sum(F.col("copies") * F.col("size")).alias("taken"),
                                 F.max("copies").alias("most"), F.first("target").alias("target")).collect()
    share = {r.kind: r.share for r in got}
    odds = share[1] / (1 - share[1]) / (share[0] / (1 - share[0]))
    assert 7 < odds < 11.5 and max(r.most for r in got) == 1
    assert abs(sum(r.taken for r in got) - got[0].target) <= 7


def test_source_figures_move_no_texts(odd_docs):
    """The join of documents with their source's figures broadcasts the figures."""
    plan = mixing.copies(odd_docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
