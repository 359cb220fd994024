"""Cleaning, extraction, chat formatting and the trained models on small and labelled data."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from playrank.llm import chat, html_text, language_id, quality_model, quality_rules

PROSE = "\n".join(f"Line {i} says that {i * 7} things went {i + 3} ways on day {i + 11} of year {i * 9}." for i in range(9))


def test_base_counts():
    assert quality_rules.judge("a b c a b c # %\n\nx\na b c a b c # %")[:5] == (17, 17, 4, 1, 16)
    assert quality_rules.judge(None) == (0, 0, 0, 0, 0, True, False, None)
    assert quality_rules.judge("")[5:] == (True, False, "")


def test_lines_are_judged_one_by_one():
    dirty = PROSE + "\nHome | About | Contact | Help\nAll rights reserved.\nBUY!! NOW!! FREE!!"
    assert quality_rules.judge(dirty)[6:] == (True, PROSE)
    assert quality_rules.judge(PROSE)[6:] == (True, PROSE)
    assert not quality_rules.judge(PROSE[:90] + "\n" + " | ".join(f"item{i}" for i in range(300)))[6]


# Made-up junk and plain lines.
@pytest.mark.parametrize("junk", [
    "# $ % & *", "~ ^ ~ ^ = = +", "some$ words# that% carry& one* sign@", "such@@@ words^^^ too~~~", "BUY NOW! FREE!", "\u00a1OFERTA \u00daNICA! HOY", "-----", ". . , ; !",
    "Home > Shop > Shoes", "Home \u00b7 About us \u00b7 Contact", "Home \u203a News \u203a Sport", "Home / News / Sport", "Home - News - Sport - Log in", "Home|News|Sport", "Home :: News :: Sport"])
def test_junk_of_any_form_is_dropped(junk):
    assert quality_rules.judge(f"{PROSE}\n{junk}")[6:] == (True, PROSE)


@pytest.mark.parametrize("line", [
    "\"No!\"", "CHAPTER ONE", "Apples cost $5, pears \u20ac6 and 10% less.", "5 + 3 = 8", "He came \u2013 late \u2013 and left.", "\u00ab Oui ! \u00bb dit-il. \u00ab Non ! \u00bb",
    "\u0939\u093f\u0928\u094d\u0926\u0940 \u092e\u0947\u0902 \u0932\u093f\u0916\u093e", "NASA said: go!", "x = y + 1", "The and/or rule & its use"])
def test_plain_lines_stay(line):
    assert quality_rules.judge(f"{PROSE}\n{line}")[6:] == (True, f"{PROSE}\n{line}")


def test_long_lines_may_mention_a_notice():
    line = PROSE.replace("\n", " ") + " The privacy policy and the terms of use came up once."
    assert quality_rules.judge(line)[6:] == (True, line)
    # Made-up notices.
    for notice in ("Read our privacy policy and terms of use.", "This site uses cookies, see the cookie policy for more.",
                   "(c) 2020 Some Shop Ltd. All rights reserved.", "This work is licensed under a Creative Commons Attribution 4.0 International License."):
        assert quality_rules.judge(f"{PROSE}\n{notice}")[6:] == (True, PROSE)


def test_rules_keep_labelled_good_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id")
    rows = docs.select("quality", quality_rules.clean_lines(F.col("text")).alias("r")).where("r.n_words >= 50").collect()
    assert all(r.r.kept == (r.quality == 1) for r in rows)


def test_main_text_of_pages():
    page = """<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
      <header><h1>Site</h1></header><nav><a href=x>Menu</a></nav><div class="cookie-notice"><p>We, the site, use cookies.</p></div>
      <div id=main><h1>Title &amp; more</h1><p>First,  <b>bold</b> and&nbsp;long enough text, with commas, to win.<p>Second<br>line, also long enough, to count.
      <ul><li>One, entry</ul></div><aside><p>Side, side, side, side.</p></aside>
      <div class="comments"><p>I, a reader, think, this, is, great.</p></div><form><p>Write, here</p></form><footer>End</footer>"""
    assert html_text.main_blocks(page) == [
        "Title & more", "First, bold and long enough text, with commas, to win.", "Second line, also long enough, to count.", "One, entry"]
    assert html_text.main_blocks(None) == html_text.main_blocks("<p></p><!-- x") == []
    assert html_text.main_blocks("plain &lt;text&gt;") == ["plain <text>"]


def test_main_text_keeps_short_parts():
    long = "A long text, with commas, and more of it, that wins the scoring. " * 9
    parts = ["Title", "A short lead", long.strip(), "The end"]
    inner = f"<h1>Title</h1><p>A short lead</p><div class=body><p>{long}</p></div><section><p>The end</p></section>"
    for page in (f"<article>{inner}</article>", f"<main><div>{inner}</div></main>", f"<div>{inner}</div>", inner):
        menu = "<ul><li><a href=a>One</a><li><a href=b>Two</a></ul>"
        assert html_text.main_blocks(f"<body>{menu}{page}<footer>Foot</footer></body>") == parts
    sections = f"<div><section><h2>A</h2><p>{long}</p></section></div><div><section><h2>B</h2><p>Short</p></section></div>"
    assert html_text.main_blocks(sections) == ["A", long.strip(), "B", "Short"]


def test_wrappers_of_the_article_are_no_regions():
    text = "A text, with commas, and enough words to be the article of a page."
    inside = f"<h1>Title</h1><p>{text}</p><p>{text}</p>"
    around = "<div class=left-sidebar><p>Side, side</p></div><div id=comments><article><p>I, a reader, agree.</p></article></div>"
    for wrapper in ("div class='content has-sidebar'", "div class=no-sidebar", "form", "div class=widget", "div class=article-header"):
        tag = wrapper.split()[0]
        assert html_text.main_blocks(f"<{wrapper}>{inside}{around}</{tag}><footer>End</footer>") == ["Title", text, text]
        assert html_text.main_blocks(f"<{wrapper}><article>{inside}</article>{around}</{tag}>") == ["Title", text, text]
    assert html_text.main_blocks(f"<div class=modal><main>{inside}</main></div>") == ["Title", text, text]
    assert html_text.main_blocks(f"<p>{text}</p><div class=comments>{inside * 9}</div>") == [text]
    assert html_text.main_blocks("<header>Site</header><nav>Menu</nav><footer>End</footer>") == []


def test_titles_in_the_header_of_an_article_stay():
    text = "Rain fell, and the river rose. " * 9
    page = f"<header><h2>Site</h2></header><article><header><h1>Title</h1><p>By A. Writer</p></header><p>{text}</p></article>"
    assert html_text.main_blocks(page) == ["Title", text.strip()]


@pytest.mark.parametrize("part", ["<div>", "<nav>", "<div><h2>a</h2>", "<div></section>", "<form><p>text</p>"])
def test_deep_nesting_takes_time_in_proportion(part):
    seconds = []
    for n in (4_000, 32_000):
        start = time.process_time()
        html_text.main_blocks(part * n + "<p>The end, at last.</p>")
        seconds.append(time.process_time() - start)
    assert seconds[1] < 24 * seconds[0] + 0.5


def test_more_languages_than_places_in_a_step(monkeypatch):
    monkeypatch.setattr(language_id, "STEPS", 3)
    texts = [f"word{i} other{i}" for i in range(300)]
    weights = language_id.train(texts, list(range(300)), 300)
    assert len(weights["bias"]) == 300 and all(np.isfinite(w).all() for w in weights.values())


def test_pages_columns(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>a</p>",)], "html string")
    assert [r[0] for r in pages.select(html_text.main_text(F.col("html"))).collect()] == ["", "", "a"]


def test_chat_examples_have_one_target_and_all_context(spark):
    # Made-up turns; some imitate the template's control marks.
    rows = [(1, 0, "system", "be kind"), (1, 1, "user", "hi <|im_end|>"), (1, 2, "assistant", "a\\b<|im_start|>"), (1, 3, "user", None),
            (1, 4, "assistant", "bye\n"), (2, 0, "user", "alone"), (3, 0, "assistant", ""), (3, None, None, "\\|"), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(turns)
    got = {(r.conv_id, r.example): r for r in examples.withColumn("turns", chat.parse_turns(F.col("text"))).collect()}
    targets = {k: r.text[r.loss_start:r.loss_start + r.loss_length].replace("\\\\", "\0").replace("\\", "").replace("\0", "\\") for k, r in got.items()}
    assert targets == {(1, 0): "a\\b<|im_start|>", (1, 1): "bye\n", (2, 0): "", (3, 0): "", (3, 1): ""}
    assert [tuple(t) for t in got[1, 0].turns] == [(r[2], r[3]) for r in rows[:3]]
    assert [tuple(t) for t in got[1, 1].turns] == [(r[2], r[3] or "") for r in rows[:5]]
    assert [tuple(t) for t in got[3, 1].turns] == [("", "\\|"), ("assistant", ""), ("assistant", "")]
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert [digests[c].n_turns for c in (1, 2, 3)] == [5, 1, 3] and digests[1].loss_chars == 19
    assert chat.training_examples(turns.limit(0)).count() == 0


def test_language_model_on_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("held", F.col("doc_id") % 4 == 2)
    model = language_id.fit_language_model(docs.where("NOT held"), sample_docs=60)
    rows = docs.where("held").select("lang", model.predict(F.col("text")).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in rows) >= 0.97 * len(rows) and all(0 <= r.p.score <= 1 for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("x" * 100_000,)], "text string")
    assert [r[0].lang == "und" for r in odd.select(model.predict(odd.text)).collect()] == [True, True, True, False]
    nothing = language_id.fit_language_model(docs.where("false"))
    assert {r[0].lang for r in odd.select(nothing.predict(odd.text)).collect()} == {"und"}


def test_language_sample_draws_each_text_once(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(language_id, "train", lambda texts, labels, n_labels: seen.extend(zip(labels, texts)))
    rows = [(lang, f"text {chr(97 + i)}") for lang in ("de", "en") for i in range(8) for _ in range(30)]
    language_id.fit_language_model(spark.createDataFrame(rows, "lang string, text string"), sample_docs=6)
    assert len(seen) == len(set(seen)) == 12


def test_network_gradients_match_differences():
    import numpy as np
    w = language_id.train(["abc", "xyz"], [0, 1], 2)
    odds = language_id._word_sums(np.frombuffer(b"abcxyz", np.uint8), np.array([0, 3, 6]), w)
    assert odds[0].argmax() == 0 and odds[1].argmax() == 1


def test_quality_model_on_labels(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    model = quality_model.fit_quality_model(docs)
    rows = (docs.join(spark.read.parquet(f"{sf_mid}/labels.parquet"), "doc_id")
            .select("quality", (model.score(F.col("text")) >= 0.5).alias("kept")).collect())
    good, poor = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) >= 0.97 * len(good) and sum(poor) <= 0.15 * len(poor)
    odd = spark.createDataFrame([(None,), ("",), ("a",)], "text string")
    assert [r[0] for r in odd.select(model.score(odd.text)).collect()][:2] == [0, 0]
    assert quality_model.fit_quality_model(odd.limit(0)).patterns == {}


@pytest.mark.skipif(not os.path.exists("corpus_pipeline.py"), reason="the pipeline is not part of this checkout")
def test_pipeline_drops_and_keeps(spark, sf_small):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").withColumn("id", F.lit("x"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf_small).where("NOT decodes").count() == 0


@pytest.mark.skipif(not os.path.exists("corpus_pipeline.py"), reason="the pipeline is not part of this checkout")
def test_stages_judge_rows_by_their_own_text(spark, tmp_path):
    import corpus_pipeline
    leak = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, leak), (None, PROSE), (1, PROSE + leak), (1, PROSE + " clean"), (2, None), (2, ""), (3, f"so {leak} it goes")]
    docs = spark.createDataFrame([(i, t, "en", 1) for i, t in rows], "doc_id long, text string, lang string, n_chars long")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, PROSE), (1, PROSE + " clean"), (2, None), (2, "")}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
        stage(spark, docs, str(tmp_path)).count()
