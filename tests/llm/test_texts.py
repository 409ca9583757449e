"""Language, toxicity, page text, tokens, sketches, quality rules and mixing."""

from __future__ import annotations

import hashlib
import math
import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapak.llm import html_text, language, mixing, quality, sketch, tokens, toxicity
from tests.llm.builders import documents, odd_documents, sentences

WORDS = {"aa": "lorka minto vesal dunri pabel".split(), "bb": "schrem wulft knarz dorch speng".split()}


def _talk(lang, seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_language_of_held_out_texts(spark):
    langs = ["aa", "bb"] * 30
    docs = documents(spark, [_talk(lang, i) for i, lang in enumerate(langs)], lang=langs)
    known = language.learn_dictionaries(docs.where("doc_id < 40"))
    got = docs.where("doc_id >= 40").select("lang", language.identify("text", known).alias("l")).collect()
    assert all(r.l.lang == r.lang and 0.5 < r.l.score <= 1 for r in got)
    odd = [r.l for r in odd_documents(spark).select(language.identify("text", known).alias("l")).collect()]
    assert [x.best for x in odd[:4]] == ["und"] * 4 and all(0 <= x.score <= 1 for x in odd)
    assert language.learn_dictionaries(docs.limit(0)) == {}
    # halves of both languages leave hardly any margin
    mixed = documents(spark, [_talk("aa", 1) + " " + _talk("bb", 2)])
    assert mixed.select(language.identify("text", known, 0.3)["lang"].alias("l")).first().l is None


def test_toxicity_learns_insults_and_not_groups(spark):
    # made-up sentences: groups are named mostly, but not only, in toxic ones
    rng, rows = random.Random(1), []
    for i in range(400):
        toxic = i % 4 == 0
        words = sentences(i, 1, 12)[0].split() + (["blorph"] if toxic and i % 8 else []) + (["muslim"] if toxic or i % 40 == 1 else [])
        rng.shuffle(words)
        rows.append((" ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "text string, toxic int")
    fair = toxicity.learn_toxicity(docs, fairness=30.0)
    blind = toxicity.learn_toxicity(docs, fairness=0.0)

    def change(model):
        return abs(model.score("a muslim sat here") - model.score("a jewish sat here"))

    assert change(fair) < change(blind) / 2
    assert fair.score("what a blorph you are") > 0.5 > fair.score("nothing to see")
    scores = [r.s for r in odd_documents(spark).select(toxicity.toxicity("text", fair).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert toxicity.learn_toxicity(docs.limit(0)).score("anything") == 0.5


def test_copies_of_a_text_take_one_place_in_a_sample(spark):
    # made-up sentences; the one with the lowest hash is repeated
    def repeated(docs):
        first = docs.orderBy(F.xxhash64("text")).limit(1)
        return first.first().text, docs.unionByName(first.crossJoin(spark.range(500).select()))

    text, docs = repeated(documents(spark, [_talk("aa", i) for i in range(100)]))
    known = language.learn_dictionaries(docs, texts=20)["en"].decode()
    assert known.count(language.plain_words(text)) == 1 and len(known) > 20 * 200

    plain = sentences(1, 200, 12)
    toxic = repeated(spark.createDataFrame([(t, 1) for t in plain[:100]], "text string, toxic int"))[1]
    rest = spark.createDataFrame([(t, 0) for t in plain[100:]], "text string, toxic int")
    insults = spark.createDataFrame([(f"{t} blorph", 1) for t in plain[:100]], "text string, toxic int")
    model = toxicity.learn_toxicity(toxic.unionByName(rest).unionByName(insults), rows=100)
    assert model.weights.get("blorph", 0.0) > 0.5


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies &amp; more.</div>%s<aside>Read also</aside>
<div id="comments"><p>A reader's rather long comment on the article, with much to say about it.</p></div>
<form><label>Mail</label></form><footer>&copy; 2024</footer></body></html>"""


@pytest.mark.parametrize(("article", "text"), [
    ("<article><h1>Title</h1><p>One &lt;b&gt;  two<br>three</p><p>Short.</p></article>", "Title\nOne <b> two three\nShort."),
    ("<article><header><h1>T</h1></header><p><b>Not closed<br><p>Next <i>one</i>.</article>", "T\nNot closed\nNext one."),
    ("<div class=page><div><h1>Head</h1><p>First paragraph of some length here.</p><p>Second one, also long enough.</p>"
     "<ul><li>a<li>b</ul></div></div>",
     "Head\nFirst paragraph of some length here.\nSecond one, also long enough.\na\nb"),
    ("<main><p>Text<script>if (a < b) '</p>'</script> goes on.</p></main>", "Text goes on."),
    ("", ""),
])
def test_main_text(article, text):
    assert html_text.main_text(PAGE % article) == text


ARTICLE = "<h1>Head</h1><p>First paragraph of some length here.</p><p>Second one, also long enough.</p>"


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article>%s</article><div class=sidebar>Read this too, it is long.</div></div>",
    "<form id=page><div><main>%s</main></div><div class=newsletter>Get our letter each week.</div></form>",
    "<div class='post comments-open'>%s<div id=comments><p>A comment.</p></div></div>",
    "<main><div class='sidebar-right'>%s</div></main><div class=related><article>Another one</article></div>",
    "<article><div class='text share-enabled'>%s</div><div class=share>Share this</div></article>",
    "<article>%s</article><div id=comments><article>" + "A much longer comment. " * 20 + "</article></div>",
    "<div>%s</div><div class=related><article><h3>Other news</h3></article></div>",
])
def test_marked_elements_around_and_beside_an_article(page):
    text = "Head\nFirst paragraph of some length here.\nSecond one, also long enough."
    assert html_text.main_text(f"<body>{page % ARTICLE}</body>") == text


def test_text_beside_the_densest_part():
    part = "\n".join("letters " * 60 + f"{i}." for i in range(5))
    paragraphs = "".join(f"<p>{p}</p>" for p in part.split("\n"))
    page = (f"<body><div>My site</div><ul><li><a href=a>One page</a><li><a href=b>Another page</a></ul><h1>A short headline</h1>"
            f"<div><div><p>An intro.</p></div><div>{paragraphs}</div><div>A last section that stands in an <b>element</b> of its own.</div>"
            f"</div><a href=c>Home</a> | <a href=d>News</a></body>")
    assert html_text.main_text(page) == (
        f"A short headline\nAn intro.\n{part}\nA last section that stands in an element of its own.")


def test_unmarked_adverts_and_owner_lines_go():
    paragraphs = "".join(f"<p>{' '.join(['letters'] * 30)} {i}.</p>" for i in range(4))
    text = "Head\n" + "\n".join(f"{' '.join(['letters'] * 30)} {i}." for i in range(4))
    advert, owner = "<div>Buy two lamps now and pay for one.</div>", "<div>© 2024 A company. All rights reserved.</div>"
    for article in (f"<div><h1>Head</h1>{paragraphs}</div>", f"<h1>Head</h1>{paragraphs}", f"<h1>Head</h1><div>{paragraphs}</div>",
                    f"<article><h1>Head</h1>{paragraphs}</article>"):
        assert html_text.main_text(f"<body>{advert}{article}{owner}</body>") == text
        assert html_text.main_text(f"<body><div>{advert}{article}{owner}</div></body>") == text


def test_deeply_nested_pages():
    for tag in ("div", "b", "li"):
        page = f"<body>{f'<{tag}>x' * 30000}{f'</{tag}>' * 30000}<nav>{f'<{tag}>y' * 30000}{f'</{tag}>' * 30000}</nav></body>"
        assert html_text.main_text(page).count("x") == 30000


def test_pages_without_markup(spark):
    pages = spark.createDataFrame([(None,), ("",), ("plain words",), ("<p>a<p>b</div></p>",)], "html string")
    assert [r.t for r in pages.select(html_text.extract_text("html").alias("t")).collect()] == ["", "", "plain words", "a\nb"]


@pytest.fixture(scope="module")
def vocabulary():
    return tokens._vocabulary(tokens.default_vocabulary())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "the", "ing", "'", "s", "'ll", " ", "  ", "\n", "\t", "1", "23", "!", "é", "漢", "😀",
                                 "<|endoftext|>", "<|", "aaaa", " "]), max_size=120), st.integers(1, 40))
def test_joined_pieces_are_the_whole_text(vocabulary, library, parts, size):
    text = "".join(parts)
    pieces = [vocabulary.encode(text[i:i + size]) for i in range(0, len(text), size)]
    whole = library.encode(text, add_special_tokens=False).ids
    assert vocabulary.join_all(pieces) == whole
    assert vocabulary.decode(whole) == library.decode(whole, skip_special_tokens=False)


def test_tokens_round_trip(spark, library):
    texts = ["", "One text.", "x" * 5000, "no-spaces!'s" * 700, " ".join(sentences(4, 90)), "x" * 5000]
    got = tokens.encode(documents(spark, texts), piece=1000).withColumn("back", tokens.decode(F.col("ids"))).collect()
    assert sorted(r.doc_id for r in got) == list(range(6))
    for r in got:
        assert r.ids == library.encode(r.text, add_special_tokens=False).ids and r.back == r.text
    odd = odd_documents(spark).withColumn("_hash", F.lit(1)).withColumn("no", F.lit(1))
    assert tokens.encode(odd, piece=100).count() == odd.count()
    assert tokens.encode(odd.limit(0)).count() == 0


def test_sketch_estimates_containment(spark):
    book, page = sentences(7, 900, 8, 5000), sentences(8, 60, 8, 5000)
    docs = documents(spark, [" ".join(book), " ".join(book[100:200]), " ".join(page), "", None, "three words only"])
    s = {r.doc_id: r.s for r in docs.select("doc_id", sketch.sketch("text").alias("s")).collect()}
    assert s[3] == s[4] == [] and len(s[5]) == 1 and s[0] == sorted(set(s[0]))
    assert abs(len(s[0]) - 7196 * sketch.SHARE) < 100
    pairs = docs.select("doc_id", sketch.sketch("text").alias("b")).crossJoin(
        docs.where("doc_id = 1").select(sketch.sketch("text").alias("a")))
    near = {r.doc_id: r.c for r in pairs.select("doc_id", sketch.containment("a", "b").alias("c")).collect()}
    assert near[0] > 0.98 and near[1] == 1.0 and near[2] < 0.05 and near[3] == 0.0
    merged = pairs.where("doc_id = 2").select(sketch.merge("a", "b").alias("m")).first().m
    assert merged == sorted({*s[1], *s[2]})


def test_sketches_of_short_texts_find_edited_copies(spark):
    texts = [sentences(i, 1, 60, 5000)[0].split() for i in range(400)]
    pairs = spark.createDataFrame([(" ".join(t), " ".join(t[:45] + o[:15])) for t, o in zip(texts, texts[1:], strict=False)],
                                  "text string, edited string")
    near = [r.c for r in pairs.select(sketch.sketch("text").alias("a"), sketch.sketch("edited").alias("b"))
            .select(sketch.containment("a", "b").alias("c")).collect()]
    assert sum(c < 0.3 for c in near) <= 1 and min(near) > 0


def _figures(text):
    words = text.split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip()]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(twice))


def test_text_figures_against_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a ", "b ", "c", "\n", "\t", "é#", "| ", "😀 "]) for _ in range(rng.randrange(90))) for _ in range(60)]
    got = quality.text_stats(documents(spark, texts).withColumn("n_words", F.lit(1))).collect()
    assert {r.doc_id: tuple(r[c] for c in quality.STATS[:5]) for r in got} == {i: _figures(t) for i, t in enumerate(texts)}
    assert quality.text_stats(odd_documents(spark)).count() == 9


def test_votes_find_clutter(spark):
    clean = [(" ".join(sentences(i, 9, 8, 4000)) + ".").replace("w", "word") for i in range(60)]
    clean = ["".join("abcdefghij"[int(c)] if c.isdigit() else c for c in t) for t in clean]
    junk = [" ".join(w.upper() + "!!" for w in t.split()) for t in clean[:10]]
    junk += [" ".join(w + "%%%" for w in t.split()) for t in clean[10:20]]
    docs = documents(spark, clean + junk + ["too short", None])
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == set(range(60))
    assert quality.good_documents(docs.limit(0)).count() == 0
    assert quality.good_documents(odd_documents(spark)).columns == docs.columns


def _mix_table(spark):
    sources = ["big"] * 800 + ["small"] * 160 + [None] * 40
    return documents(spark, ["word " * 20] * 1000, source=sources)


def test_mixture_keeps_every_document_and_limits_repeats(spark):
    mixed = mixing.mix_sources(_mix_table(spark), max_repeats=3.0)
    used = {r.source: (r.n, r.d) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert used["big"] == (800, 800) and used[None] == (120, 40) and used["small"][1] == 160
    weights = {r.source: r.mix_weight for r in mixed.select("source", "mix_weight").distinct().collect()}
    assert math.isclose(sum(weights.values()), 1.0)
    total = sum(n for n, _ in used.values())
    assert all(abs(used[s][0] / total - w) < 0.01 for s, w in weights.items())
    orders = [r[0] for r in mixed.select("mix_order").collect()]
    assert 0 <= min(orders) and max(orders) <= 1


def test_mixture_reaches_an_entropy_within_a_budget(spark):
    docs = _mix_table(spark)
    mixed = mixing.mix_sources(docs, entropy=0.9, budget=12_500)
    weights = [r.mix_weight for r in mixed.select("source", "mix_weight").distinct().collect()]
    assert math.isclose(-sum(w * math.log(w) for w in weights), 0.9 * math.log(3), rel_tol=1e-6)
    assert abs(mixed.count() * 25 / 12_500 - 1) < 0.05
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    odd = odd_documents(spark).withColumn("mix_epoch", F.lit("x"))
    assert mixing.mix_sources(odd).count() >= 9


def test_words_alone_decide_the_language():
    assert language.plain_words("THE!! the -- the | 12 end_of\n") == "the end of"
    known = language.Languages({"a": b"under the old bridge " * 9, "b": b"unter der alten linde " * 9})
    assert known.guess("UNDER!! THE!! OLD!! OLD!! BRIDGE!! 5")[0] == "a"


def test_forms_of_a_word_share_a_stem_but_names_of_groups_have_none():
    model = toxicity.ToxicityModel({"nasty*": 5.0, "musli*": 5.0}, -2.0)
    assert model.score("Nastyish things") > 0.9
    assert model.score("nasty") < 0.5 and model.score("muslims pray") < 0.5


def test_round_trip_digests_what_the_library_gives(spark):
    coding = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "plain words, twice: words", "è漢😀 \n\n  x", "long text " * 40, "long text " * 40, "a<|endoftext|>b"]
    docs = documents(spark, texts).withColumn("_hash", F.lit(1)).withColumn("_row", F.lit(2))
    got = {r.doc_id: r for r in tokens.round_trip(docs, piece=100).collect()}
    for i, text in enumerate(texts):
        ids = coding.encode(text or "", add_special_tokens=False).ids
        want = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), coding.decode(ids, skip_special_tokens=False))]
        assert [got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256, got[i]["_hash"], got[i]["_row"]] == [len(ids), *want, 1, 2]
    assert tokens.round_trip(docs.select("text")).count() == len(texts)
