"""Page texts, benchmark overlaps, packing and the pipeline on small made-up input."""

from __future__ import annotations

import itertools
import random
import time

import pytest

import corpus_pipeline
from tessera.llm import decontaminate, main_text, packing


@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain", "plain"), ("<p>a<p>b &amp; c&copy<br>d</p>", "a\n\nb & c© d"),
    ("<nav>m</nav><article><header><h1>T</h1></header>x <b>y</b>z<div class='ad big'>no</div><p>q</article><p>out", "T\n\nx yz\n\nq"),
    ("<script>if (a<b) '</p>'</script><!-- <p>no</p> --><div>\n yes\t now </div></section>", "yes now"),
    ("<ul><li>a<li>b</ul><form>f</form><div id=cookie-notice>c</div><div class=shadow>d</div>", "a\n\nb\n\nd"),
    ("<title>t</title><p title='a>b'>ok</p><style>x", "ok"), ("1 < 2 and <", "1 < 2 and <"),
])
def test_main_text_of_one_page(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize(("page", "text"), [
    ("<body class='no-sidebar'><main class=has-sidebar>a</main>", "a"), ("<div class=sidebar><article>a</article></div>", "a"),
    ("<div class='banner'><main><nav>n</nav>a<div class='site-footer'>f</div></main></div><p>b", "a"),
    ("<form><main>a</main></form>", "a"), ("<main role=complementary>a</main>", "a"), ("<p class='ad'>a</p><p class='ad-hoc'>b</p>", "b"),
    ("<p>See <a class='related' href=x>this story</a> too</p><div><a class=related>teaser</a></div>", "See this story too"),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>", "So x=2 holds"),
    ("<p title=it's>Hello, it's me</p>", "Hello, it's me"), ("<p>a</p><p title=\"x>b</p>", "a\n\nb"),
    ("<article>a</article><div class=comments><article class=comment>c</article></div>", "a"),
    ("<!--><p>a</p><!-- b -->", "a"), ("<p data-x='class=\"ad\"'>a</p>", "a"), ("<p>a</p><a href='", "a"),
])
def test_furniture_names_count_as_a_whole(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("piece", [
    "<a title=\"", "<a title='x>", "<a =\">\" ", "<a", "</i>", "<b>", "<!--", "<!", "<script>", "<a b= ", "<p>", "<main class=ad>", "<span class=ad>x", "<br>",
])
def test_broken_markup_is_read_in_linear_time(piece):
    began = time.process_time()
    main_text.main_text("<p>a</p>" + piece * 40_000)
    assert time.process_time() - began < 10


def test_recurring_parts_of_articles_stay(spark):
    recipe = (
        "<{0}><h1>Dish {1}</h1><div><h2>Ingredients</h2><ul><li>salt<li>{1} eggs</ul></div><table><tr><td>Time<td>{1} minutes</table>"
        "<h2>Method</h2><p>Mix well.</p><p>Step {1}</p><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></{0}>"
    )
    schema = "page_id long, url string, html string, text string, host string"  # two names clash with columns made on the way
    for tag in ("article", "main"):
        rows = [(i, f"https://{tag}.example/{i}", recipe.format(tag, i), "t", "h") for i in range(20)] * 2
        found = main_text.extract_main_text(spark.createDataFrame(rows, schema)).collect()
        assert len(found) == 40
        for r in found:
            i = r.page_id
            blocks = [f"Dish {i}", "Ingredients", "salt", f"{i} eggs", f"Time {i} minutes", "Method", "Mix well.", f"Step {i}"]
            assert " ".join(r.text.split()) == " ".join(blocks)
    assert main_text.extract_main_text(spark.createDataFrame([], schema)).collect() == []


def test_site_template_inside_main_is_deleted(spark):
    page = "<main><div class='c7'><p>Prices are <b>not</b> final</p><a href='/'>Start</a></div><p>Story {} is <b>not</b> over</p></main>"
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(20)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i} is not over" for i in range(20)}


def test_site_template_is_deleted(spark):
    page = "<div><p>Welcome to our site</p></div><div><p>Story {} is told here</p><p>{}</p></div>"
    rows = [(i, f"https://a.example/{i}", page.format(i, "x" * i), "t") for i in range(20)]
    rows += [(20 + i, f"https://b.example/{i}", "<p>the same story</p>", "t") for i in range(20)]  # copies are no template
    rows += [(40, None, None, None)]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert found[3].text == "Story 3 is told here\n\nxxx" and found[3].n_chars == len(found[3].text)
    assert found[25].text == "the same story"
    assert (found[40].text, found[40].n_chars) == ("", 0)


def made_up(rng, n):
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def test_benchmark_overlaps(spark):
    rng = random.Random(6)
    items = [made_up(rng, n) for n in (20, 40, 30, 5)]
    noisy = [w if i % 6 else "other" for i, w in enumerate(items[1])]
    docs = [made_up(rng, 30) + part + made_up(rng, 30) for part in (items[0], noisy, items[2][5:25], items[3], [], items[2][:9])]
    rows = [(i, " ".join(t).upper()) for i, t in enumerate(docs)] + [(6, None), (7, "")]
    d = spark.createDataFrame(rows, "doc_id long, text string")
    b = spark.createDataFrame([(10 + i, " ".join(t)) for i, t in enumerate(items)] + [(20, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_overlaps(d, b).collect()}
    assert set(found) == {(0, 10), (1, 11), (2, 12)}
    assert (found[0, 10].doc_start, found[0, 10].n_words, found[0, 10].n_equal) == (30, 20, 20)
    assert (found[2, 12].doc_start, found[2, 12].item_start, found[2, 12].n_words >= 20) == (30, 5, True)
    assert decontaminate.benchmark_overlaps(d, b.limit(0)).collect() == []
    assert decontaminate.benchmark_overlaps(d.limit(0), b).collect() == []


def test_short_benchmark_items_are_found_whole(spark):
    rng = random.Random(13)
    items = [made_up(rng, n) for n in (7, 11, 6)]
    docs = [items[0], made_up(rng, 20) + items[1] + made_up(rng, 3), items[1][:10] + made_up(rng, 5), items[2] + made_up(rng, 9)]
    d = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(docs)], "doc_id long, text string")
    b = spark.createDataFrame([(10 + i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = sorted(tuple(r) for r in decontaminate.benchmark_overlaps(d, b).collect())
    assert found == [(0, 10, 0, 0, 7, 7), (1, 11, 20, 0, 11, 11)]


def test_lengths_minimise_padding():
    rng = random.Random(8)
    histogram = {n: rng.randint(1, 50) for n in rng.sample(range(1, 60), 9)}
    padding = lambda chosen: sum(c * (min(x for x in chosen if x >= n) - n) for n, c in histogram.items())
    best = min(padding([*p, max(histogram)]) for p in itertools.combinations(histogram, 2))
    assert padding(packing.choose_lengths(histogram, 3)) == best
    assert packing.choose_lengths({}, 3) == []


def test_batches_hold_every_token_once(spark):
    rng = random.Random(7)
    texts = [" ".join(["w"] * rng.randint(0, 90)) for _ in range(300)] + [None, " a  b ", "x " * 1000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_by_length(docs, max_tokens=64, buckets=3, batch_tokens=256).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r.piece, r.start_token, r.n_tokens) for r in rows if r.doc_id == i)
        assert sum(n for _, _, n in pieces) == len((text or "").split()) + 1
        assert [s for _, s, _ in pieces] == [64 * k for k in range(len(pieces))]
    assert len({r.bucket_tokens for r in rows}) == 3
    for bucket in {r.bucket_tokens for r in rows}:
        slots = sorted((r.batch, r.slot) for r in rows if r.bucket_tokens == bucket)
        assert slots == [divmod(k, 256 // bucket) for k in range(len(slots))]
    assert packing.pack_by_length(docs.limit(0)).collect() == []


def test_pipeline_stages(spark, tmp_path):
    rng = random.Random(11)
    item = made_up(rng, 30)
    clean = [" ".join(made_up(rng, 60)) for _ in range(40)]
    near = clean[0].split() + made_up(rng, 1)
    texts = [*clean, clean[1], clean[2] + " ", None, "123", " ".join(made_up(rng, 20) + item), " ".join(near)]
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(texts)]
    source = str(tmp_path)
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{source}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{source}/documents.parquet")
    gone = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, source)
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.collect()}
        gone.append({r.doc_id for r in docs.collect()} - ids)
        docs = docs.where(docs.doc_id.isin(sorted(ids)))
    assert gone[0] == {42, 43}
    assert gone[1] == {40}
    assert gone[2] <= {41, 45} and 41 in gone[2]
    assert gone[3] == {44}
    assert {r.doc_id for r in corpus_pipeline.run(spark, source).collect()} == {r.doc_id for r in docs.collect()}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, source).collect() == []


def test_pipeline_under_missing_and_repeated_ids(spark, tmp_path):
    rng = random.Random(14)
    text, leak, *other = (" ".join(made_up(rng, 40)) for _ in range(6))
    source = str(tmp_path)
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{source}/benchmark.parquet")
    rows = [(5, text), (5, text), (5, other[0]), (None, other[1]), (None, other[2]), (None, text), (7, other[3]), (7, leak), (None, leak)]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, own_id long")
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, source)
    kept = sorted((str(r.doc_id), r.text) for r in docs.collect())
    assert kept == sorted([("5", text), ("5", other[0]), ("None", other[1]), ("None", other[2]), ("7", other[3])])
