"""Vector search, url rules, sharding and page text against brute force and small pages made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from tickframe.llm import vector_search
from tickframe.llm.page_text import extract_page_text, main_text
from tickframe.llm.shards import Shard, even_tree, number_slots, shard_of, with_new_region
from tickframe.llm.url_filter import judge_urls


def test_search_equals_all_scores(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(i, [draw.randint(-90, 90) for _ in range(8)]) for i in range(300)] + [(i, [50] * 8) for i in range(300, 360)]
    odd = [(900, None), (901, []), (902, [1, None] * 4), (903, [1, 2])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 5)
    found = vector_search.nearest_vectors(vectors.where("vec_id % 30 = 0 or vec_id > 899"), vectors, 5).orderBy("query_id", "rank").collect()
    expected = []
    for i, query in rows[::30]:
        scores = sorted((-sum(a * b for a, b in zip(query, v, strict=True)), j) for j, v in rows if j != i)
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)]
    assert [tuple(row) for row in found] == expected
    assert vector_search.nearest_vectors(vectors.limit(0), vectors, 5).count() == 0


def test_longest_rule_decides(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("a.com", "/x/y", "allow"), ("b.a.com", "/", "block"), ("com", "/", "block"), (None, "/", "block")]
    expected = {
        "http://A.com/x/1": ("a.com/x/", "block"),
        "http://c.a.com/x/y?z": ("a.com/x/y", "allow"),
        "http://b.a.com/x/": ("b.a.com/", "block"),
        "http://bb.a.com/#": ("com/", "block"),
        "http://aa.com": (None, "allow"),
        "http://com/": ("com/", "block"),
        "a.com/x/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    urls = spark.createDataFrame([(url, "old") for url in expected], "url string, Verdict string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    for sweep_rules in (1000, 1):
        judged = judge_urls(urls, listed, sweep_rules=sweep_rules).collect()
        assert {row["url"]: (row["rule"], row["verdict"]) for row in judged} == expected
    assert judge_urls(urls.limit(0), listed).count() == 0


def test_a_new_region_takes_rows_and_moves_no_others(spark):
    tree = even_tree(12)
    ids = spark.range(4000).withColumnRenamed("id", "key").union(spark.createDataFrame([(None,), (None,), (5,)], "key long"))
    placed = ids.select("key", shard_of(F.col("key"), tree).alias("old"), shard_of(F.col("key"), with_new_region(tree)).alias("new")).cache()
    assert {row["new"] for row in placed.where("old != new").collect()} == {12}
    assert placed.groupBy("old").count().agg(F.min("count")).first()[0] > 4000 / 12 * 0.7
    for rows_per_task in (10**6, 500):
        slots = number_slots(placed, "old", "key", rows_per_task).groupBy("old").agg(F.count("*"), F.countDistinct("slot"), F.min("slot"), F.max("slot"))
        assert all(n == distinct == last + 1 and first == 0 for _, n, distinct, first, last in slots.collect())


def test_article_without_its_surroundings(spark):
    # Pages made up for the test.
    long = "Some long sentence of the article with plenty of words in it. " * 3
    around = '<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>'
    after = '<div id="reader-comments"><p>First!</p></div><aside>More</aside><footer>&copy; us</footer>'
    pages = {
        f"<html><head><title>t</title><script>var a='</p>'</script></head><body>{around}<article><h1>Caf&eacute;</h1><p><b>{long}<br><p>Short.</article>{after}": f"Café\n{long.strip()}\nShort.",
        f"<body>{around}<div class='has-sidebar'><p>{long}</p>\n<p>a \n <i>b</i></p></div>{after}</body>": f"{long.strip()}\na b",
        f"<body>{around}{after}</body>": "",
        "<![endif]-->plain &amp; simple": "plain & simple",
        "": "",
        None: "",
    }
    rows = spark.createDataFrame([(html, "old") for html in pages], "html string, text string")
    assert {row["html"]: row["text"] for row in extract_page_text(rows).collect()} == pages
    assert extract_page_text(rows.limit(0)).count() == 0


def test_an_article_in_a_plain_div_keeps_the_prose_around_a_long_list_or_table():
    intro, end = "An introduction that says what the list below is about. " * 3, "Closing words on what follows from all of this. " * 3
    items = [f"Item {i} of the list, with a sentence that is long enough to count as text." for i in range(30)]
    lists = "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>", "<table>" + "".join(f"<tr><td>{x}</td></tr>" for x in items) + "</table>"
    for inner in lists:
        page = f"<html><body><div class='nav'>Home</div><div><h1>A title</h1><p>{intro}</p>{inner}<p>{end}</p></div></body></html>"
        assert main_text(page).split("\n") == ["A title", intro.strip(), *items, end.strip()]


LONG = "A sentence of an article that was made up for this test, with enough words to count. " * 2


def test_names_and_missing_end_tags_lose_no_text():
    pages = {
        f"<article><h2 id='social-impact'>Impact</h2><p>{LONG}</article>": f"Impact\n{LONG.strip()}",
        f"<article><p>{LONG}</p><section id='share-prices'><p>Prices fell.</p></section></article>": f"{LONG.strip()}\nPrices fell.",
        f"<article><p class='notice'>Note.<p>{LONG}<p>End.</article>": f"{LONG.strip()}\nEnd.",
        f"<article><ul><li class='ad'><ul><li>Buy</li></ul>now<li>{LONG}</ul></article>": LONG.strip(),
        f"<article><table><tr><td class='ads'>Buy<td>{LONG}<tr><td>Cell</table></article>": f"{LONG.strip()}\nCell",
        f"<article><div class='share-buttons'>Share</div><h3 class='menu'>On the menu</h3><p>{LONG}</article>": f"On the menu\n{LONG.strip()}",
    }
    assert {page: main_text(page) for page in pages} == pages


def test_density_finds_an_article_among_plain_elements(monkeypatch):
    links = "".join(f"<div><a href='/{i}'><b>Page</b> <i>{i}</i></a></div>" for i in range(12))
    page = f"<body><div>{links}</div><div><h1>Title</h1>{f'<p>{LONG}</p>' * 8}<p>End.</p></div><div>{links}</div></body>"
    article = "\n".join(["Title", *[LONG.strip()] * 8, "End."])
    assert main_text(page) == article
    monkeypatch.setattr("tickframe.llm.page_text.smoothed", lambda ratios: np.ones(len(ratios)))
    assert main_text(page) != article


def test_a_very_long_page_is_read_to_its_end():
    page = "<body><div class='nav'>Home</div><div>" + f"<p>{LONG}" * 20_000 + "<p>The end."
    text = main_text(page).split("\n")
    assert (len(text), text[-1]) == (20_001, "The end.")


def test_racks_of_one_name_in_two_regions_and_shards_without_weight(spark):
    tree = [Shard(f"region-{n // 4}", f"rack-{n // 2 % 2}", n) for n in range(8)]
    lower = [shard._replace(weight=0.2 if shard.number == 2 else 1.0) for shard in tree]
    closed = [shard._replace(weight=0.0 if shard.number == 2 else 1.0) for shard in tree]
    placed = spark.range(4000).select(*[shard_of(F.col("id"), x).alias(name) for name, x in (("old", tree), ("lower", lower), ("closed", closed))]).collect()
    assert {row["old"] for row in placed} == set(range(8))
    assert not any(row["old"] // 4 == 1 and row["lower"] != row["old"] for row in placed)
    assert not any(row["old"] in (0, 1) and row["lower"] in (0, 1) and row["lower"] != row["old"] for row in placed)
    assert 2 not in {row["closed"] for row in placed}


def test_rules_without_a_path_in_several_passes(spark):
    rules = spark.createDataFrame([("com", "", "block"), ("a.com", "/x", "allow"), ("org", "", "block")], "host string, path string, verdict string")
    urls = spark.createDataFrame([("http://b.com",), ("http://a.com/x",), ("http://a.com/y",), ("http://c.org/",), ("http://d.net",)], "url string")
    for sweep_rules in (1000, 1):
        judged = {row["url"]: (row["rule"], row["verdict"]) for row in judge_urls(urls, rules, sweep_rules=sweep_rules).collect()}
        assert judged == {"http://b.com": ("com", "block"), "http://a.com/x": ("a.com/x", "allow"), "http://a.com/y": ("com", "block"), "http://c.org/": ("org", "block"), "http://d.net": (None, "allow")}
