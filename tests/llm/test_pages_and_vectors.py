"""Page, URL and vector operators on small made-up rows."""

import numpy as np

from rowforge.llm import embedding_join, html_text, url_rules


def test_url_rules(spark):
    rules = [url_rules.path_rule(*r) for r in [("block", "net/"), ("allow", "a.net/en/"), ("block", "a.net/en/x")]]
    urls = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"), "http://B.Net/q?u=://z": ("b.net", "/q", "net/", "block"),
        "http://w.a.net/en/": ("w.a.net", "/en/", "a.net/en/", "allow"), "http://a.net/en/xyz#t": ("a.net", "/en/xyz", "a.net/en/x", "block"),
        "http://a.net": ("a.net", "", None, "allow"), "https://the-casino.org/": ("the-casino.org", "/", None, "block"),
    }
    rows = spark.createDataFrame([(u, "clash") for u in [*urls, "http://a.net"]], "url string, host string")
    found = url_rules.judge_urls(rows, rules + url_rules.spam_host_rules()).collect()
    assert len(found) == len(urls) + 1
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == urls[r["url"]] for r in found)


def test_page_text(spark):
    # A made-up page with the usual parts around an article.
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav>'
        '<div class="ad">Buy now</div><article><h1>Title &amp; more</h1><p>First \n part<br>goes on<p>Second <i>part</i></p></article>'
        '<script>var t="</p>";</script><div id="comments"><p>Nice post</p></div><footer>&copy; site</footer></body></html>'
    )
    rows = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(rows, html_text.train()).collect()}
    assert found == {1: "Title & more\nFirst part goes on\nSecond part", 2: "", 3: ""}


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(30, 8))
    vectors = np.concatenate([base, base[:10] * 3, base[:12] + random.normal(0, 0.12, (12, 8)), base[:2]]).astype(np.float32)
    odd = [None, [0.0] * 8, [float("nan")] * 8, [], [1.0, None] * 4]
    rows = [(n, v.tolist(), "x") for n, v in enumerate(vectors)] + [(100 + n, v, "x") for n, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, kept string")
    found = {r["vec_id"]: r for r in embedding_join.link_near_vectors(df).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [found[n]["n_links"] for n in range(len(vectors))] == links.tolist()
    assert all(found[n]["component_id"] == n - 30 and not found[n]["kept"] for n in range(30, 40))
    assert all(found[n]["n_links"] == 0 and found[n]["kept"] for n in range(100, 105))


def test_vectors_under_one_id_have_their_own_links(spark):
    # Made-up rows: two directions under id 1, each with one near neighbour.
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.1]), (3, [0.1, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = embedding_join.link_near_vectors(df).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in found) == [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 1, 1)]


def test_links_across_many_cells_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_join, "MOST", 40)
    random = np.random.default_rng(7)
    vectors = np.repeat(random.normal(size=(150, 6)), 4, axis=0) + random.normal(0, 0.2, (600, 6))
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r["vec_id"]: r["n_links"] for r in embedding_join.link_near_vectors(df).collect()} == dict(enumerate(links.tolist()))


def test_rows_find_their_vector_by_a_hash(spark):
    # Made-up rows: signed zeros are equal, and so are repeated rows; a row without an id or a usable vector stays alone.
    rows = [(1, [0.0, 1.0]), (2, [-0.0, 1.0]), (2, [-0.0, 1.0]), (3, [1.0, -0.0]), (None, [0.0, 1.0]), (4, [0.0, -0.0]), (5, None), (6, [None, 1.0])]
    found = embedding_join.link_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    links = [(r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in found.collect()]
    alone = [(None, 0, None, True), *((n, 0, n, True) for n in (3, 4, 5, 6))]
    assert sorted(links, key=str) == sorted([(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *alone], key=str)
    assert "knownfloatingpointnormalized" not in found._jdf.queryExecution().executedPlan().toString()


def test_vectors_travel_once_for_a_group_of_trees():
    random = np.random.default_rng(2)
    points = embedding_join.unit(random.normal(size=(400, 64)))
    layout = embedding_join.Cells(points[:40], np.full(40, 1.5), np.full(40, 2), 0.32)
    own = layout.first[embedding_join.distances(points, layout.centres).argmin(axis=1)]
    sent = layout.near_groups(points, own)
    assert len(layout.cell_of) == 80 and sent.shape == (400, 10)
    # A group is left out only if no vector within reach could be in any of its cells.
    close = embedding_join.distances(points, points) <= 0.32
    assert all(sent[n, layout.group_of[own[m]]] for n, m in np.argwhere(close))


def test_top_nodes_are_near_within_radii_and_reach():
    random = np.random.default_rng(3)
    sides = []
    for _ in range(2):
        vectors = np.repeat(random.normal(size=(60, 4)), 5, axis=0) + random.normal(0, 0.2, (300, 4))
        order, levels = embedding_join.cover_tree(embedding_join.unit(vectors))
        sides.append(embedding_join.Side(vectors[order], levels))
    one, other = sides
    apart = np.linalg.norm(one.points[one.starts[0]][:, None] - other.points[other.starts[0]], axis=2)
    room = one.radii[0][:, None] + other.radii[0] + 0.3 - apart
    found = embedding_join._near_nodes(one, other, 0.3)
    assert found[room > 1e-5].all() and not found[room < -1e-5].any()


def test_radii_cover_nearly_identical_vectors():
    random = np.random.default_rng(6)
    for _ in range(50):
        centre = random.normal(size=64)
        vectors = np.stack([centre, centre + random.normal(0, 4e-4, 64)])
        side = embedding_join.Side(vectors, np.zeros((2, len(embedding_join.RADII)), np.int32))
        apart = np.linalg.norm(np.subtract(*embedding_join.unit(vectors)))
        assert all(r[0] >= apart - 1e-6 for r in side.radii[:-1])


def test_outer_elements_count_under_many_class_names():
    # A made-up page whose inner elements have 120 class names.
    names = [" ".join(f"u{chr(97 + n // 26)}{chr(97 + n % 26)}" for n in range(at, at + 40)) for at in (0, 40, 80)]
    inner = "".join(f'<div class="{some}">' for some in names) + "Home"
    vectors = [html_text.Vectors().paths[html_text.BlockReader().read(outer + inner)[0].path] for outer in ("<footer>", "")]
    assert (vectors[0] > vectors[1]).any()


def texts_of(page):
    return [block.text for block in html_text.BlockReader().read(page)]


def test_pages_with_odd_markup_keep_their_text():
    # Made-up pages: what browsers show of them is the text "A" and then "B".
    for page in (
        "<p>A<![endif]--><![ endif]--><![foo[><p>B", "<p>A<![if !IE]><p>B<![endif]>", "<p>A<p>B<!-- never closed <p>C", '<p>A<p>B<div class="x',
        "<html><head><title>T</title><p>A<p>B", "<head><meta charset=utf-8>A<p>B", "<p>A<svg/><p>B", "<p>A<math /><p>B", "<p>A<p>B<![CDATA[ x",
    ):
        assert texts_of(page) == ["A", "B"], page


def test_damaged_pages_never_raise():
    random = np.random.default_rng(9)
    page = '<!DOCTYPE html><html><head><title>T</title></head><body><!-- c --><![if x]><p class="a b">Text &amp; more<br/><svg><g/></svg></p><script>x<y</script>'
    marks = ["<", ">", "<!", "<![", "]]>", "--", "&#", '"', "<?", "</", "/>", "\0", "<!--", "&#xFFFFFFF;", "<script>", "<head>"]
    for _ in range(3000):
        cuts = sorted(random.integers(0, len(page), 4))
        texts_of(page[: cuts[0]] + random.choice(marks) + page[cuts[1] : cuts[2]] + random.choice(marks) + page[cuts[3] :])
