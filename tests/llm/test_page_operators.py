"""Operators on web pages, on small built pages and archives."""

import hashlib

from starloom.llm import archives, site_trees


def test_main_text_of_a_page():
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style></head><body><header>Top</header>
      <nav><ul><li><a href="/x">Menu</a></ul></nav><div class="ad">Buy</div><article><h1>A &amp; b</h1><p>One <b>tw</b>o
      three<br>four<p>1 < 2 &copy;<script>var t = "</p>";</script><div class="comments">me too</div></article>
      <aside>Else</aside><form>Mail</form><footer>End</footer></body></html>"""
    assert site_trees.main_text(page) == "A & b One two three four 1 < 2 ©"
    assert site_trees.main_text(page[:page.index("1 <")]) == "A & b One two three four"
    assert site_trees.main_text(None) == site_trees.main_text("") == ""


def test_elements_nested_to_any_depth(spark):
    page = "".join(f"<div>{{0}}-{i} " for i in range(20_000)) + "</p></section>" * 20_000  # end tags of elements never opened
    rows = [(i, "https://example.com/", page.format(i)) for i in range(2)]
    found = {r.page_id: r.text for r in site_trees.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: " ".join(f"{i}-{j}" for j in range(20_000)) for i in range(2)}


def test_elements_with_equal_texts_have_equal_hashes():
    hashes = lambda html: site_trees._element_hashes(site_trees.page_blocks(html))
    one, same, other = (hashes(f"<ul><li>{a}</li><li>{b}</li></ul><p>{c}</p>") for a, b, c in ("abc", "abd", "bac"))
    # Of the root, the list, its entries together and the paragraph.
    assert sum(one[n] == same[n] for n in one) == 2
    assert sum(one[n] == other[n] for n in one) == 1


def test_repeated_branches_of_a_site_are_dropped(spark):
    page = '<body><div class="story"><h1>Title {0}</h1><p>Text {0} of <i>its</i> own</div><div id="box">Read on elsewhere</div>'
    rows = [(i, f"https://example.com/{i}", page.format(i * 7)) for i in range(60)] + [(99, None, None), (98, "x", "")]
    found = {r.page_id: r.text for r in site_trees.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {99: "", 98: "", **{i: f"Title {i * 7} Text {i * 7} of its own" for i in range(60)}}


def test_repeated_texts_and_elements_go_wherever_they_stand(spark):
    page = ("<body><nav>Menu {0}</nav><article><h1>Title {0}</h1><p>Text {0} of its own<p>Subscribe to our letters"
            "<p>More {0}<h4>Printed on paper</h4></article><footer>End {0}</footer>")
    form = "<body><form id='page'><div>Menu</div><p>{1}</p><nav>Menu {0}</nav></form>"
    story = lambda i: " ".join(f"word{i * 40 + j}" for j in range(40))
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(60)]
    rows += [(100 + i, f"https://b.example/{i}", form.format(i, story(i))) for i in range(90)]
    found = {r.page_id: r.text for r in site_trees.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i} Text {i} of its own More {i}" for i in range(60)},
                     **{100 + i: story(i) for i in range(90)}}


def test_headings_that_articles_share_stay(spark):
    page = ("<body><article><h1>Title {0}</h1><p>Text {0} of its own{1}<p>Subscribe to our letters<p>More {0}</article>"
            "<div id=more><h3>Read on</h3><p>All stories</p></div>")
    head = lambda i: "<h2 class='part'>Background</h2><p>Before {0}".format(i) if i % 3 == 0 else ""
    rows = [(i, f"https://example.com/{i}", page.format(i, head(i))) for i in range(90)]
    found = {r.page_id: r.text for r in site_trees.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i} Text {i} of its own" + f" Background Before {i}" * (i % 3 == 0) + f" More {i}" for i in range(90)}


def test_copies_of_a_page_are_no_template(spark):
    # Invented texts; the copies differ in their adverts, and some in a word.
    page = "<body><div class='ad'>Buy {0}</div><div class='story'><h1>{1}</h1><p>{2}</p></div><p>All rights reserved</p>"
    text = lambda i: " ".join(f"w{(i * 31 + j) * 7919 % 100003}" for j in range(40))
    texts = {i: (f"Title {i}", text(i)) if i < 400 else ("Copied", text(9999) + " edited" * (i % 10 == 0)) for i in range(1000)}
    rows = [(i, f"https://example.com/{i}", page.format(i, *parts)) for i, parts in texts.items()]
    found = {r.page_id: r.text for r in site_trees.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: " ".join(parts) for i, parts in texts.items()}


def test_archives_with_records_inside_payloads(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rows = [(i, "http://a/WARC/1.0" if i % 7 == 0 else None,
             "x" * (i * 13 % 900) + inner * (i % 4) + "WARC/1.0\r\n" * (i % 5 == 0) + "é" * (i % 50) if i % 11 else None)
            for i in range(120)] + [(1000 + i, "u", "same" * 400 + "WARC/1.0\r\n") for i in range(5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    archives.write_archives(pages, str(tmp_path / "warc"))
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")  # many splits of each file
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        found = {r.record_id: r for r in archives.read_archives(spark, str(tmp_path / "warc"), with_payload=True).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert len(found) == len(rows)
    for i, _, html in rows:
        row, payload = found[archives._ID % i], (html or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = 1000 <= i < 1004
        assert row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (archives._ID % 1004 if revisit else None)
        assert revisit or bytes(row.payload) == payload


def test_empty_page_tables(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert site_trees.extract_main_text(none).collect() == []
    archives.write_archives(none, str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).collect() == []
