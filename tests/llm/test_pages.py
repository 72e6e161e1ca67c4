"""Address rules, aliases, and archives that must read back as written."""

import hashlib
import time

from ratehouse.llm.url_filter import filter_urls
from ratehouse.llm.warc import read_archives, resolve_revisits, write_archives
from ratehouse.session import new_work_path


def test_large_pages_get_files_of_their_own(spark):
    sizes = [10, 5000, 6000, 20_000, 90_000, 200_000, 7, 8, 30_000]
    df = spark.createDataFrame([(k, "u", chr(97 + k) * n) for k, n in enumerate(sizes)], "page_id long, url string, html string").coalesce(1)
    path = new_work_path(spark, "test-archives")
    write_archives(resolve_revisits(df), path, records_per_file=10, bytes_per_file=50_000)
    files = [r["length"] for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert sum(n > 60_000 for n in files) == 2 and len(files) < len(sizes)
    assert sorted((r["page_id"], len(r["payload"])) for r in read_archives(spark, path, payloads=True).collect()) == list(enumerate(sizes))


def test_rules_and_aliases(spark):
    canonical = '<html><link href="{}" rel="canonical"></html>'
    pages = [
        (1, "http://A.Example.org/es/x?q", None), (2, "https://example.org/en/12", ""), (3, "https://example.org/en/2", ""),
        (4, "http://shop.com/de/1#top", ""), (5, "http://shop.com/fr/1", canonical.format("http://shop.com/de/1")),
        (6, "http://other.net/a", canonical.format("https://www.shop.com/de/1/")), (7, "http://third.net/b", canonical.format("//other.net/a")),
        (8, "http://free.net", ""), (9, None, None), (10, "no address", None), (11, "http://third.net/b?page=2", None),
        (12, "http://deep.net/p", "<META http-equiv='refresh' content='0; url=http://third.net/b'>"),
        (13, "http://side.net/p", canonical.format("http://shop.com/fr/1")), (13, "http://notexample.org/es/", None),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").selectExpr("*", "1 as rule")
    got = filter_urls(df).collect()
    assert len(got) == len(pages)
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in got if r["url"] != "http://notexample.org/es/"}
    assert found == {
        1: ("example.org/es/", "block"), 2: ("example.org/en/1", "block"), 3: ("org/", "allow"), 4: ("com/de/", "block"),
        5: ("com/fr/", "allow"), 6: (None, "block"), 7: (None, "block"), 8: (None, "allow"), 9: (None, "allow"),
        10: (None, "allow"), 11: (None, "allow"), 12: (None, "block"), 13: (None, "allow")}
    places = {r["page_id"]: (r["host"], r["path"]) for r in got}
    assert places[1] == ("a.example.org", "/es/x") and places[8] == ("free.net", "") and places[9] == places[10] == ("", "")
    assert filter_urls(df.limit(0)).count() == 0


def test_blocks_from_link_targets(spark):
    canonical, refresh = '<link rel="canonical" href="{}">', '<meta http-equiv="refresh" content="0; url={}">'
    pages = [
        ("http://one.net/a", canonical.format("http://shop.com/de/7"), "block"),
        ("http://two.net/a", canonical.format("http://shop.com/fr/7"), "allow"),
        ("http://shop.com/de/8", canonical.format("http://shop.com/fr/7"), "block"),
        ("http://three.net/a", canonical.format("http://three.net/a") + refresh.format("http://shop.com/de/9"), "block"),
        ("http://four.net/x/y/a", canonical.format("next.html"), "block"),
        ("http://four.net/x/y/next.html", refresh.format("../../b"), "block"),
        ("http://four.net/b", refresh.format("http://shop.com/fr/../de/"), "block"),
        ("http://five.net", canonical.format("mailto:a@shop.com"), "allow"),
        ("http://six.net/a", canonical.format("?page=1"), "allow"),
        ("http://forum.net/view?id=1", canonical.format("http://shop.com/de/7"), "block"),
        ("http://forum.net/view?id=2", "", "allow"),
        ("http://www.forum.net/view/?id=1#end", "", "block"),
    ]
    df = spark.createDataFrame([p[:2] for p in pages], "url string, html string")
    assert {r["url"]: r["verdict"] for r in filter_urls(df).collect()} == {u: v for u, _, v in pages}


def test_many_unclosed_tags(spark):
    page = "<link rel=canonical " * 50_000 + "<meta http-equiv=refresh content=" + " " * 200_000
    df = spark.createDataFrame([("http://a.net/", page + "<link rel=canonical href=http://shop.com/de/1>")], "url string, html string")
    start = time.monotonic()
    assert [r["verdict"] for r in filter_urls(df).collect()] == ["block"]
    assert time.monotonic() - start < 60


def test_archives(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(5, "u\r\n5", long), (3, "u3", long), (9, None, long), (1, "u1", "tiny"), (2, "u2", "tiny"), (4, "u4", None),
             (None, "u", long), (6, "u6", "x" * 300_000), (7, "u7", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = new_work_path(spark, "test-archives")
    write_archives(resolve_revisits(df), path, records_per_file=2)
    got = read_archives(spark, path, payloads=True).collect()
    assert sorted((str(r["page_id"]), r["payload"]) for r in got) == sorted((str(i), h or "") for i, _, h in pages)
    for r in got:
        body = r["payload"].encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        again = r["page_id"] in (5, 9)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if again else ("response", None))
