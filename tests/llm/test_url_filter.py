"""Captures against dated domain lists, worked by hand."""

from datetime import datetime

from riskbook.llm.url_filter import filter_captures


def day(n):
    return datetime(2024, 1, n)


def test_captures_are_judged_by_the_entries_in_force(spark):
    entries = spark.createDataFrame([
        ("spam", "bad.org", day(5), True), ("spam", "bad.org", day(10), False), ("spam", "bad.org", day(20), True),
        ("adult", "a.bad.org", day(8), True), ("spam", "BAD.org", day(5), True), ("spam", None, day(1), True),
        ("spam", "x.org", None, True), ("spam", "tie.org", day(3), True), ("spam", "tie.org", day(3), False),
    ], "list string, domain string, dated timestamp, listed boolean")
    captures = [(1, "http://bad.org/x", day(4)), (2, "http://bad.org/x", day(5)), (3, "https://www.Bad.org:80/", day(9)),
                (4, "http://bad.org", day(10)), (5, "http://u@a.bad.org./", day(12)), (6, "http://a.bad.org?q", day(25)),
                (7, "http://notbad.org", day(25)), (8, None, day(25)), (9, "no url", day(25)), (10, "http://bad.org", None),
                (11, "http://tie.org", day(3)), (None, "http://bad.org", day(6)), (2, "http://bad.org/x", day(5))]
    pages = spark.createDataFrame([(*c, "x") for c in captures], "page_id int, url string, fetched_at timestamp, domain string")
    found = filter_captures(pages, entries).collect()
    assert len(found) == 12
    blocked = {r.id: (r.list, r.domain) for r in found if r.blocked}
    assert blocked == {2: ("spam", "bad.org"), 3: ("spam", "bad.org"), 5: ("adult", "a.bad.org"),
                       6: ("adult", "a.bad.org"), 11: ("spam", "tie.org"), None: ("spam", "bad.org")}
    assert not any(r.blocked for r in filter_captures(pages, entries.limit(0)).collect())
    assert filter_captures(pages.limit(0), entries).collect() == []
