import datetime as dt
import random

from ledgerloom.llm.url_filters import judge_captures


def day(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def expected(captures, entries):
    """Each capture against the state of every list on its day."""
    out = []
    for url, at in captures:
        state = {}
        for name, pattern, when, action in sorted((e for e in entries if None not in e), key=lambda e: (e[2], e[3])):
            if at and when <= at:
                own, slash, folder = pattern.partition("/")
                state[name, own.lower() + slash + folder] = action
        host, _, path = (url or "").partition("://")[2].partition("/")
        host, path = host.partition(":")[0].lower(), "/" + path.partition("?")[0]
        hit = set()
        for (name, pattern), action in state.items():
            own, slash, folder = pattern.partition("/")
            if action == "add" and host and (host == own or host.endswith("." + own)) and path.startswith(slash + folder):
                hit.add(name)
        out.append((url, at, sorted(hit)))
    return sorted(out, key=repr)


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    """Invented captures and list changes."""
    draw = random.Random(6)
    hosts = ["a.com", "x.a.com", "b.org", "com", "y.x.a.com:80", "A.com"]
    captures = [(f"http://{draw.choice(hosts)}/{draw.choice(['', 'ads/1', 'ads/x/2?q=/', 'adsy', 'Ads/1'])}", day(draw.randrange(30))) for _ in range(400)]
    captures += [(None, day(1)), ("http://a.com/", None), ("no url", day(2)), ("http://a.com/", day(3)), ("http://a.com/", day(3))]
    entries = [(draw.choice(["spam", "adult"]), draw.choice(["a.com", "x.A.com", "b.org", "com", "a.com/ads/", "b.org/ads/x/", "A.com/Ads/"]), day(draw.randrange(30)), draw.choice(["add", "remove"])) for _ in range(40)]
    entries += [(None, "a.com", day(0), "add"), ("spam", None, day(0), "add"), ("spam", "a.com", None, "add")]
    frame = spark.createDataFrame(captures, "url string, fetched_at timestamp").selectExpr("*", "7 list", "8 pattern", "9 blocked")
    changes = spark.createDataFrame(entries, "list string, pattern string, changed_at timestamp, action string")
    judged = judge_captures(frame, changes)
    got = sorted(((r["url"], r["fetched_at"], r["filter_lists"]) for r in judged.collect()), key=repr)
    assert got == expected(captures, entries)
    assert judged.where("blocked <> (size(filter_lists) > 0) or list <> 7").count() == 0
    assert judge_captures(frame, changes.limit(0)).where("blocked").count() == 0


def test_folders_match_in_their_own_case(spark):
    """Invented captures and one list entry."""
    captures = spark.createDataFrame([(u, day(1)) for u in ("http://example.com/Ads/x", "http://example.com/ads/x")], "url string, fetched_at timestamp")
    entries = spark.createDataFrame([("spam", "Example.com/Ads/", day(0), "add")], "list string, pattern string, changed_at timestamp, action string")
    assert [r["url"] for r in judge_captures(captures, entries).where("blocked").collect()] == ["http://example.com/Ads/x"]
