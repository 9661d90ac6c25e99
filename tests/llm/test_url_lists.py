"""Captures judged by dated lists, against looking through all entries for each capture."""

import datetime as dt
import random

from dealflow.llm.url_lists import judge_captures


def test_matches_plain_lookup(spark):
    rng = random.Random(6)
    day = lambda k: dt.datetime(2024, 1, 1) + dt.timedelta(days=k)
    hosts = ["a.com", "x.a.com", "y.x.a.com", "b.org", "com", "c.net"]
    entries = [(rng.choice(hosts), rng.choice(["block", "allow"]), day(rng.randrange(400))) for _ in range(60)]
    entries += [(None, "block", day(1)), ("c.net", None, day(1)), ("a.com", "block", None), ("A.COM", "block", day(2))]
    captures = [(k, f"https://{rng.choice(hosts + ['Y.x.A.com:80', 'u@b.org.'])}/p?q=1#f", day(rng.randrange(-9, 420)))
                for k in range(500)]
    captures += [(1, None, day(3)), (1, "https://a.com", None), (None, "not a url", day(3)), (7, "https://a.com", day(399)),
                 (7, "https://a.com", day(399))]
    got = judge_captures(spark.createDataFrame([(*c, "own") for c in captures], "page_id long, url string, fetched_at timestamp, blocked string"),
                         spark.createDataFrame(entries, "host string, action string, listed_at timestamp"))

    def plain(url, at):
        if not url or "://" not in url or at is None:
            return False, None
        host = url.split("://")[1].split("/")[0].split("@")[-1].split(":")[0].lower().rstrip(".").split(".")
        for k in range(len(host)):
            name = ".".join(host[k:])
            own = [(t, a) for h, a, t in entries if h and a and t and h.lower() == name and t <= at]
            if own:
                return max(own)[1] == "block", name
        return False, None

    rows = got.collect()
    assert len(rows) == len(captures)
    assert all((r.blocked, r.listed_host) == plain(r.url, r.fetched_at) for r in rows)
    assert got.where("false").count() == 0
