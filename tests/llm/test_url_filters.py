import random
import re

from saldo.llm.url_filters import PATTERNS, Rule, judge_urls, site_rule

SITES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def split(url):
    _, mark, rest = (url or "").partition("://")
    host, path = re.match("([^/?#]*)([^?#]*)", rest if mark else "", re.DOTALL).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def by_sites(host, path):
    """The longest site rule that fits, tried one after another."""
    fitting = []
    for verdict, site in SITES:
        name, _, start = site.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fitting.append((len(site), site, verdict))
    return max(fitting, default=(0, None, None))[1:]


def test_verdicts(spark):
    rng = random.Random(9)
    urls = [
        None, "", "no scheme.org/", "http://", "://x.org/a", "HTTP://WWW.Example.ORG/es/9?x#y", "http://example.org", "http://example.org?a/es/",
        "http://a.b.example.org/en/15", "http://notexample.org/es/1", "x://org/", "http://example.com/fr", "http://é.com/de/ü\n",
        "http://a.net/x://b.org/", "https://www.cheap-pills.example.net/en/5", "https://www.cheap-pills.example.com/fr/5", "https://a.net/casino/",
    ]
    for _ in range(300):
        host = rng.choice(["", "www.", "M."]) + rng.choice(["example.org", "example.com", "a.org", "b.net", "spam-x.net"])
        urls.append(f"https://{host}{rng.choice(['', '/', '/es/', '/en/1', '/en/12', '/en/2', '/fr/1', '/de/x'])}{rng.choice(['', '?q=/es/', '#top'])}")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, token string")
    got = {r.page_id: r for r in judge_urls(pages, [*PATTERNS, *(site_rule(*s) for s in SITES)]).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = split(url)
        rule, verdict = by_sites(host, path)
        if rule is None:
            found = [p for p in PATTERNS if re.search(p.pattern, host + path)]
            rule, verdict = max((p.name for p in found), default=None), "block" if found else "allow"
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict), url


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, [Rule("r", "a", ("a",), "block", 1)]).count() == 0
