import pytest

from stagedoor.llm.url_rules import build_trie, judge_urls, match

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"), ("block", "example.org", "/en/1/deep/")]


def brute_force(host, path):
    fits = [(host_.count("."), len(path_), host_ + path_, verdict) for verdict, host_, path_ in RULES
            if (host == host_ or host.endswith("." + host_)) and path.startswith(path_)]
    return max(fits)[2:] if fits else None


def test_deepest_rule_decides():
    trie = build_trie(RULES)
    for host in ("example.org", "a.b.example.org", "badexample.org", "org", "x.com", "com", "", "example.org:80"):
        for path in ("", "/", "/es", "/es/", "/es/a", "/en/12", "/en/1/deep/x", "/en/2", "/fr/", "/de/x", "//", "/en/1/"):
            assert match(trie, host, path) == brute_force(host, path), (host, path)


def test_odd_urls(spark):
    rows = [(1, "HTTPS://WWW.Example.ORG/es/A?x=/de/"), (2, None), (3, "no scheme/es/"), (4, ""), (5, "x://example.org#/es/"),
            (5, "x://example.org#/es/"), (None, "a://b.com/fr/://c.org/")]
    pages = spark.createDataFrame([(*r, "own") for r in rows], "page_id long, url string, verdict string")
    found = sorted(map(tuple, judge_urls(pages, RULES).collect()), key=str)
    assert found == sorted([
        (1, "www.example.org", "/es/A", "example.org/es/", "block"), (2, "", "", None, "allow"), (3, "", "", None, "allow"),
        (4, "", "", None, "allow"), (5, "example.org", "", None, "allow"), (5, "example.org", "", None, "allow"),
        (None, "b.com", "/fr/://c.org/", "com/fr/", "allow")], key=str)
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_contradicting_rules_are_refused():
    with pytest.raises(ValueError):
        build_trie([("allow", "a.org", "/"), ("block", "A.org", "/")])
