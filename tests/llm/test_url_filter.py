"""Address rules against a rule-by-rule search."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

from tenantfold.llm.url_filter import RULES, UNWANTED, Automaton, Rule, judge


def fits(rule, host, path):
    """Whether a rule fits, by trying the host and each of its parent domains."""
    labels = host.split(".")
    return any(fnmatchcase(".".join(labels[i:]), rule.host) for i in range(len(labels))) and fnmatchcase(path, f"/{rule.path}*")


def test_automaton_matches_rule_by_rule_search():
    rng = random.Random(5)
    rules = [*RULES, *UNWANTED, Rule("a?c.net", "x*y", "block"), Rule("*b*.org", "", "block"), Rule("ü.de", "é", "allow")]
    rules += [Rule(f"h{i}.example.com", f"p{i}/", "block") for i in range(40)]
    names = ["net", "org", "example", "com", "abc", "casino-win", "h7", "ü", "de", "ads", "x.example.net"]
    hosts = [".".join(rng.choices(names, k=rng.randrange(4))) for _ in range(2000)]
    paths = ["".join(rng.choices(["/", "en/", "fr/", "x", "y", "é", "p7/", "login", ".example.net/en/", "a.zip"], k=rng.randrange(5))) for _ in hosts]
    found = Automaton(rules).fits(hosts, paths)
    assert found.tolist() == [[fits(r, h, p) for r in rules] for h, p in zip(hosts, paths)]


def test_verdicts(spark):
    rows = {
        "http://A.Example.NET/en/1?q": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://x.net/de/#top": ("x.net", "/de/", "net/", "block"),
        "https://x.net": ("x.net", "", None, "allow"),
        "https://m.casino-win.example.org/fr/2": ("m.casino-win.example.org", "/fr/2", "org/fr/", "allow"),
        "https://m.casino-win.example.org/en/2": ("m.casino-win.example.org", "/en/2", None, "block"),
        "https://org.example/x.net/en/": ("org.example", "/x.net/en/", None, "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://x.com/" + "a" * 20000: ("x.com", "/" + "a" * 20000, None, "allow"),
    }
    pages = spark.createDataFrame([(url, "old") for url in rows], "url string, verdict string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge(pages).collect()}
    assert got == rows
    assert judge(pages.limit(0)).count() == 0
