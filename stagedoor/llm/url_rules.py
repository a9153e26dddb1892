"""Allow and block rules for URLs, looked up in a trie.

A rule names a host and the beginning of a path, such as ``example.org/news/``.  It
fits that host and all its subdomains when the URL's path starts with the rule's
path.  The rules form one trie over reversed host labels (``org``, ``example``) and
then path segments; the deepest fitting entry decides, whether it allows or blocks:
the rule with more host labels, then the one with the longer path.  URLs that no rule fits get
``default``.

The trie is sent to every executor.  It holds what the caller passes as a Python
list, at most ``MAX_RULES`` entries; more raise an error, as such a list belongs in a
table and a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULES = 1_000_000
_PATHS = 0  # below a host's labels: the tree of its path segments
_RULES = 1  # below a path segment: the rules that end there, by their unfinished last segment


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Trie of ``(verdict, host, path)`` rules; a repeated rule must not contradict itself."""
    root: dict = {}
    for number, (verdict, host, path) in enumerate(rules):
        if number >= MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules; keep them in a table and join it")
        if verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict {verdict!r}")
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        *segments, tail = path.split("/")
        node = node.setdefault(_PATHS, {})
        for segment in segments:
            node = node.setdefault(segment, {})
        held = node.setdefault(_RULES, {}).setdefault(tail, (host.lower() + path, verdict))
        if held[1] != verdict:
            raise ValueError(f"{held[0]} is both allowed and blocked")
    return root


def _deepest_path(node: dict, path: str) -> tuple[str, str] | None:
    found = None
    segments = path.split("/")
    for depth, segment in enumerate(segments):
        ends = node.get(_RULES, {})
        if ends:
            fitting = [tail for tail in ends if segment.startswith(tail)]
            if fitting:
                found = ends[max(fitting, key=len)]
        node = node.get(segment) if depth < len(segments) - 1 else None
        if node is None:
            return found
    return found


def match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """``(rule, verdict)`` of the deepest rule that fits, or None."""
    node, found = trie, None
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        if _PATHS in node:
            found = _deepest_path(node[_PATHS], path) or found
    return found


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; the path runs on to ``?``, ``#`` or the end.  A null URL and
    one without ``://`` have an empty host and path, no rule and the default verdict.
    Repeated rows stay; other columns are left out.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tree = trie.value
        for hosts, paths in parts:
            found = [match(tree, host, path) or (None, default) for host, path in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(F.col(id_col).alias("page_id"), F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1).alias("_host"),
                         F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"))
    lower = F.translate("_host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    judged = parts.withColumn("host", lower).withColumn("_found", decide("host", "path"))
    return judged.select("page_id", "host", "path", "_found.rule", "_found.verdict")

