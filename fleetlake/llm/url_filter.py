"""Judging URLs by allow and block rules on hosts and paths.

The rules are compiled into one trie: reversed host labels first (``org``,
``example``, ...), then whole path segments, with the last, possibly partial,
segment kept as a prefix at its node. A URL walks the trie once, whatever the
number of rules, and the deepest rule on its way wins: a longer host before a
longer path, and of two equal rules the blocking one. The trie is broadcast;
``max_rules`` bounds its size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

# The authority of a URL, and its path, both after the first "://".
HOST_PATTERN = r"^[\s\S]*?://([^/?#]*)"
PATH_PATTERN = r"^[\s\S]*?://[^/?#]*([^?#]*)"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``host`` covers itself and its subdomains; ``path`` is a prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    # Set on the node of a rule's last host label: the trie of path segments.
    paths: _Node | None = None
    # Prefixes of the next path segment, longest first, each with its rule.
    tails: list[tuple[str, Rule]] = field(default_factory=list)


def build_trie(rules: Sequence[Rule]) -> _Node:
    """The trie of host labels, right to left, and path segments."""
    root = _Node()
    for rule in rules:
        if rule.verdict not in (ALLOW, BLOCK) or not rule.host or not rule.path.startswith("/"):
            raise ValueError(f"not a rule: {rule}")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.children.setdefault(label, _Node())
        node.paths = node = node.paths or _Node()
        *whole, tail = rule.path[1:].split("/")
        for segment in whole:
            node = node.children.setdefault(segment, _Node())
        node.tails.append((tail, rule))
        node.tails.sort(key=lambda t: (-len(t[0]), t[1].verdict == ALLOW))
    return root


def longest_match(trie: _Node, host: str, path: str) -> Rule | None:
    """The rule with the longest host, then the longest path, that fits."""
    on_way, node = [], trie
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        if node.paths:
            on_way.append(node.paths)
    return next((rule for paths in reversed(on_way) if (rule := _longest_path(paths, path))), None)


def _longest_path(node: _Node, path: str) -> Rule | None:
    if not path.startswith("/"):
        return None
    best, start = None, 1
    while node is not None:
        best = next((rule for tail, rule in node.tails if path.startswith(tail, start)), best)
        end = path.find("/", start)
        if end < 0:
            break
        node, start = node.children.get(path[start:end]), end + 1
    return best


def judge_urls(df: DataFrame, rules: Sequence[Rule], url_col: str = "url", default: str = ALLOW, max_rules: int = 1_000_000) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict`` for each URL.

    The host has A-Z lower-cased and keeps a port or user name, if there is
    one. A null URL, or one without ``://``, has an empty host and path and so
    fits no rule. Where no rule fits, ``rule`` is null and ``verdict`` is
    ``default``. Columns of ``df`` with one of the four names are replaced;
    all other columns and all rows stay as they are.
    """
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules; at most {max_rules} are broadcast")
    trie = df.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [longest_match(trie.value, h, p) for h, p in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({
                "rule": [r.host + r.path if r else None for r in found],
                "verdict": [r.verdict if r else default for r in found],
            })

    url = F.col(url_col)
    host = F.translate(F.coalesce(F.regexp_extract(url, HOST_PATTERN, 1), F.lit("")), UPPER, LOWER)
    path = F.coalesce(F.regexp_extract(url, PATH_PATTERN, 1), F.lit(""))
    judged = df.withColumns({"host": host, "path": path}).withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
