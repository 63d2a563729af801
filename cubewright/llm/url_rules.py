"""Allow and block lists for web addresses, matched through a broadcast trie."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MAX_RULES = 1_000_000

# (verdict, host and path)
DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


@dataclass
class Node:
    """A host label or path segment: deeper nodes by label, and rules that end in a partial segment."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    tails: dict[str, tuple[str, str]] = field(default_factory=dict)


def build_trie(rules: Sequence[tuple[str, str]]) -> Node:
    """A trie over reversed host labels, then path segments; the last segment of a rule is a prefix.

    Of two equal rules with different verdicts the block counts.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a broadcast trie is meant for at most {MAX_RULES}")
    root = Node()
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        if verdict not in ("allow", "block") or not host or not slash:
            raise ValueError(f"not a rule: {verdict} {rule}")
        node = root
        for label in reversed(host.split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, tail = path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if node.tails.get(tail, ("", ""))[1] != "block":
            node.tails[tail] = (rule, verdict)
    return root


def longest_match(trie: Node, host: str, path: str) -> tuple[str, str] | None:
    """The longest rule whose host is `host` or a parent domain and whose path starts `path`."""
    if not host or not path.startswith("/"):
        return None
    best: tuple[str, str] | None = None
    segments = path[1:].split("/")
    node: Node | None = trie
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        at: Node | None = node
        for segment in segments:
            for end in range(len(segment) + 1) if at.tails else ():
                found = at.tails.get(segment[:end])
                if found and (best is None or len(found[0]) > len(best[0])):
                    best = found
            at = at.segments.get(segment)
            if at is None:
                break
    return best


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES, id_col: str = "page_id",
               url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge every url: (id, host, path, rule, verdict), one row per input row.

    The host stands between the first `://` and the next `/`, `?` or `#`, with
    A-Z lower-cased; the path runs on to `?` or `#`. A url that is null or has
    no `://` has an empty host and path. The longest matching rule decides;
    without one, `rule` is null and the verdict is `default`. Repeated rows
    are judged alike, null ids stay null, and other columns are not read.
    """
    build_trie(rules)  # reports faulty rules before any task starts
    listed = pages.sparkSession.sparkContext.broadcast(tuple(rules))
    rest = F.when(F.instr(url_col, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)"))
    parts = pages.select(
        F.col(id_col),
        F.coalesce(F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"))

    @F.pandas_udf("rule string, verdict string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        trie = build_trie(listed.value)
        for hosts, paths in batches:
            found = [longest_match(trie, h, p) or (None, default) for h, p in zip(hosts, paths)]
            yield pd.DataFrame(found, columns=["rule", "verdict"])

    return (parts.withColumn("_match", match("host", "path"))
            .select(id_col, "host", "path", "_match.rule", "_match.verdict"))
