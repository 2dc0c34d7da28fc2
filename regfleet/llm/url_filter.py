"""Allow and block lists for web addresses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from regfleet.llm.common import add_column, packed, unpacked

#: Where a node keeps what is no host label: its paths, and the rules that end in part of a path segment.
PATHS, ENDS = "/", "*"


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """A trie of ``(verdict, rule)`` over reversed host labels, then over path segments.

    The last segment of a rule may go on in the address, so it is kept apart
    from whole ones. If a rule is both allowed and blocked, it is blocked.
    """
    root: dict = {}
    for verdict, rule in rules:
        host, _, path = rule.partition("/")
        node = root
        for label in reversed(host.split(".")):
            node = node.setdefault(label, {})
        *segments, last = path.split("/")
        node = node.setdefault(PATHS, {})
        for segment in segments:
            node = node.setdefault("/" + segment, {})
        ends = node.setdefault(ENDS, {})
        if ends.get(last, ("", ""))[1] != "block":
            ends[last] = rule, verdict
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """The rule, with its verdict, of the most host labels, then of the longest path, that fits."""
    found, node = None, trie
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        found = match_path(node.get(PATHS), path) or found
    return found


def match_path(node: dict | None, path: str) -> tuple[str, str] | None:
    found = None
    for segment in path.split("/")[1:]:
        if node is None:
            break
        ends = node.get(ENDS, {})
        found = next((ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in ends), found)
        node = node.get("/" + segment)
    return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow",
               most_rules: int = 1_000_000) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` for each ``url``; they replace columns of those names.

    A rule such as ``example.org/es/`` fits its host and all subdomains where
    the path begins with the rule's. The longest match decides, and
    ``default`` where none fits (``rule`` is null then). An address that is
    null or has no ``://`` has an empty host and path, which no rule fits.

    The trie is sent to every executor; more than ``most_rules`` rules are refused.
    """
    rules = list(rules)
    if len(rules) > most_rules:
        raise ValueError(f"{len(rules)} rules; at most {most_rules} fit in every executor's memory")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.withColumns({
        "host": F.translate(F.coalesce(F.regexp_extract("url", rest, 1), F.lit("")), capitals, capitals.lower()),
        "path": F.coalesce(F.regexp_extract("url", rest, 2), F.lit(""))})
    kind = StructType([StructField("rule", StringType()), StructField("verdict", StringType())])
    judged = add_column(packed(split), StructField("found", kind), lambda rows: [
        dict(zip(("rule", "verdict"), longest_match(trie.value, host.as_py(), path.as_py()) or (None, default), strict=True))
        for host, path in zip(rows.field("host"), rows.field("path"), strict=True)])
    return unpacked(judged, rule=F.col("found.rule"), verdict=F.col("found.verdict"))
