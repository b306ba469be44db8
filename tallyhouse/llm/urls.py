"""URL allowlist and blocklist filtering by host and path, using a broadcast trie."""

import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import iter_broadcast_blocks, map_values
from tallyhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HOST_END = re.compile(r"(?:\.?:[0-9]*|\.)\Z")
# Field order defines match precedence; "block" sorts after "allow", so it wins ties.
_MATCH_SCHEMA = "struct<as_written boolean, length int, host_length int, verdict string, rule string>"
# Sentinel trie keys. They cannot collide, as host labels contain no dots and path segments no slashes.
_PATHS, _RULES = ".", "/"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    block_bytes: int = 2 << 20,
    output: str = "url_filter",
) -> DataFrame:
    """Evaluate each row's ``url`` against ``rules``, which has ``host``, ``path`` and ``verdict`` columns.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule wins; ties
    go to the longer host, and then to "block". Adds a struct of the URL's ``host`` (ASCII lower-cased, including any
    port) and ``path``, the winning ``rule`` or null, and the ``verdict``. A rule set larger than ``block_bytes`` is
    broadcast in blocks, with one pass over the pages per block.

    If no rule matches the raw URL, ``rule`` is null and the verdict comes from the normalised URL: no userinfo, port
    or trailing dot, and "/" for an empty path. This stops such variants from bypassing a block rule. If the
    normalised URL has no match either, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path, and long URLs are not truncated. Rows are evaluated
    independently, so ids, duplicates and empty input need no special handling. A rule with a null path matches every
    path; rules with no host or an invalid verdict are ignored. Other columns pass through.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    host = _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_PATH_PATTERN, 2)
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )

    def match_rules(trie: Broadcast) -> Column:
        return map_values(
            lambda host, path: _match_url(trie.value, host, path),
            _MATCH_SCHEMA,
            host,
            path,
        )

    best_match, trie = F.col(output), None
    pages = pages.withColumn(output, F.lit(None).cast(_MATCH_SCHEMA))
    for rule_block in iter_broadcast_blocks(
        valid_rules, F.octet_length(F.concat("host", "path")), block_bytes
    ):
        if trie is not None:
            pages = materialize(pages)
            trie.destroy()
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(rule_block))
        pages = pages.withColumn(output, F.greatest(best_match, match_rules(trie)))
    rule = F.when(best_match["as_written"], best_match["rule"]).alias("rule")
    verdict = F.coalesce(best_match["verdict"], F.lit(default)).alias("verdict")
    return pages.withColumn(
        output, F.struct(host.alias("host"), path.alias("path"), rule, verdict)
    )


def build_trie(rules: Iterable[tuple[str, str, str]]) -> dict:
    """Build a trie keyed by reversed host labels, then path segments; text after the last slash matches as a prefix."""
    root = {}
    for host, path, verdict in rules:
        *segments, prefix = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments, _RULES, len(prefix)):
            node = node.setdefault(key, {})
        node[prefix] = max(
            node.get(prefix, ()), (len(host + path), len(host), verdict, host + path)
        )
    return root


def find_longest_match(trie: dict, host: str, path: str) -> tuple | None:
    best_match = ()
    host_node = trie
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            break
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            for prefix_length, rules_by_prefix in path_node.get(_RULES, {}).items():
                best_match = max(
                    best_match, rules_by_prefix.get(segment[:prefix_length], ())
                )
            path_node = path_node.get(segment)
    return best_match or None


def _match_url(trie: dict, host: str, path: str) -> tuple | None:
    if match := find_longest_match(trie, host, path):
        return True, *match
    normalized = _HOST_END.sub("", host.rpartition("@")[2]), path or "/"
    if normalized != (host, path) and (match := find_longest_match(trie, *normalized)):
        return False, *match
    return None


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
