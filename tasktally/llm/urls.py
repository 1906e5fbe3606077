"""URL allowlist and blocklist filtering, backed by a trie of hosts and paths."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tasktally.llm.blocks import collect_in_blocks
from tasktally.session import materialize_as_parquet, ship_library

VERDICTS = ("allow", "block")

# Fields are in precedence order, so the match that compares greater takes priority.
_MATCH_TYPE = pa.struct(
    {
        "labels": pa.int32(),
        "path_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class RuleTrie:
    """A trie of rules keyed by reversed host labels, then by path segments.

    A lookup takes one step per label and segment of the URL, regardless of the number of rules.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._subdomain: dict[tuple[int, str], int] = {}
        self._folder: dict[tuple[int, str], int] = {}
        # A rule's path may end mid-segment, so each node indexes these trailing prefixes by length.
        self._tails: dict[int, dict[int, dict[str, tuple]]] = {}
        for host, path, verdict in rules:
            if verdict not in VERDICTS:
                raise ValueError(
                    f"the rule for {host}{path} must allow or block, not {verdict!r}"
                )
            labels, (*folders, tail), node = (
                host.split(".") if host else [],
                path.split("/"),
                0,
            )
            for children, keys in (
                (self._subdomain, labels[::-1]),
                (self._folder, folders),
            ):
                for key in keys:
                    next_node_id = len(self._subdomain) + len(self._folder) + 1
                    node = children.setdefault((node, key), next_node_id)
            match = (len(labels), len(path), verdict, host + path)
            by_prefix = self._tails.setdefault(node, {}).setdefault(len(tail), {})
            by_prefix[tail] = max(match, by_prefix.get(tail, match))

    def longest_match(self, host: str, path: str) -> tuple | None:
        """Return the best matching rule's label count, path length, verdict and text, or None."""
        domain_nodes = [0]
        segments = path.split("/")
        matches = []
        for label in reversed(host.split(".")):
            if (node := self._subdomain.get((domain_nodes[-1], label))) is None:
                break
            domain_nodes.append(node)
        while domain_nodes and not matches:
            node = domain_nodes.pop()
            for segment in segments:
                tails = self._tails.get(node, {})
                matches += filter(
                    None,
                    (
                        by_prefix.get(segment[:length])
                        for length, by_prefix in tails.items()
                    ),
                )
                if (node := self._folder.get((node, segment))) is None:
                    break
        return max(matches, default=None)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains by path prefix. The longest host wins, then the longest path, then block over allow.
    If no rule matches, ``rule`` is null and the verdict is ``default``. Host matching is ASCII
    case-insensitive. Rules are broadcast in blocks of about ``block_bytes`` of text.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, and the path from there to a
    ``?`` or ``#``, with no length limit. Both are empty if the URL is null or has no ``://``. In a
    rule, an empty host or a null or empty path is a wildcard. Rules with a null host or verdict are
    ignored. Duplicate rows and rows with null ids are evaluated like any other. Empty input yields
    an empty result.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must allow or block, not {default!r}")
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    page_matches = pages.select(
        "page_id",
        _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
        F.lit(None).cast(from_arrow_type(_MATCH_TYPE)).alias("match"),
    )
    normalized_rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).dropna()
    rule_bytes = F.octet_length(F.concat(*normalized_rules.columns))
    for block_index, block in enumerate(
        collect_in_blocks(normalized_rules, rule_bytes, block_bytes)
    ):
        # Materialize between blocks so that a worker never holds two tries in memory.
        page_matches = (
            materialize_as_parquet(page_matches) if block_index else page_matches
        )
        page_matches = page_matches.withColumn(
            "match", F.greatest("match", _match_rules(pages.sparkSession, block))
        )
    verdict = F.coalesce("match.verdict", F.lit(default)).alias("verdict")
    return page_matches.select("page_id", "host", "path", "match.rule", verdict)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _match_rules(spark: SparkSession, rules: pa.Table) -> Column:
    ship_library(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(zip(*rules.to_pydict().values())))

    def match_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        return pa.array(list(matches), _MATCH_TYPE)

    return F.arrow_udf(match_batch, from_arrow_type(_MATCH_TYPE))("host", "path")
