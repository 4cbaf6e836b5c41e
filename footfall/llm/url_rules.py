"""Allow or block URLs with pattern rules, using only built-in Spark functions.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by
one literal token that all matching URLs must contain, choosing the least frequent among the URLs.
URLs are joined to this index by token, so only a few candidate regexes are evaluated per URL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import null_to_empty, private_name
from footfall.storage import broadcast_if_small, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "struct<action: string, host: string, path: string>"

# A rule index larger than this uses a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 64 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Catch-all token added to every URL. It is the join key for rules with no literal token.
_ANY = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to each page.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path extends from there to the next ``?`` or ``#``.

    A rule has an ``action``, a ``host`` and a ``path``. It matches URLs on that host or its
    subdomains whose path starts with the rule's path. In both patterns, ``*`` matches any
    characters, and a null or empty pattern matches everything. The longest rule takes precedence;
    ties go to block rules, then to the last alphabetically. Rules with a null action are ignored.
    If no rule matches, or there are no rules, ``rule`` is null and ``verdict`` is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. All rows, including duplicates,
    and all columns are preserved, except that existing output columns are overwritten. Empty
    ``pages`` produces empty output.
    """
    url = null_to_empty(url_col)
    host = F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), _UPPER, _UPPER.lower())
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    url_parts = pages.select(host.alias("host"), path.alias("path"))
    tokens = F.concat(
        F.array(F.lit(_ANY)),
        _extract_tokens(F.col("host"), F.col("path"), "[A-Za-z0-9]+"),
    )
    url_tokens = url_parts.select(
        F.concat("host", "path").alias("target"), F.explode(tokens).alias("token")
    )

    digest_col = private_name("digest")
    match_col = private_name("winner")
    precedence = F.struct(F.length("rule"), F.col("action") == BLOCK, "rule", "action")
    best_matches = (
        url_tokens.join(index_rules(rules, url_tokens.select("token")), "token")
        .filter(F.regexp_like("target", "pattern"))
        .groupBy(_digest(F.col("target")).alias(digest_col))
        .agg(F.max(precedence).alias(match_col))
    )
    joined_df = pages.join(
        materialize(best_matches),
        _digest(F.concat(host, path)) == F.col(digest_col),
        "left",
    )
    verdict = F.coalesce(F.col(match_col)["action"], F.lit(default))
    output_cols = {
        "host": host,
        "path": path,
        "rule": F.col(match_col)["rule"],
        "verdict": verdict,
    }
    return joined_df.withColumns(output_cols).drop(digest_col, match_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by whichever of its tokens occurs in the fewest URLs.

    Returns the columns ``token, rule, action, pattern``.
    """
    host = F.coalesce(
        F.nullif(F.translate("host", _UPPER, _UPPER.lower()), F.lit("")), F.lit("*")
    )
    path = null_to_empty("path")
    # Skip literals next to a wildcard or ending the path prefix: they may be partial tokens.
    full_token_pattern = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"
    literals = _extract_tokens(host, F.concat(path, F.lit("*")), full_token_pattern)
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _glob_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _glob_to_regex(path, ".*"),
    )
    rule_tokens = materialize(
        rules.filter(F.isnotnull("action"))
        .select(
            F.concat(host, path).alias("rule"),
            "action",
            pattern.alias("pattern"),
            F.explode_outer(literals).alias("token"),
        )
        .fillna(_ANY, "token")
    )
    token_hashes = broadcast_if_small(
        rule_tokens.select(F.xxhash64("token").alias("code")).distinct()
    )
    token_counts = (
        url_tokens.join(token_hashes, F.xxhash64("token") == F.col("code"))
        .groupBy("token")
        .count()
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    index = materialize(
        rule_tokens.join(materialize(token_counts), "token", "left")
        .groupBy("rule", "action", "pattern")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
    (estimated_bytes,) = index.agg(
        F.sum(F.octet_length(F.concat(*index.columns)) + 64)
    ).first()
    return (
        F.broadcast(index) if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else index
    )


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct matches in the host and path, prefixing path tokens with a slash."""
    path_tokens = F.regexp_extract_all(path, F.lit(pattern), 0)
    prefixed_tokens = F.transform(
        path_tokens, lambda token: F.concat(F.lit("/"), token)
    )
    return F.array_union(F.regexp_extract_all(host, F.lit(pattern), 0), prefixed_tokens)


def _glob_to_regex(glob: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(glob, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", wildcard)


def _digest(target: Column) -> Column:
    return F.unhex(F.sha2(target, 224))
