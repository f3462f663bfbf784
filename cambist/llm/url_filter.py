"""URL filtering with allowlists and blocklists of any size, using only built-in Spark expressions.

Each rule is compiled to a regex and a list of tokens that any matching URL must contain. The rule
is indexed by whichever of those tokens is rarest in the input URLs. Joining on a URL's tokens then
yields a few candidate rules, and only their regexes are evaluated. A rule with no required tokens
is evaluated against every URL.

Rules are DataFrames, which Spark broadcasts only if they are small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cambist.llm.text import lower_ascii, null_to_empty
from cambist.operators.generic.joins import splittable_join
from cambist.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Pages unsuitable as training data: logins, carts, ads, binaries, gambling and adult sites.
BLOCKED_PATTERNS = (
    "/wp-login.php",
    "/wp-admin/",
    "/login^",
    "/signin^",
    "/cart^",
    "/checkout^",
    "^sessionid=",
    "^replytocom=",
    "|ads.",
    "/adserver/",
    "/*.exe|",
    "/*.apk|",
    "^casino^",
    "^viagra^",
    "^porn^",
    "^xxx^",
)

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# Sentinel token added to every URL; the join key for rules with no required tokens.
_CATCH_ALL = ""


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from the ``verdict``, ``host`` and ``path`` columns.

    A rule matches its host and all subdomains when its path is a case-sensitive prefix of the URL's
    path. A null path matches any path. Site rules take precedence over pattern rules.
    """
    host = lower_ascii("host")
    path = null_to_empty("path")
    host_start, host_end = F.lit(r"\A(?:[^/?#]*\.)?"), F.lit("(?![^/?#])")
    return sites.select(
        F.concat(host, path).alias("rule"),
        F.lit("site").alias("rule_kind"),
        "verdict",
        F.concat(host_start, _escape_regex(host), host_end, _escape_regex(path)).alias(
            "expression"
        ),
        _delimited_tokens(F.concat(F.lit("."), host, F.lit("/"), path)).alias("tokens"),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build Adblock-style rules from the ``verdict`` and ``pattern`` columns.

    A pattern can match anywhere after the URL's ``://``, ignoring ASCII case. ``*`` is a wildcard,
    ``^`` matches the start, the end or any character other than an ASCII letter or digit, and a
    leading or trailing ``|`` anchors the pattern at that end.
    """
    regex = _escape_regex(F.col("pattern"))
    replacements = {
        r"\A\\\|": r"\\A",
        r"\\\|\z": r"\\z",
        r"\\\*": ".*",
        r"\\\^": r"(?:\\A|\\z|[^a-z0-9])",
    }
    for escaped_metachar, replacement in replacements.items():
        regex = F.regexp_replace(regex, escaped_metachar, replacement)
    return patterns.select(
        F.col("pattern").alias("rule"),
        F.lit("pattern").alias("rule_kind"),
        "verdict",
        F.concat(F.lit("(?is)"), regex).alias("expression"),
        _delimited_tokens(F.col("pattern")).alias("tokens"),
    )


def build_rules_from_lists(
    spark: SparkSession,
    sites: Sequence[tuple[str, str, str]] = (),
    blocked_patterns: Sequence[str] = BLOCKED_PATTERNS,
) -> DataFrame:
    """Build rules from small lists of ``(verdict, host, path)`` tuples and blocked patterns."""

    def create_df(rows: Sequence[tuple[str, ...]], *names: str) -> DataFrame:
        literals = F.array(*(F.array(*map(F.lit, row)) for row in rows)).cast(
            "array<array<string>>"
        )
        exploded = spark.range(0, 1, 1, 1).select(F.explode(literals).alias("row"))
        return exploded.select(
            *(F.col("row")[i].alias(name) for i, name in enumerate(names))
        )

    patterns = create_df(
        [(BLOCK, pattern) for pattern in blocked_patterns], "verdict", "pattern"
    )
    return build_site_rules(create_df(sites, "verdict", "host", "path")).unionByName(
        build_pattern_rules(patterns)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Assign each URL the verdict of its highest-priority matching rule, or ``default`` if none.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``rule_kind`` and ``verdict`` for
    every input row; other columns are not read. Site rules take precedence over pattern rules, then
    longer rules over shorter ones. Ties go to blocking rules, then to the lexicographically greater
    rule text. A null URL, or one without ``://``, has an empty host and path. Duplicate rows are
    preserved, and rules with a null host, pattern or verdict are ignored.
    """
    host = url_host(url_col)
    path, suffix = (
        F.regexp_extract(null_to_empty(url_col), _URL_PATTERN, group)
        for group in (2, 3)
    )
    urls = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        host.alias("host"),
        path.alias("path"),
        F.concat(host, path, suffix).alias("address"),
    )
    tokens = F.regexp_extract_all(lower_ascii("address"), F.lit(_TOKEN_PATTERN), 0)
    url_tokens = urls.select(
        "address", F.explode(F.array_union(tokens, F.lit([_CATCH_ALL]))).alias("token")
    )

    priority = F.struct(
        F.col("rule_kind") == "site",
        F.length("rule"),
        F.col("verdict") == BLOCK,
        *map(F.col, ("rule", "rule_kind", "verdict")),
    )
    best_matches = (
        splittable_join(
            url_tokens, materialize(index_rules(rules, url_tokens)), ["token"]
        )
        .filter(F.regexp_like("address", "expression"))
        .groupBy("address")
        .agg(F.max(priority).alias("best"))
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return splittable_join(urls, best_matches, ["address"], "left").select(
        "page_id", "url", "host", "path", "best.rule", "best.rule_kind", verdict
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its required ``token`` that occurs in the fewest URLs."""
    rule_cols = ["rule", "rule_kind", "verdict", "expression"]
    rule_tokens = rules.dropna(subset=rule_cols).select(
        *rule_cols, F.explode_outer("tokens").alias("token")
    )
    rule_tokens = materialize(rule_tokens.fillna(_CATCH_ALL, ["token"]))
    token_counts = (
        splittable_join(
            url_tokens, rule_tokens.select("token").distinct(), ["token"], "left_semi"
        )
        .groupBy("token")
        .agg(F.count("*").alias("n_urls"))
    )
    rarest_token = F.min(F.struct(F.coalesce("n_urls", F.lit(0)), "token"))["token"]
    with_counts = splittable_join(rule_tokens, token_counts, ["token"], "left")
    return with_counts.groupBy(*rule_cols).agg(rarest_token.alias("token"))


def _escape_regex(text: Column) -> Column:
    """Escape regex metacharacters so that the text matches literally."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _delimited_tokens(pattern: Column) -> Column:
    """Extract the tokens that have a delimiter on both sides.

    A token next to ``*`` or an unanchored end is skipped, as it may be part of a longer URL token.
    """
    token_regex = f"(?<=[^a-z0-9*]){_TOKEN_PATTERN}(?=[^a-z0-9*])"
    return F.regexp_extract_all(lower_ascii(pattern), F.lit(token_regex), 0)
