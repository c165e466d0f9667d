"""Filter URLs against allowlists and blocklists of any size.

Each rule is converted to a regular expression and indexed by one of its literal tokens: the one that occurs in the
fewest URLs. Joining on a URL's tokens yields its few candidate rules, and only their expressions are evaluated. Tokens
are runs of letters, digits and non-ASCII characters. Hot tokens and URLs are salted, and the rules are broadcast
only after their size is measured.

The rules table has the columns `kind`, `rule` and `action` (allow or block). There are two kinds:

    site      `example.org/docs/` matches that host and its subdomains when the path starts with `/docs/`.
    pattern   `free-*.example` matches anywhere in the URL, ignoring ASCII case. `*` is a wildcard for any text.
              Otherwise only whole tokens match, so `casino` matches `casino-win.com` but not `casinos.com`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitprint.errors import InputError
from visitprint.llm.columns import ascii_lower, input_row_struct, text_or_empty
from visitprint.operators.lookups import fanout_join, lookup_join
from visitprint.operators.workspace import materialize

RULE_SCHEMA = "kind string, rule string, action string"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
TOKEN_CHAR_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
TOKEN_PATTERN = f"{TOKEN_CHAR_PATTERN}+"
WHOLE_TOKEN_PATTERN = rf"(?<!{TOKEN_CHAR_PATTERN})(?<!\*){TOKEN_CHAR_PATTERN}++(?!\*)"
TOKEN_BOUNDARY_PATTERN = rf"(?:(?<!{TOKEN_CHAR_PATTERN})|(?!{TOKEN_CHAR_PATTERN}))"


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each input `row` with the `host` and `path` of its `url`, the applied `kind` and `rule`, and the `verdict`.

    Precedence is site rule over pattern, then longer rule, then block over allow, then sort order. If no rule
    matches, `kind` and `rule` are null and the verdict is `default`. A URL that is null or lacks `://` has an empty
    host and path. Rules containing a null are ignored; other invalid rules raise `InputError`.
    """
    urls = pages.select(text_or_empty("url").alias("url")).distinct()
    url_tokens = materialize(urls).withColumn(
        "token", F.explode(_extract_tokens(F.col("url"), TOKEN_PATTERN))
    )
    rule_index = materialize(index_rules(rules, url_tokens))

    url = F.col("url")
    is_site = F.col("kind") == "site"
    target = F.when(
        is_site, F.concat(_extract_host(url), _extract_path(url))
    ).otherwise(ascii_lower(url))
    matches = fanout_join(url_tokens, rule_index, "token", "inner").filter(
        F.regexp_like(target, F.col("expression"))
    )
    precedence = F.struct(
        ~is_site, -F.length("rule"), F.col("action") != "block", "rule"
    )
    best_matches = matches.groupBy("url").agg(
        F.min_by(F.struct("kind", "rule", "action"), precedence).alias("winner")
    )

    page_urls = pages.select(input_row_struct(), text_or_empty("url").alias("url"))
    return lookup_join(
        page_urls, materialize(best_matches.select("url", "winner.*")), "url"
    ).select(
        "row",
        _extract_host(url).alias("host"),
        _extract_path(url).alias("path"),
        "kind",
        "rule",
        F.coalesce("action", F.lit(default)).alias("verdict"),
    )


def drop_blocked_pages(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return the pages that `evaluate_urls` allows, with their original columns."""
    return (
        evaluate_urls(pages, rules, default)
        .filter(F.col("verdict") == "allow")
        .select("row.*")
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each distinct rule with its regex `expression`, keyed by its least frequent `token` in `url_tokens`."""
    rule = F.col("rule")
    is_site = F.col("kind") == "site"
    wildcard_rule = F.when(
        is_site & rule.contains("/"), F.concat(rule, F.lit("*"))
    ).otherwise(rule)
    literals = _extract_tokens(wildcard_rule, WHOLE_TOKEN_PATTERN)
    rules = rules.select("kind", "rule", "action").dropna()
    is_valid = (
        F.col("kind").isin("site", "pattern")
        & F.col("action").isin("allow", "block")
        & (F.size(literals) > 0)
    )
    if invalid_rule := rules.filter(~is_valid).first():
        raise InputError(
            f"A rule needs a known kind, a known action and one whole token: {invalid_rule.asDict()}"
        )
    token_counts = url_tokens.groupBy("token").agg(F.count("*").alias("uses"))
    rule_tokens = lookup_join(
        rules.withColumn("token", F.explode(literals)),
        materialize(token_counts),
        "token",
    )
    rarest_token = F.min_by("token", F.struct(F.zeroifnull("uses"), "token")).alias(
        "token"
    )
    expression = F.when(is_site, _site_rule_to_regex(rule)).otherwise(
        _pattern_rule_to_regex(rule)
    )
    return (
        rule_tokens.groupBy("kind", "rule", "action")
        .agg(rarest_token)
        .withColumn("expression", expression)
    )


def _extract_host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1))


def _extract_path(url: Column) -> Column:
    return F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)


def _extract_tokens(text: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(ascii_lower(text), F.lit(pattern), 0))


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _site_rule_to_regex(rule: Column) -> Column:
    host = ascii_lower(F.substring_index(rule, "/", 1))
    path = F.regexp_extract(rule, "(?s)/.*", 0)
    return F.concat(
        F.lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        F.lit("(?![^/])"),
        _escape_regex(path),
    )


def _pattern_rule_to_regex(rule: Column) -> Column:
    """Build a regex whose atomic groups commit to each literal's first match, so long URLs cannot cause backtracking."""
    body = F.array_join(
        F.transform(F.split(ascii_lower(rule), r"\*+"), _escape_regex), ")(?>.*?"
    )
    return F.concat(
        F.lit(rf"(?s)\A(?>.*?{TOKEN_BOUNDARY_PATTERN}"),
        body,
        F.lit(f"{TOKEN_BOUNDARY_PATTERN})"),
    )
