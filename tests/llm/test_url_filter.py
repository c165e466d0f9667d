import re
from random import Random

import pytest

from tests.comparison import assert_same_rows
from tests.llm.brute_force import lower
from tests.llm.samples import with_conflicting_columns
from visitprint.errors import InputError
from visitprint.llm.queries import URL_RULES, read_table, url_verdicts
from visitprint.llm.url_filter import (
    RULE_SCHEMA,
    drop_blocked_pages,
    index_rules,
    evaluate_urls,
)
from visitprint.operators.frames import create_small_dataframe

PAGE_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = (
    None,
    "",
    "example.net/de/",
    "://net/",
    "https://example.net",
    "https://example.net?x=/en/",
    "HTTPS://A.Example.NET/en/#top",
    "https://example.net/EN/",
    "https://notexample.net/en/",
    "https://example.planet/",
    "https://example.net:80/",
    "https://example.net./",
    "https://user@x.example.com/de/\n",
    "https://example.com/fr/x.net/?to=https://example.net/",
    "https://ÉCOLE.org/fr/" + "x/" * 50_000,
)


def reference_site_verdict(url: str | None) -> tuple:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    matching_rules = [
        (rule, action)
        for kind, rule, action in URL_RULES
        if kind == "site"
        and f".{lower(host)}".endswith("." + rule.split("/")[0])
        and path.startswith(rule[rule.index("/") :])
    ]
    blocklist_match = re.search(
        "casino|free-bets|cheap-pills|adult-x|spam-farm|ads-track", host
    )
    fallback = (None, "block" if blocklist_match else "allow")
    return (
        lower(host),
        path,
        *max(matching_rules, key=lambda candidate: len(candidate[0]), default=fallback),
    )


def test_report_matches_brute_force(spark, medium_folder, tmp_path):
    rows = [row[:2] for row in read_table(spark, medium_folder, "pages").collect()]
    rows += [*enumerate(EDGE_CASE_URLS), rows[0], (None, rows[1][1])]
    with_conflicting_columns(
        create_small_dataframe(spark, rows, PAGE_SCHEMA)
    ).write.parquet(str(tmp_path / "pages.parquet"))
    report = url_verdicts(spark, str(tmp_path)).collect()
    assert_same_rows(
        [row[:5] for row in report],
        [(page_id, *reference_site_verdict(url)) for page_id, url in rows],
    )
    assert any(row.pattern for row in report)


def test_indexed_lookup_matches_exhaustive_rule_scan(spark):
    rng = Random(0)
    tokens = [f"t{i}" for i in range(150)]

    def fill_random_template(*templates: str) -> str:
        return rng.choice(templates).format(*rng.choices(tokens, k=5))

    rule_templates = {
        "site": ("{}.{}/", "{}/{}", "{}.{}/{}/"),
        "pattern": ("{}-{}", "{}.*-{}", "/{}.*{}", ".{}/{}"),
    }
    rules = {
        (
            kind,
            fill_random_template(*rule_templates[kind]),
            rng.choice(["allow", "block"]),
        )
        for kind in rule_templates
        for _ in range(1500)
    }
    urls = [
        fill_random_template(
            "https://{}.{}/{}-{}", "http://{}.{}.{}/{}/{}", "https://{}-{}.{}/{}"
        )
        for _ in range(400)
    ]

    def compile_rule(kind: str, rule: str) -> re.Pattern:
        if kind == "site":
            return re.compile(rf"://([^/]*\.)?{re.escape(rule)}")
        token_boundary = r"(?!(?<=\w)\w)"
        return re.compile(
            token_boundary + ".*".join(map(re.escape, rule.split("*"))) + token_boundary
        )

    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            rule[0] != "site",
            -len(rule[1]),
            rule[2] != "block",
            rule[1],
        ),
    )
    compiled_rules = [
        (compile_rule(kind, rule), rule, action) for kind, rule, action in ranked_rules
    ]
    expected = [
        next(
            (rule for regex, *rule in compiled_rules if regex.search(url)),
            [None, "allow"],
        )
        for url in urls
    ]
    verdicts_df = evaluate_urls(
        create_small_dataframe(spark, enumerate(urls), PAGE_SCHEMA),
        create_small_dataframe(spark, rules, RULE_SCHEMA),
    )
    assert (
        list(
            map(
                list,
                verdicts_df.orderBy("row.page_id").select("rule", "verdict").collect(),
            )
        )
        == expected
    )
    assert len({rule for rule, _ in expected}) > 30


def test_patterns_and_precedence_without_broadcasts(spark, as_if_large):
    rules = [
        ("pattern", "casino", "block"),
        ("pattern", "casino", "block"),
        ("pattern", "casino-history", "allow"),
        ("pattern", "/Ads/*.gif?", "block"),
        ("pattern", "tie", "allow"),
        ("pattern", "tie", "block"),
        ("site", "Good.org", "allow"),
        ("site", "a.com/priv", "block"),
        ("site", None, "block"),
    ]
    expected = {
        "http://a.com/CASINO_win": ("casino", "block"),
        "http://a.com/casinos/casinoé": (None, "allow"),
        "http://casino-history.com": ("casino-history", "allow"),
        "http://casino-historyx.com": ("casino", "block"),
        "http://a.com/ads/x/y.gif?z": ("/Ads/*.gif?", "block"),
        "http://a.com/ads/x/y-gif?z": (None, "allow"),
        "http://a.com/private": ("a.com/priv", "block"),
        "http://a.com/tie": ("tie", "block"),
        "http://casino.good.org": ("Good.org", "allow"),
        "http://casino.good.org.uk": ("casino", "block"),
    }
    urls = [*expected, *["http://a.com/tie"] * 30]
    verdicts_df = evaluate_urls(
        create_small_dataframe(spark, enumerate(urls), PAGE_SCHEMA),
        create_small_dataframe(spark, rules, RULE_SCHEMA),
    )
    assert_same_rows(
        verdicts_df.select("row.url", "rule", "verdict").collect(),
        [(url, *expected[url]) for url in urls],
    )


def test_rules_are_indexed_by_rarest_whole_token(spark):
    tokens_df = create_small_dataframe(
        spark, [("com",)] * 5 + [("shop",)] * 2 + [("ads",)], "token string"
    )
    rules = [
        ("site", "shop.com/", "block"),
        ("pattern", "com/ads/unseen*", "block"),
        ("site", "new.com", "block"),
    ]
    index = (
        index_rules(create_small_dataframe(spark, rules, RULE_SCHEMA), tokens_df)
        .select("rule", "token")
        .collect()
    )
    assert dict(index) == {
        "shop.com/": "shop",
        "com/ads/unseen*": "ads",
        "new.com": "new",
    }


@pytest.mark.parametrize(
    "rule",
    [("pattern", "*bet*", "block"), ("site", "a.com", "deny"), ("regex", "a", "block")],
)
def test_rejects_invalid_rules(spark, rule):
    with pytest.raises(InputError, match="whole token"):
        index_rules(
            create_small_dataframe(spark, [rule], RULE_SCHEMA),
            create_small_dataframe(spark, [], "token string"),
        )


def test_filter_preserves_input_columns(spark):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [(1, "http://a.net/"), (2, None)], PAGE_SCHEMA)
    )
    assert (
        drop_blocked_pages(
            pages_df, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
        ).collect()
        == pages_df.collect()[1:]
    )


def test_empty_tables(spark):
    pages_df = create_small_dataframe(spark, [(1, "http://a.net/")], PAGE_SCHEMA)
    rules_df = create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    assert drop_blocked_pages(pages_df.limit(0), rules_df).collect() == []
    assert (
        drop_blocked_pages(pages_df, rules_df.limit(0)).collect() == pages_df.collect()
    )


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark):
    url_prefix = "https://example.com/" + "ad/" * 20_000
    pages_df = create_small_dataframe(
        spark,
        [(1, url_prefix + "ends"), (2, url_prefix + "ends/end")],
        "page_id bigint, url string",
    )
    rules_df = create_small_dataframe(
        spark, [("pattern", "/ad/*ad*ad*ad*end", "block")], RULE_SCHEMA
    )
    assert dict(
        evaluate_urls(pages_df, rules_df).select("row.page_id", "verdict").collect()
    ) == {1: "allow", 2: "block"}
