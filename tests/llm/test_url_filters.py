# All hosts and pages here are synthetic test data.
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from lakemart.llm import links, queries
from lakemart.llm.settings import URL_RULES
from lakemart.llm.url_filters import filter_urls, create_rule_table
from tests.comparison import assert_same_rows

PAGES_SCHEMA = "url string, html string"
REDIRECTS_SCHEMA = "url string, target string"


def reference_rule_match(url, rules=URL_RULES):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), action == "allow", domain + prefix, action)
        for action, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, True, None, "allow"))[2:]


def test_url_filters_match_reference_on_corpus(spark, medium_data):
    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    actual = queries.url_filters(spark, medium_data).drop("blocked_by").collect()
    assert_same_rows(
        actual,
        [(page["page_id"], *reference_rule_match(page["url"])) for page in pages],
    )


def test_handles_edge_case_urls_column_collisions_and_empty_tables(spark, table):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http:///es/",
        "x://org",
        "x://org/",
        "x://borg/",
    ]
    urls += [
        "HTTP://A.Example.ORG/es/x?y#z",
        "http://É.org/ES/",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://a.net?to=http://b.com/de/",
        "http://a.com/de/\nx",
        "http://a.com/de/\nx",
    ]
    urls += ["http://example.org/en/12", f"http://{'a.' * 50_000}com/de/{'b' * 50_000}"]
    pages_df = table("url string, judged int, host int", [(url, 1, 2) for url in urls])
    rules_df = create_rule_table(spark, URL_RULES)
    actual = filter_urls(pages_df, rules_df).drop("blocked_by").collect()
    assert_same_rows(actual, [(url, 1, *reference_rule_match(url)) for url in urls])
    assert filter_urls(table(PAGES_SCHEMA, []), rules_df).collect() == []
    assert (
        filter_urls(pages_df, create_rule_table(spark, []))
        .filter("verdict = 'block'")
        .isEmpty()
    )


def test_many_nested_and_conflicting_rules_match_reference(spark, table):
    rng = random.Random(0)
    hosts = ["test", "hot.test", "a.hot.test", "b.a.hot.test", "other.example"]

    def random_path(min_length):
        return "/" + "".join(rng.choices("aé/", k=rng.randrange(min_length, 9)))

    rules = [
        (rng.choice(["allow", "block"]), rng.choice(hosts[:3]), random_path(3))
        for _ in range(800)
    ]
    rules.append(("block", "b.a.hot.test", ""))
    urls = [f"http://{rng.choice(hosts)}{random_path(0)}?page={i}" for i in range(2000)]
    actual_df = filter_urls(
        table("url string", list(zip(urls))), create_rule_table(spark, rules)
    )
    expected = [(url, *reference_rule_match(url, rules)) for url in urls]
    assert_same_rows(actual_df.drop("blocked_by").collect(), expected)


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark, table):
    def canonical_html(target):
        return f'<head><LINK href="{target}" rel="canonical"></head>'

    meta_refresh = "<meta http-equiv=Refresh content=\"0; URL='../copy?utm_source=x'\">"
    ignored_html = f"<!-- {canonical_html('//bad.test/a')} --><script>'{canonical_html('//bad.test/a')}'</script>"
    pages = {
        "https://mirror.test/copy": (canonical_html("//www.bad.test/a/"), "bad.test/"),
        "http://mirror.test/old/page": (meta_refresh, "bad.test/"),
        "http://short.test/1": (None, "bad.test/"),
        "http://good.test/a": (canonical_html("http://bad.test/a"), None),
        "http://bad.test/b": (canonical_html("http://good.test/b"), "bad.test/"),
        "http://bad.test/fine": ("", None),
        "http://clean.test/": (
            ignored_html + '<link rel="icon" href="//bad.test/a">',
            None,
        ),
        "http://clean.test/loop": (canonical_html("#top"), None),
    }
    redirects = [
        ("http://short.test/1", "http://hop.test"),
        (None, "http://bad.test/a"),
    ]
    redirects += [("https://hop.test/", "http://mirror.test/copy#top")] * 2
    rules = [
        ("block", "BAD.test", "/"),
        ("allow", "good.test", "/"),
        ("block", None, "/"),
    ]
    rules += [("allow", "bad.test", "/fine"), ("block", "bad.test", "/fine")]
    actual_df = filter_urls(
        table(PAGES_SCHEMA, [(url, html) for url, (html, _) in pages.items()]),
        create_rule_table(spark, rules),
        table(REDIRECTS_SCHEMA, redirects),
    )
    expected = [
        (url, "block" if rule else "allow", rule) for url, (_, rule) in pages.items()
    ]
    assert_same_rows(
        actual_df.select("url", "verdict", "blocked_by").collect(), expected
    )


def test_handles_long_redirect_chain_and_skewed_targets(spark, table):
    chain = [(f"http://c.test/{i}", f"http://c.test/{i + 1}") for i in range(200)]
    star = [(f"http://s.test/{i}", "http://c.test/0") for i in range(3000)]
    disconnected = [(f"http://a.test/{i}", "http://a.test/") for i in range(3000)]
    redirects_df = table(REDIRECTS_SCHEMA, chain + star + disconnected)
    rules_df = create_rule_table(spark, [("block", "c.test", "/200")])
    actual_df = filter_urls(redirects_df.select("url"), rules_df, redirects_df)
    expected = [
        ("c.test", "block", 200),
        ("s.test", "block", 3000),
        ("a.test", "allow", 3000),
    ]
    assert_same_rows(actual_df.groupBy("host", "verdict").count().collect(), expected)


def test_resolves_references_against_base_url(table):
    expected = {
        "x": "https://a.test/b/x",
        "./x/../y?z": "https://a.test/b/y?z",
        "../../../x": "https://a.test/x",
        "/x/": "https://a.test/x/",
        "?other": "https://a.test/b/c?other",
        "//d.test/x": "https://d.test/x",
        "ftp://d.test": "ftp://d.test",
    }
    resolved_url = links.resolve_url(lit("https://a.test/b/c?q"), col("reference"))
    references_df = table("reference string", list(zip(expected)))
    assert dict(references_df.select("reference", resolved_url).collect()) == expected


def test_rejects_unknown_action(spark, table):
    with pytest.raises(ValueError, match="allow or block"):
        filter_urls(
            table(PAGES_SCHEMA, []), create_rule_table(spark, [("deny", "a.test", "/")])
        )
