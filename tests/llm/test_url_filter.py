import random
import re

from artloom.llm.queries import URL_RULES
from artloom.llm.url_filter import filter_urls, create_rules_df
from tests.compare import assert_rows
from tests.inspection import get_plan
from tests.llm import brute_force
from tests.llm.samples import with_conflicting_columns

# All URLs in this file are made up.
PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_longest_matching_rule_takes_precedence(spark, table):
    cases = [
        (
            "https://WWW.Example.COM/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
        ("ftp://É.NET/fr/\n1", "É.net", "/fr/\n1", "net/fr/", "block"),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
        ("file:///es/", "", "/es/", None, "allow"),
        ("x.net/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases.append(cases[1])
    pages_df = with_conflicting_columns(
        table(PAGES_SCHEMA, [(None, case[0], None) for case in cases]), "host", "alias"
    )
    result_df = filter_urls(pages_df, create_rules_df(spark, URL_RULES))
    assert_rows(
        result_df.select("host", "path", "rule", "verdict"),
        [case[1:] for case in cases],
    )
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", get_plan(result_df)
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(table):
    cases = [
        ("http://a.org/1", '<link rel="canonical" href="https://bad.org/x">', "block"),
        (
            "http://a.org/2",
            "<p>filler</p>" * 50_000 + "<LINK HREF=//A.org/1#top REL=canonical>",
            "block",
        ),
        (
            "http://a.org/d/3",
            """<meta http-equiv="refresh" content="0; URL='../2?utm_source=feed'">""",
            "block",
        ),
        ("https://a.org/1?gclid=7", "", "block"),
        ("http://good.org/", '<link rel="canonical" href="http://bad.org/x">', "allow"),
        ("http://a.org/1?page=2", None, "allow"),
        (
            "http://a.org/4",
            '<!-- <link rel="canonical" href="/1"> --><link rel="stylesheet" href="/1">',
            "allow",
        ),
        ("http://a.org/5", '<link rel="canonical" href="6">', "allow"),
        ("http://hop.org/0", None, "block"),
        ("http://tie.org/", None, "allow"),
        (None, '<link rel="canonical" href="http://bad.org/x">', "allow"),
    ]
    redirect_chain = [(f"http://hop.org/{hop}", f"/{hop + 1}") for hop in range(30)]
    redirects_df = table(
        "source string, target string",
        [*redirect_chain, ("http://hop.org/30", "http://a.org/1"), (None, None)],
    )
    rules = [
        ("block", "BAD.org", None),
        ("allow", "good.org", "/"),
        ("block", None, "/"),
        (None, "org", "/"),
    ]
    rules += [("block", "tie.org", "/"), ("allow", "tie.org", "/")]
    rules = table("action string, host string, path string", rules)
    result_df = filter_urls(
        table(PAGES_SCHEMA, [(i, *case[:2]) for i, case in enumerate(cases)]),
        rules,
        redirects_df,
    )
    expected = [
        (i, verdict, "bad.org/x" if verdict == "block" else None)
        for i, (_, _, verdict) in enumerate(cases)
    ]
    assert_rows(result_df.select("page_id", "verdict", "blocked_by"), expected)


def test_propagation_matches_connected_components_of_random_graph(spark, table):
    rng = random.Random(5)
    urls = [
        f"http://{rng.choices(['bad', 'good', 'plain'], [1, 2, 20])[0]}.org/{page_id}"
        for page_id in range(400)
    ]
    canonical_targets, redirect_targets = (
        {page_id: rng.randrange(400) for page_id in rng.sample(range(400), 90)}
        for _ in range(2)
    )
    html_by_page = {
        page_id: f'<link rel="canonical" href="{urls[target]}">'
        for page_id, target in canonical_targets.items()
    }
    pages_df = table(
        PAGES_SCHEMA,
        [(page_id, url, html_by_page.get(page_id)) for page_id, url in enumerate(urls)],
    )
    redirects_df = table(
        "source string, target string",
        [(urls[page_id], urls[target]) for page_id, target in redirect_targets.items()],
    )
    result_df = filter_urls(
        pages_df,
        create_rules_df(spark, [("block", "bad.org", "/"), ("allow", "good.org", "/")]),
        redirects_df,
    )

    components = brute_force.links_and_components(
        range(400), [*canonical_targets.items(), *redirect_targets.items()]
    )
    blocked_components = {
        components[page_id][1] for page_id, url in enumerate(urls) if "bad" in url
    }
    expected_blocked = [
        (page_id,)
        for page_id, url in enumerate(urls)
        if components[page_id][1] in blocked_components and "good" not in url
    ]
    assert len(expected_blocked) > 1.5 * sum("bad" in url for url in urls)
    assert_rows(
        result_df.where("verdict = 'block'").select("page_id"), expected_blocked
    )


def test_empty_inputs(spark, table):
    assert filter_urls(
        table(PAGES_SCHEMA, []), create_rules_df(spark, URL_RULES)
    ).isEmpty()
    assert (
        filter_urls(
            table(PAGES_SCHEMA, [(1, "http://x.net/es/", "")]),
            create_rules_df(spark, []),
        )
        .first()
        .verdict
        == "allow"
    )
