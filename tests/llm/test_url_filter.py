import posixpath
import random
import re
from fnmatch import fnmatchcase

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm.addresses import IRREGULAR_URL_PATTERN, canonicalize_url
from footfall.llm.plain_sql import URL_VERDICTS
from footfall.llm.queries import SITE_RULES, url_verdicts
from footfall.llm.url_filter import drop_blocked, classify_urls
from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.llm.corpora import (
    make_frame,
    sort_rows,
    physical_plan,
    collect_sorted,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string"


def normalise_host_and_path(host: str, path: str) -> tuple[str, str]:
    if not host + path:
        return "", ""
    trailing_slash = "/" if path.endswith(("/", "/.", "/..")) else ""
    return re.sub(r"\.+", ".", host).strip("."), re.sub(
        "/+", "/", posixpath.normpath(path or "/") + trailing_slash
    )


@settings(max_examples=1000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(["a", "é", ".", "/", "@", ":", "8", "%2e", "%41", "\n"]),
        max_size=8,
    ).map("".join)
)
def test_only_irregular_urls_need_canonicalization(url):
    assert (
        pc.match_substring_regex(url, IRREGULAR_URL_PATTERN).as_py()
        or canonicalize_url(url) == url
    )


def test_non_canonical_urls_do_not_bypass_patterns(spark):
    # The URLs and the password are synthetic test data.
    cases = [
        ("http://a.xxx:8080/", None, "block", "*.xxx"),
        ("http://a.%58xx./", None, "block", "*.xxx"),
        ("http://a.org/%77p-admin/users", None, "block", "*/wp-admin/*"),
        ("http://a.org/docs/..//./wp-login.php", None, "block", "*/wp-login.php"),
        (
            "http://user:word@example.com:443/x/%2E%2E/de/",
            None,
            "block",
            "example.com/de/",
        ),
        ("http://example.net:443/en/", None, "allow", "example.net/en/"),
        ("http://a.net", None, "block", "net/"),
        ("http://example.com/de/%61", "example.com/de/", "block", None),
        ("http://casino@a.org/wp-admin/../../../%ff", None, "allow", None),
    ]
    pages = make_frame(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)], SCHEMA
    )
    assert [row[3:] for row in sorted(classify_urls(pages, SITE_RULES).collect())] == [
        case[1:] for case in cases
    ]


def test_combined_glob_matching_agrees_with_fnmatch(spark):
    rng = random.Random(1)

    def random_string(parts, min_parts, max_parts) -> str:
        return "".join(rng.choices(parts, k=rng.randint(min_parts, max_parts)))

    glob_tokens = ["a", "b", "é", ".", "a", "b", "*", "?", "[ab]", "[!a-b]"]
    globs = {
        random_string(glob_tokens, 3, 7)
        + rng.choice(["", "/" + random_string(glob_tokens, 0, 5)]): "block"
        for _ in range(300)
    }
    host_paths = [
        (
            random_string("abé.", 0, 9),
            rng.choice(["", "/" + random_string("abé./", 0, 6)]),
        )
        for _ in range(1500)
    ]

    def find_longest_matching_glob(host: str, path: str) -> str | None:
        for glob in sorted(globs, key=lambda glob: (-len(glob), glob)):
            host_pattern, slash, path_pattern = glob.partition("/")
            if fnmatchcase(host, host_pattern) and (
                not slash or fnmatchcase(path, slash + path_pattern)
            ):
                return glob

    pages = make_frame(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(host_paths)
        ],
        SCHEMA,
    )
    expected = [
        find_longest_matching_glob(*normalise_host_and_path(*host_path))
        for host_path in host_paths
    ]
    assert [
        row.glob for row in sorted(classify_urls(pages, {}, globs).collect())
    ] == expected
    assert len(set(expected)) > 50 and None in expected


def test_query_matches_reference_sql(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    assert_same_rows(result, run_duckdb_sql(URL_VERDICTS, sample_dir))
    assert "Exchange" not in physical_plan(result) and "html" not in physical_plan(
        result
    )


def test_handles_edge_case_rows(spark):
    long_host = "a." * 20_000 + "net"
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/A?x=/y#z",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?to=/", "a.net", "", None, "block"),
        ("http://example.com?to=/de/", "example.com", "", None, "allow"),
        ("http://a.com/x.net/", "a.com", "/x.net/", None, "allow"),
        ("x://É.org/fr/\n://b.net/", "É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        (
            "http://casino.example.org/fr/",
            "casino.example.org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        ("http://casino.example.org/en/", "casino.example.org", "/en/", None, "block"),
        (
            "http://alphabets.example.org/casino",
            "alphabets.example.org",
            "/casino",
            None,
            "allow",
        ),
        (f"http://{long_host}/", long_host, "/", "net/", "block"),
    ] * 2
    pages = with_conflicting_columns(
        make_frame(spark, [(None, case[0]) for case in cases], SCHEMA)
    )
    assert collect_sorted(classify_urls(pages, SITE_RULES).drop("glob")) == sort_rows(
        (None, *case[1:]) for case in cases
    )
    allowed = drop_blocked(pages, SITE_RULES)
    assert collect_sorted(allowed.select("url", "host")) == sort_rows(
        (url, "extra") for url, *_, verdict in cases if verdict == "allow"
    )
    assert classify_urls(pages.limit(0), SITE_RULES).collect() == []


def test_block_takes_precedence_on_ties_and_default_is_allow(spark):
    pages = make_frame(spark, [(1, "http://a.b.c/de/x")], SCHEMA)
    assert (
        classify_urls(pages, {"b.c/": "allow", "c/de": "block"}).first().rule == "c/de"
    )
    assert classify_urls(pages, {"b.c": "block"}).first().verdict == "block"
    assert classify_urls(pages, {}, {}).first().verdict == "allow"
    with pytest.raises(ValueError):
        classify_urls(pages, {"b.c/": "deny"})
