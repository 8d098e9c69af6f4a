"""Filter pages with URL allow and block rules.

URLs are matched on the lowercased host followed by the path, without scheme, query or fragment. Site rules and
glob patterns are compiled into one bit-parallel automaton, which matches each URL in the task that scans it. The
few non-canonical URLs are matched again in canonical form, so a port, an escape or a `..` cannot bypass a
pattern. No shuffle is required.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.addresses import IRREGULAR_URL_PATTERN, canonicalize_url, lower_host
from footfall.llm.corpus import clean_text
from footfall.llm.globs import Automaton, Step, literal_steps
from footfall.llm.tasks import ship_library

ALLOW, BLOCK = "allow", "block"

# The masks are broadcast to every executor, so rule sets that need more bytes than this are rejected.
MAX_AUTOMATON_BYTES = 128 * 2**20

# Gambling, adult, pharma and advertising hosts, and paths with no natural-language content.
DEFAULT_BLOCKLIST = dict.fromkeys(
    """
    *casino* *poker* *jackpot* bets[.-]* *[.-]bets[.-]* betting[.-]* *[.-]betting[.-]*
    *porn* *.xxx xxx[.-]* *[.-]xxx[.-]* adult[.-]* *[.-]adult[.-]*
    *viagra* pills[.-]* *[.-]pills[.-]*
    ads[.-]* *[.-]ads[.-]* *adserver* spam[.-]* *[.-]spam[.-]*
    */wp-admin/* */wp-login.php */cgi-bin/* */*.exe */*.apk */*.torrent
    """.split(),
    BLOCK,
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_GLOB_TOKEN = re.compile(
    r"(?P<star>\*+)|(?P<any>\?)|\[(?P<not>!?)(?P<set>[^]]+)]|(?P<plain>.)", re.DOTALL
)
_SET_MEMBER = re.compile(r"(.)(?:-(.))?", re.DOTALL)
_SLASH = [("/", "/")]


def classify_urls(
    pages: DataFrame,
    sites: Mapping[str, str],
    globs: Mapping[str, str] = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Return each row's `page_id`, `host`, `path`, matching site `rule` or else `glob`, and `verdict`.

    Values in both mappings are 'allow' or 'block'. A site rule such as `example.net/en/` matches that host and its
    subdomains when the path has that prefix. A glob may use `*`, `?`, `[a-z]` and `[!a-z]`; the part before its
    first slash matches the host, and without a slash any path matches. Site rules take precedence over globs, then
    longer rules over shorter ones, then 'block' over 'allow'. Unmatched URLs are allowed.

    `rule` is the site rule that matches the raw URL. If there is none, the canonical URL determines the verdict,
    and `glob` holds whichever glob or site rule matches it.

    The host runs from the first `://` to the next `/`, `?` or `#`. A null `url`, or one without `://`, has an
    empty host and path. URLs are never truncated. Rows are classified independently, so null or duplicate ids
    pass through and empty input produces empty output. Other columns are ignored.
    """
    classified_df = _apply_rules(pages, F.col("page_id"), sites, globs)
    return classified_df.select(
        F.col("carried").alias("page_id"), "host", "path", "ruling.*"
    )


def drop_blocked(
    pages: DataFrame,
    sites: Mapping[str, str],
    globs: Mapping[str, str] = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Return the rows that `classify_urls` allows, preserving all columns."""
    return (
        _apply_rules(pages, F.struct("*"), sites, globs)
        .where(F.col("ruling.verdict") == ALLOW)
        .select("carried.*")
    )


def _apply_rules(
    pages: DataFrame,
    passthrough: Column,
    sites: Mapping[str, str],
    globs: Mapping[str, str],
) -> DataFrame:
    ship_library(pages.sparkSession)
    broadcast_rules = pages.sparkSession.sparkContext.broadcast(
        _compile_rules(sites, globs)
    )

    @F.arrow_udf("rule string, verdict string, glob string")
    def match_rules(urls: pa.Array) -> pa.Array:
        return broadcast_rules.value.judge(urls)

    host = F.translate(
        F.regexp_extract(clean_text("url"), _URL_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    path = F.regexp_extract(clean_text("url"), _URL_PATTERN, 2)
    parsed_df = pages.select(
        passthrough.alias("carried"), host.alias("host"), path.alias("path")
    )
    return parsed_df.withColumn("ruling", match_rules(F.concat("host", "path")))


@dataclass(frozen=True)
class _CompiledRules:
    """All patterns in precedence order, with their results in `rulings` after the no-match result at index 0."""

    automaton: Automaton
    rulings: pa.StructArray

    def judge(self, urls: pa.Array) -> pa.StructArray:
        raw_urls = urls.to_numpy(zero_copy_only=False)
        matches = self.automaton.first_matches(raw_urls) + 1
        rule = self.rulings.field("rule").take(matches)
        needs_rematch = pc.and_(
            rule.is_null(), pc.match_substring_regex(urls, IRREGULAR_URL_PATTERN)
        ).to_numpy(zero_copy_only=False)
        matches[needs_rematch] = (
            self.automaton.first_matches(
                [canonicalize_url(url) for url in raw_urls[needs_rematch]]
            )
            + 1
        )
        site, verdict, glob = self.rulings.take(matches).flatten()
        fallback_rule = pc.if_else(rule.is_null(), pc.coalesce(site, glob), None)
        return pa.StructArray.from_arrays(
            [rule, verdict, fallback_rule], fields=list(self.rulings.type)
        )


def _compile_rules(
    sites: Mapping[str, str], globs: Mapping[str, str]
) -> _CompiledRules:
    patterns, results = [], [{"verdict": ALLOW}]
    for rule_type, rules, build_patterns in (
        ("rule", sites, _site_patterns),
        ("glob", globs, _glob_patterns),
    ):
        for rule in sorted(
            rules, key=lambda text: (-len(text), rules[text] != BLOCK, text)
        ):
            if rules[rule] not in (ALLOW, BLOCK):
                raise ValueError(
                    f"{rule} must be '{ALLOW}' or '{BLOCK}', not {rules[rule]!r}"
                )
            host, slash, path = rule.partition("/")
            for pattern in build_patterns(lower_host(host), slash + path):
                patterns.append(pattern)
                results.append({rule_type: rule, "verdict": rules[rule]})
    automaton = Automaton(patterns)
    if automaton.size > MAX_AUTOMATON_BYTES:
        raise ValueError(
            f"the rules need {automaton.size} bytes of masks; apply them in several passes"
        )
    return _CompiledRules(
        automaton,
        pa.array(
            results, pa.struct(dict.fromkeys(("rule", "verdict", "glob"), pa.string()))
        ),
    )


def _site_patterns(host: str, path: str) -> list[list[Step]]:
    if path:
        patterns = [[*literal_steps(host + path), Step(repeated=True)]]
    else:
        patterns = _with_any_path(literal_steps(host))
    return [
        *patterns,
        *(
            [Step(excluded=_SLASH, repeated=True), *literal_steps("."), *pattern]
            for pattern in patterns
        ),
    ]


def _glob_patterns(host: str, path: str) -> list[list[Step]]:
    host_steps = [
        step._replace(excluded=[*step.excluded, *_SLASH]) for step in _parse_glob(host)
    ]
    return [host_steps + _parse_glob(path)] if path else _with_any_path(host_steps)


def _with_any_path(host: list[Step]) -> list[list[Step]]:
    return [host, [*host, *literal_steps("/"), Step(repeated=True)]]


def _parse_glob(glob: str) -> list[Step]:
    steps = []
    for token in _GLOB_TOKEN.finditer(glob):
        if token["set"]:
            ranges = [
                (low, high or low) for low, high in _SET_MEMBER.findall(token["set"])
            ]
            steps.append(Step(excluded=ranges) if token["not"] else Step(ranges))
        else:
            steps += (
                literal_steps(token["plain"])
                if token["plain"]
                else [Step(repeated=bool(token["star"]))]
            )
    return steps
