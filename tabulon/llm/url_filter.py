"""URL allowlist and blocklist filtering.

Site rules and custom wildcard patterns are all expressed as globs over the canonical URL form `.host/path`, and are
matched in a single pass by the automaton in `globs.py`. The leading dot lets `*.example.org` match both that host
and its subdomains.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, translate

from tabulon.llm.globs import MAX_STATES, GlobAutomaton, escape, most_states
from tabulon.llm.tasks import BLOCK_SIZE, map_blocks, share

Verdict = Literal["allow", "block"]

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_OUTCOME_COLUMNS = ("rule", "verdict", "pattern")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs whose canonical form matches `pattern`. `name` is output in the `rule` column."""

    verdict: Verdict
    pattern: str
    name: str | None = None

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")


def build_site_rules(verdicts: dict[str, Verdict]) -> list[UrlRule]:
    """Build rules from entries like `example.org/docs/`, ordered longest first, then lexicographically.

    Each entry matches its host and all subdomains, with its path treated as a prefix.
    """
    rules = []
    for site in sorted(verdicts, key=lambda site: (-len(site), site)):
        host, slash, path = site.partition("/")
        host_pattern = f"*.{escape(host.encode().lower().decode())}"
        patterns = (
            [f"{host_pattern}/{escape(path)}**"]
            if slash
            else [host_pattern, f"{host_pattern}/**"]
        )
        rules += [UrlRule(verdicts[site], pattern, site) for pattern in patterns]
    return rules


def build_host_keyword_rules(keywords: Sequence[str]) -> list[UrlRule]:
    """Build rules that block hosts containing a keyword delimited by dots or hyphens."""
    return [
        UrlRule("block", f"*{left}{escape(keyword)}{right}**")
        for keyword in keywords
        for left in ".-"
        for right in ".-"
    ]


def _extract_url_part(group: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), _HOST_AND_PATH_PATTERN, group
    )


def _batch_rules_by_state_count(
    rules: Sequence[UrlRule], max_states: int
) -> Iterator[list[UrlRule]]:
    """Yield the rules in order, in batches of at most `max_states` states. An oversized rule gets its own batch."""
    batch, n_states = [], 0
    for rule in rules:
        if batch and n_states + most_states(rule.pattern) > max_states:
            yield batch
            batch, n_states = [], 0
        batch.append(rule)
        n_states += most_states(rule.pattern)
    if batch:
        yield batch


def _apply_rules(pages: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """Populate the outcome columns for pages that no earlier rule has matched."""
    compiled = GlobAutomaton.compile([rule.pattern for rule in rules])
    columns = zip(
        *((rule.name, rule.verdict, rule.pattern) for rule in rules), strict=True
    )
    get_compiled_rules = share(
        pages.sparkSession,
        (compiled, [pa.array(column, pa.string()) for column in columns]),
    )

    def match_urls(urls: pa.Array, *previous_outcomes: pa.Array) -> list[pa.Array]:
        automaton, outcomes = get_compiled_rules()
        rule_indices = pa.array(np.ma.masked_less(automaton.first_match(urls), 0))
        already_matched = previous_outcomes[-1].is_valid()
        return [
            pc.if_else(already_matched, old, new.take(rule_indices))
            for old, new in zip(previous_outcomes, outcomes, strict=True)
        ]

    canonical_url = concat(lit("."), "host", "path").cast("binary")
    output_schema = ", ".join(f"{name} string" for name in _OUTCOME_COLUMNS)
    block_size = max(1, min(BLOCK_SIZE, 4 * BLOCK_SIZE // len(compiled.start)))
    return map_blocks(
        pages,
        match_urls,
        [canonical_url, *map(col, _OUTCOME_COLUMNS)],
        output_schema,
        block_size=block_size,
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: Verdict = "allow",
    max_states: int = MAX_STATES,
) -> DataFrame:
    """Assign each row the `verdict` of the first rule that matches its `url`, or `default` if none does.

    Also adds `host` (after the first `://` up to `/`, `?` or `#`, ASCII-lowercased), `path` (from there up to `?`
    or `#`), and the matching rule's name and glob as `rule` and `pattern`, both null if unmatched. A URL that is
    null or has no `://` has an empty host and path. Rows are classified independently, so duplicates are preserved.

    `max_states` caps the states per automaton to limit broadcast size. Longer rule lists run in sequential batches.
    """
    url_parts = {
        "host": translate(
            _extract_url_part(1), _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()
        ),
        "path": _extract_url_part(2),
    }
    classified_df = pages.drop(*url_parts, *_OUTCOME_COLUMNS).withColumns(
        url_parts | dict.fromkeys(_OUTCOME_COLUMNS, lit(None).cast("string"))
    )
    for batch in _batch_rules_by_state_count(rules, max_states):
        classified_df = _apply_rules(classified_df, batch)
    return classified_df.withColumn("verdict", coalesce("verdict", lit(default)))
