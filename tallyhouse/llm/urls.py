"""Allow or block crawled pages by matching their URLs against glob rules.

All rules are compiled into one Shift-And automaton. Each rule takes one bit per character, and a few machine words
track the state of every rule at once, so each URL is matched in a single pass with no backtracking.
"""

import re
from collections.abc import Sequence
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    pandas_udf,
    regexp_extract,
    translate,
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
GLOB_TOKEN_PATTERN = re.compile(r"\*+|\\.|.", re.DOTALL)

BIT_MASKS = 1 << np.arange(64, dtype=np.uint64)
MAX_AUTOMATON_BYTES = 256 << 20
STATE_WORDS_PER_BATCH = 1 << 19


class UrlRule(NamedTuple):
    """A glob rule that must match the entire canonical URL: a dot, the host and the path, e.g. ``.example.com/a``.

    ``?`` matches one character and ``*`` any sequence of characters, both excluding ``/``. ``**`` also matches ``/``,
    and a backslash escapes the next character. The leading dot lets ``*.example.com/**`` match both the domain
    itself and its subdomains.
    """

    verdict: str
    glob: str
    name: str | None = None


# The crawl's site policy, as (verdict, host, path prefix) entries.
SITE_POLICY = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Hosts and paths with no useful text content. These rules apply only when no site policy entry matches.
URL_BLOCKLIST = (
    UrlRule("block", "*casino**"),
    UrlRule("block", "*.ads.**"),
    UrlRule("block", "*.ads-**"),
    UrlRule("block", "**/login"),
    UrlRule("block", "**/cart/**"),
    UrlRule("block", "**/wp-admin/**"),
    UrlRule("block", "**/*.exe"),
    UrlRule("block", "**/*.zip"),
    UrlRule("block", "**/*.mp?"),
)


def build_site_rules(policy: Sequence[tuple[str, str, str]]) -> list[UrlRule]:
    """Convert (verdict, host, path prefix) entries to glob rules covering each host and its subdomains.

    Rules are sorted longest first. Among matching entries of equal length, the first listed takes precedence.
    """
    rules = []
    for verdict, host, path in policy:
        if not path.startswith("/"):
            raise ValueError(
                f"the path prefix of {host} must start with a slash: {path!r}"
            )
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", host + path)
        rules.append(UrlRule(verdict, f"*.{escaped}**", host + path))
    return sorted(rules, key=lambda rule: -len(rule.name))


def compile_globs(globs: Sequence[str]) -> SimpleNamespace:
    """Compile globs into Shift-And bitmasks, stored as rows of 64-bit words.

    Each glob has a start state plus one state per character it consumes. On each input character, an active state
    shifts up one bit where ``advance`` allows it and remains active where ``stay`` does (the self-loop of a star).
    No transition advances into a start state, so state bits never carry over from one glob to the next.
    """
    alphabet = sorted({ord(char) for glob in globs for char in glob} | {ord("/")})
    char_to_symbol = {
        chr(code_point): symbol for symbol, code_point in enumerate(alphabet)
    }
    all_symbols = np.arange(
        len(alphabet) + 1
    )  # the last symbol represents any character outside the alphabet
    non_slash = all_symbols[all_symbols != char_to_symbol["/"]]

    num_words = sum(len(glob) + 1 for glob in globs) // 64 + 1
    if 16 * len(all_symbols) * num_words > MAX_AUTOMATON_BYTES:
        raise ValueError(
            "the rules are too many to broadcast as one automaton; apply them in several lists"
        )
    advance, stay = np.zeros((2, len(all_symbols), num_words), np.uint64)
    start, accept = np.zeros((2, num_words), np.uint64)

    state, final_states = 0, []
    for glob in globs:
        start[state // 64] |= BIT_MASKS[state % 64]
        for token in GLOB_TOKEN_PATTERN.findall(glob):
            if token.startswith("*"):
                stay[
                    non_slash if token == "*" else all_symbols, state // 64
                ] |= BIT_MASKS[state % 64]
            else:
                state += 1
                advance[
                    non_slash if token == "?" else char_to_symbol[token[-1]],
                    state // 64,
                ] |= BIT_MASKS[state % 64]
        accept[state // 64] |= BIT_MASKS[state % 64]
        final_states.append(state)
        state += 1
    masks = {"advance": advance, "stay": stay, "start": start, "accept": accept}
    return SimpleNamespace(
        alphabet=np.array(alphabet), final=np.array(final_states), **masks
    )


def find_first_match(automaton: SimpleNamespace, urls: Sequence[str]) -> np.ndarray:
    """Return the index of the first glob that fully matches each URL, or -1 if none does."""
    alphabet = automaton.alphabet
    lengths = np.array([len(url) for url in urls])
    code_points = np.frombuffer("".join(urls).encode("utf-32-le"), "<u4")
    symbols = np.where(
        np.isin(code_points, alphabet),
        np.searchsorted(alphabet, code_points),
        len(alphabet),
    )

    # Sort by length so that the URLs with characters remaining are always the trailing rows.
    order = np.argsort(lengths)
    offsets = (np.cumsum(lengths) - lengths)[order]
    states = np.tile(automaton.start, (len(urls), 1))
    for position, num_finished in enumerate(
        np.searchsorted(lengths[order], np.arange(lengths.max()), side="right")
    ):
        active = states[num_finished:]
        symbol = symbols[offsets[num_finished:] + position]
        shifted = active << 1
        shifted[:, 1:] |= active[:, :-1] >> 63
        states[num_finished:] = (shifted & automaton.advance[symbol]) | (
            active & automaton.stay[symbol]
        )

    accepted = (states & automaton.accept)[np.argsort(order)]
    word_index = (accepted != 0).argmax(axis=1)
    word = accepted[np.arange(len(urls)), word_index]
    lowest_state = 64 * word_index + np.bitwise_count(~word & (word - 1))
    return np.where(word != 0, np.searchsorted(automaton.final, lowest_state), -1)


def filter_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], default: str = "allow"
) -> DataFrame:
    """Label each row with the first rule that matches its ``url``, without a shuffle.

    Adds ``host`` (after the first ``://``, ASCII-lowercased), ``path`` (without query or fragment), the matching
    rule's name and pattern as ``rule`` and ``glob``, and its ``verdict`` (``default`` if no rule matches).
    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are preserved, and existing columns
    with any of these five names are replaced. URLs are never truncated. Empty input returns no rows.
    """
    outcomes = pd.DataFrame(
        [*rules, UrlRule(default, None)], columns=["verdict", "glob", "rule"]
    )
    rules_bc = pages_df.sparkSession.sparkContext.broadcast(
        (compile_globs([rule.glob for rule in rules]), outcomes)
    )

    @pandas_udf("verdict string, glob string, rule string")
    def match_rules(urls: pd.Series) -> pd.DataFrame:
        automaton, outcome_table = rules_bc.value
        batch_size = max(1, STATE_WORDS_PER_BATCH // len(automaton.start))
        matches = np.empty(len(urls), int)
        for start in range(0, len(urls), batch_size):
            matches[start : start + batch_size] = find_first_match(
                automaton, urls.iloc[start : start + batch_size].tolist()
            )
        return outcome_table.iloc[matches].reset_index(drop=True)

    url = coalesce("url", lit(""))
    parsed_df = pages_df.withColumns(
        {
            "host": translate(
                regexp_extract(url, URL_PARTS_PATTERN, 1),
                ASCII_UPPERCASE,
                ASCII_UPPERCASE.lower(),
            ),
            "path": regexp_extract(url, URL_PARTS_PATTERN, 2),
        }
    )
    matched_rule = match_rules(concat(lit("."), "host", "path"))
    return parsed_df.withColumns(
        {name: matched_rule[name] for name in ("rule", "verdict", "glob")}
    )


def page_url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each crawled page's verdict from the longest matching site rule, falling back to the URL blocklist."""
    pages_df = spark.read.parquet(f"{source}/pages.parquet")
    verdicts_df = filter_urls(
        pages_df.select("page_id", "url"),
        [*build_site_rules(SITE_POLICY), *URL_BLOCKLIST],
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict", "glob")
