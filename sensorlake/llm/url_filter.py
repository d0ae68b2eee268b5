"""URL filtering by host and path rules and by a blocklist that may be far too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from sensorlake.operators.joins import broadcast_if_small
from sensorlake.sources.scratch import materialize


@dataclass(frozen=True)
class UrlRule:
    """An `allow` or `block` rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


# Query parameters used only for referral and campaign tracking.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|$)"

_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# A Bloom filter block is one cache line of eight 64-bit words. A URL sets one bit in each word.
_BLOOM_WORD_COLUMNS = [f"word_{index}" for index in range(8)]


def extract_host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to `/`, `?`, `#` or the end), ASCII-lowercased; empty if missing."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return translate(_extract_url_part(url, 1), letters.upper(), letters)


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?`, `#` or the end)."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_idx)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, fragment, repeated and trailing slashes and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", "")
    path = regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))


def _bloom_block_index(num_blocks: int) -> Column:
    return pmod(xxhash64("canonical_url"), lit(num_blocks)).alias("block")


def _bits() -> dict[str, Column]:
    """Return a URL's single-bit mask for each word of its block, using a hash independent of the block hash."""
    bit_hash = xxhash64(lit("bits"), "canonical_url")
    return {
        word: call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int"),
        )
        for i, word in enumerate(_BLOOM_WORD_COLUMNS)
    }


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name),
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, canonical_url, possible_hit and listed for each (page_id, url) row.

    The longest matching rule takes precedence, with ties going to `block`. If no rule matches, a page is blocked when
    it is `listed`, meaning its canonical URL equals that of a blocklist `url`.

    The blocklist is aggregated into a blocked Bloom filter (Putze et al., 2007), stored as one row per block. Each
    page probes one block; only a `possible_hit` goes on to the exact hash join with the blocklist, which removes false
    positives (about 0.1% at 16 bits per URL). If the filter is small enough to broadcast, the other pages are never
    shuffled; otherwise the lookup is a shuffle join. Adaptive query execution handles skewed URLs in both joins.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Such URLs are ignored in the
    blocklist, as are duplicates. Pages are evaluated independently, so null or duplicate ids are safe.
    """
    canonical = canonical_url(col("url")).alias("canonical_url")
    blocked_urls = materialize(blocklist.select(canonical).distinct()).dropna()
    num_blocks = (
        blocked_urls.count() * bits_per_url // (64 * len(_BLOOM_WORD_COLUMNS)) + 1
    )
    masks = _bits()
    bloom = materialize(
        blocked_urls.groupBy(_bloom_block_index(num_blocks)).agg(
            *(bit_or(masks[word]).alias(word) for word in _BLOOM_WORD_COLUMNS)
        )
    )

    url = col("url")
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical,
    )
    all_bits_set = reduce(
        lambda a, b: a & b,
        (col(word).bitwiseAND(masks[word]) != 0 for word in _BLOOM_WORD_COLUMNS),
    )
    possible_hit = coalesce(col("canonical_url").isNotNull() & all_bits_set, lit(False))
    probed = materialize(
        parsed.select("*", _bloom_block_index(num_blocks))
        .join(broadcast_if_small(bloom), "block", "left")
        .select(*parsed.columns, possible_hit.alias("possible_hit"))
    )
    blocklist_lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified = (
        probed.filter("possible_hit")
        .join(blocklist_lookup, "canonical_url", "left")
        .fillna({"listed": False})
    )
    all_pages = (
        probed.filter("NOT possible_hit")
        .withColumn("listed", lit(False))
        .unionByName(verified)
    )
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    return all_pages.withColumn("fitting", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        col("fitting.name").alias("rule"),
        coalesce("fitting.verdict", blocklist_verdict).alias("verdict"),
        "canonical_url",
        "possible_hit",
        "listed",
    )
