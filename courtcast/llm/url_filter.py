"""Classify URLs with static rules, falling back to a tree of path templates learned per host.

The tree is expanded one branch point at a time, for all hosts at once, until every path is consumed. Each pass uses
only count aggregations and joins, so even a very large host never has to fit in one task. A pass processes one narrow
row per unresolved segment, so its cost is linear in path length, and completed paths add no further cost.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtcast.core.joins import lookup
from courtcast.core.workspace import new_scratch_path, stage
from courtcast.llm.expressions import ascii_lower, bind, word_count
from courtcast.llm.quality_rules import SYMBOL_PATTERN

ALLOW, BLOCK = "allow", "block"
ANY_SEGMENT, ANY_REST = "*", "**"

# Keywords that indicate gambling, pharma spam, adult and advertising sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Matches id-like parts of a segment: UUIDs, long hexadecimal numbers and any decimal number.
_ID_PATTERN = (
    "[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{16,}|[0-9]+"
)
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for inferring and rejecting path templates.

    - A segment with fewer than `min_pages` pages under its parent is treated as variable and becomes a wildcard.
    - A labelled branch whose bad-page rate is within `merge_z` standard errors of its siblings' also becomes a
      wildcard, and their subtrees are merged.
    - Path depth is unlimited by default. If `max_depth` is set, deeper segments collapse into one wildcard.
    - A template is rejected when its purity is at least `block_purity`. Purity is its bad-page rate, smoothed with a
      pseudo-count of `prior_pages` pages at the corpus-wide rate.
    """

    min_pages: int = 3
    merge_z: float = 2.5
    max_depth: int | None = None
    prior_pages: float = 2.0
    block_purity: float = 0.7


def is_bad_page(html: Column) -> Column:
    """Flag pages whose visible text contains a spam word, or too many symbols or repeated exclamation marks.

    Returns null for a page that was not fetched.
    """

    def is_spam_or_noisy(text: Column) -> Column:
        noise_count = F.regexp_count(text, F.lit(f"{SYMBOL_PATTERN}|!!"))
        return text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b") | (
            4 * noise_count > word_count(text)
        )

    return bind(
        F.regexp_replace(html, rf"{_MARKUP_PATTERN}|&#?\w+;", " "), is_spam_or_noisy
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each page's URL, returning page_id, host, path, rule, verdict, template and purity per input row.

    `is_bad` is the page label, or null for unlabelled pages. The host is parsed after the first `://` in `url` and
    ASCII-lowercased; the path ends before `?` or `#`. URLs that are null or lack `://` get an empty host and path, and
    are classified as one group. The longest matching rule takes precedence, with ties going to the earlier rule. If no
    rule matches, the template decides; templates with no labelled pages are allowed. Paths may be of any length.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        is_bad.alias("bad"),
    )
    parsed = stage(
        parsed.withColumn("shape", _normalise_path(F.col("path"), settings.max_depth))
    )
    counts = (
        F.count("*").alias("pages"),
        F.count("bad").alias("labelled"),
        F.count_if("bad").alias("bad"),
    )
    shapes = (
        parsed.groupBy("host", "shape")
        .agg(*counts)
        .withColumn("shape_id", F.monotonically_increasing_id())
    )
    templates = _evaluate_templates(stage(shapes), settings)
    rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    verdict = F.coalesce(
        rule["verdict"], F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    )
    return lookup(parsed, templates, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        return F.when(
            matches,
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, sorted_rules),
        F.lit(None).cast("struct<name: string, verdict: string>"),
    )


def _normalise_path(path: Column, max_depth: int | None) -> Column:
    """Replace ids and any segments beyond `max_depth` with wildcards, giving the path's `shape`."""
    without_ids = F.regexp_replace(path, _ID_PATTERN, ANY_SEGMENT)
    if max_depth is None:
        return without_ids
    return F.regexp_replace(
        without_ids, f"(?s)^((?:/[^/]*+){{{max_depth}}})/.*", f"$1/{ANY_REST}"
    )


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _evaluate_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the template, its purity and a `rejected` flag for each host and shape."""
    _, num_labelled, num_bad = shapes.agg(*_sum_counts()).first()
    shapes = stage(
        shapes.join(_infer_templates(shapes, settings), "shape_id", "left").fillna(
            {"template": ""}
        )
    )
    prior_bad = settings.prior_pages * (num_bad / num_labelled if num_labelled else 0)
    purity = F.try_divide(
        F.sum("bad") + prior_bad, F.sum("labelled") + settings.prior_pages
    )
    is_rejected = (F.sum("labelled") > 0) & (purity >= settings.block_purity)
    verdicts = shapes.groupBy("host", "template").agg(
        purity.alias("purity"), is_rejected.alias("rejected")
    )
    return lookup(
        shapes.drop("shape_id", *_COUNT_COLUMNS), verdicts, ["host", "template"]
    )


def _infer_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Infer the template for each shape_id with a non-empty path."""
    segments = F.posexplode(F.split("shape", "/")).alias("level", "segment")
    pending = shapes.withColumn("stem", F.unhex(F.md5("host"))).select(
        "shape_id", "stem", *_COUNT_COLUMNS, segments
    )
    pending = stage(pending.where(F.col("level") > 0))
    scratch_dir = new_scratch_path(shapes.sparkSession, "templates")
    while True:
        resolved, pending = _expand_template_prefixes(pending, settings)
        resolved.write.parquet(scratch_dir, mode="append")
        if pending.isEmpty():
            break
    sorted_segments = F.sort_array(F.collect_list(F.struct("level", "step")))["step"]
    paths = (
        shapes.sparkSession.read.schema(resolved.schema)
        .parquet(scratch_dir)
        .groupBy("shape_id")
    )
    return paths.agg(F.concat_ws("/", F.lit(""), sorted_segments).alias("template"))


def _expand_template_prefixes(
    segments: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame]:
    """Resolve segments up to each prefix's next branch point, and return the resolved and remaining segments.

    `stem` is a hash of the host and template prefix. Its pages share a path until the next branch point, so all levels
    up to it are tested in one pass. A segment stays literal if its branch is distinctive, or else becomes a wildcard.
    """
    node_keys = ["stem", "level"]
    branch_keys = ["stem", "level", "segment"]
    branches = segments.groupBy(*branch_keys).agg(*_sum_counts())
    frequent = branches.where(
        (F.col("pages") >= settings.min_pages) & (F.col("segment") != ANY_SEGMENT)
    )
    with_totals = lookup(
        frequent, branches.groupBy(*node_keys).agg(*_sum_counts("all_")), node_keys
    )
    literals = stage(with_totals.where(~_is_similar_to_siblings(settings.merge_z)))
    forks = (
        literals.where(F.col("pages") < F.col("all_pages"))
        .groupBy("stem")
        .agg(F.min("level").alias("fork"))
    )
    flagged = lookup(
        lookup(
            segments,
            literals.select(*branch_keys, F.lit(True).alias("apart")),
            branch_keys,
        ),
        forks,
        ["stem"],
    )
    flagged = flagged.withColumn(
        "step", F.when(F.col("apart"), F.col("segment")).otherwise(ANY_SEGMENT)
    )
    prefix_hash = F.unhex(F.md5(F.concat("stem", F.col("step").cast("binary")))).alias(
        "stem"
    )
    next_prefixes = flagged.where(F.col("level") == F.col("fork")).select(
        "shape_id", prefix_hash
    )
    remaining = (
        flagged.where(F.col("level") > F.col("fork"))
        .drop("stem")
        .join(next_prefixes, "shape_id")
    )
    resolved = flagged.where(F.col("level") <= F.coalesce("fork", "level")).select(
        "shape_id", "level", "step"
    )
    return resolved, stage(remaining.select(*segments.columns))


def _is_similar_to_siblings(z: float) -> Column:
    """Compare a branch with its siblings using a two-proportion z-test. False if either side has no labels."""
    n_branch = F.col("labelled")
    n_siblings = F.col("all_labelled") - F.col("labelled")
    pooled_rate = F.col("all_bad") / F.col("all_labelled")
    rate_diff = F.col("bad") / n_branch - (F.col("all_bad") - F.col("bad")) / n_siblings
    variance = pooled_rate * (1 - pooled_rate) * (1 / n_branch + 1 / n_siblings)
    return F.when(
        (n_branch > 0) & (n_siblings > 0), rate_diff * rate_diff <= z * z * variance
    ).otherwise(False)
