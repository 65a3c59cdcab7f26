"""Measure vocabulary divergence between sources of the same language and identify the terms that drive it.

The metric is Pearson's chi-square on smoothed term shares (relative frequencies), in fixed-point billionths so that
sums are exact and independent of partitioning. All computation uses hashes (see ``term_counts``); term, source and
language strings are joined back only for the report rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadline.llm.tasks import map_groups, store
from leadline.llm.term_counts import DIGEST_BITS, TERM_KEY, TermCounts, count_terms
from leadline.operators.lookups import Lookup, join_lookups
from leadline.operators.picking import top_n_per_key

FIXED_POINT_SCALE = 1_000_000_000
# Sources are compared in tiles, each covering two source buckets (panels) and one term bucket (stripe).
# These are the approximate numbers of sources and shares on each side of a tile.
SOURCES_PER_PANEL = 256
SHARES_PER_TILE = 1 << 19

_DELTA_SCHEMA = "group_key bigint, other_key bigint, change bigint"


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    smoothing: int = 1,
    top_terms: int = 200,
    digest_bits: int = DIGEST_BITS,
    panel_sources: int = SOURCES_PER_PANEL,
    tile_shares: int = SHARES_PER_TILE,
) -> DataFrame:
    """Return a divergence report with columns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the V
    terms found in at least ``min_documents`` of its documents. Given N occurrences of these, a term seen ``count``
    times has the share ``1 + floor(FIXED_POINT_SCALE * (count + smoothing) / (N + smoothing * V))``. The divergence
    of a source's share p from another share q is ``floor((p - q)^2 / q)``.

    Part 'pair' lists every other source of the language, with the divergence summed over the vocabulary. Part 'term'
    lists the ``top_terms`` terms that occur in the source and are most overrepresented relative to its language.
    Ranks start at 1 in descending value order, with ties broken by the item's UTF-8 byte order.

    A null ``text``, ``lang`` or ``source`` is treated as ''. Sources without terms are still compared, and an empty
    vocabulary makes every sum 0. Texts are not truncated, duplicate rows count as separate documents, other columns
    are ignored, and empty input gives empty output. The last three parameters affect performance only.
    """
    if smoothing < 1:
        raise ValueError(
            "smoothing must be at least 1, or a source without terms would have no shares"
        )
    texts = docs.selectExpr(
        *(
            f"coalesce(string({name}), '') AS {name}"
            for name in ("lang", "source", "text")
        )
    )
    sources = store(texts.select("lang", "source").distinct(), "sources")
    key_columns = _build_collision_free_keys(sources)
    counts = count_terms(texts.withColumns(key_columns), min_documents, digest_bits)
    groups = store(
        _add_group_stats(
            sources.withColumns(key_columns),
            counts,
            smoothing,
            panel_sources,
            tile_shares,
        ),
        "groups",
    )

    report = _compute_pairwise_divergence(counts, groups, smoothing).unionByName(
        _rank_top_terms(counts, groups, smoothing, top_terms)
    )
    report_with_names = report.join(
        groups.select("group_key", "lang", "source"), "group_key"
    )
    return report_with_names.select("lang", "source", "part", "item", "value", "rank")


def _build_collision_free_keys(sources: DataFrame) -> dict[str, Column]:
    """Return hash key expressions for the language and group, using the first seed without collisions."""

    def build_keys(seed: int) -> dict[str, Column]:
        return {
            "lang_key": F.xxhash64(F.lit(seed), "lang"),
            "group_key": F.xxhash64(F.lit(seed), "lang", "source"),
        }

    def is_collision_free(key_columns: dict[str, Column]) -> bool:
        uniqueness_sql = "count(DISTINCT lang_key) = count(DISTINCT lang) AND count(DISTINCT group_key) = count(*)"
        return sources.withColumns(key_columns).selectExpr(uniqueness_sql).first()[0]

    return next(filter(is_collision_free, map(build_keys, count())))


def _add_group_stats(
    groups: DataFrame,
    counts: TermCounts,
    smoothing: int,
    panel_sources: int,
    tile_shares: int,
) -> DataFrame:
    """Add the group-level and language-level share denominators and the language's tile layout to each group."""
    group_totals = counts.cells.groupBy("group_key").agg(F.sum("count").alias("used"))
    vocab_stats = counts.lexicon.groupBy("lang_key").agg(
        F.count("*").alias("terms"), F.sum("total").alias("in_lang")
    )
    source_counts = groups.groupBy("lang_key").agg(F.count("*").alias("sources"))
    joined = (
        groups.join(group_totals, "group_key", "left")
        .join(vocab_stats, "lang_key", "left")
        .join(source_counts, "lang_key")
    )
    return joined.fillna(0).selectExpr(
        *groups.columns,
        "terms",
        f"used + {smoothing} * greatest(terms, 1) AS mass",
        f"in_lang + {smoothing} * greatest(terms, 1) AS lang_mass",
        f"{_smoothed_share_sql('0', 'mass', smoothing)} AS unused_share",
        f"ceil(sources / {panel_sources}) AS panels",
        f"greatest(ceil(terms * least(sources, {panel_sources}) / {tile_shares}), 1) AS stripes",
    )


def _smoothed_share_sql(occurrences: str, denominator: str, smoothing: int) -> str:
    """Build the SQL for a smoothed share, falling back to decimals where the product would overflow 64 bits."""
    smoothed_count = f"({occurrences} + {smoothing}L)"
    decimal_sql = (
        f"CAST({smoothed_count} AS DECIMAL(19)) * {FIXED_POINT_SCALE} DIV {denominator}"
    )
    return f"1 + IF({smoothed_count} < {2**63 // FIXED_POINT_SCALE}, {smoothed_count} * {FIXED_POINT_SCALE} DIV {denominator}, {decimal_sql})"


def _join_group_columns(
    cells: DataFrame, groups: DataFrame, *columns: str
) -> DataFrame:
    return join_lookups(
        cells,
        Lookup(["group_key"], groups.select("group_key", *columns)),
        spread_by=["digest"],
    )


def _rank_top_terms(
    counts: TermCounts, groups: DataFrame, smoothing: int, top_terms: int
) -> DataFrame:
    """Rank each group's most overrepresented terms.

    Term strings are joined only for values at or above the group's top-N threshold, then used to break ties.
    """
    shares = _join_group_columns(counts.cells, groups, "mass", "lang_mass").withColumns(
        {
            "p": F.expr(_smoothed_share_sql("count", "mass", smoothing)),
            "q": F.expr(_smoothed_share_sql("total", "lang_mass", smoothing)),
        }
    )
    overrepresented = shares.where("p > q").selectExpr(
        *TERM_KEY, "group_key", "(p - q) * (p - q) DIV q AS value"
    )
    top_values = top_n_per_key(
        overrepresented, ["group_key"], [F.desc("value")], top_terms, "rank"
    )
    thresholds = store(
        top_values.groupBy("group_key").agg(F.min("value").alias("bar")), "bars"
    )
    candidates = store(
        _join_group_columns(overrepresented, thresholds, "bar").where("value >= bar"),
        "contenders",
    )
    candidate_terms = candidates.join(counts.lexicon, TERM_KEY).selectExpr(
        "group_key", "'term' AS part", "term AS item", "value"
    )
    return top_n_per_key(
        candidate_terms, ["group_key"], [F.desc("value"), "item"], top_terms, "rank"
    )


def _compute_pairwise_divergence(
    counts: TermCounts, groups: DataFrame, smoothing: int
) -> DataFrame:
    """Compute each source pair's divergence as a zero-count baseline plus per-tile deltas for observed terms."""
    tile_deltas = map_groups(
        [_assign_tiles(counts, groups, smoothing)],
        "tile",
        _compute_tile_deltas,
        _DELTA_SCHEMA,
    )
    pair_deltas = tile_deltas.groupBy("group_key", "other_key").agg(
        F.sum("change").alias("change")
    )
    divergences = (
        pair_deltas.join(
            groups.selectExpr("group_key", "terms", "unused_share AS p"), "group_key"
        )
        .join(
            groups.selectExpr(
                "group_key AS other_key", "source AS item", "unused_share AS q"
            ),
            "other_key",
        )
        .selectExpr(
            "group_key",
            "'pair' AS part",
            "item",
            "terms * ((p - q) * (p - q) DIV q) + change AS value",
        )
    )
    rank_window = Window.partitionBy("group_key").orderBy(F.desc("value"), "item")
    return divergences.withColumn("rank", F.row_number().over(rank_window))


def _assign_tiles(counts: TermCounts, groups: DataFrame, smoothing: int) -> DataFrame:
    """Replicate each share to every tile of its stripe and panel.

    Placeholder rows with a null digest ensure that each source appears in every stripe.
    """
    panel_columns = (
        "lang_key",
        "group_key",
        "panels",
        "pmod(group_key, panels) AS panel",
    )
    observed = _join_group_columns(
        counts.cells, groups, "mass", "panels", "stripes"
    ).selectExpr(
        *panel_columns,
        "digest",
        f"{_smoothed_share_sql('count', 'mass', smoothing)} AS share",
        "pmod(xxhash64(digest), stripes) AS stripe",
    )
    placeholders = groups.selectExpr(
        *panel_columns,
        "bigint(NULL)",
        "unused_share",
        "explode(sequence(0, stripes - 1))",
    )
    replicated = observed.union(placeholders).selectExpr(
        "*", "explode(sequence(0, panels - 1)) AS other"
    )
    tile_sql = "struct(lang_key, stripe, least(panel, other) AS low, greatest(panel, other) AS high) AS tile"
    return replicated.selectExpr(
        tile_sql, "tinyint(sign(panel - other)) AS side", "group_key", "digest", "share"
    )


def _compute_tile_deltas(tile: pa.Table) -> Sequence:
    """Compute this tile's delta from the baseline divergence for each source pair across its two panels."""
    sources = tile.filter(tile["digest"].is_null()).sort_by("group_key")
    observed = tile.filter(tile["digest"].is_valid())
    keys, sides, baselines = (
        sources[name].to_numpy() for name in ("group_key", "side", "share")
    )
    digests, term_indices = np.unique(
        observed["digest"].to_numpy(), return_inverse=True
    )
    shares = np.repeat(baselines[:, None], len(digests), axis=1)
    shares[keys.searchsorted(observed["group_key"].to_numpy()), term_indices] = (
        observed["share"].to_numpy()
    )

    pair_mask = (sides[:, None] == -sides) & (keys[:, None] != keys)
    deltas = [
        _chi_square_term(source_shares, shares[peer_mask]).sum(axis=1)
        - len(digests) * _chi_square_term(baseline, baselines[peer_mask])
        for source_shares, baseline, peer_mask in zip(shares, baselines, pair_mask)
    ]
    return *(keys[indices] for indices in pair_mask.nonzero()), np.concatenate(deltas)


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q
