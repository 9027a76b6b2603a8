"""Exact top-k sums over each owner's weighted posting lists, without producing a row per owner and list entry.

Owners are hash-partitioned into bands and targets into parts. Each (band, part) tile receives one copy of every list
it needs, however many owners use it. Long lists are scanned in descending weight order, stopping once no unseen target
can enter an owner's top k. This is the threshold algorithm (Fagin, Lotem and Naor, 2001).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, desc, expr, sort_array, struct

from waymark.operators.ranking import top_per_key
from waymark.sources.scratch import stage_concurrently

# These bound the memory per tile and the initial scan depth of a list. They do not affect results.
HOLDINGS_PER_TILE = 250_000
LINKS_PER_TILE = 4_000_000
INITIAL_DEPTH = 64
_TILE_KEYS = ["band", "part"]


class _PostingList(NamedTuple):
    """A posting list sorted by target. ``heaviest`` holds its indices in descending weight order."""

    targets: np.ndarray
    weights: np.ndarray
    heaviest: np.ndarray


def top_sums(
    holdings: DataFrame,
    links: DataFrame,
    k: int,
    holdings_per_tile: int = HOLDINGS_PER_TILE,
    links_per_tile: int = LINKS_PER_TILE,
) -> DataFrame:
    """Return ``owner``, ``target``, ``total`` and ``rank`` for each owner's top ``k`` targets by summed link weight.

    ``holdings`` has distinct ``owner``, ``source`` rows. ``links`` has one positive ``weight`` per ``source`` and
    ``target``; all three are longs. An owner's own sources are excluded, and ties are broken by the lowest target.
    """
    holdings, links = stage_concurrently(holdings, links)
    num_bands = max(
        -(-holdings.count() // holdings_per_tile),
        holdings.sparkSession.sparkContext.defaultParallelism,
    )
    num_parts = max(-(-links.count() // links_per_tile), 1)
    band_expr = f"pmod(xxhash64(owner), {num_bands}) AS band"
    owners = (
        holdings.groupBy("owner")
        .agg(sort_array(collect_list("source")).alias("sources"))
        .selectExpr("*", band_expr, f"explode(sequence(0L, {num_parts - 1}L)) AS part")
    )
    postings = (
        links.groupBy("source", expr(f"pmod(xxhash64(target), {num_parts}) AS part"))
        .agg(sort_array(collect_list(struct("target", "weight"))).alias("links"))
        .selectExpr(
            "source", "part", "links.target AS targets", "links.weight AS weights"
        )
        .join(
            holdings.selectExpr("source", band_expr).distinct().hint("merge"), "source"
        )
    )

    def search_tile(
        owners_pdf: pd.DataFrame, postings_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        by_source = {
            source: _PostingList(targets, weights, np.argsort(-weights, kind="stable"))
            for source, targets, weights in zip(
                postings_pdf["source"], postings_pdf["targets"], postings_pdf["weights"]
            )
        }
        results = [
            (owner, *_find_top_targets(posting_lists, sources, k))
            for owner, sources in zip(owners_pdf["owner"], owners_pdf["sources"])
            if (
                posting_lists := [
                    by_source[source]
                    for source in sources.tolist()
                    if source in by_source
                ]
            )
        ]
        return pd.DataFrame(results, columns=["owner", "target", "total"])

    # The partition count is fixed because AQE would coalesce tiles that are small but expensive to process.
    owners, postings = (
        side.repartition(2 * num_bands * num_parts, *_TILE_KEYS).groupBy(*_TILE_KEYS)
        for side in (owners, postings)
    )
    schema = f"owner {holdings.schema['owner'].dataType.simpleString()}, target array<long>, total array<long>"
    tile_results = owners.cogroup(postings).applyInPandas(search_tile, schema)
    candidates = tile_results.selectExpr("owner", "inline(arrays_zip(target, total))")
    return top_per_key(candidates, ["owner"], [desc("total"), "target"], k)


def _find_top_targets(
    posting_lists: list[_PostingList], excluded: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    depth = INITIAL_DEPTH
    while True:
        seen = np.sort(
            np.concatenate(
                [
                    postings.targets[postings.heaviest[:depth]]
                    for postings in posting_lists
                ]
            )
        )
        seen = seen[np.concatenate([[True], seen[1:] != seen[:-1]])]
        totals, next_entries = np.zeros(len(seen), np.int64), []
        for targets, weights, weight_order in posting_lists:
            if len(targets) <= depth:
                totals[seen.searchsorted(targets)] += weights
            else:
                positions = targets[:-1].searchsorted(seen)
                totals += weights[positions] * (targets[positions] == seen)
                next_entries.append(
                    (weights[weight_order[depth]], targets[weight_order[depth]])
                )
        eligible_indices = np.flatnonzero(
            excluded[excluded[:-1].searchsorted(seen)] != seen
        )
        top_indices = eligible_indices[
            np.argsort(-totals[eligible_indices], kind="stable")[:k]
        ]
        if not next_entries:
            return seen[top_indices], totals[top_indices]
        # An unseen target's total is at most the sum of the next entries' weights. If equal, its id is at least their max.
        weights, targets = zip(*next_entries)
        if len(top_indices) == k and all(
            (totals[i], -seen[i]) > (sum(weights), -max(targets))
            for i in top_indices[-1:]
        ):
            return seen[top_indices], totals[top_indices]
        depth *= 4
