"""Mix sources according to target weights, where a document may belong to several sources.

Documents are aggregated by *pattern*, the set of sources that they belong to. A min-cost flow allocates each
pattern's words to the source quotas with as little repetition as possible, and every selected word counts towards
one source only. Each pattern then contributes full passes over its documents, plus a seeded sample for the remainder.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from hazegrid.domain import SEED
from hazegrid.llm.flow import allocate_capped_shares, solve_min_cost_flow
from hazegrid.llm.texts import NOT_SPACE, annotate
from hazegrid.storage.scratch import Measured, materialize, materialize_with_size

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

MAX_PATTERNS = 200_000
_DOCUMENTS_PER_LOT = 2048


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``sources`` lists the ``source_size``, ``target`` and ``routed`` word counts per ``source``."""

    sources: DataFrame
    _docs: DataFrame
    _keys: list[Column]
    _sized: DataFrame
    _patterns: Measured
    _extra: Measured

    def allocation(self) -> DataFrame:
        """Return each row's ``doc_id``, ``sources``, ``size`` in words, ``n_copies`` and total words ``taken``."""
        return self._with_copies(self._sized).select(
            "doc_id",
            from_json("pattern", "array<string>").alias("sources"),
            "size",
            "n_copies",
            (col("size") * col("n_copies")).alias("taken"),
        )

    def documents(self, epoch: str = "epoch") -> DataFrame:
        """Return one full row per document copy, numbered from 1 in the ``epoch`` column. No text is shuffled."""
        rows = self._with_copies(
            self._docs.select(*self._keys, struct("*").alias("row"))
        )
        copies = rows.filter(col("n_copies") > 0).select(
            "row", explode(sequence(lit(1), "n_copies"))
        )
        return copies.select(
            col("row").withField(epoch, col("col")).alias("row")
        ).select("row.*")

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        joined = rows.join(self._patterns.join_side, "pattern").join(
            self._extra.join_side, ["pattern", "draw"], "left"
        )
        has_extra_copy = (_random_bucket() < col("open_lot")) | col(
            "is_extra"
        ).isNotNull()
        return joined.withColumn(
            "n_copies", (col("n_passes") + has_extra_copy.cast("int")).cast("int")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: int = 1,
    sources: Column | None = None,
    seed: int = SEED,
) -> Mix:
    """Plan a mix of ``budget`` times the total word count, using each document at most ``max_epochs`` times.

    ``sources`` is an array of each document's sources and defaults to its ``source`` alone. ``weights`` is either a
    mapping from source to weight (missing sources get 0) or a function of the source list, sorted by code point with
    null last. Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by
    weight. If overlapping sources cannot all meet their targets, as many words as possible are allocated.

    Documents are never split, so a pattern deviates from its quota by at most half a document. Words are delimited
    by ASCII whitespace, and a null text has none. Null is treated as a regular source, and rows with the same id and
    pattern get the same number of copies. Sampling depends only on ids and ``seed``, not on partitioning. Only one
    row per pattern is collected to the driver, and exceeding ``MAX_PATTERNS`` raises a ``ValueError``. Extra columns
    are ignored, and empty input gives an empty mix.
    """
    spark = docs.sparkSession
    doc_sources = (array("source") if sources is None else sources).cast(
        "array<string>"
    )
    pattern = to_json(
        array_sort(array_distinct(coalesce(doc_sources, array(lit(None)))))
    )
    keys = [pattern.alias("pattern"), xxhash64(lit(seed), "doc_id").alias("draw")]
    sizes = materialize(
        annotate(
            docs,
            lambda texts: [texts.words(NOT_SPACE).counts()],
            "size long",
            ["doc_id", *keys],
        )
    )

    n_buckets = ceil(count("*") / _DOCUMENTS_PER_LOT).alias("n_lots")
    totals = materialize_with_size(
        sizes.groupBy("pattern").agg(F.sum("size").alias("size"), n_buckets)
    )
    if totals.n_rows > MAX_PATTERNS:
        raise ValueError(
            f"{totals.n_rows} combinations of sources are too many to plan; the limit is {MAX_PATTERNS}"
        )
    source_rows, pattern_rows = _allocate_budget(
        sorted(totals.rows.collect()), weights, budget, max_epochs
    )

    quotas = materialize_with_size(spark.createDataFrame(pattern_rows).coalesce(1))
    bucketed_docs = sizes.join(quotas.join_side, "pattern").withColumn(
        "lot", _random_bucket()
    )
    patterns = materialize_with_size(_find_cutoff_buckets(bucketed_docs))
    cutoff_docs = sizes.join(patterns.join_side, "pattern").filter(
        _random_bucket() == col("open_lot")
    )
    candidates = cutoff_docs.groupBy("pattern", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    extra_copies = candidates.groupBy("pattern").applyInArrow(
        _fill_remaining_quota, "pattern string, draw long"
    )
    extra_copies = materialize_with_size(extra_copies.withColumn("is_extra", lit(True)))
    return Mix(
        spark.createDataFrame(source_rows), docs, keys, sizes, patterns, extra_copies
    )


def _allocate_budget(
    patterns: list, weights: Weights, budget: float, max_epochs: int
) -> tuple[pa.Table, pa.Table]:
    """Return per-source word counts and per-pattern quotas, split into full passes and remaining words (``rest``)."""
    pattern_sources = [json.loads(row.pattern) for row in patterns]
    names = sorted(
        {name for group in pattern_sources for name in group},
        key=lambda name: (name is None, name),
    )
    ids = {name: index for index, name in enumerate(names)}
    memberships = [[ids[name] for name in group] for group in pattern_sources]
    sizes = [row.size for row in patterns]

    source_sizes = np.zeros(len(names), np.int64)
    for source_ids, size in zip(memberships, sizes):
        source_sizes[source_ids] += size
    source_weights = (
        list(weights(names))
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    if (
        len(source_weights) != len(names)
        or min([budget, max_epochs, *source_weights]) < 0
    ):
        raise ValueError(
            "every source needs one weight, and neither weights nor limits may be negative"
        )
    targets = allocate_capped_shares(
        budget * sum(sizes), source_weights, (max_epochs * source_sizes).tolist()
    )
    inflows = solve_min_cost_flow(
        sizes, memberships, list(map(round, targets)), max_epochs
    )

    allocated_words = np.zeros(len(patterns), np.int64)
    for inflow in inflows:
        allocated_words[list(inflow)] += np.fromiter(inflow.values(), np.int64)
    n_passes, remainder = np.divmod(
        allocated_words, np.maximum(np.array(sizes, np.int64), 1)
    )
    by_source = {
        "source": pa.array(names, pa.string()),
        "source_size": source_sizes,
        "target": np.array(targets, float),
        "routed": np.array([sum(inflow.values()) for inflow in inflows], np.int64),
    }
    by_pattern = {
        "pattern": pa.array([row.pattern for row in patterns], pa.string()),
        "n_lots": np.array([row.n_lots for row in patterns], np.int64),
        "n_passes": n_passes,
        "rest": remainder,
    }
    return pa.table(by_source), pa.table(by_pattern)


def _random_bucket() -> Column:
    """Assign a pattern's documents to small buckets by seeded hash, to avoid sorting a skewed source."""
    return pmod("draw", "n_lots")


def _find_cutoff_buckets(bucketed_docs: DataFrame) -> DataFrame:
    """Find each pattern's first bucket that does not fully fit in ``rest``, and the quota left for it (``room``)."""
    buckets = bucketed_docs.groupBy("pattern", "n_lots", "n_passes", "rest", "lot").agg(
        F.sum("size").alias("size")
    )
    remaining = (
        col("rest")
        - F.sum("size").over(Window.partitionBy("pattern").orderBy("lot"))
        + col("size")
    )
    exceeds_quota = (col("room") < col("size")) | (col("room") == 0)
    overflow = (
        buckets.withColumn("room", remaining)
        .filter(exceeds_quota)
        .groupBy("pattern", "n_lots", "n_passes")
    )
    return overflow.agg(F.min("lot").alias("open_lot"), F.max("room").alias("room"))


def _fill_remaining_quota(lot: pa.Table) -> pa.Table:
    lot = lot.sort_by("draw")
    selected = approximate_subset_sum(lot["size"].to_pylist(), lot["room"][0].as_py())
    return lot.select(["pattern", "draw"]).take(np.array(selected, np.int64))


def approximate_subset_sum(sizes: Sequence[int], target: int) -> list[int]:
    """Return indices of sizes that sum to approximately ``target``, greedily selecting each one that fits, in order.

    The smallest unselected item is also included if that reduces the error: by appending it, by swapping it for a
    selected item, or by selecting it first and greedily filling the remaining capacity.
    """

    def select_greedily(indices: Sequence[int], remaining: int) -> list[int]:
        subset = []
        for index in indices:
            if sizes[index] <= remaining:
                subset.append(index)
                remaining -= sizes[index]
        return subset

    nonzero_indices = [index for index, size in enumerate(sizes) if size]
    selected = select_greedily(nonzero_indices, target)
    if len(selected) == len(nonzero_indices):
        return selected
    min_size, min_index = min(
        (sizes[index], index) for index in set(nonzero_indices).difference(selected)
    )
    reselected = select_greedily(
        [index for index in nonzero_indices if index != min_index], target - min_size
    )
    extended = [*selected, min_index]
    surplus = sum(sizes[index] for index in extended) - target
    drop_index = min(extended, key=lambda index: abs(sizes[index] - surplus))
    candidates = (
        selected,
        extended,
        [index for index in extended if index != drop_index],
        [min_index, *reselected],
    )
    return min(
        candidates,
        key=lambda candidate: abs(target - sum(sizes[index] for index in candidate)),
    )
