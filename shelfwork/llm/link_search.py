"""Set similarity self-join over distinct sets, using a T-occurrence search for each set.

A set of n shingles can only match sets that appear in at least T = similarity * n of its inverted
lists. The search is exact and has three steps:

1. Prefix filtering. Each set drops its T - 1 longest lists. Two matching sets must share one of the
   remaining short lists, so passages common to many documents generate no candidate pairs.
2. Partitioning. The most representative set in each short list is its leader, and lists with the
   same leader form a group. Groups are split into cells of bounded size, each with a copy of the
   leader. An assignment is a row that places a set in a cell.
3. Search. A task indexes a cell and runs DivideSkip for its sets, pruning candidates by size,
   overlap bound (`reach`) and parity bitmap. Unmatched sets, those not connected to the leader,
   then probe the group's other cells in growing batches until they are connected to it or have
   probed every cell.

Sets that are already connected are not compared. The cost of a large group of near-duplicates is
therefore roughly linear in its documents, and is spread over many tasks. Only sets that fall just
below the threshold against every member of a large group are compared with the whole group.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.divide_skip import divide_skip, build_inverted_lists
from shelfwork.scratch import Materializer

_CELL_KEYS = ["leader", "part"]
_ASSIGNMENT_COLUMNS = [
    *_CELL_KEYS,
    "turn",
    "set_id",
    "reach",
    "joined",
    "asks",
    "answers",
]
_PROBE_GROWTH_FACTOR = 8
_PARITY_BITS = 1024
_SEARCH_RESULT_SCHEMA = (
    "leader bigint, part bigint, set_id bigint, size int, reach int, joined boolean, "
    "links array<struct<partner:bigint,similarity:double>>"
)
_LINKS_ARROW_TYPE = pa.list_(
    pa.struct({"partner": pa.int64(), "similarity": pa.float64()})
)


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Documents are linked if their `width`-word shingles have a similarity of at least `percent`.

    With `every_link`, already connected sets are compared too. The groups stay the same, but a
    group's link count and cost become quadratic in its distinct sets. `cell_shingles` and
    `cell_sets` are approximate limits on cell size and affect only performance.
    """

    width: int = 5
    percent: int = 80
    every_link: bool = False
    cell_shingles: int = 250_000
    cell_sets: int = 64

    def __post_init__(self) -> None:
        if (
            min(self.width, self.cell_shingles, self.cell_sets) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(f"settings out of range: {self}")


def _build_short_lists(
    sets: DataFrame, percent: int, materializer: Materializer
) -> DataFrame:
    """Return the postings in each set's short inverted lists, with their `reach`.

    `reach` counts a list and all of the set's longer lists. It is an upper bound on the overlap
    with any set for which this is the shortest shared list.
    """
    postings = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    list_lengths = materializer(
        postings.groupBy("shingle").count().filter(F.col("count") > 1)
    ).table
    longest_first = Window.partitionBy("set_id").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    return (
        postings.join(list_lengths, "shingle")
        .select(
            "shingle",
            "set_id",
            "size",
            F.row_number().over(longest_first).alias("reach"),
        )
        .filter(100.0 * F.col("reach") >= float(percent) * F.col("size"))
    )


def _group_by_leader(
    short_lists: DataFrame, percent: int, materializer: Materializer
) -> DataFrame:
    """Return one row per set and distinct `leader` of its short lists."""
    leader_priority = F.struct(F.col("reach") / F.col("size"), "set_id")
    # The smaller set of a matching pair needs at least the overlap required for equal-sized sets.
    may_be_smaller = (100.0 + percent) * F.col("reach") >= 2.0 * percent * F.col("size")
    has_candidates = (F.count("*") > 1) & F.bool_or(may_be_smaller)
    leaders = materializer(
        short_lists.groupBy("shingle")
        .agg(
            F.max_by("set_id", leader_priority).alias("leader"),
            has_candidates.alias("is_useful"),
        )
        .filter("is_useful")
    ).table
    return (
        short_lists.join(leaders, "shingle")
        .groupBy("leader", "set_id", "size")
        .agg(F.max("reach").alias("reach"))
    )


def _shingle_volume(settings: JoinSettings) -> Column:
    """Sum the cell capacity used by the aggregated sets, measured in shingles."""
    return F.sum(
        F.greatest("size", F.lit(settings.cell_shingles // settings.cell_sets))
    )


def _compute_size_runs(groups: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute the `offset` and `volume` per group and set size, in ascending size order."""
    size_window = Window.partitionBy("leader").orderBy("size")
    return (
        groups.groupBy("leader", "size")
        .agg(_shingle_volume(settings).alias("volume"))
        .withColumn("offset", F.sum("volume").over(size_window) - F.col("volume"))
    )


def _partition_for_offset(offset: Column, settings: JoinSettings) -> Column:
    return F.floor(offset / settings.cell_shingles)


def _compute_parity_bitmaps(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a parity bitmap for each set.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    bit_indices = (
        np.repeat(np.arange(len(sizes)), sizes) * _PARITY_BITS + elements % _PARITY_BITS
    )
    is_odd = np.bincount(bit_indices, minlength=len(sizes) * _PARITY_BITS) % 2 == 1
    return np.packbits(is_odd).view(np.uint64).reshape(len(sizes), -1)


def _search_cell(assignments: pa.Table, settings: JoinSettings) -> pa.Table:
    """Match each query set (`asks`) against the candidate sets (`answers`) that precede it.

    Sets marked `joined` are known to be connected to the leader and sort first. The rest follow,
    most representative first, so that a set's first link tends to connect it to most of the cell.
    """
    assignments = assignments.sort_by(
        [(name, "descending") for name in ("answers", "joined", "typical", "set_id")]
    )
    set_ids, sizes, reach = (
        assignments[name].to_numpy().astype(np.int64)
        for name in ("set_id", "size", "reach")
    )
    is_connected, is_query, is_candidate = (
        assignments[name].to_numpy() for name in ("joined", "asks", "answers")
    )
    elements = assignments["shingles"].combine_chunks().flatten().to_numpy()
    inverted_lists = build_inverted_lists(elements, sizes)
    bitmaps = _compute_parity_bitmaps(elements, sizes)
    components = np.where(is_connected, 0, np.arange(len(sizes)))

    def find_query_links(query: int) -> list[tuple[int, float]]:
        size_sums = sizes[:query] + sizes[query]
        min_overlap = -(-settings.percent * size_sums // (100 + settings.percent))
        hamming = np.bitwise_count(bitmaps[:query] ^ bitmaps[query]).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            np.minimum(reach[:query], reach[query]), (size_sums - hamming) // 2
        )
        is_eligible = is_candidate[:query] & (max_overlap >= min_overlap)

        def next_eligible(start: int) -> int | None:
            return (
                start + int(is_eligible[start:].argmax())
                if is_eligible[start:].any()
                else None
            )

        links = []
        if is_eligible.any():
            threshold = int(min_overlap[is_eligible].min())
            for candidate, overlap in divide_skip(
                inverted_lists[query], threshold, next_eligible
            ):
                if overlap >= min_overlap[candidate]:
                    links.append(
                        (set_ids[candidate], overlap / (size_sums[candidate] - overlap))
                    )
                    if not settings.every_link:
                        components[components == components[query]] = components[
                            candidate
                        ]
                        is_eligible[components[:query] == components[candidate]] = False
        return links

    links = pa.array(
        [find_query_links(query) for query in np.flatnonzero(is_query)],
        _LINKS_ARROW_TYPE,
    )
    in_leader_component = pa.array(np.isin(components, components[is_connected]))
    result = assignments.select([*_CELL_KEYS, "set_id", "size", "reach"]).append_column(
        "joined", in_leader_component
    )
    return result.filter(is_query).append_column("links", links)


def _search_all_cells(
    assignments: list[DataFrame], sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Join the assignments to their shingles and search each cell once per batch (`turn`)."""
    return (
        functools.reduce(
            DataFrame.union, (df.select(_ASSIGNMENT_COLUMNS) for df in assignments)
        )
        .join(sets.select("set_id", "size", "shingles"), "set_id")
        .withColumn("reach", F.coalesce("reach", "size"))
        .withColumn("typical", F.col("reach") / F.col("size"))
        .groupBy(*_CELL_KEYS, "turn")
        .applyInArrow(lambda cell: _search_cell(cell, settings), _SEARCH_RESULT_SCHEMA)
    )


def _with_constants(df: DataFrame, **values: int | bool | None) -> DataFrame:
    return df.withColumns({name: F.lit(value) for name, value in values.items()})


def _build_home_assignments(
    groups: DataFrame,
    size_runs: DataFrame,
    settings: JoinSettings,
    materializer: Materializer,
) -> list[DataFrame]:
    """Assign each set to one partition (`part`) of its group and copy the leader to the others."""
    offset = F.col("offset") + F.pmod(F.xxhash64("set_id"), "volume")
    assignment_columns = {
        "part": _partition_for_offset(offset, settings),
        "joined": F.col("set_id") == F.col("leader"),
    }
    members = materializer(
        groups.join(size_runs, ["leader", "size"]).withColumns(assignment_columns)
    ).table
    leader_replicas = (
        members.groupBy(*_CELL_KEYS)
        .agg(F.bool_or("joined").alias("has_leader"))
        .filter(~F.col("has_leader"))
        .withColumn("set_id", F.col("leader"))
    )
    return [
        _with_constants(assignments, turn=0, asks=True, answers=True)
        for assignments in (
            members,
            _with_constants(leader_replicas, reach=None, joined=True),
        )
    ]


def _find_unmatched_sets(
    home_results: DataFrame, size_runs: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the sets not connected to their leader, with the partitions each should probe.

    The range starts at `first` and covers the `span` partitions that hold compatible set sizes.
    """
    unmatched = home_results.filter(~F.col("joined"))
    span_keys = ["leader", "size", "reach"]
    size = F.col("size").cast("bigint")
    other_size = F.col("other_size")
    max_overlap = F.least("reach", other_size).cast("bigint")
    first_partition = _partition_for_offset(F.min("offset"), settings)
    last_partition = _partition_for_offset(
        F.max(F.col("offset") + F.col("volume")) - 1, settings
    )
    spans = (
        unmatched.select(span_keys)
        .distinct()
        .join(size_runs.withColumnRenamed("size", "other_size"), "leader")
        .filter(
            (100 + settings.percent) * max_overlap
            >= settings.percent * (size + other_size)
        )
        .groupBy(span_keys)
        .agg(
            first_partition.alias("first"),
            (last_partition - first_partition + 1).alias("span"),
        )
    )
    return (
        unmatched.join(spans, span_keys)
        .filter((F.col("span") > 1) | (F.col("first") != F.col("part")))
        .select(*span_keys, "set_id", F.col("part").alias("home"), "first", "span")
    )


def _build_probe_assignments(
    unmatched: DataFrame,
    home_results: DataFrame,
    steps: range,
    settings: JoinSettings,
    materializer: Materializer,
) -> list[DataFrame]:
    """Assign unmatched sets to cells for the given `steps` of their probe sequences.

    Each cell's queries are split into batches (`turn`), and its members are replicated per batch.
    """
    step = F.explode(
        F.sequence(F.lit(steps.start), F.least("span", F.lit(steps.stop)) - 1)
    )
    partition = F.col("first") + F.pmod(F.col("step") + F.hash("set_id"), "span")
    probes = (
        unmatched.withColumn("step", step)
        .withColumn("part", partition)
        .filter("part != home")
    )
    num_batches = F.ceil(_shingle_volume(settings) / settings.cell_shingles).alias(
        "turns"
    )
    batch_counts = materializer(probes.groupBy(*_CELL_KEYS).agg(num_batches)).table
    queries = probes.join(batch_counts, _CELL_KEYS).withColumn(
        "turn", F.pmod(F.xxhash64("set_id"), "turns")
    )
    batch_id = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    candidates = home_results.join(batch_counts, _CELL_KEYS).withColumn(
        "turn", batch_id
    )
    return [
        _with_constants(queries, joined=False, asks=True, answers=False),
        _with_constants(candidates, asks=False, answers=True),
    ]


def find_links(
    sets: DataFrame, settings: JoinSettings, materializer: Materializer
) -> DataFrame:
    """Return pairs of similar sets `a` and `b` with their `similarity`.

    The pairs are enough to yield the same connected components as the full similarity graph.
    `sets` is a materialized table with a unique `set_id`, its `shingles` and their count as `size`.
    """
    short_lists = materializer(
        _build_short_lists(sets, settings.percent, materializer)
    ).table
    groups = materializer(
        _group_by_leader(short_lists, settings.percent, materializer)
    ).table
    size_runs = materializer(_compute_size_runs(groups, settings)).table
    home_results = materializer(
        _search_all_cells(
            _build_home_assignments(groups, size_runs, settings, materializer),
            sets,
            settings,
        )
    ).table

    all_results = home_results
    steps = range(_PROBE_GROWTH_FACTOR)
    unmatched = materializer(_find_unmatched_sets(home_results, size_runs, settings))
    while unmatched.rows:
        assignments = _build_probe_assignments(
            unmatched.table, home_results, steps, settings, materializer
        )
        probe_results = materializer(
            _search_all_cells(assignments, sets, settings)
        ).table
        all_results = all_results.union(probe_results)
        pending = unmatched.table.filter(F.col("span") > steps.stop)
        unmatched = materializer(
            pending.join(
                probe_results.filter("joined"), ["leader", "set_id"], "left_anti"
            )
        )
        steps = range(steps.stop, steps.stop * _PROBE_GROWTH_FACTOR)

    endpoints = F.least("set_id", "partner").alias("a"), F.greatest(
        "set_id", "partner"
    ).alias("b")
    return (
        all_results.select("set_id", F.inline("links"))
        .select(*endpoints, "similarity")
        .distinct()
    )
