"""Detect benchmark contamination in documents using only native Spark expressions.

An item has leaked into a document if the document contains a given fraction of its word shingles.
Jaccard similarity cannot detect this: a ten-shingle item has near-zero similarity to a book that
contains it. The search therefore uses containment, with MinHash signatures tuned per size
partition (based on Zhu, Nargesian, Pu and Miller, "LSH Ensemble", 2016):

1. Items are partitioned by shingle count, in powers of two.
2. An item's signature is its k smallest shingle hashes. Each partition uses the smallest k that
   meets the target miss rate for its largest item. Boilerplate shared by many items is excluded
   from signatures where possible, since a document containing it would be compared with them all.
3. A document's sketch also holds its smallest hashes, up to the maximum signature hash of the
   partitions whose items it is large enough to contain. The sketch grows with the document, so
   recall does not drop for long documents.
4. A document and an item are compared exactly if the sketch and signature share a hash.

Bloom filters remove nearly all sketches and clean texts before the joins, so the corpus is not
shuffled even if the benchmark or its leaks are too large to broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.bloom import bloom_split
from shelfwork.llm.columns import (
    document_key,
    let,
    pack_row,
    read_documents,
    unpack_row,
)
from shelfwork.operators.lookup import lookup
from shelfwork.scratch import materialize_with_metrics, stored
from shelfwork.sources.tables import table_path

# Case and punctuation often change when an item is quoted, so match only letters and digits.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_NUM_PARTITIONS = 32
# A shingle found in more than this many items is treated as boilerplate, such as an instruction.
_MAX_ITEMS_PER_OWN_SHINGLE = 16
# Prevents floating-point error from rounding a product such as 0.7 * 10 up to the next integer.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings.

    A leak contains at least `min_containment` of an item's distinct `width`-word shingles.
    The false negative rate for leaks at the threshold is at most `miss_rate`, and a fully
    contained item is never missed. The default threshold still detects a 15-word item with one
    word changed.
    """

    width: int = 5
    min_containment: float = 0.5
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or not 0 < self.min_containment <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"settings out of range: {self}")

    def signature_length(self, size: int) -> int:
        """Return the signature length that meets `miss_rate` for items of up to `size` shingles."""
        max_missing = (1 - self.min_containment) * size
        length, miss_probability = 0, 1.0
        while miss_probability > self.miss_rate and length <= math.floor(
            max_missing + _ROUNDING_TOLERANCE
        ):
            miss_probability *= (max_missing - length) / (size - length)
            length += 1
        return length


def _hash_shingles(text: Column, width: int) -> Column:
    """Hash each `width`-word shingle. Shorter texts form one shingle; no words yields null."""

    def hash_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, width))
        )
        return F.when(F.size(words) > 0, hashes)

    return let(
        F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0), hash_windows
    )


def _compute_item_signatures(
    benchmark_df: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Compute the shingles, size partition and signature of each distinct item that has words."""
    shingles = F.explode(_hash_shingles(F.col("text"), settings.width)).alias("hash")
    postings_df = benchmark_df.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", shingles
    )
    postings_df = stored(postings_df.distinct())
    boilerplate_df = (
        postings_df.groupBy("hash")
        .count()
        .filter(F.col("count") > _MAX_ITEMS_PER_OWN_SHINGLE)
    )
    hashes_rare_first = F.sort_array(F.collect_list(F.struct("count", "hash")))["hash"]

    size = F.size("item_shingles")
    min_overlap = F.ceil(size * settings.min_containment - _ROUNDING_TOLERANCE).cast(
        "int"
    )
    partition = F.ceil(F.log2(size)).cast("int")
    lengths = F.lit(
        [settings.signature_length(2**exponent) for exponent in range(_NUM_PARTITIONS)]
    )
    # Excluding boilerplate biases the sample, so use a signature long enough to guarantee a match.
    length = F.when(F.col("has_wording"), size - min_overlap + 1).otherwise(
        lengths[partition]
    )
    return (
        postings_df.join(boilerplate_df, "hash", "left")
        .groupBy("item", "item_id")
        .agg(
            hashes_rare_first.alias("item_shingles"),
            (F.count("count") > 0).alias("has_wording"),
        )
        .select(
            "item",
            "item_id",
            "item_shingles",
            min_overlap.alias("needed"),
            partition.alias("partition"),
            F.slice("item_shingles", 1, length).alias("signature"),
        )
    )


def _build_document_sketches(
    docs_df: DataFrame, items_df: DataFrame, width: int
) -> DataFrame:
    """Return one row per document and hash small enough to match an item it could contain."""
    partitions_df = items_df.groupBy("partition").agg(
        F.min("needed"), F.max(F.array_max("signature"))
    )
    bounds = partitions_df.take(_NUM_PARTITIONS)

    def build_sketch(hashes: Column) -> Column:
        eligible_cutoffs = (
            F.when(F.size(hashes) >= min_overlap, max_hash)
            for _, min_overlap, max_hash in bounds
        )
        cutoff = F.array_max(F.array(*eligible_cutoffs).cast("array<bigint>"))
        return let(
            cutoff, lambda max_hash: F.filter(hashes, lambda value: value <= max_hash)
        )

    return docs_df.select(
        "key",
        F.explode(let(_hash_shingles(F.col("text"), width), build_sketch)).alias(
            "hash"
        ),
    )


def find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and `benchmark_df` item (`item_id`, `text`) leaked into it.

    The columns are `key` (see `document_key`), `item_id` and the exact `containment`. A text
    shorter than the shingle width forms a single shingle, so such an item only matches documents
    with exactly the same words. Null texts and texts without words never match. Both inputs are
    deduplicated, and the result is empty if either is empty. `min_containment` is inclusive.
    """
    texts_df = docs_df.select(document_key().alias("key"), "text")
    items = materialize_with_metrics(_compute_item_signatures(benchmark_df, settings))
    signatures_df = items.table.select("item", F.explode("signature").alias("hash"))
    sketches_df = _build_document_sketches(texts_df, items.table, settings.width)
    candidate_hashes_df, _ = bloom_split(sketches_df, signatures_df, F.col("hash"))
    pairs_df = (
        lookup(stored(candidate_hashes_df), signatures_df, ["hash"])
        .select("key", "item")
        .distinct()
    )
    items_agg = F.collect_list(F.struct("item_id", "item_shingles", "needed")).alias(
        "items"
    )
    candidates_df = stored(
        lookup(pairs_df, items, ["item"]).groupBy("key").agg(items_agg)
    )

    def verify_candidates(shingles: Column) -> Column:
        def add_overlap(item: Column) -> Column:
            overlap = F.size(F.array_intersect(shingles, item["item_shingles"]))
            return item.withField("shared", overlap)

        return F.filter(
            F.transform("items", add_overlap),
            lambda item: item["shared"] >= item["needed"],
        )

    candidate_docs_df, _ = bloom_split(texts_df, candidates_df, F.xxhash64("key"))
    return (
        candidate_docs_df.dropDuplicates(["key"])
        .join(candidates_df, "key")
        .select(
            "key",
            F.inline(
                let(_hash_shingles(F.col("text"), settings.width), verify_candidates)
            ),
        )
        .select(
            "key",
            "item_id",
            (F.col("shared") / F.size("item_shingles")).alias("containment"),
        )
    )


def flag_leaks(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Add `contaminated`, `n_items`, and the highest `containment` with its `item_id`.

    Ties are broken by lowest item ID. A clean document has a null `item_id` and a containment of
    0. All rows are preserved, and the added columns overwrite input columns of the same name.
    """
    leak_stats_df = leaks_df.groupBy("key").agg(
        F.count("*").alias("n_items"),
        F.min_by("item_id", F.struct(-F.col("containment"), "item_id")).alias(
            "item_id"
        ),
        F.max("containment").alias("containment"),
    )
    flagged_df = (
        pack_row(docs_df, key=document_key())
        .join(stored(leak_stats_df), "key", "left")
        .fillna({"n_items": 0, "containment": 0.0})
        .withColumn("contaminated", F.col("n_items") > 0)
    )
    return unpack_row(flagged_df, "contaminated", "n_items", "item_id", "containment")


def drop_leaks(docs_df: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Remove the documents reported by `find_leaks`, leaving other rows unchanged."""
    leaked_keys_df = stored(leaks_df.select("key").distinct())
    candidates_df, clean_df = bloom_split(
        pack_row(docs_df, key=document_key()), leaked_keys_df, F.xxhash64("key")
    )
    return unpack_row(
        clean_df.unionByName(candidates_df.join(leaked_keys_df, "key", "left_anti"))
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table of test items that training data must not contain."""
    path = table_path(data_dir, "benchmark")
    return spark.read.schema("item_id bigint, text string").parquet(path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination status and its highest-containment benchmark item."""
    docs_df = read_documents(spark, data_dir)
    flagged_df = flag_leaks(
        docs_df, find_leaks(docs_df, read_benchmark(spark, data_dir))
    )
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "containment"
    )
