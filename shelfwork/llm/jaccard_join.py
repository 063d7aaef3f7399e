"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Most texts have so many shingles found nowhere else that they can only match exact duplicates. A
prefilter identifies them by sampling part of the hash range. The remaining shingle sets are
deduplicated, and `link_search` finds similar pairs among them by T-occurrence search. Texts and
shingles are compared by 64-bit hashes, and sets by 128-bit hashes.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.columns import document_key, pack_row, read_documents, unpack_row
from shelfwork.llm.link_search import JoinSettings, find_links
from shelfwork.llm.shingles import shingle_set
from shelfwork.operators.components import connected_components
from shelfwork.operators.lookup import lookup
from shelfwork.scratch import Materializer, stored, workspace


@dataclass(frozen=True)
class NearDuplicates:
    """The result of `jaccard_join`. Documents are identified by `document_key`.

    `members` has one row per input row: `key`, `n_shingles`, `fingerprint` (equal for equal sets),
    `keeper` (the smallest key in its connected component) and `component_size` (the component's
    row count). `links` has the verified pairs `left`, `right` and their `similarity`, with each
    fingerprint represented by its smallest document key.
    """

    members: DataFrame
    links: DataFrame


def _prefilter_documents(
    docs_df: DataFrame, settings: JoinSettings, materialize: Materializer
) -> DataFrame:
    """Return each row's `key`, `size` and `fingerprint`, plus `shingles` unless it is pruned."""
    max_distance_pct = 100 - settings.percent
    texts_df = docs_df.select(document_key().alias("key"), "text").select(
        "*", "key.text_hash"
    )
    sample = shingle_set(
        F.col("text"), settings.width, share=2 * max(max_distance_pct, 1) / 100
    )
    exclusive_counts_df = materialize(
        texts_df.select("text_hash", sample.alias("sample"))
        .select("text_hash", F.explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("text_hash").alias("text_hash"),
            F.max("text_hash").alias("last_holder"),
        )
        .filter(F.col("text_hash") == F.col("last_holder"))
        .groupBy("text_hash")
        .agg(F.count("*").alias("own"))
    ).table
    # Join the texts on the document key to spread duplicates across tasks and avoid skew.
    exclusive_counts_df = materialize(
        texts_df.drop("text").distinct().join(exclusive_counts_df, "text_hash")
    ).table

    size = F.size("shingles")
    is_candidate = 100 * F.coalesce("own", F.lit(0)) <= max_distance_pct * size.cast(
        "bigint"
    )
    # Empty sets must not match each other, so include the document key in their fingerprint.
    hash_inputs = F.col("shingles"), F.when(size == 0, F.col("key"))
    fingerprint = F.struct(
        *(F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in "ab")
    )
    return (
        texts_df.join(exclusive_counts_df.hint("shuffle_hash"), "key", "left")
        .withColumn("shingles", shingle_set(F.col("text"), settings.width))
        .select(
            "key",
            size.alias("size"),
            fingerprint.alias("fingerprint"),
            F.when(is_candidate, F.col("shingles")).alias("shingles"),
        )
    )


def jaccard_join(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> NearDuplicates:
    """Find pairs of similar documents and group them into connected components.

    `shingle_set` defines each text's set. Null texts and texts without words never match. Rows
    with the same ID and text are duplicates of one document. Rows that share only an ID, or have
    none, are distinct documents. The `percent` threshold is inclusive. Other columns are ignored,
    and an empty input produces no members.
    """
    with workspace(docs_df.sparkSession) as materialize:
        prefiltered_df = materialize(
            _prefilter_documents(docs_df, settings, materialize)
        ).table
        sets_df = materialize(
            prefiltered_df.filter(F.size("shingles") > 0)
            .groupBy("fingerprint", "size")
            .agg(F.min("key").alias("key"), F.first("shingles").alias("shingles"))
            .withColumn("set_id", F.monotonically_increasing_id())
        ).table
        links_df = stored(find_links(sets_df, settings, materialize))
        nodes_df = sets_df.select("set_id", "fingerprint", "key")
        nodes_df = stored(connected_components(nodes_df, links_df, "set_id"))

        group_key = F.struct(
            "component", F.when(F.isnull("component"), F.col("fingerprint"))
        )
        grouped_df = materialize(
            prefiltered_df.join(nodes_df.drop("key"), "fingerprint", "left").select(
                "key",
                F.col("size").cast("bigint").alias("n_shingles"),
                "fingerprint",
                group_key.alias("group"),
            )
        ).table
        representatives_df = grouped_df.groupBy("group").agg(
            F.min("key").alias("keeper"), F.count("*").alias("component_size")
        )
        members_df = stored(
            lookup(grouped_df, materialize(representatives_df), ["group"]).drop("group")
        )

    for id_col, key_col in (("a", "left"), ("b", "right")):
        links_df = links_df.join(
            nodes_df.select(F.col("set_id").alias(id_col), F.col("key").alias(key_col)),
            id_col,
        )
    ordered_pair = F.least("left", "right").alias("left"), F.greatest(
        "left", "right"
    ).alias("right")
    return NearDuplicates(members_df, links_df.select(*ordered_pair, "similarity"))


def count_links(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the `jaccard_join` members with `n_links`, the number of other rows each matches.

    Exact duplicates are counted without generating pairs. Counting matches between distinct sets
    requires `every_link` and incurs its extra cost.
    """
    result = jaccard_join(docs_df, replace(settings, every_link=True))
    by_fingerprint = result.members.groupBy("fingerprint")
    sets_df = stored(
        by_fingerprint.agg(F.min("key").alias("left"), F.count("*").alias("rows"))
    )
    # Add a self-loop for each set so that its exact duplicates are counted.
    neighbors_df = (
        result.links.select("left", "right")
        .union(result.links.select("right", "left"))
        .union(sets_df.select("left", F.col("left").alias("right")))
        .join(sets_df.select(F.col("left").alias("right"), "rows"), "right")
    )
    link_counts_df = (
        neighbors_df.groupBy("left")
        .agg((F.sum("rows") - 1).alias("n_links"))
        .join(sets_df, "left")
    )
    return lookup(
        result.members, link_counts_df.select("fingerprint", "n_links"), ["fingerprint"]
    )


def drop_near_duplicates(
    docs_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep only the row with the lowest ID in each `jaccard_join` component, unchanged."""
    members_df = jaccard_join(docs_df, settings).members
    representatives_df = members_df.filter(F.col("key") == F.col("keeper")).select(
        "key"
    )
    retained_df = pack_row(docs_df, key=document_key()).join(
        representatives_df.hint("shuffle_hash"), "key", "left_semi"
    )
    return unpack_row(retained_df.dropDuplicates(["key"]))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 85%."""
    result = jaccard_join(
        read_documents(spark, data_dir), JoinSettings(width=4, percent=85)
    )
    return result.members.select(
        "key.doc_id",
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
    )
