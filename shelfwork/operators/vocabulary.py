"""Vocabulary building and count vectorization for documents with a `tokens` column."""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.ranking import top_per_group

VOCABULARY_SIZE = 1000


def aggregate_term_counts(
    documents: DataFrame, group_by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute each term's `occurrences`, document frequency (`documents`) and any `extra_aggs`.

    Each document emits its distinct tokens followed by all its tokens. Both counts are then plain
    sums that are partially aggregated before the shuffle, and no document id has to be shuffled.
    """
    with_distinct_df = documents.withColumn("_distinct", F.array_distinct("tokens"))
    exploded_df = with_distinct_df.withColumn(
        "_size", F.array_size("_distinct")
    ).select("*", F.posexplode(F.concat("_distinct", "tokens")).alias("_place", "term"))
    is_distinct = F.col("_place") < F.col("_size")
    return exploded_df.groupBy(*group_by, "term").agg(
        F.count_if(~is_distinct).alias("occurrences"),
        F.count_if(is_distinct).alias("documents"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )


def get_top_terms(term_counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """Return the `size` most frequent terms, breaking ties by term for a deterministic result."""
    return term_counts.orderBy(F.desc("occurrences"), "term").limit(size)


def build_vocabulary(
    documents: DataFrame, size: int = VOCABULARY_SIZE, min_documents: int = 1
) -> DataFrame:
    """Return the most frequent terms found in at least `min_documents` documents, with 0-based ids.

    The columns are (term_id, term, occurrences, documents).
    """
    eligible_terms = aggregate_term_counts(documents).filter(
        F.col("documents") >= min_documents
    )
    entry = F.struct(
        (-F.col("occurrences")).alias("order"), "term", "occurrences", "documents"
    )
    sorted_terms = get_top_terms(eligible_terms, size).agg(
        F.sort_array(F.collect_list(entry)).alias("all")
    )
    return sorted_terms.select(F.posexplode("all").alias("term_id", "entry")).select(
        "term_id", "entry.term", "entry.occurrences", "entry.documents"
    )


def build_vocabularies(
    documents: DataFrame,
    group_by: Sequence[str],
    size: int = VOCABULARY_SIZE,
    min_documents: int = 1,
) -> DataFrame:
    """Build one vocabulary, as in `build_vocabulary`, for each value of the `group_by` columns."""
    eligible_terms = aggregate_term_counts(documents, group_by).filter(
        F.col("documents") >= min_documents
    )
    ranked_terms = top_per_group(
        eligible_terms, group_by, [F.desc("occurrences"), "term"], size
    )
    term_id = (F.col("rank") - 1).alias("term_id")
    return ranked_terms.select(*group_by, term_id, "term", "occurrences", "documents")


def collect_vocabulary_terms(
    documents: DataFrame, size: int = VOCABULARY_SIZE, min_documents: int = 1
) -> list[str]:
    """Collect up to `size` terms from `build_vocabulary` into a list indexed by term id."""
    rows = (
        build_vocabulary(documents, size, min_documents)
        .select("term_id", "term")
        .collect()
    )
    return [term for _, term in sorted(rows)]


def add_count_vectors(
    documents: DataFrame, terms: Sequence[str], min_count: int = 1
) -> DataFrame:
    """Add each document's sparse count vector over `terms`, without a shuffle.

    Adds the arrays `term_ids` (ascending indices into `terms`) and `counts`, and the total count
    `counted_tokens`. Counts below `min_count` are omitted; documents with no counts are kept.
    """
    # MLlib rejects an empty vocabulary. A space is a safe placeholder, as it never matches a token.
    vectorizer = CountVectorizerModel.from_vocabulary(
        list(terms) or [" "],
        inputCol="tokens",
        outputCol="features",
        minTF=float(min_count),
    )
    vector = F.unwrap_udt("features")
    vectorized_df = vectorizer.transform(documents).withColumns(
        {"term_ids": vector["indices"], "counts": vector["values"].cast("array<int>")}
    )
    total = F.aggregate(
        "counts", F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )
    return vectorized_df.withColumn("counted_tokens", total).drop("features")
