"""Model training stages shared by all topic jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.topic_model import (
    FitResult,
    TopicModel,
    TopicSettings,
    describe_topics,
    train_topic_model,
)
from shelfwork.operators.vocabulary import add_count_vectors
from shelfwork.sinks.stages import JobFolder


def stage_model(
    documents: DataFrame,
    settings: TopicSettings,
    job: JobFolder,
    keep_tokens: bool = False,
) -> FitResult:
    """Return a topic model and count vectors for tokenized documents, training only if needed.

    The `model` stage stores the vocabulary and weights in the `saved_model` schema and is reused
    if it already exists. The `topics` stage lists each topic's top terms with their ids.
    """
    fit_result = None

    def train_model() -> DataFrame:
        nonlocal fit_result
        fit_result = train_topic_model(documents, settings, keep_tokens)
        return fit_result.model.to_table(job.spark)

    model_df = job.stage("model", train_model)
    term_id = F.col("term_id").cast("int")
    job.stage(
        "topics", lambda: describe_topics(model_df).withColumn("term_id", term_id)
    )
    if fit_result is None:
        model = TopicModel.from_table(model_df, settings.topics)
        fit_result = FitResult(
            model, add_count_vectors(documents, model.terms, settings.min_count)
        )
    return fit_result
