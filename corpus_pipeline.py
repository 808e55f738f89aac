"""Five-stage pipeline from raw documents to a training mix, with Parquet between stages."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.llm.decontamination import drop_contaminated
from rxforge.llm.frames import Stored
from rxforge.llm.jaccard_join import drop_near_duplicates
from rxforge.llm.language_id import filter_by_language
from rxforge.llm.line_chunks import remove_repeated_chunks
from rxforge.llm.mixing import mix_sources
from rxforge.llm.queries import train_language_model, read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default is meant for narrow rows. Each task holds several off-heap copies of a batch,
    which adds up to hundreds of megabytes for documents.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_SETTING, spark.conf.get(_BATCH_SETTING, _BATCH_BYTES))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus languages."""
    return filter_by_language(docs, train_language_model(docs))


@_with_arrow_batch_limit
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks and drop documents that become empty as a result."""
    deduplicated = remove_repeated_chunks(
        docs.select("doc_id", "text", "lang", "source")
    )
    is_emptied = (F.col("removed_chunks") > 0) & (F.col("text") == "")
    remaining_docs = deduplicated.where(~is_emptied).drop("removed_chunks")
    return remaining_docs.withColumn("n_chars", F.length("text").cast("long"))


@_with_arrow_batch_limit
def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@_with_arrow_batch_limit
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and downsample large ones, targeting the original token count."""
    return mix_sources(docs)


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the `documents` table, materializing each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = Stored.outcome_of(stage, spark, docs, sf_dir)
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs
