"""Run each corpus operator with its production settings on a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.llm.decontamination import find_overlaps
from rxforge.llm.host_reputation import UrlRule, classify_urls, label_junk_pages
from rxforge.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from rxforge.llm.language_id import (
    LanguageModel,
    Vocabulary,
    fit_languages,
    identify_languages,
)
from rxforge.llm.license_scan import fit_licenses, scan_licenses
from rxforge.llm.line_chunks import remove_repeated_chunks
from rxforge.llm.mixing import mix_sources
from rxforge.llm.pitman_yor import score_texts
from rxforge.llm.quality_classifier import fit_quality, score_quality
from rxforge.llm.top_k import quantise, top_k

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds`. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model on 80% of `docs`, holding out the rest."""
    return fit_languages(docs.where(~in_fold(0, 5)), Vocabulary.from_rank_file())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's junk rate."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages.select("page_id", "url"), label_junk_pages(pages), URL_RULES
    ).drop("url")


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families declared in each document, with supporting evidence."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, fit_licenses(docs)).select(
        "doc_id", "licenses", "findings"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each document's text."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "lang_pred", "score"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by inner product of every 50th embedding, excluding itself."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability and perplexity, training on six of seven folds."""
    held_out = in_fold(2, 7)
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (4-word shingle Jaccard >= 85%)."""
    similarity = SimilarityConfig(shingle_words=4, percent=85)
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), similarity, count_links=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training order of the documents, upweighting small sources."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    return mix.drop("text")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with the matching item and location."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_overlaps(docs, read_table(spark, data_dir, "benchmark")).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality and flag held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= MIN_QUALITY).cast("int")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
