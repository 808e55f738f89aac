"""End-to-end tests for the corpus queries and pipeline."""

import zlib
from collections import Counter
from statistics import mean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rxforge.llm import queries, sql
from rxforge.llm.frames import Stored
from rxforge.operators.frames import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, run_sql


def column(data_dir, table, column_name):
    """Read one column of a table into a dict keyed by document ID."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column_name]))


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.near_copy_groups])
def test_query_matches_reference_sql(spark, medium_dir, query):
    assert_matches_sql(
        query(spark, medium_dir), sql.load_statement(query.__name__), medium_dir
    )


def test_url_rules_match_reference_sql(spark, medium_dir):
    verdicts_df = queries.url_verdicts(spark, medium_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "nvl2(rule, verdict, null) AS verdict"
    )
    assert_matches_sql(rule_verdicts_df, sql.load_statement("url_rulings"), medium_dir)


def test_language_model_counts_match_sql_and_scores_beat_unigram_baseline(
    spark, medium_dir, tmp_path
):
    docs = pq.read_table(f"{medium_dir}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in docs["doc_id"].to_pylist()
    ]
    pq.write_table(docs, tmp_path / "documents.parquet")
    folds = pa.table({"doc_id": docs["doc_id"], "held_out": held_out})
    pq.write_table(folds, tmp_path / "folds.parquet")

    rows = queries.text_likelihoods(spark, medium_dir).collect()
    _, expected = run_sql(sql.load_statement("unigram_likelihoods"), str(tmp_path))
    assert_same_rows([row[:6] for row in rows], expected)
    assert mean(row.score > row.base_score for row in rows if row.held_out) > 0.85


def test_language_classifier_holdout_accuracy(spark, medium_dir):
    languages = column(medium_dir, "documents", "lang")
    rows = queries.predicted_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_quality_classifier_holdout_accuracy(spark, medium_dir):
    labels = column(medium_dir, "labels", "quality")
    rows = queries.quality_scores(spark, medium_dir).where("held_out").collect()
    assert (
        mean(
            row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
        )
        > 0.95
    )


def test_detects_all_licenses_without_false_positives(spark, medium_dir):
    markers = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "General Public License",
    }
    markers |= {"CC-BY-NC": "CC BY-NC", "proprietary": "All rights reserved"}
    texts = column(medium_dir, "documents", "text")
    for row in queries.declared_licenses(spark, medium_dir).collect():
        assert row.licenses == sorted(
            name for name in markers if markers[name] in texts[row.doc_id]
        )


def test_detects_all_verbatim_benchmark_contamination(spark, medium_dir):
    texts = column(medium_dir, "documents", "text")
    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    leaked_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged = (
        queries.benchmark_overlaps(spark, medium_dir).where("contaminated").collect()
    )
    assert (
        leaked_ids
        and leaked_ids <= {row.doc_id for row in flagged}
        and len(flagged) < len(texts) / 20
    )


def test_line_deduplication_preserves_every_distinct_line(spark, medium_dir):
    before = "\n".join(column(medium_dir, "documents", "text").values())
    after = "\n".join(
        row.text for row in queries.deduplicated_lines(spark, medium_dir).collect()
    )
    assert len(after) < 0.97 * len(before)
    assert {*after.split("\n"), ""} == {*before.split("\n"), ""}


def test_source_mix_preserves_total_token_count(spark, medium_dir):
    total_tokens = sum(
        len(text.split()) for text in column(medium_dir, "documents", "text").values()
    )
    mix = queries.source_mix(spark, medium_dir).collect()
    assert sum(row.n_tokens for row in mix) == pytest.approx(total_tokens, rel=0.02)


@pytest.mark.parametrize("query", [queries.text_likelihoods, queries.source_mix])
def test_randomized_query_is_deterministic_after_shuffle_file_loss(
    spark, sample_dir, query
):
    result_df = query(spark, sample_dir)
    before = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert (
        sorted(result_df.collect())
        == before
        == sorted(query(spark, sample_dir).collect())
    )


def write_tables(spark, folder, rows, items):
    with_colliding_columns(make_corpus(spark, rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    benchmark_df = create_small_dataframe(
        spark, enumerate(items), "item_id long, text string"
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    item = generate_text(30, "item")
    passage = generate_text(60, "passage")
    clean = {100 + n: generate_text(200, n) for n in range(40)}
    injected = {
        200: clean[100],
        201: f"{clean[101]} again",
        202: f"{generate_text(50, 'before')} {item}",
        203: f"{generate_text(9, 'first')}\n{passage}",
        204: f"{generate_text(9, 'second')}\n{passage}",
    }
    rows = [
        (n, text, "en", "rare" if n < 104 else "web")
        for n, text in (clean | injected).items()
    ]
    write_tables(
        spark, tmp_path, rows + EDGE_CASE_ROWS[:5] + EDGE_CASE_ROWS[7:9], [item]
    )

    docs_df, removed_ids = queries.read_table(spark, str(tmp_path), "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = Counter(row.doc_id for row in docs_df.collect())
        docs_df = Stored(stage(spark, docs_df, str(tmp_path))).rows
        removed_ids.append(
            set(before - Counter(row.doc_id for row in docs_df.collect()))
        )
    assert removed_ids == [{1, 2, 3, None}, {200}, {4, 201}, {202}]
    shortened = docs_df.where("doc_id = 204").first()
    assert (shortened.text, shortened.n_chars) == (
        generate_text(9, "second"),
        len(generate_text(9, "second")),
    )

    source_counts = Counter(
        row.source
        for row in corpus_pipeline.mix(spark, docs_df, str(tmp_path)).collect()
    )
    assert source_counts["rare"] > 4 and source_counts["web"] < 39


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
