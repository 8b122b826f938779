"""Test the corpus queries and pipeline on sample data and empty tables."""

import html
import re
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, sort_rows, collect_sorted, table
from tillhouse.llm import queries, sql
from tillhouse.llm.__main__ import main
from tillhouse.session import run_in_parallel

TABLES = ("documents", "pages", "labels", "benchmark")


def read(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, sql.EXACT_DUPLICATES),
        (queries.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=["exact_duplicates", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_exports, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_exports}/{name}.parquet'"
            )
        expected = connection.execute(statement).fetchall()
    assert collect_sorted(query(spark, sample_exports)) == sort_rows(expected)


def test_language_accuracy_on_held_out_data(spark, sample_exports):
    predictions = (
        queries.document_languages(spark, sample_exports).where("held_out").toPandas()
    )
    predictions = predictions.merge(read(sample_exports, "documents"))
    assert (predictions.lang_pred == predictions.lang).mean() > 0.98


def test_toxicity_recall_and_false_positive_rate_on_held_out_data(spark, large_exports):
    predictions = (
        queries.toxicity_scores(spark, large_exports).where("held_out").toPandas()
    )
    predictions = predictions.merge(read(large_exports, "labels"))
    assert predictions.predicted[predictions.toxic == 1].mean() > 0.85
    assert predictions.predicted[predictions.toxic == 0].mean() < 0.01


def test_cli_extracts_article_text_from_sample_pages(spark, sample_exports, tmp_path):
    def extract_article_text(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split(r"</?\w+>", article_html)
        )
        return "\n".join(filter(None, blocks))

    pages = read(sample_exports, "pages")
    expected = sort_rows(zip(pages.page_id, map(extract_article_text, pages.html)))
    main(["page_texts", sample_exports, str(tmp_path / "texts")])
    assert (
        collect_sorted(spark.read.parquet(str(tmp_path / "texts")), "page_id", "text")
        == expected
    )


def test_empty_tables_produce_empty_results(spark, sample_exports, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_exports}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    queries_by_name = {
        query.__name__: query for query in (*queries.QUERIES, corpus_pipeline.run)
    }
    data_dir = str(tmp_path)
    results = run_in_parallel(
        spark,
        lambda name: queries_by_name[name](spark, data_dir).collect(),
        queries_by_name,
    )
    assert results == dict.fromkeys(queries_by_name, [])


def test_each_pipeline_stage_drops_expected_rows(spark, sample_exports, tmp_path: Path):
    documents = read(sample_exports, "documents")
    benchmark_item = read(sample_exports, "benchmark").text[0]
    # Synthetic rows, with IDs that don't collide with the sample data.
    long_text = " ".join(f"word{i}" for i in range(6000))
    pending_drops = {
        "toxicity": (-1, "you stupid, worthless 1d10t and pathetic l0ser"),
        "exact_dedup": (-2, long_text.replace(" ", "", 1)),
        "simhash_near_dedup": (-3, f"{long_text} more"),
        "benchmark_decontamination": (
            -4,
            f"Answer this: {benchmark_item[:40]}x{benchmark_item[41:]}",
        ),
    }
    retained_rows = [(-5, long_text), (-6, None), (None, "a row without an id")]
    rows = [
        *zip(documents.doc_id, documents.text),
        *pending_drops.values(),
        *retained_rows,
        *retained_rows,
    ]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_exports}/{name}.parquet")

    tokens_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))

    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_df = spark.read.parquet(str(tmp_path / "stages" / name))
        del pending_drops[name]
        duplicate_rows = retained_rows if "exact_dedup" in pending_drops else []
        expected = sort_rows(
            (*row, *CONFLICTING_COLUMNS)
            for row in [*pending_drops.values(), *retained_rows, *duplicate_rows]
        )
        assert (
            collect_sorted(stage_df.where("doc_id < 0 OR doc_id IS NULL")) == expected
        )
    assert collect_sorted(tokens_df, "doc_id") == collect_sorted(stage_df, "doc_id")
    assert 0.7 * len(documents) < tokens_df.count() < 0.9 * len(documents)
