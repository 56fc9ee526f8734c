"""Test the pipeline end to end on synthetic documents that exercise every stage."""

import corpus_pipeline
from pagetide.llm.frames import save
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents,
    replace_words,
    generate_words,
    text,
    add_conflicting_columns,
)
from tests.samples import make_df


def write_tables(spark, output_dir, docs_df, labels, benchmark_items):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    make_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_takes_effect_and_clean_documents_pass_unchanged(spark, tmp_path):
    clean = [(n, text(n, 100 + n)) for n in range(40)] + [(None, text(41))]
    low_quality = [
        (50, None),
        (51, "too short"),
        *((n, "$$$ ".join(generate_words(n, 90))) for n in (52, 53, 54)),
    ]
    duplicates = [
        (60, clean[1][1]),
        (61, replace_words(generate_words(2, 102), [50])),
        clean[3],
    ]
    contaminated = [
        (70, f"{text(70)} {replace_words(generate_words(-1000, 30), [7, 15])}")
    ]
    with_pii = [(80, f"{text(80)} someone@example.org")]
    masked = [(80, f"{text(80)} [email]")]
    ids, texts = zip(*clean, *low_quality, *duplicates, *contaminated, *with_pii)
    labels = [(n, 1) for n in range(30)] + [(52, 0), (53, 0)]
    write_tables(
        spark,
        tmp_path,
        add_conflicting_columns(make_documents(spark, texts, ids)),
        labels,
        [(1, text(-1000, 30))],
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    remaining_by_stage = [
        duplicates + contaminated + with_pii,
        contaminated + with_pii,
        with_pii,
        masked,
    ]
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        input_df = docs_df
        docs_df = save(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_df.dtypes
        expected = [
            (doc_id, body, len(body), "extra") for doc_id, body in clean + remaining
        ]
        assert_same_rows(docs_df.select("doc_id", "text", "n_chars", "spans"), expected)

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert_same_rows(
        pieces_df.filter("start = 0").select("doc_id"), docs_df.select("doc_id")
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, make_documents(spark, []), [], [])
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
