"""Test the corpus pipeline on synthetic data that exercises all five stages."""

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from tests.llm import support
from tests.llm.support import make_partitioned_df, generate_text

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string"


def write_tables(spark, output_dir, document_rows, benchmark_items):
    docs = support.with_conflicting_columns(
        make_partitioned_df(spark, document_rows, DOCUMENTS_DDL),
        "score",
        "contaminated",
        "position",
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    make_partitioned_df(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{output_dir}/benchmark.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_produces_expected_rows(spark, tmp_path):
    question = generate_text("question", 20)
    long_text = generate_text("long", 20_000)
    clean_rows = [
        (doc_id, generate_text(doc_id, 300), "xx", f"source {doc_id % 3}")
        for doc_id in range(30)
    ]
    clean_rows += [
        (30, long_text, None, None),
        (None, generate_text("no id", 50), "xx", "source 0"),
    ]
    non_alphabetic_rows = [
        (40, None, "xx", "source 0"),
        (41, "", None, None),
        (42, "1 2 3", "xx", "source 1"),
    ]
    duplicate_rows = [
        clean_rows[3],
        (50, clean_rows[4][1], "xx", "source 2"),
        (51, f"{long_text} cab", "xx", "source 2"),
    ]
    contaminated_rows = [(60, f"{generate_text(60, 100)} {question}", "xx", "source 0")]
    docs = write_tables(
        spark,
        tmp_path,
        [*clean_rows, *non_alphabetic_rows, *duplicate_rows, *contaminated_rows],
        [(1, question)],
    )

    input_columns, stage_outputs = docs.columns, []
    for stage_name, stage_fn in corpus_pipeline.STAGES[:-1]:
        result = stage_fn(spark, docs, str(tmp_path))
        result.write.parquet(f"{tmp_path}/{stage_name}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_name}")
        assert docs.columns == input_columns
        stage_outputs.append([row[:4] for row in result.collect()])
    assert Counter(stage_outputs[0]) == Counter(
        [*clean_rows, *duplicate_rows, *contaminated_rows]
    )
    assert Counter(stage_outputs[1]) == Counter([*clean_rows, *contaminated_rows])
    assert Counter(stage_outputs[2]) == Counter(clean_rows)
    assert (
        set(stage_outputs[3]) <= set(clean_rows)
        and max(Counter(stage_outputs[3]).values()) == 2
    )

    token_rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in token_rows] == [row[0] for row in stage_outputs[3]]
    assert [row.start + row.n_tokens for row in token_rows] == list(
        accumulate(row.n_tokens for row in token_rows)
    )


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
