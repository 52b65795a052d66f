"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last preserve
the input columns. Every stage accepts null ids, sources and labels, duplicate rows, extra columns and empty tables; see
the individual stages for how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.llm import (
    decontamination,
    jobs,
    language,
    mixing,
    simhash,
    token_store,
    vocabularies,
)
from lendframe.llm.documents import stage_dataframe
from lendframe.session import new_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents, then drop documents with no letters or no likely language.

    Unlabelled rows can pass the filter. If no row is labelled, only documents without letters are dropped.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs, jobs.load_language_vocabulary())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text. Documents without words are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to its source weight, in curriculum order."""
    schedules = mixing.assign_schedules_round_robin(docs, jobs.MIX_SCHEDULES)
    return mixing.mix_sources(
        docs, schedules, position_column=None, **jobs.MIX_SETTINGS
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a token store in the row order of the input files, then read it back and return its checksums."""
    path = output_dir or new_scratch_dir(spark, "training-tokens")
    input_file = F.input_file_name()
    file_order = [
        F.length(input_file),
        input_file,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]
    tokenizer_file = vocabularies.resolve_tokenizer_path(jobs.TOKENIZER_FILE)
    token_store.write_token_store(
        docs, path, tokenizer_file, end_id=jobs.EOS_TOKEN_ID, order_by=file_order
    )
    return jobs.token_store_checksums(spark, path)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, staging each result as Parquet. Tokens are written to ``output_dir``."""
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        options = {"output_dir": output_dir} if stage_fn is write_tokens else {}
        docs = stage_dataframe(stage_fn(spark, docs, sf_dir, **options), name)
    return docs
