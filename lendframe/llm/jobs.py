"""Jobs that run the corpus operators with production settings on the full tables in a data directory.

Each job returns a compact summary of its operator's output, with digests in place of texts, that can be stored and
compared between runs. The directory contains ``documents``, ``benchmark``, ``embeddings`` and ``pages`` as
``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendframe.llm import (
    byte_repeats,
    decontamination,
    language,
    mixing,
    neighbours,
    simhash,
    token_counts,
    token_store,
    vocabularies,
    web_archives,
    word_repeats,
)
from lendframe.llm.documents import stage_dataframe
from lendframe.session import new_scratch_dir
from lendframe.sources import storage

TOKENIZER_FILE = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
EOS_TOKEN_ID = 2

# Average weights are 3, 1 and 2. The first schedule ramps up during training and the second decays.
MIX_SCHEDULES = ((2, 3, 4), (1.5, 1, 0.5), (2, 2, 2))
MIX_SETTINGS = {"budget": 1.5, "max_repeats": 2}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the data directory."""
    return spark.read.parquet(
        storage.require_path(spark, f"{data_dir}/{name}.parquet", f"the table {name}")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 13-grams and its matched items, flagging 5% or more."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_texts(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and report each document's removed word count and a digest of the remaining words."""
    span_lengths = F.transform("removed", lambda span: span["end"] - span["start"])
    return word_repeats.remove_repeated_words(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.aggregate(
            span_lengths, F.lit(0).cast("long"), lambda total, length: total + length
        ).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte spans and report each document's removed byte and span counts and a digest of the rest."""
    return byte_repeats.remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        (_text_byte_length() - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 4)."""
    groups = simhash.find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, *, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one whose id is divisible by ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % query_every == 0)
    )


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages with deduplicated payloads, then read the packages back and summarize their records."""
    archive_dir = output_dir or new_scratch_dir(spark, "web-archive")
    web_archives.write_packages(
        read_corpus_table(spark, data_dir, "pages"), archive_dir
    )
    records = web_archives.read_records(
        web_archives.read_index(web_archives.list_packages(spark, archive_dir))
    )
    resolved = web_archives.resolve_revisits(records.drop("payload"))
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    token_limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``token_limit``."""
    docs_with_counts = token_counts.count_tokens(
        _read_texts(spark, data_dir),
        vocabularies.resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    over_limit = F.col("n_tokens") > token_limit
    return docs_with_counts.select(
        "doc_id",
        _text_byte_length().alias("n_bytes"),
        "n_tokens",
        over_limit.alias("over_limit"),
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store in ascending id order, then read it back and return its checksums."""
    path = output_dir or new_scratch_dir(spark, "token-store")
    tokenizer_file = vocabularies.resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_store.write_token_store(
        _read_texts(spark, data_dir), path, tokenizer_file, end_id=EOS_TOKEN_ID
    )
    return token_store_checksums(spark, path)


def token_store_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return the token offset, token count and CRC-32 of the token ids for each document in a token store."""
    stored_docs = token_store.read_token_store(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the training order for a 150% mix budget."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    plan = mixing.plan_mix(
        docs, mixing.assign_schedules_round_robin(docs, MIX_SCHEDULES), **MIX_SETTINGS
    )
    training_order = stage_dataframe(
        mixing.build_training_order(plan), "training-order"
    )
    usage = training_order.groupBy(*mixing.PLAN_KEY_COLUMNS).agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    summary = plan.join(usage, mixing.PLAN_KEY_COLUMNS, "left").fillna(0, ["taken"])
    return summary.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def document_languages(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. About 20% of ids, plus all null ids, are held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(
        docs.filter(~F.col("held_out")), load_language_vocabulary(tokenizer_dir)
    )
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def load_language_vocabulary(tokenizer_dir: str | None = None) -> list[bytes]:
    """Load the multilingual vocabulary used for language identification."""
    return vocabularies.read_ranked_pieces(
        vocabularies.resolve_tokenizer_path(LANGUAGE_VOCABULARY_FILE, tokenizer_dir)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _text_byte_length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
