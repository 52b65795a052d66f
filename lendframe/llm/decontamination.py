"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in Spark functions.

Each window of a benchmark item is a set of positional word shingles, ordered by ascending corpus frequency. A text
missing at most ``n`` of them must contain one of the first ``n + 1``, so only that prefix is joined with the corpus.
Each match gives a candidate start position; if the window is within the document's bounds, the words are compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendframe.llm.documents import (
    select_with_keys,
    pack_documents,
    stage_dataframe,
    staged,
    unpack_documents,
)
from lendframe.operators.joins import lookup_join

# A word is a sequence of ASCII alphanumeric or non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Broadcast up to this many 8-byte shingle hashes; larger benchmarks use a shuffle join.
MAX_BROADCAST_SHINGLES = 4_000_000


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 5,
    missing_shingles: int = 0,
    hit_percent: float = 5,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` by matching documents against a benchmark.

    ``benchmark`` has the columns ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter. It matches where at most ``missing_shingles`` of its shingles differ and at
    least one agrees, ignoring ASCII case. ``n_hit`` counts the words covered by any match, and ``item_ids`` lists the
    matched items as sorted strings. A document is contaminated if ``n_hit`` is positive and at least ``hit_percent``
    percent of its words.

    Null and empty texts have no words and never match. Items with a null id can match but are not listed; rows with
    the same ``item_id`` count as one item. Every document row gets a result, including duplicates and rows with null
    ids. An empty benchmark produces no matches.
    """
    if min(window_words, shingle_words) < 1 or missing_shingles < 0:
        raise ValueError(
            "Windows and shingles need at least one word, and missing_shingles cannot be negative."
        )
    windows = stage_dataframe(
        _build_windows(benchmark, window_words, shingle_words), "benchmark-windows"
    )
    shingles = windows.selectExpr(
        "window_id",
        "size(window) AS window_words",
        "posexplode(transform(sequence(1, size(window) - width + 1), at -> xxhash64(slice(window, at, width)))) "
        "AS (offset, shingle)",
    )
    with staged(
        _find_shared_shingles(docs, windows, shingles), "shared-shingles"
    ) as shared_shingles:
        prefixes = stage_dataframe(
            _select_prefix_shingles(shingles, shared_shingles, missing_shingles + 1),
            "window-prefixes",
        )
        candidates = stage_dataframe(
            _find_candidates(shared_shingles, prefixes, windows), "window-candidates"
        )

    joined = pack_documents(docs).join(candidates, "row_key", "left")
    text = F.col("document.text")
    verified = joined.select(
        "document",
        "candidates",
        F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("n_words"),
        F.when(F.col("candidates").isNotNull(), _tokenize(text)).alias("words"),
    ).select(
        "document", "n_words", F.inline(F.array(_verify_candidates(missing_shingles)))
    )
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    contaminated = (n_hit > 0) & (100 * n_hit >= hit_percent * n_words)
    return unpack_documents(
        verified,
        n_words=n_words,
        n_hit=n_hit,
        item_ids=F.col("item_ids"),
        contaminated=contaminated,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags with these settings, leaving the others unchanged."""
    packed_docs = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("rest")
    )
    clean_docs = find_contamination(packed_docs, benchmark, **settings).filter(
        ~F.col("contaminated")
    )
    return unpack_documents(
        clean_docs.select(
            F.col("rest").withField("text", F.col("text")).alias("document")
        )
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, _UPPER_CASE, _UPPER_CASE.lower()), F.lit(_WORD_PATTERN), 0
    )


def _build_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return the distinct benchmark windows with their item ids and shingle ``width``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize(F.col("text")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(starts))
        .groupBy(F.slice("words", F.col("start"), window_words).alias("window"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("width", F.least(F.size("window"), F.lit(shingle_words)))
        .withColumn("window_id", F.monotonically_increasing_id())
    )


def _find_shared_shingles(
    docs: DataFrame, windows: DataFrame, shingles: DataFrame
) -> DataFrame:
    """Return the start position of every occurrence of a benchmark shingle in the corpus."""
    widths = sorted(windows.agg(F.collect_set("width")).first()[0]) or [1]
    benchmark_shingles = stage_dataframe(
        shingles.select("shingle").distinct(), "benchmark-shingles"
    )
    if benchmark_shingles.count() <= MAX_BROADCAST_SHINGLES:
        benchmark_shingles = F.broadcast(benchmark_shingles)

    # Passing the words as separate arguments gives the same hash as their array, but stays in codegen without a copy.
    position = F.col("position")
    n_words = F.size("words")
    hashes = [
        F.when(
            position + width <= n_words,
            F.xxhash64(*[F.get("words", position + offset) for offset in range(width)]),
        )
        for width in widths
    ]
    return (
        select_with_keys(docs, _tokenize(F.col("text")).alias("words"))
        .withColumn(
            "position",
            F.explode(F.sequence(F.lit(0), F.greatest(n_words - widths[0], F.lit(0)))),
        )
        .select(
            "row_key",
            n_words.alias("n_words"),
            "position",
            F.explode(F.array(*hashes)).alias("shingle"),
        )
        .join(benchmark_shingles, "shingle", "left_semi")
    )


def _select_prefix_shingles(
    shingles: DataFrame, shared_shingles: DataFrame, length: int
) -> DataFrame:
    """Select the ``length`` rarest shingles of each window, then drop those absent from the corpus."""
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    return (
        shingles.join(shared_shingles.groupBy("shingle").count(), "shingle", "left")
        .withColumn("place", F.row_number().over(by_frequency))
        .filter((F.col("place") <= length) & F.col("count").isNotNull())
        .select("shingle", "window_id", "window_words", "offset")
    )


def _find_candidates(
    shared_shingles: DataFrame, prefixes: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return each document's candidate windows and start positions that pass the length and position filters.

    Frequently quoted passages skew the shingle and window join keys, so both joins are salted.
    """
    start = F.col("position") - F.col("offset")
    length_filter = F.col("n_words") >= F.col("window_words")
    position_filter = start.between(0, F.col("n_words") - F.col("window_words"))
    matches = lookup_join(
        shared_shingles, prefixes, "shingle", row_id="row_key, position"
    ).filter(length_filter & position_filter)
    starts = matches.groupBy("row_key", "window_id").agg(
        F.collect_set(start).alias("starts")
    )
    return (
        lookup_join(starts, windows, "window_id", row_id="row_key", hot_keys_of=matches)
        .groupBy("row_key")
        .agg(
            F.collect_list(F.struct("window", "width", "item_ids", "starts")).alias(
                "candidates"
            )
        )
    )


def _verify_candidates(missing_shingles: int) -> Column:
    """Verify ``candidates`` against ``words`` and return a struct of ``n_hit`` and ``item_ids`` for the matches."""

    def verify_candidate(words: Column, candidate: Column) -> Column:
        window = candidate["window"]
        width = candidate["width"]
        n_shingles = F.size(window) - width + 1

        def matches_at(start: Column) -> Column:
            positions = F.sequence(F.lit(1), n_shingles)
            matched = F.filter(
                positions,
                lambda pos: F.slice(words, start + pos, width)
                == F.slice(window, pos, width),
            )
            return F.size(matched) >= F.greatest(
                n_shingles - missing_shingles, F.lit(1)
            )

        return candidate.withField("starts", F.filter(candidate["starts"], matches_at))

    def find_matches(words: Column) -> Column:
        verified = F.transform(
            "candidates", lambda candidate: verify_candidate(words, candidate)
        )
        return F.filter(verified, lambda candidate: F.size(candidate["starts"]) > 0)

    def get_covered_positions(match: Column) -> Column:
        return F.flatten(
            F.transform(
                match["starts"],
                lambda pos: F.sequence(pos + 1, pos + F.size(match["window"])),
            )
        )

    def summarize_matches(matches: Column) -> Column:
        n_hit = F.array_size(
            F.array_distinct(F.flatten(F.transform(matches, get_covered_positions)))
        )
        item_ids = F.array_sort(F.array_distinct(F.flatten(matches["item_ids"])))
        return F.struct(
            F.coalesce(n_hit, F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(item_ids, F.array().cast("array<string>")).alias("item_ids"),
        )

    # Binding an expression to a lambda argument evaluates it once per row, however often it is referenced.
    return F.transform(F.transform(F.array("words"), find_matches), summarize_matches)[
        0
    ]
