"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles, tagged with their offsets. A document span
that contains k of a window's n shingles must contain one of any n - k + 1 of them, so only the
n - k + 1 that are rarest in the corpus are joined (Chaudhuri et al., ICDE 2006). Candidates that
pass the length and position filters are then verified against the surrounding shingles.

The corpus is scanned once and never shuffled: a Bloom filter keeps only the positions that may
contain a benchmark shingle. Shingles are then compared as strings, so the result is exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from basketcast.llm.documents import (
    doc_join_key,
    lower_ascii,
    text_or_empty,
    join_verdicts,
    extract_words,
)
from basketcast.operators.columns import add_columns_without_pushdown
from basketcast.operators.lookup import join_lookup, bloom_might_contain
from basketcast.workspace import materialize

# Matches a run of digits, letters and non-ASCII characters in lowercased text.
WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
    min_containment: float = 1.0,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    Matching ignores punctuation and ASCII case. Null and empty texts on either side have no words
    and never match. Duplicate documents each get an output row, while duplicate items count once.
    An item with a null id produces matches but is omitted from `item_ids`.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        benchmark: DataFrame with `item_id` and `text` columns.
        window_words: Window length in words. A shorter item forms a single window.
        shingle_words: Shingle length in words. A shorter window forms a single shingle.
        min_containment: Fraction of a window's shingles that a document span of equal length must
            contain at the same offsets. A value of 1 requires an exact match.

    Returns:
        One row per document: `doc_id`, the `doc` join key, `n_words`, `n_hit`, the matched `spans`
        as half-open word ranges, and the sorted `item_ids`.
    """
    if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "lengths must be positive, and min_containment above 0 and at most 1"
        )
    item_windows = materialize(_build_benchmark_windows(benchmark, window_words))
    windows = _with_shingles(
        item_windows.select("window").distinct(), shingle_words, min_containment
    )
    windows = materialize(windows)
    raw_postings = materialize(_build_postings(docs, windows))
    postings = raw_postings.filter("shingle is not null").drop("is_first")

    with_nearby = _with_nearby_postings(
        postings, reach=max(window_words - shingle_words, 0)
    )
    matches = _verify_candidates(
        _generate_candidates(with_nearby, _select_prefix_shingles(windows, postings))
    )
    matched_positions = expr("sequence(start, start + length - 1)")
    hits_by_doc = join_lookup(
        matches, item_windows, ["window"], spread_by="doc"
    ).groupBy("doc")
    hits_by_doc = hits_by_doc.agg(
        sort_array(array_distinct(flatten(collect_set(matched_positions)))).alias(
            "hits"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    documents = (
        raw_postings.filter("is_first")
        .select("doc", "n_words")
        .join(hits_by_doc, "doc", "left")
    )
    hits = coalesce("hits", array())
    return documents.select(
        "doc.doc_id",
        "doc",
        col("n_words").cast("bigint"),
        size(hits).cast("bigint").alias("n_hit"),
        _merge_into_ranges(hits).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents that overlap the benchmark. `options` are passed to `find_overlaps`."""
    contaminated = find_overlaps(docs, benchmark, **options).filter("n_hit > 0")
    verdicts = contaminated.select("doc", "n_hit").distinct()
    return join_verdicts(docs, verdicts).filter("n_hit is null").select("row.*")


def _tokenize() -> Column:
    return extract_words(lower_ascii(text_or_empty()), WORD_PATTERN)


def _ngrams(words: Column, width: Column) -> Column:
    """Return all n-grams of `width` words as space-separated strings."""
    starts = sequence(lit(1), size(words) - width + 1)
    return transform(
        starts, lambda start: array_join(F.slice(words, start, width), " ")
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _tokenize().alias("words")).filter(
        "size(words) > 0"
    )
    windows = _ngrams(col("words"), least(size("words"), lit(window_words)))
    return items.select("item_id", explode(windows).alias("window")).distinct()


def _with_shingles(
    windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Add each window's `length`, `shingles`, shingle `width` and the count `needed` to match."""
    words = split("window", " ")
    width = least(size(words), lit(shingle_words))
    shingled = windows.withColumns(
        {"length": size(words), "width": width, "shingles": _ngrams(words, width)}
    )
    min_overlap = ceil(size("shingles") * lit(min_containment).cast("decimal(16, 15)"))
    return shingled.withColumn("needed", min_overlap.cast("int"))


def _build_postings(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return candidate positions of benchmark shingles. `is_first` marks one row per document."""
    widths = [row.width for row in windows.select("width").distinct().collect()] or [1]
    tokenized = add_columns_without_pushdown(
        docs.select("doc_id", "text"), {"doc": doc_join_key(), "words": _tokenize()}
    )
    shifted = [
        F.slice("words", k + 1, size("words")).alias(f"w{k}")
        for k in range(max(widths))
    ]
    positions = tokenized.select(
        "doc",
        size("words").alias("n_words"),
        posexplode_outer(arrays_zip(*shifted)).alias("position", "ahead"),
    )
    shingles = [
        when(
            col("position") + width <= col("n_words"),
            concat_ws(" ", *[f"ahead.w{k}" for k in range(width)]),
        )
        for width in widths
    ]
    shingled = positions.select(
        "doc",
        "n_words",
        "position",
        posexplode(array(*shingles)).alias("kind", "shingle"),
    )
    is_candidate = bloom_might_contain(
        windows.select(explode("shingles").alias("shingle")), ["shingle"]
    )
    is_first = expr("kind = 0 and ifnull(position, 0) = 0")
    columns = {"shingle": when(is_candidate, col("shingle")), "is_first": is_first}
    return shingled.filter(is_first | is_candidate).withColumns(columns).drop("kind")


def _select_prefix_shingles(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Select just enough of each window's rarest shingles that any match must contain one."""
    shingles = windows.select("*", posexplode("shingles").alias("offset", "shingle"))
    with_counts = join_lookup(
        shingles, postings.groupBy("shingle").count(), ["shingle"], "window"
    )
    rarest_first = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "offset"
    )
    ranked = with_counts.withColumn("rank", row_number().over(rarest_first))
    prefixes = ranked.filter(
        "rank <= size(shingles) - needed + 1 and count is not null"
    )
    return prefixes.select(
        "shingle", "offset", "window", "length", "needed", "shingles"
    )


def _with_nearby_postings(postings: DataFrame, reach: int) -> DataFrame:
    """Deduplicate postings and add `nearby`: same-document postings within `reach` positions.

    Each posting is included in its own `nearby` array.
    """
    range_spec = (
        Window.partitionBy("doc").orderBy("position").rangeBetween(-reach, reach)
    )
    nearby = collect_list(struct("position", "shingle")).over(range_spec)
    return postings.distinct().withColumn("nearby", nearby)


def _generate_candidates(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join windows to documents on prefix shingles, keeping alignments within document bounds."""
    joined = join_lookup(postings, prefixes, ["shingle"], spread_by="doc")
    aligned = joined.filter("length <= n_words").withColumn(
        "start", expr("position - offset")
    )
    return aligned.filter("start between 0 and n_words - length")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Keep candidates whose document span contains at least `needed` of the window's shingles."""

    def is_present(shingle: Column, offset: Column) -> Column:
        position = (col("start") + offset).alias("position")
        return array_contains("nearby", struct(position, shingle.alias("shingle")))

    return candidates.filter(size(F.filter("shingles", is_present)) >= col("needed"))


def _merge_into_ranges(positions: Column) -> Column:
    """Merge sorted positions into contiguous half-open ranges."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("start"), (b + 1).alias("end"))
    )
