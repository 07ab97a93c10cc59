"""Cross-document passage deduplication using paragraph-level MinHash LSH.

Each paragraph gets a MinHash signature. Paragraphs that collide in a band are compared by exact
Jaccard similarity, matching pairs are clustered into connected components, and each component is
kept only in its first document. Short paragraphs count as duplicates when enough consecutive ones
match. A single edit can stop a short paragraph from matching, so each sequence of them also gets a
combined signature.

A passage embedded in a longer paragraph, or with different line breaks, is not a near-duplicate of
any paragraph. To catch these, every run (word n-gram) of the minimum passage length also gets a
single-row band key, called its anchor. Runs that share an anchor are removed if they match exactly.

The corpus is scanned three times: to fingerprint it, to fetch the candidates' shingles, and to
remove the duplicates. Only hashes and positions are compared.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from viewlytics.functions.text import named
from viewlytics.llm.batches import map_texts
from viewlytics.llm.buckets import MAX_BLOCK_LOAD, cluster_buckets
from viewlytics.llm.paragraphs import (
    REMOVAL_RESULT_TYPE,
    SHINGLE_HASHES_TYPE,
    OUTLINE_TYPE,
    PassageDedupConfig,
    cut_words,
    gather_evidence,
)
from viewlytics.llm.rows import row_key, unique_column_name, join_row_attributes
from viewlytics.operators.skew import apply_per_key, aggregate_per_key
from viewlytics.scratch import checkpoint, lookup_side, materialize

# Number of shingles in a paragraph that add one unit of load to its bucket.
SHINGLES_PER_LOAD = 1000
# Run count at which an anchor becomes a hot key, and the cap on its distinct common runs.
# Both only select between equivalent execution plans and do not affect the result.
HOT_ANCHOR_RUN_THRESHOLD = 2_000
MAX_COMMON_RUNS = 500


def remove_repeated_passages(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    rules: PassageDedupConfig = PassageDedupConfig(),
    block_load: int = MAX_BLOCK_LOAD,
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id. No rows are dropped.

    Words are split on ASCII whitespace, with A to Z lowercased, and each line is a paragraph. Two
    kinds of passage, both at least ``rules.min_words`` words long, count as duplicates: one or more
    consecutive paragraphs, each transitively similar to a paragraph in such a passage of another
    document, and any run of words with an exact match in another document. A full sequence of
    shorter paragraphs is compared with other such sequences as if it were one paragraph. Duplicates
    within a single document are ignored.

    Replaces the text column and adds three columns: ``n_repeated_words`` (also counted in the
    document that keeps them), ``n_removed_words``, and ``removed_spans`` (code point offsets into
    the original text). Texts with nothing to remove, including null and empty ones, are returned
    unchanged. Rows with the same id count as one document, so duplicate rows get the same result;
    null ids sort last. ``block_load`` only controls how hot buckets are split.
    """
    join_key = row_key(id_column, text_column)
    texts_df = docs.select(join_key.alias("row"), named(text_column).alias("text"))
    fingerprints = map_texts(rules.outline, OUTLINE_TYPE, "text")
    fingerprints_df = materialize(
        texts_df.select("row", fingerprints.alias("of")).select("row", "of.*")
    )
    paragraphs_df = fingerprints_df.select("row", inline("paragraphs"))

    candidates_df = _find_candidate_paragraphs(paragraphs_df)
    segments_df = _find_candidate_segments(
        fingerprints_df.select("row", inline("stretches"))
    )
    hashes_df = _compute_shingle_hashes(
        texts_df, paragraphs_df, candidates_df, segments_df.filter("mixed"), rules
    )
    clustered_df = _cluster_paragraphs(
        paragraphs_df, candidates_df, hashes_df, rules, block_load
    )
    duplicates_df = _find_repeated_paragraphs(clustered_df, rules).unionByName(
        _find_repeated_runs(segments_df.drop("mixed"), hashes_df, rules)
    )

    temp_column = unique_column_name(docs, "_repeats")
    joined_df = join_row_attributes(
        docs, join_key, _aggregate_spans_by_row(duplicates_df, rules), temp_column
    )
    return _remove_spans(joined_df, text_column, col(temp_column)).drop(temp_column)


def _find_candidate_paragraphs(paragraphs_df: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` for LSH buckets with more than one distinct paragraph."""
    entries = paragraphs_df.select("node", explode("buckets").alias("bucket"))
    # Most band keys are unique, so map-side aggregation would hold them all in task memory.
    shared_buckets_df = aggregate_per_key(
        entries.toDF("node", "anchor"), ["anchor"], _find_shared_buckets
    )
    collisions_df = materialize(entries.join(lookup_side(shared_buckets_df), "bucket"))
    members_df = checkpoint(collisions_df.distinct())
    # Near-duplicates collide in most bands, so deduplicate buckets with identical members.
    members_hash = bit_xor(xxhash64("node")).alias("company")
    unique_buckets_df = (
        members_df.groupBy("bucket")
        .agg(members_hash)
        .groupBy("company")
        .agg(F.min("bucket"))
    )
    return checkpoint(
        members_df.join(
            unique_buckets_df.toDF("company", "bucket"), "bucket", "left_semi"
        )
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Return each ``anchor`` shared by multiple distinct nodes, aliased as ``bucket``."""
    shared_df = (
        entries.groupBy("anchor")
        .agg(_has_multiple_values("node").alias("shared"))
        .filter("shared")
    )
    return shared_df.select(col("anchor").alias("bucket"))


def _find_candidate_segments(segments_df: DataFrame) -> DataFrame:
    """Return segments whose anchor is in multiple documents, ``mixed`` if its segments differ."""
    aggregates = {"mixed": _has_multiple_values("node"), **_doc_id_aggregates()}
    anchors_df = (
        segments_df.groupBy("anchor")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter(_in_multiple_documents())
        .select("anchor", "mixed")
    )
    return materialize(segments_df.join(lookup_side(anchors_df), "anchor"))


def _compute_shingle_hashes(
    texts_df: DataFrame,
    paragraphs_df: DataFrame,
    candidates_df: DataFrame,
    segments_df: DataFrame,
    rules: PassageDedupConfig,
) -> DataFrame:
    """Compute ``hashes`` for each candidate paragraph's shingles and each segment's runs.

    ``key`` is the node for a paragraph and the anchor for a segment.
    """
    unique_paragraphs_df = (
        paragraphs_df.groupBy("node")
        .agg(F.min(struct("row", "start", "length")).alias("place"))
        .join(candidates_df, "node", "left_semi")
        .select("node", "place.*")
    )
    # Identical segments are removed whole, so run matching only needs their first two documents.
    doc_window = Window.partitionBy("node").orderBy(asc_nulls_last("row.id"))
    segments_df = segments_df.withColumn("nth", dense_rank().over(doc_window)).filter(
        "nth <= 2"
    )

    def build_requests(
        places: DataFrame, key_column: str, width: int, is_paragraph: bool
    ) -> DataFrame:
        fields = {
            "key": col(key_column),
            "width": lit(width),
            "is_paragraph": lit(is_paragraph),
        }
        request = struct("start", "length", *fields).alias("request")
        return places.withColumns(fields).select("row", request)

    requests_df = (
        build_requests(unique_paragraphs_df, "node", rules.shingle_words, True)
        .union(build_requests(segments_df, "anchor", rules.min_words, False))
        .groupBy("row")
        .agg(collect_set("request").alias("request"))
    )
    hashes = map_texts(gather_evidence, SHINGLE_HASHES_TYPE, "text", col("request"))
    return materialize(
        texts_df.join(lookup_side(requests_df), "row")
        .select("row", "request", hashes.alias("hashes"))
        .select("row", inline(arrays_zip("request", "hashes")))
        .select("row", "request.start", "request.key", "request.is_paragraph", "hashes")
    )


def _cluster_paragraphs(
    paragraphs_df: DataFrame,
    candidates_df: DataFrame,
    hashes_df: DataFrame,
    rules: PassageDedupConfig,
    block_load: int,
) -> DataFrame:
    """Return each paragraph's span, with its connected component id as ``node`` and ``anchor``."""
    shingles_df = (
        hashes_df.filter("is_paragraph")
        .select(col("key").alias("node"), array_distinct("hashes").alias("shingles"))
        .dropDuplicates(["node"])
        .withColumn("load", ceil(size("shingles") / SHINGLES_PER_LOAD))
    )
    members_df = materialize(candidates_df.join(shingles_df, "node"))
    clusters_df = cluster_buckets(
        members_df, rules.links, block_load, partial(_prune_candidates, rules=rules)
    )
    component_id = coalesce("component", "node")
    return paragraphs_df.join(lookup_side(clusters_df), "node", "left").select(
        "row",
        "start",
        "length",
        component_id.alias("node"),
        component_id.alias("anchor"),
    )


def _prune_candidates(crowd: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Filter out paragraphs with too many unique shingles to reach the similarity threshold.

    Widely quoted passages create hot buckets full of such paragraphs.
    """
    unique_counts_df = (
        crowd.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("owner"), _has_multiple_values("node").alias("shared"))
        .filter(~col("shared"))
        .groupBy(col("owner").alias("node"))
        .agg(count("*").alias("own"))
    )
    max_similarity = (size("shingles") - coalesce("own", lit(0))) / size("shingles")
    joined_df = crowd.join(unique_counts_df, "node", "left")
    return checkpoint(
        joined_df.filter(max_similarity >= rules.min_similarity).drop("own")
    )


def _find_repeated_paragraphs(
    clustered_df: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return all passages of matched paragraphs, plus ``removed`` rows for the spans to remove."""
    matched_df = apply_per_key(clustered_df, ["anchor"], _repeats).drop("removed")
    # A match only counts if its passage meets the minimum length in both documents.
    spans_df = materialize(
        _group_into_passages(matched_df, ["row"], rules).drop("passage")
    )
    duplicates_df = apply_per_key(
        spans_df.withColumn("anchor", col("node")), ["anchor"], _repeats
    )
    removal_flags = explode(array_distinct(array(lit(False), "removed")))
    return (
        _group_into_passages(
            duplicates_df.withColumn("removed", removal_flags),
            ["row", "removed"],
            rules,
        )
        .groupBy("row", "removed", col("passage").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def _group_into_passages(
    places: DataFrame, partition_keys: list[str], rules: PassageDedupConfig
) -> DataFrame:
    """Keep contiguous spans totalling at least ``min_words``, adding their start as ``passage``.

    Each node is counted once per passage, so repeating one line cannot reach the threshold.
    """
    span_window = Window.partitionBy(*partition_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    passage_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    node_window = Window.partitionBy(*partition_keys, "passage", "node").orderBy(
        desc("length")
    )
    return (
        places.distinct()
        .withColumns({"opening": passage_start, "length": col("end") - col("start")})
        .withColumn("passage", F.max("opening").over(span_window))
        .withColumn("words", when(row_number().over(node_window) == 1, col("length")))
        .withColumn(
            "words", F.sum("words").over(Window.partitionBy(*partition_keys, "passage"))
        )
        .filter(col("words") >= rules.min_words)
        .drop("opening", "words")
    )


def _find_repeated_runs(
    segments_df: DataFrame, hashes_df: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return whole segments, and runs within mixed segments, that occur in multiple documents."""
    mixed_segments_df = hashes_df.filter(~col("is_paragraph")).withColumnRenamed(
        "key", "anchor"
    )
    run_counts_df = mixed_segments_df.groupBy("anchor").agg(
        F.sum(size("hashes")).alias("runs")
    )
    hot_anchors_df = lookup_side(
        run_counts_df.filter(col("runs") >= HOT_ANCHOR_RUN_THRESHOLD)
    )
    spans_df = segments_df.unionByName(
        _explode_runs(
            mixed_segments_df.join(hot_anchors_df, "anchor", "left_anti"), rules
        )
    )
    duplicates_df = apply_per_key(spans_df, ["anchor"], _repeats).drop("node")
    return duplicates_df.unionByName(
        _find_hot_anchor_repeats(mixed_segments_df, hot_anchors_df, rules)
    )


def _find_hot_anchor_repeats(
    mixed_segments_df: DataFrame, hot_anchors_df: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return the duplicate runs for hot anchors, merging common runs into subsegments.

    Near-duplicates and quotations repeat the same few runs many times. These are joined to each
    segment as one bounded map and resolved within the row. All other runs are joined individually.
    """
    aggregates = {"places": count("*"), **_doc_id_aggregates()}
    shared_runs_df = lookup_side(
        _explode_runs(
            mixed_segments_df.join(hot_anchors_df, "anchor", "left_semi"), rules
        )
        .groupBy("anchor", "node")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .filter(_in_multiple_documents())
        .select("anchor", "node", "first", "places")
    )
    common_run = when(
        col("places") * MAX_COMMON_RUNS >= col("runs"), struct("node", "first")
    )
    first_docs_df = (
        shared_runs_df.join(hot_anchors_df, "anchor")
        .groupBy("anchor")
        .agg(map_from_entries(collect_list(common_run)).alias("firsts"))
    )
    subsegments_df = _split_segments(
        mixed_segments_df.join(lookup_side(first_docs_df), "anchor"), rules
    )
    resolved_df = subsegments_df.filter(isnotnull("removed")).drop("anchor", "hashes")
    rare_runs_df = _explode_runs(subsegments_df.filter(isnull("removed")), rules).join(
        shared_runs_df.drop("anchor"), "node"
    )
    return resolved_df.unionByName(_mark_for_removal(rare_runs_df).drop("node"))


def _split_segments(
    mixed_segments_df: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Split segments into groups of consecutive runs with the same ``removed`` flag.

    ``firsts`` maps some runs to the first document containing them. The rest are unresolved (null).
    """
    start = col("start")
    flags = col("fates")
    bounds = col("bounds")

    def is_boundary(i: Column) -> Column:
        return (
            (i == 0) | (i == size(flags)) | ~get(flags, i).eqNullSafe(get(flags, i - 1))
        )

    def build_subsegment(i: Column) -> Column:
        low, high = bounds[i - 1], bounds[i] - 1
        # Using slice would copy the entire segment's hashes for every subsegment.
        hashes = transform(
            sequence(low, high), lambda run_index: get("hashes", run_index)
        )
        return struct(
            (start + low).alias("start"),
            (start + high + rules.min_words).alias("end"),
            flags[low].alias("removed"),
            hashes.alias("hashes"),
        )

    first_doc_ids = transform("hashes", lambda node: try_element_at("firsts", node))
    removal_flags = transform(
        first_doc_ids,
        lambda doc_id: when(doc_id.isNotNull(), _is_other_document(doc_id)),
    )
    subsegments = transform(sequence(lit(1), size(bounds) - 1), build_subsegment)
    return (
        mixed_segments_df.withColumn("fates", removal_flags)
        .withColumn("bounds", F.filter(sequence(lit(0), size(flags)), is_boundary))
        .select("row", "anchor", inline(subsegments))
    )


def _explode_runs(mixed_segments_df: DataFrame, rules: PassageDedupConfig) -> DataFrame:
    """Explode mixed segments or subsegments into one row per run, with its span and ``node``."""
    return mixed_segments_df.select("*", posexplode("hashes")).select(
        "row",
        "anchor",
        (col("start") + col("pos")).alias("start"),
        lit(rules.min_words).alias("length"),
        col("col").alias("node"),
    )


def _repeats(places: DataFrame, is_busy: bool) -> DataFrame:
    """Return spans whose node is in multiple documents, marked ``removed`` in all but the first."""
    aggregates = _doc_id_aggregates()
    if is_busy:
        node_stats_df = places.groupBy("node").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        duplicates_df = places.join(
            lookup_side(node_stats_df.filter(_in_multiple_documents())), "node"
        )
    else:
        node_window = Window.partitionBy("anchor", "node")
        with_stats_df = places.withColumns(
            {name: expr.over(node_window) for name, expr in aggregates.items()}
        )
        duplicates_df = with_stats_df.filter(_in_multiple_documents())
    return _mark_for_removal(duplicates_df)


def _mark_for_removal(duplicates_df: DataFrame) -> DataFrame:
    """Add each span's ``end`` and mark it ``removed`` unless it is in the ``first`` document."""
    return duplicates_df.select(
        "row",
        "node",
        "start",
        (col("start") + col("length")).alias("end"),
        _is_other_document(col("first")).alias("removed"),
    )


def _aggregate_spans_by_row(
    duplicates_df: DataFrame, rules: PassageDedupConfig
) -> DataFrame:
    """Return each row's duplicate word count (``words``) and the merged ``spans`` to remove."""
    span_window = Window.partitionBy("row").orderBy("start", "end", "removed")
    preceding_rows = span_window.rowsBetween(Window.unboundedPreceding, -1)
    start = col("start")
    end = col("end")
    removed = col("removed")
    covered_end = greatest(start, F.max(end).over(preceding_rows))
    prev_removed_end = coalesce(F.max(when(removed, end)).over(preceding_rows), lit(-1))
    new_words = greatest(end - covered_end, lit(0))
    # The row that starts a merged span also carries the end of the previous one.
    span_start = when(
        removed & (start > col("removed_to")), struct(start, "removed_to")
    )
    span_ends = array_append(
        F.slice("opens.removed_to", 2, size("opens")), col("last_end")
    )
    # Duplicates starting in the same min_words bin always overlap, so they can be merged map-side.
    binned_spans = duplicates_df.groupBy(
        "row", "removed", floor(start / rules.min_words)
    )
    return (
        binned_spans.agg(F.min(start).alias("start"), F.max(end).alias("end"))
        .withColumns({"new_words": new_words, "removed_to": prev_removed_end})
        .groupBy("row")
        .agg(
            F.sum("new_words").alias("words"),
            sort_array(collect_list(span_start)).alias("opens"),
            F.max(when(removed, end)).alias("last_end"),
        )
        .withColumns({"start": col("opens.start"), "end": span_ends})
        .select(
            "row",
            "words",
            F.slice(arrays_zip(start, end), 1, size(start)).alias("spans"),
        )
    )


def _remove_spans(docs: DataFrame, text_column: str, duplicates: Column) -> DataFrame:
    text = named(text_column)
    spans = duplicates["spans"]
    has_spans = size(spans) > 0
    result = map_texts(cut_words, REMOVAL_RESULT_TYPE, when(has_spans, text), spans)
    removed_count = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.withColumns(
        {
            text_column: when(has_spans, result["text"]).otherwise(text),
            "n_repeated_words": coalesce(duplicates["words"], lit(0)),
            "n_removed_words": coalesce(removed_count, lit(0)),
            "removed_spans": result["removed_spans"],
        }
    )


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _is_other_document(doc_id: Column) -> Column:
    return ~col("row.id").eqNullSafe(doc_id)


def _doc_id_aggregates() -> dict[str, Column]:
    """Return the document id aggregates required by :func:`_in_multiple_documents`."""
    doc_id = col("row.id")
    return {
        "first": F.min(doc_id),
        "last": F.max(doc_id),
        "some_null": F.max(doc_id.isNull()),
    }


def _in_multiple_documents() -> Column:
    return isnotnull("first") & (col("some_null") | (col("first") != col("last")))
