"""Fuzzy matching of city and title spelling variants that basic cleaning does not merge."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    greatest,
    left,
    lit,
    lower,
    max_by,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sequence,
    split,
    struct,
    substr,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from viewlytics.operators.columns import add_codegen_barrier
from viewlytics.operators.dedup import first_per_key
from viewlytics.operators.graph import group_by_shared_link
from viewlytics.scratch import checkpoint, lookup_side
from viewlytics.session import get_shuffle_partitions

# Block size, in characters, for hashing wildcard patterns.
PATTERN_BLOCK = 64
# Matches the separator between a title and an appended description.
PADDING_SEPARATOR = r"\s[-–—|/(\[]|[:;,.]\s"
# Longer suffixes are treated as descriptions. The threshold is halved for rare spellings.
LONGEST_SUBTITLE = 60
# A spelling is rare relative to a title that is at least this many times as frequent.
RARITY = 10


def _hash_text(text: Column) -> Column:
    """Hash text of any length to a fixed-size, 128-bit shuffle key."""
    return unhex(md5(text))


def cluster_city_spellings(events: DataFrame) -> DataFrame:
    """Cluster city spellings within each province by edit distance and pick a canonical one.

    Clusters are connected components of spellings at edit distance 1. Returns each lowercased,
    trimmed ``province`` and ``city``, its ``row_count``, the cluster's most frequent spelling
    (``usual_city``) and its number of spellings (``cluster_size``).

    To avoid pairwise comparison, each spelling is expanded into single-character wildcard patterns.
    Two spellings are one insertion, deletion or substitution apart if and only if they share a
    pattern.
    """
    located_events = events.filter((trim("province") != "") & (trim("city") != ""))
    raw_counts = located_events.groupBy("province", "city").count()
    spellings = checkpoint(
        raw_counts.groupBy(
            *[lower(trim(name)).alias(name) for name in ("province", "city")]
        )
        .agg(F.sum("count").alias("row_count"))
        .repartition(get_shuffle_partitions(events.sparkSession), "province", "city")
        .withColumn("node", monotonically_increasing_id())
    )
    members = spellings.join(
        group_by_shared_link(_one_edit_patterns(spellings)), "node"
    )
    clusters = members.groupBy("component").agg(
        F.min(struct(-col("row_count"), "city"))["city"].alias("usual_city"),
        count("*").alias("cluster_size"),
    )
    return members.join(lookup_side(clusters), "component").select(
        "province", "city", "row_count", "usual_city", "cluster_size"
    )


def _one_edit_patterns(spellings: DataFrame) -> DataFrame:
    """Return each ``node`` with one ``link`` hash per single-wildcard pattern of its city.

    The wildcard either replaces a character (``replaced`` is 1) or is inserted (0). Patterns are
    split into blocks, and the text outside the wildcard's block is hashed once per block, so very
    long strings are not rescanned for every wildcard position.
    """
    city, replaced, start, offset = map(col, ("city", "replaced", "start", "at"))
    length = F.length(city) + 1 - replaced
    block_chars = PATTERN_BLOCK - 1 + replaced
    prefix = left(city, start)
    suffix = substr(city, start + block_chars + 1)
    context = concat_ws(
        "|", length, start, F.length("province"), "province", prefix, suffix
    )
    blocks = (
        spellings.withColumn("replaced", explode(lit([0, 1])))
        .withColumn("start", explode(sequence(lit(0), length - 1, lit(PATTERN_BLOCK))))
        .withColumn("inside", substr(city, start + 1, block_chars))
    )
    block_text = col("inside")
    literal_parts = [
        left(block_text, offset),
        substr(block_text, offset + replaced + 1),
    ]
    return (
        add_codegen_barrier(
            blocks.select("node", replaced, block_text, md5(context).alias("outside"))
        )
        .withColumn("at", explode(sequence(lit(0), F.length(block_text) - replaced)))
        .select(
            "node",
            _hash_text(concat_ws("|", "outside", offset, *literal_parts)).alias("link"),
        )
    )


def _normalize_title(title: Column) -> Column:
    """Uppercase the title and remove whitespace, except for a single space between digits."""
    single_spaced = regexp_replace(title, r"(?U)\s+", " ")
    return upper(regexp_replace(single_spaced, r"(?U)(?<!\d) | (?!\d)", ""))


def _is_well_formatted(title: Column) -> Column:
    return ~title.rlike(r"(?U)\A\s|\s\s|\s\z") & (title != upper(title))


def match_title_variants(events: DataFrame) -> DataFrame:
    """Map each title variant to its canonical ``matched_title``.

    ``match_kind`` is ``usual`` (the canonical spelling), ``case_or_spacing``, ``padded`` (has an
    appended description) or ``cut_off`` (truncated at any length). A truncated title with several
    plausible matches, such as one missing its episode number, is ``ambiguous`` and left unchanged,
    because a false match is worse than a missed one. Every step is an equi-join on distinct titles.
    """
    title = col("event_type")
    spellings = checkpoint(
        events.filter(title.isNotNull())
        .groupBy(title)
        .agg(count("*").alias("row_count"))
        .withColumn("folded", _normalize_title(title))
    )
    canonical = F.min(struct(~_is_well_formatted(title), -col("row_count"), title))[
        "event_type"
    ]
    titles = checkpoint(
        spellings.groupBy("folded").agg(
            canonical.alias("title"), F.sum("row_count").alias("rows")
        )
    )
    suffixed = checkpoint(_match_suffixed_titles(titles))
    truncated = checkpoint(
        _match_truncated_titles(titles.join(suffixed, "folded", "anti"))
    )
    # The stem of a suffixed title may itself be truncated.
    stem_matches = truncated.select(
        col("folded").alias("stem"), col("whole_title").alias("longer")
    )
    corrections = (
        suffixed.join(stem_matches, "stem", "left")
        .withColumn("whole_title", coalesce("longer", "whole_title"))
        .drop("stem", "longer")
        .unionByName(truncated)
    )
    matched = coalesce("whole_title", "title")
    kind = coalesce(
        "match_kind", when(title == matched, "usual").otherwise("case_or_spacing")
    )
    return spellings.join(titles.join(corrections, "folded", "left"), "folded").select(
        title, "row_count", matched.alias("matched_title"), kind.alias("match_kind")
    )


def _match_suffixed_titles(titles: DataFrame) -> DataFrame:
    """Match titles made up of another title (the stem), a separator and a long suffix.

    If several stems qualify, the longest is used.
    """
    parts = split("title", f"(?={PADDING_SEPARATOR})")
    stems = (
        titles.filter(array_size(parts) > 1)
        .withColumn("parts", parts)
        .withColumn("kept", explode(sequence(lit(1), array_size("parts") - 1)))
        .withColumn("stem", array_join(F.slice("parts", 1, col("kept")), ""))
        .withColumn("tail", F.length("title") - F.length("stem"))
        .filter(2 * col("tail") > LONGEST_SUBTITLE)
        .select("folded", "rows", "tail", _normalize_title(col("stem")).alias("stem"))
    )
    candidates = stems.join(
        titles.toDF("stem", "whole_title", "whole_rows"), "stem"
    ).filter(
        (col("tail") > LONGEST_SUBTITLE) | (col("whole_rows") >= RARITY * col("rows"))
    )
    base_matches = candidates.join(
        candidates.select(col("folded").alias("stem")), "stem", "anti"
    )
    best_matches = first_per_key(base_matches, ["folded"], [asc("tail")])
    return best_matches.select(
        "folded", "stem", "whole_title", lit("padded").alias("match_kind")
    )


def _match_truncated_titles(titles: DataFrame) -> DataFrame:
    """Match titles that appear to be truncated to a longer title by prefix.

    A trailing ellipsis always indicates truncation. A title collapsed into one uppercase word must
    be less frequent than the full title, and rare relative to it unless it occurs only once. A
    well-formed title must be rare relative to a candidate that only completes its last word. A
    match is unambiguous if all other candidates combined (mostly longer truncations of the same
    title) are rare relative to it.
    """
    title, normalized, prefix_len, row_count = map(
        col, ("title", "folded", "kept", "rows")
    )
    ellipsis = r"(?:…|\.\.\.)\z"
    is_collapsed = (title == normalized) & (title != lower(title))
    last_word_len = F.length(regexp_extract(reverse(title), r"\A\p{Ll}*", 0))
    prefix_stats = (
        titles.filter(
            ~is_collapsed & ~title.rlike(ellipsis) & (F.length(normalized) > 1)
        )
        .withColumn("last_word_from", F.length(normalized) - last_word_len)
        .withColumn("kept", explode(sequence(lit(1), F.length(normalized) - 1)))
        .groupBy(_hash_text(left(normalized, prefix_len)).alias("stump"))
        .agg(
            F.sum(row_count).alias("all_rows"),
            max_by(xxhash64(normalized), row_count).alias("whole"),
            F.max(row_count).alias("whole_rows"),
            F.max(when(prefix_len >= col("last_word_from"), row_count)).alias(
                "mid_word_rows"
            ),
        )
    )
    is_truncated = (
        title.rlike(ellipsis)
        | (
            is_collapsed
            & (col("whole_rows") > greatest(row_count, RARITY * (row_count - 1)))
        )
        | (col("mid_word_rows") >= RARITY * row_count)
    )
    is_unambiguous = col("whole_rows") >= RARITY * (col("all_rows") - col("whole_rows"))
    full_titles = titles.select(
        xxhash64(normalized).alias("whole"), title.alias("whole_title")
    )
    return (
        titles.withColumn("stump", _hash_text(regexp_replace(normalized, ellipsis, "")))
        .join(prefix_stats, "stump")
        .filter(is_truncated)
        .join(full_titles, "whole")
        .select(
            normalized,
            when(is_unambiguous, col("whole_title")).alias("whole_title"),
            when(is_unambiguous, "cut_off").otherwise("ambiguous").alias("match_kind"),
        )
    )


def canonicalize_titles(events: DataFrame) -> DataFrame:
    """Replace each title variant in ``events`` with its canonical title."""
    variants = match_title_variants(events).filter(
        col("event_type") != col("matched_title")
    )
    corrections = lookup_side(variants.select("event_type", "matched_title"))
    return (
        events.join(corrections, "event_type", "left")
        .withColumn("event_type", coalesce("matched_title", "event_type"))
        .select(*events.columns)
    )
