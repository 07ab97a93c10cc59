"""Tests for title and city spelling variants and co-viewing. Misspelled names are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, format_string

from tests.helpers import (
    assert_same_result,
    make_events_df,
    collect_as_dict,
    rows,
    run_sql,
)
from viewlytics.analytics import co_viewing, spellings
from viewlytics.queries import catalogue
from viewlytics.session import temporary_settings

LONG_DESCRIPTION_SUFFIX = " - " + "a long description " * 200


def test_variants_are_matched_without_merging_distinct_titles(spark):
    common_titles = [
        "Harbour Lights",
        *[f"Night Ferry Ep {n}" for n in (1, 2, 12)],
        "NOVA 星河灯",
    ]
    rare_titles = ["Night Ferry Ep", "Harbour Lights - The Film", ""]
    variants = {
        "HARBOUR LIGHTS": ("Harbour Lights", "case_or_spacing"),
        " Harbour  Lights ": ("Harbour Lights", "case_or_spacing"),
        "HarbourLights": ("Harbour Lights", "case_or_spacing"),
        "HARBOURLIGHT": ("Harbour Lights", "cut_off"),
        "Harbour Ligh": ("Harbour Lights", "cut_off"),
        "Harbour Ligh…": ("Harbour Lights", "cut_off"),
        "NOVA星河": ("NOVA 星河灯", "cut_off"),
        "Night Ferry Ep 2" + LONG_DESCRIPTION_SUFFIX: ("Night Ferry Ep 2", "padded"),
        "Night Ferry Ep 2"
        + LONG_DESCRIPTION_SUFFIX
        + LONG_DESCRIPTION_SUFFIX: ("Night Ferry Ep 2", "padded"),
        "Harbour Lights - The Film"
        + LONG_DESCRIPTION_SUFFIX: ("Harbour Lights - The Film", "padded"),
        "NIGHTFERRYE": ("NIGHTFERRYE", "ambiguous"),
    }
    titles = [*common_titles * 20, *rare_titles, *variants, None]
    events = make_events_df(spark, [{"event_type": title} for title in titles])
    expected = variants | {
        title: (title, "usual") for title in common_titles + rare_titles
    }
    matches = rows(spellings.match_title_variants(events))
    assert {title: (matched, kind) for title, _, matched, kind in matches} == expected

    counts_df = spellings.canonicalize_titles(events).groupBy("event_type").count()
    counts = collect_as_dict(counts_df, "event_type", "count")
    assert (counts["Harbour Lights"], counts[None], sum(counts.values())) == (
        26,
        1,
        len(titles),
    )


def test_truncated_titles_are_detected_by_full_title_match_not_length(spark):
    full_title = "Harbour Lights Forever"
    counts = {full_title: 50, "ALIEN": 500, "Aliens": 1, "UP": 40, "Upstream": 60}
    counts |= {"Room 12": 30, "Room 1 2": 1, f"{full_title}: The Return": 1}
    variants = {
        "Harbour Lights F…": (full_title, "cut_off"),
        "HARBOURLIGHTSFO": (full_title, "cut_off"),
        "Ups...": ("Upstream", "cut_off"),
        f"{full_title}: a tale of two keepers and one storm": (full_title, "padded"),
        f"{full_title} ({'so long ' * 9})": (full_title, "padded"),
        "Ups..." + LONG_DESCRIPTION_SUFFIX: ("Upstream", "padded"),
        "ROOM  1  2": ("Room 1 2", "case_or_spacing"),
    }
    titles = [*Counter(counts).elements(), *variants]
    matches = spellings.match_title_variants(
        make_events_df(spark, [{"event_type": t} for t in titles])
    )
    expected = variants | {title: (title, "usual") for title in counts}
    assert {
        title: (matched, kind) for title, _, matched, kind in rows(matches)
    } == expected


def test_user_counts_by_canonical_title_agree_with_variant_matches(spark, sample_dir):
    matches = catalogue.title_variant_matching(spark, sample_dir)
    canonical_by_title = collect_as_dict(matches, "event_type", "matched_title")
    assert all(
        canonical_by_title[title] == title for title in canonical_by_title.values()
    )
    users_by_title = {}
    views = run_sql(
        sample_dir, "SELECT event_type, greatest(user_id, 0) FROM view_events"
    )
    for title, user in rows(views):
        users_by_title.setdefault(canonical_by_title.get(title, "unknown"), set()).add(
            user
        )
    counts_df = catalogue.users_by_unified_title(spark, sample_dir)
    counts = collect_as_dict(counts_df, "event_type", "user_count")
    assert counts == {title: len(users) for title, users in users_by_title.items()}


@pytest.mark.parametrize(("longest_list", "mask_bits"), [(4, 0), (20, 2), (1, 12)])
def test_co_view_counts_match_for_full_lists_chunks_and_bitmasks(
    spark, awkward_dir, monkeypatch, longest_list, mask_bits
):
    monkeypatch.setattr(co_viewing, "LONGEST_LIST", longest_list)
    monkeypatch.setattr(co_viewing, "MASK_BITS", mask_bits)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        actual = catalogue.co_viewed_titles(spark, awkward_dir).toArrow()
    assert_same_result(actual, run_sql(awkward_dir, catalogue.CO_VIEWED_TITLES_SQL))


def test_co_view_counts_for_skewed_title_are_summed_across_shards(spark):
    titles_by_user = {user: ["Hit", f"Niche {user // 2:02}"] for user in range(2, 200)}
    views = [
        {"user_id": user, "event_type": t}
        for user, titles in titles_by_user.items()
        for t in titles
    ]
    expected = [("Hit", rank, f"Niche {rank:02}", 2) for rank in range(1, 6)]
    expected += [(f"Niche {number:02}", 1, "Hit", 2) for number in range(1, 100)]
    assert rows(
        co_viewing.co_viewed_titles(make_events_df(spark, views))
    ) == dict.fromkeys(expected, 1)


def test_co_viewing_handles_accounts_that_watched_entire_large_catalogue(spark):
    num_titles = 60_000
    events = spark.range(3 * num_titles).select(
        (floor(col("id") / num_titles) + 1).alias("user_id"),
        format_string("%05d", col("id") % num_titles).alias("event_type"),
    )
    assert rows(co_viewing.co_viewed_titles(events)) == {
        (f"{title:05}", rank, f"{other:05}", 3): 1
        for title in range(num_titles)
        for rank, other in enumerate([n for n in range(6) if n != title][:5], 1)
    }


@pytest.mark.parametrize("block", [1, 3, 64])
def test_city_clusters_are_independent_of_edit_position(spark, monkeypatch, block):
    def generate_single_edits(text):
        splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
        return {
            a + c + b[skip:]
            for a, b in splits
            for c in ("", *"a|😀")
            for skip in (0, 1)
        }

    rng = random.Random(0)
    cities = {
        "".join(rng.choices("a|😀", k=length))
        for length in [*range(1, 12), 63, 64, 65] * 3
    }
    for _ in range(2):
        cities |= {
            rng.choice(sorted(generate_single_edits(city) - {""}))
            for city in sorted(cities)
        }
    cities = set(rng.sample(sorted(cities), len(cities) * 3 // 4))
    clusters = []
    for city in cities:
        neighbours = generate_single_edits(city)
        connected = [cluster for cluster in clusters if cluster & neighbours]
        clusters = [c for c in clusters if c not in connected] + [
            {city}.union(*connected)
        ]

    monkeypatch.setattr(spellings, "PATTERN_BLOCK", block)
    actual = spellings.cluster_city_spellings(
        make_events_df(spark, [{"city": c} for c in cities])
    )
    assert collect_as_dict(actual, "city", "usual_city") == {
        city: min(c) for c in clusters for city in c
    }
