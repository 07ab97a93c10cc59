"""Test passage deduplication against a brute-force comparison of paragraphs and word n-grams."""

import random
from collections import defaultdict
from itertools import accumulate, combinations, groupby, pairwise

import pyarrow.parquet as pq

from tests.helpers import get_physical_plan
from tests.llm.helpers import (
    corpus,
    random_words,
    records,
    reference_connected_components,
)
from viewlytics.llm import queries
from viewlytics.llm.passages import remove_repeated_passages
from viewlytics.operators import skew
from viewlytics.scratch import lookup_side


def reference_components(spans, words_by_doc):
    def get_shingles(doc_id, start, end):
        words = words_by_doc[doc_id][start:end]
        return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))}

    shingle_sets = {span: get_shingles(*span) for span in spans}
    similar_pairs = [
        (p, q)
        for (p, a), (q, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b) and 5 * len(a & b) >= 4 * len(a | b)
    ]
    return reference_connected_components(shingle_sets, similar_pairs)


def shared(labels):
    """Return the spans that share a label with any other document, and with an earlier one."""
    docs_by_label = defaultdict(set)
    for span, label in labels.items():
        docs_by_label[label].add(span[0])
    return (
        {
            span: label
            for span, label in labels.items()
            if len(docs_by_label[label]) > 1
        },
        {
            span: label
            for span, label in labels.items()
            if span[0] > min(docs_by_label[label])
        },
    )


def in_passages(labels):
    passages, passage_end = [], (-1, 0)
    for doc_id, start, end in sorted(labels):
        if (doc_id, start) > passage_end:
            passages.append([])
        passages[-1].append((end - start, (doc_id, start, end)))
        passage_end = max(passage_end, (doc_id, end))
    long_passages = [
        p
        for p in passages
        if sum({labels[span]: n for n, span in sorted(p)}.values()) >= 50
    ]
    return {span: labels[span] for passage in long_passages for _, span in passage}


def brute_force_dedup(texts):
    """Return each document's count of words repeated in other documents and its retained words."""
    words_by_doc = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    ngrams, lines, short_line_groups = {}, [], []
    for doc_id, text in texts.items():
        for start in range(len(words_by_doc[doc_id]) - 49):
            ngrams[doc_id, start, start + 50] = tuple(
                words_by_doc[doc_id][start : start + 50]
            )
        ends = accumulate(
            (len(line.split()) for line in text.encode().split(b"\n")), initial=0
        )
        doc_lines = [
            (doc_id, start, end) for start, end in pairwise(ends) if start < end
        ]
        lines += doc_lines
        for is_short, group in groupby(doc_lines, lambda line: line[2] - line[1] < 50):
            _, starts, ends = zip(*group)
            if is_short and ends[-1] - starts[0] >= 50:
                short_line_groups.append((doc_id, starts[0], ends[-1]))
    matched, _ = shared(
        reference_components(lines, words_by_doc)
        | reference_components(short_line_groups, words_by_doc)
    )
    passages = map(in_passages, shared(in_passages(matched)))

    repeated = defaultdict(set)
    removed = defaultdict(set)
    for positions, exact_spans, fuzzy_spans in zip(
        (repeated, removed), shared(ngrams), passages
    ):
        for doc_id, start, end in exact_spans | fuzzy_spans:
            positions[doc_id].update(range(start, end))
    return {
        doc_id: (
            len(repeated[doc_id]),
            [w for n, w in enumerate(words) if n not in removed[doc_id]],
        )
        for doc_id, words in words_by_doc.items()
    }


def outcome(df):
    rows = records(df)
    return {
        r["doc_id"]: (r["n_repeated_words"], r["text"].encode().lower().split())
        for r in rows
    }


def test_substring_dedup_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    expected = brute_force_dedup(dict(zip(docs["doc_id"], docs["text"])))
    assert outcome(queries.substring_dedup(spark, data_dir)) == expected
    assert (
        0
        < sum(num_repeated > 0 for num_repeated, _ in expected.values())
        < len(expected) / 2
    )


def test_skew_handling_preserves_near_duplicate_matches(
    spark, no_broadcasts, monkeypatch
):
    def split_by_anchor_sign(df, _keys):
        return df.filter("anchor < 0"), df.filter("anchor >= 0")

    monkeypatch.setattr(skew, "split_busy_keys", split_by_anchor_sign)
    rng = random.Random(0)
    base_words = random_words(150, 0)
    texts = []
    for _ in range(60):
        edited = list(rng.choice([base_words, *map(str.split, texts)]))
        for position in rng.sample(range(150), rng.choice([1, 3, 4])):
            edited[position] = f"edit{rng.getrandbits(30)}"
        texts.append(" ".join(edited))
    result_df = remove_repeated_passages(corpus(spark, texts), block_load=6)
    assert outcome(result_df) == brute_force_dedup(dict(enumerate(texts)))


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    base_words = random_words(94, 0)
    copied = " ".join(random_words(50, 1))
    too_short = " ".join(random_words(49, 2))
    self_repeated = " ".join(random_words(60, 3))
    long_text = " ".join(random_words(200_000, 4))
    prefix = "before " * 30
    unique_text = "Überall " * 29 + "here"
    # Changing two words preserves 80 of 90 shingles (Jaccard similarity exactly 0.8) but no 50-gram.
    at_threshold = " ".join(
        "new" if n in (30, 60) else word for n, word in enumerate(base_words)
    )
    below_threshold = " ".join(
        "odd" if n in (0, 20, 50) else word for n, word in enumerate(base_words)
    )
    original = "\n".join(
        [" ".join(base_words), f"{prefix}{copied} {self_repeated[:200]}", too_short]
    )
    cases = [
        (0, original, original, 144),
        (0, original, original, 144),
        (1, f"Head\n{at_threshold}\nFoot", "Head\nFoot", 94),
        (2, below_threshold, below_threshold, 0),
        (3, f"{unique_text} {copied}\nthe end", f"{unique_text}\nthe end", 50),
        (4, f"x {too_short} y", f"x {too_short} y", 0),
        (
            5,
            f"{self_repeated}\n{self_repeated}",
            f"{self_repeated}\n{self_repeated}",
            0,
        ),
        (6, None, None, 0),
        (7, "", "", 0),
        (8, f"{long_text} {copied} ", long_text, 50),
        (None, copied.replace(" ", "\n"), "", 50),
    ]
    ids, texts, expected_texts, expected_counts = zip(*cases)
    actual = records(remove_repeated_passages(corpus(spark, texts, ids)))
    assert tuple(row["n_repeated_words"] for row in actual) == expected_counts
    assert tuple(row["text"] for row in actual) == expected_texts
    assert [row["n_removed_words"] for row in actual] == [
        0,
        0,
        94,
        0,
        50,
        0,
        0,
        0,
        0,
        50,
        50,
    ]
    assert actual[4]["removed_spans"] == [
        {"start": len(unique_text) + 1, "end": len(f"{unique_text} {copied}")}
    ]


def test_removes_near_duplicates_spanning_short_paragraphs(spark):
    def make_text(seed, line_lengths, edit_positions=()):
        words = [
            "new" if n in edit_positions else w
            for n, w in enumerate(random_words(sum(line_lengths), seed))
        ]
        return "\n".join(
            " ".join(words[a:b])
            for a, b in pairwise(accumulate(line_lengths, initial=0))
        )

    header = make_text(10, [30])
    footer = make_text(11, [30])
    # Each case is (input text, expected text or None if unchanged, repeated word count).
    cases = [
        (make_text(0, [24, 2, 24]), None, 50),
        (
            f"{header}\n{make_text(0, [24, 2, 24], (23, 26))}\n{footer}",
            f"{header}\n{footer}",
            50,
        ),
        # The second line alone is below the similarity threshold, but the four lines together match.
        (make_text(1, [25, 48, 2, 21]), None, 96),
        (make_text(1, [25, 48, 2, 21], (25, 46)), "", 96),
        (f"{make_text(2, [24, 25])}\n{make_text(12, [30])}", None, 0),
        (f"{make_text(2, [24, 25])}\n{make_text(13, [30])}", None, 0),
        (f"{make_text(3, [42])}\n{make_text(14, [8])}", None, 0),
        (f"{make_text(3, [42])}\n{make_text(15, [8])}", None, 0),
        (make_text(4, [10]), None, 0),
        ("\n".join([make_text(4, [10])] * 6), None, 0),
    ]
    actual = records(
        remove_repeated_passages(corpus(spark, [text for text, _, _ in cases]))
    )
    assert [(row["text"], row["n_repeated_words"]) for row in actual] == [
        (text if expected is None else expected, num_repeated)
        for text, expected, num_repeated in cases
    ]


def test_band_keys_are_not_aggregated_before_shuffle(spark, monkeypatch):
    def lookup_side_spy(df):
        plans.append(get_physical_plan(df))
        return lookup_side(df)

    plans, words = [], random_words(60, 0)
    monkeypatch.setattr("viewlytics.llm.passages.lookup_side", lookup_side_spy)
    texts = [" ".join(words), " ".join([*words[:30], "new", *words[31:]])]
    result_df = remove_repeated_passages(corpus(spark, texts))
    assert outcome(result_df) == brute_force_dedup(dict(enumerate(texts)))
    _, before_shuffle = plans[0].split("Exchange hashpartitioning(anchor")
    assert "Aggregate" not in before_shuffle


def test_frequent_passage_does_not_cause_join_fan_out(spark, monkeypatch):
    def join_spy(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    shared_passage = " ".join(random_words(80, 0))
    texts = [f"before{n} {shared_passage} after{n}" for n in range(400)]
    docs_df = corpus(spark, texts)
    joined_dfs, original_join = [], type(docs_df).join
    monkeypatch.setattr(type(docs_df), "join", join_spy)
    assert outcome(remove_repeated_passages(docs_df)) == brute_force_dedup(
        dict(enumerate(texts))
    )
    # Each document shares 31 n-grams with every other document.
    assert max(df.count() for df in joined_dfs if "start" in df.columns) <= 4 * len(
        texts
    )


def test_detects_rare_ngrams_among_frequent_ngrams(spark, no_broadcasts):
    rng, texts = random.Random(0), []
    for doc_id in range(300):
        # About three documents share each edit. Unique words prevent paragraph-level matches.
        edited = random_words(100, 1000)
        edited[rng.randrange(100)] = "new"
        unique_words = random_words(60, doc_id)
        texts.append(
            " ".join(
                [
                    *unique_words[:30],
                    *edited * (1 if doc_id % 50 else 2),
                    *unique_words[30:],
                ]
            )
        )
    expected = brute_force_dedup(dict(enumerate(texts)))
    expected[None] = expected.pop(299)
    result_df = remove_repeated_passages(
        corpus(spark, [*texts, texts[0]], [*range(299), None, 0])
    )
    assert outcome(result_df) == expected
    assert result_df.count() == 301


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_passages(corpus(spark, []))) == []
