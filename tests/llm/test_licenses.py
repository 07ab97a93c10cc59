"""Tests for license scanning. The text surrounding the notices is synthetic."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.helpers import corpus, random_words, records
from viewlytics.llm import licenses, queries
from viewlytics.llm.license_templates import LicenseTemplate, standard_templates


def scan(templates, texts):
    return (
        licenses.LicenseScanner(templates, 5, 0.8, 0.9999)
        .scan(pa.array(texts))
        .to_pylist()
    )


def test_distinguishes_standard_templates_at_any_offset():
    templates = standard_templates()
    texts = [
        f"{' '.join(random_words(n % 97, n))}. {t.text}. More."
        for n, t in enumerate(templates)
    ]
    actual = [
        [match["license"] for match in matches] for matches in scan(templates, texts)
    ]
    assert actual == [[template.license] for template in templates]


def test_detects_adjacent_notices():
    long_templates = [
        template for template in standard_templates() if len(template.text.split()) > 20
    ]
    pairs = list(product(long_templates, repeat=2))
    texts = [
        f"{first.text}\nAll rights reserved.\n{second.text}" for first, second in pairs
    ]
    actual = [
        [match["license"] for match in row] for row in scan(standard_templates(), texts)
    ]
    assert actual == [[a.license, "All-Rights-Reserved", b.license] for a, b in pairs]


def test_modified_notices_match_iff_containment_meets_threshold():
    def get_shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    rng = random.Random(0)
    sizes = (5, 9, 24, 29, 68, 131, 400)
    templates = [
        LicenseTemplate(str(n), "permissive", " ".join(random_words(n, n)))
        for n in sizes
    ]
    texts, expected = [], []
    for case in range(700):
        size = rng.choice(sizes)
        notice = random_words(size, size)
        for _ in range(rng.randint(0, 1 + size // 18)):
            pos = rng.randrange(len(notice))
            notice[pos : pos + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        words = random_words(rng.randrange(700), 1000 + case) + notice + ["end"]
        containment = len(
            get_shingles(random_words(size, size)) & get_shingles(words)
        ) / (size - 4)
        texts.append(" ".join(words))
        expected.append([(str(size), containment)] if containment >= 0.8 else [])
    actual = [
        [(m["license"], m["containment"]) for m in row]
        for row in scan(templates, texts)
    ]
    assert actual == expected
    assert 300 < sum(map(bool, expected)) < 650


def test_scan_licenses_handles_edge_cases(spark):
    two_notices = "Größe. RELEASED UNDER THE MIT\nLICENSE! © All rights reserved."
    long_text = " ".join(random_words(300_000, 0)) + " SPDX-License-Identifier: GPL-3.0"
    texts = [
        None,
        "",
        "The MIT campus has rights to a license.",
        two_notices,
        two_notices,
        long_text,
    ]
    docs = corpus(spark, texts, [0, 1, 2, 3, 3, None])
    actual = records(licenses.scan_licenses(docs.withColumn("matches", docs["text"])))
    assert [(row["licenses"], row["strictest"]) for row in actual] == [
        *[([], None)] * 3,
        *[(["All-Rights-Reserved", "MIT"], "proprietary")] * 2,
        (["GPL-3.0"], "share_alike"),
    ]
    matched_texts = [
        two_notices[match["start"] : match["end"]] for match in actual[3]["matches"]
    ]
    assert matched_texts == ["UNDER THE MIT\nLICENSE", "All rights reserved"]
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_ignores_templates_without_words_and_prefers_first_duplicate():
    texts = {
        "none": None,
        "marks": "?!",
        "first": "free to use",
        "second": "Free, to use.",
    }
    templates = [
        LicenseTemplate(name, "permissive", text) for name, text in texts.items()
    ]
    assert [
        match["license"] for match in scan(templates, ["it is free to use"])[0]
    ] == ["first"]
    assert scan([], ["free to use"]) == [[]]
    with pytest.raises(ValueError, match="category"):
        scan([LicenseTemplate("mine", "generous", "take it")], [""])


def test_report_detects_notices_in_sample_data(spark, sample_dir):
    markers = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        [name for name, marker in markers.items() if marker in text] for text in texts
    ]
    assert [
        row["licenses"] for row in records(queries.license_scan(spark, sample_dir))
    ] == expected
