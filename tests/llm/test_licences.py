import random
import re
import textwrap
from itertools import combinations, pairwise

import pytest

from orderloom.llm.licence_templates import TEMPLATES, LicenceTemplate
from orderloom.llm.licences import scan_licences
from tests.llm.support import documents, apply_random_edits, words
from tests.support import get_query_plan, collect_sorted_rows


def bigrams(text):
    return set(pairwise(re.findall("[a-z0-9]+", text.lower())))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_template_pruning_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    originals = [re.findall(r"\w+", template.text) for template in TEMPLATES] * 3
    texts = [
        apply_random_edits(rng, tokens, rng.randrange(len(tokens) // 2 + 1))
        for tokens in originals
    ]
    expected = []
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        scores = [
            (
                -2
                * len(doc_bigrams & bigrams(text))
                / (len(doc_bigrams) + len(bigrams(text))),
                name,
            )
            for name, text in TEMPLATES
        ]
        score, name = min(scores)
        expected.append(
            (doc_id, name, -score) if -score >= threshold else (doc_id, None, None)
        )
    result_df = scan_licences(documents(spark, enumerate(texts)), threshold=threshold)
    assert collect_sorted_rows(result_df, "doc_id", "licence", "dice") == expected


def test_detects_licences_inside_longer_texts(spark):
    prose = "Some made-up words about software and its documentation. " * 5_000
    paragraphs = (
        textwrap.fill(part, 60)
        for part in " ".join(TEMPLATES[0].text.split()).split(": ")
    )
    header = textwrap.indent(
        "\n\n".join(["Copyright Example Ltd", *paragraphs]), " * ", lambda line: True
    )
    texts = [
        f"/*\n{header}\n */\n\n{prose}",
        f"{prose}\nLICENCED UNDER CC BY-NC 4.0\n{prose}Released under the MIT Licence. {prose}",
        f"{prose}This work is licensed under the GNU General Public License, version 2.",
        f"{prose} The rights to a reserved seat are not all licensed under the same terms.",
    ]
    actual = collect_sorted_rows(
        scan_licences(documents(spark, enumerate(texts))), "doc_id", "licences"
    )
    assert actual == [
        (0, ["MIT"]),
        (1, ["CC-BY-NC-4.0", "MIT"]),
        (2, ["GPL-2.0"]),
        (3, []),
    ]


@pytest.mark.parametrize("licence", ["BSD-2-Clause", "BSD-3-Clause", "MIT", "GPL-3.0"])
def test_detects_long_licence_in_long_text_without_blank_lines(spark, licence):
    # The prose, copyright holder and disclaimer are synthetic test data.
    rng = random.Random(0)
    prose = "\n".join(" ".join(words(rng, 9)) + "." for _ in range(200))
    licence_text = " ".join(
        next(text for name, text in TEMPLATES if name == licence).split()
    )
    layouts = [
        licence_text,
        re.sub(r" (?=\d\. )", "\n", licence_text),
        licence_text.replace(" ", "\n"),
        textwrap.fill(licence_text.replace("the copyright holder", "Example Ltd"), 50),
    ]
    texts = [
        f"{prose}\n{layout}\nTHIS SOFTWARE IS PROVIDED AS IS.\n{prose}"
        for layout in layouts
    ]
    actual = collect_sorted_rows(scan_licences(documents(spark, enumerate(texts))))
    assert [row[1:3] for row in actual] == [([licence], licence)] * 4
    assert [row[3] for row in actual[:3]] == [1.0] * 3


def test_longer_licence_suppresses_only_nested_matches(spark):
    bsd2, bsd3 = (
        next(text for name, text in TEMPLATES if name == f"BSD-{count}-Clause")
        for count in (2, 3)
    )
    rights_notice = "All rights reserved.\n"
    texts = [
        f"{bsd2}\n{bsd3}",
        f"{bsd3}\n{bsd2}",
        f"{bsd3}\n{bsd3}",
        rights_notice + bsd3,
        rights_notice * 20_000,
    ]
    actual = collect_sorted_rows(
        scan_licences(documents(spark, enumerate(texts))), "doc_id", "licences"
    )
    assert [licences for _, licences in actual] == [
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["BSD-2-Clause", "BSD-3-Clause"],
        ["BSD-3-Clause"],
        ["BSD-3-Clause", "LicenseRef-All-Rights-Reserved"],
        ["LicenseRef-All-Rights-Reserved"],
    ]


def test_best_score_matches_brute_force_over_line_ranges(spark):
    rng = random.Random(0)
    template_tokens = words(rng, 20, 12)
    template_bigrams = bigrams(" ".join(template_tokens))
    texts = []
    expected = []
    for doc_id in range(150):
        tokens = [
            *words(rng, 25, 12),
            *apply_random_edits(rng, template_tokens, rng.randrange(6), 12).split(),
            *words(rng, 25, 3),
        ]
        texts.append("".join(word + rng.choice("  \n") for word in tokens))
        lines = texts[-1].split("\n")
        windows = (
            bigrams(" ".join(lines[start:end]))
            for start, end in combinations(range(len(lines) + 1), 2)
        )
        best_score = max(
            2 * len(window & template_bigrams) / (len(window) + len(template_bigrams))
            for window in windows
        )
        expected.append((doc_id, best_score if best_score >= 0.8 else None))
    result_df = scan_licences(
        documents(spark, enumerate(texts)),
        [LicenceTemplate("A", " ".join(template_tokens))],
    )
    assert collect_sorted_rows(result_df, "doc_id", "dice") == expected


def test_handles_edge_case_rows_and_ties(spark):
    tied_templates = [
        LicenceTemplate("B", "free to share"),
        LicenceTemplate("A", "Free to share!"),
    ]
    rows = [(None, "free to share"), (1, None), (2, ""), (3, "share"), (3, "share")]
    assert collect_sorted_rows(
        scan_licences(documents(spark, rows), tied_templates)
    ) == [
        (None, ["A"], "A", 1.0),
        *[(doc_id, [], None, None) for doc_id in (1, 2, 3, 3)],
    ]
    assert collect_sorted_rows(scan_licences(documents(spark, []))) == []


def test_plan_has_no_shuffle_or_python_udf(spark, data_root):
    plan = get_query_plan(
        scan_licences(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
