"""Test license detection on common formatting and wording variants. Copyright holders and documents are fictional."""

import textwrap
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.known_licenses import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    HEADERS,
    iter_license_texts,
    read_long_texts,
)
from tallyhouse.llm.licenses import canonical_digest, read_license_folder, scan_licenses
from tests.llm.corpora import make_corpus_df, count_findings, make_edge_case_rows
from tests.support import make_df

BSD = FULL_TEXTS["BSD-3-Clause"]
MIT = FULL_TEXTS["MIT"]
FIELDS = (
    "array_join(licensing.licenses, ',')",
    "licensing.whole_text",
    "get(licensing.matches, 0).first_line",
)


@pytest.mark.parametrize(
    ("text", "variant"),
    [
        (MIT, MIT.upper().replace("\n", "\r\n")),
        (
            MIT,
            MIT.replace("sublicense", "sub-licence")
            .replace(" and ", " & ")
            .replace('"', "”"),
        ),
        (MIT, textwrap.indent(textwrap.fill(MIT, 23), " * ")),
        (
            MIT,
            f"© Someone\n# Copyright (C) 1999-2025 Some One <one@example.org>\n\n{MIT}",
        ),
        (
            BSD,
            f"Copyright 2001 Someone. All rights reserved.\n{BSD.replace('HOLDER', 'OWNER')}",
        ),
        (BSD, BSD.replace("1. ", "* ").replace("2. ", "(b) ").replace("3. ", "(c) ")),
    ],
)
def test_license_variant_has_same_digest(text, variant):
    assert canonical_digest(variant.encode()) == canonical_digest(text.encode())


def test_each_digest_maps_to_one_license():
    licenses_by_digest = defaultdict(set)
    for license_id, text in iter_license_texts():
        licenses_by_digest[canonical_digest(text.encode())].add(license_id)
    assert (
        None not in licenses_by_digest
        and max(map(len, licenses_by_digest.values())) == 1
    )


def test_matches_full_texts_paragraphs_and_lines_but_not_near_misses(spark):
    cases = {
        f"MIT License\n\nCopyright (c) 2020 Someone\nAll rights reserved.\n\n{MIT}\n": (
            "MIT",
            True,
            1,
        ),
        MIT.replace("without restriction", "with restriction"): ("", False, None),
        f"{MIT}\nExcept on Sundays.": ("", False, None),
        f"def f(): pass\n\n{HEADERS['GPL-3.0-or-later']}\n\nmore code": (
            "GPL-3.0-or-later",
            False,
            3,
        ),
        "Intro\nReleased under the MIT licence\nLicensed under CC BY-NC 4.0.": (
            "CC-BY-NC-4.0,MIT",
            False,
            2,
        ),
        "It is not released under the MIT License.": ("", False, None),
        "A story.\n" * 20_000
        + "© 2020 Someone, all rights reserved": (ALL_RIGHTS_RESERVED, False, 20_001),
    }
    rows = [(doc_id, text) for text in cases for doc_id in (1, 1, None)]
    expected = Counter(
        (doc_id, *cases.get(text, ("", False, None)))
        for doc_id, text in rows + make_edge_case_rows()
    )
    assert (
        count_findings(
            scan_licenses(make_corpus_df(spark, rows + make_edge_case_rows())),
            "licensing",
            *FIELDS,
        )
        == expected
    )


def test_supports_custom_license_catalog(spark):
    license_texts = [
        ("A", "Do as you like."),
        ("B", "DO AS YOU LIKE"),
        ("C", None),
        ("D", ""),
        (None, "Nothing."),
    ]
    documents = make_corpus_df(
        spark, [(1, "do, as you like!"), (2, "nothing"), (3, "")]
    )
    catalog = make_df(spark, license_texts, "license string, text string")
    actual = count_findings(scan_licenses(documents, catalog), "licensing", *FIELDS)
    assert set(actual) == {
        (1, "A,B", True, 1),
        (2, "", False, None),
        (3, "", False, None),
    }


def rewrap_text(text, width):
    """Wrap lines to ``width``, except copyright notices, which the scanner assumes to be a single line."""
    fill = textwrap.TextWrapper(width, break_long_words=False).fill
    return "\n".join(
        line if "Copyright (C)" in line else fill(line) for line in text.split("\n")
    )


def test_wrapped_number_is_not_treated_as_list_marker():
    digests = [
        canonical_digest(f"Use version{suffix}. See below.".encode())
        for suffix in (" 2", "\n2", "\n3")
    ]
    assert digests[0] == digests[1] != digests[2]


def test_detects_long_licenses_with_or_without_appendix(spark):
    apache = read_long_texts()["Apache-2.0"]
    cases = [
        (name, rewrap_text(text, 60).upper())
        for name, text in read_long_texts().items()
    ] + [
        (
            "Apache-2.0",
            apache.replace("[yyyy] [name of copyright owner]", "2021 Someone"),
        ),
        ("Apache-2.0", apache.partition("APPENDIX")[0]),
        (
            "",
            read_long_texts()["MPL-2.0"]
            .partition("Exhibit A - ")[0]
            .replace("royalty-free", "royalty-bearing"),
        ),
    ]
    result = scan_licenses(
        make_corpus_df(spark, [(n, text) for n, (_, text) in enumerate(cases)])
    )
    actual = sorted(count_findings(result, "licensing", *FIELDS[:2]))
    assert actual == [(n, name, bool(name)) for n, (name, _) in enumerate(cases)]


def test_loads_license_catalog_from_folder(spark, tmp_path):
    for name, text in {
        "Own 1.0+.txt": "Do as\nyou like.",
        "Blank.txt": "",
        "README.md": "Nothing.",
    }.items():
        (tmp_path / name).write_text(text)
    catalog = read_license_folder(spark, str(tmp_path))
    result = scan_licenses(
        make_corpus_df(spark, [(1, "do as you like"), (2, "nothing")]), catalog
    )
    assert set(count_findings(result, "licensing", *FIELDS)) == {
        (1, "Own 1.0+", True, 1),
        (2, "", False, None),
    }
