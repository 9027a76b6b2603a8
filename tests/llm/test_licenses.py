import textwrap
from importlib import resources
from pathlib import Path

import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_corpus, prose
from waymark.llm import queries
from waymark.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    build_license_catalog,
    read_license_texts,
)
from waymark.llm.licenses import compute_license_digests, scan_licenses

SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
# File names of the long licenses that Debian-based systems install in SYSTEM_LICENSE_DIR.
LONG_LICENSES = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-1.1 MPL-2.0".split()


def read_bundled_license(name: str) -> str:
    return (resources.files("waymark.llm") / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


def rewrap_text(text: str, width: int, prefix: str = "") -> str:
    paragraphs = (
        textwrap.fill(paragraph, width, break_long_words=False)
        for paragraph in text.split("\n\n")
    )
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda line: True)


def scan_texts(spark, texts, catalog=None) -> list[tuple]:
    return [
        row[1:4]
        for row in collect_sorted_rows(
            scan_licenses(make_corpus(spark, enumerate(texts)), catalog)
        )
    ]


def test_detects_license_across_formatting_and_spelling_variants(spark):
    mit = read_bundled_license("MIT")
    bsd = read_bundled_license("BSD-3-Clause")
    # The copyright holders are fictional.
    variants = {
        f"The MIT License (MIT)\n\nCopyright (c) 2019 Ada Example\n© 2021 Bo Sample\n\n{mit}": "MIT",
        f"Copyright The Example Authors\n{mit}".replace("\n", "\r\n").upper(): "MIT",
        mit.replace("sublicense", "sub-licence")
        .replace('"', "”")
        .replace(" and ", " & "): "MIT",
        f"(c) 1999 Example Ltd.\nAll rights reserved.\n\n{bsd}".replace(
            "HOLDER", "OWNER"
        ): "BSD-3-Clause",
        bsd.replace("1. ", "* ")
        .replace("2. ", "(b) ")
        .replace("3. ", "3) "): "BSD-3-Clause",
        read_bundled_license("Apache-2.0.header").replace(
            "http:", "https:"
        ): "Apache-2.0",
    }
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0.header"):
        variants |= {
            rewrap_text(read_bundled_license(name), width, " * "): name.removesuffix(
                ".header"
            )
            for width in range(30, 90, 3)
        }
    assert [row[:2] for row in scan_texts(spark, variants)] == [
        ((name,), True) for name in variants.values()
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSE_DIR.is_dir(),
    reason="this system has no copies of the long licences",
)
def test_matches_long_licenses_by_digest(spark):
    variants = {}
    for name in LONG_LICENSES:
        text = (SYSTEM_LICENSE_DIR / name).read_text(encoding="utf-8")
        license_id = name if "." in name else f"{name}.0"
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted = textwrap.indent(
            f"Copyright 2020 Example Ltd.\n{text}".upper(), "# "
        ).replace("\n", "\r\n")
        variants |= dict.fromkeys([text, without_appendix, reformatted], license_id)
        variants[text.replace(" not ", " ", 1)] = None
    for (detected, is_license, _), license_id in zip(
        scan_texts(spark, variants), variants.values(), strict=True
    ):
        assert (
            (is_license and license_id in detected) if license_id else not is_license
        ), license_id


def test_catalog_accepts_reported_digest_instead_of_text(spark):
    scan_df = scan_licenses(make_corpus(spark, [(1, "Share it with friends.")]))
    catalog = scan_df.selectExpr(
        "'House-2.0' AS license_id", "string(NULL) AS text", "canonical_sha256"
    )
    assert scan_texts(spark, ["SHARE it, with friends", ""], catalog) == [
        (("House-2.0",), True, "other"),
        ((), False, None),
    ]


def test_ignores_modified_or_truncated_licenses_and_mentions(spark):
    mit = read_bundled_license("MIT")
    texts = [
        mit.replace("free of charge", "for a fee"),
        mit[:-40],
        f"{mit} No weapons.",
        "Not licensed under MIT.",
    ]
    assert set(scan_texts(spark, texts)) == {((), False, None)}


def test_detects_notices_anywhere_and_reports_strictest_terms(spark):
    header = rewrap_text(read_bundled_license("GPL-2.0.header"), 60, "# ")
    texts = [
        f"{prose(1, 60_000)}\nReleased under the MIT licence",
        f"// SPDX-License-Identifier: MIT\n{prose(2)}\n\n{header}\n\n{prose(3)}",
        f"Copyright 2020 Example. Licensed under CC BY-NC-SA 4.0\n{prose(4)}\nLicensed under the GPLv3.",
        f"{prose(5)}\nAll rights reserved.",
    ]
    assert scan_texts(spark, texts) == [
        (("MIT",), False, "permissive"),
        (("GPL-2.0", "MIT"), False, "copyleft"),
        (("CC-BY-NC-SA-4.0", "GPL-3.0"), False, "restricted"),
        ((ALL_RIGHTS_RESERVED,), False, "reserved"),
    ]


def test_custom_license_directory_extends_catalog(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text(
        "You may analyse this programme\nwhilst in our favour."
    )
    catalog = build_license_catalog(spark).union(
        read_license_texts(spark, str(tmp_path))
    )
    actual = scan_texts(
        spark, ["you may analyze this program, while in our favor"], catalog
    )
    assert actual == [(("House-1.0",), True, "other")]


def test_catalog_license_digests_are_unique(spark):
    assert (
        compute_license_digests(build_license_catalog(spark))
        .filter("size(license_ids) > 1")
        .isEmpty()
    )


def test_query_matches_expected_notices_in_sample(spark, sample_dir, sample_rows):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }

    def normalize(line: str) -> str:
        return "".join(filter(str.isalnum, line.lower()))

    expected = []
    for doc_id, text, _ in sample_rows:
        lines = set(map(normalize, (text or "").split("\n")))
        expected.append(
            (
                doc_id,
                ",".join(
                    name
                    for notice, name in notices.items()
                    if normalize(notice) in lines
                ),
            )
        )
    assert collect_sorted_rows(
        queries.document_licenses(spark, sample_dir), "doc_id", "licenses"
    ) == sorted(expected)
    assert sum(bool(licenses) for _, licenses in expected) > 10


def test_edge_case_rows(odd_docs):
    actual = collect_sorted_rows(scan_licenses(odd_docs))
    assert len(actual) == len(set(EDGE_CASE_ROWS)) and {row[1:4] for row in actual} == {
        ((), False, None)
    }


def test_empty_input(no_docs):
    assert scan_licenses(no_docs).isEmpty()
