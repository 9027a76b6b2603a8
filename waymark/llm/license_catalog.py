"""Known license texts, as tables of ``license_id`` (the SPDX identifier) and ``text`` or ``canonical_sha256``."""

from collections.abc import Iterator
from importlib import resources
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

from waymark.llm.rows import create_literal_df

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common phrases that precede the license name in a one-line notice.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = ("licensed under", "released under", "distributed under")
# License families as (SPDX identifier prefix, names, versions).
_LICENSE_FAMILIES = (
    ("MIT", ("MIT License",), ()),
    ("ISC", ("ISC License",), ()),
    ("Zlib", ("zlib License",), ()),
    ("Unlicense", ("Unlicense",), ()),
    ("BSD-2-Clause", ("BSD 2-Clause License", "Simplified BSD License"), ()),
    ("BSD-3-Clause", ("BSD 3-Clause License", "New BSD License"), ()),
    ("Apache", ("Apache License",), ("2.0",)),
    ("MPL", ("Mozilla Public License",), ("2.0",)),
    ("GPL", ("GNU General Public License", "GPL"), ("2.0", "3.0")),
    ("LGPL", ("GNU Lesser General Public License", "LGPL"), ("2.1", "3.0")),
    ("AGPL", ("GNU Affero General Public License", "AGPL"), ("3.0",)),
    ("CC0", ("CC0",), ("1.0",)),
)
# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of short license texts, long license digests and standard headers, and one-line notices for all.

    To add more licenses or versions, union the result with ``read_license_texts``.
    """
    license_texts = [
        *_iter_bundled_texts(),
        *_iter_license_notices(),
        (ALL_RIGHTS_RESERVED, "All rights reserved."),
    ]
    rows = [
        {"license_id": license_id, "text": text} for license_id, text in license_texts
    ]
    rows += [
        {"license_id": license_id, "canonical_sha256": digest}
        for digest, license_id in _read_long_license_digests()
    ]
    return create_literal_df(
        spark, rows, "license_id string, text string, canonical_sha256 string"
    )


def read_license_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory with one ``<license_id>.txt`` per license, the layout used by the SPDX license list."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    texts = spark.read.text(folder, wholetext=True).withColumn("license_id", license_id)
    return texts.selectExpr(
        "license_id", "value AS text", "string(NULL) AS canonical_sha256"
    )


def _read_long_license_digests() -> list[list[str]]:
    lines = (
        (resources.files(__package__) / "license_digests.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    return [line.split()[:2] for line in lines if not line.startswith("#")]


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for id_prefix, names, versions in _LICENSE_FAMILIES:
        if not versions:
            yield from product([id_prefix], names)
        for name, version, version_prefix in product(
            names, versions, ("", "v", "version")
        ):
            for version_number in sorted({version, version.removesuffix(".0")}):
                yield f"{id_prefix}-{version}", f"{name} {version_prefix} {version_number}"
    for combination, (version, scope) in product(
        _CC_COMBINATIONS, (("3.0", "Unported"), ("4.0", "International"))
    ):
        conditions = " ".join(_CC_CONDITIONS[code] for code in combination.split("-"))
        yield f"CC-{combination}-{version}", f"Creative Commons {conditions} {version} {scope} License"


def _iter_license_notices() -> Iterator[tuple[str, str]]:
    mentions = [
        (license_id, f"the {name}") for license_id, name in _iter_license_names()
    ]
    mentions += [
        (license_id, f"a {name}")
        for license_id, name in _iter_license_names()
        if license_id.startswith("CC-")
    ]
    for license_id in dict(_iter_license_names()):
        mentions.append((license_id, license_id))
        yield license_id, f"SPDX-License-Identifier: {license_id}"
    for (license_id, mention), subject, verb in product(
        mentions, _NOTICE_SUBJECTS, _NOTICE_VERBS
    ):
        yield license_id, f"{subject} {verb} {mention}"


def _iter_bundled_texts() -> Iterator[tuple[str, str]]:
    """Yield each bundled license with and without a title, and each header in full and as its first paragraph."""
    for file in (resources.files(__package__) / "license_texts").iterdir():
        license_id, is_header, _ = file.name.removesuffix(".txt").partition(".header")
        text = file.read_text(encoding="utf-8")
        yield license_id, text
        if is_header:
            yield license_id, text.partition("\n\n")[0]
            continue
        for name in (
            name
            for candidate_id, name in _iter_license_names()
            if candidate_id == license_id
        ):
            for title in (name, f"The {name}", f"The {name} ({license_id})"):
                yield license_id, f"{title}\n\n{text}"
