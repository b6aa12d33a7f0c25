"""The licence of every file, from its own notice or the nearest directory above.

Lines that name a licence, the block of text that heads a file and whole licence
files are compared with templates by the cosine of their sparse TF-IDF vectors.
The templates of a licence are its full text, the headers it asks for, the
sentences that usually state it and its SPDX tag.  A file without a notice
inherits from the licence files of the nearest ancestor directory that has any,
found by joining paths.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

# Public licences by SPDX id: the sentence that usually states each in a header or README.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms under the BSD License",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0",
}
# Other sentences for these and for licences that are close to them.
MORE_NOTICES = {
    "MIT": ["The MIT License (MIT)", "Licensed under the MIT License"],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2"],
    "AGPL-3.0": ["GNU Affero General Public License", "Licensed under the GNU Affero General Public License, version 3"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Creative Commons Attribution 4.0 International Public License"],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Creative Commons Attribution-NonCommercial 4.0 International Public License"],
}
NOTICE_WORDS = r"(?i)licen[sc]e|spdx|copyright|redistribution"
LICENSE_FILE = r"(?i)^((un)?licen[sc]e|copying|notice)\b"
# The comments a file begins with, or else its lines up to the first empty one.
HEADER = (r"""(?s)\A(?:\s*+(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|(?:#|//|--|;|%|<\?)[^\r\n]*+))++"""
          r"""|\A\s*+(?:[^\r\n]++(?:\r?\n|\z))++""")
_SPDX_TAG = "spdx-license-identifier"


def known_templates() -> dict[str, list[str]]:
    """The templates of each licence; the files of texts are named by SPDX id, with a suffix after ``_``."""
    templates = {name: [text] for name, text in NOTICES.items()}
    for name, texts in MORE_NOTICES.items():
        templates.setdefault(name, []).extend(texts)
    for file in sorted(package_files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        templates.setdefault(file.name.removesuffix(".txt").split("_")[0], []).append(file.read_text("utf-8"))
    for name, texts in templates.items():
        versions = ("", "-only", "-or-later") if "GPL" in name else ("",)
        texts += [f"{_SPDX_TAG}: {name}{version}" for version in versions]
    return templates


def _terms(text: Column) -> Column:
    """Lower-case words; an SPDX tag and its licence are one word, since the tag alone says nothing."""
    text = F.regexp_replace(F.lower(text), rf"{_SPDX_TAG}:[\s(]*", f"{_SPDX_TAG}-")
    return F.filter(F.split(text, r"[^\p{L}\p{N}.-]+|\.(?:\s|$)"), lambda w: w.rlike(r"[\p{L}\p{N}]"))


def _passages(path: Column, text: Column) -> Column:
    """The parts of a file that may state its licence: single lines, its header, and all of a licence file."""
    lines = F.filter(F.split(text, r"[\r\n]+"), lambda x: x.rlike(NOTICE_WORDS))
    header = F.when(F.size(lines) > 0, F.regexp_extract(text, HEADER, 0))
    whole = F.when(F.element_at(F.split(path, "/"), -1).rlike(LICENSE_FILE), text)
    return F.array_distinct(F.concat(lines, F.filter(F.array(header), lambda x: x.rlike(NOTICE_WORDS)),
                                     F.array_compact(F.array(whole))))


def _vectors(lines: DataFrame, keys: list[str], documents_with: DataFrame, total: int) -> DataFrame:
    """keys, term and weight, each vector of length one."""
    counts = lines.select(*keys, F.explode(_terms(F.col("line"))).alias("term")).groupBy(*keys, "term").count()
    weighted = counts.join(documents_with, "term", "left").withColumn(
        "weight", (1 + F.log("count")) * (1 + F.log(F.lit(1.0 + total) / (1 + F.coalesce("df", F.lit(0))))))
    lengths = weighted.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weighted.join(lengths, keys).select(*keys, "term", (F.col("weight") / F.col("length")).alias("weight"))


def find_notices(files: DataFrame, templates: Mapping[str, str | Sequence[str]], least: float) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of each file's best notice; ties go to the first licence name.

    Equal passages are compared once, however many files carry them.
    """
    passages = stored(files.select("path", F.explode(_passages(F.col("path"), F.col("text"))).alias("line"))
                      .withColumn("passage", F.md5("line")), "notices")
    different = stored(passages.groupBy("passage", "line").agg(F.count(F.lit(1)).alias("copies")), "different-notices")
    totals = different.agg(F.sum("copies")).first()[0] or 0
    documents_with = different.select("copies", F.explode(F.array_distinct(_terms(F.col("line")))).alias("term")) \
        .groupBy("term").agg(F.sum("copies").alias("df"))
    rows = [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
    wanted = files.sparkSession.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                                "template int, license string, line string")
    ours = _vectors(wanted, ["template", "license"], documents_with, totals).withColumnRenamed("weight", "template_weight")
    scores = _vectors(different, ["passage"], documents_with, totals).join(ours, "term") \
        .groupBy("passage", "template", "license") \
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("similarity"))
    best = scores.where(F.col("similarity") >= least).groupBy("passage").agg(
        F.min(F.struct((-F.col("similarity")).alias("rank"), "license")).alias("best"))
    return passages.select("path", "passage").join(best, "passage").groupBy("path").agg(F.min("best").alias("best")) \
        .select("path", "best.license", (-F.col("best.rank")).alias("similarity"))


def _directory(path: Column) -> Column:
    """A path's directory: empty for a file at the root of relative paths, ``/`` at that of absolute ones."""
    return F.when(path.rlike("^/[^/]*$"), "/").otherwise(F.regexp_extract(path, r"^(.*)/[^/]*$", 1))


def _with_ancestors(directory: Column) -> Column:
    """A directory and all above it, up to the root."""
    parts = F.split(directory, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    root = F.when(directory.startswith("/"), "/").otherwise("")
    return F.array_union(F.array(root), F.filter(above, lambda a: a != ""))


def scan_licenses(files: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None,
                  least: float = 0.6) -> DataFrame:
    """``files`` (path, text and others but text) with license, similarity and licensed_by.

    ``licensed_by`` is the file's own path, or the directory whose licence files
    it falls under; where these name several licences, the best match holds.
    Files under no licence, and those with a null path, get nulls.  A null text
    has no notice.  Rows that repeat a path share its best notice.
    """
    others = [c for c in files.columns if c not in ("text", "license", "similarity", "licensed_by")]
    own = stored(find_notices(files.select("path", "text"), templates or known_templates(), least), "file-licenses")
    directory = _directory(F.col("path"))
    by_directory = own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)) \
        .groupBy(directory.alias("above")).agg(F.min(F.struct((-F.col("similarity")).alias("rank"), "license")).alias("best"))
    inherited = files.where("path IS NOT NULL").select(directory.alias("directory")).distinct() \
        .select("directory", F.explode(_with_ancestors(F.col("directory"))).alias("above")).join(by_directory, "above") \
        .groupBy("directory").agg(F.max_by(F.struct("best", "above"), F.length("above")).alias("from"))
    # The caller's columns travel in one struct, so that none clashes with those of the joins.
    found = files.select("path", directory.alias("directory"), F.struct(*others).alias("row")) \
        .join(own.withColumnRenamed("path", "own_path"), F.col("path") == F.col("own_path"), "left") \
        .join(inherited, "directory", "left")
    return found.select(
        *[F.col("row")[c].alias(c) for c in others], F.coalesce("license", "from.best.license").alias("license"),
        F.coalesce("similarity", -F.col("from.best.rank")).alias("similarity"),
        F.coalesce("own_path", "from.above").alias("licensed_by"))
