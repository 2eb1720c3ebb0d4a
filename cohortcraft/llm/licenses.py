"""Licence of every file: TF-IDF similarity to templates, then inheritance down the directory tree.

1. Every line, every paragraph and the leading comment of a file are compared with the licence
   templates, and so is the whole text of a licence file (LICENSE, COPYING, NOTICE). Templates are
   notices, SPDX lines, standard headers and full licence texts. Texts and templates are
   sparse TF-IDF vectors, with the document frequency of every term counted over all files. A text
   matches its most similar template from ``threshold`` on. Equal texts are scored once.
2. A directory has the licence of the best matching licence file directly in it.
3. A file without a licence of its own inherits from its nearest ancestor directory that has one: each
   file is joined to its ancestor paths and the longest that names a licence wins.

Only texts that hold a cue are scored, so most of the corpus is dropped after one look. The cues of a template
are its heaviest terms; those left over are too light to reach ``threshold``, so no match is lost however
common a licence is. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortcraft.llm.licence_templates import NOTICES, Template, standard_templates

#: One-line notices by licence.
TEMPLATES = NOTICES
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
#: The first line that neither is blank nor starts with a comment mark; what precedes it is the leading comment.
_CODE = r"""(?m)^[ \t]*+(?!#|//|/\*|\*|--|;|%|<!--|\(\*|""\"|'''|(?i:dnl|rem)\b)\S"""
_COMMENT = r"""^\s*+(?:#![^\n]*\n\s*+)?(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\(\*[\s\S]*?\*\)|""\"[\s\S]*?""\"|'''[\s\S]*?''')"""
_GAP = r"\n[^a-zA-Z0-9\n]*+\n"
_TERM = r"[a-z0-9][a-z0-9.-]*[a-z0-9]|[a-z0-9]"


def _table(spark: SparkSession, rows: list[tuple], names: list[str]) -> DataFrame:
    """A small table of literals."""
    return spark.range(1).select(F.inline(F.array(*[
        F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names)]) for row in rows
    ])))


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def template_weights(templates: DataFrame, idfs: DataFrame, unseen: float) -> DataFrame:
    """(template, licence, n_needed, term, needed, weight) of (template, licence, text, needed): vectors of unit length.

    A term that no file holds has the inverse document frequency ``unseen``.
    """
    needed = F.array_distinct(_terms(F.col("needed")))
    terms = templates.select("template", "licence", needed.alias("words"), F.explode(_terms(F.col("text"))).alias("term")).groupBy(
        "template", "licence", "words", "term").agg(F.count(F.lit(1)).alias("tf"))
    raw = F.col("tf") * F.coalesce("idf", F.lit(unseen))
    length = F.sqrt(F.sum(raw * raw).over(W.partitionBy("template")))
    return idfs.join(F.broadcast(terms), "term", "right").select(
        "template", "licence", F.size("words").alias("n_needed"), "term", F.array_contains("words", F.col("term")).alias("needed"),
        F.coalesce(F.try_divide(raw, length), F.lit(0.0)).alias("weight"))


def inverse_frequencies(files: DataFrame, n: int) -> DataFrame:
    """(term, idf) of every term in the ``n`` files: log((n + 1) / files with the term)."""
    return files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").agg(
        F.log(F.lit(n + 1) / F.count(F.lit(1))).alias("idf"))


def cue_terms(weights: list[tuple[int, str, float]], threshold: float) -> list[str]:
    """Terms of (template, term, weight) without which no text is similar enough to any template.

    By the Cauchy-Schwarz inequality a text that shares only some terms of a template is at most as similar
    to it as the length of their weights, so terms are taken until the rest is shorter than ``threshold``.
    """
    cues, left = set(), {}
    for template, term, weight in sorted(weights, key=lambda w: (-w[2], w[1])):
        if left.setdefault(template, 1.0) >= max(threshold - 1e-6, 0.0) ** 2:
            cues.add(term)
            left[template] -= weight * weight
    return sorted(cues)


def stated(path: Column, text: Column) -> Column:
    """The parts of a file that may state its licence: lines, paragraphs, leading comment, all of a licence file."""
    whole = F.when(F.rlike(path, F.lit(LICENCE_FILE)), F.array(text)).otherwise(F.array().cast("array<string>"))
    leading = F.array(F.split(text, _CODE, 2)[0], F.regexp_extract(text, _COMMENT, 1))
    return F.array_distinct(F.concat(F.split(text, "\n"), F.split(text, _GAP), leading, whole))


def matches(files: DataFrame, templates: Sequence[Template], threshold: float) -> DataFrame:
    """(path, licence, similarity): the best matching template of each file that matches one."""
    notices = _table(files.sparkSession, [(i, *t) for i, t in enumerate(templates)], ["template", *Template._fields])
    n = files.count()
    idfs = inverse_frequencies(files, n).checkpoint()
    weights = template_weights(notices, idfs, math.log(n + 1)).checkpoint()

    cues = F.array(*map(F.lit, cue_terms(weights.select("template", "term", "weight").collect(), threshold)))
    texts = files.where(F.arrays_overlap(_terms(F.col("text")), cues)).select(
        "path", F.explode(stated(F.col("path"), F.col("text"))).alias("text"))
    found = texts.select("path", F.xxhash64("text").alias("text_id"), _terms(F.col("text")).alias("terms")).where(
        F.arrays_overlap("terms", cues)).checkpoint()

    vectors = found.groupBy("text_id").agg(F.any_value("terms").alias("terms")).select(
        "text_id", F.explode("terms").alias("term")).groupBy("text_id", "term").agg(
        F.count(F.lit(1)).alias("tf")).join(idfs, "term").select("text_id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norms = vectors.groupBy("text_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    scored = vectors.join(F.broadcast(weights), "term").groupBy("text_id", "template", "licence", "n_needed").agg(
        F.sum(F.col("w") * F.col("weight")).alias("dot"), F.count_if("needed").alias("n")).where("n = n_needed").join(
        norms, "text_id").where("norm > 0").select(
        "text_id", "licence", F.round(F.col("dot") / F.col("norm"), 9).alias("similarity"))
    best = F.max(F.struct("similarity", "licence")).alias("b")
    matched = scored.where(F.col("similarity") >= threshold).groupBy("text_id").agg(best).select("text_id", "b.*")
    return found.select("path", "text_id").join(matched, "text_id").groupBy("path").agg(best).select(
        "path", F.col("b.licence").alias("licence"), F.col("b.similarity").alias("similarity"))


def directory(path: Column) -> Column:
    """The path without its last part; empty at the root."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def ancestors(path: Column) -> Column:
    """All directories above a path, nearest last; the root is the empty string."""
    parts = F.split(directory(path), "/")
    return F.array_distinct(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))))


def scan(files: DataFrame, templates: Sequence[Template] | None = None, threshold: float = 0.75) -> DataFrame:
    """Licence of every file: path, licence, similarity, inherited_from, one row per distinct path.

    Reads path and text; other columns are ignored. A null text is empty and a null path is left out.
    ``inherited_from`` is the directory the licence comes from, null for a licence of the file's own.
    Files without any licence have nulls. Equal similarities go to the last licence by name.
    """
    files = files.where(F.col("path").isNotNull()).select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = matches(files, templates or standard_templates(), threshold).checkpoint()
    by_directory = own.where(F.rlike("path", F.lit(LICENCE_FILE))).groupBy(directory(F.col("path")).alias("above")).agg(
        F.max(F.struct("similarity", "licence")).alias("b")).select("above", F.col("b.licence").alias("given"))
    paths = files.select("path").distinct()
    above = paths.select("path", F.explode(ancestors(F.col("path"))).alias("above")).join(by_directory, "above").groupBy(
        "path").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near"))
    return paths.join(own, "path", "left").join(above, "path", "left").select(
        "path", F.coalesce("licence", "near.given").alias("licence"), "similarity",
        F.when(F.col("licence").isNull(), F.col("near.above")).alias("inherited_from"))
