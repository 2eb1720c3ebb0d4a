"""Quality rules learned as a decision list from labelled text statistics.

Each document is described by counts and shares computed with built-in Spark functions. From a
bounded sample of labelled documents, sequential covering learns what junk looks like: it grows a
conjunction of thresholds that isolates bad documents, prunes it on rows held back, keeps it if it
is precise enough there, sets aside the rows it covers and goes on with the rest. The rules come
out in order as one conditional expression that people can read and Spark evaluates in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcraft.llm.words import WORD, words

#: Labelled rows used at most, in the order of a hash of doc_id; thresholds tried per statistic.
LABELLED_ROWS = 20_000
THRESHOLDS = 32
SYMBOLS = "#*$%|<>&"
WINDOW_WORDS = 3
#: Shares the rules may test, besides n_words.
FEATURES = ("n_words", "mean_word_chars", "symbol_share", "mark_share", "capital_share",
            "dup_line_share", "repeat_share")


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, "<=" or ">", threshold)."""

    tests: tuple[tuple[str, str, float], ...]

    def condition(self, stats: Column) -> Column:
        out = F.lit(True)
        for name, sign, at in self.tests:
            out = out & (stats[name] <= F.lit(at) if sign == "<=" else stats[name] > F.lit(at))
        return out

    def covers(self, table: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(table.values()))), dtype=bool)
        for name, sign, at in self.tests:
            out &= table[name] <= at if sign == "<=" else table[name] > at
        return out


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_words(found: Column) -> Column:
    """Words within windows of three words that occur twice or more, first occurrences included.

    Windows are compared by 64-bit hashes. Sorting them brings equal ones together, so the work per
    document is that of a sort.
    """
    def covered(hashes: Column) -> Column:
        windows = F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW_WORDS - 1), F.lit(0))),
            lambda h, i: F.struct(F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)).alias("h"), i.alias("i")),
        )
        return _let(F.sort_array(windows), lambda s: F.aggregate(
            F.sort_array(F.transform(
                F.filter(s, lambda x, i: (F.get(s, i + 1)["h"] == x["h"]) | (F.get(s, i - 1)["h"] == x["h"])),
                lambda x: x["i"])),
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(WINDOW_WORDS))).alias("n"), i.alias("last")),
            lambda acc: acc["n"],
        ))

    return _let(F.transform(found, lambda w: F.xxhash64(w)), covered)


def text_statistics(text: Column) -> Column:
    """Counts and shares of the whole text, as one struct; a null text has no words."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    count = lambda characters: F.regexp_count(text, F.lit(f"[{characters}]")).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    counts = F.struct(
        _let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        _let(lines, lambda ls: F.struct(F.size(ls).alias("n"), F.size(F.array_distinct(ls)).alias("distinct"))).alias("lines"),
        (F.length(text) - count(r"\x20\x09-\x0D")).alias("chars"),
        count(SYMBOLS).alias("symbols"),
        count("!?.,;:").alias("marks"),
        count(r"\p{Lu}").alias("capitals"),
    )
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    def described(c: Column) -> Column:
        n, repeated, dup = c["words"]["n"], c["words"]["repeated"], c["lines"]["n"] - c["lines"]["distinct"]
        return F.struct(
            n.cast("long").alias("n_words"), c["chars"].alias("word_chars"), c["symbols"].alias("n_symbols"),
            dup.cast("long").alias("n_dup_lines"), repeated.cast("long").alias("n_repeat_words"),
            share(c["chars"], n).alias("mean_word_chars"), share(c["symbols"], c["chars"]).alias("symbol_share"),
            share(c["marks"], c["chars"]).alias("mark_share"), share(c["capitals"], c["chars"]).alias("capital_share"),
            share(dup, c["lines"]["n"]).alias("dup_line_share"), share(repeated, n).alias("repeat_share"),
        )

    return _let(counts, described)


def base_failed(stats: Column) -> Column:
    """Too short (under 50 words), or over half of the words in repeated windows."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def _grow(table: dict[str, np.ndarray], bad: np.ndarray, most_tests: int) -> list[tuple[str, str, float]]:
    """Add the test with the highest information gain until only bad rows are covered."""
    tests: list[tuple[str, str, float]] = []
    inside = np.ones(len(bad), dtype=bool)
    while len(tests) < most_tests and not bad[inside].all():
        n_bad, n = bad[inside].sum(), inside.sum()
        best, gain = None, 0.0
        for name, values in table.items():
            cuts = np.unique(np.quantile(values[inside], np.linspace(0, 1, THRESHOLDS + 2)[1:-1]))
            for at in cuts.tolist():
                for sign, covered in (("<=", inside & (values <= at)), (">", inside & (values > at))):
                    p, all_ = bad[covered].sum(), covered.sum()
                    if p and p * (np.log2(p / all_) - np.log2(n_bad / n)) > gain + 1e-9:
                        best, gain = (name, sign, at), p * (np.log2(p / all_) - np.log2(n_bad / n))
        if best is None:
            break
        tests.append(best)
        inside = Rule(tuple(tests)).covers(table)
    return tests


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.98,
                most_rules: int = 12, most_tests: int = 3) -> list[Rule]:
    """Ordered rules that cover bad rows, by growing on two thirds of the rows and pruning on the rest.

    A rule stays only if at least ``precision`` of the held-back rows it covers are bad, so good
    documents are rarely rejected. Learning stops at the first rule that fails this.
    """
    rules: list[Rule] = []
    held = np.arange(len(bad)) % 3 == 0
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < most_rules and bad[left & ~held].any() and bad[left & held].any():
        part = lambda rows: ({k: v[rows] for k, v in table.items()}, bad[rows])
        tests = _grow(*part(left & ~held), most_tests)
        check, truth = part(left & held)
        worth = []
        for n in range(1, len(tests) + 1):
            covered = Rule(tuple(tests[:n])).covers(check)
            p, all_ = truth[covered].sum(), covered.sum()
            worth.append((p - (all_ - p) / (1 - precision) if all_ else 0, -n))
        value, n = max(worth, default=(0, 0))
        if value <= 0:
            break
        rules.append(Rule(tuple(tests[:-n])))
        left &= ~rules[-1].covers(table)
    return rules


def labelled_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules learned from documents that pass the base checks and carry a quality label."""
    sample = labels.where("doc_id is not null and quality is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id")
    known = texts.select("doc_id", "quality", text_statistics(F.col("text")).alias("s"))
    rows = known.select("doc_id", "quality", base_failed(F.col("s")).alias("failed"), *[F.col("s")[f].alias(f) for f in FEATURES]).collect()
    rows = sorted((r for r in rows if not r["failed"]), key=lambda r: tuple(map(float, r)))
    if not rows:
        return []
    table = {name: np.array([float(r[name]) for r in rows]) for name in FEATURES}
    return learn_rules(table, np.array([r["quality"] == 0 for r in rows]))


def decision(rules: Sequence[Rule], stats: Column) -> Column:
    """True for documents that no rule rejects: one condition per rule, in order."""
    if not rules:
        return F.lit(True)
    out = F.when(rules[0].condition(stats), F.lit(False))
    for rule in rules[1:]:
        out = out.when(rule.condition(stats), F.lit(False))
    return out.otherwise(F.lit(True))


def judge(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Statistics and verdict of every document, one row per input row.

    Reads doc_id and text; other columns are ignored. ``base_failed`` holds the fixed checks,
    ``kept`` is false for documents that fail them or that a rule rejects.
    """
    stats = F.col("_stats")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_statistics(F.col("text")).alias("_stats")).select(
        "doc_id", "_stats.*", base_failed(stats).alias("base_failed"),
        (~base_failed(stats) & decision(rules, stats)).alias("kept"),
    )


def keep_good(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    return docs.where(_let(text_statistics(F.col("text")), lambda s: ~base_failed(s) & decision(rules, s)))
