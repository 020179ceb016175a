"""Quality rules learned as an ordered decision list over text statistics.

Statistics of each text are counted in one pass over its bytes. Rules for poor texts are
learned from labelled rows by sequential covering: a conjunction of thresholds is grown on
two thirds of the rows, pruned on the rest, and the rows it covers are set aside before the
next one. The list is applied as one conditional Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs, words

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
WINDOW = 5
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER = np.isin(np.arange(256), range(65, 91))
_MARK = np.isin(np.arange(256), list(b"!?.,;:"))


def _repeats(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur elsewhere in their row, and which occur earlier in it."""
    keys = words.mix(keys + rows.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, earlier


def count_block(block: words.Block) -> dict[str, np.ndarray]:
    """The statistics of each row of a block.

    Repeats are found by 64-bit hashes of windows and lines within one text.
    """
    data, bounds = block.data, block.bounds
    found, lines = words.words(block), words.lines(block)
    grams, at = words.windows(found, WINDOW)
    again, _ = _repeats(grams, found.rows_of[at])
    edges = np.zeros(len(found.hashes) + 1, np.int64)
    np.add.at(edges, at[again], 1)
    np.add.at(edges, at[again] + WINDOW, -1)
    _, earlier = _repeats(lines.hashes, lines.rows_of)
    return {
        "n_words": np.diff(found.bounds),
        "word_chars": words.counts(~words.SPACE[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": words.counts(_SYMBOL[data], bounds),
        "n_dup_lines": words.counts(earlier, lines.bounds),
        "n_repeat_words": words.counts(np.cumsum(edges[:-1]) > 0, found.bounds),
        "n_lines": np.diff(lines.bounds),
        "n_upper": words.counts(_UPPER[data], bounds),
        "n_marks": words.counts(_MARK[data], bounds),
    }


def statistics(text: Column) -> Column:
    """Counts of each text, all zero for a null: words, their code points, symbols, lines
    seen before, words in repeated five-word windows, lines, capitals and marks."""

    @F.arrow_udf("struct<" + ",".join(f"{name}:bigint" for name in COUNTS) + ">")
    def counted(texts: pa.Array) -> pa.Array:
        parts = [count_block(block) for block in words.blocks(texts)]
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate([part[name] for part in parts]) if parts else [], pa.int64())
             for name in COUNTS], COUNTS)

    return counted(text)


def base_failed(stats: Column) -> Column:
    """Under 10 words, or over a fifth of the words in repeated windows."""
    return (stats["n_words"] < 10) | (100 * stats["n_repeat_words"] > 20 * stats["n_words"])


def features(stats: Column) -> dict[str, Column]:
    """Shares the rules may test, each 0 where its denominator is."""
    share = lambda part, whole: F.coalesce(F.try_divide(stats[part], stats[whole]), F.lit(0.0))
    return {
        "symbol_share": share("n_symbols", "word_chars"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "upper_share": share("n_upper", "word_chars"),
        "mark_share": share("n_marks", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words"),
        "line_length": share("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def on(self, value):
        return value >= self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    covered = np.ones(size, bool)
    for condition in rule:
        covered &= condition.on(values[condition.feature])
    return covered


def _best(values: dict[str, np.ndarray], poor: np.ndarray) -> tuple[float, Condition | None]:
    """The threshold whose condition gains most information about poor rows."""
    before = np.log2(max(poor.mean(), 1e-12))
    best: tuple[float, Condition | None] = (1e-9, None)
    for name, column in values.items():
        order = np.argsort(column, kind="stable")
        sorted_, hits = column[order], np.cumsum(poor[order])
        cut = np.flatnonzero(sorted_[1:] > sorted_[:-1])
        middle = (sorted_[cut] + sorted_[cut + 1]) / 2
        for above, good, size in ((False, hits[cut], cut + 1), (True, hits[-1] - hits[cut], len(column) - cut - 1)):
            gain = good * (np.log2(np.maximum(good / size, 1e-12)) - before)
            if len(gain) and gain.max() > best[0]:
                best = float(gain.max()), Condition(name, above, float(middle[gain.argmax()]))
    return best


def learn_rules(values: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.9, most: int = 12,
                seed: int = 7) -> list[Rule]:
    """Decision list for ``poor`` rows by growing and pruning one rule after another.

    A rule is kept if at least ``precision`` of the pruning rows it covers are poor; the
    first rule below that ends the list. Without poor rows the list is empty.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    part = np.random.default_rng(seed).random(len(poor)) < 2 / 3
    while len(rules) < most and (poor & left & part).sum() >= 3:
        rule: Rule = ()
        inside = left & part
        while not poor[inside].all() and len(rule) < 5:
            _, condition = _best({name: column[inside] for name, column in values.items()}, poor[inside])
            if condition is None:
                break
            rule += (condition,)
            inside &= condition.on(values[condition.feature])

        def worth(candidate: Rule) -> tuple[float, int]:
            covered = _covers(candidate, values, len(poor)) & left & ~part
            hits = int((poor & covered).sum())
            return (2 * hits - covered.sum()) / max(1, covered.sum()), hits

        if not rule:
            break
        rule = max((rule[: k + 1] for k in range(len(rule))), key=worth)
        covered = _covers(rule, values, len(poor)) & left
        checked = covered & ~part
        if not checked.any() or poor[checked].mean() < precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def learn(docs: DataFrame, labels: DataFrame, limit: int = 20_000) -> list[Rule]:
    """Rules from the documents whose quality is labelled 0 or 1.

    At most ``limit`` labels are used, chosen by a hash of the id. That bound also makes
    them small enough to broadcast, so that only labelled texts are counted here.
    """
    known = inputs.bounded_sample(labels.select("doc_id", "quality").dropna(), "doc_id", limit)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    rows = rows.select("quality", statistics(F.col("text")).alias("stats")).where(~base_failed(F.col("stats")))
    table = rows.select("quality", *(c.alias(name) for name, c in features(F.col("stats")).items())).toArrow()
    values = {name: table[name].to_numpy() for name in table.column_names[1:]}
    return learn_rules(values, table["quality"].to_numpy() == 0)


def verdict(stats: Column, rules: list[Rule]) -> Column:
    """The number of the first rule that rejects a text, 0 if it is kept.

    The base test comes first, as rule 1.
    """
    shares = features(stats)
    chain = F.when(base_failed(stats), 1)
    for number, rule in enumerate(rules, 2):
        met = F.lit(True)
        for condition in rule:
            met &= condition.on(shares[condition.feature])
        chain = chain.when(met, number)
    return chain.otherwise(0)


def judged(docs: DataFrame, rules: list[Rule], name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the counts of the text and its ``rule``.

    A column of that name is replaced.
    """
    counted = docs.withColumn(name, statistics(F.col("text")))
    return counted.withColumn(name, F.col(name).withField("rule", verdict(F.col(name), rules)))


def report(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of every document: doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, and the number of the deciding rule."""
    docs = inputs.read(spark, base, "documents")
    rules = learn(docs, inputs.read(spark, base, "labels"))
    found = judged(docs.select("doc_id", "text"), rules).select("doc_id", "quality.*")
    return found.select("doc_id", *COUNTS[:5], (F.col("rule") == 1).alias("base_failed"),
                        (F.col("rule") == 0).alias("kept"), "rule")
