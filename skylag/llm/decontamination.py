"""Benchmark leaks in training texts, found by BM25 over the test items.

The test items are indexed by their words, with the largest weight of each word in each
block of items. Every training text is read as overlapping passages; each passage is a
query. Passages, then blocks, then items are skipped once their largest possible score is
under the threshold, so all items at or above it are found. Hits count as leaks if the
passage also holds most of the question and of the answer word for word.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs, words

K1, B = 1.2, 0.75
#: Most that the words of an item outside its rare ones weigh.
COMMON = 0.3
BLOCK = 16
RUN = 3
#: Least score, and least share of question and of answer, of a leak.
THRESHOLD, OVERLAP = 0.6, 0.5
_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long, last_word long"


@dataclass
class Index:
    """Inverted index of the items: postings by term, and the largest weight of each term in
    each block that holds it (``bounds``: first place by term, blocks, weights).

    Weights are shares of an item's own score, so a passage that holds the whole item
    scores 1 and one threshold serves items of any length. ``rare`` has postings of each
    item's rarest words alone (first place by term, items, weights); all its other words
    together weigh ``rest``.
    """

    names: np.ndarray
    terms: np.ndarray
    items: list[np.ndarray]
    weights: list[np.ndarray]
    bounds: tuple[np.ndarray, np.ndarray, np.ndarray]
    rare: tuple[np.ndarray, np.ndarray, np.ndarray]
    rest: np.ndarray
    runs: list[tuple[np.ndarray, np.ndarray]]
    longest: int


def split_item(text: str, least: int = 5) -> tuple[str, str]:
    """Question and answer of an item given as one text.

    The answer is its last lines or sentences; both have ``least`` words or more, else all
    of the text is the question.
    """
    for cut in reversed(list(re.finditer(r"(?<=[.?!])\s+|\n", text))):
        if len(text[cut.end():].split()) >= least and len(text[: cut.start()].split()) >= least:
            return text[: cut.start()], text[cut.end():]
    return text, ""


def folded(text: Column) -> Column:
    """``text`` in capitals of any script, which a text and its upper-cased copy share."""
    return F.upper(text)


def _hashes(texts: list[str]) -> list[np.ndarray]:
    return [found.hashes[found.bounds[i]: found.bounds[i + 1]]
            for block in words.blocks(pa.array(texts, pa.string())) for found in [words.words(block, fold=True)]
            for i in range(block.rows)]


def _runs(hashes: np.ndarray) -> np.ndarray:
    """Distinct hashes of the single words and of all runs of RUN words."""
    found = words.Words(np.arange(len(hashes)), hashes, np.array([0, len(hashes)]))
    return np.unique(np.concatenate([hashes, words.windows(found, RUN)[0]]))


def index(items: list[tuple[int, str, str]]) -> Index:
    """Index (item id, question, answer) rows. Items without a word are left out."""
    questions, answers = _hashes([q for _, q, _ in items]), _hashes([a for _, _, a in items])
    full = [np.concatenate(pair) for pair in zip(questions, answers)]
    kept = [i for i, found in enumerate(full) if len(found)]
    full = [full[i] for i in kept]
    terms = np.unique(np.concatenate(full)) if full else np.zeros(0, np.uint64)
    places = [np.unique(np.searchsorted(terms, found), return_counts=True) for found in full]
    frequency = np.bincount(np.concatenate([p for p, _ in places]), minlength=len(terms)) if full else np.zeros(0)
    rarity = np.log(1 + (len(full) - frequency + 0.5) / (frequency + 0.5))
    mean = np.mean([len(found) for found in full]) if full else 1.0
    holders: list[list[int]] = [[] for _ in terms]
    weights: list[list[float]] = [[] for _ in terms]
    rare: list[tuple[int, int, float]] = []
    rest = np.zeros(len(full))
    for item, (found, (at, count)) in enumerate(zip(full, places)):
        weight = rarity[at] * count * (K1 + 1) / (count + K1 * (1 - B + B * len(found) / mean))
        weight /= weight.sum()
        order = np.argsort(rarity[at], kind="stable")
        common = int(np.searchsorted(np.cumsum(weight[order]), COMMON, "right"))
        rest[item] = weight[order[:common]].sum()
        rare += [(int(at[k]), item, float(weight[k])) for k in order[common:]]
        for term, share in zip(at, weight):
            holders[term].append(item)
            weights[term].append(share)
    rare.sort()
    tops: list[dict[int, float]] = [{} for _ in terms]
    for top, own, shares in zip(tops, holders, weights):
        for item, share in zip(own, shares):
            top[item // BLOCK] = max(share, top.get(item // BLOCK, 0.0))
    bounds = (np.cumsum([0, *map(len, tops)]), np.array([block for top in tops for block in top], np.int64),
              np.array([share for top in tops for share in top.values()]))
    postings = (np.searchsorted([term for term, _, _ in rare], np.arange(len(terms) + 1)),
                np.array([item for _, item, _ in rare], np.int64), np.array([share for _, _, share in rare]))
    return Index(np.array([items[i][0] for i in kept]), terms, [np.array(x) for x in holders], [np.array(x) for x in weights],
                 bounds, postings, rest, [(_runs(questions[i]), _runs(answers[i])) for i in kept], max(map(len, full), default=1))


def retrieve(known: Index, terms: np.ndarray, threshold: float) -> list[tuple[int, float]]:
    """All items whose score for a passage with these distinct ``terms`` is at least
    ``threshold``, by block-max WAND.

    Terms go from the smallest bound to the largest; an item is scored only if it occurs
    in a term past the point where the bounds before it could not reach the threshold.
    """
    found = []
    begins, blocks, most = known.bounds
    size = begins[terms + 1] - begins[terms]
    place = np.repeat(begins[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())
    near, inverse = np.unique(blocks[place], return_inverse=True)
    for number in np.flatnonzero(np.bincount(inverse, most[place], len(near)) >= threshold - 1e-9):
        block, here = near[number], np.flatnonzero(inverse == number)
        upper = np.zeros(len(terms))
        upper[np.searchsorted(np.cumsum(size), here, "right")] = most[place[here]]
        order = np.argsort(upper)
        pivot = int(np.searchsorted(np.cumsum(upper[order]), threshold - 1e-9))
        low, high = block * BLOCK, (block + 1) * BLOCK
        scores, reached = np.zeros(BLOCK), np.zeros(BLOCK, bool)
        for rank in range(len(order) - 1, -1, -1):
            term = terms[order[rank]]
            holders = known.items[term]
            a, b = np.searchsorted(holders, (low, high))
            at = holders[a:b] - low
            if rank >= pivot:
                reached[at] = True
            elif not reached.any():
                break
            scores[at] += known.weights[term][a:b]
        found += [(int(low + i), float(scores[i])) for i in np.flatnonzero(reached & (scores >= threshold - 1e-9))]
    return found


def _terms(known: Index, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are terms, and their terms."""
    term = np.minimum(np.searchsorted(known.terms, hashes), len(known.terms) - 1)
    at = np.flatnonzero(known.terms[term] == hashes)
    return at, term[at]


def _passages(known: Index, found: words.Words, first: np.ndarray, threshold: float) -> np.ndarray:
    """Passages that some item could reach the threshold in, by the item's rare words."""
    at, term = _terms(known, found.hashes)
    row = found.rows_of[at]
    part = first[row] + (at - found.bounds[row]) // known.longest
    begins, items, weights = known.rare
    part, term = np.divmod(np.unique(part * len(known.terms) + term), len(known.terms))
    size = begins[term + 1] - begins[term]
    place = np.repeat(begins[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
    keys, inverse = np.unique(np.repeat(part, size) * len(known.rest) + items[place], return_inverse=True)
    if not len(keys):
        return keys
    total = np.bincount(inverse, weights[place])
    reached = []
    for step, passage in ((1, 0), (-1, -1)):
        near = keys + step * len(known.rest)
        other = np.minimum(np.searchsorted(keys, near), len(keys) - 1)
        bound = total + np.where(keys[other] == near, total[other], 0) + known.rest[keys % len(known.rest)]
        reached.append(keys[bound >= threshold - 1e-9] // len(known.rest) + passage)
    return np.unique(np.concatenate(reached))


def _overlap(runs: np.ndarray, hashes: np.ndarray) -> float:
    """Share of an item's runs that occur in a passage; 1 if it has none."""
    return float(np.isin(runs, _runs(hashes)).mean()) if len(runs) else 1.0


def _leaks(known: Index, block: words.Block, threshold: float, overlap: float):
    """(row, item, score, question overlap, answer overlap, first word, last word) of a block.

    A row is cut into parts as long as the longest item. A passage is two neighbouring
    parts, so that each item stands whole in one.
    """
    found = words.words(block, fold=True)
    if not len(found.hashes) or not len(known.terms):
        return
    parts = -(-np.diff(found.bounds) // known.longest)
    first = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(block.rows), parts)
    for passage in _passages(known, found, first, threshold):
        if passage < 0:
            continue
        row = int(owner[passage])
        begin = int(found.bounds[row] + (passage - first[row]) * known.longest)
        end = min(begin + 2 * known.longest, int(found.bounds[row + 1]))
        some = found.hashes[begin:end]
        for item, score in retrieve(known, np.unique(_terms(known, some)[1]), threshold):
            question, answer = (_overlap(runs, some) for runs in known.runs[item])
            if min(question, answer) >= overlap:
                yield row, item, score, question, answer, begin - int(found.bounds[row]), end - int(found.bounds[row])


def known_items(items: DataFrame, most_items: int = 200_000) -> Index:
    """Index of ``items``: item_id and either text, or question and answer.

    The index travels to every task, so more than ``most_items`` raise an error: split them
    and search for each part. Items without an id are left out; null texts are empty.
    """
    if "question" in items.columns:
        rows = items.select("item_id", *(folded(F.coalesce(name, F.lit(""))) for name in ("question", "answer")))
    else:
        rows = items.select("item_id", folded(F.coalesce("text", F.lit(""))))
    told = [tuple(row) for row in rows.where("item_id is not null").distinct().limit(most_items + 1).collect()]
    if len(told) > most_items:
        raise ValueError(f"more than {most_items} items; split them")
    return index(sorted(row if len(row) == 3 else (row[0], *split_item(row[1])) for row in told))


def _search(known: Index, texts: pa.Array, threshold: float, overlap: float) -> list[tuple]:
    """The best passage for each text and item: (row, item, score, ...) as of ``_leaks``."""
    best: dict[tuple[int, int], tuple] = {}
    for block in words.blocks(texts):
        for row, item, *rest in _leaks(known, block, threshold, overlap):
            place = block.first + row, item
            if place not in best or rest[0] > best[place][0]:
                best[place] = rest
    return [(*place, *rest) for place, rest in best.items()]


def leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> DataFrame:
    """One row for each document and item that leaked into it, with the best passage.

    Null and blank documents hold nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known_items(items))

    def search(batches):
        for batch in batches:
            names = batch.column("doc_id").to_pylist()
            columns = list(zip(*_search(shared.value, batch.column("text"), threshold, overlap))) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in columns[0]], pa.int64()),
                 pa.array([int(shared.value.names[i]) for i in columns[1]], pa.int64()),
                 *(pa.array(c, pa.float64()) for c in columns[2:5]), *(pa.array(c, pa.int64()) for c in columns[5:])],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word", "last_word"])

    return docs.select("doc_id", folded(F.col("text")).alias("text")).mapInArrow(search, _SCHEMA)


def leaked(text: Column, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP) -> Column:
    """Number of items that leaked into each text."""
    shared = items.sparkSession.sparkContext.broadcast(known_items(items))

    @F.arrow_udf("int")
    def counted(texts: pa.Array) -> pa.Array:
        rows = [row for row, *_ in _search(shared.value, texts, threshold, overlap)]
        return pa.array(np.bincount(np.array(rows, int), minlength=len(texts)), pa.int32())

    return counted(folded(text))


def report(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(inputs.read(spark, base, "documents"), inputs.read(spark, base, "benchmark"))
