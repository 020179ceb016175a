"""How much more a text resembles a target domain than the corpus at large.

Two bigram models with one vocabulary and one smoothing are counted over all target and
all background texts. The vocabulary is every word that occurs twice or more in the target.
The background counts are scaled to the size of the target, so that neither model is
sharper for having seen more. A document's score is the difference of its two losses per
word.

No machine holds the vocabulary or a model. Texts are dealt into parts of bounded size. A
part sends its distinct words, and then its distinct bigrams, with their counts to where
slices of all hashes are added up, and gets back the totals of those it sent. A frequent
word or bigram is therefore one entry of each part, however often it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs, words

#: Bytes of text in a part.
PART = 1 << 23
PRIOR = 20.0
#: Stand for words outside the vocabulary and for the start of a text.
_OTHER, _START = np.uint64(0), np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SENT = "part int, slice int, keys binary, counts binary"
_TOTALS = "part int, step int, slice int, totals binary, whole binary"


def _packed(values: np.ndarray) -> bytes:
    """64-bit values by place of their bytes, so that the zeros of small ones compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


@dataclass
class Part:
    """Words of some texts: distinct hashes, the place of each word's hash among them, the
    text of each word, the number of words of each text, and which texts are of the target."""

    keys: np.ndarray
    place: np.ndarray
    row: np.ndarray
    size: np.ndarray
    target: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table) -> Part:
        found = [words.words(block, fold=True) for block in words.blocks(texts["text"])]
        size = np.concatenate([np.diff(x.bounds) for x in found])
        keys, place = np.unique(np.concatenate([x.hashes for x in found]), return_inverse=True)
        return cls(keys, place, np.repeat(np.arange(len(size)), size), size, texts["target"].to_numpy())

    def counts(self, place: np.ndarray, width: int, some: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        """How often each place occurs in target texts and in the others, at ``some`` words."""
        near = self.target[self.row[some]]
        return [np.bincount(place[some][near == side], minlength=width) for side in (True, False)]

    @property
    def lasts(self) -> np.ndarray:
        """The last word of each text that has one."""
        return np.cumsum(self.size)[self.size > 0] - 1

    def bigrams(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct hashes of each word with the one before it, and each word's place among them."""
        word = np.where(known, self.keys, _OTHER)[self.place]
        before = np.empty_like(word)
        before[1:] = word[:-1]
        before[(np.cumsum(self.size) - self.size)[self.size > 0]] = _START
        return np.unique(words.mix(before * _STEP + word), return_inverse=True)


def _sent(part: int, slices: int, keys: np.ndarray, counts: list[np.ndarray]) -> pa.Table:
    """One row for each slice of the hashes: its sorted ``keys`` as steps, and their counts."""
    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32), np.arange(slices + 1))
    steps = [_packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(cuts, cuts[1:])]
    numbers = [_packed(np.concatenate([x[a:b] for x in counts]).astype(np.int64)) for a, b in zip(cuts, cuts[1:])]
    return pa.table({"part": pa.array([part] * slices, pa.int32()), "slice": pa.array(range(slices), pa.int32()),
                     "keys": pa.array(steps, pa.binary()), "counts": pa.array(numbers, pa.binary())})


def _added(sent: DataFrame, step: int) -> DataFrame:
    """Totals over all parts, for each part and slice in the order of the keys it sent.

    ``whole`` has the number of keys that occur twice or more in the target, the sums of
    their counts, and the sums of all counts of the slice.
    """

    def add(rows: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in rows["keys"].to_pylist()]
        cuts = np.cumsum([0, *map(len, keys)])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = [_unpacked(x) for x in rows["counts"].to_pylist()]
        kinds = max((len(c) // len(k) for c, k in zip(counts, keys) if len(k)), default=0)
        totals = np.zeros((kinds, len(distinct)), np.int64)
        for kind in range(kinds):
            each = np.concatenate([c.reshape(kinds, -1)[kind] for c in counts])
            totals[kind] = np.bincount(place, each, len(distinct))
        often = totals[0] > 1 if kinds else np.zeros(0, bool)
        whole = np.array([often.sum(), *totals[:, often].sum(1), *totals.sum(1)], np.int64).tobytes()
        back = [_packed(totals[:, place[a:b]].ravel()) for a, b in zip(cuts, cuts[1:])]
        return pa.table({"part": rows["part"], "step": pa.array([step] * len(back), pa.int32()), "slice": rows["slice"],
                         "totals": pa.array(back, pa.binary()), "whole": pa.array([whole] * len(back), pa.binary())})

    return sent.groupBy("slice").applyInArrow(add, _TOTALS)


def _received(rows: pa.Table, step: int, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Totals of a part's keys, a row for each kind of count; and the sum of ``whole``."""
    own = sorted((at, totals, whole) for at, of, totals, whole in zip(
        *(rows[name].to_pylist() for name in ("slice", "step", "totals", "whole"))) if of == step)
    whole = np.zeros(1 + 2 * kinds, np.int64)
    for _, _, data in own:
        part = np.frombuffer(data, np.int64)
        whole[: len(part)] += part
    return np.concatenate([_unpacked(totals).reshape(kinds, -1) for _, totals, _ in own], 1), whole


def _own(row: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own row."""
    _, inverse, size = np.unique(row * (int(keys.max(initial=0)) + 1) + keys, return_inverse=True, return_counts=True)
    return size[inverse]


def _losses(part: Part, rows: pa.Table) -> list[np.ndarray]:
    """Mean loss of each text under the target's model and under the background's, in nats.

    Background counts leave out what a text itself added to them.
    """
    totals, whole = _received(rows, 0, 4)
    known = totals[0] > 1
    _, place = part.bigrams(known)
    pairs, _ = _received(rows, 1, 2)
    width = len(part.keys)
    number = np.where(known, np.arange(width), width)[part.place]
    before = np.empty_like(number)
    before[1:] = number[:-1]
    before[(np.cumsum(part.size) - part.size)[part.size > 0]] = width + 1
    size, often, every = whole[0] + 2, whole[1:5], whole[5:]
    losses = []
    for side, scale in ((0, 1.0), (1, every[0] / max(1, every[1]))):
        later = np.append(totals[side], every[side] - often[side])
        last = np.append(totals[2 + side], every[2 + side] - often[2 + side])
        chance = (later * scale + 0.5) / (every[side] * scale + 0.5 * size)
        earlier = np.append(later - last, every[2 + side])[before] * scale
        pair = pairs[side][place] * scale
        if side:
            pair = np.maximum(pair - scale * _own(part.row, place), 0)
            earlier = np.maximum(earlier - scale * _own(part.row, before), pair)
        loss = np.log(earlier + PRIOR) - np.log(pair + PRIOR * chance[number])
        losses.append(np.bincount(part.row, loss, len(part.size)) / np.maximum(part.size, 1))
    return losses


def score(docs: DataFrame, target: DataFrame, size: int = PART) -> DataFrame:
    """Per document, with ``docs`` as the background and the text column of ``target`` as the
    domain: doc_id, n_tokens, target_loss, background_loss (means per word) and score, the
    second less the first: above 0, the text is closer to the target.

    A document is left out of the background it is held against. Losses and score are null
    for a text without words. Parts have about ``size`` bytes of text.
    """
    kind = docs.schema["doc_id"].dataType
    both = docs.select("doc_id", "text", F.lit(False).alias("target"), F.xxhash64("doc_id", "text").alias("hash")).union(
        target.select(F.lit(None).cast(kind), "text", F.lit(True), F.xxhash64(*target.columns)))
    slices = 1 + (both.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // size
    texts = both.select(F.pmod("hash", F.lit(slices)).cast("int").alias("part"), "doc_id", "text", "target")

    def tell_words(rows: pa.Table) -> pa.Table:
        part = Part.of(rows)
        width = len(part.keys)
        return _sent(rows["part"][0].as_py(), slices, part.keys,
                     part.counts(part.place, width) + part.counts(part.place, width, part.lasts))

    def tell_bigrams(rows: pa.Table, totals: pa.Table) -> pa.Table:
        part = Part.of(rows)
        keys, place = part.bigrams(_received(totals, 0, 4)[0][0] > 1)
        return _sent(rows["part"][0].as_py(), slices, keys, part.counts(place, len(keys)))

    def compare(rows: pa.Table, totals: pa.Table) -> pa.Table:
        part = Part.of(rows)
        near, far = _losses(part, totals)
        values = [pa.array(x, pa.float64(), mask=part.size == 0) for x in (near, far, far - near)]
        found = pa.table([rows["doc_id"], pa.array(part.size, pa.int64()), *values],
                         ["doc_id", "n_tokens", "target_loss", "background_loss", "score"])
        return found.filter(pa.array(~part.target))

    by_part = texts.groupBy("part")
    known = _added(by_part.applyInArrow(tell_words, _SENT), 0)
    pairs = _added(by_part.cogroup(known.groupBy("part")).applyInArrow(tell_bigrams, _SENT), 1)
    return by_part.cogroup(known.union(pairs).groupBy("part")).applyInArrow(
        compare, f"doc_id {kind.simpleString()}, n_tokens long, target_loss double, background_loss double, score double")


def report(spark: SparkSession, base: str) -> DataFrame:
    """Every document scored for its likeness to the assistant's turns of conversations."""
    turns = inputs.read(spark, base, "conversations").where("role = 'assistant'")
    return score(inputs.read(spark, base, "documents"), turns)
