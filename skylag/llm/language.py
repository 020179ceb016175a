"""Language identification of mixed texts.

Each text is taken as a mixture of languages. Byte trigrams of a span of the text have a
likelihood under each language's model; expectation-maximisation over the spans estimates
the share of each language, and languages are taken out one by one as long as the
penalised likelihood of the text improves. The language with the largest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm import inputs, words

BINS = 1 << 16
SPAN = 48
UNKNOWN = "und"

_PLAIN = np.full(256, 32, np.uint32)
_PLAIN[128:] = np.arange(128, 256)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class Model:
    """Languages and the log probability of each trigram bin under each of them."""

    languages: tuple[str, ...]
    weights: np.ndarray


def _trigrams(block: words.Block) -> np.ndarray:
    """Bin of the trigram at each byte; 0 where it is blank or runs over the row's end.

    A row of one or two bytes has one trigram, filled up with blanks.
    """
    data = np.full(len(block.data) + 2, 32, np.uint32)
    data[:-2] = _PLAIN[block.data]
    code = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    size = np.diff(block.bounds)
    for length, blanks in ((1, 0x2020), (2, 0x20)):
        first = block.bounds[:-1][size == length]
        code[first] = code[first] >> (8 * (3 - length)) << (8 * (3 - length)) | blanks
    bins = ((code * np.uint32(0x9E3779B1)) >> np.uint32(16)) % np.uint32(BINS - 1) + 1
    bins[code == 0x202020] = 0
    bins[block.bounds[1:][size > 1] - 1] = 0
    bins[block.bounds[1:][size > 2] - 2] = 0
    return bins


def fit(labelled: DataFrame, limit: int = 20_000) -> Model:
    """Trigram models of the languages named in ``labelled`` (doc_id, text, lang).

    At most ``limit`` rows are used, chosen by a hash of the id; rows without an id, a text or
    a language are left out. Counts are summed on the executors; the driver gets
    one number per bin and language.
    """
    rows = inputs.bounded_sample(labelled.select("doc_id", "text", "lang").dropna(), "doc_id", limit)

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in words.blocks(batch.column("text")):
                bins = _trigrams(block)
                for i in range(block.rows):
                    part = bins[block.bounds[i]: block.bounds[i + 1]]
                    total = totals.setdefault(langs[block.first + i], np.zeros(BINS, np.int64))
                    total += np.bincount(part, minlength=BINS) if len(part) > 4096 else 0
                    if len(part) <= 4096:
                        np.add.at(total, part, 1)
        for name, total in totals.items():
            bins = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(bins), pa.string()), "bin": bins, "n": total[bins]})

    summed = rows.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    names = table["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    seen = np.zeros((BINS, len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    seen[table["bin"].to_numpy(), [place[name] for name in names]] = table["n"].to_numpy()
    seen[0] = 0
    weights = np.log((seen + 0.1) / (seen.sum(0) + 0.1 * BINS)) if languages else seen
    weights[0] = 0
    return Model(languages, weights.astype(np.float32))


def _shares(likelihood: np.ndarray, first: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Mixture shares of each text and its log likelihood, using its ``allowed`` languages."""
    size = np.diff(np.append(first, len(likelihood)))
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        joint = np.repeat(shares, size, 0) * likelihood
        joint /= joint.sum(1, keepdims=True)
        shares = np.add.reduceat(joint, first) / size[:, None]
    total = (np.repeat(shares, size, 0) * likelihood).sum(1)
    return shares, np.add.reduceat(np.log(total), first)


def mixtures(block: words.Block, model: Model, rounds: int = 12, penalty: float = 2.0) -> np.ndarray:
    """Share of each language in each row; all zero for a row without letters."""
    found = np.zeros((block.rows, len(model.languages)), np.float64)
    if not len(block.data) or not model.languages:
        return found
    spans = -(-np.diff(block.bounds) // SPAN)
    row = np.repeat(np.arange(block.rows), spans)
    within = np.arange(len(row)) - np.repeat(np.cumsum(spans) - spans, spans)
    starts = block.bounds[row] + within * SPAN
    bins = _trigrams(block)
    scores = np.add.reduceat(model.weights[bins], starts)
    told = np.add.reduceat(bins != 0, starts) > 0
    scores, row = scores[told].astype(np.float64), row[told]
    if not len(row):
        return found
    likelihood = np.maximum(np.exp(scores - scores.max(1, keepdims=True)), 1e-30)
    rows, first, size = np.unique(row, return_index=True, return_counts=True)
    allowed = np.ones((len(rows), len(model.languages)))
    shares, fitted = _shares(likelihood, first, allowed, rounds)
    cost = penalty * np.log(size + 1.0)
    for _ in range(len(model.languages) - 1):
        least = np.where(allowed > 0, shares, np.inf).argmin(1)
        fewer = allowed.copy()
        fewer[np.arange(len(rows)), least] = 0
        open_ = allowed.sum(1) > 1
        fewer[~open_] = allowed[~open_]
        again, refitted = _shares(likelihood, first, fewer, rounds)
        better = open_ & (refitted + cost >= fitted)
        if not better.any():
            break
        allowed[better], shares[better], fitted[better] = fewer[better], again[better], refitted[better]
    found[rows] = shares
    return found


def identify(text: Column, model: Model) -> Column:
    """Struct of ``lang``, ``score`` (its share, 0 to 1) and ``shares`` by language.

    A null text, and one without any letter, is ``und`` with score 0.
    """
    names = np.array([*model.languages, UNKNOWN], object)

    @F.arrow_udf("struct<lang:string,score:double,shares:map<string,double>>")
    def told(texts: pa.Array) -> pa.Array:
        langs, scores, shares = [], [], []
        for block in words.blocks(texts):
            found = mixtures(block, model)
            best = found.argmax(1) if model.languages else np.zeros(block.rows, int)
            top = found[np.arange(block.rows), best] if model.languages else np.zeros(block.rows)
            langs += names[np.where(top > 0, best, len(names) - 1)].tolist()
            scores.append(np.minimum(top, 1.0))
            shares += [[(names[j], float(row[j])) for j in np.flatnonzero(row > 0.001)] for row in found]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64()),
             pa.array(shares, pa.map_(pa.string(), pa.float64()))], ["lang", "score", "shares"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                       F.create_map().cast("map<string,double>").alias("shares"))
    return F.when(text.rlike(r"\p{L}"), told(text)).otherwise(nothing)


def held_out(doc_id: Column) -> Column:
    """One quarter of the documents, by a checksum of the id: never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learned(docs: DataFrame) -> Model:
    """Model of the languages that ``docs`` name, from documents that are not held out."""
    return fit(docs.where(~held_out(F.col("doc_id"))))


def report(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, shares."""
    docs = inputs.read(spark, base, "documents")
    found = docs.select("doc_id", identify(F.col("text"), learned(docs)).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")
