"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by TF-IDF and
scaled to length one. Each language is learned as a few cluster centres of
such vectors, because the texts of one language differ by subject and form. A
text gets the language of the centre with the largest cosine, and is rejected
where even that centre is much further away than training texts of the language
are. The more different n-grams a text has, the nearer it must be.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starforge.llm.blocks import LOWER, Block, labelled_sample, map_blocks, mix, settle, text_blocks

UNDETERMINED = "und"

#: Length of a text's vector: n-grams are hashed to so many places.
WIDTH = 4096

#: Limits of the cosine differ by the number of different n-grams, two steps for each doubling.
STEPS = 2 * int(np.log2(WIDTH)) + 1

#: Byte values of letters. Bytes above 127 belong to letters of other alphabets.
LETTER = np.zeros(256, dtype=bool)
LETTER[97:123] = LETTER[128:] = True

_SECOND, _THIRD = np.uint64(0x100), np.uint64(0x10000)


@dataclass(frozen=True)
class LanguageModel:
    """Centres (one row each, length one), the language and limits of each, and IDF weights."""

    languages: list[str]
    centre_language: np.ndarray
    centres: np.ndarray
    limits: np.ndarray
    idf: np.ndarray


def _counts(block: Block) -> np.ndarray:
    """How often each hashed n-gram of one to three letters occurs, per document.

    Whatever is no letter counts as one gap, so marks, digits and line breaks
    between words leave the n-grams alone.
    """
    data = LOWER[block.data]
    letter = LETTER[data]
    gap = np.empty_like(letter)
    gap[1:] = letter[:-1]
    gap[block.bounds[:-1][block.bounds[:-1] < len(gap)]] = True
    kept = np.flatnonzero(letter | gap)          # a run of other bytes keeps its first
    doc = np.searchsorted(block.bounds, kept, "right") - 1
    code = np.where(letter[kept], data[kept], 32).astype(np.uint64)
    counts = np.zeros(block.n * WIDTH)
    for gram, back in ((code, 0),
                       (code[1:] + code[:-1] * _SECOND, 1),
                       (code[2:] + code[1:-1] * _SECOND + code[:-2] * _THIRD, 2)):
        same = doc[back:] == doc[:len(doc) - back] if back else slice(None)
        place = (mix(gram + np.uint64(back << 32)) % np.uint64(WIDTH)).astype(np.int64)
        counts += np.bincount((doc[back:] * WIDTH + place)[same], minlength=len(counts))
    return counts.reshape(block.n, WIDTH)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = (np.log1p(counts) * idf).astype(np.float32)
    norms = np.linalg.norm(weighted, axis=1, keepdims=True)
    return weighted / np.where(norms > 0, norms, 1)


def has_letter(block: Block) -> np.ndarray:
    """Whether a document has a letter of any alphabet."""
    ascii_letter = LETTER[LOWER[block.data]] & (block.data < 128)
    seen = np.concatenate([[0], np.cumsum(ascii_letter)])
    found = seen[block.bounds[1:]] > seen[block.bounds[:-1]]
    high = np.concatenate([[0], np.cumsum(block.data >= 128)])
    for i in np.flatnonzero(~found & (high[block.bounds[1:]] > high[block.bounds[:-1]])):
        found[i] = any(c.isalpha() for c in block.text(i).decode("utf-8", "ignore"))
    return found


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each hashed n-gram occurs, and the number of texts."""
    def work(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(WIDTH + 1, np.int64), 0
        for block in blocks:
            seen[:WIDTH] += (_counts(block) > 0).sum(axis=0)
            n += block.n
        seen[WIDTH] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(WIDTH + 1)), pa.array(seen)], ["place", "n"])

    found = np.zeros(WIDTH + 1, np.int64)
    for place, n in map_blocks(docs, work, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        found[place] = n
    return found[:WIDTH], int(found[WIDTH])


def _clustered(vectors: np.ndarray, k: int, rounds: int) -> np.ndarray:
    """Centres of spherical k-means; the start is spread out by distance."""
    centres = vectors.mean(axis=0, keepdims=True)
    while len(centres) < min(k, len(vectors)):
        far = np.argmin((vectors @ centres.T).max(axis=1))
        centres = np.vstack([centres, vectors[far:far + 1]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.vstack([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else centres[i]
                             for i in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def _sizes(counts: np.ndarray) -> np.ndarray:
    """Number of different n-grams of each text, as a logarithm to base 2."""
    return np.log2(np.maximum((counts > 0).sum(axis=1), 1))


def _own_cosines(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of each text to the nearest centre of its language, the text itself left out of its centre."""
    cosine = vectors @ centres.T
    nearest, every = cosine.argmax(axis=1), np.arange(len(vectors))
    sums = np.vstack([vectors[nearest == i].sum(axis=0) for i in range(len(centres))])
    along = (vectors * sums[nearest]).sum(axis=1)
    own = (vectors ** 2).sum(axis=1)
    rest = np.sqrt(np.maximum((sums ** 2).sum(axis=1)[nearest] - 2 * along + own, 0))
    cosine[every, nearest] = np.where(rest > 1e-3, (along - own) / np.maximum(rest, 1e-3), 0)
    return cosine.max(axis=1)


def _limits(cosine: np.ndarray, size: np.ndarray, leeway: float, group: int = 20) -> np.ndarray:
    """The least cosine at each step: ``leeway`` times what 95 % of the training texts of that size reach.

    The texts are taken in groups of about ``group`` by size. No size asks for
    more than a larger one, and texts smaller than the first group for less and
    less, since a few words can be unusual in any language.
    """
    groups = np.array_split(np.argsort(size, kind="stable"), max(1, len(size) // group))
    middle = np.array([np.median(size[g]) for g in groups])
    lowest = np.array([np.quantile(cosine[g], 0.05) for g in groups]).clip(0)
    lowest = np.minimum.accumulate(lowest[::-1])[::-1]
    steps = np.arange(STEPS) / 2
    return leeway * np.interp(steps, middle, lowest) * np.minimum(1, 2 ** (steps - middle[0]))


def fit_languages(training: DataFrame, text: str = "text", lang: str = "lang",
                  per_language: int = 800, centroids: int = 4, rounds: int = 8,
                  leeway: float = 0.5) -> LanguageModel:
    """Learn centres from rows with a text and a language.

    Document frequencies cover every training row. The centres are fitted on
    about ``per_language`` different texts of each language; each language is clustered in
    a Spark task of its own. The same rows give the limits under which a text is
    in none of the languages: ``leeway`` times the cosine that 95 % of the texts of
    the language with about as many different n-grams reach. Without training
    rows the model knows no language.
    """
    training = training.select(F.col(text).alias("text"), F.col(lang).alias("lang"),
                               F.xxhash64(text).alias("_key")).where("text is not null and lang is not null")
    frequency, n = document_frequencies(training)
    if not n:
        return LanguageModel([], np.zeros(0, int), np.zeros((0, WIDTH), np.float32),
                             np.zeros((0, STEPS)), np.ones(WIDTH))
    # The root keeps one mistyped word from outweighing a short text.
    idf = np.sqrt(np.log((1 + n) / (1 + frequency)) + 0.1)

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        batch = pa.RecordBatch.from_pandas(rows[["text"]], preserve_index=False)
        vectors, sizes = [], []
        for block in text_blocks([batch]):
            counts = _counts(block)
            vectors.append(_vectors(counts, idf))
            sizes.append(_sizes(counts))
        vectors = np.vstack(vectors)
        centres = _clustered(vectors, centroids, rounds)
        limits = _limits(_own_cosines(vectors, centres), np.concatenate(sizes), leeway)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "centre": [c.tolist() for c in centres],
                             "limits": [limits.tolist()] * len(centres)})

    # Copies of a text count once, so a language of few, much copied texts is learned as well.
    texts = settle(training.select("lang", "_key").distinct())
    chosen = labelled_sample(texts, "lang", per_language, "_key")
    sample = training.join(F.broadcast(chosen), ["lang", "_key"]).dropDuplicates(["lang", "_key"])
    rows = (sample.groupBy("lang").applyInPandas(cluster, "lang string, centre array<float>, limits array<double>")
            .orderBy("lang").collect())
    names = sorted({r.lang for r in rows})
    return LanguageModel(names, np.array([names.index(r.lang) for r in rows]),
                         np.array([r.centre for r in rows], np.float32), np.array([r.limits for r in rows]), idf)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text",
                       with_text: bool = True) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row of ``docs``.

    ``score`` is the cosine to the nearest centre. A text without any letter,
    an empty one and a null one get the language ``und`` and score 0. A row is
    rejected if it is ``und`` or its cosine is under the limit that the model
    has for its nearest centre; the nearest language is still named. On equal cosines the language first in
    alphabetical order wins. A model that knows no language calls every text
    ``und`` and rejects only those without a letter. Columns of ``docs`` named like the three new ones
    are replaced. ``with_text=False`` leaves the texts out of the result.
    """
    added = ["lang_pred", "score", "rejected"]
    docs = docs.drop(*added)
    kept = [c for c in docs.columns if with_text or c != text]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*kept).schema.jsonValue()
    schema["fields"] += [{"name": n, "type": t, "nullable": True, "metadata": {}}
                         for n, t in zip(added, ("string", "double", "boolean"), strict=True)]

    def work(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        names = np.array(learned.languages, dtype=object)
        for block in blocks:
            counts, limits = _counts(block), learned.limits
            cosine = _vectors(counts, learned.idf) @ learned.centres.T
            known = lettered = has_letter(block)
            if not learned.languages:
                cosine, known = np.zeros((block.n, 1), np.float32), np.zeros(block.n, dtype=bool)
                limits = np.zeros((1, STEPS))
            nearest = cosine.argmax(axis=1)
            score = np.where(known, cosine[np.arange(block.n), nearest].clip(0, 1), 0).astype(float)
            pred = np.full(block.n, UNDETERMINED, dtype=object)
            pred[known] = names[learned.centre_language[nearest[known]]]
            yield pa.RecordBatch.from_arrays(
                [*[block.rows.column(c) for c in kept], pa.array(pred, pa.string()), pa.array(score),
                 pa.array(~lettered | (known & (score < limits[nearest, (2 * _sizes(counts)).astype(int)])))],
                [*kept, *added])

    return map_blocks(docs, work, StructType.fromJson(schema), text)
