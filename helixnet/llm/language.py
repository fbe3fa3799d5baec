"""Language mixtures: which languages a text is written in, and in what proportions.

Every language has a profile of letter trigrams. A word's likelihood under a language is the
product of its trigrams' probabilities there. Expectation-maximisation over the words of one
text estimates how much of it each language wrote. The language set is the one with the best
penalised likelihood, so that a few odd words don't add a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.llm.text import batches_by_size, bounded_sample, map_texts

UNDETERMINED = "und"
BUCKETS = 1 << 16
STEPS = 12
PIECE_BYTES = 1 << 20

# Bytes that belong to words: ASCII letters, and all bytes of other characters.
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def word_trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams centred on every byte of a word, and the index where each word begins."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    inside = _WORD_BYTE[raw]
    clean = np.where(inside, raw, 32).astype(np.uint32)
    centre = np.flatnonzero(inside)
    codes = (clean[centre - 1] << 16) | (clean[centre] << 8) | clean[centre + 1]
    starts = np.flatnonzero(~inside[centre - 1])
    return (codes * np.uint32(2654435761)) >> np.uint32(16), starts


def pieces(text: str | None) -> Iterator[bytes]:
    """The lower-cased text in parts of about ``PIECE_BYTES``, cut between words where it has any."""
    data = (text or "").lower().encode("utf-8", "replace")
    while len(data) > PIECE_BYTES:
        cut = data.rfind(b" ", 0, PIECE_BYTES)
        cut = PIECE_BYTES if cut <= 0 else cut
        yield data[:cut]
        data = data[cut:]
    yield data


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   per_language: int = 4000) -> dict[str, np.ndarray]:
    """Log-probabilities of the trigram buckets for every language named in ``lang``.

    Learns from about ``per_language`` rows of each language; rows without text or language
    are left out. A profile takes 256 KB, whatever the size of the table.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()) \
        .select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    sample = bounded_sample(rows, "lang", "key", per_language).select("lang", "text").repartition(8)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, body in zip(frame["lang"], frame["text"]):
                total = totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                for part in pieces(body):
                    total += np.bincount(word_trigrams(part)[0], minlength=BUCKETS)
        if totals:
            yield pd.DataFrame({"lang": list(totals), "counts": [c.tobytes() for c in totals.values()]})

    sums: dict[str, np.ndarray] = {}
    for name, counts in sample.mapInPandas(count, "lang string, counts binary").collect():
        sums[name] = sums.get(name, 0) + np.frombuffer(bytes(counts), np.int64)
    return {name: np.log((c + 0.1) / (c.sum() + 0.1 * BUCKETS)).astype(np.float32) for name, c in sorted(sums.items())}


def _expectation_maximisation(likelihood: np.ndarray, owner: np.ndarray, starts: np.ndarray, counts: np.ndarray,
                              allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the allowed languages in each text, and the log-likelihood they reach.

    ``likelihood`` has a row per word, ``owner`` its text, ``starts`` and ``counts`` each text's words.
    """
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        weight = likelihood * share[owner]
        total = weight.sum(axis=1)
        weight /= np.maximum(total, 1e-30)[:, None]
        share = np.add.reduceat(weight, starts, axis=0) / counts[:, None]
    total = np.einsum("ij,ij->i", likelihood, share[owner])
    return share, np.add.reduceat(np.log(np.maximum(total, 1e-30)), starts)


def mixture(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Language proportions of each text from its words' log-likelihoods.

    ``scores`` has a row per word and a column per language, ``counts`` (all above 0) the
    words of each text. Sets grow by the languages in order of their proportion in the full
    mixture; each further language must raise the log-likelihood by ``penalty`` x log(words + 1).
    """
    starts = np.cumsum(counts) - counts
    texts, languages = len(counts), scores.shape[1]
    best = scores.max(axis=1)
    likelihood = np.exp(scores - best[:, None])
    owner = np.repeat(np.arange(texts), counts)
    single = np.add.reduceat(np.maximum(scores - best[:, None], np.log(1e-30)), starts, axis=0)
    result = np.zeros((texts, languages))
    result[np.arange(texts), single.argmax(axis=1)] = 1
    if languages == 1:
        return result
    cost = penalty * np.log(counts + 1.0)
    value = single.max(axis=1)
    share, reached = _expectation_maximisation(likelihood, owner, starts, counts, np.ones((texts, languages)))
    # No smaller set explains a text better than all languages together.
    mixed = np.flatnonzero(reached - cost > value)
    if not len(mixed):
        return result
    picked = np.isin(owner, mixed)
    counts, value, cost, reached = counts[mixed], value[mixed], cost[mixed], reached[mixed]
    starts = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(mixed)), counts)
    order = np.argsort(-share[mixed], axis=1, kind="stable")
    for size in range(2, languages + 1):
        if size < languages:
            allowed = np.zeros((len(mixed), languages))
            np.put_along_axis(allowed, order[:, :size], 1, axis=1)
            proportions, gained = _expectation_maximisation(likelihood[picked], owner, starts, counts, allowed)
        else:
            proportions, gained = share[mixed], reached
        gained = gained - (size - 1) * cost
        better = gained > value
        result[mixed[better]] = proportions[better]
        value = np.maximum(value, gained)
    return result


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text",
                      keep: tuple[str, ...] = ("doc_id",), penalty: float = 3.0) -> DataFrame:
    """``keep`` columns of every row plus its main language, that language's share and the whole mixture.

    Adds ``lang_pred``, ``score`` (0 to 1) and ``lang_mix`` (language -> proportion), replacing
    columns of these names. A text that is null or has no letter gets ``und``, score 0 and an
    empty mixture; so does every text if no profile was learned. Row order and ids play no part,
    so repeated rows get equal results.
    """
    names = list(profiles)
    table = np.stack([profiles[n] for n in names], axis=1) if names else np.zeros((BUCKETS, 0), np.float32)

    def predict(texts: list[str | None]) -> list[pa.Array]:
        predicted, scores, mixtures = [UNDETERMINED] * len(texts), np.zeros(len(texts)), [{} for _ in texts]
        lettered = [i for i, t in enumerate(texts) if names and any(map(str.isalpha, t or ""))]
        for start, end in batches_by_size([texts[i] for i in lettered], PIECE_BYTES):
            part = lettered[start:end]
            for i, shares in zip(part, _shares([texts[i] for i in part], table, penalty)):
                top = shares.argmax()
                predicted[i], scores[i] = names[top], min(shares[top], 1.0)
                mixtures[i] = {names[k]: shares[k] for k in np.flatnonzero(shares)}
        return [pa.array(predicted), pa.array(scores), pa.array([list(m.items()) for m in mixtures], pa.map_(pa.string(), pa.float64()))]

    return map_texts(docs, text, keep, "lang_pred string, score double, lang_mix map<string,double>", predict)


def _shares(texts: list[str], table: np.ndarray, penalty: float) -> np.ndarray:
    """Language proportions of texts that all hold a letter."""
    scores, counts = [], np.zeros(len(texts), np.int64)
    for i, body in enumerate(texts):
        for part in pieces(body):
            codes, starts = word_trigrams(part)
            if len(starts):
                scores.append(np.add.reduceat(table[codes], starts, axis=0))
                counts[i] += len(starts)
    return mixture(np.concatenate(scores).astype(np.float64), counts, penalty)
