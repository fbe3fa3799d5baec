"""Personal data in texts: addresses and numbers of known forms, and other mentions of the same ones.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A document often
repeats them in forms that no pattern catches, such as a phone number without its country code.
A skip-chain conditional random field finds these. Its tokens are the words with a digit or an @.
Neighbouring tokens form the chain, and distant tokens with equal digits or an equal name before
the @ share a potential too, so loopy message passing carries the label of a certain mention to
the uncertain ones. Other words can't be personal data here: they are fixed, and cut the chain.

Which labels the form of a token and its neighbour suggest is learned from the corpus, by
counting over the tokens of all texts.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixnet.llm.text import map_texts

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # The last label is "none of these".
NONE = len(KINDS)

LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive, and only from the start of a run of digits: no text makes them slow.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

FORMS = 1 << 12
# Log-odds that tokens with the same key have the same label.
SKIP = 4.0
# Log-odds that a token outside all patterns is personal data can't be higher without such a token.
ALONE = -1.0
STEPS = 20
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of a pattern, in characters, end exclusive; kinds may overlap."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in IP.finditer(text):
        if all(len(n := part.lstrip("0")) <= 3 and int(n or 0) <= 255 for part in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas, by start and then kind."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


_SHAPE = str.maketrans({**dict.fromkeys(string.digits, "0"), **dict.fromkeys(string.ascii_letters, "a")})


@dataclass
class Tokens:
    """The tokens of one text: where they lie, their forms and keys, and the labels that patterns give them."""

    spans: list[tuple[int, int]]
    labels: np.ndarray
    forms: np.ndarray
    keys: list[str | None]
    # Pairs of neighbours with only white space between them.
    chain: np.ndarray


def read_tokens(text: str, known: list[tuple[int, int, int]]) -> Tokens:
    """The tokens of ``text``; those that touch a known span have its label."""
    spans, labels, forms, keys, chain = [], [], [], [], []
    at = reach = 0
    label = NONE
    for match in TOKEN.finditer(text):
        start, end = match.span()
        # The known spans are sorted by start. Of those that began before this token's end, the last to end counts.
        while at < len(known) and known[at][0] < end:
            if known[at][2] > reach:
                reach, label = known[at][2], known[at][1]
            at += 1
        word = match[0]
        if spans and text[spans[-1][1]:start].isspace():
            chain.append(len(spans) - 1)
        spans.append((start, end))
        labels.append(label if reach > start else NONE)
        forms.append(zlib.crc32(re.sub("a+", "a", word[:64].translate(_SHAPE)).encode("utf-8", "replace")) % FORMS)
        digits = "".join(filter(str.isdecimal, word))
        name = word.partition("@")[0].lstrip("(<[\"'").lower() if "@" in word else ""
        keys.append(name if len(name) > 3 else digits[-7:] if len(digits) >= 7 else None)
    return Tokens(spans, np.array(labels, int), np.array(forms, int), keys, np.array(chain, int))


@dataclass
class Potentials:
    """Learned log-potentials, of a fixed size: labels per form of token, and pairs of labels of neighbours."""

    forms: np.ndarray
    chain: np.ndarray


def learn_potentials(docs: DataFrame, text: str = "text") -> Potentials:
    """Count how often tokens of each form, and neighbouring tokens, have each label in all texts."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forms, chain = np.zeros(FORMS * LABELS, np.int64), np.zeros(LABELS * LABELS, np.int64)
        for frame in frames:
            for body in frame["text"]:
                tokens = read_tokens(body, known_forms(body))
                np.add.at(forms, tokens.forms * LABELS + tokens.labels, 1)
                np.add.at(chain, tokens.labels[tokens.chain] * LABELS + tokens.labels[tokens.chain + 1], 1)
        total = np.concatenate([forms, chain])
        used = np.flatnonzero(total)
        yield pd.DataFrame({"at": used, "n": total[used]})

    counts = np.zeros((FORMS + LABELS) * LABELS)
    texts = docs.filter(F.col(text).isNotNull()).select(F.col(text).cast("string").alias("text"))
    for at, n in texts.mapInPandas(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        counts[at] = n
    forms, chain = np.split(counts.reshape(-1, LABELS) + 0.1, [FORMS])
    return potentials(forms, chain)


def potentials(forms: np.ndarray, chain: np.ndarray) -> Potentials:
    """Potentials from positive counts: labels given a form, and pairs against labels that meet by chance."""
    share = forms.sum(axis=0) / forms.sum()
    return Potentials(np.log(forms / forms.sum(axis=1, keepdims=True)), np.log(chain / chain.sum() / np.outer(share, share)))


def _skips(tokens: Tokens) -> list[tuple[int, int]]:
    """Pairs of tokens with equal keys: each with the one before it, and with the first that a pattern labelled."""
    last: dict[str, int] = {}
    known: dict[str, int] = {}
    for i, key in enumerate(tokens.keys):
        if key and tokens.labels[i] != NONE:
            known.setdefault(key, i)
    pairs = []
    for i, key in enumerate(tokens.keys):
        if key:
            pairs += {(other, i) for other in (last.get(key), known.get(key)) if other is not None and other != i}
            last[key] = i
    return pairs


def infer_labels(tokens: Tokens, learned: Potentials, skip: float = SKIP, steps: int = STEPS) -> np.ndarray:
    """The most probable label of every token, by loopy belief propagation.

    Tokens within a known span keep its label. A pattern's match is whole, so it has no chain to its neighbours.
    """
    fixed = tokens.labels != NONE
    skips = _skips(tokens)
    if not fixed.any() or not any(fixed[a] != fixed[b] for a, b in skips):
        return tokens.labels  # Nothing can raise a token above ``ALONE``.
    own = learned.forms[tokens.forms].copy()
    own[:, :NONE] = np.minimum(own[:, :NONE], own[:, NONE:] + ALONE)
    own[fixed] = -50.0
    own[fixed, tokens.labels[fixed]] = 0.0
    links = tokens.chain[~fixed[tokens.chain] & ~fixed[tokens.chain + 1]]
    left = np.concatenate([links, [a for a, _ in skips]]).astype(int)
    right = np.concatenate([links + 1, [b for _, b in skips]]).astype(int)
    pair = np.concatenate([np.broadcast_to(learned.chain, (len(links), LABELS, LABELS)),
                           np.broadcast_to(skip * np.eye(LABELS), (len(skips), LABELS, LABELS))])
    source, target = np.concatenate([left, right]), np.concatenate([right, left])
    pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(left))
    messages = np.zeros((len(source), LABELS))
    for _ in range(steps):
        belief = own.copy()
        np.add.at(belief, target, messages)
        new = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + pair, axis=1)
        new -= np.logaddexp.reduce(new, axis=1)[:, None]
        change = np.abs(new - messages).max()
        messages = (messages + new) / 2
        if change < 1e-3:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def other_mentions(text: str, known: list[tuple[int, int, int]], learned: Potentials) -> list[tuple[int, int, int]]:
    """Spans of tokens outside all patterns that the field labels; neighbours with one label are one span."""
    tokens = read_tokens(text, known) if known else None
    if not tokens or (tokens.labels != NONE).all():
        return []
    labels = infer_labels(tokens, learned)
    joined = set(tokens.chain.tolist())
    found, previous = [], None
    for i in np.flatnonzero((labels != NONE) & (tokens.labels == NONE)).tolist():
        start, end = tokens.spans[i]
        word = text[start:end]
        start, end = end - len(word.lstrip("<[{\"',;:")), start + len(word.rstrip(">]}\"',;:.!?"))
        if found and previous == i - 1 and i - 1 in joined and found[-1][1] == labels[i]:
            found[-1] = (found[-1][0], found[-1][1], end)
        else:
            found.append((start, int(labels[i]), end))
        previous = i
    return found


def find_personal_data(docs: DataFrame, text: str = "text", key: str = "doc_id", learned: Potentials | None = None) -> DataFrame:
    """One row per row of ``docs``: its key, the number of known forms found, and all spans.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the matches of the patterns, and
    ``base_sha256`` is a digest of their spans. ``spans`` lists these and the other mentions that
    the random field found, as ``kind:start:end`` in characters. Its potentials are ``learned`` from
    ``docs`` if not given. A null or empty text has no spans, and an empty table gives no rows. Each
    row is judged alone, so repeated rows get equal results.
    """
    learned = learned or learn_potentials(docs, text)

    def find(texts: list[str | None]) -> list[pa.Array]:
        known = [known_forms(t or "") for t in texts]
        counts = [pa.array([sum(k == kind for _, k, _ in spans) for spans in known], pa.int64()) for kind in range(len(KINDS))]
        everything = [written(spans + other_mentions(t or "", spans, learned)) for t, spans in zip(texts, known)]
        return [*counts, pa.array(list(map(written, known)), pa.string()), pa.array(everything, pa.string())]

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    added = ", ".join(f"n_{kind} long" for kind in KINDS) + ", base string, spans string"
    return map_texts(rows, "_text", ("_key",), added, find).select(
        F.col("_key").alias(key), *[f"n_{kind}" for kind in KINDS], F.sha2(F.encode("base", "UTF-8"), 256).alias("base_sha256"), "spans")
