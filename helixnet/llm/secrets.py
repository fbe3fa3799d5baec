"""Secrets in texts: known token forms, and strings too random to be words.

Known forms are found by patterns. Every other long run of token characters is a candidate:
a window slides over it, keeping the count of each character up to date as one enters and one
leaves, and the Shannon entropy of those counts tells random strings from words. Runs of
hexadecimal digits and of wider character sets have their own thresholds. Parts of a candidate
that are known to be harmless are passed over; the rest of it is still judged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}"
ASSIGNED_LENGTH = 6

# Runs that may hold a random string. Each window's entropy, in bits, must reach the threshold of
# its character class: 20 random hexadecimal digits have about 3.3, 20 random letters and digits about 4.1.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
PIECE = 1000
HEX_BITS = 3.0
MIXED_BITS = 3.8

# Segments that stand in for a value. They say nothing about the other segments of a run.
PLACEHOLDER = r"(?<![A-Za-z0-9+])[A-Za-z0-9+]*?(?i:example|placeholder|changeme|x{8}|0123456789)[A-Za-z0-9+]*"
# The form of the 40-character sample keys in documentation, whose random part has several segments.
SAMPLE_KEY = r"^[A-Za-z0-9+/]{30}EXAMPLEKEY$"
UUID = r"^[/_=-]*[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}[/_=-]*$"
# Paths and hyphenated words: segments of letters or of digits. The letters are words if in one case or
# capitalised; of joined words (camelCase), a quarter are capitals at most, and of random letters half.
# Possessive, so that a path of any length can be matched.
LETTERS_OR_DIGITS = r"^[A-Za-z]*+(?:[/_=-]++(?:[A-Za-z]++|[0-9]++))*+[/_=-]*+$"
WORD = r"(?<![A-Za-z])([A-Z]?[a-z]++|[A-Z]++)(?![A-Za-z])"


KINDS = ("assign", "access", "hex", "entropy")
_SPANS = "array<struct<start:int,rank:int,end:int,found:string>>"


def _place(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """Where the matches ``found`` of ``pattern`` lie: (start, rank of the kind, end, found), in characters, end exclusive.

    The text between matches and the matches themselves follow each other, so their lengths
    give the positions.
    """
    def step(state: Column, match: Column) -> Column:
        begin = state["at"] + match["gap"]
        end = begin + F.length(match["found"])
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), match["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    matches = F.zip_with(between, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("found")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(matches, start, step, lambda state: state["spans"])) \
        .otherwise(F.array().cast(_SPANS))


def peak_entropy(value: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits, of any ``window`` adjacent characters (of all, if fewer).

    With counts n of the characters in a window of w, entropy is log2(w) - sum(n log2 n) / w. As the
    window slides, one character leaves and one enters, and the sum changes by what their own counts
    among the characters that stay call for.
    """
    terms = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    # What one more character adds to the sum if n of its kind are there.
    added = F.array(*[F.lit(after - before) for before, after in zip(terms, terms[1:])])

    def peak(chars: Column) -> Column:
        width = F.least(F.size(chars), F.lit(window))

        def addition(at: Column, stay: Column) -> Column:
            return F.element_at(added, F.size(F.filter(stay, lambda c: c == F.element_at(chars, at))) + 1)

        def change(i: Column) -> Column:
            stay = F.slice(chars, F.greatest(i - width + 1, F.lit(1)), F.least(i - 1, width - 1))
            return addition(i, stay) - F.when(i > width, addition(i - width, stay)).otherwise(0.0)

        def step(state: Column, changed: Column) -> Column:
            total, size = state["total"] + changed, state["size"] + 1
            least = F.when(size >= width, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(total.alias("total"), size.alias("size"), least.alias("least"))

        start = F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("size"), F.lit(float("inf")).alias("least"))
        return F.aggregate(F.transform(F.sequence(F.lit(1), F.size(chars)), change), start, step,
                           lambda state: F.log2(width) - state["least"] / width)

    # Bound to a variable, so that the text is split once and not at every step.
    return F.when(F.length(value) > 0, F.element_at(F.transform(F.array(F.split(value, "")), peak), 1)).otherwise(0.0)


def is_harmless(value: Column) -> Column:
    """Whether a string is a UUID, or consists of words and numbers."""
    joined = F.regexp_replace(value, WORD, "")
    capitals, letters = (F.length(F.regexp_replace(joined, other, "")) for other in ("[^A-Z]", "[^A-Za-z]"))
    return value.rlike(UUID) | (value.rlike(LETTERS_OR_DIGITS) & (capitals * 4 <= letters))


def is_random(value: Column) -> Column:
    """Whether a part of a candidate reaches the entropy threshold of its character class and is not harmless.

    The parts are what lies between placeholders, and every segment of that by itself.
    """
    def random_part(part: Column) -> Column:
        bits = F.when(part.rlike("^([0-9a-f]+|[0-9A-F]+)$"), HEX_BITS).otherwise(MIXED_BITS)
        # Pieces that overlap by a window; the first random one settles it.
        last = F.greatest(F.length(part) - WINDOW, F.lit(0)) / PIECE
        pieces = F.transform(F.sequence(F.lit(0), last.cast("int")), lambda i: F.substring(part, i * PIECE + 1, F.lit(PIECE + WINDOW - 1)))
        return (F.length(part) >= WINDOW) & ~is_harmless(part) & F.exists(pieces, lambda piece: peak_entropy(piece) >= bits)

    rest = F.regexp_replace(value, PLACEHOLDER, " ")
    return ~value.rlike(SAMPLE_KEY) & F.exists(F.array_distinct(F.concat(F.split(rest, " "), F.split(rest, "[ /_=-]+"))), random_part)


def _written(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas, by start and then kind."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key, the number of known forms found, and all spans.

    ``n_assign``, ``n_access`` and ``n_hex`` count assigned passwords and tokens, access keys and
    long hexadecimal runs; ``base_sha256`` is a digest of their spans. ``spans`` lists these and the
    random strings (``entropy``) that overlap none of them, as ``kind:start:end`` in characters. A
    null or empty text has no spans. Each row is judged alone, so repeated rows get equal results.
    """
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, CANDIDATE)))
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    rows = rows.select("*", *[F.regexp_extract_all("_text", F.lit(p), F.lit(0)).alias(f"_{k}") for k, p in patterns.items()])
    rows = rows.select("_key", *[_place(F.col("_text"), F.col(f"_{k}"), p, k).alias(k) for k, p in patterns.items()])
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= ASSIGNED_LENGTH)
    rows = rows.withColumn("assign", long_enough).withColumn("base", F.concat("assign", "access", "hex"))
    fresh = F.filter("entropy", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])) & is_random(s["found"]))
    return rows.select(
        F.col("_key").alias(key), *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.encode(_written(F.col("base")), "UTF-8"), 256).alias("base_sha256"),
        _written(F.concat("base", fresh)).alias("spans"))
