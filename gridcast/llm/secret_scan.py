"""Secrets in texts: known forms and random-looking strings, with SQL functions only.

Known forms are found by pattern. Other keys show by their randomness: a window slides over each
candidate string and its Shannon entropy is kept up to date from the counts of the characters that
enter and leave. A string is reported when some window reaches the threshold of its character class
and no allow-list pattern explains it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = (r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
# The least lengths above equal dropping short matches: inside a failing one no other can begin and hold.
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Character classes, the narrowest that fits first, with the entropy in bits that a window must reach.
CLASSES = (("[0-9]+", 9.0), ("[0-9a-fA-F-]+", 3.0), ("[A-Z0-9]+", 3.6), ("[A-Za-z0-9+/_=-]+", 3.8))
# Not secret: UUIDs and strings of letters only.
ALLOWED = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|^[A-Za-z_=/+-]*$"


def _in_order(characters: str, least: int) -> str:
    """A pattern for the first characters of an alphabet, ``least`` of them or more."""
    return characters[:least] + reduce(lambda rest, c: f"(?:{c}{rest})?", reversed(characters[least:]), "")


# Nor are placeholders and alphabets in order, where they make up most of a part between slashes. A random
# key that only happens to hold such letters stays a secret, and so does one below a folder named so.
LISTED = "(?i)" + "|".join(["example", "placeholder", "changeme", "dummy", "x{6,}", _in_order("0123456789", 6),
                            _in_order("abcdefghijklmnopqrstuvwxyz", 6)])
# A path is not secret if it has only words and short numbers up to its end, so nothing of this. Of other
# paths, the words that lead to the first other part are left out.
NOT_WORDS = r"[0-9]{5}|[0-9][A-Za-z]|[a-z][A-Z]|[A-Z]{2}[a-z]|[+=]"
FOLDERS = r"^/?(?:[A-Z]?[a-z_-]{2,}/)++"
KINDS = ("assign", "access", "hex", "random")

SPANS = "array<struct<start:int,kind:int,end:int>>"


def matches(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of the pattern's matches in code points, end exclusive; ``keep`` tests the matched string.

    The text between the matches and the matches themselves alternate, so their lengths add up to
    the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda gap, hit: F.struct(F.char_length(gap).alias("gap"), F.char_length(hit).alias("size"),
                                                 (keep(hit) if keep else F.lit(True)).alias("keep")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + pair["size"]).alias("end"))
        return F.struct((begin + pair["size"]).alias("at"),
                        F.when(pair["keep"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add)["spans"]).otherwise(F.array().cast(SPANS))


def entropy_peak(word: Column) -> Column:
    """The highest Shannon entropy, in bits, of the windows of WINDOW characters in a string.

    With c the count of each character in the window, the entropy is
    log2(WINDOW) - sum(c * log2(c)) / WINDOW; a step changes two counts and two terms of that sum.
    """
    terms = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    letters = F.array_distinct(F.split(word, ""))
    place = F.transform(F.split(word, ""), lambda c: F.array_position(letters, c).cast("int"))
    zero = F.struct(F.transform(letters, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"),
                    F.lit(1e9).alias("least"))

    def change(state: Column, at: Column, by: int) -> Column:
        old = F.get(state["counts"], at - 1)
        counts = F.transform(state["counts"], lambda c, i: F.when(i == at - 1, c + by).otherwise(c))
        return F.struct(counts.alias("counts"), (state["sum"] + F.get(terms, old + by) - F.get(terms, old)).alias("sum"),
                        state["least"].alias("least"))

    def slide(state: Column, step: Column) -> Column:
        entered = change(state, step["enters"], 1)
        moved = F.when(step["leaves"].isNull(), entered).otherwise(
            F.get(F.transform(F.array(entered), lambda s: change(s, step["leaves"], -1)), F.lit(0)))
        full = step["index"] >= WINDOW - 1
        return F.get(F.transform(F.array(moved), lambda s: F.struct(
            s["counts"].alias("counts"), s["sum"].alias("sum"),
            F.when(full, F.least(s["least"], s["sum"])).otherwise(s["least"]).alias("least"))), F.lit(0))

    steps = F.get(F.transform(F.array(place), lambda p: F.transform(p, lambda at, i: F.struct(
        at.alias("enters"), F.get(p, i - WINDOW).alias("leaves"), i.alias("index")))), F.lit(0))
    return math.log2(WINDOW) - F.aggregate(steps, zero, slide)["least"] / WINDOW


def looks_random(word: Column) -> Column:
    """Whether a window of the string reaches its class's entropy and the allow-list has no say."""
    def reaches(part: Column) -> Column:
        threshold = reduce(lambda rest, c: F.when(part.rlike(f"^{c[0]}$"), c[1]).otherwise(rest), reversed(CLASSES), F.lit(9.0))
        return entropy_peak(part) >= threshold

    def unexplained(part: Column) -> Column:
        return 2 * F.char_length(F.regexp_replace(part, LISTED, "")) > F.char_length(part)

    words = word.rlike(FOLDERS) & ~word.rlike(NOT_WORDS)
    rest = F.when(word.rlike(LISTED), F.array_join(F.filter(F.split(word, "/"), unexplained), "/")).otherwise(word)
    return F.when(word.rlike(ALLOWED) | ~word.rlike("[0-9]") | words, F.lit(False)).otherwise(
        F.exists(F.array(F.regexp_replace(rest, FOLDERS, "")), reaches))


def find_secrets(df: DataFrame, text: str = "text", output: str = "secrets") -> DataFrame:
    """Add the array of secrets of each text: structs of start, kind (its place in KINDS) and end.

    Positions count code points from 0, end exclusive; the array is sorted by start, then kind. Kinds
    assign, access and hex are the known forms, each found from left to right without overlaps; random
    strings that overlap none of them are added. Null, empty and clean texts get an empty array. All
    rows and all other columns stay; ``output`` replaces a column of that name.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(
        matches(value, ASSIGN, 0, lambda hit: F.char_length(F.regexp_extract(hit, ASSIGN, 1)) >= 6),
        matches(value, ACCESS, 1), matches(value, HEX, 2))
    rows = df.withColumn(output, F.struct(known.alias("known"), matches(value, CANDIDATE, 3, looks_random).alias("random")))
    spans = F.col(output)
    apart = F.filter(spans["random"], lambda r: ~F.exists(
        spans["known"], lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return rows.withColumn(output, F.array_sort(F.concat(spans["known"], apart)))


def as_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of each known form, a digest of their spans, and all spans, for each row of ``df``.

    Columns: ``key``, n_assign, n_access, n_hex, base_sha256 (lowercase hex) and spans. Null and empty texts
    have no secrets: counts of 0 and no spans. Repeated rows and rows without a key each give a row, an
    empty table gives none, and other columns are not read.
    """
    known = F.filter("found", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")

    return find_secrets(df.select(key, F.col(text).alias("text")), "text", "found").select(
        key, *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
        F.sha2(as_text(known), 256).alias("base_sha256"), as_text(F.col("found")).alias("spans"))


def redact(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """Replace every secret by ``mark``; texts without one, null ones included, stay as they are.

    Where secrets overlap, the stretch they cover together is replaced once.
    """
    found = find_secrets(df, text, "__secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(F.col(text), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.when(span["end"] <= state["at"], state).otherwise(F.struct(
            span["end"].alias("at"),
            F.concat(state["done"], before, F.when(span["start"] >= state["at"], F.lit(mark)).otherwise(F.lit(""))).alias("done")))

    joined = F.aggregate("__secrets", start, cut, lambda s: F.concat(s["done"], F.substring(
        F.col(text), s["at"] + 1, F.char_length(F.col(text)))))
    return found.withColumn(text, F.when(F.size("__secrets") > 0, joined).otherwise(F.col(text))).drop("__secrets")
