"""Document fingerprints by winnowing.

Every run of k characters is hashed, white space left out; in every window of w
neighbouring hashes the least is kept, the rightmost one on ties. Two texts that
share at least k + w - 1 characters in a row share a window, so they keep the same
hash there. The position of each kept hash stays with it, so a match can be located
and extended. Lists of words can be winnowed in the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from curalink.llm.common import ascii_lower, let

#: Short enough that even a text of two words keeps several hashes.
GRAM_CHARS = 5
WINDOW_GRAMS = 4

WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Spark arrays hold fewer than 2**31 values; the low 31 bits rank positions.
POSITIONS = (1 << 31) - 1


def gram_hashes(words: Column, k: int) -> Column:
    """One 64-bit hash per run of k words; a shorter list is hashed as one run."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def rolled(h: Column) -> Column:
        runs = F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - F.lit(k - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + F.lit(j)) for j in range(1, k)]),
        )
        return F.when((F.size(h) < k) & (F.size(h) > 0), F.array(F.xxhash64(h))).otherwise(runs)

    return let(hashes, rolled)


def keep_least(grams: Column, hashed: Callable[[Column], Column], w: int) -> Column:
    """The least hashes of all windows of w grams as array<struct<hash, pos>> in
    order of position; fewer than w grams form one window."""
    last = F.lit(POSITIONS).cast("long")
    # Upper hash bits decide; below them, later positions rank lower.
    ranked = F.transform(grams, lambda g, i: F.shiftleft(F.shiftright(hashed(g), 31), 31).bitwiseOR(last - i))

    def least(r: Column) -> Column:
        def lowest(x: Column, i: Column) -> Column:
            # Naming the few values of a narrow window is faster than slicing them out.
            return F.least(x, *[F.get(r, i + F.lit(j)) for j in range(1, w)]) if w <= 4 else F.array_min(F.slice(r, i + 1, w))

        return F.transform(F.slice(r, 1, F.greatest(F.size(r) - F.lit(w - 1), F.least(F.size(r), F.lit(1)))), lowest)

    place = lambda r: (last - r.bitwiseAND(last)).cast("int")
    return F.transform(
        F.array_distinct(let(ranked, least) if w > 1 else ranked),
        lambda r: F.struct(hashed(F.get(grams, place(r))).alias("hash"), place(r).alias("pos")),
    )


def winnow(words: Column, k: int, w: int) -> Column:
    """The kept hashes of a list of words; pos is the index of the first word of the
    run. No words, no hashes; fewer than k + w - 1 words form one window."""
    return let(gram_hashes(words, k), lambda grams: keep_least(grams, lambda h: h, w))


def characters(text: Column) -> Column:
    """The characters of a text without white space and with A-Z lower-cased, four bytes
    each, so that any run of them can be cut out at once."""
    kept = ascii_lower(F.coalesce(text, F.lit("")))
    for space in WHITE_SPACE:
        kept = F.replace(kept, F.lit(space), F.lit(""))
    return F.encode(kept, "UTF-32")


def window_minima(values: Column, w: int) -> Column:
    """The least of every w neighbouring values, or of all if there are fewer. The spans
    compared double in each step."""
    def shifted(v: Column, by: int) -> Column:
        return F.zip_with(v, F.slice(v, by + 1, F.size(v)), lambda a, b: F.least(a, b))

    def grow(v: Column, span: int) -> Column:
        return v if span == w else let(v, lambda x: grow(shifted(x, min(span, w - span)), min(2 * span, w)))

    windows = F.greatest(F.size(values) - (w - 1), F.least(F.size(values), F.lit(1)))
    return F.slice(grow(values, 1), 1, windows)


def fingerprint(text: Column, k: int = GRAM_CHARS, w: int = WINDOW_GRAMS) -> Column:
    """The winnowed hashes of a whole text as array<struct<hash, pos>>; pos counts
    characters other than ASCII white space. Fewer than k characters are one run, fewer
    than w runs one window. Hashes are the upper 33 bits of 64. A null or blank text has
    an empty fingerprint."""
    low = F.lit(POSITIONS)
    def keep(data: Column) -> Column:
        last = F.greatest(F.octet_length(data) - (4 * k - 1), F.lit(1))
        starts = F.when(F.octet_length(data) > 0, F.sequence(F.lit(1), last, F.lit(4))).otherwise(F.array().cast("array<int>"))
        # The upper bits of a hash decide; below them, later runs rank lower.
        ranked = F.transform(starts, lambda start: F.xxhash64(F.substring(data, start, F.lit(4 * k))).bitwiseOR(low) - start)
        return F.transform(
            F.array_distinct(let(ranked, lambda r: window_minima(r, w))),
            lambda rank: F.struct(F.shiftright(rank, 31).alias("hash"), F.shiftright((low - rank.bitwiseAND(low)).cast("int"), 2).alias("pos")),
        )

    return let(characters(text), keep)


def fingerprint_text(prints: Column) -> Column:
    """A fingerprint as text: five bytes for each kept run, all in base64. From the top,
    they hold a set bit, the 33 bits of the hash and the distance from the run kept before
    it (for the first, from the start) in six bits. Windows of up to 64 runs fit."""
    def packed(p: Column, i: Column) -> Column:
        before = F.coalesce(F.get(prints, i - 1)["pos"], F.lit(0))
        # The hash is signed; the mask keeps its 33 bits.
        hashed = F.shiftleft(p["hash"].bitwiseAND(F.lit((1 << 33) - 1)), 6)
        return F.hex(hashed.bitwiseOR(F.lit(1 << 39)).bitwiseOR((p["pos"] - before).cast("long")))

    coded = F.base64(F.unhex(F.array_join(F.transform(prints, packed), "")))
    return F.replace(coded, F.lit("\r\n"), F.lit(""))  # Spark may break long lines


def likeness(left: Column, right: Column) -> Column:
    """The share of distinct hashes that two fingerprints have in common: twice
    the common ones over both counts. 1 for two empty fingerprints."""
    distinct = lambda prints: F.array_distinct(F.transform(prints, lambda p: p["hash"]))
    return let(
        F.struct(distinct(left).alias("a"), distinct(right).alias("b")),
        lambda s: F.when(F.size(s["a"]) + F.size(s["b"]) == 0, F.lit(1.0)).otherwise(
            F.size(F.array_intersect(s["a"], s["b"])) * 2.0 / F.greatest(F.size(s["a"]) + F.size(s["b"]), F.lit(1))
        ),
    )


def with_fingerprints(df, columns: dict[str, str], k: int = GRAM_CHARS, w: int = WINDOW_GRAMS):
    """Adds a fingerprint column for each text column: {text column: new column}.
    Other columns stay as they are; a column of a new name is replaced."""
    return df.withColumns({new: fingerprint(F.col(text), k, w) for text, new in columns.items()})
