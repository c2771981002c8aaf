"""Document fingerprints from spot signatures, by SQL functions alone.

Common words such as articles are spread evenly over running text, and hardly occur in menus,
tables and link lists.  Each occurrence of one is an anchor; the anchor and the next content
words after it form a signature.  A document's fingerprint is the set of its signatures, so
texts that share passages share signatures wherever these stand.

Two fingerprints can only be as similar as the sizes of their sets allow.  Sets are therefore
put into classes by size, and only sets of equal or neighbouring classes are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Articles, prepositions, pronouns and forms of "to be": English, German, French, Spanish.
COMMON_WORDS = tuple("""
the a an of and to in is it that for as was with be by on at this are from or have not but which you they his her
der die das und den dem des ein eine einen von zu mit ist im nicht auf für sich es auch als an
le la les un une du et en que qui dans est pour pas sur au par il elle ne se ce
el los las y del una por con no su para al lo como más pero sus o
""".split())

#: Content words after an anchor that make a signature.
CHAIN = 2
#: Similarities below this are not told apart.
LEAST = 0.05


def with_fingerprint(rows: DataFrame, text: str, name: str, chain: int = CHAIN, common: tuple[str, ...] = COMMON_WORDS) -> DataFrame:
    """Add ``name``, the sorted distinct signatures (as 32-bit hashes) of column ``text``.

    Words are runs of letters and digits in lower case.  The start of a text is an anchor as
    well, so every text with a content word has a signature; a chain that meets the end of the
    text is shorter.  Null and empty texts, and those of common words only, have an empty set.
    """
    words, content, anchors = "__words", "__content", "__anchors"
    out = rows.withColumn(words, F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), ""))
    out = out.withColumns({
        content: F.filter(words, lambda w: ~w.isin(*common)),
        anchors: F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(*common), F.struct(w.alias("word"), i.alias("at")))))})

    def signature(word: Column, first: Column) -> Column:
        return F.when(first < F.size(content), F.hash(word, *[F.get(content, first + k) for k in range(chain)]))

    # before the n-th anchor (from 0) at word i stand i - n content words
    found = F.transform(anchors, lambda a, n: signature(a["word"], a["at"] - n))
    start = F.array(signature(F.lit(""), F.lit(0)))
    return out.withColumn(name, F.array_sort(F.array_distinct(F.array_compact(F.concat(start, found))))).drop(words, content, anchors)


def size_class(size: Column, least: float) -> Column:
    """Class of a set by its size: sets of a similarity of at least ``least`` are at most one class apart."""
    return F.floor(F.log(size) / -math.log(least) + 1e-9)


def similarity(a: str, b: str, least: float = LEAST) -> Column:
    """Jaccard similarity of two fingerprints; 0 where it can't reach ``least``.

    Two empty fingerprints are equal, so their similarity is 1; that of an empty one to any
    other is 0.
    """
    m, n = F.size(a), F.size(b)
    common = F.size(F.array_intersect(a, b))
    near = (F.abs(size_class(m, least) - size_class(n, least)) <= 1) & (F.least(m, n) >= least * F.greatest(m, n))
    return (F.when(F.col(a) == F.col(b), 1.0).when((m == 0) | (n == 0), 0.0)
            .when(near, common / (m + n - common)).otherwise(0.0))


def as_text(fingerprint: str) -> Column:
    """A fingerprint as one string: eight hexadecimal digits per signature."""
    return F.array_join(F.transform(fingerprint, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")
