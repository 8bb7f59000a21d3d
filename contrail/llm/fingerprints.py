"""Document fingerprints: hash trees over pieces, paragraphs and sections.

A section ends at an empty line, a paragraph at a line's end, and a paragraph's
pieces at sentence ends or after 160 characters. A piece's digest is the SHA-256
of its text, and every digest above is that of the digests below it. So equal
roots mean equal texts, and where two trees differ, the differing branches lead
to the edited paragraphs.

The first 128 characters are a section of their own, cut into pieces of 1, 1, 2,
4 … 64 characters, so that even a text of one word shares pieces with its edits.

A fingerprint is text: the root, then for each piece eight digits of its digest
and its length. It is a fraction as long as the document, and two fingerprints
suffice to tell how much of their texts is alike. All of this is built from
Spark's own functions.

A null text counts as an empty one, which has no pieces. Repeated rows and other
columns stay as they are; a column of the same name as a new one is replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING = 128
_ALL = 1 << 30  # more characters or pieces than a text can have
#: (first character, characters) of the opening's pieces.
_OPENING_PIECES = [(1, 1)] + [(1 + size, size) for size in (1, 2, 4, 8, 16, 32, 64)]
_SECTIONS, _PARAGRAPHS = r"(?<=\n\n)", r"(?<=\n)"
_PIECE = r"[^.!?。！？]{1,160}[.!?。！？]*\s*|[.!?。！？]+\s*"


def _filled(parts: Column) -> Column:
    return F.filter(parts, lambda part: part != "")


def pieces(text: Column) -> Column:
    """The pieces of a text by section and paragraph; joined, they are the text."""
    start = F.substring(text, 1, OPENING)
    opening = _filled(F.array(*(F.substring(start, at, size) for at, size in _OPENING_PIECES)))
    rest = F.transform(_filled(F.split(F.substring(text, OPENING + 1, _ALL), _SECTIONS)), lambda section: F.transform(
        _filled(F.split(section, _PARAGRAPHS)), lambda paragraph: F.regexp_extract_all(paragraph, F.lit(_PIECE), F.lit(0))))
    return F.concat(F.array(F.array(opening)), rest)


def _digests(children: Column) -> Column:
    return F.transform(children, lambda below: F.sha2(F.array_join(below, ""), 256))


def with_tree(docs: DataFrame, text: str = "text", into: str = "tree") -> DataFrame:
    """Add ``into``: the hash tree of each text.

    It is a struct of ``root``, the digests of ``sections``, of ``paragraphs`` by
    section and of ``pieces`` by section and paragraph, and the ``sizes`` of the
    pieces in characters.
    """
    # One column for each level: an expression used twice would be computed twice.
    cut, piece, paragraph, section = (f"{name}_{uuid.uuid4().hex}" for name in ("cut", "piece", "paragraph", "section"))
    return (docs.withColumn(cut, pieces(F.coalesce(F.col(text), F.lit(""))))
            .withColumn(piece, F.transform(cut, lambda s: F.transform(s, lambda p: F.transform(p, lambda part: F.sha2(part, 256)))))
            .withColumn(paragraph, F.transform(piece, _digests))
            .withColumn(section, _digests(F.col(paragraph)))
            .withColumn(into, F.struct(
                F.sha2(F.array_join(section, ""), 256).alias("root"), F.col(section).alias("sections"),
                F.col(paragraph).alias("paragraphs"), F.col(piece).alias("pieces"),
                F.transform(F.flatten(F.flatten(cut)), F.length).alias("sizes")))
            .drop(cut, piece, paragraph, section))


def with_fingerprint(docs: DataFrame, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add ``into``: each text's fingerprint. Equal texts have equal ones."""
    tree = f"tree_{uuid.uuid4().hex}"
    short = F.zip_with(F.flatten(F.flatten(F.col(tree)["pieces"])), F.col(tree)["sizes"],
                       lambda digest, size: F.concat(F.substring(digest, 1, 8), size))
    return with_tree(docs, text, tree).withColumn(into, F.concat_ws(" ", F.col(tree)["root"], short)).drop(tree)


def _codes(fingerprint: Column | str) -> Column:
    return F.slice(F.split(fingerprint, " "), 2, _ALL)


def n_chars(fingerprint: Column | str) -> Column:
    """How many characters the fingerprinted text has."""
    return _characters(_codes(fingerprint))


def _characters(codes: Column) -> Column:
    return F.aggregate(codes, F.lit(0).cast("long"), lambda total, code: total + F.substring(code, 9, 10).cast("long"))


def with_likeness(pairs: DataFrame, a: str, b: str, into: str = "likeness") -> DataFrame:
    """Add ``into``: how much of two fingerprinted texts is alike, from 0 to 1.

    It is the share of their characters that lies in pieces both have, each
    different piece counted once. Equal fingerprints give 1, a null one null.
    """
    left, right = (f"{side}_{uuid.uuid4().hex}" for side in ("left", "right"))
    total = _characters(F.col(left)) + _characters(F.col(right))
    shared = _characters(F.array_intersect(left, right))
    return (pairs.withColumns({left: F.array_distinct(_codes(a)), right: F.array_distinct(_codes(b))})
            .withColumn(into, F.when(F.col(a) == F.col(b), 1.0).otherwise(F.try_divide(shared * 2.0, total))).drop(left, right))


def edited_paragraphs(versions: DataFrame, old: str, new: str, into: str = "edits") -> DataFrame:
    """Add ``into``: where the text ``new`` has paragraphs that ``old`` lacks.

    Each is a struct of ``section`` and ``paragraph``, counted from 0, and its
    ``text``. Sections that both trees have are passed over as a whole. Equal
    texts give an empty list, and so does a text from which paragraphs only went.
    """
    before, after, lacking = (f"{name}_{uuid.uuid4().hex}" for name in ("before", "after", "lacking"))
    trees = with_tree(with_tree(versions, old, before), new, after)
    known = F.array_except(F.col(after)["sections"], F.col(before)["sections"])
    fresh = F.array_except(F.flatten(F.col(after)["paragraphs"]), F.flatten(F.col(before)["paragraphs"]))
    cut = pieces(F.coalesce(F.col(new), F.lit("")))
    branches = F.transform(F.arrays_zip(F.col(after)["sections"].alias("digest"), F.col(after)["paragraphs"].alias("below"), cut.alias("cut")),
                           lambda s, i: F.struct(s["digest"].alias("digest"), F.transform(
                               F.arrays_zip(s["below"].alias("digest"), s["cut"].alias("cut")), lambda p, j: F.struct(
                                   i.alias("section"), j.alias("paragraph"), F.array_join(p["cut"], "").alias("text"),
                                   p["digest"].alias("digest"))).alias("below")))
    differing = F.flatten(F.transform(F.filter(branches, lambda s: F.array_contains(F.col(lacking)["sections"], s["digest"])),
                                      lambda s: s["below"]))
    return (trees.withColumn(lacking, F.struct(known.alias("sections"), fresh.alias("paragraphs")))
            .withColumn(into, F.transform(F.filter(differing, lambda p: F.array_contains(F.col(lacking)["paragraphs"], p["digest"])),
                                          lambda p: p.dropFields("digest")))
            .drop(before, after, lacking))
