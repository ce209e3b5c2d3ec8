"""Homomorphic multiset fingerprints of documents, as column expressions of built-in functions.

Every paragraph is hashed to a wide vector, and a fingerprint is the sum of those vectors modulo a power of two
(the lattice hash of Bellare and Micciancio, 1997). Addition doesn't care about order, so texts with the same
paragraphs have the same fingerprint. And it can be undone, so a stored fingerprint follows an edit from the
changed paragraphs alone: see ``inserted`` and ``deleted``.

A paragraph's vector has a lane for every two bits of its SHA-512 digest, with the value -3, -1, 1 or 3. Different
paragraphs then give nearly orthogonal vectors, which is what ``likeness`` uses. Four lanes are the signed digits
of one *word*, so one addition modulo 2 ** 60 serves them all. That suits finding copies and edits. It doesn't
withstand someone who crafts collisions.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    conv,
    expr,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    sha2,
    shiftright,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from sojourn.functions.literals import typed_literal

LANES = 256
LANE_BITS = 15
LANES_PER_WORD = 4

_WORD_BITS = LANE_BITS * LANES_PER_WORD
_LANE_SHIFTS = range(0, _WORD_BITS, LANE_BITS)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``fingerprint`` of every row's whole text, however long.

    Null ids and repeated rows pass through. Other columns are ignored, whatever their names. An empty table
    gives no rows.
    """
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of the multiset of a text's non-empty lines, in hexadecimal. Null is empty: all zeros."""
    return _encode_hex(_sum_paragraph_hashes(text))


def add_to_fingerprint(stored: Column | str, paragraphs: Column | str) -> Column:
    """A ``stored`` fingerprint after the lines of ``paragraphs`` were added anywhere in its text."""
    return _encode_hex(
        zip_with(
            _parse_hex(stored), _sum_paragraph_hashes(paragraphs), lambda a, b: a + b
        )
    )


def remove_from_fingerprint(stored: Column | str, paragraphs: Column | str) -> Column:
    """A ``stored`` fingerprint after the lines of ``paragraphs`` were removed from its text."""
    return _encode_hex(
        zip_with(
            _parse_hex(stored), _sum_paragraph_hashes(paragraphs), lambda a, b: a - b
        )
    )


def merge_fingerprints(one: Column | str, other: Column | str) -> Column:
    """The fingerprint of two texts together, from their fingerprints."""
    return _encode_hex(zip_with(_parse_hex(one), _parse_hex(other), lambda a, b: a + b))


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """An estimate from 0 to 1 of the share of paragraphs that two fingerprints have in common.

    It is the cosine of their vectors: exactly 1 for equal fingerprints, and otherwise right to about a
    sixteenth, unless a text repeats one line so many thousand times that its lanes run into each other. An empty
    text is like no other. The result is null if a fingerprint is.
    """
    middle = 1 << LANE_BITS - 1

    def raised(stored: Column | str) -> Column:
        """With every lane lifted above zero, none borrows from the next."""
        return transform(
            _parse_hex(stored),
            lambda word: word + sum(middle << shift for shift in _LANE_SHIFTS),
        )

    def dot(a: Column, b: Column) -> Column:
        lanes = [
            [
                shiftright(own, shift).bitwiseAND(2 * middle - 1) - middle
                for shift in _LANE_SHIFTS
            ]
            for own in (a, b)
        ]
        return reduce(add, (of_a * of_b for of_a, of_b in zip(*lanes))).cast("double")

    def products(a: Column, b: Column) -> Column:
        return struct(
            dot(a, b).alias("ab"), dot(a, a).alias("aa"), dot(b, b).alias("bb")
        )

    def added(sums: Column, word: Column) -> Column:
        return struct(
            *[(sums[name] + word[name]).alias(name) for name in ("ab", "aa", "bb")]
        )

    def cosine(sums: Column) -> Column:
        ratio = zeroifnull(try_divide(sums.ab, sqrt(sums.aa * sums.bb)))
        are_equal = (sums.ab == sums.aa) & (sums.ab == sums.bb)
        return when(are_equal, 1.0).when(
            ~are_equal, least(greatest(ratio, lit(0.0)), lit(1.0))
        )

    words = zip_with(raised(one), raised(other), products)
    return aggregate(words, expr("struct(0D AS ab, 0D AS aa, 0D AS bb)"), added, cosine)


def _sum_paragraph_hashes(text: Column | str) -> Column:
    spread = [
        sum(
            2 * (byte >> 2 * n & 3) - 3 << shift for n, shift in enumerate(_LANE_SHIFTS)
        )
        for byte in range(256)
    ]
    word_of_byte = typed_literal(spread, "array<long>")

    def add_digest(sums: Column, digest: Column) -> Column:
        def add_byte(total: Column, place: Column) -> Column:
            shifted = call_function(
                "shiftright", digest[shiftright(place, 2)], 24 - place.bitwiseAND(3) * 8
            )
            return _mask_word(total + word_of_byte[shifted.bitwiseAND(255)])

        return transform(sums, add_byte)

    def add_line(sums: Column, line: Column) -> Column:
        # Folding over the one digest computes it once rather than once per word.
        return aggregate(array(_parse_hex(sha2(line, 512), 32)), sums, add_digest)

    lines = array_remove(split(coalesce(text, lit("")), "\n"), "")
    return aggregate(
        lines, array_repeat(lit(0).cast("long"), LANES // LANES_PER_WORD), add_line
    )


def _parse_hex(digits: Column | str, bits: int = _WORD_BITS) -> Column:
    """Hexadecimal text as unsigned numbers of so many ``bits``."""
    groups = regexp_extract_all(digits, lit(f".{{{bits // 4}}}"), 0)
    return transform(groups, lambda group: conv(group, 16, 10).cast("long"))


def _mask_word(word: Column) -> Column:
    return word.bitwiseAND((1 << _WORD_BITS) - 1)


def _encode_hex(sums: Column) -> Column:
    return array_join(
        transform(
            sums, lambda word: lpad(F.hex(_mask_word(word)), _WORD_BITS // 4, "0")
        ),
        "",
    )
