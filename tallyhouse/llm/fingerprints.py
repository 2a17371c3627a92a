"""Homomorphic fingerprints of multisets of paragraphs, in built-in functions only.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo a
power of two, after Bellare and Micciancio (1997). The order of paragraphs therefore plays no part,
and inserting or deleting one needs only that paragraph and the old fingerprint.

The entries of a paragraph's vector are small beside the modulus. A fingerprint is thus also a
random projection of the paragraph counts, from which the overlap of two texts can be estimated.
It guards against chance collisions, not against an adversary.

A paragraph is a non-empty line. Null and empty texts have the zero fingerprint, and texts of any
length are hashed whole. These are column expressions, so no other column or row matters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.frames import null_to_empty

LANES = 128
LANE_BITS = 32
ENTRY_BITS = 12

MODULUS = 1 << LANE_BITS
LANE_DIGITS = LANE_BITS // 4


def compute_fingerprint(text: ColumnOrName) -> Column:
    """The fingerprint of a text, as an array of signed residues."""
    return add_to_fingerprint(F.array_repeat(F.lit(0).cast("long"), LANES), text)


def add_to_fingerprint(known: ColumnOrName, text: ColumnOrName) -> Column:
    """A fingerprint after the paragraphs of ``text`` have been added."""
    return _accumulate(known, text, 1)


def delete(known: ColumnOrName, text: ColumnOrName) -> Column:
    """A fingerprint after the paragraphs of ``text`` have been taken out, once each."""
    return _accumulate(known, text, -1)


def merge_fingerprints(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(
        first, second, lambda ours, theirs: _signed_residue(ours + theirs)
    )


def merge_fingerprints_by_group(
    frame: DataFrame, keys: Sequence[str], column: str = "fingerprint"
) -> DataFrame:
    """One fingerprint for each group, such as a source or a whole corpus.

    The lanes are summed within each task first, so a hot group costs nothing extra. Null keys form
    a group, null fingerprints add nothing and repeated rows count each time.
    """
    lanes = (F.col(column)[lane].cast("decimal(20)") for lane in range(LANES))
    sums = (F.coalesce(F.sum(lane) % MODULUS, F.lit(0)).cast("long") for lane in lanes)
    return frame.groupBy(*keys).agg(F.array(*map(_signed_residue, sums)).alias(column))


def estimate_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The share of paragraphs that two texts have in common, estimated from their fingerprints.

    This is the Tanimoto coefficient of the paragraph counts: exactly 1 for equal fingerprints, and
    otherwise from 0 to 1 with a standard error of about 0.06. A lane wraps around only where a
    paragraph occurs a million times, which spoils this estimate but not equality.
    """

    def total(term: Column) -> Column:
        return F.aggregate(term, F.lit(0.0), lambda so_far, value: so_far + value)

    shared = total(
        F.zip_with(first, second, lambda ours, theirs: ours.cast("double") * theirs)
    )
    apart = total(
        F.zip_with(first, second, lambda ours, theirs: F.pow(ours - theirs, 2))
    )
    return F.greatest(
        F.coalesce(F.try_divide(shared, shared + apart), F.lit(1.0)), F.lit(0.0)
    )


def to_hex(known: ColumnOrName) -> Column:
    """A fingerprint as lower-case hexadecimal text of fixed length."""

    def digits(lane: Column) -> Column:
        return F.lpad(F.hex(F.pmod(lane, F.lit(MODULUS))), LANE_DIGITS, "0")

    return F.lower(F.array_join(F.transform(known, digits), ""))


def from_hex(text: ColumnOrName) -> Column:
    """The reverse of ``to_hex``."""
    lanes = F.regexp_extract_all(text, F.lit(f".{{{LANE_DIGITS}}}"), 0)
    return F.transform(
        lanes, lambda digits: _signed_residue(F.conv(digits, 16, 10).cast("long"))
    )


def _accumulate(known: ColumnOrName, text: ColumnOrName, sign: int) -> Column:
    paragraphs = F.array_remove(F.split(null_to_empty(text), "\n"), "")
    seeds = F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256)))

    def add_vector(lanes: Column, seed: Column) -> Column:
        def add_entry(lane: Column, index: Column) -> Column:
            return lane + sign * F.shiftright(F.xxhash64(seed, index), 64 - ENTRY_BITS)

        return F.transform(lanes, add_entry)

    return F.aggregate(
        seeds, known, add_vector, lambda lanes: F.transform(lanes, _signed_residue)
    )


def _signed_residue(value: Column) -> Column:
    """The number nearest to zero that equals ``value`` modulo the lane size."""
    return F.shiftright(F.shiftleft(value, 64 - LANE_BITS), 64 - LANE_BITS)
