"""Homomorphic multiset fingerprints of a text's paragraphs, using only Spark SQL functions.

Each paragraph is hashed to a vector of 128 lanes, and the fingerprint is the hex-encoded sum of
these vectors modulo 2^32 (based on Bellare and Micciancio, "A new paradigm for collision-free
hashing: incrementality at reduced cost", 1997). Addition is commutative, so the fingerprint is
independent of paragraph order and can be updated incrementally after an insertion or deletion
without reading the rest of the text.

The first 32 lanes are uniformly distributed and provide 1024 bits for equality checks. In the
remaining sign lanes, each paragraph adds +1 or -1. This is a random projection of the paragraph
counts, used to estimate similarity. The hash resists accidental collisions, not adversarial ones.

Sign lanes cannot overflow below 2^31 paragraphs, twice what the longest Spark string can hold.

A paragraph is a non-empty line. Null or empty text has an all-zero fingerprint.
"""

import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from starkeep.llm.texts import digest_of

_UNIFORM_LANES = 32
_SIGN_LANES = 96
_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def fingerprint(text: Column) -> Column:
    """Compute the multiset fingerprint of the paragraphs in `text`."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), "\n"), "")
    zeros = F.array_repeat(F.lit(0).cast("long"), _UNIFORM_LANES + _SIGN_LANES)

    def add_digest(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc, lambda total, lane_idx: total + _lane_value(digest, lane_idx)
        )

    return _encode_lanes(
        F.aggregate(F.transform(paragraphs, digest_of), zeros, add_digest)
    )


def insert_paragraphs(fingerprint_hex: Column, text: Column) -> Column:
    """Update a fingerprint after inserting the paragraphs of `text` anywhere in the document."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(fingerprint_hex),
            _decode_lanes(fingerprint(text)),
            operator.add,
        )
    )


def delete_paragraphs(fingerprint_hex: Column, text: Column) -> Column:
    """Update a fingerprint after deleting the paragraphs of `text` from the document."""
    return _encode_lanes(
        F.zip_with(
            _decode_lanes(fingerprint_hex),
            _decode_lanes(fingerprint(text)),
            operator.sub,
        )
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints.

    The result is clamped to [0, 1], and equal fingerprints score exactly 1. The standard error is
    about 0.1 for unrelated texts and decreases as similarity increases. Returns 0 if only one of
    the texts is empty or if either fingerprint is null.
    """

    def add_products(acc: Column, pair: Column) -> Column:
        x, y = pair["left"], pair["right"]
        return F.array(acc[0] + x * y, acc[1] + x * x, acc[2] + y * y)

    pairs = F.arrays_zip(
        _decode_sign_lanes(left).alias("left"), _decode_sign_lanes(right).alias("right")
    )
    cosine = F.aggregate(
        pairs,
        F.lit([0.0] * 3),
        add_products,
        lambda acc: F.try_divide(acc[0], F.sqrt(acc[1] * acc[2])),
    )
    return F.when(left == right, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def _lane_value(digest: Column, lane_idx: Column) -> Column:
    lane_hash = F.xxhash64(lane_idx, digest)
    uniform = lane_hash.bitwiseAND(_MODULUS - 1)
    sign = lane_hash.bitwiseAND(2) - 1
    return F.when(lane_idx < _UNIFORM_LANES, uniform).otherwise(sign)


def _encode_lanes(lanes: Column) -> Column:
    hex_lanes = F.transform(
        lanes,
        lambda lane: F.lpad(F.hex(lane.bitwiseAND(_MODULUS - 1)), _LANE_DIGITS, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _decode_lanes(fingerprint_hex: Column) -> Column:
    hex_lanes = F.regexp_extract_all(fingerprint_hex, F.lit("." * _LANE_DIGITS), 0)
    return F.transform(hex_lanes, lambda digits: F.conv(digits, 16, 10).cast("long"))


def _decode_sign_lanes(fingerprint_hex: Column) -> Column:
    """Decode a fingerprint's sign lanes as signed integers."""
    sign_bit = _MODULUS // 2
    sign_lanes = _decode_lanes(
        F.substr(fingerprint_hex, F.lit(_UNIFORM_LANES * _LANE_DIGITS + 1))
    )
    return F.transform(sign_lanes, lambda lane: lane.bitwiseXOR(sign_bit) - sign_bit)
