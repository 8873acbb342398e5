"""Order MinHash fingerprints (Marçais et al., 2019), implemented as column expressions.

K-mers are numbered by occurrence so that repeats are distinct elements. Each fingerprint slot takes the first few
elements of its random permutation, sorts them by text position, and hashes the tuple. Two texts match in a slot only
if they share those elements in the same order, so moving a passage lowers their similarity just as it increases
their edit distance.

All slots read the same hash ring from different starting points, so a single sort serves every permutation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    get,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickweave.functions.columns import as_column
from clickweave.llm.arrays import count_below, let
from clickweave.llm.documents import empty_if_null

# Matches a word or a single CJK character, since East Asian scripts do not separate words with spaces.
_TOKEN_PATTERN = r"[^\x20\x09-\x0D\x{2E80}-\x{D7FF}]+|[\x{2E80}-\x{D7FF}]"

# Each element is packed into a long for fast sorting: the hash in the high 33 bits, the text position in the low 31.
_POSITION_MASK = 2**31 - 1
_HASH_MASK = ~_POSITION_MASK
_SLOT_VALUES = 2**16


def compute_fingerprint(
    text: Column | str, k: int = 2, tuple_length: int = 2, slots: int = 64
) -> Column:
    """Fingerprint the full text as ``slots`` 16-bit integers, each hashing ``tuple_length`` k-mers of ``k`` words.

    Fingerprints are case-sensitive and ignore the type and amount of whitespace. Text with fewer than ``k`` words
    forms a single k-mer, so null, empty and whitespace-only texts have the same fingerprint.
    """
    if min(k, tuple_length, slots) < 1:
        raise ValueError("k, tuple_length and slots must be positive")
    tokens = regexp_extract_all(empty_if_null(text), lit(_TOKEN_PATTERN), 0)
    ring = let(
        let(tokens, lambda tokens: _sorted_kmers(tokens, k)), _rehash_by_occurrence
    )
    starts = array(
        *(lit(slot * 2**64 // slots - 2**63).cast("long") for slot in range(slots))
    )
    return let(
        ring,
        lambda ring: transform(
            starts, lambda start: _compute_slot_hash(ring, start, tuple_length)
        ),
    )


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching slots between two fingerprints, from 0 to 1."""
    matches = zip_with(first, second, lambda x, y: x == y)
    return size(F.filter(matches, lambda is_match: is_match)) / size(as_column(first))


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a lowercase hex string with four digits per slot."""
    return lower(
        array_join(transform(fingerprint, lambda value: lpad(F.hex(value), 4, "0")), "")
    )


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    return hash_value.bitwiseAND(_HASH_MASK).bitwiseOR(position.cast("long"))


def _sorted_kmers(tokens: Column, k: int) -> Column:
    def hash_kmer(position: Column) -> Column:
        return _pack_hash_and_position(
            xxhash64(*(get(tokens, position + offset) for offset in range(k))), position
        )

    return sort_array(
        transform(sequence(lit(0), greatest(size(tokens) - k, lit(0))), hash_kmer)
    )


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence index. ``kmers`` must be sorted so that repeats are adjacent."""

    def rehash(element: Column, index: Column) -> Column:
        kmer = element.bitwiseAND(_HASH_MASK)
        occurrence = when(
            get(kmers, index - 1) >= kmer, index - count_below(kmers, kmer)
        ).otherwise(0)
        return _pack_hash_and_position(
            xxhash64(kmer, occurrence), element.bitwiseAND(_POSITION_MASK)
        )

    return sort_array(transform(kmers, rehash))


def _compute_slot_hash(ring: Column, start: Column, tuple_length: int) -> Column:
    def hash_tuple(start_index: Column) -> Column:
        elements = (
            ring[(start_index + offset) % size(ring)] for offset in range(tuple_length)
        )
        unpacked = (
            struct(x.bitwiseAND(_POSITION_MASK), x.bitwiseAND(_HASH_MASK).alias("hash"))
            for x in elements
        )
        return pmod(
            xxhash64(start, sort_array(array(*unpacked))["hash"]), lit(_SLOT_VALUES)
        ).cast("int")

    return let(count_below(ring, start), hash_tuple)
