"""A counting quotient filter that is built and read in bulk.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017). A fingerprint's high bits (the
quotient) select its home slot, and only the remainder is stored. Remainders with the same quotient form a sorted run
that starts at the home slot or immediately after the previous run. Scanning the slots recovers the fingerprints in
sorted order, so filters of any size can be merged losslessly.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from forecourt.llm.arrays import concat_ranges, find_run_boundaries

_MAX_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """Occurrence counts for fingerprints of ``quotient_bits + remainder_bits`` bits (at most 63)."""

    quotient_bits: int
    remainder_bits: int
    slots: np.ndarray
    is_home: np.ndarray
    """Whether the slot's index is the quotient of any stored fingerprint."""
    ends_run: np.ndarray
    is_counter: np.ndarray
    """Whether the slot holds a counter digit for the preceding remainder. A count of one needs no counter slot."""

    @classmethod
    def of(cls, fingerprints: np.ndarray, fingerprint_bits: int) -> "QuotientFilter":
        """Build a filter from fingerprints of width ``fingerprint_bits``, given in any order."""
        return cls._from_sorted(
            *np.unique(fingerprints, return_counts=True), fingerprint_bits
        )

    @classmethod
    def merged(
        cls, filters: Iterable["QuotientFilter"], fingerprint_bits: int
    ) -> "QuotientFilter":
        """Merge ``filters``. The result is the same as building one filter from all of their fingerprints."""
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        # The stable sort detects and merges the already sorted runs.
        order = np.argsort(fingerprints, kind="stable")
        run_starts = find_run_boundaries(fingerprints[order])[:-1]
        return cls._from_sorted(
            fingerprints[order][run_starts],
            np.add.reduceat(counts[order], run_starts),
            fingerprint_bits,
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        # The n-th home slot corresponds to the n-th run end.
        home_slots = np.flatnonzero(self.is_home)
        run_ends = np.flatnonzero(self.ends_run) + 1
        run_starts = np.maximum(home_slots, np.append(0, run_ends)[:-1])
        used_slots = concat_ranges(run_starts, run_ends - run_starts)
        quotients = np.repeat(home_slots, run_ends - run_starts)
        values = self.slots[used_slots]
        is_digit = self.is_counter[used_slots]

        entry_starts = np.flatnonzero(~is_digit)
        num_digits = np.diff(np.append(entry_starts, len(used_slots))) - 1
        counts = (num_digits == 0).astype(np.int64)
        shifted_digits = values[is_digit] << (
            self.remainder_bits * concat_ranges(0, num_digits)
        )
        np.add.at(
            counts, np.repeat(np.arange(len(entry_starts)), num_digits), shifted_digits
        )
        return (quotients[entry_starts] << self.remainder_bits) | values[
            entry_starts
        ], counts

    def to_bytes(self) -> bytes:
        """Serialize the quotient and remainder widths, followed by each slot's three flags and remainder, bit-packed."""
        slot_bytes = self.slots.astype("<i8").view(np.uint8).reshape(-1, 8)
        remainders = np.unpackbits(
            slot_bytes, axis=1, count=self.remainder_bits, bitorder="little"
        )
        table = np.column_stack(
            [self.is_home, self.ends_run, self.is_counter, remainders]
        )
        return (
            bytes([self.quotient_bits, self.remainder_bits])
            + np.packbits(table).tobytes()
        )

    @classmethod
    def from_bytes(cls, packed: bytes) -> "QuotientFilter":
        quotient_bits, remainder_bits = packed[:2]
        bits = np.unpackbits(np.frombuffer(packed, np.uint8, offset=2))
        slot_width = 3 + remainder_bits
        table = bits[: len(bits) // slot_width * slot_width].reshape(-1, slot_width)
        remainders = np.pad(table[:, 3:], ((0, 0), (0, 64 - remainder_bits)))
        slots = np.packbits(remainders, axis=1, bitorder="little").view("<i8").ravel()
        return cls(quotient_bits, remainder_bits, slots, *table[:, :3].astype(bool).T)

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray, fingerprint_bits: int
    ) -> "QuotientFilter":
        expected_slots = int(
            (len(counts) + np.count_nonzero(counts > 1)) / _MAX_LOAD_FACTOR
        )
        quotient_bits = min(expected_slots.bit_length(), fingerprint_bits - 1)
        remainder_bits = fingerprint_bits - quotient_bits
        quotients, remainders = np.divmod(
            fingerprints.astype(np.uint64), np.uint64(1 << remainder_bits)
        )
        quotients = quotients.astype(np.int64)
        num_digits = np.where(
            counts > 1, -(-np.frexp(counts)[1] // remainder_bits), 0
        ).astype(np.int64)

        # Each entry goes in its home slot unless earlier entries shift it to the right.
        dense_offsets = np.cumsum(num_digits + 1) - (num_digits + 1)
        positions = dense_offsets + np.maximum.accumulate(quotients - dense_offsets)
        num_slots = max(
            1 << quotient_bits, int((positions + num_digits).max(initial=0)) + 1
        )
        slots, (is_home, ends_run, is_counter) = np.zeros(
            num_slots, np.int64
        ), np.zeros((3, num_slots), bool)

        counter_slots = concat_ranges(positions + 1, num_digits)
        shifted_counts = np.repeat(counts, num_digits) >> (
            remainder_bits * concat_ranges(0, num_digits)
        )
        slots[positions], slots[counter_slots] = remainders, shifted_counts & (
            (1 << remainder_bits) - 1
        )
        is_home[quotients] = is_counter[counter_slots] = True
        ends_run[(positions + num_digits)[find_run_boundaries(quotients)[1:] - 1]] = (
            True
        )
        return cls(quotient_bits, remainder_bits, slots, is_home, ends_run, is_counter)
