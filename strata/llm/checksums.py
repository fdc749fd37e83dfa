"""CRC-32 of many parts of one buffer, from running checksums of its prefixes.

A checksum without its usual start and end values is linear over GF(2): that of
a part is the checksum up to its end, minus the one up to its start shifted by
the part's length. So after one pass over the buffer, the checksum of any part
costs a shift, however long it is and however many parts overlap.
"""

from __future__ import annotations

from functools import cache

import numpy as np

# The reversed polynomial of the CRC-32 that zip files use.
POLYNOMIAL = 0xEDB88320
LANE_BYTES = 1024
_ALL = np.uint32(0xFFFFFFFF)
_BYTE = np.uint32(0xFF)


@cache
def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> np.uint32(1)) ^ np.uint32(POLYNOMIAL),
                         table >> np.uint32(1)).astype(np.uint32)
    return table


@cache
def _shift_tables(log_bytes: int) -> np.ndarray:
    """For each of a checksum's four bytes, what it becomes after 2**log_bytes zero bytes."""
    if log_bytes == 0:
        values = np.arange(256, dtype=np.uint32)
        sums = [values << np.uint32(8 * i) for i in range(4)]
        return np.stack([_byte_table()[s & _BYTE] ^ (s >> np.uint32(8)) for s in sums])
    half = _shift_tables(log_bytes - 1)
    return np.stack([_apply(half, row) for row in half])


def _apply(tables: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return (tables[0][sums & _BYTE] ^ tables[1][(sums >> np.uint32(8)) & _BYTE]
            ^ tables[2][(sums >> np.uint32(16)) & _BYTE] ^ tables[3][sums >> np.uint32(24)])


def shifted(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Each checksum after as many zero bytes as ``lengths`` says."""
    sums = sums.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        chosen = np.flatnonzero((lengths >> bit) & 1)
        sums[chosen] = _apply(_shift_tables(bit), sums[chosen])
    return sums


def prefix_checksums(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The linear checksum of ``data[:end]`` for each end.

    The buffer is read in lanes side by side; then each lane takes in what stands
    before it.
    """
    lanes = max(1, -(-len(data) // LANE_BYTES))
    columns = np.zeros(lanes * LANE_BYTES, np.uint8)
    columns[:len(data)] = data
    columns = np.ascontiguousarray(columns.reshape(lanes, LANE_BYTES).T).astype(np.uint32)
    running = np.zeros((LANE_BYTES + 1, lanes), np.uint32)
    table = _byte_table()
    for step in range(LANE_BYTES):
        before = running[step]
        running[step + 1] = table[(before ^ columns[step]) & _BYTE] ^ (before >> np.uint32(8))
    up_to = running[-1].copy()
    reach, log_bytes = 1, LANE_BYTES.bit_length() - 1
    while reach < lanes:
        up_to[reach:] = up_to[reach:] ^ _apply(_shift_tables(log_bytes), up_to[:-reach])
        reach, log_bytes = 2 * reach, log_bytes + 1
    before_lane = np.append(np.uint32(0), up_to)
    lane, inside = np.divmod(ends, LANE_BYTES)
    # An end at the very end of the buffer may start a lane that does not exist.
    own = np.where(lane < lanes, running[inside, np.minimum(lane, lanes - 1)], np.uint32(0))
    return own ^ shifted(before_lane[lane], inside)


def part_checksums(up_to_start: np.ndarray, up_to_end: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The usual CRC-32 of parts from the prefix checksums at both their ends."""
    return shifted(up_to_start ^ _ALL, lengths) ^ up_to_end ^ _ALL
