"""Adaptive range coding of token ids, many blocks side by side.

Every block starts from a fresh model and can be read by itself.  numpy steps
through all blocks of a segment at once, one id of each per step, so the loop in
Python is as long as one block, however many there are.

For each id the model mixes three predictions.  The ids that last followed the
same two ids (order 2) and the same id (order 1) get a share of the range by how
often such predictions came true in the block.  The rest of the range goes to
order 0: classes of ids by magnitude, with counts that adapt, and the place in
the class.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK = 1024
SLOTS = 1 << 9
ONE, LEAST = 1 << 16, 64
STEP = 24

#: Classes of ids: one for each id under 8, then four for every power of two.
_STARTS = np.array([*range(8), *((4 + k) << n for n in range(1, 15) for k in range(4))], dtype=np.int64)
_SIZES = np.diff(np.append(_STARTS, 1 << 17))
_CLASS = np.repeat(np.arange(len(_STARTS)), _SIZES)
_RAISE = np.where(np.arange(len(_STARTS) + 1) > np.arange(len(_STARTS))[:, None], STEP, 0).astype(np.int32)


class _Model:
    def __init__(self, lanes: int) -> None:
        self.rows = np.arange(lanes)
        self.one, self.two = np.zeros(lanes, dtype=np.int64), np.zeros(lanes, dtype=np.int64)
        self.after = np.zeros((2, lanes * SLOTS), dtype=np.int32)
        self.trust = np.zeros((2, lanes * SLOTS), dtype=np.int8)
        self.rate = np.tile(np.array([400, 8000, 24000, 40000]), (2, lanes, 1)).reshape(2, -1)
        self.sums = np.tile(np.arange(len(_STARTS) + 1, dtype=np.int32), (lanes, 1))

    def predict(self) -> None:
        """Set the ids predicted by orders 1 and 2 and the ends of their shares."""
        n = len(self.one)
        rows = self.rows[:n]
        self.at = rows * SLOTS + ((self.one * 40503 >> 4) & (SLOTS - 1)), (
            rows * SLOTS + ((self.one * 40503 + self.two * 30011 >> 4) & (SLOTS - 1))
        )
        self.guess = self.after[0][self.at[0]], self.after[1][self.at[1]]
        self.state = rows * 4 + self.trust[0][self.at[0]], rows * 4 + self.trust[1][self.at[1]]
        self.end2 = self.rate[1][self.state[1]]
        self.end1 = self.end2 + np.maximum((ONE - self.end2) * self.rate[0][self.state[0]] >> 16, LEAST)

    def learn(self, ids: np.ndarray) -> None:
        for k in (0, 1):
            hit = self.guess[k] == ids
            rate = self.rate[k][self.state[k]]
            self.rate[k][self.state[k]] = np.clip(rate + ((hit * ONE - rate) >> 5), LEAST, ONE - 4 * LEAST)
            self.trust[k][self.at[k]] = np.where(hit, np.minimum(self.trust[k][self.at[k]] + 1, 3), 0)
            self.after[k][self.at[k]] = ids
        self.two, self.one = self.one, ids

    def narrow(self, lanes: int) -> None:
        """Go on with the first ``lanes`` blocks; the others have ended."""
        self.one, self.two = self.one[:lanes], self.two[:lanes]


def _lengths(count: int) -> np.ndarray:
    return np.minimum(BLOCK, count - np.arange(0, count, BLOCK))


def encode(ids: np.ndarray) -> tuple[bytes, list[int], list[int]]:
    """``(data, 16-bit words of each block, checksum of each block)``."""
    lengths = _lengths(len(ids))
    lanes = len(lengths)
    grid = np.zeros((lanes, BLOCK), dtype=np.int64)
    grid.reshape(-1)[: len(ids)] = ids
    model = _Model(lanes)
    low, width = np.zeros(lanes, dtype=np.int64), np.full(lanes, 1 << 48)
    words, filled = np.zeros((lanes, 3 * BLOCK + 4), dtype=np.int32), np.ones(lanes, dtype=np.int64)

    def put(rows, begin, size, total) -> None:
        unit = width[rows] // total
        low[rows] += unit * begin
        width[rows] = unit * size
        full = rows[width[rows] < 1 << 32]
        words[full, filled[full]] = low[full] >> 32
        filled[full] += 1
        low[full] = (low[full] & 0xFFFFFFFF) << 16
        width[full] <<= 16

    columns = np.ascontiguousarray(grid.T)
    for step in range(int(lengths[0]) if lanes else 0):
        n = lanes if step < lengths[-1] else lanes - 1
        model.narrow(n)
        now = columns[step, :n]
        model.predict()
        hit2, hit1 = model.guess[1] == now, model.guess[0] == now
        begin = np.where(hit2, 0, np.where(hit1, model.end2, model.end1))
        end = np.where(hit2, model.end2, np.where(hit1, model.end1, ONE))
        put(model.rows[:n], begin, end - begin, ONE)
        rest = np.flatnonzero(~(hit2 | hit1))
        kind = _CLASS[now[rest]]
        sums = model.sums[rest]
        some = np.arange(len(rest))
        put(rest, sums[some, kind], sums[some, kind + 1] - sums[some, kind], sums[:, -1])
        put(rest, now[rest] - _STARTS[kind], 1, _SIZES[kind])
        model.sums[rest] = sums + _RAISE[kind]
        model.learn(now)
    for shift in (32, 16, 0):
        words[model.rows, filled] = (low >> shift) & (0xFFFF if shift < 32 else 0x1FFFF)
        filled += 1
    while (over := words >> 16).any():
        words &= 0xFFFF
        words[:, :-1] += over[:, 1:]
    data = b"".join(row[1:n].astype("<u2").tobytes() for row, n in zip(words, filled.tolist(), strict=True))
    sums = [crc32(grid[k, :n].astype("<u4").tobytes()) for k, n in enumerate(lengths.tolist())]
    return data, (filled - 1).tolist(), sums


def decode(data: bytes, sizes: list[int], sums: list[int], count: int) -> np.ndarray:
    """The ids that ``encode`` was given; raises ValueError if a block is damaged."""
    lengths = _lengths(count)
    lanes = len(lengths)
    stream = np.append(np.frombuffer(data, dtype="<u2").astype(np.int64), np.zeros(4, dtype=np.int64))
    place = np.cumsum([0, *sizes[:-1]]) if lanes else np.zeros(0, dtype=np.int64)
    model = _Model(lanes)
    code = (stream[place] << 32) | (stream[place + 1] << 16) | stream[place + 2]
    place, width = place + 3, np.full(lanes, 1 << 48)
    columns = np.zeros((BLOCK, lanes), dtype=np.int64)

    def take(rows, begin, size, unit) -> None:
        code[rows] -= unit * begin
        width[rows] = unit * size
        empty = rows[width[rows] < 1 << 32]
        code[empty] = (code[empty] << 16) | stream[np.minimum(place[empty], len(stream) - 1)]
        place[empty] += 1
        width[empty] <<= 16

    for step in range(int(lengths[0]) if lanes else 0):
        n = lanes if step < lengths[-1] else lanes - 1
        model.narrow(n)
        model.predict()
        rows = model.rows[:n]
        unit = width[:n] >> 16
        target = code[:n] // unit
        hit2 = target < model.end2
        hit1 = ~hit2 & (target < model.end1)
        begin = np.where(hit2, 0, np.where(hit1, model.end2, model.end1))
        end = np.where(hit2, model.end2, np.where(hit1, model.end1, ONE))
        take(rows, begin, end - begin, unit)
        now = np.where(hit2, model.guess[1], model.guess[0]).astype(np.int64)
        rest = np.flatnonzero(~(hit2 | hit1))
        sums_now = model.sums[rest]
        some = np.arange(len(rest))
        unit = width[rest] // sums_now[:, -1]
        kind = np.minimum((sums_now[:, 1:] <= (code[rest] // unit)[:, None]).sum(axis=1), len(_STARTS) - 1)
        take(rest, sums_now[some, kind], sums_now[some, kind + 1] - sums_now[some, kind], unit)
        unit = width[rest] // _SIZES[kind]
        inner = np.minimum(code[rest] // unit, _SIZES[kind] - 1)
        take(rest, inner, 1, unit)
        now[rest] = _STARTS[kind] + inner
        model.sums[rest] = sums_now + _RAISE[kind]
        model.learn(now)
        columns[step, :n] = now
    grid = np.ascontiguousarray(columns.T).astype("<u4")
    for k, n in enumerate(lengths.tolist()):
        if crc32(grid[k, :n].tobytes()) != sums[k]:
            raise ValueError(f"block {k} of a token segment is damaged")
    return grid.reshape(-1)[:count]
