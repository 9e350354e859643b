"""N-gram counts in a sharded table, and the join that looks n-grams up in it.

An n-gram is one integer that holds its symbols, the last in the lowest bits, and a hash of it names
its shard. A corpus has several n-grams per word, too many to give each a row, so they travel in
*parcels*: the distinct n-grams that one block of text has for one shard, as compressed arrays.
However common an n-gram is, a block sends it once, which keeps the shards even.

N-grams that are too wide for an integer are byte strings instead, and take the same route.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import Columns, map_batches, partition_and_sort
from starmart.llm.tables import self_cleaning
from starmart.llm.words import distinct_values
from starmart.operators.relational import union_all

PACKED_TYPE = "struct<size: int, planes: array<array<binary>>>"
"""The SQL type of what :func:`pack` returns."""

SHARD_PAYLOAD_SCHEMA = f"shard int, packed {PACKED_TYPE}"
"""The schema of what :meth:`Sharding.parcels` yields."""

_SHARD_SCHEMA = f"{SHARD_PAYLOAD_SCHEMA}, tally array<long>"
_MESSAGE_SCHEMA = f"block long, order int, {SHARD_PAYLOAD_SCHEMA}"
_ROWS_PER_BATCH = 16
# The multiplier of Fibonacci hashing.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def pack(columns: Sequence[np.ndarray]) -> dict:
    """Compress equally long columns of non-negative integers, each byte position by itself."""
    codec, planes = pa.Codec("zstd"), []
    for column in columns:
        width = (int(column.max()).bit_length() + 7) // 8
        by_position = (
            np.ascontiguousarray(column, "<i8").view(np.uint8).reshape(-1, 8).T[:width]
        )
        planes.append(
            [codec.compress(plane.copy(), asbytes=True) for plane in by_position]
        )
    return {"size": len(columns[0]), "planes": planes}


def unpack(packed: dict) -> np.ndarray:
    """The columns that were given to :func:`pack`, one after the other."""
    codec, size = pa.Codec("zstd"), packed["size"]
    columns = np.zeros((len(packed["planes"]), size), "<i8")
    for column, planes in zip(columns.view(np.uint8), packed["planes"]):
        for position, plane in enumerate(planes):
            column[position::8] = np.frombuffer(codec.decompress(plane, size), np.uint8)
    return columns


class NgramCounts(NamedTuple):
    """What is known about some n-grams, as an array per field. An unseen one has zeros."""

    count: np.ndarray
    """Its uses or, below the highest order, the number of distinct symbols that precede it."""
    once: np.ndarray
    """How many of its followers, the longer n-grams whose context it is, have a count of 1."""
    twice: np.ndarray
    """How many have a count of 2."""
    more: np.ndarray
    """How many have a higher count."""
    surplus: np.ndarray
    """By how much those counts exceed 3 in all. Unlike a plain total, this is mostly 0."""

    def total(self) -> np.ndarray:
        """The sum of the counts of its followers."""
        return self.once + 2 * self.twice + 3 * self.more + self.surplus


LookupResults = Iterator[tuple[NgramCounts, np.ndarray]]
"""For each order from 1 up, a block's distinct n-grams, and which of them ends at each symbol."""


class NgramStats(NamedTuple):
    """The n-grams of one order: their number, the sum of their counts, and how many have 1 to 4."""

    grams: int
    total: int
    counts_of_counts: tuple[int, ...]


@dataclass(frozen=True)
class Sharding:
    """How n-grams of up to ``order`` symbols, each ``bits`` wide, are spread over ``shards``.

    The shard is a hash of the context plus the last symbol, modulo ``shards``. It thus implies the
    remainder of that symbol, and an n-gram's *key* within its shard keeps only the quotient.
    """

    order: int
    bits: int
    shards: int

    @staticmethod
    def of(order: int, bits: int, shards: int) -> "Sharding":
        """The fastest kind of sharding that holds such n-grams whole."""
        return (Sharding if order * bits < 64 else WideSharding)(order, bits, shards)

    def grams(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """For each order from 1 up, the n-gram that ends at every symbol."""
        yield (grams := symbols)
        for _ in range(1, self.order):
            yield (grams := np.roll(grams, 1) << self.bits | symbols)

    def shortened(self, grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes and the contexts of n-grams that have ``order + 1`` symbols."""
        return grams & (1 << self.bits * order) - 1, grams >> self.bits

    def deal(self, grams: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each shard that gets any of these n-grams, and their places in ascending order."""
        sums = self._hashes(grams)
        shards = (sums - sums // self.shards * self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        places = np.argsort(shards, kind="stable")
        for part in np.split(places, np.flatnonzero(np.diff(shards[places])) + 1):
            if len(part):
                yield int(shards[part[0]]), part

    def parcels(
        self, grams: np.ndarray, *values: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        """The keys of sorted, distinct n-grams and any columns of values, shard by shard."""
        for shard, part in self.deal(grams):
            own = grams[part]
            last = self._last(own)
            yield shard, self.wrap(
                own - last + last // self.shards, [one[part] for one in values]
            )

    def restore(self, shard: int, keys: np.ndarray) -> np.ndarray:
        """The n-grams that have these keys in this shard."""
        quotients = self._last(keys)
        remainders = (shard - _short_hash(keys >> self.bits)) % self.shards
        return keys - quotients + (quotients * self.shards + remainders)

    def wrap(self, keys: np.ndarray, values: Sequence[np.ndarray]) -> dict:
        """Pack sorted keys with their values. Neighbouring contexts differ by little."""
        return pack([np.diff(keys >> self.bits, prepend=0), self._last(keys), *values])

    def unwrap(self, packed: dict) -> tuple[np.ndarray, np.ndarray]:
        """The keys and the values that were given to :meth:`wrap`."""
        columns = unpack(packed)
        return columns[0].cumsum() << self.bits | columns[1], columns[2:]

    def _hashes(self, grams: np.ndarray) -> np.ndarray:
        return _short_hash(grams >> self.bits) + self._last(grams)

    def _last(self, grams: np.ndarray) -> np.ndarray:
        return grams & (1 << self.bits) - 1


class WideSharding(Sharding):
    """For n-grams beyond 63 bits: each is a string of big-endian symbols, and its own key.

    Shorter n-grams have leading zeros, so the strings sort as the integers would.
    """

    def grams(self, symbols: np.ndarray) -> Iterator[np.ndarray]:
        for order in range(1, self.order + 1):
            yield self._joined(
                [np.roll(symbols, back) for back in reversed(range(order))]
            )

    def shortened(self, grams: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        columns = self._columns(grams)
        return self._joined(columns[-order:]), self._joined(columns[:-1])

    def parcels(
        self, grams: np.ndarray, *values: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        for shard, part in self.deal(grams):
            yield shard, self.wrap(grams[part], [one[part] for one in values])

    def restore(self, shard: int, keys: np.ndarray) -> np.ndarray:
        return keys

    def wrap(self, keys: np.ndarray, values: Sequence[np.ndarray]) -> dict:
        first, *others = self._columns(keys)
        return pack([np.diff(first, prepend=0), *others, *values])

    def unwrap(self, packed: dict) -> tuple[np.ndarray, np.ndarray]:
        columns = unpack(packed)
        return (
            self._joined([columns[0].cumsum(), *columns[1 : self.order]]),
            columns[self.order :],
        )

    def _hashes(self, grams: np.ndarray) -> np.ndarray:
        return reduce(
            lambda context, last: _short_hash(context) + last, self._columns(grams)
        )

    def _symbol_type(self) -> np.dtype:
        return np.min_scalar_type((1 << self.bits) - 1).newbyteorder(">")

    def _joined(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(columns[0]), self.order), self._symbol_type())
        rows.T[-len(columns) :] = columns
        return rows.view(f"S{self.order * rows.itemsize}").ravel()

    def _columns(self, grams: np.ndarray) -> np.ndarray:
        return (
            grams.view(self._symbol_type())
            .reshape(-1, self.order)
            .T.astype(np.int64, "C")
        )


@dataclass(frozen=True)
class GramCounts:
    """The :class:`Counts` of all n-grams, in a stored ``table`` with a row per order and shard."""

    sharding: Sharding
    table: DataFrame

    @classmethod
    def of(cls, uses: DataFrame, sharding: Sharding) -> "GramCounts":
        """Add up parcels of the longest n-grams and their uses, and derive the shorter ones."""
        orders = {sharding.order: _aggregate_shards(uses, sharding)}
        for order in range(sharding.order - 1, 0, -1):
            shortened = map_rows(
                orders[order + 1],
                partial(_emit_lower_order_counts, sharding, order),
                SHARD_PAYLOAD_SCHEMA,
            )
            orders[order] = _aggregate_shards(shortened, sharding)
        named = (
            shards.withColumn("order", F.lit(order)) for order, shards in orders.items()
        )
        return cls(sharding, union_all(named))

    def tallies(self) -> list[NgramStats]:
        """The tally of each order from 1 up."""
        sums = self.table.groupBy("order").agg(
            *(F.sum(F.col("tally")[n]) for n in range(6))
        )
        found = {
            order: NgramStats(*row[:2], tuple(row[2:]))
            for order, *row in sums.collect()
        }
        return [
            found.get(n + 1, NgramStats(0, 0, (0,) * 4))
            for n in range(self.sharding.order)
        ]

    def join(
        self,
        blocks: DataFrame,
        finish: Callable[[np.ndarray, LookupResults], tuple],
        schema: str,
    ) -> DataFrame:
        """Look up every n-gram of stored ``(block, packed)`` rows, each a column of symbols.

        The result has ``block`` and the row of ``schema`` that ``finish(symbols, found)`` returns.
        A task holds one shard or one block at a time, however many requests the shard gets.
        """
        sharding = self.sharding

        def finish_blocks(rows: Iterator[dict]) -> Iterator[tuple]:
            for block, (own, *answers) in groupby(rows, itemgetter("block")):
                (symbols,) = unpack(own["packed"])
                yield block, *finish(
                    symbols, _assemble_lookup_results(sharding, symbols, answers)
                )

        # Nulls sort first, so a shard comes before its requests and a block before its answers.
        blocks = blocks.select("block", "packed")
        requests = map_rows(
            blocks, partial(_build_lookup_requests, sharding), _MESSAGE_SCHEMA
        )
        asked = requests.unionByName(self.table.drop("tally"), allowMissingColumns=True)
        by_shard = partition_and_sort(asked, ["order", "shard"], "block")
        answers = map_rows(
            by_shard, partial(_serve_lookup_requests, sharding), _MESSAGE_SCHEMA
        )
        answered = answers.unionByName(blocks, allowMissingColumns=True)
        by_block = partition_and_sort(answered, ["block"], "order")
        return map_rows(by_block, finish_blocks, f"block long, {schema}")


@self_cleaning
def _aggregate_shards(parcels: DataFrame, sharding: Sharding) -> DataFrame:
    def add(rows: Iterator[dict]) -> Iterator[tuple]:
        for shard, own in groupby(rows, itemgetter("shard")):
            keys, values = map(
                np.hstack, zip(*(sharding.unwrap(row["packed"]) for row in own))
            )
            keys, values = _summed(keys, values)
            counts = values[0]
            rare = np.bincount(counts.clip(max=5), minlength=5)[1:5]
            tally = np.array([np.count_nonzero(counts), counts.sum(), *rare])
            yield shard, sharding.wrap(keys, values), tally

    return map_rows(partition_and_sort(parcels, ["shard"]), add, _SHARD_SCHEMA)


def _emit_lower_order_counts(
    sharding: Sharding, order: int, longer: Iterator[dict]
) -> Iterator[tuple]:
    """What the n-grams of the next higher order add to their suffixes and to their contexts."""
    for row in longer:
        keys, (counts, *_) = sharding.unwrap(row["packed"])
        grams = sharding.restore(row["shard"], keys[counts > 0])
        counts = counts[counts > 0]
        suffixes, contexts = sharding.shortened(grams, order)
        after = np.concatenate([np.zeros_like(counts), counts])
        values = NgramCounts(
            after == 0, after == 1, after == 2, after > 2, (after - 3).clip(0)
        )
        shorter, sums = _summed(np.concatenate([suffixes, contexts]), values)
        yield from sharding.parcels(shorter, *sums)


def _short_hash(values: np.ndarray) -> np.ndarray:
    return (values.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(32)).view(np.int64)


def _group_equal_values(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct values, the places that sort all, and the last of these for each one."""
    place_bits = len(values).bit_length()
    if (
        values.dtype.kind == "i"
        and int(values.max(initial=0)).bit_length() + place_bits < 64
    ):
        # Sorting values that carry their place is several times faster than sorting places.
        tagged = values << place_bits | np.arange(len(values))
        tagged.sort()
        places = tagged & (1 << place_bits) - 1
        ordered = tagged >> place_bits
    else:
        places = np.argsort(values)
        ordered = values[places]
    ends = np.flatnonzero(np.append(ordered[:-1] != ordered[1:], len(ordered) > 0))
    return ordered[ends], places, ends


def _summed(
    grams: np.ndarray, values: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    distinct, places, ends = _group_equal_values(grams)
    return distinct, [
        np.diff(column[places].cumsum()[ends], prepend=0) for column in values
    ]


def _build_lookup_requests(
    sharding: Sharding, blocks: Iterator[dict]
) -> Iterator[tuple]:
    for row in blocks:
        for order, grams in enumerate(sharding.grams(unpack(row["packed"])[0]), 1):
            for shard, packed in sharding.parcels(distinct_values(grams)):
                yield row["block"], order, shard, packed


def _serve_lookup_requests(sharding: Sharding, rows: Iterator[dict]) -> Iterator[tuple]:
    """Reply to each request with counts in its own sequence. An empty shard stays silent."""
    for (order, shard), requests in groupby(rows, itemgetter("order", "shard")):
        stored = next(requests)
        if stored["block"] is not None:
            continue
        known, values = sharding.unwrap(stored["packed"])
        for request in requests:
            wanted, _ = sharding.unwrap(request["packed"])
            places = np.searchsorted(known[:-1], wanted)
            found = values.take(places, axis=1) * (known[places] == wanted)
            yield request["block"], order, shard, pack(found)


def _assemble_lookup_results(
    sharding: Sharding, symbols: np.ndarray, rows: list[dict]
) -> LookupResults:
    answers = {(row["order"], row["shard"]): row["packed"] for row in rows}
    for order, grams in enumerate(sharding.grams(symbols), 1):
        distinct, places, ends = _group_equal_values(grams)
        values = np.zeros((len(NgramCounts._fields), len(distinct)), np.int64)
        answer_of_distinct = np.empty(len(distinct), np.int32)
        start = 0
        for shard, part in sharding.deal(distinct):
            stop = start + len(part)
            if (order, shard) in answers:
                found = unpack(answers[order, shard])
                values[: len(found), start:stop] = found
            answer_of_distinct[part], start = np.arange(start, stop), stop
        answer_of_symbol = np.empty(len(symbols), np.int32)
        answer_of_symbol[places] = np.repeat(
            answer_of_distinct, np.diff(ends, prepend=-1)
        )
        yield NgramCounts(*values), answer_of_symbol


def map_rows(
    df: DataFrame, compute: Callable[[Iterator[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """``mapInArrow`` for rows so large that only a few may be converted at a time."""

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        computed = compute(
            row
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for row in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        while some := list(islice(computed, _ROWS_PER_BATCH)):
            yield list(zip(*some))

    return map_batches(df, results, schema)
