"""Packing token sequences into training sequences of one length, by bin completion.

How documents fit together depends on their lengths alone, and there are at
most as many lengths as a sequence has places. So the plan is made over the
histogram of lengths: which lengths share a sequence, and how many such
sequences there are. Spark then numbers the documents of each length and each
one looks its place up in the plan.
Where training has an order, each stretch of it has a plan of its own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.tables import byte_slices, ranged_totals, read_table, stored
from clicklake.llm.tokens import SLICE_BYTES, crc32, tokenizer_path, with_end, word_encoder

SEQUENCE_TOKENS = 4096
STRETCHES = 32  # parts of the reading order that are packed by themselves, at most
STRETCH_SEQUENCES = 100  # that a part fills at least, so that its last, shorter one hardly counts
PIECES = "doc_id long, position long, piece int, start long, length long, ids array<int>"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of ``capacity``; the last may be shorter.

    A null text counts as empty: its one piece is the end id. Repeated rows
    are documents of their own. ``position`` is the documents' place in the
    order that training reads them in; without that column it is null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches, "text", SLICE_BYTES):
            ids, bounds = with_end(*word_encoder(tokenizer).encode(batch.column("text")), end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(sizes[rows] - piece * capacity, capacity)
            ends = pa.array(np.r_[0, np.cumsum(length)].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(rows)) for c in ("doc_id", "position")]
                + [pa.array(piece.astype(np.int32))]
                + [pa.array(piece * capacity), pa.array(length), pa.ListArray.from_arrays(ends, pa.array(ids.view(np.int32)))],
                ["doc_id", "position", "piece", "start", "length", "ids"],
            )

    position = F.col("position") if "position" in docs.columns else F.lit(None)
    texts = docs.select(
        F.col("doc_id").cast("long"),
        position.cast("long").alias("position"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return texts.mapInArrow(cut, PIECES)


def best_filling(room: int, lengths: list[int], counts: dict[int, int], visits: int) -> tuple[dict[int, int], int]:
    """The lengths, longest first, and how many of each, that leave the least of ``room`` empty; and branches visited.

    Branch and bound over ascending ``lengths`` with ``counts`` left of each.
    A branch takes some number of one length, most first, and goes on with the
    shorter ones, so it is never deeper than there are different lengths in a
    sequence. The first descent, always taking the longest that fits, is best
    fit and serves as incumbent. After ``visits`` branches the descent under
    way is finished and the incumbent stands.
    """
    best: dict[int, int] = {}
    waste, left = room, visits
    taken: dict[int, int] = {}

    def descend(rest: int, top: int) -> None:
        nonlocal best, waste, left
        left -= 1
        if rest < waste:
            best, waste = taken.copy(), rest
        for at in range(bisect_right(lengths, rest, 0, top) - 1, -1, -1):
            length = lengths[at]
            for n in range(min(counts[length], rest // length), 0, -1):
                taken[length] = n
                descend(rest - n * length, at)
                del taken[length]
                if not waste or left <= 0:
                    return

    descend(room, len(lengths))
    return best, visits - left


def fewest_sequences(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences that no plan for ``counts`` can go below.

    All tokens need room, and a sequence holds at most m pieces that are
    longer than its (m + 1)th part.
    """
    bounds = [-(-sum(length * n for length, n in counts.items()) // capacity)]
    for most in range(1, 8):
        bounds.append(-(-sum(n for length, n in counts.items() if length * (most + 1) > capacity) // most))
    return max(bounds)


def other_fillings(
    best: dict[int, int], room: int, lengths: list[int], counts: dict[int, int], visits: int
) -> tuple[list[dict[int, int]], int]:
    """Undominated fillings of ``room`` but for ``best``, least waste first; and branches visited.

    A filling is dominated if a piece left over fits beside it or in place of a
    shorter one in it. The enumeration ends after ``visits`` branches.
    """
    found: list[tuple[int, dict[int, int]]] = []
    taken: dict[int, int] = {}
    left = visits

    def dominated(waste: int) -> bool:
        for length in (0, *taken):
            longer = range(bisect_right(lengths, length), bisect_right(lengths, length + waste))
            if any(counts[lengths[at]] > taken.get(lengths[at], 0) for at in longer):
                return True
        return False

    def descend(rest: int, top: int) -> None:
        nonlocal left
        left -= 1
        if taken != best and not dominated(rest):
            found.append((rest, taken.copy()))
        for at in range(bisect_right(lengths, rest, 0, top) - 1, -1, -1):
            length = lengths[at]
            for n in range(min(counts[length], rest // length), 0, -1):
                if left <= 0:
                    return
                taken[length] = n
                descend(rest - n * length, at)
                del taken[length]

    descend(room, len(lengths))
    return [filling for _, filling in sorted(found, key=lambda f: f[0])], visits - left


def complete_sequences(
    counts: dict[int, int], capacity: int, visits: int, turns: dict[int, int] | None = None, below: int | None = None
) -> tuple[list[tuple[dict[int, int], int]] | None, list[int], int]:
    """A plan that completes a sequence around the longest length left, again and again.

    Each step takes the filling that wastes least and repeats it as often as
    the counts allow. A step in ``turns`` takes the n-th other one instead.

    Returns the plan, the steps that had a choice, and the branches visited.
    The plan is None where a step has no n-th other filling, and once it can't
    need fewer than ``below`` sequences.
    """
    counts = {length: n for length, n in counts.items() if n}
    lengths, plan, forks = sorted(counts), [], []
    left, used, visited = sum(length * n for length, n in counts.items()), 0, 0
    while lengths:
        if below is not None and used + -(-left // capacity) >= below:
            return None, forks, visited
        longest = lengths[-1]
        room = capacity - longest
        counts[longest] -= 1
        others, branches = best_filling(room, lengths, counts, visits)
        visited += branches
        turn = turns.get(len(plan), 0) if turns else 0
        if turn:
            choice, branches = other_fillings(others, room, lengths, counts, visits)
            visited += branches
            if turn > len(choice):
                return None, forks, visited
            others = choice[turn - 1]
        if others:
            forks.append(len(plan))
        counts[longest] += 1
        filling = {longest: 1 + others.pop(longest, 0), **others}
        times = min(counts[length] // n for length, n in filling.items())
        plan.append((filling, times))
        used += times
        for length, n in filling.items():
            counts[length] -= n * times
            left -= length * n * times
            if not counts[length]:
                lengths.remove(length)
    return plan, forks, visited


def plan_sequences(
    counts: dict[int, int], capacity: int, visits: int = 2000, effort: int = 100_000
) -> list[tuple[dict[int, int], int]]:
    """Fillings and how often each is used, so that every length in ``counts`` is placed as often as it occurs.

    A filling is how many pieces of each length share a sequence. The first
    plan always takes the filling that wastes least. While the best plan needs
    more sequences than the lower bound, plans that take another filling at
    some steps are tried, those nearest to the first plan first, and given up
    where they can't be better. The search ends after ``effort`` branches
    beyond the first plan; every plan places all pieces.
    """
    least = fewest_sequences(counts, capacity)
    best, forks, _ = complete_sequences(counts, capacity, visits)
    needs = sum(times for _, times in best)
    waiting = deque({at: 1} for at in forks)
    while waiting and needs > least and effort > 0:
        turns = waiting.popleft()
        last = max(turns)
        plan, forks, visited = complete_sequences(counts, capacity, visits, turns, needs)
        effort -= visited
        if plan is not None:
            best, needs = plan, sum(times for _, times in plan)
        if last in forks:
            waiting.append(turns | {last: turns[last] + 1})
        waiting.extend(turns | {at: 1} for at in forks if at > last)
    return best


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and the ``offset`` in it that each one gets.

    ``pieces`` has doc_id, position, piece, length (1 to ``capacity``) and ids.
    The ids of a sequence's pieces by offset are the sequence, gapless from
    offset 0.

    Training that reads sequences by number meets documents about when they are
    due: only pieces of one stretch of the positions share sequences, those of
    one length are placed by position, and sequences are numbered by the mean
    position of their pieces. Only the histogram of lengths in each stretch, at
    most ``STRETCHES`` times ``capacity`` rows, reaches the driver; the plan made
    from it is bounded alike. Pieces are numbered without their ids, which join
    their places at the end.
    """
    columns = pieces.columns
    pieces = stored(pieces.withColumns({"_row": F.monotonically_increasing_id(), "_hash": F.xxhash64("ids")}), "pieces")
    whole = pieces.agg(F.sum("length").alias("tokens"), F.max("position").alias("last")).first()
    stretches = 1
    if whole["last"] is not None:
        stretches = max(1, min(STRETCHES, whole["tokens"] // (capacity * STRETCH_SEQUENCES)))
    stretch = F.coalesce(F.floor(F.col("position") * stretches / ((whole["last"] or 0) + 1)), F.lit(0))
    kind = (stretch * (capacity + 1) + F.col("length")).cast("long").alias("kind")  # stretch and length in one number
    counts: list[dict[int, int]] = [{} for _ in range(stretches)]
    for r in pieces.groupBy(kind).agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["kind"] // (capacity + 1)][r["kind"] % (capacity + 1)] = r["n"]
    slots, sequences = [], 0  # kind, first number, sequence of it, places in each sequence, offset of the first
    for part, held in enumerate(counts):
        used = dict.fromkeys(held, 0)
        for filling, times in plan_sequences(held, capacity):
            offset = 0
            for length, n in filling.items():
                slots.append((part * (capacity + 1) + length, used[length], sequences, n, offset))
                used[length] += n * times
                offset += n * length
            sequences += times
    table = np.array(sorted(slots), np.int64).reshape(-1, 5).T
    starts = np.searchsorted(table[0], np.arange(stretches * (capacity + 1) + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, number = (batch.column(c).to_numpy() for c in ("kind", "before"))
            slot = np.empty(len(kinds), np.int64)
            for value in np.unique(kinds):
                rows, (a, b) = kinds == value, starts[value : value + 2]
                slot[rows] = a + np.searchsorted(table[1][a:b], number[rows], "right") - 1
            _, first, sequence, places, offset = table[:, slot]
            inside = number - first
            found = [sequence + inside // places, offset + inside % places * (kinds % (capacity + 1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), batch.column("position"), *map(pa.array, found)], ["_row", "position", "sequence_id", "offset"]
            )

    one = F.lit(1).cast("long").alias("one")
    each = pieces.select("_row", kind, "position", "doc_id", "piece", "_hash", one)
    order = ["position", "doc_id", "piece", "_hash", "_row"]
    numbered = ranged_totals(each, ["kind"], order, "one", "numbered-pieces").select("_row", "position", "kind", "before")
    places = stored(numbered.mapInArrow(place, "_row long, position long, sequence_id long, offset long"), "places")
    means = places.groupBy("sequence_id").agg(F.avg("position").alias("mean")).select("sequence_id", "mean", one)
    turns = ranged_totals(means, [], ["mean", "sequence_id"], "one", "sequences").select("sequence_id", "before")
    places = places.join(turns, "sequence_id").select("_row", F.col("before").alias("sequence_id"), "offset")
    return pieces.join(places, "_row").select(*columns, "sequence_id", "offset")


def checksum(ids: Column) -> Column:
    """The CRC-32 of an array of ids."""

    @F.arrow_udf("long")
    def sums(ids: pa.Array) -> pa.Array:
        ends = np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy())]
        values = ids.flatten().to_numpy().view(np.uint32)
        return pa.array([crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    return sums(ids)


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document's pieces, by checksum, and their places in training sequences of at most 4096 tokens."""
    packed = pack(token_pieces(read_table(spark, data_root, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1))
    return packed.select("doc_id", "piece", "start", "length", checksum("ids").alias("ids_crc32"), "sequence_id", "offset")
