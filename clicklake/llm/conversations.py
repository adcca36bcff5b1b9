"""Repair of conversations whose turns are missing, blank, repeated or out of order.

A repaired conversation has an optional system turn and then pairs of a user's
and an assistant's turn, or nothing. Edits (delete, insert, keep, rerole) have
costs, and the cheapest edits are found in two steps:

1. A cost table: every turn is a small min-plus matrix over the four states a
   repaired conversation can be in, and suffix products of these matrices,
   taken over 1, 2, 4, ... turns, give the least cost from each turn on.
2. The least audit: edits that keep to the least costs are arcs between states.
   Arcs are ranked by their next 1, 2, 4, ... edits, each time by a pair of
   ranks that are known already, and pointers double along. The path from the
   least-ranked arc on is read through these pointers, all edits at once.

Turns travel as one letter each for this. A long conversation is cut into
pieces of bounded size that are worked on in different tasks; only their
matrices and the states at their borders meet in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.llm.tables import stored, text_key

BLANKS = " \t\n\x0b\x0c\r"
PIECE_BITS = 16  # a piece holds at most 2 ** 16 turns
SLICE_TURNS = 1 << 17

# States: nothing said yet, after the system's, a user's, an assistant's turn.
STATES = 4
NEXT = np.array([2, 2, 3, 2])  # where an inserted or reroled turn leads to: a user's turn, or an assistant's after it
NEVER = np.int64(1) << 58
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# A turn's letter tells its fault (none, truncated, blank, duplicate; four letters each) and its role (s, u, a, other).
LETTERS = "ABCDEFGHIJKLMNOP"
KEEPS = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])  # by role and state
EDITS = "DIKR"
AT_END = np.array([0, 6, 3, 0])  # cost of ending in each state


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus products of two stacks of matrices."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(-2), NEVER)


def _costs() -> tuple[np.ndarray, np.ndarray]:
    """By turn letter and state, the costs of keeping and of reroling a turn."""
    letter = np.arange(len(LETTERS))
    extra = np.select([letter < 4, letter < 8], [0, TRUNCATED], NEVER)[:, None]
    keep = np.where(KEEPS[letter % 4] >= 0, extra, NEVER)
    return keep, np.minimum(np.broadcast_to(extra + REROLE, keep.shape), NEVER)


def _matrices() -> np.ndarray:
    """By turn letter, the least cost of getting from each state before the turn to each one after it."""
    states = np.arange(STATES)
    inserts = np.full((STATES, STATES), NEVER)
    inserts[states, NEXT] = INSERT
    inserts[states, states] = 0
    turn = np.full((len(LETTERS), STATES, STATES), NEVER)
    keep, rerole = _costs()
    for s in states:
        turn[:, s, NEXT[s]] = rerole[:, s]
        for letter in range(len(LETTERS)):
            to = KEEPS[letter % 4, s]
            turn[letter, s, to] = min(turn[letter, s, to], keep[letter, s]) if to >= 0 else turn[letter, s, to]
        turn[:, s, s] = np.minimum(turn[:, s, s], DELETE)
    return _product(_product(inserts, inserts)[None], turn)


MATRICES = _matrices()
KEEP_COSTS, REROLE_COSTS = _costs()


def suffix_products(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For every turn, the product of its matrix and those of all later turns of its piece."""
    found = MATRICES[letters]
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))  # turns from this one to its piece's end
    step = 1
    while step < sizes.max(initial=0):
        rows = np.flatnonzero(left > step)
        found[rows] = _product(found[rows], found[rows + step])
        step *= 2
    return found


def ranked_paths(source: np.ndarray, edit: np.ndarray, target: np.ndarray, nodes: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The least arc out of each node, and where 1, 2, 4, ... arcs along the least path lead from every arc.

    Arcs are given in order of source and edit; the last one stands for the
    end and leads to itself. A node without arcs gets the end.
    """
    end = len(edit) - 1
    first = np.full(nodes + 1, end)
    first[source[::-1]] = np.arange(end + 1)[::-1]  # arcs of one node differ in their edit
    rank, jump, jumps = edit, first[target], []
    while True:
        jumps.append(jump)
        if (jump == end).all():
            break
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    order = np.lexsort((rank, source))
    least = np.full(nodes + 1, end)
    least[source[order][::-1]] = order[::-1]
    return least[:nodes], jumps


def least_edits(letters: np.ndarray, sizes: np.ndarray, ends: np.ndarray, last: np.ndarray, starts: np.ndarray):
    """The least of the cheapest edits of each piece of turns, from each state in ``starts`` (piece, state).

    ``ends`` holds the cost of going on from each state at a piece's end, and
    ``last`` marks pieces that end a conversation. Returns per start: cost,
    state at the end, number of edits; then for all starts' edits in a row:
    edit, turn in the piece (before which an insertion stands) and new state.
    """
    pieces = len(sizes)
    piece = np.repeat(np.arange(pieces), sizes)
    layer = np.arange(len(letters)) + piece  # a piece has one layer of states before each turn and one at its end
    layers = len(letters) + pieces
    close = np.cumsum(sizes + 1) - 1
    cost = np.empty((layers, STATES), np.int64)
    cost[layer] = (suffix_products(letters, sizes) + ends[piece][:, None, :]).min(-1)
    cost[close] = ends
    states = np.arange(STATES)
    ways = np.full((layers, STATES, len(EDITS)), NEVER)
    goals = np.zeros((layers, STATES, len(EDITS)), np.int64)
    ways[layer, :, 0] = DELETE + cost[layer + 1]
    goals[layer, :, 0] = (layer[:, None] + 1) * STATES + states
    ways[:, :, 1] = INSERT + cost[:, NEXT]
    goals[:, :, 1] = np.arange(layers)[:, None] * STATES + NEXT
    keeps = KEEPS[letters % 4]
    ways[layer, :, 2] = KEEP_COSTS[letters] + np.take_along_axis(cost[layer + 1], np.maximum(keeps, 0), 1)
    goals[layer, :, 2] = (layer[:, None] + 1) * STATES + np.maximum(keeps, 0)
    ways[layer, :, 3] = REROLE_COSTS[letters] + cost[layer + 1][:, NEXT]
    goals[layer, :, 3] = (layer[:, None] + 1) * STATES + NEXT
    ways[close[~last]] = NEVER  # the next piece goes on from here
    best = (ways == cost[:, :, None]) & (ways < NEVER)
    at, state, edit = np.nonzero(best)
    source, target = at * STATES + state, goals[at, state, edit]
    nodes = layers * STATES
    least, jumps = ranked_paths(np.r_[source, nodes], np.r_[edit + 1, 0], np.r_[target, nodes], nodes)
    entry = least[(close - sizes)[starts[:, 0]] * STATES + starts[:, 1]]
    length, arc = (entry < len(source)).astype(np.int64), entry
    for k in range(len(jumps) - 1, -1, -1):  # as many arcs as don't reach the end
        ahead = jumps[k][arc]
        length += np.where(ahead < len(source), 1 << k, 0)
        arc = np.where(ahead < len(source), ahead, arc)
    final = np.where(length > 0, np.r_[target, 0][arc] % STATES, starts[:, 1])
    path = np.repeat(entry, length)
    place = np.arange(len(path)) - np.repeat(np.cumsum(length) - length, length)
    for k, jump in enumerate(jumps):
        path = np.where(place >> k & 1, jump[path], path)
    owner = np.repeat(starts[:, 0], length)
    turn = at[path] - (close - sizes)[owner]
    return cost[close - sizes][starts[:, 0], starts[:, 1]], final, length, edit[path], turn, target[path] % STATES


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and ``row``, which rises in the order of conversations and their turns; stored.

    A null role or text counts as one space. Null turns come first; rows of
    one turn are ordered by role and text. Copies of one row are told apart
    only to spread them over tasks.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text")
    role = F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role")
    rows = turns.select("conv_id", F.col("turn").cast("long"), role, text)
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.substring("text", 1, 64), text_key(F.col("text")), F.col("copy")]
    rows = rows.withColumn("copy", F.monotonically_increasing_id())
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("row")), "turns")


def turn_letters(rows: DataFrame) -> DataFrame:
    """conv_id, turn, row and the ``letter`` that tells the role and first fault of each numbered turn."""
    mark = F.right(F.rtrim(F.col("text"), F.lit(BLANKS)), F.lit(1))
    initial = F.substring("role", 1, 1)
    rows = rows.select(
        "conv_id", "turn", "row", F.col("role"), text_key(F.col("text")).alias("key"), (mark == "").alias("blank"),
        (~mark.isin(".", "!", "?")).cast("int").alias("truncated"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("kind"),
    )
    firsts = rows.where(~F.col("blank")).groupBy("conv_id", "role", "key").agg(F.min("row").alias("row"))
    fault = F.when(F.col("blank"), 2).when(F.col("first").isNull(), 3).otherwise(F.col("truncated"))
    rows = rows.join(firsts.select("row", F.lit(True).alias("first")), "row", "left")
    return rows.select("conv_id", "turn", "row", F.char(F.lit(ord(LETTERS[0])) + fault * 4 + F.col("kind")).alias("letter"))


def turn_pieces(letters: DataFrame, piece_bits: int) -> DataFrame:
    """The letters of each piece of a conversation in one text, with what ties it to the piece before."""
    ordered = F.array_sort(F.collect_list(F.struct("row", "letter")))
    pieces = letters.groupBy("conv_id", F.shiftright("row", piece_bits).alias("piece")).agg(
        F.array_join(F.transform(ordered, lambda x: x["letter"]), "").alias("letters"), F.min("row").alias("start"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns"),
    )
    order = Window.partitionBy("conv_id").orderBy("piece")
    before = F.coalesce(F.lag(F.right("letters", F.lit(1))).over(order), F.lit(""))
    known = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return pieces.select(
        "conv_id", "start", "letters", before.alias("before"), (before == "").alias("is_first"),
        F.lead("start").over(order).isNull().alias("is_last"), "low", "high",
        (F.col("turns") - F.coalesce(F.col("low") == known, F.lit(False)).cast("int")).alias("turns"),
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches in slices of bounded length, with their pieces' letters in one array and how many each piece has."""
    for batch in batches:
        sizes = np.array([len(x) for x in batch.column("letters").to_pylist()], np.int64)
        block = np.cumsum(sizes) // SLICE_TURNS
        for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(block)) + 1):
            if len(rows):
                part = batch.slice(rows[0], len(rows))
                joined = "".join(part.column("letters").to_pylist()).encode()
                yield part, np.frombuffer(joined, np.uint8).astype(np.int64) - ord(LETTERS[0]), sizes[rows]


def _piece_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, letters, sizes in _slices(batches):
        found = suffix_products(letters, sizes)[np.cumsum(sizes) - sizes].reshape(len(sizes), -1)
        yield pa.RecordBatch.from_arrays([part.column("conv_id"), part.column("start"), pa.array(found.tolist())], ["conv_id", "start", "matrix"])


def _costs_at_ends(pieces: pd.DataFrame) -> pd.DataFrame:
    """The cost of going on from each state at the end of each piece of one conversation."""
    pieces = pieces.sort_values("start", ascending=False)
    ends = [AT_END]
    for matrix in pieces["matrix"]:
        ends.append((np.array(matrix).reshape(STATES, STATES) + ends[-1]).min(1))
    return pd.DataFrame({"start": pieces["start"], "ends": [x.tolist() for x in ends[:-1]]})


def _states_at_borders(pieces: pd.DataFrame) -> pd.DataFrame:
    """The state in which the least path enters each piece of one conversation."""
    state, found = 0, []
    for start, ways in pieces.sort_values(["start", "entry"]).groupby("start", sort=True):
        found.append((start, state))
        state = dict(zip(ways["entry"], ways["final"]))[state]
    return pd.DataFrame(found, columns=["start", "entry"])


EDITED = "conv_id {id}, start long, entry int, final int, cost long, audit string, edits array<struct<row: long, role: string>>"


def _edit_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, letters, sizes in _slices(batches):
        first, last = (part.column(c).to_numpy(zero_copy_only=False) for c in ("is_first", "is_last"))
        ends = np.array([AT_END if x is None else x for x in part.column("ends").to_pylist()], np.int64)
        starts = np.array([(p, s) for p in range(len(sizes)) for s in range(1 if first[p] else STATES)], np.int64)
        cost, final, length, edit, turn, state = least_edits(letters, sizes, ends, last, starts)
        begin = part.column("start").to_numpy()[starts[:, 0]]
        audits = np.frombuffer(EDITS.encode(), np.uint8)[edit].tobytes().decode()
        bounds = np.r_[0, np.cumsum(length)]
        stays = edit != EDITS.index("D")
        rows = pa.array((turn + np.repeat(begin, length))[stays], mask=(edit == EDITS.index("I"))[stays])
        roles = pa.array(np.array(["", "system", "user", "assistant"], object)[np.where(edit == EDITS.index("K"), 0, state)[stays]], pa.string())
        kept = np.r_[0, np.cumsum(stays)][bounds].astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("conv_id").take(pa.array(starts[:, 0])), pa.array(begin), pa.array(starts[:, 1].astype(np.int32)),
                pa.array(final.astype(np.int32)), pa.array(cost), pa.array([audits[a:b] for a, b in zip(bounds, bounds[1:])], pa.string()),
                pa.ListArray.from_arrays(pa.array(kept), pa.StructArray.from_arrays([rows, roles], ["row", "role"])),
            ],
            ["conv_id", "start", "entry", "final", "cost", "audit", "edits"],
        )


def edited_pieces(pieces: DataFrame) -> DataFrame:
    """The chosen edits of every piece: conv_id, start, cost, audit and what becomes of its turns; stored."""
    id_type = pieces.schema["conv_id"].dataType.simpleString()
    cut = pieces.where(~(F.col("is_first") & F.col("is_last")))
    matrices = cut.select("conv_id", "start", "letters").mapInArrow(_piece_matrices, f"conv_id {id_type}, start long, matrix array<long>")
    ends = matrices.groupBy("conv_id").applyInPandas(_costs_at_ends, "start long, ends array<long>")
    ready = pieces.join(ends, "start", "left").select("conv_id", "start", "letters", "is_first", "is_last", "ends")
    edited = stored(ready.mapInArrow(_edit_pieces, EDITED.format(id=id_type)), "edited-pieces")
    borders = edited.join(cut.select("start"), "start", "left_semi").select("conv_id", "start", "entry", "final")
    borders = borders.groupBy("conv_id").applyInPandas(_states_at_borders, "start long, entry int")
    chosen = borders.select("start", F.col("entry").alias("chosen"))
    return edited.join(chosen, "start", "left").where(F.col("entry") == F.coalesce("chosen", F.lit(0))).drop("entry", "final", "chosen")


def repair_conversations(turns: DataFrame, piece_bits: int = PIECE_BITS) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of ``turns`` (conv_id, turn, role, text; more columns are left out), and a report.

    Repaired turns are (conv_id, place, turn, role, text) with ``place``
    rising within a conversation; inserted turns have no number and no text.
    The report has a row for each conv_id, a null one included: ``gaps`` in
    the numbers of its turns, its ``blank``, ``duplicate``, ``truncated`` turns
    (the first fault of each counts), ``illegal`` neighbours, and the ``cost``
    and ``audit`` of the cheapest edits: D, I, K or R for each. Without rows
    both are empty.
    """
    rows = numbered_turns(turns)
    pieces = stored(turn_pieces(turn_letters(rows), piece_bits), "turn-pieces")
    edited = stored(edited_pieces(pieces), "edits")

    kept = edited.select("conv_id", "start", F.posexplode("edits").alias("at", "edit"))
    place = F.struct("start", "at").alias("place")
    kept = kept.select("conv_id", place, F.col("edit.row").alias("row"), F.col("edit.role").alias("new_role"))
    role = F.when(F.col("new_role") == "", F.col("role")).otherwise(F.col("new_role")).alias("role")
    old = kept.where(F.col("row").isNotNull()).join(rows.drop("conv_id"), "row").select("conv_id", "place", "turn", role, "text")
    new = kept.where(F.col("row").isNull())
    new = new.select("conv_id", "place", F.lit(None).cast("long").alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text"))

    said = F.translate(F.concat("before", "letters"), LETTERS, "suax" * 4)
    legal = F.regexp_count(said, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    faults = {"truncated": "[E-H]", "blank": "[I-L]", "duplicate": "[M-P]"}
    counted = pieces.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("turns"), F.lit(0)).alias("gaps"),
        *[F.sum(F.regexp_count("letters", F.lit(p))).alias(c) for c, p in faults.items()],
        F.sum(F.length(said) - 1 - legal).alias("illegal"), F.min("start").alias("start"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("start", "audit", "cost")))
    audits = edited.groupBy("conv_id").agg(ordered.alias("parts")).select(
        F.col("parts")[0]["start"].alias("start"), F.col("parts")[0]["cost"].alias("cost"),
        F.array_join(F.transform("parts", lambda x: x["audit"]), "").alias("audit"),
    )
    report = counted.join(audits, "start")
    return old.unionByName(new), report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def text_digests(repaired: DataFrame) -> DataFrame:
    """conv_id and the SHA-256 of each conversation's ``role:text`` lines, hashed in order as they stream by."""
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now, state = [], None, None
        for batch in batches:
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv != now:
                    done += [] if state is None else [(now, state.hexdigest())]
                    now, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield from flush(done, batch.schema.field("conv_id").type)
            done = []
        if state is not None:
            yield from flush([(now, state.hexdigest())], batch.schema.field("conv_id").type)

    def flush(done: list[tuple], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], id_type), pa.array([x[1] for x in done], pa.string())], ["conv_id", "repaired_sha256"])

    lines = repaired.select("conv_id", "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "line").mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, piece_bits: int = PIECE_BITS) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of each repaired conversation.

    ``conversations`` (conv_id) may name more conversations than have rows
    left; these get zeros, an empty audit and the digest of an empty text.
    """
    repaired, report = repair_conversations(turns, piece_bits)
    ids = (turns if conversations is None else conversations).select("conv_id").distinct()
    same = lambda other: ids["conv_id"].eqNullSafe(other["conv_id"])
    digests = text_digests(repaired)
    found = reduce(lambda a, b: a.join(b, same(b), "left"), [report, digests], ids)
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    nothing = hashlib.sha256(b"").hexdigest()
    return found.select(
        ids["conv_id"], *[zero(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(nothing)).alias("repaired_sha256"),
    )
