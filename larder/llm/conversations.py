"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn, or no turn at all. This module finds the cheapest edits that make one of
the given turns. The grammar's symbols say which turn came last before a span of rows and
after it, and every rule joins two neighbouring spans. A cell holds, for each symbol, the
cheapest edits of its span, where turns may be inserted before every row. Cells are filled
bottom-up by span length. Here every way of cutting a span in two gives the same cell, so
each level joins neighbours only and the work grows with the number of turns.

Rows are sorted over the whole table and handled in spans of bounded size. Only one letter
a row for its role and one for its fault are gathered per conversation, not the texts, so
one very long conversation is no problem.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.storage import stored

#: Costs of giving a turn another role, deleting it, inserting one, and keeping a cut-off one.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What came last: nothing, a system turn, a user's turn, an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns that may follow, by the first letter of their roles. All but a system turn can be made.
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
MADE = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
ENDS = (START, ASSISTANT)
#: Rows of the sorted table in one span.
SPAN = 1024

Cell = dict[tuple[int, int], tuple[int, str]]


def _offer(cell: Cell, key: tuple[int, int], edits: tuple[int, str]) -> None:
    if key not in cell or edits < cell[key]:
        cell[key] = edits


def _insertions() -> Cell:
    """Cheapest insertions from every symbol to every other."""
    cell: Cell = {}
    for first in FOLLOWS:
        last = first
        for count in range(len(FOLLOWS)):
            _offer(cell, (first, last), (count * INSERT, "I" * count))
            last = MADE[last][1]
    return cell


def _joined(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans: cheapest edits, and of equally cheap ones the first in ASCII order."""
    cell: Cell = {}
    for (first, middle), (cost, edits) in left.items():
        for last in FOLLOWS:
            if (middle, last) in right:
                more, further = right[middle, last]
                _offer(cell, (first, last), (cost + more, edits + further))
    return cell


@lru_cache
def _row(role: str, fault: str) -> Cell:
    """Cell of one row, with insertions before it."""
    cell: Cell = {}
    for state in FOLLOWS:
        _offer(cell, (state, state), (DELETE, "D"))
        if fault not in "bd":
            kept = TRUNCATED if fault == "t" else 0
            _offer(cell, (state, MADE[state][1]), (kept + REROLE, "R"))
            if role in FOLLOWS[state]:
                _offer(cell, (state, FOLLOWS[state][role]), (kept, "K"))
    return _joined(_insertions(), cell)


@lru_cache(maxsize=50_000)
def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and edits (Keep, Rerole, Delete, Insert) that make a sound conversation.

    ``roles`` has the first letter of every row's role, ``faults`` b (blank), d (duplicate),
    t (cut off) or another letter.
    """
    spans = [_row(role, fault) for role, fault in zip(roles, faults, strict=True)]
    while len(spans) > 1:
        spans = [_joined(a, b) if b else a for a, b in zip_longest(spans[::2], spans[1::2])]
    whole = _joined(spans[0], _insertions()) if spans else {(START, START): (0, "")}
    return min(whole[START, end] for end in ENDS if (START, end) in whole)


def turns_made(roles: str, edits: str) -> list[str]:
    """For every row, the turns it leaves: ``=`` itself, ``u`` or ``a`` itself in that role, ``U`` or ``A`` an inserted one.

    Turns inserted after the last row belong to that row.
    """
    rows, made, state, left = [], "", START, iter(roles)
    for edit in edits:
        if edit == "K":
            state, made = FOLLOWS[state][next(left)], made + "="
        elif edit == "D":
            next(left)
        else:
            role, state = MADE[state]
            made += role.upper() if edit == "I" else role
            if edit == "R":
                next(left)
        if edit != "I":
            rows.append(made)
            made = ""
    if made:
        rows[-1] += made
    return rows


REPAIR = T.StructType([
    T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
    T.StructField("made", T.ArrayType(T.ArrayType(T.StringType()))),
])


@F.arrow_udf(REPAIR)
def _repair(roles: pa.Array, faults: pa.Array) -> pa.Array:
    """Cost, edits and turns made per span of conversations that are given as lists of spans."""
    repairs = []
    for spans, wrong in zip(roles.to_pylist(), faults.to_pylist(), strict=True):
        whole = "".join(spans)
        cost, audit = cheapest_edits(whole, "".join(wrong))
        rows = iter(turns_made(whole, audit))
        repairs.append({"cost": cost, "audit": audit, "made": [list(islice(rows, len(span))) for span in spans]})
    made = pa.list_(pa.list_(pa.string()))
    return pa.array(repairs, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("made", made)]))


def _faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, a letter for the role and one for the first fault of every row of the sorted table."""
    role = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("-")
    rows = turns.select(
        "conv_id", "place", role.alias("role"),
        F.md5(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("digest"),
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("cut"),
    )
    copy = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("place")) > 1
    fault = F.when(F.col("blank"), "b").when(F.col("copy"), "d").when(F.col("cut"), "t").otherwise("-")
    return rows.withColumn("copy", copy).select("conv_id", "place", "role", fault.alias("fault"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the turns after the repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows
    are taken by turn, null turns first, those of one turn by role and text.
    Null roles and texts count as empty, and rows with a null ``conv_id`` form one
    conversation. A row's first fault counts: blank text, a role and text that an earlier row
    has, text without a closing mark. Blank and repeated rows are always deleted. Only the
    first letters of roles matter to the order of turns.

    The first table has per conversation ``gaps`` (turn numbers missing between the lowest and
    the highest), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbours that can't
    follow each other), ``cost`` and ``audit``, the first letters of the edits in order. The
    second has the remaining turns: ``conv_id``, ``place`` and ``step``, which order them,
    ``role``, ``text`` and ``edit`` (kept, reroled or inserted). Empty tables give empty tables.
    """
    given = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The start of a text is enough to spread rows, and keeps the samples that Spark takes small.
    spread = given.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(50)))
    table = stored(spread.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")
    span = F.floor(F.col("place") / SPAN)
    letters = _faults(table).groupBy("conv_id", span.alias("span")).agg(F.sort_array(F.collect_list(F.struct("place", "role", "fault"))).alias("rows"))
    spans = letters.select("conv_id", F.struct(F.col("rows.place")[0].alias("first"), F.array_join("rows.role", "").alias("roles"),
                                               F.array_join("rows.fault", "").alias("faults")).alias("span"))
    whole = spans.groupBy("conv_id").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    repaired = stored(whole.withColumn("repair", _repair("spans.roles", "spans.faults")), "repairs")

    roles, faults = F.array_join("spans.roles", ""), F.array_join("spans.faults", "")
    legal = F.regexp_count(roles, F.lit("s(?=u)|u(?=a)|a(?=u)"))
    numbers = table.groupBy(F.col("conv_id").alias("id")).agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    counts = [F.regexp_count(faults, F.lit(letter)).cast("long").alias(name) for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    summary = repaired.join(numbers, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", F.coalesce("gaps", F.lit(0).cast("long")).alias("gaps"), *counts,
        (F.char_length(roles) - 1 - legal).cast("long").alias("illegal"), "repair.cost", "repair.audit",
    )

    edits = repaired.select(F.col("conv_id").alias("id"), F.inline(F.arrays_zip(F.col("spans.first").alias("first"), F.col("repair.made").alias("made"))))
    same_span = F.col("conv_id").eqNullSafe(F.col("id")) & (span == F.floor(F.col("first") / SPAN))
    made = F.split(F.get("made", (F.col("place") - F.col("first")).cast("int")), "")
    kept = table.join(edits, same_span).select("conv_id", "place", "role", "text", F.posexplode(made).alias("step", "kind")).where("kind <> ''")
    inserted = F.col("kind").isin("U", "A")
    remaining = kept.select(
        "conv_id", "place", "step",
        F.when(F.col("kind") == "=", F.col("role")).when(F.lower("kind") == "u", "user").otherwise("assistant").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(F.col("kind") == "=", "kept").when(inserted, "inserted").otherwise("reroled").alias("edit"),
    )
    return summary, remaining


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and the SHA-256 of its ``role:text`` lines, in the order of ``place`` and ``step``.

    A task reads its conversations as a stream, so it holds no more than a batch of rows.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, text = None, None
        for batch in batches:
            ids, done = batch.column("conv_id"), []
            for name, line in zip(ids.to_pylist(), batch.column("line").to_pylist(), strict=True):
                if text is None or name != current:
                    if text is not None:
                        done.append((current, text.hexdigest()))
                    current, text = name, hashlib.sha256(line.encode())
                else:
                    text.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], ids.type), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if text is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], ids.type), pa.array([text.hexdigest()])], ["conv_id", "sha256"])

    lines = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", F.concat_ws(":", "role", "text").alias("line"))
    return lines.mapInArrow(digest, T.StructType([lines.schema["conv_id"], T.StructField("sha256", T.StringType())]))
