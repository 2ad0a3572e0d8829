"""Repair of chat transcripts: one optional system turn, then user and assistant by turns.

Each row of a conversation is kept, given another role, or deleted; turns without text can be
inserted. The cheapest edits come from weighted CYK parsing. The grammar's symbols stand for
stretches of a well-formed conversation, told apart by their first and last role. Its rules
are in Chomsky normal form: a stretch is one row, or two shorter stretches whose roles may
meet. A chart cell holds the cheapest way to read a span of rows as each symbol, spans are
combined by growing length, and every cell is closed over insertions at either end.

Conversations whose rows have the same roles and faults need the same edits, so only
distinct shapes are parsed. Texts are then rewritten as they stream by, in order: a task
holds the outline of one conversation, never its texts.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendmill.llm.storage import stored

KEEP, REROLE, DELETE, INSERT = ("K", 0), ("R", 2), ("D", 3), ("I", 2)
TRUNCATED_COST = 1

# Rows parsed in one chart. A longer conversation is cut into spans whose results are parsed again.
CHART_ROWS = 32

MAY_MEET = {"su", "ua", "au"}
# A symbol is the first and last role of a stretch; the empty stretch is "".
WELL_FORMED = ("", "ua", "sa")

OUTLINES = ("conv_id long, shape string, gaps long, blank long, duplicate long, truncated long, illegal long")
REPAIRED = "conv_id long, position long, role string, text string, edit string"

Cell = dict[str, tuple[int, str]]


def combined(left: Cell, right: Cell, into: Cell) -> None:
    """Put every stretch that starts in ``left`` and ends in ``right`` into a cell, if it is the best."""
    for a, (cost_a, edits_a) in left.items():
        for b, (cost_b, edits_b) in right.items():
            if a and b:
                if a[1] + b[0] not in MAY_MEET:
                    continue
                symbol = a[0] + b[1]
            else:
                symbol = a or b
            found = (cost_a + cost_b, edits_a + edits_b)
            if symbol not in into or found < into[symbol]:
                into[symbol] = found


# What insertions alone can make.
INSERTED: Cell = {"": (0, "")} | {r + r: (INSERT[1], INSERT[0]) for r in "ua"} | {r: (2 * INSERT[1], 2 * INSERT[0]) for r in ("ua", "au")}


def closed(cell: Cell) -> Cell:
    """A cell with insertions before and after its stretches."""
    for _ in range(2):
        combined(INSERTED, dict(cell), cell)
        combined(dict(cell), INSERTED, cell)
    return cell


def row_cell(mark: str) -> Cell:
    """The readings of one row, given by its mark in a shape (see ``outline``)."""
    cell: Cell = {"": (DELETE[1], DELETE[0])}
    if mark != "-":
        extra, role = (TRUNCATED_COST if mark.isupper() else 0), mark.lower()
        cell |= {r + r: (REROLE[1] + extra, REROLE[0]) for r in "ua"}
        if role in "sua":
            cell[role + role] = (KEEP[1] + extra, KEEP[0])
    return closed(cell)


def parse(cells: list[Cell]) -> Cell:
    """The chart cell of all rows, from the cells of single rows."""
    while len(cells) > CHART_ROWS:
        cells = [parse(cells[n:n + CHART_ROWS]) for n in range(0, len(cells), CHART_ROWS)]
    chart = {(n, n + 1): cell for n, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for start in range(len(cells) - length + 1):
            cell: Cell = {}
            for middle in range(start + 1, start + length):
                combined(chart[start, middle], chart[middle, start + length], cell)
            chart[start, start + length] = closed(cell)
    return chart[0, len(cells)] if cells else dict(INSERTED)


def cheapest_edits(shape: str) -> tuple[int, str]:
    """Cost and edits (first letters, in order) that make a conversation well formed.

    Of equally cheap edits the least in ASCII order are taken.
    """
    cell = parse([row_cell(mark) for mark in shape])
    return min(cell[symbol] for symbol in WELL_FORMED if symbol in cell)


def _ordered(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *keys)


def _conversations(batches):
    """Consecutive rows with one conv_id, as a row iterator each."""
    from itertools import groupby

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return groupby(rows, key=lambda row: row[0])


def _batches(rows, schema: pa.Schema, characters: int = 1 << 22):
    """Arrow batches of rows, cut by the length of their texts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, str))
        if size >= characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def row_mark(role: Column, text: Column) -> Column:
    """'-' for a blank row, else its role's initial ('x': none of s, u, a), upper case if truncated."""
    end = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    initial = F.substring(role, 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return F.when(end == "", "-").when(end.isin(".", "!", "?"), known).otherwise(F.upper(known))


def outline(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its shape (a mark per row, '-' where it must go) and its faults.

    ``conversations`` has conv_id, turn, role, mark and digest (of the text).
    """
    def summarise(batches):
        def rows():
            for conv_id, members in _conversations(batches):
                shape, seen, turns, last = [], set(), [], None
                faults = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
                for _, turn, role, digest, mark in members:
                    if turn is not None and (not turns or turns[-1] != turn):
                        turns.append(turn)
                    repeated = (role, digest) in seen
                    seen.add((role, digest))
                    fault = "blank" if mark == "-" else "duplicate" if repeated else "truncated" if mark.isupper() else None
                    if fault:
                        faults[fault] += 1
                    shape.append("-" if repeated else mark)
                    if last is not None and last + role[:1] not in MAY_MEET:
                        faults["illegal"] += 1
                    last = role[:1]
                gaps = turns[-1] - turns[0] + 1 - len(turns) if turns else 0
                yield conv_id, "".join(shape), gaps, *faults.values()

        names = [field.split()[0] for field in OUTLINES.split(", ")]
        yield from _batches(rows(), pa.schema([(name, pa.string() if name == "shape" else pa.int64()) for name in names]))

    return _ordered(conversations.select("conv_id", "turn", "role", "digest", "mark"), "turn", "role", "digest").mapInArrow(summarise, OUTLINES)


def diagnose(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation, and the cheapest edits that repair it.

    Takes conv_id, turn, role and text; returns conv_id, gaps (missing turn numbers), blank,
    duplicate and truncated (rows, by their first such fault), illegal (neighbouring roles
    that may not meet), cost and audit (K, R, D or I for each edit: keep, change the role,
    delete, insert). Rows are taken by turn, null first; rows that share a turn come by role,
    then in an order that depends on their texts only. Null roles and texts count as one space.
    """
    return _diagnosed(_prepared(conversations))


def _prepared(conversations: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit(" ")) for name in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return stored(rows.withColumns({"digest": F.unhex(F.sha2("text", 256)), "mark": row_mark(F.col("role"), F.col("text"))}), "conversation-rows")


def _diagnosed(rows: DataFrame) -> DataFrame:
    def parsed(batches):
        for batch in batches:
            shapes = batch.column(0).to_pylist()
            found = [cheapest_edits(shape) for shape in shapes]
            yield pa.RecordBatch.from_pydict({"shape": batch.column(0), "cost": pa.array([c for c, _ in found], pa.int64()),
                                              "audit": pa.array([a for _, a in found], pa.string())})

    outlines = stored(outline(rows), "conversation-outlines")
    # Shapes are few bytes but much work, so they are dealt to as many tasks as a shuffle has.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edits = stored(outlines.select("shape").distinct().repartition(tasks).mapInArrow(parsed, "shape string, cost long, audit string"), "conversation-edits")
    return stored(outlines.join(edits, "shape").drop("shape"), "conversation-faults")


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired rows of all conversations, and what ``diagnose`` says about them.

    Repaired rows have conv_id, position (from 0), role, text and edit. Rows of a conversation
    stand together in their order, within one partition. Inserted turns have an empty text. A
    conversation of which nothing is left has no repaired rows, but keeps its diagnosis.
    """
    def rewrite(batches):
        def rows():
            for conv_id, members in _conversations(batches):
                edits, position, speaks = next(members)[-1], 0, 0
                for edit in edits:
                    _, role, text, _ = next(members) if edit != "I" else (None, None, "", None)
                    if edit == "D":
                        continue
                    if edit != "K":
                        role = ("user", "assistant")[speaks % 2]
                    speaks += role[:1] != "s"
                    yield conv_id, position, role, text, edit
                    position += 1

        yield from _batches(rows(), pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), *((n, pa.string()) for n in ("role", "text", "edit"))]))

    rows = _prepared(conversations)
    faults = _diagnosed(rows)
    # The edits of a conversation travel ahead of its rows.
    none = F.lit(None)
    heads = faults.select("conv_id", F.lit(False).alias("row"), none.cast("long").alias("turn"), none.cast("string").alias("role"),
                          none.cast("binary").alias("digest"), none.cast("string").alias("text"), F.col("audit").alias("edits"))
    marked = rows.select("conv_id", F.lit(True).alias("row"), "turn", "role", "digest", "text", none.cast("string").alias("edits"))
    together = _ordered(heads.unionByName(marked), "row", "turn", "role", "digest")
    return together.select("conv_id", "role", "text", "edits").mapInArrow(rewrite, REPAIRED), faults


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines: conv_id, digest.

    ``repaired`` comes from ``repair``. Its rows are hashed as they come, so a conversation is
    never put together in memory.
    """
    def digest(batches):
        def rows():
            for conv_id, members in _conversations(batches):
                total = sha256()
                for n, (_, role, text) in enumerate(members):
                    total.update(("\n" * (n > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                yield conv_id, total.hexdigest()

        yield from _batches(rows(), pa.schema([("conv_id", pa.int64()), ("digest", pa.string())]))

    return repaired.select("conv_id", "role", "text").mapInArrow(digest, "conv_id long, digest string")
