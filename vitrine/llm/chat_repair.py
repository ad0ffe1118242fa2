"""Repair the structure of conversations with the cheapest edits.

A sound conversation may start with a system message and goes on with a user and an assistant
message in turn.  Messages can be kept, given another role or deleted, and empty ones inserted.

What an edit costs depends only on a message's role and faults, so each conversation is written
as a *signature* with one letter for each message.  From any message on, the cheapest edits depend
only on the rest of the signature and on the last role before it.  So signatures are compared from
their ends: each different ending is one node of an automaton that all conversations share, and is
worked out once for each last role.  Sorting the reversed signatures brings equal endings together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import materialize

#: What edits cost, and what it costs to leave a message in that breaks off.
DELETE, REROLE, INSERT, LEAVE_TRUNCATED = 2, 1, 5, 5
#: Where a conversation can stand: before all messages, or after one of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: For each role's initial, where it may follow and where that leads.
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The role that a changed or inserted message gets, and where it leads.
TURN = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_NEVER = 1 << 40


def _with_inserts(options: list[tuple[int, str]]) -> tuple[tuple[int, ...], str]:
    """Costs and first edits from each state, given those that insert nothing here."""
    best = list(options)
    for state in (USER, ASSISTANT, SYSTEM, START):  # one insertion is enough between these two, and the others build on them
        follow = options if state in (USER, ASSISTANT) else best
        best[state] = min(options[state], (follow[TURN[state]][0] + INSERT, "I"))
    return tuple(cost for cost, _ in best), "".join(edit or "." for _, edit in best)


_END = _with_inserts([(0, ""), (_NEVER, ""), (_NEVER, ""), (0, "")])


@lru_cache(maxsize=1 << 16)
def _before(letter: str, costs: tuple[int, ...]) -> tuple[tuple[int, ...], str]:
    """Costs and first edits from each state before a message, given the costs after it; of equal costs the first letter wins."""
    role, penalty = letter.lower(), LEAVE_TRUNCATED * letter.isupper()
    options = []
    for state in range(4):
        choices = [(DELETE + costs[state], "D")]
        if letter != "x":
            choices.append((REROLE + penalty + costs[TURN[state]], "R"))
            if state in MOVES.get(role, ()):
                choices.append((penalty + costs[MOVES[role][state]], "K"))
        options.append(min(choices))
    return _with_inserts(options)


class SharedEndings:
    """The cheapest edits of signatures; an ending that a signature shares with the one before it is not worked out again."""

    def __init__(self):
        self.ending = ""
        self.nodes = [(0, *_END)]  # for each length: least cost, what each state costs beyond it, first edit from each state

    def edits(self, signature: str) -> tuple[int, str]:
        """The cost of the cheapest edits, and their initials: of equally cheap ones, the alphabetically first."""
        ending = signature[::-1]
        shared = len(commonprefix([self.ending, ending]))
        del self.nodes[shared + 1:]
        for letter in ending[shared:]:
            base, costs, _ = self.nodes[-1]
            costs, edits = _before(letter, costs)
            self.nodes.append((base + min(costs), tuple(c - min(costs) for c in costs), edits))
        self.ending, state, left, audit = ending, START, len(ending), []
        while (edit := self.nodes[left][2][state]) != ".":
            audit.append(edit)
            if edit in "RI":
                state = TURN[state]
            elif edit == "K":
                state = MOVES[ending[left - 1].lower()][state]
            left -= edit != "I"
        return self.nodes[-1][0] + self.nodes[-1][1][START], "".join(audit)


def _in_order(messages: DataFrame) -> tuple[DataFrame, list]:
    """The messages without NULL roles and texts, and what they are sorted by within a conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))
    rows = messages.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text)
    return rows.withColumn("digest", F.sha2("text", 256)), [F.asc_nulls_first("turn"), "role", "digest"]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def read_signatures(messages: DataFrame) -> DataFrame:
    """One row for each conversation: its faults counted, and its ``signature``.

    Columns: ``conv_id``; ``gaps`` (turn numbers missing between the first and the last);
    ``blank``, ``duplicate`` and ``truncated`` (messages by their first fault); ``illegal``
    (neighbours whose roles can't follow each other).

    Each conversation is read message by message; only its signature is held.
    """
    rows, order = _in_order(messages)
    last = F.substring(F.rtrim(F.col("text"), F.lit(_WHITE_SPACE)), -1, 1).alias("last")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("last") == "", "blank").when(again, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    rows = (rows.select("conv_id", "turn", "role", "digest", last).repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", *order).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, schema = None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *((c, pa.int64()) for c in COUNTS), ("signature", pa.string())])
            done = []
            for conv_id, *message in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conversation is None or conversation.conv_id != conv_id:
                    done += [conversation.summary()] if conversation else []
                    conversation = _Conversation(conv_id)
                conversation.add(*message)
            yield _batch(done, schema)
        if conversation:
            yield _batch([conversation.summary()], schema)

    kind = messages.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in COUNTS)}, signature string")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


class _Conversation:
    """What is known of a conversation while its messages go by in order."""

    def __init__(self, conv_id):
        self.conv_id, self.counts, self.letters = conv_id, dict.fromkeys(COUNTS, 0), bytearray()
        self.turn = self.initial = None

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if fault:
            self.counts[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None and self.turn is not None:
            self.counts["gaps"] += max(0, turn - self.turn - 1)
        letter = initial if initial in MOVES else "o"
        self.letters += ("x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter).encode()
        self.turn, self.initial = turn, initial

    def summary(self) -> tuple:
        return self.conv_id, *self.counts.values(), self.letters.decode()


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """The cheapest edits of each different ``signature``: their ``cost``, and their initials in ``audit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = SharedEndings()
        schema = pa.schema([("signature", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])
        for batch in batches:
            yield _batch([(s, *endings.edits(s)) for s in batch.column(0).to_pylist()], schema)

    end = F.reverse("signature")
    return (signatures.select("signature").distinct().repartitionByRange(end).sortWithinPartitions(end)
            .mapInArrow(run, "signature string, cost long, audit string"))


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The faults and cheapest repair of each conversation, and the repaired messages.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; roles count by their first letter,
    s, u or a.  A sound conversation is empty, or an optional system message followed by at
    least one user and assistant message in turn.  A message can be

    * kept (K), which costs nothing,
    * re-roled to user or assistant (R) for 1,
    * deleted (D) for 2, which blank and repeated messages must be,
    * or, where one is missing, inserted without text (I) for 5.

    Leaving in a message that breaks off (its last character is none of ``.!?``) costs 5 more.

    The first result has a row for each conversation: ``conv_id``, the counts of
    ``read_signatures``, ``cost`` and ``audit`` (the edits' initials in order; of equally cheap
    edits, the alphabetically first).  The second has the repaired messages: ``conv_id``,
    ``place`` (from 0), ``edit``, ``role`` and ``text``, with each conversation's rows together
    and in order.

    Messages go by turn, NULL turns first, then by role and text.  A NULL role or text counts as
    one space, and messages with a NULL ``conv_id`` as one conversation.  Other columns are
    ignored.  An empty table gives two empty results.
    """
    summaries = materialize(read_signatures(messages), "chat-signatures")
    # stored before the join, so that adaptive execution can split a signature that very many conversations have
    plans = materialize(plan_repairs(summaries), "chat-repairs")
    repairs = materialize(summaries.join(plans, "signature").drop("signature"), "repaired-chats")
    rows, order = _in_order(messages)
    audits = repairs.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
                            F.lit("").alias("digest"), "audit")
    both = rows.withColumn("audit", F.lit(None).cast("string")).union(audits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each conversation's edits come first, then its messages."""
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
            done = []
            for conv_id, role, text, audit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if audit is not None:
                    edits, at, place = audit, 0, 0
                    odd = (len(audit) - audit.count("D")) % 2  # then the first message is the system's
                else:
                    edit, at = edits[at], at + 1
                    if edit != "D":
                        done.append((conv_id, place, edit, role if edit == "K" else ROLES[(place + odd) % 2], text))
                        place += 1
                while edits[at:at + 1] == "I":
                    done.append((conv_id, place, "I", ROLES[(place + odd) % 2], ""))
                    at, place = at + 1, place + 1
            yield _batch(done, schema)

    kind = messages.schema["conv_id"].dataType.simpleString()
    repaired = (both.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("audit"), *order)
                .select("conv_id", "role", "text", "audit")
                .mapInArrow(run, f"conv_id {kind}, place long, edit string, role string, text string"))
    return repairs, repaired


ROLES = ("user", "assistant")


def digest_conversations(messages: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text``; its rows must come together and in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, digest, schema = None, None, None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), ("sha256", pa.string())])
            done = []
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if digest is None or conv_id != conversation:
                    done += [(conversation, digest.hexdigest())] if digest else []
                    conversation, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield _batch(done, schema)
        if digest:
            yield _batch([(conversation, digest.hexdigest())], schema)

    kind = messages.schema["conv_id"].dataType.simpleString()
    return messages.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, sha256 string")


def summarise_repairs(messages: DataFrame) -> DataFrame:
    """``repair_conversations`` as one row for each conversation, with a digest of its repaired messages."""
    repairs, repaired = repair_conversations(messages)
    digests = digest_conversations(repaired).withColumnRenamed("conv_id", "of")
    return repairs.join(digests, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(
        *repairs.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
