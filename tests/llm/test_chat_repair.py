"""Repair of conversations against trying out all edits.  All messages are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from vitrine.llm.chat_repair import SharedEndings, repair_conversations, summarise_repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place long"


def tried_out(signature: str) -> tuple[int, str]:
    """The cheapest of all edits with at most two insertions."""
    per_message = []
    for letter in signature:
        penalty, choices = 5 * letter.isupper(), [(2, "D", "")]
        if letter != "x":
            choices += [(penalty, "K", letter.lower()), (1 + penalty, "R", "u"), (1 + penalty, "R", "a")]
        per_message.append(choices)
    insertions = [()] + [((p, r),) for p in range(len(signature) + 1) for r in "ua"]
    insertions += [(a + b) for a in insertions[1:] for b in insertions[1:] if a[0][0] <= b[0][0]]
    found = []
    for choice in itertools.product(*per_message):
        for inserted in insertions:
            steps = []
            for place in range(len(signature) + 1):
                steps += [(5, "I", r) for p, r in inserted if p == place]
                steps += choice[place:place + 1]
            if re.fullmatch("(s?(ua)+)?", "".join(r for _, _, r in steps)):
                found.append((sum(c for c, _, _ in steps), "".join(e for _, e, _ in steps)))
    return min(found)


def test_cheapest_edits_match_trying_out_all():
    endings = SharedEndings()
    signatures = ["".join(s) for n in range(3) for s in itertools.product("xsuaoSUAO", repeat=n)]
    rng = random.Random(1)
    signatures += ["".join(rng.choices("xsuaoSUAO", k=rng.randrange(3, 5))) for _ in range(150)]
    for signature in sorted(signatures, key=lambda s: s[::-1]):
        assert endings.edits(signature) == tried_out(signature), signature


def test_each_ending_is_worked_out_once():
    endings = SharedEndings()
    endings.edits("sua" + "ua" * 5000)
    first = endings.nodes[5000]
    assert endings.edits("oua" + "ua" * 5000) == (2, "D" + "K" * 10_002)
    assert endings.nodes[5000] is first


def plain_faults(rows):
    """Counts, signature and remaining rows of one conversation, message by message."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for _, t, r, x, *_ in rows),
                  key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).hexdigest()))
    seen, counts, signature = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, ""
    for _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        signature += "x" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        if fault:
            counts[fault] += 1
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *counts.values(), illegal), signature, rows


def test_conversations_match_plain_version(spark):
    rng = random.Random(2)
    rows = [(k % 40 if k % 41 else None, rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None]),
             rng.choice(["Yes.", "No!", "Well", " \n", None, "", "Is it? ", "é.\t", "Yes. And"]), "old", 7) for k in range(160)]
    found = {r.conv_id: r for r in summarise_repairs(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert set(found) == {r[0] for r in rows}
    for key, own in itertools.groupby(sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), key=lambda r: r[0]):
        counts, signature, ordered = plain_faults(list(own))
        cost, audit = SharedEndings().edits(signature)
        r = found[key]
        assert (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (*counts, cost, audit)
        kept, messages, out = len(audit) - audit.count("D"), iter(ordered), []
        for edit in audit:
            _, role, text = (None, None, "") if edit == "I" else next(messages)
            if edit != "D":
                out.append(f"{role if edit == 'K' else ('user', 'assistant')[(len(out) + kept) % 2]}:{text}")
        assert r.repaired_sha256 == hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_repaired_messages(spark):
    said = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 4, "user", "I am here."), (1, 5, "assistant", ""),
            (2, 1, "assistant", "Hi."), (2, 2, "assistant", "Hi!"), (3, 1, "user", " ")]
    repairs, repaired = repair_conversations(spark.createDataFrame([(*m, None, None) for m in said], SCHEMA))
    assert {r.conv_id: (r.cost, r.audit) for r in repairs.collect()} == {1: (5, "KKDRD"), 2: (1, "RK"), 3: (2, "D")}
    assert [tuple(r) for r in repaired.orderBy("conv_id", "place").collect()] == [
        (1, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hello?"), (1, 2, "R", "assistant", "I am here."),
        (2, 0, "R", "user", "Hi."), (2, 1, "K", "assistant", "Hi!")]


@pytest.mark.parametrize("turns", [0, 3000])
def test_none_and_long_conversations(spark, turns):
    rows = [(1, k, ("user", "assistant")[k % 2], f"{k}.", None, None) for k in range(turns)]
    found = summarise_repairs(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.cost, r.audit) for r in found] == ([(0, "K" * turns)] if turns else [])
