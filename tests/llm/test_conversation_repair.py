"""Repaired conversations against a search of all edits, on made-up turns."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from martforge.llm import conversation_repair as cr

SOUND = re.compile(r"(s?(ua)+)?")


@lru_cache(None)
def all_edits(turns, roles=""):
    """Every (cost, letters, roles) that makes a sound conversation with at most two inserted turns in a row."""
    found = []
    for inserted in ("", "u", "a", "ua", "au"):
        now, cost, letters = roles + inserted, 5 * len(inserted), "I" * len(inserted)
        if not SOUND.fullmatch(now) and not re.fullmatch(r"s?(ua)*u?", now):
            continue
        if not turns:
            found += [(cost, letters, now)] if SOUND.fullmatch(now) else []
            continue
        initial, fault = turns[0]
        ways = [("D", "", 2)]
        if fault not in ("blank", "duplicate"):
            late = 5 * (fault == "truncated")
            ways += [("K", initial, late), ("R", "u", 1 + late), ("R", "a", 1 + late)]
        for letter, role, price in ways:
            found += [(cost + price + c, letters + letter + l, r) for c, l, r in all_edits(turns[1:], now + role)]
    return [min(found)] if found else []


def expected(rows):
    """The report of one conversation's (turn, role, text), worked out plainly."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.rstrip(cr.BLANKS)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, roles = all_edits(tuple((r[1][:1] if r[1][:1] in {*"sua"} else "?", f) for r, f in zip(rows, faults)))[0]
    left, out, names = iter(rows), [], {"u": "user", "a": "assistant"}
    roles = iter(roles)
    for edit in audit:
        _, role, text = next(left) if edit != "I" else (0, "", "")
        if edit != "D":
            new = next(roles)
            out.append(f"{role if edit == 'K' else names[new]}:{text}")
    return (gaps, *[faults.count(f) for f in cr.FAULTS], illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("piece_bits", [1, 14])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, piece_bits):
    monkeypatch.setattr(cr, "PIECE_BITS", piece_bits)
    rng = random.Random(piece_bits)
    texts = ["Yes.", "No!", "Why?  \n", "cut off", "", " \t", None, "é🙂.", "Yes. "]
    rows = []
    for conv in range(250):
        for turn in range(rng.randrange(1, 8)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            row = (conv, rng.choice([turn, turn, turn + 3, None]), role, rng.choice(texts[:3]) + str(turn) * rng.randrange(2) if rng.random() < .6 else rng.choice(texts))
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [(None, None, None, None), (None, 1, "user", "Hi.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "0 as at")
    every = df.select("conv_id").union(spark.createDataFrame([(999,)], "conv_id long"))
    repaired = cr.repair_conversations(df)
    assert repaired.count() == len(rows)
    found = {r[0]: tuple(r[1:]) for r in cr.repair_reports(repaired, every).collect()}
    assert found.pop(999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert found == {conv: expected([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert cr.repair_reports(cr.repair_conversations(df), df).collect() == []
