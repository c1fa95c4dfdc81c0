"""Repair of conversations; all messages are made up for the tests."""

import hashlib
import itertools
import re

import pytest

from vitrine.llm import dialogue

MESSAGES = [("system", "Be brief."), ("user", "Why?"), ("assistant", "So it is."), ("user", "cut o"), ("tool", "42."),
            ("assistant", " \t"), ("assistant", "no end"), ("", "Anyone?")]


def _faults(rows):
    seen, out = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        out.append("blank" if not words else "duplicate" if (role, text) in seen else None if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _applied(rows, edits):
    """Cost and repaired messages of an edit text, by every choice of new roles; None if it doesn't fit."""
    faults, found = _faults(rows), []
    if sum(e != "I" for e in edits) != len(rows):
        return None
    free = sum(e in "RI" for e in edits)
    for roles in itertools.product(("user", "assistant"), repeat=free):
        roles, left, cost, out = iter(roles), iter(zip(rows, faults)), 0, []
        for edit in edits:
            if edit == "I":
                cost += 5
                out.append((next(roles), ""))
                continue
            (role, text), fault = next(left)
            if edit == "D":
                cost += 2
                continue
            if fault in ("blank", "duplicate"):
                break
            cost += 5 * (fault == "truncated") + (edit == "R")
            out.append((next(roles) if edit == "R" else role, text))
        else:
            if all(role for role, _ in out) and re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in out)):
                found.append((cost, edits, out))
    return min(found, default=None)


def _brute(rows):
    tried = (_applied(rows, "".join(e)) for n in range(len(rows), len(rows) + 3) for e in itertools.product("DIKR", repeat=n))
    return min(x for x in tried if x is not None)


@pytest.mark.parametrize("first_block", [64, 1])
def test_equals_brute_force(frame, monkeypatch, first_block):
    monkeypatch.setattr(dialogue, "FIRST_BLOCK", first_block)
    cases = [list(c) for n in (1, 2, 3) for c in itertools.product(MESSAGES, repeat=n)][::5] + [
        [MESSAGES[i] for i in c] for c in ((1, 2, 1, 2), (2, 0, 1, 1), (1, 3, 2, 4), (6, 1, 6, 2), (0, 1, 2, 2))]
    rows = [(i, t, role, text, "x") for i, case in enumerate(cases) for t, (role, text) in enumerate(case)]
    found = dialogue.report(dialogue.repair(frame(rows, "conv_id int, turn int, role string, text string, costs string"))).collect()
    assert len(found) == len(cases)
    for r in found:
        cost, edits, out = _brute(cases[r.conv_id])
        assert (r.cost, r.audit) == (cost, edits), cases[r.conv_id]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in out).encode()).hexdigest()
        faults = _faults(cases[r.conv_id])
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))


def test_long_conversation_is_repaired_in_blocks(frame):
    """Thousands of sound messages with one answer missing and one message landed five times."""
    rows = [("x", t, ("user", "assistant")[t % 2], f"Line {t}.") for t in range(6000) if t != 3001]
    rows += [("x", 5000, "user", "Line 5000.")] * 4
    found = dialogue.repair(frame(rows, "conv_id string, turn long, role string, text string"))
    summary = dialogue.report(found).first()
    assert summary.gaps == 1 and summary.duplicate == 4 and summary.illegal == 5
    assert summary.cost == 2 + 8 and summary.audit.count("D") == 5 and len(summary.audit) == len(rows)
    kept = [r.role for r in found.collect() if r.edit != "D"]
    assert kept[:1] == ["user"] and len(kept) == len(rows) - 5


def test_nulls_and_empty_table(frame):
    schema = "conv_id long, turn long, role string, text string"
    assert dialogue.report(dialogue.repair(frame([], schema))).count() == 0
    rows = [(None, None, None, None), (None, None, "user", "So?"), (None, 4, "assistant", "Yes."), (7, None, "user", None)]
    found = {r.conv_id: r for r in dialogue.report(dialogue.repair(frame(rows, schema))).collect()}
    assert (found[None].audit, found[None].gaps, found[None].blank) == ("DKK", 0, 1)
    assert (found[7].audit, found[7].cost, found[7].gaps) == ("D", 2, 0)
