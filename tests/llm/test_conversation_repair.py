"""Repaired conversations against a search that keeps every audit as a plain string. All messages are made up."""

import hashlib
import random
import re

import pytest

from cubewright.llm import conversation_repair as repair

SPACE = " \t\n\x0b\f\r"


def _search(messages):
    """Cheapest audit by trying all edits, inserted messages included: (cost, audit, lines)."""
    def inserted(best):
        for _ in range(3):
            for state in list(best):
                cost, audit, lines = best[state]
                due = "a" if state == "u" else "u"
                new = (cost + 5, audit + "I", [*lines, "assistant:" if due == "a" else "user:"])
                if due not in best or new[:2] < best[due][:2]:
                    best[due] = new
        return best

    best = inserted({"": (0, "", [])})
    for role, text, fault in messages:
        after = {}

        def offer(state, new):
            if state not in after or new[:2] < after[state][:2]:
                after[state] = new

        for state, (cost, audit, lines) in best.items():
            offer(state, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault == "truncated" else 0
            due = "a" if state == "u" else "u"
            if role[:1] == due or (state == "" and role[:1] == "s"):
                offer(role[:1], (cost + extra, audit + "K", [*lines, f"{role}:{text}"]))
            offer(due, (cost + extra + 1, audit + "R", [*lines, ("assistant:" if due == "a" else "user:") + text]))
        best = inserted(after)
    return min((best[s] for s in ("", "a") if s in best), key=lambda b: b[:2])


def _expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows),
                  key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).digest()))
    seen, messages = set(), []
    for _, role, text in rows:
        end = text.rstrip(SPACE)
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else
                 "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
        messages.append((role, text, fault))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, lines = _search(messages)
    faults = [m[2] for m in messages]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), "\n".join(lines)


def _conversations():
    rng = random.Random(5)
    texts = ["Fine.", "Yes!", "Really? ", "cut off", "", " \n", None, "Ünï.", "so on\t"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    out = {c: [(rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts) or None) for _ in range(rng.randrange(1, 14))]
           for c in range(80)}
    out[90] = [(k, "assistant" if k % 2 else "user", f"Message {k}.") for k in range(400)]
    out[91] = [(3, "user", "Same.")] * 30
    out[92] = [(0, "user", "long " * 50_000 + "."), (1, "assistant", "Short.")]
    out[None] = [(0, "user", "No id."), (1, "assistant", "None.")]
    return out


@pytest.mark.parametrize("run", [8192, 4])
def test_reports_and_texts_equal_plain_search(spark, monkeypatch, run):
    monkeypatch.setattr(repair, "RUN", run)
    conversations = _conversations()
    rows = [(c, t, r, x, "n", "n") for c, messages in conversations.items() for t, r, x in messages]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string, conv string")
    result = repair.repair_conversations(turns)
    want = {c: _expected(m) for c, m in conversations.items()}
    assert {r[0]: tuple(r)[1:] for r in result.report.collect()} == {c: w[0] for c, w in want.items()}
    digests = {r.conv_id: r.digest for r in repair.conversation_digests(result.messages).collect()}
    assert digests == {c: hashlib.sha256(w[1].encode()).hexdigest() for c, w in want.items() if w[1]}


def test_no_conversations(spark):
    result = repair.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert result.report.count() == 0 and result.messages.count() == 0


@pytest.mark.parametrize("modulus", [repair.MODULUS, 2])  # 2: hashes say next to nothing
def test_long_audits_with_colliding_hashes(monkeypatch, modulus):
    monkeypatch.setattr(repair, "MODULUS", modulus)
    rng = random.Random(modulus)
    names = ["system", "user", "assistant", "tool"]
    for _ in range(60):
        kinds = "".join(rng.choice("abcdefghijkldgdgdg") for _ in range(rng.randrange(1, 200)))
        messages = [(names[(ord(k) - 97) // 3], "x", ("", "truncated", "blank")[(ord(k) - 97) % 3]) for k in kinds]
        cost, audit, _ = _search(messages)
        size = rng.choice([7, 50, 1000])
        found, edits = repair.cheapest_edits([kinds[k:k + size] for k in range(0, len(kinds), size)])
        assert (found, re.sub("[UA]", "R", "".join(edits))) == (cost, audit)


def test_cheap_insertions_are_refused():
    with pytest.raises(ValueError):
        repair.cheapest_edits(["d"], repair.Costs(insert=4))
