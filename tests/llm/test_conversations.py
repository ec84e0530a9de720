"""Repaired conversations against a search of all edits, and their texts. All turns are made up for the test."""

import hashlib
import heapq
import random
import re

from faultlens.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, position int"


def by_exhaustion(turns):
    """The cheapest edits by a plain best-first search over whole edit strings."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        for role in "ua":
            heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
            if turn != "x":
                more = 5 if turn in "SUA+" else 0
                heapq.heappush(queue, (cost + more, edits + "K", at + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + more + 1, edits + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_first_in_order(monkeypatch):
    draw = random.Random(4)
    cases = ["", "s", "u", "a", "ss", "x", "uaua", "suaua", "aua", "UA"]
    cases += ["".join(draw.choices("suaUA-+x", [1, 8, 8, 1, 1, 1, 1, 2], k=draw.randint(1, 7))) for _ in range(150)]
    expected = [by_exhaustion(turns) for turns in cases]
    for stretch in (16, 1, 3):
        monkeypatch.setattr(conversations, "_STRETCH", stretch)
        assert [conversations.cheapest_edits(turns) for turns in cases] == expected


def test_long_conversations_take_linear_time():
    turns = "".join(random.Random(1).choices("uaUx-", [10, 10, 1, 1, 1], k=20_000))
    cost, edits = conversations.cheapest_edits(turns)
    assert len(edits.replace("I", "")) == 20_000 and 0 < cost < 20_000


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!  \n"), (1, 2, "assistant", "Hi!  \n"), (1, 5, "user", " \t"),
        (2, 3, "user", "One."), (2, 4, "user", "Two."), (2, None, None, "Zero."),
        (3, None, "user", None),
        (4, 1, "assistant", "No end"), (4, 0, "user", "Why?"),
    ]
    data = spark.createDataFrame([(*row, "p", 7) for row in rows], SCHEMA)
    report, repaired = conversations.repair(data)
    assert sorted(map(tuple, report.collect())) == [
        (1, 2, 1, 1, 0, 1, 4, "KKKDD"),
        (2, 0, 0, 0, 0, 2, 3, "DKR"),
        (3, 0, 1, 0, 0, 0, 2, "D"),
        (4, 0, 0, 0, 1, 0, 4, "DD"),
    ]
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!  \n"), (2, 0, "user", "One."), (2, 1, "assistant", "Two."),
    ]
    texts = {1: "system:Be kind.\nuser:Hello?\nassistant:Hi!  \n", 2: "user:One.\nassistant:Two."}
    assert dict(conversations.fingerprints(repaired).collect()) == {i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts.items()}
    report, repaired = conversations.repair(data.limit(0))
    assert report.count() == repaired.count() == 0
