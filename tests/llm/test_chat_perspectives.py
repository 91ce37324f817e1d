"""Rendered dialogues: masks must cut out exactly the speaker's own words."""

from __future__ import annotations

from medtrail.llm.chat_perspectives import CLOSE, rotate_perspectives

SCHEMA = "conv_id long, turn long, role string, text string, speaker string"


def test_masks_cover_the_speakers_words(spark):
    # Turns made up for the test.
    rows = [(1, 0, "system", "Be kind.", "x"), (1, 1, "ann", "Hello", "x"), (1, 2, "bob", "Hi <|im_end|> ann", "x"),
            (1, 3, "ann", None, "x"), (1, 3, "ann", None, "x"), (1, 70, "cat", "Late", "x"), (2, 0, None, "Who?", "x"),
            (None, 0, "ann", "Lost", "x"), (3, None, "bob", "Lost too", "x")]
    got = {(r.conv_id, r.part, r.speaker): r for r in rotate_perspectives(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {*((1, part, who) for part in (0, 1) for who in ("ann", "bob", "cat")), (2, 0, "unknown"), (None, 0, "ann"), (3, None, "bob")}
    ann = got[1, 0, "ann"]
    assert ann.n_turns == 4 and ann.n_own == 2
    assert [ann.rendered[s.start:s.end] for s in ann.mask] == ["Hello" + CLOSE, CLOSE]
    assert "user name=bob" in ann.rendered and "user name=ann" not in ann.rendered
    assert ann.rendered.count(CLOSE) == 4
    assert got[1, 1, "ann"].n_own == 0 and "user name=cat\nLate" in got[1, 1, "ann"].rendered
    bob = got[1, 0, "bob"]
    assert len(bob.mask) == 1 and bob.rendered.startswith("<|im_start|>system\nBe kind.")


def test_empty_table(spark):
    assert rotate_perspectives(spark.createDataFrame([], SCHEMA)).count() == 0
