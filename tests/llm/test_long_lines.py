"""Repeated passages that are a single line."""

from __future__ import annotations

from tiermart.llm.repeated_lines import without_repeated_lines


def test_a_long_line_goes_whatever_its_neighbours_are(spark):
    long, short = " ".join(f"w{i}" for i in range(60)), "one short line of six words"
    texts = [(i, f"above {i}\n{long}\nbetween {i}\n{short}\nbelow {i}") for i in range(2)]
    cleaned = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert cleaned == {0: texts[0][1], 1: f"above 1\nbetween 1\n{short}\nbelow 1"}
