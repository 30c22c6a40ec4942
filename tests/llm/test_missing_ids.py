"""Near duplicates among documents without an id or with the same one."""

from __future__ import annotations

from tiermart.llm.near_duplicates import near_duplicates, one_of_each


def _text(start: int, n: int = 200) -> list[str]:
    return [f"w{start + i}" for i in range(n)]


def test_a_copy_without_id_keeps_the_links_of_its_text(spark):
    text, near = " ".join(_text(0)), " ".join([*_text(0)[:-1], "other"])
    rows = spark.createDataFrame([(None, text), (1, text), (2, near)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates(rows).collect()} == {1}


def test_unrelated_texts_stay_whatever_their_ids_are(spark):
    texts = [" ".join(_text(1000 * i)) for i in range(4)]
    rows = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[3])], "doc_id long, text string")
    kept = sorted((r.text, r.doc_id) for r in one_of_each(rows).collect())
    assert kept == sorted(zip(texts, [None, None, 7, 7], strict=True))
