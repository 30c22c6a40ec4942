"""Texts of a language with too few texts for a reference."""

from __future__ import annotations

import numpy as np

from tiermart.llm.quality import quality_verdicts


def test_a_rare_language_is_not_judged_by_another(spark):
    draw = np.random.Generator(np.random.PCG64(8))
    texts = [(i, "en" if i < 40 else "fr", " ".join(f"{'the' if i < 40 else 'le'}{'abcdefghij'[n % 10]}{'klmno'[n // 10]}" for n in draw.integers(0, 50, 200))) for i in range(45)]
    judged = quality_verdicts(spark.createDataFrame(texts, "doc_id long, lang string, text string")).collect()
    assert all(r.kept for r in judged)
    assert all((r.word_distance is None) == (r.lang == "fr") for r in judged)
