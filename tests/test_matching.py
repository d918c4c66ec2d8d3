"""Text matches are found where the chunks are; made-up texts."""

import pytest

from chunkhaus import jobs

TEXTS = ["Netzwerk Drucker", "Netzwerk Netzwerk", "Drucker im Netzwerk", "Netzwerk", None, "der die das"]


@pytest.fixture()
def chunks(spark):
    rows = [(i, "ab"[i % 2], text) for i, text in enumerate(TEXTS * 50)]
    return spark.createDataFrame(rows, "id long, category string, content string").coalesce(1)


def requests(spark, *texts):
    return spark.createDataFrame([(i, text, None) for i, text in enumerate(texts)], "query_id long, search_text string, filter_category string")


def test_vector_candidates_carry_no_content(spark, data_root):
    plan = jobs.run_search_many_hybrid(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    outputs = [line for line in plan.splitlines() if "MapInArrow" in line and "similarity" in line]
    assert outputs and not any("content" in line for line in outputs)
