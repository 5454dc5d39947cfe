"""Test how documents are partitioned across the tasks that number and flatten them."""

import pytest
from pyspark.sql import functions as F

from scorebook.plans.clean import DETAIL_TABLES, number_documents
from scorebook.schemas.inputs import MATCH_RAW
from tests.support.frames import make_df
from tests.support.matches import UPLOAD_TS


@pytest.mark.parametrize("season", ["2012", None])
def test_deliveries_per_partition_are_bounded_with_or_without_season(
    spark, monkeypatch, season
):
    monkeypatch.setattr("scorebook.operators.sizing.ROWS_PER_TASK", 1000)
    deliveries = [{"batter": "A1", "bowler": "B1", "non_striker": "A2"}] * 50
    document = {
        "info": {"season": season},
        "innings": [
            {"team": "Alpha", "overs": [{"over": 0, "deliveries": deliveries}]}
        ],
        **{
            "stg_file_name": "a",
            "stg_file_hashkey": "key",
            "stg_modified_ts": UPLOAD_TS,
        },
    }
    documents_df = make_df(
        spark,
        MATCH_RAW,
        [document | {"stg_file_row_number": i // 2} for i in range(400)],
    )
    numbered_df = number_documents(documents_df, DETAIL_TABLES).select(
        "match_number", F.spark_partition_id().alias("task")
    )
    match_numbers, partition_ids = zip(*numbered_df.collect(), strict=True)
    assert sorted(match_numbers) == list(range(1, 401))
    assert max(map(partition_ids.count, partition_ids)) * len(deliveries) <= 2500
