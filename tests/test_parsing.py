from datetime import datetime

import pyarrow as pa
import pytest
from starkeep.functions.timestamps import format_batch_id, timestamp_ntz_literal


def test_timestamp_ntz_literal_preserves_time_in_session_dst_gap(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    assert (
        spark.range(1).select(timestamp_ntz_literal(timestamp)).first()[0] == timestamp
    )


def test_batch_id_has_fourteen_digits():
    assert format_batch_id(datetime(2024, 7, 2, 9, 5, 1, 999)) == "20240702090501"
