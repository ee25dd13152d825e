from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, struct

from sparkmart.functions.times import epoch_micros, format_utc_timestamp
from tests.frames import evaluate


def test_timestamp_functions_ignore_session_time_zone_and_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    timestamp = datetime(2025, 3, 9, 2, 0, 5, 999_999)
    micros = (
        timestamp.replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC)
    ) // timedelta(microseconds=1)
    parsed = col("value").cast("timestamp_ntz")
    actual = evaluate(
        spark,
        struct(format_utc_timestamp(parsed), epoch_micros(parsed)),
        [str(timestamp)],
    )
    assert actual == {str(timestamp): ("20250309T020005Z", micros)}
