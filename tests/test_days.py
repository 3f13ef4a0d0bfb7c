from datetime import date, datetime

from stockroom.operators.days import with_day_partition, checkpoint_with_day_filter
from tests.support import create_df, get_physical_plan, to_sorted_tuples


def create_timestamps_df(spark, *values):
    return create_df(
        spark, {"time": "timestamp_ntz"}, [{"time": value} for value in values]
    )


def test_batch_day_filter_is_pushed_down_to_scan(spark, warehouse):
    january_df = create_timestamps_df(
        spark, None, *(datetime(2026, 1, day, 12) for day in range(1, 32))
    )
    stored_df = warehouse.replace("a.one", with_day_partition(january_df, "time"))
    _, day_filter = checkpoint_with_day_filter(
        create_timestamps_df(spark, datetime(2026, 1, 3), datetime(2026, 1, 30), None),
        "time",
    )
    assert to_sorted_tuples(stored_df.where(day_filter), "day") == [
        (None,),
        (date(2026, 1, 3),),
        (date(2026, 1, 30),),
    ]
    assert "Or(IsNull(day),In(day, [2026-01-03,2026-01-30]))" in get_physical_plan(
        stored_df.where(day_filter)
    )


def test_day_filter_margin_crosses_midnight_and_empty_batch_matches_no_rows(spark):
    stored_df = with_day_partition(
        create_timestamps_df(
            spark, None, *(datetime(2026, 1, day) for day in range(1, 9))
        ),
        "time",
    )
    _, day_filter = checkpoint_with_day_filter(
        create_timestamps_df(spark, datetime(2026, 1, 3), datetime(2026, 1, 5, 23, 59)),
        "time",
        60,
    )
    assert [
        day.day for (day,) in to_sorted_tuples(stored_df.where(day_filter), "day")
    ] == [2, 3, 5, 6]
    assert stored_df.where(
        checkpoint_with_day_filter(create_timestamps_df(spark), "time")[1]
    ).isEmpty()
