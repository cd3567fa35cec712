"""Published tables, the CSV load and the calendar."""

import datetime as dt

import pytest

from hourglass.config import BreakageConfig
from hourglass.operators.cycles import date_dimension
from hourglass.sources.raw import RAW_LESSONS_SCHEMA, RAW_STUDENTS_SCHEMA, column_profile, load_csv
from hourglass.sources.tables import complete_version, current_version, new_version, publish_table, read_current, replace_table


def test_second_run_replaces_the_first(spark, tmp_path):
    location = str(tmp_path / "numbers")
    assert current_version(spark, location) is None
    with pytest.raises(FileNotFoundError):
        read_current(spark, location)
    replace_table(spark.range(3), location)
    # A feed may read the table that it replaces.
    replace_table(read_current(spark, location).where("id > 0"), location)
    assert sorted(r.id for r in read_current(spark, location).collect()) == [1, 2]


def test_a_stopped_run_leaves_the_old_table(spark, tmp_path):
    location = str(tmp_path / "numbers")
    replace_table(spark.range(3), location)
    folder = new_version(spark, location)
    publish_table(spark.range(9), f"{folder}/table")
    assert read_current(spark, location).count() == 3
    complete_version(spark, folder)
    assert read_current(spark, location).count() == 9


def test_load_csv_keeps_text_and_nulls(spark, tmp_path):
    # Made-up rows: a quoted line break, doubled quotes, empty text beside NULL.
    (tmp_path / "students.csv").write_text(
        "student_id,join_ts,country_code,acquisition_channel,persona,first_subject\n"
        '1,2025-01-02 03:04:05.678901, es,"",,"a ""b"",\nc"\n'
    )
    df = load_csv(spark, str(tmp_path / "students.csv"), RAW_STUDENTS_SCHEMA)
    assert tuple(df.first()) == (1, dt.datetime(2025, 1, 2, 3, 4, 5, 678901), " es", "", None, 'a "b",\nc')
    profile = {r.column_name: tuple(r)[2:] for r in column_profile({"raw_students": df}).collect()}
    assert profile["persona"] == (1, 1, 0) and profile["acquisition_channel"] == (1, 0, 1)


def test_load_csv_fails_on_a_row_that_does_not_fit(spark, tmp_path):
    (tmp_path / "lessons.csv").write_text("lesson_id,student_id,booking_ts,hours_booked\nx,1,2025-01-02 03:04:05,1.50\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        load_csv(spark, str(tmp_path / "lessons.csv"), RAW_LESSONS_SCHEMA).collect()


def test_calendar(spark):
    config = BreakageConfig()
    config = type(config)(**{**vars(config), "calendar_start": dt.date(2019, 12, 29), "calendar_end": dt.date(2021, 1, 4)})
    days = {r.date_day: r for r in date_dimension(spark, config).collect()}
    assert len(days) == 373
    leap = days[dt.date(2020, 2, 29)]
    assert (leap.day_of_year, leap.month_end_date, leap.prior_year_date_day) == (60, dt.date(2020, 2, 29), dt.date(2019, 2, 28))
    last = days[dt.date(2020, 12, 31)]
    assert (last.day_of_year, last.iso_week_of_year, last.quarter_end_date) == (366, 53, dt.date(2020, 12, 31))
    new_year = days[dt.date(2021, 1, 1)]
    assert (new_year.iso_week_of_year, new_year.week_of_year, new_year.year_number) == (53, 1, 2021)
    assert new_year.iso_week_start_date == dt.date(2020, 12, 28) and new_year.week_start_date == dt.date(2020, 12, 27)
    assert (new_year.day_of_week_name, new_year.day_of_week) == ("Friday", 5)
