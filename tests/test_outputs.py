"""Publishing, scratch storage and table reading."""

from datetime import date, datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from quintal import scratch
from quintal.errors import InputError, QuintalError
from quintal.sources import tables
from tests.support import (
    executed_plans,
    list_files,
    make_df,
    get_physical_plan,
    setting,
    collect_sorted_tuples,
)


def make_key_value_df(spark, **values):
    rows = [{"key": key, "value": value} for key, value in values.items()]
    return make_df(spark, rows, "key string, value int")


def test_publish_is_atomic(spark, output):
    output.publish("table", make_key_value_df(spark, a=1))
    files_before = list_files(output.root)
    with pytest.raises(ZeroDivisionError), output.replace() as writer:
        writer.write_table("table", make_key_value_df(spark, b=2))
        raise ZeroDivisionError
    assert collect_sorted_tuples(output.read("table")) == [("a", 1)]

    output.publish("table", output.read("table").withColumn("value", col("value") + 1))
    assert collect_sorted_tuples(output.read("table")) == [("a", 2)]
    assert files_before <= list_files(output.root)


def test_reading_unpublished_table_raises(spark, output):
    with pytest.raises(InputError, match="Nothing has been published"):
        output.read("table")
    output.publish("table", make_key_value_df(spark))
    with pytest.raises(InputError, match="no table 'other'"):
        output.read("other")


def test_upsert_overwrites_matching_keys_and_writes_plain_parquet(spark, output):
    batches = [{"a": 1, "b": 1}, {"b": 2, "c": 2}, {"c": 3}, {"a": 4}, {"b": 5}]
    expected = {}
    for batch_id, batch in enumerate(batches):
        output.upsert(
            "table", make_key_value_df(spark, **batch), ["key"], step=batch_id
        )
        expected |= batch
        assert collect_sorted_tuples(output.read("table")) == sorted(expected.items())
        assert collect_sorted_tuples(
            spark.read.parquet(*output.folders("table"))
        ) == sorted(expected.items())
        assert output.notes() == {"step": batch_id}
    assert len(output.versions()) == 1


def test_upsert_by_month_rewrites_only_affected_partitions(spark, output):
    january = date(2024, 1, 5)
    february = date(2024, 2, 5)
    leap_day = date(2024, 2, 29)
    batches = [
        {january: 1, february: 1, leap_day: 1},
        {february: 2},
        {},
        {date(2024, 3, 1): 3},
    ]
    expected = {}
    for batch in [*batches, {leap_day: 4}]:
        updates = [
            {"arrival_date": day, "value": value} for day, value in batch.items()
        ]
        updates_df = make_df(spark, updates, "arrival_date date, value int")
        output.upsert("table", updates_df, ["arrival_date"], by_month=True)
        expected |= batch
        assert collect_sorted_tuples(output.read("table")) == sorted(expected.items())
        parquet_df = spark.read.option("recursiveFileLookup", True).parquet(
            *output.folders("table")
        )
        assert collect_sorted_tuples(parquet_df) == sorted(expected.items())
    assert [int(version.partition("-")[0]) for version in output.versions()] == [
        1,
        4,
        5,
    ]
    assert collect_sorted_tuples(output.read("table", months=[202401])) == [
        (january, 1)
    ]


def test_compaction_preserves_rows_metadata_and_month_partitions(spark, output):
    output.compact()
    assert not output.exists()
    days = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 2, 1)]
    for batch_id, day in enumerate(days):
        dated_df = make_df(spark, [{"arrival_date": day}], "arrival_date date")
        with output.append() as writer:
            writer.write_by_month("dated", dated_df)
            writer.write_table("table", make_key_value_df(spark, a=batch_id))
            writer.notes["batch_id"] = batch_id
    files_before = list_files(output.root)

    output.compact()
    (version,) = output.versions()
    assert collect_sorted_tuples(output.read("dated")) == [(day,) for day in days]
    assert collect_sorted_tuples(output.read("dated", months=[202401])) == [(days[0],)]
    assert collect_sorted_tuples(output.read("table")) == [("a", 0), ("a", 1), ("a", 2)]
    assert output.notes() == {"batch_id": 2}
    assert files_before <= list_files(output.root)
    output.compact()
    assert output.versions() == [version]


def test_compaction_rejects_csv_tables(spark, output):
    for batch_id in range(2):
        with output.append() as writer:
            writer.write_csv("table", make_key_value_df(spark, a=batch_id))
    with pytest.raises(InputError, match="CSV"):
        output.compact()
    assert len(output.versions()) == 2


def test_csv_round_trip_is_lossless(spark, output):
    texts = ['a,"b"', "two\nlines", "cr\r\nlf", "cr\r", " pad ", "#", "back\\", "हाट"]
    texts += ["NA", "", None]
    rows = [
        {"text": text, "price": 0.1 + n * 1e21, "last": text}
        for n, text in enumerate(texts)
    ]
    source_df = make_df(spark, rows, "text string, price double, last string")
    with output.replace() as writer:
        writer.write_csv("table", source_df)
    assert collect_sorted_tuples(output.read("table")) == collect_sorted_tuples(
        source_df
    )


def test_empty_partitioned_table_preserves_schema(spark, output):
    with output.replace() as writer:
        writer.write_table("table", make_key_value_df(spark), ["key"])
    assert output.read("table").dtypes == [("key", "string"), ("value", "int")]


@pytest.mark.parametrize("bound", ["SMALL_ROWS", "SMALL_BYTES"])
def test_table_over_size_threshold_is_materialized_not_broadcast(
    spark, monkeypatch, bound
):
    df = make_key_value_df(spark, a=1, b=2, c=3)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert "Broadcast" in get_physical_plan(
            df.join(scratch.broadcast_if_small(df), "key")
        )
        monkeypatch.setattr(scratch, bound, 2)
        assert "Broadcast" not in get_physical_plan(
            df.join(scratch.broadcast_if_small(df), "key")
        )
    for materialize in (scratch.broadcast_if_small, scratch.settle):
        with executed_plans(spark) as plans:
            materialized_df = materialize(df)
        assert len(plans) == 1 and collect_sorted_tuples(
            materialized_df
        ) == collect_sorted_tuples(df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(QuintalError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    instant = datetime(2024, 1, 1, 23, tzinfo=timezone.utc)
    make_df(spark, [{"at": instant}], "at timestamp").write.parquet(f"{tmp_path}/times")
    with setting(spark, "spark.sql.session.timeZone", "Asia/Kolkata"):
        result_df = tables.read_table(
            spark, f"{tmp_path}/times", {"at": "timestamp_ntz"}
        )
        assert result_df.first()[0] == datetime(2024, 1, 1, 23)
