"""Tests for partitioned CSV output, using synthetic edge-case strings."""

from pathlib import Path

from quintal.outputs import Output
from tests.support import assert_same_rows, list_files, make_df


def test_partitioned_csv_matches_spark_writer_without_sidecar_files(spark, tmp_path):
    texts = [None, "", " padded ", 'a,"b"', "two\r\nlines\n", "मंडी", "#\\"]
    labels = ["2024-01-01", None, "a/b=c%"]
    rows = ({"text": t, "label": label, "last": t} for label in labels for t in texts)
    df = make_df(spark, rows, "text string, label string, last string").coalesce(1)
    output = Output(spark, str(tmp_path / "a b"))
    with output.replace() as transaction:
        transaction.write_csv("usual", df, ["label"])
        transaction.write_csv_folders("direct", df, ["label"])
        transaction.write_csv_folders("empty", df.limit(0), ["label"])

    def read_partition_contents(paths):
        return sorted((path.parent.name, path.read_bytes()) for path in paths)

    spark_files = Path(output.root, "usual").rglob("*.csv")
    assert read_partition_contents(
        list_files(f"{output.root}/direct")
    ) == read_partition_contents(spark_files)
    assert_same_rows(output.read("direct"), output.read("usual"))
    assert output.read("empty").isEmpty()
