"""Ingest files from a drop folder and quarantine rows that fail the cleaning rules."""

from pyspark.sql import DataFrame

from quintal.operators import cleaning
from quintal.outputs import Output
from quintal.rules import DEFAULT_RULES, CleaningRules
from quintal.sources.drop_folder import DropFolder


def load_drop_folder(folder: DropFolder, output: Output) -> DataFrame:
    """Publish the folder's rows as ``raw_quotes`` and list its rejected files in ``set_aside``."""
    batch = folder.read(output.spark)
    with output.replace() as pending:
        pending.write_table("raw_quotes", batch.rows)
        pending.write_csv("set_aside", batch.set_aside())
    return output.read("raw_quotes")


def quarantine(
    df: DataFrame, output: Output, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Publish rejected raw quotes as ``quarantine``, partitioned by ``reject_reason``."""
    with output.replace() as pending:
        pending.write_table(
            "quarantine", cleaning.rejected_quotes(df, rules), ["reject_reason"]
        )
    return output.read("quarantine")
