"""Publish filtered dashboard pages that need supporting tables: geometry and detail rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quintal.errors import InputError
from quintal.operators import dashboards, enrichment, sliced_pages
from quintal.operators.sliced_pages import FLAG_FILTERS
from quintal.operators.slicers import Slicer
from quintal.outputs import Output


def publish_state_page(
    quotes: DataFrame, slicers: DataFrame, shapes: DataFrame, output: Output
) -> DataFrame:
    """Replace the ``page`` table and the map features' ``geometry``, which join on ``label``."""
    page = sliced_pages.state_page(
        enrichment.with_anomaly_scores(quotes), slicers, shapes
    )
    label = col("feature_id").cast("string").alias("label")
    with output.replace() as pending:
        pending.write_table("page", page)
        pending.write_table("geometry", shapes.select(label, "geometry_json"))
    return output.read("page")


def publish_anomaly_page(
    quotes: DataFrame, slicers: DataFrame, output: Output
) -> DataFrame:
    """Replace ``page`` and the ``get_detail_table`` inputs, storing quotes once, not per view."""
    with output.replace() as pending:
        pending.write_table("slicers", slicers)
        details = dashboards.investigation_table(enrichment.enrich(quotes), "grade")
        pending.write_table(
            "details", details, ["anomaly_flag", "price_volatility_flag"]
        )
        pending.write_table(
            "page", sliced_pages.anomaly_page(pending.read("details"), slicers)
        )
    return output.read("page")


def get_detail_table(
    output: Output,
    slicer_id: int,
    anomaly_filter: str = "all",
    volatility_filter: str = "all",
    cross_filter: Slicer = Slicer(),
) -> DataFrame:
    """Return the detail rows for one view of a published anomaly page.

    ``cross_filter`` further filters to a clicked state or crop, e.g. ``Slicer(states=["Goa"])``.
    """
    row = (
        output.read("slicers")
        .filter(col("slicer_id") == slicer_id)
        .drop("slicer_id")
        .first()
    )
    if row is None:
        raise InputError(f"The page at {output.root} has no slicer {slicer_id}.")
    view_slicer = Slicer(
        **row.asDict(),
        anomaly_flag=FLAG_FILTERS[anomaly_filter],
        price_volatility_flag=FLAG_FILTERS[volatility_filter],
    )
    return cross_filter.apply(view_slicer.apply(output.read("details"))).drop("grade")
