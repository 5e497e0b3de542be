"""Validation and segment assignment for customer files uploaded to the dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.learning.clustering import fit_kmeans
from tillsight.plans.customers import load_scaled_customers
from tillsight.plans.segments import (
    DEFAULT_SEGMENTS,
    MODEL_FOLDER,
    SegmentModel,
    order_centroids_by_persona,
)
from tillsight.sources.catalog import Catalog
from tillsight.sources.files import join_path
from tillsight.sources.text_files import write_csv
from tillsight.sources.workspace import resolve_output_folder

INVALID_LINES_FILE = "invalid_upload_lines.csv"

# Upload fields in order, each mapped to (regex the whole value must match, data type).
FIELDS = {
    "customer_unique_id": (r'[^",]++', "string"),
    "recency": (r"[0-9]{1,9}", "int"),
    "frequency": (r"[0-9]{1,9}", "bigint"),
    "monetary": (r"[0-9]{1,12}(\.[0-9]+)?", "double"),
}


def parse_upload_lines(lines_df: DataFrame) -> DataFrame:
    """Skip header lines and add a ``valid`` flag and the typed fields, which are null for invalid lines.

    A line may end in a carriage return, and a field may be padded with spaces and enclosed in double quotes.
    """
    line = F.regexp_replace("line_text", r"\r\z", "")
    line_pattern = ",".join(
        f' *+(?:"{pattern}"|{pattern}) *+' for pattern, _ in FIELDS.values()
    )

    def parse_field(position: int, data_type: str) -> Column:
        text = F.btrim(
            F.trim(F.split_part(line, F.lit(","), F.lit(position))), F.lit('"')
        )
        return F.when(F.col("valid"), text.try_cast(data_type))

    return (
        lines_df.filter(F.col("line_no") > 1)
        .withColumn(
            "valid", F.coalesce(line.rlike(rf"\A{line_pattern}\z"), F.lit(False))
        )
        .withColumns(
            {
                name: parse_field(position, FIELDS[name][1])
                for position, name in enumerate(FIELDS, start=1)
            }
        )
    )


def uploaded_customer_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded customer lines into typed columns and flag invalid lines."""
    return parse_upload_lines(Catalog(spark, data_dir)["segment_uploads"]).drop(
        "line_text"
    )


def uploaded_customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign valid uploaded customers to segments with a saved model, and write invalid lines to a separate CSV.

    If ``model_dir`` is omitted, first fit and save a four-segment k-means model on the marketplace's own customers.
    """
    folder = resolve_output_folder(spark, output_dir, INVALID_LINES_FILE)
    if model_dir is None:
        model_dir = join_path(folder, MODEL_FOLDER)
        customers = load_scaled_customers(spark, data_dir)
        kmeans_model = order_centroids_by_persona(
            fit_kmeans(customers.points, DEFAULT_SEGMENTS)
        )
        SegmentModel(customers.scaling, kmeans_model.centres).save(spark, model_dir)
    model = SegmentModel.load(spark, model_dir)

    parsed_df = parse_upload_lines(Catalog(spark, data_dir)["segment_uploads"])
    invalid_df = parsed_df.filter(~F.col("valid")).select(
        "upload_id", "line_no", "line_text"
    )
    write_csv(invalid_df, join_path(folder, INVALID_LINES_FILE))
    return model.with_centres(
        model.assign(parsed_df.filter("valid").select("upload_id", "line_no", *FIELDS))
    )
