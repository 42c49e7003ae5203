"""Readers for the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from lakemart.llm import links
from lakemart.llm.quality_views import extract_page_metadata
from lakemart.operators.combine import union_by_name
from lakemart.sources.location import Location

DOCUMENT_METADATA_COLUMNS = ("lang", "source", "n_chars")
# A page's URL path ends with the id of the document extracted from it, e.g. /en/7817.html.
DOC_ID_PATH_PATTERN = r"/(\d+)(/|\.html?)?$"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        (Location(spark, str(data_dir)) / f"{name}.parquet").literal
    )


def load_document_metadata(docs: DataFrame, data_dir: str) -> DataFrame:
    """Union the documents' metadata columns with the metadata of their source pages, if any."""
    doc_metadata = docs.select(
        "doc_id", *(name for name in DOCUMENT_METADATA_COLUMNS if name in docs.columns)
    )
    doc_id = regexp_extract(links.path(col("url")), DOC_ID_PATH_PATTERN, 1).try_cast(
        "long"
    )
    pages = read_table(docs.sparkSession, data_dir, "pages")
    return union_by_name(
        [
            doc_metadata,
            extract_page_metadata(pages.select(doc_id.alias("doc_id"), "url", "html")),
        ]
    )
