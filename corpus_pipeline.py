"""From raw documents to token ids for training, in five stages.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. It
consumes the previous stage's full output, and all stages but the last preserve the input columns.
Inputs may be empty or contain nulls and duplicate rows; each stage documents how it handles them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from lakemart.functions.text import quoted
from lakemart.llm import bpe, settings
from lakemart.llm.corpus import WORD_PATTERN, text_or_empty
from lakemart.llm.jaccard import JaccardJoin
from lakemart.llm.lines import drop_duplicate_lines
from lakemart.llm.mixing import compute_document_sizes
from lakemart.llm.pieces import get_tokenizer_path
from lakemart.llm.quality import CoTraining
from lakemart.llm.tables import load_document_metadata, read_table
from lakemart.session import build_session
from lakemart.sources.scratch import ScratchTables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality classifier or have no words. Keep rows with a null id."""
    labels = read_table(spark, sf_dir, "labels")
    return CoTraining().filter(docs, load_document_metadata(docs, sf_dir), labels)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by three documents from all but the last, and recompute ``n_chars``.

    A row is dropped if this removes all of its words. Null text becomes an empty string.
    """
    cleaned = drop_duplicate_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    updates = {"text": col("text"), "n_chars": length("text").cast("long")}
    return cleaned.filter(
        (col("n_dropped") == 0) | col("text").rlike(WORD_PATTERN)
    ).select(
        *(
            updates.get(name, col(f"original.{quoted(name)}")).alias(name)
            for name in docs.columns
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% Jaccard similarity of 5-word shingles.

    Rows sharing an id are deduplicated. Rows with a null id or no words are not clustered.
    """
    return JaccardJoin(words=5, threshold=0.8).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times according to the source mix. Null counts as its own source."""
    return settings.plan_mix(compute_document_sizes(docs)).sample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and the round-trip flag ``decodes_exactly``.

    Null text is treated as empty and produces no tokens.
    """
    encoded = bpe.encode(
        docs, get_tokenizer_path(settings.ENCODING_RANKS), round_trip=True
    )
    matches_input = col("decoded") == text_or_empty().cast("binary")
    return encoded.withColumn("decodes_exactly", matches_input).drop("text", "decoded")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = ScratchTables()
    for _, stage in STAGES:
        previous = docs
        docs = scratch.store(stage(spark, docs, sf_dir))
        scratch.release(previous)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder with the tables documents, pages and labels"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
