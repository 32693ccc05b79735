"""Build packed training sequences from raw documents: quality filter, exact and near dedup, mixing and packing.

Each stage takes (spark, docs, sf_dir). All but the last return full rows of `docs`, including any extra columns.
Null text is treated as empty, and text is never truncated. Deduplication keeps one row per doc_id and drops rows
with a null id; ties are broken by the lowest id. Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from latemile.llm import queries
from latemile.llm.documents import drop_rejected_documents, text_or_empty, word_count
from latemile.llm.exact_dedup import deduplicate
from latemile.llm.jaccard_join import jaccard_join
from latemile.llm.mixing import MixtureConfig, sample_mixture
from latemile.llm.packing import assemble_sequences, pack_pieces
from latemile.llm.quality_classifier import filter_quality
from latemile.session import build_session
from latemile.sources.scratch import ScratchTable

# Limit to one epoch so that upsampling does not reintroduce duplicates after deduplication.
MIXTURE_CONFIG = MixtureConfig(queries.TARGET_WEIGHTS, share=0.8, max_epochs=1)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`."""
    return filter_quality(
        docs, queries.train_quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, keeping the lowest doc_id."""
    return drop_rejected_documents(docs, deduplicate(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest doc_id in each cluster of near-duplicates."""
    return drop_rejected_documents(docs, jaccard_join(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the corpus by word count, matching the target weights as closely as the sources allow."""
    mixture_input = docs.select(
        struct("*").alias("row"),
        "doc_id",
        "text",
        queries.domain().alias("domain"),
        "lang",
        "source",
    )
    return sample_mixture(
        mixture_input, MIXTURE_CONFIG, word_count(text_or_empty())
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a training sequence."""
    return pack_pieces(queries.checksummed_pieces(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, passing each stage's output to the next through the shared checkpoint folder."""
    (_, first_stage), *remaining_stages = STAGES
    result = ScratchTable(
        first_stage(spark, queries.read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for _, stage in remaining_stages:
        with result as docs:
            result = ScratchTable(stage(spark, docs.frame, sf_dir))
    return result.frame


def main() -> None:
    parser = ArgumentParser(
        description="Write the packed training sequences of a corpus as Parquet."
    )
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="must not exist yet")
    options = parser.parse_args()
    packed_chunks = run(build_session("latemile corpus"), options.data_folder)
    assemble_sequences(packed_chunks).write.parquet(options.output_folder)


if __name__ == "__main__":
    main()
