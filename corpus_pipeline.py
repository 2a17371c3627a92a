"""Five-stage pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve their input columns. Handling of null, empty, very long and duplicate rows,
and of empty tables, is defined by each stage's underlying operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import read_table, row_as_struct
from tallyhouse.llm.jaccard import SimilarityConfig, drop_near_duplicates
from tallyhouse.llm.language import filter_by_language
from tallyhouse.llm.language_model import fit_text_model
from tallyhouse.llm.mixing import MixTarget, mix_sources
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import clean_documents
from tallyhouse.sources.scratch import materialise, checkpoint_result, temp_workspace

NEAR_DUPLICATE_CONFIG = SimilarityConfig(words=5, percent=80)

# The most uniform source mix that uses 90% of the tokens without repeating any document.
TRAINING_MIX = MixTarget(max_repeats=1.0, budget=0.9)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop null, short, repetitive or heavily filtered documents."""
    return clean_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents where none is detected.

    The model is trained on the labelled documents in ``sf_dir``. Each source is treated as a host.
    """
    return filter_by_language(
        docs, fit_text_model(read_table(spark, sf_dir, "documents"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_CONFIG)


def mix_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources to meet the token budget."""
    mix_input_df = docs.select(
        row_as_struct(docs).alias("document"), "doc_id", "source", "text"
    )
    return mix_sources(mix_input_df, TRAINING_MIX).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_target),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with temp_workspace(spark) as workspace:
        for _, stage in STAGES:
            docs = materialise(stage(spark, docs, sf_dir), workspace)
        return checkpoint_result(docs)
