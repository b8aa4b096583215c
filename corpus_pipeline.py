"""Pipeline that converts raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is checkpointed
to Parquet, so losing an executor never requires recomputing more than part of one stage.

All stages process full texts of any length and return empty output for empty input. Every stage except the last
preserves all input columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demarc.__main__ import main
from demarc.llm.decontamination import drop_contaminated
from demarc.llm.mixing import mix_sources
from demarc.llm.partenum import PartEnum
from demarc.llm.similarity import drop_near_duplicates
from demarc.llm.tables import read_benchmark, read_documents, read_labels
from demarc.llm.token_files import export_tokens
from demarc.llm.tokenizing import load_word_encoder
from demarc.llm.toxicity import drop_toxic, fit_toxicity
from demarc.sinks.store import Store


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents.

    Each row is scored on its own text, so null ids and duplicate rows have no effect. Null and empty texts are kept.
    """
    return drop_toxic(
        docs,
        fit_toxicity(read_documents(spark, data_dir), read_labels(spark, data_dir)),
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by a similarity of at least 0.8 on 5-word shingles.

    The smallest id is kept, with nulls ordered last. Duplicate rows are reduced to one. Texts that are null or have
    no words never match and are all kept.
    """
    return drop_near_duplicates(docs, PartEnum(width=5, percent=80))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked on its own text, so null ids and duplicate rows have no effect. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_benchmark(spark, data_dir))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count.

    Null sources and ids are ordinary values, and duplicate rows are treated identically. Texts without words are
    dropped.
    """
    return mix_sources(docs)


def tokenized(
    spark: SparkSession, docs: DataFrame, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token files and return each document's position, length and checksum within them.

    Every row is written, including duplicates and rows with a null id. A null or empty text is encoded as just the
    end-of-text token.
    """
    return export_tokens(docs, load_word_encoder(), folder)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed),
    ("token_output", tokenized),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing one table per stage and the ``tokens`` files to ``output_dir``."""
    store = Store(spark, output_dir)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        options = {"folder": store.next_path("tokens")} if stage is tokenized else {}
        docs = store.write(name, stage(spark, docs, data_dir, **options))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
