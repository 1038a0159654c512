"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, documents, folder) and returns a DataFrame, which is written and
read again before the next one. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm import line_dedup, mixing, near_dedup, quality, sentence_pieces
from loomstar.llm.queries import MIX, mix_levels, piece_model
from loomstar.llm.tables import stored
from loomstar.sources.tables import read_table


def apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *read: str) -> DataFrame:
    """Apply `work`, which reads the columns `read`, and return the columns of `docs`.

    The others go through under names of their own, so that `work` replaces none of them.
    """
    names = [c if c in read else f"_kept_{i}" for i, c in enumerate(docs.columns)]
    done = work(docs.toDF(*names))
    return done.select(*(F.col(name).alias(c) for name, c in zip(names, docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's `labels`."""
    model = quality.train(docs, read_table(spark, folder, "labels"))
    return apart(docs, lambda rows: quality.score(rows, model).where("score >= 0.5"), "text")


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that later documents repeat."""
    index = line_dedup.LineIndex.of(docs)
    clean = apart(docs, lambda rows: line_dedup.drop_repeated_lines(rows, index), "doc_id", "text")
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest doc_id."""
    dropped = stored(near_dedup.near_groups(docs).where("NOT kept").select("doc_id"), "near_duplicates")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose words follow the target mix, none of them twice."""
    mixed = lambda rows: mixing.mix(rows, mix_levels(), MIX, share=0.8, epochs=1)
    return apart(docs, mixed, "doc_id", "text", "lang", "source")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source and token ids of every document."""
    return sentence_pieces.encode_texts(docs, piece_model()).select("doc_id", "source", "token_ids")


STAGES = [
    ("keep good documents", keep_good),
    ("drop repeated lines", drop_lines),
    ("keep one of each group of near duplicates", keep_distinct),
    ("mix sources to target weights", mix_sources),
    ("encode texts as token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return what the last one gives."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
