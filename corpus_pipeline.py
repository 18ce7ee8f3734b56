"""Prepares a corpus for training: drops toxic documents and near copies, masks personal data, mixes
the sources to their target weights and encodes the texts.

Each stage takes (spark, docs, source_dir) and returns the documents for the next one, with the same
columns; the last adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import byte_bpe, ngram_join, personal_data, source_mixing, toxicity
from martforge.llm.queries import table, toxicity_chain
from martforge.llm.row_keys import with_row_keys
from martforge.session import write_intermediate


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that no toxicity category rejects."""
    return toxicity.without_toxic(docs, toxicity_chain(docs, table(spark, source_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies: those that share four fifths
    of their five-word sequences, so that copies with some text added or changed count too.

    Rows without an id take part, and stay if no other row of their group has one. Texts without words
    are copies of each other only under the same id."""
    rows = with_row_keys(docs)
    groups = ngram_join.similar_documents(rows, "_row", n=5, percent=80).join(rows.select("_row", "doc_id"), "_row")
    blank = F.col("n_shingles") == 0
    group = [F.when(~blank, F.col("component_id")), F.when(blank, F.col("doc_id")),
             F.when(blank & F.col("doc_id").isNull(), F.col("_row"))]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.groupBy(*[g.alias(f"group_{i}") for i, g in enumerate(group)]).agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    spans = personal_data.find_personal_data("text", personal_data.fit_field(docs))
    masked = docs.withColumn("_spans", spans).withColumn("text", personal_data.masked("text", "_spans")).drop("_spans")
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the mix takes it."""
    return source_mixing.mix_sources(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with ``token_ids``."""
    return docs.withColumn("token_ids", byte_bpe.ByteBpe(spark, byte_bpe.default_ranks_path()).encode("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("source mix", mix_to_weights),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``, each written before the next one reads it."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = write_intermediate(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source_dir)
