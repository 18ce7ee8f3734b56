"""Ready-to-run jobs over a folder of corpus tables (``<table>.parquet``), one per operator.

Each takes (spark, source_dir), covers the whole table and returns one row per document, or per
query and result for the vector search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm import byte_bpe, class_model, ngram_join, personal_data, quality_crf, quality_rules, source_mixing, toxicity, vector_top_k, vectors

#: Documents whose labels are kept for measuring: one in this many.
HELD_OUT = 5
#: Below this chance of a good label, a document is predicted to be bad.
LEAST_QUALITY = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def toxicity_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityChain:
    """A chain for toxic texts, and for those among them that are also labelled as poor texts."""
    spam = ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int")
    return toxicity.ToxicityChain.fit(docs, labels.withColumn("toxic_spam", spam), ["toxic", "toxic_spam"])


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance of each toxicity category per document, and whether the document is toxic."""
    docs = table(spark, source_dir, "documents")
    return toxicity.judge_toxicity(docs, toxicity_chain(docs, table(spark, source_dir, "labels")))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that are linked by nearly the same three-word sequences."""
    return ngram_join.similar_documents(table(spark, source_dir, "documents"), n=3, percent=90)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures per document, and whether fixed and risk-controlled rules keep it."""
    return quality_rules.judge(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def mixed_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources to target weights takes."""
    plan = source_mixing.mixing_plan(table(spark, source_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the plain spans, and all spans as
    kind:start:end."""
    docs = table(spark, source_dir, "documents")
    spans = personal_data.find_personal_data("text", personal_data.fit_field(docs))
    found = docs.select("doc_id", spans.alias("spans"))

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("spans", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS],
                        F.sha2(joined(plain), 256).alias("base_sha256"), joined("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors of the highest inner product with every hundredth vector."""
    rows = vectors.scaled(table(spark, source_dir, "embeddings"), "vec_id", "embedding")
    return vector_top_k.top_k(rows.where(F.col("id") % 100 == 0), rows, 10).withColumnRenamed("id", "vec_id")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its token ids and of the bytes they decode to."""
    bpe = byte_bpe.ByteBpe(spark, byte_bpe.default_ranks_path())
    encoded = table(spark, source_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The chance that each document is labelled good, learned without the held-out fifth."""
    docs, labels = table(spark, source_dir, "documents"), table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    field = quality_crf.fit_field(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_crf.quality_score("text", field).alias("score"))
            .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int")))


def text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability of every document by a model of word classes that is learned from six sevenths of them."""
    docs = table(spark, source_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = class_model.fit(docs.where(~held_out))
    return class_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).alias("train_tokens"), "base_score", "score")
