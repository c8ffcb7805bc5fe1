"""From raw documents to token ids: filter, deduplicate, cut repeats, mix and encode a corpus.

Each stage takes the documents that the one before it kept and returns them with the same
columns; the last returns token ids. ``run`` writes every stage's result to the session's
shared folder before the next one reads it, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.llm import bpe, mixture, ngram_join, passages, quality_rules
from tillfold.llm.queries import table, weights_in_turn
from tillfold.session import new_work_path, write_and_reload


WORKED_ON = ("doc_id", "text", "source")


def packed(docs: DataFrame) -> DataFrame:
    """The columns that stages work on, and all others in one, where no name can clash."""
    others = [docs[c] for c in docs.columns if c not in WORKED_ON]
    return docs.select(*WORKED_ON, F.struct(F.lit(True).alias("_"), *others).alias("others"))


def unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``docs``; character counts follow the text."""
    columns = {c: F.col(c) if c in WORKED_ON else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*[value.alias(c) for c, value in columns.items()])


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the quality rules, stricter ones on suspect sources."""
    return unpacked(quality_rules.judge_documents(packed(docs)).where("kept"), docs)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class, and one of repeated rows.

    Documents without an id are told apart by their text and give way to those with one.
    """
    by_text = F.lit(1 << 62) + F.pmod(F.xxhash64("text"), F.lit(1 << 61))
    keyed = packed(docs).withColumn("key", F.coalesce("doc_id", by_text))
    kept = ngram_join.similar_documents(keyed, id_col="key").where("kept").select("key")
    return unpacked(keyed.join(kept, "key", "left_semi").dropDuplicates(["key", "text"]), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of twenty words and more that stand earlier in the corpus."""
    return unpacked(passages.drop_repeated_passages(packed(docs)), docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; a document taken more than once is repeated."""
    sized = packed(docs).withColumn("size", mixture.word_count(F.col("text")))
    return unpacked(mixture.mixed_texts(mixture.mix_sources(sized, weights_in_turn(docs))), docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with the digest of the text that they decode to."""
    return bpe.encode_texts(docs, decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from ``documents`` below ``tables_dir`` to token ids."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables_dir), new_work_path(spark, name))
    return docs
