"""Corpus jobs: each applies one operator to a whole table below ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillfold.llm import (
    bpe,
    byte_strings,
    embedding_join,
    license_scan,
    mixture,
    ngram_join,
    passages,
    quality_classifier,
    quality_rules,
    token_counts,
    warc,
)
from tillfold.session import new_work_path, write_and_reload


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def licenses_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document, with where they stand."""
    return license_scan.license_spans(table(spark, tables_dir, "documents"))


def token_digests(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Token count of every text, with digests of its ids and of the text decoded from them."""
    return bpe.encode_texts(docs, ranks_path, decode=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokens_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    return token_digests(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether its text and host let it stay."""
    judged = quality_rules.judge_documents(table(spark, tables_dir, "documents"), keep_text=False)
    return judged.select("doc_id", *quality_rules.MEASURES, *quality_rules.VERDICTS)


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document and how many go because their passage stands earlier."""
    kept = passages.drop_repeated_passages(table(spark, tables_dir, "documents"))
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"))


def unrepeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document and how many go because an earlier document holds them."""
    kept = byte_strings.drop_repeated_strings(table(spark, tables_dir, "documents"))
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with what its record says."""
    archives = warc.write_archives(table(spark, tables_dir, "pages"), new_work_path(spark, "warc"))
    return warc.read_archives(archives).select(
        F.nullif("record_id", F.lit("")).cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.nullif("refers_to", F.lit("")).cast("long").alias("refers_to"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return ngram_join.similar_documents(table(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding vector within its label."""
    return embedding_join.similar_vectors(table(spark, tables_dir, "embeddings"))


SOURCE_WEIGHTS = (5, 2, 1)


def weights_in_turn(docs: DataFrame) -> dict[str | None, float]:
    """``SOURCE_WEIGHTS`` given in turn to the sources in code point order, null last."""
    names = [r.source for r in docs.select("source").distinct().collect()]
    ordered = sorted(n for n in names if n is not None) + [None] * (None in names)
    return {name: SOURCE_WEIGHTS[i % len(SOURCE_WEIGHTS)] for i, name in enumerate(ordered)}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    docs = write_and_reload(docs, new_work_path(spark, "sizes"))
    return mixture.mix_sources(docs, weights_in_turn(docs)).select("doc_id", "size", "source_size", "target", "taken")


LIKELY_GOOD = 0.3


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by the checksum of their id, from which no label is learnt."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model fitted to the labels that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("label"))
    # Labels grow with the documents, so they are never broadcast, however few there are now.
    model = quality_classifier.train_quality_model(docs.join(labels.hint("merge"), "doc_id"))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= LIKELY_GOOD).cast("int").alias("predicted")
    )


CONTEXT_TOKENS = 4096


def sized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a context window."""
    counted = token_counts.count_tokens(table(spark, tables_dir, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
