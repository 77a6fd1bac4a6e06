"""The corpus operators applied to the tables of a source folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backstop.llm import (
    decontamination, exact_dedup, license_scan, merkle_manifest, near_dedup, packing, quality, repeated_spans, secret_scan, simhash,
    token_alignment, web_archive,
)
from backstop.llm import token_counts as tokens
from backstop.llm.staging import stage

GOOD_SCORE = 0.3


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under the unigram vocabulary."""
    return tokens.count_tokens(_documents(spark, source_dir), tokens.zipf_scores(tokens.default_model()))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document from its text alone, fitted on the labels outside the held-out fifth."""
    features = stage(quality.feature_table(_documents(spark, source_dir)), "quality-features")
    model = quality.fit_on(features, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return quality.score(features, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens, with a checksum of their ids."""
    pieces = packing.pack_documents(_documents(spark, source_dir), packing.default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which document of equal text stays, and the text's digest."""
    return exact_dedup.exact_duplicates(_documents(spark, source_dir), with_digest=True)


def repeated_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, how much of it repeats 50-byte strings of documents with a smaller id, and what remains."""
    found = repeated_spans.repeated_spans(_documents(spark, source_dir))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Components of documents that share 90 percent of their 3-word shingles."""
    return near_dedup.near_duplicates(_documents(spark, source_dir), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other figures and names."""
    return decontamination.benchmark_matches(_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def web_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC files and report what reading them back finds."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    key = pages.schema["page_id"].dataType
    records = web_archive.read_archives(web_archive.archive(pages), with_data=False).where("last")
    return records.select(
        F.col("record_key").cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(key).alias("refers_to"),
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the secrets found: counts of the strong kinds, their digest, and all spans."""
    found = secret_scan.secret_spans(_documents(spark, source_dir))
    strong = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.STRONG))
    counts = map(_number, secret_scan.STRONG)
    return found.select("doc_id", *counts, F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the licences named or quoted in it, and where."""
    found = license_scan.scan_licenses(_documents(spark, source_dir))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's leaf and proof under one root for the whole table, split by language.

    To show what the proofs catch, one document in seven is checked with a
    ``n_chars`` that is off by one.
    """
    docs = _documents(spark, source_dir)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    n_chars = F.when(changed, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    digest = lambda n: merkle_manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text"))
    leaves = docs.select("doc_id", "lang", digest(F.col("n_chars")).alias("leaf"), F.when(changed, digest(n_chars)).alias("found"))
    manifest = merkle_manifest.build_manifest(stage(leaves, "manifest-digests"), "lang", "doc_id", "leaf")
    proofs = merkle_manifest.row_proofs(manifest)
    checked = merkle_manifest.folded(F.coalesce("row.found", "row.leaf"), F.col("steps"))
    return proofs.select(
        "row.doc_id", "row.leaf", "subroot", F.lit(manifest.root).alias("root"),
        merkle_manifest.siblings_digest(F.col("steps")).alias("proof_sha256"), checked.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the component of those that differ in at most two bits."""
    found = simhash.simhash_duplicates(_documents(spark, source_dir), words=3, radius=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_alignment_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    found = token_alignment.align_tokens(_documents(spark, source_dir), *token_alignment.default_tokenizers(), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
