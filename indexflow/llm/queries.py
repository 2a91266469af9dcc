"""Corpus jobs over a folder of tables: each reads whole tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexflow.llm import cap_filters, decontamination, language, line_dedup, passages, personal_data, phrases, quality_rules, simhash, token_files, url_rules, word_table
from indexflow.llm.vocabularies import tokenizer_path
from indexflow.session import new_work_dir

# Rules for web addresses: host, path prefix, what to do with pages there.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of the training, to measure accuracy."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(spark, docs.where(~held_out), tokenizer_path("piece_bpe_32k.model"))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and list where each document lies."""
    files = new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), files)
    return token_files.read_token_files(spark, files)


def document_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, and which of their copies can go."""
    return passages.repeated_passages(spark, table(spark, folder, "documents"))


def document_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.contaminated(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number of ids of every document, with checksums of its ids and of the text decoded from them."""
    return encoding_digests(spark, table(spark, folder, "documents"))


def encoding_digests(spark: SparkSession, docs: DataFrame, *columns: str) -> DataFrame:
    """Checksums of the ids and the decoded text, after ``doc_id`` and further ``columns`` of the encoding."""
    done = word_table.encode_and_decode(spark, docs, tokenizer_path("word_bpe_49k.json"))
    return done.select(
        "doc_id", *columns, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(spark, table(spark, folder, "documents"), shingle=3, max_distance=3)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, with a checksum of the plain finds."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("plain_spans", 256).alias("base_sha256"), "spans")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for its address."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_rules.judge_urls(spark, table(spark, folder, "pages"), rules)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without boilerplate lines that many sites share."""
    return line_dedup.drop_spread_lines(spark, table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and verdict of the quality rules for every document."""
    judged = quality_rules.judge_documents(spark, table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_share")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return phrases.mine_phrases(spark, table(spark, folder, "documents"), least=100, top=2000)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of the same label that are almost equal."""
    return cap_filters.near_embeddings(spark, table(spark, folder, "embeddings"), min_cosine=0.93)
