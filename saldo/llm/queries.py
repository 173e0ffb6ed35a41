"""The corpus operators applied to the tables of one folder.

Each function takes ``(spark, tables_dir)`` and runs its operator over a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import (
    chat_formatting,
    decontamination,
    language_id,
    license_scans,
    lm_scoring,
    phrase_mining,
    quality_rules,
    secret_scans,
    shingle_join,
    source_mixing,
    spelling_variants,
    url_filters,
    vector_search,
)
from saldo.tables import read_table

SITE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix at target source weights takes."""
    return source_mixing.words_taken(read_table(spark, tables_dir, "documents"))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the site rules, or else the general patterns, let each page's address pass."""
    rules = [*url_filters.PATTERNS, *(url_filters.site_rule(*site) for site in SITE_RULES)]
    judged = url_filters.judge_urls(read_table(spark, tables_dir, "pages"), rules)
    by_site = F.col("rule").isin([site for _, site in SITE_RULES])
    return judged.select(
        "page_id", "host", "path", F.when(by_site, F.col("rule")).alias("rule"), "verdict", F.when(~by_site, F.col("rule")).alias("pattern")
    )


def find_document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats and the places of all."""
    found = secret_scans.find_secrets(read_table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{secret_scans.KINDS[k]}") for k in range(3)]
    known = secret_scans.span_text(F.filter("secrets", lambda s: s["kind"] < 3))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"), secret_scans.span_text(F.col("secrets")).alias("spans"))


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the number of edits between them."""
    return decontamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    found = quality_rules.judge(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85% or more."""
    return shingle_join.jaccard_components(read_table(spark, tables_dir, "documents"), words=4, percent=85, stored=True)


def name_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    return language_id.cross_label(read_table(spark, tables_dir, "documents")).select("doc_id", "held_out", "lang_pred", "score")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable a language model finds every text, learned from six sevenths of them."""
    return lm_scoring.score(read_table(spark, tables_dir, "documents"), language_id.held_out(folds=7, fold=2))


def render_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue from the view of each participant, as training text with masks."""
    return chat_formatting.rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def find_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scans.find_notices(read_table(spark, tables_dir, "documents"))


def group_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of all documents with the usual spelling that each is a variant of."""
    return spelling_variants.group_variants(spelling_variants.with_typing_errors(read_table(spark, tables_dir, "documents")))


def mine_document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The set phrases of every language in the documents."""
    return phrase_mining.mine_phrases(read_table(spark, tables_dir, "documents"))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
