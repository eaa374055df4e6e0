"""The corpus operators applied to the tables of a folder, each a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from crewbrief.llm.corpus_score import score_documents
from crewbrief.llm.language import identify_language, learn_languages
from crewbrief.llm.mixing import mix_sources
from crewbrief.llm.near_copies import near_copies
from crewbrief.llm.page_text import extract_text
from crewbrief.llm.simhash import fingerprint_groups
from crewbrief.llm.site_lines import remove_shared_lines
from crewbrief.llm.token_codec import encode_documents
from crewbrief.llm.token_counts import count_tokens
from crewbrief.llm.vector_codes import encode_vectors, learn_codebooks
from crewbrief.llm.vector_search import top_scores
from crewbrief.llm.versions import fingerprint_edits
from crewbrief.llm.word_bpe import word_bpe_path
from crewbrief.session import cut_lineage


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Cross-entropy difference of every document, with the documents labelled good as target."""
    good = table(spark, root, "labels").where("quality = 1")
    return score_documents(table(spark, root, "documents"), good)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of 2048 tokens."""
    return count_tokens(table(spark, root, "documents"), word_bpe_path())


def document_versions(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are."""
    return fingerprint_edits(table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in a training order that mixes sources by the square root of their size."""
    return mix_sources(table(spark, root, "documents")).select("doc_id", "source", "block", "slot")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = encode_documents(table(spark, root, "documents"), word_bpe_path())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-copies that each document belongs to, by four-word shingles."""
    return near_copies(table(spark, root, "documents"), size=4)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = table(spark, root, "embeddings")
    return top_scores(vectors, vectors.where("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, learned from three quarters of the documents; held_out marks the rest."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang",
                                                  (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    trees = learn_languages(docs.where(~F.col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), trees).select("doc_id", "held_out", "lang_pred", "score")


def cleaned_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sites share."""
    return remove_shared_lines(table(spark, root, "documents").select("doc_id", "source", "text"))


def fingerprint_families(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group that close fingerprints put it in."""
    return fingerprint_groups(table(spark, root, "documents"))


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """A 16-byte code for every vector, its error, the error of all vectors of its label, and the codebooks' digest."""
    vectors = table(spark, root, "embeddings")
    books = learn_codebooks(vectors)
    coded = cut_lineage(encode_vectors(vectors, books, also=("label",)))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
