"""Removal of lines that many sites share.

A HyperLogLog sketch per line hash counts the distinct sites that carry the
line; sketches merge by aggregation. Lines near the threshold get an exact
distinct count. Documents that are alike as a whole count as one, so that a
document copied to many sites keeps its lines for document deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from crewbrief.llm.near_copies import candidate_groups, signatures
from crewbrief.session import cut_lineage

#: Sketches have 2^12 buckets: a standard error of 1.6 %. Counts within MARGIN of the threshold are made exact.
LOG_BUCKETS, MARGIN = 12, 0.1
#: Documents are alike when this many of the 40 coordinates of their signatures agree: about 60 % of their word shingles.
ALIKE, SHINGLE_WORDS = 24, 4


def document_lines(docs: DataFrame, site: str = "source", text: str = "text") -> DataFrame:
    """One row per line that has more than white space: copy (hash of the whole text), pos, site, line (hash, trimmed)."""
    lines = F.transform(F.split(F.col(text), "\n"), lambda x: F.xxhash64(F.trim(F.regexp_replace(x, "\r$", ""))))
    return (docs.where(F.col(text).isNotNull())
            .select(F.xxhash64(text).alias("copy"), F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                    F.posexplode(lines).alias("pos", "line"))
            .where(F.col("line") != F.xxhash64(F.lit(""))))


def alike_documents(docs: DataFrame, copies: DataFrame, text: str = "text") -> DataFrame:
    """Groups of texts that are alike as a whole, among those whose hash is in ``copies``: node (text hash), root."""
    signed = signatures(docs.select(F.xxhash64(text).alias("copy"), text), SHINGLE_WORDS, text, "copy").where("set_hash is not null")
    chosen = signed.join(copies, signed["id"] == copies["copy"], "left_semi").groupBy("id").agg(F.first("signature").alias("signature"))
    return candidate_groups(cut_lineage(chosen), ALIKE)


def shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source", text: str = "text") -> DataFrame:
    """Hashes of boilerplate lines: line, sites.

    Such a line stands on at least ``min_sites`` sites and in as many documents that
    are not alike. More copies of a document never stop a line's removal.
    """
    lines = document_lines(docs, site, text)
    sketched = (lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(LOG_BUCKETS)).alias("sketch"))
                .select("line", F.hll_sketch_estimate("sketch").alias("about"))
                .where(F.col("about") >= min_sites * (1 - MARGIN)))
    near = F.col("about") <= min_sites * (1 + MARGIN)
    found = cut_lineage(lines.join(sketched, "line").select("line", "about", "copy", F.when(near, F.col("site")).alias("site")).distinct())
    groups = alike_documents(docs, found.select("copy").distinct(), text)
    return (found.join(groups, F.col("copy") == F.col("node"), "left").groupBy("line", "about")
            .agg(F.count_distinct("site").alias("exact"), F.count_distinct(F.coalesce("root", "copy")).alias("documents"))
            .select("line", F.when(near, F.col("exact")).otherwise(F.col("about")).alias("sites"), "documents")
            .where((F.col("sites") >= min_sites) & (F.col("documents") >= min_sites))
            .select("line", "sites"))


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, site: str = "source", text: str = "text") -> DataFrame:
    """``docs`` without cross-site boilerplate lines, and n_removed, the lines taken out.

    Every row stays, also one whose text becomes empty; a null text stays null, and a
    null site counts as one site. Texts without such lines are returned unchanged.
    """
    lines = document_lines(docs, site, text)
    cuts = (lines.join(shared_lines(docs, min_sites, site=site, text=text), "line")
            .groupBy("copy").agg(F.collect_set("pos").alias("_cuts")).withColumnRenamed("copy", "_copy"))
    joined = docs.withColumn("_own", F.xxhash64(text)).join(cuts, F.col("_own") == F.col("_copy"), "left")
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda x, i: ~F.array_contains("_cuts", i)), "\n")
    return joined.select(*[F.when(F.col("_cuts").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c)
                           for c in docs.columns if c != "n_removed"],
                         F.greatest(F.lit(0), F.size("_cuts")).cast("long").alias("n_removed"))
