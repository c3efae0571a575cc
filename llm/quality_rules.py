"""Quality rules for documents, tightened by how a document's host behaves as a whole.

Every document is measured on its own text. Hosts (the document's source) are then judged by the share of
their documents that fail: the shares of all hosts give an empirical beta prior, and each host's share is
shrunk towards it, so that a host with few documents is not condemned by one failure. Documents of a
condemned host go too. Everything runs as DataFrame expressions; the only shuffles move one short row per
document and one per host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.common import BLANK, NOT_BLANK, read_documents, stored

MIN_WORDS = 20
REPEAT_RUN = 8
MAX_REPEAT_PERCENT = 30
#: A host goes when its shrunk failure rate reaches this share.
HOST_LIMIT = 0.6

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` from ``_words``: words in a run of eight found twice or more, the first included.

    Each step is a column of its own, so that no array is built again for every element of another.
    """
    # hashes of runs of 1, 2, 4 and 8 words: each step joins two neighbouring runs of the step before
    df = df.withColumn("_run1", F.transform("_words", lambda w: F.xxhash64(w)))
    for length in (1, 2, 4):
        runs = F.col(f"_run{length}")
        df = df.withColumn(f"_run{2 * length}",
                           F.transform(runs, lambda h, i: F.xxhash64(h, F.get(runs, i + length))))
    # the last seven start runs that would reach over the end of the text
    df = df.withColumn("_runs", F.when(F.size("_words") >= REPEAT_RUN,
                                       F.slice(f"_run{REPEAT_RUN}", F.lit(1), F.size("_words") - (REPEAT_RUN - 1))))
    # most texts repeat nothing: a plain distinct of the hashes tells, without the sort
    placed = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"),
                    F.sort_array(F.transform("_runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    same = lambda x, k: x["h"].eqNullSafe(F.get("_placed", k)["h"])
    starts = F.sort_array(F.transform(F.filter("_placed", lambda x, k: same(x, k - 1) | same(x, k + 1)),
                                      lambda x: x["i"]))
    covered = F.aggregate(
        "_starts", F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_RUN).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(REPEAT_RUN), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"])
    return (df.withColumn("_placed", placed).withColumn("_starts", starts)
              .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
              .drop("_run1", "_run2", "_run4", "_run8", "_runs", "_placed", "_starts"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each whole text and ``base_failed``; a null text has no words."""
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(NOT_BLANK))
    measured = _with_repeated_words(
        docs.withColumn("_words", F.array_remove(F.split(whole, BLANK + "+"), ""))
            .withColumn("_lines", lines)
            .withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
            .withColumn("n_symbols", F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
    ).drop("_words", "_lines")
    return measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                               | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row per named host: its documents, failures, shrunk failure rate and ``host_failed``.

    The beta prior is fitted to the hosts' own rates by the method of moments.
    """
    hosts = (measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
             .agg(F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("host_fails")))
    rate = F.col("host_fails") / F.col("host_docs")
    spread = hosts.agg(F.avg(rate).alias("m"), F.coalesce(F.var_pop(rate), F.lit(0.0)).alias("v"))
    inner = F.col("m") * (1 - F.col("m"))
    # weight of the prior in documents; hosts that all agree, or a single host, give a weak prior
    weight = F.when((F.col("v") > 0) & (inner > F.col("v")), inner / F.nullif(F.col("v"), F.lit(0.0)) - 1).otherwise(1.0)
    prior = spread.select("m", F.greatest(weight, F.lit(1.0)).alias("w"))
    return (hosts.crossJoin(F.broadcast(prior))   # the prior is a single row
            .withColumn("host_rate", (F.col("host_fails") + F.col("m") * F.col("w")) / (F.col("host_docs") + F.col("w")))
            .withColumn("host_failed", F.col("host_rate") >= HOST_LIMIT)
            .drop("m", "w"))


def judge(measured: DataFrame, host: str = "source") -> DataFrame:
    """Join the verdict of each document's host back and add ``host_rate`` and ``kept``.

    ``measured`` is read twice, so pass it stored. A document without a host stands on its own measures.
    Verdicts are written first: with their size known, Spark sends few hosts to the documents and shuffles the
    documents by host only where there are too many for that.
    """
    verdicts = stored(host_verdicts(measured, host).select("host", "host_rate", "host_failed"))
    return (measured.join(verdicts, measured[host] == verdicts["host"], "left").drop("host")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("host_failed"), F.lit(False)))
            .drop("host_failed"))


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    judged = judge(stored(measure(docs).drop("text")))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "host_rate")


def keep_sound(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules, with their own columns."""
    own = F.struct(*[F.col(c) for c in docs.columns])
    measured = measure(docs.select(own.alias("row"), F.col("source"), F.col("text"))).drop("text")
    # a document that fails by itself still counts for its host, but its text is no longer needed
    judged = judge(stored(measured.withColumn("row", F.when(~F.col("base_failed"), F.col("row")))))
    return judged.where("kept").select("row.*")
