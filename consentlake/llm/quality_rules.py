"""Rejects badly formed documents by thresholds that carry a statistical guarantee.

Each rule compares one measure of a text with a cutoff.  Cutoffs are chosen from
labelled documents so that, in every stratum (language), the share of good
documents that the rules reject stays below a stated limit with a stated
confidence, however many cutoffs were tried.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consentlake.sources.tables import table_path

#: Words in a window when looking for repetition within a text.
REPEAT_WINDOW = 8
#: At most this share of good documents may be rejected in a stratum, by all rules together ...
FALSE_REJECTIONS = 0.02
#: ... except with this probability, over all strata and rules.
RISK = 0.05
#: A cutoff must reject this many times as large a share of bad documents as of good ones may be.
GAIN = 5
#: Steps of a rule's scale, from 0 to 1.
STEPS = 50
#: Rules: shares of repeated words, of symbols and of repeated lines, and the mean length of words; more is worse.
RULES = ("repeated", "symbols", "duplicate_lines", "word_length")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
# Odd multipliers, one for each word of a window, that make a window's words one number.
MIX = np.random.default_rng(8).integers(1 << 62, 1 << 63, REPEAT_WINDOW, np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Number of words that lie in a window of words found twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ids ^= ids >> np.uint64(29)
    keys = sum(ids[i : i + n] * MIX[i] for i in range(window))
    _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = counts[at] > 1
    if not starts.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += starts
    edges[window:] -= starts
    return int((np.cumsum(edges) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode().split()  # splits bytes at the six ASCII spaces only
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The measures of each text; all are 0 for a NULL or blank text."""
    for texts in batches:
        columns = zip(*[measure(text.as_py()) for text in texts]) if len(texts) else [[]] * len(MEASURES)
        yield pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in columns], list(MEASURES))


def base_failed(m: str) -> Column:
    """Fewer than 20 words, or more than 30 % of them repeated."""
    return (F.col(f"{m}.n_words") < 20) | (100 * F.col(f"{m}.n_repeat_words") > 30 * F.col(f"{m}.n_words"))


def rule_steps(m: str) -> Column:
    """Each rule's measure as a whole step from 0 (good) to STEPS (bad), as an array in the order of RULES."""
    words = F.greatest(F.col(f"{m}.n_words"), F.lit(1))
    shares = [
        F.col(f"{m}.n_repeat_words") / words,
        F.col(f"{m}.n_symbols") / F.greatest(F.col(f"{m}.word_chars"), F.lit(1)),
        F.col(f"{m}.n_dup_lines") / F.greatest(F.col(f"{m}.n_lines"), F.lit(1)),
        F.col(f"{m}.word_chars") / words / 25,
    ]
    return F.array(*[F.least(F.ceil(x * STEPS), F.lit(STEPS)).cast("int") for x in shares])


def upper_bound(rejected: int, good: int, risk: float) -> float:
    """Exact (Clopper-Pearson) upper confidence bound of a share of which ``rejected`` of ``good`` were seen."""
    if rejected >= good:
        return 1.0
    k = np.arange(rejected + 1)
    log_choose = np.array([math.lgamma(good + 1) - math.lgamma(i + 1) - math.lgamma(good - i + 1) for i in k])
    low, high = rejected / good, 1.0
    for _ in range(50):
        p = (low + high) / 2
        seen = np.exp(log_choose + k * math.log(p) + (good - k) * math.log1p(-p)).sum() if p < 1 else 0.0
        low, high = (p, high) if seen > risk else (low, p)
    return high


def choose_cutoffs(counts: pd.DataFrame, false_rejections: float, risk: float) -> list[int]:
    """For each rule of one stratum, the highest step that is kept.

    ``counts`` has good and bad labelled documents by rule and step.  Limit and
    risk are shared out between the rules.  Within a rule, cutoffs are tested
    from the mildest on until one fails, which needs no further correction, so
    the guarantee holds for all rules at once.  A rule that can't meet it, or
    doesn't tell bad documents from good ones, keeps everything.
    """
    cutoffs = []
    for rule in range(len(RULES)):
        table = np.zeros((2, STEPS + 1), np.int64)
        for step, good, bad in counts.loc[counts.rule == rule, ["step", "good", "bad"]].itertuples(index=False):
            table[:, step] += good, bad
        above = table[:, ::-1].cumsum(1)[:, ::-1]  # documents at a step or beyond
        best, (good, bad) = STEPS, above[:, 0]
        for cutoff in range(STEPS - 1, -1, -1):
            good_out, bad_out = above[:, cutoff + 1]
            bound = upper_bound(int(good_out), int(good), risk / len(RULES)) if good else 1.0
            if bound > false_rejections / len(RULES):
                break
            if bad_out > GAIN * bound * bad:
                best = cutoff
        cutoffs.append(best)
    return cutoffs


def fit_cutoffs(
    documents: DataFrame, labels: DataFrame, false_rejections: float = FALSE_REJECTIONS, risk: float = RISK
) -> DataFrame:
    """One row per stratum with its cutoffs, from all labelled documents.

    ``documents`` has doc_id, stratum and the measures ``m``; ``labels`` has
    doc_id and quality (1 good, 0 bad, else ignored).  Documents that fail the
    base rules are left out, as the cutoffs never decide on them.
    """
    wanted = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = (
        documents.where(~base_failed("m"))
        .join(wanted, "doc_id")
        .select("stratum", "quality", F.posexplode(rule_steps("m")).alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    strata = max(documents.select("stratum").distinct().count(), 1)

    def choose(key: tuple, table: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"stratum": [key[0]], "cutoffs": [choose_cutoffs(table, false_rejections, risk / strata)]})

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, cutoffs array<int>")


def judge_documents(documents: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """Per document: the measures ``m``, whether the base rules reject it, and whether it is kept.

    ``documents`` needs doc_id, text and lang, whose NULL is a stratum of its own.
    A stratum without labelled documents has no cutoffs: only the base rules apply.
    """
    measured = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), measures("text").alias("m"))
    cutoffs = fit_cutoffs(measured, labels, **limits)
    beyond = F.exists(F.arrays_zip(rule_steps("m").alias("step"), F.col("cutoffs").alias("most")), lambda x: x["step"] > x["most"])
    return measured.join(cutoffs, "stratum", "left").select(
        "doc_id", "stratum", "m", base_failed("m").alias("base_failed"),
        (~base_failed("m") & ~F.coalesce(beyond, F.lit(False))).alias("kept"),
    )


def quality_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the measures of its text and whether it is good enough to keep."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    judged = judge_documents(documents, spark.read.parquet(table_path(tables_dir, "labels")))
    return judged.select("doc_id", *[f"m.{name}" for name in MEASURES[:-1]], "base_failed", "kept")
