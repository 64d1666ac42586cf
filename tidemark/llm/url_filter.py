"""URL filtering: fixed rules first, and a classifier for the rest.

A rule names a host, with its subdomains, and the beginning of a path; the longest fitting rule decides.
URLs without a rule are judged by a logistic regression on hashed character n-grams of host and path,
trained on a small table of labelled URLs.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tidemark.llm.common import small_batches
from tidemark.llm.linear import fit_logistic, sigmoid
from tidemark.llm.quality_rules import ngram_buckets
from tidemark.llm.url_labels import labelled_urls

#: Rules as host and path, with their verdicts.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
FEATURES = 16384


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, its A-Z in lower case, and the path up to a query or fragment; both empty without ``://``."""
    after = F.when(F.locate("://", url) > 0, F.expr("substring(__url, locate('://', __url) + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def address_features(host: str, path: str) -> np.ndarray:
    """Square roots of the shares of hashed n-grams, host and path apart."""
    half = FEATURES // 2
    found = [np.bincount(ngram_buckets(part) % half, minlength=half) for part in (f" {host} ", f"{path} ")]
    return np.sqrt(np.concatenate([f / max(1, f.sum()) for f in found])).astype(np.float32)


def address_margin(host: str, path: str, weights: np.ndarray) -> float:
    """The classifier's margin for an address, from the features that aren't 0."""
    total, half = weights[-1], FEATURES // 2
    for start, part in ((0, f" {host} "), (half, f"{path} ")):
        found, counts = np.unique(ngram_buckets(part) % half, return_counts=True)
        total += np.sqrt(counts / max(1, counts.sum())) @ weights[start + found]
    return float(total)


def train(labelled: DataFrame, most_rows: int = 4000) -> np.ndarray:
    """Weights from a table of ``host, path, verdict``.

    Of more than ``most_rows`` distinct addresses, the first by hash are used: half of them blocked ones,
    or as many as there are if either kind has fewer.
    """
    known = labelled.where(F.col("verdict").isNotNull()).select("host", "path", (F.col("verdict") == "block").cast("int").alias("block")).distinct()
    allowed, blocked = (known.where(F.col("block") == value).orderBy(F.xxhash64("host", "path"), "host", "path").limit(most_rows).collect() for value in (0, 1))
    n_blocked = min(len(blocked), max(most_rows // 2, most_rows - len(allowed)))
    rows = blocked[:n_blocked] + allowed[: most_rows - n_blocked]
    if not rows:
        return np.zeros(FEATURES + 1)
    features = np.stack([address_features(r[0] or "", r[1] or "") for r in rows])
    # Features that no row has keep a weight of 0.
    seen = features.any(axis=0)
    weights = np.zeros(FEATURES + 1)
    weights[np.append(seen, True)] = fit_logistic(features[:, seen], np.array([r[2] for r in rows]))
    return weights


def block_score(host: Column, path: Column, weights: np.ndarray) -> Column:
    """The probability that an address should be blocked; exactly 0.5 without training."""

    small_batches()

    @arrow_udf("double")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        pairs = zip(hosts.to_pylist(), paths.to_pylist())
        return pa.array([float(sigmoid(address_margin(h or "", p or "", weights))) for h, p in pairs], pa.float64())

    return judge(host, path)


def labelled_table(spark: SparkSession) -> DataFrame:
    """``url, verdict`` of the labelled addresses that come with the library."""
    return spark.createDataFrame(labelled_urls(), "url string, verdict string")


def url_verdicts(pages: DataFrame, labelled: DataFrame | None = None, rules: dict[str, str] = RULES, threshold: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``pages``.

    ``labelled`` holds urls with a ``verdict`` of block or allow that teach the classifier, by default those of
    ``labelled_table``. It blocks above ``threshold``; rules only override it. A url that is null or has no ``://`` has an empty
    host and path and no rule. An empty table gives an empty result.
    """

    def parts(rows: DataFrame, *others: str) -> DataFrame:
        host, path = host_and_path(F.col("__url"))
        return rows.select(*others, F.coalesce("url", F.lit("")).alias("__url")).select(*others, host.alias("host"), path.alias("path"))

    split = parts(pages, "page_id").withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, verdict).otherwise(ruled)
    known = parts(labelled if labelled is not None else labelled_table(pages.sparkSession), "verdict")
    scored = split.withColumn("block_score", block_score(F.col("host"), F.col("path"), train(known)))
    return scored.select("page_id", "host", "path", "rule", F.coalesce(ruled, F.when(F.col("block_score") > threshold, "block").otherwise("allow")).alias("verdict"), "block_score")
