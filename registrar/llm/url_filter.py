"""Allow and block rules on hosts and paths, joined by hash.

A URL is expanded into the expressions a rule for it could have: each suffix of its host with each
prefix of its path that ends in a slash. Expressions meet the rules by an equi-join on the first
four bytes of their SHA-256; the whole digest and the rule's own path confirm a match. Rules may
number many millions: they are never collected or forced into a broadcast. How many labels and
folders need expanding follows from the deepest rule, so no URL is cut short.

Defined results for odd input: a null URL, or one without ``://``, has an empty host and path and
the default verdict; repeated rows are judged one by one; an empty table gives an empty result;
other columns take no part. Of rules that fit, the longest (host and path together) wins, and of
equally long ones the block.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCATION = r"^[\s\S]*?://([^/?#]*+)([^?#]*+)"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, LOCATION, 1), F.lit("")),
                       string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, LOCATION, 2), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to its last slash: rules need not end in one."""
    return F.regexp_extract(path, r"^([\s\S]*/)?", 1)


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", F.unhex(F.sha2("expression", 256))).withColumn(
        "short", F.substring("digest", 1, 4))


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Per row of ``pages``: key, host, path, rule (host and path as one text, or null), verdict.

    ``rules`` has the columns host, path and verdict (``allow`` or ``block``).
    """
    keyed = _with_digest(rules.select(
        F.concat("host", _folder(F.col("path"))).alias("expression"), F.col("path").alias("rule_path"),
        F.concat("host", "path").alias("rule"), F.col("verdict").alias("rule_verdict"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.size(F.split(_folder(F.col("path")), "/")).alias("folders")).distinct())
    deepest = keyed.agg(F.coalesce(F.max("labels"), F.lit(0)), F.coalesce(F.max("folders"), F.lit(0))).first()
    labels, folders = F.col("host_labels"), F.col("path_folders")
    hosts = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - deepest[0] + 1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.least(F.size(folders), F.lit(max(1, deepest[1])))),
                        lambda i: F.array_join(F.concat(F.slice(folders, 1, i - 1), F.array(F.lit(""))), "/"))
    located = (pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
               .withColumn("row", F.monotonically_increasing_id())
               .withColumn("host_labels", F.split("host", r"\."))
               .withColumn("path_folders", F.split("path", "/")))
    expanded = _with_digest(
        located.withColumn("folder_prefix", F.explode(paths)).withColumn("host_suffix", F.explode(hosts))
        .select("row", "key", "host", "path", F.concat("host_suffix", "folder_prefix").alias("expression")))
    fits = ((expanded["short"] == keyed["short"]) & (expanded["digest"] == keyed["digest"])
            & F.startswith(expanded["path"], keyed["rule_path"]))
    return (expanded.join(keyed.drop("expression"), fits, "left")
            .groupBy("row")
            .agg(F.first("key").alias(key), F.first("host").alias("host"), F.first("path").alias("path"),
                 F.max(F.when(F.col("rule").isNotNull(), F.struct(
                     F.char_length("rule").alias("length"), F.col("rule_verdict").alias("verdict"), F.col("rule")))).alias("best"))
            .select(key, "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
