"""Allow or block URLs against host and path rule lists of any size, using only built-in Spark functions.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These lookup expressions are
equi-joined to the rules on a short SHA-256 digest prefix. The full digest confirms a match, and the longest rule wins.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.skew import lookup_join, salted_join
from shelfspark.operators.tables import unique_column_name
from shelfspark.storage.scratch import materialise
from shelfspark.storage.sizes import broadcast_if_small

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(host, path, verdict)``. Read long lists from storage instead."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_array = rule_array.cast(
        "array<struct<host: string, path: string, verdict: string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_array))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    url_column: str = "url",
    prefix_bytes: int = 4
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, the matching ``rule`` (its host and path), and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, port included, with A-Z lower-cased. The
    path continues to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its path
    is a prefix of the URL's. Precedence is longest rule, then longest host, then ``block``. With no match, the rule is
    null and the verdict is ``default``. A rule without a path matches every path, one without a host or a verdict is
    ignored, and duplicate rules have no effect. The output has exactly one row per input row.
    """
    url = F.coalesce(F.col(url_column).cast("string"), F.lit(""))
    host = _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    parsed_df = pages.withColumns({"host": host, "path": path})
    rules = rules.filter("host <> '' AND verdict IS NOT NULL").select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    # Only look up the host label counts and path lengths that occur in the rules.
    depths, lengths = rules.select(
        F.collect_set(_label_count(F.col("host"))), F.collect_set(F.length("path"))
    ).first()
    # Truncate each URL to the part that rules can match. Many URLs share this key, so it is expanded and matched once.
    site = F.struct(
        F.substring_index("host", ".", -max(depths, default=0)).alias("host"),
        F.substring("path", 1, max(lengths, default=0)).alias("path"),
    )
    expressions = _build_lookup_expressions(
        parsed_df.select(site.alias("site")).distinct(), depths, lengths
    )
    join_key = unique_column_name(parsed_df, "site")
    match_column = unique_column_name(parsed_df, "winner")
    site_rules = materialise(
        _select_highest_precedence_rules(expressions, rules, prefix_bytes), "url-rules"
    ).toDF(join_key, match_column)
    # Salt by input partition id, because the rows of a hot key may all be identical.
    joined_df = salted_join(
        parsed_df.withColumn(join_key, site),
        broadcast_if_small(site_rules),
        join_key,
        by="spark_partition_id()",
    )
    verdict = F.coalesce(F.col(match_column)["verdict"], F.lit(default))
    return joined_df.withColumns(
        {"rule": F.col(match_column)["rule"], "verdict": verdict}
    ).drop(join_key, match_column)


def _build_lookup_expressions(
    sites: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Explode each site into every combination of host suffix and path prefix for the given depths and lengths."""
    host = F.col("site.host")
    path = F.col("site.path")

    def explode_up_to(values: list[int], limit: Column) -> Column:
        return F.explode(
            F.filter(F.lit(sorted(values)).cast("array<int>"), lambda x: x <= limit)
        )

    exploded_df = sites.withColumn("depth", explode_up_to(depths, _label_count(host)))
    exploded_df = exploded_df.withColumn(
        "length", explode_up_to(lengths, F.length(path))
    )
    return exploded_df.selectExpr(
        "site",
        "substring_index(site.host, '.', -depth) AS host",
        "left(site.path, length) AS path",
    )


def _select_highest_precedence_rules(
    expressions: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    # A host never contains '#', so the concatenated key is unambiguous.
    digest = F.unhex(F.sha2(F.concat_ws("#", "host", "path"), 256))
    prefix = F.substring("digest", 1, prefix_bytes)
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        rule.alias("rule"),
        "verdict",
    )
    probes = expressions.select("site", digest.alias("digest")).withColumn(
        "prefix", prefix
    )
    hashed_rules = rules.select(
        digest.alias("digest"), precedence.alias("precedence")
    ).withColumn("prefix", prefix)
    prefix_matches = lookup_join(
        probes,
        broadcast_if_small(hashed_rules.withColumnRenamed("digest", "listed")),
        "prefix",
        "inner",
    )
    return (
        prefix_matches.filter("digest = listed")
        .groupBy("site")
        .agg(F.max("precedence").alias("winner"))
    )


def _label_count(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
