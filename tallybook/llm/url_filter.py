"""Classify URLs as allowed or blocked using rules, falling back to boosted trees on features of the URL string.

Feature extraction, training and inference use only built-in Spark functions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from tallybook.llm import boosting
from tallybook.llm.frames import unnest_columns, nest_columns
from tallybook.operators.constants import constant_table, explode_records
from tallybook.operators.joins import find_hot_keys, lookup
from tallybook.operators.sequences import first_per_key
from tallybook.storage.scratch import (
    materialize,
    stage,
    stage_and_clean_up,
    temporary_folder,
)

ALLOW, BLOCK = "allow", "block"

# Suffix statistics are computed out-of-fold to prevent target leakage.
_NUM_FOLDS = 4
# Pseudo-count that smooths each suffix's block rate toward the global rate.
_PRIOR_LABEL_COUNT = 2

# URL components that are target-encoded using the labelled URLs.
_SUFFIX_EXPRESSIONS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(path, '[.]([A-Za-z0-9]{1,8})$')",
    "section": "regexp_extract(path, '^/([^/]*)/')",
}
_CHAR_FREQUENCIES_SQL = "transform(array_distinct(split(url, '')), c -> 1 - try_divide(length(replace(url, c)), length(url)))"
_LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"aggregate({_CHAR_FREQUENCIES_SQL}, 0D, (bits, share) -> bits - coalesce(share * log2(share), 0))",
    "parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
}
FEATURES = (
    *_LEXICAL_FEATURES,
    *(
        f"{suffix}_{metric}"
        for suffix in _SUFFIX_EXPRESSIONS
        for metric in ("labels", "blocked")
    ),
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host (case-insensitive) and its subdomains, on paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


# UrlRule objects, or a DataFrame of any size with the same fields.
# In a DataFrame, a null path defaults to '/' and otherwise invalid rows are ignored.
Rules = Iterable[UrlRule] | DataFrame


@dataclass(frozen=True)
class SuffixStatistics:
    """Out-of-fold label and block counts per ``kind`` and hashed ``suffix``. ``sizes`` holds row counts by kind."""

    table: DataFrame
    sizes: dict[int, int]
    blocked_share: float

    def add_features(self, urls_df: DataFrame) -> DataFrame:
        """Add ``FEATURES`` to parsed URLs. Small suffix tables are broadcast; larger ones use a salted join."""
        result_df = urls_df
        for kind, (name, suffix_sql) in enumerate(_SUFFIX_EXPRESSIONS.items()):
            join_key = xxhash64(expr(suffix_sql)).alias("suffix")
            joined_df = lookup(
                result_df.select("*", join_key),
                self.table.filter(col("kind") == kind).drop("kind"),
                "suffix",
                "left",
                spread_by=["url", "key"],
                max_table_rows=self.sizes.get(kind, 0),
                hot_keys=partial(find_hot_keys, urls_df.select(join_key), "suffix"),
            )
            label_count, block_count = (
                _out_of_fold_count(metric) for metric in ("labels", "blocks")
            )
            block_rate = (block_count + _PRIOR_LABEL_COUNT * self.blocked_share) / (
                label_count + _PRIOR_LABEL_COUNT
            )
            result_df = joined_df.select(
                *result_df.columns,
                label_count.alias(f"{name}_labels"),
                block_rate.alias(f"{name}_blocked"),
            )
        return result_df.withColumns(
            {name: expr(sql) for name, sql in _LEXICAL_FEATURES.items()}
        )


@dataclass(frozen=True)
class UrlModel:
    suffixes: SuffixStatistics
    trees: boosting.Ensemble

    def features(self, df: DataFrame, url: str = "url") -> DataFrame:
        """Add the model's input ``FEATURES`` as columns, to help explain a prediction."""
        return unnest_columns(
            self.suffixes.add_features(_parse_urls(df, url)), *FEATURES
        )


def fit(
    labelled_df: DataFrame,
    *,
    url: str = "url",
    verdict: str = "verdict",
    key: str | None = None,
    settings: boosting.BoostingConfig = boosting.BoostingConfig(),
) -> UrlModel:
    """Train a model on all URLs whose ``verdict`` is 'allow' or 'block'. Rows are not deduplicated.

    A model trained without any labels allows every URL. See ``classify_urls`` for ``key``.
    """
    valid_df = labelled_df.filter(col(verdict).isin(ALLOW, BLOCK))
    urls_df = _parse_urls(valid_df, url, key, is_blocked=col(verdict) == BLOCK)
    with temporary_folder(labelled_df.sparkSession, "url-examples") as temp_dir:
        urls_df = materialize(
            urls_df.select("url", "key", "host", "path", "fold", "is_blocked"),
            temp_dir / "urls",
        )
        suffix_stats = _compute_suffix_statistics(urls_df)
        examples_df = materialize(
            suffix_stats.add_features(urls_df).select(*FEATURES, "is_blocked"),
            temp_dir / "features",
        )
        return UrlModel(
            suffix_stats, boosting.fit(examples_df, FEATURES, "is_blocked", settings)
        )


def apply_rules(
    df: DataFrame, rules: Rules, url: str = "url", key: str | None = None
) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and its ``verdict``, which are null if no rule matches."""
    return unnest_columns(
        _with_matching_rule(_parse_urls(df, url, key), rules),
        "host",
        "path",
        "rule",
        "verdict",
    )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Rules = (),
    *,
    url: str = "url",
    key: str | None = None,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the model's ``block_probability`` to every row.

    The host is the text between the first '://' and the next '/', '?' or '#', with A-Z lowercased. The path
    follows it, up to a '?' or '#'. A URL that is null or lacks '://' has neither and falls back to the model.
    The longest matching rule determines the verdict, with ties broken by the longer host and then in favour of
    blocking. If no rule matches, the URL is blocked when its probability exceeds 0.5. URLs are never truncated,
    duplicate rows get the same result, and empty input produces empty output.

    Args:
        key: Column that distinguishes rows with the same URL, so salted joins can spread them across partitions.
    """
    return classify_unmatched_urls(apply_rules(df, rules, url, key), model, url, key)


def classify_unmatched_urls(
    rule_results_df: DataFrame,
    model: UrlModel,
    url: str = "url",
    key: str | None = None,
) -> DataFrame:
    """Run the model step of ``classify_urls`` on ``apply_rules`` output, e.g. after using it as training labels."""
    features_df = model.suffixes.add_features(
        _parse_urls(rule_results_df, url, key, verdict=col("verdict"))
    )
    scored_df = features_df.withColumn("block_probability", model.trees.probability())
    verdict = coalesce(
        "verdict", when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    )
    return unnest_columns(
        scored_df.withColumn("verdict", verdict), "verdict", "block_probability"
    )


def _parse_urls(
    df: DataFrame, url: str, key: str | None = None, **extra_columns: Column
) -> DataFrame:
    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return nest_columns(
        df, url=coalesce(url, lit("")), key=col(key or url), **extra_columns
    ).withColumns(
        {
            "host": _ascii_lower(host),
            "path": path,
            "fold": pmod(xxhash64("url"), lit(_NUM_FOLDS)).cast("int"),
        }
    )


def _with_matching_rule(urls_df: DataFrame, rules: Rules) -> DataFrame:
    """Join URLs to their matching rule by *site*: the host plus the path, truncated to the longest rule path."""
    rules_df = _build_rule_table(urls_df.sparkSession, rules)
    max_labels, max_path_length = rules_df.agg(
        F.max(regexp_count("rule_host", lit("[.]")) + 1), F.max("path_length")
    ).first()
    path_prefix = left("path", lit(max_path_length or 0))
    sites = urls_df.select(
        "host",
        path_prefix.alias("path"),
        _rule_join_key("host", path_prefix).alias("site"),
    )
    matches_df = stage_and_clean_up(
        urls_df.sparkSession,
        partial(_find_longest_matching_rules, sites, rules_df, max_labels or 1),
        "url-rules",
    )
    keyed_df = urls_df.withColumn("site", _rule_join_key("host", path_prefix))
    find_hot_sites = partial(find_hot_keys, sites, "site")
    return lookup(
        keyed_df,
        matches_df,
        "site",
        "left",
        spread_by=["url", "key"],
        hot_keys=find_hot_sites,
    )


def _build_rule_table(spark: SparkSession, rules: Rules) -> DataFrame:
    """Deduplicate rules to one row per ``address``. On a conflict 'block' wins, because it sorts after 'allow'."""
    if not isinstance(rules, DataFrame):
        rules = constant_table(
            spark,
            explode_records(
                map(asdict, rules), "verdict: string, host: string, path: string"
            ),
        )
    valid_df = rules.filter(col("verdict").isin(ALLOW, BLOCK) & isnotnull("host"))
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit("/"))
    group_keys = (
        host.alias("rule_host"),
        length(path).alias("path_length"),
        _rule_join_key(host, path).alias("address"),
    )
    return valid_df.groupBy(*group_keys).agg(F.max("verdict").alias("verdict"))


def _find_longest_matching_rules(
    sites: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return the longest matching rule for each site.

    Host suffixes are joined to their rules' path lengths, then path prefixes of those lengths are joined to the
    rules. This bounds the fan-out per host suffix by the site's path length, even if a host has millions of rules.
    """
    host_suffixes = expr(
        f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    )
    hosts_df = stage(sites.distinct(), "sites").withColumn(
        "rule_host", explode(host_suffixes)
    )
    path_lengths_df = rules.groupBy("rule_host").agg(
        collect_set("path_length").alias("lengths")
    )
    path_prefixes = expr(
        "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    )
    candidates_df = lookup(
        hosts_df, path_lengths_df, "rule_host", spread_by=["site"]
    ).withColumn("prefix", explode(path_prefixes))
    candidates_df = candidates_df.withColumn(
        "address", _rule_join_key("rule_host", "prefix")
    )
    matches_df = lookup(
        candidates_df, rules.select("address", "verdict"), "address", spread_by=["site"]
    )
    with_rule_df = matches_df.withColumn("rule", concat("rule_host", "prefix"))
    longest_first = [length("rule").desc(), length("rule_host").desc()]
    return first_per_key(with_rule_df, ["site"], longest_first).select(
        "site", "rule", "verdict"
    )


def _rule_join_key(host: Column | str, path: Column | str) -> Column:
    """Build a join key from host and path. '?' is a safe separator because neither can contain it."""
    return concat(host, lit("?"), path)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _compute_suffix_statistics(urls_df: DataFrame) -> SuffixStatistics:
    suffix_hashes = array(
        *(xxhash64(expr(suffix_sql)) for suffix_sql in _SUFFIX_EXPRESSIONS.values())
    )
    count_exprs = [
        count_if((col("fold") != fold) & condition).alias(f"{metric}_{fold}")
        for fold in range(_NUM_FOLDS)
        for metric, condition in {
            "labels": lit(True),
            "blocks": col("is_blocked"),
        }.items()
    ]
    exploded_df = urls_df.select(
        "fold", "is_blocked", posexplode(suffix_hashes).alias("kind", "suffix")
    )
    stats_df = stage(
        exploded_df.groupBy("kind", "suffix").agg(*count_exprs), "url-suffixes"
    )
    label_count, block_count = urls_df.agg(count("*"), count_if("is_blocked")).first()
    return SuffixStatistics(
        stats_df,
        dict(stats_df.groupBy("kind").count().collect()),
        (block_count + 0.5) / (label_count + 1),
    )


def _out_of_fold_count(metric: str) -> Column:
    return coalesce(
        array(*(f"{metric}_{fold}" for fold in range(_NUM_FOLDS)))[col("fold")], lit(0)
    )
