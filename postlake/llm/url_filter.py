"""URL filtering with an allow/block list of hosts and paths, and association rules mined from labels.

FP-growth finds the URL token itemsets that are frequent among pages with the same verdict.
Those with enough support and confidence become rules, as in Liu, Hsu and Ma (1998). Everything runs
on built-in functions and Spark ML.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlake.llm.documents import hint_shuffle_hash, digest, temp_column_name
from postlake.llm.workspace import Workspace, persist_result
from postlake.scaling import checkpoint_and_measure
from postlake.sources.tables import create_empty_table

ALLOW, BLOCK = "allow", "block"
LISTED_RULES_SCHEMA = "host string, path string, verdict string"
MINED_RULES_SCHEMA = (
    "tokens array<string>, verdict string, support long, confidence double, key string"
)

# Captures the host, path and query (excluding the fragment) after the first "://".
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Matches an IPv4 or IPv6 address between the optional userinfo and port.
_IP_ADDRESS_PATTERN = r"(?<![^@])(?:\d+(?:\.\d+){3}|\[[0-9a-f:.]+\])(?![^:])"
_VERDICT_ITEM = "verdict:"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII only."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS, group), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct alphanumeric tokens, prefixed by component, e.g. ``host:bet365``.

    An IP address is also emitted as a single token, since reordering its numbers changes the host.
    """

    def extract_tokens(
        prefix: str, group: int, pattern: str = _TOKEN_PATTERN
    ) -> Column:
        tokens = F.regexp_extract_all(F.lower(_part(url, group)), F.lit(pattern), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    host_tokens = F.concat(
        extract_tokens("host", 1, _IP_ADDRESS_PATTERN), extract_tokens("host", 1)
    )
    return F.array_distinct(
        F.concat(host_tokens, extract_tokens("path", 2), extract_tokens("query", 3))
    )


def create_listed_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame of listed rules from pairs such as ``("block", "example.org/ads/")``."""
    parsed_rules = [(*rule.partition("/"), verdict) for verdict, rule in rules]
    rows = [
        F.struct(F.lit(host), F.lit(slash + path), F.lit(v))
        for host, slash, path, v in parsed_rules
    ]
    if not rows:
        return create_empty_table(spark, LISTED_RULES_SCHEMA)
    return (
        spark.range(1).select(F.inline(F.array(*rows))).toDF("host", "path", "verdict")
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.8,
    min_count: int = 10,
    basket_tokens: int = 12,
) -> DataFrame:
    """Mine association rules from all ``(url, verdict)`` rows, ignoring null verdicts.

    A rule assigns its ``verdict`` to URLs that contain all its ``tokens``. Its ``support``, the
    number of matching rows with that verdict, must reach both ``min_count`` and the fraction
    ``min_support``. Its ``confidence`` must reach ``min_confidence`` and exceed that of every more
    general rule. ``key`` is its rarest token, used for indexing. Unlabelled input yields no rules.

    FP-growth enumerates every subset of a frequent basket, so long URLs are split into baskets of
    ``basket_tokens`` adjacent tokens. Itemsets that span baskets are generated separately, and all
    candidates are counted on whole URLs, so ``basket_tokens`` does not affect the result.
    """
    if basket_tokens < 1:
        raise ValueError("basket_tokens must be positive")
    spark = labelled_urls.sparkSession
    tokenised = labelled_urls.filter("verdict IS NOT NULL").select(
        url_tokens(F.col("url")).alias("held"), "verdict"
    )
    baskets_per_row = f"int(greatest(ceil(size(held) / {basket_tokens}), 1))"
    with Workspace(spark, "url-rules") as workspace:
        tokenised, (n_rows, n_baskets) = workspace.save_observing(
            tokenised, f"array(count(*), sum({baskets_per_row}))"
        )
        min_support_count = max(min_count, math.ceil(min_support * n_rows), 1)
        if n_rows < min_support_count:
            return create_empty_table(spark, MINED_RULES_SCHEMA)
        basket_expr = f"slice(held, 1 + (n - 1) * {basket_tokens}, {basket_tokens})"
        baskets = tokenised.selectExpr(
            "*", f"explode(sequence(1, {baskets_per_row})) AS n"
        ).selectExpr(
            f"array_append({basket_expr}, '{_VERDICT_ITEM}' || verdict) AS items"
        )
        model = FPGrowth(minSupport=(min_support_count - 0.5) / n_baskets).fit(baskets)
        itemsets = workspace.save(model.freqItemsets)
        frequencies = itemsets.filter("size(items) = 1").selectExpr(
            "items[0] AS token", "freq"
        )
        example_counts = tokenised.groupBy("held", "verdict").count()
        flagged = example_counts.withColumn("is_long", F.size("held") > basket_tokens)
        examples, candidates = workspace.save(
            _drop_rare_tokens(flagged, frequencies)
        ), _extract_candidate_rules(itemsets)
        if n_baskets > n_rows:
            long_url_candidates = _grow_candidate_rules(
                workspace, examples, min_support_count
            )
            candidates = reduce(DataFrame.union, long_url_candidates, candidates)
        strong_rules = (
            _match_rules(examples, _key_by_rarest_token(candidates, frequencies))
            .groupBy("rule")
            .agg(
                F.expr("sum(if(verdict = rule.verdict, count, 0)) AS support"),
                F.expr(
                    "sum(if(verdict = rule.verdict, count, 0)) / sum(count) AS confidence"
                ),
            )
            .filter(
                (F.col("support") >= min_support_count)
                & (F.col("confidence") >= min_confidence)
            )
            .select("rule.tokens", "rule.verdict", "support", "confidence", "rule.key")
        )
        return persist_result(
            _drop_redundant_rules(workspace.save(strong_rules)), "url-rules"
        )


def _extract_candidate_rules(itemsets: DataFrame) -> DataFrame:
    """Return ``(tokens, verdict)`` for each frequent itemset that contains a verdict."""
    is_verdict = f"startswith(item, '{_VERDICT_ITEM}')"
    return itemsets.selectExpr(
        f"array_sort(filter(items, item -> NOT {is_verdict})) AS tokens",
        f"explode(filter(items, item -> {is_verdict})) AS item",
    ).selectExpr("tokens", f"substring(item, {len(_VERDICT_ITEM) + 1}) AS verdict")


def _drop_rare_tokens(examples: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Remove infrequent tokens and merge the examples that become identical."""
    example_cols = ("url", "verdict", "count", "is_long")
    keyed_examples = examples.withColumn("url", digest(F.array_join("held", " ")))
    tokens = keyed_examples.select(*example_cols, F.explode("held").alias("token"))
    return (
        checkpoint_and_measure(frequencies.select("token"))
        .join_to(tokens, "token", "semi", salt_by="url")
        .groupBy(*example_cols)
        .agg(F.sort_array(F.collect_list("token")).alias("held"))
        .groupBy("held", "verdict")
        .agg(F.sum("count").alias("count"), F.max("is_long").alias("is_long"))
    )


def _grow_candidate_rules(
    workspace: Workspace, examples: DataFrame, min_support_count: int
) -> Iterator[DataFrame]:
    """Yield candidate rules from the frequent itemsets of long URLs, adding one token per level.

    A rule must have higher confidence than every more general one. An itemset is therefore pruned
    if its last token excludes no examples, and is not extended once its examples all share a
    verdict or a token set. This avoids a combinatorial explosion of tokens that always co-occur.
    """
    examples = examples.withColumn("shape", F.xxhash64("held"))
    example_cols = ("verdict", "count", "is_long", "shape")
    singletons_expr = "explode(transform(held, token -> array(token))) AS tokens"
    matches = examples.selectExpr(
        *example_cols, "bigint(NULL) AS before", singletons_expr
    )
    while True:
        verdict_stats = matches.groupBy("tokens", "before", "verdict").agg(
            F.sum("count").alias("support"),
            F.expr(f"sum(count) >= {min_support_count} AND any(is_long) AS wanted"),
            F.min("shape").alias("least"),
            F.max("shape").alias("greatest"),
        )
        itemsets = verdict_stats.groupBy("tokens", "before").agg(
            F.sum("support").alias("cover"),
            F.expr("collect_list(verdict) FILTER (WHERE wanted) AS verdicts"),
            F.expr("count(*) > 1 AND min(least) < max(greatest) AS grows"),
        )
        candidates, can_extend = workspace.save_observing(
            itemsets.filter("size(verdicts) > 0 AND NOT cover <=> before"), "any(grows)"
        )
        yield candidates.select("tokens", F.explode("verdicts").alias("verdict"))
        if not can_extend:
            return
        prefixes = candidates.filter("grows").selectExpr(
            "tokens", "cover", "array_max(tokens) AS key"
        )
        extensions_expr = "transform(filter(held, t -> t > rule.key), t -> array_append(rule.tokens, t))"
        matches = _match_rules(examples, prefixes).selectExpr(
            *example_cols,
            "rule.cover AS before",
            f"explode({extensions_expr}) AS tokens",
        )


def _key_by_rarest_token(candidates: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Deduplicate candidate rules and add each one's rarest token as ``key``."""
    tokens = candidates.withColumn("token", F.explode("tokens"))
    rarest_token = F.expr("min(struct(freq, token)).token AS key")
    return (
        tokens.join(frequencies, "token").groupBy("tokens", "verdict").agg(rarest_token)
    )


def _drop_redundant_rules(rules: DataFrame) -> DataFrame:
    redundant = _match_rules(rules.withColumn("held", F.col("tokens")), rules).filter(
        "rule.tokens <> tokens AND rule.verdict = verdict AND rule.confidence >= confidence"
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "anti"
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are all in ``held``, using an inverted index.

    Each rule is indexed by its rarest token, so it is only compared with rows containing that token.
    """
    index = checkpoint_and_measure(
        rules.select(F.col("key").alias("token"), F.struct("*").alias("rule"))
    )
    row_tokens = df.withColumn("token", F.explode("held"))
    candidate_matches = index.join_to(row_tokens, "token", salt_by="held")
    return candidate_matches.filter("size(array_except(rule.tokens, held)) = 0").drop(
        "token"
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` to pages.

    A listed rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match sets the verdict and is recorded in ``rule``; ties prefer the longer host, then
    block. Otherwise the highest-confidence ``mined_rule`` applies; ties prefer higher support, then
    block. URLs that match no rule are allowed.

    Only ``url`` is read. If it is null or has no ``://``, host and path are empty and no rule
    matches. Duplicate rows get the same result, and empty input produces empty output.
    """
    url, temp_col = F.col("url"), temp_column_name()
    urls = pages.select("url").filter(url.contains("://")).distinct()
    matches = _match_longest_listed_rule(urls, listed_rules).join(
        _match_best_mined_rule(urls, mined_rules), "url", "full"
    )
    match_structs = persist_result(
        matches.select(F.struct("url", "listed", "mined").alias(temp_col)),
        "url-verdicts",
    )
    listed_rule = F.col(temp_col)["listed"]
    mined_rule = F.col(temp_col)["mined"]
    new_cols = {
        "host": extract_host(url),
        "path": extract_path(url),
        "rule": listed_rule["name"],
        "verdict": F.coalesce(
            listed_rule["verdict"], mined_rule["verdict"], F.lit(ALLOW)
        ),
        "mined_rule": F.array_join(mined_rule["tokens"], " "),
        "confidence": mined_rule["confidence"],
    }
    joined = pages.join(
        hint_shuffle_hash(match_structs), url == F.col(temp_col)["url"], "left"
    )
    return joined.withColumns(new_cols).drop(temp_col)


def _match_longest_listed_rule(urls: DataFrame, listed_rules: DataFrame) -> DataFrame:
    rules = checkpoint_and_measure(
        listed_rules.select("host", "path", "verdict").dropna(),
        labels="coalesce(max(size(split(host, '[.]'))), 1)",
    )
    depths_expr = f"sequence(1, {rules.stats['labels']})"
    host_suffixes = F.expr(
        f"transform({depths_expr}, n -> substring_index(own, '.', -n))"
    )
    candidate_hosts = urls.select(
        "url", extract_host(F.col("url")).alias("own")
    ).select("url", F.explode(F.array_distinct(host_suffixes)).alias("host"))
    matches = rules.join_to(candidate_hosts, "host", salt_by="url").filter(
        extract_path(F.col("url")).startswith(F.col("path"))
    )
    longest_match_expr = (
        "max(struct(length(host || path), length(host), verdict, host || path AS name))"
    )
    return matches.groupBy("url").agg(F.expr(longest_match_expr).alias("listed"))


def _match_best_mined_rule(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    tokenised = urls.select("url", url_tokens(F.col("url")).alias("held"))
    best_rule = F.expr(
        "max(struct(rule.confidence, rule.support, rule.verdict, rule.tokens)) AS mined"
    )
    return _match_rules(tokenised, mined_rules).groupBy("url").agg(best_rule)
