"""URL filtering by rules and, where no rule speaks, by a character language model.

Rules accept or reject hosts and paths. The URLs they decide are examples for two smoothed
variable-order Markov models over characters, one of accepted and one of rejected URLs.
Every other URL is judged by the mean difference of the two log-likelihoods per character,
against a threshold calibrated on examples that the models have not seen.

Everything runs as DataFrame expressions. The models share one table with a row for each
triple of symbols, so its size is fixed by the alphabet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staysight.session import cut_lineage

#: ``^`` pads the start, ``0`` stands for any digit and ``*`` for any character not listed.
SYMBOLS = "^*0abcdefghijklmnopqrstuvwxyz./?=&-_:#%+~@,;"
SIZE = len(SYMBOLS)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdict and prefix (host, then path) of each rule.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``; null where none fits.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _symbols(url: Column) -> Column:
    """The URL over the models' alphabet."""
    plain = F.regexp_replace(F.translate(url, UPPER + "^*123456789", LOWER + "~~000000000"), r"[^0a-z./?=&\-_:#%+~@,;]", "*")
    return F.concat(F.lit("^^"), F.coalesce(plain, F.lit("")))


def _triples(urls: DataFrame) -> DataFrame:
    """Each row once per character, as ``t``: that character after the two before it."""
    padded = urls.withColumn("_s", _symbols(F.col("url"))).where("length(_s) > 2")
    places = padded.withColumn("_i", F.explode(F.sequence(F.lit(1), F.length("_s") - 2)))
    return places.withColumn("t", F.substring("_s", F.col("_i"), F.lit(3))).drop("_s", "_i")


def train(examples: DataFrame, weight: float = 4.0) -> DataFrame:
    """For each symbol triple ``t`` the ``ratio`` log P(accepted) - log P(rejected) of its last.

    ``examples`` has ``url`` and ``verdict``. Each model backs off from two symbols of
    context to one and to none; a shorter context counts as ``weight`` observations.
    """
    counts = {v: F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")}
    seen = cut_lineage(_triples(examples).groupBy("t").agg(*counts.values()))
    total = seen.agg(*(F.coalesce(F.sum(v), F.lit(0)).alias(v) for v in counts)).first()
    digits = {"c": F.col("id") % SIZE, "b": F.floor(F.col("id") / SIZE) % SIZE, "a": F.floor(F.col("id") / SIZE**2)}
    grid = examples.sparkSession.range(SIZE**3).select(*(F.substring(F.lit(SYMBOLS), (x + 1).cast("int"), F.lit(1)).alias(k) for k, x in digits.items()))
    grid = grid.withColumn("t", F.concat("a", "b", "c")).join(seen, "t", "left").na.fill(0)

    def sums(verdict: str, *context: str) -> Column:
        return F.sum(verdict).over(Window.partitionBy(*context))

    def log_probability(v: str) -> Column:
        none = (sums(v, "c") + 1) / (F.lit(total[v]) + SIZE)
        one = (sums(v, "b", "c") + weight * none) / (sums(v, "b") + weight)
        return F.log((F.col(v) + weight * one) / (sums(v, "a", "b") + weight))

    return grid.select("t", (log_probability("allow") - log_probability("block")).alias("ratio"))


def score(urls: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score``, the mean log-likelihood difference per character; 0 for an empty URL."""
    # The model has SIZE**3 short rows at any size of the input.
    known = _triples(urls.select("url").distinct()).join(F.broadcast(model), "t")
    means = known.groupBy("url").agg(F.avg("ratio").alias("score"))
    return urls.drop("score").join(means, "url", "left").na.fill(0.0, ["score"])


def calibrate(scored: DataFrame) -> float:
    """The score that best parts ``allow`` from ``block`` by balanced accuracy, in steps of 0.01.

    Scores are kept within -10 and 10, so at most 2,001 counts reach the driver. Without
    examples of both verdicts the threshold is 0.
    """
    step = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))) * 100).cast("int")
    rows = scored.groupBy(step.alias("at")).agg(F.count_if(F.col("verdict") == "allow").alias("good"), F.count_if(F.col("verdict") == "block").alias("bad")).collect()
    good, bad = sum(r["good"] for r in rows), sum(r["bad"] for r in rows)
    if not good or not bad:
        return 0.0
    best, cuts, kept, out = -1.0, [0.0], good, 0
    for row in sorted(rows, key=lambda r: r["at"]):
        kept, out = kept - row["good"], out + row["bad"]
        right = kept / good + out / bad
        if right > best + 1e-12:
            best, cuts = right, []
        if right >= best - 1e-12:
            cuts.append((row["at"] + 0.5) / 100)
    return cuts[len(cuts) // 2]


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` to rows with a ``url``.

    A null URL and one without ``://`` have an empty host and path. Columns of ``pages`` with
    these names are replaced. Repeated rows are judged alike; an empty table stays empty.
    """
    url = F.col("url")
    fit = longest_rule(host_of(url), path_of(url), rules)
    examples = pages.select("url", fit["verdict"].alias("verdict")).where("verdict is not null")
    held = F.crc32(url.cast("binary")) % 5 == 0
    model = cut_lineage(train(examples.where(~held)))
    threshold = calibrate(score(examples.where(held), model))
    judged = score(pages.withColumns({"host": host_of(url), "path": path_of(url), "rule": fit["rule"], "verdict": fit["verdict"]}), model)
    own = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.withColumn("verdict", F.coalesce("verdict", own))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page of a corpus folder."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge(pages).select("page_id", "host", "path", "rule", "verdict", "score")
