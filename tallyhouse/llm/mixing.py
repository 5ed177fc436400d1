"""Mixing documents of soft domains so that each domain gets its target share of the tokens."""

from __future__ import annotations

import logging
from math import inf, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.storage import checkpointed, small_frame

_log = logging.getLogger(__name__)

LABELLED_DOCUMENTS = 20_000
"""At most so many labelled documents are used to learn the domains."""
FEATURES = 512
"""At most so many words and style marks are used to tell domains apart."""
MIN_SURPRISE = 8.0
"""A feature counts if its documents in some domain are so many standard deviations from chance."""
MIN_PURITY = 0.6
"""And if so large a part of its documents is in that domain; weaker ones, of which long texts have many, would add up."""
ALWAYS = "#any"
MAX_STEPS = 500


def document_features(text: Column) -> Column:
    """The distinct letter-only words of a text in lower case, and marks of its style: an array that is never empty."""
    text = F.coalesce(text, F.lit(""))
    size = F.length(text) + 1
    share = lambda part: F.least(F.lit(9), F.floor(20 * part / size)).cast("string")
    symbols, capitals = F.regexp_count(text, F.lit("[#*$%&|<>!]")), F.regexp_count(text, F.lit("[A-Z]"))
    words = F.split(F.lower(text), r"[^\p{L}]+")
    distinct = F.array_distinct(words)
    variety = F.floor(F.lit(10) * F.size(distinct) / F.size(words)).cast("string")
    length = F.floor(F.log2(F.size(words))).cast("string")
    marks = F.array(F.lit(ALWAYS), F.concat(F.lit("#symbols"), share(symbols)), F.concat(F.lit("#capitals"), share(capitals)), F.concat(F.lit("#variety"), variety, F.lit("of"), length))
    return F.concat(distinct, marks)


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """Learn from labelled documents (doc_id, domain) how much each feature speaks for each domain.

    Returns feature and evidence, an array in the order of domains, for a naive
    Bayes score: log-odds of documents with the feature. The evidence of ALWAYS,
    which every document has, is that of a document without any other feature. At most LABELLED_DOCUMENTS documents, chosen by a hash of
    their ids, and FEATURES features are used. Labels that are null or of no
    given domain are not used, and copies of a text count once.
    """
    chosen = labelled.filter(F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_DOCUMENTS)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])
    seen = known.select("domain", document_features(F.col("text")).alias("features")).select("domain", F.explode_outer("features").alias("feature"))
    counts = seen.groupBy("feature").agg(*(F.count_if(F.col("domain") == d).alias(f"_{i}") for i, d in enumerate(domains)))
    total = {d: n for d, n in known.groupBy("domain").count().collect()}
    everything = max(1, sum(total.values()))
    common = sum(F.col(f"_{i}") for i in range(len(domains)))
    chance = [common * total.get(d, 0) / everything for d in domains]
    beyond = [F.abs(F.col(f"_{i}") - x) / F.sqrt(x + 1) for i, x in enumerate(chance)]
    surprise = F.array_max(F.array(*(F.when(F.col(f"_{i}") >= MIN_PURITY * common, x).otherwise(0.0) for i, x in enumerate(beyond))))
    chosen = counts.filter(F.col("feature") != ALWAYS).withColumn("_surprise", surprise).filter(F.col("_surprise") >= MIN_SURPRISE)
    told = chosen.orderBy(F.desc("_surprise"), "feature").limit(FEATURES).drop("_surprise").collect()
    rate = {word: [(n + 0.5) / (total.get(d, 0) + 1) for n, d in zip(found, domains)] for word, *found in told}
    without = [log((total.get(d, 0) + 0.5) / everything) + sum(log(1 - r[i]) for r in rate.values()) for i, d in enumerate(domains)]
    rows = [{"feature": word, "evidence": [log(x / (1 - x)) for x in r]} for word, r in rate.items()]
    return small_frame(docs.sparkSession, [*rows, {"feature": ALWAYS, "evidence": without}], "feature string, evidence array<double>")


def domain_shares(docs: DataFrame, evidence: DataFrame, domains: list[str]) -> DataFrame:
    """For each document: doc_id, n_tokens (its words) and shares, the probability of each domain in the given
    order, in hundredths.

    Rows with equal doc_id must be equal. Every text is read whole, and only one row for each document is shuffled.
    """
    words = F.size(F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")).cast("long")
    whole = docs.select("doc_id", words.alias("n_tokens"), document_features(F.col("text")).alias("features"))
    features = whole.select("doc_id", "n_tokens", F.explode_outer("features").alias("feature"))
    scored = features.join(F.broadcast(evidence), "feature")
    sums = scored.groupBy("doc_id").agg(F.max("n_tokens").alias("n_tokens"), *(F.sum(F.col("evidence")[i]).alias(f"_{i}") for i in range(len(domains))))
    scores = [F.col(f"_{i}") for i in range(len(domains))]
    weights = F.array(*(F.exp(s - F.array_max(F.array(*scores))) for s in scores))
    scaled = sums.select("doc_id", "n_tokens", weights.alias("weights")).withColumn("total", F.aggregate("weights", F.lit(0.0), lambda total, x: total + x))
    return scaled.select("doc_id", "n_tokens", F.transform("weights", lambda x: F.round(x / F.col("total"), 2)).alias("shares"))


def fit_rates(shares: DataFrame, targets: dict[str, float], tolerance: float = 5e-3) -> DataFrame:
    """Add rate, how often a document is to be used, to documents with n_tokens and shares.

    Projected-gradient least squares: rates start at 1, are never negative, and
    move until the expected tokens of every domain match its target, up to the
    tolerance. The domain with the largest target is used whole and sets the
    total. Where a domain has fewer tokens than its target, its documents get
    rates above 1 and are repeated, however few they are. Its documents are those
    with at least half of the largest share that any has in it; all others are
    used once at most. Documents with equal
    shares have equal gradients and so equal rates. One distributed aggregation
    therefore reduces all documents to their different shares (in hundredths, so
    5,151 at most for three domains), over which the steps run. A domain without
    documents gets nothing, whatever its target; the others then share by their
    targets. Targets that no rates can meet, because the same documents belong to
    several domains, are approached, and a warning names the shares reached.
    """
    cells = [(tuple(x), n) for x, n in shares.groupBy("shares").agg(F.sum("n_tokens")).collect()]
    weights = list(targets.values())
    rates = [1.0] * len(cells)
    expected = lambda: [sum(r * n * x[i] for r, (x, n) in zip(rates, cells)) for i in range(len(weights))]
    have = now = expected()
    there = sum(w for w, x in zip(weights, have) if x > 0)
    leading, most_tokens = max(((w, x) for w, x in zip(weights, have) if x > 0), default=(0.0, 0.0))
    allowed = most_tokens * there / leading if leading else 0.0
    goal = [allowed * w / there if x > 0 else 0.0 for w, x in zip(weights, have)]
    scarce = [(i, max(x[i] for x, _ in cells) / 2) for i, (x, y) in enumerate(zip(have, goal)) if x < y]
    most_uses = [inf if any(x[i] >= least for i, least in scarce) else 1.0 for x, _ in cells]
    for _ in range(MAX_STEPS):
        if all(abs(x - y) <= tolerance * max(y, 1e-3 * allowed) for x, y in zip(now, goal)):
            break
        slope = [(x - y) / most if most else 0.0 for x, y, most in zip(now, goal, have)]
        rates = [min(most, max(0.0, r - sum(s * p for s, p in zip(slope, x)))) for r, (x, _), most in zip(rates, cells, most_uses)]
        now = expected()
    else:
        _log.warning("targets %s not met; shares reached: %s", targets, [round(x / sum(now), 4) if sum(now) else 0.0 for x in now])
    fitted = small_frame(shares.sparkSession, [{"shares": x, "rate": r} for r, (x, _) in zip(rates, cells)], "shares array<double>, rate double")
    return shares.join(F.broadcast(fitted), "shares").select(*shares.columns, "rate")


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Rates that bring the given domains to their target shares: doc_id, n_tokens, shares, rate, uses and chosen.

    uses is how often to take a document: the rate, rounded up or down at random
    by a hash of its id, so that it is repeatable and the rate on average. chosen
    tells whether that is at least once. One row for each doc_id; null and empty texts count as
    one word.
    """
    domains = list(targets)
    evidence = learn_domains(docs, labelled, domains)
    shares = checkpointed(domain_shares(docs, evidence, domains))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 32)) / float(1 << 32)
    whole = F.floor("rate")
    return fit_rates(shares, targets).withColumn("uses", whole + (draw < F.col("rate") - whole).cast("long")).withColumn("chosen", F.col("uses") > 0)
