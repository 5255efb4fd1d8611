"""Personal data in texts: strict patterns, and boosted trees for what these miss.

Strict patterns find e-mail addresses, IPv4 addresses, payment card numbers (with a valid check
digit) and international phone numbers. Looser generators propose further, overlapping spans, such
as "name (at) host.org" or a phone number without a plus. Small gradient-boosted trees judge those by
their format and context. They learn from the corpus itself: a proposal is a positive example when a
strict pattern confirms it. A proposal that none confirms is added when its score reaches the level
at which enough proposals of its kind were confirmed, on documents that the trees have not seen.

Only DataFrame functions are used; positions are code points, ends exclusive. Patterns never go back
over what they have read, so very long texts take linear time and little stack.
"""

from __future__ import annotations

import math
from itertools import combinations, product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import written

KINDS = ("email", "ip", "card", "phone")

#: A search goes on where the last match ended, or at the first character of a run.
_LOCAL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
STRICT = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": _LOCAL + r" ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\]| \. )[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9](?:[\x20./-]?[0-9]){12,18}(?![0-9])",
    "phone": r"(?<![0-9+])\+?\(?[0-9][\x20()./0-9-]{7,24}[0-9](?![0-9])",
}
#: Most texts have none of these and are not searched.
_NEEDED = {"email": r"@|[(\[]at[)\]]", "ip": r"[0-9]", "card": r"[0-9]", "phone": r"[0-9]"}
_CUES = r"(?i)(?:mail|contact|phone|tel|call|fax|mobile|ip|host|server|address|card|visa|credit|payment)[^A-Za-z0-9]{0,4}$"

ROUNDS = 20
PRECISION = 0.95
MIN_PROPOSALS = 50


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: from the right, every second digit counts double."""
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n - F.when(n > 9, 9).otherwise(0)) % 10 == 0


def _confirmed(kind: Column, match: Column) -> Column:
    digits = _digits(match)
    small = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", match.rlike(rf"^{small}(?:\.{small}){{3}}$"))
        .when(kind == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches(texts: DataFrame, kind: str, pattern: str) -> DataFrame:
    """Every match: doc_id, kind, start, end, match and the text just before and after it."""
    searched = texts.where(F.col("text").rlike(_NEEDED[kind]))
    gaps = F.split("text", pattern, -1)
    near = F.transform(gaps, lambda g: F.struct(F.length(g).alias("length"), F.right(g, F.lit(16)).alias("tail"), F.left(g, F.lit(1)).alias("head")))
    found = searched.select(
        "doc_id", F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"), near.alias("gaps")
    ).where(F.size("found") > 0)
    rows = found.select("doc_id", F.posexplode(F.arrays_zip("found", "gaps", F.slice("gaps", 2, 2**31 - 1).alias("after"))).alias("place", "m"))
    so_far = Window.partitionBy("doc_id").orderBy("place")
    end = F.sum(F.col("m.gaps.length") + F.length("m.found")).over(so_far)
    return rows.where("m.found IS NOT NULL").select(
        "doc_id",
        F.lit(kind).alias("kind"),
        (end - F.length("m.found")).alias("start"),
        end.alias("end"),
        F.col("m.found").alias("match"),
        F.col("m.gaps.tail").alias("before"),
        F.col("m.after.head").alias("after"),
    )


def _features() -> list[Column]:
    """Yes-or-no features of format and context."""
    match, digits = F.col("match"), F.length(_digits(F.col("match")))
    return [
        match.rlike(r"[\x20()\[\]/-]"),
        match.rlike("[A-Za-z]"),
        match.contains("."),
        match.contains("("),
        digits.between(10, 12),
        digits == 16,
        _digits(match).rlike("^[3-6]"),
        F.col("before").rlike(_CUES),
        (F.col("before") == "") | F.col("before").rlike(r"\s$"),
        (F.col("after") == "") | F.col("after").rlike(r"[\s,.;:!?)]"),
    ]


def boosted_trees(examples: dict[tuple[bool, ...], tuple[int, int]], rounds: int = ROUNDS, rate: float = 0.3):
    """Trees of two questions each that tell confirmed from other proposals by logistic loss.

    `examples` has the number of proposals and of confirmed ones for each combination of features.
    Returns (first feature, second feature, values by both answers) for each tree; a proposal's log-odds
    are the sum of its values.
    """
    odds, trees = dict.fromkeys(examples, 0.0), []
    pairs = list(combinations(range(len(next(iter(examples), ()))), 2))
    for _ in range(rounds if examples else 0):
        chance = {x: 1 / (1 + math.exp(-o)) for x, o in odds.items()}
        best = None
        for a, b in pairs:
            slope, bend = {}, {}
            for x, (count, confirmed) in examples.items():
                leaf = (x[a], x[b])
                slope[leaf] = slope.get(leaf, 0.0) + confirmed - count * chance[x]
                bend[leaf] = bend.get(leaf, 1.0) + count * chance[x] * (1 - chance[x])
            gain = sum(slope[leaf] ** 2 / bend[leaf] for leaf in slope)
            if best is None or gain > best[0]:
                best = gain, a, b, {leaf: rate * slope[leaf] / bend[leaf] for leaf in slope}
        _, a, b, values = best
        trees.append((a, b, values))
        odds = {x: o + values[x[a], x[b]] for x, o in odds.items()}
    return trees


def log_odds(trees, features) -> float:
    return sum(values.get((features[a], features[b]), 0.0) for a, b, values in trees)


def _threshold(trees, examples: dict[tuple[bool, ...], tuple[int, int]]) -> float:
    """Lowest log-odds at and above which PRECISION of the proposals are confirmed; infinite if there is none."""
    lowest, count, confirmed = math.inf, 0, 0
    by_odds: dict[float, list[int]] = {}
    for features, (n, good) in examples.items():
        both = by_odds.setdefault(log_odds(trees, features), [0, 0])
        both[0], both[1] = both[0] + n, both[1] + good
    for odds, (n, good) in sorted(by_odds.items(), reverse=True):
        count, confirmed = count + n, confirmed + good
        if count >= MIN_PROPOSALS and confirmed >= PRECISION * count:
            lowest = odds
    return lowest


def _accepted(proposals: DataFrame) -> Column:
    """Whether the trees accept a proposal; they learn from one half of the documents and are calibrated on the other.

    What comes to the driver is a count for each kind, half and combination of features: at most 8,192 rows.
    """
    counts = proposals.groupBy("kind", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"), "features").agg(
        F.count("*").alias("n"), F.sum(F.col("confirmed").cast("long")).alias("good")
    )
    halves = {key: {} for key in product(KINDS, (0, 1))}
    for r in counts.collect():
        halves[r["kind"], r["half"]][tuple(r["features"])] = (r["n"], r["good"])
    accepted = F.lit(False)
    for kind in KINDS:
        trees = boosted_trees(halves[kind, 0])
        lowest = _threshold(trees, halves[kind, 1])
        if lowest < math.inf:
            odds = F.lit(0.0)
            for a, b, values in trees:
                answers = F.struct(F.element_at("features", a + 1), F.element_at("features", b + 1))
                leaf = F.lit(0.0)
                for (x, y), value in values.items():
                    leaf = F.when(answers == F.struct(F.lit(x), F.lit(y)), value).otherwise(leaf)
                odds += leaf
            accepted |= (F.col("kind") == kind) & (odds >= lowest - 1e-9)
    return accepted


def _touches(keys: list[str], which: Column) -> Column:
    """Whether a span overlaps one of those `which` is true for, among rows with the same keys."""
    order = Window.partitionBy(*keys).orderBy("start")
    before = F.max(F.when(which, F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(which, F.col("start"))).over(order.rangeBetween(0, Window.unboundedFollowing))
    return F.coalesce(before > F.col("start"), F.lit(False)) | F.coalesce(after < F.col("end"), F.lit(False))


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """Every span of personal data: doc_id, kind, start, end, match, and strict.

    `strict` is true where a strict pattern matched; those spans are always there. Other spans were
    accepted by the trees and overlap no strict one. Null and empty texts have none.
    """
    texts = documents.select("doc_id", "text")
    strict, loose = None, None
    for kind in KINDS:
        found = _matches(texts, kind, STRICT[kind]).where(_confirmed(F.col("kind"), F.col("match")))
        strict = found if strict is None else strict.unionByName(found)
        found = _matches(texts, kind, LOOSE[kind])
        loose = found if loose is None else loose.unionByName(found)
    features = F.array(*_features())
    spans = strict.withColumn("strict", F.lit(True)).unionByName(loose.withColumn("strict", F.lit(False)))
    spans = written(
        spans.withColumn("confirmed", _touches(["doc_id", "kind"], F.col("strict")))
        .withColumn("taken", _touches(["doc_id"], F.col("strict")))
        .select("doc_id", "kind", "start", "end", "match", "strict", "confirmed", "taken", features.alias("features"))
    )
    added = spans.where("NOT strict AND NOT taken").where(_accepted(spans.where("NOT strict")))
    earlier = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    added = added.withColumn("reached", F.max("end").over(earlier)).where("reached IS NULL OR reached <= start")
    columns = ["doc_id", "kind", "start", "end", "match", "strict"]
    return spans.where("strict").select(*columns).unionByName(added.select(*columns))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of strict findings and all spans of personal data for every document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    spans = personal_data_spans(documents)
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct(order.alias("order"), "start", F.concat_ws(":", "kind", "start", "end").alias("name"))
    listed = lambda condition: F.concat_ws(",", F.transform(F.sort_array(F.collect_list(F.when(condition, span))), lambda s: s["name"]))
    by_document = spans.groupBy("doc_id").agg(
        *(F.count_if(F.col("strict") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS),
        listed(F.col("strict")).alias("base"),
        listed(F.lit(True)).alias("spans"),
    )
    return documents.select("doc_id").join(by_document, "doc_id", "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
