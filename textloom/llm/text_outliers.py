"""Documents whose text statistics fit no other document of their kind.

Each language and source gets a robust estimate of centre and covariance: the
minimum covariance determinant.  It starts from a few first guesses, and again
and again keeps the rows nearest to the present estimate (in Mahalanobis
distance) and estimates from these alone, which never raises the determinant.
The guess that ends with the smallest one wins.  Outliers therefore do not
widen the estimate that is to reveal them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.common import WHITE_SPACE, indexes, stored, words
from textloom.operators.lookup import lookup

SYMBOLS = "#*$%&|<>"

#: Share of a group's rows that an estimate is made from.
CORE = 0.75
#: Median of the chi-squared distribution with four degrees of freedom.
MEDIAN_CHI2 = 3.3567
#: Squared distance that a document of its kind may have: a chi-squared value
#: with four degrees of freedom exceeds it once in 10^11.
LIMIT = 55.0
#: Rows that a group needs for an estimate of its own.
LEAST_ROWS = 40


def _without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """(doc_id, groups, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words) for every row.

    ``word_chars`` counts the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier
    one, ``n_repeat_words`` the words in runs of three words that the text has
    more than once.  A null text counts as empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    kinds = [F.col(c).cast("string").alias(f"kind{k}") for k, c in enumerate(group_cols)]
    base = docs.select(F.col(id_col).alias("doc_id"), *kinds, text.alias("t"), words(text).alias("w"))
    lines = F.filter(F.split("t", "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    w, keep = F.col("w"), ["doc_id", *[f"kind{k}" for k in range(len(group_cols))]]
    counted = base.select(
        *keep,
        F.size(w).alias("n_words"),
        F.char_length(_without(F.col("t"), WHITE_SPACE)).alias("word_chars"),
        (F.octet_length("t") - F.octet_length(_without(F.col("t"), SYMBOLS))).alias("n_symbols"),
        lines.alias("lines"),
        w,
        # As many low bits as the places of this text take.
        (F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(w)))) - 1).alias("places"),
    )
    # A run of three words as one number: its hash, and its place in the low
    # bits.  Sorted, equal runs stand side by side.
    place = F.col("places")
    run = lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]).bitwiseAND(F.bitwise_not(place)).bitwiseOR(i.cast("bigint"))
    runs = F.sort_array(F.transform(indexes(F.size(w) - 2), run))
    counted = counted.select("*", runs.alias("runs"))
    alike = F.zip_with("runs", F.slice("runs", 2, F.size("runs")), lambda a, b: F.when(a.bitwiseXOR(b).between(0, place), F.array(a, b)))
    # Part of the hash gave way to the place, so the words themselves decide.
    at = lambda x, k: F.get("w", x.bitwiseAND(place).cast("int") + k)
    same = lambda x: reduce(lambda a, b: a & b, [at(x[0], k) == at(x[1], k) for k in range(3)])
    twice = F.flatten(F.filter(alike, lambda x: F.when(x.isNotNull(), same(x)).otherwise(False)))
    starts = F.sort_array(F.array_distinct(F.transform(twice, lambda x: x.bitwiseAND(place).cast("int"))))
    counted = counted.select("*", starts.alias("at")).drop("runs", "w")
    # Each run adds three words, less those that the next one has as well.
    gaps = F.transform("at", lambda x, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - x, F.lit(3))))
    return counted.select(
        *keep,
        *[F.col(c).cast("bigint").alias(c) for c in ("n_words", "word_chars", "n_symbols")],
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.aggregate(gaps, F.lit(0).cast("bigint"), lambda s, x: s + x).alias("n_repeat_words"),
    )


def _features() -> list[tuple[Column, float]]:
    """Four transformed statistics, and the least spread that each is given,
    without which a kind of document that all agree in one would let no other
    value pass."""
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [
        (F.log1p("n_words"), 0.5),
        (F.log(F.greatest(F.col("word_chars") / n, F.lit(1.0))), 0.05),
        (F.log1p(100 * F.col("n_symbols") / F.greatest("word_chars", F.lit(1))), 0.2),
        (F.sqrt(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))) + F.sqrt(F.col("n_repeat_words") / n), 0.2),
    ]


def _estimate(rows: DataFrame, keys: list[str], floors: list[float]) -> DataFrame:
    """Per key: means m0.., and the lower triangle c00, c10.. of the Cholesky
    factor of the covariance, with half its log determinant."""
    d = len(floors)
    pairs = [(i, j) for j, i in combinations_with_replacement(range(d), 2)]
    out = rows.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(d)],
        *[F.covar_pop(f"x{i}", f"x{j}").alias(f"v{i}{j}") for i, j in pairs],
    )
    for i, j in pairs:  # column by column, each from those before
        inner = reduce(add, [F.col(f"c{i}{k}") * F.col(f"c{j}{k}") for k in range(j)], F.lit(0.0))
        rest = F.col(f"v{i}{j}") - inner
        out = out.withColumn(f"c{i}{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floors[i] ** 2) if i == j else rest / F.col(f"c{j}{j}"))
    size = reduce(add, [F.log(f"c{i}{i}") for i in range(d)])
    return out.select(*keys, *[f"m{i}" for i in range(d)], *[f"c{i}{j}" for i, j in pairs], size.alias("size"))


def _distances(rows: DataFrame, estimates: DataFrame, keys: list[str], d: int, groups: int) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance ``far`` from the estimate of their key."""
    out = rows.join(lookup(estimates, groups), keys)
    for i in range(d):
        inner = reduce(add, [F.col(f"c{i}{k}") * F.col(f"z{k}") for k in range(i)], F.lit(0.0))
        out = out.withColumn(f"z{i}", (F.col(f"x{i}") - F.col(f"m{i}") - inner) / F.col(f"c{i}{i}"))
    return out.select(*rows.columns, "size", reduce(add, [F.col(f"z{i}") ** 2 for i in range(d)]).alias("far"))


def _nearest(far: DataFrame, keys: list[str], groups: int) -> DataFrame:
    """The rows of each key that are nearest to its estimate."""
    edge = far.groupBy(*keys).agg(F.percentile_approx("far", CORE, 10_000).alias("edge"))
    return far.join(lookup(edge, groups), keys).filter("far <= edge").drop("size", "far", "edge")


def reject_outliers(statistics: DataFrame, steps: int = 3) -> DataFrame:
    """``statistics``, as :func:`text_statistics` gives them, with the columns
    ``distance`` (squared, from the estimate of the row's group) and
    ``outlier``.

    A group of fewer than LEAST_ROWS rows is judged by an estimate over all
    rows of its first column (the language), or, where these are too few as
    well, over all rows.  A table with fewer rows than that has no outliers and
    no distances.  Null is a group of its own, and repeated rows count as often
    as they occur.

    The tables with one row per group travel to the rows while they are small,
    so that a group with most of the rows stays spread over all tasks.
    """
    features = _features()
    d, floors = len(features), [f for _, f in features]
    kinds = [c for c in statistics.columns if c.startswith("kind")]
    sizes, groups, total = _groups(statistics, kinds)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{k}_of")) for k in kinds])
    known = statistics.join(lookup(sizes, groups), same)
    placed = stored(known.select(*statistics.columns, "group", "feeds", *[x.alias(f"x{i}") for i, (x, _) in enumerate(features)]), "text-statistics")
    xs = [f"x{i}" for i in range(d)]
    rows = placed.select(F.explode("feeds").alias("group"), *xs)
    # First guesses: all rows, and the rows that are near the middle in every statistic.
    middle = rows.groupBy("group").agg(*[F.percentile_approx(x, [0.1, 0.9], 10_000).alias(f"q{i}") for i, x in enumerate(xs)])
    central = reduce(lambda a, b: a & b, [F.col(x).between(F.col(f"q{i}")[0], F.col(f"q{i}")[1]) for i, x in enumerate(xs)])
    guesses = F.explode(F.when(central, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("guess")
    keys = ["group", "guess"]
    first = rows.join(lookup(middle, groups), "group").select(*rows.columns, guesses)
    estimates = stored(_estimate(first, keys, floors), "covariances")
    both = rows.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("guess"))
    for _ in range(steps):
        near = _nearest(_distances(both, estimates, keys, d, groups), keys, groups)
        estimates = stored(_estimate(near, keys, floors), "covariances")
    best = estimates.groupBy("group").agg(F.min_by(F.struct(*estimates.columns[2:]), F.struct("size", "guess")).alias("e")).select("group", "e.*")
    # The nearest rows spread less than all do: scale by the median distance.
    median = F.percentile_approx("far", 0.5, 10_000) / MEDIAN_CHI2
    scale = _distances(rows, best, ["group"], d, groups).groupBy("group").agg(F.greatest(median, F.lit(1.0)).alias("scale"))
    distance = F.when(F.lit(total >= LEAST_ROWS), F.col("far") / F.col("scale"))
    judged = _distances(placed, best, ["group"], d, groups).join(lookup(scale, groups), "group").select(*statistics.columns, distance.alias("distance"))
    return judged.withColumn("outlier", F.coalesce(F.col("distance") > LIMIT, F.lit(False)))


def _groups(statistics: DataFrame, kinds: list[str]) -> tuple[DataFrame, int, int]:
    """For each kind of row the ``group`` whose estimate judges it and the
    groups that it ``feeds``; a bound for the number of estimates; all rows."""
    sizes = stored(statistics.groupBy(*kinds).agg(F.count("*").alias("rows")), "group-sizes")
    alike = Window.partitionBy(kinds[0])
    sizes = sizes.select("*", F.sum("rows").over(alike).alias("wide"), F.min("rows").over(alike).alias("least"))
    n, total, narrowest = sizes.agg(F.count("*"), F.coalesce(F.sum("rows"), F.lit(0)), F.min("wide")).first()
    own, wide, every = F.to_json(F.struct(*kinds, F.lit(1).alias("own"))), F.to_json(F.struct(kinds[0])), F.lit("every")
    group = F.when(F.col("rows") >= LEAST_ROWS, own).when(F.col("wide") >= LEAST_ROWS, wide).otherwise(every)
    feeds = F.array(
        F.when(F.col("rows") >= LEAST_ROWS, own),
        F.when((F.col("wide") >= LEAST_ROWS) & (F.col("least") < LEAST_ROWS), wide),
        F.when(F.lit((narrowest or 0) < LEAST_ROWS), every),
    )
    named = sizes.select(*[F.col(k).alias(f"{k}_of") for k in kinds], group.alias("group"), F.array_compact(feeds).alias("feeds"))
    # Two guesses for each kind, each language and all rows.
    return named, 4 * n + 2, total


def judge_text_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, **columns) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, distance) for every row of ``docs``.

    A text fails the base rules if it is short or largely repeats itself.  The
    others are kept unless they are outliers among the others of their group.
    """
    counted = text_statistics(docs, **columns)
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "text-statistics")
    good = reject_outliers(counted.filter("not base_failed"))
    shown = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rest = counted.filter("base_failed").select(*shown, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return good.select(*shown, (~F.col("outlier")).alias("kept"), "distance").union(rest)
