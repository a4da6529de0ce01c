"""Quality rules: robust multivariate outliers among document statistics.

Each document is reduced to counts over its whole text.  Per language and
source, a minimum-covariance-determinant estimate describes the ordinary
documents: concentration steps re-estimate mean and covariance from the three
quarters of documents nearest to the last estimate, which never raises the
covariance's determinant.  They begin from medians and from a few small draws of
documents; the start with the lowest determinant goes on until it falls no more.
Documents whose Mahalanobis distance is beyond the cut are rejected.

Everything is DataFrame functions; the documents are read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipyard.llm.common import join_small, let, stored

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"

# Spread below which a statistic's differences never count: it keeps the covariance regular where
# nearly all documents of a group share one value, such as no symbols at all.
FEATURES = {"length": 0.5, "word_length": 0.08, "symbols": 0.05, "dup_lines": 0.08, "repeats": 0.08}


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def covered(places):
        # Windows start at sorted places; each adds the words that the next one does not start at or before.
        return let(F.sort_array(places), lambda at: F.aggregate(
            F.transform(at, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(at, j + 1), p + 3) - p)),
            F.lit(0).cast("long"), lambda total, x: total + x))

    def numbered(hashes):
        return F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def looked_up(hashes, found):
        return F.transform(F.filter(numbered(hashes), lambda p: F.array_contains(found, p["h"])), lambda p: p["i"])

    def sorted_out(hashes):
        return let(F.sort_array(numbered(hashes)), lambda pairs: F.transform(
            F.filter(pairs, lambda p, j: F.coalesce(p["h"] == F.get(pairs, j - 1)["h"], F.lit(False))
                     | F.coalesce(p["h"] == F.get(pairs, j + 1)["h"], F.lit(False))), lambda p: p["i"]))

    def counted(hashes):
        found = let(F.sort_array(hashes), lambda s: F.filter(s, lambda h, i: h == F.get(s, i + 1)))
        # Both ways give the same places; looking up a few values costs less than sorting all windows with their places.
        return let(found, lambda f: F.when(F.size(f) == 0, F.lit(0).cast("long"))
                   .when(F.size(f) <= 12, covered(looked_up(hashes, f))).otherwise(covered(sorted_out(hashes))))

    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                      F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    return let(windows, counted)


def text_statistics(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", by: tuple = ("lang", "source")) -> DataFrame:
    """Per document: id, grouping columns and the base counts of its whole text (null: no words)."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(body, WORD_BREAK), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    return docs.select(
        F.col(id_col).alias("doc_id"), *[F.col(c).cast("string").alias(f"group_{i}") for i, c in enumerate(by)],
        counts.alias("c"), (F.length(body) - F.regexp_count(body, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("doc_id", *[f"group_{i}" for i in range(len(by))], "c.n_words", "word_chars", "n_symbols", "n_dup_lines", "c.n_repeat_words")


def _features() -> dict[str, Column]:
    n, chars = F.col("n_words") + 1.0, F.col("word_chars") + 1.0
    return {"length": F.log(n), "word_length": F.log(chars / n), "symbols": F.sqrt(F.col("n_symbols") / chars),
            "dup_lines": F.sqrt(F.least(F.lit(1.0), 10 * F.col("n_dup_lines") / n)),
            "repeats": F.sqrt(F.col("n_repeat_words") / n)}


def _distance(names: list[str]) -> tuple[list[Column], Column]:
    """Standardised residuals and the squared Mahalanobis distance from the group's centre ``m_i`` with its Cholesky factor ``l_i_j``."""
    solved: list[Column] = []
    total = F.lit(0.0)
    for i, name in enumerate(names):
        z = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            z = z - F.col(f"l_{i}_{j}") * F.col(f"z_{j}")
        solved.append(z / F.col(f"l_{i}_{i}"))
        total = total + F.col(f"z_{i}") * F.col(f"z_{i}")
    return solved, total


def _with_distance(rows: DataFrame, estimates: DataFrame, names: list[str]) -> DataFrame:
    """Each row's squared distance ``d2`` from every estimate of its group."""
    joined = join_small(rows, estimates, F.col("member") == F.col("group"), "inner")
    solved, total = _distance(names)
    for i, z in enumerate(solved):
        joined = joined.withColumn(f"z_{i}", z)
    return joined.select(*rows.columns, "start", total.alias("d2"))


def _estimates(rows: DataFrame, names: list[str]) -> DataFrame:
    """Per group and start: mean, Cholesky factor of the covariance with the least spreads added to its diagonal, and log determinant."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    found = rows.groupBy(F.col("member").alias("group"), "start").agg(
        *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"c_{i}_{j}") for i, j in pairs])
    log_det = F.lit(0.0)
    for i, j in pairs:
        rest = F.col(f"c_{i}_{j}") + (F.lit(FEATURES[names[i]] ** 2) if i == j else 0.0)
        for k in range(j):
            rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
        found = found.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}"))
        if i == j:
            log_det = log_det + 2 * F.log(f"l_{i}_{i}")
    return stored(found.select("group", "start", log_det.alias("log_det"), *[f"m_{i}" for i in range(len(names))], *[f"l_{i}_{j}" for i, j in pairs]))


def _from_medians(rows: DataFrame, names: list[str]) -> DataFrame:
    """Medians and median-based spreads per group, which up to half odd documents cannot move far."""
    middle = stored(rows.groupBy(F.col("member").alias("group")).agg(
        *[F.percentile_approx(n, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 2000).alias(f"q_{i}") for i, n in enumerate(names)]))
    return middle.select(
        "group", F.lit(0).alias("start"), F.lit(0.0).alias("log_det"), *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(names))],
        *[(F.sqrt(F.pow((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349, F.lit(2)) + FEATURES[names[i]] ** 2) if i == j else F.lit(0.0))
          .alias(f"l_{i}_{j}") for i in range(len(names)) for j in range(i + 1)])


def _from_draws(rows: DataFrame, names: list[str], draws: int) -> DataFrame:
    """Estimates from ``draws`` small sets of documents per group, each with about one document more than a covariance needs."""
    order = F.xxhash64("start", *names)  # equal documents are drawn once
    drawn = rows.withColumn("start", F.explode(F.sequence(F.lit(1), F.lit(draws)))).groupBy(
        "member", "start", F.pmod(order, F.lit(len(names) + 2))).agg(F.min_by(F.struct(*names), order).alias("one"))
    return _estimates(drawn.select("member", "start", "one.*"), names)


def _concentrated(rows: DataFrame, estimates: DataFrame, names: list[str], share: float) -> DataFrame:
    """One step: new estimates from the ``share`` of each group's rows nearest to the old ones."""
    near = _with_distance(rows, estimates, names)
    reach = stored(near.groupBy(F.col("member").alias("group"), F.col("start").alias("of")).agg(F.percentile_approx("d2", share, 2000).alias("reach")))
    near = join_small(near, reach, (F.col("member") == F.col("group")) & (F.col("start") == F.col("of")), "inner").where("d2 <= reach")
    return _estimates(near.select("member", "start", *names), names)


def _lowest(estimates: DataFrame) -> DataFrame:
    """Per group the estimate with the lowest determinant."""
    rest = [c for c in estimates.columns if c not in ("group", "log_det", "start")]
    return stored(estimates.groupBy("group").agg(F.min(F.struct("log_det", "start", *rest)).alias("best")).select("group", "best.*"))


def minimum_determinant(rows: DataFrame, names: list[str], *, share: float = 0.75, draws: int = 4) -> DataFrame:
    """Per group (``member``) the mean and covariance factor of the ``share`` of its rows that spread least.

    All starts take two steps; the best of each group goes on until no group's
    determinant falls by a hundredth.
    """
    estimates = stored(_from_medians(rows, names).unionByName(_from_draws(rows, names, draws)))
    for _ in range(2):
        estimates = _concentrated(rows, estimates, names, share)
    best = _lowest(estimates)
    while True:
        new = _concentrated(rows, best, names, share)
        before = best.select("group", F.col("log_det").alias("before"))
        if new.join(before, "group").where(F.col("log_det") < F.col("before") - 0.01).isEmpty():
            return best
        best = _lowest(best.unionByName(new))


def quality_rules(docs: DataFrame, *, id_col: str = "doc_id", text: str = "text", by: tuple = ("lang", "source"),
                  min_group: int = 100, share: float = 0.75, draws: int = 4, cut: float = 30.0) -> DataFrame:
    """Per document: its statistics, the base rule, its squared distance and whether to keep it.

    The base rule fails documents under 50 words and those with more than half
    of their words in repeated three-word windows.  The estimates come from the
    documents that pass it.  Groups of fewer than ``min_group`` such documents
    are judged with the others of their kind in one group over all languages
    and sources; if even that is small, only the base rule decides.  ``cut`` is
    the squared distance, in units in which ordinary documents average about
    the number of statistics, beyond which a document goes.  Null texts have no
    words and fail the base rule.  Repeated rows are judged alike.
    """
    names = list(FEATURES)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = stored(text_statistics(docs, id_col=id_col, text=text, by=by).withColumn("base_failed", failed))
    own = F.to_json(F.array(*[F.coalesce(F.concat(F.lit("="), F.col(f"group_{i}")), F.lit("")) for i in range(len(by))])) if by else F.lit("[]")
    sizes = stored(rows.where(~F.col("base_failed")).groupBy(own.alias("group")).count())
    rows = join_small(rows.withColumn("own", own), sizes, F.col("own") == F.col("group")).select(
        *rows.columns, F.when(F.col("count") >= min_group, F.col("own")).otherwise("").alias("member"))
    good = stored(rows.where(~F.col("base_failed")).select("member", *[x.alias(n) for n, x in _features().items()]))
    estimates = minimum_determinant(good, names, share=share, draws=draws)
    # The nearest three quarters spread less than all ordinary documents: scale by the median distance.
    middle = stored(_with_distance(good, estimates, names).groupBy(F.col("member").alias("group")).agg(
        F.percentile_approx("d2", 0.5, 2000).alias("middle"), F.count(F.lit(1)).alias("of")))
    judged = rows.select("*", *[x.alias(n) for n, x in _features().items()])
    estimates = estimates.join(middle, "group")
    joined = join_small(judged, stored(estimates), F.col("member") == F.col("group"))
    solved, total = _distance(names)
    for i, z in enumerate(solved):
        joined = joined.withColumn(f"z_{i}", z)
    median = 4.35  # of the chi-squared distribution with five degrees of freedom
    scaled = total * median / F.greatest(F.col("middle"), F.lit(median))
    far = F.coalesce((F.col("of") >= min_group) & (scaled > cut), F.lit(False))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~far).alias("kept"), scaled.alias("distance"))
