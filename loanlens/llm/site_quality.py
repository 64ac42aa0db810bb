"""Document quality by hierarchical empirical Bayes.

The style of a document gives evidence for or against it, learnt from labelled
documents. Its site and the section of the site give the odds to start from:
the share of good documents of a section is drawn towards that of its site, and
that of a site towards the share of the whole corpus. Sites with few documents
stay close to the corpus; how close follows from how much sites differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.llm.tables import written

TRAITS = ["capitals", "symbols", "variety", "word_length"]


def _traits(text: Column) -> list[Column]:
    """Classes (0 to 10) of four properties of a text's style."""
    characters = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, r"\s+")
    shares = [
        4 * F.regexp_count(text, F.lit(r"\p{Lu}")) / characters,
        10 * F.regexp_count(text, F.lit(r"[^\p{L}\p{N}\s.,;:'?()-]")) / characters,
        F.size(F.array_distinct(words)) / F.size(words),
        characters / F.size(words) / 20,
    ]
    return [F.least(F.floor(10 * share), F.lit(10)).cast("int").alias(name) for share, name in zip(shares, TRAITS, strict=True)]


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrinkage(groups: DataFrame, prior: Column) -> Column:
    """Number of documents that the prior counts for, by the spread of the groups around it.

    ``groups`` has ``good`` and ``total``. Sampling alone explains part of the
    spread; the less remains, the stronger is the pull towards the prior.
    """
    share, chance = F.col("good") / F.col("total"), prior * (1 - prior)
    spread, expected, noise = groups.where("total > 1").agg(
        F.avg((share - prior) ** 2), F.avg(chance), F.avg(chance / F.col("total"))
    ).first()
    between = max((spread or 0.0) - (noise or 0.0), 1e-4)
    return F.lit(float(min(max((expected or 0.0) / between - 1, 1.0), 10_000.0)))


def score_quality(
    documents: DataFrame, labels: DataFrame, site: Column, section: Column, threshold: float = 0.5
) -> DataFrame:
    """The probability that each document is good, and whether to keep it.

    ``documents`` has ``doc_id`` and ``text``; ``site`` and ``section`` are expressions over it (host and path
    of a URL, or a source and a part of it). ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); null
    labels are ignored, and of several labels the lowest counts. Unlabelled documents count in their site
    with the probability that their style gives.

    Returns ``doc_id``, ``site``, ``section``, ``evidence``, ``site_quality``, ``section_quality``, ``score`` and
    ``kept`` for every row. A null site or section is a group of its own. Null and empty texts are judged like
    labelled documents of that style. Without labels every score is that of the prior, and all are kept.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long"), site.alias("site"), section.alias("section"), *_traits(text))
    rows = written(rows.join(known, "doc_id", "left"), "styles")

    good, bad = (F.coalesce(F.sum((F.col("quality") == k).cast("double")), F.lit(0.0)) for k in (1, 0))
    totals = rows.agg(good.alias("good"), bad.alias("bad")).first()
    prior = (totals.good + 1.0) / (totals.good + totals.bad + 1.1)
    # One row for each trait and class: at most 44.
    classes = rows.where("quality is not null").select(
        F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(t).alias("class")) for t in TRAITS))).alias("t"), "quality"
    )
    found = classes.groupBy("t.trait", "t.class").agg(good.alias("good"), bad.alias("bad")).collect()
    evidence = F.lit(0.0)
    for trait in TRAITS:
        weights = [0.0] * 11
        for r in found:
            if r.trait == trait and r["class"] is not None:
                weights[max(r["class"], 0)] = [(r.good + prior) / (totals.good + 1), (r.bad + 1 - prior) / (totals.bad + 1)]
        odds = F.array(*(F.log(F.lit(w[0] / w[1])) if w else F.lit(0.0) for w in weights))
        evidence = evidence + odds[F.greatest(F.coalesce(F.col(trait), F.lit(0)), F.lit(0))]
    rows = rows.withColumn("evidence", evidence)
    likely = 1 / (1 + F.exp(-(F.col("evidence") + _logit(F.lit(prior)))))
    rows = rows.withColumn("likely", F.coalesce(F.col("quality").cast("double"), likely))

    sections = written(rows.groupBy("site", "section").agg(F.sum("likely").alias("good"), F.count("*").alias("total")), "sections")
    sites = sections.groupBy("site").agg(F.sum("good").alias("good"), F.sum("total").alias("total"))
    weight = _shrinkage(sites, F.lit(prior))
    sites = sites.select(
        F.col("site").alias("of"), ((F.col("good") + weight * prior) / (F.col("total") + weight)).alias("site_quality")
    )
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).drop("of")
    weight = _shrinkage(sections, F.col("site_quality"))
    sections = sections.select(
        F.col("site").alias("of"), F.col("section").alias("part"), "site_quality",
        ((F.col("good") + weight * F.col("site_quality")) / (F.col("total") + weight)).alias("section_quality"),
    )
    same = F.col("site").eqNullSafe(F.col("of")) & F.col("section").eqNullSafe(F.col("part"))
    inside = F.least(F.greatest("section_quality", F.lit(1e-6)), F.lit(1 - 1e-6))
    scored = rows.join(sections, same).withColumn("score", 1 / (1 + F.exp(-(F.col("evidence") + _logit(inside)))))
    return scored.select(
        "doc_id", "site", "section", "evidence", "site_quality", "section_quality", "score", (F.col("score") >= threshold).alias("kept")
    )


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Quality of every document; its source is the site, the language the section."""
    documents, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_quality(documents, labels, F.col("source"), F.col("lang"))
