"""Report aggregates over the case fact, the prior-year cohort and the sources.

"Cases" is always an exact count of distinct ``case_id``.  Spark plans each
distinct count as a two-step aggregate (group keys plus case id, then group
keys), both with map-side partial aggregation, so a group holding most of the
fact still spreads over the cluster.  A case whose rows fall into two groups
counts in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens import config as C
from caselens.functions import columns as X
from caselens.operators.filters import filter_present


def distinct_cases(df: DataFrame, *keys: Column | str, name: str = "cases") -> DataFrame:
    """Distinct case ids per group."""
    return df.groupBy(*keys).agg(F.count_distinct("case_id").alias(name))


def ranked(df: DataFrame, value: str, label: str, name: str = "rank") -> DataFrame:
    """Add a 1-based rank by ``value`` descending, ties by ``label`` ascending.

    Only for small, already aggregated inputs: the window has no partition key.
    """
    w = Window.orderBy(F.desc(value), F.asc(label))
    return df.withColumn(name, F.row_number().over(w))


def cases_by_resolution_card(fact: DataFrame) -> DataFrame:
    """Cases per (month, resolution, card); NULL is a group of its own."""
    return distinct_cases(fact, "month", "resolution", "card")


def cases_by_infraction(fact: DataFrame) -> DataFrame:
    """Cases per (month, infraction type), no restriction named 'Outros'."""
    return distinct_cases(fact, "month", F.coalesce("infraction_type", F.lit(C.OTHER_LABEL)).alias("infraction"))


def cases_by_rule(fact: DataFrame) -> DataFrame:
    """Cases per (month, rule name) over rows with a rule."""
    return distinct_cases(filter_present(fact, "rule_name"), "month", "rule_name")


def cases_by_subtype(fact: DataFrame) -> DataFrame:
    """Cases per (month, subtype), subtypes exactly as written."""
    return distinct_cases(fact, "month", "subtype")


def cases_by_verdict(fact: DataFrame) -> DataFrame:
    """Cases per (month, verdict class of the status)."""
    return distinct_cases(fact, "month", X.verdict_class("status").alias("verdict"))


def cases_by_sla_bands(fact: DataFrame) -> DataFrame:
    """Cases per month and joint combination of the three SLA bands."""
    return distinct_cases(fact, "month", "band_restriction_regulator", "band_restriction_case",
                          "band_regulator_case")


def cases_by_status(fact: DataFrame) -> DataFrame:
    """Cases per raw status text, all months."""
    return distinct_cases(fact, "status")


def approx_cases_by_verdict(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct cases per (month, verdict) with HyperLogLog++ sketches.

    ``rsd`` is the relative standard deviation of the estimate; 0.02 keeps the error
    under 5% with 95% confidence.  One sketch per group, merged map-side, so no
    shuffle carries case ids.
    """
    return (fact.groupBy("month", X.verdict_class("status").alias("verdict"))
            .agg(F.approx_count_distinct("case_id", rsd=rsd).cast("long").alias("cases_approx")))


def topics_hit(low: Column, topics=C.DEFAULT_TOPICS) -> Column:
    """The topics with a keyword in a lower-cased text, as an array."""
    hits = []
    for topic, words in topics:
        cond = None
        for w in words:
            c = low.contains(w)
            cond = c if cond is None else (cond | c)
        hits.append(F.when(cond, F.lit(topic)))
    return F.array_compact(F.array(*hits))


def tag_topics(fact: DataFrame, topics=C.DEFAULT_TOPICS, text: str = "complaint_text") -> DataFrame:
    """Distinct (case_id, topic) for every topic with a keyword in the lower-cased text.

    One scan: each row builds the array of its topics and explodes it, which gives
    the same rows as a union of one filter per topic.
    """
    return (fact.where(F.col(text).isNotNull())
            .select("case_id", F.explode(topics_hit(F.lower(F.col(text)), topics)).alias("topic"))
            .distinct())


def cases_by_topic(topics: DataFrame) -> DataFrame:
    """Cases per topic with a hit, ranked by cases descending then topic."""
    return ranked(distinct_cases(topics, "topic"), "cases", "topic").select(
        "topic", "cases", F.col("rank").cast("int").alias("rank"))


def _two_labels(df: DataFrame, label: Column) -> DataFrame:
    """Both prior-contact labels with their distinct cases, 0 for an absent label."""
    sem, com = C.PRIOR_CONTACT_LABELS
    one = df.agg(F.count_distinct(F.when(label == sem, F.col("case_id"))).alias("a"),
                 F.count_distinct(F.when(label == com, F.col("case_id"))).alias("b"))
    return one.select(F.expr(f"stack(2, '{sem}', a, '{com}', b) as (label, cases)"))


def cases_by_prior_contact(fact: DataFrame) -> DataFrame:
    """Cases with and without a prior contact, all months: always two rows."""
    return _two_labels(fact, X.prior_contact_label("prior_contacts")).select(
        "label", F.col("cases").cast("long"))


def prior_contact_by_month(fact: DataFrame, months=C.REPORT_MONTHS) -> DataFrame:
    """Cases with and without a prior contact per month of the domain, zero-filled."""
    from caselens.operators.series import dense_grid

    counts = distinct_cases(fact.where(F.col("month").isin(list(months))), "month",
                            X.prior_contact_label("prior_contacts").alias("label"))
    return dense_grid(counts, {"label": list(C.PRIOR_CONTACT_LABELS)}, months).select(
        "label", "month", "cases")


def time_to_case_histogram(fact: DataFrame) -> DataFrame:
    """Cases per elapsed label from restriction to case, without NULL and 'Outros', ranked."""
    counts = distinct_cases(filter_present(fact, "time_to_case", [C.OTHER_LABEL]), "time_to_case")
    return ranked(counts, "cases", "time_to_case").select(
        "time_to_case", "cases", F.col("rank").cast("int").alias("rank"))


def baseline_by_verdict(base: DataFrame) -> DataFrame:
    """Prior-year cases per (month, verdict)."""
    return distinct_cases(base, "month", "verdict")


def baseline_totals(base: DataFrame) -> DataFrame:
    """One row: all cases, analysed ('encerrada' prefix) and upheld cases of the prior year."""
    return base.agg(
        F.count_distinct("case_id").alias("total"),
        F.count_distinct(F.when(X.is_analysed_baseline("status"), F.col("case_id"))).alias("analysed"),
        F.count_distinct(F.when(X.is_upheld("status"), F.col("case_id"))).alias("upheld"))


def newest_first(text: str) -> list[Column]:
    """The order of the record lists: latest day first, then case id and text."""
    return [F.desc("created_date"), F.asc("case_id"), F.asc(text)]


def _latest_texts(fact: DataFrame, text: str, n: int) -> DataFrame:
    rows = fact.where(F.col(text).isNotNull() & (F.col(text) != ""))
    order = newest_first(text)
    # Sort-and-limit becomes a per-partition top-n followed by a merge of n rows per partition.
    top = rows.select("created_date", "customer_id", "case_id", text).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def latest_messages(fact: DataFrame, n: int = C.MESSAGE_LIMIT, width: int = C.MESSAGE_WIDTH) -> DataFrame:
    """The ``n`` newest non-empty complaint texts with seller, case and a one-line preview."""
    return _latest_texts(fact, "complaint_text", n).select(
        "rank", F.col("customer_id").cast("string").alias("seller"), "case_id",
        X.text_preview("complaint_text", width).alias("message"))


def latest_improvements(fact: DataFrame, n: int = C.IMPROVEMENT_LIMIT) -> DataFrame:
    """The ``n`` newest non-empty improvement notes, whole, on one line."""
    return _latest_texts(fact, "improvement_text", n).select(
        "rank", F.col("customer_id").cast("string").alias("seller"), "case_id",
        X.text_preview("improvement_text").alias("note"))


def message_preview(complaints: DataFrame, width: int = C.MESSAGE_WIDTH) -> DataFrame:
    """One-line preview of every non-empty complaint text."""
    return (complaints.where(F.col("complaint_text").isNotNull() & (F.col("complaint_text") != ""))
            .select("external_id", X.text_preview("complaint_text", width).alias("preview")))


def verdict_labels(complaints: DataFrame) -> DataFrame:
    """Verdict class and status detail class of every complaint row."""
    return complaints.select("external_id", "status", X.verdict_class("status").alias("verdict"),
                             X.status_detail("status").alias("detail"))


def resolution_labels(cases: DataFrame) -> DataFrame:
    """Outcome label and outcome key of every case row."""
    label = X.resolution_label("resolution_code")
    return cases.select("case_id", label.alias("resolution"), X.resolution_key(label).alias("resolution_key"))


def risk_card_labels(restrictions: DataFrame) -> DataFrame:
    """Card and card key of every restriction."""
    card = X.risk_card("risk_level")
    return restrictions.select("restriction_key", card.alias("card"), X.card_key(card).alias("card_key"))


def case_elapsed_labels(cases: DataFrame) -> DataFrame:
    """How long every case row stayed open, as a days, months or years label."""
    return cases.select("case_id", X.elapsed_label("updated_at", "created_at").alias("case_age"))


def sla_band_labels(fact: DataFrame) -> DataFrame:
    """The three SLA bands of every fact row."""
    return fact.select("case_id", "received_at", "band_restriction_regulator", "band_restriction_case",
                       "band_regulator_case")


def prior_contact_labels(fact: DataFrame) -> DataFrame:
    """With or without prior contact, per fact row."""
    return fact.select("case_id", "prior_contacts", X.prior_contact_label("prior_contacts").alias("label"))


def hot_seller_contact_profile(cases: DataFrame, contacts: DataFrame) -> DataFrame:
    """Per seller: cohort cases and the sum and maximum of their prior contacts.

    ``cases`` has one row per case_id with its customer_id; a NULL seller is a group.
    The aggregate is partial map-side, so the largest seller costs one row per task
    before the shuffle.
    """
    joined = cases.select("case_id", "customer_id").join(contacts, "case_id", "left")
    return joined.groupBy("customer_id").agg(
        F.count_distinct("case_id").alias("cases"),
        F.sum(F.coalesce("prior_contacts", F.lit(0))).cast("long").alias("contacts_sum"),
        F.max(F.coalesce("prior_contacts", F.lit(0))).cast("long").alias("contacts_max"))
